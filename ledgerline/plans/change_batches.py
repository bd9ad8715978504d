"""Jobs over the upstream change batches applied after the last extract load.

Events arrive in weekly batches, sometimes twice, sometimes late, with messy
change codes.  They are de-duplicated by event id, normalised, and applied per
customer in event-time order on top of the table the extract series left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    CUSTOMER_OUTPUT_COLUMNS,
    DELETE,
    INSERT,
    UPDATE,
    any_of,
    normalized_cdc,
    values_differ,
)
from ledgerline.operators.events import (
    dedupe_events,
    final_state,
    sequence_events,
    skipped_events,
)
from ledgerline.plans.customer_series import series_table
from ledgerline.sources.extracts import read_table, table_state
from ledgerline.table.storage import scratch_path

KEYS = [CUSTOMER_KEY]
EVENT_ORDER = ["emitted_at", "change_id"]
BATCH_LABEL_PREFIX = "change_batches:"
EVENT_COLUMNS = ["change_id", "batch_label", "emitted_at", "cdc", *CUSTOMER_COLUMNS]


def change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw change events as delivered."""
    return read_table(spark, data_dir, "change_batches")


def change_batch_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per event id with the change code trimmed and upper-cased, and ``copies``."""
    events = dedupe_events(change_events(spark, data_dir).select(*EVENT_COLUMNS))
    return events.select(
        "change_id",
        "batch_label",
        "emitted_at",
        normalized_cdc(F.col("cdc")).alias("cdc"),
        *CUSTOMER_COLUMNS,
        "copies",
    )


def _unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_events(spark, data_dir).select(*EVENT_COLUMNS).distinct()


def _sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events in order, with the base rows of the keys they name."""
    events = _unique_events(spark, data_dir)
    named = events.where(F.col(CUSTOMER_KEY).isNotNull()).select(*KEYS)
    base = series_table(spark, data_dir).read_keys(named)
    return sequence_events(base, events, KEYS, CUSTOMER_COLUMNS, EVENT_ORDER)


def apply_change_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer table after applying every upstream event in event-time order per key.

    The result is written as a new version of a versioned table that holds
    the extract series, tagged with the last batch label; skipped events are
    written beside it with their reason.
    """
    series = series_table(spark, data_dir)
    state = table_state(spark, data_dir, "customer_extracts", "load_schedule", "change_batches")
    path = scratch_path(spark, "customer-with-batches", data_dir, state)
    # A fork shares the series' log files; the batch version is written to the fork only.
    table = series.fork(path)
    journal = table.journal()
    last_extract = max(
        (v for v, c in journal.commits.items() if not (c["label"] or "").startswith(BATCH_LABEL_PREFIX)), default=0
    )
    events = _unique_events(spark, data_dir)
    last_batch = events.agg(F.max("batch_label")).first()[0]
    if last_batch is None:
        return table.state_at(last_extract, journal).select(*CUSTOMER_OUTPUT_COLUMNS)
    label = f"{BATCH_LABEL_PREFIX}{last_batch}"
    if label not in journal.loaded_labels():
        # Only keys named by an event can change, so only their base rows are read.
        named = events.where(F.col(CUSTOMER_KEY).isNotNull()).select(*KEYS)
        base = table.state_at(last_extract, journal, keys=named)
        # The sequenced events feed both the quarantine and the new version.
        sequenced = sequence_events(base, events, KEYS, CUSTOMER_COLUMNS, EVENT_ORDER).persist()
        try:
            quarantine = _quarantine_rows(sequenced)
            quarantine.write.parquet(f"{path}/quarantine/{last_batch}-{uuid.uuid4().hex[:12]}")
            state = final_state(sequenced, KEYS, CUSTOMER_COLUMNS)
            changed = state.where("_present").select(*CUSTOMER_COLUMNS)
            table.load(changed, label, tag=last_batch, scope=state.select(*KEYS), validate=False)
        finally:
            sequenced.unpersist()
    return table.read(last_batch).select(*CUSTOMER_OUTPUT_COLUMNS)


def _quarantine_rows(sequenced: DataFrame) -> DataFrame:
    return skipped_events(sequenced).select(
        F.col("_e_change_id").alias("change_id"),
        F.col("_e_batch_label").alias("batch_label"),
        F.col(CUSTOMER_KEY),
        F.col("_e_cdc").alias("cdc"),
        F.col("_skip").alias("reason"),
    )


def change_batch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that cannot be applied, one per event id, with the reason.

    ``bad_cdc`` and ``null_key`` are decided per event; ``insert_existing``
    and ``missing_key`` depend on the key's presence at the event's place in
    its per-key order.
    """
    return _quarantine_rows(_sequenced(spark, data_dir))


def change_batch_net_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change set the batches cause against the base table, with applied-event counts.

    One aggregate over the ordered events has a key's row before and after them.
    """
    state = final_state(_sequenced(spark, data_dir), KEYS, CUSTOMER_COLUMNS)
    payload = [c for c in CUSTOMER_COLUMNS if c not in KEYS]
    before, after = F.col("_base").isNotNull(), F.col("_present")
    differs = any_of([values_differ(F.col(f"_base.{c}"), F.col(c)) for c in payload])
    cdc = F.when(after & ~before, INSERT).when(before & ~after, DELETE).when(before & after & differs, UPDATE)
    values = {c: F.when(after, F.col(c)).alias(c) for c in payload} | {c: F.col(c) for c in KEYS}
    return state.withColumn("cdc", cdc).where("cdc IS NOT NULL").select(*[values[c] for c in CUSTOMER_OUTPUT_COLUMNS], "cdc", "events")


def late_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch: events, late events (emitted before the newest event of an earlier batch), keys.

    The per-batch maxima form a table with one row per batch; their running
    maximum is computed on that small table and joined back (adaptive
    execution broadcasts it when its measured size allows).
    """
    events = _unique_events(spark, data_dir).select("change_id", "batch_label", "emitted_at", CUSTOMER_KEY)
    per_batch = events.groupBy("batch_label").agg(F.max("emitted_at").alias("_batch_max"))
    # One row per batch label: a bounded, metadata-sized table.
    earlier = Window.orderBy("batch_label").rowsBetween(Window.unboundedPreceding, -1)
    cutoff = per_batch.select("batch_label", F.max("_batch_max").over(earlier).alias("_cutoff"))
    lateness = F.expr("(unix_micros(_cutoff) - unix_micros(emitted_at)) div 1000000")
    late = F.col("_cutoff").isNotNull() & (F.col("emitted_at") < F.col("_cutoff"))
    return (
        events.join(cutoff, "batch_label")
        .groupBy("batch_label")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.count_if(late).cast("bigint").alias("late_events"),
            F.coalesce(F.max(F.when(late, lateness)), F.lit(0)).cast("bigint").alias("max_lateness_seconds"),
            F.countDistinct(CUSTOMER_KEY).cast("bigint").alias("keys"),
        )
    )


def change_batch_summary(spark: SparkSession, data_dir: str, hot_entity: str = "5120") -> DataFrame:
    """Events per batch and normalised kind (I, U, D or INVALID), keys, hot-entity events, time span."""
    events = _unique_events(spark, data_dir)
    code = normalized_cdc(F.col("cdc"))
    kind = F.when(code.isin(INSERT, UPDATE, DELETE), code).otherwise(F.lit("INVALID"))
    return (
        events.withColumn("kind", kind)
        .groupBy("batch_label", "kind")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.countDistinct(CUSTOMER_KEY).cast("bigint").alias("keys"),
            F.count_if(F.col("entity_id") == F.lit(hot_entity)).cast("bigint").alias("hot_entity_events"),
            F.min("emitted_at").alias("first_emitted_at"),
            F.max("emitted_at").alias("last_emitted_at"),
        )
    )
