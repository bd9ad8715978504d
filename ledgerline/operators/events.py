"""Apply a stream of keyed change events (insert / update / delete) to a table.

Events of one key take effect in event-time order.  Whether an event applies
depends only on whether the key is present just before it, and presence
follows a tiny automaton: an insert leaves the key present (applied or not),
a delete leaves it absent, an update leaves presence as it was.  So
"present before this event" is the last non-NULL presence mark of the earlier
events (or the base row).

A single window per key would send all events of a very busy key through one
task.  Instead each key's events are cut into time chunks (an hour by
default), and the running mark is computed in two levels, like a parallel
prefix scan:

1. per (key, chunk), the last presence mark inside the chunk (a partial
   aggregation);
2. per key, over its chunk summaries (one row per chunk, not per event), the
   presence at the start of every chunk;
3. per (key, chunk), the running mark of the events themselves, seeded with
   the chunk's starting presence.

Only step 2 is per key, and it sees one row per chunk, so a key holding a
large share of all events is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import DELETE, INSERT, UPDATE, any_null, normalized_cdc

SKIP_BAD_CDC = "bad_cdc"
SKIP_NULL_KEY = "null_key"
SKIP_INSERT_EXISTING = "insert_existing"
SKIP_MISSING_KEY = "missing_key"

# Chunk number of base rows: before every event.
_BASE_CHUNK = -(1 << 62)


def dedupe_events(events: DataFrame) -> DataFrame:
    """One row per event id with ``copies``, the number of rows delivered for it.

    Rows sharing an id are copies, so grouping by every column keeps the
    result exact and lets the hash aggregation combine copies map-side.
    """
    return events.groupBy(*events.columns).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


def sequence_events(
    base: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str] = ("emitted_at", "change_id"),
    cdc_col: str = "cdc",
    chunk_seconds: int = 3600,
) -> DataFrame:
    """Every valid event, and the base row of every key an event names, in order, with its outcome.

    ``events`` must already be de-duplicated.  Events with a code other than
    I/U/D after trimming and upper-casing, or with a NULL key, are returned
    with ``_skip`` = ``bad_cdc`` / ``null_key`` and take no part.  Output
    columns: keys, ``columns``, ``_is_base``, ``_op``, ``_ord`` (sort struct),
    ``_applied``, ``_skip`` and the event's own columns prefixed ``_e_``.
    """
    keys = list(keys)
    order_by = list(order_by)
    op = normalized_cdc(F.col(cdc_col))
    extra = [c for c in events.columns if c not in columns]
    ev = events.select(
        *columns,
        *[F.col(c).alias(f"_e_{c}") for c in extra],
        op.alias("_op"),
        F.lit(False).alias("_is_base"),
        F.struct(F.lit(1).alias("_b"), *[F.col(c) for c in order_by]).alias("_ord"),
        F.floor(F.unix_seconds(F.col(order_by[0])) / F.lit(chunk_seconds)).cast("bigint").alias("_chunk"),
    )
    bad_cdc = F.col("_op").isNull() | ~F.col("_op").isin(INSERT, UPDATE, DELETE)
    null_key = any_null(keys)
    invalid = ev.where(bad_cdc | null_key).withColumn(
        "_skip", F.when(bad_cdc, F.lit(SKIP_BAD_CDC)).otherwise(F.lit(SKIP_NULL_KEY))
    ).withColumn("_applied", F.lit(False))
    valid = ev.where(~bad_cdc & ~null_key)
    # Only keys named by a valid event can change; the rest of the table is
    # left out, so the cost follows the number of events, not the table size.
    base = base.join(valid.select(*keys).distinct(), keys, "left_semi")
    base_rows = base.select(
        *columns,
        *[F.lit(None).cast(events.schema[c].dataType).alias(f"_e_{c}") for c in extra],
        F.lit(None).cast("string").alias("_op"),
        F.lit(True).alias("_is_base"),
        F.struct(
            F.lit(0).alias("_b"),
            *[F.lit(None).cast(events.schema[c].dataType).alias(c) for c in order_by],
        ).alias("_ord"),
        F.lit(_BASE_CHUNK).cast("bigint").alias("_chunk"),
    )
    both = base_rows.unionByName(valid)
    mark = (
        F.when(F.col("_is_base"), F.lit(True))
        .when(F.col("_op") == INSERT, F.lit(True))
        .when(F.col("_op") == DELETE, F.lit(False))
    )
    both = both.withColumn("_mark", mark)
    chunk_mark = F.max_by(F.col("_mark"), F.when(F.col("_mark").isNotNull(), F.col("_ord")))
    earlier_chunks = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        both.groupBy(*keys, "_chunk")
        .agg(chunk_mark.alias("_chunk_mark"))
        .withColumn("_start", F.last("_chunk_mark", ignorenulls=True).over(earlier_chunks))
        .drop("_chunk_mark")
    )
    before = Window.partitionBy(*keys, "_chunk").orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    present_before = F.coalesce(F.last("_mark", ignorenulls=True).over(before), F.col("_start"), F.lit(False))
    seq = both.join(starts, [*keys, "_chunk"]).withColumn("_present_before", present_before).drop("_start")
    applied = ~F.col("_is_base") & (
        ((F.col("_op") == INSERT) & ~F.col("_present_before"))
        | (F.col("_op").isin(UPDATE, DELETE) & F.col("_present_before"))
    )
    skip = (
        F.when(F.col("_is_base") | applied, F.lit(None).cast("string"))
        .when(F.col("_op") == INSERT, F.lit(SKIP_INSERT_EXISTING))
        .otherwise(F.lit(SKIP_MISSING_KEY))
    )
    seq = seq.withColumn("_applied", applied).withColumn("_skip", skip).drop("_present_before")
    return seq.unionByName(invalid.withColumn("_mark", F.lit(None).cast("boolean"))).drop("_chunk")


def final_state(sequenced: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key named by an event: the newest applied image and whether the key ends present.

    A partial aggregation by key with ``max_by``; ``events`` counts the
    applied events of each key, ``_base`` holds its other columns before them,
    null where the key was absent.
    """
    keys = list(keys)
    rows = sequenced.where(F.col("_skip").isNull() | F.col("_is_base"))
    image_order = F.when(
        F.col("_is_base") | (F.col("_applied") & F.col("_op").isin(INSERT, UPDATE)), F.col("_ord")
    )
    mark_order = F.when(F.col("_mark").isNotNull(), F.col("_ord"))
    per_key = rows.groupBy(*keys).agg(
        F.max_by(F.col("_mark"), mark_order).alias("_present"),
        F.max_by(F.struct(*[c for c in columns if c not in keys]), image_order).alias("_img"),
        F.first(F.when(F.col("_is_base"), F.struct(*[c for c in columns if c not in keys])), ignorenulls=True).alias("_base"),
        F.count_if(F.col("_applied")).cast("bigint").alias("events"),
    )
    return per_key.select(
        *keys,
        *[F.col(f"_img.{c}").alias(c) for c in columns if c not in keys],
        "events",
        "_base",
        F.coalesce(F.col("_present"), F.lit(False)).alias("_present"),
    )


def apply_events(
    base: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str] = ("emitted_at", "change_id"),
    cdc_col: str = "cdc",
) -> DataFrame:
    """The table after applying de-duplicated ``events`` to ``base`` (columns in ``columns`` order).

    Keys no event names keep their base row untouched.
    """
    state = final_state(sequence_events(base, events, keys, columns, order_by, cdc_col), keys, columns)
    changed = state.where("_present").select(*columns)
    untouched = base.join(state.select(*keys), list(keys), "left_anti").select(*columns)
    return untouched.unionByName(changed)


def skipped_events(sequenced: DataFrame) -> DataFrame:
    """Events that change nothing, with the reason."""
    return sequenced.where(~F.col("_is_base") & F.col("_skip").isNotNull())
