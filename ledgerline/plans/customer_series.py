"""Jobs over the monthly customer extracts and the versioned customer table.

Every job here reads ``customer_extracts`` and ``load_schedule`` from a data
folder.  Jobs that ask about the table's past first bring a versioned table up
to date with the schedule (a resumable load, a no-op when already complete)
and then query its change log and journal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.columns import (
    CUSTOMER_COLUMNS,
    CUSTOMER_KEY,
    CUSTOMER_OUTPUT_COLUMNS,
    DELETE,
    FEED_DELETE,
    FEED_INSERT,
    INSERT,
    OPEN_ENDED_DATE,
    UPDATE,
    customer_schema,
    values_differ,
)
from ledgerline.functions.ranking import sorted_rank
from ledgerline.operators.diff import diff, key_violations
from ledgerline.sources.extracts import customer_extract_rows, schedule_labels, table_state
from ledgerline.table.storage import scratch_path, small_frame
from ledgerline.table.versioned import JournalState, LoadResult, TableError, VersionedTable

KEYS = [CUSTOMER_KEY]
PAYLOAD = [c for c in CUSTOMER_COLUMNS if c != CUSTOMER_KEY]

LOAD_REPORT_SCHEMA = (
    "extract_label string, accepted boolean, version bigint, rows bigint, "
    "inserted bigint, updated bigint, deleted bigint"
)


# ----------------------------------------------------------------- the table
def customer_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, customer_schema(), KEYS)


def load_customer_series(
    spark: SparkSession, data_dir: str, table_path: str, tag: bool = True, labels: list[str] | None = None
) -> tuple[VersionedTable, list[LoadResult]]:
    """Bring the table at ``table_path`` up to date with the enabled schedule."""
    rows = customer_extract_rows(spark, data_dir)
    labels = schedule_labels(spark, data_dir) if labels is None else labels
    table = customer_table(spark, table_path)
    return table, table.load_series(rows, labels, tag=tag)


def series_table(spark: SparkSession, data_dir: str, tag: bool = True) -> VersionedTable:
    """The versioned customer table for ``data_dir``, kept under the checkpoint dir.

    The same data maps to the same table folder, so the first job of a session
    builds it and later jobs only read it.  When a delivery or the schedule
    changes, a new table is built from the start.  To keep one table across
    sessions, load it at a path of your own with ``load_customer_series``.
    """
    kind = "customer-series" if tag else "customer-series-untagged"
    path = scratch_path(spark, kind, data_dir, table_state(spark, data_dir, "customer_extracts", "load_schedule"))
    table, _ = load_customer_series(spark, data_dir, path, tag=tag)
    return table


def load_report(spark: SparkSession, results: list[LoadResult]) -> DataFrame:
    rows = [
        (r.label, r.accepted, r.version, r.rows, r.inserted, r.updated, r.deleted) for r in results
    ]
    return small_frame(spark, rows, StructType.fromDDL(LOAD_REPORT_SCHEMA))


def load_extract_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scheduled extracts in order into a new, empty versioned table.

    One row per enabled label: accepted or not, its version, the rows after
    the load and the keys inserted, updated and deleted.
    """
    path = scratch_path(spark, "customer-series-run", fresh=True)
    _, results = load_customer_series(spark, data_dir, path)
    return load_report(spark, results)


def restart_extract_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first half of the schedule, stop, resume the rest, then re-run it all.

    The resumed run skips labels the journal already records; the final
    re-run adds no version and no tag.  The report equals one uninterrupted run.
    """
    labels = schedule_labels(spark, data_dir)
    path = scratch_path(spark, "customer-series-restart", fresh=True)
    load_customer_series(spark, data_dir, path, labels=labels[: len(labels) // 2])
    load_customer_series(spark, data_dir, path, labels=labels)
    table, results = load_customer_series(spark, data_dir, path, labels=labels)
    return load_report(spark, results)


def load_extracts_single_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-merge-per-extract load, tagged by position afterwards.

    Each accepted extract is merged against the full extract in one write
    (one version each); after all loads the i-th version gets the i-th
    accepted label.  Output: tag, seq (from 0), snapshot_id, rows.
    """
    rows = customer_extract_rows(spark, data_dir)
    labels = schedule_labels(spark, data_dir)
    table = customer_table(spark, scratch_path(spark, "customer-single-merge", fresh=True))
    results = []
    for label in labels:
        results.extend(table.load_series(rows, [label], tag=False))
    accepted = [r for r in results if r.accepted]
    pairs = table.backfill_tags([r.label for r in accepted])
    totals = {r.version: r.rows for r in accepted}
    return spark.createDataFrame(
        [(tag, seq, v, totals[v]) for seq, v, tag in pairs],
        "tag string, seq int, snapshot_id bigint, rows bigint",
    )


# ------------------------------------------------------------------- helpers
def _label_of_version(journal: JournalState) -> F.Column:
    pairs = [(v, c["label"]) for v, c in sorted(journal.commits.items())]
    if not pairs:
        return F.lit(None).cast("string")
    return F.element_at(
        F.create_map(*[x for v, label in pairs for x in (F.lit(v).cast("bigint"), F.lit(label))]),
        F.col("_version"),
    )


def change_pairs(table: VersionedTable, journal: JournalState, after: int | None = None) -> DataFrame:
    """One row per (key, version) change: ``_version``, ``cdc``, ``old`` and ``new`` images.

    ``old`` is NULL for inserts and ``new`` NULL for deletes.  A partial
    aggregation on (key, version); each group holds at most two images.
    """
    log = table.log(after=after, journal=journal)
    image = F.struct(*CUSTOMER_COLUMNS)
    return log.groupBy(*KEYS, "_version").agg(
        F.max("_cdc").alias("cdc"),
        F.first(F.when(F.col("_change_type") == FEED_DELETE, image), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("_change_type") == FEED_INSERT, image), ignorenulls=True).alias("new"),
    )


def _report_order() -> list:
    return [F.col("last_name").asc_nulls_first(), F.col(CUSTOMER_KEY).asc_nulls_first()]


# ------------------------------------------------------------ change reports
def extract_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change set each accepted load applied, ranked by last name within the label.

    D rows carry only the key, so they rank first (NULLs first).
    """
    table = series_table(spark, data_dir)
    journal = table.journal()
    log = table.log(journal=journal).where(
        (F.col("_change_type") == FEED_INSERT) | (F.col("_cdc") == DELETE)
    )
    is_delete = F.col("_cdc") == DELETE
    rows = log.select(
        _label_of_version(journal).alias("extract_label"),
        F.col(CUSTOMER_KEY),
        *[F.when(~is_delete, F.col(c)).alias(c) for c in PAYLOAD],
        F.col("_cdc").alias("cdc"),
    )
    ranked = sorted_rank(rows, _report_order(), partition_by=["extract_label"], name="report_rank")
    return ranked.select("extract_label", *CUSTOMER_OUTPUT_COLUMNS, "cdc", "report_rank")


def current_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current table after all scheduled loads with a last-name ``sort_rank``."""
    table = series_table(spark, data_dir)
    ranked = sorted_rank(table.read(), _report_order(), name="sort_rank")
    return ranked.select(*CUSTOMER_OUTPUT_COLUMNS, "sort_rank")


def null_only_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates whose only differences are to or from NULL.

    These are the updates a plain ``<>`` comparison misses.  One row per
    (label, key) with the differing columns, how many became NULL and how
    many were NULL before.
    """
    table = series_table(spark, data_dir)
    journal = table.journal()
    pairs = change_pairs(table, journal, after=1).where(F.col("cdc") == UPDATE)
    cols = sorted(PAYLOAD)
    differs = {c: values_differ(F.col(f"old.{c}"), F.col(f"new.{c}")) for c in cols}
    both_set = {c: F.col(f"old.{c}").isNotNull() & F.col(f"new.{c}").isNotNull() for c in cols}
    real_change = F.lit(False)
    for c in cols:
        real_change = real_change | (differs[c] & both_set[c])
    return pairs.where(~real_change).select(
        _label_of_version(journal).alias("extract_label"),
        F.col(CUSTOMER_KEY),
        F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in cols])).alias("changed_columns"),
        sum(
            [F.when(differs[c] & F.col(f"new.{c}").isNull(), 1).otherwise(0) for c in cols], F.lit(0)
        ).cast("int").alias("to_null"),
        sum(
            [F.when(differs[c] & F.col(f"old.{c}").isNull(), 1).otherwise(0) for c in cols], F.lit(0)
        ).cast("int").alias("from_null"),
    )


def _nfc(col: F.Column) -> F.Column:
    from ledgerline.functions.text import nfc

    return nfc(col)


def column_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted load after the first and per attribute: how many updated keys changed it.

    Also counts the changes that are only letter case or surrounding white
    space, and those that are only a different Unicode normalisation form.
    Every (label, column) pair appears, with zero counts where nothing changed.
    """
    table = series_table(spark, data_dir)
    journal = table.journal()
    pairs = change_pairs(table, journal, after=1).where(F.col("cdc") == UPDATE)
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"old.{c}").alias("a"),
                F.col(f"new.{c}").alias("b"),
            )
            for c in PAYLOAD
        ]
    )
    exploded = pairs.select("_version", F.inline(per_column)).where(values_differ(F.col("a"), F.col("b")))

    def squash(x: F.Column) -> F.Column:
        return F.lower(F.regexp_replace(x, r"^\s+|\s+$", ""))

    counts = exploded.groupBy("_version", "column_name").agg(
        F.count(F.lit(1)).alias("updated_keys"),
        F.count_if(squash(F.col("a")) == squash(F.col("b"))).alias("whitespace_or_case_only"),
        F.count_if(_nfc(F.col("a")) == _nfc(F.col("b"))).alias("unicode_form_only"),
    )
    # Every (version, column) pair: versions come from the journal, a few rows.
    grid = spark.createDataFrame(
        [(v, journal.commits[v]["label"], c) for v in sorted(journal.commits) if v > 1 for c in PAYLOAD],
        "_version bigint, extract_label string, column_name string",
    )
    return grid.join(counts, ["_version", "column_name"], "left").select(
        "extract_label",
        "column_name",
        F.coalesce("updated_keys", F.lit(0)).cast("bigint").alias("updated_keys"),
        F.coalesce("whitespace_or_case_only", F.lit(0)).cast("bigint").alias("whitespace_or_case_only"),
        F.coalesce("unicode_form_only", F.lit(0)).cast("bigint").alias("unicode_form_only"),
    )


# ------------------------------------------------------------------ metadata
def version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions oldest first, each with its parent."""
    table = series_table(spark, data_dir)
    return table.history().select("snapshot_id", "parent_id", "is_current_ancestor", "made_current_at")


def version_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and latest version and their tags (latest by version number)."""
    table = series_table(spark, data_dir)
    journal = table.journal()
    tag_of = {}
    for name in journal.tag_order:
        tag_of.setdefault(journal.tags[name], name)
    first = min(journal.commits) if journal.commits else None
    last = max(journal.commits) if journal.commits else None
    return spark.createDataFrame(
        [(first, tag_of.get(first), last, tag_of.get(last))],
        "first_version bigint, first_tag string, last_version bigint, last_tag string",
    )


def version_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per version: operation and rows added, removed and in total."""
    table = series_table(spark, data_dir)
    return table.snapshots().select(
        "snapshot_id", "parent_id", "operation", "added_records", "deleted_records", "total_records", "committed_at"
    )


def create_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tag list after the loads; re-tagging the latest version with its own tag is a no-op."""
    table = series_table(spark, data_dir)
    journal = table.journal()
    if journal.tag_order:
        latest_tag = journal.tag_order[-1]
        table.create_tag(latest_tag, journal.tags[latest_tag])
    return table.tags()


def backfill_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag untagged versions, oldest first, with the accepted labels in load order."""
    table = series_table(spark, data_dir, tag=False)
    journal = table.journal()
    labels = [journal.commits[v]["label"] for v in sorted(journal.commits)]
    pairs = table.backfill_tags(labels)
    return spark.createDataFrame(pairs, "seq int, snapshot_id bigint, tag string")


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits and tag creations in order with the latest version at each."""
    table = series_table(spark, data_dir)
    return table.audit_log()


def data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parquet files behind the current table with record counts, sizes and bounds."""
    table = series_table(spark, data_dir)
    return table.files()


# --------------------------------------------------------------- time travel
def read_as_of_tag(spark: SparkSession, data_dir: str, tag: str = "2023_07_01") -> DataFrame:
    """The table as it stood at ``tag``, with a last-name ``sort_rank``."""
    table = series_table(spark, data_dir)
    ranked = sorted_rank(table.read(str(tag)), _report_order(), name="sort_rank")
    return ranked.select(*CUSTOMER_OUTPUT_COLUMNS, "sort_rank")


def read_as_of_version(spark: SparkSession, data_dir: str, version: int | str = 5) -> DataFrame:
    """The table as it stood after version ``version``.

    An int is a version number; a text argument is always read as a tag name,
    never converted to a number.  Unknown versions and tags are errors.
    """
    table = series_table(spark, data_dir)
    return table.read(version).select(*CUSTOMER_OUTPUT_COLUMNS)


def read_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state at every tag in one pass: one row per tag and customer."""
    table = series_table(spark, data_dir)
    return table.states_at_tags().select("tag", "snapshot_id", *CUSTOMER_OUTPUT_COLUMNS)


def change_feed(table: VersionedTable) -> DataFrame:
    """Every row image that a version inserts or removes; an update removes the old row and inserts the new."""
    return table.changes().select(*CUSTOMER_OUTPUT_COLUMNS, "_change_type", "_change_ordinal", "_commit_snapshot_id")


def table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full change feed: an update is a DELETE of the old row plus an INSERT of the new."""
    return change_feed(series_table(spark, data_dir))


def change_feed_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every updated value of the history: which customer, version and column, the old and the new value.

    For audits that ask who changed what.  Values are compared as text, exactly;
    a change to or from null has a null on that side.  Inserted and deleted
    customers have no row, and a change and its reversal have one each.
    """
    table = series_table(spark, data_dir)
    journal = table.journal()
    updates = change_pairs(table, journal, after=1).where(F.col("cdc") == UPDATE)
    values = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in PAYLOAD]
    )
    changed = F.filter(values, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))
    tags = spark.createDataFrame([(v, t) for t, v in journal.tags.items()], "_version bigint, tag string")
    return updates.select(CUSTOMER_KEY, "_version", F.inline(changed)).join(tags, "_version", "left").select(
        CUSTOMER_KEY, F.col("_version").alias("_commit_snapshot_id"), "tag", "column_name", "old_value", "new_value"
    )


def changelog_between(
    spark: SparkSession,
    data_dir: str,
    start_tag: str | None = None,
    end_tag: str | None = None,
    view_name: str = "customer_changes",
) -> DataFrame:
    """Feed rows of versions after ``start_tag`` up to ``end_tag``, registered as a temp view.

    A change and its reversal both appear.  Defaults: first and last tag.
    """
    table = series_table(spark, data_dir)
    journal = table.journal()
    if not journal.tag_order:
        raise TableError("the table has no tags")
    by_version = sorted(journal.tags.items(), key=lambda kv: kv[1])
    start_tag = start_tag or by_version[0][0]
    end_tag = end_tag or by_version[-1][0]
    s, e = table.resolve(str(start_tag), journal), table.resolve(str(end_tag), journal)
    if s > e:
        raise TableError(f"start tag {start_tag!r} (version {s}) is after end tag {end_tag!r} (version {e})")
    feed = table.changes(start=s, end=e).select(
        *CUSTOMER_OUTPUT_COLUMNS, "_change_type", "_change_ordinal", "_commit_snapshot_id"
    )
    feed.createOrReplaceTempView(view_name)
    return spark.table(view_name)


def net_changes_between_tags(
    spark: SparkSession, data_dir: str, from_tag: str | None = None, to_tag: str | None = None
) -> DataFrame:
    """Net change set between the table at two tags; a change and its reversal cancel out."""
    table = series_table(spark, data_dir)
    journal = table.journal()
    if not journal.tags:
        raise TableError("the table has no tags")
    by_version = sorted(journal.tags.items(), key=lambda kv: kv[1])
    from_tag = from_tag or by_version[0][0]
    to_tag = to_tag or by_version[-1][0]
    a, b = table.resolve(str(from_tag), journal), table.resolve(str(to_tag), journal)
    old = table.state_at(a, journal).select(*CUSTOMER_OUTPUT_COLUMNS)
    new = table.state_at(b, journal).select(*CUSTOMER_OUTPUT_COLUMNS)
    return diff(old, new, KEYS)


def bitemporal_as_of(
    spark: SparkSession, data_dir: str, tag: str = "2024_03_01", business_date: str = "2024-03-15"
) -> DataFrame:
    """Customers valid on ``business_date`` in the table as it stood at ``tag``.

    Rows whose validity dates are missing or not real ``yyyy-MM-dd`` dates
    are left out; ``9999-12-31`` is open-ended.
    """
    table = series_table(spark, data_dir)
    state = table.read(str(tag))
    day = F.lit(business_date).cast("date")

    def as_date(c: str) -> F.Column:
        text = F.col(c)
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))

    valid_from, valid_to = as_date("valid_from_date"), as_date("valid_to_date")
    return state.where(valid_from.isNotNull() & valid_to.isNotNull() & (valid_from <= day) & (day <= valid_to)).select(
        *CUSTOMER_OUTPUT_COLUMNS
    )


def checkpoint_and_replay(spark: SparkSession, data_dir: str, tag: str = "2024_03_01") -> DataFrame:
    """Save the state at ``tag`` as a table, then replay only the later feed onto it.

    The result equals the latest table.  Replaying is one shuffle by key:
    the saved rows and the later feed rows are ordered per key by version and
    the newest image wins, an ``INSERT`` keeping the key and a ``DELETE``
    dropping it.
    """
    table = series_table(spark, data_dir)
    journal = table.journal()
    version = table.resolve(str(tag), journal)
    saved_path = scratch_path(spark, "customer-checkpoint", fresh=True)
    table.state_at(version, journal).write.parquet(saved_path)
    saved = spark.read.schema(customer_schema()).parquet(saved_path)
    later = table.log(after=version, journal=journal)
    images = saved.select(
        *CUSTOMER_COLUMNS,
        F.lit(FEED_INSERT).alias("_change_type"),
        F.lit(version).cast("bigint").alias("_version"),
    ).unionByName(later.select(*CUSTOMER_COLUMNS, "_change_type", "_version"))
    newest = Window.partitionBy(*KEYS).orderBy(F.col("_version").desc(), F.col("_change_type").desc())
    return (
        images.withColumn("_rn", F.row_number().over(newest))
        .where((F.col("_rn") == 1) & (F.col("_change_type") == FEED_INSERT))
        .select(*CUSTOMER_OUTPUT_COLUMNS)
    )


def tag_state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tag and country: rows, open-ended validity, NULL names and streets, entities."""
    table = series_table(spark, data_dir)
    states = table.states_at_tags()
    return states.groupBy("tag", "country_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("valid_to_date") == F.lit(OPEN_ENDED_DATE)).cast("bigint").alias("open_ended"),
        F.count_if(F.col("first_name").isNull()).cast("bigint").alias("null_first_name"),
        F.count_if(F.col("street").isNull()).cast("bigint").alias("null_street"),
        F.countDistinct("entity_id").cast("bigint").alias("entities"),
    )


# ------------------------------------------------------------ key histories
def row_image_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row image of each key with the versions from which and until which it was current."""
    table = series_table(spark, data_dir)
    return table.image_lifetimes().select(
        *CUSTOMER_OUTPUT_COLUMNS,
        "from_version",
        "to_version",
        F.col("to_version").isNull().alias("is_current"),
    )


def key_change_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: first and last version present, inserts, updates, deletes, present now."""
    table = series_table(spark, data_dir)
    journal = table.journal()
    last = journal.last_version
    log = table.log(journal=journal)
    w = Window.partitionBy(*KEYS).orderBy("_version", "_change_type")
    lives = log.withColumn("_next", F.lead("_version").over(w))
    is_image = F.col("_change_type") == FEED_INSERT
    until = F.coalesce(F.col("_next") - 1, F.lit(last).cast("bigint"))
    return lives.groupBy(*KEYS).agg(
        F.min(F.when(is_image, F.col("_version"))).alias("first_version"),
        F.max(F.when(is_image, until)).alias("last_version"),
        F.count_if(is_image & (F.col("_cdc") == INSERT)).cast("int").alias("inserts"),
        F.count_if(is_image & (F.col("_cdc") == UPDATE)).cast("int").alias("updates"),
        F.count_if(F.col("_cdc") == DELETE).cast("int").alias("deletes"),
        F.max(is_image & F.col("_next").isNull()).alias("present_now"),
    )


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates undone by the next version: the row returned exactly to its earlier value."""
    table = series_table(spark, data_dir)
    journal = table.journal()
    pairs = change_pairs(table, journal).where(F.col("cdc") == UPDATE)
    w = Window.partitionBy(*KEYS).orderBy("_version")
    seq = pairs.select(
        *KEYS,
        "_version",
        "old",
        "new",
        F.lag("_version").over(w).alias("_pv"),
        F.lag("old").over(w).alias("_pold"),
    )
    back = seq.where(F.col("_pv") == F.col("_version") - 1)
    same = F.lit(True)
    for c in PAYLOAD:
        same = same & ~values_differ(F.col(f"new.{c}"), F.col(f"_pold.{c}"))
    changed_cols = F.array_compact(
        F.array(*[F.when(values_differ(F.col(f"_pold.{c}"), F.col(f"old.{c}")), F.lit(c)) for c in sorted(PAYLOAD)])
    )
    return back.where(same).select(
        *KEYS,
        F.col("_pv").alias("changed_version"),
        F.col("_version").alias("reverted_version"),
        changed_cols.alias("changed_columns"),
    )


def deleted_then_reinserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers deleted and later back under the same key, and whether they came back unchanged."""
    table = series_table(spark, data_dir)
    journal = table.journal()
    pairs = change_pairs(table, journal)
    w = Window.partitionBy(*KEYS).orderBy("_version")
    seq = pairs.select(
        *KEYS,
        "_version",
        "cdc",
        "old",
        F.lead("_version").over(w).alias("_nv"),
        F.lead("cdc").over(w).alias("_ncdc"),
        F.lead("new").over(w).alias("_nnew"),
    )
    same = F.lit(True)
    for c in PAYLOAD:
        same = same & ~values_differ(F.col(f"old.{c}"), F.col(f"_nnew.{c}"))
    return seq.where((F.col("cdc") == DELETE) & (F.col("_ncdc") == INSERT)).select(
        *KEYS,
        F.col("_version").alias("deleted_version"),
        F.col("_nv").alias("reinserted_version"),
        (F.col("_nv") - F.col("_version")).cast("int").alias("gap_versions"),
        same.alias("same_row"),
    )


def changes_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted, updated and deleted customers per entity and version (version 2 on).

    The groupBy combines map-side, so an entity holding a large share of the
    customers does not end up in a single task.
    """
    table = series_table(spark, data_dir)
    journal = table.journal()
    pairs = change_pairs(table, journal, after=1)
    entity = F.when(F.col("cdc") == DELETE, F.col("old.entity_id")).otherwise(F.col("new.entity_id"))
    moved = (F.col("cdc") == UPDATE) & values_differ(F.col("old.entity_id"), F.col("new.entity_id"))
    return (
        pairs.select(F.col("_version").alias("version"), entity.alias("entity_id"), "cdc", moved.alias("_moved"))
        .groupBy("version", "entity_id")
        .agg(
            F.count_if(F.col("cdc") == INSERT).cast("bigint").alias("inserted"),
            F.count_if(F.col("cdc") == UPDATE).cast("bigint").alias("updated"),
            F.count_if(F.col("cdc") == DELETE).cast("bigint").alias("deleted"),
            F.count_if("_moved").cast("bigint").alias("moved_in"),
        )
    )


def top_changed_keys(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` customers with the most changed versions (version 2 on).

    Counting is a partial aggregation by key; the top ``n`` is a
    ``TakeOrderedAndProject`` (per-partition top-n, then a merge of n rows
    per partition), so no full sort is needed.
    """
    table = series_table(spark, data_dir)
    journal = table.journal()
    log = table.log(after=1, journal=journal)
    one_per_change = (F.col("_change_type") == FEED_INSERT) | (F.col("_cdc") == DELETE)
    counts = log.where(one_per_change).groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("changes"), F.max("_version").alias("last_changed_version")
    )
    top = counts.orderBy(F.col("changes").desc(), F.col(CUSTOMER_KEY).asc()).limit(n)
    # ``top`` has at most n rows, so numbering it in one partition is bounded.
    w = Window.orderBy(F.col("changes").desc(), F.col(CUSTOMER_KEY).asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(CUSTOMER_KEY),
        F.col("changes").cast("bigint"),
        F.col("last_changed_version").cast("bigint"),
    )


# ------------------------------------------------------------ extract checks
def extract_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: rows without a key and keys with conflicting rows."""
    rows = customer_extract_rows(spark, data_dir).select("extract_label", *CUSTOMER_COLUMNS)
    return key_violations(rows, KEYS, group_by=["extract_label"]).select(
        "extract_label", "violation", CUSTOMER_KEY, "row_count", "distinct_rows"
    )


def load_with_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scheduled extracts, and list each line that made one unloadable.

    With file and line number the sender can find and fix it.  A line without a
    customer number is a ``null_key``; all lines of a number whose lines differ
    within one label are ``conflicting_key``.  The list is written as a table of
    its own under the session's checkpoint folder.
    """
    table = series_table(spark, data_dir)
    rejected = table.journal().rejects
    lines = customer_extract_rows(spark, data_dir).where(F.col("extract_label").isin(list(rejected)))
    conflicts = table.conflicting_keys(lines)
    missing = lines.where(F.col(CUSTOMER_KEY).isNull()).withColumn("problem", F.lit("null_key"))
    differing = lines.join(conflicts, ["extract_label", CUSTOMER_KEY], "left_semi").withColumn("problem", F.lit("conflicting_key"))
    others = [c for c in CUSTOMER_COLUMNS if c != CUSTOMER_KEY]
    path = scratch_path(spark, "customer-quarantine", fresh=True)
    missing.unionByName(differing).select(
        "extract_label", "source_file", "line_no", "problem", CUSTOMER_KEY, *others
    ).write.parquet(path)
    return spark.read.parquet(path)
