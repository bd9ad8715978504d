"""Past months put right: corrected deliveries take their place, and wrong counts are explained."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import CUSTOMER_COLUMNS, CUSTOMER_KEY, any_null, array_literal, positions
from ledgerline.plans.customer_series import series_table
from ledgerline.sources.extracts import customer_extract_rows, schedule_labels
from ledgerline.table.storage import scratch_path
from ledgerline.table.versioned import VersionedTable


def first_line_of_each_key(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The row of each key on its first line, by ``source_file`` and ``line_no``, for every ``extract_label``.

    Rows without a key go.  One partial aggregation by label and key.
    """
    payload = [c for c in columns if c not in keys]
    first = F.min_by(F.struct(*payload), F.struct("source_file", "line_no")).alias("row")
    return rows.where(~any_null(keys)).groupBy("extract_label", *keys).agg(first).select("extract_label", *keys, "row.*")


def backfill_rejected_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put corrected deliveries of the extracts that were rejected into the loaded history.

    The correction leaves out rows without a customer number, and of a customer with
    differing rows all but the first.  The former table stays; the new one has a
    version and a tag for every enabled label, as if all had come right and on time.
    """
    loaded, labels = series_table(spark, data_dir), schedule_labels(spark, data_dir)
    old = loaded.journal()
    rejected = [x for x in labels if x in old.rejects]
    delivered = customer_extract_rows(spark, data_dir).where(F.col("extract_label").isin(rejected))
    corrected = first_line_of_each_key(delivered, [CUSTOMER_KEY], CUSTOMER_COLUMNS)
    results = loaded.copy_with_extracts(scratch_path(spark, "customer-backfill", fresh=True), corrected, labels).report(labels)
    before = {c["label"]: v for v, c in old.commits.items()}
    report = [(r.label, r.label in rejected, before.get(r.label), r.version, r.rows, r.inserted, r.updated, r.deleted) for r in results]
    return spark.createDataFrame(
        report,
        "extract_label string, backfilled boolean, old_version bigint, version bigint, rows bigint, inserted bigint, updated bigint, deleted bigint",
    )


def _date_of(tag: str) -> str | None:
    """The date of a tag ``yyyy_MM_dd`` as ``yyyy-MM-dd``; None for other tags."""
    day = tag.replace("_", "-")
    try:
        return day if dt.date.fromisoformat(day).isoformat() == day and "-" not in tag else None
    except ValueError:
        return None


def count_corrections(table: VersionedTable) -> DataFrame:
    """Who was wrongly left out of, or wrongly in, the count of customers valid on the date of each tag.

    A report of a tag counted the rows that the table held then and that were valid
    on the tag's date.  What is known now is each key's last row: it tells whether a
    key held then or later was valid.  One row per tag and key where the two differ:
    ``correction`` is ``add`` or ``remove``, and the other columns are those of the
    last row.  Tags without a date have no report.
    """
    journal = table.journal()
    dated = sorted((v, tag, _date_of(tag)) for tag, v in journal.tags.items() if _date_of(tag))
    tags = array_literal([{"tag": tag, "day": day} for _, tag, day in dated], "array<struct<tag:string,day:string>>")
    place = positions([v for v, *_ in dated], journal.last_version)

    def is_date(name: Column) -> Column:
        return name.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & name.try_cast("date").isNotNull()

    def valid(among: Column, start: Column, end: Column) -> Column:
        """The tags on whose date a row with these bounds is valid."""
        found = F.transform(F.filter(among, lambda x: x["day"].between(start, end)), lambda x: x["tag"])
        return F.when(is_date(start) & is_date(end), found).otherwise(F.array().cast("array<string>"))

    first = place(F.col("from_version"))
    shown = F.slice(tags, first + 1, place(F.col("to_version")) - first)
    counted = valid(shown, F.col("valid_from_date"), F.col("valid_to_date"))
    per_key = table.image_lifetimes(journal).groupBy(*table.keys).agg(
        F.max_by(F.struct("entity_id", "valid_from_date", "valid_to_date"), "from_version").alias("row"),
        F.max(place(F.col("to_version"))).alias("until"),
        F.flatten(F.collect_list(counted)).alias("counted"),
    )
    right = valid(F.slice(tags, F.lit(1), F.col("until")), F.col("row.valid_from_date"), F.col("row.valid_to_date"))

    def marked(among: Column, correction: str) -> Column:
        return F.transform(among, lambda x: F.struct(x.alias("tag"), F.lit(correction).alias("correction")))

    both = per_key.withColumn("right", right)
    wrong = F.concat(marked(F.array_except("right", "counted"), "add"), marked(F.array_except("counted", "right"), "remove"))
    return both.select(*table.keys, "row", F.inline(wrong)).select("tag", *table.keys, "correction", "row.*")


def restate_past_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customers to add to or take out of past monthly counts, as their validity was known only later."""
    return count_corrections(series_table(spark, data_dir))
