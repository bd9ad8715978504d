"""Retention: customers who left long ago disappear from the stored history, and old versions expire."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import CUSTOMER_KEY, FEED_DELETE
from ledgerline.plans.customer_series import change_feed, series_table
from ledgerline.table.storage import ensure_checkpoint_dir, scratch_path
from ledgerline.table.versioned import JournalState, TableError, VersionedTable


def departures(table: VersionedTable, versions_since: int) -> DataFrame:
    """Keys that are absent now and were last deleted ``versions_since`` or more versions ago.

    Adds ``deleted_version``; ``versions_present``, how many versions held the key;
    and ``images_removed``, its rows in the change feed.  One partial aggregation by
    key over the change log.  Within a version, the insert of an updated row is newer
    than the delete.
    """
    journal = table.journal()
    is_delete = F.col("_change_type") == FEED_DELETE
    per_key = table.log(journal=journal).groupBy(*table.keys).agg(
        F.max(F.col("_version") * 2 + (~is_delete).cast("int")).alias("newest"),
        # An image that ends at one version began at an earlier one.
        F.sum(F.when(is_delete, F.col("_version")).otherwise(-F.col("_version"))).alias("versions_present"),
        F.count("*").alias("images_removed"),
    )
    gone = (F.col("newest") % 2 == 0) & (F.col("newest") / 2 <= journal.last_version - versions_since)
    return per_key.where(gone).select(*table.keys, (F.col("newest") / 2).cast("long").alias("deleted_version"), "versions_present", "images_removed")


def departed_keys(table: VersionedTable, versions_since: int) -> DataFrame:
    """The keys of ``departures`` alone."""
    return departures(table, versions_since).select(*table.keys)


def erase_departed_customers(spark: SparkSession, data_dir: str, versions_since: int = 6) -> DataFrame:
    """The change feed that is left once long-departed customers are gone from every version.

    The history is written anew without them, with the same versions and tags.
    """
    table = series_table(spark, data_dir)
    copy = table.copy_without(scratch_path(spark, "customer-retention", fresh=True), departed_keys(table, versions_since))
    return change_feed(copy)


def erasure_report(table: VersionedTable, path: str, versions_since: int) -> DataFrame:
    """Write ``table`` to ``path`` without long-departed keys, and list the old files that still hold them.

    One row per erased key: the columns of ``departures`` and ``remaining_files``.
    No file is deleted; once the owner of the table has deleted those listed, no
    file holds an erased key.  Fails if a file of the new table does.
    """
    ensure_checkpoint_dir(table.spark)
    erased = departures(table, versions_since).checkpoint()
    copy = table.copy_without(path, erased)
    if not copy.stored_keys().join(erased, table.keys, "left_semi").isEmpty():
        raise TableError(f"the table at {path} still holds erased keys")
    holding = table.stored_keys().join(erased.select(*table.keys), table.keys, "left_semi")
    files = holding.groupBy(*table.keys).agg(F.array_sort(F.collect_set("file_path")).alias("remaining_files"))
    listed = F.coalesce("remaining_files", F.array().cast("array<string>")).alias("remaining_files")
    return erased.join(files, table.keys, "left").select(*erased.columns, listed)


def finish_erasure(spark: SparkSession, data_dir: str, versions_since: int = 6) -> DataFrame:
    """What was removed of each erased customer, and the files of the former table that are left to delete."""
    path = scratch_path(spark, "customer-erasure", fresh=True)
    return erasure_report(series_table(spark, data_dir), path, versions_since).select(
        CUSTOMER_KEY, "deleted_version", "versions_present", "images_removed", "remaining_files"
    )


def _quarter(tag: str | None) -> tuple[int, int] | None:
    """Year and quarter of a tag ``yyyy_MM_dd``; None for other tags."""
    try:
        day = dt.datetime.strptime(tag or "", "%Y_%m_%d")
    except ValueError:
        return None
    return (day.year, (day.month - 1) // 3) if day.strftime("%Y_%m_%d") == tag else None


def versions_to_keep(journal: JournalState, newest: int) -> list[int]:
    """The ``newest`` highest versions, the last one of each quarter, and those whose tag is no date."""
    tags: dict[int, list[str | None]] = {v: [] for v in journal.commits}
    for tag, version in journal.tags.items():
        tags[version].append(tag)
    kept = set(sorted(tags)[-newest:] if newest > 0 else ())
    last: dict[tuple[int, int], int] = {}
    for version in sorted(tags):
        for quarter in map(_quarter, tags[version] or [None]):
            if quarter is None:
                kept.add(version)
            else:
                last[quarter] = version
    return sorted(kept | set(last.values()))


def thin_version_history(spark: SparkSession, data_dir: str, newest: int = 3) -> DataFrame:
    """The change feed of a history that keeps the newest versions and the last one of each quarter.

    Versions keep their numbers; each gives what differs from the kept one before it.
    """
    table = series_table(spark, data_dir)
    thinned = table.copy_with(scratch_path(spark, "customer-thinned", fresh=True), versions_to_keep(table.journal(), newest))
    return change_feed(thinned)
