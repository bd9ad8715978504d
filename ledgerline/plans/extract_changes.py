"""Jobs that compare or merge two full customer extracts.

Both extracts are read from ``customer_extracts`` by label, de-duplicated,
and checked: a NULL key or a key with conflicting rows fails the job.  The
change set between them is the input of the merge operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import CUSTOMER_COLUMNS, CUSTOMER_KEY, CUSTOMER_OUTPUT_COLUMNS
from ledgerline.operators import merge as M
from ledgerline.operators.diff import checked_extract, diff
from ledgerline.sources.extracts import customer_extract_rows, extract_of

KEYS = [CUSTOMER_KEY]
OLD_LABEL = "2024_05_01"
NEW_LABEL = "2024_06_01"


def checked_customer_extract(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    rows = customer_extract_rows(spark, data_dir)
    return checked_extract(extract_of(rows, label, CUSTOMER_COLUMNS), KEYS)


def _pair(spark: SparkSession, data_dir: str, old_label: str, new_label: str) -> tuple[DataFrame, DataFrame]:
    return (
        checked_customer_extract(spark, data_dir, old_label),
        checked_customer_extract(spark, data_dir, new_label),
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, old_label: str = OLD_LABEL, new_label: str = NEW_LABEL
) -> DataFrame:
    """Customers inserted, updated or deleted between two extracts; NULL equals NULL."""
    old, new = _pair(spark, data_dir, old_label, new_label)
    return diff(old, new, KEYS).select(*CUSTOMER_OUTPUT_COLUMNS, "cdc")


def snapshot_diff_legacy_nulls(
    spark: SparkSession, data_dir: str, old_label: str = OLD_LABEL, new_label: str = NEW_LABEL
) -> DataFrame:
    """The diff with SQL ``<>``: a change only to or from NULL goes unseen."""
    old, new = _pair(spark, data_dir, old_label, new_label)
    return diff(old, new, KEYS, null_safe=False).select(*CUSTOMER_OUTPUT_COLUMNS, "cdc")


def _target_and_changes(spark, data_dir, old_label, new_label) -> tuple[DataFrame, DataFrame]:
    old, new = _pair(spark, data_dir, old_label, new_label)
    return old, diff(old, new, KEYS)


def merge_update(spark: SparkSession, data_dir: str, old_label: str = OLD_LABEL, new_label: str = NEW_LABEL) -> DataFrame:
    """Extract A with the rows of keys that have an update change replaced."""
    target, changes = _target_and_changes(spark, data_dir, old_label, new_label)
    return M.merge_update(target, changes, KEYS).select(*CUSTOMER_OUTPUT_COLUMNS)


def merge_insert(spark: SparkSession, data_dir: str, old_label: str = OLD_LABEL, new_label: str = NEW_LABEL) -> DataFrame:
    """Extract A plus the inserted customers of the change set."""
    target, changes = _target_and_changes(spark, data_dir, old_label, new_label)
    return M.merge_insert(target, changes, KEYS).select(*CUSTOMER_OUTPUT_COLUMNS)


def merge_upsert(spark: SparkSession, data_dir: str, old_label: str = OLD_LABEL, new_label: str = NEW_LABEL) -> DataFrame:
    """Extract A with updates and inserts applied in one merge; deletes left alone."""
    target, changes = _target_and_changes(spark, data_dir, old_label, new_label)
    return M.merge_upsert(target, changes, KEYS).select(*CUSTOMER_OUTPUT_COLUMNS)


def merge_delete_by_source(
    spark: SparkSession, data_dir: str, old_label: str = OLD_LABEL, new_label: str = NEW_LABEL
) -> DataFrame:
    """Rows of extract A whose key is still in extract B."""
    old, new = _pair(spark, data_dir, old_label, new_label)
    return M.merge_delete_by_source(old, new, KEYS).select(*CUSTOMER_OUTPUT_COLUMNS)


def delete_where_exists(
    spark: SparkSession, data_dir: str, old_label: str = OLD_LABEL, new_label: str = NEW_LABEL
) -> DataFrame:
    """Rows of extract A except the keys with a delete change."""
    target, changes = _target_and_changes(spark, data_dir, old_label, new_label)
    return M.delete_matching(target, changes, KEYS).select(*CUSTOMER_OUTPUT_COLUMNS)


def apply_changes(spark: SparkSession, data_dir: str, old_label: str = OLD_LABEL, new_label: str = NEW_LABEL) -> DataFrame:
    """Extract A with the whole change set applied; equals extract B."""
    target, changes = _target_and_changes(spark, data_dir, old_label, new_label)
    return M.apply_changes(target, changes, KEYS).select(*CUSTOMER_OUTPUT_COLUMNS)


def merge_sync(spark: SparkSession, data_dir: str, old_label: str = OLD_LABEL, new_label: str = NEW_LABEL) -> DataFrame:
    """One merge of extract A with the full extract B; equals extract B."""
    old, new = _pair(spark, data_dir, old_label, new_label)
    return M.merge_sync(old, new, KEYS).select(*CUSTOMER_OUTPUT_COLUMNS)


def merge_sync_change_set_source(
    spark: SparkSession, data_dir: str, old_label: str = OLD_LABEL, new_label: str = NEW_LABEL
) -> DataFrame:
    """Rows that the one-statement merge gets wrong when its source is the change set.

    ``merge_sync`` deletes what its source does not hold, so the source has to be
    the full extract.  Fed with a change set, it deletes every unchanged customer
    and keeps those whom the change set marks as deleted.  Rows are those of the
    table before the merge.
    """
    old, new = _pair(spark, data_dir, old_label, new_label)
    # What the merge leaves: changed and inserted customers, and matched ones marked as deleted.
    left = diff(old, new, KEYS, null_safe=False).select(CUSTOMER_KEY, F.lit(True).alias("_left"))
    wanted = new.select(CUSTOMER_KEY, F.lit(True).alias("_wanted"))
    wrong = left.join(wanted, CUSTOMER_KEY, "full_outer").where("_left IS NULL OR _wanted IS NULL")
    fault = F.when(F.col("_left").isNull(), "wrongly_deleted").otherwise("wrongly_kept")
    return old.join(wrong, CUSTOMER_KEY).select(*CUSTOMER_OUTPUT_COLUMNS, fault.alias("fault"))
