"""Jobs over the landing area's delivery notices (``extract_manifest``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.ranking import sorted_rank
from ledgerline.sources.extracts import read_table


def file_deliveries(notices: DataFrame) -> DataFrame:
    """One row per file: label, distinct deliveries, first and last arrival."""
    return notices.groupBy("file_name").agg(
        F.first("extract_label", ignorenulls=True).alias("extract_label"),
        F.countDistinct("received_at").cast("bigint").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )


def arrived_after_later_labels(files: DataFrame, arrival_col: str = "first_received_at", label_col: str = "extract_label") -> DataFrame:
    """Flag rows whose arrival is after the earliest arrival of any later label.

    The earliest arrival per label is a table with one row per label; its
    suffix minimum over later labels is computed there and joined back
    (adaptive execution broadcasts it when its measured size allows).
    """
    per_label = files.groupBy(label_col).agg(F.min(arrival_col).alias("_label_first"))
    # One row per extract label: a small, bounded table.
    later = Window.orderBy(F.col(label_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    cutoff = per_label.select(label_col, F.min("_label_first").over(later).alias("_later_first"))
    return files.join(cutoff, label_col, "left").withColumn(
        "late", F.coalesce(F.col(arrival_col) > F.col("_later_first"), F.lit(False))
    ).drop("_later_first")


def manifest_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivered file once, with redeliveries, lateness and its load position by label."""
    notices = read_table(spark, data_dir, "extract_manifest")
    files = arrived_after_later_labels(file_deliveries(notices))
    ranked = sorted_rank(files, [F.col("extract_label").asc(), F.col("file_name").asc()], name="load_order")
    return ranked.select(
        "file_name", "extract_label", "deliveries", "first_received_at", "last_received_at", "late", "load_order"
    )


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered files against declared line counts, and files missing on either side."""
    notices = read_table(spark, data_dir, "extract_manifest")
    declared = notices.groupBy("file_name").agg(
        F.max_by("declared_rows", "received_at").cast("bigint").alias("declared_rows")
    )
    actual = (
        read_table(spark, data_dir, "customer_extracts")
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("actual_rows"))
    )
    both = declared.join(actual, "file_name", "full_outer")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("missing_notice"))
        .when(F.col("actual_rows").isNull(), F.lit("missing_file"))
        .when(F.col("declared_rows") == F.col("actual_rows"), F.lit("match"))
        .otherwise(F.lit("count_mismatch"))
    )
    return both.select("file_name", "declared_rows", "actual_rows", status.alias("status"))
