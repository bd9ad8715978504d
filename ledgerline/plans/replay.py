"""Generic jobs over any keyed table: replay a series of full extracts, check keys.

These take DataFrames instead of table names, so the same code loads the
customer series, an orders series or any other keyed extract series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.diff import repeated_keys
from ledgerline.sources.extracts import read_table
from ledgerline.table.versioned import VersionedTable


def replay_extracts(
    spark: SparkSession,
    rows: DataFrame,
    labels: Sequence[str],
    keys: Sequence[str],
    table_path: str,
    label_col: str = "extract_label",
) -> DataFrame:
    """Load the extracts of ``labels`` in order into the versioned table at ``table_path``.

    ``rows`` holds every extract's rows, told apart by ``label_col``.  Each
    accepted extract becomes one version tagged with its label.  One output
    row per accepted extract: version, rows after the load, and the keys
    inserted, updated and deleted by it.
    """
    columns = [c for c in rows.columns if c != label_col]
    schema = rows.select(*columns).schema
    table = VersionedTable(spark, table_path, schema, keys)
    results = table.load_series(rows, labels, label_col=label_col)
    return spark.createDataFrame(
        [(r.version, r.rows, r.inserted, r.updated, r.deleted) for r in results if r.accepted],
        "version bigint, rows bigint, inserted bigint, updated bigint, deleted bigint",
    )


def with_row_as_of(facts: DataFrame, key: str, version: Column, table: VersionedTable, present: str = "present") -> DataFrame:
    """Add to each fact the row that ``table`` had for it at a version.

    ``facts[key]`` is compared with the table's one key column.  Adds ``version``,
    ``present`` and the table's other columns, which are null where the table had
    no such row then, or where key or version is null.  Later versions do not
    change what facts of earlier ones get.
    """
    lives = table.image_lifetimes().select(*table.columns, "from_version", "to_version").withColumnRenamed(table.keys[0], "_key")
    dated = facts.withColumn("version", version.cast("bigint"))
    in_force = (F.col("version") >= F.col("from_version")) & (F.col("to_version").isNull() | (F.col("version") < F.col("to_version")))
    joined = dated.join(lives, (F.col(key) == F.col("_key")) & in_force, "left")
    return joined.select(*dated.columns, F.col("_key").isNotNull().alias(present), *table.payload)


def lineitem_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite keys (order, line number) of ``lineitem`` that repeat.

    A NULL line number is a key value of its own.  ``distinct_rows`` tells
    whether the repeats are exact copies (1) or conflicting rows (>1); only
    the former would let the table load as a keyed extract.
    """
    lineitem = read_table(spark, data_dir, "lineitem")
    return repeated_keys(lineitem, ["l_orderkey", "l_linenumber"])
