"""One customer table fed by two sources, each with deliveries of its own.

A label's version holds the newest accepted extract of either source.  A rejected
delivery therefore changes nothing for its source's customers, while the other
source moves on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.columns import CUSTOMER_COLUMNS, CUSTOMER_KEY, customer_schema
from ledgerline.plans.branch import parse_branch_files
from ledgerline.sources.extracts import customer_extract_rows, read_table, schedule_labels
from ledgerline.table.storage import scratch_path
from ledgerline.table.versioned import VersionedTable

SOURCES = ("main", "branch")


def combined_table(spark: SparkSession, path: str) -> VersionedTable:
    """Equal customer numbers of two sources are different customers."""
    schema = StructType([StructField("source", StringType()), *customer_schema().fields])
    return VersionedTable(spark, path, schema, ["source", CUSTOMER_KEY])


def extract_sizes(rows: DataFrame) -> dict[tuple[str, str], int | None]:
    """Customers of each ``(source, extract_label)``; None where the extract can't be loaded.

    That is so if a row has no key, or if rows of one key differ.  Comparing each
    key's smallest and largest row finds the latter in one partial aggregation.
    """
    row = F.struct(*[c for c in CUSTOMER_COLUMNS if c != CUSTOMER_KEY])
    per_key = rows.groupBy("source", "extract_label", CUSTOMER_KEY).agg(F.min(row).alias("least"), F.max(row).alias("most"))
    bad = F.col(CUSTOMER_KEY).isNull() | (F.col("least") != F.col("most"))
    found = per_key.groupBy("source", "extract_label").agg(F.count("*").alias("keys"), F.count_if(bad).alias("bad")).collect()
    return {(r["source"], r["extract_label"]): None if r["bad"] else r["keys"] for r in found}


def load_combined_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both sources label by label; one row per enabled label says what became of it.

    Malformed branch lines are written beside the table.
    """
    path = scratch_path(spark, "combined-sources", fresh=True)
    branch, malformed, rejected_files = parse_branch_files(read_table(spark, data_dir, "branch_extract_files"))
    malformed.write.parquet(f"{path}/quarantine")
    parts = {"main": customer_extract_rows(spark, data_dir), "branch": branch}
    main, other = (parts[s].select(F.lit(s).alias("source"), "extract_label", *CUSTOMER_COLUMNS) for s in SOURCES)
    rows, labels = main.unionByName(other), schedule_labels(spark, data_dir)

    sizes = dict.fromkeys([(s, label) for s in SOURCES for label in labels], 0) | extract_sizes(rows)
    sizes |= {("branch", r["extract_label"]): None for r in rejected_files.select("extract_label").distinct().collect()}
    in_force: dict[str, str | None] = dict.fromkeys(SOURCES)
    loads, report = [], {}
    for label in labels:
        accepted = [sizes[s, label] is not None for s in SOURCES]
        in_force |= {s: label for s, new in zip(SOURCES, accepted, strict=True) if new}
        counts = [None, None]
        if any(accepted):
            loads += [(s, now, label) for s, now in in_force.items() if now is not None]
            counts = [0 if now is None else sizes[s, now] for s, now in in_force.items()]
        report[label] = (*accepted, counts)

    # An extract is read again for each later label whose own delivery was rejected.
    plan = spark.createDataFrame(loads, "source string, extract_label string, load_label string")
    states = rows.join(plan, ["source", "extract_label"]).select("load_label", "source", *CUSTOMER_COLUMNS)
    versions = list(dict.fromkeys(label for *_, label in loads))
    results = combined_table(spark, f"{path}/table").load_series(states, versions, label_col="load_label", validate=False)
    changes = {r.label: (r.version, r.inserted, r.updated, r.deleted) for r in results}
    out = []
    for label, (main_accepted, branch_accepted, counts) in report.items():
        version, *changed = changes.get(label, (None,) * 4)
        out.append((label, main_accepted, branch_accepted, version, *counts, *changed))
    return spark.createDataFrame(
        out,
        "extract_label string, main_accepted boolean, branch_accepted boolean, version bigint, main_rows bigint, "
        "branch_rows bigint, inserted bigint, updated bigint, deleted bigint",
    )
