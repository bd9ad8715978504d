"""Loading again after inputs changed, and rows that barely break the data contract.

Customers and portfolio lines are invented for the tests.
"""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.columns import CUSTOMER_COLUMNS, customer_schema
from ledgerline.plans import approx
from ledgerline.plans import customer_series as cs
from ledgerline.table.versioned import TableError, VersionedTable


def extracts(spark, rows):
    """Lines of ``(label, key, city)``; the other columns are the same everywhere."""
    known = {"customer_number": "key", "city": "city"}
    lines = spark.createDataFrame(rows, "extract_label string, key string, city string")
    return lines.select("extract_label", *[F.col(known[c]).alias(c) if c in known else F.lit("x").alias(c) for c in CUSTOMER_COLUMNS])


def table(spark, path):
    return VersionedTable(spark, path, customer_schema(), ["customer_number"])


def test_two_labels_with_one_tag_name_fail_before_writing(spark, table_dir):
    with pytest.raises(TableError, match="both give tag"):
        table(spark, table_dir).load_series(extracts(spark, [("a-b", "1", "u"), ("a_b", "2", "u")]), ["a-b", "a_b"])
    assert not table(spark, table_dir).journal().events


def test_corrected_label_loads_unless_a_later_one_is_committed(spark, table_dir):
    labels, bad = ["m1", "m2", "m3"], [("m1", "1", "u"), ("m2", None, "u")]
    loaded = table(spark, table_dir)
    assert [r.accepted for r in loaded.load_series(extracts(spark, bad), labels[:2])] == [True, False]
    events = len(loaded.journal().events)
    loaded.load_series(extracts(spark, bad), labels[:2])
    assert len(loaded.journal().events) == events
    good = [("m1", "1", "u"), ("m2", "2", "u")]
    assert [r.version for r in loaded.load_series(extracts(spark, good), labels[:2])] == [1, 2]
    other = table(spark, f"{table_dir}-other")
    other.load_series(extracts(spark, [*bad, ("m3", "3", "u")]), labels)
    again = other.load_series(extracts(spark, [*good, ("m3", "3", "u")]), labels)
    assert [(r.accepted, r.version) for r in again] == [(True, 1), (False, None), (True, 2)]


@pytest.fixture()
def folder(spark, table_dir):
    """A data folder with two monthly extracts of invented customers."""
    rows = [("m1", str(k), "u") for k in range(4000)] + [("m2", str(k), "v" if k % 5 == 0 else "u") for k in range(400, 4200)]
    extracts(spark, rows).write.parquet(f"{table_dir}/customer_extracts.parquet")
    plan = [("m1", 1, True), ("m2", 2, True)]
    spark.createDataFrame(plan, "extract_label string, load_order int, enabled boolean").write.parquet(f"{table_dir}/load_schedule.parquet")
    return table_dir


def test_history_follows_its_input(spark, folder):
    first = cs.series_table(spark, folder)
    assert first.read("m2").count() == 3800
    assert cs.series_table(spark, folder).path == first.path
    extracts(spark, [("m2", "new", "u")]).write.mode("append").parquet(f"{folder}/customer_extracts.parquet")
    assert cs.series_table(spark, folder).read("m2").count() == 3801


@pytest.mark.parametrize("fraction,error", [(1.0, 0.0), (0.5, 0.1)])
def test_change_share_from_a_sample(spark, folder, fraction, error):
    exact = (200 + len(range(400, 4000, 5)) + 400) / 4200
    row = approx.approx_change_share(spark, folder, fraction).first()
    assert row["extract_label"] == "m2" and row["approx_share"] == pytest.approx(exact, rel=error or 1e-12)


def test_feed_by_column_and_quarantine(spark, table_dir):
    rows = [("m1", "1", "u"), ("m1", "2", "u"), ("m2", "1", None), ("m2", "3", "u"), ("m3", None, "w"), ("m3", "1", "a"), ("m3", "1", "b"), ("m3", "2", "u"), ("m4", "1", "U")]
    lines = extracts(spark, rows).withColumns({"source_file": F.lit("f"), "line_no": F.lit(1)})
    lines.write.parquet(f"{table_dir}/customer_extracts.parquet")
    plan = [(f"m{k}", k, True) for k in range(1, 5)]
    spark.createDataFrame(plan, "extract_label string, load_order int, enabled boolean").write.parquet(f"{table_dir}/load_schedule.parquet")
    feed = {tuple(r) for r in cs.change_feed_by_column(spark, table_dir).collect()}
    assert feed == {("1", 2, "m2", "city", "u", None), ("1", 3, "m4", "city", None, "U")}
    found = cs.load_with_quarantine_report(spark, table_dir).select("extract_label", "problem", "customer_number", "city")
    assert {tuple(r) for r in found.collect()} == {("m3", "null_key", None, "w"), ("m3", "conflicting_key", "1", "a"), ("m3", "conflicting_key", "1", "b")}
