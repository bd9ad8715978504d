"""Joint releases of customers and orders, and what moved revenue; all rows are invented."""

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.orders import load_releases, read_release, revenue_change
from ledgerline.table.versioned import TableError

CUSTOMERS = "release string, c_custkey long, c_mktsegment string"
ORDERS = "release string, o_orderkey long, o_custkey long, o_totalprice double"


def test_releases_hold_back_orders_without_a_customer(spark, table_dir):
    customers = spark.createDataFrame([("r1", 1, "A"), ("r1", 2, "B"), ("r2", 2, "B"), ("r2", 3, "C"), ("r2", 3, "C")], CUSTOMERS)
    orders = [("r1", 10, 1, 1.0), ("r1", 11, 3, 1.0), ("r1", 12, None, 1.0), ("r2", 10, 1, 1.0), ("r2", 11, 3, 2.0), ("r2", 12, None, 1.0), ("r2", 13, 2, None)]
    placed = spark.createDataFrame(orders, ORDERS)
    report = load_releases(spark, customers, placed, ["r1", "r2"], table_dir)
    assert [tuple(r) for r in report.collect()] == [("r1", 2, 1, 2, 0, 0), ("r2", 2, 2, 2, 1, 1)]
    for name, kept, held in (("r1", {10}, {11, 12}), ("r2", {11, 13}, {10, 12})):
        tables = read_release(spark, table_dir, name, customers, placed)
        assert {r.o_orderkey for r in tables["orders"].collect()} == kept and {r.o_orderkey for r in tables["held"].collect()} == held
        assert tables["orders"].join(tables["customers"], F.col("o_custkey") == F.col("c_custkey"), "left_anti").isEmpty()
    with pytest.raises(TableError, match="unknown release"):
        read_release(spark, table_dir, "r3", customers, placed)


def test_revenue_change_adds_up(spark):
    old_customers = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "c_custkey long, c_mktsegment string")
    new_customers = spark.createDataFrame([(1, "A"), (2, "A")], "c_custkey long, c_mktsegment string")
    kind = "o_orderkey long, o_custkey long, o_totalprice double"
    old = spark.createDataFrame([(1, 1, 10.0), (2, 2, 20.0), (3, 3, 5.0), (4, 1, None), (5, 1, 7.0)], kind)
    new = spark.createDataFrame([(1, 1, 12.0), (2, 2, 25.0), (3, 3, 5.0), (4, 1, 1.0), (6, None, 3.0)], kind)
    found = {r[0]: tuple(r)[1:] for r in revenue_change((old_customers, old), (new_customers, new)).collect()}
    assert found == {"A": (17.0, 0.0, -7.0, 3.0, 25.0, 38.0), "B": (20.0, 0.0, 0.0, 5.0, -25.0, 0.0), None: (5.0, 3.0, 0.0, 0.0, 0.0, 8.0)}
    same = revenue_change((old_customers, old), (old_customers, old)).collect()
    assert all(tuple(r)[2:6] == (0.0, 0.0, 0.0, 0.0) and r.revenue_old == r.revenue_new for r in same)
