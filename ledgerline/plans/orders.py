"""Orders with their customers: joint releases of both tables, and what moved revenue between two loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import array_literal
from ledgerline.table.storage import ensure_checkpoint_dir, path_exists
from ledgerline.table.versioned import TableError, VersionedTable

RELEASE_SCHEMA = "release string, customers_version bigint, orders_version bigint, held_version bigint"


def _tables(spark: SparkSession, path: str, customers: DataFrame, orders: DataFrame) -> dict[str, VersionedTable]:
    sides = {"customers": (customers, "c_custkey"), "orders": (orders, "o_orderkey"), "held": (orders, "o_orderkey")}
    return {name: VersionedTable(spark, f"{path}/{name}", rows.drop("release").schema, [key]) for name, (rows, key) in sides.items()}


def load_releases(spark: SparkSession, customers: DataFrame, orders: DataFrame, releases: Sequence[str], path: str) -> DataFrame:
    """Load full extracts of customers and orders together, so that every order finds its customer.

    Rows of both have the name of their ``release``; ``releases`` gives the order.
    Orders whose customer is missing in the same release, or null, go to a table of
    held orders.  Each release judges all of its orders anew.

    The last step writes which versions of the three tables a release names.  Until
    then ``read_release`` does not know it, so it shows in all tables or in none.

    One row per release: rows in each table, orders that ``entered`` from the held
    ones of the release before, and ``withdrawn`` ones that went back there.
    """
    ensure_checkpoint_dir(spark)
    present = customers.select("release", F.col("c_custkey").alias("o_custkey"), F.lit(True).alias("_known")).distinct()
    judged = orders.join(present, ["release", "o_custkey"], "left").withColumn("_held", F.col("_known").isNull()).checkpoint()
    tables = _tables(spark, path, customers, orders)
    parts = {"customers": customers, "orders": judged.where("not _held"), "held": judged.where("_held")}
    loads = {name: table.load_series(parts[name], releases, label_col="release", tag=False, validate=name == "customers") for name, table in tables.items()}
    failed = [r for results in loads.values() for r in results if not r.accepted]
    if failed:
        raise TableError(f"release {failed[0].label!r} can't be loaded: {failed[0].reason}")

    place = F.array_position(array_literal(releases, "array<string>"), F.col("release"))
    before = F.lag(F.struct(place.alias("place"), "_held")).over(Window.partitionBy("o_orderkey").orderBy(place))
    seen = judged.select("release", "_held", place.alias("place"), before.alias("before")).where(F.col("before.place") == F.col("place") - 1)
    moved = seen.groupBy("release").agg(
        F.count_if(F.col("before._held") & ~F.col("_held")).alias("entered"), F.count_if(~F.col("before._held") & F.col("_held")).alias("withdrawn")
    )
    moves = {r["release"]: (r["entered"], r["withdrawn"]) for r in moved.collect()}

    named = [(name, *(results[k].version for results in loads.values())) for k, name in enumerate(releases)]
    spark.createDataFrame(named, RELEASE_SCHEMA).coalesce(1).write.parquet(f"{path}/releases")
    report = [(name, *(results[k].rows for results in loads.values()), *moves.get(name, (0, 0))) for k, name in enumerate(releases)]
    return spark.createDataFrame(report, "release string, customers bigint, orders bigint, held bigint, entered bigint, withdrawn bigint")


def read_release(spark: SparkSession, path: str, release: str, customers: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """The tables ``customers``, ``orders`` and ``held`` as one release names them.

    ``customers`` and ``orders`` give the columns, as in ``load_releases``.
    """
    known = f"{path}/releases"
    found = spark.read.schema(RELEASE_SCHEMA).parquet(known).where(F.col("release") == release).first() if path_exists(spark, known) else None
    if found is None:
        raise TableError(f"unknown release {release!r}")
    return {name: table.read(found[f"{name}_version"]) for name, table in _tables(spark, path, customers, orders).items()}


def _with_segment(customers: DataFrame, orders: DataFrame) -> DataFrame:
    segments = customers.select(F.col("c_custkey").alias("o_custkey"), F.col("c_mktsegment").alias("segment"))
    price = F.coalesce("o_totalprice", F.lit(0.0)).cast("double").alias("price")
    return orders.join(segments, "o_custkey", "left").select("o_orderkey", "segment", price, F.lit(True).alias("known"))


def revenue_change(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """How revenue per market segment moved between two loads, each given as customers and orders.

    One row per segment, null for orders without a customer.  ``added`` and
    ``removed`` are orders of one side only; ``repriced`` is the new price less the
    old one, under the old segment; ``moved`` takes the new price from the old
    segment to the new one.  They add up to the change of revenue.
    """
    a, b = (_with_segment(*side).alias(name) for side, name in ((old, "a"), (new, "b")))
    names = ["revenue_old", "added", "removed", "repriced", "moved", "revenue_new"]
    before, after = F.col("a.price"), F.col("b.price")

    def part(when: Column, segment: str, **amounts: Column) -> Column:
        return F.when(when, F.struct(F.col(segment).alias("segment"), *[amounts.get(x, F.lit(0.0)).alias(x) for x in names]))

    in_a, in_b = F.col("a.known").isNotNull(), F.col("b.known").isNotNull()
    same = F.col("a.segment").eqNullSafe(F.col("b.segment"))
    parts = F.array(
        part(in_a & ~in_b, "a.segment", revenue_old=before, removed=-before),
        part(in_b & ~in_a, "b.segment", added=after, revenue_new=after),
        part(in_a & in_b & same, "a.segment", revenue_old=before, repriced=after - before, revenue_new=after),
        part(in_a & in_b & ~same, "a.segment", revenue_old=before, repriced=after - before, moved=-after),
        part(in_a & in_b & ~same, "b.segment", moved=after, revenue_new=after),
    )
    joined = a.join(b, F.col("a.o_orderkey") == F.col("b.o_orderkey"), "full_outer")
    return joined.select(F.inline(F.array_compact(parts))).groupBy("segment").agg(*[F.sum(x).alias(x) for x in names])
