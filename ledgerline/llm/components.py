"""Connected components of a large graph, by joins and aggregates only.

Each round hangs every node's larger neighbours on its smallest neighbour, then
its smaller ones, so that every component ends as a star around its smallest
node after a number of rounds that grows with the logarithm of its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.table.storage import ensure_checkpoint_dir


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """``edges`` lead from the larger node to the smaller one."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for the nodes of the two long columns of ``edges``.

    ``root`` is the smallest node that can be reached.  Roots themselves have no
    row, and neither have nodes whose only edge leads to themselves.  Edges may
    repeat and may point either way.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct().checkpoint()
    state = None
    while True:
        after = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = after
        now = _hang_smaller(_hang_larger(now).distinct()).distinct().checkpoint()
