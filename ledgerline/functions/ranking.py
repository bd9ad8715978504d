"""Gapless ranks over large sorted results.

A ``row_number()`` window with no PARTITION BY, or partitioned by a column with
few values (an extract label, a tag), sends the whole group through one task.
``sorted_rank`` gives the same 1, 2, ... numbering with a distributed sort:

1. ``orderBy`` range-partitions and sorts the rows across the cluster;
2. ``monotonically_increasing_id`` stamps each row with its partition index
   (upper 31 bits) and its position inside the partition (lower 33 bits);
3. the stamped rows are checkpointed so that later reads see exactly the same
   partitions, even after an executor is lost;
4. a tiny aggregate counts rows per (partition, group); its running sum gives
   each partition's starting offset inside each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.table.storage import ensure_checkpoint_dir

_PARTITION_SHIFT = 33


def sorted_rank(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Add a gapless 1-based ``name`` column numbering rows in ``order_by`` order.

    ``order_by`` must be a total order (end it with a unique key) for the
    numbering to be deterministic.  Ranks restart at 1 for each ``partition_by``
    group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = list(partition_by)
    ordered = (
        df.orderBy(*[F.col(g).asc_nulls_first() for g in groups], *order_by)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_rid"), _PARTITION_SHIFT).alias("_pid")
    counts = ordered.groupBy(pid, *groups).agg(
        F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    offset_window = (
        Window.partitionBy(*groups)
        .orderBy("_pid")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(offset_window), F.lit(0))
    ).drop("_n")
    left = ordered.withColumn("_pid", F.shiftright(F.col("_rid"), _PARTITION_SHIFT)).alias("l")
    right = offsets.alias("r")
    # Groups may hold NULL, so they are matched NULL-safely.
    cond = F.col("l._pid") == F.col("r._pid")
    for g in groups:
        cond = cond & F.col(f"l.{g}").eqNullSafe(F.col(f"r.{g}"))
    joined = left.join(right, cond, "inner").select("l.*", "r._first", "r._offset")
    ranked = joined.withColumn(
        name, (F.col("_rid") - F.col("_first") + F.col("_offset") + 1).cast("bigint")
    )
    return ranked.drop("_rid", "_pid", "_first", "_offset")
