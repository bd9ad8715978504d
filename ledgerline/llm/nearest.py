"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected on the main directions of the data, turned and shifted anew
for each of several Hilbert curves, and ordered along every curve.  Near vectors
tend to be near on some curve.  Each curve is cut into ranges; a query visits the
ranges around its own on all curves, and what it meets there is ranked by exact
distance.  Only the directions and range bounds come from a bounded sample; every
vector is on every curve.

A range with many vectors, or many queries, is dealt to several tasks in parts of
bounded size.  Every part of its queries meets every part of its vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.table.storage import ensure_checkpoint_dir

DIRECTIONS = 8
LEVELS = 7
PART_BYTES = 1 << 25
"""About how much the vectors take that one task compares at a time, and as much its queries."""


def hilbert_keys(cells: np.ndarray, levels: int) -> np.ndarray:
    """The place along a Hilbert curve of each row of integer coordinates below ``2 ** levels``.

    Every level of the grid gives one bit for each coordinate.  Going down a
    level, the remaining coordinates are mirrored and swapped so that the curve
    leaves one cell where it enters the next.
    """
    x, size = cells.astype(np.int64).copy(), cells.shape[1]
    for level in range(levels - 1, 0, -1):
        bit, lower = 1 << level, (1 << level) - 1
        for k in range(size):
            upper = (x[:, k] & bit) > 0
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, k]) & lower)
            x[:, 0] ^= np.where(upper, lower, swap)
            x[:, k] ^= swap
    bits = (x[:, None, :] >> np.arange(levels - 1, -1, -1)[None, :, None]) & 1
    # The bits along the curve are the running parity of those of the grid.
    running = np.bitwise_xor.accumulate(bits.reshape(len(x), -1), axis=1)
    return running @ (1 << np.arange(levels * size - 1, -1, -1, dtype=np.int64))


@dataclass
class Curves:
    mean: np.ndarray
    turns: np.ndarray
    shifts: np.ndarray
    bounds: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, curves: int, ranges: int, seed: int = 3) -> Curves:
        rng, mean = np.random.default_rng(seed), sample.mean(axis=0)
        _, spread, axes = np.linalg.svd(sample - mean, full_matrices=False)
        size = min(DIRECTIONS, len(axes))
        main = axes[:size].T / (8 * np.maximum(spread[:size], 1e-9) / np.sqrt(len(sample)))
        turns = np.stack([main @ np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(curves)])
        made = cls(mean, turns, rng.uniform(0.35, 0.65, (curves, size)), [])
        cuts = np.quantile(made.keys(sample), np.arange(1, ranges) / ranges, axis=0, method="lower")
        # A place that many vectors share would bound several ranges with nothing in between.
        made.bounds = [np.unique(x) for x in cuts.T]
        return made

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        side = 1 << LEVELS
        placed = [(vectors - self.mean) @ turn + shift for turn, shift in zip(self.turns, self.shifts, strict=True)]
        return np.stack([hilbert_keys(np.clip(x * side, 0, side - 1), LEVELS) for x in placed], axis=1)

    def ranges(self, vectors: np.ndarray) -> np.ndarray:
        """The range that each vector falls in, on each curve."""
        keys = self.keys(vectors)
        return np.stack([np.searchsorted(b, keys[:, k]) for k, b in enumerate(self.bounds)], axis=1)


def usable(vector: str = "embedding") -> F.Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _parts(counts: DataFrame, most: int) -> DataFrame:
    """``(curve, range, parts)`` from a count for each range, so that parts have about ``most`` rows."""
    return counts.select("curve", "range", F.ceil(F.col("count") / most).cast("int").alias("parts"))


def dealt(there: DataFrame, visits: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Add ``part`` and ``visit`` to vectors and to queries, so that each pair in a range meets once.

    Rows have ``vec_id``, ``embedding``, ``curve`` and ``range``.  Of either kind
    about ``most`` share ``curve``, ``range``, ``part`` and ``visit``.
    """
    place, own = ["curve", "range"], F.xxhash64("vec_id", "embedding")
    parts, shares = (_parts(x.groupBy(*place).count(), most) for x in (there, visits))
    sizes = F.broadcast(parts.join(shares.withColumnRenamed("parts", "shares"), place).checkpoint())

    def each(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    columns = ["vec_id", "embedding", *place]
    vectors = there.join(sizes, place).select(*columns, F.pmod(own, "parts").cast("int").alias("part"), each("shares").alias("visit"))
    queries = visits.join(sizes, place).select(*columns, each("parts").alias("part"), F.pmod(own, "shares").cast("int").alias("visit"))
    return vectors, queries


def nearest(
    vectors: DataFrame, queries: DataFrame, neighbours: int = 10, curves: int = 16, ranges: int = 64, reach: int = 4, sample_rows: int = 5000
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the nearest of ``vectors`` found for each of ``queries``.

    Both have ``vec_id`` and ``embedding``.  ``score`` is the Euclidean distance in
    double precision; ties go to the smaller ``vec_id``.  A query is never its own
    neighbour, nor are rows with its id.  Vectors that are null, zero or not
    finite take no part, and neither do those whose length differs from the most
    common one of the sample.  Of rows that repeat an id the nearest counts.

    On each of ``curves`` a query meets the vectors of its own range and ``reach``
    more on both sides, out of ``ranges``: more of either finds more neighbours.
    Small tables have fewer ranges.  Queries that meet fewer than ``neighbours``
    others on all curves are compared with every vector.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")]
    known, asked = (x.select(*columns).where(usable() & F.col("vec_id").isNotNull()) for x in (vectors, queries))
    sample = [x.embedding for x in known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("embedding").collect()]
    kind = "query_id long, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = int(np.bincount([len(x) for x in sample]).argmax())
    points = np.array([x for x in sample if len(x) == size])
    ranges = max(1, min(ranges, len(points) // (4 * neighbours)))
    index = Curves.fit(points, curves, ranges)

    @F.pandas_udf("array<int>")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(list(index.ranges(np.stack(rows)).astype(np.int32)) if len(rows) else [], dtype="object")

    def placed(rows: DataFrame) -> DataFrame:
        at = rows.where(F.size("embedding") == size).withColumn("ranges", place("embedding"))
        return at.select("vec_id", "embedding", F.posexplode("ranges").alias("curve", "range"))

    around = F.explode(F.sequence(F.col("range") - reach, F.col("range") + reach))
    visits = placed(asked).select("vec_id", "embedding", "curve", around.alias("range"))

    def rank(there: pa.Table, visitors: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if there.num_rows and visitors.num_rows:
            ids, points = there["vec_id"].to_numpy(), np.stack(there["embedding"].to_numpy(zero_copy_only=False))
            most = min(len(ids), neighbours + len(ids) - len(np.unique(ids)) + 1)
            for query, vector in zip(visitors["vec_id"].to_pylist(), visitors["embedding"].to_numpy(zero_copy_only=False), strict=True):
                away = np.sqrt(((points - vector) ** 2).sum(axis=1))
                away[ids == query] = np.inf
                limit = np.partition(away, most - 1)[most - 1]
                near = np.flatnonzero((away <= limit) & (away < np.inf))
                near = near[np.lexsort((ids[near], away[near]))]
                near = near[np.sort(np.unique(ids[near], return_index=True)[1])][:neighbours]
                out.append((np.full(len(near), query), ids[near], away[near]))
        found = [np.concatenate([x[k] for x in out] or [np.empty(0)]) for k in range(3)]
        return pa.table({"query_id": found[0].astype(np.int64), "vec_id": found[1].astype(np.int64), "score": found[2].astype(np.float64)})

    def found(vectors_there: DataFrame, visitors: DataFrame) -> DataFrame:
        there, asking = dealt(vectors_there, visitors, max(1, PART_BYTES // (8 * size)))
        cell = ["curve", "range", "part", "visit"]
        met = there.groupBy(*cell).cogroup(asking.groupBy(*cell)).applyInArrow(rank, kind)
        best = met.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return best.withColumn("rank", order).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")

    near = found(placed(known), visits).checkpoint()
    served = near.where(F.col("rank") == neighbours).select(F.col("query_id").alias("vec_id"))
    short = asked.where(F.size("embedding") == size).join(served, "vec_id", "left_anti")
    if ranges == 1 or short.isEmpty():
        return near
    everywhere = [F.lit(0).alias("curve"), F.lit(0).alias("range")]
    rest = found(known.where(F.size("embedding") == size).select("*", *everywhere), short.select("vec_id", "embedding", *everywhere))
    return near.join(served.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").unionByName(rest)
