"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few
bits are near copies.  Links are searched among distinct fingerprints only, so
exact copies cost nothing, and in two levels:

1. Spark deals fingerprints to shards.  Cut into ``max_bits + 3`` blocks of bits, two
   fingerprints within ``max_bits`` of each other agree on some three blocks, so each
   goes to one shard for every three.  Three blocks have some 27 bits, which keeps
   shards small in large corpora.  Among those that agree, shards are rings of distance
   from a vantage point; one near the outer boundary also visits the next ring.
2. A task splits large shards further by a vantage-point tree, again with
   overlapping boundaries, and compares what meets in a leaf.

A leaf of near copies yields links that keep it connected, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerline.llm.components import components
from ledgerline.table.storage import ensure_checkpoint_dir, scratch_path

BITS = 64
RING = 8
"""Width of a ring of distance from the vantage point, in bits."""
LEAF = 256
"""Fingerprints that a tree's leaf holds at most, unless they can't be told apart by distance."""


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The unsigned SimHash of a text's word shingles, letters A-Z lower-cased.

    A shorter text is one shingle; a text without words has fingerprint 0.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not found:
        return 0
    width = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[k:] for k in range(width)), strict=False))
    n = len(found) - width + 1
    hashed = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    counts = np.zeros(BITS, np.int64)
    for start in range(0, n, 65536):
        part = hashed[start : start + 65536].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(documents: DataFrame, shingle_words: int = 4, name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of ``text`` as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(x, shingle_words) for x in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return documents.withColumn(name, of("text"))


def _distance(points: np.ndarray, to: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ to)


def _spanning_links(points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what ``points`` within ``max_bits`` of each other connect.

    All points near a vantage point are one component.  By the triangle bound
    only those within twice the radius can reach it otherwise, and one link is
    enough for each.
    """
    while len(points) > 1:
        vantage, rest = points[0], points[1:]
        away = _distance(rest, vantage)
        near, points = rest[away <= max_bits], rest[away > max_bits]
        if len(near):
            yield near, np.full(len(near), vantage)
            waiting = points[away[away > max_bits] <= 2 * max_bits]
            for member in near:
                if not len(waiting):
                    break
                hit = _distance(waiting, member) <= max_bits
                if hit.any():
                    yield waiting[hit], np.full(int(hit.sum()), member)
                    waiting = waiting[~hit]


def _leaves(points: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Leaves of a vantage-point tree in which all points within ``max_bits`` meet."""
    open_nodes = [points]
    while open_nodes:
        points = open_nodes.pop()
        if len(points) > LEAF:
            away = _distance(points, points[0])
            middle = np.median(away)
            inner, outer = points[away <= middle + max_bits], points[away > middle]
            if len(inner) < len(points):
                open_nodes += [inner, outer]
                continue
        yield points


def _shard_links(shards: np.ndarray, points: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links inside each shard; ``shards`` is sorted."""
    starts = np.flatnonzero(np.r_[True, shards[1:] != shards[:-1]])
    sizes = np.diff(np.r_[starts, len(shards)])
    small = np.repeat(sizes <= 32, sizes)
    some, theirs = points[small], shards[small]
    for step in range(1, 32):
        same = theirs[step:] == theirs[:-step]
        if not same.any():
            break
        hit = same & (np.bitwise_count(some[step:] ^ some[:-step]) <= max_bits)
        yield some[step:][hit], some[:-step][hit]
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32], strict=True):
        for leaf in _leaves(points[start : start + size], max_bits):
            yield from _spanning_links(leaf, max_bits)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4, agreeing: int = 3) -> DataFrame:
    """``(a, b)`` links among the distinct values of the one long column given.

    Two values are connected through links exactly if they are connected through
    pairs that differ in at most ``max_bits`` bits.  More ``agreeing`` blocks mean
    smaller shards, but more of them for each value.
    """
    value = F.col(fingerprints.columns[0])
    edges = [BITS * k // (max_bits + agreeing) for k in range(max_bits + agreeing + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = np.array([sum(some) for some in combinations(blocks, agreeing)], np.uint64).view(np.int64).tolist()
    away = F.bit_count(value)
    ring = F.floor(away / RING).cast("int")
    rings = F.when(away % RING >= RING - max_bits, F.array(ring, ring + 1)).otherwise(F.array(ring))
    if max_bits > RING:
        raise ValueError(f"max_bits must be at most {RING}")
    dealt = (
        fingerprints.select(value.alias("fingerprint"), F.explode(rings).alias("ring"))
        .select("fingerprint", "ring", F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        .select(F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")), "ring").alias("shard"), "fingerprint")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, points = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(upto: int) -> pa.RecordBatch:
            links = [*_shard_links(shards[:upto], points[:upto], max_bits)] if upto else []
            ends = [np.concatenate([x[k] for x in links] or [np.empty(0, np.uint64)]).view(np.int64) for k in (0, 1)]
            return pa.record_batch(ends, names=["a", "b"])

        for batch in batches:
            shards = np.concatenate([shards, batch.column(0).to_numpy()])
            points = np.concatenate([points, batch.column(1).to_numpy().view(np.uint64)])
            if len(shards):
                whole = int(np.searchsorted(shards, shards[-1]))
                yield found(whole)
                shards, points = shards[whole:], points[whole:]
        yield found(len(shards))

    return dealt.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``documents``.

    ``fingerprint`` has 16 hexadecimal digits.  ``component_id`` is the smallest
    ``doc_id`` that links of at most ``max_bits`` differing bits reach, the row's
    own included.  Null and empty texts have fingerprint 0 and are linked like
    any other.  Repeated rows stay repeated; a row with a null ``doc_id`` takes
    the component of the others, or null if none of them has an id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    marked = with_fingerprint(documents.select("doc_id", "text"), shingle_words).drop("text").checkpoint()
    named = _least_of_each(marked, F.col("doc_id"), max_bits).withColumnRenamed("least", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(named, "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def _least_of_each(marked: DataFrame, value: Column, max_bits: int) -> DataFrame:
    """``(fingerprint, least)``: the smallest ``value`` in the component of each fingerprint."""
    distinct = marked.groupBy("fingerprint").agg(F.min(value).alias("first"))
    roots = components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    return rooted.join(least, "root").select("fingerprint", "least")


def keep_one_of_each(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``documents`` for each group of near copies.

    Columns are those given.  The row of smallest ``doc_id`` stays, one without an
    id only if its whole group has none.  Of several such rows a hash decides, and
    of equal rows a running number; it is written with the documents, so that it
    means the same row whenever they are read.
    """
    spark, path = documents.sparkSession, scratch_path(documents.sparkSession, "near-copies", fresh=True)
    row = F.struct(*documents.columns)
    numbered = documents.select(row.alias("row"), "doc_id", "text", F.xxhash64(row).alias("hash"), F.monotonically_increasing_id().alias("number"))
    with_fingerprint(numbered, shingle_words).drop("doc_id", "text").write.parquet(path)
    marked = spark.read.parquet(path)
    place = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), F.col("row.doc_id").alias("doc_id"), "hash", "number")
    kept = _least_of_each(marked.select("fingerprint", place.alias("place")), F.col("place"), max_bits)
    numbers = kept.select(F.col("least.number").alias("number")).distinct()
    return marked.join(numbers, "number", "left_semi").select("row.*")
