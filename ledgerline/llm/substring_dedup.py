"""Removal of word passages that an earlier document already holds.

A passage counts from ``window`` consecutive words on.  Hashing every window of a
corpus would move more data than its texts, so the search has two steps:

1. Shorter anchors are hashed, only at places whose number modulo 7 lies in a
   difference cover.  Any two equal windows, wherever they stand in their texts,
   have an equal anchor at such a place in both.
2. Only around anchors that several documents share are matches extended to whole
   windows, which are then compared across the corpus.

Hashes travel packed, once for each bucket of documents and shard of hashes.  There
is one shard for each shuffle partition, so rows are no more than shuffle blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.buckets import NO_ID, bucket_count, bucketed, partition_count
from ledgerline.llm.words import hashes, window_hashes, words

PERIOD = 7
COVER = (1, 2, 4)
"""Every number modulo ``PERIOD`` is a difference of two of these."""


class _Words:
    """The words of a bucket's documents in one row, hashed."""

    def __init__(self, table: pa.Table):
        self.texts = [words(x) for x in table["text"].to_pylist()]
        self.sizes = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = np.repeat(table["doc_id"].to_numpy(), self.sizes)
        self.place = np.arange(len(self.ids)) - np.repeat(self.starts, self.sizes)
        self.left = np.repeat(self.sizes, self.sizes) - self.place
        self.hashes = np.concatenate([hashes(x) for x in self.texts] or [np.empty(0, np.uint64)])

    def windows(self, width: int, seed: int = 0) -> np.ndarray:
        """The hash of the window at each word; meaningless where the text ends before it."""
        return np.r_[window_hashes(self.hashes, width, seed), np.zeros(min(width - 1, len(self.hashes)), np.uint64)]

    def anchors(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Where anchors start, and their hashes."""
        at = np.flatnonzero((self.left >= width) & np.isin(self.place % PERIOD, COVER))
        return at, self.windows(width)[at]


def _packed(shards: np.ndarray, bucket: int, **columns: np.ndarray) -> pa.Table:
    """One row for each shard, with its part of every column as bytes."""
    order = np.argsort(shards, kind="stable")
    found, starts = np.unique(shards[order], return_index=True)
    cuts = [*starts.tolist(), len(order)]
    packed = {name: [x[order][a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)] for name, x in columns.items()}
    return pa.table({
        "shard": pa.array(found.astype(np.int32)),
        "bucket": pa.array(np.full(len(found), bucket, np.int32)),
        **{name: pa.array(x, pa.binary()) for name, x in packed.items()},
    })


def _unpacked(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows, and the row of each."""
    parts = [np.frombuffer(x, kind) for x in column.to_pylist()]
    return np.concatenate(parts or [np.empty(0, kind)]), np.repeat(np.arange(len(parts)), [len(x) for x in parts])


def _by_bucket(table: pa.Table, **columns: tuple[np.ndarray, np.ndarray]) -> pa.Table:
    """Send values back to the rows they came from; each column is ``(values, sorted rows)``."""
    buckets = table["bucket"].to_numpy()
    out: dict[str, list[bytes]] = {}
    for name, (values, rows) in columns.items():
        cuts = np.searchsorted(rows, np.arange(len(buckets) + 1))
        out[name] = [values[a:b].tobytes() for a, b in zip(cuts, cuts[1:], strict=False)]
    full = np.array([len(x) > 0 for x in next(iter(out.values()))], bool)
    return pa.table({"bucket": pa.array(buckets.astype(np.int32)), **{k: pa.array(v, pa.binary()) for k, v in out.items()}}).filter(pa.array(full))


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Anchors that two documents hold, in one bucket or in two."""
    keys, rows = _unpacked(table["keys"], np.uint32)
    several, _ = _unpacked(table["several"], np.bool_)
    found, at, count = np.unique(keys, return_inverse=True, return_counts=True)
    shared = count > 1
    shared[at[several]] = True
    return _by_bucket(table, keys=(keys[shared[at]], rows[shared[at]]))


def _earlier_holders(table: pa.Table) -> pa.Table:
    """For windows that another bucket holds in a smaller document, that document."""
    keys, rows = _unpacked(table["keys"], np.uint64)
    docs, _ = _unpacked(table["docs"], np.int64)
    found, at = np.unique(keys, return_inverse=True)
    first = np.full(len(found), NO_ID)
    np.minimum.at(first, at, docs)
    later = first[at] < docs
    return _by_bucket(table, keys=(keys[later], rows[later]), docs=(first[at][later], rows[later]))


def _least(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, where each stands first, its number for every entry, and its smallest document."""
    found, first, at = np.unique(keys, return_index=True, return_inverse=True)
    least = np.full(len(found), NO_ID)
    np.minimum.at(least, at, docs)
    return found, first, at, least


def without_repeated_passages(documents: DataFrame, window: int = 13) -> DataFrame:
    """``documents`` with ``kept`` in place of ``text``, and the counts ``n_words`` and ``n_removed``.

    A word goes if some ``window`` consecutive words around it also stand in a
    document of smaller ``doc_id``, as given, not as cut.  ``kept`` holds the
    other words, joined by single spaces.  Null texts have no words.  Rows that
    share an id are one document to each other; rows without an id come after all
    others and keep what only they share.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    shards, width = partition_count(documents), window - PERIOD + 1
    docs = bucketed(documents, bucket_count(documents))

    def shard_of(keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(32)) % np.uint64(shards)

    def anchors(table: pa.Table) -> pa.Table:
        text = _Words(table)
        at, keys = text.anchors(width)
        found, first, number, least = _least(keys, text.ids[at])
        several = np.zeros(len(found), bool)
        several[number[text.ids[at] != least[number]]] = True
        return _packed(shard_of(found), table["bucket"][0].as_py(), keys=found.astype(np.uint32), several=several)

    def windows(text: _Words, shared: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Where windows around shared anchors start, and their hashes."""
        at, keys = text.anchors(width)
        known, _ = _unpacked(shared["keys"], np.uint32)
        hits = np.zeros(len(text.ids) + PERIOD, np.int32)
        hits[at[np.isin(keys.astype(np.uint32), known)]] = 1
        ahead = np.r_[0, np.cumsum(hits)]
        near = ahead[PERIOD : PERIOD + len(text.ids)] > ahead[: len(text.ids)]
        start = np.flatnonzero(near & (text.left >= window))
        return start, text.windows(window)[start]

    def candidates(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _packed(np.empty(0, np.uint64), 0, keys=np.empty(0, np.uint64), docs=np.empty(0, np.int64))
        text = _Words(table)
        start, keys = windows(text, shared)
        found, first, _, least = _least(keys, text.ids[start])
        order = np.argsort(first)  # as they stand in the texts, so that runs of one document stay together
        second = text.windows(window, seed=1)[start[first[order]]]
        return _packed(shard_of(second), table["bucket"][0].as_py(), keys=found[order], docs=least[order])

    def cut(table: pa.Table, shared: pa.Table) -> Iterator[pa.Table]:
        text = _Words(table)
        keys, _ = _unpacked(shared["keys"], np.uint64)
        first, _ = _unpacked(shared["docs"], np.int64)
        own = text.windows(window)
        whole = np.flatnonzero(text.left >= window)
        found, _, number, least = _least(own[whole], text.ids[whole])
        place = np.minimum(np.searchsorted(found, keys), max(len(found) - 1, 0))
        if len(keys):
            np.minimum.at(least, place, first)
        covered = np.zeros(len(text.ids) + 1, np.int64)
        hit = whole[least[number] < text.ids[whole]]
        covered[hit] += 1
        np.subtract.at(covered, hit + window, 1)
        keep = np.cumsum(covered)[:-1] == 0
        kept = []
        for found_words, start, size in zip(text.texts, text.starts.tolist(), text.sizes.tolist(), strict=True):
            stays = keep[start : start + size]
            left = found_words if stays.all() else [found_words[k] for k in np.flatnonzero(stays).tolist()]
            kept.append(b" ".join(left).decode("utf-8", "surrogatepass"))
        removed = np.add.reduceat(np.r_[~keep, False].astype(np.int64), np.minimum(text.starts, len(keep))) * (text.sizes > 0)
        return pa.table({"rest": table["rest"], "kept": pa.array(kept, pa.string()), "n_words": text.sizes, "n_removed": removed})

    sent = docs.groupBy("bucket").applyInArrow(anchors, "shard int, bucket int, keys binary, several binary")
    shared = sent.groupBy("shard").applyInArrow(_shared_anchors, "bucket int, keys binary")
    named = docs.groupBy("bucket").cogroup(shared.groupBy("bucket")).applyInArrow(candidates, "shard int, bucket int, keys binary, docs binary")
    earlier = named.groupBy("shard").applyInArrow(_earlier_holders, "bucket int, keys binary, docs binary")
    schema = f"rest {docs.schema['rest'].dataType.simpleString()}, kept string, n_words long, n_removed long"
    done = docs.groupBy("bucket").cogroup(earlier.groupBy("bucket")).applyInArrow(cut, schema)
    columns = [F.col("kept") if c == "text" else F.col("rest").getField(c).alias(c) for c in documents.columns]
    return done.select(*columns, "n_words", "n_removed")
