"""Removal of multi-line passages that repeat across documents.

A passage of several lines repeats exactly if every two neighbouring lines of it
do.  Texts are therefore cut into chunks of two lines, and a second time one line
further on, so that any two neighbours are a chunk in one of both.  Each chunk
stays where it occurs first; everywhere else its lines go.  A line that is new to
the corpus thus always stays.  Chunks are equal if their SHA-256 digests are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.buckets import bucket_count, bucketed


def chunks(text: str | None, start: int = 0) -> Iterator[tuple[int, list[str]]]:
    """The consecutive two-line chunks of a text, each with the number of its first line.

    With a ``start`` of 1 they begin at the second line, and the first is a chunk
    by itself.  So is a line that is left over at the end.
    """
    if text is None:
        return
    lines = text.split("\n")
    if start:
        yield 0, lines[:start]
    for line in range(start, len(lines), 2):
        yield line, lines[line : line + 2]


def _digests(text: str | None) -> dict[int, bytes]:
    """The digest of every two neighbouring lines, by the number of the first."""
    return {
        line: sha256("\n".join(chunk).encode("utf-8", "surrogatepass")).digest()
        for start in (0, 1)
        for line, chunk in chunks(text, start)
        if len(chunk) == 2
    }


def _first_holders(texts: list[tuple[int, dict[int, bytes]]]) -> dict[bytes, tuple[int, int]]:
    """The first document and line of each chunk in a bucket."""
    held: dict[bytes, tuple[int, int]] = {}
    for doc, digests in texts:
        for line, key in digests.items():
            held[key] = min(held.get(key, (doc, line)), (doc, line))
    return held


def without_repeated_chunks(documents: DataFrame, counts: tuple[str, ...] = ("n_lines", "n_removed")) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, and the ``counts`` asked for.

    A line goes if it and a neighbour also stand together earlier: in a document
    of smaller ``doc_id``, or further up in the same one without overlap.
    Documents without an id come last.  All rows stay: a text whose every line
    goes becomes empty, a null text stays null with zero lines.  Rows that repeat
    an id and a text are treated alike.
    """
    docs = bucketed(documents, bucket_count(documents))

    def digested(table: pa.Table) -> list[tuple[int, dict[int, bytes]]]:
        return [(doc, _digests(text)) for doc, text in zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)]

    def local(table: pa.Table) -> pa.Table:
        held = _first_holders(digested(table))
        ids, lines = zip(*held.values(), strict=True) if held else ((), ())
        return pa.table({
            "bucket": pa.array([table["bucket"][0].as_py()] * len(held), pa.int32()),
            "digest": pa.array(held, pa.binary()),
            "doc_id": pa.array(ids, pa.int64()),
            "line": pa.array(lines, pa.int32()),
        })

    named = docs.groupBy("bucket").applyInArrow(local, "bucket int, digest binary, doc_id long, line int")
    place = F.struct("doc_id", "line")
    elsewhere = (
        named.withColumn("first", F.min(place).over(Window.partitionBy("digest")))
        .where(F.col("first") < place)
        .select("bucket", "digest", F.col("first.doc_id").alias("doc_id"), F.col("first.line").alias("line"))
    )

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        found = digested(table)
        first = _first_holders(found)
        first.update(zip(earlier["digest"].to_pylist(), zip(earlier["doc_id"].to_pylist(), earlier["line"].to_pylist(), strict=True), strict=True))
        texts, n_lines, n_removed = [], [], []
        for (doc, digests), text in zip(found, table["text"].to_pylist(), strict=True):
            gone: set[int] = set()
            for line, key in digests.items():
                overlaps = first[key] == (doc, line - 1) and digests.get(line - 1) == key
                if first[key] != (doc, line) and not overlaps:
                    gone |= {line, line + 1}
            lines = [] if text is None else text.split("\n")
            texts.append(None if text is None else "\n".join(x for k, x in enumerate(lines) if k not in gone))
            n_lines.append(len(lines))
            n_removed.append(len(gone))
        return pa.table({"rest": table["rest"], "text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    schema = f"rest {docs.schema['rest'].dataType.simpleString()}, text string, n_lines long, n_removed long"
    done = docs.groupBy("bucket").cogroup(elsewhere.groupBy("bucket")).applyInArrow(cut, schema)
    columns = [F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in documents.columns]
    return done.select(*columns, *counts)
