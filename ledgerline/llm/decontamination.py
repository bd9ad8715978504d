"""Benchmark items that documents contain, exactly or with a few edits.

With an error budget of ``k`` edits, an item is split into ``k + 1`` pieces; at
least one of them stands unchanged wherever the item occurs within that budget.
Exact hits of all pieces are found in one pass over a text, and around each hit
Myers' bit-parallel algorithm computes the edit distance to the whole item.

Benchmark items are a query set: they go to the tasks in blocks of bounded size, all
blocks one after the other.  The driver and each task hold all items, so a benchmark
has to fit into their memory; some hundred million characters do.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import free_name

BLOCK_CHARS = 4_000_000
"""Characters of benchmark items that one pass over the documents looks for."""


def normal(text: str | None) -> str:
    """Lower case, with single spaces between words; empty for null."""
    return " ".join(text.lower().split()) if text else ""


def _distances(pattern: str, text: str, from_start: bool) -> Iterator[int]:
    """The edits between ``pattern`` and what ends at each character of ``text``.

    That is the best piece of text ending there, or with ``from_start`` the whole text so far.
    """
    places: dict[str, int] = {}
    for k, char in enumerate(pattern):
        places[char] = places.get(char, 0) | 1 << k
    distance = len(pattern)
    full, last = (1 << distance) - 1, 1 << distance - 1
    plus, minus, first = full, 0, int(from_start)
    for char in text:
        equal = places.get(char, 0)
        down = equal | minus
        across = (((equal & plus) + plus) ^ plus) | equal
        more, less = minus | ~(across | plus) & full, plus & across
        if more & last:
            distance += 1
        elif less & last:
            distance -= 1
        more, less = (more << 1 | first) & full, less << 1 & full
        plus, minus = less | ~(down | more) & full, more & down
        yield distance


def least_edits(pattern: str, text: str, budget: int) -> int | None:
    """The fewest edits that turn ``pattern`` into some substring of ``text``; None above ``budget``."""
    if pattern in text:
        return 0
    best = min(_distances(pattern, text, False), default=len(pattern))
    return min(best, len(pattern)) if min(best, len(pattern)) <= budget else None


def _is_edge(text: str, place: int) -> bool:
    """Whether no word goes on across ``place``."""
    return not (0 < place < len(text) and text[place - 1].isalnum() and text[place].isalnum())


def edits_of_words(pattern: str, text: str, near: int, budget: int) -> int | None:
    """The fewest edits between ``pattern`` and whole words of ``text`` that begin within ``budget`` of ``near``."""
    least, most = max(0, near - budget), near + len(pattern) + budget
    if least_edits(pattern, text[least:most], budget) is None:
        return None
    best = budget + 1
    for start in range(least, min(near + budget, len(text) - 1) + 1):
        if _is_edge(text, start):
            ends = enumerate(_distances(pattern, text[start : start + len(pattern) + budget], True), start + 1)
            best = min([best, *(edits for end, edits in ends if edits < best and _is_edge(text, end))])
    return best if best <= budget else None


class Items:
    """Benchmark items, ready to be looked for in texts."""

    def __init__(self, items: list[tuple[int | None, str]], edit_share: float):
        self.items = [(key, text, int(len(text) * edit_share)) for key, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:end], []).append((n, start))
        self.pieces = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.pieces.add_word(piece, (len(piece), owners))
        self.pieces.make_automaton()

    def found_in(self, text: str | None) -> list[tuple[int | None, int]]:
        """Each item that occurs in ``text`` within its budget, with the fewest edits."""
        whole, tried, best = normal(text), set(), {}
        if not whole or not len(self.pieces):
            return []
        for end, (length, owners) in self.pieces.iter(whole):
            for n, offset in owners:
                start = end + 1 - length - offset
                if best.get(n) == 0 or (n, start) in tried:
                    continue
                tried.add((n, start))
                _, item, budget = self.items[n]
                edits = edits_of_words(item, whole, start, budget)
                if edits is not None:
                    best[n] = min(edits, best.get(n, edits))
        return [(self.items[n][0], edits) for n, edits in sorted(best.items())]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    block, size = [], 0
    for key, text in benchmark.select("item_id", "text").orderBy("item_id", "text").toLocalIterator():
        if found := normal(text):
            block.append((key, found))
            size += len(found)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _finder(items: list[tuple[int | None, str]], edit_share: float) -> Column:
    def found(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = Items(items, edit_share)
        for texts in parts:
            yield pd.Series([[{"item_id": key, "edits": n} for key, n in known.found_in(x)] for x in texts], dtype="object")

    found.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(found, "array<struct<item_id:long,edits:int>>")("text")


def contained_items(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.05, name: str = "items") -> DataFrame:
    """Add the benchmark items that each text contains, as an array of ``(item_id, edits)``.

    Letter case and the kind of white space make no difference.  An item is found
    as whole words only, not inside others.  ``edit_share``
    of an item's characters, rounded down, may differ.  Items that are null,
    empty or blank are in no text; null and empty texts contain nothing.  Rows of
    ``benchmark`` that repeat are found repeatedly.
    """
    found = [_finder(block, edit_share) for block in _blocks(benchmark)]
    nothing = F.array().cast("array<struct<item_id:long,edits:int>>")
    return documents.withColumn(name, F.concat(*found) if found else nothing)


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame, edit_share: float = 0.05) -> DataFrame:
    """The rows of ``documents`` whose text contains no benchmark item."""
    name = free_name("items", documents.columns)
    return contained_items(documents, benchmark, edit_share, name).where(F.size(name) == 0).drop(name)
