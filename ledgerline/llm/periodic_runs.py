"""Runs of words that repeat with a fixed period, such as a sentence said five times over.

A run is a stretch of consecutive words in which words ``period`` apart are the
same, and that no neighbouring word extends.  Words are appended one by one.
The suffix links of their automaton form a tree in which each node knows where its
words ended last.  A new word renews that on the whole way to the root, and a
link-cut tree hands over the stretches of this way that had one end in common:
``n`` words that end here and ended ``period`` words ago make a square if
``period <= n``, and its run goes on for as long as later words find the same start.

Only words that can be part of a run go into the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import hashes, window_hashes, words

LEAST_WORDS = 12
"""Words in the shortest run that counts; shorter ones are common in lists and phrases."""

Run = tuple[int, int, int]


def suffix_links(items: list[bytes]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``items`` as ``(link, length, whole)``.

    ``link`` leads from each state to that of its longest shorter ending, and
    ``length`` counts the items of a state's longest sequence.  ``whole[k]`` is the
    state of the first ``k + 1`` items.  State 0 stands for no items.
    """
    ahead: list[dict[bytes, int]] = [{}]
    link, length, whole = [0], [0], []
    last = 0
    for item in items:
        new = len(ahead)
        ahead.append({})
        length.append(length[last] + 1)
        link.append(0)
        state, root = last, False
        while item not in ahead[state]:
            ahead[state][item] = new
            if state == 0:
                root = True
                break
            state = link[state]
        if not root:
            found = ahead[state][item]
            if length[found] != length[state] + 1:
                copy = len(ahead)
                ahead.append(ahead[found].copy())
                length.append(length[state] + 1)
                link.append(link[found])
                link[found] = copy
                while ahead[state].get(item) == found:
                    ahead[state][item] = copy
                    if state == 0:
                        break
                    state = link[state]
                found = copy
            link[new] = found
        last = new
        whole.append(new)
    return link, length, whole


class LastEnds:
    """Where the sequences of each automaton state ended last, kept in a link-cut tree.

    States with the same last end lie on one path of the tree of suffix links.  Such
    a path is a splay tree ordered by depth, whose topmost node holds the end.
    """

    def __init__(self, link: list[int]):
        self.up = link[:]
        self.left, self.right = [0] * len(link), [0] * len(link)
        self.end = [-1] * len(link)

    def _to_top(self, x: int) -> None:
        up, left, right, end = self.up, self.left, self.right, self.end
        while True:
            p = up[x]
            if p == 0 or (left[p] != x and right[p] != x):
                return
            g = up[p]
            inner = g != 0 and (left[g] == p or right[g] == p)
            turns = ((p, g), (x, p)) if inner and (left[g] == p) == (left[p] == x) else ((x, p), (x, g)) if inner else ((x, p),)
            for child, parent in turns:
                above = up[parent]
                if left[parent] == child:
                    moved = left[parent] = right[child]
                    right[child] = parent
                else:
                    moved = right[parent] = left[child]
                    left[child] = parent
                if moved:
                    up[moved] = parent
                up[parent], up[child] = child, above
                if above and left[above] == parent:
                    left[above] = child
                elif above and right[above] == parent:
                    right[above] = child
                else:
                    end[child] = end[parent]

    def renew(self, state: int, end: int) -> Iterator[tuple[int, int]]:
        """Let all endings of ``state`` end at ``end``; yields ``(deepest state, its last end)`` for each path met."""
        ends, right, below = self.end, self.right, 0
        while state:
            self._to_top(state)
            yield state, ends[state]
            if right[state]:
                ends[right[state]] = ends[state]
            right[state] = below
            below, state = state, self.up[state]
        ends[below] = end


def runs_of(items: list[bytes]) -> dict[tuple[int, int], int]:
    """The end, exclusive, of every run of at least two periods, by its start and its smallest period."""
    link, length, whole = suffix_links(items)
    last, found = LastEnds(link), {}
    for place, state in enumerate(whole):
        for node, end in last.renew(state, place):
            period = place - end
            if end >= 0 and period <= length[node]:
                found[place + 1 - length[node] - period, period] = place + 1
    return found


def _repetitive(item_hashes: np.ndarray, least: int) -> Iterator[tuple[int, int]]:
    """Stretches of items outside of which no run of ``least`` items lies, nor a part of one.

    Each half of the ``least`` items in a run occurs again in the same run, so items
    outside such repeated windows are in no run.  What is left is looked at anew,
    as windows may have been repeated only in other stretches.
    """
    width = least // 2
    windows = window_hashes(item_hashes, width)
    ahead = [(0, len(item_hashes), 0)]
    while ahead:
        start, end, depth = ahead.pop()
        part = windows[start : max(start, end - width + 1)]
        ordered = np.sort(part)
        again = ordered[1:][ordered[1:] == ordered[:-1]]
        if not len(again):
            continue
        at = np.flatnonzero(np.isin(part, again))
        gaps = np.flatnonzero(np.diff(at) > width)
        starts, ends = start + at[np.append(0, gaps + 1)], start + at[np.append(gaps, len(at) - 1)] + width
        if depth == 9 or (starts[0], ends[0]) == (start, end):
            yield from ((a, b) for a, b in zip(starts.tolist(), ends.tolist(), strict=True) if b - a >= least)
        else:
            ahead += [(a, b, depth + 1) for a, b in zip(starts.tolist(), ends.tolist(), strict=True) if b - a >= least]


def periodic_runs(items: list[bytes], least: int = LEAST_WORDS) -> list[Run]:
    """``(start, length, period)`` of the runs of at least ``least`` items and two periods, in order."""
    out = []
    for start, end in _repetitive(hashes(items), least):
        for (first, period), after in runs_of(items[start:end]).items():
            if after - first >= least:
                out.append((start + first, after - first, period))
    return sorted(out, key=lambda run: (run[0], run[2]))


def collapsed(items: list[bytes], runs: list[Run]) -> bytes:
    """``items`` joined by spaces, with each run cut to its first period."""
    gone = np.zeros(len(items), bool)
    for start, length, period in runs:
        gone[start + period : start + length] = True
    return b" ".join(x for x, out in zip(items, gone.tolist(), strict=True) if not out) if runs else b" ".join(items)


RUNS = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


def with_runs(documents: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each row of ``documents``.

    ``runs`` holds ``(start, length, period)`` in words, counted from 0, ordered by
    start and period.  ``collapsed`` is the text with single spaces and only the
    first period of each run.  Null, empty and blank texts have no runs and
    collapse to an empty text.  Rows are judged one by one, so repeated ones get
    the same result, and an empty table gives an empty one.
    """

    def found(texts: pd.Series) -> pd.DataFrame:
        runs, left = [], []
        for text in texts:
            items = words(text)
            spans = periodic_runs(items, least)
            runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in spans])
            left.append(collapsed(items, spans).decode("utf-8", "replace"))
        return pd.DataFrame({"runs": pd.Series(runs, dtype="object"), "collapsed": pd.Series(left, dtype="object")})

    found.__annotations__ = {"texts": pd.Series, "return": pd.DataFrame}
    return documents.select("doc_id", F.pandas_udf(found, RUNS)("text").alias("found")).select("doc_id", "found.*")
