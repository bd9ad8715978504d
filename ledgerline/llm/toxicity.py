"""Toxicity scores that do not hang on which group a text mentions.

A sparse logistic model over the words of a text is fitted with a second aim:
each labelled text that names a group is also read with the name of another
group in its place, and any change of score is penalised.  A name alone thus
earns no weight, even where the labelled toxic texts mention it often.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20
"""Words are told apart by a hash to so many slots."""
STEMS = (5, 6, 7)
"""The first so many letters of longer words count as words too, for their other forms."""

# Names of groups, by kind; a counterfactual puts the next name of the kind in place of one.
IDENTITY_TERMS = (
    ("women", "men", "mujeres", "hombres", "frauen", "männer", "femmes", "hommes"),
    ("woman", "man", "mujer", "hombre", "frau", "mann", "femme", "homme"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "queer"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "natives", "foreigners", "locals"),
)
_EDGES = ".,;:!?\"'()[]{}*«»„“”…-"


def text_words(text: str | None) -> set[str]:
    """The different words of a whole text, lower-cased, without punctuation around them."""
    return {x.strip(_EDGES) for x in set(text.lower().split())} - {""} if text else set()


def _slots(found: set[str]) -> np.ndarray:
    found = found.union(*({x[:k] + "-" for x in found if len(x) > k} for k in STEMS))
    return np.unique(np.fromiter((crc32(x.encode("utf-8", "surrogatepass")) % SLOTS for x in found), np.int64, len(found)))


def swapped(found: set[str], terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> set[str]:
    """``found`` with every identity term replaced by the next one of its kind."""
    after = {a: b for kind in terms for a, b in zip(kind, kind[1:] + kind[:1], strict=True)}
    return {after.get(x, x) for x in found}


@dataclass
class _Rows:
    """Sparse 0/1 rows over the slots ``known``, which are sorted."""

    row: np.ndarray
    slot: np.ndarray
    count: int
    known: int

    @classmethod
    def of(cls, lists: list[np.ndarray], known: np.ndarray) -> _Rows:
        row = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
        slot = np.concatenate([*lists, np.empty(0, np.int64)]).astype(np.int64)
        at = np.minimum(np.searchsorted(known, slot), max(len(known) - 1, 0))
        there = known[at] == slot if len(known) else np.zeros(len(slot), bool)
        return cls(row[there], at[there], len(lists), len(known))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.slot], self.count)

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.slot, values[self.row], self.known)


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """How likely a text is toxic, 0 to 1; an empty one has no toxic words."""
        return float(1 / (1 + np.exp(-np.clip(self.weights[_slots(text_words(text))].sum() + self.bias, -30, 30))))


def train(slots: list[np.ndarray], other: list[np.ndarray], labels: np.ndarray, counterfactual: float = 10.0, sparsity: float = 0.0015, steps: int = 400) -> ToxicityModel:
    """Fit to rows of word slots, and to the slots of the same rows with identity terms swapped.

    ``counterfactual`` weighs squared changes of score between a row and its
    counterpart, ``sparsity`` the absolute weights of words.
    """
    if not len(labels) or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(np.zeros(SLOTS), float(np.log(share / (1 - share))))
    # Slots of a single row can tell nothing about others.
    found, count = np.unique(np.concatenate(slots), return_counts=True)
    known = found[count > 1]
    rows = _Rows.of(slots, known)
    pairs = [k for k in range(len(slots)) if not np.array_equal(slots[k], other[k])]
    ours, theirs = _Rows.of([slots[k] for k in pairs], known), _Rows.of([other[k] for k in pairs], known)
    n, share = len(labels), labels.mean()
    importance = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)) / n
    # Frequent words get smaller steps, as they add up over rows.
    often = rows.back(importance) / 4 + 2 * counterfactual * (ours.back(np.ones(len(pairs))) + theirs.back(np.ones(len(pairs)))) / n
    pace = 1 / (8 * (often + 1e-3))
    weights, bias, ahead, ahead_bias, speed = np.zeros(len(known)), 0.0, np.zeros(len(known)), 0.0, 1.0
    for _ in range(steps):
        error = (1 / (1 + np.exp(-np.clip(rows.times(ahead) + ahead_bias, -30, 30))) - labels) * importance
        change = ours.times(ahead) - theirs.times(ahead)
        slope = rows.back(error) + 2 * counterfactual / n * (ours.back(change) - theirs.back(change))
        moved = ahead - pace * slope
        moved = np.sign(moved) * np.maximum(np.abs(moved) - pace * sparsity, 0)
        moved_bias = ahead_bias - error.sum()
        if (ahead - moved) @ ((moved - weights) / pace) > 0:
            speed = 1.0
        faster = (1 + np.sqrt(1 + 4 * speed**2)) / 2
        ahead, ahead_bias = moved + (speed - 1) / faster * (moved - weights), moved_bias
        weights, bias, speed = moved, moved_bias, faster
    spread = np.zeros(SLOTS)
    spread[known] = weights
    return ToxicityModel(spread, bias)


def fit(documents: DataFrame, labels: DataFrame, most_rows: int = 8000) -> ToxicityModel:
    """Learn from at most ``most_rows`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  Only the word slots of the
    chosen documents come to the driver.
    """
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)

    @F.pandas_udf("ours array<int>, theirs array<int>")
    def slots(texts: pd.Series) -> pd.DataFrame:
        found = [text_words(x) for x in texts]
        return pd.DataFrame({"ours": [_slots(x).astype(np.int32) for x in found], "theirs": [_slots(swapped(x)).astype(np.int32) for x in found]})

    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", slots("text").alias("slots"), "label")
    found = rows.select("doc_id", "slots.*", "label").toArrow().sort_by("doc_id")
    ours, theirs = ([np.asarray(x, np.int64) for x in found[c].to_numpy(zero_copy_only=False)] for c in ("ours", "theirs"))
    return train(ours, theirs, found["label"].to_numpy())


def with_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the toxicity of each whole ``text``; null texts count as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(x) for x in texts], dtype="float64")

    return documents.withColumn(name, score("text"))
