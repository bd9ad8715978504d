"""Document quality from text statistics: kernel ridge regression with calibrated scores.

A Gaussian kernel over a dozen statistics of a text is approximated by random
Fourier features, so that fitting needs only sums over the labelled rows: each
partition adds up its part of the normal equations, and what reaches the driver
has the size of the feature count squared, however many rows are labelled.
Isotonic regression on a histogram of the fitted scores turns them into shares
of good documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.table.storage import ensure_checkpoint_dir

SYMBOLS = b"#$%&*|<>{}[]\\^~=+_@/"
BINS = 1000

_CLASSES = np.zeros((256, 8))
for _k, _bytes in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", SYMBOLS, b"\n", bytes(range(128, 256)))):
    _CLASSES[list(_bytes), _k] = 1


def statistics(text: str | None) -> np.ndarray:
    """Statistics of a whole text; those of an empty one for null."""
    raw = text.encode("utf-8", "surrogatepass") if text else b""
    found = raw.split()
    n = len(found)
    if not n:
        return np.zeros(14)
    classes = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / len(raw)
    lengths = np.fromiter(map(len, found), np.float64, n)
    lines = raw.split(b"\n")
    return np.r_[
        np.sqrt(classes),
        np.log1p(n) / 4,
        np.log1p(lengths.mean()),
        np.log1p(lengths.std()),
        len(set(found)) / n,
        len(set(lines)) / len(lines),
        np.log1p(n / len(lines)) / 4,
    ]


def with_statistics(documents: DataFrame, name: str = "statistics") -> DataFrame:
    """Add the statistics of ``text`` as an array of doubles."""

    @F.pandas_udf("array<double>")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(x) for x in texts])

    return documents.withColumn(name, of("text"))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.empty((0, 14))


def _summed(rows: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part(statistics, labels)`` over batches of ``rows``, added up on the executors."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [part(_matrix(b.column(0)), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if sums:
            yield pa.record_batch([pa.array([sum(sums).ravel()])], names=["total"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            for x in b.column(0).to_numpy(zero_copy_only=False):
                total = x if total is None else total + x
        if total is not None:
            yield pa.record_batch([pa.array([total])], names=["total"])

    kind = "total array<double>"
    found = rows.mapInArrow(first, kind).repartition(16).mapInArrow(again, kind).coalesce(1).mapInArrow(again, kind).first()
    return np.array(found.total) if found else None


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    shares: np.ndarray

    def features(self, x: np.ndarray) -> np.ndarray:
        waves = np.cos((x - self.mean) / self.scale @ self.directions + self.phases)
        return np.c_[waves * np.sqrt(2 / len(self.phases)), np.ones(len(x))]

    def raw(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self.features(x) @ self.weights, 0, 1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """How likely each row of statistics is a good document, 0 to 1."""
        return np.clip(np.interp(self.raw(x), self.knots, self.shares), 0, 1)


def _isotonic(positions: np.ndarray, shares: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pooled neighbours: the mean position and share of each block, rising in both."""
    blocks: list[list[float]] = []
    for x, y, n in zip(positions, shares, counts, strict=True):
        blocks.append([x * n, y * n, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    found = np.array(blocks)
    return found[:, 0] / found[:, 2], found[:, 1] / found[:, 2]


def fit(labelled: DataFrame, features: int = 192, ridge: float = 1e-3, width: float = 4.0, seed: int = 7) -> QualityModel:
    """Learn from the columns ``statistics`` and ``label`` (0 or 1) of ``labelled``.

    ``features`` is the number of random Fourier features, ``width`` that of the
    Gaussian kernel in standard deviations, ``ridge`` the penalty for each row.
    Without any labelled row every score is 0.5.
    """
    rows = labelled.select("statistics", "label")
    moments = _summed(rows, lambda x, _: np.r_[len(x), x.sum(0), (x * x).sum(0)])
    if moments is None:
        return QualityModel(np.zeros(14), np.ones(14), np.zeros((14, 1)), np.zeros(1), np.zeros(2), np.array([0.0]), np.array([0.5]))
    n, size = moments[0], len(moments) // 2
    mean = moments[1 : size + 1] / n
    scale = np.sqrt(np.maximum(moments[size + 1 :] / n - mean**2, 1e-6))
    rng = np.random.default_rng(seed)
    directions, phases = rng.normal(size=(size, features)) / width, rng.uniform(0, 2 * np.pi, features)
    model = QualityModel(mean, scale, directions, phases, np.zeros(features + 1), np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return z.T @ np.c_[z, y]

    sums = _summed(rows, equations).reshape(features + 1, features + 2)
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * n * np.eye(features + 1), sums[:, -1])

    def histogram(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = np.minimum((model.raw(x) * BINS).astype(int), BINS - 1)
        return np.r_[np.bincount(at, minlength=BINS), np.bincount(at, y, minlength=BINS)]

    counts, good = _summed(rows, histogram).reshape(2, BINS)
    full = counts > 0
    model.knots, model.shares = _isotonic((np.arange(BINS)[full] + 0.5) / BINS, good[full] / counts[full], counts[full])
    return model


def scored(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, score)`` for each row of ``documents``; null texts count as empty.

    ``labels`` has ``doc_id`` and ``label`` of the documents to learn from.  Each
    text is read once; its statistics are kept for fitting and for scoring.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = with_statistics(documents.select("doc_id", "text")).drop("text").checkpoint()
    model = fit(known.join(labels, "doc_id"))

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows)) if len(rows) else [], dtype="float64")

    return known.select("doc_id", score("statistics").alias("score"))


def keep_good(documents: DataFrame, labels: DataFrame, good_from: float) -> DataFrame:
    """The rows of ``documents`` that score ``good_from`` or more.

    Only statistics are joined with labels, never texts.  They are computed again
    to judge the rows, so rows without an id, or with a repeated one, are judged
    by their own text.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    known = with_statistics(documents.select("doc_id", "text")).drop("text").join(labels, "doc_id").checkpoint()
    model = fit(known)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([statistics(x) for x in texts])) >= good_from if len(texts) else [], dtype="bool")

    return documents.where(good("text"))
