"""Labels of documents, split into rows to learn from and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """A number from 0 to ``folds - 1`` that depends on the id alone."""
    text = F.coalesce((F.col(doc_id) if isinstance(doc_id, str) else doc_id).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % folds


def one_label_each(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` with the larger label where a document has several; null ids and labels go."""
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    return known.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
