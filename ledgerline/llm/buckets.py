"""Documents dealt to buckets, so that what they share can be found bucket by bucket.

Corpus-wide duplicate searches here follow one pattern.  Each bucket of documents
names its distinct passages once, however often they occur in it; the names are
grouped across buckets; and what each bucket has to know comes back to it.  A
passage that a third of all documents share is thus one row for each bucket.
The documents themselves are shuffled once, as Spark reuses that exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_ID = 2**63 - 1
"""Stands for a null ``doc_id``, after all others."""


def partition_count(documents: DataFrame) -> int:
    return int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(documents: DataFrame) -> int:
    """Four buckets for each shuffle partition of the session."""
    return 4 * partition_count(documents)


def bucketed(documents: DataFrame, buckets: int) -> DataFrame:
    """``(bucket, doc_id, text, rest)``; ``rest`` holds the other columns, and ``doc_id`` as it was.

    Rows go by id and text, so rows without an id are spread too.
    """
    rest = [F.col(c) for c in documents.columns if c != "text"]
    at = F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets)).cast("int")
    dealt = documents.select(
        at.alias("bucket"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text", F.struct(*rest).alias("rest")
    )
    return dealt.repartition(partition_count(documents), "bucket")
