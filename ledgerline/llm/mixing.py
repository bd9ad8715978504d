"""Mixing of sources to target weights by nested hash thresholds.

Every document has a fixed position between 0 and 1 from a hash.  A source takes
its documents whole as often as its target allows, and once more those below a
threshold.  The threshold comes from a histogram of words by source and position;
only the bucket in which the budget ends is looked at again, more finely.  No rows
are sorted, and a larger budget always takes a superset of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.ranking import sorted_rank
from ledgerline.llm.words import free_name
from ledgerline.table.storage import ensure_checkpoint_dir

BUCKET_BITS = 10
LEVELS = 3
WEIGHTS = (3.0, 1.0, 2.0)


def word_count(text: str) -> Column:
    """The number of words in a column of texts; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to ``sizes``, which has one row ``(source, source_size)`` for each source.

    Sources weigh ``weights`` in turn, by code point with null last, and share
    ``share`` of all words.  No target exceeds ``most`` times its source's size;
    the excess goes to the others by weight until none is above.
    """
    ranked = sorted_rank(sizes, [F.col("source").asc_nulls_last()], name="rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") - 1).cast("int") % len(weights) + 1)
    weighed = ranked.select("source", "source_size", weight.alias("weight"))
    limit, fits = F.col("source_size") * most, None
    total = (weighed.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = None, 0
    while True:
        fits = F.lit(True) if level is None else limit > F.col("weight") * level
        found = weighed.agg(
            F.sum(F.when(fits, F.col("weight"))).alias("weight"), F.sum(F.when(~fits, limit)).alias("taken"), F.count_if(~fits).alias("full")
        ).first()
        if level is not None and found.full == full:
            break
        full = found.full
        if not found.weight:
            break
        level = (total - (found.taken or 0)) / found.weight
    target = F.least(limit, F.col("weight") * F.lit(level or 0.0))
    return weighed.select("source", "source_size", target.cast("double").alias("target"))


def _bucket(position: Column, level: int) -> Column:
    """The bucket of a 62-bit position at a level of the histogram, counted within its parent."""
    return F.shiftright(position, 62 - BUCKET_BITS * level).bitwiseAND(F.lit((1 << BUCKET_BITS) - 1))


def mixed(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How many words a mix takes from each row of ``documents``.

    Returns ``doc_id``, ``size`` (words of the text), ``source_size``, ``target`` (both
    of the row's source) and ``taken``, a whole multiple of ``size`` up to ``most``
    times it, rounded up.  Null texts have no words; a null source is a source.  Rows
    that repeat id and text share their position, so they are taken together.
    """
    found = _placed(documents, weights, share, most, ("doc_id",))
    return found.select("row.doc_id", "size", "source_size", "target", "taken")


def taken_documents(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The rows of ``documents`` that a mix takes, and those without words.

    Adds ``taken``, how many words it takes of each; underscores are added to the name
    if ``documents`` has such a column.
    """
    found = _placed(documents, weights, share, most, tuple(documents.columns)).where("taken > 0 or size = 0")
    return found.select("row.*", F.col("taken").alias(free_name("taken", documents.columns)))


def _placed(documents: DataFrame, weights: tuple[float, ...], share: float, most: float, columns: tuple[str, ...]) -> DataFrame:
    """``row`` with ``columns`` of each document, and the columns of ``mixed``."""
    ensure_checkpoint_dir(documents.sparkSession)
    position = F.shiftrightunsigned(F.xxhash64("doc_id", F.xxhash64("text")), 2)
    rows = documents.select(
        F.struct(*columns).alias("row"), F.col("source").cast("string").alias("source"), word_count("text").alias("size"), position.alias("position")
    ).checkpoint()
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    times = F.floor(F.try_divide(F.col("target"), F.col("source_size")))
    budget = F.col("target") - times * F.col("source_size")
    state = targets.select("source", "source_size", "target", F.coalesce(times, F.lit(0)).alias("times"), F.coalesce(budget, F.lit(0.0)).alias("budget"), F.lit(0).cast("long").alias("threshold"))
    for level in range(1, LEVELS + 1):
        inside = F.shiftright("position", 62 - BUCKET_BITS * (level - 1)) == F.shiftright("threshold", 62 - BUCKET_BITS * (level - 1))
        bounds = state.select(F.col("source").alias("of"), "threshold")
        words = rows.join(bounds, F.col("source").eqNullSafe(F.col("of"))).where(inside) if level > 1 else rows
        histogram = words.groupBy("source", _bucket(F.col("position"), level).alias("bucket")).agg(F.sum("size").alias("words"))
        ordered = histogram.groupBy("source").agg(F.sort_array(F.collect_list(F.struct("bucket", "words"))).alias("buckets"))
        state = _refined(state, ordered, level).checkpoint()
    known = rows.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    taken = F.col("size") * (F.col("times") + (F.col("position") < F.col("threshold")).cast("long"))
    return known.select("row", "size", "source_size", "target", taken.alias("taken"))


def _refined(state: DataFrame, histogram: DataFrame, level: int) -> DataFrame:
    """Move each threshold to the start of the bucket in which its budget ends.

    At the last level a bucket holds a document or so; the threshold then passes
    it if that comes nearer to the budget.  ``histogram`` has at most
    ``2 ** BUCKET_BITS`` buckets for each source.
    """
    over = 0.5 if level == LEVELS else 1.0
    passed = F.aggregate(
        "buckets",
        F.struct(F.lit(0).cast("long").alias("bucket"), F.lit(0).cast("long").alias("words"), F.lit(False).alias("over")),
        lambda acc, x: F.when(acc["over"] | (acc["words"] + x["words"] * over > F.col("budget")), F.struct(
            F.when(acc["over"], acc["bucket"]).otherwise(x["bucket"]).alias("bucket"), acc["words"].alias("words"), F.lit(True).alias("over")
        )).otherwise(F.struct((x["bucket"] + 1).alias("bucket"), (acc["words"] + x["words"]).alias("words"), F.lit(False).alias("over"))),
    )
    joined = state.join(histogram.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").withColumn("passed", passed)
    moved = F.col("threshold") + F.shiftleft(F.coalesce("passed.bucket", F.lit(0)), 62 - BUCKET_BITS * level)
    return joined.select("source", "source_size", "target", "times", (F.col("budget") - F.coalesce("passed.words", F.lit(0))).alias("budget"), moved.alias("threshold"))
