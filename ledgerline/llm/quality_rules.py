"""Rules that tell running text from junk: counts of a text, and how much it reads like trusted texts.

Words and pairs of neighbouring words are hashed to a fixed number of slots.  Over
all documents, and over the trusted ones among them, the share of each slot is a
multinomial distribution; the logarithm of their ratio is the slot's weight.  A
text scores the mean weight of its words and pairs, so long texts have no
advantage, and the same threshold decides on every one.

All of it is made of DataFrame expressions.  The driver sees one number per slot.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import array_literal
from ledgerline.llm.expressions import let

SLOTS = 1 << 13
"""Slots that words and pairs share."""
REPEAT_WORDS = 8
"""Words in a window that counts as repeated if it occurs again; a power of two."""
LEAST_WORDS = 20
MOST_REPEATED = 30
"""Percentage of words in repeated windows from which on a text fails."""
KEPT_FROM = -0.1
"""Score from which a text is kept.  Trusted texts score above 0, and texts with many odd words far below."""

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD), F.lit(0))


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda x: F.xxhash64(x))


def _joined(hashes: Column, step: int) -> Column:
    """The hash of each element with the one ``step`` places on; the last ``step`` elements have none."""
    whole = F.transform(hashes, lambda x, k: F.xxhash64(x, F.get(hashes, k + step)))
    return F.slice(whole, F.lit(1), F.greatest(F.size(hashes) - step, F.lit(0)))


def _slot(x: Column) -> Column:
    return x.bitwiseAND(F.lit(SLOTS - 1)).cast("int")


def slot_weights(documents: DataFrame, trusted: DataFrame, most_trusted: int = 100_000) -> list[float]:
    """The weight of each slot: how much likelier it is in trusted documents than in all.

    ``trusted`` has the ``doc_id`` of trusted documents.  If there are more than
    ``most_trusted``, those with the smallest hashes stand for them, so that each task
    can hold them; all words of all documents count.  Where no trusted document has
    words, all weights are 0.
    """
    chosen = trusted.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen.withColumn("trusted", F.lit(True))), "doc_id", "left")
    grams = let(_hashes(_words("text")), lambda single: F.concat(single, _joined(single, 1)))
    slots = marked.select("trusted", F.explode(grams).alias("hash"))
    counts = slots.groupBy(_slot(F.col("hash")).alias("slot")).agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    found = {r.slot: (r.raw, r.target) for r in counts.collect()}
    raw, target = (sum(x[k] for x in found.values()) for k in (0, 1))
    if not target:
        return [0.0] * SLOTS
    weights = []
    for slot in range(SLOTS):
        in_all, in_trusted = found.get(slot, (0, 0))
        share = (in_all + 1) / (raw + SLOTS)
        # Trusted texts start with the shares of all documents, as if a thousand more words had been seen.
        weights.append(log((in_trusted + 1000 * share) / (target + 1000) / share))
    return weights


def _in_repeated_windows(windows: Column) -> Column:
    """How many words the windows cover whose hash occurs twice or more."""
    start = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-REPEAT_WORDS).alias("last"))

    def cover(state: Column, place: Column) -> Column:
        more = F.least(F.lit(REPEAT_WORDS), place - state["last"])
        return F.struct((state["covered"] + more).alias("covered"), place.alias("last"))

    def covered(places: Column) -> Column:
        """``places`` are in the order of their hashes, so equal ones are neighbours."""
        again = F.filter(places, lambda x, k: (x["hash"] == F.get(places, k - 1)["hash"]) | (x["hash"] == F.get(places, k + 1)["hash"]))
        return F.aggregate(F.array_sort(F.transform(again, lambda x: x["place"])), start, cover, lambda state: state["covered"])

    placed = F.transform(windows, lambda x, k: F.struct(x.alias("hash"), k.alias("place")))
    some = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(some, let(F.array_sort(placed), covered)).otherwise(F.lit(0).cast("long"))


def judged(documents: DataFrame, weights: list[float], kept_from: float = KEPT_FROM) -> DataFrame:
    """The counts, the score and the verdict for each row of ``documents``, which has ``doc_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one),
    ``n_repeat_words`` (words in windows of eight that occur twice or more),
    ``base_failed`` (too few words or too many repeated ones), ``score`` and
    ``kept``.  Null, empty and blank texts have counts and score 0 and fail.
    Windows are the same if their 64-bit hashes are.  Rows are judged one by one,
    so repeated ones get the same verdict.
    """
    text = F.coalesce("text", F.lit(""))
    slots = array_literal(weights, "array<double>")

    def repeated_lines(lines: Column) -> Column:
        return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")

    def of_hashes(words: Column, single: Column, pairs: Column) -> Column:
        def total(hashes: Column) -> Column:
            return F.aggregate(hashes, F.lit(0.0), lambda s, x: s + F.get(slots, _slot(x)))

        score = F.coalesce(F.try_divide(total(single) + total(pairs), F.size(single) + F.size(pairs)), F.lit(0.0))
        repeats = let(_joined(pairs, 2), lambda fours: let(_joined(fours, 4), _in_repeated_windows))
        return let(F.struct(F.size(words).cast("long").alias("n_words"), repeats.alias("n_repeat_words"), score.alias("score")), lambda x: verdict(words, x))

    def verdict(words: Column, x: Column) -> Column:
        failed = (x["n_words"] < LEAST_WORDS) | (100 * x["n_repeat_words"] > MOST_REPEATED * x["n_words"])
        return F.struct(
            x["n_words"].alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.size(F.split(text, _SYMBOL, -1)) - 1).cast("long").alias("n_symbols"),
            let(F.filter(F.split(text, "\n", -1), lambda line: line.rlike(_WORD)), repeated_lines).alias("n_dup_lines"),
            x["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            x["score"].alias("score"),
            (~failed & (x["score"] >= kept_from)).alias("kept"),
        )

    def of_words(words: Column) -> Column:
        return let(_hashes(words), lambda single: let(_joined(single, 1), lambda pairs: of_hashes(words, single, pairs)))

    return documents.select("doc_id", let(_words("text"), of_words).alias("found")).select("doc_id", "found.*")
