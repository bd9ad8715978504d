"""Spelling variants: frequent words and the rarer ones that are one letter away from them.

The words of a vocabulary are the language of a finite acceptor.  Composed with a
transducer that changes, adds or drops exactly one letter, and with the acceptor
again, it accepts the pairs of words that are one edit apart.

Two such words agree in the first or in the last half of their letters.  Spark
therefore deals words by either half.  The words that share one begin in the same
state of the whole acceptor; only what follows from there is built, minimised and
composed.  So a task holds the words of one half at a time, however many there are
in all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.table.storage import ensure_checkpoint_dir

LEAST_LETTERS = 6
LEAST_USES = 5
FORM_FACTOR = 5
"""How many times as often as a word its form has to occur."""

State = tuple[bool, dict[str, int]]


def acceptor(words: Iterable[str]) -> list[State]:
    """The states of the smallest acyclic acceptor of sorted, distinct words; the last one is the start.

    A state tells whether a word may end there, and which state follows on which letter.
    """
    states: list[State] = []
    known: dict[tuple, int] = {}
    path: list[list] = [[False, {}]]
    before = ""

    def close(depth: int) -> None:
        """Settle the states below ``depth`` of the last word; equal ones become one."""
        while len(path) > depth + 1:
            final, ahead = path.pop()
            key = (final, *ahead.items())
            if key not in known:
                known[key] = len(states)
                states.append((final, ahead))
            path[-1][1][before[len(path) - 1]] = known[key]

    for word in words:
        same = 0
        while same < len(before) and same < len(word) and before[same] == word[same]:
            same += 1
        close(same)
        path += [[False, {}] for _ in word[same:]]
        path[-1][0], before = True, word
    close(0)
    states.append((path[0][0], path[0][1]))
    return states


def _shared(states: list[State], a: int, b: int, not_first: str = "") -> Iterator[str]:
    """What both states accept; ``not_first`` is a letter that it may not begin with."""
    ahead = [("", a, b)]
    while ahead:
        text, x, y = ahead.pop()
        (final_x, next_x), (final_y, next_y) = states[x], states[y]
        if final_x and final_y:
            yield text
        for letter in next_x.keys() & next_y.keys():
            if text or letter != not_first:
                ahead.append((text + letter, next_x[letter], next_y[letter]))


def _edited(states: list[State], state: int) -> list[tuple[str, str]]:
    """Pairs that the composition accepts from a state if the edit comes at once.

    A letter added to a row of the same letters counts as added at its end, so no
    pair comes twice.
    """
    ahead = sorted(states[state][1].items())
    changed = [(c + x, d + x) for k, (c, a) in enumerate(ahead) for d, b in ahead[k + 1 :] for x in _shared(states, a, b)]
    return changed + [(x, c + x) for c, a in ahead for x in _shared(states, state, a, c)]


def near_pairs(words: Iterable[str]) -> Iterator[tuple[str, str]]:
    """Each pair of the words that are one edit apart, once.  ``words`` are sorted and distinct."""
    states, edits = acceptor(words), {}
    ahead = [("", len(states) - 1)]
    while ahead:
        start, state = ahead.pop()
        if state not in edits:
            edits[state] = _edited(states, state)
        for x, y in edits[state]:
            yield start + x, start + y
        ahead += [(start + letter, then) for letter, then in states[state][1].items()]


def word_counts(documents: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``(word, n)``: the words of ``text`` with at least so many letters, and how often each occurs.

    Words are whole runs of Latin letters without or with diacritics; only A to Z
    are lower-cased.  Null texts have none.
    """
    letters = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    found = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    return documents.select(F.explode(found).alias("word")).groupBy(F.translate("word", letters, letters.lower()).alias("word")).agg(F.count("*").alias("n"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n, near, near_n)`` for each word and each other word that is one edit away.

    ``vocabulary`` has distinct ``word`` and their ``n``.  An edit adds, drops or
    replaces one code point.
    """
    # Two words of which the longer has ``size`` letters meet among those of the same ``size`` by a half.
    sized = vocabulary.where("word is not null").select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size"))
    half = F.floor(F.col("size") / 2).cast("int")
    first = F.struct(F.lit(False).alias("turned"), F.substring("word", F.lit(1), half).alias("half"), F.substring("word", half + 1, F.length("word")).alias("rest"))
    turned, kept = F.reverse("word"), F.col("size") - half
    last = F.struct(F.lit(True).alias("turned"), F.substring(turned, F.lit(1), kept).alias("half"), F.substring(turned, kept + 1, F.length("word")).alias("rest"))
    dealt = sized.select("size", "n", F.inline(F.array(first, last)))
    place = ["size", "turned", "half"]

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[batch.column(x).to_pylist() for x in (*place, "rest", "n")], strict=True))
        out: list[tuple[str, int, str, int]] = []
        for (size, backwards, start), group in groupby(rows, lambda row: row[:3]):
            uses = {rest: n for *_, rest, n in group}
            if len(uses) < 2:
                continue
            for x, y in near_pairs(uses):
                a, b = start + x, start + y
                if backwards:
                    a, b = a[::-1], b[::-1]
                    # These two meet by their first half too.
                    if a[: size // 2] == b[: size // 2]:
                        continue
                if max(len(a), len(b)) == size:
                    out += [(a, uses[x], b, uses[y]), (b, uses[y], a, uses[x])]
            if len(out) > 20_000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(found: list[tuple[str, int, str, int]]) -> pa.RecordBatch:
        kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
        return pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), kinds, strict=True)], ["word", "n", "near", "near_n"])

    # The order of the rests in a group is that of the acceptor's words.
    return dealt.repartition(*place).sortWithinPartitions(*place, "rest").mapInArrow(compose, "word string, n long, near string, near_n long")


def _last_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the forms of each word end; each round doubles the steps taken."""
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = now.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        now = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return now


def with_forms(vocabulary: DataFrame) -> DataFrame:
    """The form and the near words of each word of ``vocabulary``, which has distinct ``word`` and their ``n``.

    Adds ``form``, the most frequent near word (ties: the first by code point) if it
    occurs ``FORM_FACTOR`` times as often, else null; ``form_n``, its count;
    ``n_near``, the number of near words; and ``root``, where the forms of forms
    end, or the word itself.  An empty vocabulary gives an empty table.
    """
    ensure_checkpoint_dir(vocabulary.sparkSession)
    words = vocabulary.select("word", F.col("n").cast("long").alias("n")).checkpoint()
    alone = words.select("*", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))))
    known = near_words(words).unionByName(alone).groupBy("word").agg(F.max("n").alias("n"), F.count("near").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= FORM_FACTOR * F.col("n")
    named = known.select("word", "n", "n_near", F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _last_forms(named.where("form is not null"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``with_forms`` for the words of ``documents`` that have enough letters and occur often enough."""
    return with_forms(word_counts(documents, least_letters).where(F.col("n") >= least_uses))
