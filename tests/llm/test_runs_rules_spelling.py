"""Periodic runs, text rules and spelling variants against brute force.

All texts here are made up for the tests.
"""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import periodic_runs, quality_rules, spelling

LONG = " ".join(["one two three"] * 4000)
TEXTS = [
    None, "", " \t\n ", "a", "a " * 12, "x " + "b c d e " * 5 + "b c y", "k l m n o p k l m n o p", LONG, "ä b " * 9, "a b c a b c a b c a b",
    "a a a a a a a a a a a a b b b b b b b b b b b b b",
]


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Texts of all kinds, a repeated row, a row without id, and columns named like those of the results."""
    rows = [(k, x, "old", 1) for k, x in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5], (None, TEXTS[5], None, None)], "doc_id long, text string, runs string, n_words long").repartition(3)


def plain_runs(words, least=12):
    """All maximal stretches with a period, by trying every period; the smallest period of each counts."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(1)
    for _ in range(400):
        letters, words = rng.choice([1, 2, 3, 6]), []
        for _ in range(rng.randint(0, 7)):
            words += [b"%d" % rng.randint(0, letters) for _ in range(rng.randint(1, 9))] * rng.randint(1, 4)
        assert periodic_runs.periodic_runs(words) == plain_runs(words)
        assert sorted((s, end - s, p) for (s, p), end in periodic_runs.runs_of(words).items()) == plain_runs(words, 2)


def test_runs_of_documents(odd_documents):
    got = Counter((r.doc_id, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.with_runs(odd_documents).collect())
    want = Counter()
    for doc, text in [*enumerate(TEXTS), (5, TEXTS[5]), (None, TEXTS[5])]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 12000, 3)] if text == LONG else plain_runs(words)
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        want[doc, tuple(runs), " ".join(x for k, x in enumerate(words) if k not in gone)] += 1
    assert got == want
    assert periodic_runs.with_runs(odd_documents.limit(0)).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for k, x in enumerate(windows) if often[x] > 1 for j in range(k, k + 8)}
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_text_counts_equal_plain_counting(spark, odd_documents):
    rng = random.Random(2)
    texts = ["".join(rng.choice(["a ", "b ", "c\n", "d\r\n", "# ", "ü|", " "]) for _ in range(rng.randint(0, 90))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    flat = [0.0] * quality_rules.SLOTS
    got = {r.doc_id: tuple(r[x] for x in names) for r in quality_rules.judged(docs, flat).collect()}
    assert got == {k: plain_counts(x) for k, x in enumerate(texts)}
    odd = Counter((r.doc_id, *(r[x] for x in names), r.kept) for r in quality_rules.judged(odd_documents, flat).collect())
    want = [(k, *plain_counts(x), not plain_counts(x)[-1]) for k, x in [*enumerate(TEXTS), (5, TEXTS[5]), (None, TEXTS[5])]]
    assert odd == Counter(want)
    assert quality_rules.judged(odd_documents.limit(0), flat).count() == 0


def test_texts_unlike_trusted_ones_go(spark):
    rng = random.Random(3)
    usual, odd = ([a + b for a in x.split() for b in "ka lo mi nu pe ro".split()] for x in ("ba de fi go", "zz@ q# 00 %%"))
    rows = [(k, " ".join(rng.choice(odd if k % 4 == 0 else usual) for _ in range(60))) for k in range(400)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string").withColumn("trusted", F.lit("other"))
    trusted = docs.where("doc_id < 200 and doc_id % 4 > 0")
    weights = quality_rules.slot_weights(docs, trusted)
    got = {r.doc_id: r for r in quality_rules.judged(docs, weights).collect()}
    assert all(got[k].kept == (k % 4 > 0) for k in range(400)) and not got[None].kept and got[None].score == 0
    assert quality_rules.slot_weights(docs, trusted) == weights
    assert set(quality_rules.slot_weights(docs, trusted.limit(0))) == set(quality_rules.slot_weights(docs.limit(0), trusted)) == {0.0}


def one_edit(a, b):
    """Whether dropping one letter of the longer word, or changing one, gives the other."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_composition_accepts_the_words_one_edit_apart():
    rng = random.Random(4)
    for _ in range(200):
        words = sorted({"".join(rng.choice("abé") for _ in range(rng.randint(0, 5))) for _ in range(rng.randint(0, 50))})
        got = Counter(tuple(sorted(x)) for x in spelling.near_pairs(words))
        assert got == {(a, b): 1 for k, a in enumerate(words) for b in words[k + 1 :] if one_edit(a, b)}


def test_acceptor_is_minimal():
    states = spelling.acceptor(sorted(["taps", "tap", "tops", "top"]))
    assert len(states) == 5


def test_forms_equal_brute_force(spark):
    rng = random.Random(5)
    uses = {"".join(rng.choice("abcä") for _ in range(rng.randint(1, 6))): rng.choice([5, 6, 30, 200, 5000]) for _ in range(250)}
    uses |= {"a" * 400: 50, "a" * 401: 5, "abcdef𝒳": 5, "abcdef": 30}
    vocabulary = spark.createDataFrame(list(uses.items()), "word string, n int").repartition(5)
    near = {a: {b for b in uses if a != b and abs(len(a) - len(b)) < 2 and one_edit(a, b)} for a in uses}
    form = {}
    for word, n in uses.items():
        best = min(near[word], key=lambda x: (-uses[x], x), default=None)
        form[word] = best if best is not None and uses[best] >= 5 * n else None

    def root(word):
        return root(form[word]) if form[word] else word

    got = {tuple(r) for r in spelling.with_forms(vocabulary).collect()}
    assert got == {(x, form[x], root(x), n, len(near[x]), uses.get(form[x])) for x, n in uses.items()}
    assert spelling.with_forms(vocabulary.limit(0)).count() == 0


def test_words_of_documents(spark):
    texts = [None, "", "ÄPFEL Äpfel äpfelchen", "Letters-letters letters2letters", "short LETTERS", "ÀLETTERS × letters×"]
    docs = spark.createDataFrame([(k, x, 1) for k, x in enumerate(texts)] + [(None, "letters", 2)], "doc_id long, text string, n long")
    assert {r.word: r.n for r in spelling.word_counts(docs).collect()} == {"äpfelchen": 1, "letters": 6, "Àletters": 1, "letters×": 1}
    found = spelling.spelling_variants(docs).collect()
    assert [tuple(r) for r in found] == [("letters", None, "letters", 6, 0, None)]
