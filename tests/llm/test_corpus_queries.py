"""The corpus queries as a whole, over small tables with known answers.  All texts are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

import corpus_pipeline
from ledgerline.llm import personal_data, queries

WORDS = [a + b for a in "ba de fi go lu mä no ri".split() for b in "ka lo mi nu pe ro sa to".split()]


def text_of(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture()
def put(spark, table_dir):
    """Write tables to a new folder, which the queries then read."""

    def write(**tables):
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{table_dir}/{name}.parquet")
        return table_dir

    return write


def test_personal_data_is_counted_by_kind(spark, put):
    # Invented addresses and numbers; the card numbers only pass the checksum.
    texts = ["call +49 30 1234567", "a@b.cc, c@d.ee and 1.2.3.4", "4111 1111 1111 1111 and 4111-1111-1111-1111 a@b.cc", "none", None, "+1 555 123 4567 +1 555 123 4568 +1 555 123 4569"]
    want = [(0, 0, 0, 1), (2, 1, 0, 0), (1, 0, 2, 0), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 3)]
    got = queries.personal_data_spans(spark, put(documents=(list(enumerate(texts)), "doc_id long, text string"))).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in got] == want
    assert got[1].base_sha256 == sha256(b"email:0:6,email:8:14,ip:19:26").hexdigest()
    assert got[3].base_sha256 == sha256(b"").hexdigest() and got[3].spans == ""
    for r, counts in zip(got, want, strict=True):
        found = [x.split(":")[0] for x in r.spans.split(",")]
        assert [found.count(k) >= n for k, n in zip(personal_data.KINDS, counts, strict=True)] == [True] * 4


def test_loose_forms_are_added_where_they_are_announced(spark):
    loose = ["call 030 1234567 now", "tel 0171 555 0199", "mail me at jo (at) ex.org please", "phone (030) 555 1234", "Tel: 040 7654321", "write to ann [at] mail [dot] de"]
    other = ["in room 0120 4567 89", "order 0815 123456 shipped", "version 0123-4567 of", "serial 00000-1111111 x"]
    docs = spark.createDataFrame(list(enumerate((loose + other) * 4)), "doc_id long, text string")
    found = {r.doc_id for r in personal_data.found_in(docs).where("size(added) > 0").collect()}
    assert found == {k for k in range(40) if k % 10 < len(loose)}


def test_many_spans_in_one_text(spark):
    text = "".join(f"x{k}@y.zz, " for k in range(3000))
    (row,) = personal_data.found_in(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(x.start, x.end) for x in row.plain] == [m.span() for m in re.finditer(r"x[0-9]+@y\.zz", text)]


def test_scores_know_held_out_documents(spark, put):
    rng = random.Random(21)
    rows = [(k, text_of(rng, 40) + (" you vilest scum" if k % 3 == 0 else "") + (" %% ## $$" * 20 if k % 4 == 0 else "")) for k in range(600)]
    marks = [(k, int(k % 4 > 0), int(k % 3 == 0)) for k in range(600)]
    folder = put(documents=([*rows, (900, None), (901, "")], "doc_id long, text string"), labels=(marks, "doc_id long, quality int, toxic int"))
    for query, label, name in ((queries.toxicity_scores, 2, "toxic"), (queries.quality_scores, 1, "quality")):
        found = {r.doc_id: r for r in query(spark, folder).collect()}
        assert len(found) == 602 and all(0 <= r.score <= 1 for r in found.values()), name
        held = [r for r in found.values() if r.held_out and r.doc_id < 600]
        right = sum(r.predicted == marks[r.doc_id][label] for r in held)
        assert right / len(held) > 0.95, name
    kept = {r.doc_id for r in queries.documents_by_rules(spark, folder).where("kept").collect()}
    assert kept == {k for k in range(600) if k % 4}


def test_the_pipeline_keeps_clean_documents_once(spark, put):
    rng = random.Random(22)
    clean = [text_of(rng, 60) for _ in range(120)]
    items = [text_of(rng, 25) for _ in range(3)]
    junk = [" ".join(rng.choice(["%%", "##", "$$", "A1!"]) for _ in range(60)) for _ in range(60)]
    texts = clean + junk + [clean[0], clean[1] + " end"] + [f"{text_of(rng, 20)} {x} {text_of(rng, 20)}" for x in items]
    sources = ["a", "b", "c"]
    rows = [(k, x, "xx", sources[k % 3], len(x)) for k, x in enumerate(texts)]
    marks = [(k, int(k < 120)) for k in range(0, 180, 2)]
    folder = put(
        documents=(rows, "doc_id long, text string, lang string, source string, n_chars long"),
        labels=(marks, "doc_id long, quality int"),
        benchmark=(list(enumerate(items)), "item_id long, text string"),
    )
    left = corpus_pipeline.run(spark, folder)
    assert left.columns == ["doc_id", "text", "lang", "source", "n_chars", "taken"]
    found = [r.doc_id for r in left.collect()]
    assert len(found) == len(set(found)) and set(found) <= set(range(120))
    assert len(found) >= 60
