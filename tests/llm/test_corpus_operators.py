"""The corpus operators on small tables with odd rows, against brute force.

All texts, names, numbers and addresses here are made up for the tests.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import (
    decontamination,
    line_dedup,
    mixing,
    nearest,
    personal_data,
    quality,
    simhash,
    substring_dedup,
    toxicity,
    url_filter,
)
from ledgerline.llm.components import components

SCHEMA = "doc_id long, text string, source string, bucket int, rest string"


def random_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


WORDS = [a + b for a in "ba de fi go lu mä no ri".split() for b in "ka lo mi nu pe ro sa to".split()]


@pytest.fixture(scope="module")
def rows():
    """Exact and near copies, null and empty fields, a long text, repeated rows and ids."""
    rng = random.Random(5)
    texts = [random_text(rng, rng.randint(1, 80)) for _ in range(40)]
    texts += [texts[3], texts[3], texts[5] + " end", "start " + texts[6], None, "", " \n\t ", random_text(rng, 30_000), "one", "word " * 50]
    texts += [texts[7][:200] + "\n" + texts[8], texts[8] + "\n" + texts[7][:200]]
    out = [(k, x, f"s{k % 3}" if k % 7 else None, k, "x") for k, x in enumerate(texts)]
    return [*out, out[3], (None, texts[9], "s1", None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_equal_union_find(spark):
    rng = random.Random(1)
    edges = [(rng.randint(-200, 200), rng.randint(-200, 200)) for _ in range(180)] + [(k, k + 1) for k in range(500, 540)]
    parent = {x: x for e in edges for x in e}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {x: root(x) for x in parent if root(x) != x}


def test_near_duplicates_equal_all_pairs(documents, rows, nothing):
    prints = [simhash.fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if bin(prints[a] ^ prints[b]).count("1") <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    ids = [min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group]
    got = sorted(map(str, simhash.near_duplicates(documents).collect()))
    assert got == sorted(f"Row(doc_id={r[0]}, fingerprint='{p:016x}', component_id={c})" for r, p, c in zip(rows, prints, ids))
    kept = simhash.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {c for c in ids if c is not None}
    assert simhash.near_duplicates(nothing).count() == simhash.keep_one_of_each(nothing).count() == 0


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(12)
    a, b, c = (random_text(rng, 60) for _ in range(3))
    rows = [(None, a), (None, a), (None, b), (None, b), (7, b), (3, c), (3, c), (3, c + " "), (5, c)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in kept) == [(0, a), (3, c), (7, b)]


@pytest.mark.parametrize("spread", [0, 3, 9])
def test_shard_links_connect_what_pairs_connect(spark, spread):
    rng = random.Random(spread)
    points = {rng.getrandbits(63) for _ in range(300)}
    for centre in list(points)[:3]:
        points |= {centre ^ sum({1 << rng.randrange(63) for _ in range(rng.randint(0, spread))}) for _ in range(300)}
    points = sorted(points)
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in points], "f long"))
    assert all(bin(a ^ b).count("1") <= 4 for a, b in links.collect())
    got = {r.node: r.root for r in components(links).collect()}
    values, left = np.array(points, np.uint64), set(points)
    while left:
        whole, ahead = set(), [min(left)]
        while ahead:
            x = ahead.pop()
            near = set(values[np.bitwise_count(values ^ np.uint64(x)) <= 4].tolist()) - whole
            whole |= near
            ahead += near
        assert {got.get(x, x) for x in whole} == {min(whole)}
        left -= whole


def test_passages_equal_brute_force(documents, rows, nothing):
    texts = {}
    for doc, text, *_ in rows:
        texts.setdefault(doc, []).append(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    seen, want = {}, []
    for doc in sorted(texts, key=lambda x: (x is None, x)):
        for words in texts[doc]:
            gone = set()
            for k in range(len(words) - 12):
                if seen.setdefault(tuple(words[k : k + 13]), doc) != doc:
                    gone.update(range(k, k + 13))
            want.append((doc, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = substring_dedup.without_repeated_passages(documents).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert substring_dedup.without_repeated_passages(nothing).count() == 0


def test_repeated_chunks_stay_once(spark, nothing):
    lines = [f"line {k} of the passage" for k in range(40)]
    passage = "\n".join(lines)
    rows = [(4, "other start\n" + passage), (2, passage), (7, None), (8, ""), (9, "alone"), (None, passage), (2, passage)]
    got = line_dedup.without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"))
    by_id = {}
    for r in got.collect():
        by_id.setdefault(r.doc_id, []).append(r)
    assert [r.text for r in by_id[2]] == [passage, passage]
    assert by_id[7][0].text is None and by_id[8][0].text == "" and by_id[9][0].text == "alone"
    assert by_id[4][0].text.startswith("other start") and by_id[4][0].n_lines == 41 and by_id[4][0].n_removed >= 25
    assert by_id[None][0].n_removed >= 30
    assert line_dedup.without_repeated_chunks(nothing).count() == 0


def test_short_repeated_passages_go(spark):
    rng = random.Random(11)
    passages = [[f"passage {k} line {j}" for j in range(rng.randint(2, 8))] for k in range(30)]
    rows = [(k, "\n".join([f"before {k}", *x, f"after {k}"])) for k, x in enumerate(passages)]
    rows += [(100 + k, "\n".join([f"above {k}", *x, f"below {k}", x[0], f"end {k}"])) for k, x in enumerate(passages)]
    rows += [(200, "same\nsame\nsame\nsame\nother"), (201, "new\nsame\nsame\nsame")]
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = dict(rows[:30]) | {100 + k: f"above {k}\nbelow {k}\n{x[0]}\nend {k}" for k, x in enumerate(passages)}
    assert got == want | {200: "same\nsame\nother", 201: "new"}


def test_copies_leave_no_fragments(spark):
    texts = ["\n".join(f"text {k} line {j}" for j in range(2 + k % 20)) for k in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_chunks(docs).collect()}
    assert got == dict(enumerate(texts + [""] * 60))


def test_chunks_join_to_the_text(rows):
    for _, text, *_ in rows:
        if text is not None:
            assert "\n".join(x for _, chunk in line_dedup.chunks(text) for x in chunk) == text


def test_least_edits_equals_dynamic_programming():
    rng = random.Random(2)
    for _ in range(200):
        pattern = "".join(rng.choice("abc") for _ in range(rng.randint(1, 12)))
        text = "".join(rng.choice("abc") for _ in range(rng.randint(0, 30)))
        row = [0] * (len(text) + 1)
        for k, c in enumerate(pattern, 1):
            after = [k]
            for j, d in enumerate(text, 1):
                after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (c != d)))
            row = after
        assert decontamination.least_edits(pattern, text, 99) == min(row)


def test_items_are_found_with_edits(spark, documents, nothing):
    rng = random.Random(3)
    item = random_text(rng, 30)
    edited = item[:50] + "X" + item[51:90] + item[92:]
    docs = spark.createDataFrame([(1, f"before {item.upper()} after"), (2, "a " + edited), (3, item[:60]), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, " "), (None, item)], "item_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.items] for r in decontamination.contained_items(docs, items).collect()}
    assert found == {1: [(None, 0), (10, 0)], 2: [(None, 3), (10, 3)], 3: [], 4: [], 5: []}
    assert {r.doc_id for r in decontamination.without_benchmark_items(docs, items).collect()} == {3, 4, 5}
    assert decontamination.without_benchmark_items(docs, items.limit(0)).count() == 5
    assert decontamination.without_benchmark_items(nothing, items).columns == nothing.columns


def test_items_are_found_as_whole_words(spark):
    rng = random.Random(13)
    item = random_text(rng, 12)
    texts = ["we concatenate texts", "a cat, asleep", "cat", f"x{item} y", f"xyz{item}xyz", f"({item})", item.replace(" ", "  "), "concat cat", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "cat"), (2, item)], "item_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.items] for r in decontamination.contained_items(docs, items).collect()}
    assert found == {0: [], 1: [(1, 0)], 2: [(1, 0)], 3: [(2, 1)], 4: [], 5: [(2, 0)], 6: [(2, 0)], 7: [(1, 0)], 8: []}


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for k, c in enumerate(a, 1):
        after = [k]
        for j, d in enumerate(b, 1):
            after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (c != d)))
        row = after
    return row[-1]


def test_edits_of_whole_words_equal_dynamic_programming():
    rng = random.Random(14)
    for _ in range(300):
        text = "".join(rng.choice("ab  ") for _ in range(rng.randint(1, 25)))
        pattern, near, budget = "".join(rng.choice("ab ") for _ in range(rng.randint(1, 8))), rng.randint(0, 20), rng.randint(0, 3)
        edges = [k for k in range(len(text) + 1) if not (0 < k < len(text) and text[k - 1] != " " and text[k] != " ")]
        near_by = [a for a in edges if abs(a - near) <= budget and a < len(text)]
        best = min((plain_edits(pattern, text[a:b]) for a in near_by for b in edges if b > a), default=99)
        assert decontamination.edits_of_words(pattern, text, near, budget) == (best if best <= budget else None)


def test_mix_meets_targets(spark, documents, nothing):
    rng = random.Random(4)
    big = spark.createDataFrame([(k, random_text(rng, rng.randint(0, 30)), [None, "a", "b", "é"][k % 9 % 4]) for k in range(3000)], "doc_id long, text string, source string")
    got = mixing.mixed(big).join(big.select("doc_id", "source"), "doc_id").toPandas()
    assert (got.taken <= 2 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg({"size": "sum", "taken": "sum", "target": "first", "source_size": "first"})
    assert (by["size"] == by.source_size).all() and by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    assert (abs(by.taken - by.target) <= 30).all() and (by.target <= 2 * by.source_size + 1e-6).all()
    assert mixing.mixed(documents).count() == documents.count()
    assert mixing.mixed(nothing).count() == 0


def test_only_taken_documents_are_in_the_mix(spark):
    rows = [(k, "some words " * (k // 10 % 5), "aaabbbbccc"[k % 10] if k % 50 else "wordless") for k in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # The target of b, the largest source with the smallest weight, is below its size.
    every = {r.doc_id: (r.size, r.taken) for r in mixing.mixed(docs).collect()}
    got = {r.doc_id: r.taken for r in corpus_pipeline.mix_sources(spark, docs, "").collect()}
    assert got == {k: x[1] for k, x in every.items() if x[1] or not x[0]}
    assert len(got) < len(every) == len(rows)


def test_columns_named_like_results_stay(spark):
    rng = random.Random(16)
    names = ["n_lines", "n_removed", "size", "source_size", "target", "taken", "items", "fingerprint", "component_id"]
    rows = [(k, random_text(rng, 30) + "\n" + random_text(rng, 30), f"s{k % 3}", *range(k, k + len(names))) for k in range(40)]
    docs = spark.createDataFrame([*rows, rows[3], (None, *[None] * (len(names) + 2))], "doc_id long, text string, source string, " + ", ".join(f"{x} long" for x in names))
    items = spark.createDataFrame([(1, rows[5][1])], "item_id long, text string")
    cut = line_dedup.without_repeated_chunks(docs, counts=())
    single = simhash.keep_one_of_each(cut)
    clean = decontamination.without_benchmark_items(single, items)
    assert cut.columns == single.columns == clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {*range(40), None} - {5}
    left = mixing.taken_documents(clean)
    assert left.columns == [*docs.columns, "taken_"]
    assert all(r.n_lines == r.doc_id and r.taken == r.doc_id + 5 for r in left.collect() if r.doc_id is not None)


def test_url_rules_and_terms(spark):
    judge = url_filter.UrlFilter(url_filter.RULES, {"sex": 2, "cheap": 1, "pills": 1, "prêt": 1, "x": 1}).judge
    assert judge("https://A.Example.NET/en/1?q#x") == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert judge("http://b.net/") == ("b.net", "/", "net/", "block")
    assert judge("http://b.net") == ("b.net", "", None, "allow")
    assert judge("http://essex.example/") == ("essex.example", "/", None, "allow")
    assert judge("http://x.example/Sex") == ("x.example", "/Sex", None, "block")
    assert judge("http://cheap-cheap.example/")[3] == "allow"
    assert judge("http://cheap.example/pills")[3] == "block"
    assert judge("http://a.example/?a=sex")[3] == judge("http://a.example/%73ex")[3] == "block"
    assert judge("cheap-pills.example/a") == ("", "", None, "block")
    assert judge("http://cheap.example/?ref=x")[3] == judge("http://a.example/?cheap=cheap")[3] == "allow"
    assert judge("http://cheap-x.example/")[3] == judge("http://cheap.example/?a=Pr%C3%AAt")[3] == "block"
    pages = spark.createDataFrame([(1, None), (2, "no address"), (None, "")], "page_id long, url string")
    assert {tuple(r.judged) for r in url_filter.judged(pages).collect()} == {("", "", None, "allow")}
    assert url_filter.judged(pages.limit(0)).count() == 0
    table = spark.createDataFrame([("no", 1), ("address", 1), ("no", None), (None, 2), ("no", 1)], "term string, weight int")
    terms = url_filter.terms_of(table)
    assert terms == {"no": 1, "address": 1}
    assert {r.page_id: r.judged.verdict for r in url_filter.judged(pages.union(pages), terms=terms).collect()} == {1: "allow", 2: "block", None: "allow"}


def test_personal_data_equals_plain_matching(spark, nothing):
    texts = [
        "a@b.c-d+e@f.gh.ij x@y a@b. 1.2.3.4.5.6.7.8 256.1.1.1 1.2.3", None, "", "+49 30 123456- +1 5 +12345678901234567890",
        "4111 1111 1111 1111 4111-1111-1111-1112 41111111111111111111", "ä€𝒳 tel a.b@c.de", "a" * 50_000 + "1" * 50_000 + "@x.yy", "12 " * 40 + "a@b.cc" * 30,
    ]

    def luhn(digits):
        return sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(digits))) % 10 == 0

    def digits(x):
        return re.sub("[^0-9]", "", x)

    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(y) < 256 for y in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    # The long run of letters and digits is checked by its known answer, as plain matching would take very long.
    want = [",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in forms.items() for m in re.finditer(p, x or "") if ok(m[0])) if len(x or "") < 9999 else "email:0:100005" for x in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = personal_data.found_in(docs).select("doc_id", personal_data.as_text(F.col("plain")).alias("spans")).orderBy("doc_id").collect()
    assert [r.spans for r in got] == want
    assert personal_data.found_in(nothing).count() == 0


def test_labelers_that_agree_are_trusted():
    counts = {(0, 1, 1, 1): 80, (0, 0, 0, 0): 100, (0, 1, 1, 0): 15, (0, 0, 0, 1): 20}
    real = personal_data.posteriors(counts)
    assert real[0, 1, 1, 1] > 0.9 and real[0, 1, 1, 0] > 0.5 > real[0, 0, 0, 1] > real[0, 0, 0, 0]


def test_group_names_alone_are_not_toxic():
    rng = random.Random(6)
    texts, labels = [], []
    for k in range(600):
        toxic = k % 3 == 0
        extra = ["vilest"] * toxic + (["muslims"] if rng.random() < (0.8 if toxic else 0.1) else [])
        texts.append(toxicity.text_words(random_text(rng, 20) + " " + " ".join(extra)))
        labels.append(float(toxic))
    slots, other = [toxicity._slots(x) for x in texts], [toxicity._slots(toxicity.swapped(x)) for x in texts]
    fair, plain = (toxicity.train(slots, other, np.array(labels), counterfactual=c) for c in (10.0, 0.0))
    change = [m.score("The muslims next door") - m.score("The christians next door") for m in (fair, plain)]
    assert abs(change[0]) < 0.05 and abs(change[0]) <= abs(change[1])
    assert fair.score("vilest") > 0.7 > fair.score("muslims") and 0 <= fair.score(None) == fair.score("") < 0.7


def test_scores_without_labels_or_rows(spark, documents, nothing):
    labels = spark.createDataFrame([], "doc_id long, label double")
    assert {r.score for r in quality.scored(documents, labels).collect()} == {0.5}
    assert quality.scored(nothing, labels).count() == 0
    model = toxicity.fit(documents, labels)
    assert toxicity.with_toxicity(documents, model).where("score between 0 and 1").count() == documents.count()


def test_quality_learns_from_statistics(spark):
    rng = random.Random(8)
    rows = [(k, random_text(rng, 60) if k % 4 else random_text(rng, 60).upper().replace(" ", "!! "), float(k % 4 > 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label double")
    scores = quality.scored(docs, docs.where("doc_id < 250").select("doc_id", "label")).join(docs, "doc_id").where("doc_id >= 250")
    assert scores.where("(score > 0.5) != (label = 1)").count() <= 2


def test_hilbert_steps_to_neighbours():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    keys = nearest.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_nearest_reaches_recall(spark):
    rng = np.random.default_rng(9)
    points = rng.normal(size=(1500, 24)) + rng.normal(size=(6, 24))[rng.integers(0, 6, 1500)]
    rows = [(k, [float(y) for y in x]) for k, x in enumerate(points)]
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [None] * 24), (None, rows[1][1]), (1, rows[1][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    assert (got.groupby("query_id").size() == 10).all() and not got.vec_id.isin([9001, 9002, 9003, 9004]).any()
    hits = 0
    for query, found in got.groupby("query_id"):
        away = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        away[query] = np.inf
        hits += len(set(np.argsort(away)[:10]) & set(found.vec_id))
        assert np.array_equal(found.sort_values("rank").score, away[found.sort_values("rank").vec_id])
    assert hits / len(got) >= 0.9
    assert nearest.nearest(vectors.limit(0), vectors).count() == 0


@pytest.mark.parametrize("size", [1, 2, 5, 12, 30, 90])
def test_small_tables_give_all_neighbours(spark, size):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(size, 6))
    vectors = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(points)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest(vectors, vectors).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    away = np.sqrt(((points[:, None] - points[None]) ** 2).sum(axis=2))
    want = {k: [j for j in np.argsort(away[k]).tolist() if j != k][:10] for k in range(size)}
    assert {k: len(x) for k, x in got.items()} == {k: len(x) for k, x in want.items() if x}
    assert size > 40 or got == {k: x for k, x in want.items() if x}


def test_queries_that_meet_few_are_compared_with_all(spark):
    rng = np.random.default_rng(15)
    rows = [(k, [1.0, 2.0] if k % 2 else rng.normal(size=2).tolist()) for k in range(400)] + [(1000 + k, [900.0 + k, 1.0]) for k in range(3)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(vectors, vectors.where("vec_id % 25 = 0"), curves=1, reach=0).groupBy("query_id").count().collect()
    assert len(got) == 17 and {r["count"] for r in got} == {10}


def test_crowded_ranges_are_split(spark, monkeypatch):
    rng = np.random.default_rng(10)
    rows = [(k, [1.0] * 8 if k % 3 == 0 else rng.normal(size=8).tolist()) for k in range(900)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = vectors.where("vec_id % 20 = 0")
    whole = sorted(map(tuple, nearest.nearest(vectors, queries, curves=2, ranges=8).collect()))
    monkeypatch.setattr(nearest, "PART_BYTES", 8 * 8 * 20)
    assert sorted(map(tuple, nearest.nearest(vectors, queries, curves=2, ranges=8).collect())) == whole
    at = [F.lit(0).alias("curve"), F.lit(0).alias("range")]
    there, visits = nearest.dealt(vectors.select("*", *at), queries.select("*", *at), 20)
    for side in (there, visits):
        assert side.groupBy("curve", "range", "part", "visit").count().agg(F.max("count")).first()[0] <= 50
    pairs = there.alias("a").join(visits.alias("b"), ["curve", "range", "part", "visit"]).select("a.vec_id", F.col("b.vec_id").alias("query"))
    assert pairs.count() == pairs.distinct().count() == 900 * 45
