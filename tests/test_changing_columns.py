"""Extracts whose columns come and go, compared with plain Python on made-up rows."""

import os
import random
import tempfile

import pytest

from ledgerline.functions.columns import CUSTOMER_KEY
from ledgerline.plans.extract_folder import load_changing_folder
from ledgerline.table.evolving import EvolvingTable
from ledgerline.table.versioned import TableError

COLUMNS = {"a": ["id", "x", "y"], "b": ["id", "y", "x"], "c": ["z", "id", "y"], "d": ["id", "z", "y"], "e": ["id", "x"], "f": ["id", "x"]}


@pytest.fixture(scope="module")
def extracts():
    """For each label its rows by key; values may be null."""
    rng = random.Random(5)
    return {
        label: {str(k): {c: rng.choice(["0", "1", None]) for c in columns if c != "id"} for k in rng.sample(range(30), 22)}
        for label, columns in COLUMNS.items()
    }


def delivery(spark, extracts, label, extra=()):
    rows = [tuple({"id": k, **row}[c] for c in COLUMNS[label]) + (label,) for k, row in extracts[label].items()]
    return spark.createDataFrame([*rows, *rows[:3], *extra], ", ".join(f"{c} string" for c in [*COLUMNS[label], "extract_label"])), [label]


def changes(old, new, shared):
    updated = sum(any(old[k][c] != new[k][c] for c in shared) for k in old.keys() & new.keys())
    return len(new.keys() - old.keys()), updated, len(old.keys() - new.keys())


def test_each_version_keeps_its_columns(spark, table_dir, extracts):
    deliveries = [delivery(spark, extracts, x) for x in "abc"]
    deliveries += [delivery(spark, extracts, "d", extra=[(None, "0", "0", "d")])]  # a row without a key: rejected
    table = EvolvingTable(spark, table_dir, ["id"])
    table.load(deliveries[:2])
    deliveries += [delivery(spark, extracts, x) for x in "ef"]
    got = table.load(deliveries).collect()
    assert table.load(deliveries).collect() == got
    expected, before = [], None
    for label in "abcef":
        now, columns = extracts[label], set(COLUMNS[label])
        old = set(COLUMNS[before]) if before else set()
        counts = changes(extracts[before] if before else {}, now, (columns & old) - {"id"})
        expected.append((label, True, len(expected) + 1, sorted(columns - old), sorted(old - columns), len(now), *counts))
        before = label
        for ref in (label, len(expected)):
            state = table.read(ref)
            assert set(state.columns) == columns
            assert {r.id: {c: r[c] for c in columns - {"id"}} for r in state.collect()} == now
    assert [tuple(r)[:-1] for r in got if r.accepted] == expected
    assert [tuple(r)[:-1] for r in got if not r.accepted] == [("d", False, *[None] * 7)]
    assert len(table.parts()) == 3 and table.read().count() == len(extracts["f"])
    with pytest.raises(TableError, match="unknown version or tag"):
        table.read("d")


def test_other_types_and_missing_keys(spark, table_dir):
    table = EvolvingTable(spark, table_dir, ["id"])
    keyless = spark.createDataFrame([("1", "a")], "x string, extract_label string"), ["a"]
    assert [(r.accepted, r.reason) for r in table.load([keyless]).collect()] == [(False, "no key column")]
    table.load([(spark.createDataFrame([("1", "1", "b")], "id string, x string, extract_label string"), ["b"])])
    with pytest.raises(TableError, match="type"):
        table.load([(spark.createDataFrame([("1", 1, "c")], "id string, x int, extract_label string"), ["c"])])


def test_folder_with_changing_headers(spark, table_dir):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {"2024_01": f"{CUSTOMER_KEY}|city\n1|Bonn\n2|\n", "2024_02": f"city|{CUSTOMER_KEY}|vat\nBonn|1|7\n|2|8\n", "2024_03": "city\nBonn\n"}
    for label, text in files.items():
        with open(os.path.join(folder, f"{label}.csv"), "w") as f:
            f.write(text)
    got = [tuple(r)[1:9] for r in load_changing_folder(spark, folder, table_dir).collect()]
    assert got == [(True, 1, ["city", CUSTOMER_KEY], [], 2, 2, 0, 0), (True, 2, ["vat"], [], 2, 0, 0, 0), (False, *[None] * 7)]
