"""Thinned, backfilled and restated histories against plain Python over the given extracts."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from test_versioned import LABELS, customer, rows_frame

from ledgerline.functions.columns import CUSTOMER_COLUMNS, CUSTOMER_KEY, CUSTOMER_OUTPUT_COLUMNS, customer_schema
from ledgerline.plans import restatements, retention
from ledgerline.sources.extracts import read_table, schedule_labels
from ledgerline.table.versioned import TableError, VersionedTable

KEY = CUSTOMER_COLUMNS.index(CUSTOMER_KEY)


def by_label(rows):
    """The distinct rows of each label; values as tuples in the order of the extracts' columns."""
    found = defaultdict(set)
    for r in rows.select("extract_label", *CUSTOMER_COLUMNS).collect():
        found[r[0]].add(tuple(r)[1:])
    return found


def state_of(rows):
    """The rows by key, or None where a row has no key or two rows have the same one."""
    state = {row[KEY]: row for row in rows}
    return None if None in state or len(state) < len(rows) else state


def changes(old, new):
    return len(new.keys() - old.keys()), sum(old[k] != new[k] for k in old.keys() & new.keys()), len(old.keys() - new.keys())


@pytest.fixture(scope="module")
def labels(spark, sf001):
    return schedule_labels(spark, sf001)


@pytest.fixture(scope="module")
def extracts(spark, sf001):
    return by_label(read_table(spark, sf001, "customer_extracts"))


@pytest.fixture(scope="module")
def states(labels, extracts):
    """``(label, rows by key)`` of each accepted extract; the k-th one is version k + 1."""
    return [(x, state) for x in labels if (state := state_of(extracts[x])) is not None]


def test_thinned_history(spark, sf001, states):
    quarters = {}
    for v, (label, _) in enumerate(states):
        quarters[label[:4], (int(label[5:7]) - 1) // 3] = v
    kept = sorted({*quarters.values(), *range(len(states) - 3, len(states))})
    assert len(kept) < len(states)
    want, before = Counter(), {}
    for v in kept:
        now = states[v][1]
        for key in before.keys() | now.keys():
            if before.get(key) != now.get(key):
                want.update((row, kind, v, v + 1) for row, kind in ((before.get(key), "DELETE"), (now.get(key), "INSERT")) if row)
        before = now
    found = retention.thin_version_history(spark, sf001)
    assert found.columns == [*CUSTOMER_OUTPUT_COLUMNS, "_change_type", "_change_ordinal", "_commit_snapshot_id"]
    assert Counter((tuple(r[c] for c in CUSTOMER_COLUMNS), *tuple(r)[-3:]) for r in found.collect()) == want


def test_finished_erasure(spark, sf001, states):
    held = defaultdict(list)
    for v, (_, state) in enumerate(states, 1):
        for key in state:
            held[key].append(v)
    want = {k: (vs[-1] + 1, len(vs)) for k, vs in held.items() if len(states) - vs[-1] - 1 >= 6}
    found = retention.finish_erasure(spark, sf001).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == want and want
    assert all(r.images_removed >= 2 and r.remaining_files for r in found)


def test_backfilled_extracts(spark, sf001, labels, extracts, states):
    first = {}
    for r in read_table(spark, sf001, "customer_extracts").orderBy("source_file", "line_no").collect():
        if r[CUSTOMER_KEY] is not None:
            first.setdefault((r["extract_label"], r[CUSTOMER_KEY]), tuple(r[c] for c in CUSTOMER_COLUMNS))
    accepted, want, before = dict(states), [], {}
    for k, label in enumerate(labels):
        now = accepted.get(label) or {key: row for (x, key), row in first.items() if x == label}
        old_version = list(accepted).index(label) + 1 if label in accepted else None
        want.append((label, label not in accepted, old_version, k + 1, len(now), *changes(before, now)))
        before = now
    assert [tuple(r) for r in restatements.backfill_rejected_extracts(spark, sf001).collect()] == want
    assert any(x[1] for x in want)


def test_extracts_take_their_place_in_a_loaded_history(spark, table_dir):
    """Invented customers who come, change, go and return, with extracts added at the start, inside and at the end."""
    names = [{"A": "a", "B": "a"}, {"A": "a", "B": "b", "C": "a"}, {"A": "a", "C": "a"}, {}, {"A": "a", "B": "b", "C": None}, {"A": "c", "B": "b"}, {"B": "b"}]
    rows = [(f"m{k}", key, name) for k, state in enumerate(names) for key, name in state.items()]
    extracts, labels = spark.createDataFrame(rows, "extract_label string, k string, name string"), [f"m{k}" for k in range(len(names))]
    schema = extracts.select("k", "name").schema
    whole = VersionedTable(spark, f"{table_dir}/whole", schema, ["k"])
    want = whole.load_series(extracts, labels)
    for k, late in enumerate((["m0", "m3", "m6"], ["m1", "m2"], ["m4"], labels, [])):
        part = VersionedTable(spark, f"{table_dir}/part{k}", schema, ["k"])
        part.load_series(extracts, [x for x in labels if x not in late])
        full = part.copy_with_extracts(f"{table_dir}/full{k}", extracts, labels)
        assert full.report(labels) == want and full.journal().tags == whole.journal().tags
        assert Counter(full.changes().collect()) == Counter(whole.changes().collect())
    with pytest.raises(TableError, match="same order"):
        whole.copy_with_extracts(f"{table_dir}/other", extracts, labels[::-1])


def test_restated_reports(spark, sf001, states):
    def is_date(x):
        try:
            return x is not None and len(x) == 10 and dt.date.fromisoformat(x) is not None
        except ValueError:
            return False

    def covers(row, day):
        start, end = (row[CUSTOMER_COLUMNS.index(c)] for c in ("valid_from_date", "valid_to_date"))
        return is_date(start) and is_date(end) and start <= day <= end

    last, want = {}, set()
    for label, state in reversed(states):
        last = state | last
        day = label.replace("_", "-")
        for key, row in last.items():
            counted, right = key in state and covers(state[key], day), covers(row, day)
            if counted != right:
                want.add((label, key, "add" if right else "remove", *(row[CUSTOMER_COLUMNS.index(c)] for c in ("entity_id", "valid_from_date", "valid_to_date"))))
    found = [tuple(r) for r in restatements.restate_past_reports(spark, sf001).collect()]
    assert len(found) == len(want) and set(found) == want and want


def test_counts_are_corrected_both_ways(spark, table_dir):
    # Invented customers: K comes a month late, and A's contract turns out to have ended before January.
    months = [{"A": customer("A"), "B": customer("B")}, {"A": customer("A", valid_to="2023-12-31"), "K": customer("K")}]
    table = VersionedTable(spark, table_dir, customer_schema(), [CUSTOMER_KEY])
    table.load_series(rows_frame(spark, months), LABELS[:2])
    table.create_tag("no_date", 1)
    found = {tuple(r)[:3] for r in restatements.count_corrections(table).collect()}
    assert found == {("2024_01_01", "K", "add"), ("2024_01_01", "A", "remove")}
