"""Change-batch jobs at sf0.01 against a plain Python replay of the same events."""

import os

import duckdb
import pytest

from ledgerline.functions.columns import CUSTOMER_OUTPUT_COLUMNS
from ledgerline.plans import change_batches as cb
from ledgerline.plans import customer_series_sql as cs_sql


@pytest.fixture(scope="module")
def replayed(sf001):
    con = duckdb.connect()
    for t in ["customer_extracts", "load_schedule", "change_batches"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf001, t)}.parquet'")
    base_sql = cs_sql.CURRENT_TABLE.replace(
        ", row_number() OVER (ORDER BY last_name ASC NULLS FIRST, customer_number) AS sort_rank", ""
    )
    base = {r[0]: tuple(r) for r in con.execute(base_sql).fetchall()}
    cols = ", ".join(CUSTOMER_OUTPUT_COLUMNS)
    events = con.execute(
        f"SELECT DISTINCT change_id, batch_label, emitted_at, cdc, {cols} FROM change_batches"
    ).fetchall()
    table = dict(base)
    reasons, applied = {}, {}
    for e in sorted(events, key=lambda e: (e[2], e[0])):
        cid, _, _, raw, key = e[:5]
        row = tuple(e[4:])
        op = raw.strip().upper() if raw is not None else None
        if op not in ("I", "U", "D"):
            reasons[cid] = "bad_cdc"
        elif key is None:
            reasons[cid] = "null_key"
        elif op == "I" and key in table:
            reasons[cid] = "insert_existing"
        elif op in ("U", "D") and key not in table:
            reasons[cid] = "missing_key"
        else:
            applied[key] = applied.get(key, 0) + 1
            if op == "D":
                del table[key]
            else:
                table[key] = row
    return base, table, reasons, applied


def test_final_table(spark, sf001, replayed):
    _, table, _, _ = replayed
    got = {tuple(r) for r in cb.apply_change_batches(spark, sf001).select(*CUSTOMER_OUTPUT_COLUMNS).collect()}
    assert got == set(table.values())


def test_quarantine(spark, sf001, replayed):
    _, _, reasons, _ = replayed
    got = {r["change_id"]: r["reason"] for r in cb.change_batch_quarantine(spark, sf001).collect()}
    assert got == reasons


def test_net_effect(spark, sf001, replayed):
    base, table, _, applied = replayed
    want = {}
    for key in set(base) | set(table):
        if key not in base:
            want[key] = ("I", applied.get(key, 0))
        elif key not in table:
            want[key] = ("D", applied.get(key, 0))
        elif base[key] != table[key]:
            want[key] = ("U", applied.get(key, 0))
    got = {r["customer_number"]: (r["cdc"], r["events"]) for r in cb.change_batch_net_effect(spark, sf001).collect()}
    assert got == want


def test_dedupe_and_summary_counts(spark, sf001):
    dedupe = cb.change_batch_dedupe(spark, sf001)
    assert dedupe.count() == dedupe.select("change_id").distinct().count()
    summary = cb.change_batch_summary(spark, sf001)
    assert summary.agg({"events": "sum"}).first()[0] == dedupe.count()
    late = cb.late_change_events(spark, sf001)
    assert late.agg({"events": "sum"}).first()[0] == dedupe.count()
