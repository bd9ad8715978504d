"""Branch files against a plain Python parse; estimates against exact values."""

import os

import duckdb
import pytest

from ledgerline.functions.columns import CUSTOMER_COLUMNS
from ledgerline.plans import approx as ap
from ledgerline.plans import customer_series as cs
from ledgerline.plans import customer_series_sql as cs_sql


def python_parse(files):
    header = "|".join(CUSTOMER_COLUMNS)
    rows, bad_files = set(), set()
    for name, label, body in files:
        if body.startswith("\ufeff"):
            body = body[1:]
        lines = body.split("\r\n")
        if len(lines) > 1 and lines[-1] == "":
            lines = lines[:-1]
        if lines[0] != header:
            bad_files.add(name)
            continue
        for no, line in enumerate(lines[1:], start=2):
            fields = line.split("|")
            if len(fields) == 12:
                rows.add((label, name, no, *[f if f != "" else None for f in fields]))
    return rows, bad_files


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ["customer_extracts", "load_schedule"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(sf001, t)}.parquet'")
    return con


def test_customers_per_entity_within_bounds(spark, sf001, duck):
    exact = dict(duck.execute(
        "SELECT entity_id, count(DISTINCT customer_number) FROM customer_extracts GROUP BY 1"
    ).fetchall())
    got = {r["entity_id"]: r["approx_customers"] for r in ap.approx_customers_per_entity(spark, sf001).collect()}
    assert set(got) == set(exact)
    for entity, value in exact.items():
        assert abs(got[entity] - value) <= max(0.05 * value, 2)
        if value == 0:
            assert got[entity] == 0


def test_change_share_within_ten_percent(spark, sf001):
    report = [r for r in cs.load_extract_series(spark, sf001).collect() if r["accepted"]]
    got = {r["extract_label"]: r["approx_share"] for r in ap.approx_change_share(spark, sf001).collect()}
    previous = None
    for r in report:
        if previous is not None:
            exact = (r["inserted"] + r["updated"] + r["deleted"]) / (previous["rows"] + r["inserted"])
            assert abs(got[r["extract_label"]] - exact) <= 0.1 * exact
        previous = r


def test_lifetime_quantiles_rank_error(spark, sf001, duck):
    runs = duck.execute(cs_sql.ROW_RUNS).fetchall()
    lengths = sorted(r[-2] - r[-3] for r in runs if r[-2] is not None)
    got = ap.approx_image_lifetime_quantiles(spark, sf001).first()
    n = len(lengths)
    for q, value in zip([0.5, 0.9, 0.99], [got["p50"], got["p90"], got["p99"]]):
        ranks = [i + 1 for i, x in enumerate(lengths) if x == value]
        assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_top_entities_by_churn(spark, sf001, duck):
    per_entity = {}
    for version, entity, i, u, d, _ in duck.execute(cs_sql.CHANGES_PER_ENTITY).fetchall():
        per_entity[entity] = per_entity.get(entity, 0) + i + u + d
    ranked = sorted(per_entity.values(), reverse=True)
    twentieth = ranked[min(19, len(ranked) - 1)]
    got = {r["entity_id"]: r["approx_churn"] for r in ap.approx_top_entities_by_churn(spark, sf001).collect()}
    assert len(got) <= 20
    for entity, value in got.items():
        assert abs(value - per_entity[entity]) <= 0.01 * per_entity[entity]
        assert per_entity[entity] >= 0.98 * twentieth
    for entity, value in per_entity.items():
        if value > 1.02 * twentieth:
            assert entity in got
