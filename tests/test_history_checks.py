"""Folder loads, table definitions and checks on the loaded history.  All customers are invented."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.columns import CUSTOMER_COLUMNS, customer_schema
from ledgerline.plans import extract_changes, history_checks
from ledgerline.plans.customer_series import customer_table, series_table
from ledgerline.plans.extract_folder import load_extract_folder
from ledgerline.plans.replay import with_row_as_of
from ledgerline.table.versioned import TableError, VersionedTable

LABELS = ["m1", "m2", "m3", "m4"]


def extracts(spark, rows):
    """Lines of ``(label, key, last_name, city)``; the other columns are the same everywhere."""
    known = {"customer_number": "key", "last_name": "name", "city": "city"}
    lines = spark.createDataFrame(rows, "extract_label string, key string, name string, city string")
    return lines.select("extract_label", *[F.col(known[c]).alias(c) if c in known else F.lit("x").alias(c) for c in CUSTOMER_COLUMNS])


@pytest.fixture()
def folder(spark, table_dir):
    rows = [
        *[("m1", "1", "a", "u"), ("m1", "2", "a", "u"), ("m1", "3", "a", "u"), ("m1", "4", "a", "u"), ("m1", "5", "a", None)],
        *[("m2", "1", "a", None), ("m2", "2", "a", None), ("m2", "3", "a", None), ("m2", "5", "a", "u")],
        *[("m3", "1", "a", None), ("m3", "2", "b", None), ("m3", "4", "a", None), ("m3", "5", None, "u")],
        *[("m4", "1", None, None), ("m4", "2", "b", None), ("m4", "3", "a", None), ("m4", "4", "a", None), ("m4", "5", "a", None)],
    ]
    extracts(spark, rows).write.parquet(f"{table_dir}/customer_extracts.parquet")
    plan = [(label, k, True) for k, label in enumerate(LABELS)]
    spark.createDataFrame(plan, "extract_label string, load_order int, enabled boolean").write.parquet(f"{table_dir}/load_schedule.parquet")
    return table_dir


def test_rows_a_null_blind_load_leaves_stale(spark, folder):
    found = history_checks.legacy_load_drift(spark, folder).select("customer_number", "last_name", "city", "stale_columns", "stale_since")
    # 1 has been stale since m2; 2 was repaired by its new name; 3 and 4 came back whole; 5 ends as it began.
    assert [tuple(r) for r in found.collect()] == [("1", None, None, ["city", "last_name"], 2)]


def test_saved_states_shorten_reads_and_change_none(spark, folder):
    table = series_table(spark, folder)
    report = {r["tag"]: tuple(r)[1:] for r in history_checks.state_checkpoint_policy(spark, folder, every=2).collect()}
    sizes = {v: table.log(after=v - 1, upto=v).count() for v in range(1, 5)}
    assert report["m1"] == (1, sizes[1], None, 0, sizes[1])
    assert report["m2"] == (2, sizes[1] + sizes[2], 2, 4, 0)
    assert report["m3"] == (3, sum(sizes.values()) - sizes[4], 2, 4, sizes[3])
    assert not table.journal().checkpoints
    fork = table.fork(f"{folder}/fork")
    fork.save_checkpoint(2)
    for tag in LABELS:
        assert fork.read(tag).exceptAll(table.read(tag)).count() == 0 == table.read(tag).exceptAll(fork.read(tag)).count()


def test_merge_fed_with_a_change_set(spark, folder):
    found = extract_changes.merge_sync_change_set_source(spark, folder, "m1", "m2").select("customer_number", "city", "fault")
    wrong = {("1", "u", "wrongly_deleted"), ("2", "u", "wrongly_deleted"), ("3", "u", "wrongly_deleted"), ("4", "u", "wrongly_kept"), ("5", None, "wrongly_deleted")}
    assert {tuple(r) for r in found.collect()} == wrong
    same = extract_changes.merge_sync_change_set_source(spark, folder, "m1", "m1")
    assert {r["fault"] for r in same.collect()} == {"wrongly_deleted"} and same.count() == 5


def test_facts_keep_the_row_of_their_version(spark, folder):
    table = series_table(spark, folder)
    facts = spark.createDataFrame([(1, "1", 1), (2, "1", 4), (3, "4", 2), (4, "4", 3), (5, None, 1), (6, "1", None), (7, "9", 1)], "id int, who string, at int")
    found = with_row_as_of(facts, "who", F.col("at"), table).orderBy("id").select("version", "present", "last_name", "city").collect()
    assert [tuple(r) for r in found] == [
        (1, True, "a", "u"), (4, True, None, None), (2, False, None, None), (3, True, "a", None),
        (1, False, None, None), (None, False, None, None), (1, False, None, None),
    ]


def _write(spark, folder, name, lines):
    spark.createDataFrame([("\r\n".join(lines),)], "value string").coalesce(1).write.option("lineSep", "\r\n").text(f"{folder}/{name}.csv")


def test_folder_of_files_loads_afresh_each_time(spark, table_dir):
    header = "|".join(CUSTOMER_COLUMNS)

    def line(key, street):
        return "|".join([key if c == "customer_number" else street if c == "street" else "x" for c in CUSTOMER_COLUMNS])

    _write(spark, f"{table_dir}/in", "2024 + 1", [header, line("1", '" ""A""|\\\\n\\n "'), line("2", '""')])
    _write(spark, f"{table_dir}/in", "2024 + 2", [header.replace("last_name|first_name", "first_name|last_name"), line("1", "s")])
    _write(spark, f"{table_dir}/in", "2024 + 3", [header, line("2", ""), line("3", "s")])
    for _ in range(2):
        report = load_extract_folder(spark, f"{table_dir}/in", f"{table_dir}/table", escaped_breaks=True)
        assert [tuple(r) for r in report.collect()] == [
            ("2024 + 1", True, 1, 2, 2, 0, 0), ("2024 + 2", False, None, None, None, None, None), ("2024 + 3", True, 2, 2, 1, 1, 1),
        ]
    table = customer_table(spark, f"{table_dir}/table")
    assert {r["street"] for r in table.read(1).collect()} == {' "A"|\\n\n ', ""}
    assert {r["street"] for r in table.read(2).collect()} == {None, "s"}
    assert table.history().count() == 2 == table.tags().count()


def test_table_keeps_its_schema_and_key(spark, table_dir):
    customer_table(spark, table_dir).create()
    with pytest.raises(TableError, match="another schema or key"):
        VersionedTable(spark, table_dir, customer_schema(), ["entity_id"]).create()
    other = VersionedTable(spark, table_dir, customer_schema(), ["entity_id"]).reset()
    assert other.journal().last_version == 0
    with pytest.raises(TableError, match="another schema or key"):
        customer_table(spark, table_dir).read()


def test_drift_equals_a_plain_replay_of_the_extracts(spark, sf001):
    table = series_table(spark, sf001)
    states = {v: {r["customer_number"]: tuple(r) for r in table.read(v).collect()} for v in range(1, table.journal().last_version + 1)}
    kept, since = {}, {}
    for version, extract in states.items():
        for key in kept.keys() - extract.keys():
            del kept[key]
        for key, row in extract.items():
            old = kept.get(key)
            if old is None or any(a != b for a, b in zip(old, row, strict=True) if a is not None and b is not None):
                kept[key] = row
        since = {key: since.get(key, version) for key, row in extract.items() if kept[key] != row}
    found = history_checks.legacy_load_drift(spark, sf001).collect()
    assert since and {r["customer_number"]: r["stale_since"] for r in found} == since
    for r in found:
        key, last = r["customer_number"], states[version]
        assert tuple(r[c] for c in CUSTOMER_COLUMNS) == last[key]
        assert r["stale_columns"] == sorted(c for c, a, b in zip(CUSTOMER_COLUMNS, kept[key], last[key], strict=True) if a != b)
