"""The versioned table: a six-month golden scenario on invented customers, plus edge cases."""

import pytest
from pyspark.sql import functions as F

from support import rows_of
from ledgerline.functions.columns import CUSTOMER_COLUMNS, customer_schema
from ledgerline.operators.diff import diff
from ledgerline.table.versioned import TableError, VersionedTable

LABELS = ["2024_01_01", "2024_02_01", "2024_03_01", "2024_04_01", "2024_05_01", "2024_06_01"]


def customer(key, entity="3293", valid_to="9999-12-31", last="Name"):
    # Invented customers; all values are made up for the test.
    return (entity, key, "2020-01-01", valid_to, "F", f"{last}{key}", "Eva", "1980-01-01", "DE", "10115", "Berlin", "Hauptstraße 1")


def scenario():
    base = {k: customer(k) for k in "ABCDEFGHIJ"}
    months = []
    m1 = dict(base)
    months.append(m1)
    m2 = dict(m1)
    m2["A"] = customer("A", entity="3294")
    months.append(m2)
    m3 = dict(m2)
    del m3["B"]
    m3["K"] = customer("K")
    months.append(m3)
    m4 = dict(m3)
    m4["L"] = customer("L")
    months.append(m4)
    m5 = dict(m4)
    m5["M"] = customer("M")
    m5["J"] = customer("J", entity="3295", valid_to="2024-06-30")
    months.append(m5)
    m6 = dict(m5)
    m6["C"] = customer("C", valid_to="2024-07-31")
    m6["J"] = customer("J")
    months.append(m6)
    return months


def rows_frame(spark, months, labels=LABELS):
    rows = [(label, *row) for label, month in zip(labels, months) for row in month.values()]
    return spark.createDataFrame(rows, "extract_label string, " + ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))


@pytest.fixture()
def loaded(spark, table_dir):
    months = scenario()
    table = VersionedTable(spark, table_dir, customer_schema(), ["customer_number"])
    results = table.load_series(rows_frame(spark, months), LABELS)
    return table, results, months


def test_counts_per_version(loaded):
    _, results, _ = loaded
    got = [(r.version, r.rows, r.inserted, r.updated, r.deleted) for r in results]
    assert got == [(1, 10, 10, 0, 0), (2, 10, 0, 1, 0), (3, 10, 1, 0, 1), (4, 11, 1, 0, 0), (5, 12, 1, 1, 0), (6, 12, 0, 2, 0)]


def test_every_tag_reads_back_its_extract(spark, loaded):
    table, _, months = loaded
    for label, month in zip(LABELS, months):
        assert rows_of(table.read(label), CUSTOMER_COLUMNS) == sorted(month.values(), key=lambda t: tuple((x is None, str(x)) for x in t))
    assert rows_of(table.read(3)) == rows_of(table.read("2024_03_01"))


def test_feed_counts_and_ranges(loaded):
    table, _, _ = loaded
    feed = table.changes()
    kinds = {r["_change_type"]: r["n"] for r in feed.groupBy("_change_type").agg(F.count("*").alias("n")).collect()}
    assert kinds == {"INSERT": 17, "DELETE": 5}
    ranged = table.changes(start=1, end=6)
    kinds = {r["_change_type"]: r["n"] for r in ranged.groupBy("_change_type").agg(F.count("*").alias("n")).collect()}
    assert kinds == {"INSERT": 7, "DELETE": 5}
    assert ranged.agg(F.min("_change_ordinal")).first()[0] == 0


def test_adjacent_feed_ranges_concatenate(loaded):
    table, _, _ = loaded
    whole = rows_of(table.changes(start=1, end=6).drop("_change_ordinal"))
    parts = rows_of(table.changes(start=1, end=3).drop("_change_ordinal").unionByName(
        table.changes(start=3, end=6).drop("_change_ordinal")))
    assert whole == parts


def test_net_diff_cancels_reversals(loaded):
    table, _, _ = loaded
    net = diff(table.read("2024_01_01"), table.read("2024_06_01"), ["customer_number"])
    assert sorted((r["customer_number"], r["cdc"]) for r in net.collect()) == [
        ("A", "U"), ("B", "D"), ("C", "U"), ("K", "I"), ("L", "I"), ("M", "I")
    ]


def test_rerun_adds_nothing_and_tags_are_unique(spark, loaded):
    table, results, months = loaded
    again = table.load_series(rows_frame(spark, months), LABELS)
    assert again == results
    assert table.journal().last_version == 6
    table.create_tag("2024_06_01", 6)
    with pytest.raises(TableError):
        table.create_tag("2024_06_01", 5)
    with pytest.raises(TableError):
        table.read("2099_01_01")
    with pytest.raises(TableError):
        table.read(99)


def test_rejected_extracts_leave_the_table_unchanged(spark, table_dir):
    months = scenario()[:2]
    table = VersionedTable(spark, table_dir, customer_schema(), ["customer_number"])
    bad_null = dict(months[1])
    bad_null["X"] = customer(None)
    bad_dup = list(months[1].values()) + [customer("A", entity="9999")]
    rows = [("m1", *r) for r in months[0].values()]
    rows += [("null_key", *r) for r in bad_null.values()]
    rows += [("dup_key", *r) for r in bad_dup]
    rows += [("m2", *r) for r in months[1].values()]
    frame = spark.createDataFrame(rows, "extract_label string, " + ", ".join(f"{c} string" for c in CUSTOMER_COLUMNS))
    results = table.load_series(frame, ["m1", "null_key", "dup_key", "m2"])
    assert [(r.label, r.accepted, r.version) for r in results] == [
        ("m1", True, 1), ("null_key", False, None), ("dup_key", False, None), ("m2", True, 2)
    ]
    assert rows_of(table.read("m2"), CUSTOMER_COLUMNS) == rows_of(table.read(2), CUSTOMER_COLUMNS)


def test_uncommitted_run_is_ignored_and_redone(spark, table_dir):
    months = scenario()
    table = VersionedTable(spark, table_dir, customer_schema(), ["customer_number"])
    table.load_series(rows_frame(spark, months), LABELS[:3])
    # Simulate a run that wrote log files for version 4 and stopped before committing.
    stray = table.read(3).select(
        *CUSTOMER_COLUMNS, F.lit("DELETE").alias("_change_type"), F.lit("D").alias("_cdc"),
        F.lit(4).cast("bigint").alias("_version"), F.lit("crashed-run").alias("_run"),
    )
    stray.write.mode("append").partitionBy("_version", "_run").parquet(table.log_path)
    assert table.read(3).count() == 10
    results = table.load_series(rows_frame(spark, months), LABELS)
    assert [(r.version, r.rows) for r in results] == [(1, 10), (2, 10), (3, 10), (4, 11), (5, 12), (6, 12)]
    assert table.read(4).count() == 11


def test_noop_load_still_adds_a_version(spark, table_dir):
    months = scenario()
    table = VersionedTable(spark, table_dir, customer_schema(), ["customer_number"])
    results = table.load_series(rows_frame(spark, [months[0], months[0]], ["a", "b"]), ["a", "b"])
    assert [(r.version, r.inserted, r.updated, r.deleted) for r in results] == [(1, 10, 0, 0), (2, 0, 0, 0)]


def test_empty_extract_deletes_everything(spark, table_dir):
    months = scenario()
    table = VersionedTable(spark, table_dir, customer_schema(), ["customer_number"])
    table.load_series(rows_frame(spark, [months[0]], ["a"]), ["a"])
    empty = spark.createDataFrame([], customer_schema())
    result = table.load(empty, "b")
    assert (result.rows, result.deleted) == (0, 10)
    deleted = table.changes(start=1).where("_change_type = 'DELETE'")
    assert deleted.where(F.col("last_name").isNull()).count() == 0


def test_checkpoint_then_replay(spark, loaded):
    table, _, months = loaded
    table.save_checkpoint("2024_03_01")
    assert rows_of(table.read("2024_06_01")) == sorted(months[5].values(), key=lambda t: tuple((x is None, str(x)) for x in t))
    assert rows_of(table.read("2024_03_01")) == sorted(months[2].values(), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_states_at_tags_and_lifetimes(loaded):
    table, _, months = loaded
    states = table.states_at_tags()
    for label, month in zip(LABELS, months):
        assert states.where(F.col("tag") == label).count() == len(month)
    lives = table.image_lifetimes()
    j = {(r["from_version"], r["to_version"]) for r in lives.where("customer_number = 'J'").collect()}
    assert j == {(1, 5), (5, 6), (6, None)}


def test_backfill_tags_by_position(spark, table_dir):
    months = scenario()
    table = VersionedTable(spark, table_dir, customer_schema(), ["customer_number"])
    table.load_series(rows_frame(spark, months), LABELS, tag=False)
    with pytest.raises(TableError):
        table.backfill_tags(LABELS[:5])
    assert table.journal().tags == {}
    pairs = table.backfill_tags(LABELS)
    assert pairs[0] == (0, 1, "2024_01_01") and pairs[-1] == (5, 6, "2024_06_01")


def test_history_and_audit_log(loaded):
    table, _, _ = loaded
    history = sorted((r["snapshot_id"], r["parent_id"]) for r in table.history().collect())
    assert history == [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5)]
    audit = [(r["seq"], r["event"], r["latest_snapshot_id"]) for r in table.audit_log().orderBy("seq").collect()]
    assert audit[:4] == [(1, "commit", 1), (2, "tag", 1), (3, "commit", 2), (4, "tag", 2)]


def test_fork_shares_history_and_leaves_the_parent_alone(spark, loaded):
    table, _, months = loaded
    from ledgerline.table.storage import scratch_path

    fork = table.fork(scratch_path(spark, "test-fork", fresh=True), "2024_03_01")
    assert fork.journal().last_version == 3
    assert rows_of(fork.read("2024_02_01")) == rows_of(table.read("2024_02_01"))
    changed = dict(months[2])
    changed["Z"] = customer("Z")
    result = fork.load(fork.spark.createDataFrame(list(changed.values()), customer_schema()), "side")
    assert (result.version, result.inserted) == (4, 1)
    assert fork.read("side").count() == 11
    assert table.journal().last_version == 6
    assert table.read(4).count() == 11 and rows_of(table.read(4)) != rows_of(fork.read(4))


def test_one_label_at_a_time_equals_one_run(spark, loaded):
    table, results, months = loaded
    from ledgerline.table.storage import scratch_path

    step = VersionedTable(spark, scratch_path(spark, "test-steps", fresh=True), customer_schema(), ["customer_number"])
    rows = rows_frame(spark, months)
    stepped = []
    for i, label in enumerate(LABELS):
        stepped += step.load_series(rows, [label])
        if i == 2:
            step.save_checkpoint(label)
    assert [(r.version, r.rows, r.inserted, r.updated, r.deleted) for r in stepped] == [
        (r.version, r.rows, r.inserted, r.updated, r.deleted) for r in results
    ]
    for label in LABELS:
        assert rows_of(step.read(label)) == rows_of(table.read(label))
    assert rows_of(step.changes()) == rows_of(table.changes())


def test_periodic_checkpoints_and_views(spark, table_dir):
    months = scenario()
    table = VersionedTable(spark, table_dir, customer_schema(), ["customer_number"])
    for label in LABELS:
        table.load_series(rows_frame(spark, months), [label], checkpoint_every=2)
    assert sorted(table.journal().checkpoints) == [2, 4, 6]
    for label, month in zip(LABELS, months):
        assert table.read(label).count() == len(month)
    view = table.register("customers_at_march", "2024_03_01")
    assert spark.sql("SELECT count(*) FROM customers_at_march").first()[0] == view.count() == 10


def test_states_at_tags_equal_single_reads(loaded):
    table, _, _ = loaded
    at_tags = table.states_at_tags()
    for tag, version in table.journal().tags.items():
        got = at_tags.where(F.col("tag") == tag)
        assert {r["snapshot_id"] for r in got.select("snapshot_id").distinct().collect()} <= {version}
        assert rows_of(got.drop("tag", "snapshot_id")) == rows_of(table.read(tag))
