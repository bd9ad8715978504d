"""Physical plans: pruning by version, no Python in the core operators, no cartesian products."""

from ledgerline.plans import approx
from ledgerline.plans import customer_series as cs
from ledgerline.plans import extract_changes as ec

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_of(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_time_travel_lists_only_the_needed_folders(spark, sf001, capsys):
    old = cs.read_as_of_version(spark, sf001, version=3)
    assert {f.split("/_version=")[1].split("/")[0] for f in old.inputFiles()} == {"1", "2", "3"}
    assert "WindowGroupLimit" in plan_of(old, capsys)


def exchanges(plan):
    """The shuffles of a formatted plan, each with what it deals rows by."""
    return [part.split("Arguments: ")[1].split("\n")[0] for part in plan.split("\n\n") if ") Exchange" in part and "Arguments: " in part]


def test_a_series_load_shuffles_full_rows_once(spark, sf001, table_dir, capsys):
    rows = spark.read.parquet(f"{sf001}/customer_extracts.parquet").withColumnRenamed("extract_label", "_label")
    table = cs.customer_table(spark, table_dir)
    changes = table._version_changes(rows, {"2023_07_01": 1, "2023_08_01": 2, "2023_09_01": 3}, 0)
    plan = plan_of(changes, capsys)
    assert len(exchanges(plan)) == 1 and "hashpartitioning(customer_number" in exchanges(plan)[0]
    assert "InMemoryTableScan" not in plan


def test_large_loads_are_dealt_to_more_tasks(spark, sf001, table_dir, capsys):
    rows = spark.read.parquet(f"{sf001}/customer_extracts.parquet").withColumnRenamed("extract_label", "_label")
    table = cs.customer_table(spark, table_dir)
    for n_rows, tasks in ((1000, 8), (10_000_000, 40), (150_000_000, 200), (300_000_000, 300)):
        changes = table._version_changes(rows, {"2023_07_01": 1, "2023_08_01": 2}, 0, n_rows=n_rows)
        (shuffle,) = exchanges(plan_of(changes, capsys))
        assert shuffle.startswith("hashpartitioning(customer_number") and f", {tasks})" in shuffle


def test_lines_of_a_key_are_compared_by_hashes(spark, sf001, table_dir, capsys):
    table = cs.customer_table(spark, table_dir)
    plan = plan_of(table.conflicting_keys(spark.read.parquet(f"{sf001}/customer_extracts.parquet")), capsys)
    assert all("last_name" not in shuffle for shuffle in exchanges(plan))


def test_change_shares_check_keys_without_grouping_full_rows(spark, sf001, monkeypatch):
    checked, check = [], cs.VersionedTable.check
    monkeypatch.setattr(cs.VersionedTable, "check", lambda self, rows: (checked.append(1), check(self, rows))[1])
    approx.approx_change_share(spark, sf001)
    assert checked


def test_changes_are_applied_in_one_join(spark, sf001, capsys):
    # Both extracts are read for the change set, and the first one as the table.
    assert plan_of(ec.apply_changes(spark, sf001), capsys).count(") Scan parquet") == 3


def test_core_operators_stay_in_the_jvm(spark, sf001, capsys):
    for df in [
        ec.snapshot_diff(spark, sf001),
        ec.merge_sync(spark, sf001),
        ec.apply_changes(spark, sf001),
        cs.table_changes(spark, sf001),
        cs.read_all_tags(spark, sf001),
        cs.key_change_timeline(spark, sf001),
    ]:
        plan = plan_of(df, capsys)
        for word in FORBIDDEN:
            assert word not in plan


def test_extract_scan_pushes_the_label_filter(spark, sf001, capsys):
    plan = plan_of(ec.snapshot_diff(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(extract_label), EqualTo(extract_label,2024_05_01)]" in plan
