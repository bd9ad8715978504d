"""Expired versions, and the report that finishes an erasure, on the invented customers of six months."""

import pytest
from test_versioned import LABELS, loaded, rows_frame

from ledgerline.functions.columns import CUSTOMER_COLUMNS
from ledgerline.plans.retention import erasure_report, versions_to_keep
from ledgerline.table.storage import scratch_path
from ledgerline.table.versioned import TableError, VersionedTable
from support import rows_of


def test_a_thinned_history_reads_as_before(spark, loaded):
    table, _, months = loaded
    assert versions_to_keep(table.journal(), 1) == [3, 6] and versions_to_keep(table.journal(), 2) == [3, 5, 6]
    thin = table.copy_with(scratch_path(spark, "test-thin", fresh=True), [2, 4, 6])
    for label in ("2024_02_01", "2024_04_01", "2024_06_01"):
        assert rows_of(thin.read(label)) == rows_of(table.read(label))
    for old in ("2024_03_01", 3):
        with pytest.raises(TableError, match="unknown"):
            thin.read(old)
    feed = {(r["customer_number"], r["_change_type"], r["_commit_snapshot_id"]) for r in thin.changes(start=2).collect()}
    # J changed at version 5 and back at version 6, which leaves no trace.
    assert feed == {("B", "DELETE", 4), ("K", "INSERT", 4), ("L", "INSERT", 4), ("M", "INSERT", 6), ("C", "DELETE", 6), ("C", "INSERT", 6)}
    stored = {(r["customer_number"], r["valid_to_date"]) for r in spark.read.parquet(thin.log_path).collect()}
    assert ("J", "2024-06-30") not in stored and ("J", "9999-12-31") in stored
    details = {r["snapshot_id"]: tuple(r)[1:6] for r in thin.snapshots().collect()}
    assert details == {2: (None, "append", 10, 0, 10), 4: (2, "overwrite", 2, 1, 11), 6: (4, "overwrite", 2, 1, 12)}
    again = thin.load_series(rows_frame(spark, months), LABELS)
    assert [(r.version, r.reason) for r in again] == [(1, "expired"), (2, None), (3, "expired"), (4, None), (5, "expired"), (6, None)]
    assert sorted(thin.journal().commits) == [2, 4, 6]


def test_version_details(loaded):
    table, _, _ = loaded
    details = {r["snapshot_id"]: tuple(r)[1:6] for r in table.snapshots().collect()}
    assert details == {
        1: (None, "append", 10, 0, 10),
        2: (1, "overwrite", 1, 1, 10),
        3: (2, "overwrite", 1, 1, 10),
        4: (3, "append", 1, 0, 11),
        5: (4, "overwrite", 2, 1, 12),
        6: (5, "overwrite", 2, 2, 12),
    }


def test_an_erasure_names_the_files_left_to_delete(spark, loaded):
    table, _, _ = loaded
    table.save_checkpoint("2024_02_01")
    path = scratch_path(spark, "test-erasure", fresh=True)
    (row,) = erasure_report(table, path, 3).collect()
    assert tuple(row)[:4] == ("B", 3, 2, 2)
    assert row.remaining_files == sorted(row.remaining_files)
    holding = {r.f for root in (table.log_path, table.checkpoint_root) for r in spark.read.parquet(root).where("customer_number = 'B'").selectExpr("_metadata.file_path f").collect()}
    assert set(row.remaining_files) == holding and len(holding) == 3
    copy = VersionedTable(spark, path, table.schema, table.keys)
    assert rows_of(copy.read(2), CUSTOMER_COLUMNS) == rows_of(table.read(2).where("customer_number != 'B'"), CUSTOMER_COLUMNS)
    assert erasure_report(copy, scratch_path(spark, "test-erasure", fresh=True), 3).count() == 0
