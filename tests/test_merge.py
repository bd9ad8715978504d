"""Merge operators on small invented tables."""

import pytest
from pyspark.errors import PySparkException

from support import rows_of
from ledgerline.operators import merge as M
from ledgerline.operators.diff import diff

SCHEMA = "k string, a string, b string"
KEYS = ["k"]


@pytest.fixture()
def pair(spark):
    target = spark.createDataFrame([("1", "x", "y"), ("2", "p", "q"), ("3", "m", "n")], SCHEMA)
    source = spark.createDataFrame([("1", None, "y"), ("3", "m", "n"), ("4", "new", None)], SCHEMA)
    return target, source, diff(target, source, KEYS)


def test_merge_update_takes_update_rows_with_nulls(pair):
    target, _, changes = pair
    assert rows_of(M.merge_update(target, changes, KEYS)) == [("1", None, "y"), ("2", "p", "q"), ("3", "m", "n")]


def test_merge_insert_adds_only_new_keys(pair):
    target, _, changes = pair
    got = rows_of(M.merge_insert(target, changes, KEYS))
    assert got == [("1", "x", "y"), ("2", "p", "q"), ("3", "m", "n"), ("4", "new", None)]


def test_merge_upsert_leaves_deleted_keys(pair):
    target, _, changes = pair
    got = rows_of(M.merge_upsert(target, changes, KEYS))
    assert got == [("1", None, "y"), ("2", "p", "q"), ("3", "m", "n"), ("4", "new", None)]


def test_delete_by_source_and_where_exists(pair):
    target, source, changes = pair
    assert rows_of(M.merge_delete_by_source(target, source, KEYS)) == [("1", "x", "y"), ("3", "m", "n")]
    assert rows_of(M.delete_matching(target, changes, KEYS)) == [("1", "x", "y"), ("3", "m", "n")]


def test_apply_changes_and_sync_equal_the_source(pair):
    target, source, changes = pair
    assert rows_of(M.apply_changes(target, changes, KEYS)) == rows_of(source)
    assert rows_of(M.merge_sync(target, source, KEYS)) == rows_of(source)


def test_sync_keeps_unchanged_rows(spark):
    # A merge whose source is only the change set would delete the unchanged keys.
    first = spark.createDataFrame([(str(i), "v", None) for i in range(10)], SCHEMA)
    third = spark.createDataFrame([(str(i), "v", None) for i in range(10) if i != 1] + [("10", "w", None)], SCHEMA)
    assert rows_of(M.merge_sync(first, third, KEYS)) == rows_of(third)


def test_two_source_rows_for_one_key_fail_the_merge(spark):
    target = spark.createDataFrame([("1", "x", "y")], SCHEMA)
    source = spark.createDataFrame([("1", "a", "b", "U"), ("1", "c", "d", "U")], SCHEMA + ", cdc string")
    with pytest.raises(PySparkException, match="more than one row for a target key"):
        M.merge_update(target, source, KEYS).collect()
