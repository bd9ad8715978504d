"""Change capture between two extracts: edge cases around NULL, keys and emptiness."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from support import rows_of
from ledgerline.operators.diff import checked_extract, diff, key_violations, repeated_keys
from ledgerline.operators.merge import apply_changes

SCHEMA = "k string, a string, b string"
KEYS = ["k"]


def df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def changes(spark, old, new, **kw):
    return rows_of(diff(df(spark, old), df(spark, new), KEYS, **kw))


def test_value_to_null_is_an_update(spark):
    assert changes(spark, [("1", "x", "y")], [("1", None, "y")]) == [("1", None, "y", "U")]
    assert changes(spark, [("1", "x", "y")], [("1", None, "y")], null_safe=False) == []


def test_null_to_value_is_an_update(spark):
    assert changes(spark, [("1", None, "y")], [("1", "x", "y")]) == [("1", "x", "y", "U")]
    assert changes(spark, [("1", None, "y")], [("1", "x", "y")], null_safe=False) == []


def test_null_plus_real_change_is_seen_in_both_modes(spark):
    want = [("1", None, "z", "U")]
    assert changes(spark, [("1", "x", "y")], [("1", None, "z")]) == want
    assert changes(spark, [("1", "x", "y")], [("1", None, "z")], null_safe=False) == want


def test_null_moving_between_columns_is_an_update(spark):
    assert changes(spark, [("1", "x", None)], [("1", None, "x")]) == [("1", None, "x", "U")]


def test_identical_rows_with_nulls_give_nothing(spark):
    assert changes(spark, [("1", None, "y")], [("1", None, "y")]) == []


def test_insert_and_delete(spark):
    got = changes(spark, [("1", "x", "y"), ("2", "p", "q")], [("2", "p", "q"), ("3", "m", None)])
    assert got == [("1", None, None, "D"), ("3", "m", None, "I")]


def test_empty_extract_deletes_every_key(spark):
    assert changes(spark, [("1", "x", "y")], []) == [("1", None, None, "D")]


def test_case_whitespace_and_unicode_form_are_changes(spark):
    old = [("1", "Müller", "a"), ("2", "abc", "b"), ("3", "x", "c")]
    new = [("1", "Müller", "a"), ("2", "ABC", "b"), ("3", "x ", "c")]
    assert [r[0] for r in changes(spark, old, new)] == ["1", "2", "3"]


def test_checked_extract_collapses_exact_repeats(spark):
    got = rows_of(checked_extract(df(spark, [("1", "x", None), ("1", "x", None), ("2", "y", "z")]), KEYS))
    assert got == [("1", "x", None), ("2", "y", "z")]


@pytest.mark.parametrize(
    "rows",
    [
        [(None, "x", "y"), ("1", "a", "b")],  # a NULL key
        [("1", "x", "y"), ("1", "z", "y")],  # two different rows for one key
    ],
)
def test_checked_extract_fails_on_unusable_keys(spark, rows):
    with pytest.raises(PySparkException, match="NULL key|conflicting rows"):
        checked_extract(df(spark, rows), KEYS).collect()


def test_key_violations_report(spark):
    rows = spark.createDataFrame(
        [("L1", None, "x", "y"), ("L1", None, "x", "y"), ("L1", "1", "a", "b"), ("L1", "1", "a", "c"),
         ("L1", "1", "a", "c"), ("L2", "2", "a", "b"), ("L2", "2", "a", "b")],
        "label string, k string, a string, b string",
    )
    got = rows_of(key_violations(rows, KEYS, group_by=["label"]),
                  ["label", "violation", "k", "row_count", "distinct_rows"])
    assert got == [("L1", "conflicting_key", "1", 3, 2), ("L1", "null_key", None, 2, None)]


def test_repeated_keys_treats_null_as_a_key_value(spark):
    rows = spark.createDataFrame(
        [(1, None, "a"), (1, None, "a"), (1, 2, "x"), (1, 2, "y"), (2, 1, "z")], "o long, n int, v string"
    )
    assert rows_of(repeated_keys(rows, ["o", "n"])) == [(1, 2, 2, 2), (1, None, 2, 1)]


small_rows = st.lists(
    st.tuples(
        st.sampled_from(["1", "2", "3", "4", "5"]),
        st.sampled_from([None, "x", "y"]),
        st.sampled_from([None, "p", "q"]),
    ),
    max_size=6,
    unique_by=lambda r: r[0],
)


@settings(max_examples=15, deadline=None)
@given(old=small_rows, new=small_rows)
def test_applying_the_diff_yields_the_new_extract(spark, old, new):
    a, b = df(spark, old), df(spark, new)
    assert rows_of(apply_changes(a, diff(a, b, KEYS), KEYS)) == rows_of(b)
    assert rows_of(diff(a, a, KEYS)) == []
