"""History jobs refuse bad requests: unknown or rejected tags, reversed ranges, bad versions."""

import pytest

from ledgerline.plans import customer_series as cs
from ledgerline.table.versioned import TableError


def test_unknown_and_rejected_tags_are_errors(spark, sf001):
    with pytest.raises(TableError):
        cs.read_as_of_tag(spark, sf001, tag="2099_01_01")
    # 2024_01_01 is scheduled but rejected (rows without a key), so it has no tag.
    with pytest.raises(TableError):
        cs.read_as_of_tag(spark, sf001, tag="2024_01_01")


def test_versions_and_text(spark, sf001):
    with pytest.raises(TableError):
        cs.read_as_of_version(spark, sf001, version=999)
    by_tag = cs.read_as_of_version(spark, sf001, version="2023_08_01").count()
    assert by_tag == cs.read_as_of_version(spark, sf001, version=2).count()
    with pytest.raises(TableError):
        cs.read_as_of_version(spark, sf001, version="2")


def test_changelog_range_rules(spark, sf001):
    with pytest.raises(TableError):
        cs.changelog_between(spark, sf001, start_tag="2024_12_01", end_tag="2023_07_01")
    assert cs.changelog_between(spark, sf001, start_tag="2024_03_01", end_tag="2024_03_01").count() == 0
    whole = cs.changelog_between(spark, sf001, view_name="all_changes").count()
    assert spark.table("all_changes").count() == whole


def test_net_changes_of_a_tag_with_itself_is_empty(spark, sf001):
    assert cs.net_changes_between_tags(spark, sf001, from_tag="2024_05_01", to_tag="2024_05_01").count() == 0


def test_create_tag_rules(spark, sf001):
    table = cs.series_table(spark, sf001)
    journal = table.journal()
    first = journal.tag_order[0]
    table.create_tag(first, journal.tags[first])
    with pytest.raises(TableError):
        table.create_tag(first, journal.tags[first] + 1)
    assert table.journal().tags == journal.tags


def test_data_files_account_for_every_live_row(spark, sf001):
    files = cs.data_files(spark, sf001).collect()
    current = cs.current_table_report(spark, sf001).count()
    assert sum(f["record_count"] for f in files) == current
    for f in files:
        assert f["file_format"] == "PARQUET" and f["file_size_in_bytes"] > 0
        assert all(0 <= n <= f["record_count"] for n in f["null_value_counts"].values())
        assert f["lower_bounds"]["customer_number"] <= f["upper_bounds"]["customer_number"]
