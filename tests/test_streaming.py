"""The change-event stream on small invented events, including a restart."""

import datetime as dt

import pytest
from pyspark.sql.types import StructType

from support import rows_of
from ledgerline.streaming.change_stream import ChangeEventStream
from ledgerline.table.storage import scratch_path
from ledgerline.table.versioned import VersionedTable

SCHEMA = "change_id long, emitted_at timestamp, cdc string, k string, a string"


def test_stream_applies_late_events_in_order_and_survives_restart(spark):
    root = scratch_path(spark, "test-stream", fresh=True)
    table = VersionedTable(spark, f"{root}/table", StructType.fromJson(
        spark.createDataFrame([], "k string, a string").schema.jsonValue()), ["k"])
    table.load(spark.createDataFrame([("1", "x"), ("2", "y")], "k string, a string"), "base")
    t = dt.datetime(2024, 12, 1)

    def land(rows):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")

    def run():
        ChangeEventStream(spark, table, f"{root}/landing", spark.createDataFrame([], SCHEMA).schema, 1,
                          f"{root}/checkpoint").run_available()

    land([(1, t, "X", "1", "bad code"), (2, t + dt.timedelta(hours=5), "U", "2", "late-but-newer")])
    run()
    assert rows_of(table.read()) == [("1", "x"), ("2", "late-but-newer")]
    # An older event of key 2 arrives after the newer one: it must not win.
    land([(3, t + dt.timedelta(hours=1), " u", "2", "older"), (4, t, "I", "3", "new"), (2, t + dt.timedelta(hours=5), "U", "2", "late-but-newer")])
    run()
    assert rows_of(table.read()) == [("1", "x"), ("2", "late-but-newer"), ("3", "new")]
    versions = table.journal().last_version
    run()
    assert table.journal().last_version == versions
