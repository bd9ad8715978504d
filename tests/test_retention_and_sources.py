"""Erasing departed customers, loading two sources into one table, entity summaries.  All customers are invented."""

from pyspark.sql import functions as F

from ledgerline.functions.columns import CUSTOMER_COLUMNS
from ledgerline.plans import combined_sources, retention
from ledgerline.plans.customer_series import change_feed, series_table
from ledgerline.streaming.entity_summary import EntitySummaryStream
from tests.support import rows_of


def lines(spark, rows):
    """Extract lines of ``(label, key, entity, city)``; the other columns are the same everywhere."""
    known = {"customer_number": "key", "entity_id": "entity", "city": "city", "valid_to_date": "until"}
    made = spark.createDataFrame(rows, "extract_label string, key string, entity string, city string").withColumn(
        "until", F.when(F.col("city") == "open", "9999-12-31").otherwise("2020-01-01")
    )
    return made.select("extract_label", *[F.col(known[c]).alias(c) if c in known else F.lit("x").alias(c) for c in CUSTOMER_COLUMNS])


def put(spark, folder, rows, labels):
    lines(spark, rows).write.parquet(f"{folder}/customer_extracts.parquet")
    plan = [(label, k, True) for k, label in enumerate(labels)]
    spark.createDataFrame(plan, "extract_label string, load_order int, enabled boolean").write.parquet(f"{folder}/load_schedule.parquet")


HISTORY = [
    *[("m1", "1", "e", "u"), ("m1", "2", "e", "u"), ("m1", "3", "e", "open"), ("m1", "4", None, "open")],
    *[("m2", "1", "f", "u"), ("m2", "3", "e", "open"), ("m2", "4", None, "open")],
    *[("m3", "1", "f", "open"), ("m3", "2", "e", "v"), ("m3", "4", None, "u")],
    *[("m4", "1", "f", "open"), ("m4", "5", "g", "u")],
]
LABELS = ["m1", "m2", "m3", "m4"]


def test_departed_customers_leave_every_version(spark, table_dir):
    put(spark, table_dir, HISTORY, LABELS)
    table = series_table(spark, table_dir)
    # 3 left in version 3; 2 and 4 left in version 4, which is too recent.
    assert rows_of(retention.departed_keys(table, 1)) == [("3",)]
    table.save_checkpoint(2)
    copy = table.copy_without(f"{table_dir}/copy", retention.departed_keys(table, 1))
    assert copy.journal().tags == table.journal().tags and not copy.journal().checkpoints
    for tag in LABELS:
        assert rows_of(copy.read(tag)) == rows_of(table.read(tag).where("customer_number != '3'"))
        assert copy.journal().commits[int(tag[1])]["total_records"] == copy.read(tag).count()
    assert spark.read.parquet(copy.path + "/log").where("customer_number = '3'").count() == 0
    assert retention.departed_keys(copy, 1).count() == 0
    left = rows_of(retention.erase_departed_customers(spark, table_dir, versions_since=1))
    assert left == rows_of(change_feed(table).where("customer_number != '3'"))
    assert len(rows_of(retention.erase_departed_customers(spark, table_dir))) == change_feed(table).count()


def test_a_rejected_delivery_leaves_its_source_alone(spark, table_dir):
    main = [("m1", "1", "e", "u"), ("m1", "2", "e", "u"), ("m2", None, "e", "u"), ("m3", "1", "e", "u"), ("m3", "1", "e", "v"), ("m4", "1", "e", "w"), ("m4", "1", "e", "w")]
    put(spark, table_dir, main, LABELS)
    header = "|".join(CUSTOMER_COLUMNS)

    def body(*keys):
        return "\r\n".join([header, *("|".join(k if c == "customer_number" else "x" for c in CUSTOMER_COLUMNS) for k in keys), ""])

    files = [("a", "m1", body("1")), ("b", "m2", body("1", "7")), ("c", "m3", "no header\r\n"), ("d", "m4", body("7") + "too|short\r\n")]
    spark.createDataFrame(files, "file_name string, extract_label string, body string").write.parquet(f"{table_dir}/branch_extract_files.parquet")
    assert rows_of(combined_sources.load_combined_sources(spark, table_dir)) == [
        ("m1", True, True, 1, 2, 1, 3, 0, 0),
        ("m2", False, True, 2, 2, 2, 1, 0, 0),
        ("m3", False, False, None, None, None, None, None, None),
        ("m4", True, True, 3, 1, 1, 0, 1, 2),
    ]


def test_entity_summary_follows_the_feed(spark, table_dir):
    put(spark, table_dir, HISTORY, LABELS)
    table = series_table(spark, table_dir)
    feed = change_feed(table)

    def deliver(*versions):
        feed.where(F.col("_commit_snapshot_id").isin(*versions)).coalesce(1).write.mode("append").parquet(f"{table_dir}/landing")

    def stream(checkpoint):
        return EntitySummaryStream(spark, f"{table_dir}/landing", feed.schema, f"{table_dir}/summary", f"{table_dir}/{checkpoint}")

    deliver(1)
    deliver(2, 3)
    stream("first").run_available()
    deliver(3)
    deliver(4)
    stream("first").run_available()
    # Without its checkpoint the stream sees every version again.
    stream("second").run_available()
    for version in range(1, 5):
        fresh = table.read(version).groupBy("entity_id").agg(F.count("*"), F.count_if(F.col("valid_to_date") == "9999-12-31"))
        assert rows_of(stream("second").summary(version).drop("last_changed_version")) == rows_of(fresh)
    assert rows_of(stream("second").summary()) == [("f", 1, 1, 3), ("g", 1, 0, 4)]
