"""Checks on the loaded customer history: what an older load got wrong, and what saved states spare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import CUSTOMER_KEY, any_of, values_differ
from ledgerline.plans.customer_series import PAYLOAD, series_table
from ledgerline.table.storage import scratch_path


def legacy_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whom the load that missed changes to and from null has left with a stale row.

    That load took a customer's new row only if some column had two non-null
    values that differ.  Each row returned is the correct one, to repair that
    table with: ``stale_columns`` names what is wrong there, ``stale_since`` the
    version since which it has been.

    The images of a customer, at most one for each version, are replayed in
    order.  Versions that left the row as it was change nothing under the old rule.
    """
    lives = series_table(spark, data_dir).image_lifetimes()
    image = F.struct("from_version", "to_version", F.struct(*PAYLOAD).alias("row"))
    histories = lives.groupBy(CUSTOMER_KEY).agg(F.sort_array(F.collect_list(image)).alias("images"))

    def differ(a: Column, b: Column, null_safe: bool) -> Column:
        return any_of([values_differ(a[c], b[c], null_safe) for c in PAYLOAD])

    def replay(kept: Column, new: Column) -> Column:
        present = kept["until"].eqNullSafe(new["from_version"])
        missed = present & ~differ(kept["row"], new["row"], null_safe=False)
        stale = missed & differ(kept["row"], new["row"], null_safe=True)
        return F.struct(
            new["to_version"].alias("until"),
            F.when(missed, kept["row"]).otherwise(new["row"]).alias("row"),
            F.when(stale, F.coalesce(kept["since"], new["from_version"])).alias("since"),
        )

    start = F.struct(
        F.lit(0).cast("bigint").alias("until"), F.element_at("images", 1)["row"].alias("row"), F.lit(None).cast("bigint").alias("since")
    )
    ends = histories.select(CUSTOMER_KEY, F.element_at("images", -1)["row"].alias("correct"), F.aggregate("images", start, replay).alias("kept"))
    wrong = [F.when(values_differ(F.col(f"kept.row.{c}"), F.col(f"correct.{c}")), F.lit(c)) for c in sorted(PAYLOAD)]
    return ends.where(F.col("kept.until").isNull() & F.col("kept.since").isNotNull()).select(
        CUSTOMER_KEY, "correct.*", F.array_compact(F.array(*wrong)).alias("stale_columns"), F.col("kept.since").alias("stale_since")
    )


def state_checkpoint_policy(spark: SparkSession, data_dir: str, every: int = 4) -> DataFrame:
    """Save the customer table's state at each version divisible by ``every``; what does a read at each tag save?

    One row per tag, with the change rows that a read replays from the first
    version on, and from the nearest saved state on.  The states are saved in a
    fork, which shares the table's files and leaves the table as it is.
    """
    table = series_table(spark, data_dir).fork(scratch_path(spark, "customer-saved-states", fresh=True))
    for version in range(every, table.journal().last_version + 1, every):
        table.save_checkpoint(version)
    journal = table.journal()
    written = {v: c["added_records"] + c["deleted_records"] for v, c in journal.commits.items()}

    def replayed(after: int, upto: int) -> int:
        return sum(n for v, n in written.items() if after < v <= upto)

    report = []
    for tag, version in journal.tags.items():
        saved = max((v for v in journal.checkpoints if v <= version), default=None)
        rows = journal.commits[saved]["total_records"] if saved else 0
        report.append((tag, version, replayed(0, version), saved, rows, replayed(saved or 0, version)))
    return spark.createDataFrame(
        report, "tag string, snapshot_id bigint, rows_without bigint, checkpoint_version bigint, checkpoint_rows bigint, rows_with bigint"
    )
