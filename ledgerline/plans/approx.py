"""Estimates that stay cheap when the history is very large.

Each job trades exactness for a bounded error that the docstring states:
HyperLogLog++ for distinct counts, key-hash sampling for change shares and
a quantile sketch for lifetime percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import CUSTOMER_COLUMNS, CUSTOMER_KEY, DELETE
from ledgerline.plans.customer_series import change_pairs, customer_table, series_table
from ledgerline.sources.extracts import customer_extract_rows, schedule_labels
from ledgerline.table.storage import scratch_path

# Relative standard deviation of the distinct-count sketch.  At 1% the stated
# bound (5% or 2 customers) is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000
HASH_BUCKETS = 1 << 20


def approx_customers_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per entity across all extracts, estimated with HyperLogLog++.

    A single partial aggregation: each task keeps one small sketch per
    entity, so an entity with a large share of the rows costs no more than
    any other.
    """
    rows = customer_extract_rows(spark, data_dir)
    return rows.groupBy("entity_id").agg(
        F.approx_count_distinct(CUSTOMER_KEY, rsd=DISTINCT_RSD).cast("double").alias("approx_customers")
    )


def _in_sample(key: F.Column, fraction: float) -> F.Column:
    """Deterministic per-key sample: the same keys on every side and in every version."""
    if fraction >= 1.0:
        return F.lit(True)
    bucket = F.pmod(F.xxhash64(key), F.lit(HASH_BUCKETS))
    return bucket < F.lit(int(fraction * HASH_BUCKETS))


def approx_change_share(spark: SparkSession, data_dir: str, sample_fraction: float = 1.0) -> DataFrame:
    """Share of customers changed by each load after the first, from a hash sample of keys.

    Neighbouring accepted extracts are compared directly, for the keys in the
    sample only.  Every key is in it with probability ``sample_fraction``,
    chosen by a hash of the key, so the same keys are compared on both sides.
    """
    rows = customer_extract_rows(spark, data_dir)
    refused = customer_table(spark, scratch_path(spark, "customer-checks", fresh=True)).check(rows)
    accepted = [label for label in schedule_labels(spark, data_dir) if label not in refused]
    order = spark.createDataFrame([(k, label) for k, label in enumerate(accepted)], "place int, extract_label string")
    images = (
        rows.where(_in_sample(F.col(CUSTOMER_KEY), sample_fraction))
        .select("extract_label", CUSTOMER_KEY, F.xxhash64(*CUSTOMER_COLUMNS).alias("image"))
        .distinct()
        .join(order, "extract_label")
    )
    by_key = Window.partitionBy(CUSTOMER_KEY).orderBy("place")
    known = F.coalesce(F.lag("place").over(by_key) == F.col("place") - 1, F.lit(False))
    stays = F.coalesce(F.lead("place").over(by_key) == F.col("place") + 1, F.lit(False))
    compared = images.select(
        "place", known.alias("known"), stays.alias("stays"), (F.lag("image").over(by_key) != F.col("image")).alias("differs")
    )
    sums = compared.groupBy("place").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count_if(~F.col("known")).alias("inserted"),
        F.count_if(F.col("known") & F.col("differs")).alias("updated"),
        F.count_if(~F.col("stays")).alias("gone_next"),
    )
    before = sums.select((F.col("place") + 1).alias("place"), F.col("keys").alias("before"), F.col("gone_next").alias("deleted"))
    joined = order.where("place > 0").join(sums, "place", "left").join(before, "place", "left").na.fill(0)
    share = F.try_divide(F.col("inserted") + F.col("updated") + F.col("deleted"), F.col("before") + F.col("inserted"))
    return joined.select("extract_label", F.coalesce(share, F.lit(0.0)).cast("double").alias("approx_share"))


def approx_image_lifetime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of closed run lengths (versions a row stayed unchanged)."""
    table = series_table(spark, data_dir)
    lives = table.image_lifetimes().where(F.col("to_version").isNotNull())
    length = (F.col("to_version") - F.col("from_version")).cast("bigint")
    q = F.percentile_approx(length, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lives.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_top_entities_by_churn(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` entities with the most inserted, updated and deleted customers over the history.

    Churn per entity is a partial aggregation (one small counter per entity
    per task), so it is exact at no extra cost; the top ``n`` is a
    ``TakeOrderedAndProject``.
    """
    table = series_table(spark, data_dir)
    journal = table.journal()
    pairs = change_pairs(table, journal, after=1)
    entity = F.when(F.col("cdc") == DELETE, F.col("old.entity_id")).otherwise(F.col("new.entity_id"))
    churn = pairs.groupBy(entity.alias("entity_id")).agg(F.count(F.lit(1)).cast("double").alias("approx_churn"))
    return churn.orderBy(F.col("approx_churn").desc(), F.col("entity_id").asc_nulls_last()).limit(n)
