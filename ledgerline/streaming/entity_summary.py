"""A summary of customers by owning entity, kept current from the table's change feed.

Each micro-batch adds up the row images that its versions insert and remove and
moves the last summary on by those sums; the customer table itself is never read.
Summaries are written to a new folder each time and count from the moment that a
line in ``commits`` names the folder.  A version that arrives again, after a
restart or by a repeated delivery, is older than the last summary and is skipped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.functions.columns import CUSTOMER_KEY, FEED_INSERT, OPEN_ENDED_DATE
from ledgerline.table.storage import path_exists

SUMMARY = "entity_id string, customers bigint, open_ended bigint, last_changed_version bigint"


class EntitySummaryStream:
    """Reads change-feed files from ``landing_dir``, each with one or more whole versions, oldest first."""

    def __init__(
        self, spark: SparkSession, landing_dir: str, feed_schema: StructType, output_dir: str, checkpoint_location: str, files_per_batch: int = 1
    ):
        self.spark = spark
        self.landing_dir = landing_dir
        self.feed_schema = feed_schema
        self.output_dir = output_dir
        self.checkpoint_location = checkpoint_location
        self.files_per_batch = files_per_batch

    def _commits(self) -> list[tuple[int, str]]:
        """The last version and the folder of each micro-batch, oldest first."""
        path = f"{self.output_dir}/commits"
        if not path_exists(self.spark, path):
            return []
        return sorted((r["version"], r["folder"]) for r in self.spark.read.schema("version bigint, folder string").parquet(path).collect())

    def summary(self, version: int | None = None) -> DataFrame:
        """One row for each entity that has customers at ``version``, by default the last one."""
        commits = self._commits()
        version = version if version is not None else max(commits, default=(0, ""))[0]
        folder = next((folder for last, folder in commits if last >= version), None)
        if folder is None or version < 1:
            return self.spark.createDataFrame([], SUMMARY)
        found = self.spark.read.schema(f"{SUMMARY}, version bigint").parquet(f"{self.output_dir}/{folder}")
        return found.where(F.col("version") == version).drop("version")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        before = max(self._commits(), default=(0, ""))[0]
        images = batch.where(F.col("_commit_snapshot_id") > before).select(
            CUSTOMER_KEY, "entity_id", "valid_to_date", "_change_type", F.col("_commit_snapshot_id").alias("version")
        ).distinct()
        sign = F.when(F.col("_change_type") == FEED_INSERT, 1).otherwise(-1)
        is_open = F.coalesce(F.col("valid_to_date") == OPEN_ENDED_DATE, F.lit(False))
        changes = images.groupBy("entity_id", "version").agg(
            F.sum(sign).alias("customers"), F.sum(F.when(is_open, sign).otherwise(0)).alias("open_ended"), F.max("version").alias("last_changed_version")
        ).persist()
        try:
            last = changes.agg(F.max("version")).first()[0]
            if last is None:
                return
            # Each sum holds from its version until the entity changes again.
            steps = changes.unionByName(self.summary(before).withColumn("version", F.lit(before).cast("bigint")))
            order = Window.partitionBy("entity_id").orderBy("version")
            until = F.coalesce(F.lead("version").over(order), F.lit(last + 1)) - 1
            moved = steps.select(
                "entity_id",
                F.sum("customers").over(order).alias("customers"),
                F.sum("open_ended").over(order).alias("open_ended"),
                "last_changed_version",
                F.greatest("version", F.lit(before + 1)).alias("since"),
                until.alias("until"),
            ).where("customers > 0 AND since <= until")
            folder = f"versions-{uuid.uuid4().hex}"
            each = moved.withColumn("version", F.explode(F.sequence("since", "until"))).drop("since", "until")
            each.write.partitionBy("version").parquet(f"{self.output_dir}/{folder}")
            commit = self.spark.createDataFrame([(last, folder)], "version bigint, folder string")
            commit.coalesce(1).write.mode("append").parquet(f"{self.output_dir}/commits")
        finally:
            changes.unpersist()

    def run_available(self) -> None:
        """Process every file that has landed, then stop."""
        feed = self.spark.readStream.schema(self.feed_schema).option("maxFilesPerTrigger", self.files_per_batch).parquet(self.landing_dir)
        query = (
            feed.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint_location)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
