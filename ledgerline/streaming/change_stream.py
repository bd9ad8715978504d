"""Apply upstream change events as a Structured Streaming job.

Events land as files in a folder; ``readStream`` picks them up batch by batch
and ``foreachBatch`` applies each micro-batch to a versioned table:

1. the micro-batch's events are appended to the table's event store;
2. the keys it touches are collected as a DataFrame (never to the driver);
3. for those keys only, the base rows and *every* event seen so far are
   replayed in event-time order, so an event that arrives late still takes
   effect at its place in the order instead of overwriting a later change;
4. the new rows of the touched keys are written as one new table version.

Each micro-batch is recorded in the table journal under its batch id, so a
micro-batch replayed after a restart is recognised and applied only once; the
stream's checkpoint folder makes the restart resume after the last batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators.events import final_state, sequence_events
from ledgerline.table.versioned import VersionedTable


class ChangeEventStream:
    """Keeps ``table`` current with the change events landing in ``landing_dir``.

    ``base_version`` is the table version the events apply to (the last full
    load); ``event_columns`` are the columns of an event row.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: VersionedTable,
        landing_dir: str,
        event_schema: StructType,
        base_version: int,
        checkpoint_location: str,
        order_by: Sequence[str] = ("emitted_at", "change_id"),
        cdc_col: str = "cdc",
        files_per_batch: int = 1,
    ):
        self.spark = spark
        self.table = table.create()
        self.landing_dir = landing_dir
        self.event_schema = event_schema
        self.base_version = base_version
        self.checkpoint_location = checkpoint_location
        self.order_by = list(order_by)
        self.cdc_col = cdc_col
        self.files_per_batch = files_per_batch
        self.event_store = f"{table.path}/stream_events"

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        label = f"stream-batch:{self.checkpoint_location}:{batch_id}"
        if label in self.table.journal().loaded_labels():
            return
        keys = self.table.keys
        events = batch.select(*[f.name for f in self.event_schema.fields]).distinct()
        events.write.mode("append").parquet(self.event_store)
        touched = events.where(F.col(keys[0]).isNotNull()).select(*keys).distinct()
        # Every event seen so far for the touched keys: read once per micro-batch.
        seen = (
            self.spark.read.schema(self.event_schema)
            .parquet(self.event_store)
            .join(touched, keys, "left_semi")
            .distinct()
            .persist()
        )
        base = self.table.state_at(self.base_version, keys=touched)
        state = final_state(
            sequence_events(base, seen, keys, self.table.columns, self.order_by, self.cdc_col), keys, self.table.columns
        ).persist()
        try:
            rows = state.where("_present").select(*self.table.columns)
            # Keys whose events were all invalid are not in ``state`` and keep their rows.
            self.table.load(rows, label, tag=False, scope=state.select(*keys), validate=False)
        finally:
            state.unpersist()
            seen.unpersist()

    def start(self, trigger_once: bool = False):
        stream = (
            self.spark.readStream.schema(self.event_schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.landing_dir)
        )
        writer = stream.writeStream.foreachBatch(self._apply).option("checkpointLocation", self.checkpoint_location)
        if trigger_once:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_available(self) -> None:
        """Process every file that has landed, then stop."""
        query = self.start(trigger_once=True)
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
