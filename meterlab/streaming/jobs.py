"""Base classes for streaming jobs: checkpointing, startup and exactly-once table commits."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterlab.runtime import default_settings
from meterlab.schema import READING_KEY, TS
from meterlab.sources.monthly_table import MonthlyTable
from meterlab.sources.warehouse import Warehouse

# RocksDB allows state larger than the heap. Enabling changelog checkpointing and disabling row
# count tracking keeps the cost of a batch proportional to its size.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its output and checkpoint in a warehouse under ``name``."""

    name: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    @abstractmethod
    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    def start(self, feed: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. ``trigger`` is forwarded to Spark."""
        checkpoint_path = self.warehouse.path(f"_checkpoints/{self.name}")
        writer = self.writer(feed).option("checkpointLocation", checkpoint_path)
        if trigger:
            writer = writer.trigger(**trigger)
        with default_settings(self.spark, _STATE_STORE_DEFAULTS):
            return writer.start()

    def catch_up(self, feed: DataFrame) -> None:
        """Process everything that has arrived since the last run, then stop."""
        self.start(feed, availableNow=True).awaitTermination()


class TableStreamJob(StreamJob):
    """A job that makes one table commit per micro-batch.

    Each commit records the batch ID, so a batch that Spark replays after a failure is detected
    and skipped.
    """

    schema: ClassVar[str]
    key: ClassVar[Sequence[str]] = READING_KEY
    time_column: ClassVar[str] = TS
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = MonthlyTable(
            self.spark, warehouse.path(self.name), self.key, self.time_column
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply streaming transformations before the sink."""
        return feed

    @abstractmethod
    def commit(self, batch_df: DataFrame, table: MonthlyTable) -> None:
        """Commit to ``table`` exactly once, as the final step. Earlier steps must be idempotent."""

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        self.table.create(self.schema)
        writer = self.prepare(feed).writeStream.outputMode(self.output_mode)
        return writer.foreachBatch(self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch unless it has already been committed."""
        last_batch_id = self.table.snapshot().last_batch
        if batch_id == last_batch_id + 1:
            self.commit(batch_df, replace(self.table, batch_id=batch_id))
        elif batch_id == last_batch_id:
            # Spark only commits a batch's state after all of its rows have been consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"Batch {batch_id} does not follow batch {last_batch_id} of {self.table.path}; "
                "the table and the checkpoint belong to different runs."
            )

    def read(self) -> DataFrame:
        return self.table.read()
