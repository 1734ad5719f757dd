"""Shared file source and exactly-once warehouse sink for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillworks.schema import Table
from tillworks.session import unless_set
from tillworks.sources import updates
from tillworks.sources.scratch import materialized
from tillworks.sources.warehouse import Transaction, Snapshot, Warehouse
from tillworks.streaming import journal

MAX_BATCH_BYTES = 64 << 30
BATCHES_PER_COMPACTION = 16
# State grows unbounded without watermarks, so use RocksDB to keep it on disk and off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table's Parquet files as a stream."""
    return read_parquet_stream(spark, path, table.schema, files_per_batch)


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream of bounded micro-batches."""
    rate_limit_options = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    # The file source only accepts a single file as a glob pattern, so wrap the name in braces.
    parent, _, name = path.rstrip("/").rpartition("/")
    return (
        spark.readStream.schema(schema)
        .options(**rate_limit_options)
        .parquet(f"{parent}/{{{name}}}")
    )


@dataclass(frozen=True)
class SinkTable:
    """A table maintained by a job, with files clustered by the lookup key ``arranged_by``."""

    schema: StructType
    arranged_by: str


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the logic that applies each micro-batch to a warehouse.

    ``condense`` first reduces the batch, for example to one row per key. ``apply`` then merges the
    result into ``tables`` and may read it multiple times. Each job needs its own warehouse because
    the checkpoint is stored under the warehouse root.
    """

    stream: DataFrame
    tables: Mapping[str, SinkTable]
    apply: Callable[[DataFrame, Transaction], None]
    condense: Callable[[DataFrame], DataFrame] = lambda batch: batch
    output_mode: str = "append"

    def start(self, warehouse: Warehouse, every: str | None = None) -> StreamingQuery:
        """Start the query or resume it from its checkpoint.

        If ``every`` is a trigger interval such as '1 minute', the query runs indefinitely.
        Otherwise it stops after processing all available data.
        """
        if not warehouse.latest_number():
            txn = warehouse.draft()
            for name, table in self.tables.items():
                txn.define(name, table.schema)
            txn.publish()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{warehouse.root}/_checkpoint")
            .trigger(**trigger)
            .foreachBatch(
                lambda batch, batch_id: self._commit(warehouse, batch, batch_id)
            )
        )
        with unless_set(warehouse.spark, STATE_SETTINGS):
            return writer.start()

    def catch_up(self, warehouse: Warehouse) -> Snapshot:
        """Process all available data and return the resulting snapshot."""
        self.start(warehouse).awaitTermination()
        return warehouse.current()

    def _commit(self, warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch's changes and its batch ID in one transaction.

        Spark replays the last batch on restart. Every call evaluates the batch exactly once, as
        Spark's state store requires, but skips the write if the batch is already committed.
        """
        with materialized(warehouse.spark, self.condense(batch)) as reduced_df:
            txn = warehouse.draft()
            if batch_id <= txn.notes.get("batch", -1):
                return
            self.apply(reduced_df, txn)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for name, table in self.tables.items():
                    updates.compact(txn, name, table.arranged_by, journal.fold)
            txn.publish(txn.notes | {"batch": batch_id})
