"""Idempotent streaming sinks that are safe across restarts.

Spark replays an uncommitted micro-batch with the same batch ID and the same rows. Every sink here
partitions its output by batch ID, so a replay overwrites the output of the failed attempt.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from haulbook.sources.folders import (
    overwrite_partitions,
    read_if_written,
    read_partitions,
    replace_partitions,
)

BATCHES_PER_SNAPSHOT = 100

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# A query copies the session config on start, so queries must not start concurrently.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that resumes from the checkpoint under `folder` when started.

    Attributes:
        result: Reads the job's current output.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query with the given trigger, such as `processingTime="1 minute"`.

        There is no watermark, so state never expires. It is therefore kept in RocksDB rather
        than on the heap, unless the session already configures a state store provider.
        """
        writer = self.writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        if trigger:
            writer = writer.trigger(**trigger)
        with _START_LOCK:
            if self.spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
                return writer.start()
            self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
            try:
                return writer.start()
            finally:
                self.spark.conf.unset(_STATE_STORE_PROVIDER_KEY)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()


class BatchTable:
    """A Parquet table with one `batch_id` partition per micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = with_batch_id(schema)

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its partition, overwriting any earlier attempt."""
        output_df = batch_df.withColumn("batch_id", lit(batch_id))
        overwrite_partitions(output_df, self._folder, ["batch_id"])

    def read(self) -> DataFrame:
        """Read all rows, including their `batch_id`."""
        return read_if_written(self._spark, self._folder, self._schema)

    def read_batches(self, predicate: Callable[[int], bool]) -> DataFrame:
        """Read the batches whose ID matches `predicate`, without listing other batches' files."""
        return read_partitions(
            self._spark,
            self._folder,
            self._schema,
            "batch_id",
            lambda value: predicate(int(value)),
        )


class DailyBatchTable:
    """A table partitioned by day and then batch ID, so that lookback reads can prune by day."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, day: Column
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._schema = with_batch_id(schema)
        self._day = day

    def append(
        self, batch_df: DataFrame, batch_id: int, row_count: int | None = None
    ) -> None:
        """Write a micro-batch, partitioned by day and batch ID."""
        output_df = batch_df.withColumns({"day": self._day, "batch_id": lit(batch_id)})
        replace_partitions(output_df, self._folder, ["day", "batch_id"], row_count)

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the partitions for the given days, without listing other partitions' files."""
        requested_days = set(days)
        return read_partitions(
            self._spark,
            self._folder,
            self._schema,
            "day",
            lambda day: day in requested_days,
        )


class KeyedTable:
    """A table of the latest row per key, stored as a changelog with periodic snapshots.

    Each batch writes only its changed rows. Reads need only the latest snapshot and subsequent
    changes, however long the stream has run. Snapshots alternate between two slots, overwriting
    the older one, so a crash during the write leaves the latest snapshot intact.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self._changes = BatchTable(spark, f"{folder}/changes", schema)
        self._spark = spark
        self._snapshots = f"{folder}/snapshots"
        self._layout = with_batch_id(schema).add("slot", LongType())
        self._key = list(key)
        self._values = [name for name in schema.names if name not in key]
        self._batches_per_snapshot = batches_per_snapshot

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch by key, and write a snapshot if one is due."""
        self._changes.append(batch_df, batch_id)
        snapshot_number, batches_since_snapshot = divmod(
            batch_id + 1, self._batches_per_snapshot
        )
        if not batches_since_snapshot:
            slot = lit(snapshot_number % 2)
            snapshot_df = self._latest_rows(col("slot") != slot).withColumns(
                {"batch_id": lit(batch_id).cast("bigint"), "slot": slot}
            )
            overwrite_partitions(snapshot_df, self._snapshots, ["slot"])

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest_rows(lit(True))

    def _latest_rows(self, snapshot_filter: Column) -> DataFrame:
        snapshots_df = read_if_written(
            self._spark, self._snapshots, self._layout
        ).filter(snapshot_filter)
        [snapshot_batch_id] = snapshots_df.agg(
            coalesce(F.max("batch_id"), lit(-1))
        ).first()
        return (
            snapshots_df.filter(col("batch_id") == snapshot_batch_id)
            .drop("slot")
            .unionByName(
                self._changes.read_batches(
                    lambda batch_id: batch_id > snapshot_batch_id
                )
            )
            .groupBy(*self._key)
            .agg(*(max_by(name, "batch_id").alias(name) for name in self._values))
        )


def upsert_aggregate(
    aggregated_df: DataFrame,
    key: Sequence[str],
    folder: str,
    transform_result: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Upsert a streaming aggregation into a keyed table, applying `transform_result` on read."""
    spark = aggregated_df.sparkSession
    table = KeyedTable(spark, folder, aggregated_df.schema, key)
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(table.update)
    return StreamJob(spark, folder, writer, lambda: transform_result(table.read()))


def with_batch_id(schema: StructType) -> StructType:
    """Return the schema with a `batch_id` column appended."""
    return StructType([*schema, StructField("batch_id", LongType())])
