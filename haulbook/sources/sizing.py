"""Limit task sizes so that larger tables produce more tasks rather than larger ones.

Spark sizes tasks by compressed bytes. A delivery line takes about 7 bytes in Parquet but about 200
in a task's hash table or sort buffer, so Spark's default 128 MB split would use gigabytes of
memory. The same applies to a large row group, which one task reads regardless of session config.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, spark_partition_id, xxhash64

from haulbook.limits import MAX_SCAN_BYTES, MAX_SCAN_ROWS, SHUFFLE_PARTITIONS
from haulbook.sources.folders import Folder

# Spark's default ratio of maxPartitionBytes to openCostInBytes, so small files are packed as usual.
_FILES_PER_TASK = 32
# Shuffle data compresses worse than columnar data, so the same rows grow by at least this factor.
_SHUFFLE_GROWTH = 2
# Runs of consecutive rows are hash partitioned. To absorb skew, each task gets many short runs and
# has headroom for twice the average row count.
_RUNS_PER_TASK = 256
_HEADROOM = 2
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def estimate_task_count(df: DataFrame, path: str) -> int:
    """Estimate the number of tasks for `df` from the size of its Parquet files at `path`."""
    return ceil(Folder(df.sparkSession, path).byte_count() / MAX_SCAN_BYTES.of(df))


def tune_task_sizes(df: DataFrame, path: str) -> DataFrame:
    """Limit scan and shuffle task sizes for `df`, which must be read directly from `path`.

    Spark reads these session configs at execution time, so they are not restored. They are only
    ever adjusted toward smaller tasks, and a table that fits in one task leaves them unchanged.
    """
    num_tasks = estimate_task_count(df, path)
    if num_tasks <= 1:
        return df
    spark = df.sparkSession
    max_bytes = MAX_SCAN_BYTES.of(df)
    _cap_byte_config(spark, "spark.sql.files.maxPartitionBytes", max_bytes)
    _cap_byte_config(
        spark, "spark.sql.files.openCostInBytes", max_bytes // _FILES_PER_TASK
    )
    _cap_byte_config(
        spark,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        max_bytes * _SHUFFLE_GROWTH,
    )
    _increase_shuffle_partitions(df, num_tasks)
    return _split_large_scans(df)


@contextmanager
def writing_unsorted(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write to `folders` partition directories concurrently.

    By default, Spark first sorts a task's rows by partition. It also falls back to sorting once the
    number of open files reaches the limit, so the limit is set to at least `folders + 1`.
    """
    previous_limit = spark.conf.get(_MAX_WRITERS_KEY)
    spark.conf.set(_MAX_WRITERS_KEY, str(max(int(previous_limit), folders + 1)))
    try:
        yield
    finally:
        spark.conf.set(_MAX_WRITERS_KEY, previous_limit)


def _split_large_scans(df: DataFrame) -> DataFrame:
    """Repartition `df` if any scan task exceeds the row limit. The row count reads no columns.

    The scan then streams straight into a shuffle, deferring hashing and sorting to later stages.
    Rows are partitioned by file position, which also spreads duplicates and is deterministic across
    task retries. A round-robin `repartition` is unsuitable because it first sorts each task's rows.
    """
    max_rows = MAX_SCAN_ROWS.of(df)
    rows_per_task = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    largest_task_rows, total_rows = rows_per_task.agg(
        F.max("count"), F.sum("count")
    ).first()
    if not total_rows or largest_task_rows <= max_rows:
        return df
    min_tasks = ceil(_HEADROOM * total_rows / max_rows)
    _increase_shuffle_partitions(df, min_tasks)
    num_tasks = max(min_tasks, df.sparkSession.sparkContext.defaultParallelism)
    run_length = ceil(total_rows / (num_tasks * _RUNS_PER_TASK))
    run_hash = xxhash64(
        "_metadata.file_path", floor(col("_metadata.row_index") / run_length)
    )
    return df.withColumn("_run", run_hash).repartition(num_tasks, "_run").drop("_run")


def _increase_shuffle_partitions(df: DataFrame, min_partitions: int) -> None:
    if min_partitions > SHUFFLE_PARTITIONS.of(df):
        df.sparkSession.conf.set(SHUFFLE_PARTITIONS.key, str(min_partitions))


def _cap_byte_config(spark: SparkSession, key: str, max_bytes: int) -> None:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if parse_bytes(spark.conf.get(key)) > max_bytes:
        spark.conf.set(key, str(max_bytes))
