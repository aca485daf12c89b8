"""Working folders below the cluster's shared `spark.checkpoint.dir`.

Whatever is written here outlives the executor that wrote it. Results are read from these folders
lazily, so only the caller knows when they are done with: see `workspace`.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from haulbook.settings import SettingsError
from haulbook.sources.folders import OwnedFolder, get_writer

# Covers any fixed-width value, or the offset and padding of a variable-width one.
_BYTES_PER_VALUE = 16

_active_workspace: ContextVar[str | None] = ContextVar("workspace", default=None)


class MeasuredTable(NamedTuple):
    """A materialized DataFrame with its row count and estimated uncompressed size in memory."""

    rows: DataFrame
    row_count: int
    byte_count: int


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise SettingsError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="haulbook-"))
    return sc.getCheckpointDir()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[None]:
    """Scope the staging tables that this thread creates to the block, and delete them on exit.

    Write or collect results within the block, since DataFrames may read from those tables.
    """
    folder = OwnedFolder(spark, f"{shared_root(spark)}/haulbook", "workspace")
    token = _active_workspace.set(folder.location())
    try:
        yield
    finally:
        _active_workspace.reset(token)
        folder.remove()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the active workspace, or under the shared root if there is none."""
    parent = _active_workspace.get() or f"{shared_root(spark)}/haulbook"
    return f"{parent}/{prefix}-{uuid4().hex}"


def store(rows: DataFrame, folder: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write rows to a new Parquet table and read it back. Fails if `folder` already exists."""
    get_writer(rows).parquet(folder, partitionBy=list(partition_by))
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(*rows.columns)
    )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a reused DataFrame to a staging table, computing it once and truncating its lineage.

    Unlike a cache, the table survives executor loss and uses no memory. It also gives the
    optimizer accurate size statistics and lets each reader prune columns.
    """
    return store(rows, new_folder(rows.sparkSession, "step"), partition_by)


def measure(rows: DataFrame) -> MeasuredTable:
    """Materialize rows and collect size metrics during the write, avoiding an extra Spark job."""
    row_bytes = sum(
        _estimate_bytes(col(field.name), field.dataType) for field in rows.schema
    )
    metrics = Observation()
    materialized_df = materialize(
        rows.observe(metrics, count("*").alias("rows"), F.sum(row_bytes).alias("bytes"))
    )
    return MeasuredTable(
        materialized_df, metrics.get["rows"], metrics.get["bytes"] or 0
    )


def _estimate_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        # In JSON, every element takes at least two characters: a digit and a separator.
        length = octet_length(to_json(column)).cast("bigint") * (_BYTES_PER_VALUE // 2)
    elif isinstance(data_type, (StringType, BinaryType)):
        length = octet_length(column).cast("bigint")
    else:
        return lit(_BYTES_PER_VALUE)
    return coalesce(length, lit(0)) + _BYTES_PER_VALUE


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the duration of the context. Lost blocks are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
