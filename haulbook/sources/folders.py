"""Utilities for directories and partitioned Parquet tables on Hadoop-compatible file systems."""

from collections.abc import Callable, Sequence
from math import ceil
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    sha2,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StructType

from haulbook.limits import ROWS_PER_WRITER

SKIP_CHECKSUM_FILES = "spark.haulbook.skipChecksumFiles"

_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_MAX_LABEL_BYTES = 64
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Folder:
    """Hadoop FileSystem wrapper for operations the DataFrame API lacks. Never deletes data."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def location(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._files.isDirectory(self._path)

    def names(self) -> set[str]:
        """Return the names of the directory's entries, or an empty set if it does not exist."""
        if not self.exists():
            return set()
        return {
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        }

    def byte_count(self) -> int:
        """Return the total size of the files at or under the path, which may be a glob pattern."""
        entries = self._files.globStatus(self._path) or ()
        return sum(
            self._files.getContentSummary(entry.getPath()).getLength()
            for entry in entries
        )

    def partition_values(self, column: str) -> set[str]:
        """Return the partition values of the immediate `column=value` subdirectories."""
        prefix = f"{column}="
        return {
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        }

    def touch(self, name: str) -> None:
        """Create an empty file, creating the directory if needed."""
        self._files.createNewFile(self._path.suffix(f"/{name}"))


class OwnedFolder(Folder):
    """A uniquely named directory that only the instance that created it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)


def get_writer(df: DataFrame) -> DataFrameWriter:
    """Return `df.write`, with checksum files disabled if the session enables `SKIP_CHECKSUM_FILES`.

    On local file systems, Hadoop writes a checksum file per data file, doubling the file count.
    """
    skip_checksums = (
        df.sparkSession.conf.get(SKIP_CHECKSUM_FILES, "false").lower() == "true"
    )
    return df.write.options(**_WITHOUT_CHECKSUM_FILES) if skip_checksums else df.write


def folder_label(value: Column) -> Column:
    """Return `value` if it is safe in a partition directory name, otherwise its SHA-256 digest.

    An empty string would be read back as null, and a very long string or a NUL character would
    fail the entire write.
    """
    is_path_safe = octet_length(value).between(1, _MAX_LABEL_BYTES) & ~value.contains(
        "\0"
    )
    digest = concat(lit("sha256-"), sha2(value, 256))
    return when(is_path_safe & (value != _NULL_PARTITION), value).otherwise(digest)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).filter(lit(False))


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it has not been written yet."""
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    column: str,
    predicate: Callable[[str], bool],
) -> DataFrame:
    """Read top-level partitions whose value matches `predicate`, without listing other files."""
    values = sorted(filter(predicate, Folder(spark, path).partition_values(column)))
    if not values:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{column}={value}" for value in values)).select(
        *schema.names
    )


def overwrite_partitions(
    df: DataFrame, path: str, partition_columns: Sequence[str]
) -> None:
    """Write Parquet in one job, dynamically overwriting only the partitions present in `df`.

    Spark writes to a staging directory and commits the files once every task has succeeded.
    """
    (
        get_writer(df)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_columns)
        .parquet(path)
    )


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_columns: Sequence[str],
    row_count: int | None = None,
    min_writers: int = 1,
) -> None:
    """Repartition `df` with `cluster_for_writing`, then write it with `overwrite_partitions`."""
    clustered_df = cluster_for_writing(df, partition_columns, row_count, min_writers)
    overwrite_partitions(clustered_df, path, partition_columns)


def cluster_for_writing(
    df: DataFrame,
    partition_columns: Sequence[str],
    row_count: int | None,
    min_writers: int = 1,
) -> DataFrame:
    """Repartition `df` to limit the number of files per output partition.

    Pass `row_count` if `df` is cached or materialized. Large inputs are then range partitioned into
    evenly sized tasks, so a skewed partition is split across as many tasks as needed, even if all
    its rows are identical. For small inputs, file creation dominates the cost, so rows are hash
    partitioned across all cores. Without a count, adaptive query execution splits and coalesces
    the partitions.

    Each writer task sorts all its rows, so raise `min_writers` if the data size needs more tasks.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    rows_per_writer = ROWS_PER_WRITER.of(df)
    if row_count is None:
        return df.hint("rebalance", *partition_columns)
    if row_count <= rows_per_writer and min_writers <= parallelism:
        return df.repartition(parallelism, *partition_columns)
    num_writers = max(parallelism, min_writers, ceil(row_count / rows_per_writer))
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.repartitionByRange(
        num_writers, *partition_columns, "_origin"
    ).drop("_origin")
