"""Readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.schema import TABLE_SCHEMAS
from haulbook.sources.sizing import tune_task_sizes


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job.

    Large tables trigger a row count and reduce the session's task sizes: see `tune_task_sizes`.
    """
    path = table_path(data_dir, table_name)
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)
    return tune_task_sizes(df, path)


def read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned delivery lines."""
    return read_table(spark, data_dir, "deliveries")
