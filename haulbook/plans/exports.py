"""Export totals for consumers of the legacy layout: bare `yyyyMMdd/country` folders.

Spark writes Hive-style `name=value` folders unless a table defines custom partition locations. The
export therefore creates a temporary external table over the target, registers a location for each
partition, and overwrites those partitions in a single job.
"""

from collections.abc import Mapping
from itertools import batched
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract, sha2, when

from haulbook.functions.dates import format_day
from haulbook.functions.text import full_match
from haulbook.operators.columns import with_bonus_flag, with_calendar, rename_columns
from haulbook.schema import SPANISH_NAMES, TOTALS_SCHEMA
from haulbook.sources.folders import Folder, cluster_for_writing, empty_dataframe
from haulbook.sources.tables import read_table
from haulbook.sources.workspace import measure, new_folder

DAY_LABEL = "fecha_folder"

_PARTITION_COLUMNS = ["day_folder", "country_folder"]
_PARTITIONS_PER_STATEMENT = 1_000


def _country_folder() -> Column:
    """Return the folder name: a well-formed country code as is, or a hash of any other value."""
    return when(full_match("country", "[A-Z]{1,64}"), col("country")).otherwise(
        concat(lit("other-"), coalesce(sha2("country", 256), lit("null")))
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _to_export_schema(totals: DataFrame, column_names: Mapping[str, str]) -> DataFrame:
    export_df = with_bonus_flag(with_calendar(totals)).select(
        *TOTALS_SCHEMA.names,
        format_day().alias(DAY_LABEL),
        format_day().alias("day_folder"),
        _country_folder().alias("country_folder"),
    )
    return rename_columns(export_df, column_names)


def export_bare_folders(
    totals: DataFrame, folder: str, column_names: Mapping[str, str] = SPANISH_NAMES
) -> None:
    """Overwrite only the legacy-layout partitions present in `totals`, without validation.

    The data files contain every column, including the country and the day label.
    """
    spark = totals.sparkSession
    export_df, row_count, _ = measure(_to_export_schema(totals, column_names))
    target = Folder(spark, folder)
    table = f"haulbook_export_{uuid4().hex}"
    target.create()
    location = target.location()
    spark.sql(
        f"CREATE TABLE {table} ({export_df.schema.toDDL()}) USING parquet "
        "OPTIONS (partitionOverwriteMode 'dynamic') "
        f"PARTITIONED BY ({', '.join(_PARTITION_COLUMNS)}) LOCATION {_quote_sql_string(location)}"
    )
    try:
        partitions = export_df.select(_PARTITION_COLUMNS).distinct().toLocalIterator()
        for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
            partition_specs = (
                f"PARTITION (day_folder = '{day}', country_folder = '{country}') "
                f"LOCATION {_quote_sql_string(f'{location}/{day}/{country}')}"
                for day, country in batch
            )
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(partition_specs)}")
        cluster_for_writing(export_df, _PARTITION_COLUMNS, row_count).write.insertInto(
            table, overwrite=True
        )
    finally:
        spark.sql(f"DROP TABLE {table}")


def read_bare_folders(
    spark: SparkSession, folder: str, column_names: Mapping[str, str] = SPANISH_NAMES
) -> DataFrame:
    """Read the exported rows, adding each row's partition path as `folder`."""
    schema = (
        _to_export_schema(empty_dataframe(spark, TOTALS_SCHEMA), column_names)
        .drop(*_PARTITION_COLUMNS)
        .schema
    )
    df = spark.read.schema(schema).parquet(folder, recursiveFileLookup=True)
    partition_path = regexp_extract("_metadata.file_path", "([^/]+/[^/]+)/[^/]+$", 1)
    return df.withColumn("folder", partition_path)


def export_plain_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored totals in the legacy layout with Spanish column names, and read them back."""
    folder = new_folder(spark, "bare-totals")
    export_bare_folders(read_table(spark, data_dir, "stored_totals"), folder)
    return read_bare_folders(spark, folder)
