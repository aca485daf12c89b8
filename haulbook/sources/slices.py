"""The published target table: Parquet files partitioned as `day=yyyyMMdd/country=XX`.

A country value that is unsafe in a directory name is replaced by its hash. The original value is
stored in a separate data column, which the readers in this module return as `country`.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from haulbook.functions.dates import format_python_date, format_day
from haulbook.operators.columns import rename_columns
from haulbook.schema import FOLDER_LEVELS, TOTALS_SCHEMA, names_in_files
from haulbook.settings import Settings, parse_date_argument
from haulbook.sources.folders import folder_label, read_if_written, replace_partitions
from haulbook.sources.workspace import new_folder


class SliceTable:
    """A partitioned table of totals, written and overwritten by slice.

    `column_names` overrides the column names stored in the files, for consumers that expect
    different ones. Input and output DataFrames always use the names in `schema`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = TOTALS_SCHEMA,
        column_names: Mapping[str, str] | None = None,
    ) -> None:
        self.folder = path
        self._spark = spark
        self._schema = schema
        self._in_files = names_in_files(column_names or {})

    def write(self, totals: DataFrame, row_count: int | None = None) -> None:
        """Overwrite only the slices present in `totals`, without validating the data."""
        output_df = totals.select(
            *(col(name).alias(self._in_files[name]) for name in self._schema.names),
            format_day().alias("day"),
            folder_label(col("country")).alias("country"),
        )
        replace_partitions(output_df, self.folder, FOLDER_LEVELS, row_count)

    def read(self) -> DataFrame:
        """Read all published rows, or return an empty DataFrame if there are no slices."""
        return self._as_totals(self._files(self.folder, *FOLDER_LEVELS))

    def read_run(self, settings: Settings) -> DataFrame:
        """Read the rows for a run's date range and country, pruning all other partitions."""
        date_filter = col("day").between(
            format_python_date(settings.start_date),
            format_python_date(settings.end_date),
        )
        country_filter = (
            _is_country_partition(settings.country) if settings.country else lit(True)
        )
        df = self._files(self.folder, *FOLDER_LEVELS)
        return self._as_totals(df.filter(date_filter & country_filter))

    def read_slice(self, day: date | str, country: str) -> DataFrame:
        """Read one slice, including its `day` partition column.

        Only that day's files are listed, and only that slice is scanned.
        """
        day_value = format_python_date(parse_date_argument(day))
        df = self._files(f"{self.folder}/day={day_value}", "country")
        return self._as_totals(df.filter(_is_country_partition(country))).withColumn(
            "day", lit(day_value)
        )

    def _files(self, path: str, *partition_columns: str) -> DataFrame:
        fields = [
            StructField(self._in_files[field.name], field.dataType)
            for field in self._schema
        ]
        fields += [StructField(column, StringType()) for column in partition_columns]
        return read_if_written(self._spark, path, StructType(fields))

    def _as_totals(self, df: DataFrame) -> DataFrame:
        return df.drop(*FOLDER_LEVELS).toDF(*self._schema.names)


def get_target(spark: SparkSession, settings: Settings) -> SliceTable:
    """Return the target table configured in `settings`."""
    return SliceTable(spark, settings.output_path, column_names=settings.column_names)


def new_target(spark: SparkSession, schema: StructType = TOTALS_SCHEMA) -> SliceTable:
    """Create an empty target table in the shared working directory."""
    return SliceTable(spark, new_folder(spark, "totals"), schema)


def read_plain_folders(
    spark: SparkSession, path: str, column_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Read totals written by another loader to non-Hive-style directories such as `20250114/GT`.

    The files must contain all columns, named according to `column_names`. Publish the result to
    migrate the data.
    """
    df = spark.read.parquet(path, recursiveFileLookup=True)
    return rename_columns(
        df, {stored_name: name for name, stored_name in (column_names or {}).items()}
    )


def _is_country_partition(country: str) -> Column:
    return col("country") == folder_label(lit(country))
