"""Dry runs that preview the job's output without writing anything."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_divide

from haulbook.functions.dates import format_day
from haulbook.functions.lines import sum_if
from haulbook.operators.columns import with_calendar
from haulbook.operators.totals import get_lines_in_scope, summarize, sum_columns
from haulbook.schema import COUNTRY_MONTH, SLICE
from haulbook.settings import ALL_DATES, DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries


def slice_manifest(totals: DataFrame) -> DataFrame:
    """Return one row per output partition, with its row count and units as control totals."""
    stats = totals.groupBy(*SLICE).agg(
        count("*").alias("row_count"), *sum_columns("total_units")
    )
    return stats.select(
        format_day().alias("day"), "country", "row_count", "total_units"
    )


def compare_settings(
    lines: DataFrame, current: Settings, proposed: Settings
) -> DataFrame:
    """Compare total units per country and month under the current and proposed settings."""
    current_lines = get_lines_in_scope(lines, current).withColumn(
        "is_proposed", lit(False)
    )
    proposed_lines = get_lines_in_scope(lines, proposed).withColumn(
        "is_proposed", lit(True)
    )
    change = col("proposed_units") - col("current_units")
    return (
        with_calendar(current_lines.unionByName(proposed_lines))
        .groupBy(*COUNTRY_MONTH)
        .agg(
            sum_if(~col("is_proposed"), "total_units").alias("current_units"),
            sum_if(col("is_proposed"), "total_units").alias("proposed_units"),
        )
        .withColumn("relative_change", try_divide(change, "current_units"))
    )


def partition_manifest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the day and country partitions that a run would publish, with control totals."""
    return slice_manifest(summarize(read_deliveries(spark, data_dir), settings))


def duplicate_key_impact(
    spark: SparkSession, data_dir: str, settings: Settings = ALL_DATES
) -> DataFrame:
    """Report how monthly units would change if only exact duplicates were removed."""
    exact_dedup_settings = settings.override(drop_duplicates=True, duplicate_key=())
    return compare_settings(
        read_deliveries(spark, data_dir), settings, exact_dedup_settings
    )
