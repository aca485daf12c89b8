"""Reconcile published totals against the source delivery lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from haulbook.functions.lines import is_counted
from haulbook.operators.columns import with_parsed_date
from haulbook.operators.rules import in_country, in_scope, is_valid
from haulbook.operators.totals import summarize, sum_columns
from haulbook.schema import SLICE, UNIT_TOTALS_SCHEMA
from haulbook.settings import ALL_DATES, DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries, read_table


def published_in_scope(settings: Settings) -> Column:
    """Return a predicate matching published rows in the run's date range and country."""
    start, end = (
        lit(str(day)).cast("date") for day in (settings.start_date, settings.end_date)
    )
    return col("process_date").between(start, end) & in_country(settings)


def find_stale_slices(
    published: DataFrame, lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return in-scope published slices that have no publishable source rows to overwrite them."""
    publishable = lines.filter(
        in_scope(settings) & is_counted(settings) & is_valid(settings)
    )
    source_slices = with_parsed_date(publishable.select(*SLICE).distinct())
    return (
        published.filter(published_in_scope(settings))
        .groupBy(*SLICE)
        .agg(
            count("*").alias("stored_rows"),
            zeroifnull(F.sum("total_units")).alias("stored_units"),
        )
        .join(source_slices, list(SLICE), "anti")
    )


def reconcile(
    published: DataFrame, lines: DataFrame, settings: Settings = ALL_DATES
) -> DataFrame:
    """Compare published and recomputed totals row by row for each in-scope slice (default: all).

    `status` is current, outdated, unpublished (only the source has rows) or stale (only the target
    has). Both sides are counted in one aggregation, which avoids join fan-out on duplicate rows.
    """
    columns = UNIT_TOTALS_SCHEMA.names
    actual = published.filter(published_in_scope(settings)).select(*columns, lit(True))
    expected = summarize(lines, settings).select(*columns, lit(False))
    stored_rows = col("stored_rows")
    source_rows = col("source_rows")
    status = (
        when(stored_rows == 0, "unpublished")
        .when(source_rows == 0, "stale")
        .when(col("matching_rows") == greatest(stored_rows, source_rows), "current")
        .otherwise("outdated")
    )
    return (
        actual.union(expected)
        .toDF(*columns, "is_stored")
        .groupBy(*columns)
        .agg(
            count_if("is_stored").alias("stored_rows"),
            count_if(~col("is_stored")).alias("source_rows"),
        )
        .groupBy(*SLICE)
        .agg(
            *sum_columns("stored_rows", "source_rows"),
            F.sum(least(stored_rows, source_rows)).alias("matching_rows"),
            zeroifnull(F.sum((source_rows - stored_rows) * col("total_units"))).alias(
                "unit_change"
            ),
        )
        .withColumn("status", status)
    )


def count_by_status(slices: DataFrame) -> DataFrame:
    """Aggregate reconciliation results by status, with the date range a rerun must cover."""
    return slices.groupBy("status").agg(
        count("*").alias("slices"),
        F.min("process_date").alias("first_day"),
        F.max("process_date").alias("last_day"),
        *sum_columns("unit_change"),
    )


def stale_slices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report stored slices that a rerun would not overwrite because their source rows are gone."""
    published = read_table(spark, data_dir, "stored_totals")
    return find_stale_slices(published, read_deliveries(spark, data_dir), settings)


def reconcile_slices(
    spark: SparkSession, data_dir: str, settings: Settings = ALL_DATES
) -> DataFrame:
    """Reconcile stored slices against deliveries and report how much a rerun would change them."""
    published = read_table(spark, data_dir, "stored_totals")
    return reconcile(published, read_deliveries(spark, data_dir), settings)
