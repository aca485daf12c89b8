"""Pipeline stages as table-to-table jobs, with variants for settings that affect their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from haulbook.functions.lines import has_quantity, all_not_null
from haulbook.operators.columns import (
    filter_valid_dates,
    with_base_quantity,
    with_calendar,
)
from haulbook.operators.totals import (
    clean,
    get_counted_lines,
    summarize,
    sum_columns,
    total_by_class,
)
from haulbook.schema import BUSINESS_KEY, COUNTRY_MONTH
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries, read_table


def total_by_mapped_class(
    lines: DataFrame, unit_factors: DataFrame, delivery_classes: DataFrame
) -> DataFrame:
    """Compute monthly totals of distinct lines using unit factor and delivery class lookup tables.

    A delivery type mapped to several classes counts toward each. Lines are pre-aggregated by type
    and unit to avoid join skew, since most lines share a few codes.
    """
    return (
        with_calendar(
            filter_valid_dates(
                lines.filter(all_not_null("country") & has_quantity())
            ).distinct()
        )
        .groupBy(*COUNTRY_MONTH, "delivery_type", "unit")
        .agg(count("*").alias("row_count"), *sum_columns("quantity"))
        .join(unit_factors.filter(all_not_null("factor")), "unit")
        .join(delivery_classes.distinct(), "delivery_type")
        .groupBy(*COUNTRY_MONTH, "delivery_class")
        .agg(
            *sum_columns("row_count"),
            F.sum(col("quantity") * col("factor")).alias("class_units")
        )
    )


def clean_deliveries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid lines with parsed dates, deduplicated by business key."""
    return clean(read_deliveries(spark, data_dir), settings)


def dedup_by_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate valid lines ignoring `transport_id`, for loads resent after a vehicle swap."""
    dedup_key = [column for column in BUSINESS_KEY if column != "transport_id"]
    return clean(
        read_deliveries(spark, data_dir), settings.override(duplicate_key=dedup_key)
    )


def dedup_full_row(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate valid lines with an empty key, which removes only exact duplicates."""
    return clean(read_deliveries(spark, data_dir), settings.override(duplicate_key=()))


def dedup_off(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid lines with deduplication disabled."""
    return clean(
        read_deliveries(spark, data_dir), settings.override(drop_duplicates=False)
    )


def convert_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert every raw line to the base unit, keeping its original quantity and unit."""
    return with_base_quantity(read_deliveries(spark, data_dir), settings)


def delivery_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute routine and bonus totals over the full history, ignoring the run's scope filters."""
    return total_by_class(
        get_counted_lines(read_deliveries(spark, data_dir), settings), settings
    )


def delivery_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a run's routine and bonus totals from the deliveries table."""
    return summarize(read_deliveries(spark, data_dir), settings)


def summary_dedup_off(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize without deduplication, for sources where identical lines are separate deliveries."""
    return summarize(
        read_deliveries(spark, data_dir), settings.override(drop_duplicates=False)
    )


def mapped_class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly totals per delivery class using the factor and class lookup tables."""
    return total_by_mapped_class(
        read_deliveries(spark, data_dir),
        read_table(spark, data_dir, "unit_factors"),
        read_table(spark, data_dir, "delivery_classes"),
    )
