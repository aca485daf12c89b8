"""Completeness and volume checks on each country's daily data.

Lines are first aggregated to one row per slice, so window partitions hold at most one row per day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    dayofweek,
    inline,
    lag,
    lead,
    lit,
    struct,
    unix_date,
    when,
)

from haulbook.functions.lines import all_not_null
from haulbook.operators.columns import filter_valid_dates
from haulbook.operators.rules import in_scope
from haulbook.schema import SLICE
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries


def slice_sizes(lines: DataFrame) -> DataFrame:
    """Return the `row_count` of every slice that has raw lines."""
    row_counts = (
        lines.filter(all_not_null("country"))
        .groupBy(*SLICE)
        .agg(count("*").alias("row_count"))
    )
    return filter_valid_dates(row_counts)


def find_gaps(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Find the missing date ranges in a run for each country that has any data in that run."""
    country_window = Window.partitionBy("country").orderBy("process_date")
    day = col("process_date")
    previous_day = lag("process_date").over(country_window)
    preceding_gap = struct(
        coalesce(previous_day + 1, lit(settings.start_date)).alias("first_day"),
        (day - 1).alias("last_day"),
    )
    trailing_gap = when(
        lead("process_date").over(country_window).isNull(),
        struct((day + 1).alias("first_day"), lit(settings.end_date).alias("last_day")),
    )
    return (
        slice_sizes(lines.filter(in_scope(settings)))
        .withColumn("gaps", array(preceding_gap, trailing_gap))
        .select("country", inline("gaps"))
        .withColumn("missing_days", datediff("last_day", "first_day") + 1)
        .filter(col("missing_days") > 0)
    )


def find_unusual_volumes(
    lines: DataFrame,
    lookback_weeks: int = 4,
    min_weeks: int = 2,
    threshold_ratio: int = 2,
) -> DataFrame:
    """Find slices whose row count is over `threshold_ratio` times above or below the baseline.

    The baseline is the mean row count for the same country and weekday over the previous
    `lookback_weeks`. Only weeks with rows are included, and at least `min_weeks` are required.
    """
    baseline_window = (
        Window.partitionBy("country", dayofweek("process_date"))
        .orderBy(unix_date("process_date"))
        .rangeBetween(-7 * lookback_weeks, -7)
    )
    volume_stats = slice_sizes(lines).withColumns(
        {
            "usual_rows": F.sum("row_count").over(baseline_window),
            "weeks": count("*").over(baseline_window),
        }
    )
    scaled_count = col("row_count") * col("weeks")
    baseline_sum = col("usual_rows")
    alert = when(scaled_count * threshold_ratio < baseline_sum, "low").when(
        scaled_count > baseline_sum * threshold_ratio, "high"
    )
    baseline = baseline_sum / col("weeks")
    return (
        volume_stats.filter(col("weeks") >= min_weeks)
        .select(*SLICE, "row_count", baseline.alias("baseline"), alert.alias("alert"))
        .filter(all_not_null("alert"))
    )


def missing_slices(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report missing date ranges per country so that extracts can be requested."""
    return find_gaps(read_deliveries(spark, data_dir), settings)


def slice_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days on which a country's row count is unusually low or high for that weekday."""
    return find_unusual_volumes(read_deliveries(spark, data_dir))
