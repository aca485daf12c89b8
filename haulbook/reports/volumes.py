"""Delivery volume reports by period and material.

All windows run over daily or monthly aggregates, so their size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    desc,
    grouping_id,
    lit,
    row_number,
    unix_date,
    when,
)

from haulbook.functions.lines import is_routine, monetary_value
from haulbook.operators.columns import with_calendar
from haulbook.operators.ordering import with_running_total
from haulbook.operators.totals import get_counted_lines, sum_columns
from haulbook.schema import COUNTRY_MONTH, UNIT_MEASURES
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize


def roll_up_periods(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Roll up units, route counts and bonus share by month, year, country and overall.

    The `grain` column identifies the aggregation level of each row.
    """
    route_totals = (
        with_calendar(get_counted_lines(lines, settings))
        .groupBy(*COUNTRY_MONTH, "route_id")
        .agg(*sum_columns(*UNIT_MEASURES))
    )
    grain = lit(["month", "year", "country", "all"])[bit_count(grouping_id())]
    rollup_df = route_totals.rollup(*COUNTRY_MONTH).agg(
        grain.alias("grain"),
        *sum_columns(*UNIT_MEASURES),
        count_distinct("route_id").alias("routes"),
    )
    bonus_share = (col("bonus_units") / col("total_units")).alias("bonus_share")
    return rollup_df.select(
        "grain", *COUNTRY_MONTH, *UNIT_MEASURES, "routes", bonus_share
    )


def growth_by_route(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return monthly and YTD units per route, with month-over-month and year-over-year ratios."""
    route_key = ("country", "route_id")
    year = col("process_year")
    monthly_totals = (
        with_calendar(get_counted_lines(lines, settings))
        .groupBy(*route_key, "process_year", "process_month")
        .agg(*sum_columns("total_units"))
    )
    route_window = Window.partitionBy(*route_key).orderBy("month")
    ytd_window = Window.partitionBy(*route_key, year).orderBy("month")

    def growth_ratio(lag_months: int) -> Column:
        lag_window = route_window.rangeBetween(-lag_months, -lag_months)
        return col("total_units") / F.sum("total_units").over(lag_window)

    return (
        monthly_totals.withColumn("month", year * 12 + col("process_month"))
        .withColumns({"month_ratio": growth_ratio(1), "year_ratio": growth_ratio(12)})
        .withColumn("year_to_date_units", F.sum("total_units").over(ytd_window))
        .select(
            *monthly_totals.columns, "year_to_date_units", "month_ratio", "year_ratio"
        )
    )


def trailing_demand(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return daily routine units per country and material, with 7- and 28-day rolling sums."""
    daily_totals = (
        get_counted_lines(lines, settings)
        .filter(is_routine(settings))
        .groupBy("country", "material_id", "process_date")
        .agg(F.sum("total_units").alias("day_units"))
    )
    day_window = Window.partitionBy("country", "material_id").orderBy("day")
    window_7d = day_window.rangeBetween(-6, 0)
    window_28d = day_window.rangeBetween(-27, 0)
    return daily_totals.withColumn("day", unix_date("process_date")).select(
        *daily_totals.columns,
        F.sum("day_units").over(window_7d).alias("units_7d"),
        F.sum("day_units").over(window_28d).alias("units_28d"),
        count("*").over(window_28d).alias("active_days_28d"),
    )


def leading_materials(
    lines: DataFrame, settings: Settings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Return the top materials by units per country and month, with their share of the total.

    Spark applies the `top_n` rank limit before the shuffle. Monthly totals are aggregated
    separately because a second window would prevent that optimization.
    """
    material_totals = materialize(
        with_calendar(get_counted_lines(lines, settings))
        .groupBy(*COUNTRY_MONTH, "material_id")
        .agg(*sum_columns("total_units", "bonus_units"))
    )
    rank_window = Window.partitionBy(*COUNTRY_MONTH).orderBy(
        desc("total_units"), "material_id"
    )
    monthly_totals = material_totals.groupBy(*COUNTRY_MONTH).agg(
        F.sum("total_units").alias("month_units")
    )
    unit_share = (col("total_units") / col("month_units")).alias("unit_share")
    return (
        material_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(monthly_totals, list(COUNTRY_MONTH))
        .select(
            *COUNTRY_MONTH,
            "place",
            "material_id",
            "total_units",
            "bonus_units",
            unit_share,
        )
    )


def classify_by_value(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    a_percent: int = 80,
    b_percent: int = 95,
) -> DataFrame:
    """Assign ABC classes per country by the routine value share of higher-ranked materials."""
    material_values = (
        get_counted_lines(lines, settings)
        .filter(is_routine(settings) & (col("unit_price") > 0))
        .groupBy("country", "material_id")
        .agg(F.sum(monetary_value("total_units", "unit_price")).alias("routine_value"))
    )
    order_by = [desc("routine_value"), "material_id"]
    running_totals = with_running_total(
        material_values, ["country"], order_by, "routine_value"
    )
    preceding_value = col("weight_before")
    total_value = col("group_weight")
    share = (preceding_value + col("routine_value")).cast("double") / total_value.cast(
        "double"
    )
    abc_class = (
        when(preceding_value * 100 < total_value * a_percent, "A")
        .when(preceding_value * 100 < total_value * b_percent, "B")
        .otherwise("C")
    )
    return running_totals.select(
        *material_values.columns,
        share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def period_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report routine and bonus units by country, year and month, with subtotals."""
    return roll_up_periods(read_deliveries(spark, data_dir), settings)


def period_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report month-over-month and year-over-year unit growth per route."""
    return growth_by_route(read_deliveries(spark, data_dir), settings)


def rolling_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report rolling 7-day and 28-day routine demand per country and material."""
    return trailing_demand(read_deliveries(spark, data_dir), settings)


def top_materials(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the top ten materials by delivered units per country and month."""
    return leading_materials(read_deliveries(spark, data_dir), settings)


def material_abc(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the ABC classification of each country's materials by share of routine value."""
    return classify_by_value(read_deliveries(spark, data_dir), settings)
