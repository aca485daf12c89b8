"""Reports on bonus (free) goods: frequency, cost and related routine sales.

As-of lookups of the latest routine line on or before a date aggregate routine and bonus lines into
one daily time series and forward-fill the values. This avoids a range join and limits each window
to one row per day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    last,
    lit,
    when,
)

from haulbook.functions.lines import (
    has_quantity,
    is_bonus,
    is_routine,
    all_not_null,
    sum_if,
    monetary_value,
)
from haulbook.operators.columns import (
    filter_valid_dates,
    with_bonus_flag,
    with_calendar,
)
from haulbook.operators.totals import get_counted_lines, sum_columns, total_by_class
from haulbook.schema import COUNTRY_MONTH, LINE_COLUMNS
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries


def _forward_fill(value: Column, *partition_keys: str) -> Column:
    return last(value, ignorenulls=True).over(
        Window.partitionBy(*partition_keys).orderBy("process_date")
    )


def compare_by_bonus(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return delivery counts, units and their shares by country, month and bonus flag."""
    deliveries = with_bonus_flag(
        total_by_class(get_counted_lines(lines, settings), settings)
    )
    monthly_totals = (
        with_calendar(deliveries)
        .groupBy(*COUNTRY_MONTH, "has_bonus")
        .agg(count("*").alias("delivery_count"), *sum_columns("total_units"))
    )
    month_window = Window.partitionBy(*COUNTRY_MONTH)
    shares = {"delivery_share": "delivery_count", "unit_share": "total_units"}
    return monthly_totals.withColumns(
        {
            name: col(metric) / F.sum(metric).over(month_window)
            for name, metric in shares.items()
        }
    )


def value_bonuses(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Value bonus units at the latest daily maximum routine price as of their delivery date."""
    material_keys = ("country", "material_id")
    routine_price = when(
        is_routine(settings) & (col("unit_price") > 0), col("unit_price")
    )
    return (
        get_counted_lines(lines, settings)
        .groupBy(*material_keys, "process_date")
        .agg(*sum_columns("bonus_units"), F.max(routine_price).alias("day_price"))
        .withColumn("price", _forward_fill(col("day_price"), *material_keys))
        .filter(col("bonus_units") > 0)
        .groupBy(*material_keys)
        .agg(
            *sum_columns("bonus_units"),
            sum_if(isnull("price"), "bonus_units").alias("unpriced_units"),
            sum_if(all_not_null("price"), monetary_value("bonus_units", "price")).alias(
                "bonus_value"
            ),
        )
    )


def measure_lift(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare mean routine units of visits with and without a bonus, per country and material."""
    visits = (
        get_counted_lines(lines, settings)
        .groupBy("country", "material_id", "route_id", "process_date")
        .agg(*sum_columns("routine_units", "bonus_units"))
        .filter(col("routine_units") > 0)
    )
    segments = {"promoted": col("bonus_units") > 0, "plain": col("bonus_units") == 0}
    units = col("routine_units")
    return (
        visits.groupBy("country", "material_id")
        .agg(
            *(
                count_if(cond).alias(f"{name}_visits")
                for name, cond in segments.items()
            ),
            *(
                avg(when(cond, units)).alias(f"{name}_mean")
                for name, cond in segments.items()
            ),
        )
        .filter(all_not_null("promoted_mean", "plain_mean"))
        .withColumn("lift", col("promoted_mean") / col("plain_mean"))
    )


def find_unbacked_bonuses(
    lines: DataFrame, settings: Settings = DEFAULTS, lookback_days: int = 7
) -> DataFrame:
    """Return bonus dates per route and material with no routine sale within `lookback_days`."""
    partition_keys = ("country", "route_id", "material_id")
    daily_keys = (*partition_keys, "process_date")
    is_eligible = all_not_null(*partition_keys) & has_quantity()
    bonus_lines = filter_valid_dates(lines.filter(is_eligible & is_bonus(settings)))
    routine_lines = filter_valid_dates(lines.filter(is_eligible & is_routine(settings)))

    # Only bonus lines are counted, so routine lines do not need deduplication.
    bonuses = (
        bonus_lines.select(*LINE_COLUMNS)
        .distinct()
        .select(*daily_keys, lit(True).alias("bonus"))
    )
    sales = routine_lines.select(*daily_keys, lit(False).alias("bonus"))
    routine_date = when(~col("bonus"), col("process_date"))
    gap_days = datediff("process_date", "last_routine_date")
    return (
        bonuses.unionByName(sales)
        .groupBy(*daily_keys)
        .agg(
            count_if("bonus").alias("bonus_rows"),
            F.max(routine_date).alias("last_routine_date"),
        )
        .withColumn(
            "last_routine_date",
            _forward_fill(col("last_routine_date"), *partition_keys),
        )
        .filter(
            (col("bonus_rows") > 0) & (gap_days.isNull() | (gap_days > lookback_days))
        )
    )


def bonus_participation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report deliveries with and without bonus units per country and month."""
    return compare_by_bonus(read_deliveries(spark, data_dir), settings)


def bonus_cost(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Value bonus goods at the effective routine price, since bonus lines often have no price."""
    return value_bonuses(read_deliveries(spark, data_dir), settings)


def promotion_lift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the lift in a material's routine units when the delivery includes a bonus."""
    return measure_lift(read_deliveries(spark, data_dir), settings)


def unbacked_bonus(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report bonuses on routes with no routine delivery of the material in the preceding week."""
    return find_unbacked_bonuses(read_deliveries(spark, data_dir), settings)
