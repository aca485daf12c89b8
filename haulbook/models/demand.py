"""Routine demand: smoothed daily rates per route, and monthly forecasts per country and material."""

from calendar import monthrange
from datetime import date
from math import log

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expm1,
    greatest,
    lead,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    when,
)

from haulbook.functions.dates import month_number
from haulbook.functions.lines import is_routine, sum_if
from haulbook.models.fitting import fit_linear, shrunk_mean
from haulbook.operators.joins import join_lookup
from haulbook.operators.totals import get_lines_in_scope, sum_columns
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize

# Lookback window for each month's features. It does not limit the training history.
_LOOKBACK_MONTHS = 12
_SERIES_KEY = ("country", "material_id")
_FEATURES = (
    "level",
    "last_month",
    "last_quarter",
    "year_ago",
    "active_share",
    "season",
)


def smooth_demand(
    lines: DataFrame, settings: Settings = DEFAULTS, alpha: float = 0.1
) -> DataFrame:
    """Estimate daily demand per route and material over the run's dates, using Croston's method.

    Delivery sizes and intervals are exponentially smoothed separately, with smoothing factor
    `alpha`. The recurrence is unrolled into a weighted sum in which a value decays by 1 - `alpha`
    with each later delivery. Each window partition holds at most one row per day of the run.
    """
    group_keys = ("route_id", "material_id")
    newest_first = Window.partitionBy(*group_keys).orderBy(desc("process_date"))
    prev_date, second_prev_date = (
        lead("process_date", n).over(newest_first) for n in (1, 2)
    )
    decay = F.pow(lit(1 - alpha), row_number().over(newest_first) - 1)

    def apply_weight(value: Column, is_first: Column) -> Column:
        return value * decay * when(is_first, 1.0).otherwise(alpha)

    weighted_terms = {
        "size_level": apply_weight(col("total_units"), prev_date.isNull()),
        "gap_level": apply_weight(
            datediff("process_date", prev_date), second_prev_date.isNull()
        ),
    }
    return (
        get_lines_in_scope(lines, settings)
        .filter(is_routine(settings))
        .groupBy(*group_keys, "process_date")
        .agg(*sum_columns("total_units"))
        .withColumns(weighted_terms)
        .groupBy(*group_keys)
        .agg(count("*").alias("demand_days"), *sum_columns("size_level", "gap_level"))
        .filter(col("demand_days") > 1)
        .withColumn("daily_rate", col("size_level") / col("gap_level"))
    )


def _monthly_sales(lines: DataFrame, month: date, settings: Settings) -> DataFrame:
    """Sum routine units per country, material and `month` offset (0 is the forecast month)."""
    last_day = month.replace(day=monthrange(month.year, month.month)[1])
    return (
        get_lines_in_scope(
            lines, settings.override(start_date=date.min, end_date=last_day)
        )
        .filter(is_routine(settings))
        .groupBy(
            *_SERIES_KEY, (month_number() - month_number(lit(month))).alias("month")
        )
        .agg(*sum_columns("total_units"))
    )


def _build_examples(monthly: DataFrame) -> DataFrame:
    """Build one example per series and `month` with sales in the preceding year.

    Features use only that year. The label and lag features are ln(1 + units), centered on the
    year's mean `level`.
    """
    lag, level = col("back"), col("level")

    def mean_log_units(min_lag: int, max_lag: int) -> Column:
        return sum_if(lag.between(min_lag, max_lag), log1p("total_units")) / (
            max_lag - min_lag + 1
        )

    lag_means = {
        "outcome": mean_log_units(0, 0),
        "last_month": mean_log_units(1, 1),
        "last_quarter": mean_log_units(1, 3),
        "year_ago": mean_log_units(_LOOKBACK_MONTHS, _LOOKBACK_MONTHS),
    }
    return (
        monthly.withColumn("back", explode(sequence(lit(0), lit(_LOOKBACK_MONTHS))))
        .groupBy(*_SERIES_KEY, (col("month") + lag).alias("month"))
        .agg(
            sum_if(lag == 1, "total_units").alias("last_month_units"),
            sum_if(lag == 0, "total_units").alias("actual_units"),
            (count_if(lag > 0) / _LOOKBACK_MONTHS).alias("active_share"),
            mean_log_units(1, _LOOKBACK_MONTHS).alias("level"),
            *(expr.alias(name) for name, expr in lag_means.items()),
        )
        .filter((col("active_share") > 0) & (col("month") <= 0))
        .withColumns({name: col(name) - level for name in lag_means})
    )


def _build_month_features(examples: DataFrame, monthly: DataFrame) -> DataFrame:
    """Compute the `season` feature and the `were_reported` flag per country and month.

    The flag requires data for the month and every month of the preceding year. When a country has
    no data at all, such as before its first delivery, demand is unknown rather than zero.
    """
    lookback = (
        Window.partitionBy("country")
        .orderBy("month")
        .rangeBetween(-_LOOKBACK_MONTHS, 0)
    )
    reported = monthly.select("country", "month").distinct()
    reported = reported.withColumn(
        "were_reported", count("*").over(lookback) > _LOOKBACK_MONTHS
    )
    season = shrunk_mean(F.sum("year_ago"), count("*"), 0.0).alias("season")
    seasonality = examples.groupBy("country", "month").agg(season)
    return seasonality.join(reported, ["country", "month"], "left")


def forecast_month(
    lines: DataFrame, month: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast a month's routine units for every country and material active in the prior year.

    Most series are too sparse to model individually, so one pooled regression is fitted. It
    predicts a month's deviation from the prior year's level using recent months, the same month a
    year ago and the country's seasonality. Training uses the full history before `month`.
    `actual_units` is for comparison only.
    """
    monthly = materialize(_monthly_sales(lines, month, settings))
    examples = materialize(_build_examples(monthly))
    examples = join_lookup(
        examples, _build_month_features(examples, monthly), ["country", "month"]
    )
    is_forecast = col("month") == 0
    [deviation] = fit_linear(
        examples.filter(~is_forecast & col("were_reported")), _FEATURES, "outcome"
    )
    # Clip in log space so the forecast lies between zero and the largest 64-bit total.
    clipped = least(greatest(col("level") + deviation, lit(0.0)), lit(log(2**63)))
    forecast = expm1(clipped).alias("forecast_units")
    return examples.filter(is_forecast).select(
        *_SERIES_KEY, "last_month_units", "actual_units", forecast
    )


def route_demand_smoothing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate daily demand per route and material, giving recent deliveries more weight."""
    return smooth_demand(read_deliveries(spark, data_dir), settings)


def demand_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast January 2026 routine units per country and material from earlier months."""
    return forecast_month(read_deliveries(spark, data_dir), date(2026, 1, 1), settings)
