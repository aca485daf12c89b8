"""Order quantity models: outlier trimming, price elasticity and missing unit imputation."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, log, log1p, when

from haulbook.functions.lines import (
    has_valid_material,
    has_quantity,
    has_convertible_unit,
    is_bonus,
    all_not_null,
    sum_if,
)
from haulbook.models.fitting import fit_logistic, log_odds, shrunk_mean
from haulbook.operators.clipping import compute_clipping_bounds
from haulbook.operators.columns import filter_valid_dates
from haulbook.operators.joins import Lookup, join_lookup
from haulbook.operators.ordering import histogram_percentiles
from haulbook.reports.prices import is_priced_sale
from haulbook.schema import LINE_COLUMNS
from haulbook.settings import DEFAULTS, Settings, SettingsError
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize


def trim_quantity_outliers(
    lines: DataFrame, settings: Settings = DEFAULTS, sigmas: int = 3
) -> DataFrame:
    """Return quantity statistics per material and unit after sigma clipping to convergence."""
    group_cols = ["material_id", "unit"]
    valid_lines = lines.filter(
        has_quantity() & has_convertible_unit(settings) & has_valid_material(settings)
    )
    histogram = materialize(
        valid_lines.groupBy(*group_cols, col("quantity").alias("value")).count()
    )
    value = col("value")
    is_inlier = value.between(col("low"), col("high"))
    inlier_total = sum_if(is_inlier, value.cast("double") * col("count"))
    return (
        join_lookup(
            histogram,
            compute_clipping_bounds(histogram, group_cols, sigmas),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(
            sum_if(is_inlier, "count").alias("kept_rows"),
            sum_if(~is_inlier, "count").alias("removed_rows"),
            F.max("cuts").alias("rounds"),
            F.min(when(is_inlier, value)).alias("min_quantity"),
            F.max(when(is_inlier, value)).alias("max_quantity"),
            (inlier_total / sum_if(is_inlier, "count")).alias("mean_quantity"),
        )
    )


def fit_elasticities(
    lines: DataFrame, settings: Settings = DEFAULTS, min_lines: int = 10
) -> DataFrame:
    """Fit an OLS regression of ln(quantity) on ln(price) per country, material and unit.

    Prices below half or above twice the median are excluded. Lines are pre-aggregated by price,
    which is sufficient for both the median and the fit. Log prices are centred on the median to
    avoid floating-point cancellation when prices are nearly equal.
    """
    group_cols = ["country", "material_id", "unit"]
    is_eligible = (
        is_priced_sale(settings) & has_quantity() & has_convertible_unit(settings)
    )
    price_stats = materialize(
        lines.select(*LINE_COLUMNS)
        .filter(is_eligible)
        .distinct()
        .groupBy(*group_cols, "unit_price")
        .agg(
            F.count("*").alias("count"),
            F.sum(log("quantity")).alias("log_quantities"),
            F.min("quantity").alias("least"),
            F.max("quantity").alias("most"),
        )
    )
    medians = histogram_percentiles(
        price_stats, group_cols, "unit_price", {"median": 50}
    ).drop("count")

    price = col("unit_price")
    median = col("median")
    count = col("count")
    x = log1p((price - median).cast("double") / median.cast("double"))
    y = col("log_quantities")
    terms = {"x": count * x, "xx": count * x * x, "y": y, "xy": x * y}
    means = (
        join_lookup(price_stats, medians, group_cols)
        .filter((price * 2 >= median) & (price <= median * 2))
        .groupBy(*group_cols, median)
        .agg(
            F.sum(count).alias("row_count"),
            ((F.count("*") > 1) & (F.min("least") < F.max("most"))).alias("varied"),
            *((F.sum(term) / F.sum(count)).alias(name) for name, term in terms.items()),
        )
        .filter(col("varied") & (col("row_count") >= min_lines))
    )
    slope = (col("xy") - col("x") * col("y")) / (col("xx") - col("x") ** 2)
    intercept = col("y") - slope * (col("x") + log(median))
    return means.select(
        *group_cols,
        "row_count",
        slope.alias("elasticity"),
        intercept.alias("intercept"),
    )


def predict_units(
    lines: DataFrame, cutoff: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add `predicted_unit` to distinct lines that have no unit or are dated on or after `cutoff`.

    A logistic regression is trained on the remaining lines. Its features are how often the
    material ships in cases, the quantity relative to the material's typical quantity, and a bonus
    flag, since bonus lines have smaller quantities.
    """
    if len(settings.unit_factors) != 2:
        raise SettingsError(
            "units can be proposed only if the settings list exactly two"
        )
    case_unit, piece_unit = settings.unit_factors
    is_eligible = (
        has_quantity()
        & (isnull("unit") | has_convertible_unit(settings))
        & has_valid_material(settings)
    )
    valid_lines = filter_valid_dates(
        lines.select(*LINE_COLUMNS).filter(is_eligible)
    ).distinct()
    valid_lines = valid_lines.withColumn(
        "bonus", is_bonus(settings).eqNullSafe(True).cast("int")
    )
    is_train = all_not_null("unit") & (col("process_date") < cutoff)
    is_case_unit = col("unit") == case_unit
    count = col("count")

    train_counts = materialize(
        valid_lines.filter(is_train)
        .groupBy("material_id", "unit", "bonus", "quantity")
        .count()
    )
    total_count, case_count = train_counts.agg(
        F.sum(count), sum_if(is_case_unit, count)
    ).first()
    prior_case_rate = ((case_count or 0) + 1) / ((total_count or 0) + 2)
    mean_log_quantities = train_counts.groupBy("unit", "bonus").agg(
        (F.sum(log("quantity") * count) / F.sum(count)).alias("usual_size")
    )
    material_stats = Lookup(
        join_lookup(train_counts, mean_log_quantities, ["unit", "bonus"])
        .groupBy("material_id")
        .agg(
            F.sum(count).alias("seen"),
            sum_if(is_case_unit, count).alias("cases"),
            F.sum((log("quantity") - col("usual_size")) * count).alias("excess_size"),
        ),
        ["material_id"],
    )

    def with_features(
        df: DataFrame, held_out_lines: int, held_out_cases: Column | int
    ) -> DataFrame:
        line_count = col("seen")
        case_rate = shrunk_mean(
            col("cases") - held_out_cases, line_count - held_out_lines, prior_case_rate
        )
        relative_size = log("quantity") - shrunk_mean(
            col("excess_size"), line_count, 0.0
        )
        return material_stats.join(df, "left").withColumns(
            {"habit": log_odds(case_rate), "size": relative_size}
        )

    # Use a leave-one-out case rate for training lines to avoid target leakage.
    train_df = with_features(train_counts, 1, is_case_unit.cast("int"))
    case_probability = fit_logistic(
        train_df, ["habit", "size", "bonus"], is_case_unit, weight="count"
    )
    predicted_unit = (
        when(case_probability >= 0.5, case_unit)
        .otherwise(piece_unit)
        .alias("predicted_unit")
    )
    return with_features(valid_lines.filter(~is_train), 0, 0).select(
        *LINE_COLUMNS, predicted_unit
    )


def quantity_limits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return plausible quantity ranges per material and unit."""
    return trim_quantity_outliers(read_deliveries(spark, data_dir), settings)


def price_elasticity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the price elasticity of demand per country, material and unit."""
    return fit_elasticities(read_deliveries(spark, data_dir), settings)


def unit_imputation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict missing units, also scoring lines from October 2025 onward for validation."""
    return predict_units(read_deliveries(spark, data_dir), date(2025, 10, 1), settings)
