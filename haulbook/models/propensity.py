"""Bonus propensity model for routine deliveries, used to plan bonus stock."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log, zeroifnull

from haulbook.models.fitting import fit_logistic, log_odds, shrunk_mean
from haulbook.operators.columns import with_parsed_date
from haulbook.operators.joins import join_lookup
from haulbook.operators.rules import is_valid
from haulbook.operators.totals import with_class_units
from haulbook.schema import LOAD
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize

_DELIVERY_KEY = (*LOAD, "material_id")
_GROUP_COLUMNS = {"material": "material_id", "route": "route_id"}


def _routine_deliveries(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per routine delivery, with its `units` and `has_bonus` label.

    Duplicates do not affect max aggregates, so no separate deduplication is needed.
    """
    return with_parsed_date(
        with_class_units(lines.filter(is_valid(settings)), settings)
        .groupBy(*_DELIVERY_KEY)
        .agg(
            F.max("routine_units").alias("units"),
            (F.max("bonus_units") > 0).alias("has_bonus"),
        )
        .filter(col("units") > 0)
    )


def score_bonus_propensity(
    lines: DataFrame, cutoff: date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train on routine deliveries before `cutoff` and predict `bonus_probability` for the rest.

    The logistic regression uses the historical bonus rates of the material and the route, and the
    log order size relative to their means. Bonus lines on or after `cutoff` are excluded from all
    features to avoid target leakage.
    """
    deliveries = materialize(_routine_deliveries(lines, settings))
    deliveries = deliveries.withColumn("size", log("units"))
    is_train = col("process_date") < cutoff
    train_df = deliveries.filter(is_train)
    agg_exprs = [
        count("*").alias("seen"),
        count_if("has_bonus").alias("bonuses"),
        zeroifnull(F.sum("size")).alias("sizes"),
    ]
    totals = train_df.agg(*agg_exprs).first()

    # Leave-one-out target encoding: exclude each training row from its own bonus rates.
    loo_count = col("seen") - is_train.cast("int")
    loo_bonuses = col("bonuses") - (is_train & col("has_bonus")).cast("int")
    rate = shrunk_mean(loo_bonuses, loo_count, (totals.bonuses + 1) / (totals.seen + 2))
    mean_size = shrunk_mean(
        col("sizes"), col("seen"), totals.sizes / max(totals.seen, 1)
    )
    features_df, features = deliveries, []
    for group, key in _GROUP_COLUMNS.items():
        group_features = {
            f"{group}_odds": log_odds(rate),
            f"{group}_size": col("size") - mean_size,
        }
        features_df = join_lookup(
            features_df, train_df.groupBy(key).agg(*agg_exprs), [key], "left"
        )
        features_df = features_df.withColumns(group_features).drop(*totals.asDict())
        features += group_features

    probability = fit_logistic(features_df.filter(is_train), features, "has_bonus")
    scoring_df = features_df.filter(~is_train)
    return scoring_df.select(
        *_DELIVERY_KEY, "has_bonus", probability.alias("bonus_probability")
    )


def bonus_propensity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the bonus probability for each routine delivery from October 2025 onward."""
    return score_bonus_propensity(
        read_deliveries(spark, data_dir), date(2025, 10, 1), settings
    )
