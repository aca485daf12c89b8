"""Estimate the causal effect of a bonus on subsequent routine demand, per route and material.

Bonuses go to large orders, favoured materials and busy seasons, so a naive comparison of visits
with and without one is confounded. Both the bonus and the subsequent demand are therefore regressed
on the visit's covariates, and the effect is estimated by residual-on-residual regression
(Robinson, Econometrica 1988). Data per route is sparse, so each route's estimate is shrunk towards
its material's estimate, which is in turn shrunk towards the global estimate.

The fit is robust to mistyped quantities without dropping outliers: amounts are log-transformed
and, as in bounded-influence regression, visits are downweighted according to how many orders of
magnitude they deviate from the typical amount.

The estimates are causal only if nothing outside the delivery data influenced bonus assignment.
"""

from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    desc,
    exp,
    expm1,
    greatest,
    isnull,
    lag,
    lit,
    log1p,
    pmod,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from haulbook.functions.dates import month_number
from haulbook.functions.lines import map_lookup, all_not_null, sum_if
from haulbook.limits import MAX_GROUP_ROWS
from haulbook.models.fitting import fit_linear, shrunk_mean
from haulbook.operators.joins import Lookup
from haulbook.operators.totals import get_lines_in_scope, sum_columns
from haulbook.settings import ALL_DATES, Settings
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize

FOLDS = 5
# A visit gets half weight when its largest amount is this multiple of the typical daily amount.
HALF_WEIGHT_RATIO = 1_000

_PAIR_KEY = ("route_id", "material_id")
_PARTITION_KEY = ("material_id", "piece")
_PEER_GROUP_KEYS = {
    "route": ["route_id"],
    "material": ["material_id"],
    "season": ["material_id", "month"],
    "week": ["country", "week"],
}
_OUTCOMES = ("bonus", "later")
_EFFECT_STATISTICS = ("signal", "information", "noise")


def _reported_days(daily_totals: DataFrame, horizon_days: int) -> Lookup:
    """Return each country's reporting days, with `is_observed` set if the data covers the horizon.

    A gap longer than the horizon ends a reporting period. End dates are thus inferred from the
    data, and an outlier date far in the future forms its own period.
    """
    day_desc_window = Window.partitionBy("country").orderBy(desc("day"))
    day = col("day")
    is_period_end = coalesce(
        lag(day).over(day_desc_window) - day > horizon_days, lit(True)
    )
    calendar = (
        daily_totals.groupBy("country", "day")
        .count()
        .withColumn("end", when(is_period_end, day))
        .withColumn(
            "is_observed", F.min("end").over(day_desc_window) >= day + horizon_days
        )
    )
    return Lookup(calendar, ["country", "day"], uses=col("count"))


def _partition_by_material(daily_totals: DataFrame) -> DataFrame:
    """Repartition by material, splitting any too large for one task by route using `piece`."""
    material_counts = daily_totals.groupBy("material_id").count()
    skewed_materials = material_counts.filter(
        col("count") > MAX_GROUP_ROWS.of(daily_totals)
    )
    flagged = Lookup(skewed_materials, ["material_id"], uses=col("count")).join(
        daily_totals, "left"
    )
    subpartition = when(all_not_null("count"), zeroifnull("route_id"))
    return flagged.select(
        *daily_totals.columns, subpartition.alias("piece")
    ).repartition(*_PARTITION_KEY)


def _visits(lines: DataFrame, settings: Settings, horizon_days: int) -> DataFrame:
    """Return sale days with a fully observed horizon, with same-day, past and future unit sums."""
    daily_totals = materialize(
        get_lines_in_scope(lines, settings)
        .groupBy("country", *_PAIR_KEY, unix_date("process_date").alias("day"))
        .agg(*sum_columns("routine_units", "bonus_units"))
    )
    pair_window = Window.partitionBy(*_PARTITION_KEY, "route_id").orderBy("day")

    def sum_units_between(start: int, end: int) -> Column:
        return zeroifnull(
            F.sum("routine_units").over(pair_window.rangeBetween(start, end))
        )

    visits = _partition_by_material(daily_totals).withColumns(
        {
            "earlier_units": sum_units_between(-3 * horizon_days, -horizon_days - 1),
            "recent_units": sum_units_between(-horizon_days, -1),
            "later_units": sum_units_between(1, horizon_days),
        }
    )
    sales = _reported_days(daily_totals, horizon_days).join(
        visits.filter(col("routine_units") > 0)
    )
    return _with_out_of_fold_season_totals(
        sales.filter("is_observed").select(visits.columns)
    )


def _with_derived_columns(visits: DataFrame) -> DataFrame:
    """Add `fold`, `month`, `week`, the `bonus` flag, and ln(1 + units) for each amount.

    Integer units compress far better than their logarithms, so these columns are recomputed
    rather than stored or shuffled.
    """
    date = date_from_unix_date("day")
    return visits.withColumns(
        {
            "fold": pmod(xxhash64(*_PAIR_KEY), lit(FOLDS)),
            "month": month_number(date),
            "week": trunc(date, "week"),
            "bonus": (col("bonus_units") > 0).cast("int"),
            "units": log1p("routine_units"),
            **{
                period: log1p(f"{period}_units")
                for period in ("earlier", "recent", "later")
            },
        }
    )


def _with_out_of_fold_season_totals(visits: DataFrame) -> DataFrame:
    """Add out-of-fold season totals using the existing partitioning; null for split materials."""
    season_window = Window.partitionBy(*_PARTITION_KEY, "month")
    fold_window = Window.partitionBy(*_PARTITION_KEY, "month", "fold")
    measures = {"seen": lit(1), **{name: col(name) for name in _OUTCOMES}}
    in_fold_totals = {
        f"own_{name}": F.sum(measure).over(fold_window)
        for name, measure in measures.items()
    }
    is_unsplit = isnull("piece")
    out_of_fold_totals = {
        f"others_{name}": when(
            is_unsplit, F.sum(measure).over(season_window) - col(f"own_{name}")
        )
        for name, measure in measures.items()
    }
    enriched = (
        _with_derived_columns(visits)
        .withColumns(in_fold_totals)
        .withColumns(out_of_fold_totals)
    )
    return enriched.select(*visits.columns, *out_of_fold_totals).drop("piece")


def _compute_out_of_fold_means(
    visits: DataFrame, key: list[str], global_means: Row
) -> Lookup:
    """Return one row per key with the smoothed out-of-fold mean for each outcome and fold."""
    fold_totals = visits.groupBy(*key, "fold").agg(
        count("*").alias("seen"), *sum_columns(*_OUTCOMES)
    )

    def out_of_fold_mean(name: str, fold: int) -> Column:
        is_other_fold = col("fold") != fold
        return shrunk_mean(
            sum_if(is_other_fold, name),
            sum_if(is_other_fold, "seen"),
            global_means[name],
        )

    mean_cols = [
        out_of_fold_mean(name, n).alias(f"{name}_{n}")
        for name in _OUTCOMES
        for n in range(FOLDS)
    ]
    return Lookup(
        fold_totals.groupBy(*key).agg(*sum_columns("seen"), *mean_cols),
        key,
        uses=col("seen"),
    )


def _with_out_of_fold_means(visits: DataFrame) -> DataFrame:
    """Add out-of-fold means of `bonus` and `later` by route, material, season and week.

    Route-material pairs are hashed into folds, and each is target-encoded from the other folds
    only. Leave-one-out means would leak the visit's outcome into the regression.

    Lookups too large to broadcast are joined first, while the rows are still narrow, and that
    result is materialized. The returned DataFrame can then be read repeatedly without a shuffle.
    """
    visits_with_folds = _with_derived_columns(visits)
    global_means = visits_with_folds.agg(
        *(zeroifnull(avg(name)).alias(name) for name in _OUTCOMES)
    ).first()
    lookup_inputs = dict.fromkeys(_PEER_GROUP_KEYS, visits_with_folds) | {
        "season": visits_with_folds.filter(isnull("others_seen"))
    }
    lookups = {
        group: _compute_out_of_fold_means(lookup_inputs[group], key, global_means)
        for group, key in _PEER_GROUP_KEYS.items()
    }

    def join_group_means(df: DataFrame, group: str) -> DataFrame:
        by_fold = {
            name: {n: col(f"{name}_{n}") for n in range(FOLDS)} for name in _OUTCOMES
        }
        mean_cols = [
            map_lookup("fold", by_fold[name]).alias(f"{group}_{name}")
            for name in _OUTCOMES
        ]
        how = "left" if group == "season" else "inner"
        return (
            lookups[group]
            .join(_with_derived_columns(df), how)
            .select(*df.columns, *mean_cols)
        )

    def season_mean(name: str) -> Column:
        mean_from_totals = shrunk_mean(
            col(f"others_{name}"), col("others_seen"), global_means[name]
        )
        return coalesce(f"season_{name}", mean_from_totals)

    # Join on route last so that each pair's visits stay co-located for the later aggregation.
    if large_lookup_groups := [
        group for group in reversed(_PEER_GROUP_KEYS) if not lookups[group].is_small
    ]:
        visits = materialize(reduce(join_group_means, large_lookup_groups, visits))
    enriched = reduce(
        join_group_means,
        (group for group in _PEER_GROUP_KEYS if group not in large_lookup_groups),
        visits,
    )
    return enriched.withColumns(
        {f"season_{name}": season_mean(name) for name in _OUTCOMES}
    )


def _aggregate_pair_statistics(visits: DataFrame) -> DataFrame:
    """Aggregate residuals per route and material; `signal` / `information` is the log effect."""
    [mean_log_units] = (
        _with_derived_columns(visits).agg(zeroifnull(avg("units"))).first()
    )
    outlier_score = (
        greatest("units", "earlier", "recent", "later") - mean_log_units
    ) / log(HALF_WEIGHT_RATIO)
    train_df = _with_derived_columns(_with_out_of_fold_means(visits)).withColumn(
        "weight", 1 / (1 + outlier_score**4)
    )
    mean_cols = [f"{group}_{name}" for group in _PEER_GROUP_KEYS for name in _OUTCOMES]
    features = ["units", "earlier", "recent", *mean_cols]
    propensity, predicted_demand = fit_linear(
        train_df, features, *_OUTCOMES, weight="weight"
    )
    bonus_residual = col("bonus") - propensity
    residual_product = (
        col("weight") * bonus_residual * (col("later") - predicted_demand)
    )
    return train_df.groupBy(*_PAIR_KEY).agg(
        count("*").alias("visits"),
        F.sum("bonus").alias("bonus_visits"),
        F.sum(F.log("bonus_units")).alias("log_bonus_units"),
        avg(predicted_demand).alias("expected"),
        avg(propensity).alias("bonus_chance"),
        F.sum(residual_product).alias("signal"),
        F.sum(col("weight") * bonus_residual**2).alias("information"),
        F.sum(residual_product**2).alias("noise"),
    )


def _update_posterior(group_stats: DataFrame, dispersion: float) -> DataFrame:
    """Apply an empirical Bayes update to each group's prior `effect` and `variance`.

    The between-group variance is estimated as the observed variation in excess of sampling noise.
    """
    information = col("information")
    residual = col("signal") - col("effect") * information
    excess_variation = try_divide(residual**2 - col("noise"), information)
    [between_variance] = group_stats.agg(
        try_divide(F.sum(excess_variation), F.sum(information))
    ).first()
    between_variance = max(between_variance or 0.0, 0.0)
    prior_weight = dispersion / (dispersion + between_variance * information)
    return group_stats.withColumns(
        {
            "effect": col("effect")
            + prior_weight * residual * between_variance / dispersion,
            "variance": prior_weight * between_variance
            + prior_weight**2 * col("variance"),
        }
    )


def estimate_uplift(
    lines: DataFrame, settings: Settings = ALL_DATES, horizon_days: int = 28
) -> DataFrame:
    """Estimate the incremental routine units from one bonus over the next `horizon_days`.

    `expected_units` is the baseline demand without a bonus, as a geometric mean. `relative_uplift`
    is the uplift as a fraction of `expected_units` + 1. `uplift_units` is the absolute uplift, with
    standard error `uplift_error`. `payback` is the uplift per bonus unit at the material's typical
    `bonus_size`; rank by it to allocate a fixed budget. `worth_giving` is true if the uplift minus
    two standard errors exceeds `bonus_size`.
    """
    pair_stats = materialize(
        _aggregate_pair_statistics(materialize(_visits(lines, settings, horizon_days)))
    )
    signal, information, noise = pair_stats.agg(
        *sum_columns(*_EFFECT_STATISTICS)
    ).first()
    if information and noise:
        effect = signal / information
        dispersion = noise / information
        variance = dispersion / information
    else:
        effect, variance, dispersion = 0.0, None, 1.0

    bonus_size = exp(try_divide(F.sum("log_bonus_units"), F.sum("bonus_visits")))
    material_stats = pair_stats.groupBy("material_id").agg(
        *sum_columns(*_EFFECT_STATISTICS),
        count("*").alias("routes"),
        bonus_size.alias("bonus_size"),
        lit(effect).alias("effect"),
        lit(variance).cast("double").alias("variance"),
    )
    material_stats = _update_posterior(material_stats, dispersion).drop(
        *_EFFECT_STATISTICS
    )
    pair_posteriors = _update_posterior(
        Lookup(material_stats, ["material_id"], col("routes")).join(pair_stats),
        dispersion,
    )

    log_baseline = greatest(
        col("expected") - col("bonus_chance") * col("effect"), lit(0.0)
    )
    uplift = expm1("effect") * exp(log_baseline)
    std_error = sqrt("variance") * exp(log_baseline + col("effect"))
    return pair_posteriors.select(
        *_PAIR_KEY,
        "visits",
        "bonus_visits",
        expm1(log_baseline).alias("expected_units"),
        expm1("effect").alias("relative_uplift"),
        uplift.alias("uplift_units"),
        std_error.alias("uplift_error"),
        "bonus_size",
        (uplift / col("bonus_size")).alias("payback"),
        (uplift - 2 * std_error > col("bonus_size"))
        .eqNullSafe(True)
        .alias("worth_giving"),
    )


def bonus_uplift_model(
    spark: SparkSession, data_dir: str, settings: Settings = ALL_DATES
) -> DataFrame:
    """Estimate the uplift in routine demand from bonuses to guide bonus allocation."""
    return estimate_uplift(read_deliveries(spark, data_dir), settings)
