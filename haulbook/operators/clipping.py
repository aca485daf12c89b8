"""Iterative sigma clipping of integer histograms, using exact arithmetic.

Each iteration removes values more than a given number of standard deviations from the mean of the
remaining values, so the result is always a contiguous range. Low-cardinality groups are clipped
within a single task. High-cardinality groups stay distributed and need one aggregation per
iteration.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    pandas_udf,
    sort_array,
    struct,
)

from haulbook.functions.kernels import clip_histogram, sigma_bounds
from haulbook.limits import MAX_ROW_VALUES
from haulbook.operators.joins import Lookup


def compute_clipping_bounds(
    histogram: DataFrame, group_cols: Sequence[str], sigmas: int = 3
) -> DataFrame:
    """Return each group's inclusive `low` and `high` bounds after sigma clipping.

    `cuts` is the number of iterations that removed values. `histogram` must have one row per group
    and `value`, with its `count`. It is read multiple times.
    """
    initial_bounds = histogram.groupBy(*group_cols).agg(
        count("*").alias("values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        lit(0).alias("cuts"),
    )
    large_groups = Lookup(
        initial_bounds.where(col("values") > MAX_ROW_VALUES.of(histogram)).drop(
            "values"
        ),
        group_cols,
    )
    if not large_groups.row_count:
        return _clip_in_tasks(histogram, group_cols, sigmas)
    small_group_bounds = _clip_in_tasks(
        large_groups.join(histogram, "anti"), group_cols, sigmas
    )
    return small_group_bounds.unionByName(
        _clip_iteratively(histogram, large_groups, sigmas)
    )


def _clip_in_tasks(
    histogram: DataFrame, group_cols: Sequence[str], sigmas: int
) -> DataFrame:
    @pandas_udf("low bigint, high bigint, cuts int")
    def clip(values: pd.Series, counts: pd.Series) -> pd.DataFrame:
        bounds = [
            clip_histogram(v.tolist(), c.tolist(), sigmas)
            for v, c in zip(values, counts)
        ]
        return pd.DataFrame(bounds, columns=["low", "high", "cuts"])

    bins = sort_array(collect_list(struct("value", "count")))
    grouped = histogram.groupBy(*group_cols).agg(bins.alias("bins"))
    return grouped.withColumn("kept", clip("bins.value", "bins.count")).select(
        *group_cols, "kept.*"
    )


def _clip_iteratively(histogram: DataFrame, bounds: Lookup, sigmas: int) -> DataFrame:
    @pandas_udf("low bigint, high bigint")
    def compute_bounds(
        counts: pd.Series, sums: pd.Series, sums_of_squares: pd.Series
    ) -> pd.DataFrame:
        limits = [
            sigma_bounds(*map(int, stats), sigmas)
            for stats in zip(counts, sums, sums_of_squares)
        ]
        return pd.DataFrame(limits, columns=["low", "high"])

    group_cols = bounds.key
    value = col("value")
    weight = col("count").cast("decimal(18,0)")
    moments = (F.sum("count"), F.sum(weight * value), F.sum(weight * value * value))
    has_outliers = (col("least") < col("allowed.low")) | (
        col("greatest") > col("allowed.high")
    )
    while True:
        updated_bounds = (
            bounds.join(histogram)
            .where(value.between(col("low"), col("high")))
            .groupBy(*group_cols, "cuts")
            .agg(
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
                compute_bounds(*moments).alias("allowed"),
            )
            .select(
                *group_cols,
                greatest("least", "allowed.low").alias("low"),
                least("greatest", "allowed.high").alias("high"),
                (col("cuts") + has_outliers.cast("int")).alias("cuts"),
                has_outliers.alias("was_cut"),
            )
        )
        bounds = Lookup(updated_bounds, group_cols)
        if bounds.rows.where("was_cut").isEmpty():
            return bounds.rows.drop("was_cut")
