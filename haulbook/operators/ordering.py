"""Running totals, ranks and exact percentiles for groups too large for one task.

A window function processes each group in one task, and one country can hold a third of the data,
so group sizes are checked first. If any group is too large, the rows are range-partitioned. Each
partition is summed independently, and only the subtotals are combined across partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from haulbook.functions.text import as_column
from haulbook.limits import MAX_GROUP_ROWS
from haulbook.sources.workspace import materialize, measure

Order = Sequence[Column | str]


def with_running_total(
    df: DataFrame, group_by: Sequence[str], order_by: Order, weight: Column | str
) -> DataFrame:
    """Add `weight_before` (the sum over a group's preceding rows) and `group_weight` (its total).

    `order_by` must be unique within each group, and the `group_by` columns must not be null.
    """
    limit = MAX_GROUP_ROWS.of(df)
    materialized, row_count, _ = measure(df)
    oversized = materialized.groupBy(*group_by).count().filter(col("count") > limit)
    if row_count <= limit or oversized.isEmpty():
        return _running_total_by_window(
            materialized, group_by, order_by, as_column(weight)
        )
    return _running_total_by_range_partition(
        materialized, group_by, order_by, as_column(weight)
    )


def _running_total_by_window(
    df: DataFrame, group_by: Sequence[str], order_by: Order, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "weight_before": F.sum(weight).over(running_window) - weight,
            "group_weight": F.sum(weight).over(full_window),
        }
    )


def _running_total_by_range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Order, weight: Column
) -> DataFrame:
    """Compute running totals per range partition, then add each partition's offset.

    Range boundaries are sampled, so the partitions are materialized to keep both reads consistent.
    """
    ranges = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    ranges = materialize(ranges)
    range_key = [*group_by, "_range"]
    subtotals = ranges.groupBy(*range_key).agg(F.sum(weight).alias("subtotal"))
    offsets = _running_total_by_window(
        subtotals, group_by, ["_range"], col("subtotal")
    ).select(
        *range_key,
        col("weight_before").alias("_offset"),
        col("group_weight").alias("_whole"),
    )
    return _running_total_by_window(
        ranges.join(offsets, range_key), range_key, order_by, weight
    ).select(
        *df.columns,
        (col("_offset") + col("weight_before")).alias("weight_before"),
        col("_whole").alias("group_weight"),
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Order
) -> DataFrame:
    """Add `place`, the 1-based row number within each group."""
    numbered = with_running_total(df, group_by, order_by, lit(1))
    return numbered.select(*df.columns, (col("weight_before") + 1).alias("place"))


def histogram_percentiles(
    histogram: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute exact percentiles from one row per group and value, with frequencies in `count`.

    Uses the nearest-rank method: percentile p is the value at position ceiling(p * n / 100), so the
    median of an even number of values is the lower middle one. The result has one column per entry
    in `percentiles`, and n in `count`.
    """
    cumulative = with_running_total(
        histogram.select(*group_by, value_col, "count"), group_by, [value_col], "count"
    )
    scaled_rank = (col("weight_before") + col("count")) * 100
    return cumulative.groupBy(*group_by).agg(
        F.sum("count").alias("count"),
        *(
            F.min(when(scaled_rank >= p * col("group_weight"), col(value_col))).alias(
                name
            )
            for name, p in percentiles.items()
        ),
    )


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Apply `histogram_percentiles` to unaggregated rows, counting equal values before sorting."""
    return histogram_percentiles(
        df.groupBy(*group_by, value_col).count(), group_by, value_col, percentiles
    )
