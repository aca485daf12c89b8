"""Deterministic deduplication that does not depend on row order.

Every strategy is an aggregation, so duplicates are combined map-side. A line is shuffled at most
once per input task, however often it is repeated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from haulbook.functions.lines import map_lookup
from haulbook.settings import DEFAULTS, Settings


def drop_duplicates(
    lines: DataFrame, settings: Settings = DEFAULTS, extra_key_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate validated lines on the configured duplicate key plus `extra_key_cols`.

    Prefer the unit listed first in the settings, then the lowest price, with null prices last.
    """
    if not settings.drop_duplicates:
        return lines
    if not settings.duplicate_key:
        return lines.distinct()
    key = [*extra_key_cols, *settings.duplicate_key]
    non_key_cols = [column for column in lines.columns if column not in key]
    if set(non_key_cols) == {"unit", "unit_price"}:
        deduplicated = _dedup_by_unit_and_price(lines, key, list(settings.unit_factors))
    else:
        deduplicated = _dedup_by_priority(lines, key, non_key_cols, settings)
    return deduplicated.select(*lines.columns)


def dedup_priority(settings: Settings = DEFAULTS) -> Column:
    """Return the deduplication sort key. The duplicate with the smallest value is kept."""
    return struct(
        _unit_rank(list(settings.unit_factors)).alias("unit_rank"),
        isnull("unit_price").alias("unpriced"),
        col("unit_price"),
    )


def _unit_rank(units: Sequence[str]) -> Column:
    return map_lookup("unit", {unit: rank for rank, unit in enumerate(units)})


def _dedup_by_unit_and_price(
    lines: DataFrame, key: Sequence[str], units: Sequence[str]
) -> DataFrame:
    """Deduplicate in the common case where unit and price are the only non-key columns.

    The aggregation buffer is numeric, so Spark can use hash aggregation and avoid a sort.
    """
    min_prices = [
        F.min(when(col("unit") == unit, col("unit_price"))).alias(f"price_{rank}")
        for rank, unit in enumerate(units)
    ]
    aggregated = lines.groupBy(*key).agg(
        F.min(_unit_rank(units)).alias("unit_rank"), *min_prices
    )
    price_by_rank = {rank: col(f"price_{rank}") for rank in range(len(units))}
    return aggregated.withColumns(
        {
            "unit": map_lookup("unit_rank", dict(enumerate(units))),
            "unit_price": map_lookup("unit_rank", price_by_rank),
        }
    )


def _dedup_by_priority(
    lines: DataFrame,
    key: Sequence[str],
    non_key_cols: Sequence[str],
    settings: Settings,
) -> DataFrame:
    """Deduplicate on any key, breaking priority ties by `non_key_cols` from left to right."""
    aggregated = lines.groupBy(*key).agg(
        F.min(struct(dedup_priority(settings), *non_key_cols)).alias("best")
    )
    return aggregated.select(
        *key, *(col("best")[column].alias(column) for column in non_key_cols)
    )
