"""Clean raw delivery lines and aggregate them into routine and bonus totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from haulbook.functions.lines import to_base_units, is_bonus, is_counted, is_routine
from haulbook.operators.columns import (
    with_bonus_flag,
    with_calendar,
    with_parsed_date,
    with_snake_case_names,
)
from haulbook.operators.dedup import drop_duplicates
from haulbook.operators.rules import in_scope, is_valid
from haulbook.schema import LINE_COLUMNS, SLICE, TOTALS_KEY, UNIT_MEASURES
from haulbook.settings import DEFAULTS, Settings


def deduplicate_valid_lines(
    lines: DataFrame, settings: Settings = DEFAULTS, within: Sequence[str] = ()
) -> DataFrame:
    """Return valid, deduplicated lines, leaving dates as strings.

    The `within` columns are added to the deduplication key. Other extra columns are dropped.
    """
    projected = with_snake_case_names(lines, settings).select(*LINE_COLUMNS, *within)
    return drop_duplicates(projected.filter(is_valid(settings)), settings, within)


def clean(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return valid, deduplicated lines with parsed dates, for all dates, countries and types."""
    return with_parsed_date(deduplicate_valid_lines(lines, settings))


def with_class_units(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep routine and bonus lines and add `routine_units`, `bonus_units` and `total_units`."""
    units = to_base_units(settings)
    return lines.filter(is_counted(settings)).withColumns(
        {
            "routine_units": when(is_routine(settings), units).otherwise(0),
            "bonus_units": when(is_bonus(settings), units).otherwise(0),
            "total_units": units,
        }
    )


def get_counted_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return clean routine and bonus lines with their units for all dates, as input to reports."""
    return with_class_units(clean(lines, settings), settings)


def get_lines_in_scope(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the counted lines for the configured date range and country.

    The scope filter runs after deduplication. When duplicates always share a date and country (the
    default), it also runs first so out-of-scope lines skip the more expensive regex checks.
    """
    if settings.duplicates_agree_in(*SLICE):
        lines = with_snake_case_names(lines, settings).filter(in_scope(settings))
    scoped_lines = deduplicate_valid_lines(lines, settings).filter(in_scope(settings))
    return with_class_units(with_parsed_date(scoped_lines), settings)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(column).alias(column) for column in columns]


def total_by_class(
    counted_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum counted lines per load, material and price. Null prices form their own group."""
    base_unit = lit(settings.base_unit).alias("base_unit")
    return counted_lines.groupBy(*TOTALS_KEY).agg(
        base_unit, *sum_columns(*UNIT_MEASURES)
    )


def summarize(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate raw lines into the totals to publish. Lazy, with one scan and two shuffles."""
    totals = total_by_class(get_lines_in_scope(lines, settings), settings)
    return with_bonus_flag(with_calendar(totals))
