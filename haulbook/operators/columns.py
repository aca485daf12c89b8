"""Narrow (shuffle-free) transformations for column names, dates, units and derived columns."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from haulbook.functions.dates import is_valid_day, to_day, year_and_month
from haulbook.functions.lines import to_base_units
from haulbook.functions.text import snake_case_name
from haulbook.settings import DEFAULTS, Settings


def quoted(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with `existing_names`, ignoring case."""
    name, existing_names = f"_{base_name}", {
        existing.lower() for existing in existing_names
    }
    while name in existing_names:
        name += "_"
    return name


def _with_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise ValueError(f"several columns would be named {duplicates}")
    return df.toDF(*names)


def with_snake_case_names(df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert column names to snake_case and resolve aliases. Raises ValueError on a collision."""
    names = map(snake_case_name, df.columns)
    return _with_names(df, [settings.input_aliases.get(name, name) for name in names])


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously. Raises ValueError on an unknown column or a collision."""
    if unknown := sorted(set(new_names) - set(df.columns)):
        raise ValueError(f"there are no columns named {unknown}")
    return _with_names(df, [new_names.get(name, name) for name in df.columns])


def with_parsed_date(lines: DataFrame) -> DataFrame:
    """Parse an already validated `process_date` as a date."""
    return lines.withColumn("process_date", to_day())


def filter_valid_dates(lines: DataFrame) -> DataFrame:
    """Keep lines with a valid `process_date` and parse it as a date."""
    return with_parsed_date(lines.filter(is_valid_day()))


def with_calendar(df: DataFrame) -> DataFrame:
    """Add `process_year` and `process_month`."""
    return df.withColumns(year_and_month())


def with_bonus_flag(totals: DataFrame) -> DataFrame:
    """Add `has_bonus`, which is null where `bonus_units` is null."""
    return totals.withColumn("has_bonus", col("bonus_units") > 0)


def with_base_quantity(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Convert quantities to the base unit, preserving the original quantity and unit."""
    converted = lines.withColumns(
        {"base_quantity": to_base_units(settings), "base_unit": lit(settings.base_unit)}
    )
    return rename_columns(
        converted, {"quantity": "original_quantity", "unit": "original_unit"}
    )
