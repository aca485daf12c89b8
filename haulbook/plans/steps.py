"""Individual pipeline steps, for inspecting one rule or transformation in isolation."""

from pyspark.sql import DataFrame, SparkSession

from haulbook.functions.dates import format_day, parse_day
from haulbook.functions.lines import (
    has_valid_material,
    has_quantity,
    has_convertible_unit,
    is_counted,
)
from haulbook.operators.columns import (
    filter_valid_dates,
    with_bonus_flag,
    with_calendar,
    rename_columns,
)
from haulbook.operators.rules import in_country, in_scope, build_validation_rules
from haulbook.operators.totals import summarize
from haulbook.schema import SPANISH_NAMES
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries, read_table


def drop_nulls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw lines that have a value in every required column."""
    return read_deliveries(spark, data_dir).filter(
        build_validation_rules(settings)["missing_value"]
    )


def allowed_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw lines whose unit can be converted to the base unit."""
    return read_deliveries(spark, data_dir).filter(has_convertible_unit(settings))


def positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a positive quantity."""
    return read_deliveries(spark, data_dir).filter(has_quantity())


def material_format(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw lines whose material ID is two uppercase letters followed by six digits."""
    return read_deliveries(spark, data_dir).filter(has_valid_material(settings))


def classified_types(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw lines with a routine or bonus delivery type."""
    return read_deliveries(spark, data_dir).filter(is_counted(settings))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines with a `parsed_date` column, which is null for invalid dates."""
    return read_deliveries(spark, data_dir).withColumn("parsed_date", parse_day())


def date_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return raw lines with a valid date within the run's date range (inclusive)."""
    return filter_valid_dates(
        read_deliveries(spark, data_dir).filter(in_scope(settings))
    )


def country_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw lines for country GT. The match is case- and whitespace-sensitive."""
    return read_deliveries(spark, data_dir).filter(in_country(Settings(country="GT")))


def country_filter_empty(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter raw lines by the country setting. An empty value (the default) keeps all lines."""
    return read_deliveries(spark, data_dir).filter(in_country(settings))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored totals with the year and month columns that the legacy loader omitted."""
    return with_calendar(read_table(spark, data_dir, "stored_totals"))


def bonus_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored totals with the bonus flag that the legacy loader omitted."""
    return with_bonus_flag(read_table(spark, data_dir, "stored_totals"))


def day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored totals with the `day` partition value of each row."""
    return read_table(spark, data_dir, "stored_totals").withColumn("day", format_day())


def publish_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a run's totals with columns renamed for Spanish-language consumers."""
    return rename_columns(
        summarize(read_deliveries(spark, data_dir), settings), SPANISH_NAMES
    )
