"""Validation rules for delivery lines, shared by filters, quarantines and reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat_ws, isnull, lit, when

from haulbook.functions.dates import process_date_between, is_valid_day
from haulbook.functions.lines import (
    all_of,
    has_valid_material,
    has_quantity,
    has_convertible_unit,
    all_not_null,
)
from haulbook.settings import DEFAULTS, Settings

# Aggregation depends on these columns, so the settings cannot make them optional.
_ALWAYS_REQUIRED = ("process_date", "material_id", "quantity")


def build_validation_rules(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Map each error code, in reporting order, to the predicate a valid line must satisfy.

    Predicates never evaluate to null, and a null field fails at most one rule.
    """
    required = dict.fromkeys((*settings.required_columns, *_ALWAYS_REQUIRED))
    return {
        "missing_value": all_not_null(*required),
        "bad_date": isnull("process_date") | is_valid_day(),
        "bad_unit": all_not_null("unit") & has_convertible_unit(settings),
        "bad_quantity": isnull("quantity") | has_quantity(),
        "bad_material": isnull("material_id") | has_valid_material(settings),
    }


def is_valid(settings: Settings = DEFAULTS) -> Column:
    """Return whether a line passes every validation rule. Never null."""
    return all_of(build_validation_rules(settings).values())


def _validation_errors(settings: Settings) -> list[Column]:
    return [
        when(~rule, error) for error, rule in build_validation_rules(settings).items()
    ]


def all_validation_errors(settings: Settings = DEFAULTS) -> Column:
    """Return a line's comma-separated error codes, or an empty string if it is valid."""
    return concat_ws(",", *_validation_errors(settings))


def first_validation_error(settings: Settings = DEFAULTS) -> Column:
    """Return a line's first error code, or null if it is valid."""
    return coalesce(*_validation_errors(settings))


def in_country(settings: Settings = DEFAULTS) -> Column:
    """Return whether a line matches the configured country. Always true if none is set."""
    return col("country") == settings.country if settings.country else lit(True)


def in_scope(settings: Settings = DEFAULTS) -> Column:
    """Return whether a line is in the run's date range and country.

    Expects a valid, unparsed date.
    """
    return process_date_between(settings.start_date, settings.end_date) & in_country(
        settings
    )
