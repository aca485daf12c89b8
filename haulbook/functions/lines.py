"""Column expressions to validate, classify and value delivery lines according to the settings."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, substring, when, xxhash64

from haulbook.functions.text import as_column, full_match
from haulbook.settings import DEFAULTS, Settings


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check whether all of the columns are non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def map_lookup(key: Column | str, mapping: Mapping[object, object]) -> Column:
    """Return the literal or column that `mapping` holds for the key, or null if there is none."""
    key = as_column(key)
    return coalesce(
        *(when(key == map_key, value) for map_key, value in mapping.items())
    )


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum `amount` over the rows that match the condition, returning 0 if none match."""
    return F.sum(when(condition, as_column(amount)).otherwise(0))


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a 64-bit hash of the columns that is sensitive to which of them are null."""
    hash_inputs = [expr for column in columns for expr in (isnull(column), col(column))]
    return xxhash64(lit(seed), *hash_inputs)


def has_valid_material(settings: Settings = DEFAULTS) -> Column:
    """Check whether the material id matches the configured pattern."""
    return full_match("material_id", settings.material_pattern)


def has_convertible_unit(settings: Settings = DEFAULTS) -> Column:
    """Check whether the unit has a conversion factor."""
    return col("unit").isin(list(settings.unit_factors))


def has_quantity() -> Column:
    """Check whether the quantity is positive."""
    return col("quantity") > 0


def is_routine(settings: Settings = DEFAULTS) -> Column:
    """Check whether the line is a routine delivery (a sale)."""
    return col("delivery_type").isin(list(settings.routine_types))


def is_bonus(settings: Settings = DEFAULTS) -> Column:
    """Check whether the line is a bonus delivery (free of charge)."""
    return col("delivery_type").isin(list(settings.bonus_types))


def is_counted(settings: Settings = DEFAULTS) -> Column:
    """Check whether the line's delivery type is included in the totals."""
    return col("delivery_type").isin(list(settings.counted_types))


def to_base_units(settings: Settings = DEFAULTS) -> Column:
    """Convert the quantity to base units as a bigint, or null if the unit has no factor."""
    return col("quantity").cast("bigint") * map_lookup("unit", settings.unit_factors)


def material_family() -> Column:
    """Extract the product family, the first two letters of the material id."""
    return substring("material_id", 1, 2)


def monetary_value(units: Column | str, price: Column | str) -> Column:
    """Multiply base units by price exactly. Summing the result gives a decimal(38,2)."""
    return as_column(units).cast("decimal(20,0)") * as_column(price)
