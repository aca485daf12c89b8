"""String helpers for full regex matches, CSV fields, strict number parsing and column names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
    when,
)
from pyspark.sql.types import DataType, DecimalType, IntegerType

# Characters that separate the words of a column name.
WORD_SEPARATORS = " -/"
# Matches one CSV field: either quoted segments or a run of non-comma characters.
CSV_FIELD = r'(?:"[^"]*+")++|[^,]*+'

_NUMBER_PATTERNS = {
    IntegerType: r"[+-]?[0-9]++",
    DecimalType: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
}


def as_column(column: Column | str) -> Column:
    """Return a Column given either a Column or a column name."""
    return col(column) if isinstance(column, str) else column


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this rejects a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only, so non-ASCII letters cannot turn into a valid code."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return trim(text) == ""


def snake_case(name: Column | str) -> Column:
    """Lowercase a header name, trim whitespace and replace word separators with underscores."""
    stripped = regexp_replace(lower(name), r"(?U)\A\s+|\s+\z", "")
    return translate(stripped, WORD_SEPARATORS, "_" * len(WORD_SEPARATORS))


def snake_case_name(name: str) -> str:
    """Apply the `snake_case` normalisation to a column name given as a Python string."""
    return name.strip().lower().translate(dict.fromkeys(map(ord, WORD_SEPARATORS), "_"))


def split_csv_fields(line: Column | str) -> Column:
    """Split a line on commas outside double quotes. The fields keep their quotes."""
    line = as_column(line)
    field_pattern = lit(f"({CSV_FIELD}),")
    quote_aware_fields = regexp_extract_all(concat(line, lit(",")), field_pattern)
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    content = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, content).otherwise(field)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to `data_type`. Empty strings and padded or overflowing numbers become null."""
    pattern = _NUMBER_PATTERNS.get(type(data_type))
    is_well_formed = full_match(text, pattern) if pattern else text != ""
    return when(is_well_formed, text.try_cast(data_type))
