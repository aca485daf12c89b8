"""Column expressions to validate, parse and group business dates given as yyyyMMdd strings."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, replace, substring, when

from haulbook.functions.text import as_column, full_match

# Validate dates with a regex. A failed cast throws an exception inside the JVM, which is far
# slower than a failed match, and a single invalid date may appear in a large share of the rows.
_MONTH_DAY_PATTERN = (
    "(?:0[1-9]|1[0-2])(?:0[1-9]|1[0-9]|2[0-8])"
    "|(?:0[13-9]|1[0-2])(?:29|30)"
    "|(?:0[13578]|1[02])31"
)
_MULTIPLE_OF_FOUR_PATTERN = "(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = (
    f"[0-9][0-9]{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00"
)
DAY_PATTERN = f"(?!0000)[0-9]{{4}}(?:{_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})0229"


def to_day(column: Column | str = "process_date") -> Column:
    """Convert a string already validated by `is_valid_day` to a date.

    Reformats it as ISO first, since Spark casts ISO several times faster than it parses by pattern.
    """
    year, month, day = (substring(column, *span) for span in ((1, 4), (5, 2), (7, 2)))
    return concat_ws("-", year, month, day).try_cast("date")


def is_valid_day(column: Column | str = "process_date") -> Column:
    """Check whether a string is exactly eight ASCII digits forming a valid calendar date."""
    return full_match(column, DAY_PATTERN)


def parse_day(column: Column | str = "process_date") -> Column:
    """Parse a yyyyMMdd string as a date, returning null if it is invalid."""
    return when(is_valid_day(column), to_day(column))


def format_day(column: Column | str = "process_date") -> Column:
    """Format a date column as a yyyyMMdd string."""
    return replace(as_column(column).cast("string"), lit("-"))


def format_python_date(day: date) -> str:
    """Format a Python date as a yyyyMMdd string."""
    return day.isoformat().replace("-", "")


def process_date_between(start: date, end: date) -> Column:
    """Check whether the unparsed `process_date` is within an inclusive range.

    Valid yyyyMMdd strings sort chronologically, and comparing strings allows predicate pushdown.
    """
    return col("process_date").between(
        format_python_date(start), format_python_date(end)
    )


def year_and_month(column: Column | str = "process_date") -> dict[str, Column]:
    """Derive the `process_year` and `process_month` columns from a date."""
    return {"process_year": F.year(column), "process_month": F.month(column)}


def month_number(column: Column | str = "process_date") -> Column:
    """Return the number of months since year zero, so consecutive months differ by one."""
    return F.year(column) * 12 + F.month(column) - 1


def epoch_micros(column: Column | str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch microseconds, regardless of the session time zone."""
    seconds = (as_column(column) - expr("TIMESTAMP_NTZ '1970-01-01'")).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")
