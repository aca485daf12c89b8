"""Read delivery CSV files, mapping fields to the declared schema by position.

The header line is always skipped. Empty, missing or unparsable fields become null without
affecting the rest of the line. Extra fields are ignored and whitespace is not trimmed.

Spark's CSV parser fails on a line with too many fields, such as in a file with missing line
endings. Lines are therefore read as raw text, and long ones are truncated to the declared fields
before parsing.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    when,
)

from haulbook.functions.text import CSV_FIELD, is_blank
from haulbook.schema import LINE_COLUMNS, LINE_SCHEMA

# Lines never contain a carriage return, so using it as the delimiter reads each line as one field.
# Unlike the text source, the CSV source still skips each file's header and blank lines.
WHOLE_LINE_OPTIONS = {"header": "true", "sep": "\r", "quote": ""}
WHOLE_LINE_SCHEMA = "line_text string"

_MAX_UNTRUNCATED_BYTES = 4096
_DECLARED_FIELDS_PATTERN = rf"\A(?:(?:{CSV_FIELD})[^,]*+,?){{{len(LINE_COLUMNS)}}}"


def typed_fields(column: str = "line_text") -> Column:
    """Return an expression that parses a CSV line into its nine typed columns.

    Uses a generator to block predicate pushdown, which would parse the line again.
    """
    is_long = octet_length(column) > _MAX_UNTRUNCATED_BYTES
    csv_text = when(
        is_long, regexp_extract(column, _DECLARED_FIELDS_PATTERN, 0)
    ).otherwise(col(column))
    return inline(
        array(from_csv(csv_text, LINE_SCHEMA.simpleString(), {"escape": '"'}))
    )


def read_whole_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines under `path` as `file_name` and `line_text`, skipping headers and blanks."""
    reader = spark.read.schema(WHOLE_LINE_SCHEMA).options(**WHOLE_LINE_OPTIONS)
    lines = reader.csv(path, recursiveFileLookup=True)
    return lines.select(col("_metadata.file_path").alias("file_name"), "line_text")


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read the first non-blank line of each file under `path` as `file_name` and `header`."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return (
        lines.filter((col("_metadata.file_block_start") == 0) & ~is_blank("value"))
        .select(
            "_metadata.file_path", "value", monotonically_increasing_id().alias("order")
        )
        .groupBy(col("file_path").alias("file_name"))
        .agg(min_by("value", "order").alias("header"))
    )


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse delivery lines from one CSV file or recursively from a directory."""
    return read_whole_lines(spark, path).select(typed_fields())
