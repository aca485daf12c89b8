"""File-level CSV checks that run before loading. No file is ever collected into a single task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, size, when, xxhash64
from pyspark.sql.types import NumericType

from haulbook.functions.lines import map_lookup, all_not_null, sum_if
from haulbook.functions.text import split_csv_fields, is_blank, parse_field, unquote
from haulbook.operators.joins import Lookup, join_lookup
from haulbook.quality.headers import header_names
from haulbook.schema import LINE_COLUMNS, LINE_SCHEMA
from haulbook.sources.line_archive import content_lines, header_lines
from haulbook.sources.tables import read_table
from haulbook.sources.workspace import materialize

_DIGESTS = ("digest_0", "digest_1", "digest_2")


def audit_files(archive: DataFrame) -> DataFrame:
    """Check each file's header and count its data, blank, short, long and repeated header lines."""
    headers = Lookup(header_lines(archive), ["file_name"])
    is_content = col("line_no") > 1
    is_data = is_content & ~is_blank("line_text")
    line_counts = (
        headers.join(archive, "left")
        .withColumn("fields", size(split_csv_fields("line_text")))
        .groupBy("file_name", "header")
        .agg(
            count_if(is_content & is_blank("line_text")).alias("blank_lines"),
            count_if(is_data).alias("data_lines"),
            count_if(is_data & (col("fields") < len(LINE_COLUMNS))).alias(
                "short_lines"
            ),
            count_if(is_data & (col("fields") > len(LINE_COLUMNS))).alias("long_lines"),
            count_if(is_data & (col("line_text") == col("header"))).alias(
                "header_repeats"
            ),
        )
    )
    matches_schema = header_names().eqNullSafe(lit(list(LINE_COLUMNS)))
    return line_counts.withColumn("header", matches_schema).withColumnRenamed(
        "header", "header_ok"
    )


def find_unparsed_values(archive: DataFrame) -> DataFrame:
    """Count the non-empty values that parse to null, per file and numeric column.

    After loading, these are indistinguishable from missing values, and an unparseable price does
    not cause its line to be rejected. `example` is the first unparseable value in byte order.
    """
    numeric_types = {
        f.name: f.dataType for f in LINE_SCHEMA if isinstance(f.dataType, NumericType)
    }
    raw_columns = [
        unquote(get("fields", LINE_COLUMNS.index(name))).alias(name)
        for name in numeric_types
    ]
    raw_value = col("content")
    is_unparseable = {
        name: parse_field(raw_value, data_type).isNull()
        for name, data_type in numeric_types.items()
    }
    unparseable_value = when(
        map_lookup("column_name", is_unparseable), raw_value
    ).alias("lost_value")
    return (
        content_lines(archive)
        .select("file_name", split_csv_fields("line_text").alias("fields"))
        .select("file_name", *raw_columns)
        .unpivot("file_name", list(numeric_types), "column_name", "content")
        .filter(raw_value != "")
        .groupBy("file_name", "column_name", unparseable_value)
        .count()
        .groupBy("file_name", "column_name")
        .agg(
            F.sum("count").alias("sent_values"),
            sum_if(all_not_null("lost_value"), "count").alias("lost_values"),
            F.min("lost_value").alias("example"),
        )
        .filter(col("lost_values") > 0)
    )


def find_copies(archive: DataFrame) -> DataFrame:
    """Find duplicate files: those with the same multiset of lines, ignoring order and headers.

    Each file is fingerprinted by its line count and three independent sums of 64-bit line hashes.
    Sums are order-independent and support partial aggregation. An accidental fingerprint
    collision is less likely than a hardware fault.
    """
    digests = [
        F.sum(xxhash64(lit(name), "line_text").cast("decimal(28,0)")).alias(name)
        for name in _DIGESTS
    ]
    fingerprints = materialize(
        content_lines(archive)
        .groupBy("file_name")
        .agg(count("*").alias("line_count"), *digests)
    )
    fingerprint_columns = ["line_count", *_DIGESTS]
    duplicate_groups = (
        fingerprints.groupBy(*fingerprint_columns)
        .agg(F.min("file_name").alias("original_file"), count("*").alias("file_count"))
        .filter(col("file_count") > 1)
    )
    return join_lookup(fingerprints, duplicate_groups, fingerprint_columns).select(
        "file_name", "original_file", "file_count", "line_count"
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit depot file structure, as positional reads accept swapped columns and ragged lines."""
    return audit_files(read_table(spark, data_dir, "delivery_csv"))


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numeric values in the depot files that fail to parse and silently become null."""
    return find_unparsed_values(read_table(spark, data_dir, "delivery_csv"))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report depot files that were resent under a different name."""
    return find_copies(read_table(spark, data_dir, "delivery_csv"))
