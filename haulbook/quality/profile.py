"""Profile the raw columns to inform validation rules and lookup tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    length,
    lit,
    struct,
    trim,
    when,
)

from haulbook.functions.lines import all_not_null, sum_if
from haulbook.functions.text import ascii_upper
from haulbook.operators.joins import Lookup
from haulbook.sources.tables import read_deliveries, read_table


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    counts = df.groupBy(col(column).alias("value")).count()
    return counts.select(
        lit(column).alias("column_name"), col("value").cast("string"), "count"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each column's null count, exact distinct count, most frequent value and max length.

    Each column is scanned separately, which adds up to one full read of a columnar table. Values
    are cast to string after aggregation, once per distinct value rather than once per row.
    """
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"),
        lit(None).cast("string").alias("value"),
        lit(0).alias("count"),
    )
    counts_per_column = (_value_counts(df, column) for column in df.columns)
    value_counts = reduce(DataFrame.unionByName, counts_per_column, placeholders)

    is_not_null = all_not_null("value")
    count = col("count")
    frequency_sort_key = when(is_not_null, struct(-count, "value"))
    return value_counts.groupBy("column_name").agg(
        F.sum(count).alias("row_count"),
        sum_if(~is_not_null, count).alias("null_count"),
        F.count("value").alias("distinct_values"),
        F.min(frequency_sort_key)["value"].alias("top_value"),
        F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
        F.max(length("value")).alias("max_length"),
    )


def find_unknown_codes(
    lines: DataFrame, lookup_table: DataFrame, column: str
) -> DataFrame:
    """Find codes missing from a lookup table and suggest matches by trimming and uppercasing."""
    known_codes = Lookup(
        lookup_table.select(col(column).alias("code")).distinct(), ["code"]
    )
    observed_codes = lines.select(col(column).alias("code"), "route_id").filter(
        all_not_null("code")
    )
    unmatched_codes = (
        known_codes.join(observed_codes, "anti")
        .groupBy("code")
        .agg(
            F.count("*").alias("row_count"), count_distinct("route_id").alias("routes")
        )
    )
    suggestions = known_codes.rows.toDF("suggested_code")
    matches_normalized_code = ascii_upper(trim("code")) == col("suggested_code")
    codes_with_suggestions = unmatched_codes.join(
        suggestions, matches_normalized_code, "left"
    )
    return codes_with_suggestions.select(lit(column).alias("column_name"), "*")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw deliveries."""
    return profile_columns(read_deliveries(spark, data_dir))


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units and delivery types that are missing from the lookup tables."""
    lines = read_deliveries(spark, data_dir)
    unit_factors = read_table(spark, data_dir, "unit_factors")
    delivery_classes = read_table(spark, data_dir, "delivery_classes")
    unknown_units = find_unknown_codes(lines, unit_factors, "unit")
    return unknown_units.unionByName(
        find_unknown_codes(lines, delivery_classes, "delivery_type")
    )
