"""Test column expressions against Python's datetime and csv modules.

All malformed inputs in this module are synthetic.
"""

import csv
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, transform
from pyspark.sql.types import IntegerType

from haulbook.functions.dates import epoch_micros, format_day, is_valid_day, parse_day
from haulbook.functions.text import split_csv_fields, parse_field, snake_case, unquote
from haulbook.operators.columns import rename_columns, with_snake_case_names
from haulbook.schema import PRICE


def evaluate(spark, expression, values) -> list:
    df = spark.createDataFrame(pa.table({"text": pa.array(list(values), pa.string())}))
    return df.select(expression).toArrow().column(0).to_pylist()


def calendar_day(text: str) -> date | None:
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def test_date_functions_match_python_datetime(spark):
    texts = [f"{year:04}0229" for year in range(10_000)]
    texts += [
        f"{year:04}{month:02}{day:02}"
        for year in (0, 1, 1582, 1900, 2024, 2025, 9999)
        for month in range(14)
        for day in range(33)
    ]
    expected_dates = [calendar_day(text) for text in texts]

    assert evaluate(spark, is_valid_day("text"), texts) == [
        day is not None for day in expected_dates
    ]
    assert evaluate(spark, parse_day("text"), texts) == expected_dates
    formatted = evaluate(spark, format_day(parse_day("text")), texts)
    assert formatted == [day and text for day, text in zip(expected_dates, texts)]


def test_malformed_dates_parse_to_null(spark):
    texts = [
        None,
        "",
        "abc",
        "2025-01-14",
        "2025011",
        "20250114 ",
        "20250114\n",
        "٢٠٢٥٠١١٤",
    ]
    assert evaluate(spark, parse_day("text"), texts) == [None] * len(texts)


def test_epoch_micros_ignores_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    micros = evaluate(
        spark, epoch_micros(col("text").cast("timestamp_ntz")), map(str, timestamps)
    )
    assert micros == [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in timestamps
    ]


def test_field_splitting_matches_csv_reader(spark):
    lines = ["a", "a,,b,", '"a,b",c', '"","x ""y"", z", w ', ",", 'ñ,"😀,"']
    fields = evaluate(spark, transform(split_csv_fields("text"), unquote), lines)
    assert fields == list(csv.reader(lines))


def test_numbers_are_parsed_strictly(spark):
    integers = {"+5": 5, "007": 7, "-2147483648": -(2**31)}
    integers |= dict.fromkeys(["", " 5", "3.0", "x", "2147483648"])
    prices = {
        "10.005": Decimal("10.01"),
        "-10.005": Decimal("-10.01"),
        "1e2": Decimal(100),
    }
    prices |= dict.fromkeys(["$4.10", "4.10 ", "NaN", "99999999.995"])
    for data_type, expected in ((IntegerType(), integers), (PRICE, prices)):
        parsed = evaluate(spark, parse_field(col("text"), data_type), expected)
        assert parsed == list(expected.values())


def test_header_and_column_names_are_normalized_consistently(spark):
    names = {
        "  X Y ": "x_y",
        "p/q": "p_q",
        "Unit-Price\t": "unit_price",
        "País No.": "país_no.",
    }
    df = spark.range(1).select(*(lit(1).alias(name) for name in names))
    assert with_snake_case_names(df).columns == list(names.values())
    assert evaluate(spark, snake_case("text"), names) == list(names.values())


def test_renaming_supports_swaps_and_rejects_collisions_and_missing_columns(spark):
    df = spark.range(1).select(lit(1).alias("A b"), lit(2).alias("a-B"))
    assert rename_columns(df, {"A b": "a-B", "a-B": "A b"}).columns == ["a-B", "A b"]
    with pytest.raises(ValueError, match="a_b"):
        with_snake_case_names(df)
    with pytest.raises(ValueError, match="absent"):
        rename_columns(df, {"absent": "x"})
