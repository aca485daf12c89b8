"""Preview queued run requests or publish them in a single batch.

Requests can overlap, so they are never run individually. Lines are aggregated by slice first,
and each request is joined only to the slices in the months it covers.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    nullif,
    sequence,
    when,
    zeroifnull,
)

from haulbook.functions.dates import month_number, parse_day
from haulbook.functions.text import full_match
from haulbook.operators.joins import join_lookup
from haulbook.operators.totals import get_lines_in_scope, summarize, sum_columns
from haulbook.plans.job import validate_and_write
from haulbook.plans.previews import slice_manifest
from haulbook.schema import SLICE
from haulbook.settings import DATE_ARGUMENT_PATTERN, DEFAULTS, Settings
from haulbook.sources.slices import SliceTable, new_target
from haulbook.sources.tables import read_deliveries, read_table
from haulbook.sources.workspace import cached


def _null_if_empty(column: str) -> Column:
    return nullif(col(column), lit(""))


def _parse_date_bound(column: str, default: date) -> Column:
    digits = when(
        full_match(column, DATE_ARGUMENT_PATTERN), F.replace(column, lit("-"))
    )
    return when(_null_if_empty(column).isNull(), lit(default)).otherwise(
        parse_day(digits)
    )


def _is_accepted() -> Column:
    return col("status") == "ok"


def resolve_requests(requests: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fill empty request arguments from the settings and add a `status` column.

    DataFrame equivalent of `Settings.override`: a request is rejected if that method would raise.
    """
    resolved_requests = requests.select(
        "request_id",
        _parse_date_bound("start_date", settings.start_date).alias("start_date"),
        _parse_date_bound("end_date", settings.end_date).alias("end_date"),
        coalesce(_null_if_empty("country"), lit(settings.country)).alias(
            "only_country"
        ),
    )
    is_valid_range = col("start_date") <= col("end_date")
    return resolved_requests.withColumn(
        "status", when(is_valid_range, "ok").otherwise("refused")
    )


def _spanning_settings(accepted_requests: DataFrame, settings: Settings) -> Settings:
    """Return the settings for a single run that covers all accepted requests."""
    min_date, max_date = accepted_requests.agg(
        F.min("start_date"), F.max("end_date")
    ).first()
    return replace(settings, country="").override(
        start_date=min_date, end_date=max_date
    )


def _join_covered_slices(accepted_requests: DataFrame, slices: DataFrame) -> DataFrame:
    """Join each request to the slices that match its date range and country filter."""
    months = sequence(month_number("start_date"), month_number("end_date"))
    return (
        accepted_requests.withColumn("month", explode(months))
        .join(slices.withColumn("month", month_number()), "month")
        .filter(col("process_date").between(col("start_date"), col("end_date")))
        .filter((col("only_country") == "") | (col("only_country") == col("country")))
    )


def preview_requests(
    requests: DataFrame, lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the slice count and units each request would publish, or nulls if it is rejected."""
    resolved_requests = resolve_requests(requests, settings)
    accepted_requests = resolved_requests.filter(_is_accepted())
    unit_columns = ("routine_units", "bonus_units")
    slice_totals = (
        get_lines_in_scope(lines, _spanning_settings(accepted_requests, settings))
        .groupBy(*SLICE)
        .agg(*sum_columns(*unit_columns))
    )
    request_totals = (
        _join_covered_slices(accepted_requests, slice_totals)
        .groupBy("request_id")
        .agg(count("*").alias("slices"), *sum_columns(*unit_columns))
    )
    measures = [
        when(_is_accepted(), zeroifnull(m)).alias(m) for m in ("slices", *unit_columns)
    ]
    return resolved_requests.join(request_totals, "request_id", "left").select(
        "request_id", "status", *measures
    )


def publish_requests(
    requests: DataFrame,
    lines: DataFrame,
    target: SliceTable,
    settings: Settings = DEFAULTS,
) -> int:
    """Publish each slice covered by an accepted request once; return the number of rows written.

    The result is equivalent to running each request separately.
    """
    settings.require_independent_slices()
    accepted_requests = resolve_requests(requests, settings).filter(_is_accepted())
    with cached(
        summarize(lines, _spanning_settings(accepted_requests, settings))
    ) as totals:
        requested_slices = (
            _join_covered_slices(accepted_requests, totals.select(*SLICE).distinct())
            .select(*SLICE)
            .distinct()
        )
        return validate_and_write(
            join_lookup(totals, requested_slices, SLICE, "semi"), target
        )


def run_requests_preview(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve and validate queued run requests, and preview the output of the accepted ones."""
    requests = read_table(spark, data_dir, "run_requests")
    return preview_requests(requests, read_deliveries(spark, data_dir), settings)


def run_requests_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run all accepted requests in one scan and one write, and return the slice manifest."""
    target = new_target(spark)
    requests = read_table(spark, data_dir, "run_requests")
    publish_requests(requests, read_deliveries(spark, data_dir), target, settings)
    return slice_manifest(target.read())
