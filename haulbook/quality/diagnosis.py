"""Classify mismatches between published slices and their source to help fix loader bugs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnull, lit, when, zeroifnull

from haulbook.functions.lines import all_of, row_hash, sum_if
from haulbook.operators.totals import summarize, sum_columns
from haulbook.quality.reconciliation import published_in_scope
from haulbook.schema import SLICE, TOTALS_KEY
from haulbook.settings import ALL_DATES, Settings
from haulbook.sources.tables import read_table
from haulbook.sources.workspace import materialize

_SIDES = ("stored", "source")
_AMOUNTS = ("rows", "bonus", "units")


def _align_stored_and_source(
    published_totals: DataFrame, expected_totals: DataFrame
) -> DataFrame:
    """Sum the stored and source `rows`, `bonus` and `units` per load, material and price."""
    columns = [*TOTALS_KEY, lit(1), "bonus_units", "total_units"]
    combined_totals = published_totals.select(*columns, lit("stored")).union(
        expected_totals.select(*columns, lit("source"))
    )
    sums_by_side = (
        zeroifnull(sum_if(col("side") == side, amount)).alias(f"{side}_{amount}")
        for side in _SIDES
        for amount in _AMOUNTS
    )
    return (
        combined_totals.toDF(*TOTALS_KEY, *_AMOUNTS, "side")
        .groupBy(*TOTALS_KEY)
        .agg(*sums_by_side)
    )


def _amounts_match(*amounts: str, times: int = 1) -> Column:
    """Build an aggregate checking that stored equals `times` * source for all given amounts."""
    return bool_and(
        all_of(col(f"stored_{a}") == times * col(f"source_{a}") for a in amounts)
    )


def _content(side: str) -> Column:
    """Build an aggregate checksum of one side's rows, independent of row order and slice key."""
    columns = [*TOTALS_KEY[len(SLICE) :], *(f"{side}_{amount}" for amount in _AMOUNTS)]
    hashes = when(col(f"{side}_rows") > 0, row_hash(columns).cast("decimal(28,0)"))
    return F.sum(hashes).alias(f"{side}_content")


def diagnose(
    published_totals: DataFrame, lines: DataFrame, settings: Settings = ALL_DATES
) -> DataFrame:
    """Return each slice that differs from its recomputed totals, with the first matching `fault`.

    - misdated: the rows exactly match the source rows of another day, given in `belongs_to`.
    - unpublished: only the source has rows.
    - stale: only the target has rows.
    - loaded_twice: every row appears twice.
    - wrong_classes: all totals match, but the split between routine and bonus does not.
    - wrong_units: the row counts match but the units do not, e.g. due to a wrong case size.
    - wrong_prices: the slice's total units match but the keys differ, usually in price.
    - incomplete: the target has too few units, e.g. due to late-arriving lines.
    - other: none of the above.
    """
    stored_units, source_units = (F.sum(f"{side}_units") for side in _SIDES)
    fault = (
        when(_amounts_match(*_AMOUNTS), None)
        .when(F.sum("stored_rows") == 0, "unpublished")
        .when(F.sum("source_rows") == 0, "stale")
        .when(_amounts_match(*_AMOUNTS, times=2), "loaded_twice")
        .when(_amounts_match("rows", "units"), "wrong_classes")
        .when(_amounts_match("rows"), "wrong_units")
        .when(stored_units == source_units, "wrong_prices")
        .when(stored_units < source_units, "incomplete")
        .otherwise("other")
    )
    faulty_slices = materialize(
        _align_stored_and_source(
            published_totals.filter(published_in_scope(settings)),
            summarize(lines, settings),
        )
        .groupBy(*SLICE)
        .agg(
            fault.alias("fault"),
            *sum_columns("stored_units", "source_units"),
            *map(_content, _SIDES),
        )
        .filter(col("fault").isNotNull())
    )
    source_dates = faulty_slices.groupBy(
        "country", col("source_content").alias("stored_content")
    ).agg(F.min("process_date").alias("belongs_to"))
    return faulty_slices.join(
        source_dates, ["country", "stored_content"], "left"
    ).select(
        *SLICE,
        when(isnull("belongs_to"), col("fault")).otherwise("misdated").alias("fault"),
        "belongs_to",
        "stored_units",
        "source_units",
    )


def slice_faults(
    spark: SparkSession, data_dir: str, settings: Settings = ALL_DATES
) -> DataFrame:
    """Diagnose the faulty slices published by the pilot loader."""
    published_totals = read_table(spark, data_dir, "pilot_totals")
    return diagnose(
        published_totals, read_table(spark, data_dir, "pilot_deliveries"), settings
    )
