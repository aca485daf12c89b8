"""Test delivery line filtering, deduplication and aggregation against hand-computed results."""

import re
from datetime import date
from decimal import Decimal

import pytest

from haulbook import Settings, SettingsError, clean, summarize
from haulbook.functions.dates import format_day
from haulbook.quality.reconciliation import reconcile
from haulbook.quality.rejects import count_lines_by_stage, quarantine
from haulbook.schema import LINE_COLUMNS, UNIT_MEASURES
from haulbook.sources.tables import read_deliveries
from tests.support import (
    assert_same_rows,
    make_df,
    line,
    get_physical_plan,
    records,
    collect_sorted_rows,
)


def test_computes_totals_for_small_load(spark):
    lines = [
        line(quantity=2, unit="CS"),
        line(quantity=3, delivery_type="ZVE1"),
        line(quantity=1, delivery_type="Z04"),
        line(quantity=9, delivery_type="COBR"),
        line(quantity=9, delivery_type=None),
    ]
    assert records(summarize(make_df(spark, lines))) == [
        {
            "country": "GT",
            "process_date": date(2025, 1, 14),
            "transport_id": 1,
            "route_id": 10,
            "material_id": "AA000001",
            "unit_price": Decimal("2.50"),
            "base_unit": "ST",
            "routine_units": 43,
            "bonus_units": 1,
            "total_units": 44,
            "process_year": 2025,
            "process_month": 1,
            "has_bonus": True,
        }
    ]


def test_null_prices_form_one_group_and_units_can_exceed_int32(spark):
    lines = [
        line(unit_price=None, quantity=200_000_000, unit="CS"),
        line(unit_price=None),
    ]
    totals = summarize(make_df(spark, lines))
    assert collect_sorted_rows(totals, "unit_price", "total_units") == [
        (None, 4_000_000_005)
    ]


def test_deduplication_prefers_case_unit_then_lowest_price_nulls_last(spark):
    duplicates = {
        1: [("ST", 1), ("CS", 9), ("CS", 8), ("CS", None)],
        2: [("ST", 1), ("CS", None)],
        3: [("ST", None), ("ST", -1)],
    }
    lines = [
        line(quantity=q, unit=u, unit_price=p)
        for q in duplicates
        for u, p in duplicates[q]
    ]
    deduplicated = collect_sorted_rows(
        clean(make_df(spark, lines)), "quantity", "unit", "unit_price"
    )
    assert deduplicated == [(1, "CS", 8), (2, "CS", None), (3, "ST", -1)]


def test_date_range_is_inclusive_and_country_filter_is_exact(spark):
    lines = [line(process_date=f"202501{day}") for day in (13, 14, 15, 16)]
    lines += [line(country=country) for country in ("gt", "GT ", "SV")]
    settings = Settings(start_date="2025-01-14", end_date="20250115", country="GT")
    assert collect_sorted_rows(
        summarize(make_df(spark, lines), settings), "country", "process_date"
    ) == [
        ("GT", date(2025, 1, 14)),
        ("GT", date(2025, 1, 15)),
    ]


def test_deduplicates_before_date_filter_when_key_excludes_date(spark):
    lines = make_df(spark, [line(process_date="20241231", unit="CS"), line()])
    assert summarize(
        lines, Settings(duplicate_key=["route_id", "material_id"])
    ).isEmpty()


def test_units_delivery_types_and_material_pattern_are_configurable(spark):
    settings = Settings(
        base_unit="EA",
        unit_factors={"EA": 1, "BX": 6, "PL": 600},
        routine_types=["SALE"],
        bonus_types=["GIFT"],
        material_pattern="[0-9]+|X",
        required_columns=["country"],
    )
    sale = {"delivery_type": "SALE", "material_id": "7", "route_id": None}
    lines = [
        line(**sale, quantity=1, unit="PL"),
        line(**sale, quantity=1, unit="BX"),
        line(**sale | {"delivery_type": "GIFT"}, unit="EA"),
        line(**sale | {"material_id": "7X"}, unit="EA"),
        line(),
    ]
    totals = summarize(make_df(spark, lines), settings)
    assert collect_sorted_rows(totals, "route_id", "base_unit", *UNIT_MEASURES) == [
        (None, "EA", 6, 5, 11)
    ]


def test_input_column_names_are_normalized(spark):
    lines = make_df(spark, [line()])
    renamed_df = lines.toDF(*(name.replace("_", " ").title() for name in LINE_COLUMNS))
    assert_same_rows(summarize(renamed_df), summarize(lines))


def test_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = clean(read_deliveries(spark, awkward_dir))
    assert_same_rows(
        clean(cleaned_df.withColumn("process_date", format_day())), cleaned_df
    )


def test_duplicates_row_order_and_ansi_mode_do_not_change_totals(spark, awkward_dir):
    non_ansi_spark = spark.newSession()
    non_ansi_spark.conf.set("spark.sql.ansi.enabled", "false")
    lines = read_deliveries(non_ansi_spark, awkward_dir)
    shuffled_df = lines.union(lines).repartition(5)
    assert_same_rows(
        summarize(shuffled_df), summarize(read_deliveries(spark, awkward_dir))
    )


def test_plan_has_one_scan_with_filter_pushdown_and_two_shuffles(spark, data_dir):
    plan = get_physical_plan(
        summarize(read_deliveries(spark, data_dir), Settings(country="SV"))
    )
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    [pushed_filters] = re.findall(r"PushedFilters: .*", plan)

    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        operators.count("Sort"),
    ) == (1, 2, 0)
    assert "EqualTo(country,SV)" in pushed_filters
    assert "GreaterThanOrEqual(process_date,20250101)" in pushed_filters
    assert "In(delivery_type" in pushed_filters


def test_union_of_accepted_and_rejected_lines_equals_input(
    spark, awkward_dir, tmp_path
):
    lines = read_deliveries(spark, awkward_dir)
    accepted_df, rejected_df = quarantine(lines, str(tmp_path / "screened"))
    assert_same_rows(accepted_df.union(rejected_df.drop("reasons")), lines)


@pytest.mark.parametrize(
    ("settings", "duplicates"),
    [
        (Settings(), 2),
        (Settings(duplicate_key=()), 1),
        (Settings(drop_duplicates=False), 0),
    ],
)
def test_stage_counts_respect_deduplication_settings(spark, settings, duplicates):
    stage_counts = count_lines_by_stage(
        make_df(spark, [line(), line(), line(unit="CS")]), settings
    )
    assert collect_sorted_rows(stage_counts, "duplicate", "counted") == [
        (duplicates, 3 - duplicates)
    ]


def test_stage_counts_reject_duplicate_key_that_makes_stages_ambiguous(spark):
    with pytest.raises(SettingsError):
        count_lines_by_stage(
            make_df(spark, [line()]), Settings(duplicate_key=["route_id"])
        )


def test_reconciliation_distinguishes_all_four_statuses(spark):
    previous_df = make_df(
        spark, [line(country=country) for country in ("BZ", "GT", "SV")]
    )
    current_df = make_df(
        spark, [line(country="EC"), line(country="GT"), line(country="SV", quantity=7)]
    )
    assert collect_sorted_rows(
        reconcile(summarize(previous_df), current_df),
        "country",
        "status",
        "unit_change",
    ) == [
        ("BZ", "stale", -5),
        ("EC", "unpublished", 5),
        ("GT", "current", 0),
        ("SV", "outdated", 2),
    ]
