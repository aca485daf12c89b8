"""Edge-case tests for reports, using small inputs and hand-computed expected results."""

from datetime import date
from decimal import Decimal

import pytest

from haulbook import Settings, summarize
from haulbook.models.demand import smooth_demand
from haulbook.operators.invariants import invariant_report
from haulbook.plans.previews import duplicate_key_impact
from haulbook.quality.coverage import find_gaps, find_unusual_volumes
from haulbook.quality.diagnosis import diagnose, slice_faults
from haulbook.quality.materials import suggest_materials
from haulbook.quality.reconciliation import reconcile, reconcile_slices
from haulbook.reports.bonuses import value_bonuses
from haulbook.reports.fleet import pool_routes
from haulbook.reports.prices import explain_value_change, price_periods
from haulbook.reports.routes import track_assortments, visit_gaps
from haulbook.reports.volumes import classify_by_value
from haulbook.schema import SLICE, UNIT_MEASURES
from haulbook.sources.tables import read_table
from tests.support import make_df, line, records, collect_sorted_rows, write_tables


def line_on_date(month_and_day: str, **overrides: object) -> dict:
    return line(process_date=f"2025{month_and_day}", **overrides)


def test_bonus_is_valued_at_max_price_of_latest_priced_day(spark):
    lines = [
        line_on_date("0101", delivery_type="Z04", quantity=7, unit_price=99),
        line_on_date("0102", unit_price=4),
        line_on_date("0102", unit_price=3, quantity=6),
        line_on_date("0102", delivery_type="Z05", quantity=1, unit="CS"),
        line_on_date("0103", unit_price=2),
        line_on_date("0104", unit_price=0),
        line_on_date("0104", delivery_type="Z04", quantity=3),
        line_on_date("0105", unit_price=50),
    ]
    bonus_values_df = value_bonuses(make_df(spark, lines))
    assert collect_sorted_rows(bonus_values_df) == [
        ("GT", "AA000001", 30, 7, 20 * 4 + 3 * 2)
    ]


def test_price_period_spans_date_gaps_and_reverted_price_starts_new_period(spark):
    lines = [
        *[line_on_date("0101", unit_price=1)] * 3,
        line_on_date("0101", unit_price=2),
        line_on_date("0109", unit_price=2),
        *(
            line_on_date("0110", unit_price=price, quantity=n)
            for n, price in enumerate((1, 1, 9))
        ),
        line_on_date("0111", unit_price=2),
    ]
    assert sorted(
        row[2:] for row in collect_sorted_rows(price_periods(make_df(spark, lines)))
    ) == [
        (date(2025, 1, 1), date(2025, 1, 10), 2, None, 2),
        (date(2025, 1, 10), date(2025, 1, 11), 1, 2, 1),
        (date(2025, 1, 11), None, 2, 1, 1),
    ]


def test_abc_class_thresholds_are_inclusive(either_spark):
    lines = [
        line(material_id=f"AA00000{n}", quantity=q)
        for n, q in enumerate((40, 40, 15, 5))
    ]
    classes_df = classify_by_value(make_df(either_spark, lines))
    assert [row[3:] for row in collect_sorted_rows(classes_df)] == [
        (0.4, "A"),
        (0.8, "A"),
        (0.95, "B"),
        (1, "C"),
    ]


def test_route_is_overdue_only_after_exceeding_longest_gap(spark):
    days = {
        1: ["1201", "1211", "1211", "1221"],
        2: ["1209", "1210", "1220"],
        3: ["0101"],
    }
    gaps_df = visit_gaps(
        make_df(spark, [line_on_date(day, route_id=r) for r in days for day in days[r]])
    )
    assert collect_sorted_rows(
        gaps_df, "route_id", "visits", "mean_gap", "longest_gap_start", "overdue"
    ) == [
        (1, 3, 10, date(2025, 12, 1), False),
        (2, 3, 5.5, date(2025, 12, 10), True),
        (3, 1, None, None, False),
    ]


def test_assortments_handle_year_boundary_and_missing_month(spark):
    months = {"202412": "AB", "202501": "BCC", "202503": "AC"}
    lines = [
        line(process_date=f"{m}01", material_id=f"A{x}000001")
        for m in months
        for x in months[m]
    ]
    assert collect_sorted_rows(track_assortments(make_df(spark, lines))) == [
        (10, 2024, 12, 2, 2, 0, 2),
        (10, 2025, 1, 2, 1, 1, 1),
        (10, 2025, 3, 2, 2, 0, 0),
    ]


def test_finds_leading_inner_and_trailing_date_gaps(spark):
    lines = [
        line_on_date("0102"),
        line_on_date("0103"),
        line_on_date("0106"),
        line_on_date("0109"),
        line_on_date("0230", country="SV"),
    ]
    gaps_df = find_gaps(make_df(spark, lines), Settings(end_date="2025-01-08"))
    assert [
        (start.day, end.day, days)
        for _, start, end, days in collect_sorted_rows(gaps_df)
    ] == [
        (1, 1, 1),
        (4, 5, 2),
        (7, 8, 2),
    ]


def test_no_volume_alert_at_exactly_half_or_double_baseline(spark):
    counts = {
        "AA": (3, 5, 2),
        "BB": (3, 5, 1),
        "CC": (3, 5, 8),
        "DD": (3, 5, 9),
        "EE": (0, 5, 99),
    }
    lines = [
        line_on_date(day, country=country)
        for country, daily_counts in counts.items()
        for day, count in zip(("0101", "0122", "0129"), daily_counts)
        for _ in range(count)
    ]
    alerts_df = find_unusual_volumes(make_df(spark, lines))
    assert collect_sorted_rows(alerts_df, "country", "baseline", "alert") == [
        ("BB", 4, "low"),
        ("DD", 4, "high"),
    ]


def test_smoothing_initializes_from_first_demand_size_and_interval(spark):
    lines = [
        line_on_date("0101", quantity=100),
        line_on_date("0111", quantity=200),
        line_on_date("0131", quantity=10),
    ]
    [smoothed] = collect_sorted_rows(
        smooth_demand(make_df(spark, [*lines, line_on_date("0101", route_id=2)]))
    )
    assert smoothed[2:] == pytest.approx((3, 0.9 * 110 + 1, 11, 100 / 11))


def test_invariant_is_unknown_for_null_unless_other_class_is_negative(spark):
    units = [
        (1, 1, 3),
        (0, 0, 0),
        (None, -1, 5),
        (None, 1, None),
        (2**63 - 1, 1, 2**63 - 1),
    ]
    totals_df = make_df(
        spark, [dict(zip(UNIT_MEASURES, row)) for row in units], "stored_totals"
    )
    assert collect_sorted_rows(invariant_report(totals_df)) == [
        ("classes_not_negative", 1, 1, False),
        ("total_covers_classes", 1, 2, False),
        ("total_positive", 1, 1, False),
    ]


def test_pools_are_transitive_and_route_and_vehicle_ids_do_not_collide(either_spark):
    edges = [(route, route + offset) for route in range(5, 12) for offset in (0, 1)] + [
        (12, 99)
    ]
    lines = [line(route_id=route, transport_id=vehicle) for route, vehicle in edges * 2]
    pools = sorted(collect_sorted_rows(pool_routes(make_df(either_spark, lines))))
    assert pools == [*((route, 5, 7, 8) for route in range(5, 12)), (12, 12, 1, 1)]


def test_price_volume_mix_indexes_multiply_to_like_for_like_change(spark):
    sales = {
        "20241231": [("AA", 10, 1), ("BB", 10, 3), ("CC", 1, 7)],
        "20250101": [("AA", 10, 1), ("BB", 30, 4), ("DD", 1, 9)],
    }
    lines = [
        line(
            process_date=day,
            material_id=f"{family}000001",
            quantity=units,
            unit_price=price,
        )
        for day in sales
        for family, units, price in sales[day]
    ]
    changed, new = collect_sorted_rows(
        explain_value_change(make_df(spark, [*lines, line(route_id=11)]), 2025)
    )
    assert changed[2:] == (47, 139, 7, 9, 2, 1.25, 1.3)
    assert new[2:] == (0, Decimal("12.5"), 0, Decimal("12.5"), None, None, None)


def test_suggests_most_delivered_nearest_match_for_mistyped_ids(spark):
    valid_ids = ["AA000001", "AA000002", "AA000002", "AA000003", "AA000003"]
    expected = {
        " aa00000１\n": (0, 1, "AA000001"),
        "AA00000😀": (1, 3, "AA000002"),
        "000001": (2, 1, "AA000001"),
        "AA000001XYZ": (None, 0, None),
    }
    lines = [line(material_id=material_id) for material_id in (*valid_ids, *expected)]
    suggestions_df = suggest_materials(make_df(spark, lines))
    assert {row[0]: row[2:] for row in collect_sorted_rows(suggestions_df)} == expected


def test_comparisons_cover_all_dates_unless_given_settings(spark, tmp_path):
    days = ["20241231", "20250101", "20260101"]
    lines = [line(process_date=day) for day in days]
    stored = records(summarize(make_df(spark, lines), Settings(start_date=days[0])))
    folder = write_tables(tmp_path, deliveries=lines, stored_totals=stored)

    assert collect_sorted_rows(
        reconcile_slices(spark, folder), "process_date", "status"
    ) == [
        (date(2024, 12, 31), "current"),
        (date(2025, 1, 1), "current"),
        (date(2026, 1, 1), "unpublished"),
    ]
    impact_df = duplicate_key_impact(spark, folder)
    assert collect_sorted_rows(impact_df, "process_year") == [(2024,), (2025,), (2026,)]
    for job in (reconcile_slices, duplicate_key_impact):
        assert job(spark, folder, Settings()).count() == 1


def test_diagnose_classifies_each_loader_fault(spark):
    lines = [
        line_on_date(f"010{day}", quantity=day, route_id=n)
        for day in range(1, 9)
        for n in (1, 2)
    ]
    fault_injectors = {
        1: lambda row: [row],
        2: lambda row: [row, row],
        3: lambda row: [row | {"routine_units": 0, "bonus_units": 3}],
        4: lambda row: [row | {"total_units": 96}],
        5: lambda row: [row | {"unit_price": None}],
        6: lambda row: [row] * (row["route_id"] == 1),
        7: lambda row: [row] * 3,
        8: lambda row: [
            row | {"process_date": date(2025, 1, 9)},
            row | {"country": "SV"},
        ],
    }
    totals = records(summarize(make_df(spark, lines)))
    stored = [
        row
        for total in totals
        for row in fault_injectors[total["process_date"].day](total)
    ]

    faults_df = diagnose(make_df(spark, stored, "stored_totals"), make_df(spark, lines))

    assert [row[2:4] for row in collect_sorted_rows(faults_df)] == [
        ("loaded_twice", None),
        ("wrong_classes", None),
        ("wrong_units", None),
        ("wrong_prices", None),
        ("incomplete", None),
        ("other", None),
        ("unpublished", None),
        ("misdated", date(2025, 1, 8)),
        ("stale", None),
    ]


def test_faulty_partitions_match_reconciliation_failures(spark, larger_data_dir):
    tables = (
        read_table(spark, larger_data_dir, f"pilot_{n}")
        for n in ("totals", "deliveries")
    )
    mismatched_df = reconcile(*tables).filter("status <> 'current'")
    faults_df = slice_faults(spark, larger_data_dir)
    assert collect_sorted_rows(faults_df, *SLICE) == collect_sorted_rows(
        mismatched_df, *SLICE
    )
