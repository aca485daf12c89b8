"""Test that sketches and samples stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from math import sqrt

import pytest

from haulbook.reports import estimates
from haulbook.schema import BUSINESS_KEY, COUNTRY_MONTH, LINE_COLUMNS
from tests.support import (
    assert_same_rows,
    make_df,
    line,
    records,
    collect_sorted_rows,
    sql_rows,
)


@pytest.fixture(params=["larger_data_dir", "awkward_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = sql_rows(
        folder,
        """
        SELECT country, year(real_day) AS y, month(real_day) AS m, count(*),
            count(DISTINCT transport_id), count(DISTINCT material_id),
            count(DISTINCT (route_id, material_id))
        FROM lines
        WHERE country IS NOT NULL AND transport_id IS NOT NULL AND route_id IS NOT NULL
            AND real_day IS NOT NULL AND good_material
        GROUP BY country, y, ROLLUP (m)
        """,
    )
    estimated = collect_sorted_rows(estimates.approx_distinct_coverage(spark, folder))

    num_exact_columns = len(COUNTRY_MONTH) + 1
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:num_exact_columns] == exact_row[:num_exact_columns]
        assert estimated_row[num_exact_columns:] == pytest.approx(
            exact_row[num_exact_columns:], rel=0.05, abs=2
        )


def test_quantiles_are_input_values_within_rank_error(spark, folder):
    query = """
        SELECT material_id, list_sort(list(units)) FROM lines
        WHERE good_material AND units > 0 GROUP BY ALL
    """
    exact = dict(sql_rows(folder, query))
    estimated = records(estimates.approx_unit_quantiles(spark, folder))

    assert sorted(row["material_id"] for row in estimated) == sorted(exact)
    for row in estimated:
        units = exact[row["material_id"]]
        assert (row["row_count"], row["max_units"]) == (len(units), units[-1])
        tolerance = 0.005 * len(units) + 1
        for percentile in (50, 90, 99):
            value = row[f"p{percentile}_units"]
            min_rank = bisect_left(units, value) + 1
            max_rank = bisect_right(units, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(units)
                <= max_rank + tolerance
            )


def test_reports_all_heavy_hitters_and_excludes_infrequent_pairs(spark, folder):
    query = """
        SELECT route_id, material_id, count(*) FROM lines
        WHERE route_id IS NOT NULL AND material_id IS NOT NULL GROUP BY ALL
    """
    exact = {
        (route, material): count for route, material, count in sql_rows(folder, query)
    }
    total = sum(exact.values())
    reported = collect_sorted_rows(
        estimates.approx_heavy_route_materials(spark, folder)
    )

    heavy_hitters = {pair for pair, count in exact.items() if count > total / 1000}
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in reported}
    for route, material, estimate, reported_total in reported:
        assert reported_total == total
        assert exact[route, material] >= total / 2000
        assert abs(estimate - exact[route, material]) <= total / 2000


def test_seen_before_has_no_false_negatives_and_few_false_positives(
    either_spark, folder
):
    key_expr = f"({', '.join(BUSINESS_KEY)})::VARCHAR"
    query = f"SELECT feed_id, {key_expr} AS key, {key_expr} IN (SELECT {key_expr} FROM lines) FROM feed_lines"
    exact = sql_rows(folder, query)
    estimated = collect_sorted_rows(estimates.approx_seen_before(either_spark, folder))

    assert [feed_id for feed_id, _ in estimated] == [feed_id for feed_id, _, _ in exact]
    key_outcomes = {
        (key, seen, flagged) for (_, key, seen), (_, flagged) in zip(exact, estimated)
    }
    assert len(key_outcomes) == len({key for _, key, _ in exact})
    confusion_matrix = Counter((seen, flagged) for _, seen, flagged in key_outcomes)
    assert confusion_matrix[True, True] and not confusion_matrix[True, False]
    assert confusion_matrix[False, True] <= max(
        5, 0.01 * confusion_matrix[False, False]
    )


def test_samples_up_to_twenty_distinct_lines_per_stratum(spark, folder):
    query = f"""
        SELECT DISTINCT {", ".join(LINE_COLUMNS)} FROM lines
        WHERE country IS NOT NULL AND real_day IS NOT NULL
    """
    population = set(sql_rows(folder, query))
    stratum_sizes = Counter((row[0], row[1][:6]) for row in population)
    sample = collect_sorted_rows(estimates.audit_sample(spark, folder))

    sampled_lines = {row[:-2] for row in sample}
    assert len(sampled_lines) == len(sample) and sampled_lines <= population
    assert Counter((r[0], r[1][:6]) for r in sample) == {
        s: min(n, 20) for s, n in stratum_sizes.items()
    }
    for country, day, *_, stratum_rows, weight in sample:
        size = stratum_sizes[country, day[:6]]
        assert (stratum_rows, weight) == (size, size / min(size, 20))


def test_sample_is_deterministic_and_not_biased_toward_low_ids_or_duplicates(spark):
    lines = [line(route_id=route) for route in range(2_000)]
    sample = estimates.sample_by_month(make_df(spark, lines), size=400).toArrow()
    duplicated_df = make_df(spark, lines[:500] * 3 + lines[::-1])

    assert_same_rows(estimates.sample_by_month(duplicated_df, size=400), sample)
    low_id_count = sum(
        route < 500 for (route,) in collect_sorted_rows(sample, "route_id")
    )
    assert abs(low_id_count - 100) < 4 * sqrt(400 * 0.25 * 0.75)
