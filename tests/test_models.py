"""Model tests: holdout accuracy, recovery of injected effects, and no data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from haulbook.functions.dates import format_python_date
from haulbook.functions.lines import is_bonus
from haulbook.models.anomalies import rank_anomalous_loads
from haulbook.models.demand import demand_forecast, forecast_month
from haulbook.models.fitting import fit_linear
from haulbook.models.propensity import bonus_propensity, score_bonus_propensity
from haulbook.models.quantities import predict_units, unit_imputation
from haulbook.models.recommendations import (
    material_recommendations,
    recommend_materials,
)
from haulbook.models.segments import route_segments, segment_routes
from haulbook.models.uplift import estimate_uplift
from haulbook.schema import BUSINESS_KEY
from haulbook.sources.tables import read_deliveries, read_table
from tests.support import assert_same_rows, make_df, line, collect_sorted_rows, sql_rows

CUTOFF = date(2025, 10, 1)
# Synthetic invalid lines that every model must tolerate.
FAULTY = [
    line(route_id=None),
    line(material_id="aa1"),
    line(quantity=-1),
    line(quantity=None),
]


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_linear_fit_handles_constant_and_duplicate_features(spark):
    df = spark.range(1_000).selectExpr(
        "id AS x",
        "id AS same",
        "118.3D AS fixed",
        "0 AS zero",
        "3 * id + 7 AS up",
        "-id AS down",
    )
    up, down = fit_linear(df, ["x", "same", "fixed", "zero"], "up", "down")
    errors = df.agg(
        F.max(F.abs(up - col("up"))), F.max(F.abs(down - col("down")))
    ).first()
    assert max(errors) < 0.1


def test_forecast_beats_last_month_baseline(spark, larger_data_dir):
    result = as_pandas(demand_forecast(spark, larger_data_dir))

    def rmsle(forecast: pd.Series) -> float:
        return np.sqrt(
            np.mean((np.log1p(forecast) - np.log1p(result.actual_units)) ** 2)
        )

    assert rmsle(result.forecast_units) <= 0.9 * rmsle(result.last_month_units)


def test_forecast_has_no_leakage_from_target_month(spark, awkward_dir):
    lines_df = read_deliveries(spark, awkward_dir)
    expected = forecast_month(lines_df, date(2026, 1, 1)).drop("actual_units").toArrow()
    actual = forecast_month(lines_df.where("process_date < '2026'"), date(2026, 1, 1))

    assert_same_rows(actual.drop("actual_units"), expected)
    assert all(
        0 <= units < np.inf
        for (units,) in collect_sorted_rows(expected, "forecast_units")
    )


def test_forecast_learns_seasonality_from_full_history(spark):
    """Only the first two of four years show the yearly seasonality; the third is missing."""
    rng = random.Random(0)
    demand = {
        (m, month): rng.randint(1, 999) for m in range(40) for month in range(1, 13)
    }
    lines = [
        line(
            material_id=f"AA{m:06}", process_date=f"{year}{month:02}01", quantity=units
        )
        for (m, month), units in demand.items()
        for year in (2022, 2023, 2025)
    ]
    forecast_df = forecast_month(make_df(spark, lines), date(2026, 1, 1))

    expected = {f"AA{m:06}": demand[m, 1] for m in range(40)}
    assert dict(
        collect_sorted_rows(forecast_df, "material_id", "forecast_units")
    ) == pytest.approx(expected, 0.01)


def test_bonus_propensity_meets_holdout_auc_and_brier_thresholds(
    spark, larger_data_dir
):
    result = as_pandas(bonus_propensity(spark, larger_data_dir))
    scores = result.bonus_probability
    labels = result.has_bonus

    auc = (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert auc >= 0.65
    assert np.mean((scores - labels) ** 2) < labels.var(ddof=0)


def test_bonus_propensity_has_no_leakage_from_holdout_bonuses(spark, awkward_dir):
    lines_df = read_deliveries(spark, awkward_dir)
    filtered_df = lines_df.where(
        ~is_bonus() | (col("process_date") < format_python_date(CUTOFF))
    )
    expected = score_bonus_propensity(lines_df, CUTOFF).drop("has_bonus").toArrow()

    assert_same_rows(
        score_bonus_propensity(filtered_df, CUTOFF).drop("has_bonus"), expected
    )
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_rows(expected, "bonus_probability")
    )


def test_unit_imputation_meets_accuracy_threshold(spark, larger_data_dir):
    result = as_pandas(unit_imputation(spark, larger_data_dir))
    labelled = result.dropna(subset="unit")
    assert set(result.predicted_unit) == {"CS", "ST"}
    assert len(labelled) < len(result)
    assert np.mean(labelled.unit == labelled.predicted_unit) >= 0.8


def test_predicted_unit_depends_on_material_not_recorded_unit(spark):
    units = {"AA000001": "CS", "BB000001": "ST"}
    train = [
        line(material_id=m, unit=u, route_id=r)
        for m, u in units.items()
        for r in range(60)
    ]
    holdout = [
        line(material_id=material, unit=unit, process_date="20251001")
        for material in (*units, "ZZ000001")
        for unit in ("CS", "ST", None)
    ]
    result = predict_units(
        make_df(spark, train + holdout * 2 + FAULTY), CUTOFF
    ).toArrow()

    assert result.num_rows == len(holdout)
    assert len(set(collect_sorted_rows(result, *BUSINESS_KEY, "predicted_unit"))) == 3
    assert units.items() <= set(
        collect_sorted_rows(result, "material_id", "predicted_unit")
    )


def test_segments_halve_variance_and_report_centroid_distances(spark, larger_data_dir):
    query = """
        SELECT route_id, material_id[:2] FROM lines
        WHERE route_id IS NOT NULL AND good_material AND quantity > 0
    """
    lines = pd.DataFrame(
        sql_rows(larger_data_dir, query), columns=["route_id", "family"]
    )
    counts = pd.crosstab(lines.route_id, lines.family)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result = (
        as_pandas(route_segments(spark, larger_data_dir))
        .set_index("route_id")
        .sort_index()
    )

    offsets = profiles - profiles.groupby(result.segment).transform("mean")
    assert set(result.segment) == set(range(5))
    assert result.row_count.tolist() == counts.sum(axis=1).tolist()
    assert result.main_family.tolist() == counts.idxmax(axis=1).tolist()
    assert result.distance.tolist() == pytest.approx(
        np.linalg.norm(offsets, axis=1).tolist()
    )
    assert (result.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2


def test_identical_profiles_share_segment_with_fewer_than_five_distinct_profiles(spark):
    mixes = {1: "A", 2: "AAA", 3: "AB", 4: "AABB", 5: "B", 6: "BB"}
    lines = [
        line(route_id=r, material_id=f"{f}{f}000001") for r in mixes for f in mixes[r]
    ]
    result = segment_routes(make_df(spark, lines + FAULTY)).toArrow()

    segments = dict(collect_sorted_rows(result, "route_id", "segment"))
    assert [segments[1], segments[3], segments[5]] == [
        segments[2],
        segments[4],
        segments[6],
    ]
    assert len(set(segments.values())) == 3
    assert set(collect_sorted_rows(result, "distance")) == {(0.0,)}


def test_recommendations_beat_random_baseline(spark, larger_data_dir):
    query = f"""
        SELECT DISTINCT route_id, material_id, real_day < '{CUTOFF}' FROM lines
        WHERE route_id IS NOT NULL AND real_day IS NOT NULL AND good_material AND quantity > 0
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    for route, material, is_train in sql_rows(larger_data_dir, query):
        (train if is_train else holdout)[route].add(material)
    catalog = set().union(*train.values())
    candidates = {
        route: catalog - train[route] for route in train if catalog - train[route]
    }
    result = as_pandas(material_recommendations(spark, larger_data_dir)).sort_values(
        "place"
    )

    assert set(result.route_id) == set(candidates)
    for route, top_k in result.groupby("route_id"):
        assert top_k.place.tolist() == list(
            range(1, min(5, len(candidates[route])) + 1)
        )
        assert (
            top_k.material_id.is_unique and set(top_k.material_id) <= candidates[route]
        )
        assert top_k.score.is_monotonic_decreasing
        assert (
            top_k.later_delivered.tolist()
            == top_k.material_id.isin(holdout[route]).tolist()
        )
    random_hits = sum(
        min(5, len(c)) * len(c & holdout[r]) / len(c) for r, c in candidates.items()
    )
    assert result.later_delivered.sum() >= 1.5 * random_hits


def test_recommendation_scores_match_brute_force(spark):
    rng = random.Random(0)
    materials = [f"{family}00000{i}" for family in ("AA", "BB", "CC") for i in range(9)]
    baskets = {
        route: rng.choices(materials, k=rng.randint(1, 40)) for route in range(20)
    }
    baskets[99] = materials[1:]
    support = Counter(
        material for basket in baskets.values() for material in set(basket)
    )

    def score(route: int, material: str) -> float:
        family_line_count = sum(other[:2] == material[:2] for other in baskets[route])
        family_support = sum(
            count for other, count in support.items() if other[:2] == material[:2]
        )
        weight = support[material] * (
            family_line_count / family_support + 20 / support.total()
        )
        return weight / (len(baskets[route]) + 20)

    lines = [
        line(route_id=route, material_id=m) for route in baskets for m in baskets[route]
    ]
    result = as_pandas(recommend_materials(make_df(spark, lines + FAULTY), CUTOFF))

    for route in baskets:
        scores = sorted(
            (score(route, m) for m in set(support) - set(baskets[route])), reverse=True
        )
        top_k = result[result.route_id == route].sort_values("place")
        assert top_k.score.tolist() == pytest.approx(scores[:5])


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    normal_lines = [
        line(transport_id=vehicle, material_id=material)
        for vehicle in range(300)
        for material in ("AA000001", "AA000002")
    ]
    anomalies = [
        line(transport_id=1, material_id="ZZ000001"),
        line(transport_id=2, delivery_type="Z04", quantity=500),
        line(transport_id=3, unit_price=250, quantity=6),
    ]
    all_loads = rank_anomalous_loads(
        make_df(spark, normal_lines + anomalies + FAULTY)
    ).toArrow()
    flagged_loads = all_loads.filter(all_loads["is_unusual"])

    assert sorted(all_loads["place"].to_pylist()) == list(range(1, 301))
    assert collect_sorted_rows(flagged_loads, "place") == [(1,), (2,), (3,)]
    assert collect_sorted_rows(flagged_loads, "transport_id", "main_reason") == [
        (1, "mix_surprise"),
        (2, "bonus_share"),
        (3, "price_deviation"),
    ]


@pytest.mark.parametrize("small_loads", [40, 2_000])
def test_large_load_ranks_first_if_all_bonus_and_low_if_normal(spark, small_loads):
    rng = random.Random(0)

    def make_load(vehicle: int, line_count: int, bonus_rate: float) -> list[dict]:
        return [
            line(
                transport_id=vehicle,
                material_id=f"AA00000{rng.randrange(9)}",
                delivery_type="Z04" if rng.random() < bonus_rate else "ZPRE",
                unit_price=rng.choice(["2.40", "2.50", "2.60"]),
                quantity=1_000 + i,
            )
            for i in range(line_count)
        ]

    normal_lines = [
        row for n in range(small_loads) for row in make_load(n, rng.randint(1, 9), 0.1)
    ]
    lines_df = make_df(
        spark, normal_lines + make_load(-1, 600, 1.0) + make_load(-2, 150, 0.1)
    )
    ranked = as_pandas(rank_anomalous_loads(lines_df)).set_index("transport_id")

    assert sorted(ranked.place) == list(range(1, small_loads + 3))
    assert (ranked.place[-1], ranked.main_reason[-1]) == (1, "bonus_share")
    assert ranked.place[-2] > small_loads / 5 and not ranked.is_unusual[-2]


def test_largest_pilot_load_is_flagged(spark, larger_data_dir):
    ranked = as_pandas(
        rank_anomalous_loads(read_table(spark, larger_data_dir, "pilot_deliveries"))
    )
    largest_load = ranked.loc[ranked.line_count.idxmax()]
    assert largest_load.is_unusual and largest_load.place <= 3
    assert 0.01 < ranked.is_unusual.mean() < 0.04


@pytest.mark.parametrize(
    ("first_day", "typo_rate"), [(date(2025, 1, 1), 0), (date(2022, 3, 1), 0.002)]
)
def test_uplift_recovers_injected_effect_despite_selection_bias(
    spark, first_day, typo_rate
):
    """Large routes get most bonuses. A bonus increases the next order for one material only."""
    rng = random.Random(0)
    effects = {"AA000001": 0.5, "BB000001": 0.0}
    lines = [*FAULTY, line(process_date="20991231")]
    for route in range(240):
        base_demand, bonus_rate = (200, 0.6) if route % 2 else (100, 0.2)
        for material, effect in effects.items():
            had_bonus = False
            for visit in range(17):
                day = format_python_date(first_day + timedelta(21 * visit))
                key = {"route_id": route, "material_id": material, "process_date": day}
                units = base_demand * (1 + effect * had_bonus) * rng.uniform(0.9, 1.1)
                is_typo = typo_rate and rng.random() < typo_rate
                lines.append(
                    line(**key, quantity=2_000_000_000 if is_typo else round(units))
                )
                if had_bonus := rng.random() < bonus_rate:
                    lines.append(line(**key, delivery_type="Z04", quantity=10))

    result = as_pandas(estimate_uplift(make_df(spark, lines))).groupby("material_id")

    uplift = result.uplift_units.mean()
    worth_giving_rate = result.worth_giving.mean()
    assert uplift["AA000001"] == pytest.approx(0.5 * 150, rel=0.2)
    assert uplift["BB000001"] == pytest.approx(0, abs=7)
    assert worth_giving_rate["AA000001"] > 0.9
    assert worth_giving_rate["BB000001"] < 0.1
    # The last two visits have incomplete outcome windows; an outlier date must not change that.
    assert set(result.visits.min()) == set(result.visits.max()) == {15}


def test_uplift_is_not_confounded_by_seasonality(spark):
    """Bonuses have no effect here, but are mostly given in the months before demand doubles."""
    rng = random.Random(0)
    campaign_months = (3, 8)
    lines = []
    for route in range(600):
        for month in range(1, 13):
            key = {"route_id": route, "process_date": f"2025{month:02}01"}
            units = (200 if month - 1 in campaign_months else 100) * rng.uniform(
                0.9, 1.1
            )
            lines.append(line(**key, quantity=round(units)))
            if rng.random() < (0.7 if month in campaign_months else 0.1):
                lines.append(line(**key, delivery_type="Z04", quantity=10))

    result = as_pandas(estimate_uplift(make_df(spark, lines), horizon_days=31))

    assert result.uplift_units.mean() == pytest.approx(0, abs=3)
    assert not result.worth_giving.any()
