"""Test that load measures need only one shuffle and are unchanged by route skew handling."""

import random
import re

from haulbook.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from haulbook.models.anomalies import compute_load_measures
from tests.support import assert_same_rows, make_df, line, get_physical_plan


def deliveries() -> list[dict]:
    """Generate skewed delivery lines for 40 routes, with about a third on the first route."""
    rng = random.Random(0)
    return [
        line(
            route_id=max(0, rng.randrange(-20, 40)),
            transport_id=rng.randrange(3),
            material_id=f"{rng.choice(['AA', 'BB'])}{rng.randrange(8):06}",
            quantity=quantity,
        )
        for quantity in range(1, 900)
    ]


def test_shuffles_once_regardless_of_route_and_material_cardinality(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_BYTES.key, "5000")
    plan = get_physical_plan(compute_load_measures(make_df(session, deliveries())))
    assert re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE).count("Exchange") == 1


def test_skewed_route_handling_does_not_change_measures(spark, cramped_spark):
    low_group_limit_spark = spark.newSession()
    low_group_limit_spark.conf.set(MAX_GROUP_ROWS.key, "100")
    expected = compute_load_measures(make_df(spark, deliveries())).toArrow()
    for session in (low_group_limit_spark, cramped_spark):
        assert_same_rows(
            compute_load_measures(make_df(session, deliveries())), expected
        )
