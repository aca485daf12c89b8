"""Tests that uplift joins seasons without reshuffling visits and is unaffected by material skew."""

import random
from datetime import date, timedelta
from unittest.mock import patch

from haulbook.functions.dates import format_python_date
from haulbook.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from haulbook.models.uplift import estimate_uplift
from haulbook.operators.joins import Lookup
from tests.support import assert_same_rows, make_df, line


def deliveries() -> list[dict]:
    """Generate 26 weeks of deliveries for 40 materials, with about a third on the first one."""
    rng = random.Random(0)
    lines = []
    for _ in range(3_000):
        sale = line(
            process_date=format_python_date(
                date(2025, 1, 6) + timedelta(weeks=rng.randrange(26))
            ),
            route_id=rng.randrange(20),
            material_id=f"AA{max(0, rng.randrange(-20, 40)):06}",
            quantity=rng.randrange(1, 100),
        )
        lines += (
            [sale, sale | {"delivery_type": "Z04"}] if rng.random() < 0.3 else [sale]
        )
    return lines


def test_avoids_shuffle_join_when_seasons_exceed_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES.key, "20000")
    with patch.object(
        Lookup, "join_by_shuffle", side_effect=AssertionError("visits were moved")
    ):
        assert estimate_uplift(make_df(session, deliveries())).count() > 0


def test_skew_handling_does_not_change_uplift(spark, cramped_spark):
    single_hot_key_session = spark.newSession()
    single_hot_key_session.conf.set(MAX_GROUP_ROWS.key, "200")
    expected = estimate_uplift(make_df(spark, deliveries())).toArrow()
    for session in (single_hot_key_session, cramped_spark):
        assert_same_rows(estimate_uplift(make_df(session, deliveries())), expected)
