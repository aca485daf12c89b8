"""Tests that jobs do not hash, sort or shuffle more rows than necessary.

All deliveries and their data quality issues are synthetic.
"""

import json
from collections.abc import Callable, Iterator
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from haulbook.quality.rejects import find_conflicts, quarantine
from haulbook.reports.bonuses import find_unbacked_bonuses
from haulbook.reports.routes import score_routes
from tests.support import make_df, line, collect_sorted_rows


@pytest.fixture
def finished_tasks(
    spark: SparkSession, tmp_path: Path
) -> Iterator[Callable[[], list[dict]]]:
    """Yield a function that reads metrics for the test's completed tasks from an event log."""
    jvm, context = spark._jvm, spark._jsc.sc()
    conf = context.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(tmp_path.as_uri()), conf
    )

    def read_task_metrics() -> list[dict]:
        context.listenerBus().waitUntilEmpty()
        events = (
            (tmp_path / "events.inprogress").read_text(encoding="utf-8").splitlines()
        )
        return [
            json.loads(event)["Task Metrics"]
            for event in events
            if '"Task Metrics"' in event
        ]

    context.listenerBus().waitUntilEmpty()
    listener.start()
    context.addSparkListener(listener)
    yield read_task_metrics
    context.removeSparkListener(listener)
    listener.stop()


def shuffled_rows(task_metrics: list[dict]) -> int:
    """Count shuffle records written. Each had a hash table entry in the task that wrote it."""
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )


def test_scorecard_does_not_hash_each_line_at_every_grain(spark, finished_tasks):
    num_routes = 20
    lines = [
        line(
            route_id=route_id,
            process_date=f"202501{day:02}",
            transport_id=day,
            quantity=quantity,
        )
        for route_id in range(num_routes)
        for day in range(1, 11)
        for quantity in range(1, 11)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    scorecard_rows = score_routes(make_df(session, lines)).collect()
    route_metrics = [
        (r.active_days, r.loads, r.materials, r.main_transport_id)
        for r in scorecard_rows
    ]
    assert route_metrics == [(10, 10, 1, 1)] * num_routes
    assert len(lines) <= shuffled_rows(finished_tasks()) < 2.5 * len(lines)


def test_quarantine_uses_no_execution_memory_and_preserves_session_config(
    spark, finished_tasks, tmp_path
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    lines_df = make_df(spark, [line(route_id=i, quantity=i % 4) for i in range(400)])
    accepted_df, rejected_df = quarantine(lines_df, str(tmp_path / "screened"))
    assert max(task["Peak Execution Memory"] for task in finished_tasks()) == 0
    assert (accepted_df.count(), rejected_df.count()) == (300, 100)
    assert spark.conf.get(conf_key) == original_value


def test_find_conflicts_hashes_non_conflicting_lines_only_once(spark, finished_tasks):
    lines = [line(route_id=route_id) for route_id in range(1_000)] + [
        line(route_id=7, unit="CS")
    ]
    assert collect_sorted_rows(
        find_conflicts(make_df(spark, lines)), "route_id", "versions"
    ) == [(7, 2)]
    assert 0 < shuffled_rows(finished_tasks()) < 1.1 * len(lines)


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_detects_all_conflict_types_without_false_positives(
    either_spark, monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(
            "haulbook.quality.rejects.row_hash", lambda _: col("route_id") % 2
        )
    null_price = {"unit_price": None}
    case_unit = {"unit": "CS"}
    high_price = {"unit_price": 9}
    versions_by_route = {
        1: [{}, case_unit],
        2: [{}, high_price],
        3: [{}, null_price],
        4: [null_price, null_price | case_unit],
        5: [{}, {}, high_price, {"unit_price": 3}],
        6: [{}, {}],
        7: [null_price, null_price],
        8: [case_unit],
    }
    lines = [
        line(route_id=route_id, delivery_type=None, **version)
        for route_id, versions in versions_by_route.items()
        for version in versions
    ]
    actual = collect_sorted_rows(
        find_conflicts(make_df(either_spark, lines)), "route_id", "copies", "versions"
    )
    assert actual == [(1, 2, 2), (2, 2, 2), (3, 2, 2), (4, 2, 2), (5, 4, 3)]


def test_bonus_audit_skips_deduplication_of_routine_lines(spark, finished_tasks):
    bonus = line(route_id=7, process_date="20250301", delivery_type="Z04")
    lines = [line(route_id=route_id) for route_id in range(1_000)]
    lines += [
        bonus,
        bonus,
        bonus | {"unit": "CS"},
        line(route_id=8, delivery_type="Z04"),
    ]
    unbacked_df = find_unbacked_bonuses(make_df(spark, lines))
    actual = collect_sorted_rows(
        unbacked_df, "route_id", "bonus_rows", "last_routine_date"
    )
    assert actual == [(7, 2, date(2025, 1, 14))]
    assert 0 < shuffled_rows(finished_tasks()) < 2.1 * len(lines)
