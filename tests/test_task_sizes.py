"""Tests that larger tables increase task count rather than task size, without changing results."""

import os
import random
import shutil
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    col,
    monotonically_increasing_id,
    spark_partition_id,
)

from haulbook.catalog import get_jobs
from haulbook.sources.tables import read_deliveries, table_path
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    line,
    get_physical_plan,
    write_tables,
)

SCAN_BYTES = "spark.haulbook.maxScanBytes"
SCAN_ROWS = "spark.haulbook.maxScanRows"
LINES, TASKS = 2_400, 12
TASK_LINES = LINES // 4
JOBS = [
    "clean_deliveries",
    "dedup_full_row",
    "route_scorecard",
    "audit_sample",
    "upsert_resends",
    "quarantine_rejects",
    "cleaning_funnel",
    "mapped_class_totals",
    "bonus_cost",
    "unit_imputation",
    "dedup_conflicts",
    "period_growth",
    "period_rollup",
    "top_materials",
    "unbacked_bonus",
    "run_requests_preview",
    "transport_load_percentiles",
]
ROW_GROUP_JOBS = [
    "dedup_full_row",
    "route_scorecard",
    "audit_sample",
    "quarantine_rejects",
    "cleaning_funnel",
    "mapped_class_totals",
    "bonus_cost",
    "unit_imputation",
    "dedup_conflicts",
    "period_growth",
    "period_rollup",
    "top_materials",
    "unbacked_bonus",
    "run_requests_preview",
    "transport_load_percentiles",
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic deliveries with injected data quality issues across many row groups."""
    rng = random.Random(0)
    lines = [
        line(
            process_date=rng.choice(["20250114", "20250214", "20251014"]),
            transport_id=rng.randrange(3),
            route_id=rng.randrange(10),
            delivery_type=rng.choice(["ZPRE", "Z04"]),
            material_id=f"AA{rng.randrange(20):06}",
            quantity=rng.randrange(6),
            unit=rng.choice(["CS", "ST", "ST"]),
        )
        for _ in range(LINES)
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("sized"),
        delivery_resends=[row | {"revision": 1, "unit": "CS"} for row in lines[:20]],
        run_requests=[{"request_id": 1}],
        unit_factors=[{"unit": "CS", "factor": 20}],
        delivery_classes=[{"delivery_type": "ZPRE", "delivery_class": "routine"}],
    )
    deliveries = make_arrow_table("deliveries", lines)
    pq.write_table(deliveries, table_path(input_dir, "deliveries"), row_group_size=100)
    return input_dir


@pytest.fixture
def narrow_spark(spark: SparkSession, tables: str) -> SparkSession:
    """Return a session defaulting to one task, with a scan limit of 1/`TASKS` of the deliveries."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set(
        SCAN_BYTES, os.path.getsize(table_path(tables, "deliveries")) // TASKS
    )
    return session


@pytest.mark.parametrize("name", JOBS)
def test_large_table_is_split_across_tasks_with_same_result(
    spark, narrow_spark, tables, name
):
    context = spark.sparkContext
    job_group_id = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        result = get_jobs()[name](narrow_spark, tables).toArrow()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert result.num_rows > 0
    assert_same_rows(result, get_jobs()[name](spark, tables))

    tracker = context.statusTracker()
    spark_jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(job_group_id)
    ]
    stages = [
        tracker.getStageInfo(stage_id)
        for job in spark_jobs
        for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= TASKS


def test_scan_and_shuffle_partition_sizes_are_bounded(narrow_spark, tables):
    narrow_spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    lines_df = read_deliveries(narrow_spark, tables)
    for df in (lines_df, lines_df.distinct()):
        partition_ids = df.withColumn("task", spark_partition_id()).toPandas().task
        assert partition_ids.value_counts().max() <= LINES / 4


def test_config_is_unchanged_for_small_table_or_finer_partitioning(
    spark, narrow_spark, tables
):
    narrow_spark.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    narrow_spark.conf.set("spark.sql.files.openCostInBytes", "1")
    narrow_spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    narrow_spark.conf.set("spark.sql.shuffle.partitions", "500")
    for session in (spark.newSession(), narrow_spark):
        original_conf = session.conf.getAll
        read_deliveries(session, tables)
        assert session.conf.getAll == original_conf


@pytest.fixture(scope="module")
def one_row_group(tmp_path_factory: pytest.TempPathFactory, tables: str) -> str:
    """Copy the tables, rewriting deliveries as a single row group that a scan cannot split."""
    input_dir = str(
        shutil.copytree(tables, tmp_path_factory.mktemp("unsplit"), dirs_exist_ok=True)
    )
    deliveries = pq.read_table(table_path(tables, "deliveries"))
    pq.write_table(
        deliveries, table_path(input_dir, "deliveries"), row_group_size=LINES
    )
    return input_dir


def read_in_small_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deliveries, failing any task that receives more than `TASK_LINES` rows."""
    spark.conf.set(SCAN_ROWS, TASK_LINES)
    partition_row_index = monotonically_increasing_id() % 2**33
    size_check = assert_true(
        partition_row_index < TASK_LINES, "one task got too many lines"
    )
    return read_deliveries(spark, data_dir).where(size_check.isNull())


@pytest.mark.parametrize("name", ROW_GROUP_JOBS)
def test_large_row_group_is_split_across_tasks_with_same_result(
    spark, narrow_spark, one_row_group, monkeypatch, name
):
    job = get_jobs()[name]
    expected = job(spark, one_row_group).toArrow()
    assert expected.num_rows > 0
    monkeypatch.setattr(f"{job.__module__}.read_deliveries", read_in_small_tasks)
    assert_same_rows(job(narrow_spark, one_row_group), expected)


def test_row_group_of_duplicates_is_split_and_shuffle_partitions_scale_with_rows(
    narrow_spark, tmp_path
):
    input_dir = write_tables(tmp_path, deliveries=[line()] * LINES)
    narrow_spark.conf.set(
        SCAN_BYTES, os.path.getsize(table_path(input_dir, "deliveries")) - 1
    )
    assert read_in_small_tasks(narrow_spark, input_dir).count() == LINES
    assert (
        int(narrow_spark.conf.get("spark.sql.shuffle.partitions")) >= LINES / TASK_LINES
    )


def test_shuffles_only_large_row_groups_after_filter_pushdown_and_column_pruning(
    narrow_spark, tables, one_row_group
):
    narrow_spark.conf.set(SCAN_ROWS, TASK_LINES)
    assert "Exchange" not in get_physical_plan(read_deliveries(narrow_spark, tables))
    lines_df = read_deliveries(narrow_spark, one_row_group)
    plan = get_physical_plan(lines_df.where(col("quantity") > 3).select("route_id"))
    assert "Exchange" in plan
    assert "GreaterThan(quantity,3)" in plan
    assert "material_id" not in plan


def test_reads_empty_table_exceeding_scan_byte_limit(narrow_spark, empty_dir):
    narrow_spark.conf.set(
        SCAN_BYTES, os.path.getsize(table_path(empty_dir, "deliveries")) // 2
    )
    assert read_deliveries(narrow_spark, empty_dir).isEmpty()
