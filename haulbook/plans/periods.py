"""Resumable runs that publish a long date range one period at a time.

Each period is validated and committed independently, then recorded with an empty marker file under
`_finished/RUN_ID` in the target. A restart with the same run ID and settings skips completed
periods and publishes the rest in full, overwriting any partial output from an interrupted write.
"""

import logging
import re
from calendar import monthrange
from collections.abc import Callable
from contextlib import suppress
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, floor, lit

from haulbook.functions.dates import format_python_date, month_number
from haulbook.operators.totals import summarize, sum_columns
from haulbook.plans.job import validate_and_write
from haulbook.schema import SLICE
from haulbook.settings import DEFAULTS, Settings, SettingsError
from haulbook.sources.folders import Folder
from haulbook.sources.slices import SliceTable, new_target
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize

log = logging.getLogger(__name__)


class Period(NamedTuple):
    """An inclusive date range."""

    first: date
    last: date

    @property
    def label(self) -> str:
        """The period's name in paths and logs."""
        return f"{format_python_date(self.first)}-{format_python_date(self.last)}"


def split_into_periods(start: date, end: date, days: int | None = None) -> list[Period]:
    """Split a date range into calendar months, or into periods of `days` days."""
    if days is not None and days < 1:
        raise SettingsError("a period must be at least one day long")
    periods = []
    while True:
        length = days or monthrange(start.year, start.month)[1] - start.day + 1
        if (end - start).days < length:
            return [*periods, Period(start, end)]
        periods.append(Period(start, start + timedelta(length - 1)))
        start += timedelta(length)


def _period_number(start: date, days: int | None) -> Column:
    """Return the index of a row's period in the result of `split_into_periods`."""
    if days:
        return floor(datediff("process_date", lit(start)) / days)
    return month_number() - month_number(lit(start))


def publish_in_periods(
    lines: DataFrame,
    target: SliceTable,
    run_id: str,
    settings: Settings = DEFAULTS,
    days: int | None = None,
    on_published: Callable[[Period], None] | None = None,
) -> list[Period]:
    """Publish the pending periods of a run and return them. Periods are months by default.

    The input is scanned once: totals are materialized with one partition per period.
    `on_published` is called before the completion marker is written, so it runs at least once per
    period.
    """
    if not re.fullmatch(r"[\w-]+", run_id):
        raise SettingsError(
            "a run id may use only letters, digits, hyphens and underscores"
        )
    marker_path = f"{target.folder}/_finished/{run_id}/{settings.fingerprint}"
    marker_folder = Folder(lines.sparkSession, marker_path)
    completed_labels = marker_folder.names()
    periods = split_into_periods(settings.start_date, settings.end_date, days)
    pending = [period for period in periods if period.label not in completed_labels]
    if not pending:
        return []

    run_settings = settings.override(
        start_date=pending[0].first, end_date=pending[-1].last
    )
    period_index = _period_number(settings.start_date, days)
    totals = materialize(
        summarize(lines, run_settings).withColumn("period", period_index), ["period"]
    )
    for period in pending:
        validate_and_write(
            totals.filter(col("period") == periods.index(period)), target
        )
        if on_published:
            on_published(period)
        marker_folder.touch(period.label)
        log.info("run %s finished period %s", run_id, period.label)
    return pending


def summarize_months(published: DataFrame) -> DataFrame:
    """Return partition, row and unit totals for each month (1 to 12) of one published year."""
    partition_stats = published.groupBy("process_month", *SLICE).agg(
        lit(1).alias("slices"),
        count("*").alias("row_count"),
        *sum_columns("total_units"),
    )
    measures = ("slices", "row_count", "total_units")
    empty_months = published.sparkSession.range(1, 13, numPartitions=1).select(
        col("id").cast("int").alias("process_month"),
        *(lit(0).alias(name) for name in measures),
    )
    months = partition_stats.drop(*SLICE).unionByName(empty_months)
    return months.groupBy("process_month").agg(*sum_columns(*measures))


def backfill_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 2024 as twelve monthly runs into one target and report what each published."""
    target = new_target(spark)
    settings = Settings(start_date=date(2024, 1, 1), end_date=date(2024, 12, 31))
    publish_in_periods(
        read_deliveries(spark, data_dir), target, "backfill-2024", settings
    )
    return summarize_months(target.read())


def delivery_job_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a run in the middle of publishing, restart it, and return the complete target.

    Simulates the worst case: the first period is complete, the second is written but has no
    completion marker, and the third has not started.
    """
    target = new_target(spark)
    lines = read_deliveries(spark, data_dir)
    settings = Settings(start_date=date(2025, 5, 1), end_date=date(2025, 5, 15))

    def interrupt(period: Period) -> None:
        if period.first > settings.start_date:
            raise InterruptedError(period.label)

    with suppress(InterruptedError):
        publish_in_periods(
            lines, target, "early-may", settings, days=5, on_published=interrupt
        )
    publish_in_periods(lines, target, "early-may", settings, days=5)
    return target.read()
