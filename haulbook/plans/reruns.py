"""Runs that share a target: per-country runs, overwrites of older totals and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from haulbook.operators.joins import Lookup
from haulbook.operators.rules import in_scope, is_valid
from haulbook.operators.totals import summarize
from haulbook.plans.job import publish
from haulbook.plans.stored import write_stored_totals
from haulbook.schema import LINE_COLUMNS, SLICE
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.slices import SliceTable, new_target
from haulbook.sources.tables import read_deliveries, read_table


def refresh_slices(
    all_lines: DataFrame,
    new_lines: DataFrame,
    target: SliceTable,
    settings: Settings = DEFAULTS,
) -> int:
    """Republish the partitions affected by `new_lines`, and return the number of rows written.

    Totals cannot simply be incremented, because a new line may duplicate or supersede an existing
    one. Affected partitions are recomputed from `all_lines`, which must include `new_lines`. Their
    dates are pushed down to the scan as an IN filter, whose size is bounded by the run's date range.
    """
    settings.require_independent_slices()
    valid_new_lines = new_lines.filter(in_scope(settings) & is_valid(settings))
    partitions = Lookup(valid_new_lines.select(*SLICE).distinct(), SLICE)
    if not partitions.row_count:
        return 0
    [dates] = partitions.rows.agg(collect_set("process_date")).first()
    affected_lines = partitions.join(
        all_lines.filter(col("process_date").isin(dates)), "semi"
    )
    return publish(summarize(affected_lines, settings), target)


def country_runs_shared_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish January 2025 for GT, EC and GT again; the runs are isolated and idempotent."""
    target = new_target(spark)
    lines = read_deliveries(spark, data_dir)
    settings = Settings(end_date=date(2025, 1, 31))
    for country in ("GT", "EC", "GT"):
        publish(summarize(lines, settings.override(country=country)), target)
    return target.read()


def rerun_one_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish March 2025, then rerun SV from its first corrected extract."""
    target = new_target(spark)
    settings = Settings(start_date=date(2025, 3, 1), end_date=date(2025, 3, 31))
    extract = read_table(spark, data_dir, "delivery_resends").filter(
        col("revision") == 1
    )
    publish(summarize(read_deliveries(spark, data_dir), settings), target)
    publish(summarize(extract, settings.override(country="SV")), target)
    return target.read()


def publish_over_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish February 2025 into a target that already contains totals from a legacy loader."""
    target = write_stored_totals(spark, data_dir)
    settings = Settings(start_date=date(2025, 2, 1), end_date=date(2025, 2, 28))
    publish(summarize(read_deliveries(spark, data_dir), settings), target)
    return target.read()


def late_rows_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish 2025, then apply late-arriving lines by republishing only the affected partitions."""
    target = new_target(spark)
    history = read_deliveries(spark, data_dir)
    late_lines = read_table(spark, data_dir, "delivery_feed").select(*LINE_COLUMNS)
    publish(summarize(history), target)
    refresh_slices(history.unionByName(late_lines), late_lines, target)
    return target.read()
