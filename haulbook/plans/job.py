"""The delivery job: read, clean, aggregate, validate and publish.

A run takes two Spark actions regardless of partition count: one computes and validates the totals,
and the other writes them. Reruns are idempotent, overwriting the same partitions with the same rows.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.invariants import enforce_invariants
from haulbook.operators.totals import summarize
from haulbook.quality.headers import read_input
from haulbook.schema import SPANISH_ALIASES
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.csv_files import read_csv_files
from haulbook.sources.line_archive import restore_files
from haulbook.sources.slices import SliceTable, get_target
from haulbook.sources.tables import read_table
from haulbook.sources.workspace import cached, new_folder

log = logging.getLogger(__name__)

SPANISH_INPUT_SETTINGS = Settings(read_by_name=True, input_aliases=SPANISH_ALIASES)


def validate_and_write(totals: DataFrame, target: SliceTable) -> int:
    """Like `publish`, for totals that are already materialized and so cheap to read twice."""
    row_count = enforce_invariants(totals)
    if row_count:
        target.write(totals, row_count)
    log.info("published %d rows to %s", row_count, target.folder)
    return row_count


def publish(totals: DataFrame, target: SliceTable) -> int:
    """Overwrite the partitions present in `totals`, and return the number of rows written.

    If a row violates a business invariant, InvariantError is raised and nothing is written.
    """
    with cached(totals):
        return validate_and_write(totals, target)


def run_job(
    spark: SparkSession,
    input_path: str | None = None,
    output_path: str | None = None,
    start_date: date | str | None = None,
    end_date: date | str | None = None,
    country: str | None = None,
    settings: Settings = DEFAULTS,
) -> int:
    """Publish the totals of delivery CSV files, and return the number of rows written.

    Non-empty arguments override the settings. Dates may be formatted as yyyy-MM-dd or yyyyMMdd.
    """
    run_settings = settings.override(
        input_path=input_path,
        output_path=output_path,
        start_date=start_date,
        end_date=end_date,
        country=country,
    )
    run_settings.require_paths()
    lines = read_input(spark, run_settings)
    return publish(summarize(lines, run_settings), get_target(spark, run_settings))


def restore_depot_files(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived depot files into a new folder and return its location."""
    folder = new_folder(spark, "depot-files")
    restore_files(read_table(spark, data_dir, "delivery_csv"), folder)
    return folder


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all depot file lines, including malformed ones, into typed columns by position."""
    return read_csv_files(spark, restore_depot_files(spark, data_dir))


def delivery_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the full job on the depot files with a new target, and return the published rows."""
    run_settings = settings.override(output_path=new_folder(spark, "totals"))
    run_job(spark, restore_depot_files(spark, data_dir), settings=run_settings)
    return get_target(spark, run_settings).read()


def delivery_job_one_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job with arguments that override the defaults: SV, first half of 2024."""
    output_path = new_folder(spark, "totals")
    run_job(
        spark,
        restore_depot_files(spark, data_dir),
        output_path,
        "2024-01-01",
        "20240630",
        "SV",
    )
    return SliceTable(spark, output_path).read()


def aliased_input_job(
    spark: SparkSession, data_dir: str, settings: Settings = SPANISH_INPUT_SETTINGS
) -> DataFrame:
    """Run the full job, resolving columns by their English or Spanish header names."""
    return delivery_job(spark, data_dir, settings)
