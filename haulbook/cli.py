"""Command-line interface for running the batch job, a streaming job or any built-in job."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import SparkSession

from haulbook.catalog import get_default_settings, get_jobs, get_job_description
from haulbook.operators.invariants import InvariantError
from haulbook.plans.job import run_job
from haulbook.plans.periods import publish_in_periods
from haulbook.quality.headers import read_input
from haulbook.quality.reconciliation import count_by_status, reconcile
from haulbook.settings import (
    ALL_DATES,
    DEFAULTS,
    Settings,
    SettingsError,
    load_settings,
)
from haulbook.sources.csv_files import read_csv_files
from haulbook.sources.line_archive import archive_files
from haulbook.sources.slices import get_target
from haulbook.sources.tables import table_path
from haulbook.sources.workspace import workspace
from haulbook.streaming.deliveries import keep_totals_current, pass_on_once
from haulbook.streaming.feed import read_feed
from haulbook.streaming.ingest import ingest_files, read_landing_files
from haulbook.streaming.matching import match_bonuses
from haulbook.streaming.monitors import (
    watch_lateness,
    watch_rejects,
    watch_sessions,
    watch_units,
)

# These two failures are not retryable. Any other failure exits with status 1 and may be retried.
EXIT_INVALID_SETTINGS = 2
EXIT_INVARIANT_VIOLATED = 3

# Stream name -> (source reader, job builder).
_STREAMS = {
    "files": (read_landing_files, ingest_files),
    "dedup": (read_feed, pass_on_once),
    "totals": (read_feed, keep_totals_current),
    "bonuses": (read_feed, match_bonuses),
    "rejects": (read_feed, watch_rejects),
    "units": (read_feed, watch_units),
    "lateness": (
        read_feed,
        lambda feed_df, output_dir, _: watch_lateness(feed_df, output_dir),
    ),
    "sessions": (read_feed, watch_sessions),
}


def _spark() -> SparkSession:
    return SparkSession.builder.appName("haulbook").getOrCreate()


def _settings(arguments: argparse.Namespace, base: Settings) -> Settings:
    return load_settings(*arguments.settings, base=base).override(
        start_date=arguments.start_date,
        end_date=arguments.end_date,
        country=arguments.country,
    )


def _settings_with_paths(
    arguments: argparse.Namespace, base: Settings = DEFAULTS
) -> Settings:
    paths = {"input_path": arguments.input, "output_path": arguments.output}
    settings = _settings(arguments, base).override(**paths)
    settings.require_paths()
    return settings


def _run(arguments: argparse.Namespace) -> None:
    """Aggregate delivery CSV files and publish the totals."""
    settings = _settings_with_paths(arguments)
    run_job(_spark(), settings=settings)
    if arguments.show:
        get_target(_spark(), settings).read_run(settings).show()


def _backfill(arguments: argparse.Namespace) -> None:
    """Backfill a date range one period at a time; rerun the command to resume."""
    settings = _settings_with_paths(arguments)
    lines_df = read_input(_spark(), settings)
    target = get_target(_spark(), settings)
    publish_in_periods(lines_df, target, arguments.run_id, settings, arguments.days)


def _reconcile(arguments: argparse.Namespace) -> None:
    """Compare the published partitions with what a run would publish now. Writes nothing."""
    settings = _settings_with_paths(arguments, ALL_DATES)
    lines_df = read_input(_spark(), settings)
    status_df = reconcile(
        get_target(_spark(), settings).read_run(settings), lines_df, settings
    )
    count_by_status(status_df).show()


def _stream(arguments: argparse.Namespace) -> None:
    """Stream files from a landing directory; rerun the command to resume."""
    settings = _settings_with_paths(arguments)
    read_source, build_job = _STREAMS[arguments.name]
    job = build_job(
        read_source(_spark(), settings.input_path), settings.output_path, settings
    )
    if arguments.every:
        job.start(processingTime=arguments.every).awaitTermination()
    else:
        job.catch_up()
        job.result().show()


def _load(arguments: argparse.Namespace) -> None:
    """Load delivery CSV files into the Parquet tables that the built-in jobs read."""
    input_path = arguments.input
    data_dir = arguments.data_dir
    read_csv_files(_spark(), input_path).write.parquet(
        table_path(data_dir, "deliveries")
    )
    archive_files(_spark(), input_path).write.parquet(
        table_path(data_dir, "delivery_csv")
    )


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a built-in job. Full-history reports ignore the date and country filters."""
    job = get_jobs()[arguments.name]
    if base := get_default_settings(job):
        job = partial(job, settings=_settings(arguments, base))
    elif _settings(arguments, DEFAULTS) != DEFAULTS:
        raise SettingsError(f"{arguments.name} takes no settings")
    with workspace(_spark()):
        result_df = job(_spark(), arguments.data_dir)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    """List the built-in jobs."""
    for name, job in sorted(get_jobs().items()):
        print(f"{name:30}{get_job_description(job)}")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings", action="append", default=[], help="TOML file; later ones win"
    )
    common.add_argument("--start-date", help="first day, as yyyy-MM-dd or yyyyMMdd")
    common.add_argument("--end-date", help="last day, likewise")
    common.add_argument("--country", help="the only country to process")
    paths = argparse.ArgumentParser(add_help=False)
    paths.add_argument("--input", help="file or folder to read")
    paths.add_argument("--output", help="folder to write to")

    parser = argparse.ArgumentParser(prog="haulbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: object
    ) -> argparse.ArgumentParser:
        summary = action.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run, common, paths)
    run.add_argument(
        "--show", action="store_true", help="print some of the published rows"
    )

    backfill = add_command("backfill", _backfill, common, paths)
    backfill.add_argument(
        "--run-id", required=True, help="name under which progress is recorded"
    )
    backfill.add_argument(
        "--days", type=int, help="length of a period (default: calendar months)"
    )

    add_command("reconcile", _reconcile, common, paths)

    stream = add_command("stream", _stream, common, paths)
    stream.add_argument("name", choices=_STREAMS)
    stream.add_argument(
        "--every", help='such as "1 minute" (default: catch up, then stop)'
    )

    load = add_command("load", _load)
    load.add_argument("--input", required=True, help="CSV file or folder")
    load.add_argument("--data-dir", required=True, help="folder for the new tables")

    job = add_command("job", _run_job, common)
    job.add_argument("name", choices=sorted(get_jobs()), metavar="NAME")
    job.add_argument("--data-dir", required=True, help="folder that holds the tables")
    job.add_argument(
        "--output", help="new folder for the result (default: print some rows)"
    )

    add_command("list", _list_jobs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("haulbook").setLevel(logging.INFO)
    try:
        arguments.action(arguments)
    except InvariantError as error:
        print(f"stopped: {error}", file=sys.stderr)
        return EXIT_INVARIANT_VIOLATED
    except SettingsError as error:
        print(f"bad settings: {error}", file=sys.stderr)
        return EXIT_INVALID_SETTINGS
    return 0
