"""Tests that streams match batch results regardless of micro-batch boundaries and replays."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from haulbook import Settings, limits
from haulbook.catalog import get_equivalent_sql
from haulbook.schema import BUSINESS_KEY, FEED_SCHEMA
from haulbook.sources.tables import table_path
from haulbook.sources.workspace import materialize
from haulbook.streaming import deliveries, matching, monitors
from haulbook.streaming.feed import read_feed
from haulbook.streaming.ingest import ingest_files, read_landing_files
from haulbook.streaming.sinks import KeyedTable
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    data_files,
    line,
    collect_sorted_rows,
    run_sql,
    sql_rows,
)

# Maps each stream builder to the catalog job whose SQL defines its expected final result.
STREAMS = {
    deliveries.keep_totals_current: deliveries.stream_delivery_job,
    deliveries.pass_on_once: deliveries.stream_dedup,
    matching.match_bonuses: matching.stream_bonus_match,
    monitors.watch_rejects: monitors.stream_reject_rates,
    monitors.watch_units: monitors.stream_sliding_units,
    monitors.watch_lateness: monitors.stream_slice_lateness,
    monitors.watch_sessions: monitors.stream_upload_sessions,
}


def delete_checkpoint_commit(stream_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit to simulate a crash between writing its output and committing."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (stream_dir / "checkpoint" / "commits" / name).unlink(
            missing_ok=name.endswith("crc")
        )


def ingest_uploads(spark, build, stream_dir: Path, uploads):
    """Write uploads to a landing file, restart the stream, and return its job once caught up."""
    landing_dir = stream_dir / "landing"
    landing_dir.mkdir(exist_ok=True)
    pq.write_table(uploads, landing_dir / f"{len(data_files(landing_dir))}.parquet")
    job = build(read_feed(spark, str(landing_dir)), str(stream_dir))
    job.catch_up()
    return job


def make_feed_table(*timed_lines: tuple[int, dict]):
    base_time = datetime(2025, 1, 14, 12)
    rows = (
        {
            "feed_id": minute,
            "received_at": base_time + timedelta(minutes=minute),
            **fields,
        }
        for minute, fields in timed_lines
    )
    return make_arrow_table("delivery_feed", rows)


@pytest.fixture(scope="module")
def after_crash(spark, awkward_dir, tmp_path_factory) -> dict:
    """Run each stream on a random half of the feed, simulate a crash, then ingest the rest."""
    feed = pq.read_table(table_path(awkward_dir, "delivery_feed"))
    feed = feed.take(random.Random(0).sample(range(len(feed)), len(feed)))

    def run_with_crash(build, stream_dir: Path):
        ingest_uploads(spark, build, stream_dir, feed[: len(feed) // 2])
        delete_checkpoint_commit(stream_dir, batch_id=0)
        return (
            ingest_uploads(spark, build, stream_dir, feed[len(feed) // 2 :])
            .result()
            .toArrow()
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            build: pool.submit(run_with_crash, build, tmp_path_factory.mktemp("stream"))
            for build in STREAMS
        }


@pytest.mark.parametrize(
    "build", [build for build, job in STREAMS.items() if get_equivalent_sql(job)]
)
def test_stream_matches_equivalent_sql_after_crash(after_crash, awkward_dir, build):
    expected = run_sql(awkward_dir, get_equivalent_sql(STREAMS[build]))
    assert_same_rows(after_crash[build].result(), expected)


def test_dedup_emits_each_key_exactly_once_after_crash(after_crash, awkward_dir):
    valid_rows = sql_rows(
        awkward_dir,
        """
        SELECT country, real_day, transport_id, route_id, delivery_type, material_id, quantity,
            unit, unit_price
        FROM feed_lines WHERE is_valid
        """,
    )
    result = after_crash[deliveries.pass_on_once].result()
    emitted_rows = collect_sorted_rows(result, *BUSINESS_KEY, "unit", "unit_price")

    assert set(emitted_rows) <= set(valid_rows)
    assert (
        len(emitted_rows)
        == len({row[:-2] for row in emitted_rows})
        == len({row[:-2] for row in valid_rows})
    )


def test_late_duplicate_replaces_existing_line_and_rewrites_only_its_partition(
    spark, tmp_path
):
    initial_uploads = make_feed_table((0, line()), (1, line(country="SV")))
    ingest_uploads(spark, deliveries.keep_totals_current, tmp_path, initial_uploads)
    files_before = data_files(tmp_path / "totals")

    late_duplicate = make_feed_table((90_000, line(unit="CS", unit_price=9)))
    job = ingest_uploads(
        spark, deliveries.keep_totals_current, tmp_path, late_duplicate
    )

    totals = collect_sorted_rows(job.result(), "country", "unit_price", "total_units")
    assert totals == [("GT", 9, 100), ("SV", 2.5, 5)]
    assert all(
        "country=GT" in file for file in files_before ^ data_files(tmp_path / "totals")
    )


def test_late_lines_skip_other_countries_and_keep_one_file_per_partition(
    spark, tmp_path
):
    ingest_uploads(
        spark,
        deliveries.keep_totals_current,
        tmp_path,
        make_feed_table((0, line(country="SV"))),
    )
    [other_country_file] = data_files(tmp_path / "lines")
    # Corrupt the file so that any attempt to read it fails.
    (tmp_path / "lines" / other_country_file).write_text("not parquet")
    for i in range(1, 21):
        late_upload = make_feed_table((i, line(quantity=i)))
        pq.write_table(late_upload, tmp_path / "landing" / f"{i}.parquet")

    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1)
    job = deliveries.keep_totals_current(
        reader.parquet(str(tmp_path / "landing")), str(tmp_path)
    )
    job.catch_up()

    assert collect_sorted_rows(job.result(), "country", "total_units") == [
        ("GT", 210),
        ("SV", 5),
    ]
    assert len(data_files(tmp_path / "lines")) == 2


def test_replay_is_idempotent_with_deduplication_disabled(spark, tmp_path):
    build = partial(
        deliveries.keep_totals_current, settings=Settings(drop_duplicates=False)
    )
    ingest_uploads(spark, build, tmp_path, make_feed_table((0, line()), (1, line())))
    delete_checkpoint_commit(tmp_path, batch_id=0)

    job = ingest_uploads(spark, build, tmp_path, make_feed_table((2, line())))

    assert collect_sorted_rows(job.result(), "total_units") == [(15,)]


def test_skewed_key_matches_are_complete_and_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(limits.MAX_GROUP_ROWS.key, "1600")
    skewed_df = session.range(1_000).select(
        *(lit(value).alias(name) for name, value in line().items()),
        col("id").alias("feed_id"),
        expr("TIMESTAMP_NTZ '2025-01-14 12:00'").alias("received_at"),
        (col("id") < 400).alias("is_bonus"),
        (col("id") % 2).alias("batch_id"),
    )

    pairs_df = matching.find_batch_matches(materialize(skewed_df), batch_id=1)
    actual = collect_sorted_rows(
        pairs_df.select("bonus_feed_id", "routine_feed_id", spark_partition_id())
    )

    expected = [(a, b) for a in range(400) for b in range(400, 1_000) if a % 2 or b % 2]
    assert sorted(pair[:2] for pair in actual) == expected
    assert max(Counter(pair[2] for pair in actual).values()) < len(actual) / 5


def test_late_upload_merges_two_sessions(spark, tmp_path):
    initial_uploads = make_feed_table((0, line()), (60, line()), (91, line()))
    job = ingest_uploads(spark, monitors.watch_sessions, tmp_path, initial_uploads)
    assert collect_sorted_rows(job.result(), "row_count") == [(1,), (1,), (1,)]

    job = ingest_uploads(
        spark, monitors.watch_sessions, tmp_path, make_feed_table((30, line()))
    )
    assert collect_sorted_rows(job.result(), "row_count") == [(1,), (3,)]


def test_landing_files_are_ingested_exactly_once_after_crash(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(file_name: str):
        # One valid line, a blank line and a synthetic footer.
        (landing_dir / file_name).write_text(
            "header\nGT,20250114,1,1,ZPRE,AA000001,1,2,CS\n\n1 line sent\n"
        )
        job = ingest_files(read_landing_files(spark, str(landing_dir)), str(tmp_path))
        job.catch_up()
        return job.result()

    write_and_ingest("first.csv")
    delete_checkpoint_commit(tmp_path, batch_id=0)

    assert collect_sorted_rows(write_and_ingest("sent + again.csv")) == [
        ("first.csv", 1, 1, 40),
        ("sent + again.csv", 1, 1, 40),
    ]


def test_keyed_table_reads_only_latest_snapshot_and_later_changes(spark, tmp_path):
    def make_batch(**values: str):
        rows = ", ".join(f"('{key}', int({value}))" for key, value in values.items())
        return spark.sql(f"VALUES {rows}").toDF("key", "value")

    table = KeyedTable(
        spark, str(tmp_path), make_batch(a="1").schema, ["key"], batches_per_snapshot=2
    )
    table.update(make_batch(a="1", b="1", c="1"), batch_id=0)
    for _ in ("first attempt", "replay"):
        table.update(make_batch(b="2"), batch_id=1)
    table.update(make_batch(c="NULL"), batch_id=2)
    for file in data_files(tmp_path / "changes" / "batch_id=0"):
        # Corrupt the file so that any attempt to read it fails.
        (tmp_path / "changes" / "batch_id=0" / file).write_text("not parquet")

    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2), ("c", None)]
    for batch_id in range(3, 9):
        table.update(make_batch(b=str(batch_id)), batch_id)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 8), ("c", None)]
    assert len(list((tmp_path / "snapshots").glob("*=*"))) == 2
