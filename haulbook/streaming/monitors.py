"""Streaming monitoring metrics for the upload feed.

These stateful aggregations have no watermark, since lines can arrive months late and must still be
counted. Each task partially aggregates its rows before the state update, so hot keys are cheap.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lag, window

from haulbook.functions.lines import (
    has_quantity,
    has_convertible_unit,
    is_bonus,
    all_not_null,
)
from haulbook.operators.columns import filter_valid_dates
from haulbook.operators.rules import is_valid
from haulbook.operators.totals import sum_columns, with_class_units
from haulbook.schema import SLICE
from haulbook.settings import DEFAULTS, Settings
from haulbook.streaming.feed import replay
from haulbook.streaming.sinks import StreamJob, upsert_aggregate


def _with_window_start(df: DataFrame) -> DataFrame:
    return df.select(col("window.start").alias("window_start"), "*").drop("window")


def watch_rejects(
    feed: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    min_rows: int = 5,
    alert_percent: int = 10,
) -> StreamJob:
    """Track the reject rate per hour and country, flagging rates above the alert threshold."""
    row_count = col("row_count")
    rejected_rows = col("rejected_rows")
    hourly_df = (
        feed.groupBy(window("received_at", "1 hour"), "country")
        .agg(
            count("*").alias("row_count"),
            count_if(~is_valid(settings)).alias("rejected_rows"),
        )
        .withColumn("reject_share", rejected_rows / row_count)
        .withColumn(
            "alert",
            (row_count >= min_rows) & (rejected_rows * 100 > row_count * alert_percent),
        )
    )
    return upsert_aggregate(
        _with_window_start(hourly_df), ["window_start", "country"], folder
    )


def watch_units(
    feed: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Sum the uploaded units per route over 24-hour windows that slide every six hours."""
    eligible_df = feed.filter(
        all_not_null("route_id") & has_quantity() & has_convertible_unit(settings)
    )
    windowed_df = (
        with_class_units(eligible_df, settings)
        .groupBy(window("received_at", "24 hours", "6 hours"), "route_id")
        .agg(
            count("*").alias("row_count"), *sum_columns("routine_units", "bonus_units")
        )
    )
    return upsert_aggregate(
        _with_window_start(windowed_df), ["window_start", "route_id"], folder
    )


def watch_lateness(feed: DataFrame, folder: str, grace_days: int = 1) -> StreamJob:
    """Track each slice's arrival times and count the lines more than `grace_days` days late."""
    delay_days = datediff(col("received_at").cast("date"), "process_date")
    lateness_df = (
        filter_valid_dates(feed.filter(all_not_null("country")))
        .groupBy(*SLICE)
        .agg(
            count("*").alias("row_count"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count_if(delay_days > grace_days).alias("late_rows"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    return upsert_aggregate(lateness_df, SLICE, folder)


def watch_sessions(
    feed: DataFrame, folder: str, settings: Settings = DEFAULTS, pause_minutes: int = 30
) -> StreamJob:
    """Sessionize each vehicle's uploads, splitting on gaps longer than `pause_minutes`.

    Without a watermark, Spark's session windows rewrite every session in every batch. State is
    instead kept per tumbling window of the gap duration, which cannot span two sessions, and
    adjacent windows are merged on read. A late upload that bridges two sessions then updates
    only one state row.
    """
    gap_duration = f"{pause_minutes} minutes"
    windowed_df = (
        feed.filter(all_not_null("transport_id"))
        .groupBy(window("received_at", gap_duration), "transport_id")
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count("*").alias("row_count"),
            count_if(is_bonus(settings)).alias("bonus_rows"),
        )
    )

    def merge_into_sessions(df: DataFrame) -> DataFrame:
        vehicle_window = Window.partitionBy("transport_id").orderBy("window_start")
        gap = col("first_received") - lag("last_received").over(vehicle_window)
        return (
            df.withColumn("resumed", gap > expr(f"INTERVAL {gap_duration}"))
            .withColumn("session", count_if("resumed").over(vehicle_window))
            .groupBy("transport_id", "session")
            .agg(
                F.min("first_received").alias("first_received"),
                F.max("last_received").alias("last_received"),
                *sum_columns("row_count", "bonus_rows"),
            )
            .drop("session")
        )

    key_columns = ["window_start", "transport_id"]
    return upsert_aggregate(
        _with_window_start(windowed_df), key_columns, folder, merge_into_sessions
    )


def stream_reject_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the upload reject rate per country and hour, with alert flags."""
    return replay(spark, data_dir, partial(watch_rejects, settings=settings))


def stream_sliding_units(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the routine and bonus units uploaded per route over 24-hour sliding windows."""
    return replay(spark, data_dir, partial(watch_units, settings=settings))


def stream_slice_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arrival metrics per slice, to help decide when a day is safe to publish."""
    return replay(spark, data_dir, watch_lateness)


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the upload sessions for each vehicle."""
    return replay(spark, data_dir, partial(watch_sessions, settings=settings))
