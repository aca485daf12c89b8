"""Stream the upload feed, either live from a directory or replayed from the stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from haulbook.schema import FEED_SCHEMA
from haulbook.sources.tables import read_table, table_path
from haulbook.sources.workspace import new_folder
from haulbook.streaming.sinks import StreamJob

BATCH_BYTES_PER_CORE = 128 * 1024 * 1024

FeedJob = Callable[[DataFrame, str], StreamJob]


def batch_limit(spark: SparkSession) -> dict[str, int]:
    """Return the reader option that splits a backlog into micro-batches sized to the cluster."""
    return {
        "maxBytesPerTrigger": BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism
    }


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Stream uploads from Parquet files as they arrive in a directory."""
    return (
        spark.readStream.schema(FEED_SCHEMA).options(**batch_limit(spark)).parquet(path)
    )


def replay(spark: SparkSession, data_dir: str, build_job: FeedJob) -> DataFrame:
    """Run a streaming job directly on the stored feed's files and return the result."""
    # The file source requires a directory or a glob, and the table may be a single file.
    feed_glob = table_path(data_dir, "{delivery_feed}")
    job = build_job(read_feed(spark, feed_glob), new_folder(spark, "stream"))
    job.catch_up()
    return job.result()


def replay_with_restart(
    spark: SparkSession, data_dir: str, build_job: FeedJob
) -> DataFrame:
    """Stream the first half of the stored feed, then restart from the checkpoint for the rest."""
    feed = read_table(spark, data_dir, "delivery_feed")
    [median_id] = feed.agg(percentile_approx("feed_id", 0.5, 100)).first()
    landing_dir = new_folder(spark, "uploads")
    job_dir = new_folder(spark, "stream")
    in_first_half = col("feed_id") <= lit(median_id)
    for split_df in (feed.filter(in_first_half), feed.filter(~in_first_half)):
        split_df.write.mode("append").parquet(landing_dir)
        job = build_job(read_feed(spark, landing_dir), job_dir)
        job.catch_up()
    return job.result()
