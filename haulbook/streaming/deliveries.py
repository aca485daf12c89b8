"""Streaming version of the batch job: deduplicate uploads and incrementally update the totals."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulbook.operators.columns import with_parsed_date
from haulbook.operators.rules import in_scope, is_valid
from haulbook.operators.totals import summarize, deduplicate_valid_lines
from haulbook.plans.job import publish
from haulbook.schema import BUSINESS_KEY, LINE_COLUMNS, LINE_SCHEMA
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.journal import JournaledSlices
from haulbook.sources.slices import SliceTable, get_target
from haulbook.sources.workspace import measure, workspace
from haulbook.streaming.feed import replay_with_restart
from haulbook.streaming.sinks import BatchTable, StreamJob, with_batch_id


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch by business key.

    Unlike an aggregation, streaming deduplication has no map-side combine and shuffles every row.
    This step keeps a retry storm on one key from overloading the task that holds its state.
    """
    key_columns = list(BUSINESS_KEY)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(key_columns)).append_column(
                "row", [range(len(batch))]
            )
            first_rows = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)


def pass_on_once(
    feed: DataFrame, folder: str, settings: Settings = DEFAULTS
) -> StreamJob:
    """Append the first valid upload for each business key to a table, dropping duplicates."""
    spark = feed.sparkSession
    valid_df = with_parsed_date(feed.filter(is_valid(settings))).select(*LINE_COLUMNS)
    deduplicated_df = _deduplicate_arrow_batches(valid_df).dropDuplicates(
        list(BUSINESS_KEY)
    )
    table = BatchTable(spark, f"{folder}/lines", deduplicated_df.schema)
    writer = deduplicated_df.writeStream.foreachBatch(table.append)
    return StreamJob(spark, folder, writer, lambda: table.read().drop("batch_id"))


def keep_totals_current(
    feed: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    target: SliceTable | None = None,
) -> StreamJob:
    """Publish the feed's totals to `target`, which defaults to `totals` under `folder`.

    A late duplicate can supersede a line that was already counted, so valid lines are stored in a
    history table by day and country. Each micro-batch reads and merges into only the affected
    slices, then recomputes, validates and overwrites their totals. An invariant violation stops the
    stream before the target is modified.
    """
    settings.require_independent_slices()
    spark = feed.sparkSession
    target = target or get_target(
        spark, settings.override(output_path=f"{folder}/totals")
    )
    history = JournaledSlices(spark, f"{folder}/lines", with_batch_id(LINE_SCHEMA))

    def merge_with_history(lines: DataFrame, batch_id: int) -> DataFrame:
        """Merge idempotently: replayed lines are deduplicated, or else replaced by batch ID."""
        existing_df = history.read_slices_of(lines)
        batch_id_col = lit(batch_id).cast("bigint")
        new_df = lines.withColumn("batch_id", batch_id_col)
        if settings.drop_duplicates:
            return deduplicate_valid_lines(
                existing_df.union(new_df), settings
            ).withColumn("batch_id", batch_id_col)
        return existing_df.filter(col("batch_id") != batch_id).union(new_df)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark):
            lines, row_count, _ = measure(deduplicate_valid_lines(batch_df, settings))
            if row_count:
                history.replace(merge_with_history(lines, batch_id))
                publish(summarize(history.read_slices_of(lines), settings), target)

    writer = feed.filter(in_scope(settings)).writeStream.foreachBatch(process_batch)
    return StreamJob(spark, folder, writer, target.read)


def stream_dedup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each valid uploaded delivery exactly once, regardless of repeated or late retries."""
    return replay_with_restart(
        spark, data_dir, partial(pass_on_once, settings=settings)
    )


def stream_delivery_job(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and return delivery totals from the upload stream, using the batch job's rules."""
    return replay_with_restart(
        spark, data_dir, partial(keep_totals_current, settings=settings)
    )
