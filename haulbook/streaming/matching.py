"""Match uploaded bonus lines to their corresponding routine lines.

A stream-stream join without a watermark would keep every upload in state indefinitely. Instead,
uploads are stored in a table partitioned by received date, and each micro-batch reads only the
partitions within its rows' match window. A pair is emitted by the batch that completes it.
"""

from datetime import timedelta
from functools import partial
from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from haulbook.functions.dates import epoch_micros, format_day
from haulbook.functions.lines import has_quantity, is_bonus, is_counted, all_not_null
from haulbook.limits import SHUFFLE_PARTITIONS, MAX_GROUP_ROWS
from haulbook.operators.joins import Lookup
from haulbook.schema import LOAD
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.workspace import cached, workspace
from haulbook.streaming.feed import replay
from haulbook.streaming.sinks import BatchTable, DailyBatchTable, StreamJob

DEFAULT_MATCH_WINDOW = timedelta(hours=2)

_DELIVERY_KEY = (*LOAD, "material_id")
_BUCKET_KEY = [*_DELIVERY_KEY, "bucket"]
_MATCH_SCHEMA = """
    bonus_feed_id bigint, routine_feed_id bigint, route_id int, material_id string,
    lag_micros bigint
"""


def _assign_time_buckets(uploads_df: DataFrame, window_micros: int) -> DataFrame:
    """Assign routine lines to one time bucket and bonus lines to the one or two in their window."""
    timestamp = epoch_micros("received_at")
    width = 2 * window_micros + 1
    offset = when(col("is_bonus"), window_micros).otherwise(0)
    buckets = sequence(
        floor((timestamp - offset) / width), floor((timestamp + offset) / width)
    )
    return uploads_df.withColumn("moment", timestamp).withColumn(
        "bucket", explode(buckets)
    )


def _tile_skewed_buckets(df: DataFrame) -> DataFrame:
    """Salt skewed buckets by splitting both sides into blocks, with one `tile` per block pair.

    A retry storm is small in bytes but produces many pairs, so AQE cannot detect the skew. Detect
    it from row counts instead and, if found, pin the partition count to prevent coalescing.
    """
    block_rows = isqrt(MAX_GROUP_ROWS.of(df))
    is_bonus_line = col("is_bonus")
    height = col("height")
    width = col("width")
    grid_sizes_df = df.groupBy(_BUCKET_KEY).agg(
        ceil(count_if(is_bonus_line) / block_rows).alias("height"),
        ceil(count_if(~is_bonus_line) / block_rows).alias("width"),
        count("*").alias("lines"),
    )
    skew_lookup = Lookup(
        grid_sizes_df.filter(height * width > 1), _BUCKET_KEY, uses=col("lines")
    )
    if not skew_lookup.row_count:
        return df.withColumn("tile", lit(0))
    grid_row, grid_column = (
        pmod(xxhash64("feed_id"), size) for size in (height, width)
    )
    row_tiles = sequence(grid_row * width, (grid_row + 1) * width - 1)
    column_tiles = sequence(grid_column, height * width - 1, width)
    return (
        skew_lookup.join(df, "left")
        .fillna({"height": 1, "width": 1})
        .withColumn(
            "tile", explode(when(is_bonus_line, row_tiles).otherwise(column_tiles))
        )
        .repartition(SHUFFLE_PARTITIONS.of(df), *_BUCKET_KEY, "tile")
    )


def find_batch_matches(
    uploads_df: DataFrame, batch_id: int, reach: timedelta = DEFAULT_MATCH_WINDOW
) -> DataFrame:
    """Return the matched pairs in `uploads_df` whose later line arrived in the given batch."""
    window_micros = reach // timedelta(microseconds=1)
    tiled_df = _tile_skewed_buckets(_assign_time_buckets(uploads_df, window_micros))

    def select_side(side: str, df: DataFrame) -> DataFrame:
        prefixed_columns = (
            col(name).alias(f"{side}_{name}") for name in ("feed_id", "moment")
        )
        return df.filter(col("is_bonus") == (side == "bonus")).select(
            *_BUCKET_KEY, "tile", *prefixed_columns
        )

    def join_sides(bonus_df: DataFrame, routine_df: DataFrame) -> DataFrame:
        return select_side("bonus", bonus_df).join(
            select_side("routine", routine_df), [*_BUCKET_KEY, "tile"]
        )

    new_df = tiled_df.filter(col("batch_id") == batch_id)
    previous_df = tiled_df.filter(col("batch_id") < batch_id)
    lag = (col("bonus_moment") - col("routine_moment")).alias("lag_micros")
    return (
        join_sides(new_df, tiled_df)
        .union(join_sides(previous_df, new_df))
        .select("bonus_feed_id", "routine_feed_id", "route_id", "material_id", lag)
        .filter(F.abs("lag_micros") <= window_micros)
    )


def match_bonuses(
    feed: DataFrame,
    folder: str,
    settings: Settings = DEFAULTS,
    reach: timedelta = DEFAULT_MATCH_WINDOW,
) -> StreamJob:
    """Join bonus and routine uploads on load and material when received at most `reach` apart."""
    spark = feed.sparkSession
    eligible_df = feed.filter(
        all_not_null(*_DELIVERY_KEY) & has_quantity() & is_counted(settings)
    ).select(
        "feed_id", "received_at", *_DELIVERY_KEY, is_bonus(settings).alias("is_bonus")
    )
    received_at = col("received_at")
    day = format_day(received_at.cast("date"))
    uploads = DailyBatchTable(spark, f"{folder}/uploads", eligible_df.schema, day)
    matches = BatchTable(spark, f"{folder}/matches", StructType.fromDDL(_MATCH_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            row_count = batch_df.count()
            if not row_count:
                return
            uploads.append(batch_df, batch_id, row_count)
            date_range = sequence(
                (received_at - reach).cast("date"), (received_at + reach).cast("date")
            )
            window_days_df = batch_df.select(
                explode(date_range).alias("day")
            ).distinct()
            [days] = window_days_df.agg(collect_set(format_day("day"))).first()
        with workspace(spark):
            matches.append(
                find_batch_matches(uploads.read_days(days), batch_id, reach), batch_id
            )

    writer = eligible_df.writeStream.foreachBatch(process_batch)
    return StreamJob(spark, folder, writer, lambda: matches.read().drop("batch_id"))


def stream_bonus_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each uploaded bonus line to the routine lines received within two hours of it."""
    return replay(spark, data_dir, partial(match_bonuses, settings=settings))
