"""The line archive: text files stored as a table of `file_name`, `line_no` and `line_text`.

File validation uses this format because it preserves every raw line. This module converts a
directory of files to an archive and back.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    when,
)

from haulbook.functions.text import is_blank
from haulbook.limits import SHUFFLE_PARTITIONS
from haulbook.sources.folders import folder_label, get_writer

LINES_PER_PART = 1_000_000


def header_lines(archive: DataFrame) -> DataFrame:
    """Return the first line of each file as `file_name` and `header`."""
    first_lines = archive.filter(col("line_no") == 1)
    return first_lines.select("file_name", col("line_text").alias("header"))


def content_lines(archive: DataFrame) -> DataFrame:
    """Return all lines except the headers."""
    return archive.filter(col("line_no") > 1)


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files with line numbers. `file_name` is the fully qualified file path.

    Lines are numbered within each input split and offset by the line counts of the preceding
    splits, so a large file is never shuffled into a single task.
    """
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line_text"),
    )
    offset_window = Window.partitionBy("file_name").orderBy("split")
    offsets = (
        lines.groupBy("file_name", "split")
        .count()
        .withColumn("lines_before", F.sum("count").over(offset_window) - col("count"))
    )
    split_line_no = row_number().over(
        Window.partitionBy("file_name", "split").orderBy("read_order")
    )
    return (
        lines.withColumn("read_order", monotonically_increasing_id())
        .join(offsets, ["file_name", "split"])
        .select(
            "file_name",
            (col("lines_before") + split_line_no).alias("line_no"),
            "line_text",
        )
    )


def restore_files(
    archive: DataFrame, path: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Append the archived files to `path`, partitioned as `part=N/file_name=LABEL`.

    Large files are split into parts, each starting with the header, so they can be written in
    parallel. A blank header is written as an empty quoted field, because Spark's CSV reader would
    otherwise treat the first data line as the header. Files with no data lines are skipped.
    """
    part_index = floor((col("line_no") - 2) / lines_per_part)
    data_lines = content_lines(archive).withColumn("part", part_index)
    header = when(~is_blank("header"), col("header")).otherwise('""')
    headers = (
        data_lines.select("part", "file_name")
        .distinct()
        .join(header_lines(archive), "file_name", "left")
        .select("part", "file_name", lit(1).alias("line_no"), header.alias("line_text"))
    )
    sorted_lines = (
        data_lines.unionByName(headers)
        .withColumn("file_name", folder_label(col("file_name")))
        .repartition(SHUFFLE_PARTITIONS.of(archive), "part", "file_name")
        .sortWithinPartitions("part", "file_name", "line_no")
        .drop("line_no")
    )
    get_writer(sorted_lines).mode("append").partitionBy("part", "file_name").text(path)
