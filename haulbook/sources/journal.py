"""A table of lines partitioned by day and country, with crash-safe in-place slice rewrites.

Spark overwrites a partition by deleting it and moving the new one into place. Published totals can
be recomputed after a crash between those steps, but this table holds the only copy of its rows.
New rows are therefore first staged in a write-ahead journal inside the table directory and marked
as ready. The next read or write replays any entry that is ready but not done. As a result, only
one job may use a table at a time.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, count, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from haulbook.functions.dates import format_day
from haulbook.operators.joins import Lookup
from haulbook.sources.folders import (
    Folder,
    OwnedFolder,
    folder_label,
    read_if_written,
    read_partitions,
    replace_partitions,
)
from haulbook.sources.sizing import estimate_task_count

_PARTITION_COLUMNS = ("day", "country_label")
_READY, _DONE = "_READY", "_DONE"


def _partition_values() -> dict[str, Column]:
    return dict(zip(_PARTITION_COLUMNS, (format_day(), folder_label(col("country")))))


class JournaledSlices:
    """A journaled table whose rows have a `country` and a `process_date` (date or yyyyMMdd)."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self._spark = spark
        self._folder = path
        self._journal = f"{path}/_journal"
        self._columns = schema.names
        self._layout = StructType(
            [*schema, *(StructField(name, StringType()) for name in _PARTITION_COLUMNS)]
        )

    def read(self) -> DataFrame:
        """Read the full table."""
        self._recover()
        return read_if_written(self._spark, self._folder, self._layout).select(
            self._columns
        )

    def read_slices_of(self, lines: DataFrame) -> DataFrame:
        """Read the stored rows for the slices present in `lines`.

        Only the matching day partitions are listed. Other slices within those days are pruned too,
        unless there are too many requested slices to inline in the query plan.
        """
        self._recover()
        slice_key = concat_ws("/", *_PARTITION_COLUMNS).alias("slice")
        slice_lookup = Lookup(
            lines.withColumns(_partition_values()).select(slice_key).distinct(),
            ["slice"],
        )
        [days] = slice_lookup.rows.agg(
            collect_set(substring_index("slice", "/", 1))
        ).first()
        is_requested_day = set(days).__contains__
        df = read_partitions(
            self._spark, self._folder, self._layout, "day", is_requested_day
        )
        if slice_lookup.is_small:
            df = df.filter(
                slice_key.isin([key for (key,) in slice_lookup.rows.collect()])
            )
        else:
            df = slice_lookup.join(df.select("*", slice_key), "semi")
        return df.select(self._columns)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the slices present in `df`. After crash recovery, all or none are replaced."""
        self._recover()
        entry = OwnedFolder(self._spark, self._journal, "swap")
        observation = Observation()
        output_df = df.select(self._columns).withColumns(_partition_values())
        observed_df = output_df.observe(observation, count("*").alias("rows"))
        observed_df.write.parquet(f"{entry.location()}/rows")
        entry.touch(_READY)
        self._swap(entry, observation.get["rows"])
        entry.remove()

    def _swap(self, entry: Folder, row_count: int | None = None) -> None:
        staging_path = f"{entry.location()}/rows"
        df = self._spark.read.schema(self._layout).parquet(staging_path)
        replace_partitions(
            df,
            self._folder,
            _PARTITION_COLUMNS,
            row_count,
            estimate_task_count(df, staging_path),
        )
        entry.touch(_DONE)

    def _recover(self) -> None:
        """Replay pending journal entries and mark them as done, leaving them for manual cleanup."""
        for name in Folder(self._spark, self._journal).names():
            entry = Folder(self._spark, f"{self._journal}/{name}")
            if entry.names() & {_READY, _DONE} == {_READY}:
                self._swap(entry)
