"""Upsert corrected extracts into a table of clean lines, with one row per business key.

A merge rewrites only the affected partitions, using a journal for crash recovery. Each row retains
the unit and price from the initial load. `merge_action` is derived from those values, so merges are
idempotent and order-independent.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, min_by, struct, when
from pyspark.sql.types import StructType

from haulbook.operators.columns import with_parsed_date
from haulbook.operators.dedup import dedup_priority
from haulbook.operators.totals import clean, deduplicate_valid_lines
from haulbook.schema import BUSINESS_KEY, LINE_COLUMNS
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.folders import Folder
from haulbook.sources.journal import JournaledSlices
from haulbook.sources.tables import read_deliveries, read_table
from haulbook.sources.workspace import materialize, new_folder

_SCHEMA = """
    country string, process_date date, transport_id int, route_id int, delivery_type string,
    material_id string, quantity int, unit string, unit_price decimal(10,2), revision int,
    first_unit string, first_price decimal(10,2), resent boolean
"""
_HISTORY_COLUMNS = ("first_unit", "first_price", "resent")


class CleanTable:
    """A table of clean delivery lines stored in one folder."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS
    ) -> None:
        self._folder = Folder(spark, folder)
        self._slices = JournaledSlices(spark, folder, StructType.fromDDL(_SCHEMA))
        self._settings = replace(
            settings, drop_duplicates=True, duplicate_key=BUSINESS_KEY
        )

    def create(self, lines: DataFrame) -> None:
        """Clean raw lines and store them as revision 0."""
        if self._folder.partition_values("day"):
            raise FileExistsError(f"{self._folder.location()} is not empty")
        initial_load = clean(lines, self._settings).withColumns(
            {
                "revision": lit(0),
                "first_unit": col("unit"),
                "first_price": col("unit_price"),
                "resent": lit(False),
            }
        )
        self._slices.replace(initial_load)

    def merge(self, resends: DataFrame) -> None:
        """Upsert `resends` by business key. Rows are never deleted.

        The highest revision is kept, with ties broken by deduplication priority.
        """
        deduplicated = deduplicate_valid_lines(
            resends, self._settings, within=["revision"]
        )
        updates = materialize(
            with_parsed_date(deduplicated).withColumn("resent", lit(True))
        )
        if not updates.isEmpty():
            existing = self._slices.read_slices_of(updates)
            candidates = existing.unionByName(updates, allowMissingColumns=True)
            self._slices.replace(self._winners(candidates))

    def read(self) -> DataFrame:
        """Return the lines with their `revision` and `merge_action`."""
        same_price = col("unit_price").eqNullSafe(col("first_price"))
        action = (
            when(~col("resent"), "kept")
            .when(isnull("first_unit"), "inserted")
            .when((col("unit") == col("first_unit")) & same_price, "unchanged")
            .otherwise("updated")
        )
        return self._slices.read().select(
            *LINE_COLUMNS, "revision", action.alias("merge_action")
        )

    def _winners(self, candidates: DataFrame) -> DataFrame:
        priority = struct(
            -col("revision").cast("bigint"), dedup_priority(self._settings)
        )
        latest_records = candidates.groupBy(*BUSINESS_KEY).agg(
            min_by(struct("unit", "unit_price", "revision"), priority).alias("winner"),
            *(F.max(name).alias(name) for name in _HISTORY_COLUMNS),
        )
        return latest_records.select(*BUSINESS_KEY, "winner.*", *_HISTORY_COLUMNS)


def upsert_resends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the clean deliveries into a table, upsert the corrected lines, and return the result."""
    table = CleanTable(spark, new_folder(spark, "clean-lines"), settings)
    table.create(read_deliveries(spark, data_dir))
    table.merge(read_table(spark, data_dir, "delivery_resends"))
    return table.read()
