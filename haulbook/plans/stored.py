"""Validate externally computed totals, publish the valid ones and read them back."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, when

from haulbook.operators.invariants import (
    InvariantError,
    count_violations,
    invariant_report,
)
from haulbook.operators.joins import Lookup
from haulbook.schema import UNIT_TOTALS_SCHEMA
from haulbook.sources.slices import SliceTable, new_target
from haulbook.sources.tables import read_table

log = logging.getLogger(__name__)


class PartialPublishError(InvariantError):
    """Raised when some countries fail validation and are not published.

    The counts are summed over those countries; `outcome` holds the per-country results.
    """

    def __init__(
        self, failing_rows: int, violations: dict[str, int], outcome: DataFrame
    ) -> None:
        super().__init__(failing_rows, violations)
        self.outcome = outcome


def publish_by_country(totals: DataFrame, target: SliceTable) -> DataFrame:
    """Publish each country's totals on an all-or-nothing basis.

    All countries are validated in one pass, and the valid ones are written in one job. Returns
    each country's `row_count`, `failing_rows`, violations per invariant (`rules`) and `status`.
    If any country fails, raises PartialPublishError after the others have been published.
    """
    country_stats = Lookup(count_violations(totals, "country"), ["country"])
    is_valid = col("failing_rows") == 0
    [(valid_row_count, failing_row_count)] = country_stats.rows.agg(
        F.sum(when(is_valid, col("row_count"))), F.sum("failing_rows")
    ).collect()
    if valid_row_count:
        target.write(country_stats.join(totals).filter(is_valid), valid_row_count)

    outcome = country_stats.rows.withColumn(
        "status", when(is_valid, "published").otherwise("stopped")
    )
    if failing_row_count:
        violated_rules = outcome.select(inline("rules")).filter(col("violations") > 0)
        violations = dict(
            sorted(violated_rules.groupBy("rule").sum("violations").collect())
        )
        raise PartialPublishError(failing_row_count, violations, outcome)
    return outcome


def write_stored_totals(spark: SparkSession, data_dir: str) -> SliceTable:
    """Write the stored totals to a new target, partitioned by slice, without validation."""
    target = new_target(spark, UNIT_TOTALS_SCHEMA)
    stored_totals = read_table(spark, data_dir, "stored_totals")
    target.write(stored_totals, stored_totals.count())
    return target


def gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored totals that violate each business invariant."""
    return invariant_report(read_table(spark, data_dir, "stored_totals"))


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored totals for countries that pass validation and report target row counts."""
    target = new_target(spark, UNIT_TOTALS_SCHEMA)
    try:
        outcome = publish_by_country(
            read_table(spark, data_dir, "stored_totals"), target
        )
    except PartialPublishError as error:
        log.warning("some countries were not published: %s", error)
        outcome = error.outcome
    target_counts = (
        target.read().groupBy("country").agg(count("*").alias("rows_in_target"))
    )
    return (
        outcome.drop("rules")
        .join(target_counts, "country", "left")
        .fillna({"rows_in_target": 0})
    )


def publish_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the legacy totals unchanged, partitioned by day and country, and read them back."""
    return write_stored_totals(spark, data_dir).read()


def read_one_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored totals and read GT on 2025-01-14 without scanning other partitions."""
    return write_stored_totals(spark, data_dir).read_slice("20250114", "GT")
