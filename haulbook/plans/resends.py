"""Apply resent extracts: the latest revision of a slice replaces all earlier revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from haulbook.functions.dates import is_valid_day
from haulbook.functions.lines import all_not_null, sum_if
from haulbook.operators.columns import with_parsed_date
from haulbook.operators.joins import Lookup
from haulbook.operators.totals import deduplicate_valid_lines, with_class_units
from haulbook.schema import LINE_COLUMNS, SLICE
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries, read_table
from haulbook.sources.workspace import new_folder, store


def _latest_revisions(resends: DataFrame) -> DataFrame:
    valid_resends = resends.filter(all_not_null("country") & is_valid_day())
    return valid_resends.groupBy(*SLICE).agg(F.max("revision").alias("newest"))


def _latest_revision_lines(resends: DataFrame, revisions: Lookup) -> DataFrame:
    latest_lines = revisions.join(resends).filter(col("revision") == col("newest"))
    return latest_lines.select(*LINE_COLUMNS, "revision")


def supersede_slices(history: DataFrame, resends: DataFrame) -> DataFrame:
    """Return the raw history with each resent slice replaced by its latest revision.

    A history without a `revision` column is treated as revision 0. The result can be passed back
    in with further extracts; those no newer than the current revision are ignored. The history
    is joined only to the keys of the replaced slices, which avoids shuffling it.
    """
    if "revision" not in history.columns:
        history = history.withColumn("revision", lit(0))
    current_revisions = history.groupBy(*SLICE).agg(F.max("revision").alias("held"))
    revisions = _latest_revisions(resends).join(current_revisions, list(SLICE), "left")
    replaced_slices = Lookup(
        revisions.filter(isnull("held") | (col("newest") > col("held"))), SLICE
    )
    unchanged_lines = replaced_slices.join(history, "anti").select(
        *LINE_COLUMNS, "revision"
    )
    return unchanged_lines.unionByName(_latest_revision_lines(resends, replaced_slices))


def compare_with_resends(
    history: DataFrame, resends: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the materials per resent slice whose routine or bonus units a rerun would change."""
    resent_slices = Lookup(_latest_revisions(resends), SLICE)
    old_lines = resent_slices.join(history, "semi").select(
        *LINE_COLUMNS, lit("old").alias("side")
    )
    new_lines = _latest_revision_lines(resends, resent_slices).select(
        *LINE_COLUMNS, lit("new").alias("side")
    )
    combined_lines = deduplicate_valid_lines(
        old_lines.unionByName(new_lines), settings, within=["side"]
    )

    sums_by_side = [
        sum_if(col("side") == side, f"{delivery_class}_units").alias(
            f"{side}_{delivery_class}"
        )
        for delivery_class in ("routine", "bonus")
        for side in ("old", "new")
    ]
    totals = (
        with_class_units(combined_lines, settings)
        .groupBy(*SLICE, "material_id")
        .agg(*sums_by_side)
    )
    routine_differs = col("old_routine") != col("new_routine")
    bonus_differs = col("old_bonus") != col("new_bonus")
    change_kind = (
        when(col("old_routine") + col("old_bonus") == 0, "added")
        .when(col("new_routine") + col("new_bonus") == 0, "removed")
        .otherwise("changed")
    )
    changed_totals = with_parsed_date(totals.filter(routine_differs | bonus_differs))
    return changed_totals.withColumn("change_kind", change_kind)


def apply_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the raw history with the latest revision of each slice."""
    resends = read_table(spark, data_dir, "delivery_resends")
    corrected_history = supersede_slices(read_deliveries(spark, data_dir), resends)
    return store(corrected_history, new_folder(spark, "history"))


def resend_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how the resent extracts would change the daily units per material."""
    resends = read_table(spark, data_dir, "delivery_resends")
    return compare_with_resends(read_deliveries(spark, data_dir), resends, settings)
