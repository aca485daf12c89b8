"""Fuzzy-match malformed material IDs to the nearest valid IDs without a cross join.

Uses the symmetric delete algorithm: two strings within edit distance n can be made equal by
deleting at most n characters from each. Deletion variants of both sides serve as the join key, so
edit distance is computed only for pairs that share a variant.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    count,
    explode,
    flatten,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    struct,
    transform,
    translate,
    zeroifnull,
)

from haulbook.functions.lines import has_valid_material, all_not_null
from haulbook.functions.text import ascii_upper
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize


def _normalize_material_id(column: str) -> Column:
    trimmed_id = btrim(column, lit(" \t\r\n"))
    return translate(ascii_upper(trimmed_id), "０１２３４５６７８９", "0123456789")


def _with_deletion_variants(
    ids: DataFrame, column: str, max_deletions: int
) -> DataFrame:
    """Explode each ID into its variants (`remnant`) with up to `max_deletions` characters deleted."""

    def generate_deletion_variants(text: Column) -> Column:
        positions = sequence(lit(1), length(text) + 1)
        return transform(positions, lambda pos: overlay(text, lit(""), pos, lit(1)))

    variants = array(column)
    for _ in range(max_deletions):
        variants = array_distinct(
            flatten(transform(variants, generate_deletion_variants))
        )
    return ids.withColumn("remnant", explode(variants))


def suggest_materials(
    lines: DataFrame, settings: Settings = DEFAULTS, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest valid ID by edit `distance` for each malformed material ID.

    Surrounding whitespace, case and full-width digits are normalized before matching.
    `candidates` counts the valid IDs at the minimum distance. `suggested_id` is the most frequent
    of them, with ties broken by the smallest ID.
    """
    id_counts = materialize(
        lines.filter(all_not_null("material_id")).groupBy("material_id").count()
    )
    valid_ids = id_counts.filter(has_valid_material(settings))
    malformed_ids = id_counts.filter(~has_valid_material(settings)).withColumn(
        "meant", _normalize_material_id("material_id")
    )
    [max_id_length] = valid_ids.agg(zeroifnull(F.max(length("material_id")))).first()
    matchable_ids = malformed_ids.select("meant").filter(
        length("meant") <= max_id_length + max_distance
    )

    most_frequent_id = F.min(struct(-col("count"), "material_id"))["material_id"]
    best_matches = (
        _with_deletion_variants(matchable_ids.distinct(), "meant", max_distance)
        .join(
            _with_deletion_variants(valid_ids, "material_id", max_distance), "remnant"
        )
        .select(
            "meant",
            *valid_ids.columns,
            levenshtein("meant", "material_id").alias("distance")
        )
        .filter(col("distance") <= max_distance)
        .distinct()
        .groupBy("meant", "distance")
        .agg(count("*").alias("candidates"), most_frequent_id.alias("suggested_id"))
        .groupBy("meant")
        .agg(F.min(struct("distance", "candidates", "suggested_id")).alias("nearest"))
    )
    return malformed_ids.join(best_matches, "meant", "left").select(
        col("material_id").alias("bad_id"),
        col("count").alias("row_count"),
        "nearest.distance",
        zeroifnull("nearest.candidates").alias("candidates"),
        "nearest.suggested_id",
    )


def match_material_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a valid material ID for each malformed one so it can be corrected at the source."""
    return suggest_materials(read_deliveries(spark, data_dir), settings)
