"""Recommend materials that a route has not yet received, based on deliveries to other routes.

The model has two factors: a route's affinity for each product family, and a material's reach
(number of routes) within its family. Their product is the probability that the route's next line
is for that material.

The top k is exact and needs no cross join of routes and materials. The ranking within a family is
the same for all routes, so if a route has received n of its materials, the top k new ones are among
the first n + k. Families that the route has never received share a single candidate list, ranked
by overall reach.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    when,
)

from haulbook.functions.lines import (
    has_valid_material,
    has_quantity,
    material_family,
    all_not_null,
)
from haulbook.models.fitting import PRIOR_ROWS
from haulbook.operators.columns import filter_valid_dates
from haulbook.operators.joins import join_lookup
from haulbook.operators.ordering import with_row_number
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize

_ALL_FAMILIES = "*"


def _explode_family_and_overall(df: DataFrame) -> DataFrame:
    return df.withColumn("list", explode(array(material_family(), lit(_ALL_FAMILIES))))


def _rank_materials_by_reach(history: DataFrame) -> DataFrame:
    """Rank materials by route count per `list`, with their shares of list and total reach."""
    total_reach = history.count()
    reach = materialize(
        _explode_family_and_overall(history.groupBy("material_id").count())
    )
    list_totals = reach.groupBy("list").agg(F.sum("count").alias("list_reach"))
    ranked = with_row_number(reach, ["list"], [desc("count"), "material_id"])
    return join_lookup(ranked, list_totals, ["list"]).select(
        "list",
        "place",
        "material_id",
        (col("count") / col("list_reach")).alias("list_share"),
        (col("count") / total_reach).alias("overall_share"),
    )


def _score_candidates(history: DataFrame, top_k: int) -> DataFrame:
    """Score enough candidates from each list to cover every route's `top_k` new materials.

    Candidates from the overall list are scored as if their family were new to the route.
    """
    affinities = (
        _explode_family_and_overall(history)
        .groupBy("route_id", "list")
        .agg(count("*").alias("had"), F.sum("lines").alias("lines"))
        .withColumn("route_lines", F.max("lines").over(Window.partitionBy("route_id")))
        .withColumn("place", explode(sequence(lit(1), col("had") + top_k)))
    )
    family_lines = when(col("list") == _ALL_FAMILIES, 0).otherwise(col("lines"))
    smoothed_count = family_lines * col("list_share") + PRIOR_ROWS * col(
        "overall_share"
    )
    score = smoothed_count / (col("route_lines") + PRIOR_ROWS)
    candidates = join_lookup(
        affinities, _rank_materials_by_reach(history), ["list", "place"]
    )
    return candidates.select("route_id", "material_id", score.alias("score"))


def recommend_materials(
    lines: DataFrame, cutoff: date, settings: Settings = DEFAULTS, top_k: int = 5
) -> DataFrame:
    """Return the `top_k` new materials for each route, trained on lines before `cutoff`.

    `later_delivered` indicates whether the route received the material on or after `cutoff`.
    """
    valid_lines = filter_valid_dates(
        lines.filter(
            all_not_null("route_id") & has_quantity() & has_valid_material(settings)
        )
    )
    is_train = col("process_date") < cutoff
    pair_counts = materialize(
        valid_lines.groupBy("route_id", "material_id").agg(
            count_if(is_train).alias("lines"), count_if(~is_train).alias("later_lines")
        )
    )
    rank_window = Window.partitionBy("route_id").orderBy(desc("score"), "material_id")
    return (
        _score_candidates(pair_counts.filter(col("lines") > 0), top_k)
        .unionByName(pair_counts, allowMissingColumns=True)
        .groupBy("route_id", "material_id")
        .agg(
            F.max("score").alias("score"),
            (count_if(col("lines") > 0) > 0).alias("had"),
            (count_if(col("later_lines") > 0) > 0).alias("later_delivered"),
        )
        .filter(all_not_null("score") & ~col("had"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_k)
        .select("route_id", "place", "material_id", "score", "later_delivered")
    )


def material_recommendations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Recommend five new materials per route as of October 2025 and flag those delivered later."""
    return recommend_materials(
        read_deliveries(spark, data_dir), date(2025, 10, 1), settings
    )
