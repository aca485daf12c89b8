"""Cluster routes by the mix of product families that they receive.

A family code is two capital letters, so a profile has at most 676 features regardless of data size.
"""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    zeroifnull,
    zip_with,
)

from haulbook.functions.lines import (
    map_lookup,
    has_valid_material,
    has_quantity,
    material_family,
    all_not_null,
)
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize

Centroid = list[float]


def _route_profiles(lines: DataFrame, settings: Settings) -> tuple[DataFrame, int]:
    """Return routes with a `profile` array of line shares per family, and the array's length."""
    valid_lines = lines.filter(
        all_not_null("route_id") & has_quantity() & has_valid_material(settings)
    )
    counts = materialize(
        valid_lines.groupBy("route_id", material_family().alias("family")).count()
    )
    [families] = counts.agg(sort_array(collect_set("family"))).first()
    routes = counts.groupBy("route_id").agg(
        F.sum("count").alias("row_count"),
        F.min(struct(-col("count"), "family"))["family"].alias("main_family"),
        map_from_entries(collect_list(struct("family", "count"))).alias("profile"),
    )
    shares = [
        zeroifnull(col("profile")[family]) / col("row_count") for family in families
    ]
    profile = array(*shares).cast("array<double>")
    return materialize(routes.withColumn("profile", profile)), len(families)


def _squared_distance(centroid: Column) -> Column:
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)


def _assign_segments(routes: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the nearest centroid's index as `segment` and the squared distance to it as `offset`."""
    candidates = [
        struct(
            _squared_distance(lit(centroid)).alias("offset"),
            lit(index).alias("segment"),
        )
        for index, centroid in enumerate(centroids)
    ]
    nearest = routes.withColumn("nearest", array_min(array(*candidates)))
    return nearest.select(*routes.columns, "nearest.*")


def segment_routes(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    num_segments: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Assign each route a k-means `segment` and its `distance` from that segment's mean profile.

    K-means can produce empty clusters. Each one is reinitialised at the route farthest from its
    centroid, until no cluster is empty or every route coincides with its centroid.
    """
    routes, num_features = _route_profiles(lines, settings)
    route_cols = ("route_id", "row_count", "main_family")
    if not num_features:
        return routes.select(
            *route_cols, lit(0).alias("segment"), lit(0.0).alias("distance")
        )

    vectors = routes.select(array_to_vector(col("profile")).alias("features"))
    model = KMeans(k=num_segments, seed=seed).fit(vectors)
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assignments = _assign_segments(routes, centroids)
        segment_stats = (
            assignments.groupBy("segment")
            .agg(
                array(
                    *(avg(col("profile")[index]) for index in range(num_features))
                ).alias("mean"),
                (F.min("profile") != F.max("profile")).alias("mixed"),
                F.max(struct("offset", "profile")).alias("worst"),
            )
            .collect()
        )
        farthest_points = [row.worst for row in segment_stats if row.mixed]
        if len(segment_stats) == num_segments or not farthest_points:
            break
        centroids = [*(row.mean for row in segment_stats), max(farthest_points).profile]

    segment_mean = map_lookup(
        "segment", {row.segment: lit(row.mean) for row in segment_stats}
    )
    distance = sqrt(_squared_distance(segment_mean)).alias("distance")
    return assignments.select(*route_cols, "segment", distance)


def route_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster routes into five segments by product family mix."""
    return segment_routes(read_deliveries(spark, data_dir), settings)
