"""Reports on vehicle loads and on routes that share vehicles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from haulbook.operators.columns import with_calendar
from haulbook.operators.components import connected_components
from haulbook.operators.joins import join_lookup
from haulbook.operators.ordering import exact_percentiles
from haulbook.operators.totals import get_counted_lines, sum_columns
from haulbook.schema import COUNTRY_MONTH, SLICE
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize

_PERCENTILES = {"p50_units": 50, "p90_units": 90, "p99_units": 99, "max_units": 100}


def daily_load_percentiles(
    lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact percentiles of daily units per vehicle, by country and month."""
    counted_lines = get_counted_lines(lines, settings)
    loads = with_calendar(
        counted_lines.groupBy(*SLICE, "transport_id").agg(*sum_columns("total_units"))
    )
    percentiles = exact_percentiles(loads, COUNTRY_MONTH, "total_units", _PERCENTILES)
    return percentiles.withColumnRenamed("count", "loads")


def pool_routes(lines: DataFrame) -> DataFrame:
    """Group routes into pools: the connected components of routes that share vehicles.

    Each route gets an edge to the minimum route ID (`anchor`) of each of its vehicles. This yields
    the same components as linking a vehicle's routes pairwise, with only one edge per assignment.
    """
    assignments = materialize(
        lines.select("route_id", "transport_id").dropna().distinct()
    )
    anchors = assignments.groupBy("transport_id").agg(F.min("route_id").alias("anchor"))
    edges = join_lookup(assignments, anchors, ["transport_id"]).select(
        "route_id", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "route_id")

    # Count each vehicle only on its anchor route to avoid double counting within a pool.
    vehicle_count = count_if(col("route_id") == col("anchor")).alias("vehicles")
    routes = materialize(
        edges.groupBy("route_id")
        .agg(vehicle_count)
        .join(components, "route_id", "left")
        .withColumn("component", coalesce("component", "route_id"))
    )
    pools = routes.groupBy("component").agg(
        F.min("route_id").alias("pool_id"),
        count("*").alias("pool_routes"),
        F.sum("vehicles").alias("pool_transports"),
    )
    return join_lookup(routes, pools, ["component"]).drop("component", "vehicles")


def transport_load_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily vehicle load percentiles per country and month for fleet sizing."""
    return daily_load_percentiles(read_deliveries(spark, data_dir), settings)


def fleet_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of routes that share vehicles and must be planned together."""
    return pool_routes(read_deliveries(spark, data_dir))
