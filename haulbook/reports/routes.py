"""Reports on route performance, visit frequency and material assortment."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    desc,
    floor,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from haulbook.functions.dates import month_number
from haulbook.functions.lines import (
    has_valid_material,
    has_quantity,
    all_not_null,
    sum_if,
)
from haulbook.operators.columns import filter_valid_dates
from haulbook.operators.joins import join_lookup
from haulbook.operators.ordering import with_running_total
from haulbook.operators.rules import in_scope
from haulbook.operators.totals import get_counted_lines, sum_columns
from haulbook.schema import LOAD
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize

_ROUTE = ("country", "route_id")


def _route_figures(counted_lines: DataFrame) -> DataFrame:
    """Compute route metrics, pre-aggregating lines per load before rolling up by day and vehicle.

    Materials are counted separately, so that no task holds each of its lines at multiple grains.
    """
    date_col = "process_date"
    vehicle_col = "transport_id"
    unit_sums = sum_columns("total_units", "bonus_units")
    subtotals = (
        counted_lines.groupBy(*LOAD)
        .agg(*unit_sums)
        .groupingSets([[*_ROUTE, date_col], [*_ROUTE, vehicle_col]], *LOAD)
        .agg(count("*").alias("loads"), *unit_sums)
    )
    route_materials = counted_lines.select(*_ROUTE, "material_id").distinct()
    material_counts = route_materials.groupBy(*_ROUTE).agg(
        count("*").alias("materials")
    )
    is_day_row = all_not_null(date_col)
    is_vehicle_row = all_not_null(vehicle_col)
    vehicle_sort_key = when(is_vehicle_row, struct(-col("total_units"), vehicle_col))
    return (
        subtotals.unionByName(material_counts, allowMissingColumns=True)
        .groupBy(*_ROUTE)
        .agg(
            count(date_col).alias("active_days"),
            sum_if(is_vehicle_row, "loads").alias("loads"),
            *sum_columns("materials"),
            sum_if(is_day_row, "total_units").alias("total_units"),
            (
                sum_if(is_day_row, "bonus_units") / sum_if(is_day_row, "total_units")
            ).alias("bonus_share"),
            F.min(vehicle_sort_key)[vehicle_col].alias("main_transport_id"),
        )
    )


def score_routes(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute route metrics and rank routes by units within each country. Ties share a rank."""
    routes = materialize(_route_figures(get_counted_lines(lines, settings)))
    rank_keys = ["country", "total_units"]
    running_counts = with_running_total(
        routes.groupBy(*rank_keys).count(), ["country"], [desc("total_units")], "count"
    )
    ranks = running_counts.select(
        *rank_keys, (col("weight_before") + 1).cast("int").alias("country_rank")
    )
    return join_lookup(routes, ranks, rank_keys).select(*routes.columns, "country_rank")


def visit_gaps(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize gaps between in-scope visits per route and flag routes overdue at the end date."""
    in_scope_lines = filter_valid_dates(
        lines.filter(all_not_null("route_id") & in_scope(settings))
    )
    visits = in_scope_lines.select("route_id", "process_date").distinct()
    next_visit = lead("process_date").over(
        Window.partitionBy("route_id").orderBy("process_date")
    )
    gap_sort_key = when(all_not_null("gap"), struct(-col("gap"), "process_date"))
    days_since_visit = datediff(lit(settings.end_date), "last_visit")
    return (
        visits.withColumn("gap", datediff(next_visit, "process_date"))
        .groupBy("route_id")
        .agg(
            count("*").alias("visits"),
            F.min("process_date").alias("first_visit"),
            F.max("process_date").alias("last_visit"),
            avg("gap").alias("mean_gap"),
            F.max("gap").alias("longest_gap"),
            F.min(gap_sort_key)["process_date"].alias("longest_gap_start"),
        )
        .withColumn(
            "overdue",
            all_not_null("longest_gap") & (days_since_visit > col("longest_gap")),
        )
    )


def track_assortments(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count delivered, gained, lost and first-time materials per route and month.

    Uses a lag over each material's delivery months to avoid collecting assortments into sets.
    `lost` is the previous month's material count minus the number retained.
    """
    eligible = filter_valid_dates(
        lines.filter(
            all_not_null("route_id") & has_quantity() & has_valid_material(settings)
        )
    )
    monthly_materials = eligible.select(
        "route_id", "material_id", month_number().alias("month")
    ).distinct()
    month = col("month")
    prev_delivery_month = lag(month).over(
        Window.partitionBy("route_id", "material_id").orderBy(month)
    )
    prev_month_window = (
        Window.partitionBy("route_id").orderBy(month).rangeBetween(-1, -1)
    )
    return (
        monthly_materials.withColumn("last_taken", prev_delivery_month)
        .groupBy("route_id", month)
        .agg(
            count("*").alias("materials"),
            count_if(col("last_taken") == month - 1).alias("kept"),
            count_if(isnull("last_taken")).alias("first_time"),
        )
        .select(
            "route_id",
            floor(month / 12).cast("int").alias("process_year"),
            (month % 12 + 1).alias("process_month"),
            "materials",
            (col("materials") - col("kept")).alias("gained"),
            (
                zeroifnull(F.sum("materials").over(prev_month_window)) - col("kept")
            ).alias("lost"),
            "first_time",
        )
    )


def route_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report one row of key metrics per route, ranked within its country."""
    return score_routes(read_deliveries(spark, data_dir), settings)


def route_visit_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each route's visit frequency and whether it was overdue on the run's end date."""
    return visit_gaps(read_deliveries(spark, data_dir), settings)


def assortment_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many materials each route gains and loses month over month."""
    return track_assortments(read_deliveries(spark, data_dir), settings)
