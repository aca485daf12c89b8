"""Detect anomalous loads and rank them for audit.

Each load gets three measures: the surprisal of its material mix given its route, its share of bonus
units, and the deviation of its prices from the median. Each measure is then converted to an
empirical tail probability among comparable loads, as in ECOD (Li et al., TKDE 2022). This puts all
three on one scale without assuming a distribution.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    log,
    log2,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from haulbook.functions.lines import is_routine, material_family, all_not_null
from haulbook.limits import MAX_GROUP_ROWS
from haulbook.models.fitting import shrunk_mean
from haulbook.operators.joins import Lookup, join_lookup
from haulbook.operators.ordering import exact_percentiles, with_row_number
from haulbook.operators.totals import get_counted_lines, sum_columns
from haulbook.schema import LOAD
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import materialize

MEASURES = ("mix_surprise", "bonus_share", "price_deviation")

_PRICE_GROUP = ("country", "material_id", "year")
_ONE_CENT = 0.01


def _compute_surprisal(df: DataFrame, line_count: Column) -> DataFrame:
    """Add `surprise`: a material's surprisal on a route minus the route's per-line mean, in nats.

    Each row represents `line_count` lines. Counts are leave-one-out: a line's own contribution is
    replaced by its product family's share. The windows nest, so they share one shuffle and sort.
    """

    def window_sum(value: Column, *extra_keys: str) -> Column:
        return F.sum(value).over(Window.partitionBy("route_id", *extra_keys))

    nats = col("nats")
    route_lines = col("route_lines")
    return (
        df.repartition("route_id")
        .withColumn("family", material_family())
        .withColumn("material_lines", window_sum(line_count, "family", "material_id"))
        .withColumn("family_lines", window_sum(line_count, "family"))
        .withColumn("route_lines", window_sum(line_count))
        .withColumn("family_share", col("family_lines") / route_lines)
        .withColumn("nats", -log(col("material_lines") - 1 + col("family_share")))
        .select(
            *df.columns,
            (nats - window_sum(line_count * nats) / route_lines).alias("surprise"),
        )
    )


def _with_surprisal(lines: DataFrame, materialized_lines: DataFrame) -> DataFrame:
    """Add `surprise` to each line, handling skewed routes separately.

    `materialized_lines` has the same routes and materials as `lines` and is cheap to scan.

    Lines are partitioned by route, so loads can be aggregated without another shuffle. Routes too
    large for one task are pre-aggregated by material, and their surprisal is joined back.
    """
    route_counts = materialized_lines.groupBy("route_id").count()
    oversized_counts = route_counts.filter(col("count") > MAX_GROUP_ROWS.of(lines))
    skewed_routes = Lookup(oversized_counts, ["route_id"], uses=col("count"))
    if not skewed_routes.row_count:
        return _compute_surprisal(lines, lit(1))
    join_keys = ["route_id", "material_id"]
    counts = skewed_routes.join(materialized_lines, "semi").groupBy(*join_keys).count()
    surprisals = Lookup(
        _compute_surprisal(counts, col("count")), join_keys, uses=col("count")
    )
    skewed_lines = surprisals.join(skewed_routes.join(lines, "semi")).drop("count")
    return _compute_surprisal(skewed_routes.join(lines, "anti"), lit(1)).unionByName(
        skewed_lines
    )


def compute_load_measures(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per load with its size and its three measures, rounded to two decimals."""
    sale_price = when(is_routine(settings), col("unit_price"))
    counted_lines = materialize(
        get_counted_lines(lines, settings).select(
            *LOAD,
            "material_id",
            sale_price.alias("price"),
            "bonus_units",
            "total_units",
        )
    ).withColumn("year", year("process_date"))
    price = col("price")
    medians = exact_percentiles(
        counted_lines.filter(price > 0), _PRICE_GROUP, "price", {"usual": 50}
    )

    priced_lines = join_lookup(
        counted_lines, medians.drop("count"), _PRICE_GROUP, "left"
    )
    # Treat zero or negative prices as one cent. Null prices are excluded from the deviation.
    adjusted_price = when(price <= 0, _ONE_CENT).otherwise(price.cast("double"))
    deviation = F.abs(log(adjusted_price / col("usual").cast("double")))
    return (
        _with_surprisal(priced_lines.filter(all_not_null("route_id")), counted_lines)
        .groupBy(*LOAD)
        .agg(
            count("*").alias("line_count"),
            *sum_columns("total_units"),
            F.round(avg("surprise"), 2).alias("mix_surprise"),
            F.round(F.sum("bonus_units") / F.sum("total_units"), 2).alias(
                "bonus_share"
            ),
            F.round(zeroifnull(avg(deviation)), 2).alias("price_deviation"),
        )
    )


def _shrink_measure(measure: str) -> Column:
    """Shrink a measure toward zero with one pseudo-observation, so small loads shrink the most."""
    line_count = col("line_count")
    return F.round(col(measure) * line_count / (line_count + 1), 2).alias(measure)


def _tail_probabilities(loads: DataFrame) -> DataFrame:
    """Compute the fraction of other loads at or above each value, per size band and measure.

    Loads are compared within a size band because those with fewer lines have higher variance. The
    estimate for a sparse band is shrunk toward the global one, and a load alone in its band gets
    the global estimate. Window partitions are bounded by at most 63 bands with a few thousand
    rounded values each.
    """
    by_band = Window.partitionBy("measure", "size_band")
    by_measure = Window.partitionBy("measure")

    def count_others(window: WindowSpec) -> Column:
        return F.sum("count").over(window) - 1

    band_tail_count, global_tail_count = (
        count_others(w.orderBy(desc("value"))) for w in (by_band, by_measure)
    )
    global_prob = zeroifnull(try_divide(global_tail_count, count_others(by_measure)))
    prob = shrunk_mean(band_tail_count, count_others(by_band), global_prob)
    return (
        loads.select("size_band", *map(_shrink_measure, MEASURES))
        .unpivot("size_band", list(MEASURES), "measure", "value")
        .groupBy("size_band", "measure", "value")
        .count()
        .withColumn(
            "tail",
            (prob * count_others(by_measure) + 1) / (count_others(by_measure) + 1),
        )
    )


def score_loads(load_measures: DataFrame) -> DataFrame:
    """Add `rarity` (the minimum of three tail probabilities), `main_reason` and `anomaly_score`.

    The score is -ln(rarity). Rarity is at least 1 / (number of loads).
    """
    loads = materialize(load_measures).withColumn(
        "size_band", floor(log2("line_count"))
    )
    tails = Lookup(
        _tail_probabilities(loads), ["size_band", "measure", "value"], uses=col("count")
    )

    for measure in MEASURES:
        keyed_df = loads.withColumns(
            {"measure": lit(measure), "value": _shrink_measure(measure)}
        )
        loads = tails.join(keyed_df).select(
            *loads.columns, col("tail").alias(f"{measure}_tail")
        )
    min_tail = least(
        *(
            struct(col(f"{m}_tail").alias("tail"), lit(m).alias("measure"))
            for m in MEASURES
        )
    )
    return loads.select(
        *load_measures.columns,
        min_tail["tail"].alias("rarity"),
        min_tail["measure"].alias("main_reason"),
        F.abs(log(min_tail["tail"])).alias("anomaly_score"),
    )


def rank_anomalous_loads(
    lines: DataFrame, settings: Settings = DEFAULTS, max_rarity: float = 0.01
) -> DataFrame:
    """Rank loads within each country as `place`, setting `is_unusual` if rarity <= `max_rarity`."""
    scored = score_loads(compute_load_measures(lines, settings))
    flagged = scored.withColumn("is_unusual", col("rarity") <= max_rarity)
    return with_row_number(
        flagged, ["country"], ["rarity", desc("total_units"), *LOAD[1:]]
    )


def load_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all vehicle loads by how anomalous their material mix, bonus share and prices are."""
    return rank_anomalous_loads(read_deliveries(spark, data_dir), settings)
