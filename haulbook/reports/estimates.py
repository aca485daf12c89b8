"""Approximate reports that use sketches and sampling to trade bounded error for less shuffle."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat_ws,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    log1p,
    percentile_approx,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    split,
    substring,
    when,
    xxhash64,
)

from haulbook.functions.dates import is_valid_day
from haulbook.functions.lines import (
    to_base_units,
    has_valid_material,
    has_quantity,
    has_convertible_unit,
    all_not_null,
    row_hash,
)
from haulbook.operators.columns import filter_valid_dates, with_calendar
from haulbook.operators.joins import Lookup, join_lookup
from haulbook.operators.totals import sum_columns
from haulbook.schema import BUSINESS_KEY, COUNTRY_MONTH, LINE_COLUMNS, LOAD
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries, read_table

# 2 ** 14 HyperLogLog buckets have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 2_000
# With this many counters, a frequent-items sketch's error is below 1/4,000 of the total row count.
TRACKED_ITEMS = 10_000
# Sketches are merged in two stages, so that no task receives one from every input partition.
SKETCHES_PER_MERGE = 256


def estimate_coverage(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate distinct vehicles, materials and route-material pairs per country and month.

    Yearly rollup rows are unions of the monthly sketches and have a null `process_month`.
    """
    metrics = {
        "transports": F.col("transport_id"),
        "materials": F.col("material_id"),
        "route_materials": xxhash64("route_id", "material_id"),
    }
    sketches = [
        hll_sketch_agg(col, DISTINCT_SKETCH_BITS).alias(name)
        for name, col in metrics.items()
    ]
    monthly = (
        with_calendar(
            filter_valid_dates(
                lines.filter(all_not_null(*LOAD) & has_valid_material(settings))
            )
        )
        .groupBy(*COUNTRY_MONTH)
        .agg(count("*").alias("row_count"), *sketches)
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in metrics
    ]
    months_and_years = monthly.groupingSets(
        [COUNTRY_MONTH, COUNTRY_MONTH[:2]], *COUNTRY_MONTH
    )
    return months_and_years.agg(*sum_columns("row_count"), *estimates)


def estimate_line_sizes(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the exact maximum and approximate percentiles of base units per line, by material."""
    percentiles = (50, 90, 99)
    units = to_base_units(settings)
    quantiles = percentile_approx(
        units, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    eligible = lines.filter(
        has_quantity() & has_convertible_unit(settings) & has_valid_material(settings)
    )
    return eligible.groupBy("material_id").agg(
        count("*").alias("row_count"),
        F.max(units).alias("max_units"),
        *(quantiles[index].alias(f"p{p}_units") for index, p in enumerate(percentiles)),
    )


def estimate_heavy_pairs(lines: DataFrame) -> DataFrame:
    """Return heavy hitters: route-material pairs with roughly 0.1% or more of all lines.

    The sketch may overcount but never undercounts a tracked pair, so there are no false negatives.
    Its error bound is tight enough to exclude pairs at half the threshold.
    """
    max_items = lit(TRACKED_ITEMS)
    pair_key = concat_ws(":", "route_id", "material_id")
    sketch = (
        lines.filter(all_not_null("route_id", "material_id"))
        .groupBy(floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .agg(
            count("*").alias("all_rows"),
            call_function("approx_top_k_accumulate", pair_key, max_items).alias(
                "sketch"
            ),
        )
        .groupBy(lit("all"))
        .agg(
            *sum_columns("all_rows"),
            call_function("approx_top_k_combine", F.col("sketch"), max_items).alias(
                "sketch"
            ),
        )
    )
    top_items = call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    key_parts = split("item", ":", 2)
    return (
        sketch.select("all_rows", inline(top_items))
        .filter(F.col("count") * 1000 > F.col("all_rows"))
        .select(
            key_parts[0].cast("int").alias("route_id"),
            key_parts[1].alias("material_id"),
            F.col("count").alias("estimated_rows"),
            "all_rows",
        )
    )


def screen_uploads(uploads: DataFrame, history: DataFrame) -> DataFrame:
    """Add `maybe_seen` to flag uploads whose business key may already exist in the history.

    Keys are compared by 64-bit hash, so false positives are rare and false negatives impossible.
    A small upload set is broadcast, and the history is only scanned. Otherwise the history's
    distinct hashes are shuffled once, and the join reuses that partitioning.
    """
    key_hash = row_hash(BUSINESS_KEY).alias("_key")
    upload_lookup = Lookup(
        uploads.groupBy(key_hash).agg(count("*").alias("_uploads")), ["_key"]
    )
    if upload_lookup.is_small:
        matched_keys = upload_lookup.join(history.select(key_hash)).distinct()
    else:
        matched_keys = (
            history.select(key_hash).distinct().join(upload_lookup.rows, "_key")
        )
    joined = Lookup(matched_keys, ["_key"], uses=F.col("_uploads")).join(
        uploads.select("*", key_hash), "left"
    )
    return joined.select(
        *uploads.columns, F.col("_uploads").isNotNull().alias("maybe_seen")
    )


def _with_sampling_keys(lines: DataFrame, seed: int) -> DataFrame:
    return (
        lines.withColumn("month", substring("process_date", 1, 6))
        .withColumn("ticket", shiftrightunsigned(row_hash(LINE_COLUMNS, seed), 1))
        .withColumn("magnitude", floor(log1p("ticket")))
    )


def sample_by_month(lines: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Sample distinct lines uniformly, stratified by country and month, with sampling weights.

    The lines with the lowest content hashes are selected, so row order does not matter. The pass
    that counts each stratum also builds a log-scale histogram of its hashes. This gives the exact
    cutoff bucket, so only the few lines in or below that bucket need to be sorted.
    """
    stratum_keys = ["country", "month"]
    eligible = lines.select(*LINE_COLUMNS).filter(
        all_not_null("country") & is_valid_day()
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy(*stratum_keys).orderBy("magnitude")
    ) - F.col("count")
    strata = (
        _with_sampling_keys(eligible.distinct(), seed)
        .groupBy(*stratum_keys, "magnitude")
        .count()
        .withColumn("reached", when(preceding_rows < size, F.col("magnitude")))
        .groupBy(*stratum_keys)
        .agg(F.sum("count").alias("stratum_rows"), F.max("reached").alias("reach"))
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy("ticket", *LINE_COLUMNS)
    weight = F.col("stratum_rows") / least("stratum_rows", lit(size))
    return (
        join_lookup(_with_sampling_keys(eligible, seed), strata, stratum_keys)
        .filter(F.col("magnitude") <= F.col("reach"))
        .distinct()
        .withColumn("drawn", row_number().over(sample_window))
        .filter(F.col("drawn") <= size)
        .select(*LINE_COLUMNS, "stratum_rows", weight.alias("weight"))
    )


def approx_distinct_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct counts of vehicles, materials and route-material pairs per country."""
    return estimate_coverage(read_deliveries(spark, data_dir), settings)


def approx_unit_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report approximate percentiles and the maximum of line size per material, in base units."""
    return estimate_line_sizes(read_deliveries(spark, data_dir), settings)


def approx_heavy_route_materials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent route-material pairs with their estimated line counts."""
    return estimate_heavy_pairs(read_deliveries(spark, data_dir))


def approx_seen_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check uploads against the full history for likely duplicates, with no false negatives."""
    uploads = read_table(spark, data_dir, "delivery_feed")
    return screen_uploads(uploads, read_deliveries(spark, data_dir)).select(
        "feed_id", "maybe_seen"
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 lines per country and month for manual review."""
    return sample_by_month(read_deliveries(spark, data_dir))
