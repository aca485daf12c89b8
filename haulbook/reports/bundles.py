"""Market basket analysis of loads, for planning bundles, pallets and warehouse layout."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from haulbook.functions.dates import is_valid_day
from haulbook.functions.lines import has_valid_material, has_quantity, all_not_null
from haulbook.operators.itemsets import Baskets
from haulbook.schema import LOAD
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries

DEFAULT_MIN_SUPPORT = Fraction(1, 1000)


def _build_load_baskets(lines: DataFrame, settings: Settings) -> Baskets:
    is_eligible = (
        all_not_null(*LOAD)
        & has_quantity()
        & has_valid_material(settings)
        & is_valid_day()
    )
    return Baskets(lines.filter(is_eligible), LOAD, "material_id")


def find_frequent_pairs(
    lines: DataFrame, settings: Settings = DEFAULTS, min_loads: int = 3
) -> DataFrame:
    """Return material pairs that co-occur in at least `min_loads` loads.

    A `lift` above 1 means the pair co-occurs more often than expected by chance.
    """
    baskets = _build_load_baskets(lines, settings)
    pairs = baskets.frequent_pairs(min_loads).toDF(
        "material_a", "material_b", "loads_together", "loads_a", "loads_b"
    )
    numerator = col("loads_together").cast("double") * baskets.count
    return pairs.withColumn(
        "lift", numerator / (col("loads_a").cast("double") * col("loads_b"))
    )


def find_frequent_itemsets(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    min_size: int = 3,
    min_loads: int = 5,
    min_support: Fraction = DEFAULT_MIN_SUPPORT,
) -> DataFrame:
    """Return itemsets of at least `min_size` materials that meet `min_loads` and `min_support`."""
    baskets = _build_load_baskets(lines, settings)
    itemsets = baskets.frequent_sets(min_loads, min_support)
    return itemsets.filter(size("items") >= min_size).select(
        array_join("items", ",").alias("materials"),
        size("items").alias("set_size"),
        col("baskets").alias("loads"),
        (col("baskets") / baskets.count).alias("support"),
    )


def material_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report material pairs that are frequently loaded together, with their lift."""
    return find_frequent_pairs(read_deliveries(spark, data_dir), settings)


def frequent_material_sets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report frequent itemsets of three or more materials as candidates for prebuilt pallets."""
    return find_frequent_itemsets(read_deliveries(spark, data_dir), settings)
