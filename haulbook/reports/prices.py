"""Reports on list price history, price-volume-mix effects and price outliers.

Exact duplicate lines are counted once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lag,
    lead,
    row_number,
    struct,
    substring,
    try_divide,
)

from haulbook.functions.dates import is_valid_day
from haulbook.functions.lines import (
    has_valid_material,
    is_routine,
    all_not_null,
    sum_if,
    monetary_value,
)
from haulbook.operators.columns import filter_valid_dates, with_parsed_date
from haulbook.operators.joins import join_lookup
from haulbook.operators.ordering import exact_percentiles
from haulbook.operators.totals import get_lines_in_scope, sum_columns
from haulbook.schema import LINE_COLUMNS
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.tables import read_deliveries

_MATERIAL = ("country", "material_id")


def is_priced_sale(settings: Settings = DEFAULTS) -> Column:
    """Return a predicate for routine lines with a country, valid material and positive price."""
    has_country_and_price = all_not_null("country") & (F.col("unit_price") > 0)
    return has_country_and_price & is_routine(settings) & has_valid_material(settings)


def price_periods(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build validity periods (SCD Type 2) for each material's most frequent daily price.

    A period ends when the next one begins, regardless of any days without sales in between.
    """
    list_price = F.max(struct("count", "unit_price"))["unit_price"]
    daily_prices = (
        filter_valid_dates(lines.select(*LINE_COLUMNS).filter(is_priced_sale(settings)))
        .distinct()
        .groupBy(*_MATERIAL, F.col("process_date").alias("valid_from"), "unit_price")
        .count()
        .groupBy(*_MATERIAL, "valid_from")
        .agg(list_price.alias("list_price"))
    )
    window = Window.partitionBy(*_MATERIAL).orderBy("valid_from")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily_prices.withColumns(
        {
            "previous_price": lag("list_price").over(window),
            "days_left": count("*").over(unbounded_window)
            - row_number().over(window)
            + 1,
        }
    ).filter(~F.col("list_price").eqNullSafe(F.col("previous_price")))
    return price_changes.select(
        *_MATERIAL,
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
        "list_price",
        "previous_price",
        (F.col("days_left") - lead("days_left", default=0).over(window)).alias(
            "observed_days"
        ),
    )


def find_price_outliers(
    lines: DataFrame, settings: Settings = DEFAULTS, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Return sales priced more than `factor` times above or below the material's yearly median."""
    group_keys = [*_MATERIAL, "year"]
    sales = lines.select(*LINE_COLUMNS).filter(
        is_priced_sale(settings) & is_valid_day()
    )
    sales = sales.withColumn("year", substring("process_date", 1, 4))
    medians = exact_percentiles(
        sales.distinct(), group_keys, "unit_price", {"median_price": 50}
    )
    price = F.col("unit_price")
    median = F.col("median_price")
    # Deduplicate after filtering so that only the few outliers are shuffled.
    return with_parsed_date(
        join_lookup(sales, medians.filter(F.col("count") >= min_lines), group_keys)
        .filter((price > median * factor) | (price * factor < median))
        .select(*LINE_COLUMNS, median)
        .distinct()
    )


def explain_value_change(
    lines: DataFrame, year: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each route's year-over-year change in priced sales value for `year`.

    Materials sold in only one of the two years make up `lost_value` and `gained_value`. For the
    rest, the value ratio is the product of three indexes: unit growth (`volume_index`), a shift to
    higher-priced materials (`mix_index`), and price changes weighted by current-year units
    (`price_index`, a Paasche index).
    """
    run_settings = settings.override(
        start_date=date(year - 1, 1, 1), end_date=date(year, 12, 31)
    )
    metrics = {
        "units": F.col("total_units"),
        "value": monetary_value("total_units", "unit_price"),
    }
    yearly_totals = {
        f"{name}_{sales_year}": sum_if(F.year("process_date") == sales_year, metric)
        for name, metric in metrics.items()
        for sales_year in (year - 1, year)
    }
    units_before, units_after, value_before, value_after = map(F.col, yearly_totals)
    in_both_years = (units_before > 0) & (units_after > 0)
    value_at_prior_prices = units_after * try_divide(
        value_before.cast("double"), units_before
    )

    def compute_ratio(after: Column, before: Column) -> Column:
        return try_divide(
            *(sum_if(in_both_years, col).cast("double") for col in (after, before))
        )

    volume_index = compute_ratio(units_after, units_before)
    return (
        get_lines_in_scope(lines, run_settings)
        .filter(is_routine(settings) & (F.col("unit_price") > 0))
        .groupBy("country", "route_id", "material_id")
        .agg(*(total.alias(name) for name, total in yearly_totals.items()))
        .groupBy("country", "route_id")
        .agg(
            *sum_columns(f"value_{year - 1}", f"value_{year}"),
            sum_if(~in_both_years, value_before).alias("lost_value"),
            sum_if(~in_both_years, value_after).alias("gained_value"),
            volume_index.alias("volume_index"),
            (compute_ratio(value_at_prior_prices, value_before) / volume_index).alias(
                "mix_index"
            ),
            compute_ratio(value_after, value_at_prior_prices).alias("price_index"),
        )
    )


def price_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report list price history per country and material as validity periods."""
    return price_periods(read_deliveries(spark, data_dir), settings)


def price_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report price outliers, which the job's validation rules do not catch."""
    return find_price_outliers(read_deliveries(spark, data_dir), settings)


def price_volume_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each route's year-over-year change in routine sales value by price, volume and mix."""
    return explain_value_change(
        read_deliveries(spark, data_dir), settings.end_date.year, settings
    )
