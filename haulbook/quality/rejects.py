"""Count, quarantine and repair the delivery lines rejected during cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_replace,
    when,
)

from haulbook.functions.lines import (
    to_base_units,
    is_counted,
    all_not_null,
    row_hash,
    sum_if,
)
from haulbook.functions.text import ascii_upper
from haulbook.operators.columns import with_parsed_date
from haulbook.operators.joins import join_lookup
from haulbook.operators.rules import (
    all_validation_errors,
    first_validation_error,
    in_scope,
    is_valid,
    build_validation_rules,
)
from haulbook.schema import BUSINESS_KEY, LINE_COLUMNS
from haulbook.settings import DEFAULTS, Settings, SettingsError
from haulbook.sources.sizing import writing_unsorted
from haulbook.sources.tables import read_deliveries
from haulbook.sources.workspace import new_folder, store

_TEXT_COLUMNS = ("country", "process_date", "delivery_type", "material_id", "unit")
_PADDING = " \t\r\n"
# Columns that determine whether a valid line is counted after deduplication.
_DECISIVE_COLUMNS = ("country", "process_date", "delivery_type")


def _is_classified(settings: Settings) -> Column:
    return all_not_null("delivery_type") & is_counted(settings)


def count_rule_violations(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count violations in raw lines per country and rule. A line may violate several rules."""
    rules = build_validation_rules(settings) | {
        "unclassified_type": _is_classified(settings)
    }
    counts = lines.groupBy("country").agg(
        count("*").alias("row_count"),
        *(count_if(~predicate).alias(rule) for rule, predicate in rules.items()),
    )
    per_rule = counts.unpivot(
        ["country", "row_count"], list(rules), "rule", "violations"
    )
    share = (col("violations") / col("row_count")).alias("violation_share")
    return per_rule.select("country", "rule", "row_count", "violations", share)


def quarantine(
    lines: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Write lines to `verdict=accepted` or, with their `reasons`, to `verdict=rejected`.

    A single job writes both partitions of the new directory, so their union is exactly the input.
    Returns the accepted and rejected lines as stored.
    """
    verdict = when(col("reasons") == "", "accepted").otherwise("rejected")
    validated = lines.withColumn("reasons", all_validation_errors(settings)).withColumn(
        "verdict", verdict
    )
    with writing_unsorted(lines.sparkSession, folders=2):
        stored = store(validated, output_dir, partition_by=["verdict"])
    accepted = stored.filter(col("verdict") == "accepted").drop("verdict", "reasons")
    rejected = stored.filter(col("verdict") == "rejected").drop("verdict")
    return accepted, rejected


def count_lines_by_stage(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count lines per country by the stage that drops them. Each line is in exactly one stage.

    The deduplication key of invalid lines is set to null before grouping, so partial aggregation
    reduces them to a few counts before the shuffle.
    """
    if not settings.duplicates_agree_in(*_DECISIVE_COLUMNS):
        raise SettingsError(
            f"the funnel needs a duplicate key that includes {_DECISIVE_COLUMNS}"
        )
    if settings.drop_duplicates:
        key_columns, retained_count = settings.duplicate_key or LINE_COLUMNS, lit(1)
    else:
        key_columns, retained_count = _DECISIVE_COLUMNS, col("count")

    valid = isnull("fault")
    masked_key = [
        when(valid, col(name)).alias(name) for name in key_columns if name != "country"
    ]
    validated = lines.withColumn("fault", first_validation_error(settings)).select(
        "country", "fault", *masked_key
    )
    groups = validated.groupBy(*validated.columns).count()

    in_run_scope = in_scope(settings).eqNullSafe(True)
    classified = _is_classified(settings)
    return groups.groupBy("country").agg(
        F.sum("count").alias("rows_in"),
        *(
            sum_if(col("fault") == rule, "count").alias(rule)
            for rule in build_validation_rules(settings)
        ),
        sum_if(valid, col("count") - retained_count).alias("duplicate"),
        sum_if(valid & ~in_run_scope, retained_count).alias("out_of_range"),
        sum_if(valid & in_run_scope & ~classified, retained_count).alias(
            "unclassified_type"
        ),
        sum_if(valid & in_run_scope & classified, retained_count).alias("counted"),
    )


def _find_conflict_candidates(valid_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return lines that share a business key hash with a line of a different unit or price.

    The aggregation needs only five numbers per key. Hash collisions can only add false positives.
    """
    hashed = valid_lines.select(*LINE_COLUMNS, row_hash(BUSINESS_KEY).alias("key_hash"))
    unit_index = array_position(lit(list(settings.unit_factors)), col("unit"))
    variant_code = unit_index * 2 + isnull("unit_price").cast("int")
    has_conflict = (F.min(variant_code) < F.max(variant_code)) | (
        F.min("unit_price") < F.max("unit_price")
    )
    conflict_hashes = (
        hashed.groupBy("key_hash")
        .agg(has_conflict.alias("differ"))
        .filter("differ")
        .drop("differ")
    )
    return join_lookup(hashed, conflict_hashes, ["key_hash"], "semi").drop("key_hash")


def find_conflicts(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return business keys whose valid lines conflict on unit or price, with min and max values.

    An eager first pass finds the candidate keys, and only their lines are compared.
    """
    versions = (
        _find_conflict_candidates(lines.filter(is_valid(settings)), settings)
        .groupBy(*LINE_COLUMNS)
        .count()
    )
    key_stats = versions.groupBy(*BUSINESS_KEY).agg(
        F.sum("count").alias("copies"),
        count("*").alias("versions"),
        F.min(to_base_units(settings)).alias("min_units"),
        F.max(to_base_units(settings)).alias("max_units"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    return with_parsed_date(key_stats.filter(col("versions") > 1))


def normalize_lines(lines: DataFrame) -> DataFrame:
    """Trim whitespace, uppercase ASCII letters, and reformat yyyy-MM-dd dates as yyyyMMdd."""
    normalized = {
        name: ascii_upper(btrim(name, lit(_PADDING))) for name in _TEXT_COLUMNS
    }
    iso_date_pattern = r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
    normalized["process_date"] = regexp_replace(
        normalized["process_date"], iso_date_pattern, "$1$2$3"
    )
    return lines.withColumns(normalized)


def recover_lines(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Normalize invalid lines and return those that then pass validation."""
    normalized = normalize_lines(lines.filter(~is_valid(settings)))
    return with_parsed_date(normalized.filter(is_valid(settings)))


def rule_violations_raw(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report violation counts in the raw deliveries per country and rule."""
    return count_rule_violations(read_deliveries(spark, data_dir), settings)


def quarantine_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write accepted and rejected deliveries separately and return the rejects with reasons."""
    output_dir = new_folder(spark, "screened")
    _, rejected = quarantine(read_deliveries(spark, data_dir), output_dir, settings)
    return rejected


def cleaning_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many delivery lines each cleaning stage drops and how many remain."""
    return count_lines_by_stage(read_deliveries(spark, data_dir), settings)


def dedup_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report duplicates where the published totals depend on which row deduplication keeps."""
    return find_conflicts(read_deliveries(spark, data_dir), settings)


def repair_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Repair deliveries rejected only for whitespace, letter case or hyphens in the date."""
    return recover_lines(read_deliveries(spark, data_dir), settings)
