"""Load CSV files by header name instead of by column position.

Names are normalized to snake_case, so naming style and column order can vary between files. Each
header is converted to an array of field positions that is joined to the file's lines, so any
number of layouts can be read in one pass.
"""

import logging
from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    create_map,
    explode,
    get,
    isnull,
    lit,
    nullif,
    size,
    transform,
    try_element_at,
    when,
)

from haulbook.functions.text import (
    split_csv_fields,
    is_blank,
    parse_field,
    snake_case,
    unquote,
)
from haulbook.operators.joins import Lookup
from haulbook.schema import LINE_COLUMNS, LINE_SCHEMA
from haulbook.settings import DEFAULTS, Settings
from haulbook.sources.csv_files import read_csv_files, read_headers, read_whole_lines
from haulbook.sources.line_archive import content_lines, header_lines
from haulbook.sources.tables import read_table
from haulbook.sources.workspace import new_folder, store

log = logging.getLogger(__name__)


class HeaderError(ValueError):
    """Raised when a file's header does not match the expected column names and order."""


def header_names(aliases: Mapping[str, str] | None = None) -> Column:
    """Parse the `header` line into snake_case column names and resolve aliases."""
    names = transform(
        split_csv_fields("header"), lambda field: snake_case(unquote(field))
    )
    if not aliases:
        return names
    alias_map = create_map(*map(lit, chain.from_iterable(aliases.items())))
    return transform(
        names, lambda name: coalesce(try_element_at(alias_map, name), name)
    )


def file_layouts(
    headers: DataFrame, settings: Settings = DEFAULTS, extras_may_repeat: bool = False
) -> DataFrame:
    """Return each file's delivery column `positions` and its rejection `reason`, if any."""
    names = col("names")
    expected_names = lit(list(LINE_COLUMNS))
    duplicate_names = F.filter(
        names, lambda name, index: array_position(names, name) <= index
    )
    if extras_may_repeat:
        duplicate_names = array_intersect(duplicate_names, expected_names)
    missing_names = array_except(expected_names, names)
    error_messages = [
        when(
            size(invalid_names) > 0, concat(lit(label), array_join(invalid_names, ", "))
        )
        for label, invalid_names in (
            ("repeated: ", array_distinct(duplicate_names)),
            ("missing: ", missing_names),
        )
    ]
    positions = transform(
        expected_names, lambda name: (array_position(names, name) - 1).cast("int")
    )
    return headers.withColumn("names", header_names(settings.input_aliases)).select(
        "file_name",
        positions.alias("positions"),
        nullif(concat_ws("; ", *error_messages), lit("")).alias("reason"),
    )


def _rejected_files(layouts: DataFrame) -> DataFrame:
    return layouts.filter(col("reason").isNotNull()).select("file_name", "reason")


def _archived_headers(archive: DataFrame) -> DataFrame:
    files = archive.select("file_name").distinct()
    return files.join(header_lines(archive), "file_name", "left").fillna({"header": ""})


def _write_rejection_report(rejected_files: DataFrame) -> None:
    report_path = new_folder(rejected_files.sparkSession, "refused-files")
    if rejected_count := store(rejected_files, report_path).count():
        log.warning(
            "refused %d files; the reasons are in %s", rejected_count, report_path
        )


def _load(raw_lines: DataFrame, layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    layout_lookup = Lookup(layouts, ["file_name"])
    raw_columns = [
        unquote(get("fields", col("positions")[index])).alias(name)
        for index, name in enumerate(LINE_COLUMNS)
    ]
    typed_columns = [
        parse_field(col(f.name), f.dataType).alias(f.name) for f in LINE_SCHEMA
    ]
    lines = (
        layout_lookup.join(raw_lines.filter(~is_blank("line_text")))
        .filter(isnull("reason"))
        .select("file_name", "positions", split_csv_fields("line_text").alias("fields"))
        .select("file_name", *raw_columns)
        .select("file_name", *typed_columns)
    )
    return lines, _rejected_files(layout_lookup.rows)


def load_by_header(
    archive: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Return the typed lines of the accepted files, and the rejected files with their `reason`.

    A file is rejected if its header has duplicate names or is missing a delivery column.
    """
    return _load(
        content_lines(archive), file_layouts(_archived_headers(archive), settings)
    )


def read_input(spark: SparkSession, settings: Settings) -> DataFrame:
    """Read the CSV files at the input path by position or by header name, as configured.

    With `check_headers`, raises HeaderError unless every file has the expected columns in order.
    """
    path = settings.input_path
    if settings.check_headers:
        matches_schema = header_names(settings.input_aliases) == lit(list(LINE_COLUMNS))
        if (
            invalid_file := read_headers(spark, path)
            .filter(~matches_schema)
            .select("file_name")
            .first()
        ):
            raise HeaderError(
                f"{invalid_file.file_name} does not have the columns {LINE_COLUMNS}"
            )
    if not settings.read_by_name:
        return read_csv_files(spark, path)
    layouts = file_layouts(read_headers(spark, path), settings, extras_may_repeat=True)
    lines, rejected_files = _load(read_whole_lines(spark, path), layouts)
    _write_rejection_report(rejected_files)
    return lines.drop("file_name")


def list_header_spellings(archive: DataFrame) -> DataFrame:
    """List each raw header name with its snake_case form and the number of files that use it."""
    raw_names = header_lines(archive).select(
        "file_name", explode(split_csv_fields("header")).alias("name")
    )
    file_counts = raw_names.groupBy(unquote(col("name")).alias("header_name")).agg(
        count_distinct("file_name").alias("files")
    )
    column_name = snake_case("header_name")
    return file_counts.select(
        "header_name",
        column_name.alias("column_name"),
        column_name.isin(*LINE_COLUMNS).alias("is_known"),
        "files",
    )


def scan_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the depot files by header name and report rejected files in a separate table."""
    lines, rejected_files = load_by_header(read_table(spark, data_dir, "delivery_csv"))
    _write_rejection_report(rejected_files)
    return lines


def refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report depot files that fail header validation, with their duplicate or missing columns."""
    return _rejected_files(
        file_layouts(_archived_headers(read_table(spark, data_dir, "delivery_csv")))
    )


def snake_case_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw header names in the depot files and the column each one maps to."""
    return list_header_spellings(read_table(spark, data_dir, "delivery_csv"))
