"""Boilerplate removal: drop lines that appear on a large fraction of a site's pages.

Line frequency is computed per site, so a small site's footer is removed even though it is rare in
the corpus, while a sentence quoted once on each of many sites is kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    array_union,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    transform,
    xxhash64,
)

from haulbook.llm.tables import read_corpus_table
from haulbook.operators.columns import quoted, unique_column_name
from haulbook.operators.joins import Lookup
from haulbook.sources.workspace import materialize

BOILERPLATE_RATIO = 0.02
MIN_PAGES = 3

_HIDDEN_OR_BLOCK_PATTERN = (
    r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z)"
    r"|/?(?:p|div|br|li|h[1-6]|tr|title|nav|header|footer|article|section|aside)\b[^<>]*+>)"
)
_TAG_OR_BLANK_LINE_PATTERN = r"<[a-zA-Z/!][^<>]*+>|\n(?=\n)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[.*?]|[^/?#:]*)", 1
    )
    return nullif(lower(host), lit(""))


def extract_visible_lines(html: Column) -> Column:
    """Strip tags, scripts and comments, breaking lines at block elements. Entities stay encoded."""
    return regexp_replace(
        regexp_replace(html, _HIDDEN_OR_BLOCK_PATTERN, "\n"),
        _TAG_OR_BLANK_LINE_PATTERN,
        "",
    )


def _line_key(line: Column) -> Column:
    return xxhash64(btrim(line, lit(" \t\r")))


def find_boilerplate(
    pages: DataFrame,
    host_column: str = "host",
    text_column: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Find lines that appear on more than `ratio` of a host's pages and on at least `min_pages`.

    Returns `host`, `line` (a 64-bit hash), `pages` and `host_pages`. A blank sentinel line is added
    to every page, so its count is the host's page total. This yields both counts with one scan and
    one shuffle of hashes.
    """
    blank_key = _line_key(lit(""))
    lines = split(coalesce(col(text_column), lit("")), "\n")
    line_counts = materialize(
        pages.filter(col(host_column).isNotNull())
        .select(
            col(host_column).alias("host"),
            explode(array_union(transform(lines, _line_key), array(blank_key))).alias(
                "line"
            ),
        )
        .groupBy("host", "line")
        .agg(count("*").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    host_totals = line_counts.groupBy("host").agg(
        F.max("pages").alias("host_pages"), count("*").alias("lines")
    )
    return (
        Lookup(host_totals, ["host"], uses=col("lines"))
        .join(line_counts.filter(col("line") != blank_key))
        .filter(col("pages") / col("host_pages") > ratio)
        .drop("lines")
    )


def _as_hash_table(keys: Column) -> Column:
    """Split keys into small buckets by modulo, since Spark searches arrays linearly."""
    n_buckets = ceil(sqrt(size(keys))).cast("int")
    return transform(
        sequence(lit(0), n_buckets - 1),
        lambda bucket: F.filter(keys, lambda key: pmod(key, n_buckets) == bucket),
    )


def _hash_table_contains(table: Column, key: Column) -> Column:
    bucket = pmod(key, size(table)).cast("int")
    return table.isNotNull() & array_contains(get(table, bucket), key)


def drop_boilerplate(
    pages: DataFrame,
    host_column: str = "host",
    text_column: str = "text",
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove from each page the lines that `find_boilerplate` identifies for its host.

    Returns every row with cleaned text, plus `n_lines` and `n_dropped`, which overwrite existing
    columns of the same name. All other columns are preserved. `pages` is scanned twice.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Retained lines keep their content and order. A line counts once per page and is kept if its
    frequency is exactly `ratio`. Without `min_pages`, every line of a site with few pages would
    exceed the ratio. A host's boilerplate list is smaller than its average lines per page divided
    by `ratio`, regardless of page count. The lists are broadcast if small; otherwise the join is
    salted for large hosts.

    Blank lines are always kept. A null text counts as a page with no lines and remains null. Pages
    with a null host are unchanged. Duplicate rows count as separate pages. A page containing only
    boilerplate is returned with empty text. Texts are processed in full regardless of length, and
    empty input returns no rows.
    """
    if not 0 < ratio <= 1:
        raise ValueError("ratio must be above 0 and at most 1")
    table_col, page_count_col, lines_col, clean_col = (
        unique_column_name(base, pages.columns)
        for base in ("boilerplate", "size", "lines", "kept")
    )
    boilerplate_by_host = (
        find_boilerplate(pages, host_column, text_column, ratio, min_pages)
        .groupBy("host")
        .agg(
            collect_list("line").alias("keys"),
            F.max("host_pages").alias(page_count_col),
        )
        .select(
            col("host").alias(host_column),
            _as_hash_table(col("keys")).alias(table_col),
            page_count_col,
        )
    )
    return (
        Lookup(boilerplate_by_host, [host_column], uses=col(page_count_col))
        .join(pages, "left")
        .select(
            *map(quoted, pages.columns),
            table_col,
            split(text_column, "\n").alias(lines_col)
        )
        .withColumn(
            clean_col,
            F.filter(
                lines_col,
                lambda line: ~_hash_table_contains(col(table_col), _line_key(line)),
            ),
        )
        .withColumns(
            {
                text_column: array_join(clean_col, "\n"),
                "n_lines": coalesce(array_size(lines_col), lit(0)),
                "n_dropped": coalesce(
                    array_size(lines_col) - array_size(clean_col), lit(0)
                ),
            }
        )
        .drop(table_col, lines_col, clean_col)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page and remove its site's boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_visible_lines(col("html")).alias("text"),
    )
    return drop_boilerplate(pages)
