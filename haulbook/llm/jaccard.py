"""Exact Jaccard similarity self-join on word shingles, using a size-aware heavy-light join.

Based on Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees", SIGMOD 2018.

1. Deduplicate identical shingle sets.
2. Prune sets that cannot match because too many of their sketch's shingles are in no other sketch.
3. Sort each remaining set by exact shingle frequency. Similar sets share two shingles in their
   prefixes (their rarest shingles), which reduces the join to an overlap join on prefixes.
4. Generate candidates. Light (small) sets use every two-shingle subset of their prefix as a join
   key. Heavy (large) sets would have too many subsets, so they scan the inverted list of each
   prefix shingle and count hits. The size boundary minimizes the estimated total cost.
5. Verify candidates against their full sets, in tiles, and compute connected components.
"""

import logging
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lit,
    log2,
    md5,
    min_by,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from haulbook.llm.batches import configure_arrow_batch_size
from haulbook.llm.shingles import SimilarityConfig, shingle_profile, text_shingles
from haulbook.llm.tables import read_documents
from haulbook.llm.tiles import link_similar_sets
from haulbook.operators.columns import quoted, unique_column_name
from haulbook.operators.components import connected_components
from haulbook.operators.joins import Lookup
from haulbook.sources.workspace import materialize

log = logging.getLogger(__name__)

# Cost of scanning one inverted list entry in a task, relative to generating and shuffling one key.
SCAN_COST = 0.001

DEFAULT_SIMILARITY = SimilarityConfig(words=3, percent=90)


class SizeBucket(NamedTuple):
    """A bucket of similarly sized sets, with its maximum size and its light and heavy costs."""

    largest: int
    light_cost: float
    heavy_cost: float


def find_optimal_size_threshold(buckets: list[SizeBucket]) -> int:
    """Return the size limit for light sets that minimizes the total cost."""
    sorted_buckets = sorted(buckets)
    cost_deltas = accumulate(
        (b.light_cost - b.heavy_cost for b in sorted_buckets), initial=0
    )
    return min(zip(cost_deltas, [0, *(b.largest for b in sorted_buckets)]))[1]


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a key for joining back to the source row, even if its id is null or duplicated."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text"))


def _group_equal_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Profile each row, add its set's `node` and `copies`, and flag one row per set `is_first`."""
    profiles = materialize(
        texts.select(
            "row_key", shingle_profile(col("text"), config).alias("profile")
        ).select("row_key", "profile.*", monotonically_increasing_id().alias("row"))
    )
    duplicate_sets = (
        profiles.filter(col("size") > 0)
        .groupBy("digest")
        .agg(F.min("row").alias("node"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    return (
        Lookup(duplicate_sets, ["digest"], uses=col("copies"))
        .join(profiles, "left")
        .withColumns(
            {"node": coalesce("node", "row"), "copies": coalesce("copies", lit(1))}
        )
        .withColumn("is_first", col("row") == col("node"))
    )


def _get_candidate_sets(
    texts: DataFrame, profiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the full shingle sets of the distinct profiles that pass the sketch filter."""
    unshared_counts = (
        profiles.select("node", explode("sketch").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("sets"))
        .filter(col("sets") == 1)
        .groupBy("node")
        .agg(count("*").alias("unshared"))
    )
    sizes = profiles.select(
        "row_key", "node", "copies", "size", F.size("sketch").alias("shown")
    )
    shared_count = col("shown") - coalesce("unshared", lit(0))
    candidate_nodes = (
        sizes.join(unshared_counts, "node", "left")
        .filter(shared_count >= config.least_sketch_overlap(col("size")))
        .drop("shown", "unshared")
    )
    return materialize(
        Lookup(candidate_nodes, ["row_key"], uses=col("copies"))
        .join(texts)
        .select("node", "copies", "size", "text")
        .distinct()
        .select(
            "node",
            "copies",
            "size",
            text_shingles(col("text"), config).alias("shingles"),
        )
    )


def _key(lateness: Column, value: Column) -> Column:
    return struct(lateness.alias("lateness"), value.alias("key"))


def _build_prefixes(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build each set's `prefix` keys from shared shingles and count its inverted list `entries`."""
    shingles = sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = shingles.groupBy("shingle").count().filter(col("count") > 1)
    rank_window = Window.partitionBy("node").orderBy("count", "shingle")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    unshared_count = col("size") - count("*").over(full_window)
    key = _key(config.lateness(col("size"), col("rank") - 1), col("shingle"))
    return materialize(
        Lookup(frequencies, ["shingle"], uses=col("count"))
        .join_by_shuffle(shingles)
        .withColumn("rank", unshared_count + row_number().over(rank_window))
        .filter(col("rank") <= config.slack(col("size")) + config.subset_size)
        .groupBy("node", "size")
        .agg(sort_array(collect_list(key)), F.sum("count"))
        .toDF("node", "size", "prefix", "entries")
        .filter(F.size("prefix") >= config.subset_size)
    )


def _estimate_bucket_costs(prefixes: DataFrame, subset_size: int) -> list[SizeBucket]:
    """Estimate costs per log-scale size bucket (four per power of two, at most 128 in total)."""
    length = F.size("prefix").cast("double")
    subset_count = length * (length - 1) / 2 if subset_size == 2 else length
    costs = prefixes.groupBy(floor(4 * log2("size"))).agg(
        F.max("size"), F.sum(subset_count), F.sum(length + SCAN_COST * col("entries"))
    )
    return [SizeBucket(*row[1:]) for row in costs.collect()]


def _subset_keys(prefix: Column, subset_size: int) -> Column:
    """Build a key per prefix subset of size one or two, using its first member's `lateness`."""

    def build_key(*members: Column) -> Column:
        return _key(
            members[0]["lateness"], xxhash64(*(member["key"] for member in members))
        )

    def build_pair_keys(last: Column, index: Column) -> Column:
        return transform(
            F.slice(prefix, 1, index), lambda first: build_key(first, last)
        )

    if subset_size == 1:
        return transform(prefix, lambda member: build_key(member))
    return flatten(transform(prefix, build_pair_keys))


def _with_blocking_keys(
    prefixes: DataFrame, config: SimilarityConfig, boundary: int
) -> DataFrame:
    """Add `subsets` for light sets, and `tokens` for any set large enough to match a heavy set."""
    size = col("size")
    prefix = col("prefix")
    empty_array = F.slice("prefix", 1, 0)
    subsets = when(size <= boundary, _subset_keys(prefix, config.subset_size))
    tokens = when(size >= config.least_overlap(boundary + 1), prefix)
    return prefixes.select(
        "node",
        "size",
        "entries",
        subsets.otherwise(empty_array).alias("subsets"),
        tokens.otherwise(empty_array).alias("tokens"),
    )


def _similarity_self_join(
    texts: DataFrame,
    config: SimilarityConfig,
    count_links: bool = False,
    boundary: int | None = None,
) -> DataFrame:
    """Return each `row_key` with `size`, `links`, and its component's `first_key` and `members`."""
    configure_arrow_batch_size(texts)
    profiles = _group_equal_sets(texts, config)
    candidate_sets = _get_candidate_sets(
        texts, profiles.filter("is_first AND size > 0"), config
    )
    prefixes = _build_prefixes(candidate_sets, config)
    if boundary is None:
        boundary = find_optimal_size_threshold(
            _estimate_bucket_costs(prefixes, config.subset_size)
        )
        log.info("sets of up to %d shingles are light", boundary)
    blocking_keys = _with_blocking_keys(prefixes, config, boundary)
    forest = link_similar_sets(
        candidate_sets.drop("size"), blocking_keys, config, count_links
    )

    node_components = (
        forest.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(forest.select("node", "root")), "node")
        .join(candidate_sets.select("node", col("copies").alias("uses")), "node")
    )
    row_components = materialize(
        Lookup(node_components, ["node"], uses=col("uses"))
        .join(profiles, "left")
        .select(
            "row_key",
            "size",
            coalesce("component", "node").alias("component"),
            (col("copies") - 1 + coalesce("links", lit(0))).alias("links"),
        )
    )
    nulls_last = struct(col("row_key.id").isNull(), "row_key")
    representatives = (
        row_components.filter(col("links") > 0)
        .groupBy("component")
        .agg(
            F.min(nulls_last)["row_key"].alias("first_key"), count("*").alias("members")
        )
    )
    return (
        Lookup(representatives, ["component"], uses=col("members"))
        .join(row_components, "left")
        .withColumn("first_key", coalesce("first_key", "row_key"))
        .fillna({"members": 1})
    )


def _keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(_row_key(id_column, text_column), text_column).toDF(
        "row_key", "text"
    )


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    count_links: bool = False,
    boundary: int | None = None,
) -> DataFrame:
    """Assign each document to a connected component of near duplicates via a similarity self-join.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component, including the
    document's own) and `component_size`. The components are exact. `boundary` overrides the size
    limit for light sets and affects only performance. `docs` is scanned twice.

    Exact duplicates need no comparisons, and a cluster of near duplicates is connected in linear
    time. `count_links` adds `n_links`, the number of other documents that each matches directly.
    This takes n * n comparisons for n near duplicates, which are distributed across tiles and
    never materialized as rows.

    A null or blank text has no shingles and matches nothing. Texts are compared in full regardless
    of length, and the threshold is inclusive. Every row is a separate document, so duplicate rows
    match each other. `component_id` is null only if the component has no non-null id. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = _keyed_texts(docs, id_column, text_column)
    result = _similarity_self_join(texts, config, count_links, boundary).select(
        col("row_key.id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("first_key.id").alias("component_id"),
        col("members").alias("component_size"),
        col("links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component found by `find_near_duplicates`.

    All columns are preserved, and rows with no words are always kept. Ties between rows with the
    same id are broken by a content hash, and identical rows are deduplicated.
    """
    key_col, keep_col, count_col = (
        unique_column_name(base, docs.columns) for base in ("key", "stays", "uses")
    )
    duplicate_lookup = Lookup(
        _similarity_self_join(_keyed_texts(docs, id_column, text_column), config)
        .filter(col("members") > 1)
        .groupBy(
            col("row_key").alias(key_col),
            (col("row_key") == col("first_key")).alias(keep_col),
        )
        .agg(count("*").alias(count_col))
        .filter(~col(keep_col) | (col(count_col) > 1)),
        [key_col],
        uses=col(count_col),
    )
    columns = [quoted(name) for name in docs.columns]
    flagged_docs = duplicate_lookup.join(
        docs.withColumn(key_col, _row_key(id_column, text_column)), "left"
    )
    retained_docs = flagged_docs.filter(col(keep_col).isNull()).select(columns)
    if duplicate_lookup.rows.filter(keep_col).isEmpty():
        return retained_docs
    row = struct(columns)
    deduplicated = (
        flagged_docs.filter(keep_col)
        .groupBy(key_col)
        .agg(min_by(row, md5(to_json(row))).alias("row"))
    )
    return retained_docs.union(deduplicated.select("row.*"))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a 90% Jaccard similarity threshold on three-word shingles."""
    return find_near_duplicates(read_documents(spark, data_dir), DEFAULT_SIMILARITY)


def jaccard_link_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `jaccard_join` components along with each document's number of direct matches."""
    return find_near_duplicates(
        read_documents(spark, data_dir), DEFAULT_SIMILARITY, count_links=True
    )
