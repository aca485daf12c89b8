"""Compare sets that share blocking keys in bounded-size tiles, without emitting candidate pairs.

Sets that are likely to match form a group. Each group is one cell, or is split into several if it is
oversized. A tile compares one cell with itself or another, and receives only the sets that share a
key with the other cell's group. It scans their inverted lists, verifies the candidates exactly, and
returns one row per matched set. A link is an edge between two matching sets.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from haulbook.functions.kernels import label_components
from haulbook.limits import Limit
from haulbook.llm.batches import concat_ranges, split_by_weight
from haulbook.llm.shingles import SimilarityConfig
from haulbook.operators.components import connected_components
from haulbook.operators.joins import Lookup
from haulbook.operators.totals import sum_columns
from haulbook.sources.workspace import materialize

# Shingle budget per cell. Each set counts as at least _MIN_WEIGHT, which also bounds the set count.
SHINGLES_PER_CELL = Limit("spark.haulbook.shinglesPerCell", 1 << 20)
_MIN_WEIGHT = 768

# Inverted lists that cover more than this fraction of a tile's pairs are counted by matrix product.
_DENSITY_THRESHOLD = 1 / 512
_DENSE_LISTS_PER_BATCH = 1024
_PAIRS_PER_BATCH = 1 << 20


class _InvertedLists(NamedTuple):
    """Inverted index mapping each value to `lengths[value]` entries of `rows` at `starts[value]`."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    row_count: int

    @classmethod
    def of(
        cls, sets: pa.ChunkedArray, codes: np.ndarray, code_count: int
    ) -> "_InvertedLists":
        lengths = np.bincount(codes, minlength=code_count)
        rows = pc.list_parent_indices(sets).to_numpy()[np.argsort(codes)]
        return cls(rows, np.cumsum(lengths) - lengths, lengths, len(sets))

    def scan(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the postings of `values` as arrays of row indices and indices into `values`."""
        lengths = self.lengths[values]
        value_indices = np.repeat(np.arange(len(values)), lengths)
        return self.rows[concat_ranges(self.starts[values], lengths)], value_indices

    def indicator(self, values: np.ndarray) -> np.ndarray:
        """Return a binary matrix marking which rows contain each of `values`."""
        matrix = np.zeros((self.row_count, len(values)), np.float32)
        matrix[self.scan(values)] = 1
        return matrix


def count_intersections(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Compute the intersection size of every left and right set pair using inverted lists."""
    values = [pc.list_flatten(sets).to_numpy() for sets in (left, right)]
    encoded = pa.array(np.concatenate(values)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    code_count = len(encoded.dictionary)
    left_index = _InvertedLists.of(left, codes[: len(values[0])], code_count)
    right_index = _InvertedLists.of(right, codes[len(values[0]) :], code_count)
    counts = np.zeros((len(left), len(right)), np.int64)
    pair_counts = left_index.lengths * right_index.lengths
    is_dense = pair_counts > counts.size * _DENSITY_THRESHOLD
    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero((pair_counts > 0) & ~is_dense)
    for start in range(0, len(dense), _DENSE_LISTS_PER_BATCH):
        batch = dense[start : start + _DENSE_LISTS_PER_BATCH]
        counts += (left_index.indicator(batch) @ right_index.indicator(batch).T).astype(
            np.int32
        )
    for span in split_by_weight(pair_counts[sparse], _PAIRS_PER_BATCH):
        rows, value_indices = left_index.scan(sparse[span])
        columns, posting_indices = right_index.scan(sparse[span][value_indices])
        np.add.at(counts.reshape(-1), rows[posting_indices] * len(right) + columns, 1)
    return counts


def _link_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return each matched set with its component's `root` and its `links` count within the tile."""
    is_diagonal = tile["low"][0] == tile["high"][0]
    left, right = (
        tile.filter(pc.equal(tile["cell"], tile[side])) for side in ("low", "high")
    )
    is_candidate = (
        count_intersections(left["tokens"], right["tokens"]) >= likeness.subset_size
    )
    if len(pc.list_flatten(tile["subsets"])):
        is_candidate |= count_intersections(left["subsets"], right["subsets"]) > 0
    if is_diagonal:
        is_candidate = np.triu(is_candidate, 1)

    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    left = left.filter(rows)
    right = right.filter(columns)
    overlap = count_intersections(left["shingles"], right["shingles"])
    union = left["size"].to_numpy()[:, None] + right["size"].to_numpy() - overlap
    is_match = is_candidate[rows][:, columns] & (
        100 * overlap >= likeness.percent * union
    )

    combined = pa.concat_tables([left, right])
    left_rows, right_rows = np.nonzero(is_match)
    right_rows += len(left)
    matched_rows, roots = label_components(left_rows, right_rows)
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    link_counts = np.concatenate(
        [is_match @ copies[len(left) :], copies[: len(left)] @ is_match]
    )
    return pa.table(
        {
            "node": nodes[matched_rows],
            "root": nodes[roots],
            "links": link_counts[matched_rows],
        }
    )


def _postings(blocking_keys: DataFrame, *columns: str) -> DataFrame:
    return blocking_keys.select(*columns, inline(concat("subsets", "tokens")))


def _group_by_anchor(blocking_keys: DataFrame) -> DataFrame:
    """Assign each set with a shared key a `group`: the smallest node in its inverted lists."""
    postings = _postings(blocking_keys, "node", "size", "entries")
    key_stats = postings.groupBy("key").agg(
        F.min("node").alias("first"), count("*").alias("length")
    )
    return materialize(
        Lookup(key_stats.filter(col("length") > 1), ["key"], uses=col("length"))
        .join_by_shuffle(postings)
        .groupBy("node", "size", "entries")
        .agg(F.min("first").alias("group"))
    )


def _find_oversized_groups(members: DataFrame) -> Lookup:
    """Find groups that need multiple `cells`. The `hub` has the most frequent prefix shingles."""
    weight = F.sum(greatest("size", lit(_MIN_WEIGHT)))
    groups = members.groupBy("group").agg(
        ceil(weight / SHINGLES_PER_CELL.of(members)).alias("cells"),
        max_by("node", "entries").alias("hub"),
        count("*").alias("members"),
    )
    return Lookup(groups.filter(col("cells") > 1), ["group"], uses=col("members"))


def _compare(visits: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Group rows into tiles by the unordered pair (`cell`, `other`) and find matches in each."""
    tile_keys = [
        least("cell", "other").alias("low"),
        greatest("cell", "other").alias("high"),
    ]
    key_arrays = [col(name)["key"].alias(name) for name in ("subsets", "tokens")]
    return materialize(
        visits.select(
            *tile_keys, *key_arrays, "cell", "node", "copies", "size", "shingles"
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda tile: _link_tile(tile, likeness),
            "node bigint, root bigint, links bigint",
        )
    )


def _link_within_cells(
    oversized_members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find a subset of the links in each oversized group in linear time.

    A second hash partitioning and a copy of the hub in every cell help connect the cells.
    """
    node, cells = col("node"), col("cells")
    hash_buckets = array(
        *(pmod(xxhash64(node, lit(salt)), cells) + salt * cells for salt in range(2))
    )
    buckets = when(node == col("hub"), sequence(lit(0), 2 * cells - 1)).otherwise(
        hash_buckets
    )
    cell = xxhash64("group", "place")
    assignments = oversized_members.withColumn("place", explode(buckets))
    return _compare(assignments.withColumns({"cell": cell, "other": cell}), likeness)


def _isolate_large_components(members: DataFrame, known_links: DataFrame) -> DataFrame:
    """Assign each oversized connected component of `known_links` its own negative `group` id."""
    components = connected_components(known_links.select("node", "root"))
    by_component = materialize(
        members.join(components, "node").withColumn("group", -1 - col("component"))
    )
    oversized_members = (
        _find_oversized_groups(by_component)
        .join(by_component, "semi")
        .select(members.columns)
    )
    return materialize(
        members.join(oversized_members, "node", "anti").unionByName(oversized_members)
    )


def _link_across_cells(
    grouped_nodes: DataFrame, sets: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Find all links, except within groups with a negative id, which are already connected.

    A set is sent to a group only if a key passes the positional filter against one of the group's
    sets, meaning it occurs early enough in both to be their first shared key. This prunes texts
    that only share a long passage.
    """
    postings = _postings(grouped_nodes, "node", "home")
    key_stats = (
        postings.groupBy("key", "home")
        .agg(count("*").alias("length"), F.min("lateness").alias("earliest"))
        .groupBy("key")
        .agg(
            collect_list(struct("home", "earliest")).alias("holders"),
            *sum_columns("length")
        )
    )
    candidate_groups = F.filter(
        "holders", lambda group: group["earliest"] + col("lateness") <= 0
    )
    destinations = (
        Lookup(key_stats.filter(col("length") > 1), ["key"], uses=col("length"))
        .join_by_shuffle(postings)
        .groupBy("node")
        .agg(
            array_distinct(flatten(collect_set(candidate_groups["home"]))).alias(
                "homes"
            )
        )
        .filter(size("homes") > 0)
    )
    source, target = col("home"), col("away")
    source_cell = xxhash64(source["group"], pmod(xxhash64("node"), source["cells"]))
    assignments = (
        grouped_nodes.join(sets, "node")
        .join(destinations, "node")
        .withColumn("away", explode("homes"))
        .filter((target != source) | (source["group"] >= 0))
        .withColumn("place", explode(sequence(lit(0), target["cells"] - 1)))
        .withColumns({"cell": source_cell, "other": xxhash64(target["group"], "place")})
    )
    return _compare(assignments, likeness)


def link_similar_sets(
    sets: DataFrame,
    blocking_keys: DataFrame,
    likeness: SimilarityConfig,
    count_links: bool,
) -> DataFrame:
    """Link sets that share a `subsets` key or enough `tokens`, and meet the Jaccard threshold.

    Args:
        sets: Rows of `node`, `copies` and `shingles`.
        blocking_keys: Rows of `node`, `size`, `entries` (the posting count for the set's prefix),
            and `subsets` and `tokens`, which are arrays of (`lateness`, `key`) structs.
        count_links: Whether to compare sets that are already known to be connected.

    Returns:
        Rows of `node`, `root` and `links`. The node-to-root edges have the same connected components
        as the full similarity graph. With `count_links`, a node's `links` sum to the total `copies`
        of the sets it matches.
    """
    members = _group_by_anchor(blocking_keys)
    partial_links = []
    oversized = _find_oversized_groups(members)
    if oversized.row_count and not count_links:
        oversized_members = oversized.join(members.select("node", "group")).join(
            blocking_keys, "node"
        )
        partial_links.append(
            _link_within_cells(oversized_members.join(sets, "node"), likeness)
        )
        members = _isolate_large_components(members, partial_links[0])
        oversized = _find_oversized_groups(members)
    group_info = struct("group", coalesce("cells", lit(1)).alias("cells")).alias("home")
    grouped_nodes = materialize(
        oversized.join(members, "left")
        .select("node", group_info)
        .join(blocking_keys, "node")
    )
    return reduce(
        DataFrame.union,
        partial_links,
        _link_across_cells(grouped_nodes, sets, likeness),
    )
