"""Compare distributed operators with brute-force results, below and above the size thresholds."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from haulbook.functions.kernels import clip_histogram, label_components
from haulbook.operators.clipping import compute_clipping_bounds
from haulbook.operators.components import connected_components
from haulbook.operators.itemsets import Baskets
from haulbook.operators.joins import Lookup
from haulbook.operators.ordering import exact_percentiles, with_row_number
from tests.support import assert_same_rows, collect_sorted_rows


def make_df(spark, rows, *columns: str):
    return spark.createDataFrame(pa.table(dict(zip(columns, map(list, zip(*rows))))))


def brute_force_components(edges) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def group_by_label(node_labels) -> set[frozenset]:
    labels = dict(node_labels)
    return {
        frozenset(n for n in labels if labels[n] == label) for label in labels.values()
    }


def brute_force_sigma_clip(values: list[int]) -> tuple[int, int, int]:
    iterations = 0
    while True:
        mean = Fraction(sum(values), len(values))
        variance = sum((value - mean) ** 2 for value in values) / len(values)
        inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
        if inliers == values:
            return min(inliers), max(inliers), iterations
        values, iterations = inliers, iterations + 1


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-9, 30), st.integers(-9, 30)), min_size=1))
def test_label_components_matches_brute_force(edges):
    nodes, roots = label_components(*np.array(edges).T)
    assert group_by_label(
        zip(nodes.tolist(), roots.tolist())
    ) == brute_force_components(edges)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 2**31 - 1), st.integers(1, 30), min_size=1, max_size=8
    )
)
def test_clip_histogram_matches_brute_force(histogram):
    values, counts = zip(*sorted(histogram.items()))
    assert clip_histogram(values, counts, 3) == brute_force_sigma_clip(
        list(Counter(histogram).elements())
    )


@pytest.fixture(scope="module")
def large_lookup(cramped_spark) -> Lookup:
    squares_df = cramped_spark.range(0, 50, 2).selectExpr(
        "id AS key", "id * id AS square"
    )
    return Lookup(squares_df, ["key"])


@pytest.fixture(scope="module")
def skewed_rows(cramped_spark):
    """Half the rows share a hot key and some are null. The key is int; the lookup's is bigint."""
    key_expr = (
        "int(CASE WHEN id % 2 = 0 THEN 4 WHEN id % 7 > 0 THEN id % 61 END) AS key"
    )
    return cramped_spark.range(0, 6_000, numPartitions=6).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(large_lookup, skewed_rows, how):
    assert not large_lookup.is_small
    expected_df = skewed_rows.join(large_lookup.rows, "key", how)
    assert_same_rows(large_lookup.join(skewed_rows, how), expected_df)


def test_salted_join_spreads_hot_key_across_partitions(large_lookup, skewed_rows):
    joined_df = large_lookup.join(skewed_rows).withColumn("task", spark_partition_id())
    assert (
        len(
            {
                task
                for key, task in collect_sorted_rows(joined_df, "key", "task")
                if key == 4
            }
        )
        > 1
    )


def test_assigns_row_numbers_within_groups(either_spark):
    groups = {"large": random.Random(0).sample(range(-500, 500), 200), "single": [7]}
    df = make_df(
        either_spark, [(g, v) for g in groups for v in groups[g]], "group", "value"
    )
    assert set(
        collect_sorted_rows(with_row_number(df, ["group"], [desc("value")]))
    ) == {
        (group, value, row_number)
        for group, values in groups.items()
        for row_number, value in enumerate(sorted(values, reverse=True), start=1)
    }


def test_percentiles_are_exact(either_spark):
    rng = random.Random(1)
    groups = {
        size: sorted(rng.choices(range(40), k=size)) for size in (1, 2, 10, 100, 101)
    }
    df = make_df(
        either_spark, [(g, v) for g in groups for v in groups[g]], "group", "value"
    )
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    assert set(
        collect_sorted_rows(exact_percentiles(df, ["group"], "value", percentiles))
    ) == {
        (
            size,
            size,
            *(values[ceil(Fraction(p * size, 100)) - 1] for p in percentiles.values()),
        )
        for size, values in groups.items()
    }


def test_connected_components_of_chain_star_and_pair(either_spark):
    chain = random.Random(2).sample(range(30), 30)
    edges = [
        *zip(chain, chain[1:]),
        *((100, 101 + n) for n in range(20)),
        (-5, 2**40),
        (2**40, -5),
    ]
    labels_df = connected_components(
        make_df(either_spark, [*edges, (999, 999)], "a", "b")
    )
    assert group_by_label(collect_sorted_rows(labels_df)) == brute_force_components(
        edges
    )


def test_sigma_clipping_iterates_until_convergence(either_spark):
    groups = {
        "equal": [5] * 4,
        "exactly three deviations away": [1] * 9 + [11],
        "just beyond": [1] * 10 + [11],
        "nested": [1, 2, 3] * 9 + [1_000, 2**31 - 1],
    }
    bins = [
        (g, *entry) for g, values in groups.items() for entry in Counter(values).items()
    ]
    bounds_df = compute_clipping_bounds(
        make_df(either_spark, bins, "group", "value", "count"), ["group"]
    )
    assert set(collect_sorted_rows(bounds_df)) == {
        (g, *brute_force_sigma_clip(values)) for g, values in groups.items()
    }


def test_frequent_pairs_and_itemsets_match_brute_force(either_spark):
    transactions = [
        "abcdefgh",
        "abcdefgx",
        "abcdy",
        "abce",
        "aabbd",
        "fg",
        "eh",
        "z",
        "ad",
        "ad",
    ]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items
    ]
    support = Counter(
        subset
        for items in transactions
        for size in range(1, len(items) + 1)
        for subset in combinations(sorted(set(items)), size)
    )
    frequent = {
        items: count
        for items, count in support.items()
        if count >= 3 and len(items) > 1
    }

    baskets = Baskets(
        make_df(either_spark, rows, "basket", "thing"), ["basket"], "thing"
    )

    assert baskets.count == len(transactions)
    assert collect_sorted_rows(baskets.frequent_pairs(3)) == sorted(
        (*items, count, support[items[:1]], support[items[1:]])
        for items, count in frequent.items()
        if len(items) == 2
    )
    itemsets = collect_sorted_rows(baskets.frequent_sets(2, Fraction(1, 4)))
    assert sorted((tuple(items), count) for items, count in itemsets) == sorted(
        frequent.items()
    )
