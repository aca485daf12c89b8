"""Test that the Jaccard join finds exactly the same links as an all-pairs comparison."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from haulbook.catalog import read_job_sql
from haulbook.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from haulbook.llm import tiles
from haulbook.llm.jaccard import (
    SizeBucket,
    find_optimal_size_threshold,
    drop_near_duplicates,
    find_near_duplicates,
    jaccard_join,
    jaccard_link_counts,
)
from haulbook.llm.shingles import SimilarityConfig
from haulbook.llm.tiles import SHINGLES_PER_CELL, count_intersections
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    random_text,
    run_corpus_sql,
    make_text_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records, collect_sorted_rows


def shingles(text: str | None, width: int) -> set:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force(texts: list, config: SimilarityConfig) -> list[tuple]:
    shingle_sets = [shingles(text, config.words) for text in texts]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= config.percent * (
            len(left) + len(right) - overlap
        )

    adjacency = [
        [
            i
            for i, right in enumerate(shingle_sets)
            if right is not left and is_similar(left, right)
        ]
        for left in shingle_sets
    ]
    component_ids = {}
    for root in range(len(shingle_sets)):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    sizes = Counter(component_ids.values())
    assignments = sorted(component_ids.items())
    return [
        (n, len(shingle_sets[n]), root, sizes[root], len(adjacency[n]))
        for n, root in assignments
    ]


def make_near_duplicate_texts(seed: int) -> list[str]:
    """Generate varied-length texts with edited copies around the threshold; some share a passage."""
    rng, texts = random.Random(seed), []
    for cluster, length in enumerate([*range(1, 30), 40, 60, 90, 150, 400]):
        variants = [
            random_text(cluster, length).split()
            + random_text(-99, 20).split() * (cluster % 3 == 0)
        ]
        for _ in range(9):
            words = list(rng.choice(variants))
            pos = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            words[pos : pos + rng.randrange(2)] = rng.choices("abc", k=rng.randrange(3))
            variants.append(words)
        texts += map(" ".join, variants)
    return rng.sample(texts, len(texts))


def test_matches_reference_sql(spark, any_corpus):
    expected = run_corpus_sql(any_corpus, read_job_sql(jaccard_link_counts))
    assert_same_rows(jaccard_link_counts(spark, any_corpus), expected)
    assert_same_rows(jaccard_join(spark, any_corpus), expected.drop_columns("n_links"))


@pytest.mark.parametrize(
    ("likeness", "boundary"),
    [
        (SimilarityConfig(3, 90), None),
        (SimilarityConfig(3, 90), 0),
        (SimilarityConfig(5, 80), 20),
        (SimilarityConfig(2, 70), 10**6),
        (SimilarityConfig(1, 40), 6),
        (SimilarityConfig(2, 100), None),
    ],
)
def test_matches_brute_force_for_any_size_threshold(spark, likeness, boundary):
    texts = [*make_near_duplicate_texts(likeness.percent), *EDGE_CASE_TEXTS]
    docs = make_text_df(spark, enumerate(texts))
    result = find_near_duplicates(docs, likeness, count_links=True, boundary=boundary)
    assert sorted(collect_sorted_rows(result)) == brute_force(texts, likeness)


def test_tiling_large_cluster_preserves_all_links(spark):
    rng = random.Random(0)
    base_words = random_text(1, 100).split()
    cluster = [
        " ".join(
            word if rng.random() > 0.015 else f"edit{variant_id}" for word in base_words
        )
        for variant_id in range(170)
    ]
    texts = [*cluster, *make_near_duplicate_texts(0)]
    session = spark.newSession()
    for limit, value in {
        SHINGLES_PER_CELL: 20_000,
        MAX_BROADCAST_BYTES: 0,
        MAX_GROUP_ROWS: 100,
    }.items():
        session.conf.set(limit.key, value)
    result = find_near_duplicates(
        make_text_df(session, enumerate(texts)), count_links=True
    )
    deduped = drop_near_duplicates(make_text_df(session, enumerate(texts)))

    expected = brute_force(texts, SimilarityConfig())
    assert sorted(collect_sorted_rows(result)) == expected
    assert sorted(collect_sorted_rows(deduped, "doc_id")) == sorted(
        {(root,) for _, _, root, *_ in expected}
    )


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record the number of shingle sets passed to each comparison step."""
    counts, original_compare = [], tiles._compare

    def compare_spy(df, config):
        counts.append(df.count())
        return original_compare(df, config)

    monkeypatch.setattr(tiles, "_compare", compare_spy)
    return counts


def make_small_cell_df(spark, texts: list[str]):
    session = spark.newSession()
    session.conf.set(SHINGLES_PER_CELL.key, "40000")
    return make_text_df(session, enumerate(texts))


@pytest.mark.parametrize("edits", [1, 2], ids=["all link", "all link to the original"])
def test_connects_large_cluster_without_comparing_all_cells(spark, shipped, edits):
    def make_variant(variant_id: int) -> str:
        edit_positions = random.Random(variant_id).sample(range(100), edits)
        return " ".join(
            f"edit{variant_id}" if i in edit_positions else f"w{i}" for i in range(100)
        )

    texts = [*map(make_variant, range(3_000)), " ".join(f"w{i}" for i in range(100))]
    result = find_near_duplicates(make_small_cell_df(spark, texts))

    assert set(collect_sorted_rows(result, "component_id", "component_size")) == {
        (0, 3_001)
    }
    assert sum(shipped) < 2.1 * len(texts)


def test_prunes_candidates_that_only_share_a_long_passage(spark, shipped):
    texts = [
        f"{random_text(-1, 100)} {random_text(seed, 20)}" for seed in range(2, 3_000)
    ]
    result = find_near_duplicates(make_small_cell_df(spark, texts), count_links=True)

    assert set(collect_sorted_rows(result, "n_links")) == {(0,)}
    assert sum(shipped) < len(texts)


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        "a b c d e f g h i",
        "a b c d e f g h i j",
        "k l m n o p q r",
        "k l m n o p q r s",
    ]
    result = find_near_duplicates(
        make_text_df(spark, enumerate(texts)), SimilarityConfig(1, 90)
    )
    assert collect_sorted_rows(result, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    text_a = random_text(1, 80)
    text_b = random_text(2, 80)
    rows = [
        (4, text_a),
        (4, text_a),
        (None, text_a + " x"),
        (4, "else"),
        (None, text_b),
        (5, ""),
        (6, None),
    ]
    docs = with_clashing_columns(make_text_df(spark, rows))

    assert collect_sorted_rows(
        find_near_duplicates(docs, count_links=True),
        "doc_id",
        "component_id",
        "n_links",
    ) == [
        (4, 4, 0),
        (4, 4, 2),
        (4, 4, 2),
        (5, 5, 0),
        (6, 6, 0),
        (None, 4, 2),
        (None, None, 0),
    ]
    deduped = drop_near_duplicates(docs).toArrow()
    assert collect_sorted_rows(deduped, "doc_id", "text") == collect_sorted_rows(
        make_text_df(spark, [rows[0], *rows[3:]])
    )
    assert all(row[name] == name for row in records(deduped) for name in CLASHING_NAMES)


def test_size_threshold_minimises_total_cost():
    buckets = [
        SizeBucket(8, 1, 5),
        SizeBucket(16, 6, 5),
        SizeBucket(32, 2, 5),
        SizeBucket(64, 90, 5),
    ]
    assert find_optimal_size_threshold(buckets) == 32
    assert (
        find_optimal_size_threshold(buckets[3:]) == find_optimal_size_threshold([]) == 0
    )


@given(st.integers(0, 60), st.integers(0, 60), st.randoms(use_true_random=True))
def test_counts_intersections_for_short_and_long_lists(n_left, n_right, rng):
    left, right = (
        [
            {int(rng.paretovariate(0.3)) % 2**60 for _ in range(n % 20)}
            for n in range(count)
        ]
        for count in (n_left, n_right)
    )
    list_type = pa.list_(pa.int64())
    columns = (
        pa.chunked_array([list(map(list, side))], list_type) for side in (left, right)
    )
    expected = np.reshape([len(a & b) for a in left for b in right], (n_left, n_right))
    assert np.array_equal(count_intersections(*columns), expected)
