"""Test winnowing against a brute-force reference and verify its match detection guarantee."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from haulbook.llm.winnowing import (
    Winnowing,
    fingerprint,
    matching_positions,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    make_text_df,
    with_clashing_columns,
)
from tests.support import records

SMALL_WINNOWING = Winnowing(gram=3, window=4)
SMALL_ALPHABET_TEXT = st.text("ab😀", max_size=40)


def select_fingerprints(winnowing: Winnowing, text: str) -> list[tuple[int, int]]:
    return list(zip(*(array.tolist() for array in winnowing.select(text))))


def brute_force(winnowing: Winnowing, text: str) -> list[tuple[int, int]]:
    """Winnow by hashing each k-gram separately, which also catches rolling hash state leaks."""
    grams = [
        text[pos : pos + winnowing.gram]
        for pos in range(max(len(text) - winnowing.gram, 0) + 1)
    ]
    gram_hashes = {gram: winnowing.select(gram)[0][0] for gram in set(grams) if gram}
    sort_keys = [
        (int(gram_hashes[gram].view(np.uint64)), -pos)
        for pos, gram in enumerate(grams)
        if gram
    ]
    starts = range(max(len(sort_keys) - winnowing.window, 0) + 1) if sort_keys else ()
    positions = {
        -min(sort_keys[start : start + winnowing.window])[1] for start in starts
    }
    return [(gram_hashes[grams[pos]], pos) for pos in sorted(positions)]


@given(SMALL_ALPHABET_TEXT)
def test_matches_brute_force_with_many_ties(text):
    assert select_fingerprints(SMALL_WINNOWING, text) == brute_force(
        SMALL_WINNOWING, text
    )


@pytest.mark.parametrize("length", [65_537, 65_538, 65_539, 140_000])
def test_matches_brute_force_across_block_boundaries(length):
    text = "".join(random.Random(length).choices("abc", k=length))
    assert select_fingerprints(SMALL_WINNOWING, text) == brute_force(
        SMALL_WINNOWING, text
    )


def test_ties_select_rightmost_position():
    assert SMALL_WINNOWING.select("a" * 8)[1].tolist() == [3, 4, 5]


@given(
    st.text(min_size=6, max_size=6),
    SMALL_ALPHABET_TEXT,
    SMALL_ALPHABET_TEXT,
    SMALL_ALPHABET_TEXT,
    SMALL_ALPHABET_TEXT,
)
def test_shared_passage_of_guaranteed_length_matches_at_same_offset(
    passage, a, b, c, d
):
    left = {
        (hash_value, pos - len(a))
        for hash_value, pos in select_fingerprints(SMALL_WINNOWING, a + passage + b)
    }
    right = {
        (hash_value, pos - len(c))
        for hash_value, pos in select_fingerprints(SMALL_WINNOWING, c + passage + d)
    }
    assert any(0 <= offset < SMALL_WINNOWING.window for _, offset in left & right)


def test_fingerprint_density_matches_theoretical_value():
    text = random_text(1, 20_000)
    assert len(select_fingerprints(Winnowing(), text)) / len(text) == pytest.approx(
        2 / 32, rel=0.05
    )


def test_handles_edge_cases_duplicate_rows_and_column_name_collisions(spark):
    docs = with_clashing_columns(
        make_text_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    rows = records(with_fingerprints(docs))

    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert list(zip(*row["fingerprint"].values())) == select_fingerprints(
            Winnowing(), row["text"] or ""
        )
    assert with_fingerprints(make_text_df(spark, [])).collect() == []


def test_similarity_scores_and_matching_positions(spark):
    prefix = random_text(1, 300)
    passage = random_text(2, 300)
    left = fingerprint(lit(prefix + passage))
    right = fingerprint(lit(passage + random_text(3, 300)))
    empty = fingerprint(lit(""))
    pairs = [(left, left), (left, right), (left, empty), (empty, empty)]

    *scores, positions = (
        spark.range(1)
        .select(
            *(fingerprint_similarity(*pair) for pair in pairs),
            matching_positions(left, right),
        )
        .first()
    )

    assert scores == pytest.approx([1, 1 / 3, 0, 1], abs=0.04)
    assert len(prefix) <= min(positions) < len(prefix) + 31
