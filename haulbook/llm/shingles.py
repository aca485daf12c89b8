"""Hashed word shingling, and the filtering bounds derived from a Jaccard similarity threshold."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, call_function, least, lit

from haulbook.llm.batches import (
    hash_strings,
    concat_ranges,
    mix64,
    sorted_distinct,
    split_words,
    stack_lists,
    split_by_bytes,
)

Size = TypeVar("Size", int, Column)

# Extra hashes per sketch, so even a short text's sketch is unlikely to hold only common phrases.
_SKETCH_MARGIN = 4


def _divide(value: Size, divisor: int) -> Size:
    if isinstance(value, int):
        return value // divisor
    return call_function("div", value, lit(divisor))


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width (`words`) and minimum Jaccard similarity (`percent`) for two texts to match.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle width
    forms a single shingle, and a text without words has none. Shingles are 64-bit hashes.

    The bounds below follow from prefix filtering: under any global shingle order, the prefixes of
    length `slack + n` of two matching sets share at least n shingles, or their entire intersection
    if that is smaller.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and percent must be from 1 to 100"
            )

    def slack(self, size: Size) -> Size:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return _divide(size * (100 - self.percent), 100)

    def least_overlap(self, size: Size) -> Size:
        """Return the minimum overlap with a matching set, which is also that set's minimum size."""
        return size - self.slack(size)

    def lateness(self, size: Column, skipped: Column) -> Column:
        """Return the positional filter score: the scaled excess of `skipped` over a set's budget.

        `skipped` counts the shingles before the first shared one. Two sets can match only if their
        scores sum to zero or less.
        """
        return (100 + self.percent) * skipped - (100 - self.percent) * size

    def sketch_length(self, size: int) -> int:
        """Return the number of smallest hashes to keep in a set's bottom-k sketch."""
        return 2 * self.slack(size) + _SKETCH_MARGIN

    def least_sketch_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set's sketch and that of any matching set."""
        min_overlap = self.least_overlap(size)
        return least(self.slack(min_overlap) + _SKETCH_MARGIN, min_overlap)

    @property
    def subset_size(self) -> int:
        """Shingles per subset key: 2, or 1 if distinct sets can match on a single shared shingle."""
        return 2 if self.percent > 50 else 1


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingle hashes in ascending order."""
    for span in split_by_bytes(texts):
        words = split_words(pc.ascii_lower(texts[span]))
        # Zero-pad short texts to one full shingle.
        padded_lengths = np.maximum(words.counts, width)
        starts = np.cumsum(padded_lengths) - padded_lengths
        word_hashes = np.zeros(padded_lengths.sum() + width, np.uint64)
        word_hashes[concat_ranges(starts, words.counts)] = hash_strings(words.distinct)[
            words.codes
        ]
        hashes = word_hashes[:-width]
        for offset in range(1, width):
            hashes = mix64(hashes) + word_hashes[offset : offset - width]
        counts = np.where(words.counts > 0, padded_lengths - width + 1, 0)
        for start, count in zip(starts.tolist(), counts.tolist()):
            yield sorted_distinct(hashes[start : start + count].view(np.int64))


def text_shingles(text: Column, config: SimilarityConfig) -> Column:
    """Return a text's full shingle set as an array sorted in ascending order."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        return stack_lists(list(shingle_sets(texts, config.words)))

    return arrow_udf(compute_shingles, "array<bigint>")(text)


def shingle_profile(text: Column, config: SimilarityConfig) -> Column:
    """Summarise a text's shingle set as its `size`, 128-bit `digest` and bottom-k `sketch`."""

    def compute_profiles(texts: pa.Array) -> pa.Array:
        sizes, digests, sketches = [], [], []
        for shingles in shingle_sets(texts, config.words):
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles))
            sketches.append(shingles[: config.sketch_length(len(shingles))].copy())
        fields = [pa.array(sizes), pa.array(digests), stack_lists(sketches)]
        return pa.StructArray.from_arrays(fields, ["size", "digest", "sketch"])

    return arrow_udf(
        compute_profiles, "size bigint, digest binary, sketch array<bigint>"
    )(text)
