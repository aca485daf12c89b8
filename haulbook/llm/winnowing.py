"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

A rolling hash is computed for every n-gram of `gram` code points. In each sliding window of
`window` hashes, the minimum (rightmost on ties) is selected along with its position. Two texts that
share `gram + window - 1` consecutive code points are guaranteed to share a fingerprint within that
span, while matches shorter than `gram` are never reported. About 2 / (window + 1) of the positions
are selected.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_union,
    arrow_udf,
    coalesce,
    lit,
    size,
    transform,
    try_divide,
)

from haulbook.llm.batches import configure_arrow_batch_size, mix64, stack_lists

_HASH_BASE = 0x9E3779B97F4A7C15
# Texts are hashed in overlapping blocks. Hashes are compared on their upper 48 bits, and the lower
# 16 encode the offset in the block, so a single minimum finds both the hash and its position.
_BLOCK_SIZE = 1 << 16
_POSITION_MASK = np.uint64(_BLOCK_SIZE - 1)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumulative_prod(np.full(count - 1, base, np.uint64), include_initial=True)


def _window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """Compute the sliding-window minimum by doubling the span covered on each pass."""
    span = 1
    while span < window:
        step = min(span, window - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


@dataclass(frozen=True)
class Winnowing:
    """Fingerprint selector with n-gram size `gram` (the noise threshold) and window size `window`.

    The defaults detect any match of at least 50 code points.
    """

    gram: int = 20
    window: int = 31

    def __post_init__(self) -> None:
        if self.gram < 1 or not 0 < self.window <= _BLOCK_SIZE // 2:
            raise ValueError(
                f"gram must be positive, and window from 1 to {_BLOCK_SIZE // 2}"
            )

    @cached_property
    def _scales(self) -> tuple[np.ndarray, np.ndarray]:
        return _powers(_HASH_BASE, _BLOCK_SIZE + self.gram), _powers(
            pow(_HASH_BASE, -1, 2**64), _BLOCK_SIZE
        )

    def _rolling_hashes(self, text: str) -> np.ndarray:
        """Compute polynomial n-gram hashes from prefix-sum differences, normalized to offset 0."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        powers, inverse_powers = self._scales
        prefix_sums = np.cumulative_sum(
            code_points * powers[: len(code_points)], include_initial=True
        )
        gram_sums = prefix_sums[self.gram :] - prefix_sums[: -self.gram]
        return mix64(gram_sums * inverse_powers[: len(gram_sums)])

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected hashes and their positions, ordered by position."""
        gram_count = len(text) - self.gram + 1
        if gram_count < 1:
            text_hash = np.array(
                [xxhash.xxh3_64_intdigest(text.encode())] if text else [], np.uint64
            )
            return text_hash.view(np.int64), np.zeros(len(text_hash), np.int32)
        window = min(self.window, gram_count)
        selected_hashes, positions, last_pos = [], [], -1
        for start in range(0, gram_count - window + 1, _BLOCK_SIZE - window + 1):
            hashes = self._rolling_hashes(
                text[start : start + _BLOCK_SIZE + self.gram - 1]
            )
            sort_keys = (hashes | _POSITION_MASK) - np.arange(
                len(hashes), dtype=np.uint64
            )
            offsets = (~_window_minima(sort_keys, window) & _POSITION_MASK).astype(
                np.int32
            )
            is_new = np.concatenate(
                [offsets[:1] != last_pos - start, offsets[1:] != offsets[:-1]]
            )
            last_pos = start + int(offsets[-1])
            offsets = offsets[is_new]
            selected_hashes.append(hashes[offsets])
            positions.append(start + offsets)
        return np.concatenate(selected_hashes).view(np.int64), np.concatenate(positions)


def fingerprint(text: Column | str, winnowing: Winnowing = Winnowing()) -> Column:
    """Compute a text's fingerprint: selected `hashes` and their zero-based code point `positions`.

    Text is hashed as is, so normalize it first to ignore case or whitespace. Null or empty text
    has an empty fingerprint. Text shorter than `gram` is hashed as a whole, and text with fewer
    than `window` hashes is treated as a single window. Long text is processed in blocks without
    truncation. A run of one repeated character ties at every position and selects one hash per
    window.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(
            *(winnowing.select(text.as_py() or "") for text in texts)
        )
        list_arrays = [stack_lists(hashes), stack_lists(positions)]
        return pa.StructArray.from_arrays(list_arrays, ["hashes", "positions"])

    return arrow_udf(fingerprint_batch, "hashes array<bigint>, positions array<int>")(
        text
    )


def with_fingerprints(
    docs: DataFrame, text_column: str = "text", winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Add or replace the `fingerprint` column without a shuffle.

    Duplicate rows get identical fingerprints, other columns are preserved, and empty input returns
    an empty DataFrame.
    """
    configure_arrow_batch_size(docs)
    return docs.withColumn("fingerprint", fingerprint(text_column, winnowing))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hashes"], right["hashes"]))
    return coalesce(
        try_divide(
            intersection_size, size(array_union(left["hashes"], right["hashes"]))
        ),
        lit(1.0),
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return the start positions in the left text of n-grams selected by both fingerprints."""
    shared_hashes = array_intersect(left["hashes"], right["hashes"])

    def filter_positions(fp: Column) -> Column:
        return F.filter(
            fp["positions"], lambda _, i: array_contains(fp["shared"], fp["hashes"][i])
        )

    # Wrap in a single-element array so the intersection is evaluated once, not once per position.
    return transform(array(left.withField("shared", shared_hashes)), filter_positions)[
        0
    ]
