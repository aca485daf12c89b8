"""Array helpers for operators that process Arrow batches of text inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Process batches in slices of this size, since intermediate arrays take about 20x the text size.
SLICE_BYTES = 2 << 20
_ROWS_PER_BATCH = 1024
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class EncodedWords(NamedTuple):
    """The flattened words of several texts, dictionary-encoded as indices into `distinct`."""

    codes: np.ndarray
    counts: np.ndarray
    distinct: pa.Array


def configure_arrow_batch_size(df: DataFrame) -> None:
    """Set the session's Arrow batch size to twice `SLICE_BYTES`, unless it is already configured.

    Spark's default suits narrow rows. With text columns, every task holds several copies of a
    64 MB batch off-heap.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_KEY, str(2 * SLICE_BYTES))


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose weight, excluding the last item, is below `limit`."""
    slice_ids = (np.cumsum(weights, dtype=np.int64) - weights) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def split_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array into slices of about `target_bytes`, without splitting individual texts."""
    return split_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each one's `text` column holds about `SLICE_BYTES`."""
    return (batch[span] for batch in batches for span in split_by_bytes(batch["text"]))


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts have no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.not_equal(words, "")
    encoded = words.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(is_word).to_numpy()
    counts = np.bincount(row_indices, minlength=len(texts))
    return EncodedWords(encoded.indices.to_numpy(), counts, encoded.dictionary)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened item, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(
    values: np.ndarray | pa.Array, lengths: Iterable[int]
) -> pa.ListArray:
    """Build an Arrow list array from flattened values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.cumsum([0, *lengths]), pa.int32()), values
    )


def stack_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """Combine one or more NumPy arrays into an Arrow list array."""
    return to_list_array(np.concatenate(arrays), map(len, arrays))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return distinct values in ascending order. Sorting is much faster than `np.unique` here."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def map_partition_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `func`, for transformations that keep state across rows.

    Rows are transferred in Arrow batches. An output batch is flushed once it reaches `SLICE_BYTES`
    or `_ROWS_PER_BATCH` rows.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for start in range(0, len(batch), _ROWS_PER_BATCH)
            for record in batch.slice(start, _ROWS_PER_BATCH).to_pylist()
        )
        buffer, size = [], 0
        for result in func(records):
            buffer.append(result)
            size += sum(
                len(value)
                for value in result.values()
                if isinstance(value, (str, bytes))
            )
            if size >= SLICE_BYTES or len(buffer) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, schema)
