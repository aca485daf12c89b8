"""Encode texts to SentencePiece ids with the streaming Viterbi search, and decode ids to text.

The `sentencepiece` library only reads the model file and applies its normalisation rules. The ids
match the library's output for both unigram and BPE models, unless they have user-defined symbols.
"""

import os
import sys
from codecs import utf_32_le_decode
from collections.abc import Collection, Iterator
from itertools import filterfalse, groupby, islice
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size
from sentencepiece import SentencePieceProcessor

from haulbook.llm.batches import (
    EncodedWords,
    to_list_array,
    parent_indices,
    configure_arrow_batch_size,
    concat_ranges,
    split_by_weight,
    split_by_bytes,
)
from haulbook.llm.tables import read_documents
from haulbook.llm.viterbi import Lattice, merge_arcs, unigram_arcs

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

_MAX_CACHED_WORDS = 250_000
_MAX_CACHED_WORD_BYTES = 128
_ENCODE_BATCH_BYTES = 1 << 19
_DECODE_BATCH_SIZE = 1 << 20


def read_piece_model(path: str | None = None) -> bytes:
    """Read a model file, defaulting to `DEFAULT_MODEL` in the `TOKENIZER_DIR` directory.

    The bytes are serialised with the tasks, so the file only needs to exist on the driver.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def _pack_piece_id(piece_id: int) -> bytes:
    return piece_id.to_bytes(4, "little")


def _build_character_classes(pieces: Collection[str]) -> np.ndarray:
    """Classify code points so that each piece has a single class after its leading spaces (class 0).

    Latin letters and characters transitively sharing a piece with them form one class, and the rest
    another. If any piece has a non-leading space, all code points get the same class.
    """
    stripped_pieces = [piece.lstrip(SPACE_MARKER) for piece in pieces]
    char_classes = np.ones(sys.maxunicode + 1, np.int8)
    if not any(SPACE_MARKER in stripped for stripped in stripped_pieces):
        letters = set(ascii_letters)
        while (
            new_chars := set("".join(filterfalse(letters.isdisjoint, stripped_pieces)))
            - letters
        ):
            letters |= new_chars
        char_classes[list(map(ord, letters))], char_classes[ord(SPACE_MARKER)] = 2, 0
    return char_classes


def _pretokenize(texts: list[str], char_classes: np.ndarray) -> EncodedWords:
    """Split texts into UTF-32 words wherever the character class changes, except after a space."""
    code_points = "".join(texts).encode("utf-32-le")
    classes = char_classes.take(np.frombuffer(code_points, "<u4"))
    text_offsets = np.cumsum([0, *map(len, texts)])
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[1:-1] = (classes[1:] != classes[:-1]) & (classes[:-1] != 0)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(code_points)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    return EncodedWords(
        words.indices.to_numpy(),
        np.diff(boundaries.searchsorted(text_offsets)),
        words.dictionary,
    )


class Encoder:
    """Encodes texts, keeping each word's packed ids in a bounded cache.

    No piece spans a word boundary, so a word's ids are independent of context and safe to cache.
    """

    def __init__(self, model: bytes) -> None:
        self._known: dict[bytes, bytes] = {}
        self._model = processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        all_ids = list(range(len(processor)))
        normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_checks], axis=0)
        ).tolist()
        scores = dict(
            zip(processor.id_to_piece(normal_ids), processor.get_score(normal_ids))
        )
        self._ids = dict(zip(scores, map(_pack_piece_id, normal_ids)))
        self._unknown = _pack_piece_id(processor.unk_id())
        self._bytes = [
            _pack_piece_id(processor.piece_to_id(f"<0x{value:02X}>"))
            for value in range(256)
        ]
        self._has_bytes = self._bytes[0] != self._unknown
        # BPE scores are merge ranks, whereas unigram scores are log-probabilities.
        make_arc_scorer = (
            merge_arcs if all(map(float.is_integer, scores.values())) else unigram_arcs
        )
        self._lattice = Lattice(scores, make_arc_scorer(scores))
        self._kinds = _build_character_classes(scores)

    def _encode_word(self, word: bytes) -> bytes:
        pieces = self._lattice.segment(utf_32_le_decode(word)[0])
        ids = [self._ids.get(piece) or self._spell(piece) for piece in pieces]
        if not self._has_bytes:
            ids = [
                key if key == self._unknown else b"".join(run)
                for key, run in groupby(ids)
            ]
        return b"".join(ids)

    def _spell(self, character: str) -> bytes:
        if self._has_bytes:
            return b"".join(self._bytes[value] for value in character.encode())
        return self._unknown

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        if len(self._known) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            self._known = dict(islice(self._known.items(), _MAX_CACHED_WORDS * 3 // 4))
        normalised = list(map(self._model.normalize, texts.to_pylist()))
        words = _pretokenize(normalised, self._kinds)
        distinct_words = words.distinct.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, distinct_words))
        # Encode new words in sorted order so that shared prefixes hit the CPU cache.
        sorted_indices = pc.sort_indices(words.distinct).to_numpy().tolist()
        for index in filterfalse(packed_ids.__getitem__, sorted_indices):
            packed_ids[index] = self._encode_word(distinct_words[index])
            if len(distinct_words[index]) <= _MAX_CACHED_WORD_BYTES:
                self._known[distinct_words[index]] = packed_ids[index]
        lengths = np.fromiter(map(len, packed_ids), np.int64, len(packed_ids)) // 4
        starts = (np.cumsum(lengths) - lengths)[words.codes]
        counts = lengths[words.codes]
        ids = np.frombuffer(b"".join(packed_ids), "<i4")[concat_ranges(starts, counts)]
        return to_list_array(
            ids,
            np.bincount(parent_indices(words.counts), counts, len(texts)).astype(int),
        )


class Decoder:
    """Decodes token ids by concatenating their byte sequences."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)

        def id_to_bytes(piece_id: int) -> bytes:
            if processor.is_control(piece_id):
                return b""
            if processor.is_unknown(piece_id):
                return "\N{REPLACEMENT CHARACTER}".encode()
            piece = processor.id_to_piece(piece_id)
            is_byte = processor.is_byte(piece_id)
            return (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_MARKER, " ").encode()
            )

        self._surfaces = pa.array(map(id_to_bytes, range(len(processor))), pa.binary())
        self._unknown = processor.unk_id()
        self._added_prefix = (
            " " if processor.normalize("a").startswith(SPACE_MARKER) else ""
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to text. A null list decodes to an empty string."""
        counts = id_lists.value_lengths().fill_null(0).to_numpy()
        texts = []
        for span in split_by_weight(counts, _DECODE_BATCH_SIZE):
            ids = id_lists[span].flatten().fill_null(self._unknown).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
            joined = pc.binary_join(
                to_list_array(self._surfaces.take(ids), counts[span]), b""
            )
            decoded = (text.decode(errors="replace") for text in joined.to_pylist())
            texts.append(
                pa.array(text.removeprefix(self._added_prefix) for text in decoded)
            )
        return pa.concat_arrays(texts)


def decode_pieces(ids: Column | str, model: bytes) -> Column:
    """Decode a column of token id arrays. A round trip returns the text as normalised by the model.

    SentencePiece represents a space as `SPACE_MARKER`, so that character decodes to a space. Null
    arrays, empty arrays and control ids decode to an empty string. Null ids, unknown ids and
    invalid UTF-8 decode to the replacement character.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = None
        for id_lists in batches:
            decoder = decoder or Decoder(model)
            yield decoder.decode(id_lists)

    return arrow_udf(decode, "string")(ids)


def encode_pieces(
    docs: DataFrame, model: bytes, text_column: str = "text", verify: bool = False
) -> DataFrame:
    """Add `token_ids` (without BOS or EOS tokens) and `n_tokens`. Requires no shuffle.

    With `verify`, also add `round_trips`, which is true if decoding the ids restores the text.
    Existing columns with these names are overwritten, and all others pass through.

    Null and empty texts have no ids, and long texts are never truncated. Out-of-vocabulary
    characters use byte fallback if the model supports it. Control strings such as `</s>` are treated
    as ordinary text. Duplicate rows get identical ids, and an empty input returns no rows.
    """
    configure_arrow_batch_size(docs)
    broadcast_cache = docs.sparkSession.sparkContext.broadcast({})

    def encode(texts: pa.Array) -> pa.Array:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if not (cache := broadcast_cache.value):
            cache.update(encoder=Encoder(model), decoder=verify and Decoder(model))
        ids = cache["encoder"].encode(texts)
        round_trips = pc.equal(cache["decoder"].decode(ids) if verify else texts, texts)
        return pa.StructArray.from_arrays([ids, round_trips], ["ids", "restored"])

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for span in split_by_bytes(batch, _ENCODE_BATCH_BYTES):
                yield encode(batch[span].fill_null(""))

    encoded = arrow_udf(encode_batches, "ids array<int>, restored boolean")(text_column)
    new_columns = {
        "token_ids": encoded["ids"],
        "n_tokens": size(encoded["ids"]).cast("bigint"),
    }
    return docs.withColumns(
        new_columns | ({"round_trips": encoded["restored"]} if verify else {})
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether decoding them restores its text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return encode_pieces(docs, read_piece_model(model_path), verify=True).drop("text")
