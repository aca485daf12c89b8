"""Test that streaming Viterbi encoding matches SentencePiece token IDs and round-trips."""

import struct
from itertools import count, cycle, islice

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from haulbook.llm.pieces import (
    SPACE_MARKER,
    Decoder,
    Encoder,
    decode_pieces,
    encode_pieces,
    piece_encoding,
    read_piece_model,
)
from haulbook.llm.viterbi import Lattice, unigram_arcs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    stored,
    make_df,
    make_text_df,
    with_clashing_columns,
)
from tests.support import records, collect_sorted_rows

SCORES = {
    "a": -2.1,
    "b": -2.3,
    "ab": -3.7,
    "ba": -3.2,
    "aab": -4.9,
    "abab": -6.05,
    "bbb": -5.5,
}
TRICKY_TEXT = st.one_of(st.text(), st.text("ab e=-.\n" + SPACE_MARKER, max_size=120))


def unigram_model(scores: dict[str, float]) -> bytes:
    """Serialise a model with the given pieces and default settings to protobuf wire format."""

    def serialise_piece(piece: str, score: float, piece_type: int) -> bytes:
        piece_bytes = piece.encode()
        fields = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(fields), fields)

    return serialise_piece("<unk>", 0, 2) + b"".join(
        serialise_piece(*item, 1) for item in scores.items()
    )


def enumerate_segmentations(text: str):
    if not text:
        yield []
    for piece in filter(text.startswith, SCORES):
        yield from (
            [piece, *rest] for rest in enumerate_segmentations(text[len(piece) :])
        )


@pytest.fixture(scope="module")
def model() -> bytes:
    return read_piece_model()


@pytest.fixture(scope="module")
def coders(model):
    return Encoder(model), Decoder(model), SentencePieceProcessor(model_proto=model)


@given(st.text("ab", max_size=14))
def test_finds_highest_scoring_segmentation(text):
    pieces = list(Lattice(SCORES, unigram_arcs(SCORES)).segment(text))
    best_score = max(
        sum(map(SCORES.get, split)) for split in enumerate_segmentations(text)
    )
    assert "".join(pieces) == text
    assert sum(map(SCORES.get, pieces)) == pytest.approx(best_score)


def test_segments_infinite_stream_with_bounded_lookahead():
    chars_read = count()
    stream = (character for character, _ in zip(cycle("aabbbab"), chars_read))

    pieces = list(islice(Lattice(SCORES, unigram_arcs(SCORES)).segment(stream), 1_000))

    assert next(chars_read) - len("".join(pieces)) < 20


@settings(max_examples=500, deadline=None)
@given(TRICKY_TEXT)
def test_bpe_model_matches_sentencepiece_and_round_trips(coders, text):
    encoder, decoder, reference = coders
    ids = encoder.encode(pa.array([text]))
    assert ids.to_pylist() == [reference.encode(text)]
    assert decoder.decode(ids).to_pylist() == [text.replace(SPACE_MARKER, " ")]


@pytest.mark.parametrize(
    "more", [{SPACE_MARKER + "ab": -4.4}, {"b" + SPACE_MARKER + "a": -1.7}]
)
def test_unigram_model_matches_sentencepiece_including_cross_word_pieces(more):
    model = unigram_model({**SCORES, SPACE_MARKER: -1.3, **more})
    texts = ["", "abab aab ba", " bbb  ab??b a ", "aab" * 50]
    expected = SentencePieceProcessor(model_proto=model).encode(texts)
    assert Encoder(model).encode(pa.array(texts)).to_pylist() == expected


def test_encoded_documents_match_sentencepiece(spark, any_corpus, coders):
    documents = stored(any_corpus, "documents")
    expected = {row["doc_id"]: coders[2].encode(row["text"] or "") for row in documents}

    result = records(piece_encoding(spark, any_corpus))

    assert {row["doc_id"]: row["token_ids"] for row in result} == expected
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in result
    )


def test_edge_case_and_duplicate_rows_round_trip_with_clashing_columns(spark, model):
    docs = with_clashing_columns(
        make_text_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    encoded = encode_pieces(docs, model)
    rows = records(encoded.withColumn("back", decode_pieces("token_ids", model)))

    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(row["back"] == (row["text"] or "") for row in rows)


def test_decodes_null_special_and_invalid_ids(spark, model):
    id_lists = [None, [], [1, 2], [None, -1, 10**6, 0], [3 + 0xE2]]
    ids = make_df(spark, "n int, ids array<int>", enumerate(id_lists))
    decoded = collect_sorted_rows(ids.select("n", decode_pieces("ids", model)))
    assert [text for _, text in decoded] == ["", "", "", "�" * 4, "�"]
