"""Test the language model's token counts, probability normalisation and held-out likelihood."""

import random
from dataclasses import replace
from importlib import resources

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from haulbook.llm.batches import SLICE_BYTES
from haulbook.llm.bilinear import Network
from haulbook.llm.language_model import (
    END_TOKEN,
    SMOOTHING,
    ModelConfig,
    _coalesce_batches,
    _tokenize,
    fit_language_model,
    language_model_scores,
    score_texts,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_text_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, records, collect_sorted_rows

TINY_SHAPE = ModelConfig(
    context=2, dimensions=8, own_classes=5, own_vectors=7, endings=3, shortlist=9
)


@pytest.fixture(scope="module")
def letters(spark):
    rng = random.Random(0)
    return make_text_df(
        spark, [(n, " ".join(rng.choices("abcdefghijklmn", k=20))) for n in range(300)]
    )


@pytest.fixture(scope="module")
def tiny_model(letters):
    return fit_language_model(letters, shape=TINY_SHAPE)


def test_counts_match_reference_sql(spark, any_corpus):
    sql = (resources.files("haulbook.llm") / "sql" / "unigram_scores.sql").read_text()
    result = language_model_scores(spark, any_corpus).toArrow()

    assert_same_rows(result.drop_columns("score"), run_corpus_sql(any_corpus, sql))
    assert all(-np.inf < score < 0 for (score,) in collect_sorted_rows(result, "score"))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        rng.normal(size=(4 + 2 * 3 + 5, 3)), None, np.full(4, 0.25), context=2
    )
    contexts = rng.integers(5, size=(6, 2))
    classes = rng.integers(4, size=6)
    noise = rng.integers(4, size=(2, 7))

    def log_likelihood(weights: np.ndarray) -> float:
        predicted = weights[10:][contexts].reshape(6, -1) @ weights[4:10]
        odds = np.exp(predicted @ weights[:4].T) / 7
        target_odds = odds[np.arange(6), classes]
        noise_odds = np.take_along_axis(odds, noise.repeat(3, axis=0), axis=1)
        return (
            np.log(target_odds / (1 + target_odds)).sum() - np.log1p(noise_odds).sum()
        )

    steps = np.eye(network.weights.size).reshape(-1, *network.weights.shape) * 1e-6
    params = network.weights
    numeric_grad = [
        (log_likelihood(params + step) - log_likelihood(params - step)) / 2e-6
        for step in steps
    ]
    assert network.gradient(contexts, classes, noise).ravel() == pytest.approx(
        numeric_grad, abs=1e-5
    )


def test_score_is_sum_of_normalised_log_probabilities(spark, tiny_model):
    """The reference scores each candidate token separately, with one unknown per suffix bucket."""
    counts = dict(collect_sorted_rows(tiny_model.vocabulary, "token", "count"))
    ranked = tiny_model.shortlist.tokens.to_pylist()
    network = tiny_model.network
    outputs, positions, inputs = np.split(network.weights.astype(float), [8, 8 + 2 * 8])

    def get_symbol_id(token: str, top_k: int) -> int:
        [suffix_bucket] = TINY_SHAPE.ending_of(pa.array([token]))
        return 3 + ranked.index(token) if token in ranked[:top_k] else suffix_bucket

    unknown_tokens = {get_symbol_id(token, 0): token for token in map(str, range(100))}
    candidates = {**dict.fromkeys(unknown_tokens.values(), 0), **counts}
    words = [*"abcdefghijklmn", unknown_tokens[0], "a"]
    context, expected = [10, 10], 0.0
    for word in [*words, END_TOKEN]:
        odds = np.exp(outputs @ (inputs[context].ravel() @ positions))
        weights = {
            token: odds[get_symbol_id(token, 5)] * (n + SMOOTHING)
            for token, n in candidates.items()
        }
        expected += np.log10(weights[word] / sum(weights.values()))
        context = [context[1], get_symbol_id(word, 7)]

    [row] = score_texts(
        make_text_df(spark, [(1, " ".join(words))]), tiny_model
    ).collect()

    assert len(unknown_tokens) == 3
    assert (row.n_tokens, row.n_known, row.score) == (
        17,
        16,
        pytest.approx(expected, abs=1e-4),
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark, larger_data_dir):
    scores = (
        language_model_scores(spark, larger_data_dir)
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    assert (scores.score - scores.base_score).sum() / scores.n_tokens.sum() > 0.1
    assert (scores.score > scores.base_score).mean() > 0.9


def test_learns_word_order(spark):
    cycle = "north east south west up down".split()
    docs = make_text_df(
        spark, [(n, " ".join((cycle * 40)[n % 6 : 100 + n % 97])) for n in range(600)]
    )
    eval_docs = make_text_df(
        spark, enumerate(" ".join(words * 5) for words in (cycle, cycle[::-1]))
    )

    forward, backward = (
        score_texts(eval_docs, fit_language_model(docs)).orderBy("doc_id").collect()
    )

    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score > forward.base_score / 2 > backward.score


def test_shortlist_size_does_not_affect_scores(letters, tiny_model):
    full_shortlist_model = fit_language_model(
        letters, shape=replace(TINY_SHAPE, shortlist=100)
    )
    assert_same_rows(
        score_texts(letters, tiny_model), score_texts(letters, full_shortlist_model)
    )


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark, tiny_model):
    docs = with_clashing_columns(
        make_text_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    lengths = sorted(row["n_tokens"] for row in records(score_texts(docs, tiny_model)))
    assert lengths == sorted(
        len((text or "").encode().split()) + 1 for text in EDGE_CASE_TEXTS * 2
    )


def test_empty_training_set_yields_no_known_tokens(letters):
    scores = score_texts(letters, fit_language_model(letters.where(lit(False))))
    assert set(collect_sorted_rows(scores, "n_known", "train_tokens")) == {(0, 0)}


def test_tokenize_lowercases_words_and_appends_end_token():
    texts = [*EDGE_CASE_TEXTS, None]
    words_per_doc = [(text or "").encode().lower().split() for text in texts]

    tokens, lengths = _tokenize(pa.array(["sliced away", *texts])[1:])

    assert lengths.tolist() == [len(words) + 1 for words in words_per_doc]
    assert tokens.to_pylist() == [
        word
        for words in words_per_doc
        for word in (*map(bytes.decode, words), END_TOKEN)
    ]


@pytest.mark.parametrize("own_classes, own_vectors", [(5, 7), (7, 5)])
def test_training_shortlist_is_smaller_and_yields_same_examples(
    tiny_model, own_classes, own_vectors
):
    config = replace(TINY_SHAPE, own_classes=own_classes, own_vectors=own_vectors)
    full_shortlist = tiny_model.shortlist._replace(shape=config)
    train_shortlist = full_shortlist.for_training()
    tokens = _tokenize(pa.array([" ".join("abcdefghijklmn"), "unseen a"]))

    assert (len(full_shortlist.tokens), len(train_shortlist.tokens)) == (9, 7)
    np.testing.assert_equal(
        train_shortlist.examples(*tokens)[1:], full_shortlist.examples(*tokens)[1:]
    )


def test_coalesced_batches_are_bounded_and_preserve_rows():
    table = pa.table(
        {"doc_id": range(42), "text": ["x" * (SLICE_BYTES // 2), None, "y"] * 14}
    )

    coalesced = list(_coalesce_batches(table.to_batches(5)))

    assert pa.Table.from_batches(coalesced).equals(table)
    assert len(coalesced) == 3
    assert max(batch.nbytes for batch in coalesced) < 4 * SLICE_BYTES
