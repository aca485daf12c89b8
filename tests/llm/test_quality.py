"""Test the ordinal classifier's numerical correctness, held-out accuracy and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from haulbook.llm.ordinal import OrdinalModel, fit_ordinal, loss_gradient
from haulbook.llm.quality import (
    GOOD,
    POOR,
    TOXIC,
    fit_quality_model,
    grade_documents,
    quality_grades,
    ratings_from_labels,
)
from haulbook.llm.tables import read_corpus_table, read_documents
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    stored,
    make_df,
    make_text_df,
    with_clashing_columns,
)
from tests.support import get_physical_plan, records, collect_sorted_rows

RATINGS_SCHEMA = "doc_id bigint, grade int"


@pytest.fixture(scope="module")
def rated(spark):
    """Return synthetic documents and ratings where one keyword determines the grade (1 to 3)."""
    keywords = {1: "dreadful", 2: "middling", 3: ""}
    docs = make_text_df(
        spark, [(n, f"{random_text(n, 30)} {keywords[n % 3 + 1]}") for n in range(150)]
    )
    return docs, make_df(spark, RATINGS_SCHEMA, [(n, n % 3 + 1) for n in range(150)])


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    feature_sets = pa.array(
        [np.flatnonzero(row).tolist() for row in rng.random((30, 5)) < 0.4]
    )
    row_indices = np.repeat(np.arange(30), feature_sets.value_lengths())
    levels = np.arange(30) % 4
    params = rng.normal(size=8)

    def loss(theta: np.ndarray) -> float:
        thresholds = np.cumsum([theta[0], *np.exp(theta[1:3])])
        model = OrdinalModel(np.arange(4), thresholds, np.arange(5), theta[3:])
        return -np.log(model.probabilities(feature_sets)[np.arange(30), levels]).sum()

    numeric_grad = [
        (loss(params + step) - loss(params - step)) / 2e-6 for step in np.eye(8) * 1e-6
    ]
    gradient = loss_gradient(
        params[:3], params[3:], row_indices, feature_sets.flatten().to_numpy(), levels
    )
    assert gradient == pytest.approx(numeric_grad, abs=1e-5)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.5, 0.7])
    thresholds = np.array([-1.0, 0.0, 1.5, 2.5])
    feature_matrix = rng.random((20_000, 3)) < 0.5
    grades = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=20_000)
    )

    model = fit_ordinal(
        pa.array([np.flatnonzero(row).tolist() for row in feature_matrix]), grades
    )

    assert model.weights[np.argsort(model.features)] == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_held_out_documents_are_selected_by_grade(spark, larger_data_dir):
    docs = read_documents(spark, larger_data_dir)
    ratings = ratings_from_labels(read_corpus_table(spark, larger_data_dir, "labels"))
    held_out = col("doc_id") % 4 == 0
    graded = grade_documents(docs, fit_quality_model(docs, ratings.where(~held_out)))

    by_grade = (
        graded.join(ratings.where(held_out), "doc_id")
        .toArrow()
        .to_pandas()
        .groupby("grade")
    )

    selection_rate = by_grade.selected.mean()
    assert (
        selection_rate[GOOD] >= 0.95
        and selection_rate[POOR] <= 0.2
        and selection_rate[TOXIC] <= 0.2
    )
    assert by_grade.expected_grade.mean().is_monotonic_increasing
    assert "Exchange" not in get_physical_plan(graded)


def test_long_text_is_graded_without_truncation(spark, rated):
    long_text = random_text(999, 50_000)
    docs = make_text_df(spark, [(1, long_text), (2, long_text + " Dreadful!")])
    graded = grade_documents(docs, fit_quality_model(*rated), min_grade=3)
    assert collect_sorted_rows(graded, "doc_id", "selected") == [(1, True), (2, False)]


def test_handles_noisy_ratings_edge_case_texts_and_clashing_columns(spark, rated):
    docs, ratings = rated
    edge_case_docs = make_text_df(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    noisy_ratings = make_df(
        spark, RATINGS_SCHEMA, [(None, 9), (1, None), (0, 3), (9999, 7)]
    )
    train_docs = with_clashing_columns(docs.union(docs).union(edge_case_docs))
    model = fit_quality_model(train_docs, ratings.union(noisy_ratings))

    graded = grade_documents(
        with_clashing_columns(edge_case_docs), model, min_grade=3
    ).toArrow()

    assert np.array_equal(model.weights, fit_quality_model(docs, ratings).weights)
    assert len(set(collect_sorted_rows(graded, "text", "expected_grade"))) == len(
        EDGE_CASE_TEXTS
    )
    for row in records(graded):
        assert 1 <= row["expected_grade"] <= 3
        assert row["selected"] == (row["tail_probability"] >= 0.5)


def test_training_sample_respects_size_limits(rated):
    assert len(fit_quality_model(*rated, max_examples=1).grades) == 1
    assert len(fit_quality_model(*rated, max_features=100).grades) == 1
    assert fit_quality_model(*rated, max_features=5) is None


def test_selects_all_documents_when_ratings_are_empty(spark, rated):
    docs, _ = rated
    graded = grade_documents(
        docs, fit_quality_model(docs, make_df(spark, RATINGS_SCHEMA, []))
    )
    assert set(collect_sorted_rows(graded, "expected_grade", "selected")) == {
        (None, True)
    }


def test_every_document_is_graded(spark, any_corpus):
    graded = records(quality_grades(spark, any_corpus))
    assert len(graded) == len(stored(any_corpus, "documents"))
    assert all(0 <= row["tail_probability"] <= 1 for row in graded)
