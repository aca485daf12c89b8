"""Test each pipeline stage's output, edge-case inputs and recovery from executor loss."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from corpus_pipeline import COLUMNS, STAGES, run
from haulbook.llm.pieces import read_piece_model
from haulbook.llm.shingles import SimilarityConfig
from haulbook.llm.tables import read_documents
from haulbook.sources.workspace import materialize
from tests.llm import test_jaccard, test_line_dedup
from tests.llm.support import stored, with_clashing_columns
from tests.support import assert_same_rows, records


@pytest.fixture(scope="module")
def after(spark, larger_data_dir) -> dict[str, list[dict]]:
    """Return the output rows of each stage, sorted by doc_id."""
    docs = read_documents(spark, larger_data_dir)
    results = {}
    for name, stage in STAGES:
        assert docs.columns == COLUMNS
        docs = materialize(stage(spark, docs, larger_data_dir))
        results[name] = sorted(records(docs), key=lambda row: row["doc_id"])
    return results


def test_quality_filter_keeps_good_documents_and_drops_others(after, larger_data_dir):
    retained_ids = {row["doc_id"] for row in after["quality_filter"]}
    confusion_matrix = Counter(
        (label["quality"] == 1 and label["toxic"] == 0, label["doc_id"] in retained_ids)
        for label in stored(larger_data_dir, "labels")
    )
    assert confusion_matrix[True, False] <= 0.02 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.05 * confusion_matrix[False, False]


def test_line_dedup_removes_boilerplate_and_updates_lengths(after):
    pages = [
        (row["doc_id"], row["source"], row["text"]) for row in after["quality_filter"]
    ]
    cleaned = test_line_dedup.brute_force(pages)
    expected = {doc_id: text for doc_id, text in cleaned.items() if text.strip()}

    assert {row["doc_id"]: row["text"] for row in after["line_dedup"]} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in after["line_dedup"])
    assert sum(map(len, expected.values())) < sum(len(text) for _, _, text in pages)


def test_near_dedup_keeps_one_document_per_component(after):
    input_rows = after["line_dedup"]
    assignments = test_jaccard.brute_force(
        [row["text"] for row in input_rows], SimilarityConfig(5, 80)
    )
    representatives = [input_rows[i] for i, _, root, *_ in assignments if i == root]
    assert after["near_dedup"] == representatives != input_rows


def test_mixing_replicates_deduplicated_documents_and_every_copy_is_encoded(after):
    deduped_by_id = {row["doc_id"]: row for row in after["near_dedup"]}
    mixed = after["source_mixing"]
    tokenizer = SentencePieceProcessor(model_proto=read_piece_model())

    assert all(row == deduped_by_id[row["doc_id"]] for row in mixed)
    assert len({row["doc_id"] for row in mixed}) < len(mixed)
    decoded = [tokenizer.decode(row["token_ids"]) for row in after["piece_encoding"]]
    assert decoded == [row["text"] for row in mixed]


@pytest.mark.parametrize("stage", dict(STAGES).values())
def test_every_stage_handles_edge_cases_duplicate_rows_and_extra_columns(
    spark, awkward_corpus, stage
):
    docs = read_documents(spark, awkward_corpus)
    edge_case_docs = docs.union(docs).union(docs.withColumn("doc_id", lit(None)))
    expected = stage(spark, edge_case_docs, awkward_corpus)
    assert_same_rows(
        stage(spark, with_clashing_columns(edge_case_docs), awkward_corpus), expected
    )


def test_empty_corpus_yields_no_rows(spark, empty_corpus):
    assert run(spark, empty_corpus).isEmpty()


def test_executor_loss_does_not_affect_output(spark, data_dir, request):
    expected = run(spark, data_dir).toArrow()
    request.getfixturevalue("repeated_losses")
    assert_same_rows(run(spark, data_dir), expected)
