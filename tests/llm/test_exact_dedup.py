"""Test that exact deduplication matches SQL, handles hash collisions and uses no Python UDFs."""

from pyspark.sql.functions import col, length, when

from haulbook.catalog import read_job_sql
from haulbook.llm.exact_dedup import exact_dedup, find_exact_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_corpus_sql,
    make_text_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_rows


def test_matches_reference_sql(spark, any_corpus):
    expected = run_corpus_sql(any_corpus, read_job_sql(exact_dedup))
    assert_same_rows(exact_dedup(spark, any_corpus), expected)


def test_hash_collisions_do_not_merge_distinct_texts(either_spark):
    docs = make_text_df(either_spark, enumerate(EDGE_CASE_TEXTS * 2))
    with_collisions = find_exact_duplicates(
        docs, content_hash=lambda text: length(text) % 2
    )
    assert_same_rows(with_collisions, find_exact_duplicates(docs))


def test_collapses_whitespace_without_trimming_or_case_folding(spark):
    docs = make_text_df(
        spark,
        [(5, "a b"), (3, "a \t\n b"), (1, " a b"), (2, "A b"), (9, None), (8, "")],
    )
    result = find_exact_duplicates(docs)

    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size") == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 2),
        (5, 3, 2),
        (8, 8, 2),
        (9, 8, 2),
    ]
    assert "Python" not in get_physical_plan(result)


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    docs = make_text_df(spark, [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (1, "c")])
    result = find_exact_duplicates(with_clashing_columns(docs))

    assert collect_sorted_rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 1, 1, True),
        (1, 1, 3, True),
        (None, 1, 3, False),
        (None, None, 1, True),
    ]


def test_handles_skew_from_large_duplicate_group(cramped_spark):
    text = when(col("id") % 3 == 1, "same").otherwise(col("id").cast("string"))
    docs = cramped_spark.range(30_000, numPartitions=6).select("id", text.alias("body"))

    groups = (
        find_exact_duplicates(docs, "id", "body")
        .groupBy("keep_id", "group_size")
        .count()
    )

    assert collect_sorted_rows(groups.filter("count > 1")) == [(1, 10_000, 10_000)]
