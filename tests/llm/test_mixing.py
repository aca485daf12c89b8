"""Test that Poisson resampling meets target shares, with partition-independent samples and order."""

from collections import Counter
from math import exp, lgamma, log

import numpy as np
import pytest
from pyspark.sql.functions import col, length, when

from haulbook.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_table,
    repetition_rates,
    source_mixing,
    tempered_weights,
)
from tests.llm.support import CLASHING_NAMES, stored, make_df, with_clashing_columns
from tests.support import records, collect_sorted_rows

SCHEMA = "doc_id bigint, source string, text string"


def make_skewed_df(spark, partitions=4):
    source = when(col("id") % 10 > 1, "web").when(col("id") % 10 == 1, "books")
    ids = spark.range(20_000, numPartitions=partitions)
    return ids.select("id", source).toDF("doc_id", "source")


@pytest.mark.parametrize("rate", [1e-9, 0.3, 1, 7.5, 900, 1e6])
def test_poisson_table_matches_exact_cdf(rate):
    min_count, cdf = poisson_table(rate)
    counts = range(min_count, min_count + len(cdf))
    exact_pmf = [exp(count * log(rate) - rate - lgamma(count + 1)) for count in counts]
    assert cdf == pytest.approx(np.cumsum(exact_pmf), abs=1e-8)


def test_source_shares_match_targets_and_copy_counts_are_poisson(either_spark):
    weights = fixed_weights({"web": 5, "books": 3, None: 2, "absent": 90})
    mixed = collect_sorted_rows(
        mix_sources(make_skewed_df(either_spark), weights),
        "source",
        "doc_id",
        "copy_no",
    )

    source_counts = Counter(source for source, _, _ in mixed)
    assert source_counts == pytest.approx(
        {"web": 10_000, "books": 6_000, None: 4_000}, rel=0.04
    )
    assert len(set(mixed)) == len(mixed)
    copy_counts = Counter(doc_id for source, doc_id, _ in mixed if source == "books")
    histogram = Counter(copy_counts[doc_id] for doc_id in range(1, 20_000, 10))
    for count in range(7):
        probability = exp(count * log(3) - 3 - lgamma(count + 1))
        assert histogram[count] / 2_000 == pytest.approx(probability, abs=0.025)


def test_output_is_globally_shuffled_and_reproducible(spark, cramped_spark):
    def collect_order(docs, seed=0) -> list:
        mixed = mix_sources(docs, tempered_weights(2), seed=seed)
        return (
            mixed.select("shuffle_key", "doc_id").toArrow().to_pandas().values.tolist()
        )

    mixed = collect_order(make_skewed_df(spark))

    assert (
        mixed
        == sorted(mixed)
        == collect_order(make_skewed_df(cramped_spark, partitions=7))
    )
    assert abs(np.corrcoef(np.array(mixed).T)[0, 1]) < 0.03
    assert mixed != collect_order(make_skewed_df(spark), seed=1)


def test_more_epochs_only_add_copies(spark):
    smaller_sample, larger_sample = (
        set(
            collect_sorted_rows(
                mix_sources(make_skewed_df(spark), tempered_weights(1), epochs),
                "doc_id",
                "copy_no",
            )
        )
        for epochs in (0.5, 0.8)
    )
    assert smaller_sample < larger_sample


def test_rates_depend_on_size_and_are_zero_for_empty_sources(spark):
    rows = [
        (1, "a", "x" * 9),
        (2, "a", None),
        (3, "b", "x"),
        (4, "c", ""),
        (5, None, None),
    ]
    docs = make_df(spark, SCHEMA, rows)
    rates = repetition_rates(docs, tempered_weights(2), 3, size=length("text"))

    assert collect_sorted_rows(rates, "source", "size", "target_share", "rate") == [
        ("a", 9, 0.75, 2.5),
        ("b", 1, 0.25, 7.5),
        ("c", 0, 0.0, 0.0),
        (None, 0, 0.0, 0.0),
    ]


def test_handles_duplicate_rows_null_ids_and_clashing_columns(spark):
    rows = [(1, "a", "twice")] * 2 + [(None, "a", str(n)) for n in range(20)]
    docs = with_clashing_columns(make_df(spark, SCHEMA, rows))

    mixed = records(mix_sources(docs, tempered_weights(1), epochs=30))

    copy_counts = Counter(row["text"] for row in mixed)
    assert copy_counts.pop("twice") % 2 == 0
    assert len(set(copy_counts.values())) > 5
    assert {row["rate"] for row in mixed} == {30.0}
    assert all(
        mixed[0][name] == name for name in set(CLASHING_NAMES) - {"rate", "copy_no"}
    )


def test_copies_match_source_documents(spark, any_corpus):
    docs_by_id = {row["doc_id"]: row for row in stored(any_corpus, "documents")}
    mixed = records(source_mixing(spark, any_corpus))

    assert bool(mixed) == bool(docs_by_id)
    assert all(docs_by_id[row["doc_id"]].items() <= row.items() for row in mixed)


def test_empty_weights_yield_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(make_skewed_df(spark), fixed_weights({})).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"web": -1})
