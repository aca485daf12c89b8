"""Grade documents by ordinal regression on hashed text, and select them by a tail probability."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size, when, xxhash64

from haulbook.llm.batches import (
    EncodedWords,
    to_list_array,
    hash_strings,
    parent_indices,
    configure_arrow_batch_size,
    mix64,
    sorted_distinct,
    split_words,
    split_by_bytes,
)
from haulbook.llm.ordinal import OrdinalModel, fit_ordinal
from haulbook.llm.tables import read_corpus_table, read_documents
from haulbook.operators.joins import Lookup
from haulbook.sources.workspace import materialize

TOXIC, POOR, GOOD = 0, 1, 2

MAX_EXAMPLES = 12_000
MAX_EXAMPLE_FEATURES = 6_000_000

_STEM_LENGTH = 4
_PUNCTUATION = ".,;:!?\"'()[]"
# Word shapes collapse runs of a character class: "Hello," becomes "Aa," and "BUY!!" becomes "A!!".
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))
_SHARE_LEVELS = (0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.85)


def _count_word_traits(
    words: EncodedWords, word_rows: np.ndarray, distinct_counts: np.ndarray
) -> Iterator[tuple]:
    """Yield (text index, trait hash, word count) arrays for traits such as shape and repetition."""
    shapes = words.distinct
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    shape_codes = shapes.indices.to_numpy()[words.codes]
    pairs, counts = np.unique(word_rows << 32 | shape_codes, return_counts=True)
    yield pairs >> 32, hash_strings(shapes.dictionary)[pairs & 0xFFFFFFFF], counts

    rows = np.arange(len(words.counts))
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(word_rows) == 0)
    trait_counts = {
        "is a repeat": words.counts - distinct_counts,
        "repeats its neighbour": np.bincount(
            word_rows[1:][repeats_previous], minlength=len(rows)
        ),
        "is the first": np.ones_like(rows),
    }
    for trait_hash, counts in zip(
        hash_strings(pa.array(trait_counts)), trait_counts.values()
    ):
        yield rows, np.full(len(rows), trait_hash), counts


def extract_text_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct features, hashed to 31 bits.

    The features are words, stems, and the relative-frequency thresholds reached by each word shape
    and repetition type. Word features are binary, so a few bad words carry the same weight in a
    long text as in a short one.
    """
    words = split_words(texts)
    word_rows = parent_indices(words.counts)
    distinct_pairs = sorted_distinct(word_rows << 32 | words.codes)
    rows = distinct_pairs >> 32
    codes = distinct_pairs & 0xFFFFFFFF
    normalised = pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION))
    stems = pc.utf8_slice_codeunits(normalised, 0, _STEM_LENGTH)
    feature_groups = [
        (rows, hash_strings(normalised)[codes]),
        (rows, mix64(hash_strings(stems))[codes]),
    ]
    for text_rows, traits, counts in _count_word_traits(
        words, word_rows, np.bincount(rows, minlength=len(texts))
    ):
        for bucket, threshold in enumerate(_SHARE_LEVELS, start=1):
            meets_threshold = counts >= threshold * words.counts[text_rows]
            feature_groups.append(
                (
                    text_rows[meets_threshold],
                    mix64(traits[meets_threshold] + np.uint64(bucket)),
                )
            )
    packed_keys = [
        text_rows << 32 | (hashes >> 33).astype(np.int64)
        for text_rows, hashes in feature_groups
    ]
    features = sorted_distinct(np.concatenate(packed_keys))
    return to_list_array(
        features.astype(np.int32), np.bincount(features >> 32, minlength=len(texts))
    )


def _extract_features_in_batches(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [extract_text_features(texts[span]) for span in split_by_bytes(texts)]
    )


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_EXAMPLE_FEATURES,
) -> OrdinalModel | None:
    """Fit a model to `ratings`, which has the id column and a numeric `grade` (higher is better).

    Training uses a bounded sample of the rated documents, chosen by a hash of the id: at most
    `max_examples` untruncated texts, with at most `max_features` features in total.

    Ratings with a null id, a null grade or no matching document are ignored. Duplicate ratings
    resolve to the lowest grade, and duplicate document ids to the text that sorts first. If there
    is only one grade, the model always predicts it. Returns None if there are no examples.
    """
    texts = docs.select(id_column, text_column).toDF("id", "text")
    grades = ratings.select(id_column, "grade").toDF("id", "grade").dropna()
    sampled_grades = (
        grades.groupBy("id")
        .agg(F.min("grade").alias("grade"))
        .join(texts.select("id").distinct(), "id", "semi")
        .withColumn("draw", xxhash64("id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    configure_arrow_batch_size(docs)
    featurize = arrow_udf(_extract_features_in_batches, "array<int>")
    examples = materialize(
        Lookup(sampled_grades, ["id"], uses=lit(1))
        .join(texts)
        .groupBy("draw", "grade")
        .agg(F.min("text").alias("text"))
        .select("draw", "grade", featurize("text").alias("features"))
    ).filter(size("features") <= max_features)
    feature_counts = sorted(examples.select("draw", size("features")).collect())
    if not feature_counts:
        return None
    sample_size = np.searchsorted(
        np.cumsum([count for _, count in feature_counts]), max_features, side="right"
    )
    sample = (
        examples.filter(col("draw") <= feature_counts[sample_size - 1][0])
        .toArrow()
        .sort_by("draw")
    )
    return fit_ordinal(
        sample.combine_chunks()["features"].chunk(0), sample["grade"].to_numpy()
    )


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float = GOOD,
    min_probability: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or better) and `selected`.

    A document is selected if its tail probability is at least `min_probability`. Requires no
    shuffle. Existing columns with these names are overwritten, and all others pass through.

    Null texts are graded as empty strings, and long texts are never truncated. Identical texts get
    identical results. If `model` is None, every document is selected and its scores are null. An
    empty input returns no rows.
    """

    def predict_grades(texts: pa.Array) -> pa.Array:
        batches = (texts[span] for span in split_by_bytes(texts))
        probs = np.concatenate(
            [model.probabilities(extract_text_features(batch)) for batch in batches]
        )
        scores = [probs @ model.grades, probs[:, model.grades >= min_grade].sum(axis=1)]
        return pa.StructArray.from_arrays(scores, ["expected", "tail"])

    configure_arrow_batch_size(docs)
    schema = "struct<expected: double, tail: double>"
    prediction = (
        lit(None).cast(schema)
        if model is None
        else arrow_udf(predict_grades, schema)(text_column)
    )
    return docs.withColumns(
        {
            "expected_grade": prediction["expected"],
            "tail_probability": prediction["tail"],
            "selected": coalesce(prediction["tail"] >= min_probability, lit(True)),
        }
    )


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Map the binary `quality` and `toxic` labels to an ordinal grade: TOXIC < POOR < GOOD."""
    quality, toxic = col("quality"), col("toxic")
    grade = when(toxic == 1, TOXIC).when(quality == 0, POOR)
    return labels.select(
        "doc_id", grade.when((quality == 1) & (toxic == 0), GOOD).alias("grade")
    )


def grade_by_labels(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Grade `docs` with a model trained on the subset that has labels in `data_dir`."""
    ratings = ratings_from_labels(read_corpus_table(spark, data_dir, "labels"))
    return grade_documents(docs, fit_quality_model(docs, ratings))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being `GOOD`, and selection flag."""
    graded_docs = grade_by_labels(spark, read_documents(spark, data_dir), data_dir)
    return graded_docs.select(
        "doc_id", "expected_grade", "tail_probability", "selected"
    )
