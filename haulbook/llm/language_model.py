"""Score texts with a class-factored log-bilinear language model trained on a full corpus.

A token's probability is the probability of its class given the context, from the network in
`bilinear`, times its smoothed relative frequency within that class (Botha and Blunsom, ICML 2014).
The most frequent tokens get singleton classes, and the rest are grouped by suffix. Probabilities
over all known tokens plus one unknown token per suffix class therefore sum to exactly 1, for any
vocabulary size.

Tokenization lowercases A-Z, splits on ASCII whitespace, and appends one end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    crc32,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from haulbook.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    hash_strings,
    parent_indices,
    configure_arrow_batch_size,
    split_text_batches,
)
from haulbook.llm.bilinear import Network
from haulbook.llm.tables import read_documents
from haulbook.sources.workspace import materialize

END_TOKEN = "\n"
SMOOTHING = 0.1

# Cumulative percentages of the training texts at which weights are averaged across tasks.
# Averaging early aligns the tasks' embedding spaces before most of the training happens.
_AVERAGING_SCHEDULE = (5, 25, 100)
_MAX_SHORTLIST_TOKEN_BYTES = 64
# Coalesce several slices to amortize per-batch overhead: counting emits every distinct token, and
# scoring hashes the shortlist.
_COALESCED_BATCH_BYTES = 3 * SLICE_BYTES


@dataclass(frozen=True)
class ModelConfig:
    """Hyperparameters that determine model size, independent of corpus size.

    Attributes:
        context: Number of preceding tokens in the context window.
        dimensions: Embedding size.
        own_classes: Number of most frequent tokens that are predicted directly.
        own_vectors: Number of tokens with their own context embedding. The rest use the embedding
            of their suffix class.
        endings: Number of suffix classes that a token's last two characters are hashed into.
        shortlist: Number of tokens whose counts are shipped to tasks. The rest are joined.
    """

    context: int = 4
    dimensions: int = 16
    own_classes: int = 128
    own_vectors: int = 2048
    endings: int = 192
    shortlist: int = 1 << 17

    @property
    def start_symbol(self) -> int:
        """Start-of-text symbol id, which comes after all suffix and token ids."""
        return self.endings + self.own_vectors

    def ending_of(self, tokens: pa.Array) -> np.ndarray:
        """Return the suffix class of each token."""
        suffixes = pc.utf8_slice_codeunits(tokens, -2).dictionary_encode()
        buckets = hash_strings(suffixes.dictionary) % np.uint64(self.endings)
        return buckets.astype(np.int32)[suffixes.indices.to_numpy()]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens of all texts and the token count of each text."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = split_texts.flatten()
    word_indices = np.flatnonzero(pc.binary_length(tokens).to_numpy())
    ends = word_indices.searchsorted(
        np.cumsum(split_texts.value_lengths().fill_null(0).to_numpy())
    )
    with_end = pa.concat_arrays([tokens, pa.array([END_TOKEN], tokens.type)])
    return (
        with_end.take(np.insert(word_indices, ends, len(tokens))),
        np.diff(ends, prepend=0) + 1,
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches that exceed `_COALESCED_BATCH_BYTES` by at most one slice."""
    buffer, buffered_bytes = [], 0
    for batch in split_text_batches(batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _COALESCED_BATCH_BYTES:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


class Shortlist(NamedTuple):
    """The top tokens by descending frequency, with their training counts and suffix classes."""

    tokens: pa.Array
    counts: np.ndarray
    endings: np.ndarray
    shape: ModelConfig

    def for_training(self) -> "Shortlist":
        """Truncate to the tokens with their own class or embedding, for much faster lookups."""
        top_k = max(self.shape.own_classes, self.shape.own_vectors)
        return Shortlist(
            self.tokens[:top_k], self.counts[:top_k], self.endings[:top_k], self.shape
        )

    def examples(
        self, tokens: pa.Array, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's shortlist rank (last if unlisted), context symbols and class."""
        shape = self.shape
        shortlist_size = len(self.tokens)
        ranks = pc.index_in(tokens, self.tokens).fill_null(shortlist_size).to_numpy()
        unlisted_indices = np.flatnonzero(ranks == shortlist_size)
        suffix_ids = np.append(self.endings, np.int32(0)).take(ranks)
        suffix_ids[unlisted_indices] = shape.ending_of(tokens.take(unlisted_indices))
        classes, symbols = (
            np.where(
                ranks < min(top_k, shortlist_size), shape.endings + ranks, suffix_ids
            )
            for top_k in (shape.own_classes, shape.own_vectors)
        )
        # Left-pad each text with a full context window of start symbols.
        positions = np.arange(len(symbols)) + shape.context * parent_indices(lengths)
        padded = np.full(
            positions[-1] + shape.context + 1, shape.start_symbol, np.int32
        )
        padded[positions + shape.context] = symbols
        contexts = np.lib.stride_tricks.sliding_window_view(padded, shape.context)[
            positions
        ]
        return ranks, contexts, classes


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    Attributes:
        vocabulary: Every training `token` with its `ending` and `count`. It stays distributed.
        token_count: Total number of training tokens.
        distinct_count: Number of distinct training tokens.
        shortlist: Subset of the vocabulary that is shipped to tasks.
        class_mass: Smoothed count of each class.
        network: Network that predicts a token's class from its context.
    """

    vocabulary: DataFrame
    token_count: int
    distinct_count: int
    shortlist: Shortlist
    class_mass: np.ndarray
    network: Network


def _count_tokens(texts: DataFrame, shape: ModelConfig) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            encoded = _tokenize(batch["text"])[0].dictionary_encode()
            tokens = encoded.dictionary
            counts = np.bincount(encoded.indices.to_numpy())
            columns = [tokens, shape.ending_of(tokens), counts]
            yield pa.record_batch(columns, ["token", "ending", "count"])

    partial_counts = texts.mapInArrow(
        count_partition, "token string, ending int, count bigint"
    )
    return materialize(
        partial_counts.groupBy("token", "ending").agg(F.sum("count").alias("count"))
    )


def _train_and_average(
    texts: DataFrame, shortlist: Shortlist, network: Network, seed: list[int]
) -> Network:
    """Train a network copy per partition and average the parameters, weighted by token count."""
    param_cols = [
        "squares",
        *(f"weight_{dim}" for dim in range(shortlist.shape.dimensions)),
    ]

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        replica = replace(
            network, weights=network.weights.copy(), squares=network.squares.copy()
        )
        token_count = 0
        for batch in split_text_batches(batches):
            _, contexts, classes = shortlist.examples(*_tokenize(batch["text"]))
            replica.learn(contexts, classes, rng)
            token_count += len(classes)
        if token_count:
            rows = np.arange(len(replica.weights))
            columns = [
                rows,
                np.full_like(rows, token_count),
                replica.squares,
                *replica.weights.T,
            ]
            yield pa.record_batch(columns, ["row", "tokens", *param_cols])

    schema = ", ".join(
        ["row bigint, tokens bigint", *(f"{name} float" for name in param_cols)]
    )
    tokens_seen = col("tokens").cast("double")
    means = [F.sum(tokens_seen * col(name)) / F.sum(tokens_seen) for name in param_cols]
    averaged_rows = (
        texts.mapInArrow(train_partition, schema).groupBy("row").agg(*means).collect()
    )
    if not averaged_rows:
        return network
    params = np.array(sorted(averaged_rows), np.float32)
    return replace(network, squares=params[:, 1].copy(), weights=params[:, 2:].copy())


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    shape: ModelConfig = ModelConfig(),
    seed: int = 0,
) -> LanguageModel:
    """Count all tokens in `docs`, then train the network on them for one epoch.

    The amount of data collected to the driver is bounded by `shape`. Counts are exact, but the
    weights vary slightly with partitioning. Null texts are treated as empty, and duplicate rows
    are counted each time. With empty input, every token is out of vocabulary.
    """
    configure_arrow_batch_size(docs)
    texts = docs.select(col(text_column).alias("text"))
    vocabulary = _count_tokens(texts, shape)
    suffix_stats = (
        vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    )
    suffix_ids, n_tokens, n_distinct = np.array(suffix_stats, np.int64).reshape(-1, 3).T
    token_count = int(n_tokens.sum())
    # The minimum count bounds the rows that the top-k must merge, regardless of partition count.
    top_tokens = (
        vocabulary.filter(octet_length("token") <= _MAX_SHORTLIST_TOKEN_BYTES)
        .filter(col("count") > token_count // (128 * shape.shortlist))
        .orderBy(desc("count"), "token")
        .limit(shape.shortlist)
        .toArrow()
    )
    numeric_columns = (top_tokens[name].to_numpy() for name in ("count", "ending"))
    shortlist = Shortlist(top_tokens["token"].combine_chunks(), *numeric_columns, shape)

    singleton_mass = shortlist.counts[: shape.own_classes] + SMOOTHING
    suffix_mass = np.full(shape.endings, SMOOTHING)
    suffix_mass[suffix_ids] += n_tokens + SMOOTHING * n_distinct
    np.subtract.at(suffix_mass, shortlist.endings[: shape.own_classes], singleton_mass)
    mass = np.concatenate([suffix_mass, singleton_mass])

    n_symbols = shape.start_symbol + 1
    network = Network.untrained(
        mass / mass.sum(), n_symbols, shape.context, shape.dimensions, seed
    )
    hash_bucket = pmod(xxhash64("text", lit(seed)), lit(100))
    for start, stop in zip((0, *_AVERAGING_SCHEDULE), _AVERAGING_SCHEDULE):
        shard = texts.filter(hash_bucket.between(start, stop - 1))
        network = _train_and_average(
            shard, shortlist.for_training(), network, [seed, start]
        )
    return LanguageModel(
        vocabulary, token_count, int(n_distinct.sum()), shortlist, mass, network
    )


def _score_batch(
    texts: pa.Array, shortlist: Shortlist, class_mass: np.ndarray, network: Network
) -> dict[str, np.ndarray | pa.Array]:
    """Return each text's partial scores and the unlisted tokens that need a vocabulary join."""
    tokens, lengths = _tokenize(texts)
    ranks, contexts, classes = shortlist.examples(tokens, lengths)
    text_ids = parent_indices(lengths)
    is_unlisted = ranks == len(shortlist.counts)
    class_scores = (
        network.log_probabilities(contexts, classes) - np.log(class_mass)[classes]
    )
    count_scores = np.append(np.log10(shortlist.counts + SMOOTHING), 0.0)[ranks]
    unlisted = tokens.take(np.flatnonzero(is_unlisted))
    return {
        "n_tokens": lengths,
        "class_score": np.bincount(text_ids, class_scores) / log(10),
        "listed_score": np.bincount(text_ids, count_scores),
        "unlisted": to_list_array(
            unlisted, np.bincount(text_ids[is_unlisted], minlength=len(texts))
        ),
    }


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute the log10 probability of each text under the model and its unigram baseline.

    Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`
    (unigrams with add-0.1 smoothing) and `score`. Only rare tokens are shuffled, not full texts.
    Adaptive skew handling covers tokens that are rare in training but frequent in `docs`.

    A null or empty text is scored as a single end token. Texts are scored in full, in batches,
    regardless of length. Every row gets its own result, even if its id is null or duplicated.
    Other columns are ignored, and empty input returns no rows.
    """
    model_args = model.shortlist, model.class_mass, model.network

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **_score_batch(batch["text"], *model_args)}
            )

    texts = docs.select(id_column, text_column).toDF("doc_id", "text")
    schema = (
        f"doc_id {texts.dtypes[0][1]}, n_tokens bigint, class_score double, listed_score double, "
        "unlisted array<string>"
    )
    partial_scores = materialize(
        texts.mapInArrow(score_partition, schema).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    count = coalesce("count", lit(0))
    rare_scores = (
        partial_scores.select("row", explode("unlisted").alias("token"))
        .join(model.vocabulary, "token", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(count + SMOOTHING)).alias("rare_score"),
            count_if(count == 0).alias("unknown"),
        )
    )
    count_score = col("listed_score") + coalesce("rare_score", lit(0.0))
    total_mass = model.token_count + SMOOTHING * (model.distinct_count + 1)
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - coalesce("unknown", lit(0))).alias("n_known"),
        lit(model.token_count).cast("bigint").alias("train_tokens"),
        (count_score - col("n_tokens") * log10(total_mass)).alias("base_score"),
        (count_score + col("class_score")).alias("score"),
    )


def is_held_out(doc_id: Column) -> Column:
    """Flag a deterministic 10% holdout split. Documents with a null id are never held out."""
    return (crc32(doc_id.cast("string").cast("binary")) % 10).eqNullSafe(0)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on 90% of the documents and score all of them."""
    docs = read_documents(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    scores = score_texts(docs, fit_language_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
