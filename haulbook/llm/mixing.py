"""Mix sources to target weights by Poisson resampling, then shuffle the mixture globally.

Each document's copy count is drawn from a Poisson distribution whose mean is its source's rate.
The draw uses inverse transform sampling on a hash of the document id, so it is independent of row
order, partitioning and retries, and increasing a rate never removes copies.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from math import isfinite

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    pandas_udf,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from haulbook.limits import SHUFFLE_PARTITIONS
from haulbook.llm.tables import read_documents
from haulbook.operators.columns import unique_column_name
from haulbook.operators.joins import Lookup
from haulbook.sources.workspace import materialize

# Maps a source's name and size to its weight. Weights are relative and need not sum to 1.
WeightFunction = Callable[[Column, Column], Column]

# Tail cutoff in standard deviations from the mean. Counts beyond it are too rare for a 53-bit draw.
_POISSON_TAIL_WIDTH = 10


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Build a weight function from a mapping, using `default` for unlisted sources."""
    if not all(
        isfinite(weight) and weight >= 0 for weight in (*weights.values(), default)
    ):
        raise ValueError("weights must be finite and not negative")
    return lambda source, size: reduce(
        lambda acc, name: acc.when(source.eqNullSafe(name), float(weights[name])),
        weights,
        when(lit(False), 0.0),
    ).otherwise(float(default))


def tempered_weights(temperature: float) -> WeightFunction:
    """Weight sources by size ** (1 / temperature): proportional at 1, more uniform above 1."""
    if temperature <= 0:
        raise ValueError("temperature must be positive")
    return lambda source, size: F.pow(size, 1 / temperature)


def repetition_rates(
    docs: DataFrame,
    weight_fn: WeightFunction,
    epochs: float = 1.0,
    source_column: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Compute `documents`, `size`, `target_share` and the mean repetition `rate` per `source`.

    `size` is a per-document size expression and defaults to 1. The expected size of the mixture is
    `epochs` times the input size. Shares are normalized over the sources with a positive size.
    """
    doc_size = lit(1) if size is None else greatest(size, lit(0))
    source_size = col("size")
    source_stats = materialize(
        docs.groupBy(col(source_column).alias("source"))
        .agg(count("*").alias("documents"), F.sum(doc_size).alias("size"))
        .withColumn(
            "weight", when(source_size > 0, weight_fn(col("source"), source_size))
        )
    )
    total_size, total_weight = source_stats.agg(F.sum("size"), F.sum("weight")).first()
    share = coalesce(col("weight") / (total_weight or 1.0), lit(0.0))
    rate = coalesce(
        try_divide(share * epochs * (total_size or 0), source_size), lit(0.0)
    )
    return source_stats.withColumns({"target_share": share, "rate": rate}).drop(
        "weight"
    )


def poisson_table(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count that can be sampled and the Poisson CDF starting at that count.

    Probabilities are computed by a recurrence in log space to stay stable at large rates.
    """
    if rate == 0:
        return 0, np.ones(1)
    half_width = _POISSON_TAIL_WIDTH * (np.sqrt(rate) + 1)
    min_count = max(0, int(rate - half_width))
    log_ratios = np.log(rate / np.arange(min_count + 1, int(rate + half_width) + 1))
    log_mass = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return min_count, cumulative / cumulative[-1]


def _poisson_tables(rates: pd.Series) -> pd.DataFrame:
    tables = pd.DataFrame(map(poisson_table, rates), columns=["least", "cumulative"])
    return tables.assign(rate=rates.to_numpy())


def _uniform(*seeds: Column) -> Column:
    """Return a deterministic uniform value in [0, 1) from the top 53 bits of a hash."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(2**53)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    epochs: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    size: Column | None = None,
) -> DataFrame:
    """Upsample or downsample each source to its target share and randomly shuffle the result.

    Returns one row per copy: all input columns, the source's `rate`, a 1-based `copy_no`, and the
    `shuffle_key` by which rows are globally sorted. These three overwrite existing columns of the
    same name. Target shares are met in expectation; see `repetition_rates` for the arguments.

    Shuffle keys are uniform, so range partitioning avoids the sampling pass that `orderBy` needs,
    and the single shuffle is balanced regardless of source size or copy count.

    Null is treated as a separate source. A null or negative size counts as 0; such documents are
    still sampled at their source's rate, but a source with a total size of 0 is excluded. Rows with
    the same id share a random draw, and rows with a null id are seeded by their contents. Texts are
    passed through, so they may be null or of any length. Returns no rows if the input is empty or
    no weight is positive.
    """
    if not (isfinite(epochs) and epochs >= 0):
        raise ValueError("epochs must be finite and not negative")
    key_col, doc_count_col, poisson_col, hash_col = (
        unique_column_name(base, docs.columns)
        for base in ("key", "uses", "poisson", "identity")
    )
    cdf_udf = pandas_udf(
        _poisson_tables, "least bigint, cumulative array<double>, rate double"
    )
    # Wrap the source in an array to make the join key null-safe.
    cdf_tables = repetition_rates(docs, weight_fn, epochs, source_column, size).select(
        array("source").alias(key_col),
        col("documents").alias(doc_count_col),
        cdf_udf("rate").alias(poisson_col),
    )
    doc_key = coalesce(col(id_column).cast("string"), to_json(struct("*")))
    keyed_docs = docs.withColumns(
        {key_col: array(source_column), hash_col: xxhash64(lit(seed), doc_key)}
    )

    table = col(poisson_col)
    draw = _uniform(col(hash_col))
    n_copies = table["least"] + F.size(
        F.filter(table["cumulative"], lambda prob: prob <= draw)
    )
    copies = (
        Lookup(cdf_tables, [key_col], uses=col(doc_count_col))
        .join(keyed_docs)
        .withColumn("rate", table["rate"])
        .withColumn("copy_no", explode(when(n_copies > 0, sequence(lit(1), n_copies))))
        .withColumn("shuffle_key", _uniform(col(hash_col), col("copy_no")))
        .drop(key_col, doc_count_col, poisson_col, hash_col)
    )
    n_partitions = SHUFFLE_PARTITIONS.of(docs)
    partitioned = copies.repartitionById(
        n_partitions, (col("shuffle_key") * n_partitions).cast("int")
    )
    return partitioned.sortWithinPartitions("shuffle_key", id_column)


def balance_sources(docs: DataFrame) -> DataFrame:
    """Build the default mixture: weight sources by sqrt(size), preserving expected total bytes."""
    return mix_sources(docs, tempered_weights(2.0), size=octet_length("text"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents as a shuffled training mixture that downweights large sources."""
    return balance_sources(read_documents(spark, data_dir))
