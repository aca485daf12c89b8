"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    md5,
    regexp_replace,
    sha2,
    unhex,
    when,
)

from haulbook.llm.tables import read_documents
from haulbook.operators.joins import Lookup
from haulbook.sources.workspace import materialize

# Matches any run of ASCII whitespace except a single space, where replacement would be a no-op.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE, " ")


def hash_128(text: Column) -> Column:
    """Return the 16-byte MD5 digest. Crafted collisions are harmless as bytes are also compared."""
    return unhex(md5(text))


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: Callable[[Column], Column] = hash_128,
) -> DataFrame:
    """Group documents by whitespace-normalized text and mark each group's smallest id as kept.

    Returns `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` (of the normalized text) for
    every document, including dropped duplicates.

    The first pass only counts hashes; texts with a unique hash need no further comparison. The
    rest are regrouped by hash and bytes to resolve hash collisions. Both aggregations use map-side
    combining, and the join back to the documents is salted for very large groups.

    Null and empty texts are treated as equal. Texts are compared in full regardless of length.
    Rows with the same id and text all count toward `group_size` but are reported once, so each
    group has exactly one kept row. A null id is kept only if its group has no non-null id. Other
    columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        col(id_column).alias("doc_id"),
        normalize_whitespace(col(text_column)).alias("text"),
    ).withColumn("hash", content_hash(col("text")))
    duplicate_hashes = texts.groupBy("hash").count().filter(col("count") > 1)
    flagged_docs = materialize(
        Lookup(duplicate_hashes, ["hash"], uses=col("count"))
        .join(texts, "left")
        .select(
            "doc_id",
            "hash",
            sha2("text", 256).alias("text_sha256"),
            col("count").isNull().alias("is_unique"),
            when(col("count").isNotNull(), col("text").cast("binary")).alias("bytes"),
        )
    )

    candidates = flagged_docs.filter(~col("is_unique"))
    groups = candidates.groupBy("hash", "bytes").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicates = Lookup(
        groups, ["hash", "bytes"], uses=col("group_size")
    ).join_by_shuffle(candidates)
    unique_docs = flagged_docs.filter("is_unique").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    output_columns = ["doc_id", "keep_id", "group_size", is_kept, "text_sha256"]
    return unique_docs.select(output_columns).union(
        duplicates.select(output_columns).distinct()
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir))
