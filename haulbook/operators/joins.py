"""Skew-aware joins between a large DataFrame and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from haulbook.limits import MAX_BROADCAST_BYTES, SHUFFLE_PARTITIONS
from haulbook.operators.columns import unique_column_name
from haulbook.sources.workspace import measure

# No key outside the top MAX_HOT_KEYS can account for more than about 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 20_000
# For hot key detection: the expected number of sampled rows for a key that would fill one task.
SAMPLE_ROWS_PER_TASK = 100
# Several salts may hash to the same task, so each covers only a fraction of a task's rows.
SALTS_PER_TASK = 4


class Lookup:
    """A materialized lookup table with one row per key and a known size.

    Args:
        df: The lookup data.
        key: The join key columns.
        uses: The number of left-side rows per key, if known: a column of the lookup table, or
            `lit(1)` if the key is unique on the left side. Providing it avoids a sampling pass.

    Attributes:
        rows: The materialized table.
        row_count: The number of rows in the table.
        is_small: Whether the table is small enough to broadcast.
    """

    def __init__(
        self, df: DataFrame, key: Sequence[str], uses: Column | None = None
    ) -> None:
        self.key = list(key)
        self.rows, self.row_count, byte_count = measure(df)
        self.is_small = byte_count <= MAX_BROADCAST_BYTES.of(df)
        self._uses = uses

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df` to the lookup. `how` is inner, left, semi or anti.

        A small lookup is broadcast to avoid shuffling `df`.
        """
        if self.is_small:
            return df.join(broadcast(self.rows), self.key, how)
        return self.join_by_shuffle(df, how)

    def join_by_shuffle(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Shuffle join `df` to the lookup, salting each hot key in proportion to its row count.

        Call this directly when the lookup is nearly as large as `df`, regardless of absolute size.
        """
        if self._uses is not None:
            key_counts = self.rows.select(
                self._key_hash().alias("hash"), self._uses.alias("count")
            )
            return self._salted_join(df, how, key_counts)
        # Sampling only determines which keys are salted; it does not affect the join result.
        materialized, row_count, _ = measure(df)
        fraction = min(
            1.0, SAMPLE_ROWS_PER_TASK * SHUFFLE_PARTITIONS.of(df) / max(row_count, 1)
        )
        sampled = materialized.select(self._key_hash().alias("hash")).sample(
            fraction=fraction, seed=0
        )
        return self._salted_join(
            materialized, how, measure(sampled.groupBy("hash").count()).rows
        )

    def _key_hash(self) -> Column:
        schema = self.rows.schema
        return xxhash64(
            *(col(name).try_cast(schema[name].dataType) for name in self.key)
        )

    def _salted_join(self, df: DataFrame, how: str, uses: DataFrame) -> DataFrame:
        """Join `df` to the lookup, salting hot keys by input partition ID.

        This distributes even identical rows and is deterministic across task retries. Hot keys are
        tracked by hash, so the broadcast size is bounded regardless of key length. Replicating the
        hot lookup rows adds only a few rows per task in total.
        """
        total = uses.agg(F.sum("count")).first()[0] or 0
        rows_per_task = max(1, total / SHUFFLE_PARTITIONS.of(df))
        existing_cols = [*df.columns, *self.rows.columns]
        hash_col, num_salts_col, salt_col = (
            unique_column_name(prefix, existing_cols)
            for prefix in ("hash", "salts", "salt")
        )
        hot_keys, hot_key_count, _ = measure(
            uses.filter(col("count") > rows_per_task)
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .groupBy(col("hash").alias(hash_col))
            .agg(
                ceil(SALTS_PER_TASK * F.sum("count") / rows_per_task).alias(
                    num_salts_col
                )
            )
        )
        if not hot_key_count:
            return df.join(self.rows, self.key, how)

        def with_num_salts(side: DataFrame) -> DataFrame:
            return side.withColumn(hash_col, self._key_hash()).join(
                broadcast(hot_keys), hash_col, "left"
            )

        num_salts = coalesce(num_salts_col, lit(1))
        salted = with_num_salts(df).withColumn(
            salt_col, spark_partition_id() % num_salts
        )
        replicated = with_num_salts(self.rows).withColumn(
            salt_col, explode(sequence(lit(0), num_salts - 1))
        )
        joined = salted.drop(hash_col, num_salts_col).join(
            replicated.drop(hash_col, num_salts_col), [*self.key, salt_col], how
        )
        return joined.drop(salt_col)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a single-use lookup table. The lookup is materialized eagerly."""
    return Lookup(lookup, on).join(df, how)
