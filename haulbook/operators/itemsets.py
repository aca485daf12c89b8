"""Exact frequent itemset mining for baskets of any size.

Both algorithms rely on the Apriori property: an itemset is never more frequent than its subsets.
Candidates are aggregated map-side, so only partial counts are shuffled.
"""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from math import ceil, isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from haulbook.limits import MAX_ROW_VALUES, SHUFFLE_PARTITIONS
from haulbook.operators.joins import Lookup
from haulbook.sources.workspace import materialize, measure


class Baskets:
    """The distinct items of each basket, materialized for reuse.

    Attributes:
        count: The number of baskets.
    """

    def __init__(
        self, df: DataFrame, basket_cols: Sequence[str], item_col: str
    ) -> None:
        self._basket = list(basket_cols)
        self._items = materialize(
            df.select(*basket_cols, col(item_col).alias("item")).distinct()
        )
        sizes, self.count, _ = measure(
            self._items.groupBy(*basket_cols).agg(count("*").alias("size"))
        )
        block_size = isqrt(MAX_ROW_VALUES.of(df))
        large_baskets = sizes.filter(col("size") > block_size)
        self._wide = large_baskets.withColumn(
            "blocks", F.ceil(col("size") / block_size)
        )

    def frequent_pairs(self, min_baskets: int) -> DataFrame:
        """Return pairs `item_a` < `item_b` in at least `min_baskets`, with item and pair counts.

        Large baskets are handled separately because pair counts grow quadratically with size. A
        frequent pair must also occur outside the largest `min_baskets` - 1 of them, so those are
        excluded from candidate generation and only used for support counting. The remaining large
        baskets are split into blocks to distribute the work across tasks.
        """
        frequent = self._frequent_items(min_baskets)
        items = frequent.join(self._items, "semi")
        if self._wide.isEmpty():
            pairs = _pairs_within(self._gather(items))
            item_stats, excluded_count = frequent, lit(0)
        else:
            largest = self._wide.orderBy(desc("size"), *self._basket).limit(
                min_baskets - 1
            )
            excluded = Lookup(largest, self._basket)
            pairs = self._pairs_by_block(excluded.join(items, "anti"))
            basket_keys = collect_list(struct(*self._basket)).alias("aside")
            memberships = excluded.join(items, "semi").groupBy("item").agg(basket_keys)
            item_stats = Lookup(
                frequent.rows.join(memberships, "item", "left"), ["item"]
            )
            excluded_count = zeroifnull(
                array_size(array_intersect("aside_a", "aside_b"))
            )

        counts = pairs.groupBy("item_a", "item_b").count()
        for side in ("a", "b"):
            joined = item_stats.join(counts.withColumnRenamed(f"item_{side}", "item"))
            counts = joined.withColumnsRenamed(
                {c: f"{c}_{side}" for c in item_stats.rows.columns}
            )
        support_count = (col("count") + excluded_count).alias("baskets")
        pair_stats = counts.select(
            "item_a", "item_b", support_count, "baskets_a", "baskets_b"
        )
        return pair_stats.filter(col("baskets") >= min_baskets)

    def frequent_sets(self, min_baskets: int, min_support: Fraction) -> DataFrame:
        """Return sets of two or more sorted `items` meeting both thresholds, with `baskets` counts.

        At most (mean basket size / `min_support`) items can be frequent, which bounds basket size
        once infrequent items are pruned. Each pass extends the itemsets by one item, then prunes
        infrequent itemsets and any items that no longer appear in a frequent one.
        """
        min_count = max(min_baskets, ceil(min_support * self.count))
        baskets = self._gather(
            self._frequent_items(min_count).join(self._items, "semi")
        )
        empty_itemset = F.slice("rest", 1, 0).alias("items")
        initial = baskets.select(empty_itemset, "rest", lit(1).alias("baskets"))
        prefixes = _extend_itemsets(_merge_duplicate_itemsets(initial))
        levels = []
        while True:
            candidates = _extend_itemsets(prefixes)
            counts = candidates.groupBy("items").agg(F.sum("baskets").alias("baskets"))
            frequent = Lookup(counts.filter(col("baskets") >= min_count), ["items"])
            levels.append(frequent.rows)
            # A frequent set of n + 1 items has n + 1 frequent subsets of n items.
            if frequent.row_count < len(levels) + 2:
                return reduce(DataFrame.unionByName, levels)
            prefixes = _merge_duplicate_itemsets(
                _prune_infrequent_items(
                    frequent.join(candidates, "semi"), frequent.rows
                )
            )

    def _frequent_items(self, min_baskets: int) -> Lookup:
        counts = self._items.groupBy("item").agg(count("*").alias("baskets"))
        return Lookup(counts.filter(col("baskets") >= min_baskets), ["item"])

    def _gather(self, items: DataFrame, *extra_keys: str) -> DataFrame:
        """Collect sorted item lists. Items are distinct, so map-side aggregation would not help."""
        key = [*self._basket, *extra_keys]
        sorted_items = sort_array(collect_list("item")).alias("rest")
        return items.repartition(*key).groupBy(*key).agg(sorted_items)

    def _pairs_by_block(self, items: DataFrame) -> DataFrame:
        """Generate item pairs within each block and across blocks of the same basket."""
        assigned = (
            Lookup(self._wide, self._basket).join(items, "left").fillna({"blocks": 1})
        )
        assigned = assigned.withColumn("block", pmod(xxhash64("item"), col("blocks")))
        blocks = materialize(self._gather(assigned, "blocks", "block"))

        join_key = [*self._basket, "block"]
        later_block = explode(sequence(col("block") + 1, col("blocks") - 1))
        block_pairs = (
            blocks.filter(col("block") + 1 < col("blocks"))
            .select(*self._basket, later_block.alias("block"), col("rest").alias("own"))
            .repartition(SHUFFLE_PARTITIONS.of(items), *join_key)
            .join(blocks.filter(col("block") > 0), join_key)
        )
        cross_pairs = block_pairs.withColumn("x", explode("own")).withColumn(
            "y", explode("rest")
        )
        return _pairs_within(blocks).union(
            cross_pairs.select(least("x", "y"), greatest("x", "y"))
        )


def _items_after_position() -> Column:
    return F.slice("rest", col("position") + 2, size("rest"))


def _pairs_within(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("rest", posexplode("rest").alias("position", "item_a"))
    return exploded.select("item_a", explode(_items_after_position()).alias("item_b"))


def _extend_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidates by extending each itemset with each remaining item in `rest`."""
    exploded = itemsets.select("*", posexplode("rest").alias("position", "item"))
    return exploded.select(
        concat("items", array("item")).alias("items"),
        _items_after_position().alias("rest"),
        "baskets",
    )


def _prune_infrequent_items(itemsets: DataFrame, frequent: DataFrame) -> DataFrame:
    """Filter `rest` to items in a frequent itemset. Minimum support bounds the collected list."""
    frequent_items = [
        item for (item,) in frequent.select(explode("items")).distinct().collect()
    ]
    return itemsets.withColumn(
        "rest", F.filter("rest", lambda item: item.isin(frequent_items))
    )


def _merge_duplicate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Materialize the extendable itemsets, merging duplicates and summing their basket counts."""
    extendable = itemsets.filter(size("rest") > 0)
    return materialize(
        extendable.groupBy("items", "rest").agg(F.sum("baskets").alias("baskets"))
    )
