"""Exact frequent itemset mining that handles skew, where a few baskets contain most of the items.

Enumerating all pairs in a very large basket takes quadratic time and is unnecessary. Two items that co-occur in n
baskets must co-occur in one that is not among either item's n - 1 largest. Each item is therefore excluded from its
largest baskets, candidate pairs are generated from the rest, and only those are checked against the excluded baskets.
This is the prefix filter of Chaudhuri et al., "A Primitive Operator for Similarity Joins" (2006).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.groups import get_top_n_per_key
from salesmart.operators.joins import HotKeys, lookup_join, measured
from salesmart.operators.parallelism import repartition_by_keys
from salesmart.runtime import materialise, write_scratch_table, working_tables

# Excluding an item from more baskets than this would cost more in lookups than it saves in pair generation.
_MAX_EXCLUDED_ITEMS = 32

_PAIR_COLUMNS = ["item_a", "item_b"]


class Baskets:
    """Deduplicated basket-item rows. A basket with more than ``tile_size`` items is treated as large."""

    def __init__(self, df: DataFrame, basket: str, item: str, tile_size: int = 256):
        self.tile_size = tile_size
        self.entries = materialise(
            df.select(basket, item).toDF("basket", "item").distinct()
        )
        self.sizes = self.entries.groupBy("basket").agg(F.count("*").alias("size"))
        self.item_counts = measured(self.entries.groupBy("item").count())
        self.hot_items = HotKeys.of(self.entries, "item")
        self.count, self.largest = self.sizes.agg(
            F.count("*"), F.zeroifnull(F.max("size"))
        ).first()

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return pairs ``item_a`` < ``item_b`` that occur in at least ``min_count`` baskets.

        The result includes the pair's ``count`` and the per-item counts ``count_a`` and ``count_b``.
        """
        return self._frequent(self._shared_baskets(min_count), min_count)

    def frequent_sets(self, min_count: int) -> DataFrame:
        """Return sorted itemsets of two or more ``items`` in at least ``min_count`` baskets, with their ``count``."""
        cooccurrences = self._shared_baskets(min_count)
        pairs = write_scratch_table(self._frequent(cooccurrences, min_count), "pairs")
        itemsets = pairs.select(F.array(*_PAIR_COLUMNS).alias("items"), "count")

        # Every larger itemset is its rarest item plus items that form frequent pairs with it. Extending that prefix
        # (the stem column) one item at a time generates each itemset once and never collects a whole basket.
        is_a_rarer = "count_a <= count_b"
        prefixes = pairs.selectExpr(
            *_PAIR_COLUMNS,
            f"array(IF({is_a_rarer}, item_a, item_b)) AS stem",
            f"IF({is_a_rarer}, item_b, item_a) AS item",
        )
        occurrences = lookup_join(cooccurrences, prefixes, _PAIR_COLUMNS, "inner")
        with working_tables(pairs.sparkSession, "growing_sets") as write_table:
            while True:
                candidates = write_table(_generate_candidate_itemsets(occurrences))
                counts = candidates.groupBy("stem", "item").count()
                frequent = write_scratch_table(
                    counts.filter(F.col("count") >= min_count), "sets"
                )
                if frequent.isEmpty():
                    return itemsets
                itemsets = itemsets.union(
                    frequent.select(
                        F.sort_array(F.array_append("stem", F.col("item"))), "count"
                    )
                )
                occurrences = lookup_join(
                    candidates, frequent, ["stem", "item"], "left_semi"
                )

    def _frequent(self, cooccurrences: DataFrame, min_count: int) -> DataFrame:
        pairs = (
            cooccurrences.groupBy(*_PAIR_COLUMNS)
            .count()
            .filter(F.col("count") >= min_count)
        )
        return self._look_up_both(pairs, self.item_counts)

    def _shared_baskets(self, min_count: int) -> DataFrame:
        """Return co-occurrences as ``basket``, ``item_a`` and ``item_b``. Infrequent pairs may be incomplete."""
        frequent_items = self.item_counts.filter(F.col("count") >= min_count)
        entries = lookup_join(
            self.entries, frequent_items, ["item"], "left_semi", hot_keys=self.hot_items
        )
        if self.largest <= self.tile_size:
            return _generate_pairs(entries, entries, ["basket"])

        large_sizes = measured(self.sizes.filter(F.col("size") > self.tile_size))
        hot_baskets = HotKeys.of(self.entries, "basket")
        small_df = lookup_join(
            entries, large_sizes, ["basket"], "left_anti", hot_keys=hot_baskets
        )
        large_df = materialise(
            lookup_join(entries, large_sizes, ["basket"], "inner", hot_keys=hot_baskets)
        )
        excluded_df = get_top_n_per_key(
            large_df,
            ["item"],
            [F.desc("size"), "basket"],
            min(min_count - 1, _MAX_EXCLUDED_ITEMS),
            "rank",
        )
        remaining_df = large_df.join(excluded_df, ["basket", "item"], "left_anti")
        candidates = _generate_pairs(small_df, small_df, ["basket"]).union(
            self._pairs_by_tile(remaining_df)
        )
        return candidates.union(
            self._in_withheld_baskets(candidates, excluded_df, large_df, min_count)
        )

    def _pairs_by_tile(self, entries: DataFrame) -> DataFrame:
        """Split large baskets into tiles and generate the item pairs for each pair of tiles in parallel."""
        num_tiles = F.ceil(F.col("size") / self.tile_size)
        item_tile = F.pmod(F.xxhash64("item"), num_tiles)
        all_tiles = F.explode(F.sequence(F.lit(0), num_tiles - 1))
        left_df = entries.withColumn("tile_a", item_tile).withColumn(
            "tile_b", all_tiles
        )
        right_df = entries.withColumn("tile_b", item_tile).withColumn(
            "tile_a", all_tiles
        )
        return _generate_pairs(left_df, right_df, ["basket", "tile_a", "tile_b"])

    def _in_withheld_baskets(
        self,
        candidates: DataFrame,
        excluded_df: DataFrame,
        large_df: DataFrame,
        min_count: int,
    ) -> DataFrame:
        """Return co-occurrences in the excluded baskets for candidate pairs that can still reach ``min_count``."""
        baskets_by_item = measured(
            excluded_df.groupBy("item").agg(F.collect_list("basket").alias("baskets"))
        )
        excluded_baskets = F.expr(
            "array_union(coalesce(baskets_a, array()), coalesce(baskets_b, array()))"
        )
        probes = (
            self._look_up_both(
                candidates.groupBy(*_PAIR_COLUMNS).count(), baskets_by_item
            )
            .filter(F.col("count") + F.size(excluded_baskets) >= min_count)
            .select(F.explode(excluded_baskets).alias("basket"), *_PAIR_COLUMNS)
        )
        for item_col in _PAIR_COLUMNS:
            members = large_df.withColumnRenamed("item", item_col)
            probes = lookup_join(
                probes,
                members,
                ["basket", item_col],
                "left_semi",
                hot_keys=self.hot_items.named(item_col),
            )
        return probes.select("basket", *_PAIR_COLUMNS)

    def _look_up_both(self, pairs: DataFrame, item_lookup: DataFrame) -> DataFrame:
        """Join ``item_lookup`` on both items of each pair, suffixing its columns with ``_a`` and ``_b``."""
        for side in "ab":
            lookup_df = item_lookup.toDF(
                *(f"{name}_{side}" for name in item_lookup.columns)
            )
            pairs = lookup_join(
                pairs,
                lookup_df,
                [f"item_{side}"],
                hot_keys=self.hot_items.named(f"item_{side}"),
            )
        return pairs


def _generate_candidate_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate candidates by merging each two frequent itemsets that share a prefix (``stem``) in a ``basket``."""
    suffixes = occurrences.groupBy("basket", "stem").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    return suffixes.select(
        "*", F.posexplode("items").alias("place", "next")
    ).selectExpr(
        "basket",
        "array_append(stem, next) AS stem",
        "explode(slice(items, place + 2, size(items))) AS item",
    )


def _generate_pairs(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Generate item pairs per join key. Each key is expected to have at most about one tile of items."""
    left = repartition_by_keys(left_df, *join_keys).selectExpr(
        *join_keys, "item AS item_a"
    )
    right = repartition_by_keys(right_df, *join_keys).selectExpr(
        *join_keys, "item AS item_b"
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .filter("item_a < item_b")
        .select("basket", *_PAIR_COLUMNS)
    )
