"""Exact frequent itemset counts for baskets of any size.

Items below the minimum support are pruned first. An ordinary basket is then one short array with
few pairs. A large basket stays one row per item and is not exploded into all its pairs. The prefix
filter of set-similarity joins (Chaudhuri, Ganti and Kaushik, 2006) finds the candidate pairs that
can still reach the minimum support, and only those are looked up in large baskets. Longer itemsets
are built by extending frequent ones, level by level (Zaki, 2000).
"""

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    greatest,
    least,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.operators.ranking import top_within
from tallyhouse.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    tiled_join,
)
from tallyhouse.sources.scratch import release, materialise

MAX_ARRAY_ITEMS = 200


class Baskets:
    """The distinct non-null values of ``item_col`` for each value of ``basket_col`` in ``df``.

    ``max_array_items`` is the size above which a basket is large. It affects performance only.
    """

    def __init__(
        self,
        df: DataFrame,
        basket_col: str,
        item_col: str,
        max_array_items: int = MAX_ARRAY_ITEMS,
    ):
        self._rows = df.select(
            col(basket_col).alias("basket"), col(item_col).alias("item")
        ).dropna()
        self._max_array_items = max_array_items

    @cached_property
    def _large_sizes(self) -> DataFrame:
        sizes = self._rows.groupBy("basket").agg(F.count("*").alias("size"))
        return materialise(
            sizes.filter(col("size") > self._max_array_items), "large-baskets"
        )

    @cached_property
    def _has_large(self) -> bool:
        return not self._large_sizes.isEmpty()

    @cached_property
    def _ordinary(self) -> DataFrame:
        """One row per ordinary ``basket``, with its sorted ``items``."""
        df = self._rows
        if self._has_large:
            df = lookup_join(df, self._large_sizes, "basket", "left_anti")
        items = sort_array(collect_set("item")).alias("items")
        return materialise(df.groupBy("basket").agg(items), "baskets")

    @cached_property
    def _large(self) -> DataFrame:
        """One row per large ``basket`` and ``item``, with the basket's ``size`` in input rows."""
        return materialise(
            lookup_join(self._rows, self._large_sizes, "basket").distinct(),
            "large-members",
        )

    def count(self) -> int:
        """Return the number of non-empty baskets."""
        return self._ordinary.count() + (
            self._large_sizes.count() if self._has_large else 0
        )

    def item_counts(self) -> DataFrame:
        """Return each ``item`` with the number of ``baskets`` that contain it."""
        items = self._ordinary.select(explode("items").alias("item"))
        if self._has_large:
            items = items.union(self._large.select("item"))
        return items.groupBy("item").agg(F.count("*").alias("baskets"))

    def pair_counts(self, min_baskets: int) -> DataFrame:
        """Return each pair ``a`` < ``b`` with its ``baskets`` count, if at least ``min_baskets``."""
        return self._without_rare_items(min_baskets)._count_pairs(min_baskets)

    def frequent_sets(self, min_baskets: int, max_size: int) -> DataFrame:
        """Return sets of 2 to ``max_size`` sorted ``items`` in at least ``min_baskets`` baskets."""
        if max_size < 2:
            raise ValueError("max_size must be at least 2")
        pruned = self._without_rare_items(min_baskets)
        pairs = materialise(pruned._count_pairs(min_baskets), "frequent-pairs")
        levels = [pairs.select(array("a", "b").alias("items"), "baskets")]
        paired_items = pairs.select(explode(array("a", "b")).alias("item")).distinct()
        occurrences = pruned._with_only(paired_items)._pair_occurrences(pairs)
        superseded = []
        for _ in range(3, max_size + 1):
            occurrences = materialise(occurrences, "occurrences")
            candidates = materialise(_extend_itemsets(occurrences, pairs), "grown-sets")
            release(occurrences, *superseded)
            superseded = [candidates]
            counts = candidates.groupBy("stem", "tip").agg(
                F.count("*").alias("baskets")
            )
            frequent = materialise(
                counts.filter(col("baskets") >= min_baskets), "frequent-sets"
            )
            items = sort_array(array_append("stem", col("tip.item")))
            levels.append(frequent.select(items.alias("items"), "baskets"))
            occurrences = lookup_join(
                candidates, frequent, ["stem", "tip"], "left_semi"
            )
        release(*superseded)
        return reduce(DataFrame.union, levels)

    def _without_rare_items(self, min_baskets: int) -> "Baskets":
        """Drop items with fewer than ``min_baskets`` rows, which cannot be in a frequent pair."""
        if min_baskets < 1:
            raise ValueError("min_baskets must be at least 1")
        counts = self._rows.groupBy("item").count()
        return self._with_only(
            counts.filter(col("count") >= min_baskets).select("item")
        )

    def _with_only(self, items: DataFrame) -> "Baskets":
        filtered = lookup_join(
            self._rows, materialise(items, "items"), "item", "left_semi"
        )
        return Baskets(
            materialise(filtered, "basket-rows"),
            "basket",
            "item",
            self._max_array_items,
        )

    def _count_pairs(self, min_baskets: int) -> DataFrame:
        ordinary_pairs = _pairs_in(self._ordinary, "items").select("a", "b")
        if not self._has_large:
            return _tally(ordinary_pairs).filter(col("baskets") >= min_baskets)

        # Prefix filter: each item's min_baskets - 1 largest baskets form its suffix. The smallest
        # basket that a frequent pair shares is in neither suffix, so the pair is still a candidate.
        by_size = [desc("size"), desc("basket")]
        suffixes = materialise(
            top_within(self._large, ["item"], by_size, min_baskets - 1), "set-aside"
        )
        prefixes = materialise(
            self._large.join(suffixes, ["basket", "item"], "left_anti"), "not-set-aside"
        )
        candidates = materialise(
            _tally(ordinary_pairs.union(self._pairs_by_tile(prefixes))),
            "candidate-pairs",
        )
        return (
            candidates.union(_tally(self._found_aside(candidates, suffixes)))
            .groupBy("a", "b")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(col("baskets") >= min_baskets)
        )

    def _pairs_by_tile(self, basket_items: DataFrame) -> DataFrame:
        """Generate pairs from prefix-filtered large baskets, two small tiles at a time."""
        num_tiles = ceil(F.count("*") / self._max_array_items).alias("tiles")
        tiled = (
            lookup_join(
                basket_items, basket_items.groupBy("basket").agg(num_tiles), "basket"
            )
            .groupBy(
                "basket", "tiles", pmod(xxhash64("item"), col("tiles")).alias("tile")
            )
            .agg(sort_array(collect_list("item")).alias("items"))
        )
        later_tile = explode(sequence(col("tile") + 1, col("tiles") - 1))
        replicated_tiles = tiled.filter("tile < tiles - 1").select(
            "basket", later_tile.alias("tile"), col("items").alias("visitors")
        )
        cross_tile_pairs = (
            replicated_tiles.repartition("basket", "tile")
            .join(tiled, ["basket", "tile"])
            .select("visitors", explode("items").alias("x"))
            .select("x", explode("visitors").alias("y"))
            .select(least("x", "y").alias("a"), greatest("x", "y").alias("b"))
        )
        return _pairs_in(tiled, "items").select("a", "b").union(cross_tile_pairs)

    def _found_aside(self, candidates: DataFrame, suffixes: DataFrame) -> DataFrame:
        """Return a row per occurrence of a candidate pair in either item's suffix baskets."""
        baskets_by_item = suffixes.groupBy("item").agg(collect_list("basket"))
        pairs = candidates.select("a", "b")
        for side in ("a", "b"):
            pairs = lookup_join(
                pairs,
                baskets_by_item.toDF(side, f"aside_{side}"),
                side,
                "left",
                candidates,
            )
        suffix_a, suffix_b = (
            coalesce(name, array()) for name in ("aside_a", "aside_b")
        )
        other_item = when(array_contains(suffix_a, col("basket")), col("b")).otherwise(
            col("a")
        )
        probes = pairs.withColumn(
            "basket", explode(array_union(suffix_a, suffix_b))
        ).select("a", "b", "basket", other_item.alias("item"))
        return lookup_join(
            materialise(probes, "questions"),
            self._large,
            ["basket", "item"],
            "left_semi",
        )

    def _pair_occurrences(self, pairs: DataFrame) -> DataFrame:
        """Return each occurrence of a frequent pair, as ``basket``, ``stem`` and ``tip``."""
        oriented = materialise(_orient(pairs), "oriented-pairs")
        hot_keys = find_hot_keys(pairs, "a", "b", rows_each="baskets")
        occurrences = salted_join(
            _pairs_in(self._ordinary, "items"), oriented, hot_keys
        )
        occurrences = occurrences.select("basket", "root", "tip")
        if self._has_large:
            roots = self._large.select("basket", col("item").alias("root"))
            probes = tiled_join(roots, oriented.select("root", "tip"), ["root"])
            probes = materialise(probes.withColumn("item", col("tip.item")), "wanted")
            matched = lookup_join(probes, self._large, ["basket", "item"], "left_semi")
            occurrences = occurrences.unionByName(matched.drop("item"))
        return occurrences.select("basket", array("root").alias("stem"), "tip")


def _pairs_in(table: DataFrame, array_col: str) -> DataFrame:
    """Explode a bounded array into pairs of each element ``a`` and each later element ``b``."""
    later_items = F.slice(array_col, col("_at") + 2, size(array_col))
    return (
        table.select("*", posexplode(array_col).alias("_at", "a"))
        .withColumn("b", explode(later_items))
        .drop("_at", array_col)
    )


def _tally(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.count("*").alias("baskets"))


def _orient(pairs: DataFrame) -> DataFrame:
    """Orient each pair by degree, from ``root`` to ``tip``, the item in more frequent pairs.

    Among m pairs no root then has more than sqrt(2m) tips, and a very popular item has almost none.
    """
    degrees = (
        pairs.select(explode(array("a", "b")).alias("item")).groupBy("item").count()
    )
    ranks = degrees.select("item", struct("count", "item"))
    ranked_pairs = pairs.select("a", "b")
    for side in ("a", "b"):
        ranked_pairs = lookup_join(
            ranked_pairs, ranks.toDF(side, f"rank_{side}"), side, keys_from=pairs
        )
    root = least("rank_a", "rank_b")["item"]
    return ranked_pairs.select(
        "a", "b", root.alias("root"), greatest("rank_a", "rank_b").alias("tip")
    )


def _extend_itemsets(occurrences: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join a basket's itemsets on their prefix (``stem``) where the tips form a frequent pair."""
    extensions = occurrences.withColumnRenamed("tip", "next")
    pair_cols = {
        "a": least("tip.item", "next.item"),
        "b": greatest("tip.item", "next.item"),
    }
    joined = tiled_join(occurrences, extensions, ["basket", "stem"]).filter(
        "tip < next"
    )
    hot_keys = find_hot_keys(pairs, "a", "b", rows_each="baskets")
    candidates = salted_join(
        joined.withColumns(pair_cols), pairs, hot_keys, "left_semi"
    )
    prefix = array_append("stem", col("tip.item"))
    return candidates.select("basket", prefix.alias("stem"), col("next").alias("tip"))
