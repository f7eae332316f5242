"""Exact mining of frequent pairs and frequent itemsets of any size.

The input is ``basket_items``, distinct rows of ``basket`` and ``item``. It is read several times,
so it should be materialized. A basket may contain most of the items, so the longest baskets are
not expanded into pairs; they are only checked for candidate pairs that can still be frequent.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import union_all
from starmart.operators.joins import lookup_join, null_safe_anti_join
from starmart.operators.ranking import top_n_per_group, with_row_number
from starmart.storage.scratch import materialize

# Baskets up to this size are expanded directly, giving at most half this many pairs per item.
MAX_SHORT_BASKET_SIZE = 256
# Approximate number of pairs that one task can aggregate in memory.
_PAIRS_PER_TASK = 1_000_000
_MEMBERSHIP_COLUMNS = ["basket", "item"]


def find_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return each ``item`` found in at least ``min_support`` baskets, with its basket count."""
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("n_baskets"))
    return item_counts.filter(F.col("n_baskets") >= min_support)


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    max_short_size: int = MAX_SHORT_BASKET_SIZE,
) -> DataFrame:
    """Return the pairs ``a`` < ``b`` found in at least ``min_support`` baskets, with their counts.

    Items are indexed by ascending frequency. Each item is shuffled with an array of the more
    frequent items in its basket, so pairs are exploded only in the task that counts them, and the
    most frequent items have the shortest arrays.
    """
    item_index = with_row_number(
        find_frequent_items(basket_items, min_support), ["n_baskets", "item"]
    )
    indexed = lookup_join(basket_items, item_index, ["item"]).selectExpr(
        "basket", "position AS item"
    )
    pairs = _count_indexed_pairs(materialize(indexed), min_support, max_short_size)
    for side in ("a", "b"):
        items = item_index.select(F.col("position").alias(side), "item")
        pairs = (
            lookup_join(pairs, items, [side])
            .withColumn(side, F.col("item"))
            .drop("item")
        )
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n_baskets"
    )


def _count_indexed_pairs(
    basket_items: DataFrame, min_support: int, max_short_size: int
) -> DataFrame:
    """Count the frequent pairs of ``_generate_pair_occurrences`` without listing their baskets."""
    sizes = materialize(_compute_basket_sizes(basket_items))
    is_long = F.col("size") > max_short_size
    estimated_pairs = F.col("size") * F.least("size", F.lit(max_short_size)) / 2
    n_long, n_pairs = sizes.agg(F.count_if(is_long), F.sum(estimated_pairs)).first()
    parallelism = basket_items.sparkSession.sparkContext.defaultParallelism
    short_items = basket_items
    if n_long:
        long_baskets = materialize(sizes.filter(is_long))
        short_items = null_safe_anti_join(basket_items, long_baskets, ["basket"])
    short_pairs = (
        _with_later_items(short_items)
        .filter(F.size("later") > 0)
        .repartition(max(parallelism, math.ceil((n_pairs or 0) / _PAIRS_PER_TASK)), "a")
        .select("a", F.explode("later").alias("b"))
    )
    if not n_long:
        return _count_pairs(short_pairs, min_support)

    # A pair's support can exceed its short-basket count only if both items occur in long baskets.
    long_items, pruned, retained = _thin_out(basket_items, long_baskets, min_support)
    distinct_long_items = materialize(long_items.select("item").distinct())
    infrequent_pairs = _count_pairs(short_pairs, 1).filter(
        F.col("n_baskets") < min_support
    )
    for side in ("a", "b"):
        infrequent_pairs = infrequent_pairs.join(
            distinct_long_items.toDF(side), side, "left_semi"
        )
    tiled_pairs = _generate_tiled_pairs(retained, max_short_size)
    pairs = materialize(
        _sum_pair_counts(
            _count_pairs(short_pairs, min_support),
            infrequent_pairs,
            _to_unit_counts(tiled_pairs),
        )
    )
    recovered = _recover_pruned_occurrences(pairs, long_items, pruned, min_support)
    return _sum_pair_counts(pairs, _to_unit_counts(recovered)).filter(
        F.col("n_baskets") >= min_support
    )


def _to_unit_counts(occurrences: DataFrame) -> DataFrame:
    return occurrences.select("a", "b", F.lit(1).alias("n_baskets"))


def _sum_pair_counts(*counts: DataFrame) -> DataFrame:
    return (
        union_all(counts).groupBy("a", "b").agg(F.sum("n_baskets").alias("n_baskets"))
    )


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_short_size: int = MAX_SHORT_BASKET_SIZE,
) -> DataFrame:
    """Return each sorted array of two or more ``items`` found in at least ``min_support`` baskets.

    Itemsets grow by one item per pass, always by a more frequent item, so the most frequent items
    start no branch of their own. A branch consists of a frequent ``prefix``, its frequent
    extensions within a basket (``options``), and the number of baskets that share both values.
    """
    keyed_by_support = lookup_join(
        basket_items, find_frequent_items(basket_items, min_support), ["item"]
    ).select("basket", F.struct("n_baskets", "item").alias("item"))
    occurrences = materialize(
        _generate_pair_occurrences(keyed_by_support, min_support, max_short_size)
    )
    pairs = materialize(_count_pairs(occurrences, min_support))
    itemsets = [pairs.select(F.array("a", "b").alias("items"), "n_baskets")]
    branches = (
        lookup_join(occurrences, pairs, ["a", "b"], "left_semi")
        .groupBy("basket", F.array("a").alias("prefix"))
        .agg(F.sort_array(F.collect_list("b")).alias("options"))
        .withColumn("weight", F.lit(1))
    )
    while True:
        extended = materialize(_extend_prefixes(branches))
        level_itemsets = materialize(
            extended.select("prefix", F.explode("options").alias("option"), "weight")
            .groupBy("prefix", "option")
            .agg(F.sum("weight").alias("n_baskets"))
            .filter(F.col("n_baskets") >= min_support)
        )
        if level_itemsets.isEmpty():
            break
        items = F.array_append("prefix", F.col("option"))
        itemsets.append(level_itemsets.select(items.alias("items"), "n_baskets"))
        frequent_extensions = level_itemsets.groupBy("prefix").agg(
            F.collect_list("option").alias("viable")
        )
        branches = lookup_join(extended, frequent_extensions, ["prefix"]).withColumn(
            "options", F.array_intersect("options", "viable")
        )
    return union_all(itemsets).select(
        F.sort_array(F.col("items.item")).alias("items"), "n_baskets"
    )


def _extend_prefixes(branches: DataFrame) -> DataFrame:
    """Append each option to the prefix in turn, keeping the options that follow it."""
    return (
        branches.select("*", F.posexplode("options").alias("place", "option"))
        .filter(F.col("place") < F.size("options") - 1)
        .groupBy(
            F.array_append("prefix", F.col("option")).alias("prefix"),
            _slice_after("options", F.col("place")).alias("options"),
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _slice_after(array_column: str, index: Column) -> Column:
    return F.slice(array_column, index + 2, F.size(array_column))


def _count_pairs(occurrences: DataFrame, min_support: int) -> DataFrame:
    pair_counts = occurrences.groupBy("a", "b").agg(F.count("*").alias("n_baskets"))
    return pair_counts.filter(F.col("n_baskets") >= min_support)


def _compute_basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(F.count("*").alias("size"))


def _generate_pair_occurrences(
    basket_items: DataFrame, min_support: int, max_short_size: int
) -> DataFrame:
    """Return ``basket``, ``a`` < ``b`` rows for all occurrences of frequent pairs, and some others.

    Each item is pruned from the ``min_support`` - 1 longest of its long baskets. A frequent pair
    still co-occurs in the shortest basket that contains it (prefix filtering), and is then looked
    up in the few baskets from which either of its items was pruned.
    """
    long_baskets = materialize(
        _compute_basket_sizes(basket_items).filter(F.col("size") > max_short_size)
    )
    if long_baskets.isEmpty():
        return _generate_short_basket_pairs(basket_items)
    long_items, pruned, retained = _thin_out(basket_items, long_baskets, min_support)
    short_items = null_safe_anti_join(basket_items, long_baskets, ["basket"])
    occurrences = materialize(
        _generate_short_basket_pairs(short_items).union(
            _generate_tiled_pairs(retained, max_short_size)
        )
    )
    return occurrences.unionByName(
        _recover_pruned_occurrences(
            _count_pairs(occurrences, 1), long_items, pruned, min_support
        )
    )


def _thin_out(
    basket_items: DataFrame, long_baskets: DataFrame, min_support: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prefix-filter long baskets and return all their rows, the pruned rows and the rest."""
    long_items = materialize(lookup_join(basket_items, long_baskets, ["basket"]))
    pruned = top_n_per_group(
        long_items, ["item"], [F.desc("size"), "basket"], min_support - 1
    )
    retained = materialize(
        null_safe_anti_join(long_items, pruned, _MEMBERSHIP_COLUMNS).select(
            *_MEMBERSHIP_COLUMNS
        )
    )
    return long_items, pruned, retained


def _recover_pruned_occurrences(
    pairs: DataFrame, long_items: DataFrame, pruned: DataFrame, min_support: int
) -> DataFrame:
    """Return the occurrences lost to pruning, for counted ``pairs`` that can still be frequent."""
    pruned_baskets = pruned.groupBy("item").agg(F.collect_list("basket"))
    for side in ("a", "b"):
        pairs = lookup_join(pairs, pruned_baskets.toDF(side, f"without_{side}"), [side])
    unchecked_baskets = F.array_union("without_a", "without_b")
    item_to_check = F.when(F.array_contains("without_a", F.col("basket")), F.col("b"))
    candidates = (
        pairs.filter(F.col("n_baskets") + F.size(unchecked_baskets) >= min_support)
        .withColumn("basket", F.explode(unchecked_baskets))
        .select("basket", "a", "b", item_to_check.otherwise(F.col("a")).alias("item"))
    )
    return lookup_join(candidates, long_items, _MEMBERSHIP_COLUMNS, "left_semi").drop(
        "item"
    )


def _with_later_items(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("*", F.posexplode("items").alias("place", "a"))
        .select("basket", "a", _slice_after("items", F.col("place")).alias("later"))
    )


def _generate_short_basket_pairs(basket_items: DataFrame) -> DataFrame:
    return _with_later_items(basket_items).select(
        "basket", "a", F.explode("later").alias("b")
    )


def _generate_tiled_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Pair items in baskets of any size using hash buckets, with one join key per bucket pair."""
    n_buckets = F.ceil(F.col("size") / tile_size)
    bucketed = lookup_join(
        basket_items, _compute_basket_sizes(basket_items), ["basket"]
    ).select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), n_buckets).alias("own_part"),
        F.explode(F.sequence(F.lit(0), n_buckets - 1)).alias("other_part"),
    )
    left = bucketed.toDF("basket", "a", "part_of_a", "part_of_b")
    right = bucketed.toDF("basket", "b", "part_of_b", "part_of_a")
    tiles = left.join(right, ["basket", "part_of_a", "part_of_b"])
    return tiles.filter(F.col("a") < F.col("b")).select("basket", "a", "b")
