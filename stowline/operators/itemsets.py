"""Exact frequent itemset mining up to a maximum itemset size.

MLlib's FP-growth has no size limit, so a few similar large baskets make it enumerate an
exponential number of itemsets. It also requires each basket as a single array, whereas this
module keeps large baskets as one row per item.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowline.functions.columns import null_as_zero
from stowline.operators.groups import split_by_group_size
from stowline.operators.joins import fan_out_join, skew_join, union_by_name
from stowline.sources.scratch import materialize

SMALL_BASKET = 32
TILE_SIDE = 128
PAIR_COLUMNS = ("low", "high")


def find_frequent_itemsets(
    members: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return all itemsets of 2 to ``max_size`` items found in at least ``min_support`` baskets.

    ``members`` must have non-null ``basket`` and ``item`` columns; duplicate rows are ignored.
    The result contains each itemset as the sorted array ``items``, with its exact ``support``.

    An itemset is frequent only if both subsets formed by dropping one of its last two items are
    frequent, and it occurs in the baskets that contain both. Each size therefore reduces to a
    search for frequent pairs within the baskets that share an itemset prefix.
    """
    if min_support < 1 or max_size < 2:
        raise ValueError("min_support must be at least 1 and max_size at least 2")
    members = members.select("basket", "item", F.lit(1).alias("support"))
    prefix_cols: list[str] = []
    itemset_dfs = []
    for size in range(2, max_size + 1):
        frequent_pairs, occurrences = _find_frequent_pairs(
            members, prefix_cols, min_support
        )
        itemset_dfs.append(
            frequent_pairs.select(
                F.array(*prefix_cols, *PAIR_COLUMNS).alias("items"), "support"
            )
        )
        if size < max_size:
            occurrences = skew_join(
                occurrences, frequent_pairs, [*PAIR_COLUMNS, *prefix_cols], "left_semi"
            )
            prefix_cols = [*prefix_cols, f"item_{size - 1}"]
            members = materialize(
                occurrences.withColumnsRenamed({"low": prefix_cols[-1], "high": "item"})
            )
    return union_by_name(itemset_dfs)


def _find_frequent_pairs(
    members: DataFrame, prefix_cols: list[str], min_support: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent pairs per itemset prefix, and occurrence rows covering all their baskets.

    Items that are infrequent within their itemset prefix are pruned before pairs are generated.

    Large baskets use prefix filtering from set similarity joins (Chaudhuri, Ganti and
    Kaushik, 2006): two items that share t baskets still share one after each item's t - 1 largest
    baskets are excluded. The largest baskets therefore generate no candidate pairs, and are only
    probed for the candidates generated from smaller baskets.
    """
    basket = ["basket", *prefix_cols]
    is_frequent = F.col("support") >= min_support
    item_support = members.groupBy("item", *prefix_cols).agg(
        F.sum("support").alias("support")
    )
    frequent_items = item_support.filter(is_frequent)
    members = materialize(
        skew_join(members, frequent_items, ["item", *prefix_cols], "left_semi")
    )
    small_baskets, large_baskets = split_by_group_size(members, basket, SMALL_BASKET)
    occurrences = _generate_small_basket_pairs(small_baskets, prefix_cols)
    if large_baskets is None:
        return (
            materialize(
                _sum_pair_support(occurrences, prefix_cols).filter(is_frequent)
            ),
            occurrences,
        )

    large_baskets = materialize(
        _deduplicate_baskets(large_baskets.distinct(), prefix_cols)
    )
    size_window = Window.partitionBy("item", *prefix_cols).orderBy(
        F.desc("group_size"), "basket"
    )
    ranked = large_baskets.withColumn("place", F.row_number().over(size_window))
    is_excluded = (F.sum("support").over(size_window) < min_support).alias("aside")
    largest_baskets = ranked.filter(F.col("place") < min_support)
    largest_baskets = materialize(
        largest_baskets.select(*basket, "item", "support", is_excluded)
    )
    filtered_members = large_baskets.join(
        largest_baskets.filter("aside"), [*basket, "item"], "left_anti"
    )
    occurrences = occurrences.unionByName(_tiled_pairs(filtered_members, basket))

    candidates = _with_uncounted_baskets(
        _sum_pair_support(occurrences, prefix_cols), largest_baskets, prefix_cols
    )
    uncounted_support = F.aggregate(
        "unseen.support", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    support_upper_bound = F.col("support") + null_as_zero(uncounted_support)
    candidates = materialize(candidates.filter(support_upper_bound >= min_support))
    confirmed = _probe(candidates, large_baskets, prefix_cols)
    frequent_pairs = _sum_pair_support(
        union_by_name([candidates, confirmed]), prefix_cols
    ).filter(is_frequent)
    return materialize(frequent_pairs), occurrences.unionByName(confirmed)


def _sum_pair_support(occurrences: DataFrame, prefix_cols: list[str]) -> DataFrame:
    return occurrences.groupBy(*prefix_cols, *PAIR_COLUMNS).agg(
        F.sum("support").alias("support")
    )


def _generate_small_basket_pairs(
    members: DataFrame, prefix_cols: list[str]
) -> DataFrame:
    """Generate item pairs for small baskets.

    Identical baskets, such as a popular kit, are expanded once with their combined ``support``.
    """
    baskets = materialize(
        members.groupBy("basket", *prefix_cols, "support")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
        .filter(F.size("items") > 1)
        .groupBy(*prefix_cols, "items")
        .agg(F.min("basket").alias("basket"), F.sum("support").alias("support"))
    )
    low_items = baskets.select("*", F.posexplode("items").alias("index", "low"))
    high_items = F.slice("items", F.col("index") + 2, SMALL_BASKET)
    return low_items.select(
        "basket", *prefix_cols, "low", F.explode(high_items).alias("high"), "support"
    )


def _deduplicate_baskets(members: DataFrame, prefix_cols: list[str]) -> DataFrame:
    """Deduplicate baskets by a 128-bit digest of their items, summing their support."""
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "item")).alias(salt) for salt in "ab")
    )
    unique_baskets = (
        members.groupBy("basket", *prefix_cols, "support")
        .agg(digest.alias("digest"))
        .groupBy(*prefix_cols, "digest")
        .agg(F.min("basket").alias("basket"), F.sum("support").alias("support"))
    )
    return skew_join(
        members.drop("support"), unique_baskets.drop("digest"), ["basket", *prefix_cols]
    )


def _tiled_pairs(members: DataFrame, basket: list[str]) -> DataFrame:
    """Generate item pairs for large baskets, distributing the self-join in bounded-size tiles."""
    strip_counts = members.groupBy(*basket).agg(
        F.ceil(F.count("*") / TILE_SIDE).alias("strips")
    )
    members = skew_join(members, strip_counts, basket)
    num_strips = F.col("strips")
    item_strip = F.pmod(F.xxhash64("item"), num_strips)
    all_strips = F.explode(F.sequence(F.lit(0), num_strips - 1))
    tile_keys = [*basket, "row", "column"]
    low_items = members.select(*basket, item_strip, all_strips, "item", "support")
    low_items = low_items.toDF(*tile_keys, "low", "support")
    high_items = members.select(*basket, all_strips, item_strip, "item").toDF(
        *tile_keys, "high"
    )
    pairs = fan_out_join(low_items, high_items, tile_keys).filter(
        F.col("low") < F.col("high")
    )
    return pairs.select(*basket, *PAIR_COLUMNS, "support")


def _with_uncounted_baskets(
    pairs: DataFrame, largest_baskets: DataFrame, prefix_cols: list[str]
) -> DataFrame:
    """Add an ``unseen`` column listing the baskets that prefix filtering excluded for either item.

    The column is null unless both items occur in large baskets.
    """
    excluded_baskets = F.collect_list(
        F.when(F.col("aside"), F.struct("basket", "support"))
    ).alias("aside")
    excluded_by_item = largest_baskets.groupBy("item", *prefix_cols).agg(
        excluded_baskets
    )
    for side in PAIR_COLUMNS:
        renamed = excluded_by_item.withColumnsRenamed(
            {"item": side, "aside": f"{side}_aside"}
        )
        pairs = skew_join(pairs, renamed, [side, *prefix_cols], "left")
    uncounted_baskets = F.array_union("low_aside", "high_aside").alias("unseen")
    return pairs.select(*prefix_cols, *PAIR_COLUMNS, "support", uncounted_baskets)


def _probe(
    candidates: DataFrame, members: DataFrame, prefix_cols: list[str]
) -> DataFrame:
    """For each candidate pair, return the uncounted baskets that contain both items."""
    probes = candidates.select(F.inline("unseen"), *prefix_cols, *PAIR_COLUMNS)
    for side in PAIR_COLUMNS:
        side_members = members.withColumnRenamed("item", side)
        probes = skew_join(
            probes, side_members, [side, "basket", *prefix_cols], "left_semi"
        )
    return probes
