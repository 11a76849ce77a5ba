"""Exact item co-occurrence counts for baskets of any size.

Both operators take `basket_items`: a materialized table of distinct, non-null (basket, item) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.shapes import stack
from ordermill.operators.skew import HotKeys, explode_part_indices, salted_join
from ordermill.scratch import materialize, materialize_with_metrics

# Baskets up to this size are paired without prefix filtering, producing at most 496 pairs each.
MAX_SMALL_BASKET_SIZE = 32

# Larger baskets are self-joined in tiles of this many items per side, distributed across tasks.
ITEMS_PER_TILE = 256
MAX_TILES_PER_SIDE = 128


def find_cooccurring_pairs(basket_items: DataFrame) -> DataFrame:
    """Find item pairs that share at least two baskets. The input must also have `basket_size`.

    Returns item_a < item_b, the `shared` basket count, and per-item counts baskets_a and baskets_b.

    Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) limits the pairs from large baskets. Two
    items that share two baskets still share one after each item's largest basket is excluded. So
    the largest basket generates no pairs, the next only pairs items that are in both, and so on.
    The excluded baskets (`aside`) are added back with one lookup per candidate pair.
    """
    is_large = F.col("basket_size") > MAX_SMALL_BASKET_SIZE
    item_stats = materialize(
        basket_items.groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.max(F.when(is_large, F.struct("basket_size", "basket"))).alias("aside"),
        )
        .filter(F.col("baskets") >= 2)
    )
    prefix_df = salted_join(
        basket_items,
        item_stats,
        "item",
        "inner",
        HotKeys(basket_items, "item").by("basket"),
    )
    prefix_df = prefix_df.filter(~F.col("aside.basket").eqNullSafe(F.col("basket")))
    candidates = materialize(
        _generate_tiled_pairs(
            prefix_df.withColumn("has_aside", F.col("aside").isNotNull())
        )
        .groupBy("item_a", "item_b", "both_aside")
        .agg(F.count("*").alias("shared"))
        .filter((F.col("shared") >= 2) | F.col("both_aside"))
    )

    pairs = candidates
    for side, other_side in ("ab", "ba"):
        side_stats = item_stats.toDF(*[f"{name}_{side}" for name in item_stats.columns])
        salt_spec = HotKeys(candidates, f"item_{side}").by(f"item_{other_side}")
        pairs = salted_join(pairs, side_stats, f"item_{side}", "inner", salt_spec)

    # Of the two excluded baskets, only the smaller can contain both items.
    a_is_smaller = F.col("aside_a") <= F.col("aside_b")
    lookup_key = F.struct(
        F.least("aside_a", "aside_b")["basket"].alias("basket"),
        F.when(a_is_smaller, F.col("item_b")).otherwise(F.col("item_a")).alias("item"),
    )
    lookup_df = basket_items.filter(is_large).select(
        F.struct("basket", "item").alias("found")
    )
    verified_pairs = (
        pairs.filter("both_aside")
        .join(lookup_df, lookup_key == F.col("found"), "left")
        .withColumn("shared", F.col("shared") + F.col("found").isNotNull().cast("int"))
        .filter(F.col("shared") >= 2)
    )
    return stack([pairs.filter(~F.col("both_aside")), verified_pairs]).select(
        "item_a", "item_b", "shared", "baskets_a", "baskets_b"
    )


def _generate_tiled_pairs(basket_items: DataFrame) -> DataFrame:
    tiles_per_side = F.least(
        F.ceil(F.col("basket_size") / ITEMS_PER_TILE), F.lit(MAX_TILES_PER_SIDE)
    ).cast("int")

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return basket_items.select(
            "basket",
            F.pmod(F.hash("item"), tiles_per_side).alias(f"tile_{side}"),
            explode_part_indices(tiles_per_side).alias(f"tile_{other_side}"),
            F.col("item").alias(f"item_{side}"),
            F.col("has_aside").alias(f"has_aside_{side}"),
        )

    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["basket", "tile_a", "tile_b"])
        .filter(F.col("item_a") < F.col("item_b"))
        .withColumn("both_aside", F.col("has_aside_a") & F.col("has_aside_b"))
    )


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least `min_baskets` baskets.

    Returns the sorted `items` and their support count, `baskets`.

    Itemsets grow by one item per iteration. A basket is represented as a prefix itemset and a tail
    of items that can still extend it; identical rows are merged into one weighted row. A tail holds
    only frequent items, so its length is bounded by the mean basket size divided by the support.
    MLlib's FPGrowth is not used because it overflows the stack on a single very large basket.
    """
    frequent_items = materialize(
        basket_items.groupBy("item")
        .count()
        .filter(F.col("count") >= min_baskets)
        .select("item")
    )
    projected_baskets = (
        salted_join(
            basket_items,
            frequent_items,
            "item",
            "left_semi",
            HotKeys(basket_items, "item").by("basket"),
        )
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("tail"))
        .select(F.slice("tail", 1, 0).alias("items"), "tail", F.lit(1).alias("baskets"))
    )
    itemsets_by_level = []
    while True:
        prefixes = materialize(
            projected_baskets.filter(F.size("tail") >= 2)
            .groupBy("items", "tail")
            .agg(F.sum("baskets").alias("baskets"))
        )
        extended_prefixes = prefixes.select(
            "*", F.posexplode("tail").alias("place", "item")
        ).select(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("tail", F.col("place") + 2, F.size("tail")).alias("tail"),
            "baskets",
        )
        extensions, metrics = materialize_with_metrics(
            extended_prefixes.select(
                "items", F.explode("tail").alias("item"), "baskets"
            )
            .groupBy("items", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(F.col("baskets") >= min_baskets),
            sets=F.count("*"),
        )
        itemsets_by_level.append(extensions)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if metrics["sets"] < len(itemsets_by_level) + 2:
            return stack(itemsets_by_level).select(
                F.array_append("items", F.col("item")).alias("items"), "baskets"
            )
        extensions_by_prefix = extensions.groupBy("items").agg(
            F.collect_list("item").alias("viable")
        )
        hashed_prefixes = materialize(
            extended_prefixes.withColumn("stem", F.xxhash64("items"))
        )
        projected_baskets = salted_join(
            hashed_prefixes,
            extensions_by_prefix.withColumn("stem", F.xxhash64("items")),
            ["stem", "items"],
            left_spread=HotKeys(hashed_prefixes, "stem").by("tail"),
        ).withColumn("tail", F.sort_array(F.array_intersect("tail", "viable")))
