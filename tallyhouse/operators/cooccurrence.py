"""Exact co-occurrence counts for item pairs that appear together in multiple baskets."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from tallyhouse.operators.groups import split_by_group_size
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize

# Items per block, which limits the number of pairs generated from a single row.
BLOCK_ITEMS = 256


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` whose count of shared ``baskets`` is at least ``min_support``.

    ``basket_items`` must have distinct (``basket``, ``item``) rows and should be materialized. Nothing is capped, but
    pairs that cannot be frequent are pruned: those with a rare item, and those found only in a few very large baskets.
    """
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .where(col("count") >= min_support)
        .select("item")
    )
    basket_items = lookup_join(basket_items, frequent_items, ["item"], "left_semi")
    small_df, large_df = split_by_group_size(basket_items, ["basket"], block_items)
    pairs = _pairs_of_small_baskets(small_df)
    pair_counts = (
        _count_pairs(pairs)
        if large_df is None
        else _count_pairs_with_prefix_filter(pairs, large_df, min_support, block_items)
    )
    return pair_counts.where(col("baskets") >= min_support)


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _pairs_of_small_baskets(basket_items: DataFrame) -> DataFrame:
    baskets = basket_items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    exploded = baskets.selectExpr("items", "posexplode(items) AS (position, item_a)")
    return exploded.selectExpr(
        "item_a", "explode(slice(items, position + 2, size(items))) AS item_b"
    )


def _count_pairs_with_prefix_filter(
    small_pairs: DataFrame, large_df: DataFrame, min_support: int, block_items: int
) -> DataFrame:
    """Count pairs using prefix filtering, as in set-similarity joins (Chaudhuri et al., ICDE 2006).

    Each item's ``min_support - 1`` largest baskets (its suffix) are excluded from candidate generation. The smallest
    basket a frequent pair shares is in neither item's suffix, so the pair is still generated, and suffix baskets
    only need to be checked for existing candidates. The very largest baskets therefore generate no pairs.
    """
    sizes = large_df.groupBy("basket").agg(count("*").alias("size"))
    large_df = materialize(lookup_join(large_df, sizes, ["basket"]), "large-baskets")
    largest_first = Window.partitionBy("item").orderBy(desc("size"), "basket")
    ranked = large_df.withColumn("rank", row_number().over(largest_first))
    suffix = ranked.where(col("rank") < min_support).select("item", "basket")

    prefix = large_df.join(suffix, ["item", "basket"], "left_anti")
    candidates = materialize(
        _count_pairs(
            small_pairs.unionByName(_generate_pairs_by_block(prefix, block_items))
        ),
        "pairs",
    )

    def join_suffix_baskets(item_col: str) -> DataFrame:
        return lookup_join(
            candidates.drop("baskets"),
            suffix.withColumnRenamed("item", item_col),
            [item_col],
        )

    shared = (
        join_suffix_baskets("item_a")
        .unionByName(join_suffix_baskets("item_b"))
        .distinct()
    )
    for item_col in ("item_a", "item_b"):
        shared = lookup_join(
            shared,
            large_df.selectExpr(f"item AS {item_col}", "basket"),
            [item_col, "basket"],
            "left_semi",
        )
    return (
        candidates.unionByName(_count_pairs(shared))
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _generate_pairs_by_block(basket_items: DataFrame, block_items: int) -> DataFrame:
    """Generate item pairs by hashing each basket's items into blocks and distributing the block pairs across tasks."""
    bucketed = basket_items.withColumn("blocks", ceil(col("size") / block_items))
    bucketed = bucketed.withColumn("block", pmod(xxhash64("item"), col("blocks")))
    blocks = bucketed.groupBy("basket", "blocks", "block").agg(
        collect_list("item").alias("items")
    )
    replicated = blocks.selectExpr(
        "basket", "block", "items", "explode(sequence(0, blocks - 1)) AS other"
    )
    left = replicated.selectExpr(
        "basket", "block AS block_a", "other AS block_b", "items AS items_a"
    )
    right = replicated.selectExpr(
        "basket", "other AS block_a", "block AS block_b", "items AS items_b"
    )
    block_pairs = left.join(right.hint("merge"), ["basket", "block_a", "block_b"])
    exploded = block_pairs.selectExpr("explode(items_a) AS item_a", "items_b")
    return exploded.selectExpr(
        "item_a", "explode(filter(items_b, item -> item > item_a)) AS item_b"
    )
