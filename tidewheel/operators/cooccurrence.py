"""Exact top-k item co-occurrence counts that are robust to very large baskets.

Pair counting is quadratic in basket size, so one reseller who has bought the whole catalogue would
cost more than all other customers combined. Item pairs are therefore generated only for small
baskets. Items that appear in exactly the same large baskets form an equivalence class, and large
baskets pair these classes instead, in bounded-size blocks distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from tidewheel.operators.joins import join_lookup, union_by_name
from tidewheel.operators.latest import top_n
from tidewheel.session import materialize, get_parallelism

MAX_SMALL_BASKET_SIZE = 200


def top_cooccurring_items(
    basket_items: DataFrame, k: int, small_basket: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return the top `k` `companion` items per `item` by co-occurrence count (`together`).

    Ties are broken by ascending `companion`. `basket_items` must have one row per `basket` and
    `item`, and is scanned several times.
    """
    large_baskets = materialize(
        basket_items.groupBy("basket").count().filter(col("count") > small_basket)
    )
    small_basket_items = join_lookup(
        basket_items, large_baskets, ["basket"], "left_anti"
    )
    small_baskets = small_basket_items.groupBy("basket").agg(
        collect_list("item").alias("items")
    )
    pairs = _count_pairs(small_baskets.withColumn("companions", col("items")))
    if not large_baskets.isEmpty():
        large_basket_items = join_lookup(
            basket_items, large_baskets, ["basket"], "left_semi"
        )
        pairs = _add_large_baskets(pairs, large_basket_items, k, max(small_basket, 1))
    non_self_pairs = pairs.filter(col("item") != col("companion"))
    return top_n(
        non_self_pairs, ["item"], [desc("together"), "companion"], k, "_rank"
    ).drop("_rank")


def build_block_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Build `items` and `companions` arrays whose cross products cover all pairs in each basket.

    Each array has about `block_size` elements, and a basket's rows are spread across many tasks.
    """
    block_counts = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    blocks = (
        join_lookup(basket_items, block_counts, ["basket"])
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
        .selectExpr(
            "basket", "block", "explode(sequence(0L, blocks - 1)) AS other", "items"
        )
    )
    join_keys = ["basket", "block", "other"]
    companion_blocks = blocks.toDF("basket", "other", "block", "companions")
    return blocks.repartition(
        get_parallelism(basket_items.sparkSession), *join_keys
    ).join(companion_blocks, join_keys)


def _count_pairs(item_lists: DataFrame) -> DataFrame:
    return (
        item_lists.select(explode("items").alias("item"), "companions")
        .select("item", explode("companions").alias("companion"))
        .groupBy("item", "companion")
        .agg(count("*").alias("together"))
    )


def _add_large_baskets(
    pairs: DataFrame, basket_items: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Add large-basket counts to `pairs`, plus pairs that could reach the top `k` on them alone."""
    # Identify each class by a 128-bit digest of its baskets to avoid collecting an item's baskets.
    digest = struct(
        *(bit_xor(xxhash64(lit(n), "basket")).alias(f"h{n}") for n in (0, 1))
    )
    classes = materialize(basket_items.groupBy("item").agg(digest.alias("class")))
    basket_classes = join_lookup(basket_items, classes, ["item"]).selectExpr(
        "basket", "class AS item"
    )
    overlaps = _count_pairs(
        build_block_pairs(materialize(basket_classes.distinct()), block_size)
    )
    overlaps = materialize(overlaps.toDF("class", "their_class", "shared"))

    candidates = (
        union_by_name(pairs, _top_candidates_by_class(classes, overlaps, k + 1))
        .groupBy("item", "companion")
        .agg(zeroifnull(F.max("together")).alias("together"))
    )
    with_item_class = join_lookup(candidates, classes, ["item"], "left")
    with_both_classes = join_lookup(
        with_item_class, classes.toDF("companion", "their_class"), ["companion"], "left"
    )
    total_count = col("together") + zeroifnull("shared")
    return join_lookup(
        with_both_classes, overlaps, ["class", "their_class"], "left"
    ).select("item", "companion", total_count.alias("together"))


def _top_candidates_by_class(
    classes: DataFrame, overlaps: DataFrame, k: int
) -> DataFrame:
    """Return each item's top `k` companions, including itself, using only large baskets.

    Small baskets can only increase these counts, so any other companion must share a small basket
    to reach the top `k`. Items in a class are interchangeable here, so only the `k` smallest items
    of each class are needed.
    """
    representatives = top_n(classes, ["class"], ["item"], k, "_rank")
    representatives = representatives.selectExpr(
        "item AS companion", "class AS their_class"
    )
    candidates = join_lookup(overlaps, representatives, ["their_class"])
    top_candidates = top_n(
        candidates, ["class"], [desc("shared"), "companion"], k, "_rank"
    )
    return join_lookup(classes, top_candidates, ["class"]).select("item", "companion")
