"""Market basket analysis: finding products that are frequently bought together.

Frequent itemsets are extended one product at a time, as in Eclat (Zaki, 2000): when two frequent
itemsets differ only in their last product and occur in the same basket, their union is a candidate.
Only itemsets already known to be frequent are paired, and identical baskets, such as set meals, are
deduplicated first.

The largest baskets (catering orders) are excluded from candidate generation. An itemset that occurs
in `n` baskets must occur in at least one outside the `n - 1` largest, so no frequent itemset is
missed. A bitmask per itemset records which excluded baskets contain it, keeping the counts exact.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    bit_count,
    bit_or,
    col,
    count,
    desc,
    expr,
    lit,
    size,
    struct,
)

from tillhouse.operators.joins import join_dimension
from tillhouse.operators.pairs import pairs_within_group
from tillhouse.operators.products import basket_contents, product_set_fingerprint
from tillhouse.sources.tables import read_table
from tillhouse.workspace import materialise

PAIR_MIN_BASKETS = 20
SET_MIN_BASKETS = 5
SET_MIN_SUPPORT = Fraction(5, 10_000)
SET_SEPARATOR = " | "

MASK_BITS = 63

# An itemset is identified by its sorted `prefix` and its last `product`.
_ITEMSET_KEYS = ["prefix", "product"]


def _materialise_baskets(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    basket_items = basket_contents(
        read_table(spark, data_dir, "sales_orders_items"),
        read_table(spark, data_dir, "menu_items"),
    )
    basket_items = materialise(basket_items, "baskets")
    return basket_items, basket_items.select("order_id").distinct().count()


def _find_frequent_products(
    basket_items: DataFrame, min_baskets: int
) -> tuple[DataFrame, DataFrame]:
    """Return the frequent products with their `baskets` count, and their occurrences outside the largest baskets."""
    basket_sizes = (
        basket_items.groupBy("order_id").count().orderBy(desc("count"), "order_id")
    )
    largest_order_ids = [
        row.order_id for row in basket_sizes.take(min(min_baskets - 1, MASK_BITS))
    ]
    ranked = basket_items.withColumn(
        "place",
        array_position(lit(largest_order_ids).cast("array<bigint>"), col("order_id")),
    )
    mask_bit = expr("if(place > 0, shiftleft(1L, int(place - 1)), 0L)")
    products = materialise(
        ranked.groupBy("product")
        .agg(count("*").alias("baskets"), bit_or(mask_bit).alias("mask"))
        .filter(col("baskets") >= min_baskets),
        "products",
    )
    occurrences = join_dimension(
        ranked.filter(col("place") == 0), products, "product", "inner"
    )
    empty_prefix = array().cast("array<string>").alias("prefix")
    return products, _deduplicate_baskets(
        occurrences.select("order_id", empty_prefix, "product", "mask")
    )


def _deduplicate_baskets(occurrences: DataFrame) -> DataFrame:
    """Keep one order per distinct basket of two or more products, with the order count as `weight`."""
    distinct_baskets = (
        occurrences.groupBy("order_id")
        .agg(count("*").alias("size"), product_set_fingerprint().alias("fingerprint"))
        .filter(col("size") > 1)
        .groupBy("fingerprint")
        .agg(F.min("order_id").alias("order_id"), count("*").alias("weight"))
    )
    return materialise(
        join_dimension(
            occurrences, distinct_baskets.drop("fingerprint"), "order_id", "inner"
        ),
        "baskets",
    )


def _generate_candidates(occurrences: DataFrame) -> DataFrame:
    """Generate occurrences of candidate (k + 1)-itemsets from occurrences of k-itemsets."""
    itemsets = occurrences.withColumn("last", struct("product", "mask"))
    return pairs_within_group(
        itemsets, ["order_id", "weight", "prefix"], "last"
    ).select(
        "order_id",
        "weight",
        array_append("prefix", col("first.product")).alias("prefix"),
        "second.product",
        col("first.mask").bitwiseAND(col("second.mask")).alias("mask"),
    )


def _filter_frequent_itemsets(candidates: DataFrame, min_baskets: int) -> DataFrame:
    counts = candidates.groupBy(*_ITEMSET_KEYS, "mask").agg(
        (F.sum("weight") + bit_count("mask")).alias("baskets")
    )
    return counts.drop("mask").filter(col("baskets") >= min_baskets)


def product_pair_affinity(
    spark: SparkSession, data_dir: str, min_baskets: int = PAIR_MIN_BASKETS
) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` orders, with confidence and lift."""
    basket_items, basket_count = _materialise_baskets(spark, data_dir)
    products, occurrences = _find_frequent_products(basket_items, min_baskets)
    pairs = _filter_frequent_itemsets(
        _generate_candidates(occurrences), min_baskets
    ).select(
        col("prefix")[0].alias("product_a"),
        col("product").alias("product_b"),
        "baskets",
    )
    for side in "ab":
        product_counts = products.select("product", "baskets").toDF(
            f"product_{side}", f"with_{side}"
        )
        pairs = join_dimension(pairs, product_counts, f"product_{side}", "inner")
    pair_count = col("baskets").cast("double")
    return pairs.select(
        "product_a",
        "product_b",
        "baskets",
        (pair_count / col("with_a")).alias("confidence_ab"),
        (pair_count / col("with_b")).alias("confidence_ba"),
        (
            pair_count * basket_count / (col("with_a").cast("double") * col("with_b"))
        ).alias("lift"),
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = SET_MIN_BASKETS,
    min_support: Fraction = SET_MIN_SUPPORT,
) -> DataFrame:
    """Return all itemsets of two or more products that meet both `min_baskets` and `min_support`."""
    basket_items, basket_count = _materialise_baskets(spark, data_dir)
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    _, occurrences = _find_frequent_products(basket_items, min_count)

    candidates = _generate_candidates(occurrences)
    all_itemsets = itemsets = materialise(
        _filter_frequent_itemsets(candidates, min_count), "sets"
    )
    while _can_extend_itemsets(itemsets):
        occurrences = materialise(
            join_dimension(
                candidates, itemsets.select(*_ITEMSET_KEYS), _ITEMSET_KEYS, "left_semi"
            )
        )
        candidates = _generate_candidates(occurrences)
        itemsets = materialise(_filter_frequent_itemsets(candidates, min_count), "sets")
        all_itemsets = all_itemsets.unionByName(itemsets)

    products = array_append("prefix", col("product"))
    return all_itemsets.select(
        array_join(products, SET_SEPARATOR).alias("products"),
        size(products).alias("set_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )


def _can_extend_itemsets(itemsets: DataFrame) -> bool:
    return not itemsets.groupBy("prefix").count().filter(col("count") > 1).isEmpty()
