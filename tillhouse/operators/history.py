"""Deduplicated orders and order lines from the sales history.

Rows with the same id are duplicates. Map-side deduplication runs first, so heavily duplicated ids
do not cause skew. Timestamps are parsed before the shuffle, which then carries only the requested
columns and leaves orders partitioned by id for the join with their lines.

On a large table, map-side deduplication would hold millions of orders per task. In that case it is
applied only to skewed ids, and the rest are deduplicated after a shuffle into bounded partitions.

Lines that are grouped or joined by order are shuffled once, by order id, and deduplicated there.
Lines of a skewed order would overload one task, so only those are shuffled by line id instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from tillhouse.functions.times import parse_time, utc_date
from tillhouse.operators.joins import detect_skewed_keys
from tillhouse.operators.layout import repartition_for_grouping, estimate_num_partitions


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders and return `order_id` and `columns`, which may include `order_time` (parsed `created_at`)."""
    num_partitions = estimate_num_partitions(orders)
    if num_partitions and (is_skewed := detect_skewed_keys(orders, "id")) is not None:
        orders = orders.filter(~is_skewed).unionByName(
            orders.filter(is_skewed).dropDuplicates(["id"])
        )
    timestamped = orders.withColumn("order_time", parse_time(col("created_at")))
    projected = timestamped.select(col("id").alias("order_id"), *columns)
    return (
        projected.repartition(num_partitions, "order_id")
        if num_partitions
        else projected
    ).dropDuplicates(["order_id"])


def timestamped_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated orders that have a valid timestamp, with `order_time` and `order_date`."""
    return (
        distinct_orders(orders, "order_time", *columns)
        .filter(col("order_time").isNotNull())
        .withColumn("order_date", utc_date(col("order_time")))
    )


def cafe_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """Return timestamped orders with a non-null `establishment_id`, whether or not it matches a known café."""
    orders_with_cafe = orders.filter(col("establishment_id").isNotNull())
    return timestamped_orders(orders_with_cafe, "establishment_id", *columns)


def distinct_lines(items: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate order lines and return `item_id` and the requested columns."""
    return items.select(col("id").alias("item_id"), *columns).dropDuplicates(
        ["item_id"]
    )


def aggregate_lines_by_order(
    items: DataFrame, columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate order lines and compute `aggregates` over the given columns per `order_id`."""
    non_skewed_lines, is_skewed = _partition_lines_by_order(items, columns)
    totals = non_skewed_lines.groupBy("order_id").agg(*aggregates)
    if is_skewed is None:
        return totals
    skewed_lines = distinct_lines(
        items.filter(is_skewed & col("order_id").isNotNull()), "order_id", *columns
    )
    return totals.unionByName(skewed_lines.groupBy("order_id").agg(*aggregates))


def lines_with_orders(items: DataFrame, orders: DataFrame, *columns: str) -> DataFrame:
    """Join deduplicated lines to already deduplicated `orders`, returning `item_id`, `columns` and the order columns."""
    non_skewed_lines, is_skewed = _partition_lines_by_order(items, columns)
    joined = non_skewed_lines.join(orders, "order_id")
    if is_skewed is None:
        return joined
    # Safe to broadcast: the number of skewed keys is bounded, and each matches at most one order.
    skewed_lines = distinct_lines(items.filter(is_skewed), "order_id", *columns)
    return joined.unionByName(
        skewed_lines.join(broadcast(orders.filter(is_skewed)), "order_id")
    )


def _partition_lines_by_order(
    items: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Column | None]:
    """Return the deduplicated lines of non-skewed orders, partitioned by order, and the skewed-key predicate."""
    is_skewed = detect_skewed_keys(items, "order_id")
    non_skewed_items = (
        items if is_skewed is None else items.filter(~is_skewed)
    ).filter(col("order_id").isNotNull())
    lines = non_skewed_items.select(col("id").alias("item_id"), "order_id", *columns)
    return (
        repartition_for_grouping(lines, "order_id").dropDuplicates(
            ["order_id", "item_id"]
        ),
        is_skewed,
    )
