"""Approximate metrics from fixed-size sketches, where exact results would need a sort or a large shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tillhouse.functions.rules import day_period
from tillhouse.functions.times import month_label, utc_hour
from tillhouse.operators.dimensions import cafe_dimension
from tillhouse.operators.history import distinct_orders, timestamped_orders
from tillhouse.operators.joins import join_dimension, salted_lookup
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.sources.tables import read_table
from tillhouse.workspace import new_folder

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
HLL_PRECISION = 14
SKETCH_TABLE = "daily_item_sketches"

# With this many counters, the error in an item's count is at most 0.011% of all lines. A threshold of
# 0.075% therefore includes every item with at least 0.1% of the lines, and none with under 0.05%.
BEST_SELLER_MAX_ITEMS_TRACKED = 20_000
BEST_SELLER_MIN_SHARE = 0.00075

# Per-task sketches are merged into this many intermediate groups before the final merge.
MERGE_GROUPS = 256


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value by establishment type and day period."""
    paid_orders = read_table(spark, data_dir, "sales_orders").filter(
        col("total_amount") > 0
    )
    orders = distinct_orders(
        paid_orders, "establishment_id", "order_time", "total_amount"
    )
    cafe_types = cafe_dimension(
        read_table(spark, data_dir, "cafes"), "establishment_type"
    )
    quantiles = percentile_approx(
        "total_amount", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        join_dimension(orders, cafe_types, "establishment_id")
        .groupBy(
            "establishment_type",
            day_period(utc_hour(col("order_time"))).alias("day_period"),
        )
        .agg(
            count("*").alias("orders"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(ORDER_VALUE_QUANTILES)
            ],
        )
    )


def daily_item_sketches(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of the menu items sold per `order_date`."""
    sold_items = items.filter(col("menu_item_id").isNotNull() & (col("quantity") > 0))
    return (
        salted_lookup(
            sold_items.select("order_id", "menu_item_id"),
            timestamped_orders(orders),
            "order_id",
            "inner",
        )
        .groupBy("order_date")
        .agg(hll_sketch_agg("menu_item_id", HLL_PRECISION).alias("sketch"))
    )


def distinct_items_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct item counts per day, per month and overall by merging the daily sketches."""
    day = col("order_date")
    periods = create_map(
        lit("day"),
        day.cast("string"),
        lit("month"),
        month_label(day),
        lit("all"),
        lit("all"),
    )
    return (
        sketches.select(explode(periods).alias("grain", "period"), "sketch")
        .groupBy("grain", "period")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_items"))
    )


def approx_distinct_items_sold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily item sketches and use them to estimate the number of distinct items sold."""
    warehouse = ParquetWarehouse(spark, output_dir or new_folder(spark, "warehouse"))
    items = read_table(spark, data_dir, "sales_orders_items")
    warehouse.replace(
        SKETCH_TABLE,
        daily_item_sketches(items, read_table(spark, data_dir, "sales_orders")),
    )
    return distinct_items_by_period(warehouse.read(SKETCH_TABLE))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items that account for about 0.1% or more of all ingested order lines, in one scan.

    Each task shuffles a single top-k sketch, regardless of item cardinality.
    """
    lines = read_table(spark, data_dir, "sales_orders_items").dropna(
        subset=["menu_item_id"]
    )
    max_items_tracked = lit(BEST_SELLER_MAX_ITEMS_TRACKED)
    top_k = lit(math.ceil(2 / BEST_SELLER_MIN_SHARE))
    partial_sketches = (
        lines.withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", "menu_item_id", max_items_tracked
            ).alias("sketch"),
            count("*").alias("lines"),
        )
    )
    # Group by an always-true condition, because Spark fails when combining zero sketches.
    merged = partial_sketches.groupBy(col("lines") > 0).agg(
        call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("lines").alias("total_lines"),
    )
    frequent_items = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    counts = merged.select(
        frequent_items.alias("menu_item_id", "estimated_lines"), "total_lines"
    )
    return counts.filter(
        col("estimated_lines") >= col("total_lines") * BEST_SELLER_MIN_SHARE
    )
