"""Audits for deliveries that updated an existing sale or contained an incomplete one."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    concat_ws,
    count_if,
    size,
    struct,
    transform,
    when,
)

from tillhouse.operators.joins import salted_lookup
from tillhouse.operators.payloads import (
    DELIVERY_COLUMNS,
    ORDER_VALUE_COLUMNS,
    parse_orders,
)
from tillhouse.operators.running import running
from tillhouse.sources.landed import (
    ITEMS_FILE,
    ORDER_FILE,
    parse_landed_item_lists,
    parse_landed_orders,
)
from tillhouse.sources.tables import read_table
from tillhouse.workspace import materialise


def order_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery that changed an order, with the changed columns and the old and new amounts.

    A merge keeps only the latest version of an order; this is its audit trail. Values are compared
    as delivered, and `previous_fetch_id` is null when the previous version is from the sales history.
    """
    polled_orders = parse_orders(read_table(spark, data_dir, "api_responses")).dropna(
        subset=["id"]
    )
    polled_orders = materialise(polled_orders, "deliveries")
    history = read_table(spark, data_dir, "sales_orders")
    existing_orders = salted_lookup(
        history, polled_orders.select("id").distinct(), "id", "left_semi"
    ).distinct()

    # Rows from the sales history have a null delivery timestamp, so they sort first.
    versions = polled_orders.unionByName(
        existing_orders, allowMissingColumns=True
    ).select(
        col("id").alias("order_id"),
        struct(*DELIVERY_COLUMNS, *ORDER_VALUE_COLUMNS).alias("version"),
    )
    previous = col("version_before")
    current = col("version")
    changed_columns = [
        when(~previous[name].eqNullSafe(current[name]), name)
        for name in sorted(ORDER_VALUE_COLUMNS)
    ]
    return (
        running(versions, ["version"], by=["order_id"], maxima=["version"])
        .filter(previous.isNotNull())
        .select(
            "order_id",
            "version.fetch_id",
            "version.fetched_at",
            previous["fetch_id"].alias("previous_fetch_id"),
            concat_ws(",", *changed_columns).alias("changed_columns"),
            previous["total_amount"].alias("old_amount"),
            current["total_amount"].alias("new_amount"),
        )
        .filter(col("changed_columns") != "")
    )


def incomplete_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose order and items files do not form a complete sale, with the first failed check.

    The loads silently ingest whatever they can parse from these files, which results in orders
    without lines or in orphaned lines.
    """
    files = read_table(spark, data_dir, "landed_files")
    item_order_ids = transform("items", lambda item: item["order_id"])
    run_details = [
        files.select("run_id", "file_name", "landed_at"),
        parse_landed_orders(files).select("run_id", col("id").alias("order_id")),
        parse_landed_item_lists(files).select(
            "run_id",
            size("items").alias("item_count"),
            array_min(item_order_ids).alias("lowest_owner"),
            array_max(item_order_ids).alias("highest_owner"),
        ),
    ]
    order_id = F.min("order_id")
    item_count = F.sum("item_count")
    problem = (
        when(count_if(col("file_name") == ORDER_FILE) == 0, "no_order_file")
        .when(order_id.isNull(), "unreadable_order")
        .when(count_if(col("file_name") == ITEMS_FILE) == 0, "no_items_file")
        .when(item_count.isNull(), "unreadable_items")
        .when(item_count == 0, "no_items")
        .when(
            (F.min("lowest_owner") != order_id) | (F.max("highest_owner") != order_id),
            "other_order",
        )
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), run_details)
        .groupBy("run_id")
        .agg(
            F.min("landed_at").alias("started_at"),
            problem.alias("problem"),
            order_id.alias("order_id"),
            item_count.alias("item_count"),
        )
        .filter(col("problem").isNotNull())
    )
