"""Star schema joins: order lines to orders and menu items, and orders to cafes.

The loads do not enforce referential integrity, so every join keeps rows with null or unmatched keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trim

from tillhouse.functions import rules, times
from tillhouse.operators.dimensions import cafe_dimension, menu_dimension
from tillhouse.operators.enrich import enrich_order_items
from tillhouse.operators.history import distinct_lines, distinct_orders
from tillhouse.operators.joins import join_dimension, partitioned_lookup, salted_lookup
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.sources.tables import read_table
from tillhouse.workspace import new_folder

WIDE_TABLE = "sales_wide"


def _join_with_match_flag(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    flag_column: str,
    join_fn: Callable[..., DataFrame] = salted_lookup,
) -> DataFrame:
    """Join facts to a dimension and return the fact columns, a match flag and the dimension columns."""
    joined = join_fn(facts, dimension.withColumn(flag_column, lit(True)), join_key)
    dimension_columns = [name for name in dimension.columns if name != join_key]
    return joined.select(
        *facts.columns,
        col(flag_column).isNotNull().alias(flag_column),
        *dimension_columns
    )


def _read_order_lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    items = read_table(spark, data_dir, "sales_orders_items")
    return items.select(col("id").alias("item_id"), *columns)


def join_items_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its order, deduplicating orders before the join."""
    orders = distinct_orders(
        read_table(spark, data_dir, "sales_orders"),
        "establishment_id",
        "order_time",
        "payment_method",
        "total_amount",
    ).withColumn("payment_method", trim("payment_method"))
    lines = _read_order_lines(spark, data_dir, "order_id", "menu_item_id", "quantity")
    return _join_with_match_flag(
        lines, orders, "order_id", "order_found", partitioned_lookup
    )


def join_items_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its current menu item, regardless of which cafe lists the item."""
    menu = menu_dimension(
        read_table(spark, data_dir, "menu_items"),
        "item_name",
        "category",
        "price",
        "price_category",
    ).withColumnRenamed("price", "menu_price")
    lines = _read_order_lines(spark, data_dir, "menu_item_id", "quantity", "unit_price")
    return _join_with_match_flag(lines, menu, "menu_item_id", "menu_found")


def join_orders_cafes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its cafe."""
    cafes = cafe_dimension(
        read_table(spark, data_dir, "cafes"),
        "cafe_name",
        "location",
        "avg_seats",
        "establishment_type",
    )
    orders = read_table(spark, data_dir, "sales_orders").select(
        col("id").alias("order_id"), "establishment_id", "total_amount"
    )
    return _join_with_match_flag(orders, cafes, "establishment_id", "cafe_found")


def flatten_sales(
    items: DataFrame, orders: DataFrame, menu: DataFrame, cafes: DataFrame
) -> DataFrame:
    """Denormalize sales to one row per distinct order line, with order, cafe and menu item attributes."""
    line_columns = ["order_id", "menu_item_id", "quantity"]
    cafe_columns = ["cafe_name", "location", "establishment_type"]
    menu_columns = ["item_name", "category", "price_category"]
    lines = enrich_order_items(distinct_lines(items, *line_columns, "unit_price"))

    order_time = col("order_time")
    headers = distinct_orders(
        orders, "establishment_id", "order_time", "payment_method"
    ).select(
        "order_id",
        "establishment_id",
        times.utc_date(order_time).cast("string").alias("order_date"),
        rules.day_period(times.utc_hour(order_time)).alias("day_period"),
        trim("payment_method").alias("payment_method"),
    )
    # Join cafes to orders first, before the join to lines fans out the rows.
    orders_with_cafes = join_dimension(
        headers, cafe_dimension(cafes, *cafe_columns), "establishment_id"
    )
    lines_with_menu = join_dimension(
        lines, menu_dimension(menu, *menu_columns), "menu_item_id"
    )
    return join_dimension(lines_with_menu, orders_with_cafes, "order_id").select(
        "item_id",
        *line_columns,
        "total_price",
        *headers.columns[1:],
        *cafe_columns,
        *menu_columns
    )


def sales_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the denormalized order line table used by reporting tools."""
    input_tables = ("sales_orders_items", "sales_orders", "menu_items", "cafes")
    warehouse = ParquetWarehouse(spark, output_dir or new_folder(spark, "warehouse"))
    warehouse.replace(
        WIDE_TABLE,
        flatten_sales(*(read_table(spark, data_dir, name) for name in input_tables)),
    )
    return warehouse.read(WIDE_TABLE)
