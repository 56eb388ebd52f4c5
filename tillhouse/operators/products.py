"""Product listings and sales by cafe. Menu items with the same normalized name are one product."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, count, lit, xxhash64

from tillhouse.functions.text import normalize_name_key, parse_number
from tillhouse.operators.history import distinct_lines, distinct_orders
from tillhouse.operators.joins import join_dimension, salted_lookup


def product_set_fingerprint() -> Column:
    """Aggregate distinct `product` values into a count and two hashes, which match for equal product sets."""
    return array(
        count("*"), *[bit_xor(xxhash64(lit(seed), "product")) for seed in (1, 2)]
    )


def menu_products(menu_df: DataFrame) -> DataFrame:
    """Return `menu_item_id`, `establishment_id`, `product` and numeric `price` for each named item."""
    return menu_df.select(
        col("id").alias("menu_item_id"),
        "establishment_id",
        normalize_name_key(col("name")).alias("product"),
        parse_number(col("price")).alias("price"),
    ).filter(col("product").isNotNull())


def cafe_menus(menu_df: DataFrame) -> DataFrame:
    """Return the distinct (`establishment_id`, `product`) pairs on the menu."""
    products_df = menu_products(menu_df).filter(col("establishment_id").isNotNull())
    return products_df.select("establishment_id", "product").distinct()


def cafe_prices(menu_df: DataFrame) -> DataFrame:
    """Return the lowest positive menu `price` for each cafe and product."""
    return (
        menu_products(menu_df)
        .filter(col("establishment_id").isNotNull() & (col("price") > 0))
        .groupBy("establishment_id", "product")
        .agg(F.min("price").alias("price"))
    )


def basket_contents(items_df: DataFrame, menu_df: DataFrame) -> DataFrame:
    """Return the distinct (`order_id`, `product`) pairs purchased, excluding refunds."""
    purchases_df = items_df.filter(col("order_id").isNotNull() & (col("quantity") > 0))
    products_df = menu_products(menu_df).select("menu_item_id", "product")
    joined_df = salted_lookup(
        purchases_df.select("order_id", "menu_item_id"),
        products_df,
        "menu_item_id",
        "inner",
    )
    return joined_df.select("order_id", "product").distinct()


def units_sold(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Sum the `units` sold by `menu_item_id` and the order's `establishment_id`."""
    lines_df = distinct_lines(
        items_df.dropna(subset=["menu_item_id"]), "order_id", "menu_item_id", "quantity"
    )
    order_cafes_df = distinct_orders(
        orders_df.dropna(subset=["establishment_id"]), "establishment_id"
    )
    return (
        join_dimension(lines_df, order_cafes_df, "order_id", "inner")
        .groupBy("establishment_id", "menu_item_id")
        .agg(F.sum("quantity").alias("units"))
    )


def units_bought(items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Sum the `units` purchased by `menu_item_id` and `establishment_id`, excluding refunds."""
    return units_sold(items_df.filter(col("quantity") > 0), orders_df)
