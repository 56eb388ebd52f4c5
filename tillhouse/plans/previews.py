"""Read-only previews of the inputs and of each transformation rule's output.

Previews run the same code as the loads, over the full input. Use them to trace how a row got its
value, or to check the effect of a rule change before it reaches the warehouse.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.operators.columns import parse_flag_columns, trim_columns
from tillhouse.operators.enrich import (
    AMENITIES,
    enrich_cafes,
    enrich_menu,
    enrich_order_items,
    enrich_orders,
)
from tillhouse.sources.landed import parse_landed_items, parse_landed_orders
from tillhouse.sources.tables import read_table

# These column lists can be shared between tables, because missing columns are skipped.
TRIM_COLUMNS = ("name", "location", "Category")
FLAG_COLUMNS = ("is_available", "is_vegan", "is_gluten_free", "has_wifi")


def raw_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order item history as stored."""
    return read_table(spark, data_dir, "sales_orders_items")


def raw_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed order files into rows, without enrichment."""
    return parse_landed_orders(read_table(spark, data_dir, "landed_files"))


def raw_landed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the landed item files into rows, without enrichment."""
    return parse_landed_items(read_table(spark, data_dir, "landed_files"))


def cafe_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cafe's raw name, location and seats."""
    return read_table(spark, data_dir, "cafes").select(
        "id", "name", "location", "seats"
    )


def distinct_menu_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw menu categories, to show what cleaning they need."""
    return read_table(spark, data_dir, "menu_items").select("category").distinct()


def clean_listed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menu with `TRIM_COLUMNS` trimmed and `FLAG_COLUMNS` parsed as booleans."""
    menu_df = read_table(spark, data_dir, "menu_items")
    return parse_flag_columns(trim_columns(menu_df, TRIM_COLUMNS), FLAG_COLUMNS)


def enriched_cafes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cafe dimension as a load would write it."""
    return enrich_cafes(read_table(spark, data_dir, "cafes"))


def enriched_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the menu dimension as a load would write it."""
    return enrich_menu(read_table(spark, data_dir, "menu_items"))


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order history as a load would write it."""
    return enrich_orders(read_table(spark, data_dir, "sales_orders"))


def enriched_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order item history as a load would write it."""
    return enrich_order_items(read_table(spark, data_dir, "sales_orders_items"))


def _select_enriched_cafes(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    cafes_df = read_table(spark, data_dir, "cafes").withColumn(
        "seats_text", col("seats")
    )
    return enrich_cafes(cafes_df).select("id", *columns)


def _select_enriched_menu(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    raw_text_cols = {"price_text": col("price"), "cost_text": col("cost")}
    menu_df = read_table(spark, data_dir, "menu_items").withColumns(raw_text_cols)
    return enrich_menu(menu_df).select("id", *columns)


def _orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    orders_df = read_table(spark, data_dir, "sales_orders").withColumn(
        "time_text", col("created_at")
    )
    return enrich_orders(orders_df).select("id", "time_text", *columns)


def trimmed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cafe's trimmed name and location."""
    return _select_enriched_cafes(spark, data_dir, "name", "location")


def amenity_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cafe's amenities as booleans."""
    return _select_enriched_cafes(spark, data_dir, *AMENITIES)


def seat_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cafe's raw and normalised seat range."""
    return _select_enriched_cafes(spark, data_dir, "seats_text", "seats")


def seat_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each cafe's seat range."""
    return _select_enriched_cafes(spark, data_dir, "seats", "min_seats", "max_seats")


def seat_midpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the midpoint of each cafe's seat range."""
    return _select_enriched_cafes(
        spark, data_dir, "min_seats", "max_seats", "avg_seats"
    )


def establishment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cafe's establishment type and the columns it is derived from."""
    return _select_enriched_cafes(
        spark, data_dir, "avg_seats", "has_wifi", "has_sockets", "establishment_type"
    )


def menu_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each menu item's raw and parsed price and cost."""
    return _select_enriched_menu(
        spark, data_dir, "price_text", "price", "cost_text", "cost"
    )


def gross_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each menu item's gross margin (price minus cost)."""
    return _select_enriched_menu(spark, data_dir, "price", "cost", "gross_margin")


def margin_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each menu item's margin as a percentage of its price."""
    return _select_enriched_menu(spark, data_dir, "price", "cost", "margin_percentage")


def price_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each menu item's price category."""
    return _select_enriched_menu(spark, data_dir, "price", "price_category")


def order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's raw and parsed timestamp."""
    return _orders(spark, data_dir, "created_at")


def order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC date of each order."""
    return _orders(spark, data_dir, "order_date")


def order_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC hour of each order."""
    return _orders(spark, data_dir, "order_hour")


def order_weekdays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day of the week of each order."""
    return _orders(spark, data_dir, "day_of_week")


def order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month name of each order."""
    return _orders(spark, data_dir, "month_name")


def order_day_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the period of the trading day in which each order was placed."""
    return _orders(spark, data_dir, "order_hour", "day_period")


def line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order item's quantity, unit price and total price."""
    items_df = enriched_order_items(spark, data_dir)
    return items_df.select("id", "quantity", "unit_price", "total_price")
