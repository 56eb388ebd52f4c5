"""Transformations that build the four warehouse tables from their raw inputs.

Each function preserves all rows and input columns and appends derived columns. They are plain
projections, so they work on files, tables and streams alike. Unparseable values become null, or
fail the query if `strict` is set.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions import rules, times
from tillhouse.functions.text import fail_if_unparsed
from tillhouse.operators.columns import (
    nullify_empty_text,
    parse_columns,
    parse_flag_columns,
    parse_number_columns,
    trim_columns,
)

AMENITIES = ("has_sockets", "has_toilet", "has_wifi", "can_take_calls")
MENU_AMOUNTS = ("price", "cost")


def enrich_cafes(cafes: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the amenity flags and add seat counts and the establishment type."""
    seat_band = col("seats")
    min_seats = rules.fewest_seats(seat_band)
    return (
        cafes.transform(nullify_empty_text)
        .transform(trim_columns, ["name", "location"])
        .transform(parse_flag_columns, AMENITIES, strict)
        .withColumn("seats", rules.normalize_seat_band(seat_band))
        .select(
            "*",
            (
                fail_if_unparsed(min_seats, seat_band, "seats") if strict else min_seats
            ).alias("min_seats"),
            rules.parse_max_seats(seat_band).alias("max_seats"),
        )
        .withColumn(
            "avg_seats", rules.seat_band_midpoint(col("min_seats"), col("max_seats"))
        )
        .withColumn(
            "establishment_type",
            rules.establishment_type(
                col("avg_seats"), col("has_wifi"), col("has_sockets")
            ),
        )
    )


def enrich_menu(menu: DataFrame, strict: bool = False) -> DataFrame:
    """Parse price and cost as numbers and add margins and the price category."""
    price, cost = col("price"), col("cost")
    return (
        menu.transform(nullify_empty_text)
        .transform(trim_columns, ["name", "category"])
        .transform(parse_number_columns, MENU_AMOUNTS, strict)
        .select(
            "*",
            rules.gross_margin(price, cost).alias("gross_margin"),
            rules.margin_percentage(price, cost).alias("margin_percentage"),
            rules.price_category(price).alias("price_category"),
        )
    )


def enrich_orders(orders: DataFrame, strict: bool = False) -> DataFrame:
    """Parse `created_at` as a timestamp and add calendar columns and the day period."""
    date = times.utc_date(col("created_at"))
    hour = times.utc_hour(col("created_at"))
    return (
        orders.transform(trim_columns, ["payment_method"])
        .transform(parse_columns, ["created_at"], times.parse_time, strict)
        .select(
            "*",
            date.cast("string").alias("order_date"),
            hour.alias("order_hour"),
            times.weekday_name(date).alias("day_of_week"),
            times.month_name(date).alias("month_name"),
            rules.day_period(hour).alias("day_period"),
        )
    )


def enrich_order_items(items: DataFrame) -> DataFrame:
    """Add `total_price` to each order line."""
    return items.withColumn(
        "total_price", rules.line_total(col("quantity"), col("unit_price"))
    )
