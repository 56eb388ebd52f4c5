"""Sales reports by cafe, time period and payment method.

Orders are pre-aggregated so that window functions and joins to the cafe dimension run on only a few
rows per cafe. This prevents data skew from the busiest cafes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    floor,
    grouping_id,
    lit,
    lower,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    trim,
    trunc,
    try_divide,
    unix_micros,
    when,
)

from tillhouse.functions import times
from tillhouse.functions.money import (
    exact_sum,
    combine_split_sum,
    split_sum,
    sum_to_cents,
    round_to_cents,
)
from tillhouse.functions.rules import day_period
from tillhouse.operators.dimensions import cafe_dimension
from tillhouse.operators.history import (
    cafe_orders,
    distinct_orders,
    timestamped_orders,
    aggregate_lines_by_order,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.sources.tables import read_table

PEAK_WINDOW_SECONDS = times.SECONDS_PER_HOUR

# Sliding windows are computed within time blocks of this many window lengths.
SPANS_PER_BLOCK = 6


def _order_count_and_revenue() -> tuple[Column, Column]:
    """Return aggregate expressions for the order count and exact revenue."""
    return count("*").alias("orders"), exact_sum(col("total_amount")).alias("takings")


def _order_share_within(*partition_columns: str) -> Column:
    return (
        col("orders") / F.sum("orders").over(Window.partitionBy(*partition_columns))
    ).alias("order_share")


def daily_cafe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue, average ticket and units sold per cafe and day."""
    orders = timestamped_orders(
        read_table(spark, data_dir, "sales_orders"), "establishment_id", "total_amount"
    )
    items = read_table(spark, data_dir, "sales_orders_items")
    units = aggregate_lines_by_order(
        items, ["quantity"], F.sum("quantity").alias("units")
    )
    revenue = sum_to_cents(col("total_amount"))
    return (
        orders.join(units, "order_id", "left")
        .groupBy("establishment_id", "order_date")
        .agg(
            count("*").alias("orders"),
            revenue.alias("revenue"),
            try_divide(revenue, count("total_amount")).alias("avg_ticket"),
            coalesce(F.sum("units"), lit(0)).alias("units"),
        )
    )


def weekday_period_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, revenue and order share by establishment type, weekday and day period."""
    orders = distinct_orders(
        read_table(spark, data_dir, "sales_orders"),
        "establishment_id",
        "order_time",
        "total_amount",
    )
    order_time = col("order_time")
    per_cafe = orders.groupBy(
        "establishment_id",
        times.weekday_name(times.utc_date(order_time)).alias("day_of_week"),
        day_period(times.utc_hour(order_time)).alias("day_period"),
    ).agg(*_order_count_and_revenue())
    cafe_types = cafe_dimension(
        read_table(spark, data_dir, "cafes"), "establishment_type"
    )
    return (
        join_dimension(per_cafe, cafe_types, "establishment_id")
        .groupBy("establishment_type", "day_of_week", "day_period")
        .agg(
            F.sum("orders").alias("orders"),
            sum_to_cents(col("takings")).alias("revenue"),
        )
        .select("*", _order_share_within("establishment_type"))
    )


def district_type_sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales of known cafes by district, establishment type and month, with all subtotals.

    `total_level` is the grouping id: it adds 4, 2 and 1 respectively when those dimensions are
    rolled up, which distinguishes a subtotal from a group with a null value.
    """
    orders = distinct_orders(
        read_table(spark, data_dir, "sales_orders"),
        "establishment_id",
        "order_time",
        "total_amount",
    )
    month = trunc(times.utc_date(col("order_time")), "month")
    monthly = orders.groupBy("establishment_id", month.alias("month")).agg(
        *_order_count_and_revenue()
    )
    cafes = cafe_dimension(
        read_table(spark, data_dir, "cafes"), "location", "establishment_type"
    )
    cube_columns = ["location", "establishment_type", "order_month"]
    return (
        join_dimension(monthly, cafes, "establishment_id", "inner")
        .withColumn("order_month", times.month_label(col("month")))
        .cube(*cube_columns)
        .agg(
            grouping_id().cast("int").alias("total_level"),
            F.sum("orders").alias("orders"),
            count_distinct("establishment_id").alias("cafes"),
            sum_to_cents(col("takings")).alias("revenue"),
        )
        .select("total_level", *cube_columns, "orders", "cafes", "revenue")
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment method's share of a month's orders, beside its share the month before."""
    orders = timestamped_orders(
        read_table(spark, data_dir, "sales_orders"), "payment_method", "total_amount"
    )
    monthly = orders.groupBy(
        trunc("order_date", "month").alias("month"),
        lower(trim("payment_method")).alias("payment_method"),
    ).agg(*_order_count_and_revenue())

    # Duplicate each row into the following month, where it supplies the previous-month values.
    exploded = monthly.withColumn("is_previous", explode(lit([False, True])))
    is_previous = col("is_previous")
    month_over_month = exploded.groupBy(
        add_months("month", is_previous.cast("int")).alias("month"), "payment_method"
    ).agg(
        F.sum(when(~is_previous, col("orders"))).alias("orders"),
        F.sum(when(~is_previous, col("takings"))).alias("takings"),
        F.sum(when(is_previous, col("orders")).otherwise(0)).alias("previous_orders"),
    )
    previous_total = F.sum("previous_orders").over(Window.partitionBy("month"))
    return month_over_month.select(
        times.month_label(col("month")).alias("order_month"),
        "payment_method",
        "orders",
        round_to_cents(col("takings")).alias("revenue"),
        _order_share_within("month"),
        try_divide("previous_orders", previous_total).alias("previous_share"),
    ).filter(col("orders").isNotNull())


def revenue_per_seat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per seat per trading day for each cafe and for its establishment type."""
    cafe_sales = (
        cafe_orders(read_table(spark, data_dir, "sales_orders"), "total_amount")
        .groupBy("establishment_id")
        .agg(
            count_distinct("order_date").alias("trading_days"),
            sum_to_cents(col("total_amount")).alias("revenue"),
        )
    )
    cafes = cafe_dimension(
        read_table(spark, data_dir, "cafes"), "establishment_type", "avg_seats"
    )
    per_cafe = cafes.join(cafe_sales, "establishment_id", "left").fillna(
        0, ["trading_days", "revenue"]
    )

    seat_days = col("avg_seats") * col("trading_days")
    eligible_revenue = exact_sum(when(seat_days > 0, col("revenue")))
    per_type = per_cafe.groupBy("establishment_type").agg(
        try_divide(eligible_revenue, F.sum(seat_days)).alias("type_per_seat_day")
    )
    # Safe to broadcast: there are only four establishment types.
    return per_cafe.join(broadcast(per_type), "establishment_type").select(
        col("establishment_id").alias("cafe_id"),
        "establishment_type",
        "avg_seats",
        "trading_days",
        "revenue",
        try_divide("revenue", seat_days).alias("per_seat_day"),
        "type_per_seat_day",
    )


def basket_size_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count and revenue by day period and basket size (distinct items per order)."""
    items = read_table(spark, data_dir, "sales_orders_items")
    basket_sizes = (
        items.filter(col("quantity") > 0)
        .groupBy("order_id")
        .agg(count_distinct("menu_item_id").cast("int").alias("size"))
    )
    orders = distinct_orders(
        read_table(spark, data_dir, "sales_orders"), "order_time", "total_amount"
    )
    return (
        orders.join(basket_sizes, "order_id", "left")
        .groupBy(
            day_period(times.utc_hour(col("order_time"))).alias("day_period"),
            coalesce("size", lit(0)).alias("basket_size"),
        )
        .agg(
            count("*").alias("orders"),
            sum_to_cents(col("total_amount")).alias("revenue"),
        )
        .select("*", _order_share_within("day_period"))
    )


def busiest_hour_per_cafe(
    spark: SparkSession, data_dir: str, window_seconds: int = PEAK_WINDOW_SECONDS
) -> DataFrame:
    """Return the sliding window with the most orders for each cafe and month.

    Each window starts at an order, and ties go to the earliest. Window totals are the difference of
    two running totals, computed within a block of a few hours that overlaps the start of the next.
    """
    window_micros = window_seconds * times.MICROS_PER_SECOND
    order_micros = col("time")
    current_block, first_block = (
        floor(t / (window_micros * SPANS_PER_BLOCK))
        for t in (order_micros, order_micros - window_micros + 1)
    )
    per_timestamp = (
        cafe_orders(read_table(spark, data_dir, "sales_orders"), "total_amount")
        .groupBy("establishment_id", unix_micros("order_time").alias("time"))
        .agg(count("*").alias("orders"), *split_sum(col("total_amount"), "takings"))
        .withColumn("block", explode(sequence(first_block, current_block)))
    )

    block_window = Window.partitionBy("establishment_id", "block").orderBy("time")

    def sliding_sum(name: str) -> Column:
        total_at_end = F.sum(name).over(
            block_window.rangeBetween(Window.unboundedPreceding, window_micros - 1)
        )
        return total_at_end - F.sum(name).over(block_window) + col(name)

    window_sums = {
        f"peak_{name}": sliding_sum(name)
        for name in ("orders", "takings", "takings_excess")
    }
    candidate_windows = per_timestamp.withColumns(window_sums).filter(
        col("block") == current_block
    )

    sort_key = struct("peak_orders", (-order_micros).alias("earliness"))
    peak_window = max_by(
        struct(
            "time",
            "peak_orders",
            combine_split_sum("peak_takings").alias("peak_takings"),
        ),
        sort_key,
    )
    month = trunc(times.utc_date(timestamp_micros(order_micros)), "month")
    return (
        candidate_windows.groupBy("establishment_id", month.alias("month"))
        .agg(peak_window.alias("best"))
        .select(
            "establishment_id",
            times.month_label(col("month")).alias("order_month"),
            timestamp_micros("best.time").alias("peak_start"),
            "best.peak_orders",
            round_to_cents(col("best.peak_takings")).alias("peak_revenue"),
        )
    )
