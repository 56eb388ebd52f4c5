"""Incremental aggregates of hourly revenue, daily profit and failed polls, without deduplicating resent orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros, when, window
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import (
    exact_product,
    exact_row_sum,
    finalize_split_sums,
    split_sum_ddl,
    split_sum,
)
from tillhouse.functions.rules import sum_of_line_totals
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    parse_time,
    period_start,
    utc_date,
)
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.operators.dimensions import menu_dimension
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.payloads import parse_items, parse_orders, is_failed_poll
from tillhouse.sinks.updates import increment_totals
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.tables import read_table, stream_table
from tillhouse.streaming.runner import foreach_batch_writer, run_available_now
from tillhouse.workspace import new_folder

LATE_AFTER_SECONDS = SECONDS_PER_DAY

# Alert when a till's failed polls in a window reach ALERT_MIN_FAILURES and are at least half of its polls.
ALERT_WINDOW = "60 minutes"
ALERT_SLIDE_INTERVAL = "15 minutes"
ALERT_MIN_FAILURES = 3


def hourly_revenue_store(spark: SparkSession, path: str) -> VersionedTable:
    columns = (
        "order_date date, establishment_id bigint, hour_start timestamp, "
        f"orders bigint, {split_sum_ddl('revenue')}, late_orders bigint"
    )
    return VersionedTable(spark, path, columns, "order_date")


def hourly_revenue_writer(
    responses_df: DataFrame, totals: VersionedTable
) -> DataStreamWriter:
    order_time = col("order_time")
    orders_df = with_column_no_pushdown(
        parse_orders(responses_df), "order_time", parse_time(col("created_at"))
    )
    delay_micros = unix_micros("fetched_at") - unix_micros(order_time)
    events_df = orders_df.filter(order_time.isNotNull()).select(
        utc_date(order_time).alias("order_date"),
        "establishment_id",
        period_start(order_time, SECONDS_PER_HOUR).alias("hour_start"),
        "total_amount",
        (delay_micros > LATE_AFTER_SECONDS * MICROS_PER_SECOND).alias("late"),
    )
    group_keys = ("order_date", "establishment_id", "hour_start")
    is_late = col("late")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy(*group_keys).agg(
            count_if(~is_late).alias("orders"),
            *split_sum(when(~is_late, col("total_amount")), "revenue"),
            count_if(is_late).alias("late_orders"),
        )
        increment_totals(totals, increments_df, group_keys, batch_id)

    return foreach_batch_writer(events_df, totals.path, process_batch)


def stream_hourly_cafe_revenue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return order count and revenue per cafe and hour of sale, counting orders over a day late separately."""
    totals = hourly_revenue_store(
        spark, output_dir or new_folder(spark, "hourly-revenue")
    )
    run_available_now(
        hourly_revenue_writer(stream_table(spark, data_dir, "api_responses"), totals)
    )
    return finalize_split_sums(totals.read().drop("order_date"), "revenue")


def category_profit_store(spark: SparkSession, path: str) -> VersionedTable:
    columns = f"fetch_date date, category string, units bigint, {split_sum_ddl('revenue')}, {split_sum_ddl('profit')}"
    return VersionedTable(spark, path, columns, "fetch_date")


def category_profit_writer(
    responses_df: DataFrame, menu_df: DataFrame, totals: VersionedTable
) -> DataStreamWriter:
    line_items_df = (
        parse_items(responses_df)
        .dropna(subset=["quantity", "unit_price"])
        .select(
            utc_date(col("fetched_at")).alias("fetch_date"),
            "menu_item_id",
            "quantity",
            "unit_price",
        )
    )
    costs_df = menu_dimension(menu_df, "category", "cost")
    group_keys = ("fetch_date", "category")
    revenue = col("takings")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate per menu item so that best sellers do not skew the join.
        item_totals_df = batch_df.groupBy("fetch_date", "menu_item_id").agg(
            F.sum("quantity").alias("units"),
            sum_of_line_totals(col("quantity"), col("unit_price")).alias("takings"),
        )
        increments_df = (
            join_dimension(item_totals_df, costs_df, "menu_item_id")
            .groupBy(*group_keys)
            .agg(
                F.sum("units").alias("units"),
                *split_sum(revenue, "revenue"),
                *split_sum(
                    exact_row_sum(revenue, -exact_product(col("units"), col("cost"))),
                    "profit",
                ),
            )
        )
        increment_totals(totals, increments_df, group_keys, batch_id)

    return foreach_batch_writer(line_items_df, totals.path, process_batch)


def stream_category_profit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return units sold, revenue and profit per fetch date and menu category."""
    totals = category_profit_store(
        spark, output_dir or new_folder(spark, "category-profit")
    )
    responses_df = stream_table(spark, data_dir, "api_responses")
    run_available_now(
        category_profit_writer(
            responses_df, read_table(spark, data_dir, "menu_items"), totals
        )
    )
    return finalize_split_sums(totals.read(), "revenue", "profit")


def poll_windows_store(spark: SparkSession, path: str) -> VersionedTable:
    columns = "day date, url string, window_start timestamp, polls bigint, failed_polls bigint"
    return VersionedTable(spark, path, columns, "day")


def failure_alerts_writer(
    responses_df: DataFrame, windows: VersionedTable, alerts: VersionedTable
) -> DataStreamWriter:
    """Count polls per sliding window in `windows`, and keep those currently meeting the failure threshold in `alerts`."""
    polls_df = responses_df.select(
        "url", "fetched_at", is_failed_poll().alias("failed")
    )
    group_keys = ("day", "url", "window_start")
    failure_count = col("failed_polls")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        window_start = window("fetched_at", ALERT_WINDOW, ALERT_SLIDE_INTERVAL)["start"]
        increments_df = (
            batch_df.withColumn("window_start", window_start)
            .withColumn("day", utc_date(col("window_start")))
            .groupBy(*group_keys)
            .agg(count("*").alias("polls"), count_if("failed").alias("failed_polls"))
        )
        increment_totals(windows, increments_df, group_keys, batch_id)

        changed_days = windows.partitions_changed_since(alerts.current.mark or 0)
        if changed_days:
            should_alert = (failure_count >= ALERT_MIN_FAILURES) & (
                failure_count * 2 >= col("polls")
            )
            alerts.replace(
                windows.read(changed_days).filter(should_alert),
                changed_days,
                windows.current.version,
            )

    return foreach_batch_writer(polls_df, windows.path, process_batch)


def stream_feed_failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the one-hour sliding windows in which a till met the failure threshold. Later polls can clear an alert."""
    base_dir = output_dir or new_folder(spark, "feed-alerts")
    windows, alerts = (
        poll_windows_store(spark, f"{base_dir}/{name}")
        for name in ("windows", "alerts")
    )
    run_available_now(
        failure_alerts_writer(
            stream_table(spark, data_dir, "api_responses"), windows, alerts
        )
    )
    return alerts.read().drop("day")
