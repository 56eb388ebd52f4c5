"""Incrementally maintain the daily sales summary per cafe from the orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from tillhouse.functions.money import (
    exceeds_decimal_range,
    combine_split_sum,
    split_sum_ddl,
    split_sum,
    sum_to_cents,
    recompute_excess,
)
from tillhouse.functions.times import parse_time, utc_date
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.plans.merges import merge_orders, order_changes, open_orders_table
from tillhouse.sinks.updates import increment_totals, read_change_feed
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.tables import read_table
from tillhouse.workspace import new_folder

CAFE_DAY_KEYS = ("establishment_id", "order_date")


def open_summary_table(spark: SparkSession, path: str) -> VersionedTable:
    schema_ddl = f"establishment_id bigint, order_date date, orders bigint, {split_sum_ddl('revenue')}"
    return VersionedTable(spark, path, schema_ddl, "order_date")


def refresh_summary(
    summary_table: VersionedTable, orders_table: VersionedTable
) -> None:
    """Apply the changes made to `orders_table` since the last refresh.

    Only date partitions whose totals change are rewritten, and (cafe, date) rows with no remaining
    orders are deleted. The summary checkpoints the last processed orders version, so it also picks
    up merges from jobs that stopped before refreshing it.
    """
    sign = col("sign")
    amount = col("total_amount")
    has_overflow = bool_or(exceeds_decimal_range(amount)).alias("huge")

    def add_order_date(df: DataFrame) -> DataFrame:
        return with_column_no_pushdown(
            df, "order_date", utc_date(parse_time(col("created_at")))
        ).dropna(subset=list(CAFE_DAY_KEYS))

    def finalise_totals(totals_df: DataFrame) -> DataFrame:
        if increments_df.filter("huge").count():
            totals_df = recompute_excess(
                totals_df,
                "revenue",
                add_order_date(orders_table.read()),
                "total_amount",
                CAFE_DAY_KEYS,
            )
        return totals_df.filter(col("orders") > 0)

    with order_changes(orders_table, summary_table.current.mark or 0) as changes_df:
        increments_df = (
            add_order_date(changes_df)
            .groupBy(*CAFE_DAY_KEYS)
            .agg(
                F.sum(sign).alias("orders"),
                *split_sum(sign * amount, "revenue"),
                has_overflow,
            )
            .filter("orders != 0 or revenue != 0 or huge")
        )
        increment_totals(
            summary_table,
            increments_df,
            CAFE_DAY_KEYS,
            orders_table.current.version,
            finalise_totals,
        )


def summary_changes(summary_table: VersionedTable, since_version: int) -> DataFrame:
    """Return before and after totals for each (cafe, date) that changed since `since_version`."""
    is_preimage = col("sign") < 0
    is_postimage = col("sign") > 0
    order_count = col("orders")
    revenue = combine_split_sum("revenue")
    return (
        read_change_feed(summary_table, since_version)
        .groupBy(*CAFE_DAY_KEYS)
        .agg(
            F.sum(when(is_preimage, order_count).otherwise(0)).alias("orders_before"),
            F.sum(when(is_postimage, order_count).otherwise(0)).alias("orders_after"),
            sum_to_cents(when(is_preimage, revenue)).alias("revenue_before"),
            sum_to_cents(when(is_postimage, revenue)).alias("revenue_after"),
        )
        .filter("orders_before != orders_after or revenue_before != revenue_after")
    )


def refresh_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the polled orders, refresh the daily summary and return the changed totals."""
    base_dir = output_dir or new_folder(spark, "daily-sales")
    orders_table = open_orders_table(
        spark, f"{base_dir}/orders", read_table(spark, data_dir, "sales_orders")
    )
    summary_table = open_summary_table(spark, f"{base_dir}/daily_sales")
    refresh_summary(summary_table, orders_table)
    previous_version = summary_table.current.version

    merge_orders(orders_table, read_table(spark, data_dir, "api_responses"))
    refresh_summary(summary_table, orders_table)
    return summary_changes(summary_table, previous_version)
