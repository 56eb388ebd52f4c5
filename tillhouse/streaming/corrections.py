"""Running totals per cafe, where the latest version of an order supersedes earlier versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import (
    finalize_split_sums,
    exceeds_decimal_range,
    split_sum_ddl,
    split_sum,
    recompute_excess,
)
from tillhouse.operators.payloads import filter_successful_responses
from tillhouse.plans.merges import merge_orders, order_changes, open_orders_table
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.tables import stream_table
from tillhouse.streaming.runner import foreach_batch_writer, run_available_now
from tillhouse.workspace import cached, new_folder

_CAFE_KEY = "establishment_id"


def cafe_totals_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the cafe totals table, partitioned by blocks of 4,096 cafe IDs so that small updates rewrite few rows."""
    columns = f"{_CAFE_KEY} bigint, orders bigint, {split_sum_ddl('revenue')}, last_fetched_at timestamp"
    return VersionedTable(spark, path, columns, f"pmod({_CAFE_KEY} div 4096, 256)")


def latest_times_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table of each cafe's latest `fetched_at` per bucket of the orders table."""
    return VersionedTable(
        spark,
        path,
        f"bucket string, {_CAFE_KEY} bigint, fetched_at timestamp",
        "bucket",
    )


def refresh_latest_times(latest_times: VersionedTable, orders: VersionedTable) -> None:
    """Recompute the latest fetch times, reading only the order buckets changed since the last refresh."""
    if buckets := orders.partitions_changed_since(latest_times.current.mark or 0):
        grouped = orders.read(buckets).groupBy(
            orders.label().alias("bucket"), _CAFE_KEY
        )
        latest_times.replace(
            grouped.agg(F.max("fetched_at").alias("fetched_at")),
            buckets,
            orders.current.version,
        )


def refresh_cafe_totals(
    totals: VersionedTable, latest_times: VersionedTable, orders: VersionedTable
) -> None:
    """Incrementally update the totals with the changes to `orders` since the last refresh.

    Counts and sums are updated by their deltas, except for amounts beyond the decimal range, which are
    recomputed. A maximum timestamp cannot be retracted either, so it is looked up in `latest_times`, but
    only when a cafe's latest order was removed and no newer one was added.
    """
    if orders.current.version == 0 or totals.has_reached(orders.current.version):
        return
    refresh_latest_times(latest_times, orders)
    sign = col("sign")
    fetched_at = col("fetched_at")
    with order_changes(orders, totals.current.mark or 0) as changes_df:
        deltas_df = changes_df.groupBy(_CAFE_KEY).agg(
            F.sum(sign).alias("orders"),
            *split_sum(sign * col("total_amount"), "revenue"),
            bool_or(exceeds_decimal_range(col("total_amount"))).alias("huge"),
            F.max(when(sign > 0, fetched_at)).alias("added"),
            F.max(when(sign < 0, fetched_at)).alias("removed"),
        )
        with cached(deltas_df):
            affected_partitions = totals.partitions_of(deltas_df)
            updated_df = _apply_deltas(totals.read(affected_partitions), deltas_df)
            if deltas_df.filter("huge").count():
                updated_df = recompute_excess(
                    updated_df, "revenue", orders.read(), "total_amount", [_CAFE_KEY]
                )
            with cached(updated_df):
                totals.replace(
                    _fill_latest_times(updated_df, latest_times),
                    affected_partitions,
                    orders.current.version,
                )


def _apply_deltas(totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Add the deltas to the totals, setting `last_fetched_at` to null where it is no longer known."""
    max_stored = F.max("last_fetched_at")
    max_added = F.max("added")
    max_removed = F.max("removed")
    is_latest_retracted = (max_removed == max_stored) & (
        max_added.isNull() | (max_added < max_stored)
    )
    last_fetched_at = when(is_latest_retracted, None).otherwise(
        greatest(max_stored, max_added)
    )
    sums = [F.sum(name).alias(name) for name in ("orders", "revenue", "revenue_excess")]
    return (
        totals_df.unionByName(deltas_df, allowMissingColumns=True)
        .groupBy(_CAFE_KEY)
        .agg(*sums, last_fetched_at.alias("last_fetched_at"))
        .filter(col("orders") > 0)
    )


def _fill_latest_times(totals_df: DataFrame, latest_times: VersionedTable) -> DataFrame:
    # Wrapping the key in a struct makes the join null-safe, so orders with a null cafe ID also match.
    join_key = struct(_CAFE_KEY).alias("cafe")
    if totals_df.filter(col("last_fetched_at").isNull()).isEmpty():
        return totals_df
    lookup_df = (
        latest_times.read().groupBy(join_key).agg(F.max("fetched_at").alias("found"))
    )
    return (
        totals_df.select("*", join_key)
        .join(lookup_df, "cafe", "left")
        .withColumn("last_fetched_at", coalesce("last_fetched_at", "found"))
    )


def corrected_totals_writer(
    responses_df: DataFrame,
    orders: VersionedTable,
    latest_times: VersionedTable,
    totals: VersionedTable,
) -> DataStreamWriter:
    def process_batch(batch_df: DataFrame, _: int) -> None:
        # The merge is idempotent, so the batch ID is not needed.
        merge_orders(orders, batch_df)
        refresh_cafe_totals(totals, latest_times, orders)

    return foreach_batch_writer(
        filter_successful_responses(responses_df).drop("url"),
        orders.path,
        process_batch,
    )


def stream_corrected_cafe_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the order count, revenue and latest fetch time per cafe, counting each order once."""
    base_dir = output_dir or new_folder(spark, "cafe-totals")
    orders = open_orders_table(spark, f"{base_dir}/orders")
    latest_times = latest_times_store(spark, f"{base_dir}/latest_times")
    totals = cafe_totals_store(spark, f"{base_dir}/totals")
    run_available_now(
        corrected_totals_writer(
            stream_table(spark, data_dir, "api_responses"), orders, latest_times, totals
        )
    )
    return finalize_split_sums(totals.read(), "revenue")
