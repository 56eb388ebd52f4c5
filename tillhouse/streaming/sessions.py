"""Sessionise each cafe's orders by inactivity gap. A late order may extend or merge existing sessions."""

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    parse_time,
    period_index,
    utc_date,
)
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.operators.payloads import parse_orders
from tillhouse.sinks.updates import append_new_rows
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.tables import stream_table
from tillhouse.streaming.runner import foreach_batch_writer, run_available_now
from tillhouse.workspace import cached, new_folder

# Maximum gap between consecutive orders in a session. Must be less than a day.
SESSION_GAP_SECONDS = SECONDS_PER_HOUR


def counted_orders_store(spark: SparkSession, path: str) -> VersionedTable:
    columns = "day date, establishment_id bigint, id bigint, order_time timestamp"
    return VersionedTable(spark, path, columns, "day")


def sessions_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the sessions table, partitioned by end date so that sessions too old for a new order can be pruned."""
    columns = (
        "establishment_id bigint, first_order_at timestamp, last_order_at timestamp, "
        "orders bigint, last_day date"
    )
    return VersionedTable(spark, path, columns, "last_day")


def merge_session_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each cafe's intervals that overlap or are at most the session gap apart.

    Intervals with a non-null `last_day` are stored sessions. In the result, `absorbed` lists the stored
    sessions in each merged interval, and `has_news` indicates whether it includes any new interval.
    """
    is_stored = col("last_day").isNotNull()
    cafe_window = Window.partitionBy("establishment_id").orderBy(
        "first_order_at", "last_order_at"
    )
    max_previous_end = F.max("last_order_at").over(
        cafe_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = unix_micros("first_order_at") - unix_micros(max_previous_end)
    return (
        intervals_df.withColumn(
            "opens", gap_micros > SESSION_GAP_SECONDS * MICROS_PER_SECOND
        )
        .withColumn("session", count_if("opens").over(cafe_window))
        .groupBy("establishment_id", "session")
        .agg(
            F.min("first_order_at").alias("first_order_at"),
            F.max("last_order_at").alias("last_order_at"),
            F.sum("orders").alias("orders"),
            collect_list(when(is_stored, struct("first_order_at", "last_day"))).alias(
                "absorbed"
            ),
            bool_or(~is_stored).alias("has_news"),
        )
        .drop("session")
    )


def update_sessions(sessions: VersionedTable, counted_orders: VersionedTable) -> None:
    """Merge the orders added since the last update into the stored sessions.

    Only the partitions for the old and new end dates of changed sessions are rewritten.
    """
    last_processed_version = sessions.current.mark or 0
    changed_days = counted_orders.partitions_changed_since(last_processed_version)
    if not changed_days:
        return
    session_days = sessions.partitions()
    candidate_days = session_days[
        max(bisect_left(session_days, changed_days[0]) - 1, 0) :
    ]

    # Exclude orders that were only rewritten to other files, for example by compaction.
    removed_df, added_df = counted_orders.changes_since(last_processed_version)
    new_orders_df = added_df.join(removed_df, counted_orders.schema.names, "left_anti")

    # Orders in the same gap-length period always share a session, so pre-aggregate to sort at most one row per cafe per hour.
    intervals_df = new_orders_df.groupBy(
        "establishment_id",
        period_index(col("order_time"), SESSION_GAP_SECONDS).alias("period"),
    ).agg(
        F.min("order_time").alias("first_order_at"),
        F.max("order_time").alias("last_order_at"),
        count("*").alias("orders"),
    )
    # Predicate pushdown lets the scan skip sessions that start more than a day after the newest order.
    candidates_df = sessions.read(candidate_days).filter(
        col("first_order_at") < _two_days_after(changed_days[-1])
    )
    merged_df = merge_session_intervals(
        intervals_df.drop("period").unionByName(candidates_df, allowMissingColumns=True)
    )
    with cached(
        merged_df.filter("has_news").withColumn(
            "last_day", utc_date(col("last_order_at"))
        )
    ) as changed_df:
        superseded_df = changed_df.select("establishment_id", inline("absorbed"))
        affected_partitions = sessions.partitions_of(
            changed_df.select("last_day").union(superseded_df.select("last_day"))
        )
        unchanged_df = sessions.read(affected_partitions).join(
            superseded_df, superseded_df.columns, "left_anti"
        )
        sessions.replace(
            unchanged_df.unionByName(changed_df.select(*unchanged_df.columns)),
            affected_partitions,
            counted_orders.current.version,
        )


def _two_days_after(day: str) -> Column:
    return timestamp_seconds(
        (unix_date(lit(day).cast("date")).cast("long") + 2) * SECONDS_PER_DAY
    )


def sessions_writer(
    responses_df: DataFrame, counted_orders: VersionedTable, sessions: VersionedTable
) -> DataStreamWriter:
    orders_df = (
        with_column_no_pushdown(
            parse_orders(responses_df), "order_time", parse_time(col("created_at"))
        )
        .withColumn("day", utc_date(col("order_time")))
        .select(*counted_orders.schema.names)
        .dropna()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_new_rows(counted_orders, batch_df, batch_id)
        update_sessions(sessions, counted_orders)

    return foreach_batch_writer(orders_df, counted_orders.path, process_batch)


def stream_trading_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each cafe's trading sessions, in which consecutive orders are at most an hour apart."""
    base_dir = output_dir or new_folder(spark, "sessions")
    counted_orders = counted_orders_store(spark, f"{base_dir}/orders")
    sessions = sessions_store(spark, f"{base_dir}/sessions")
    run_available_now(
        sessions_writer(
            stream_table(spark, data_dir, "api_responses"), counted_orders, sessions
        )
    )
    return sessions.read().drop("last_day")
