"""Join each landed order file to the items file from the same run.

An order is written immediately as unmatched and updated if its items arrive later. A stream-stream
outer join would buffer it until the watermark passes, and would never emit the last unmatched orders.
"""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    size,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import CENTS_SCALE, exact_array_sum, round_to_cents
from tillhouse.functions.times import SECONDS_PER_HOUR, MICROS_PER_SECOND, utc_date
from tillhouse.operators.joins import join_dimension
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.landed import (
    FILE_COLUMNS,
    parse_landed_item_lists,
    parse_landed_orders,
)
from tillhouse.sources.tables import stream_table
from tillhouse.streaming.runner import foreach_batch_writer, run_available_now
from tillhouse.workspace import new_folder

# Maximum difference between the landing times of the two files. Must be less than a day.
MATCH_WINDOW_SECONDS = SECONDS_PER_HOUR


def arrivals_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the table that summarises each valid landed file. Items files have a non-null `item_count`."""
    columns = (
        "day date, file_id bigint, run_id bigint, landed_at timestamp, "
        "order_id bigint, total_amount double, item_count int, items_total double"
    )
    return VersionedTable(spark, path, columns, "day")


def matches_store(spark: SparkSession, path: str) -> VersionedTable:
    columns = (
        "day date, run_id bigint, order_id bigint, total_amount double, "
        "matched boolean, item_count int, items_total double"
    )
    return VersionedTable(spark, path, columns, "day")


def _with_adjacent_days(days: Iterable[str]) -> set[str]:
    dates = [datetime.date.fromisoformat(day) for day in days]
    return {
        str(date + datetime.timedelta(offset))
        for date in dates
        for offset in (-1, 0, 1)
    }


def refresh_matches(matches: VersionedTable, arrivals: VersionedTable) -> None:
    """Recompute the matches for days with newly landed files and for the adjacent days."""
    affected_days = _with_adjacent_days(
        arrivals.partitions_changed_since(matches.current.mark or 0)
    )
    if not affected_days:
        return
    is_items_file = col("item_count").isNotNull()
    orders_df = (
        arrivals.read(affected_days)
        .filter(~is_items_file)
        .drop("item_count", "items_total")
    )
    # Each run should have one items file. If there are several, keep the earliest.
    earliest_file = F.min(
        struct("landed_at", "file_id", "item_count", "items_total")
    ).alias("items")
    items_df = (
        arrivals.read(_with_adjacent_days(affected_days))
        .filter(is_items_file)
        .groupBy("run_id")
        .agg(earliest_file)
    )

    gap_micros = F.abs(unix_micros("landed_at") - unix_micros("items.landed_at"))
    is_matched = coalesce(
        gap_micros <= MATCH_WINDOW_SECONDS * MICROS_PER_SECOND, lit(False)
    )
    joined_df = join_dimension(orders_df, items_df, "run_id").withColumns(
        {
            "matched": is_matched,
            "item_count": when(is_matched, col("items.item_count")),
            "items_total": when(is_matched, col("items.items_total")),
        }
    )
    matches.replace(joined_df, affected_days, arrivals.current.version)


def matching_writer(
    files_df: DataFrame, arrivals: VersionedTable, matches: VersionedTable
) -> DataStreamWriter:
    orders_df = parse_landed_orders(files_df).select(
        *FILE_COLUMNS, col("id").alias("order_id"), "total_amount"
    )
    items_total = exact_array_sum(
        transform("items", lambda item: item["quantity"] * item["unit_price"]),
        CENTS_SCALE,
    )
    item_lists_df = parse_landed_item_lists(files_df).select(
        *FILE_COLUMNS,
        size("items").alias("item_count"),
        round_to_cents(items_total).alias("items_total"),
    )
    combined_df = orders_df.unionByName(item_lists_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not arrivals.has_reached(batch_id):
            arrivals.append(batch_df, batch_id)
        refresh_matches(matches, arrivals)

    return foreach_batch_writer(
        combined_df.withColumn("day", utc_date(col("landed_at"))),
        arrivals.path,
        process_batch,
    )


def stream_match_orders_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each landed order, with its item count and total if the items landed within an hour of it."""
    base_dir = output_dir or new_folder(spark, "matches")
    arrivals = arrivals_store(spark, f"{base_dir}/arrivals")
    matches = matches_store(spark, f"{base_dir}/matches")
    run_available_now(
        matching_writer(
            stream_table(spark, data_dir, "landed_files"), arrivals, matches
        )
    )
    return matches.read().drop("day")
