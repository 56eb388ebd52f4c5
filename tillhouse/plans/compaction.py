"""Compact the small files created by frequent appends to a table."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, create_map, lit, pmod, xxhash64

from tillhouse import storage
from tillhouse.functions.money import sum_to_cents
from tillhouse.functions.times import utc_date, utc_hour
from tillhouse.operators.enrich import enrich_order_items
from tillhouse.sinks.versioned import VersionedTable, label_of
from tillhouse.sources.landed import parse_landed_items
from tillhouse.sources.tables import read_table
from tillhouse.workspace import new_folder

TARGET_FILE_BYTES = 256 * 2**20


@dataclass(frozen=True)
class PartitionStats:
    """File count and total size in bytes of one partition."""

    files: int = 0
    size: int = 0


def get_partition_stats(
    table: VersionedTable, folders: frozenset[str]
) -> dict[str, PartitionStats]:
    """Return per-partition stats for the given data folders, using only file listings."""
    stats = {}
    for folder in folders:
        num_files, size_bytes = storage.folder_size(
            table.spark, f"{table.path}/data/{folder}"
        )
        subtotal = stats.get(label_of(folder), PartitionStats())
        stats[label_of(folder)] = PartitionStats(
            subtotal.files + num_files, subtotal.size + size_bytes
        )
    return stats


def _count_rows_by_partition(table: VersionedTable, df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(table.label()).count().collect())


def _lookup_by_partition(
    table: VersionedTable, values_by_partition: Mapping[str, int]
) -> Column:
    map_entries = chain.from_iterable(
        (lit(partition), lit(value)) for partition, value in values_by_partition.items()
    )
    return create_map(*map_entries).cast("map<string,bigint>")[table.label()]


def compact(
    table: VersionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> tuple[dict[str, PartitionStats], dict[str, PartitionStats]]:
    """Rewrite each partition that has more files than its size requires. Other partitions are not read.

    Row counts are validated before the commit, and readers see the old files until then. Returns
    the partition stats before and after compaction.
    """
    stats_before = get_partition_stats(table, table.current.folders)
    target_file_counts = {
        partition: math.ceil(stats.size / target_bytes)
        for partition, stats in stats_before.items()
    }
    to_compact = {
        partition: num_files
        for partition, num_files in target_file_counts.items()
        if num_files < stats_before[partition].files
    }
    if not to_compact:
        return stats_before, stats_before

    # Hashing the source file and row index spreads even identical rows and is deterministic across task retries.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    staged_folders = table.stage(
        table.read(to_compact),
        pmod(position_hash, _lookup_by_partition(table, to_compact)),
    )
    if _count_rows_by_partition(
        table, table.read_folders(staged_folders)
    ) != _count_rows_by_partition(table, table.read(to_compact)):
        raise RuntimeError(
            f"the rewritten files of {table.path} hold other rows than the old ones"
        )
    table.commit(staged_folders, replacing=to_compact)
    return stats_before, stats_before | get_partition_stats(table, staged_folders)


def open_items_table(spark: SparkSession, path: str) -> VersionedTable:
    schema_ddl = (
        "file_id bigint, id bigint, menu_item_id bigint, order_id bigint, quantity bigint, "
        "unit_price double, total_price double, load_date date"
    )
    return VersionedTable(spark, path, schema_ddl, "load_date")


def append_hourly(table: VersionedTable, files_df: DataFrame) -> None:
    """Append the order lines from landed item files, writing separate files for each landing hour."""
    landed_at = col("landed_at")
    lines_df = enrich_order_items(parse_landed_items(files_df)).withColumn(
        "load_date", utc_date(landed_at)
    )
    table.commit(
        table.stage(lines_df, file_per=utc_hour(landed_at), may_split=True),
        replacing=(),
    )


def compact_order_items_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the order items fact table by day, loading it first if it is new, and return a daily summary."""
    table = open_items_table(spark, output_dir or new_folder(spark, "order-items"))
    if table.current.version == 0:
        append_hourly(table, read_table(spark, data_dir, "landed_files"))
    file_counts = [
        _lookup_by_partition(
            table,
            {partition: stats.files for partition, stats in partition_stats.items()},
        ).alias(name)
        for name, partition_stats in zip(
            ("files_before", "files_after"), compact(table)
        )
    ]
    daily_totals_df = (
        table.read()
        .groupBy("load_date")
        .agg(
            count("*").alias("row_count"),
            sum_to_cents(col("total_price")).alias("total"),
        )
    )
    return daily_totals_df.select("*", *file_counts)
