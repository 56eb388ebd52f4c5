"""Move old orders and their lines from the live fact tables to an archive.

The archive is a separate warehouse, usually on cheaper storage, so a move takes two commits. The
first appends the rows to both archive fact tables and publishes a marker that records the cut-off and
the source release. The second deletes the rows from both live fact tables and publishes the same
marker there. Mismatched markers therefore indicate an interrupted move and hold everything needed
to resume it, even if more sales were loaded or the tables were compacted in the meantime.

Only live folders that contain rows to archive are rewritten. A monthly folder that is archived in full
is copied unchanged and then dropped, without a join or a shuffle.
"""

import hashlib
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit, when

from tillhouse.functions.money import sum_to_cents
from tillhouse.functions.times import month_label, utc_date
from tillhouse.operators.enrich import enrich_order_items, enrich_orders
from tillhouse.operators.joins import salted_lookup
from tillhouse.operators.layout import repartition_for_write
from tillhouse.plans.warehouse import ITEMS_TABLE, ORDERS_TABLE
from tillhouse.sinks.releases import TableLayout, Release, evaluate_folder_predicates
from tillhouse.sinks.warehouse import ParquetLoad, ParquetWarehouse
from tillhouse.sources.tables import read_table
from tillhouse.tasks import run_concurrently
from tillhouse.workspace import materialise, new_folder

CUTOFF_DATES = (date(2023, 7, 1), date(2024, 1, 15))

# The amount column of each fact table.
FACT_AMOUNT_COLUMNS = {ORDERS_TABLE: "total_amount", ITEMS_TABLE: "total_price"}
MONTHLY_LAYOUT = TableLayout(partition_by="order_month")
ARCHIVE_MARKER = "archived"


def append_history(
    orders_df: DataFrame, items_df: DataFrame, live: ParquetWarehouse
) -> None:
    """Append raw orders and lines to the live fact tables, partitioned by order month so a move rewrites one month."""
    orders_df = enrich_orders(orders_df).withColumn("order_month", _order_month())
    lines_df = salted_lookup(
        enrich_order_items(items_df),
        _months_by_order(orders_df, "order_month"),
        "order_id",
    )
    with live.load() as load:
        _append_by_month(
            load,
            {
                ORDERS_TABLE: _repartition_by_month(orders_df),
                ITEMS_TABLE: _repartition_by_month(lines_df),
            },
        )


def archive_before(
    live: ParquetWarehouse, archive: ParquetWarehouse, cut_off: date
) -> None:
    """Move all orders created before the UTC date `cut_off`, and their lines, to the archive.

    Orders without a timestamp and orphaned lines stay live. Late-arriving lines of an archived order
    are moved on the next run. The live fact tables may have any layout.
    """
    recover_interrupted_archive(live, archive)
    source_release = live.release()
    move = _Move.planned(
        source_release,
        _find_matching_release(archive, source_release),
        cut_off.isoformat(),
    )
    if any(move.folders.values()):
        marker = json.dumps(
            {
                "cut_off": move.cut_off,
                "live": source_release.number,
                "digest": _release_digest(source_release),
            }
        )
        # Fails if another move has committed to the archive since `source_release`, which prevents duplicates.
        load = ParquetLoad(
            archive,
            {ARCHIVE_MARKER: (source_release.marks.get(ARCHIVE_MARKER), marker)},
        )
        _append_by_month(
            load, {table: move.leaving(table) for table in FACT_AMOUNT_COLUMNS}
        )
        load.publish()
        move.clear(live, marker)


def recover_interrupted_archive(
    live: ParquetWarehouse, archive: ParquetWarehouse
) -> None:
    """Delete from the live fact tables any rows that an interrupted move already archived.

    If the source folders have since been rewritten, the move is rolled back and retried.
    """
    archive_release = archive.release()
    live_release = live.release()
    matching_release = _find_matching_release(archive, live_release)
    if matching_release.number >= archive_release.number:
        return
    pending_marker = json.loads(archive_release.marks[ARCHIVE_MARKER])
    source_release = live.release(min(pending_marker["live"], live_release.number))
    if _release_digest(source_release) != pending_marker["digest"]:
        raise _archive_mismatch_error(archive, live_release)
    move = _Move.planned(source_release, archive_release, pending_marker["cut_off"])
    if all(
        folders <= live_release.table(table).folders
        for table, folders in move.folders.items()
    ):
        move.clear(live, archive_release.marks[ARCHIVE_MARKER])
    else:
        replace(matching_release, number=archive_release.number + 1).publish()
        archive_before(live, archive, date.fromisoformat(move.cut_off))


def read_all_sales(
    live: ParquetWarehouse, archive: ParquetWarehouse
) -> dict[str, DataFrame]:
    """Union the live and archived rows of each fact table, tagged by `store`. Each row appears once, even mid-move."""
    live_release = live.release()
    releases = {
        "live": live_release,
        "archive": _find_matching_release(archive, live_release),
    }

    def read_fact_table(table: str) -> DataFrame:
        releases_with_table = {
            name: release
            for name, release in releases.items()
            if table in release.tables
        }
        store_dfs = [
            release.read(table).withColumn("store", lit(name))
            for name, release in releases_with_table.items()
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), store_dfs
        )

    return {table: read_fact_table(table) for table in FACT_AMOUNT_COLUMNS}


def _find_matching_release(archive: ParquetWarehouse, live_release: Release) -> Release:
    """Return the latest archive release that contains exactly the rows moved out of `live_release`."""
    release = archive.release()
    while release.marks.get(ARCHIVE_MARKER) != live_release.marks.get(ARCHIVE_MARKER):
        if release.number == 0:
            raise _archive_mismatch_error(archive, live_release)
        release = archive.release(release.number - 1)
    return release


def _release_digest(release: Release) -> str:
    """Hash a release's folder names. These are unique per write, so the digest differs across warehouses."""
    folders = sorted(
        folder for table in release.tables.values() for folder in table.folders
    )
    return hashlib.sha256(json.dumps(folders).encode()).hexdigest()


def _archive_mismatch_error(
    archive: ParquetWarehouse, live_release: Release
) -> ValueError:
    return ValueError(f"{archive.root} is not the archive of {live_release.root}")


@dataclass(frozen=True)
class _Move:
    """Archival plan for one live release: the `old` order ids and the `folders` that contain their rows.

    `whole` is the subset of folders in which every row is archived and keeps its month partition.
    """

    live: Release
    cut_off: str
    old: DataFrame
    folders: dict[str, frozenset[str]]
    whole: dict[str, frozenset[str]]

    @classmethod
    def planned(
        cls, live_release: Release, archive_release: Release, cut_off: str
    ) -> "_Move":
        releases = [
            release
            for release in (live_release, archive_release)
            if ORDERS_TABLE in release.tables
        ]
        orders_df = reduce(
            DataFrame.union,
            [
                release.read(ORDERS_TABLE).select("id", "created_at")
                for release in releases
            ],
        )
        old_orders_df = materialise(
            _months_by_order(orders_df.filter(_before(cut_off)), "moves_to"),
            "old-orders",
        )
        move = cls(live_release, cut_off, old_orders_df, {}, {})

        def classify_folders(table: str) -> dict[str, frozenset[str]]:
            target_month = col("moves_to")
            is_monthly = live_release.table(table).layout == MONTHLY_LAYOUT
            keeps_partition = (
                target_month.isNotNull() & target_month.eqNullSafe(col("order_month"))
                if is_monthly
                else lit(False)
            )
            tagged_df = move._judged(table, live_release.located(table))
            return evaluate_folder_predicates(
                tagged_df, moving=count(target_month) > 0, whole=every(keeps_partition)
            )

        results = run_concurrently(
            live_release.spark,
            {table: partial(classify_folders, table) for table in FACT_AMOUNT_COLUMNS},
        )
        affected_folders, whole_folders = (
            {table: results[table][name] for table in FACT_AMOUNT_COLUMNS}
            for name in ("moving", "whole")
        )
        return cls(
            live_release, cut_off, old_orders_df, affected_folders, whole_folders
        )

    def leaving(self, table: str) -> DataFrame:
        """Return the rows to archive, partitioned so that each month is written by few tasks."""
        df = self._to_sort_out(table).filter(col("moves_to").isNotNull())
        df = _repartition_by_month(
            df.withColumn("order_month", col("moves_to")).drop("moves_to")
        )
        return (
            df.unionByName(self.live.read(table, self.whole[table]))
            if self.whole[table]
            else df
        )

    def clear(self, live: ParquetWarehouse, marker: str) -> None:
        """Delete the archived rows by replacing the affected live folders with their retained rows."""

        def rewrite_table(table: str) -> None:
            tagged_df = self._to_sort_out(table)
            retained_df = tagged_df.filter(col("moves_to").isNull()).drop("moves_to")
            layout = self.live.table(table).layout
            if layout.partition_by:
                retained_df = repartition_for_write(retained_df, layout.partition_by)
            load.append(table, retained_df, layout, instead_of=self.folders[table])

        with live.load({ARCHIVE_MARKER: marker}) as load:
            run_concurrently(
                live.spark,
                {table: partial(rewrite_table, table) for table in FACT_AMOUNT_COLUMNS},
            )

    def _to_sort_out(self, table: str) -> DataFrame:
        return self._judged(
            table, self.live.read(table, self.folders[table] - self.whole[table])
        )

    def _judged(self, table: str, df: DataFrame) -> DataFrame:
        """Add `moves_to`: the row's target month in the archive, or null if it stays live."""
        if table == ORDERS_TABLE:
            return df.withColumn(
                "moves_to", when(_before(self.cut_off), _order_month())
            )
        return salted_lookup(df, self.old, "order_id")


def _before(cut_off: str) -> Column:
    return col("created_at") < lit(f"{cut_off}T00:00:00Z").cast("timestamp")


def _order_month() -> Column:
    return month_label(utc_date(col("created_at")))


def _months_by_order(orders_df: DataFrame, month_col: str) -> DataFrame:
    return orders_df.groupBy(col("id").alias("order_id")).agg(
        F.min(_order_month()).alias(month_col)
    )


def _repartition_by_month(df: DataFrame) -> DataFrame:
    return repartition_for_write(df, "order_month")


def _append_by_month(load: ParquetLoad, fact_tables: dict[str, DataFrame]) -> None:
    writes = {
        table: partial(load.append, table, df, MONTHLY_LAYOUT)
        for table, df in fact_tables.items()
    }
    run_concurrently(load.warehouse.spark, writes)


def archive_old_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_offs: Sequence[date] = CUTOFF_DATES,
) -> DataFrame:
    """Archive the sales before each cut-off in turn, then return totals by store, table and month.

    The live fact tables are loaded from the sales history only if they do not exist yet.
    """
    base_dir = output_dir or new_folder(spark, "sales")
    live, archive = (
        ParquetWarehouse(spark, f"{base_dir}/{store}") for store in ("live", "archive")
    )
    if not live.release().tables:
        orders_df, items_df = (
            read_table(spark, data_dir, name)
            for name in ("sales_orders", "sales_orders_items")
        )
        append_history(orders_df, items_df, live)
    for cut_off in cut_offs:
        archive_before(live, archive, cut_off)

    amount_dfs = [
        fact_df.select(
            "store",
            lit(table).alias("table_name"),
            "order_month",
            col(FACT_AMOUNT_COLUMNS[table]).alias("amount"),
        )
        for table, fact_df in read_all_sales(live, archive).items()
    ]
    grouped = reduce(DataFrame.union, amount_dfs).groupBy(
        "store", "table_name", "order_month"
    )
    return grouped.agg(
        count("*").alias("row_count"), sum_to_cents(col("amount")).alias("amount")
    )
