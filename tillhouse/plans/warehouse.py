"""Warehouse load that overwrites two dimension tables and appends to two fact tables."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, unix_date

from tillhouse import schemas
from tillhouse.functions.money import sum_to_cents
from tillhouse.functions.times import SECONDS_PER_HOUR, period_start, utc_date
from tillhouse.operators.enrich import (
    enrich_cafes,
    enrich_menu,
    enrich_order_items,
    enrich_orders,
)
from tillhouse.operators.payloads import DELIVERY_COLUMNS
from tillhouse.sinks import landing
from tillhouse.sinks.releases import TableLayout
from tillhouse.sinks.warehouse import LoadTransaction, ParquetWarehouse, Warehouse
from tillhouse.sources.files import read_csv
from tillhouse.sources.landed import parse_landed_items, parse_landed_orders
from tillhouse.sources.tables import (
    empty_dataframe,
    read_table,
    stream_parquet_recursive,
)
from tillhouse.streaming.runner import run_available_now, warehouse_writer
from tillhouse.tasks import NO_RETRIES, RetryPolicy, run_concurrently
from tillhouse.workspace import new_folder

# Warehouse table names.
CAFES_TABLE = "cafes_table"
MENU_TABLE = "menu_items_table"
ORDERS_TABLE = "orders_table"
ITEMS_TABLE = "orders_items_table"

# Landing zone folder where the loads accumulate sales, separate from the extract-only folders.
LANDED_FOLDER = "hourly"
# Progress marker that tracks how much of the landed data both fact tables have ingested.
LANDED_MARKER = "landed_sales"

# Table name -> (grouping label expression, column summed for the control total).
CONTROL_TOTAL_COLUMNS = {
    CAFES_TABLE: ("establishment_type", "avg_seats"),
    MENU_TABLE: ("price_category", "gross_margin"),
    ORDERS_TABLE: ("day_period", "total_amount"),
    ITEMS_TABLE: ("'all'", "total_price"),
}
_FACTS = {
    ORDERS_TABLE: (landing.ORDERS, enrich_orders),
    ITEMS_TABLE: (landing.ITEMS, enrich_order_items),
}


@dataclass(frozen=True)
class SourcePaths:
    """Input paths for the polled API responses (Parquet) and the cafe and menu files (CSV)."""

    responses: str
    cafes: str
    menu: str


def load_cafes(
    spark: SparkSession, csv_path: str, warehouse: Warehouse | LoadTransaction
) -> None:
    """Overwrite the cafe dimension with the enriched cafe file."""
    warehouse.replace(
        CAFES_TABLE, enrich_cafes(read_csv(spark, csv_path, schemas.CAFES))
    )


def load_menu(
    spark: SparkSession, csv_path: str, warehouse: Warehouse | LoadTransaction
) -> None:
    """Overwrite the menu dimension with the enriched menu file."""
    warehouse.replace(
        MENU_TABLE, enrich_menu(read_csv(spark, csv_path, schemas.MENU_ITEMS))
    )


def append_orders(orders: DataFrame, warehouse: Warehouse | LoadTransaction) -> None:
    """Enrich raw orders and append them without deduplicating redelivered orders."""
    warehouse.append(ORDERS_TABLE, enrich_orders(orders))


def append_order_items(
    items: DataFrame, warehouse: Warehouse | LoadTransaction
) -> None:
    """Enrich raw order lines and append them."""
    warehouse.append(ITEMS_TABLE, enrich_order_items(items))


def load_warehouse(
    spark: SparkSession,
    sources: SourcePaths,
    landing_dir: str,
    warehouse: Warehouse,
    loaded_by: str = "load",
    retries: RetryPolicy = NO_RETRIES,
) -> str:
    """Land new responses, then concurrently overwrite both dimensions and append to both fact tables.

    All four tables are committed atomically, together with one progress marker for the fact tables.
    A run can therefore be interrupted or retried at any point: an order is never visible without its
    lines, and each response is loaded into each fact table exactly once. Checkpoints are stored under
    `landing_dir`, so it must be dedicated to this warehouse and shared by runs of every type.

    Fact rows record the run in `loaded_by` and the UTC hour the sale was fetched in `run_hour`.
    A failed step is retried independently according to `retries`, after which its error is raised.
    Returns the directory containing the landed sales.
    """
    landed_dir = f"{landing_dir}/{LANDED_FOLDER}"
    checkpoint_dir = f"{landing_dir}/_checkpoints"

    def land_responses() -> None:
        # Fact tables are partitioned by day, and every task with rows for a day writes a file to that partition.
        fetch_day = unix_date(utc_date(col("fetched_at")))
        responses = stream_parquet_recursive(
            spark, sources.responses, schemas.API_RESPONSES, lot=fetch_day
        )
        run_available_now(
            landing.landing_writer(responses, landed_dir, f"{checkpoint_dir}/landing")
        )

    def append_fact(table: str, lines: DataFrame, txn: LoadTransaction) -> None:
        record_type, enrich = _FACTS[table]
        enriched = with_run_hour(enrich(landing.parse_lines(lines, record_type))).drop(
            *DELIVERY_COLUMNS
        )
        with_lineage = enriched.withColumns(
            {"loaded_by": lit(loaded_by), "run_date": utc_date(col("run_hour"))}
        )
        txn.append(table, with_lineage, TableLayout(partition_by="run_date"))

    def write_batch(lines: DataFrame, txn: LoadTransaction) -> None:
        dimension_tasks = {
            CAFES_TABLE: partial(load_cafes, spark, sources.cafes, txn),
            MENU_TABLE: partial(load_menu, spark, sources.menu, txn),
        }
        run_concurrently(
            spark,
            dimension_tasks
            | {table: partial(append_fact, table, lines, txn) for table in _FACTS},
            retries,
        )

    retries.run("landing", land_responses)
    lines = landing.stream_sale_lines(spark, landed_dir)
    previous_marker = warehouse.mark(LANDED_MARKER)
    run_available_now(
        warehouse_writer(
            lines,
            f"{checkpoint_dir}/facts",
            warehouse,
            LANDED_MARKER,
            write_batch,
            retries,
        )
    )
    if warehouse.mark(LANDED_MARKER) == previous_marker:
        with warehouse.load(retries=retries) as txn:
            write_batch(empty_dataframe(spark, lines.schema), txn)
    return landed_dir


def with_run_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("run_hour", period_start(col("fetched_at"), SECONDS_PER_HOUR))


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total per table and label, for reconciling a load."""
    labelled_dfs = [
        df.selectExpr(
            f"'{table}' as table_name",
            f"{label} as label",
            f"double({value_column}) as value",
        )
        for (table, (label, value_column)), df in zip(
            CONTROL_TOTAL_COLUMNS.items(),
            warehouse.read_together(*CONTROL_TOTAL_COLUMNS),
        )
    ]
    return (
        reduce(DataFrame.unionByName, labelled_dfs)
        .groupBy("table_name", "label")
        .agg(
            count("*").alias("row_count"), sum_to_cents(col("value")).alias("value_sum")
        )
    )


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total per table, including empty tables."""

    def compute_totals(table: str, df: DataFrame) -> DataFrame:
        _, value_column = CONTROL_TOTAL_COLUMNS[table]
        control_total = sum_to_cents(col(value_column)).alias("value_sum")
        return df.agg(
            lit(table).alias("table_name"), count("*").alias("row_count"), control_total
        )

    return reduce(
        DataFrame.union,
        map(
            compute_totals,
            CONTROL_TOTAL_COLUMNS,
            warehouse.read_together(*CONTROL_TOTAL_COLUMNS),
        ),
    )


def orders_by_date(warehouse: Warehouse) -> DataFrame:
    """Return daily row count, distinct order count and revenue; differing counts indicate duplicates."""
    return (
        warehouse.read(ORDERS_TABLE)
        .groupBy("order_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("order_count"),
            sum_to_cents(col("total_amount")).alias("revenue"),
        )
    )


def load_orders_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the landed order files to the orders fact table and return the table."""
    warehouse = ParquetWarehouse(spark, output_dir or new_folder(spark, "warehouse"))
    orders = parse_landed_orders(read_table(spark, data_dir, "landed_files"))
    append_orders(orders.select("file_id", *schemas.ORDER.names), warehouse)
    return warehouse.read(ORDERS_TABLE)


def load_order_items_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the landed item files to the order items fact table and return the table."""
    warehouse = ParquetWarehouse(spark, output_dir or new_folder(spark, "warehouse"))
    items = parse_landed_items(read_table(spark, data_dir, "landed_files"))
    append_order_items(items.select("file_id", *schemas.ORDER_ITEM.names), warehouse)
    return warehouse.read(ITEMS_TABLE)
