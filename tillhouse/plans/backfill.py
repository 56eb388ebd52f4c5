"""Backfill the orders fact table from the sales history, in full or one month at a time."""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.functions.times import month_label, parse_time, utc_date
from tillhouse.operators.enrich import enrich_orders
from tillhouse.operators.layout import repartition_for_write
from tillhouse.sinks.releases import TableLayout
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.sources.tables import read_table
from tillhouse.workspace import new_folder

MONTHLY_TABLE = "orders_by_month"
MONTHLY_LAYOUT = TableLayout(partition_by="order_month")

# Partition value for orders with a missing or unparseable timestamp.
UNDATED = "undated"
MONTH_PATTERN = re.compile(rf"\d{{4}}-\d\d|{UNDATED}")


def _month_partition(timestamp: Column) -> Column:
    return coalesce(month_label(utc_date(timestamp)), lit(UNDATED))


def _build_orders_fact(orders_df: DataFrame) -> DataFrame:
    fact_df = enrich_orders(orders_df.distinct()).withColumn(
        "order_month", _month_partition(col("created_at"))
    )
    return repartition_for_write(fact_df, "order_month")


def rebuild_orders(orders_df: DataFrame, warehouse: ParquetWarehouse) -> None:
    """Overwrite the fact table with one row per order, partitioned by `order_month`."""
    warehouse.replace(MONTHLY_TABLE, _build_orders_fact(orders_df), MONTHLY_LAYOUT)


def filter_orders_by_month(orders_df: DataFrame, month: str) -> DataFrame:
    """Return the orders for one `yyyy-MM` month, or `UNDATED`.

    A UTC offset can shift a timestamp into an adjacent month at most. Only strings that contain one
    of those three months are parsed, and that filter is pushed down to the scan.
    """
    if not MONTH_PATTERN.fullmatch(month):
        raise ValueError(f"not a month: {month!r}")
    if month != UNDATED:
        month_index = int(month[:4]) * 12 + int(month[5:]) - 1
        month_prefixes = [
            f"{n // 12:04}-{n % 12 + 1:02}-"
            for n in (month_index - 1, month_index, month_index + 1)
        ]
        orders_df = orders_df.filter(
            reduce(or_, map(col("created_at").contains, month_prefixes))
        )
    return orders_df.filter(_month_partition(parse_time(col("created_at"))) == month)


def reload_month(orders_df: DataFrame, warehouse: ParquetWarehouse, month: str) -> None:
    """Overwrite one `yyyy-MM` or `UNDATED` partition from the sales history, leaving the others unchanged.

    The partition is emptied if the month no longer has any orders.
    """
    month_df = _build_orders_fact(filter_orders_by_month(orders_df, month))
    existing_table = warehouse.release().tables.get(MONTHLY_TABLE)
    warehouse.append(
        MONTHLY_TABLE,
        month_df,
        MONTHLY_LAYOUT,
        instead_of=existing_table.partitions().get(month, ()) if existing_table else (),
    )


def backfill_orders_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Rebuild the deduplicated orders fact table, or only the given month, and return the table."""
    warehouse = ParquetWarehouse(spark, output_dir or new_folder(spark, "warehouse"))
    orders_df = read_table(spark, data_dir, "sales_orders")
    if month is None:
        rebuild_orders(orders_df, warehouse)
    else:
        reload_month(orders_df, warehouse, month)
    return warehouse.read(MONTHLY_TABLE).drop("order_month")
