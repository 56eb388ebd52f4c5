"""Append polled sales to the orders and order items fact tables, keeping late and duplicate sales."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import sum_to_cents
from tillhouse.operators.enrich import enrich_order_items, enrich_orders
from tillhouse.operators.payloads import (
    decode_sales,
    parse_items,
    parse_orders,
    extract_items,
    extract_orders,
)
from tillhouse.plans.warehouse import ITEMS_TABLE, ORDERS_TABLE
from tillhouse.sinks.warehouse import LoadTransaction, ParquetWarehouse, Warehouse
from tillhouse.sources.tables import empty_dataframe, read_parquet, stream_table
from tillhouse.streaming.runner import (
    append_writer,
    run_available_now,
    warehouse_writer,
)
from tillhouse.tasks import run_concurrently
from tillhouse.workspace import cached, new_folder

# Name of the high-water mark that tracks the polled responses loaded into both fact tables.
POLLED_MARK = "polled_sales"


def order_facts(responses_df: DataFrame) -> DataFrame:
    """Return each response's enriched order, keyed by `fetch_id`, for use with `append_writer`."""
    return enrich_orders(parse_orders(responses_df).drop("fetched_at"))


def item_facts(responses_df: DataFrame) -> DataFrame:
    """Return each response's enriched line items, keyed by `fetch_id` and `position`."""
    return enrich_order_items(parse_items(responses_df).drop("fetched_at"))


def _read_existing_rows(stream_df: DataFrame, path: str) -> DataFrame:
    run_available_now(append_writer(stream_df, path))
    return read_parquet(stream_df.sparkSession, path, stream_df.schema)


def stream_orders_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly polled orders to the orders fact table and return the full table."""
    responses_df = stream_table(spark, data_dir, "api_responses")
    return _read_existing_rows(
        order_facts(responses_df), output_dir or new_folder(spark, "orders")
    )


def stream_order_items_fact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append newly polled line items to the order items fact table and return the full table."""
    responses_df = stream_table(spark, data_dir, "api_responses")
    return _read_existing_rows(
        item_facts(responses_df), output_dir or new_folder(spark, "order-items")
    )


def _append_sales(sales: DataFrame, load: LoadTransaction) -> None:
    with cached(sales):
        facts = {
            ORDERS_TABLE: enrich_orders(extract_orders(sales)),
            ITEMS_TABLE: enrich_order_items(extract_items(sales)),
        }
        run_concurrently(
            sales.sparkSession,
            {table: partial(load.append, table, df) for table, df in facts.items()},
        )


def atomic_sales_writer(
    responses_df: DataFrame, warehouse: Warehouse, checkpoint_dir: str
) -> DataStreamWriter:
    """Append each batch to both fact tables atomically, so readers never see an order without its line items.

    Each response body is decoded once. The tables are created up front, so they can be read before any sale arrives.
    """
    sales_df = decode_sales(responses_df, "order", "items")
    if warehouse.mark(POLLED_MARK) is None:
        with warehouse.load() as load:
            _append_sales(
                empty_dataframe(responses_df.sparkSession, sales_df.schema), load
            )
    return warehouse_writer(
        sales_df, checkpoint_dir, warehouse, POLLED_MARK, _append_sales
    )


def stream_whole_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically append newly polled sales to both fact tables and return row counts and amounts per response."""
    base_dir = output_dir or new_folder(spark, "sales")
    warehouse = ParquetWarehouse(spark, base_dir)
    run_available_now(
        atomic_sales_writer(
            stream_table(spark, data_dir, "api_responses"),
            warehouse,
            f"{base_dir}/_checkpoint",
        )
    )
    orders_df, items_df = warehouse.read_together(ORDERS_TABLE, ITEMS_TABLE)
    combined_df = orders_df.select("fetch_id", "total_amount").unionByName(
        items_df, allowMissingColumns=True
    )
    return combined_df.groupBy("fetch_id").agg(
        count_if(col("position").isNull()).alias("orders"),
        count("position").alias("lines"),
        sum_to_cents(col("total_amount")).alias("order_amount"),
        sum_to_cents(col("total_price")).alias("line_amount"),
    )
