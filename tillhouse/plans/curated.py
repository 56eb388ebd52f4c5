"""Publish the four enriched tables to the curated Parquet layer for analysts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from tillhouse import schemas
from tillhouse.operators.enrich import (
    enrich_cafes,
    enrich_menu,
    enrich_order_items,
    enrich_orders,
)
from tillhouse.sinks.warehouse import ParquetWarehouse, Warehouse
from tillhouse.sources.deliveries import read_csv_with_schema
from tillhouse.sources.files import read_csv, read_whole_files
from tillhouse.sources.landed import parse_landed_items, parse_landed_orders
from tillhouse.sources.tables import read_table
from tillhouse.tasks import run_concurrently
from tillhouse.workspace import new_folder

ENRICHMENTS = {
    "cafes": enrich_cafes,
    "menu_items": enrich_menu,
    "sales_orders": enrich_orders,
    "sales_orders_items": enrich_order_items,
}
DIMENSIONS = ("cafes", "menu_items")


def publish(
    spark: SparkSession, inputs: dict[str, DataFrame], curated: Warehouse
) -> None:
    """Enrich each input and overwrite its curated table. No rows are dropped."""
    tasks = {
        name: partial(curated.replace, name, ENRICHMENTS[name](df))
        for name, df in inputs.items()
    }
    run_concurrently(spark, tasks)


def null_counts(curated: Warehouse, *group_cols: str) -> DataFrame:
    """Return row and null counts for each curated column, optionally grouped by `group_cols`."""

    def profile_table(table_name: str) -> DataFrame:
        df = curated.read(table_name)
        column_stats = [
            struct(
                lit(table_name).alias("table_name"),
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(df[name])).alias("null_count"),
            )
            for name in df.columns
            if name not in group_cols
        ]
        return (
            df.groupBy(*group_cols)
            .agg(array(*column_stats).alias("columns"))
            .select(*group_cols, inline("columns"))
        )

    return reduce(DataFrame.unionByName, map(profile_table, ENRICHMENTS))


def _read_landed_sales(files_df: DataFrame) -> dict[str, DataFrame]:
    return {
        "sales_orders": parse_landed_orders(files_df).select(*schemas.ORDER.names),
        "sales_orders_items": parse_landed_items(files_df).select(
            *schemas.ORDER_ITEM.names
        ),
    }


def publish_folder(
    spark: SparkSession, source_dir: str, curated: Warehouse
) -> DataFrame:
    """Publish a folder's cafe and menu CSVs and all landed sales under it, and return null counts."""
    dimensions = {
        name: read_csv(spark, f"{source_dir}/{name}.csv", schemas.INPUT_TABLES[name])
        for name in DIMENSIONS
    }
    publish(
        spark,
        dimensions | _read_landed_sales(read_whole_files(spark, source_dir, "*.json")),
        curated,
    )
    return null_counts(curated)


def _open_curated_layer(
    spark: SparkSession, output_dir: str | None
) -> ParquetWarehouse:
    return ParquetWarehouse(spark, output_dir or new_folder(spark, "curated"))


def publish_curated_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cafes, menu and full sales history, and return their null counts."""
    curated = _open_curated_layer(spark, output_dir)
    publish(
        spark,
        {name: read_table(spark, data_dir, name) for name in ENRICHMENTS},
        curated,
    )
    return null_counts(curated)


def publish_landed_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cafes, menu and sales from the landed files, and return their null counts."""
    curated = _open_curated_layer(spark, output_dir)
    dimensions = {name: read_table(spark, data_dir, name) for name in DIMENSIONS}
    publish(
        spark,
        dimensions | _read_landed_sales(read_table(spark, data_dir, "landed_files")),
        curated,
    )
    return null_counts(curated)


def publish_franchise_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish franchisee CSV files using the chain's rules, and return null counts per franchisee.

    The counts reveal missing or unparseable columns before a franchisee is onboarded to the warehouse.
    """
    curated = _open_curated_layer(spark, output_dir)
    files_df = read_table(spark, data_dir, "csv_files")
    inputs = {
        name: read_csv_with_schema(files_df, f"{name}.csv", schemas.INPUT_TABLES[name])
        for name in ENRICHMENTS
    }
    publish(spark, inputs, curated)
    return null_counts(curated, "folder")


def publish_menu(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite only the curated menu table, e.g. after a price change, and return it."""
    curated = _open_curated_layer(spark, output_dir)
    publish(spark, {"menu_items": read_table(spark, data_dir, "menu_items")}, curated)
    return curated.read("menu_items")


def select_menu_price_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the menu and read back only the price list columns."""
    return publish_menu(spark, data_dir, output_dir).select(
        "id", "name", "price", "price_category"
    )
