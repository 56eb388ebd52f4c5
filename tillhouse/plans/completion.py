"""Build dimensions with a row for every foreign key in the fact tables.

Dimensions are overwritten from the current files while facts accumulate, so old sales can reference
menu items and cafes that are no longer listed, and an inner join would silently drop them. A delisted
item is restored from the latest menu snapshot that contains it. Any other missing key gets a placeholder
row with null attributes. The `origin` column marks each row as current, restored or placeholder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from tillhouse.operators.enrich import enrich_cafes, enrich_menu
from tillhouse.operators.history import distinct_lines, distinct_orders
from tillhouse.plans.warehouse import CAFES_TABLE, MENU_TABLE
from tillhouse.sinks.warehouse import ParquetWarehouse, Warehouse
from tillhouse.sources.tables import read_table
from tillhouse.tasks import run_concurrently
from tillhouse.workspace import materialise, new_folder

CURRENT = "current"
RESTORED = "restored"
PLACEHOLDER = "placeholder"


def build_complete_menu(
    menu_df: DataFrame, exports_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    """Return the enriched menu with `origin` and `restored_from`, covering every `menu_item_id` in `lines_df`."""
    missing_keys_df = materialise(
        _find_missing_keys(lines_df.select("menu_item_id"), menu_df), "unlisted"
    )
    listings_df = exports_df.join(missing_keys_df, "id").select(
        *menu_df.columns, col("exported_at").alias("restored_from")
    )
    latest_df = (
        listings_df.groupBy("id")
        .agg(max_by(struct("*"), "restored_from").alias("listing"))
        .select("listing.*")
    )
    missing_df = missing_keys_df.join(
        enrich_menu(latest_df).withColumn("origin", lit(RESTORED)), "id", "left"
    )
    return _append_missing_rows(
        enrich_menu(menu_df), missing_df.fillna({"origin": PLACEHOLDER})
    )


def build_complete_cafes(
    cafes_df: DataFrame, menu_df: DataFrame, orders_df: DataFrame
) -> DataFrame:
    """Return the enriched cafes with `origin`, covering every `establishment_id` in `menu_df` and `orders_df`."""
    missing_keys_df = _find_missing_keys(
        menu_df.select("establishment_id").union(orders_df.select("establishment_id")),
        cafes_df,
    )
    return _append_missing_rows(
        enrich_cafes(cafes_df), missing_keys_df.withColumn("origin", lit(PLACEHOLDER))
    )


def _find_missing_keys(keys_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Return the ids missing from the dimension. Keys are deduplicated first so hot keys cannot skew the join."""
    return keys_df.toDF("id").dropna().distinct().join(dimension_df, "id", "left_anti")


def _append_missing_rows(current_df: DataFrame, missing_df: DataFrame) -> DataFrame:
    return current_df.withColumn("origin", lit(CURRENT)).unionByName(
        missing_df, allowMissingColumns=True
    )


def replace_dimensions(
    cafes_df: DataFrame,
    menu_df: DataFrame,
    exports_df: DataFrame,
    orders_df: DataFrame,
    lines_df: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Atomically overwrite both dimensions from the raw `cafes_df` and `menu_df`, adding rows for missing keys.

    The fact tables are not modified, and only their key columns are read.
    """
    complete_menu_df = materialise(
        build_complete_menu(menu_df, exports_df, lines_df), "menu"
    )
    tables = {
        MENU_TABLE: complete_menu_df,
        CAFES_TABLE: build_complete_cafes(cafes_df, complete_menu_df, orders_df),
    }
    with warehouse.load() as load:
        run_concurrently(
            menu_df.sparkSession,
            {name: partial(load.replace, name, df) for name, df in tables.items()},
        )


def complete_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Complete both dimensions for the sales history and return each row with its origin and fact row count."""
    table_names = (
        "cafes",
        "menu_items",
        "menu_exports",
        "sales_orders",
        "sales_orders_items",
    )
    *source_dfs, orders_df, lines_df = (
        read_table(spark, data_dir, name) for name in table_names
    )
    warehouse = ParquetWarehouse(spark, output_dir or new_folder(spark, "warehouse"))
    replace_dimensions(*source_dfs, orders_df, lines_df, warehouse)
    cafes_df, menu_df = warehouse.read_together(CAFES_TABLE, MENU_TABLE)

    def summarise_dimension(
        table: str,
        dimension_df: DataFrame,
        label_col: str,
        fact_df: DataFrame,
        foreign_key: str,
    ) -> DataFrame:
        fact_counts_df = fact_df.groupBy(col(foreign_key).alias("id")).count()
        return dimension_df.join(fact_counts_df, "id", "left").select(
            lit(table).alias("table_name"),
            *["id", "origin", "name", col(label_col).alias("label"), "restored_from"],
            coalesce("count", lit(0)).alias("fact_rows"),
        )

    cafes_df = cafes_df.withColumn("restored_from", lit(None).cast("timestamp"))
    lines_df = distinct_lines(lines_df, "menu_item_id")
    orders_df = distinct_orders(orders_df, "establishment_id")
    menu_summary_df = summarise_dimension(
        MENU_TABLE, menu_df, "price_category", lines_df, "menu_item_id"
    )
    return menu_summary_df.union(
        summarise_dimension(
            CAFES_TABLE, cafes_df, "establishment_type", orders_df, "establishment_id"
        )
    )
