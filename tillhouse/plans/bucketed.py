"""Bucketed order and line tables that can be joined repeatedly without a shuffle.

Both fact tables are bucketed and sorted by order id, so each bucket of lines joins only the matching
bucket of orders. An order with very many lines would permanently skew its bucket, so the join key
includes a salt column, `part`. A skewed order's lines are spread over several salt values and its header
is replicated for each. Lines with a null order id are salted the same way. All other rows have `part` 0.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    trim,
)

from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.operators.enrich import enrich_order_items
from tillhouse.operators.history import distinct_orders
from tillhouse.sinks.releases import TableLayout
from tillhouse.sinks.warehouse import ParquetWarehouse, exclusive_load_marks
from tillhouse.sources.tables import read_table
from tillhouse.tasks import run_concurrently
from tillhouse.workspace import materialise, new_folder

ORDERS_TABLE = "bucketed_orders"
LINES_TABLE = "bucketed_lines"
SKEWED_ORDERS_TABLE = "crowded_orders"

JOIN_KEYS = ["order_id", "part"]
ORDER_COLUMNS = ("establishment_id", "order_time", "payment_method", "total_amount")

# About 128 MB of Parquet.
LINES_PER_BUCKET = 5_000_000
# Lines per salt value are limited to this fraction of a load's average bucket size, or SMALLEST_PART if larger.
SALT_BUCKET_SHARE = 0.25
SMALLEST_PART = 1_000


@dataclass(frozen=True)
class BucketedSales:
    """The bucketed order and line fact tables in a warehouse. Each change is published atomically."""

    warehouse: ParquetWarehouse

    def exist(self) -> bool:
        return LINES_TABLE in self.warehouse.release().tables

    def replace(
        self, orders_df: DataFrame, items: DataFrame, buckets: int | None = None
    ) -> None:
        """Overwrite both tables from raw data, deduplicating orders but not lines. `buckets` defaults by line count."""
        spark, count = self.warehouse.spark, items.count()
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = buckets or min(
            max(count // LINES_PER_BUCKET, spark.sparkContext.defaultParallelism),
            max_buckets,
        )
        skewed_df = _find_skewed_orders(items, count, buckets)
        with self.warehouse.load(exclusive_load_marks(ORDERS_TABLE)) as load:
            _write_bucketed_tables(
                load.replace,
                _replicate_skewed_headers(_order_headers(orders_df), skewed_df),
                items,
                skewed_df,
                buckets,
            )

    def append(self, orders_df: DataFrame, items: DataFrame) -> None:
        """Append a batch. Lines may arrive before or after their order; existing orders are not updated."""
        if not self.exist():
            return self.replace(orders_df, items)
        with self.warehouse.load(exclusive_load_marks(ORDERS_TABLE)) as load:
            release = self.warehouse.release()
            existing_df = release.read(ORDERS_TABLE)
            buckets = release.table(LINES_TABLE).layout.buckets
            skewed_df = _find_skewed_orders(items, items.count(), buckets)
            existing_skewed_df = (
                existing_df.filter(col("part") == 0)
                .drop("part")
                .join(broadcast(skewed_df), "order_id", "left_semi")
            )
            # Hide the constant salt from the optimizer, or Spark would join on the id alone and shuffle the existing orders.
            new_orders_df = (
                with_column_no_pushdown(_order_headers(orders_df), "part", lit(0))
                .join(existing_df, JOIN_KEYS, "left_anti")
                .drop("part")
            )
            replicated_df = _replicate_skewed_headers(
                new_orders_df.unionByName(existing_skewed_df),
                skewed_df.unionByName(release.read(SKEWED_ORDERS_TABLE)),
            )
            _write_bucketed_tables(
                load.append,
                replicated_df.join(existing_df, JOIN_KEYS, "left_anti"),
                items,
                skewed_df,
                buckets,
            )

    def lines_with_orders(self) -> DataFrame:
        """Left join lines to their orders and add an `order_found` flag. The query plan has no exchange."""
        lines_df, orders_df = self.warehouse.read_together(LINES_TABLE, ORDERS_TABLE)
        joined_df = lines_df.join(
            orders_df.withColumn("order_found", lit(True)).hint("merge"),
            JOIN_KEYS,
            "left",
        )
        return joined_df.withColumn("order_found", col("order_found").isNotNull()).drop(
            "part"
        )

    def orders(self) -> DataFrame:
        """Return one row per order, excluding salted replicas."""
        return self.warehouse.read(ORDERS_TABLE).filter(col("part") == 0).drop("part")


def _order_headers(orders_df: DataFrame) -> DataFrame:
    return distinct_orders(orders_df, *ORDER_COLUMNS).withColumn(
        "payment_method", trim("payment_method")
    )


def _find_skewed_orders(items: DataFrame, count: int, buckets: int) -> DataFrame:
    """Return the order ids, including null, that need multiple salt values (`parts`).

    The result has at most `buckets / SALT_BUCKET_SHARE` rows.
    """
    num_salts = ceil(
        F.count("*") / max(SALT_BUCKET_SHARE * count / buckets, SMALLEST_PART)
    ).cast("int")
    return materialise(
        items.groupBy("order_id")
        .agg(num_salts.alias("parts"))
        .filter(col("parts") > 1),
        "crowded",
    )


def _replicate_skewed_headers(headers: DataFrame, skewed_df: DataFrame) -> DataFrame:
    salt_counts_df = skewed_df.groupBy("order_id").agg(F.max("parts").alias("parts"))
    salts = sequence(lit(0), coalesce("parts", lit(1)) - 1)
    return (
        headers.join(salt_counts_df, "order_id", "left")
        .withColumn("part", explode(salts))
        .drop("parts")
    )


def _write_bucketed_tables(
    write: Callable[..., None],
    orders_df: DataFrame,
    items: DataFrame,
    skewed_df: DataFrame,
    buckets: int,
) -> None:
    salt_counts_df = broadcast(skewed_df.withColumnRenamed("order_id", "crowded_id"))
    lines_df = enrich_order_items(items).join(
        salt_counts_df, col("order_id").eqNullSafe(col("crowded_id")), "left"
    )
    # Include the input partition id in the hash so that duplicates of a line are also spread out.
    salt = pmod(F.hash("id", spark_partition_id()), coalesce("parts", lit(1)))
    lines_df = (
        lines_df.withColumn("part", salt)
        .withColumnRenamed("id", "item_id")
        .drop(*salt_counts_df.columns)
    )

    layout = TableLayout(bucket_by=tuple(JOIN_KEYS), buckets=buckets)
    tables = {
        ORDERS_TABLE: (orders_df, layout),
        LINES_TABLE: (lines_df, layout),
        SKEWED_ORDERS_TABLE: (skewed_df, TableLayout()),
    }
    run_concurrently(
        items.sparkSession,
        {
            name: partial(write, name, *write_args)
            for name, write_args in tables.items()
        },
    )


def join_bucketed_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join every order line to its order without a shuffle, using the bucketed fact tables.

    The tables are loaded from the sales history only if they do not exist yet.
    """
    sales = BucketedSales(
        ParquetWarehouse(spark, output_dir or new_folder(spark, "bucketed"))
    )
    if not sales.exist():
        sales.replace(
            read_table(spark, data_dir, "sales_orders"),
            read_table(spark, data_dir, "sales_orders_items"),
        )
    line_columns = ("item_id", "order_id", "menu_item_id", "quantity", "total_price")
    return sales.lines_with_orders().select(
        *line_columns, "order_found", *ORDER_COLUMNS
    )
