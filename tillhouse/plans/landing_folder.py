"""Load both fact tables from a folder of landed JSON files, with one document per file.

Files are listed and read on the executors (see `sources.listing`). Each fact row records its source
file in `file_id`. A file that is blank or not a single JSON value is logged with its path in
`broken_files` and does not affect other files. `read_files` tracks every processed file. All four
tables are committed atomically.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    inline,
    lit,
    max_by,
    size,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tillhouse import schemas
from tillhouse.functions.json import decode, parse_json_document
from tillhouse.functions.money import sum_to_cents
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.operators.enrich import enrich_order_items, enrich_orders
from tillhouse.operators.layout import repartition_for_decoding
from tillhouse.plans.warehouse import ITEMS_TABLE, ORDERS_TABLE
from tillhouse.sinks.warehouse import Warehouse, exclusive_load_marks
from tillhouse.sources.landed import (
    ITEMS_FILE,
    ORDER_FILE,
    list_landing_folder,
    read_landing_folder,
)
from tillhouse.tasks import run_concurrently
from tillhouse.workspace import materialise

BROKEN_FILES_TABLE = "broken_files"
READ_FILES_TABLE = "read_files"

# File load statuses.
LOADED = "loaded"
EMPTY = "empty"
BROKEN = "broken"

# A file is new unless a previously processed file matches it on all of these columns.
_FILE_KEY_COLUMNS = ["path", "size", "modified_at"]


def reload_landing_folder(
    spark: SparkSession, root: str, warehouse: Warehouse
) -> DataFrame:
    """Overwrite both fact tables from the files under `root`, and return a per-file load report.

    This is a full refresh, so it is idempotent.
    """
    with warehouse.load(exclusive_load_marks(READ_FILES_TABLE)) as load:
        files_df = _write_tables(read_landing_folder(spark, root), load.replace)
    orders_df, items_df = warehouse.read_together(ORDERS_TABLE, ITEMS_TABLE)

    def select_amounts(
        fact_df: DataFrame, amount_col: str, file_name: str
    ) -> DataFrame:
        return fact_df.select(
            "file_id",
            lit(file_name).alias("file_name"),
            col(amount_col).alias("amount"),
        )

    amounts_df = select_amounts(orders_df, "total_amount", ORDER_FILE).union(
        select_amounts(items_df, "total_price", ITEMS_FILE)
    )
    totals_df = amounts_df.groupBy("file_id", "file_name").agg(
        count("*").alias("row_count"), sum_to_cents(col("amount")).alias("amount")
    )
    report_df = files_df.select("file_id", "file_name", "status").join(
        totals_df, ["file_id", "file_name"], "left"
    )
    return report_df.fillna(0, ["row_count", "amount"])


def load_new_files(spark: SparkSession, root: str, warehouse: Warehouse) -> DataFrame:
    """Append sales from the unprocessed files under `root`, and return those files.

    Processed files are never reopened, so a stale file left by a failed poll is not loaded twice. A file
    that was overwritten, or was still being written during the last run, is treated as new. A file that
    changes between listing and reading is marked as broken in this run, so only the next run loads it.
    """
    with warehouse.load(exclusive_load_marks(READ_FILES_TABLE)) as load:
        new_files_df = list_landing_folder(spark, root)
        if warehouse.mark(READ_FILES_TABLE):
            new_files_df = materialise(
                new_files_df.join(
                    warehouse.read(READ_FILES_TABLE), _FILE_KEY_COLUMNS, "left_anti"
                ),
                "unread",
            )
        return _write_tables(
            read_landing_folder(spark, root, new_files_df), load.append
        )


def _write_tables(
    documents_df: DataFrame, write_table: Callable[[str, DataFrame], None]
) -> DataFrame:
    """Write all four tables and return the rows written to `read_files`."""
    files_df = _decode_files(documents_df)
    # A file read in chunks counts as loaded if any of its chunks was loaded.
    status = max_by("status", col("status") == LOADED).alias("status")
    tables = {
        ORDERS_TABLE: enrich_orders(
            files_df.filter(col("order").isNotNull()).select("file_id", "order.*")
        ),
        ITEMS_TABLE: enrich_order_items(files_df.select("file_id", inline("items"))),
        BROKEN_FILES_TABLE: files_df.filter(col("status") == BROKEN).select(
            "file_id", "file_name", "path"
        ),
        READ_FILES_TABLE: files_df.groupBy(
            "file_id", "file_name", *_FILE_KEY_COLUMNS
        ).agg(status),
    }
    run_concurrently(
        files_df.sparkSession,
        {name: partial(write_table, name, df) for name, df in tables.items()},
    )
    return tables[READ_FILES_TABLE]


def _decode_files(files_df: DataFrame) -> DataFrame:
    """Parse each file into `order` or `items` with a `status`, materialised to avoid rereading files."""
    content = col("content")
    is_order = col("file_name") == ORDER_FILE
    sale = struct(
        when(is_order, decode(content, schemas.ORDER)).alias("order"),
        when(
            ~is_order, array_compact(decode(content, ArrayType(schemas.ORDER_ITEM)))
        ).alias("items"),
    )
    has_sale = col("sale.order").isNotNull() | (size("sale.items") > 0)
    status = (
        when(has_sale, LOADED)
        .when(parse_json_document(content).isNull(), BROKEN)
        .otherwise(EMPTY)
    )
    decoded_df = with_column_no_pushdown(
        repartition_for_decoding(files_df), "sale", sale
    )
    return materialise(
        decoded_df.select(
            "file_id", "file_name", *_FILE_KEY_COLUMNS, status.alias("status"), "sale.*"
        ),
        "files",
    )
