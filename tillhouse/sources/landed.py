"""Read and parse landed sales, each stored as a pair of JSON files and supplied as one row per file.

The input may be the `landed_files` table, a stream of that table, or files read from a folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    inline,
    regexp_replace,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tillhouse import schemas
from tillhouse.functions.json import decode
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.layout import repartition_for_decoding
from tillhouse.sources.arrays import PIECE_BYTES, read_in_pieces
from tillhouse.sources.listing import list_files, read_files
from tillhouse.workspace import materialise

# The two files that make up a landed sale.
ORDER_FILE = "orders_data.json"
ITEMS_FILE = "orders_items_data.json"

FILE_COLUMNS = ("file_id", "run_id", "landed_at")


def list_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """List `file_id`, `path`, `size` and `modified_at` for every order and items file under `root`.

    `file_id` is the numeric name of the parent folder. If the name is not numeric or collides with
    another folder's (such as the same day in two months), a hash of the folder path is used instead.
    """
    folder = regexp_replace("path", r"/?[^/]*\z", "")
    folder_number = substring_index(folder, "/", -1).try_cast("bigint")
    folder_hash = xxhash64(folder)
    files_df = list_files(spark, root, (ORDER_FILE, ITEMS_FILE)).withColumn(
        "file_id", coalesce(folder_number, folder_hash)
    )
    collisions_df = (
        files_df.groupBy("file_id")
        .agg((F.min(folder_hash) != F.max(folder_hash)).alias("shared"))
        .filter("shared")
    )
    resolved_id = when(col("shared"), folder_hash).otherwise(col("file_id"))
    return materialise(
        join_dimension(files_df, collisions_df, "file_id")
        .withColumn("file_id", resolved_id)
        .drop("shared"),
        "landed",
    )


def read_landing_folder(
    spark: SparkSession, root: str, listing_df: DataFrame | None = None
) -> DataFrame:
    """Read the landed files under `root`, or only those in `listing_df`, with `file_name` and string `content`.

    A large items file is split into multiple rows, each holding a subset of its items.
    """
    listing_df = list_landing_folder(spark, root) if listing_df is None else listing_df
    is_large_items_file = col("path").endswith(ITEMS_FILE) & (col("size") > PIECE_BYTES)
    files_df = read_files(listing_df.filter(~is_large_items_file), root)
    if listing_df.filter(is_large_items_file).count():
        files_df = files_df.unionByName(
            read_in_pieces(listing_df.filter(is_large_items_file), root, PIECE_BYTES)
        )
    return files_df.withColumns(
        {
            "file_name": substring_index("path", "/", -1),
            "content": col("content").cast("string"),
        }
    )


def _lineage_columns(files_df: DataFrame) -> list[str]:
    """Return the available columns that identify a row's source file."""
    return [name for name in (*FILE_COLUMNS, "path") if name in files_df.columns]


def _parse_json_files(
    files_df: DataFrame, file_name: str, schema: StructType | ArrayType
) -> DataFrame:
    selected_df = repartition_for_decoding(
        files_df.filter(col("file_name") == file_name)
    )
    parsed_df = with_column_no_pushdown(
        selected_df, "document", decode(col("content"), schema)
    )
    return parsed_df.filter(col("document").isNotNull())


def parse_landed_orders(files_df: DataFrame) -> DataFrame:
    """Return one row per order file containing a JSON object, skipping null, blank and malformed files."""
    return _parse_json_files(files_df, ORDER_FILE, schemas.ORDER).select(
        *_lineage_columns(files_df), "document.*"
    )


def parse_landed_item_lists(files_df: DataFrame) -> DataFrame:
    """Return one row per items file containing a JSON array, with the array's objects in `items`."""
    documents_df = _parse_json_files(
        files_df, ITEMS_FILE, ArrayType(schemas.ORDER_ITEM)
    )
    return documents_df.select(
        *_lineage_columns(files_df), array_compact("document").alias("items")
    )


def parse_landed_items(files_df: DataFrame) -> DataFrame:
    """Return one row per item object. A truncated file is skipped entirely, including its complete elements."""
    return parse_landed_item_lists(files_df).select(
        *_lineage_columns(files_df), inline("items")
    )
