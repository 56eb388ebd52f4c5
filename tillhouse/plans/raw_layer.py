"""Build the raw layer by converting source CSV files once to typed Parquet, with no business rules."""

import logging
from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    substring_index,
    when,
)

from tillhouse import schemas, storage
from tillhouse.functions.text import named
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.sources.deliveries import (
    infer_column_types,
    read_csv_columns,
    try_cast_text,
)
from tillhouse.sources.files import read_csv_inferred
from tillhouse.sources.tables import read_table
from tillhouse.tasks import run_concurrently
from tillhouse.workspace import new_folder

log = logging.getLogger(__name__)

# Files expected in each delivery. Each is written to a table named after its file stem.
SOURCE_FILES = (
    "cafes.csv",
    "menu_items.csv",
    "sales_orders.csv",
    "sales_orders_items.csv",
)

CONVERTED = "converted"
MISSING = "missing"


def _stem(file_name: str) -> str:
    return file_name.removesuffix(".csv")


def _stem_column(file_name: Column) -> Column:
    return substring_index(file_name, ".csv", 1)


def convert_csv_folder(
    spark: SparkSession, source_dir: str, raw_layer: ParquetWarehouse
) -> DataFrame:
    """Convert one folder's source CSV files, of any size, to Parquet.

    Returns `table_name`, `status` and the `row_count` read back from each table. A missing file is
    reported and skipped, leaving its table unchanged.
    """

    def convert_file(file_name: str) -> DataFrame:
        table_name = _stem(file_name)
        path = f"{source_dir}/{file_name}"
        if storage.exists(spark, path):
            raw_layer.replace(table_name, read_csv_inferred(spark, path))
            status = CONVERTED
            count_df = raw_layer.read(table_name).agg(count("*").alias("row_count"))
        else:
            log.warning("%s is missing", path)
            status = MISSING
            count_df = spark.range(1).select(lit(None).cast("long").alias("row_count"))
        return count_df.select(
            lit(table_name).alias("table_name"), lit(status).alias("status"), "*"
        )

    reports = run_concurrently(
        spark, {name: partial(convert_file, name) for name in SOURCE_FILES}
    )
    return reduce(DataFrame.unionByName, reports.values())


def convert_deliveries(files_df: DataFrame, raw_layer: ParquetWarehouse) -> DataFrame:
    """Convert multiple franchisees' CSV files, whose headers may differ, into one table per source.

    Returns the `status` and the `row_count` read back for each `folder` and `table_name`.
    """
    # Collects only schema metadata: one row per column of the four tables.
    inferred_columns = infer_column_types(files_df, SOURCE_FILES).collect()

    def convert_file(file_name: str) -> DataFrame:
        file_columns = [
            column for column in inferred_columns if column.file_name == file_name
        ]
        if not file_columns:
            log.warning("no folder holds a readable %s", file_name)
        raw_layer.replace(
            _stem(file_name), _parse_typed_records(files_df, file_name, file_columns)
        )
        return raw_layer.read(_stem(file_name)).select(
            "folder", lit(file_name).alias("file_name")
        )

    written_dfs = run_concurrently(
        files_df.sparkSession,
        {name: partial(convert_file, name) for name in SOURCE_FILES},
    )
    counts_df = (
        reduce(DataFrame.unionByName, written_dfs.values())
        .groupBy("folder", "file_name")
        .count()
    )

    file_name_col = col("file_name")
    expected_files_df = (
        files_df.groupBy("folder")
        .agg(
            collect_set(when(file_name_col.isin(*SOURCE_FILES), file_name_col)).alias(
                "delivered"
            )
        )
        .withColumn("file_name", explode(lit(list(SOURCE_FILES))))
    )
    is_present = array_contains("delivered", file_name_col)
    return expected_files_df.join(counts_df, ["folder", "file_name"], "left").select(
        "folder",
        _stem_column(file_name_col).alias("table_name"),
        when(is_present, CONVERTED).otherwise(MISSING).alias("status"),
        when(is_present, coalesce("count", lit(0))).alias("row_count"),
    )


def _parse_typed_records(
    files_df: DataFrame, file_name: str, columns: list[Row]
) -> DataFrame:
    columns = sorted(columns, key=lambda column: (column.position, column.column_name))
    headers = [column.column_name for column in columns]
    unique_names = _deduplicate_column_names(["folder", *headers])
    records_df = read_csv_columns(files_df, file_name, headers).toDF(*unique_names)
    typed_cols = [
        try_cast_text(named(name), column.inferred_type).alias(name)
        for name, column in zip(unique_names[1:], columns)
    ]
    return records_df.select(*typed_cols, "folder")


def _deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Make column names unique by appending `_` to case-insensitive duplicates."""
    seen: dict[str, str] = {}
    for name in names:
        while name.lower() in seen:
            name += "_"
        seen[name.lower()] = name
    return list(seen.values())


def csv_to_raw_parquet(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the franchisees' CSV files to the raw layer and return the status of each expected file."""
    raw_layer = ParquetWarehouse(spark, output_dir or new_folder(spark, "raw"))
    return convert_deliveries(read_table(spark, data_dir, "csv_files"), raw_layer)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred raw layer type of each column in the franchisees' CSV files."""
    column_types_df = infer_column_types(
        read_table(spark, data_dir, "csv_files"), SOURCE_FILES
    )
    return column_types_df.select(
        _stem_column(col("file_name")).alias("table_name"),
        "column_name",
        "inferred_type",
        "value_count",
    )


def read_cafe_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all franchisees' cafe CSV files into one DataFrame of strings, even if their headers differ."""
    files_df = read_table(spark, data_dir, "csv_files")
    return read_csv_columns(files_df, "cafes.csv", schemas.CAFES.names)
