"""Readers for the input tables, each stored in the data directory as a `<name>.parquet` file or directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.operators.layout import repartition_to_cores, is_small
from tillhouse.schemas import INPUT_TABLES

# Maximum bytes per micro-batch, so that an interruption while processing a backlog loses little work.
MAX_BATCH_SIZE = 256 * 2**30
# By default, a file stream ignores files more than a week older than the newest file it has seen.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), INPUT_TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet_recursive(
        spark, table_path(data_dir, name), INPUT_TABLES[name]
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns in `schema` from a Parquet table, which may be partitioned."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_parquet_recursive(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read every Parquet file at or below `path`, without partition discovery.

    Partition discovery would skip files that sit next to a directory such as `poll=1`.
    """
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_parquet_recursive(
    spark: SparkSession, path: str, schema: StructType, lot: Column | None = None
) -> DataFrame:
    """Stream the same rows as `read_parquet_recursive`, processing each file once as it arrives.

    A single small file is repartitioned across all cores, using `lot` as the partition ID if given.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=MAX_BATCH_SIZE,
        maxFileAge=MAX_FILE_AGE,
    )
    if not storage.is_file(spark, path):
        return reader.parquet(path)
    # A file stream requires a directory or a glob, so use a glob that matches only this file.
    parent_dir, separator, file_name = path.rpartition("/")
    df = reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
    if not is_small(read_parquet_recursive(spark, path, schema)):
        return df
    return (
        repartition_to_cores(df)
        if lot is None
        else df.repartitionById(spark.sparkContext.defaultParallelism, lot)
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimiser recognises as empty."""
    columns = [f"cast(null as {field.dataType.simpleString()})" for field in schema]
    return spark.range(1).selectExpr(*columns).toDF(*schema.names).limit(0)
