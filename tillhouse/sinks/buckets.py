"""Read and write Parquet folders that are hash-bucketed and sorted by key.

Spark supports bucketed reads and writes only through catalog tables, so these functions register a
temporary external table over the given folders. Dropping the table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_buckets(
    df: DataFrame, folder: str, bucket_cols: Sequence[str], num_buckets: int
) -> None:
    """Write `df` to a new folder, with one file per non-empty bucket."""
    writer = (
        df.repartition(num_buckets, *bucket_cols)
        .write.bucketBy(num_buckets, *bucket_cols)
        .sortBy(*bucket_cols)
    )
    with _temp_table(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", path=folder)


def read_buckets(
    spark: SparkSession,
    path_glob: str,
    schema: StructType,
    bucket_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read all folders matching `path_glob` as a table that Spark treats as bucketed by `bucket_cols`."""
    columns = ", ".join(bucket_cols)
    location = path_glob.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table(spark) as table_name:
        spark.sql(
            f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
            CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {num_buckets} BUCKETS LOCATION '{location}'"""
        )
        return spark.table(table_name)


@contextmanager
def _temp_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
