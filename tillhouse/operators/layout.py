"""Repartitioning helpers for cases where Spark's byte-based sizing gives too few or too many partitions."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from tillhouse.functions.json import allow_duplicate_keys

# Data up to this size fits in a single task.
SMALL_BYTES = 32 * 2**20

# Target rows per task. Grouping, sorting and joining narrow rows takes a few hundred bytes of memory per row.
TASK_ROWS = 1_000_000


def is_small(df: DataFrame) -> bool:
    """Return whether the optimiser's size estimate is within `SMALL_BYTES`. Joins tend to be overestimated."""
    return estimated_bytes(df) <= SMALL_BYTES


def estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def forget_partitioning(df: DataFrame, key: str) -> DataFrame:
    """Hide the partitioning on `key` from the planner, without moving any data.

    Spark skips a shuffle when the data is already partitioned by a subset of the required columns,
    which leaves all rows of a hot key in one task. It cannot trace a column through a generator.
    """
    return df.withColumn(key, explode(array(key)))


def repartition_to_cores(df: DataFrame, *keys: str) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_for_decoding(documents: DataFrame) -> DataFrame:
    """Allow duplicate JSON keys in the DataFrame's own session, then apply `repartition_for_parsing`."""
    allow_duplicate_keys(documents.sparkSession)
    return repartition_for_parsing(documents)


def repartition_for_parsing(documents: DataFrame) -> DataFrame:
    """Repartition a small text table across all cores, as it is read as one partition but is expensive to parse.

    Large tables already have many partitions and are returned unchanged, as are streams.
    """
    return (
        documents
        if documents.isStreaming or not is_small(documents)
        else repartition_to_cores(documents)
    )


def repartition_evenly(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance into evenly sized partitions, co-locating rows with the same key where they fit.

    Small data is repartitioned across all cores, since Spark would coalesce it into one partition.
    """
    return (
        repartition_to_cores(df, *keys) if is_small(df) else df.hint("rebalance", *keys)
    )


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return a partition count giving at most about `TASK_ROWS` rows each, or None if one per core suffices.

    Spark coalesces partitions by compressed size, which can put many millions of narrow rows in one task.
    An explicit partition count is not coalesced, even on the other side of a join. The session's
    shuffle partition count is used when sufficient, to avoid reshuffling that other side.
    """
    spark = df.sparkSession
    num_partitions = 0 if is_small(df) else math.ceil(df.count() / TASK_ROWS)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return None
    return max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_for_grouping(df: DataFrame, key: str) -> DataFrame:
    """Repartition by `key`, targeting at most about `TASK_ROWS` rows per partition."""
    num_partitions = estimate_num_partitions(df)
    return (
        df.repartition(num_partitions, key) if num_partitions else df.repartition(key)
    )


def repartition_for_write(
    df: DataFrame, *keys: str, may_split: bool = True
) -> DataFrame:
    """Repartition by the output partition columns to minimise the number of files per directory.

    A large output partition is split across several tasks unless `may_split` is False.
    """
    return (
        repartition_evenly(df, *keys)
        if may_split or is_small(df)
        else df.repartition(*keys)
    )
