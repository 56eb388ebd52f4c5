"""Skew-resistant pair generation that spreads large groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_dimension

CHUNK_SIZE = 256


def cross_join_by_group(
    left_df: DataFrame,
    right_df: DataFrame,
    group_cols: Sequence[str],
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Cross join `left_df` and `right_df` within each group.

    A group's left rows are hashed into chunks and its right rows are replicated to each chunk. Each
    row therefore matches at most about `chunk_size` others, so the work for a large group is
    distributed in proportion to its data size. `left_df` is read three times.
    """
    num_chunks = col("_chunks")
    chunk_counts_df = left_df.groupBy(*group_cols).agg(
        ceil(count("*") / chunk_size).alias("_chunks")
    )
    salted_df = join_dimension(left_df, chunk_counts_df, group_cols, "inner").select(
        *left_df.columns, pmod(xxhash64(*left_df.columns), num_chunks).alias("_chunk")
    )
    replicated_df = join_dimension(
        right_df, chunk_counts_df, group_cols, "inner"
    ).select(
        *right_df.columns,
        explode(sequence(lit(0).cast("long"), num_chunks - 1)).alias("_chunk"),
    )
    return replicated_df.join(salted_df, [*group_cols, "_chunk"]).drop("_chunk")


def pairs_within_group(
    members_df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Return each unordered pair of a group's members as `group_cols`, `first` and `second`, with `first` < `second`.

    The output is quadratic in group size, so callers should first filter to the groups they need.
    A group larger than `chunk_size` is hashed into chunks of about that size, and each pair of
    chunks is processed independently. Members must be distinct within a group. `members_df` is
    read twice.
    """
    large_groups_df = (
        members_df.groupBy(*group_cols)
        .agg(ceil(count("*") / chunk_size).alias("_chunks"))
        .filter(col("_chunks") > 1)
    )
    num_chunks = coalesce("_chunks", lit(1))
    chunked_df = join_dimension(members_df, large_groups_df, group_cols).select(
        *group_cols,
        member_col,
        pmod(xxhash64(member_col), num_chunks).alias("_own"),
        explode(sequence(lit(0).cast("long"), num_chunks - 1)).alias("_other"),
    )
    member_chunk = col("_own")
    low_chunk = least("_own", "_other")
    high_chunk = greatest("_own", "_other")
    chunk_pairs_df = chunked_df.groupBy(
        *group_cols, low_chunk.alias("_low"), high_chunk.alias("_high")
    ).agg(
        collect_list(when(member_chunk == low_chunk, col(member_col))).alias("_lefts"),
        collect_list(when(member_chunk == high_chunk, col(member_col))).alias(
            "_rights"
        ),
    )
    return (
        chunk_pairs_df.withColumn("_left", explode("_lefts"))
        .withColumn("_right", explode("_rights"))
        .filter((col("_low") != col("_high")) | (col("_left") < col("_right")))
        .select(
            *group_cols,
            least("_left", "_right").alias("first"),
            greatest("_left", "_right").alias("second"),
        )
    )
