"""Running totals and exact ranks over groups of any size.

A window function processes an entire group, or the entire table if unpartitioned, in one task.
Instead, rows are range-partitioned evenly. Each range is aggregated independently and then
combined with an offset from the preceding ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    when,
)

from tillhouse.workspace import materialise

_RANGE_COLUMN = "_range"


def running(
    df: DataFrame,
    order: Sequence[str | Column],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Add running aggregates over the preceding rows in `order` within each `by` group.

    Each column `x` in `sums` adds `x_before` (0 for the first row) and the group's `x_total`. Each
    column in `maxima` adds `x_before` (null for the first row). `order` must be unique within a group.
    """
    # Range boundaries are sampled, so materialise the result to keep both reads consistent.
    ranged_df = materialise(
        df.repartitionByRange(*by, *order).withColumn(
            _RANGE_COLUMN, spark_partition_id()
        ),
        "ranges",
    )
    offsets_df = _compute_range_offsets(ranged_df, by, sums, maxima)
    join_conditions = [
        ranged_df[name].eqNullSafe(offsets_df[f"_of_{name}"])
        for name in (_RANGE_COLUMN, *by)
    ]

    range_window = Window.partitionBy(_RANGE_COLUMN, *by).orderBy(*order)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {}
    for name in sums:
        aggregates[f"{name}_before"] = _null_safe_add(
            F.sum(name).over(preceding_window), col(f"_earlier_{name}")
        )
        aggregates[f"{name}_total"] = _null_safe_add(
            F.sum(name).over(full_window), col(f"_other_{name}")
        )
    for name in maxima:
        aggregates[f"{name}_before"] = greatest(
            F.max(name).over(preceding_window), f"_earlier_{name}"
        )
    joined_df = ranged_df.join(broadcast(offsets_df), join_conditions, "left")
    return joined_df.select(
        *df.columns, *[value.alias(name) for name, value in aggregates.items()]
    )


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def _compute_range_offsets(
    ranged_df: DataFrame, by: Sequence[str], sums: Sequence[str], maxima: Sequence[str]
) -> DataFrame:
    """For each group that spans multiple ranges, aggregate its rows outside each range.

    Only the first and last group of a range can cross its boundaries, so the result has at most two
    rows per shuffle partition and is safe to broadcast.
    """
    partial_aggs_df = ranged_df.groupBy(_RANGE_COLUMN, *by).agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.max(name).alias(name) for name in maxima],
    )
    group_window = Window.partitionBy(*by).orderBy(_RANGE_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return partial_aggs_df.select(
        *[col(name).alias(f"_of_{name}") for name in (_RANGE_COLUMN, *by)],
        *[
            F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in sums
        ],
        *[
            _null_safe_add(F.sum(name).over(full_window), -col(name)).alias(
                f"_other_{name}"
            )
            for name in sums
        ],
        *[
            F.max(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in maxima
        ],
        count("*").over(full_window).alias("_ranges"),
    ).filter(col("_ranges") > 1)


def value_at_rank(rank: Column, value_col: str, count_col: str) -> Column:
    """Return an aggregate for the value at a 1-based `rank` within its group, in ascending order.

    Expects one row per distinct `value_col` with its frequency in `count_col`, already summed by `running`.
    """
    return F.min(
        when(col(f"{count_col}_before") + col(count_col) >= rank, col(value_col))
    )
