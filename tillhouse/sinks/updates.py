"""Incremental updates to versioned tables. Cost scales with the size of the change, not of the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.sinks.versioned import VersionedTable
from tillhouse.workspace import cached


def increment_totals(
    table: VersionedTable,
    increments_df: DataFrame,
    key_cols: Sequence[str],
    mark: int,
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Add `increments_df` (one row per key) to the table's non-key columns. Idempotent per `mark`.

    Only the affected partitions are read and rewritten. `finalize` is applied to their new totals
    while the increments are still cached.
    """
    if table.has_reached(mark):
        return
    sum_exprs = [
        F.sum(name).alias(name) for name in table.schema.names if name not in key_cols
    ]
    with cached(increments_df):
        affected_partitions = table.partitions_of(increments_df)
        existing_df = table.read(affected_partitions)
        totals_df = (
            existing_df.unionByName(increments_df.select(*existing_df.columns))
            .groupBy(*key_cols)
            .agg(*sum_exprs)
        )
        table.replace(finalize(totals_df), affected_partitions, mark)


def append_new_rows(table: VersionedTable, df: DataFrame, mark: int) -> None:
    """Append distinct rows not already in the table, using null-safe equality. Idempotent per `mark`."""
    if table.has_reached(mark):
        return
    with cached(df.distinct()) as incoming_df:
        existing_df = table.read(table.partitions_of(incoming_df))
        join_condition = [
            incoming_df[name].eqNullSafe(existing_df[name])
            for name in table.schema.names
        ]
        table.append(incoming_df.join(existing_df, join_condition, "left_anti"), mark)


def read_change_feed(table: VersionedTable, version: int) -> DataFrame:
    """Return the changes since `version`, with `sign` set to 1 for added rows and -1 for removed rows."""
    removed_df, added_df = table.changes_since(version)
    return removed_df.withColumn("sign", lit(-1)).unionByName(
        added_df.withColumn("sign", lit(1))
    )
