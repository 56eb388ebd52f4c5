"""Hourly warehouse load job and its reconciliation reports."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tillhouse.functions.money import sum_to_cents
from tillhouse.plans.warehouse import (
    ITEMS_TABLE,
    LANDED_FOLDER,
    ORDERS_TABLE,
    SourcePaths,
    load_warehouse,
    with_run_hour,
)
from tillhouse.sinks import landing
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.tasks import RetryPolicy


def run_waiting_hours(
    spark: SparkSession,
    sources: SourcePaths,
    landing_dir: str,
    warehouse: Warehouse,
    retries: RetryPolicy = RetryPolicy(),
) -> None:
    """Run one scheduled load, processing every hour not yet loaded by an earlier run of any type.

    A late-arriving sale is still attributed to its original hour.
    """
    load_warehouse(spark, sources, landing_dir, warehouse, "hourly", retries)


def reconcile_by_hour(
    spark: SparkSession, landing_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Return the response count and fact table totals for each hour that has responses."""
    receipts_df = landing.read_landed(
        spark, f"{landing_dir}/{LANDED_FOLDER}", landing.RECEIPTS
    )
    return _aggregate_reconciliation(
        {"responses": with_run_hour(receipts_df).select("run_hour")}
        | _read_loaded_facts(warehouse),
        ["run_hour"],
    )


def reconcile_by_run(warehouse: Warehouse) -> DataFrame:
    """Return fact table totals per run and fetch hour."""
    return _aggregate_reconciliation(
        _read_loaded_facts(warehouse), ["loaded_by", "run_hour"]
    ).withColumnRenamed("run_hour", "fetch_hour")


def _read_loaded_facts(warehouse: Warehouse) -> dict[str, DataFrame]:
    orders_df, items_df = warehouse.read_together(ORDERS_TABLE, ITEMS_TABLE)
    lineage_cols = ("loaded_by", "run_hour")
    return {
        "orders_loaded": orders_df.select(*lineage_cols, "total_amount"),
        "items_loaded": items_df.select(*lineage_cols),
    }


def _aggregate_reconciliation(
    dfs_by_metric: Mapping[str, DataFrame], group_cols: Sequence[str]
) -> DataFrame:
    tagged_dfs = [
        df.withColumn("counts_as", lit(metric)) for metric, df in dfs_by_metric.items()
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
        .groupBy(*group_cols)
        .agg(
            *[
                count_if(col("counts_as") == metric).alias(metric)
                for metric in dfs_by_metric
            ],
            sum_to_cents(col("total_amount")).alias("order_amount"),
        )
    )
