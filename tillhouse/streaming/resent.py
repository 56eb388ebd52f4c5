"""Deduplicate orders so that each version is written once, however often or late it is resent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import parse_time, utc_date
from tillhouse.operators.payloads import parse_orders
from tillhouse.sinks.updates import append_new_rows
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.tables import stream_table
from tillhouse.streaming.runner import foreach_batch_writer, run_available_now
from tillhouse.workspace import new_folder


def order_versions_store(spark: SparkSession, path: str) -> VersionedTable:
    """Open the order versions table, partitioned by order date.

    Duplicates share an order date, so deduplication only needs to scan that partition.
    """
    columns = (
        "id bigint, establishment_id bigint, created_at string, payment_method string, "
        "total_amount double, order_date date"
    )
    return VersionedTable(spark, path, columns, "order_date")


def order_versions_writer(
    responses_df: DataFrame, versions: VersionedTable
) -> DataStreamWriter:
    orders_df = (
        parse_orders(responses_df)
        .filter(col("id").isNotNull())
        .withColumn("order_date", utc_date(parse_time(col("created_at"))))
        .select(*versions.schema.names)
    )
    return foreach_batch_writer(
        orders_df,
        versions.path,
        lambda batch_df, batch_id: append_new_rows(versions, batch_df, batch_id),
    )


def stream_drop_resent_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append previously unseen order versions and return all versions as received."""
    versions = order_versions_store(
        spark, output_dir or new_folder(spark, "order-versions")
    )
    run_available_now(
        order_versions_writer(stream_table(spark, data_dir, "api_responses"), versions)
    )
    return versions.read().drop("order_date")
