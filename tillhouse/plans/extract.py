"""Extract sales from the tills into the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillhouse import storage
from tillhouse.operators import payloads
from tillhouse.sinks import landing
from tillhouse.sources.endpoints import TIMEOUT_SECONDS, Fetch, http_get, fetch_sales
from tillhouse.sources.tables import read_table
from tillhouse.workspace import new_folder


def poll_tills(
    tills_df: DataFrame,
    responses_dir: str,
    poll_id: str,
    fetch: Fetch = http_get,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Fetch the current sale from each till's `url` and persist each response or error once.

    Idempotent per `poll_id`: a completed poll is not repeated, so a retry cannot replace its sales with
    newer ones. An interrupted poll is retried in a new attempt folder. Returns the persisted responses.
    """
    spark = tills_df.sparkSession
    poll_dir = f"{responses_dir}/poll={storage.validate_path_segment(poll_id)}"
    responses_df = fetch_sales(tills_df, fetch, timeout)
    attempt = len(storage.list_names(spark, poll_dir))
    if not storage.exists(spark, f"{poll_dir}/attempt={attempt}/_SUCCESS"):
        attempt += 1
        responses_df.write.parquet(f"{poll_dir}/attempt={attempt}")
    return spark.read.schema(responses_df.schema).parquet(
        f"{poll_dir}/attempt={attempt}"
    )


def land_responses(responses_df: DataFrame, landing_dir: str) -> str:
    """Land responses in a new run folder, so stale sales cannot be mistaken for new ones."""
    run_dir = landing.new_run_folder(landing_dir)
    landing.land(responses_df, run_dir)
    return run_dir


def _land_responses_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    responses_df = read_table(spark, data_dir, "api_responses")
    return land_responses(responses_df, output_dir or new_folder(spark, "landing"))


def extract_land_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the polled sales as JSON and return the outcome of each response."""
    receipts_df = landing.read_landed(
        spark, _land_responses_table(spark, data_dir, output_dir), landing.RECEIPTS
    )
    return receipts_df.select(
        "fetch_id", "outcome", "has_order", "order_id", "item_count"
    )


def land_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the polled sales as JSON and read the orders back from the landing zone."""
    return landing.read_landed(
        spark, _land_responses_table(spark, data_dir, output_dir), landing.ORDERS
    )


def responses_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that contain a sale, filtering out failed, malformed and empty ones."""
    responses_df = payloads.classify_responses(
        read_table(spark, data_dir, "api_responses")
    )
    return responses_df.filter(col("outcome") == payloads.LANDED).select(
        "fetch_id",
        "url",
        col("order.id").alias("order_id"),
        size("items").alias("item_count"),
    )


def polled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders parsed from the polled responses."""
    return payloads.parse_orders(read_table(spark, data_dir, "api_responses"))


def polled_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw order items parsed from the polled responses."""
    return payloads.parse_items(read_table(spark, data_dir, "api_responses"))
