"""Parse polled point-of-sale (POS) responses into orders and order lines, in batch or streaming mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.json import decode, parse_json_document
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.operators.layout import repartition_for_decoding

# Values of a response's `outcome` column.
LANDED = "landed"
FAILED = "failed"
MALFORMED = "malformed"
EMPTY = "empty"

# Columns that identify a delivery, listed in the sort order that determines recency.
DELIVERY_COLUMNS = ("fetched_at", "fetch_id")

# Columns that can differ between two deliveries of the same order.
ORDER_VALUE_COLUMNS = (
    "establishment_id",
    "created_at",
    "payment_method",
    "total_amount",
)

MIN_ERROR_STATUS = 400


def is_failed_poll() -> Column:
    """Return a predicate for polls that got an error status or no response."""
    status = col("status_code")
    return status.isNull() | (status >= MIN_ERROR_STATUS)


def filter_successful_responses(responses_df: DataFrame) -> DataFrame:
    return responses_df.filter(col("status_code") < MIN_ERROR_STATUS)


def decode_sales(responses_df: DataFrame, *fields: str) -> DataFrame:
    """Decode successful responses into delivery columns and a `sale` struct of `fields`: `order`, `items` or both."""
    schema = StructType([schemas.SALE[field] for field in fields])
    sales_df = with_column_no_pushdown(
        repartition_for_decoding(filter_successful_responses(responses_df)),
        "sale",
        decode(col("body"), schema),
    )
    return sales_df.select(*DELIVERY_COLUMNS, "sale")


def classify_responses(responses_df: DataFrame) -> DataFrame:
    """Add the parsed `order`, non-null `items` and `outcome` to every response."""
    body = col("body")
    sale = when(~is_failed_poll(), decode(body, schemas.SALE))
    has_sale = col("order").isNotNull() | (size("items") > 0)
    outcome = (
        when(is_failed_poll(), FAILED)
        .when(has_sale, LANDED)
        .when(parse_json_document(body).isNull(), MALFORMED)
        .otherwise(EMPTY)
    )
    return (
        with_column_no_pushdown(repartition_for_decoding(responses_df), "sale", sale)
        .select(
            *responses_df.columns,
            "sale.order",
            coalesce(array_compact("sale.items"), array()).alias("items"),
        )
        .withColumn("outcome", outcome)
    )


def extract_orders(sales_df: DataFrame) -> DataFrame:
    """Flatten `decode_sales` output to one row per order object, with its fields exactly as delivered."""
    return sales_df.filter(col("sale.order").isNotNull()).select(
        *DELIVERY_COLUMNS, "sale.order.*"
    )


def extract_items(sales_df: DataFrame) -> DataFrame:
    """Explode `decode_sales` output to one row per item object, with its `position` in the response's array."""
    exploded_df = sales_df.select(
        *DELIVERY_COLUMNS, posexplode("sale.items").alias("position", "item")
    )
    return exploded_df.filter(col("item").isNotNull()).select(
        *DELIVERY_COLUMNS, "position", "item.*"
    )


def parse_orders(responses_df: DataFrame) -> DataFrame:
    return extract_orders(decode_sales(responses_df, "order"))


def parse_items(responses_df: DataFrame) -> DataFrame:
    return extract_items(decode_sales(responses_df, "items"))


def parse_baskets(responses_df: DataFrame) -> DataFrame:
    """Return `order_id` and `items` for each response that has an order id and at least one item object."""
    baskets_df = decode_sales(responses_df, "order", "items").select(
        *DELIVERY_COLUMNS,
        col("sale.order.id").alias("order_id"),
        array_compact("sale.items").alias("items"),
    )
    return baskets_df.filter(col("order_id").isNotNull() & (size("items") > 0))


def _deduplicate_deliveries(deliveries_df: DataFrame, key: str, agg_func) -> DataFrame:
    value_cols = [name for name in deliveries_df.columns if name != key]
    return (
        deliveries_df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(agg_func(struct(*value_cols), struct(*DELIVERY_COLUMNS)).alias("chosen"))
        .select(key, "chosen.*")
    )


def get_latest_deliveries(deliveries_df: DataFrame, key: str) -> DataFrame:
    """Return the latest delivery for each non-null key.

    Uses an aggregate rather than a window, so a sale resent millions of times by a stuck POS terminal
    is reduced to one row per task before the shuffle.
    """
    return _deduplicate_deliveries(deliveries_df, key, max_by)


def get_first_deliveries(deliveries_df: DataFrame, key: str) -> DataFrame:
    """Return the earliest delivery for each non-null key."""
    return _deduplicate_deliveries(deliveries_df, key, min_by)
