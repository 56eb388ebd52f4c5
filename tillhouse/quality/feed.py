"""Health checks for the point-of-sale feed: outages, latency and schema drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    map_entries,
    struct,
    transform,
    try_variant_get,
    unix_micros,
    when,
)

from tillhouse.functions.json import json_type, parse_json_document
from tillhouse.functions.times import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    parse_time,
    utc_date,
)
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.operators.layout import repartition_for_decoding
from tillhouse.operators.payloads import (
    DELIVERY_COLUMNS,
    filter_successful_responses,
    parse_orders,
    get_first_deliveries,
    is_failed_poll,
)
from tillhouse.operators.running import running, value_at_rank
from tillhouse.sources.tables import read_table

OUTAGE_MIN_POLLS = 3
LATE_AFTER_SECONDS = SECONDS_PER_HOUR


def feed_outages(
    spark: SparkSession, data_dir: str, min_polls: int = OUTAGE_MIN_POLLS
) -> DataFrame:
    """Return each streak of at least `min_polls` failed polls per endpoint, with its recovery time.

    This is a gaps-and-islands query: the failed polls of an outage and the successful poll that
    ends it have the same number of preceding successes, which serves as the grouping key.
    """
    polls = read_table(spark, data_dir, "api_responses").select(
        "url",
        struct(*DELIVERY_COLUMNS, is_failed_poll().alias("failed")).alias("poll"),
        (~is_failed_poll()).cast("int").alias("successes"),
        col("status_code").isNull().alias("silent"),
    )
    with_success_counts = running(
        polls, ["poll"], by=["url"], sums=["successes"], maxima=["poll"]
    )

    is_failed = col("poll.failed")
    fetched_at = col("poll.fetched_at")
    first_poll = F.min("poll")
    return (
        with_success_counts.filter(is_failed | col("poll_before.failed"))
        .groupBy("url", "successes_before")
        .agg(
            first_poll["fetch_id"].alias("first_fetch_id"),
            first_poll["fetched_at"].alias("started_at"),
            F.max(when(is_failed, fetched_at)).alias("last_failed_at"),
            F.max(when(~is_failed, fetched_at)).alias("recovered_at"),
            count_if(is_failed).alias("failed_polls"),
            count_if("silent").alias("unanswered"),
        )
        .filter(col("failed_polls") >= min_polls)
        .drop("successes_before")
    )


def sale_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median, p95 and maximum seconds from order to first delivery, per order date."""
    deliveries = parse_orders(read_table(spark, data_dir, "api_responses"))
    first_deliveries = get_first_deliveries(
        deliveries.select("id", "created_at", *DELIVERY_COLUMNS), "id"
    )
    order_time = col("order_time")
    delay_seconds = (
        unix_micros("fetched_at") - unix_micros(order_time)
    ) / MICROS_PER_SECOND
    delay_counts = (
        with_column_no_pushdown(
            first_deliveries, "order_time", parse_time(col("created_at"))
        )
        .filter(order_time.isNotNull())
        .groupBy(utc_date(order_time).alias("order_date"), delay_seconds.alias("delay"))
        .count()
    )

    def percentile(percent: int) -> Column:
        return value_at_rank(
            expr(f"(count_total * {percent} + 99) div 100"), "delay", "count"
        )

    late_count = when(col("delay") > LATE_AFTER_SECONDS, col("count")).otherwise(0)
    return (
        running(delay_counts, ["delay"], by=["order_date"], sums=["count"])
        .groupBy("order_date")
        .agg(
            F.sum("count").alias("orders"),
            F.sum(late_count).alias("late_orders"),
            percentile(50).alias("median_delay"),
            percentile(95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def _section_fields(section: str, field_map: Column) -> Column:
    field_types = transform(
        map_entries(field_map),
        lambda entry: struct(
            lit(section).alias("section"),
            entry["key"].alias("field"),
            json_type(entry["value"]).alias("json_type"),
        ),
    )
    return coalesce(field_types, array())


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field and JSON type in a sale, its order or its items, with first and last seen times."""
    responses = repartition_for_decoding(
        filter_successful_responses(read_table(spark, data_dir, "api_responses"))
    )
    map_type = "map<string,variant>"
    sale = col("sale")
    items = coalesce(try_variant_get(sale, "$.items", f"array<{map_type}>"), array())
    fields = concat(
        _section_fields("top", sale.try_cast(map_type)),
        _section_fields("order", try_variant_get(sale, "$.order", map_type)),
        flatten(transform(items, lambda item: _section_fields("item", item))),
    )
    return (
        with_column_no_pushdown(responses, "sale", parse_json_document(col("body")))
        .select("fetched_at", inline(array_distinct(fields)))
        .groupBy("section", "field", "json_type")
        .agg(
            count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
