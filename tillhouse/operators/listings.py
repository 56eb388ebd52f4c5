"""Point-in-time and range joins between sales and menu snapshots.

Joining on the item alone would compare every line with the item's full history and skew the
best-selling item into one task. Instead, time is split into buckets, each listing is replicated
to every bucket it overlaps, and the bucket is added to the join key.

Sales come from a join, so they are expensive to count. When the stored source `lines` are provided,
tasks are sized from their row count and the sales of a hot item are salted by `item_id`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    least,
    sequence,
    timestamp_micros,
    unix_micros,
)

from tillhouse.functions.text import parse_number
from tillhouse.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, period_index
from tillhouse.operators.joins import SaltedJoinPartitioner
from tillhouse.operators.layout import forget_partitioning

# Much longer than the interval between menu snapshots, so few listings are replicated.
TIME_BUCKET_SECONDS = 91 * SECONDS_PER_DAY


def price_listings(exports_df: DataFrame, amount: str = "price") -> DataFrame:
    """Return the distinct `menu_item_id`, `exported_at` and numeric `menu_<amount>` rows of the menu snapshots."""
    parsed_amount = parse_number(col(amount)).alias(f"menu_{amount}")
    return exports_df.select(
        col("id").alias("menu_item_id"), "exported_at", parsed_amount
    ).distinct()


def _time_bucket(timestamp: Column) -> Column:
    return period_index(timestamp, TIME_BUCKET_SECONDS)


def _join_validity_periods(
    sales_df: DataFrame,
    sale_bucket: Column,
    periods_df: DataFrame,
    last_bucket: Column,
    how: str = "inner",
    lines: DataFrame | None = None,
) -> DataFrame:
    """Join each sale to its item's validity periods, [`exported_at`, `until`), that contain its order time.

    As in `join_dimension`, neither side keeps its partitioning, so a skewed item and bucket can be split.
    """
    partitioner = SaltedJoinPartitioner(lines, "menu_item_id")
    key_aliases = {
        key: f"listed_{key}" for key in ("menu_item_id", "block", *partitioner.columns)
    }
    buckets = explode(sequence(_time_bucket(col("exported_at")), last_bucket))
    listings_df = partitioner.repeat(
        periods_df.withColumn("block", buckets)
    ).withColumnsRenamed(key_aliases)
    order_time = col("order_time")
    valid_until = col("until")
    key_conditions = [
        col(key) == col(listing_key) for key, listing_key in key_aliases.items()
    ]
    in_period = (order_time >= col("exported_at")) & (
        valid_until.isNull() | (order_time < valid_until)
    )
    joined_df = partitioner.deal(
        sales_df.withColumn("block", sale_bucket), "item_id", "block"
    ).join(
        forget_partitioning(listings_df, key_aliases["menu_item_id"]),
        [*key_conditions, in_period],
        how,
    )
    return forget_partitioning(
        joined_df.drop("block", "until", *partitioner.columns, *key_aliases.values()),
        "menu_item_id",
    )


def with_listing_in_force(
    sales_df: DataFrame,
    exports_df: DataFrame,
    amount: str = "price",
    how: str = "inner",
    lines: DataFrame | None = None,
) -> DataFrame:
    """Join each sale to the latest listing of its item as of `order_time`.

    A listing stays valid until the item's next listing, even across snapshots that omit the item.
    A left join also keeps sales with no matching listing.
    """
    item_window = Window.partitionBy("menu_item_id").orderBy("exported_at")
    periods_df = price_listings(exports_df, amount).withColumn(
        "until", lead("exported_at").over(item_window)
    )
    # Nothing changes after the last snapshot, so later times are clamped to its bucket.
    max_bucket = exports_df.select(_time_bucket(F.max("exported_at"))).scalar()
    sale_bucket = least(_time_bucket(col("order_time")), max_bucket)
    return _join_validity_periods(
        sales_df,
        sale_bucket,
        periods_df,
        coalesce(_time_bucket(col("until")), max_bucket),
        how,
        lines,
    )


def with_recent_listings(
    sales_df: DataFrame,
    exports_df: DataFrame,
    days: int,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Join each sale to every listing of its item in the `days` up to its `order_time`."""
    valid_until = timestamp_micros(
        unix_micros("exported_at") + days * SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    periods_df = price_listings(exports_df).withColumn("until", valid_until)
    return _join_validity_periods(
        sales_df,
        _time_bucket(col("order_time")),
        periods_df,
        _time_bucket(col("until")),
        lines=lines,
    )
