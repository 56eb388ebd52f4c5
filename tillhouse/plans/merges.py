"""Upsert orders and order items, keeping the latest delivery of each sale.

Each row records the delivery it came from, so merges are idempotent and responses can be merged
in any order. Each merge is committed atomically.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, struct, when

from tillhouse import schemas
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.layout import estimated_bytes
from tillhouse.operators.payloads import (
    DELIVERY_COLUMNS,
    ORDER_VALUE_COLUMNS,
    parse_baskets,
    parse_orders,
    get_latest_deliveries,
)
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sources.tables import read_table
from tillhouse.workspace import cached, new_folder

# Target bucket size, i.e. the data rewritten for one changed order. Rebucketing starts at twice this size.
BUCKET_BYTES = 128 * 2**20
# Upper bound on row size, used to cap the planner's table size estimate, which can be far too high.
_MAX_ROW_BYTES = 128

# `change` is the type of change made by an order's latest delivery, and `merged_in` is the table
# version that applied it. `source` is the origin of an order item.
ORDERS_DDL = (
    "id bigint, establishment_id bigint, created_at string, payment_method string, "
    "total_amount double, change string, fetched_at timestamp, fetch_id bigint, merged_in bigint"
)
ITEMS_DDL = (
    "id bigint, menu_item_id bigint, order_id bigint, quantity bigint, unit_price double, "
    "source string, fetched_at timestamp, fetch_id bigint"
)


@dataclass(frozen=True)
class IdBuckets:
    """Assigns ranges of `width` consecutive order ids round-robin to `count` partitions.

    Ids are issued in increasing sequences, so recent sales fall into a few ranges and a merge rewrites
    only a few partitions, whereas hash partitioning would rewrite them all. The number of partitions
    never exceeds `count`, regardless of the id distribution.
    """

    width: int = 2**20
    count: int = 1024
    min_width: ClassVar[int] = 2**16

    @classmethod
    def for_history(cls, row_count: int, size: int = 0) -> "IdBuckets":
        """Choose enough partitions for `size` bytes, with about one id range per partition."""
        bucket_count = max(cls.count, size // BUCKET_BYTES)
        return cls(max(row_count // bucket_count, cls.min_width), bucket_count)

    def of(self, column: str) -> str:
        return f"pmod({column} div {self.width}, {self.count})"


def _open_or_create_table(
    spark: SparkSession,
    path: str,
    columns: str,
    order_id: str,
    history: DataFrame | None,
    buckets: IdBuckets | None,
) -> VersionedTable:
    if VersionedTable.exists(spark, path):
        return VersionedTable.open(spark, path)
    if history is None:
        return VersionedTable(
            spark, path, columns, (buckets or IdBuckets()).of(order_id)
        )
    row_count = history.count()
    buckets = buckets or IdBuckets.for_history(
        row_count, min(estimated_bytes(history), row_count * _MAX_ROW_BYTES)
    )
    store = VersionedTable(spark, path, columns, buckets.of(order_id))
    store.replace(
        history.distinct().withColumns(dict.fromkeys(DELIVERY_COLUMNS, lit(None)))
    )
    return store


def open_orders_table(
    spark: SparkSession,
    path: str,
    history: DataFrame | None = None,
    buckets: IdBuckets | None = None,
) -> VersionedTable:
    """Open the orders table (one row per order), seeding it from `history` only if it is new."""
    seed_df = (
        None
        if history is None
        else history.withColumns({"change": lit("kept"), "merged_in": lit(1)})
    )
    return _open_or_create_table(spark, path, ORDERS_DDL, "id", seed_df, buckets)


def items_store(
    spark: SparkSession,
    path: str,
    history: DataFrame | None = None,
    buckets: IdBuckets | None = None,
) -> VersionedTable:
    """Open the order items table, seeding it from `history` only if it is new."""
    seed_df = None if history is None else history.withColumn("source", lit("history"))
    return _open_or_create_table(spark, path, ITEMS_DDL, "order_id", seed_df, buckets)


def _select_struct_fields(row: Column, field_names: tuple[str, ...]) -> Column:
    return struct(*[row[name].alias(name) for name in field_names])


def _read_matching_rows(
    store: VersionedTable, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose `key` appears in `incoming_df`.

    `incoming_df` should be cached, so Spark knows its size and can broadcast it when it is small.
    """
    return join_dimension(
        store.read(store.partitions_of(incoming_df)),
        incoming_df.select(key),
        key,
        "left_semi",
    )


def _upsert(store: VersionedTable, updates_df: DataFrame, key: str) -> None:
    """Upsert `updates_df` by `key`. Unmatched rows are carried over unchanged through an anti join."""
    with cached(updates_df):
        if affected_partitions := store.partitions_of(updates_df):
            unchanged_df = join_dimension(
                store.read(affected_partitions),
                updates_df.select(key),
                key,
                "left_anti",
            )
            store.replace(unchanged_df.unionByName(updates_df), affected_partitions)
            _rebucket_if_needed(store, affected_partitions, key)


def _rebucket_if_needed(
    store: VersionedTable, affected_partitions: Sequence[str], key: str
) -> None:
    """Rebucket the table each time it doubles in size. The amortised cost is one full write."""
    max_bucket_bytes = 2 * BUCKET_BYTES
    if store.size(affected_partitions) > max_bucket_bytes * len(
        affected_partitions
    ) and (table_bytes := store.size()) > max_bucket_bytes * len(store.partitions()):
        buckets = IdBuckets.for_history(store.read().count(), table_bytes)
        if store.read().select(expr(buckets.of(key))).distinct().count() > len(
            store.partitions()
        ):
            store.repartition(buckets.of(key))


def merge_orders(store: VersionedTable, responses: DataFrame) -> None:
    """Upsert each polled order, unless the table already has a later delivery of it."""
    fields = (*ORDER_VALUE_COLUMNS, *DELIVERY_COLUMNS)
    with cached(get_latest_deliveries(parse_orders(responses), "id")) as latest_df:
        existing_df = _read_matching_rows(store, latest_df, "id").select(
            "id", struct(*fields).alias("old")
        )
        joined_df = latest_df.select("id", struct(*fields).alias("new")).join(
            existing_df, "id", "left"
        )

        old, new = col("old"), col("new")
        is_newer = old["fetch_id"].isNull() | (
            _select_struct_fields(new, DELIVERY_COLUMNS)
            > _select_struct_fields(old, DELIVERY_COLUMNS)
        )
        change_type = (
            when(old.isNull(), "inserted")
            .when(
                _select_struct_fields(new, ORDER_VALUE_COLUMNS)
                == _select_struct_fields(old, ORDER_VALUE_COLUMNS),
                "unchanged",
            )
            .otherwise("updated")
        )
        next_version = lit(store.current.version + 1).alias("merged_in")
        _upsert(
            store,
            joined_df.filter(is_newer).select(
                "id", "new.*", change_type.alias("change"), next_version
            ),
            "id",
        )


@contextmanager
def order_changes(store: VersionedTable, version: int) -> Iterator[DataFrame]:
    """Yield the orders merged since `version` with `sign` 1, and the rows they replaced with -1.

    Orders that were rewritten only because they share a bucket with a merged order are excluded.
    """
    removed_df, added_df = store.changes_since(version)
    if not version:
        yield added_df.withColumn("sign", lit(1))
        return
    with cached(added_df.filter(col("merged_in") > version)) as merged_df:
        # Materialise the cache so Spark has the size statistics to decide whether to broadcast the ids.
        merged_df.count()
        replaced_df = removed_df.join(merged_df.select("id"), "id", "left_semi")
        yield replaced_df.withColumn("sign", lit(-1)).unionByName(
            merged_df.withColumn("sign", lit(1))
        )


def merge_order_items(store: VersionedTable, responses: DataFrame) -> None:
    """Replace all items of each polled order, unless the table already has a later delivery of it."""
    with cached(
        get_latest_deliveries(parse_baskets(responses), "order_id")
    ) as latest_df:
        applied_deliveries_df = (
            _read_matching_rows(store, latest_df, "order_id")
            .filter(col("fetch_id").isNotNull())
            .select("order_id", struct(*DELIVERY_COLUMNS).alias("applied"))
            .distinct()
        )
        newer_df = latest_df.join(applied_deliveries_df, "order_id", "left").filter(
            col("applied").isNull() | (struct(*DELIVERY_COLUMNS) > col("applied"))
        )
        updates_df = newer_df.withColumn("item", explode("items")).select(
            "order_id",
            *[
                f"item.{name}"
                for name in schemas.ORDER_ITEM.names
                if name != "order_id"
            ],
            lit("feed").alias("source"),
            *DELIVERY_COLUMNS,
        )
        _upsert(store, updates_df, "order_id")


def upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the polled orders into the stored history, and return each order's latest version."""
    history = read_table(spark, data_dir, "sales_orders")
    store = open_orders_table(spark, output_dir or new_folder(spark, "orders"), history)
    merge_orders(store, read_table(spark, data_dir, "api_responses"))
    return store.read().drop(*DELIVERY_COLUMNS, "merged_in")


def upsert_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the polled order items into the stored history, and return each order's latest items."""
    history = read_table(spark, data_dir, "sales_orders_items")
    store = items_store(spark, output_dir or new_folder(spark, "order-items"), history)
    merge_order_items(store, read_table(spark, data_dir, "api_responses"))
    return store.read().drop(*DELIVERY_COLUMNS)
