"""Load the fact tables while tolerating schema drift in till payloads.

Fields that are not in the schema go into the map column `extra`, so `extra['tip']` returns the value,
or null if the row has no such field. Adding a column per new field would let any till change the
table schema, could not distinguish `tip` from `Tip`, and would fail when a field changed type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    exists,
    explode,
    from_json,
    greatest,
    lit,
    map_entries,
    map_filter,
    map_keys,
    posexplode,
    struct,
    transform_values,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.json import (
    parse_json_document,
    encode_numbers_as_strings,
    restore_numbers,
    extract_typed_fields,
)
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.operators.layout import repartition_for_decoding
from tillhouse.operators.payloads import filter_successful_responses
from tillhouse.plans.warehouse import (
    ITEMS_TABLE,
    ORDERS_TABLE,
    append_order_items,
    append_orders,
)
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.workspace import materialise, release

_VARIANT_SALE_SCHEMA = "order map<string, variant>, items array<map<string, variant>>"


def append_with_extra_fields(
    responses_df: DataFrame, warehouse: ParquetWarehouse
) -> None:
    """Append all orders and items in the responses, each with `fetch_id`, `position` and `extra`.

    In `extra`, strings are stored as is, other values as compact JSON, and nulls are omitted.
    Numbers keep their original formatting. Both fact tables are committed atomically.
    """
    body, order = col("body"), col("sale.order")
    parsed_df = with_column_no_pushdown(
        repartition_for_decoding(filter_successful_responses(responses_df)),
        "sale",
        parse_json_document(body, StructType.fromDDL(_VARIANT_SALE_SCHEMA)),
    )
    # Variant parsing sorts keys and normalises numbers, so bodies with extra fields are reparsed as text.
    items_have_extra_fields = exists(
        "sale.items", lambda item: _has_extra_fields(item, schemas.ORDER_ITEM)
    )
    encoded_body = encode_numbers_as_strings(body)
    raw_json_cols = {
        "order_text": when(
            _has_extra_fields(order, schemas.ORDER),
            from_json(encoded_body, "order string")["order"],
        ),
        "item_texts": when(
            items_have_extra_fields,
            from_json(encoded_body, "items array<string>")["items"],
        ),
    }
    # Materialise only typed values for the two appends. Variants would be several times the size of the bodies.
    records_df = materialise(
        _explode_typed_objects(parsed_df.withColumns(raw_json_cols)), "objects"
    )

    def select_records(record_type: str) -> DataFrame:
        return records_df.filter(col(record_type).isNotNull()).select(
            "fetch_id", "position", f"{record_type}.*"
        )

    try:
        with warehouse.load() as load:
            append_orders(select_records("order"), load)
            append_order_items(select_records("item"), load)
    finally:
        release(records_df)


def _has_extra_fields(fields: Column, schema: StructType) -> Column:
    return exists(map_keys(fields), lambda key: ~key.isin(schema.names))


def _explode_typed_objects(sales_df: DataFrame) -> DataFrame:
    """Explode sales into one row per object, with `fetch_id`, `position` and either `order` or `item`."""
    variants = concat(array("sale.order"), coalesce("sale.items", array()))
    json_strings = concat(array("order_text"), coalesce("item_texts", array()))
    zipped = arrays_zip(variants.alias("fields"), json_strings.alias("text"))
    records_df = sales_df.select("fetch_id", posexplode(zipped)).select(
        "fetch_id", "pos", "col.*"
    )
    records_df = records_df.toDF("fetch_id", "place", "fields", "text").filter(
        col("fields").isNotNull()
    )
    records_df = with_column_no_pushdown(
        records_df, "written", map_entries(from_json("text", "map<string, string>"))
    )
    record_index = col("place")
    return records_df.select(
        "fetch_id",
        greatest(record_index - 1, lit(0)).alias("position"),
        when(record_index == 0, _build_record_struct(schemas.ORDER)).alias("order"),
        when(record_index > 0, _build_record_struct(schemas.ORDER_ITEM)).alias("item"),
    )


def _build_record_struct(schema: StructType) -> Column:
    """Build a struct of `schema` fields and `extra` from the `fields` (variant) and `written` (text) columns."""

    def get_last_raw_value(key: Column, _: Column) -> Column:
        last_entry = try_element_at(
            F.filter("written", lambda entry: entry["key"] == key), lit(-1)
        )
        return restore_numbers(last_entry["value"])

    unknown_fields = transform_values(
        map_filter("fields", lambda key, _: ~key.isin(schema.names)), get_last_raw_value
    )
    extra = map_filter(unknown_fields, lambda _, value: value.isNotNull())
    return struct(*extract_typed_fields(col("fields"), schema), extra.alias("extra"))


def read_extra_values(warehouse: ParquetWarehouse) -> DataFrame:
    """Return one row per `extra` entry, with `table_name`, `fetch_id`, `position`, `field` and `value`."""

    def explode_extra(table_name: str, df: DataFrame) -> DataFrame:
        entries = explode("extra").alias("field", "value")
        return df.select(
            lit(table_name).alias("table_name"), "fetch_id", "position", entries
        )

    orders_df, items_df = warehouse.read_together(ORDERS_TABLE, ITEMS_TABLE)
    return explode_extra(ORDERS_TABLE, orders_df).union(
        explode_extra(ITEMS_TABLE, items_df)
    )
