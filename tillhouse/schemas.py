"""Explicit schemas for all input datasets.

Loads never infer a schema: inference needs an extra pass over the data and lets one malformed file
change a column's type.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
AMOUNT = DoubleType()
TIME = TimestampType()


def _struct_type(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# `_c0` is the row index column of the cafes file, which has a blank header.
CAFES = _struct_type(
    _c0=TEXT,
    id=ID,
    name=TEXT,
    map_url=TEXT,
    img_url=TEXT,
    location=TEXT,
    has_sockets=TEXT,
    has_toilet=TEXT,
    has_wifi=TEXT,
    can_take_calls=TEXT,
    seats=TEXT,
)

MENU_ITEMS = _struct_type(
    id=ID,
    establishment_id=ID,
    name=TEXT,
    category=TEXT,
    price=TEXT,
    cost=TEXT,
    is_available=TEXT,
    is_vegan=TEXT,
    is_gluten_free=TEXT,
    created_at=TEXT,
)

MENU_EXPORTS = StructType([StructField("exported_at", TIME), *MENU_ITEMS.fields])

ORDER = _struct_type(
    created_at=TEXT,
    establishment_id=ID,
    id=ID,
    payment_method=TEXT,
    total_amount=AMOUNT,
)

ORDER_ITEM = _struct_type(
    id=ID, menu_item_id=ID, order_id=ID, quantity=LongType(), unit_price=AMOUNT
)

# Response body of the till sales API.
SALE = _struct_type(order=ORDER, items=ArrayType(ORDER_ITEM))

API_RESPONSES = _struct_type(
    fetch_id=ID, url=TEXT, fetched_at=TIME, status_code=IntegerType(), body=TEXT
)

LANDED_FILES = _struct_type(
    file_id=ID, run_id=ID, file_name=TEXT, landed_at=TIME, content=TEXT
)

CSV_FILES = _struct_type(file_id=ID, folder=TEXT, file_name=TEXT, content=TEXT)

INPUT_TABLES = {
    "cafes": CAFES,
    "menu_items": MENU_ITEMS,
    "menu_exports": MENU_EXPORTS,
    "sales_orders": ORDER,
    "sales_orders_items": ORDER_ITEM,
    "api_responses": API_RESPONSES,
    "landed_files": LANDED_FILES,
    "csv_files": CSV_FILES,
}
