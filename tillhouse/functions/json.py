"""Strict JSON decoding against a declared schema.

`from_json` is too permissive for sales data: it ignores trailing text and coerces numbers to
strings. It also discards an entire array if a single element is malformed. Parsing to Spark's
variant type instead allows each value to be validated individually without leaving the JVM.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    concat,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

# Generated randomly per process so that a sender cannot inject them into a payload.
_END_MARKER = uuid.uuid4().hex
_NUMBER_MARKER = uuid.uuid4().hex

# Group 1 captures everything up to the next number outside a string; group 2 captures that number.
_NEXT_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate key, as most JSON parsers do, instead of rejecting the document.

    Spark only exposes this as a config that is read at execution time, so it stays enabled for the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Apply `fn` to `value`, evaluating `value` only once regardless of how often `fn` references it."""
    return transform(array(value), fn)[0]


def parse_json_document(text: Column, schema: DataType = VariantType()) -> Column:
    """Parse the text and cast it to `schema`, returning null unless it is exactly one JSON value.

    The parser stops after the first value, so the text is wrapped in an array with an end marker.
    The marker is the second element only if the text has no trailing content.
    """
    allow_duplicate_keys(SparkSession.active())
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_MARKER}"]')))
    return _evaluate_once(
        wrapped,
        lambda elements: when(
            try_variant_get(elements, "$[1]", "string") == _END_MARKER,
            try_variant_get(elements, "$[0]", schema.simpleString()),
        ),
    )


def encode_numbers_as_strings(text: Column) -> Column:
    """Encode each number in valid JSON as a marker-prefixed string so parsing cannot round or reformat it."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')


def restore_numbers(fragment: Column) -> Column:
    """Restore the original number literals in a JSON fragment or string value from `encode_numbers_as_strings`."""
    return regexp_replace(fragment, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant value."""
    return _evaluate_once(
        schema_of_variant(value),
        lambda variant_type: when(variant_type == "VOID", "null")
        .when(variant_type.isin("BOOLEAN", "STRING"), lower(variant_type))
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.isNotNull(), "number"),
    )


def _to_variant_schema(schema: DataType) -> DataType:
    if isinstance(schema, StructType):
        return StructType(
            [StructField(f.name, _to_variant_schema(f.dataType)) for f in schema]
        )
    if isinstance(schema, ArrayType):
        return ArrayType(_to_variant_schema(schema.elementType))
    return VariantType()


def _cast_variant_leaves(value: Column, schema: DataType) -> Column:
    if isinstance(schema, StructType):
        fields = [
            _cast_variant_leaves(value[f.name], f.dataType).alias(f.name)
            for f in schema
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(schema, ArrayType):
        return transform(
            value, lambda element: _cast_variant_leaves(element, schema.elementType)
        )
    variant_type = schema_of_variant(value)
    if isinstance(schema, (LongType, StringType)):
        return when(
            variant_type == schema.simpleString().upper(), value.try_cast(schema)
        )
    if isinstance(schema, DoubleType):
        return when(~variant_type.isin("STRING", "BOOLEAN"), value.try_cast(schema))
    raise TypeError(f"JSON values cannot be decoded as {schema.simpleString()}")


def extract_typed_fields(variant_map: Column, schema: StructType) -> list[Column]:
    """Extract the columns of `schema` from a map of variants. Missing or mistyped fields become null."""
    return [
        _cast_variant_leaves(variant_map[f.name], f.dataType).alias(f.name)
        for f in schema
    ]


def decode(text: Column, schema: StructType | ArrayType) -> Column:
    """Decode JSON text as `schema`, returning null if it is malformed or has a different structure.

    A missing or mistyped field or element becomes null without affecting the others. Keys are
    case-sensitive, and unknown keys are ignored.
    """
    parsed = parse_json_document(text, _to_variant_schema(schema))
    return _evaluate_once(parsed, lambda value: _cast_variant_leaves(value, schema))
