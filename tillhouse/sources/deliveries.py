"""Parse franchisee CSV files, supplied as one row per file: `folder`, `file_name`, `content`.

Senders may reorder, omit or add columns. Spark's CSV reader would apply a single header to all
files, so this module parses each file's records against that file's own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_and,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    get,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillhouse.functions.csv import parse_header_names, split_record_lines, split_fields
from tillhouse.functions.text import (
    NUMBER_PATTERN,
    empty_to_null,
    matches,
    parse_number,
)
from tillhouse.functions.times import (
    ISO_DATE_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    parse_time,
)
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.operators.layout import repartition_evenly
from tillhouse.schemas import AMOUNT

# Files are parsed in chunks of this many lines so that a large file is spread across multiple tasks.
LINES_PER_CHUNK = 1000

INTEGER_PATTERN = r"[+-]?\d+"

# Candidate types for schema inference, narrowest first. Each maps to the regex its values must
# match and the narrower types that can be widened to it.
COLUMN_TYPES = {
    "int": (INTEGER_PATTERN, ()),
    "bigint": (INTEGER_PATTERN, ("int",)),
    "double": (NUMBER_PATTERN, ("int", "bigint")),
    "boolean": ("(?i)true|false", ()),
    "date": (ISO_DATE_PATTERN, ()),
    "timestamp": (ISO_TIMESTAMP_PATTERN, ("date",)),
}
TEXT_TYPE = "string"


def try_cast_text(text: Column, type_name: str) -> Column:
    """Cast a string that matches the type's format to that type, returning null if it is out of range."""
    return parse_time(text) if type_name == "timestamp" else text.try_cast(type_name)


def _split_into_chunks(files_df: DataFrame, *file_names: str) -> DataFrame:
    """Split the named files into evenly repartitioned chunks, each with the `header` and a slice of `lines`.

    A file with no records produces one empty chunk.
    """
    selected_df = files_df.filter(col("file_name").isin(*file_names)).withColumns(
        {
            "header": parse_header_names(col("content")),
            "lines": split_record_lines(col("content")),
        }
    )
    chunk_starts = sequence(
        lit(1), greatest(size("lines"), lit(1)), lit(LINES_PER_CHUNK)
    )
    chunks = transform(
        chunk_starts, lambda start: F.slice("lines", start, LINES_PER_CHUNK)
    )
    return repartition_evenly(
        selected_df.select(
            "folder", "file_name", "header", explode(chunks).alias("lines")
        )
    )


def read_csv_columns(
    files_df: DataFrame, file_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return `folder` and the requested columns, as strings, for every record in files named `file_name`.

    Missing columns, missing trailing fields and empty fields become null. Extra columns are dropped.
    """
    column_indexes = array(*[array_position("header", name) - 1 for name in columns])
    lines_df = (
        _split_into_chunks(files_df, file_name)
        .withColumn("places", column_indexes.cast("array<int>"))
        .withColumn("line", explode("lines"))
    )
    value_cols = [
        empty_to_null(get("fields", col("places")[index])).alias(name)
        for index, name in enumerate(columns)
    ]
    return with_column_no_pushdown(
        lines_df, "fields", split_fields(col("line"))
    ).select("folder", *value_cols)


def read_csv_with_schema(
    files_df: DataFrame, file_name: str, schema: StructType
) -> DataFrame:
    """Read with `read_csv_columns` and cast to `schema`. Unparseable IDs and amounts become null."""

    def cast_field(field: StructField) -> Column:
        text = col(field.name)
        return (
            parse_number(text)
            if field.dataType == AMOUNT
            else text.try_cast(field.dataType)
        )

    records_df = read_csv_columns(files_df, file_name, schema.names)
    return records_df.withColumns({field.name: cast_field(field) for field in schema})


def _narrowest_type(value: Column) -> Column:
    candidate_types = [
        when(
            matches(value, pattern) & try_cast_text(value, type_name).isNotNull(),
            type_name,
        )
        for type_name, (pattern, _) in COLUMN_TYPES.items()
    ]
    return when(value.isNotNull(), coalesce(*candidate_types, lit(TEXT_TYPE)))


def infer_column_types(files_df: DataFrame, file_names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type compatible with all values, per file name and column name.

    Returns `file_name`, `column_name`, `position` (the minimum across headers), `inferred_type` and
    `value_count`. Values are not trimmed, and a column with no values is inferred as string.
    """
    # explode_outer emits a null line for a file with no records, so its columns are still reported.
    lines_df = _split_into_chunks(files_df, *file_names).withColumn(
        "line", explode_outer("lines")
    )
    position = col("position")
    cells_df = (
        with_column_no_pushdown(lines_df, "fields", split_fields(col("line")))
        .select(
            "file_name",
            "header",
            "fields",
            posexplode("header").alias("position", "column_name"),
        )
        .filter(array_position("header", col("column_name")) == position + 1)
        .withColumn("value", empty_to_null(get("fields", position)))
        .withColumn("kind", _narrowest_type(col("value")))
    )
    compatible_types = [
        when(bool_and(col("kind").isin(type_name, *narrower_types)), type_name)
        for type_name, (_, narrower_types) in COLUMN_TYPES.items()
    ]
    return cells_df.groupBy("file_name", "column_name").agg(
        F.min(position).alias("position"),
        coalesce(*compatible_types, lit(TEXT_TYPE)).alias("inferred_type"),
        count("kind").alias("value_count"),
    )
