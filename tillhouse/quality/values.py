"""Detect unparseable values that a load would silently convert to null."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    size,
    struct,
    when,
)

from tillhouse.functions.rules import fewest_seats
from tillhouse.functions.text import parse_flag, parse_number
from tillhouse.functions.times import parse_time
from tillhouse.operators.enrich import AMENITIES, MENU_AMOUNTS
from tillhouse.sinks.releases import TableLayout
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.sources.tables import read_table
from tillhouse.tasks import run_concurrently
from tillhouse.workspace import new_folder

# The parser a load applies to a column, and a description of the expected value.
Check = tuple[Callable[[Column], Column], str]

CHECKS: dict[str, dict[str, Check]] = {
    "cafes": dict.fromkeys(AMENITIES, (parse_flag, "a flag"))
    | {"seats": (fewest_seats, "a number of seats")},
    "menu_items": dict.fromkeys(MENU_AMOUNTS, (parse_number, "a number")),
    "sales_orders": {"created_at": (parse_time, "an ISO date or time")},
}

CLEAN = "clean"
QUARANTINED = "quarantined"


def add_validation_errors(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Add a `problems` array with the `column_name`, `raw_value` and `reason` of each unparseable value."""
    errors = [
        when(
            col(name).isNotNull() & parser(col(name)).isNull(),
            struct(
                lit(name).alias("column_name"),
                col(name).alias("raw_value"),
                lit(f"not {expected}").alias("reason"),
            ),
        )
        for name, (parser, expected) in checks.items()
    ]
    return df.withColumn("problems", array_compact(array(*errors)))


def quarantine(
    df: DataFrame, checks: Mapping[str, Check], warehouse: ParquetWarehouse, table: str
) -> DataFrame:
    """Overwrite `table` with the distinct rows, partitioned by validation `status`; return the quarantined rows."""
    status = when(size("problems") > 0, QUARANTINED).otherwise(CLEAN)
    validated = add_validation_errors(df.distinct(), checks).withColumn(
        "status", status
    )
    warehouse.replace(table, validated, TableLayout(partition_by="status"))
    return warehouse.read(table).filter(col("status") == QUARANTINED)


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with unparseable values and return one row per invalid value."""
    warehouse = ParquetWarehouse(spark, output_dir or new_folder(spark, "quarantine"))

    def quarantine_table(table: str) -> DataFrame:
        quarantined = quarantine(
            read_table(spark, data_dir, table), CHECKS[table], warehouse, table
        )
        return quarantined.select(
            lit(table).alias("table_name"), "id", inline("problems")
        )

    errors_by_table = run_concurrently(
        spark, {table: partial(quarantine_table, table) for table in CHECKS}
    )
    return reduce(DataFrame.unionByName, errors_by_table.values()).drop("reason")
