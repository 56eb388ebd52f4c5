"""Builders for small test inputs. All cafés, sales and addresses in the tests are synthetic."""

import datetime
import json
import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.schemas import INPUT_TABLES

CAFES_CSV = (
    ",id,name,map_url,img_url,location,has_sockets,has_toilet,has_wifi,can_take_calls,seats\n"
    '0,1," The ""Bean"", Ltd ","https://maps.example/@1,2",,North ,1,1,1,0,50+\n'
    '1,2,"Two\nLines",,C:\\pictures\\,South,0,0,0,0,0 - 10\n'
)
MENU_CSV = (
    "id,establishment_id,name,category,cost,price,is_available,is_vegan,is_gluten_free,created_at\n"
    "1,1,Pão de Queijo, food,3.0,9.0,True,False,True,2024-01-01\n"
)

# Disable AQE partition coalescing so small inputs span many partitions, as large inputs would.
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Disable automatic broadcast joins and lower the AQE thresholds so a few kilobytes count as skewed.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named input table. Missing columns are null; timestamps are UTC."""
    for name in INPUT_TABLES:
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(name, []), to_arrow_schema(INPUT_TABLES[name])
            )
            pq.write_table(arrow_table, path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def create_df(
    spark: SparkSession, schema_or_ddl: str | StructType, rows: list[tuple | dict]
) -> DataFrame:
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate_expression(
    spark: SparkSession, schema: str, rows: list[tuple], expression: Column
) -> list:
    """Evaluate a column expression on each row and return the values in input order."""
    return (
        create_df(spark, schema, rows)
        .select(expression.alias("v"))
        .toArrow()["v"]
        .to_pylist()
    )


def order(number: int | None, time: str | None = "2024-07-01 09:00", **fields) -> dict:
    defaults = {"establishment_id": 1, "payment_method": "cash", "total_amount": 10.0}
    return {"id": number, "created_at": time, **defaults, **fields}


def line(number: int, order_id: int | None, **fields) -> dict:
    defaults = {"menu_item_id": 1, "quantity": 1, "unit_price": 5.0}
    return {"id": number, "order_id": order_id, **defaults, **fields}


def response(
    number: int, body, time: str = "2024-07-01 10:00", status: int | None = 200
) -> dict:
    """Build an API response row. The body is serialised as JSON unless it is a string or None."""
    return {
        "fetch_id": number,
        "url": "https://till.example/sale",
        "fetched_at": at(time),
        "status_code": status,
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
    }


def embedded_database_settings() -> dict[str, str]:
    """Return JDBC options for a new Derby database in Spark's JVM. The dummy credentials are not checked."""
    return {
        "url": f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true",
        "driver": "org.apache.derby.jdbc.EmbeddedDriver",
        "user": "app",
        "password": "made-up",
    }
