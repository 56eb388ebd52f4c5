"""Test franchisee CSV ingestion against Python's standard CSV reader."""

import csv
import datetime
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import DataType

from tests.building import at, create_df
from tests.comparing import rows_of
from tillhouse import schemas
from tillhouse.plans.curated import ENRICHMENTS, publish_franchise_files
from tillhouse.plans.raw_layer import (
    SOURCE_FILES,
    convert_csv_folder,
    csv_to_raw_parquet,
    infer_csv_column_types,
    read_cafe_csv_files,
)
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.sources.deliveries import LINES_PER_CHUNK, read_csv_columns


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def delivered(data_dir: str) -> list[tuple[str, str, list[str], list[dict]]]:
    """Parse each source CSV file into a (folder, file name, header, records) tuple."""
    files = []
    for file in pq.read_table(f"{data_dir}/csv_files.parquet").to_pylist():
        header, *records = csv.reader(re.split(r"\r?\n", file["content"]))
        header = [name or "_c0" for name in header]
        rows = [dict(zip(header, record)) for record in records if record]
        files.append((file["folder"], file["file_name"], header, rows))
    return files


def fitting_types(value: str) -> set[str]:
    types = {"string"}
    if re.fullmatch(r"[+-]?\d+", value):
        types |= {
            name
            for name, bits in (("int", 31), ("bigint", 63))
            if -(2**bits) <= int(value) < 2**bits
        }
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value):
        types.add("double")
    if value.lower() in ("true", "false"):
        types.add("boolean")
    if re.match(r"\d{4}-\d\d-\d\d", value):
        try:
            at(value)
        except ValueError:
            return types
        types |= {"timestamp", "date"} if len(value) == 10 else {"timestamp"}
    return types


def test_cafe_columns_are_mapped_by_each_file_header(spark, data_dir):
    expected = Counter(
        (folder, *[row.get(column) or None for column in schemas.CAFES.names])
        for folder, name, _, rows in delivered(data_dir)
        if name == "cafes.csv"
        for row in rows
    )
    assert Counter(rows_of(read_cafe_csv_files(spark, data_dir))) == expected


def test_infers_narrowest_common_type_per_column(spark, data_dir):
    values_by_column = defaultdict(list)
    for _, name, header, rows in delivered(data_dir):
        for column in header if name in SOURCE_FILES else []:
            values_by_column[name[:-4], column] += [
                row[column] for row in rows if row.get(column)
            ]

    def infer_narrowest_type(values: list[str]) -> str:
        common_types = (
            set.intersection(*map(fitting_types, values)) if values else {"string"}
        )
        precedence = [
            "int",
            "bigint",
            "double",
            "boolean",
            "date",
            "timestamp",
            "string",
        ]
        return min(common_types, key=precedence.index)

    expected = sorted(
        (*key, infer_narrowest_type(values), len(values))
        for key, values in values_by_column.items()
    )
    assert rows_of(infer_csv_column_types(spark, data_dir)) == expected


def test_every_expected_file_is_reported(spark, data_dir):
    counts = {
        (folder, name): len(rows) for folder, name, _, rows in delivered(data_dir)
    }
    expected = sorted(
        (folder, name[:-4], "missing" if count is None else "converted", count)
        for folder in {folder for folder, _ in counts}
        for name in SOURCE_FILES
        for count in [counts.get((folder, name))]
    )
    assert rows_of(csv_to_raw_parquet(spark, data_dir)) == expected


def test_raw_tables_are_typed_and_overwritten_on_rerun(spark, awkward_dir, tmp_path):
    for _ in range(2):
        csv_to_raw_parquet(spark, awkward_dir, str(tmp_path))
    warehouse = ParquetWarehouse(spark, str(tmp_path))
    assert rows_of(
        warehouse.read("menu_items"),
        "folder",
        "id",
        "cost",
        "is_vegan",
        "created_at",
        "price",
    ) == [
        ("a", 1, "1", True, datetime.date(2024, 1, 1), 1.5),
        ("b", -2, " 2", False, datetime.date(2024, 2, 29), 3.0),
    ]
    assert rows_of(warehouse.read("sales_orders"), "created_at")[-1] == (
        at("2024-01-01 08:00"),
    )
    assert {"Name", "name_", "folder", "folder_"} < set(warehouse.read("cafes").columns)


def test_missing_source_file_is_reported_and_skipped(spark, tmp_path):
    (tmp_path / "menu_items.csv").write_text(
        "id,price,is_vegan\n1,6.5,True\n2,8,False\n"
    )
    warehouse = ParquetWarehouse(spark, str(tmp_path / "raw"))
    assert rows_of(convert_csv_folder(spark, str(tmp_path), warehouse)) == [
        ("cafes", "missing", None),
        ("menu_items", "converted", 2),
        ("sales_orders", "missing", None),
        ("sales_orders_items", "missing", None),
    ]
    assert warehouse.read("menu_items").dtypes == [
        ("id", "int"),
        ("price", "double"),
        ("is_vegan", "boolean"),
    ]


def declared(text: str | None, data_type: DataType) -> str | int | float | None:
    if not text or data_type == schemas.TEXT:
        return text or None
    try:
        value = int(text) if data_type == schemas.ID else float(text)
    except ValueError:
        return None
    return value if data_type == schemas.AMOUNT or abs(value) < 2**63 else None


def test_franchise_files_are_published_with_standard_schemas_and_enrichments(
    spark, data_dir, tmp_path
):
    profile_df = publish_franchise_files(spark, data_dir, str(tmp_path))
    row_counts = {}
    for table, enrich in ENRICHMENTS.items():
        schema = schemas.INPUT_TABLES[table]
        rows = [
            (
                folder,
                *(declared(record.get(field.name), field.dataType) for field in schema),
            )
            for folder, name, _, records in delivered(data_dir)
            if name == f"{table}.csv"
            for record in records
        ]
        expected_df = enrich(create_df(spark, f"folder string, {schema.toDDL()}", rows))
        assert rows_of(ParquetWarehouse(spark, str(tmp_path)).read(table)) == rows_of(
            expected_df
        )
        row_counts |= Counter((row[0], table) for row in rows)
    reported_counts = rows_of(
        profile_df.filter("column_name = 'id'"), "folder", "table_name", "row_count"
    )
    assert reported_counts == sorted((*key, count) for key, count in row_counts.items())


def test_large_file_is_fully_parsed_across_multiple_tasks(spark):
    row_count = 8 * LINES_PER_CHUNK + 1
    content = "name,id\n" + "".join(f"n{n},{n}\r\n" for n in range(row_count))
    files_df = create_df(spark, schemas.CSV_FILES, [(1, "a", "cafes.csv", content)])
    records_df = read_csv_columns(files_df, "cafes.csv", ["id", "name"]).withColumn(
        "task", spark_partition_id()
    )
    assert rows_of(records_df, "id", "name") == sorted(
        (str(n), f"n{n}") for n in range(row_count)
    )
    assert records_df.select("task").distinct().count() > 1
