"""Tests for warehouse loads into Parquet and database targets, including failure handling."""

import csv
import json
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    CAFES_CSV,
    MENU_CSV,
    at,
    create_df,
    line,
    order,
    response,
    write_tables,
)
from tests.comparing import rows_of
from tillhouse import schemas
from tillhouse.plans.hourly import run_waiting_hours
from tillhouse.plans.landing_folder import BROKEN_FILES_TABLE, reload_landing_folder
from tillhouse.plans.new_fields import append_with_extra_fields, read_extra_values
from tillhouse.plans.warehouse import (
    CAFES_TABLE,
    ITEMS_TABLE,
    MENU_TABLE,
    ORDERS_TABLE,
    SourcePaths,
    append_orders,
    load_orders_fact,
    load_warehouse,
)
from tillhouse.sinks.warehouse import ParquetLoad, ParquetWarehouse, Warehouse
from tillhouse.tasks import NO_RETRIES, RetryPolicy

IMMEDIATE_RETRIES = RetryPolicy(delay_seconds=0)
LOADERS = {
    "batch": load_warehouse,
    "hourly": partial(run_waiting_hours, retries=NO_RETRIES),
}


def sale(order_id: int, fetched_at: str) -> dict:
    items = [
        line(order_id * 10, order_id),
        line(order_id * 10 + 1, order_id, quantity=2),
    ]
    return response(order_id, {"order": order(order_id), "items": items}, fetched_at)


@pytest.fixture
def sources(tmp_path) -> SourcePaths:
    (tmp_path / "cafes.csv").write_text(CAFES_CSV, encoding="utf-8")
    (tmp_path / "menu.csv").write_text(MENU_CSV, encoding="utf-8")
    data_dir = write_tables(tmp_path, api_responses=[sale(1, "2024-07-01 10:05")])
    return SourcePaths(
        f"{data_dir}/api_responses.parquet",
        f"{data_dir}/cafes.csv",
        f"{data_dir}/menu.csv",
    )


@dataclass
class FlakyWarehouse:
    """Warehouse wrapper that records every write attempt and fails the first `failures` writes to `table`."""

    inner: Warehouse
    table: str
    failures: int
    calls: list[str] = field(default_factory=list)

    def mark(self, name: str) -> str | None:
        return self.inner.mark(name)

    @contextmanager
    def load(self, *args, **kwargs):
        def flaky_write(write_fn, table: str, *write_args) -> None:
            self.calls.append(table)
            if table == self.table and self.calls.count(table) <= self.failures:
                raise ConnectionError(table)
            write_fn(table, *write_args)

        with self.inner.load(*args, **kwargs) as load:
            yield SimpleNamespace(
                replace=partial(flaky_write, load.replace),
                append=partial(flaky_write, load.append),
            )


@pytest.mark.parametrize("load", LOADERS)
def test_loads_unpartitioned_responses_alongside_poll_partitions(
    spark, tmp_path, sources, load
):
    polled_df = create_df(spark, schemas.API_RESPONSES, [sale(2, "2024-07-01 11:05")])
    polled_df.write.parquet(f"{sources.responses}/poll=1")
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    LOADERS[load](spark, sources, str(tmp_path / "landing"), warehouse)
    assert rows_of(warehouse.read(ORDERS_TABLE), "id") == [(1,), (2,)]


@pytest.mark.parametrize("table", ["", "..", "orders/../.."])
def test_rejects_path_traversal_in_table_name(spark, tmp_path, table):
    with pytest.raises(ValueError, match="not a plain name"):
        ParquetWarehouse(spark, str(tmp_path / "deep" / "warehouse")).replace(
            table, spark.range(1)
        )


def test_step_failure_fails_the_run(spark, tmp_path, sources):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    with pytest.raises(StreamingQueryException, match="PATH_NOT_FOUND"):
        load_warehouse(
            spark,
            replace(sources, menu=f"{tmp_path}/none.csv"),
            f"{tmp_path}/in",
            warehouse,
        )


@pytest.mark.parametrize("step", [1, -1])
def test_rejects_mixing_tracked_and_untracked_appends_to_parquet_fact(
    spark, tmp_path, sources, step
):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    first_load, second_load = [
        partial(append_orders, create_df(spark, schemas.ORDER, [order(1)]), warehouse),
        partial(load_warehouse, spark, sources, str(tmp_path / "landing"), warehouse),
    ][::step]
    first_load()
    with pytest.raises(
        (ValueError, StreamingQueryException), match="has other columns"
    ):
        second_load()
    assert warehouse.read(ORDERS_TABLE).count() == 1


def test_retries_only_the_failed_step(spark, tmp_path, sources):
    warehouse = FlakyWarehouse(
        ParquetWarehouse(spark, str(tmp_path / "warehouse")), MENU_TABLE, failures=2
    )
    run_waiting_hours(
        spark, sources, str(tmp_path / "landing"), warehouse, IMMEDIATE_RETRIES
    )
    assert sorted(warehouse.calls) == [
        CAFES_TABLE,
        *[MENU_TABLE] * 3,
        ITEMS_TABLE,
        ORDERS_TABLE,
    ]


def test_fact_load_appends_to_existing_rows(spark, tmp_path, tables):
    landed_file = {
        "file_id": 1,
        "file_name": "orders_data.json",
        "content": json.dumps(order(1)),
    }
    data_dir = tables(landed_files=[landed_file])
    counts = [
        load_orders_fact(spark, data_dir, f"{tmp_path}/out").count() for _ in range(2)
    ]
    assert counts == [1, 2]


def test_landing_folder_reload_quarantines_malformed_files(spark, tmp_path):
    files = {
        "1/orders_data.json": '{"id": 1,\n "total_amount": 2, "total_amount": 7.5}',
        "1/orders_items_data.json": json.dumps(
            [line(1, 1), 5, line(2, 1, unit_price=None)], indent=2
        ),
        "a b/2/orders_data.json": "",
        "3/orders_items_data.json": '[{"id": 1}, {"id"',
        "4/orders_data.json": "null",
        "5/orders_items_data.json": "[]",
        "6/Orders_data.json": json.dumps(order(6)),
    }
    for name, content in files.items():
        (tmp_path / "landed" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landed" / name).write_text(content)
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        report_df = reload_landing_folder(spark, str(tmp_path / "landed"), warehouse)
        assert rows_of(report_df, "file_id", "status", "row_count", "amount") == [
            (1, "loaded", 1, 7.5),
            (1, "loaded", 2, 5.0),
            (2, "broken", 0, 0.0),
            (3, "broken", 0, 0.0),
            (4, "empty", 0, 0.0),
            (5, "empty", 0, 0.0),
        ]
    broken_paths = rows_of(warehouse.read(BROKEN_FILES_TABLE), "path")
    assert broken_paths == [("3/orders_items_data.json",), ("a b/2/orders_data.json",)]


def test_extra_fields_preserve_numeric_precision(spark, tmp_path):
    values = [
        "0.12345678901234567890123",
        "1e400",
        "0.0001",
        "12345678.5",
        "-0",
        "1" * 45,
    ]
    values.append('[1.50,{"a\\"1":-2E-7},"3.0"]')
    fields = ", ".join(f'"f{index}": {value}' for index, value in enumerate(values))
    body = f'{{"order": {{"id": 1, {fields}, "text": "1.0 \\\\"}}, "items": [{{{fields}}}]}}'
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    append_with_extra_fields(
        create_df(spark, schemas.API_RESPONSES, [response(1, body)]), warehouse
    )
    assert [row[-1] for row in rows_of(read_extra_values(warehouse))] == [
        *values,
        *values,
        "1.0 \\",
    ]


def test_extra_fields_are_stored_without_changing_existing_rows(spark, tmp_path):
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    body_with_extras = (
        '{"order": {"id": 2, "tip": 1, "tip": 1.5, "Tip": "a \\"b\\"", "ID": true, "gone": null},'
        ' "items": [null, {"quantity": "2", "extras": {"z": 2.0, "milk": [1, "oat"]}}]}'
    )
    for response_id, body in enumerate(
        [{"order": order(1), "items": [line(1, 1)]}, body_with_extras], 1
    ):
        append_with_extra_fields(
            create_df(spark, schemas.API_RESPONSES, [response(response_id, body)]),
            warehouse,
        )

    assert rows_of(read_extra_values(warehouse)) == [
        (ITEMS_TABLE, 2, 1, "extras", '{"z":2.0,"milk":[1,"oat"]}'),
        (ORDERS_TABLE, 2, 0, "ID", "true"),
        (ORDERS_TABLE, 2, 0, "Tip", 'a "b"'),
        (ORDERS_TABLE, 2, 0, "tip", "1.5"),
    ]
    orders_df = warehouse.read(ORDERS_TABLE).selectExpr(
        "id", "day_period", "extra['tip'] AS tip"
    )
    assert rows_of(orders_df) == [(1, "Manhã", None), (2, "Fora do horário", "1.5")]
    assert rows_of(warehouse.read(ITEMS_TABLE), "quantity", "total_price") == [
        (None, None),
        (1, 5.0),
    ]


def test_both_facts_load_from_typed_staging_files_that_are_cleaned_up(
    spark, tmp_path, monkeypatch
):
    query_plans = []
    input_files = set()
    original_append = ParquetLoad.append

    def spy_append(load, table, df):
        query_plans.append(df._jdf.queryExecution().executedPlan().toString())
        input_files.update(df.inputFiles())
        original_append(load, table, df)

    monkeypatch.setattr(ParquetLoad, "append", spy_append)
    bodies = [
        {"order": order(1, tip=2), "items": [line(1, 1), line(2, 1)]},
        {"items": [line(3, 2, note="hot")]},
    ]
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    append_with_extra_fields(
        create_df(spark, schemas.API_RESPONSES, list(map(response, (1, 2), bodies))),
        warehouse,
    )
    assert len(query_plans) == 2 and not any(
        "InMemoryTableScan" in plan or "variant" in plan.lower() for plan in query_plans
    )
    assert input_files and not any(
        Path(uri.removeprefix("file:")).exists() for uri in input_files
    )
    assert rows_of(read_extra_values(warehouse)) == [
        (ITEMS_TABLE, 2, 0, "note", "hot"),
        (ORDERS_TABLE, 1, 0, "tip", "2"),
    ]


def test_small_batch_writes_one_file_per_day(spark, sources, tmp_path):
    sales = [
        sale(order_id, f"2024-07-{1 + order_id % 3:02} 10:00") for order_id in range(48)
    ]
    (batch_path,) = Path(
        write_tables(tmp_path / "july", api_responses=sales), "api_responses.parquet"
    ).iterdir()
    warehouse = ParquetWarehouse(spark, str(tmp_path / "warehouse"))
    load_warehouse(
        spark,
        replace(sources, responses=str(batch_path)),
        str(tmp_path / "landing"),
        warehouse,
    )
    for table, expected_count in ((ORDERS_TABLE, 48), (ITEMS_TABLE, 96)):
        assert warehouse.read(table).count() == expected_count
        assert len(warehouse.read(table).inputFiles()) == 3
