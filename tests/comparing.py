"""Helpers for comparing a job's output with DuckDB's result on the same input tables."""

import datetime
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.expected import get_expected_sql, with_shared_tables
from tillhouse.schemas import INPUT_TABLES


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_sql_with_shared_tables(query: str, data_dir: str) -> list[tuple]:
    """Run a query that may reference the shared tables and return its rows as tuples."""
    return list(
        zip(
            *(
                column.to_pylist()
                for column in run_duckdb_sql(with_shared_tables(query), data_dir)
            )
        )
    )


def _normalize_value(value):
    """Convert timestamps to naive UTC to match the expected SQL."""
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(table: pa.Table | DataFrame, *columns: str) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, nulls first."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]

    column_types = [
        table.schema.field(name).type for name in columns or table.column_names
    ]
    is_float = [pa.types.is_floating(column_type) for column_type in column_types]

    def sort_key(row: tuple) -> list:
        keys = [
            (v is not None, round(v, 6) if f and v is not None else v)
            for v, f in zip(row, is_float)
        ]
        return [key for _, key in sorted(zip(is_float, keys), key=lambda pair: pair[0])]

    return sorted(zip(*values), key=sort_key)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and type(left) is type(right)


def assert_same_rows(actual: pa.Table | DataFrame, expected: pa.Table) -> None:
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_rows = rows_of(actual)
    expected_rows = rows_of(expected, *actual.column_names)
    mismatches = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not all(map(_values_equal, a, b))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_expected_sql(
    job: Callable, result_df: DataFrame, data_dir: str
) -> None:
    assert_same_rows(result_df, run_duckdb_sql(get_expected_sql(job), data_dir))
