"""Tests for jobs that modify stored tables, covering partition-scoped writes and failure recovery."""

import json
import re

import pytest
from pyspark.sql import functions as F

from tests.building import LARGE_DATA_CONF, at, create_df, line, order, response
from tests.comparing import assert_matches_expected_sql, rows_of
from tests.stopping import stop_before_commit
from tillhouse import schemas
from tillhouse.plans import compaction, merges
from tillhouse.plans.backfill import (
    MONTHLY_TABLE,
    backfill_orders_fact,
    filter_orders_by_month,
)
from tillhouse.plans.curated import publish_curated_tables
from tillhouse.plans.daily_summary import refresh_daily_sales
from tillhouse.quality.values import CHECKS, quarantine_invalid_rows
from tillhouse.sinks.versioned import VersionedTable, label_of
from tillhouse.sinks.warehouse import ParquetWarehouse
from tillhouse.sources.tables import read_table

SCHEMA = "day string, n bigint"


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def table(spark, out) -> VersionedTable:
    table = VersionedTable(spark, out, SCHEMA, "day")
    table.append(create_df(spark, SCHEMA, [("a", 1), ("b:/ %", 2), (None, 3)]), mark=0)
    return table


def test_replace_preserves_other_partitions(spark, table, out):
    table.replace(create_df(spark, SCHEMA, [("a", 4), ("c", 5)]), ["a", "b:/ %"])
    reopened = VersionedTable.open(spark, out)
    assert rows_of(reopened.read()) == [(None, 3), ("a", 4), ("c", 5)]
    assert rows_of(reopened.read(["c", "absent"])) == [("c", 5)]
    assert list(map(rows_of, reopened.changes_since(1))) == [
        [("a", 1), ("b:/ %", 2)],
        [("a", 4), ("c", 5)],
    ]
    assert reopened.has_reached(0) and not reopened.has_reached(1)


def test_retired_folders_are_unreferenced_by_retained_versions(spark, table):
    (old_folder,) = (
        f"{table.path}/data/{f}" for f in table.current.folders if f.endswith("part=a")
    )
    table.replace(create_df(spark, SCHEMA, [("a", 4)]), ["a"])
    assert table.retired_folders(keep_versions=2) == []
    assert table.retired_folders(keep_versions=1) == [old_folder]


def test_concurrent_writer_cannot_overwrite_commit(spark, table, out):
    concurrent_writer = VersionedTable.open(spark, out)
    table.append(create_df(spark, SCHEMA, [("a", 4)]))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace(create_df(spark, SCHEMA, []))
    assert VersionedTable.open(spark, out).read().count() == 4


def test_opening_table_with_different_partitioning_raises(spark, table, out):
    with pytest.raises(ValueError, match="was created as"):
        VersionedTable(spark, out, SCHEMA, "n")


@pytest.mark.parametrize("job", [merges.upsert_orders, merges.upsert_order_items])
def test_upsert_is_atomic_and_idempotent(spark, awkward_dir, out, job):
    with stop_before_commit(2):
        job(spark, awkward_dir, out)
    assert (
        VersionedTable.open(spark, out).read().filter("fetch_id is not null").isEmpty()
    )
    for _ in range(2):
        assert_matches_expected_sql(job, job(spark, awkward_dir, out), awkward_dir)


def test_merge_ignores_late_arriving_older_response(spark, out):
    def create_response_df(fetch_id: int, fetched_at: str, *line_ids: int):
        sale = {
            "order": order(1, total_amount=fetch_id),
            "items": [line(n, 99) for n in line_ids],
        }
        return create_df(
            spark, schemas.API_RESPONSES, [response(fetch_id, sale, fetched_at)]
        )

    orders_table = merges.open_orders_table(spark, f"{out}/o")
    items_table = merges.items_store(spark, f"{out}/i")
    for responses_df in (
        create_response_df(5, "2024-07-01 10:00", 1, 2, 3),
        create_response_df(2, "2024-07-01 11:00", 1, 1),
        create_response_df(1, "2024-07-01 11:00", 4),
    ):
        merges.merge_orders(orders_table, responses_df)
        merges.merge_order_items(items_table, responses_df)
    assert rows_of(orders_table.read(), "total_amount", "change") == [(2.0, "updated")]
    assert rows_of(items_table.read(), "order_id", "id") == [(1, 1), (1, 1)]


def test_merge_rewrites_only_affected_buckets(spark, out):
    history_df = create_df(spark, schemas.ORDER, [order(n) for n in range(-20, 100)])
    orders_table = merges.open_orders_table(
        spark, out, history_df, merges.IdBuckets(width=10, count=4)
    )
    merges.merge_orders(
        orders_table,
        create_df(spark, schemas.API_RESPONSES, [response(1, {"order": order(105)})]),
    )
    assert orders_table.partitions() == ["0", "1", "2", "3"]
    assert orders_table.partitions_changed_since(1) == ["2"]


def test_bucket_width_scales_with_history():
    assert merges.IdBuckets.for_history(0) == merges.IdBuckets.for_history(10**7)
    assert merges.IdBuckets.for_history(10**12).width * 1024 == pytest.approx(10**12)


def test_bucket_size_stays_bounded_as_history_grows(spark, out, monkeypatch):
    assert merges.IdBuckets.for_history(
        10**12, 10**14
    ).count * merges.BUCKET_BYTES == pytest.approx(10**14, rel=1e-5)

    monkeypatch.setattr(merges, "BUCKET_BYTES", 500)
    history_df = create_df(spark, schemas.ORDER, [order(n * 2**16) for n in range(12)])
    orders_table = merges.open_orders_table(
        spark, out, history_df, merges.IdBuckets(count=2)
    )
    merges.merge_orders(
        orders_table,
        create_df(spark, schemas.API_RESPONSES, [response(1, {"order": order(5)})]),
    )
    reopened = merges.open_orders_table(spark, out)
    assert (len(reopened.partitions()), reopened.read().count()) == (12, 13)
    with merges.order_changes(reopened, 1) as changes_df:
        assert rows_of(changes_df, "id", "sign") == [(5, 1)]


def test_order_changes_returns_only_changed_orders_without_shuffling_stored_rows(
    spark, out
):
    orders_table = merges.open_orders_table(
        spark, out, create_df(spark, schemas.ORDER, [order(n) for n in range(100)])
    )
    responses = [response(n, {"order": order(n, total_amount=3.0)}) for n in (7, 200)]
    merges.merge_orders(
        orders_table, create_df(spark, schemas.API_RESPONSES, responses)
    )
    with merges.order_changes(orders_table, 1) as changes_df:
        plan = changes_df._jdf.queryExecution().executedPlan().toString()
        assert (
            re.search("BroadcastHashJoin.*LeftSemi", plan)
            and "Exchange hashpartitioning" not in plan
        )
        assert rows_of(changes_df, "id", "sign", "total_amount") == [
            (7, -1, 10.0),
            (7, 1, 3.0),
            (200, 1, 3.0),
        ]


def test_refresh_rewrites_only_affected_days_and_recovers_from_failed_commit(
    spark, tables, out
):
    history = [
        order(1, "2024-06-01 09:00"),
        order(2, "2024-06-02 09:00"),
        order(3, "2024-06-03 09:00"),
    ]
    updated_order = order(1, "2024-06-04 09:00", establishment_id=2)
    resent_order = history[1]
    data_dir = tables(
        sales_orders=history,
        api_responses=[
            response(1, {"order": updated_order}),
            response(2, {"order": resent_order}),
        ],
    )
    with stop_before_commit(4):
        refresh_daily_sales(spark, data_dir, out)
    assert refresh_daily_sales(spark, data_dir, out).isEmpty()

    summary_table = VersionedTable.open(spark, f"{out}/daily_sales")
    daily_df = summary_table.read().select(
        "establishment_id", F.day("order_date").alias("day"), "orders"
    )
    assert rows_of(daily_df) == [(1, 2, 1), (1, 3, 1), (2, 4, 1)]
    assert summary_table.partitions_changed_since(1) == ["2024-06-01", "2024-06-04"]


@pytest.fixture
def hourly_files(spark, awkward_dir, out) -> VersionedTable:
    table = compaction.open_items_table(spark, out)
    compaction.append_hourly(table, read_table(spark, awkward_dir, "landed_files"))
    return table


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, hourly_files, out
):
    expected_rows = rows_of(hourly_files.read())
    with stop_before_commit():
        compaction.compact(hourly_files)
    table = VersionedTable.open(spark, out)
    assert rows_of(table.read()) == expected_rows

    _, after = compaction.compact(table)
    assert rows_of(table.read()) == expected_rows
    assert {stats.files for stats in after.values()} == {1}
    assert compaction.compact(table) == (after, after)


def test_compaction_reads_only_partitions_it_rewrites(spark, table, monkeypatch):
    table.append(create_df(spark, SCHEMA, [("a", 4)]))
    original_read_folders = table.read_folders
    partitions_read = set()

    def spy_read_folders(folders):
        partitions_read.update(map(label_of, folders))
        return original_read_folders(folders)

    monkeypatch.setattr(table, "read_folders", spy_read_folders)
    _, after = compaction.compact(table)
    assert (partitions_read, after["a"].files) == ({"a"}, 1)


def test_large_hourly_batch_is_written_by_multiple_tasks(
    spark, settings, monkeypatch, out
):
    monkeypatch.setattr("tillhouse.operators.layout.SMALL_BYTES", 0)
    settings(LARGE_DATA_CONF)
    file_metadata = {
        "file_name": "orders_items_data.json",
        "landed_at": at("2024-07-01 10:00"),
    }
    files = [
        file_metadata | {"file_id": n, "content": json.dumps([line(n, n)])}
        for n in range(3000)
    ]
    table = compaction.open_items_table(spark, out)
    compaction.append_hourly(
        table,
        create_df(spark, schemas.INPUT_TABLES["landed_files"], files).repartition(4),
    )
    before, after = compaction.compact(table)
    assert (
        before["2024-07-01"].files > 1,
        after["2024-07-01"].files,
        table.read().count(),
    ) == (True, 1, 3000)


def test_large_partition_is_compacted_into_multiple_files(hourly_files):
    before, after = compaction.compact(hourly_files, target_bytes=10_000)
    assert all(1 <= after[day].files <= before[day].files for day in before)
    assert any(1 < after[day].files < before[day].files for day in before)


def test_compaction_that_loses_rows_is_not_committed(hourly_files, monkeypatch):
    original_stage = hourly_files.stage
    monkeypatch.setattr(
        hourly_files, "stage", lambda df, per: original_stage(df.filter("id > 9"), per)
    )
    with pytest.raises(RuntimeError, match="other rows"):
        compaction.compact(hourly_files)
    assert hourly_files.current.version == 1


def test_backfill_reloads_only_requested_month(spark, tmp_path, tables, out):
    history = [
        order(1, "2024-01-31 23:30-03:00"),
        order(2, "2024-01-05"),
        order(3, "soon"),
    ]
    data_dir = tables(sales_orders=history)
    backfill_orders_fact(spark, data_dir, out)
    january_partition = (
        ParquetWarehouse(spark, out)
        .release()
        .table(MONTHLY_TABLE)
        .partitions()["2024-01"]
    )

    tables(
        sales_orders=[
            history[0],
            order(4, "2024-02-10"),
            order(5, "2024-01-10"),
            order(6, None),
        ]
    )
    backfill_orders_fact(spark, data_dir, out, month="2024-02")
    fact_df = backfill_orders_fact(spark, data_dir, out, month="undated")
    assert rows_of(fact_df, "id") == [(1,), (2,), (3,), (4,), (6,)]
    assert (
        ParquetWarehouse(spark, out)
        .release()
        .table(MONTHLY_TABLE)
        .partitions()["2024-01"]
        == january_partition
    )
    with pytest.raises(ValueError):
        backfill_orders_fact(spark, data_dir, out, month="../2024-01")


def test_month_filter_is_pushed_down_to_scan(spark, settings, tables):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    matching_timestamps = [
        "2023-12-31 23:30-03:00",
        " \t2024-01-15 ",
        "2024-02-01T00:30+01:00",
    ]
    excluded_timestamps = ["2024-01-01 00:30+01:00", "2024-01-32", "2024-03-01", None]
    data_dir = tables(
        sales_orders=[*map(order, range(7), matching_timestamps + excluded_timestamps)]
    )
    january_df = filter_orders_by_month(
        read_table(spark, data_dir, "sales_orders"), "2024-01"
    )
    assert rows_of(january_df, "id") == [(0,), (1,), (2,)]
    assert (
        "StringContains(created_at,2023-12-)"
        in january_df._jdf.queryExecution().executedPlan().toString()
    )


def test_publish_curated_tables_is_idempotent(spark, awkward_dir, out):
    publish_curated_tables(spark, awkward_dir, out)
    assert_matches_expected_sql(
        publish_curated_tables,
        publish_curated_tables(spark, awkward_dir, out),
        awkward_dir,
    )


def test_each_row_is_either_clean_or_quarantined(spark, awkward, awkward_dir, out):
    quarantined_keys = set(
        rows_of(quarantine_invalid_rows(spark, awkward_dir, out), "table_name", "id")
    )
    for table_name in CHECKS:
        ids = sorted({row["id"] for row in awkward[table_name]})
        expected = [
            (n, "quarantined" if (table_name, n) in quarantined_keys else "clean")
            for n in ids
        ]
        assert (
            rows_of(ParquetWarehouse(spark, out).read(table_name), "id", "status")
            == expected
        )
