"""Tests for snapshot isolation and atomic commits in the Parquet warehouse."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.errors import AnalysisException

from tests.building import create_df
from tests.comparing import rows_of
from tests.stopping import stop_before_commit
from tillhouse import storage
from tillhouse.sinks.releases import TableLayout, Release, collect_folders
from tillhouse.sinks.warehouse import ParquetWarehouse

SCHEMA = "day string, n bigint"
DAY_PARTITIONED_LAYOUT = TableLayout(partition_by="day")


@pytest.fixture
def warehouse(spark, tmp_path) -> ParquetWarehouse:
    return ParquetWarehouse(spark, str(tmp_path / "ware house"))


def list_data_files(warehouse: ParquetWarehouse) -> set[tuple[Path, int]]:
    return {
        (path, path.stat().st_ino) for path in Path(warehouse.root).rglob("*.parquet")
    }


def test_replace_preserves_existing_files_and_reader_snapshots(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    snapshot_df = warehouse.read("numbers")
    original_files = list_data_files(warehouse)
    with stop_before_commit():
        warehouse.replace("numbers", spark.range(4))
    assert warehouse.read("numbers").count() == 3

    warehouse.replace("numbers", spark.range(5).toDF("renamed"))
    assert original_files < list_data_files(warehouse)
    assert (snapshot_df.count(), warehouse.release(1).read("numbers").count()) == (3, 3)
    assert rows_of(warehouse.read("numbers"), "renamed") == [(n,) for n in range(5)]
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{warehouse.root}/numbers")


def test_multi_table_reads_stay_consistent_during_loads(spark, warehouse):
    def replace_tables(row_count: int) -> None:
        with warehouse.load() as load:
            for table in ("left", "right"):
                load.replace(table, spark.range(row_count))

    replace_tables(1)
    with ThreadPoolExecutor(1) as pool:
        futures = [pool.submit(replace_tables, row_count) for row_count in range(2, 6)]
        while not futures[-1].done():
            left_df, right_df = warehouse.read_together("left", "right")
            assert left_df.count() == right_df.count() > 0
    assert [future.result() for future in futures] and warehouse.release().number == 5


def test_commit_conflict_preserves_both_changes(spark, warehouse, monkeypatch):
    original_publish = storage.publish_text

    def publish_with_conflict(*args) -> None:
        monkeypatch.setattr(storage, "publish_text", original_publish)
        Release(spark, warehouse.root, 1, {}, {"rival": "first"}).publish()
        original_publish(*args)

    monkeypatch.setattr(storage, "publish_text", publish_with_conflict)
    warehouse.append("numbers", spark.range(2))
    assert (
        warehouse.release().number,
        warehouse.mark("rival"),
        warehouse.read("numbers").count(),
    ) == (2, "first", 2)


def test_exactly_one_concurrent_publish_succeeds(spark, tmp_path):
    barrier = Barrier(6)
    file_names = [f"{index} %.json" for index in range(60)]

    def publish(file_name: str, writer_id: int) -> str:
        barrier.wait()
        storage.publish_text(spark, f"file:{tmp_path}/{file_name}", str(writer_id))
        return str(writer_id)

    with ThreadPoolExecutor(barrier.parties) as pool:
        for file_name in file_names:
            futures = [
                pool.submit(publish, file_name, writer_id)
                for writer_id in range(barrier.parties)
            ]
            winners = [
                future.result()
                for future in futures
                if not isinstance(future.exception(), FileExistsError)
            ]
            assert winners == [(tmp_path / file_name).read_text()]
    assert sorted(path.name for path in tmp_path.iterdir()) == sorted(file_names)


def test_publish_works_without_hard_link_support(spark, tmp_path, monkeypatch):
    def raise_permission_error(*paths: str) -> None:
        raise PermissionError(paths)

    monkeypatch.setattr("os.link", raise_permission_error)
    storage.publish_text(spark, str(tmp_path / "file"), "first")
    with pytest.raises(FileExistsError):
        storage.publish_text(spark, str(tmp_path / "file"), "second")
    assert [path.read_text() for path in tmp_path.iterdir()] == ["first"]


def test_finds_latest_release_for_any_release_count(spark, warehouse):
    for release_number in range(1, 19):
        Release(spark, warehouse.root, release_number, {}, {}).publish()
        assert warehouse.release().number == release_number
    with pytest.raises(LookupError, match="has no table"):
        warehouse.read("numbers")


def test_partitions_are_pruned_located_compacted_and_retired(spark, warehouse):
    batches = [[("a", 1), ("b:/ %+", 2), (None, 3)], [], [("a", 4)]]
    for rows in batches:
        warehouse.append("days", create_df(spark, SCHEMA, rows), DAY_PARTITIONED_LAYOUT)
    before = warehouse.release()
    folders = before.table("days").partitions()
    assert collect_folders(before.located("days").filter("n = 2")) == folders["b:/ %+"]
    assert (
        "PartitionFilters: [isnotnull(day"
        in before.read("days").filter("day = 'a'")._jdf.queryExecution().toString()
    )

    warehouse.compact("days")
    after = warehouse.release()
    assert rows_of(after.read("days")) == [(None, 3), ("a", 1), ("a", 4), ("b:/ %+", 2)]
    assert before.table("days").folders - after.table("days").folders == folders["a"]
    (empty_load_path,) = after.unlisted_paths(1)
    assert not list(Path(empty_load_path).rglob("*.parquet"))
    retired_df = spark.read.parquet(*after.unlisted_paths(0), recursiveFileLookup=True)
    assert rows_of(retired_df) == [(1,), (4,)]
    with pytest.raises(RuntimeError, match="has rewritten"):
        warehouse.append(
            "days",
            create_df(spark, SCHEMA, [("a", 5)]),
            DAY_PARTITIONED_LAYOUT,
            instead_of=folders["a"],
        )
