"""Tests for the CLI and its workspace configuration."""

import json
from types import SimpleNamespace

import pytest

from tests.building import CAFES_CSV, MENU_CSV, line, order, response
from tests.comparing import assert_matches_expected_sql, rows_of
from tillhouse import cli, workspace
from tillhouse.reports.trading import payment_method_mix
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sinks.warehouse import ParquetWarehouse


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def load_options(tmp_path, tables) -> list[str]:
    data_dir = tables(api_responses=[response(1, {"order": order(1)})])
    (tmp_path / "cafes.csv").write_text(CAFES_CSV, encoding="utf-8")
    (tmp_path / "menu.csv").write_text(MENU_CSV, encoding="utf-8")
    return [
        f"--responses={data_dir}/api_responses.parquet",
        f"--cafes={tmp_path}/cafes.csv",
        f"--menu={tmp_path}/menu.csv",
        f"--landing={tmp_path}/landing",
    ]


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    assert (
        "payment_method_mix              Each payment method's share"
        in capsys.readouterr().out
    )


def test_run_saves_result_as_parquet(spark, awkward_dir, tmp_path):
    cli.main(["run", "payment_method_mix", awkward_dir, f"--save={tmp_path}/mix"])
    assert_matches_expected_sql(
        payment_method_mix, spark.read.parquet(f"{tmp_path}/mix"), awkward_dir
    )


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "x"], ["feed_outages", "x", "--output-dir=y"]]
)
def test_run_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])


def test_warehouse_idempotent_load_query_archive_and_compaction(
    spark, tmp_path, load_options, capsys
):
    def run_cli(*args: str) -> list[str]:
        cli.main(args)
        return capsys.readouterr().out.splitlines()

    warehouse_dir = f"{tmp_path}/warehouse"
    archive_dir = f"{tmp_path}/archive"
    count_sql = "SELECT count(*) AS n FROM orders_table"
    for _ in range(2):
        cli.main(
            ["hourly", *load_options, "--retries=0", f"--warehouse={warehouse_dir}"]
        )
    (folder,) = run_cli("folders", warehouse_dir, "orders_table")
    assert spark.read.parquet(folder).count() == 1

    cli.main(["archive", warehouse_dir, archive_dir, "--before=2024-08-01"])
    cli.main(["compact", warehouse_dir])
    queries = [
        (warehouse_dir, count_sql),
        (warehouse_dir, count_sql, "--release=1"),
        (archive_dir, count_sql),
    ]
    assert [run_cli("sql", *query_args)[3] for query_args in queries] == [
        "|  0|",
        "|  1|",
        "|  1|",
    ]
    assert folder.rpartition("/")[0] in run_cli(
        "retired", warehouse_dir, "--keep-versions=1"
    )


def test_publish_builds_curated_tables_from_source_files(spark, tmp_path):
    files = {
        "cafes.csv": CAFES_CSV,
        "menu_items.csv": MENU_CSV,
        "orders_data.json": json.dumps(order(1), indent=2),
        "orders_items_data.json": json.dumps(
            [line(1, 1), line(2, 1, quantity=3)], indent=2
        ),
    }
    (tmp_path / "source").mkdir()
    for name, content in files.items():
        (tmp_path / "source" / name).write_text(content, encoding="utf-8")
    cli.main(["publish", f"{tmp_path}/source", f"{tmp_path}/curated"])

    def read_curated_column(table: str, column: str) -> list:
        return [
            value
            for (value,) in rows_of(
                ParquetWarehouse(spark, f"{tmp_path}/curated").read(table), column
            )
        ]

    assert read_curated_column("cafes", "avg_seats") == [5, 50]
    assert read_curated_column("menu_items", "margin_percentage") == [66.67]
    assert read_curated_column("sales_orders", "day_of_week") == ["Monday"]
    assert read_curated_column("sales_orders_items", "total_price") == [5.0, 15.0]


def test_compact_merges_versioned_table_files(spark, tmp_path, capsys):
    table = VersionedTable(spark, f"{tmp_path}/table", "id bigint")
    for _ in range(3):
        table.append(spark.range(2))
    cli.main(["compact", table.path])
    assert capsys.readouterr().out == "3 files before, 1 after\n"
    assert VersionedTable.open(spark, table.path).read().count() == 6


def test_cluster_requires_shared_checkpoint_dir():
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        workspace.get_checkpoint_dir(make_fake_session("hdfs:///scratch/"))
        == "hdfs:///scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(make_fake_session(None))
