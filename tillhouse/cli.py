"""Command-line interface. Run `python -m tillhouse --help` for usage."""

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from tillhouse.catalog import find_jobs
from tillhouse.plans.archive import archive_before
from tillhouse.plans.compaction import compact
from tillhouse.plans.curated import publish_folder
from tillhouse.plans.extract import poll_tills
from tillhouse.plans.hourly import run_waiting_hours
from tillhouse.plans.landing_folder import load_new_files, reload_landing_folder
from tillhouse.plans.raw_layer import convert_csv_folder
from tillhouse.plans.warehouse import SourcePaths, load_warehouse
from tillhouse.session import build_session
from tillhouse.sinks.database import Database
from tillhouse.sinks.versioned import VersionedTable
from tillhouse.sinks.warehouse import ParquetWarehouse, Warehouse
from tillhouse.tasks import RetryPolicy

# Every environment variable with this prefix is read as a JDBC option (URL, USER, PASSWORD, etc.).
JDBC_ENV_PREFIX = "TILLHOUSE_JDBC_"


def _build_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    if arguments.warehouse:
        return ParquetWarehouse(spark, arguments.warehouse)
    jdbc_options = {
        name.removeprefix(JDBC_ENV_PREFIX).lower(): value
        for name, value in os.environ.items()
        if name.startswith(JDBC_ENV_PREFIX)
    }
    return Database(spark, jdbc_options)


def _build_sources(arguments: argparse.Namespace) -> SourcePaths:
    return SourcePaths(arguments.responses, arguments.cafes, arguments.menu)


def _cmd_poll(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    tills_df = (
        spark.read.text(arguments.tills)
        .select(trim("value").alias("url"))
        .filter("url != ''")
    )
    responses_df = poll_tills(tills_df, arguments.responses, arguments.poll_id)
    return responses_df.groupBy("status_code").count().orderBy("status_code")


def _cmd_load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    load_warehouse(
        spark,
        _build_sources(arguments),
        arguments.landing,
        _build_warehouse(spark, arguments),
        arguments.name,
    )


def _cmd_hourly(spark: SparkSession, arguments: argparse.Namespace) -> None:
    retry_policy = RetryPolicy(arguments.retries, arguments.retry_delay)
    warehouse = _build_warehouse(spark, arguments)
    run_waiting_hours(
        spark, _build_sources(arguments), arguments.landing, warehouse, retry_policy
    )


def _cmd_load_files(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    load_fn = reload_landing_folder if arguments.command == "reload" else load_new_files
    report_df = load_fn(
        spark, arguments.landing, ParquetWarehouse(spark, arguments.warehouse)
    )
    return (
        report_df.groupBy("file_name", "status").count().orderBy("file_name", "status")
    )


def _cmd_archive(spark: SparkSession, arguments: argparse.Namespace) -> None:
    live, archive = (
        ParquetWarehouse(spark, root)
        for root in (arguments.warehouse, arguments.archive)
    )
    archive_before(live, archive, arguments.before)


def _cmd_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    release = ParquetWarehouse(spark, arguments.warehouse).release(arguments.release)
    for table in release.tables:
        release.read(table).createOrReplaceTempView(f"`{table}`")
    return spark.sql(arguments.query)


def _cmd_folders(spark: SparkSession, arguments: argparse.Namespace) -> None:
    print(
        *ParquetWarehouse(spark, arguments.warehouse).release().paths(arguments.table),
        sep="\n",
    )


def _cmd_convert(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return convert_csv_folder(
        spark, arguments.source, ParquetWarehouse(spark, arguments.raw)
    )


def _cmd_publish(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return publish_folder(
        spark, arguments.source, ParquetWarehouse(spark, arguments.curated)
    )


def _cmd_compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = ParquetWarehouse(spark, arguments.path)
    if tables := warehouse.release().tables:
        for table in tables:
            warehouse.compact(table)
        return
    table_stats = compact(VersionedTable.open(spark, arguments.path))
    files_before, files_after = (
        sum(partition.files for partition in stats.values()) for stats in table_stats
    )
    print(f"{files_before} files before, {files_after} after")


def _cmd_retired(spark: SparkSession, arguments: argparse.Namespace) -> None:
    release = ParquetWarehouse(spark, arguments.path).release()
    if release.tables:
        folders = release.unlisted_paths(arguments.keep_versions - 1)
    else:
        folders = VersionedTable.open(spark, arguments.path).retired_folders(
            arguments.keep_versions
        )
    for folder in folders:
        print(folder)


def _cmd_run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame | None:
    job_kwargs = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    result_df = find_jobs()[arguments.job](spark, arguments.data_dir, **job_kwargs)
    if not arguments.save:
        return result_df
    result_df.write.parquet(arguments.save)
    return None


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--responses", required=True, help="polled responses, as Parquet"
    )
    parser.add_argument("--cafes", required=True, help="the café CSV file")
    parser.add_argument("--menu", required=True, help="the menu CSV file")
    parser.add_argument(
        "--landing", required=True, help="folder for the raw JSON and the progress"
    )
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--warehouse", help="folder for the Parquet tables")
    target_group.add_argument(
        "--database",
        action="store_true",
        help=f"load the database named by {JDBC_ENV_PREFIX}*",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A café chain's sales warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=handler)
        return subparser

    poll_parser = add_command("poll", _cmd_poll, "ask every till for its current sale")
    poll_parser.add_argument(
        "--tills", required=True, help="text file with one URL per line"
    )
    poll_parser.add_argument(
        "--responses", required=True, help="folder in which polls are stored"
    )
    poll_parser.add_argument(
        "--poll-id",
        default=f"{datetime.now(timezone.utc):%Y%m%dT%H}",
        help="a poll is made once per id; by default the id is the UTC hour",
    )

    load_parser = add_command(
        "load",
        _cmd_load,
        "load both dimensions and the responses that no start has loaded",
    )
    _add_load_options(load_parser)
    load_parser.add_argument(
        "--name", default="load", help="what the facts record in loaded_by"
    )

    hourly_parser = add_command(
        "hourly", _cmd_hourly, "the same for a schedule: failed steps are tried again"
    )
    _add_load_options(hourly_parser)
    hourly_parser.add_argument("--retries", type=int, default=RetryPolicy.count)
    hourly_parser.add_argument(
        "--retry-delay",
        type=float,
        default=RetryPolicy.delay_seconds,
        metavar="SECONDS",
    )

    summaries = {
        "reload": "rebuild both facts from",
        "ingest": "append to both facts what is new in",
    }
    for name, summary in summaries.items():
        files_parser = add_command(
            name, _cmd_load_files, f"{summary} a folder of landed JSON files"
        )
        files_parser.add_argument("landing")
        files_parser.add_argument("warehouse")

    archive_parser = add_command(
        "archive", _cmd_archive, "move old orders with their lines to another warehouse"
    )
    archive_parser.add_argument("warehouse")
    archive_parser.add_argument("archive")
    archive_parser.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="the first UTC day that stays",
    )

    sql_parser = add_command(
        "sql", _cmd_sql, "run a query on the tables of a warehouse"
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--release", type=int, help="see the tables as an earlier release had them"
    )

    folders_parser = add_command(
        "folders",
        _cmd_folders,
        "name the folders that hold a table's rows, for other readers",
    )
    folders_parser.add_argument("warehouse")
    folders_parser.add_argument("table")

    convert_parser = add_command(
        "convert", _cmd_convert, "convert a folder of CSV sources to raw Parquet"
    )
    convert_parser.add_argument("source")
    convert_parser.add_argument("raw")

    publish_parser = add_command(
        "publish", _cmd_publish, "enrich a folder of source files into curated Parquet"
    )
    publish_parser.add_argument(
        "source", help="holds cafes.csv, menu_items.csv and the sales' JSON files"
    )
    publish_parser.add_argument("curated")

    add_command(
        "compact",
        _cmd_compact,
        "merge the small files of a warehouse or versioned table",
    ).add_argument("path")

    retired_parser = add_command(
        "retired",
        _cmd_retired,
        "name the folders of either that may be removed while no load runs",
    )
    retired_parser.add_argument("path")
    retired_parser.add_argument("--keep-versions", type=int, default=2)

    add_command("list", None, "name the jobs that `run` can run")

    run_parser = add_command("run", _cmd_run, "run a job on a folder of input tables")
    run_parser.add_argument("job")
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output-dir", help="where a job that keeps tables keeps them"
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, job in find_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if arguments.command == "run":
        job = find_jobs().get(arguments.job)
        if job is None:
            parser.error(f"no job is called {arguments.job}; see `tillhouse list`")
        if (
            arguments.output_dir
            and "output_dir" not in inspect.signature(job).parameters
        ):
            parser.error(f"{arguments.job} keeps no tables; use --save for its result")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result_df = arguments.action(build_session(), arguments)
    if result_df is not None:
        result_df.show(truncate=40)
