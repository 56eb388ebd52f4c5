"""Parquet warehouse catalog that tracks which folders make up each table in each release.

    <root>/_releases/<number>.json
    <root>/<table>/_data/_write=<id>/[<column>=<value>/]*.parquet

Each write goes to its own immutable folder, which becomes visible once it is listed in the next
*release*, a small manifest file. This makes multi-table commits atomic, never leaves a table missing,
and gives readers snapshot isolation. Spark treats `_data` as a hidden path, so reading a table's
folder directly fails instead of returning rows from all releases.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, replace, substring_index
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.functions.text import named
from tillhouse.sinks.buckets import read_buckets, write_buckets
from tillhouse.sources.tables import empty_dataframe


@dataclass(frozen=True)
class TableLayout:
    """Physical layout: partitioned by `partition_by`, or hashed on `bucket_by` into `buckets` sorted files."""

    partition_by: str | None = None
    bucket_by: tuple[str, ...] = ()
    buckets: int = 0


@dataclass(frozen=True)
class Table:
    """Table metadata: schema, layout and data folders relative to the table's `_data` folder."""

    schema: StructType
    layout: TableLayout
    folders: frozenset[str]

    @classmethod
    def written(
        cls, root: str, name: str, df: DataFrame, layout: TableLayout
    ) -> "Table":
        """Stage `df` in a new folder of the named table, which is not yet visible to readers."""
        write_folder = f"_write=w{uuid.uuid4().hex}"
        path = f"{_data_folder(root, name)}/{write_folder}"
        folders = [write_folder]
        if layout.buckets:
            write_buckets(df, path, layout.bucket_by, layout.buckets)
        else:
            df.write.parquet(path, partitionBy=layout.partition_by)
        if layout.partition_by:
            folders = [
                f"{write_folder}/{entry}"
                for entry in storage.list_names(df.sparkSession, path)
                if "=" in entry
            ]
        return cls(df.schema, layout, frozenset(folders))

    def fits(self, other: "Table") -> bool:
        """Return whether both tables have the same schema, ignoring column order, and the same layout."""
        own_fields, other_fields = (
            sorted(field.simpleString() for field in table.schema)
            for table in (self, other)
        )
        return (own_fields, self.layout) == (other_fields, other.layout)

    def partitions(self) -> dict[str, set[str]]:
        """Group folders by partition value. Unpartitioned tables use the empty string as their only key."""
        folders_by_partition = {}
        for folder in self.folders:
            folders_by_partition.setdefault(
                unquote(folder.partition("/")[2].partition("=")[2]), set()
            ).add(folder)
        return folders_by_partition


@dataclass(frozen=True)
class Release:
    """A snapshot of all `tables`, with watermarks (`marks`) recording how far each input had been loaded."""

    spark: SparkSession
    root: str
    number: int
    tables: Mapping[str, Table]
    marks: Mapping[str, str]

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Release":
        """Load the latest release. Numbers are contiguous, so exponential search avoids a directory listing."""
        latest_number, step = 0, 1
        while storage.exists(spark, _release_path(root, latest_number + step)):
            latest_number = latest_number + step
            step = 2 * step
        while step := step // 2:
            latest_number += step * storage.exists(
                spark, _release_path(root, latest_number + step)
            )
        return cls.numbered(spark, root, latest_number)

    @classmethod
    def numbered(cls, spark: SparkSession, root: str, number: int) -> "Release":
        """Load a release by number. Release 0 is the empty warehouse."""
        if number == 0:
            return cls(spark, root, 0, {}, {})
        manifest = json.loads(storage.read_text(spark, _release_path(root, number)))
        tables = {
            name: Table(
                StructType.fromJson(table["schema"]),
                TableLayout(
                    table["partition_by"], tuple(table["bucket_by"]), table["buckets"]
                ),
                frozenset(table["folders"]),
            )
            for name, table in manifest["tables"].items()
        }
        return cls(spark, root, number, tables, manifest["marks"])

    def publish(self) -> None:
        """Commit this release as the latest. Raise `FileExistsError` if another writer already used its number."""
        tables = {
            name: {
                "schema": table.schema.jsonValue(),
                **asdict(table.layout),
                "folders": sorted(table.folders),
            }
            for name, table in self.tables.items()
        }
        manifest_json = json.dumps(
            {"marks": dict(self.marks), "tables": tables}, indent=1
        )
        storage.publish_text(
            self.spark, _release_path(self.root, self.number), manifest_json
        )

    def table(self, name: str) -> Table:
        if name not in self.tables:
            raise LookupError(f"{self.root} has no table {name}")
        return self.tables[name]

    def paths(self, name: str) -> list[str]:
        """Return the table's data folder paths, for use by external readers."""
        return [
            f"{_data_folder(self.root, name)}/{folder}"
            for folder in sorted(self.table(name).folders)
        ]

    def read(self, name: str, folders: Collection[str] | None = None) -> DataFrame:
        """Read a table, or a subset of its folders. Supports partition pruning."""
        table = self.table(name)
        base_path = _data_folder(self.root, name)
        layout, folders = table.layout, sorted(
            table.folders if folders is None else folders
        )
        if not folders:
            return empty_dataframe(self.spark, table.schema)
        if layout.buckets:
            path_glob = f"{base_path}/{{{','.join(folders)}}}"
            return read_buckets(
                self.spark, path_glob, table.schema, layout.bucket_by, layout.buckets
            )
        reader = self.spark.read.schema(table.schema).options(
            **{"basePath": base_path} if layout.partition_by else {}
        )
        return reader.parquet(*[f"{base_path}/{folder}" for folder in folders]).select(
            *map(named, table.schema.names)
        )

    def located(self, name: str) -> DataFrame:
        """Read a table with each row's source `_folder`, for `collect_folders` and `evaluate_folder_predicates`."""
        file_path = col("_metadata.file_path") if self.table(name).folders else lit("")
        # Avoid a regex here: it runs per row and would cost more than reading the row.
        relative_path = concat(
            lit("_write="), substring_index(file_path, "/_write=", -1)
        )
        folder = replace(
            relative_path, concat(lit("/"), substring_index(file_path, "/", -1))
        )
        return self.read(name).withColumn("_folder", folder)

    def unlisted_paths(self, num_previous: int) -> list[str]:
        """Return data folders not referenced by this release or the `num_previous` releases before it.

        This includes folders orphaned by aborted loads.
        """
        numbers = range(max(self.number - num_previous, 1), self.number)
        releases = [
            self,
            *(self.numbered(self.spark, self.root, number) for number in numbers),
        ]
        referenced_paths = {
            path
            for release in releases
            for name in release.tables
            for path in release.paths(name)
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced_paths}

        def find_unreferenced(folder: str) -> Iterator[str]:
            for path in (
                f"{folder}/{name}"
                for name in storage.list_names(self.spark, folder)
                if "=" in name
            ):
                if path in referenced_parents:
                    yield from find_unreferenced(path)
                elif path not in referenced_paths:
                    yield path

        return [
            path
            for name in self.tables
            for path in find_unreferenced(_data_folder(self.root, name))
        ]


def collect_folders(df: DataFrame) -> frozenset[str]:
    """Collect the distinct source folders of rows from `Release.located`, bounded by the release's folder list."""
    return frozenset(
        unquote(folder) for (folder,) in df.select("_folder").distinct().collect()
    )


def evaluate_folder_predicates(
    df: DataFrame, **predicates: Column
) -> dict[str, frozenset[str]]:
    """Group `Release.located` rows by folder and return the folders that satisfy each named aggregate predicate."""
    folder_rows = (
        df.groupBy("_folder")
        .agg(*[predicate.alias(name) for name, predicate in predicates.items()])
        .collect()
    )
    return {
        name: frozenset(unquote(row["_folder"]) for row in folder_rows if row[name])
        for name in predicates
    }


def _data_folder(root: str, table: str) -> str:
    return f"{root}/{storage.validate_path_segment(table)}/_data"


def _release_path(root: str, number: int) -> str:
    return f"{root}/_releases/{number:010d}.json"
