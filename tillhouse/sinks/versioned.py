"""A partitioned Parquet table with atomic commits.

Parquet folders cannot be safely modified in place: a job that fails midway leaves a mix of old and
new files. Instead, every write is staged in a new folder and takes effect only when a small commit
file lists it as live.

    data/<write>/part=<label>/*.parquet
    commits/<version>.json

A change rewrites only the affected partitions. Nothing is ever deleted, so concurrent readers and
earlier versions are unaffected; `retired_folders` lists what a retention job may remove. Each table
supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tillhouse import storage
from tillhouse.operators.layout import repartition_for_write
from tillhouse.sources.tables import empty_dataframe

NULL_PARTITION_LABEL = "none"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table.

    `mark` is the watermark of processed input, such as a streaming batch ID. It is committed
    atomically with the data, so a restarted job can skip input it has already processed.
    """

    version: int = 0
    folders: frozenset[str] = frozenset()
    mark: int | None = None


def label_of(folder: str) -> str:
    """Extract the partition label from a data folder path."""
    return unquote(folder.partition("/part=")[2])


class VersionedTable:
    """A table at `path` with the DDL schema `columns`, partitioned by the SQL expression `partition_by`.

    The expression must have low cardinality, such as dates or a fixed number of buckets. An instance
    sees the version that was current when it was created, plus its own later commits.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: str, partition_by: str = "'all'"
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(columns)
        self._definition = {"columns": columns, "partition_by": partition_by}
        version = _latest_version(spark, path)
        if (
            version
            and (stored_definition := _read_commit(spark, path, version)["definition"])
            != self._definition
        ):
            raise ValueError(f"{path} was created as {stored_definition}")
        self.current = self._snapshot(version)

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        return _latest_version(spark, path) > 0

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table using its stored definition."""
        commit = _read_commit(spark, path, _latest_version(spark, path))
        return cls(spark, path, **commit["definition"])

    def label(self) -> Column:
        """Return the expression that computes a row's partition label."""
        partition_value = F.expr(self._definition["partition_by"]).cast("string")
        return coalesce(partition_value, lit(NULL_PARTITION_LABEL))

    def partitions(self) -> list[str]:
        return sorted({label_of(folder) for folder in self.current.folders})

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of the rows in `df`."""
        return sorted(row[0] for row in df.select(self.label()).distinct().collect())

    def size(self, partitions: Collection[str] | None = None) -> int:
        """Return the size in bytes of the given partitions, or of the whole table by default."""
        folders = self._live_folders(partitions)
        return sum(
            storage.folder_size(self.spark, f"{self.path}/data/{folder}")[1]
            for folder in folders
        )

    def has_reached(self, mark: int) -> bool:
        return self.current.mark is not None and self.current.mark >= mark

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        return self.read_folders(self._live_folders(partitions))

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}" for folder in sorted(folders)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths)

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed and the rows added since `version`. Rewritten rows appear in both."""
        old_folders = self._snapshot(version).folders
        new_folders = self.current.folders
        return self.read_folders(old_folders - new_folders), self.read_folders(
            new_folders - old_folders
        )

    def partitions_changed_since(self, version: int) -> list[str]:
        changed_folders = self._snapshot(version).folders ^ self.current.folders
        return sorted({label_of(folder) for folder in changed_folders})

    def append(self, df: DataFrame, mark: int | None = None) -> None:
        self.commit(self.stage(df), replacing=(), mark=mark)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        mark: int | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, or the whole table by default."""
        self.commit(self.stage(df), replacing=partitions, mark=mark)

    def repartition(self, partition_by: str) -> None:
        """Rewrite the table with a new partition expression. Use `open` to load it afterwards."""
        self._definition = self._definition | {"partition_by": partition_by}
        self.replace(self.read())

    def stage(
        self, df: DataFrame, file_per: Column | None = None, may_split: bool = False
    ) -> frozenset[str]:
        """Write `df` without committing it and return the staged folders.

        Each partition gets a file count based on its size, or one file per value of `file_per`. With
        `may_split`, values still never share a file, but a large one is written by several tasks.
        """
        partition_exprs = {"part": self.label()} | (
            {} if file_per is None else {"file": file_per}
        )
        typed_cols = [col(field.name).cast(field.dataType) for field in self.schema]
        keyed_df = df.select(
            *typed_cols, *[expr.alias(name) for name, expr in partition_exprs.items()]
        )
        repartitioned_df = repartition_for_write(
            keyed_df, *partition_exprs, may_split=may_split or file_per is None
        )
        write_id = uuid.uuid4().hex
        repartitioned_df.write.partitionBy(*partition_exprs).parquet(
            f"{self.path}/data/{write_id}"
        )
        return self._folders_of(write_id)

    def commit(
        self,
        staged_folders: frozenset[str],
        replacing: Collection[str] | None,
        mark: int | None = None,
    ) -> None:
        """Commit staged folders, overwriting the partitions in `replacing`, or all partitions if it is None."""
        snapshot = Snapshot(
            version=self.current.version + 1,
            folders=(self.current.folders - self._live_folders(replacing))
            | staged_folders,
            mark=self.current.mark if mark is None else mark,
        )
        manifest = {
            "definition": self._definition,
            "mark": snapshot.mark,
            "folders": sorted(snapshot.folders),
        }
        storage.publish_text(
            self.spark,
            _commit_path(self.path, snapshot.version),
            json.dumps(manifest, indent=1),
        )
        self.current = snapshot

    def retired_folders(self, keep_versions: int = 2) -> list[str]:
        """Return the paths of data folders not referenced by the latest `keep_versions` versions."""
        latest_version = self.current.version
        retained_versions = range(
            max(latest_version - keep_versions, 0) + 1, latest_version + 1
        )
        referenced_folders = frozenset().union(
            *(self._snapshot(version).folders for version in retained_versions)
        )
        write_ids = storage.list_names(self.spark, f"{self.path}/data")
        all_folders = frozenset().union(
            *(self._folders_of(write_id) for write_id in write_ids)
        )
        return [
            f"{self.path}/data/{folder}"
            for folder in sorted(all_folders - referenced_folders)
        ]

    def _live_folders(self, partitions: Collection[str] | None) -> frozenset[str]:
        if partitions is None:
            return self.current.folders
        requested_labels = set(partitions)
        return frozenset(
            folder
            for folder in self.current.folders
            if label_of(folder) in requested_labels
        )

    def _folders_of(self, write_id: str) -> frozenset[str]:
        names = storage.list_names(self.spark, f"{self.path}/data/{write_id}")
        return frozenset(
            f"{write_id}/{name}" for name in names if name.startswith("part=")
        )

    def _snapshot(self, version: int) -> Snapshot:
        if version == 0:
            return Snapshot()
        commit = _read_commit(self.spark, self.path, version)
        return Snapshot(version, frozenset(commit["folders"]), commit["mark"])


def _commit_path(path: str, version: int) -> str:
    return f"{path}/commits/{version:010d}.json"


def _read_commit(spark: SparkSession, path: str, version: int) -> dict:
    if version == 0:
        raise FileNotFoundError(f"no table at {path}")
    return json.loads(storage.read_text(spark, _commit_path(path, version)))


def _latest_version(spark: SparkSession, path: str) -> int:
    names = storage.list_names(spark, f"{path}/commits")
    return max(
        (int(n.removesuffix(".json")) for n in names if n.endswith(".json")), default=0
    )
