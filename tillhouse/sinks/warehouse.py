"""Warehouse tables that can be overwritten, appended to and read, individually or in one transaction."""

import threading
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, suppress
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.layout import repartition_for_write
from tillhouse.sinks.releases import TableLayout, Release, Table
from tillhouse.tasks import NO_RETRIES, RetryPolicy

_publish_lock = threading.Lock()


class LoadTransaction(Protocol):
    """A set of table writes, which may be issued from multiple threads. Missing tables are created."""

    def replace(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Overwrite the table with `df`."""

    def append(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        """Append `df` to the table."""


class Warehouse(Protocol):
    """Interface for load targets, implemented by `ParquetWarehouse` and `Database`."""

    def load(
        self, marks: Mapping[str, str] | None = None, retries: RetryPolicy = NO_RETRIES
    ) -> AbstractContextManager[LoadTransaction]:
        """Open a transaction that atomically commits its writes and `marks` on exit, or nothing on failure.

        A mark is a watermark recording how far an input has been loaded. The load fails if a concurrent
        load has updated one of its marks, which prevents duplicate loads. `retries` applies only to the commit.
        """

    def mark(self, name: str) -> str | None:
        """Return the last committed value of the named watermark."""

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite a single table in its own transaction."""

    def append(self, table: str, df: DataFrame) -> None:
        """Append to a single table in its own transaction."""

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents."""

    def read_together(self, *tables: str) -> list[DataFrame]:
        """Read several tables, from a consistent snapshot if the warehouse supports it."""


def exclusive_load_marks(name: str) -> dict[str, str]:
    """Return marks that act as an optimistic lock for read-modify-write loads: only one concurrent load commits."""
    return {name: uuid.uuid4().hex}


@dataclass(frozen=True)
class ParquetWarehouse:
    """Parquet tables under `root`. Each load is committed as a single release (see `releases`)."""

    spark: SparkSession
    root: str

    def release(self, number: int | None = None) -> Release:
        """Return the release with the given number, or the latest by default."""
        if number is None:
            return Release.latest(self.spark, self.root)
        return Release.numbered(self.spark, self.root, number)

    @contextmanager
    def load(
        self, marks: Mapping[str, str] | None = None, retries: RetryPolicy = NO_RETRIES
    ) -> Iterator["ParquetLoad"]:
        transaction = ParquetLoad(
            self,
            {name: (self.mark(name), value) for name, value in (marks or {}).items()},
        )
        yield transaction
        retries.run("publishing", transaction.publish)

    def mark(self, name: str) -> str | None:
        return self.release().marks.get(name)

    def replace(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        with self.load() as transaction:
            transaction.replace(table, df, layout)

    def append(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        instead_of: Collection[str] = (),
    ) -> None:
        with self.load() as transaction:
            transaction.append(table, df, layout, instead_of)

    def read(self, table: str) -> DataFrame:
        return self.release().read(table)

    def read_together(self, *tables: str) -> list[DataFrame]:
        return list(map(self.release().read, tables))

    def compact(self, table: str) -> None:
        """Compact each partition that spans multiple folders into one folder. Loads may run concurrently."""
        release = self.release()
        metadata = release.table(table)
        if fragmented_folders := [
            folder
            for folders in metadata.partitions().values()
            if len(folders) > 1
            for folder in folders
        ]:
            df = release.read(table, fragmented_folders)
            partition_col = metadata.layout.partition_by
            compacted_df = (
                repartition_for_write(df, partition_col)
                if partition_col
                else df.hint("rebalance")
            )
            self.append(table, compacted_df, metadata.layout, fragmented_folders)


@dataclass(frozen=True)
class ParquetLoad:
    """A pending transaction: staged writes, plus the expected and new value of each watermark."""

    warehouse: ParquetWarehouse
    marks: Mapping[str, tuple[str | None, str]]
    # Each entry is (table name, staged write, superseded folders); None supersedes all folders.
    changes: list[tuple[str, Table, frozenset[str] | None]] = field(
        default_factory=list
    )

    def replace(
        self, table: str, df: DataFrame, layout: TableLayout = TableLayout()
    ) -> None:
        self.changes.append(
            (table, Table.written(self.warehouse.root, table, df, layout), None)
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        layout: TableLayout = TableLayout(),
        instead_of: Collection[str] = (),
    ) -> None:
        """Stage an append that supersedes any folders in `instead_of`. Schema and layout must match the table."""
        self.changes.append(
            (
                table,
                Table.written(self.warehouse.root, table, df, layout),
                frozenset(instead_of),
            )
        )

    def publish(self) -> None:
        """Commit the changes on top of the latest release, retrying if another process commits first."""
        while True:
            with _publish_lock, suppress(FileExistsError):
                return self._applied_to(self.warehouse.release()).publish()

    def _applied_to(self, latest: Release) -> Release:
        tables = dict(latest.tables)
        marks = dict(latest.marks)
        for name, (expected_value, new_value) in self.marks.items():
            if marks.get(name) != expected_value:
                raise RuntimeError(f"another load has moved the mark {name}")
            marks[name] = new_value
        for name, staged, superseded in self.changes:
            if superseded is not None and (existing := tables.get(name)):
                if not staged.fits(existing):
                    raise ValueError(
                        f"{name} has other columns or layout: {existing.schema.names}, {existing.layout}"
                    )
                if not superseded <= existing.folders:
                    raise RuntimeError(f"another load has rewritten {name}")
                staged = replace(
                    existing, folders=existing.folders - superseded | staged.folders
                )
            tables[name] = staged
        return replace(latest, number=latest.number + 1, tables=tables, marks=marks)
