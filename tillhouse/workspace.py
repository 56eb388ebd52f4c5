"""Scratch directories on shared storage, and helpers to materialise or cache intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse import storage

# Maps each DataFrame returned by `materialise` to its directory. Only these can be released.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_dir(spark)}/tillhouse/{app_id}/{purpose}-{uuid.uuid4().hex}"
    )


def materialise(
    rows: DataFrame,
    purpose: str = "step",
    compression: str | None = None,
    group_rows: int | None = None,
) -> DataFrame:
    """Write `rows` to Parquet and read it back, so the result is computed once and survives executor loss.

    Writing a table also gives the planner accurate size statistics for later joins, whereas
    `checkpoint()` would propagate an estimate that grows with every iteration of a loop.

    Parquet is written and read in batches of thousands of rows regardless of row size, but a batch never
    spans row groups. For very large rows, set `group_rows` to cap the number of rows per row group.
    """
    spark = rows.sparkSession
    path = new_folder(spark, purpose)
    write_options = {"parquet.block.row.count.limit": group_rows} if group_rows else {}
    rows.write.options(**write_options).parquet(path, compression=compression)
    materialised_df = spark.read.schema(rows.schema).parquet(path)
    _FOLDERS[materialised_df] = path
    return materialised_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialise` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _FOLDERS.pop(df, None):
            storage.remove_temp_folder(df.sparkSession, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
