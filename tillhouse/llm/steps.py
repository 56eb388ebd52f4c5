"""Shared helpers for reading corpus tables and materialising intermediate job steps."""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_count, sha2, unhex

from tillhouse.sources.tables import table_path
from tillhouse.workspace import materialise

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_CONF_LOCK = threading.Lock()
# Stack of previous values for each (session, config key), with one entry per active override.
_SAVED_CONF_VALUES: dict[tuple[SparkSession, str], list[str]] = {}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def materialise_step(
    df: DataFrame, purpose: str, group_rows: int | None = None
) -> DataFrame:
    """Materialise a DataFrame with zstd compression and clean up its shuffle files after the write.

    Spark otherwise keeps shuffle files until their plan is garbage collected, so a multi-step job
    would accumulate several copies of the corpus on the executors' disks.
    """
    with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialise(df, purpose, compression="zstd", group_rows=group_rows)


def arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about `max_bytes`.

    Several copies of each batch are held outside the JVM heap, where they cannot spill to disk.
    """
    return _override_conf(spark, _ARROW_BATCH_BYTES_CONF, str(max_bytes))


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a session config, for behaviour that Spark does not expose per operation.

    When overrides from several threads overlap, the last one to exit restores the original value.
    """
    with _CONF_LOCK:
        _SAVED_CONF_VALUES.setdefault((spark, name), []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            spark.conf.set(name, _SAVED_CONF_VALUES[spark, name].pop())
            if not _SAVED_CONF_VALUES[spark, name]:
                del _SAVED_CONF_VALUES[spark, name]


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of a text, for use as a join or grouping key."""
    return unhex(sha2(text, 256))


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
