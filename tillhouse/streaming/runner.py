"""Stream writers that checkpoint alongside their output, and a helper to run them on all available input."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse import storage
from tillhouse.functions.json import allow_duplicate_keys
from tillhouse.sinks.warehouse import LoadTransaction, Warehouse
from tillhouse.tasks import NO_RETRIES, RetryPolicy


def append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Append a stream to a Parquet table, exactly once across restarts."""
    return df.writeStream.format("parquet").options(
        path=path, checkpointLocation=_checkpoint_path(path)
    )


def foreach_batch_writer(
    df: DataFrame, path: str, on_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Call `on_batch` with each micro-batch and its ID. The last batch may be replayed after a restart."""
    # Micro-batches use a cloned session, while the tables they are merged into use the original.
    allow_duplicate_keys(df.sparkSession)
    return df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", _checkpoint_path(path)
    )


def warehouse_writer(
    df: DataFrame,
    checkpoint_dir: str,
    warehouse: Warehouse,
    mark_name: str,
    write_batch: Callable[[DataFrame, LoadTransaction], None],
    retries: RetryPolicy = NO_RETRIES,
) -> DataStreamWriter:
    """Run `write_batch` on each micro-batch in one warehouse transaction, exactly once across restarts.

    The transaction also sets the high-water mark `mark_name` to the query ID and batch ID. This single mark
    covers every table written, and shows whether a batch replayed after a restart has already been loaded.
    """
    spark = df.sparkSession

    def get_batch_mark(batch_id: int) -> str | None:
        if batch_id < 0 or not storage.exists(spark, f"{checkpoint_dir}/metadata"):
            return None
        return f"{json.loads(storage.read_text(spark, f'{checkpoint_dir}/metadata'))['id']}:{batch_id}"

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        if warehouse.mark(mark_name) != get_batch_mark(batch_id):
            with warehouse.load({mark_name: get_batch_mark(batch_id)}, retries) as load:
                write_batch(batch_df, load)

    # Spark commits a batch to the checkpoint after it is loaded, so the warehouse may be one batch ahead.
    last_committed_id = max(
        map(
            int,
            filter(str.isdigit, storage.list_names(spark, f"{checkpoint_dir}/commits")),
        ),
        default=-1,
    )
    if warehouse.mark(mark_name) not in (
        get_batch_mark(last_committed_id),
        get_batch_mark(last_committed_id + 1),
    ):
        raise ValueError(
            f"the warehouse and the progress in {checkpoint_dir} do not belong together"
        )
    allow_duplicate_keys(spark)
    return df.writeStream.foreachBatch(load_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available input, then stop. Raise if the query fails."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _checkpoint_path(path: str) -> str:
    return f"{path}/_checkpoint"
