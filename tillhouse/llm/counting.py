"""Compute exact corpus-wide n-gram counts and join them back to the source texts.

A corpus has about one n-gram per six bytes, so shuffling one row per n-gram would move many times
the size of the text. Data is therefore shuffled in columnar form. Texts are stored in blocks; each
block hashes and counts its n-grams, then emits one packed row of partial counts per hash range.

If every block sent to every range, the row count would grow quadratically with corpus size. Counts
are instead summed in stages, as in a tree aggregation. A reducer (the `station` column) sums one hash
range for one pool of senders and forwards the sums to narrower ranges and larger pools; the global
totals return along the same route. Each block or reducer thus reads and writes at most about `FAN_OUT`
rows, regardless of corpus size or n-gram skew. Three stages are enough for 500 TB.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    coalesce,
    inline,
    lit,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tillhouse.llm.steps import arrow_batch_bytes, materialise_step
from tillhouse.llm.words import SLICE_BYTES, Words, iter_slices
from tillhouse.workspace import release

# Approximate maximum number of input entries per count table partition.
ENTRIES_PER_PARTITION = 1_500_000
FAN_OUT = 512

# One block's texts and their other columns, as a mapping of column name to array.
Block = dict[str, pa.Array]

_PARTIAL_COUNTS_SCHEMA = "sender long, station long, hashes binary, counts binary"
_RESPONSE_SCHEMA = "sender long, station long, counts binary"


@dataclass(frozen=True)
class AggregationStage:
    """One stage of the tree aggregation, with one reducer per combination of hash range and sender pool."""

    ranges: int
    pools: int

    def shares(self, sender: int, hashes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Partition a sender's sorted hashes and their counts into one row per non-empty hash range."""
        range_ids = (hashes >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)
        unique_range_ids, start_offsets = np.unique(
            range_ids.astype(np.int64), return_index=True
        )
        hash_deltas = [
            np.diff(chunk, prepend=np.uint64(0))
            for chunk in np.split(hashes, start_offsets)[1:]
        ]
        return pa.table(
            {
                "sender": np.full(len(unique_range_ids), sender),
                "station": unique_range_ids * self.pools + sender % self.pools,
                "hashes": _compress_arrays(hash_deltas),
                "counts": _compress_arrays(np.split(counts, start_offsets)[1:]),
            }
        )


def plan_aggregation_stages(
    num_blocks: int, num_partitions: int, fan_out: int = FAN_OUT
) -> tuple[AggregationStage, ...]:
    """Plan the fewest stages that aggregate `num_blocks` senders into at least `num_partitions` hash ranges."""
    num_stages = next(
        depth for depth in count(1) if fan_out**depth >= max(num_blocks, num_partitions)
    )
    split_factor, merge_factor = (
        next(root for root in count(1) if root**num_stages >= total)
        for total in (num_partitions, num_blocks)
    )
    return tuple(
        AggregationStage(split_factor**stage, merge_factor ** (num_stages - stage))
        for stage in range(1, num_stages + 1)
    )


@dataclass(frozen=True)
class Blocks:
    """Texts grouped into blocks. Each row has a `block` ID and one array per input column."""

    rows: DataFrame
    words: int
    hops: tuple[AggregationStage, ...]

    @classmethod
    def of(
        cls,
        texts_df: DataFrame,
        block_bytes: int = SLICE_BYTES,
        partition_entries: int = ENTRIES_PER_PARTITION,
        fan_out: int = FAN_OUT,
    ) -> "Blocks":
        """Materialise `texts_df` as blocks and add an `n_words` column. The input must have a `text` column."""

        def split_into_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in iter_slices(batch["text"], block_bytes):
                    block = batch[row_slice]
                    columns = [*block.columns, pa.array(Words.of(block["text"]).counts)]
                    list_columns = [
                        pa.ListArray.from_arrays([0, len(block)], column)
                        for column in columns
                    ]
                    yield pa.record_batch(
                        list_columns, [*block.schema.names, "n_words"]
                    )

        schema = StructType(
            [
                StructField(field.name, ArrayType(field.dataType))
                for field in texts_df.schema
            ]
        )
        blocks_df = texts_df.mapInArrow(
            split_into_blocks, schema.add("n_words", ArrayType(LongType()))
        )
        # xxhash64 is one-to-one on longs, so IDs stay unique, and modulo assignment spreads them evenly across pools.
        blocks_df = blocks_df.withColumn(
            "block", xxhash64(monotonically_increasing_id())
        )
        # Write one row group per block so that no task loads all of a file's blocks at once.
        blocks_df = materialise_step(blocks_df, "blocks", group_rows=1)
        block_word_count = aggregate(
            "n_words", lit(0).cast("long"), lambda acc, x: acc + x
        )
        num_blocks, num_words = blocks_df.agg(
            F.count("*"), coalesce(F.sum(block_word_count), lit(0))
        ).first()
        parallelism = texts_df.sparkSession.sparkContext.defaultParallelism
        return cls(
            blocks_df,
            num_words,
            plan_aggregation_stages(
                num_blocks,
                max(min(parallelism, fan_out), num_words // partition_entries + 1),
                fan_out,
            ),
        )

    def texts(self, *columns: str) -> DataFrame:
        """Explode the given columns back to one row per text."""
        return self.rows.select(inline(arrays_zip(*columns)))

    def corpus_counts(
        self, count_fn: Callable[[Block], tuple[np.ndarray, np.ndarray]], table: int = 0
    ) -> DataFrame:
        """Aggregate counts across all blocks. `count_fn` must return a block's sorted distinct hashes and their counts.

        Pass the result to `join_counts`, which uses `table` to distinguish between multiple results.
        """
        first_stage, *remaining_stages = self.hops

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(len(batch)):
                    yield from first_stage.shares(
                        batch["block"][row_index].as_py(),
                        *count_fn(_extract_block(batch, row_index)),
                    ).to_batches()

        with arrow_batch_bytes(self.rows.sparkSession, SLICE_BYTES):
            return _resolve_global_counts(
                self.rows.mapInArrow(emit_partial_counts, _PARTIAL_COUNTS_SCHEMA),
                remaining_stages,
                table,
            )

    def join_counts(
        self,
        counts_df: DataFrame,
        transform_fn: Callable[[Block, Callable[[int], np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Join the corpus counts to each block and return the rows produced by `transform_fn`.

        `transform_fn` receives the block and a lookup function. Given a table ID, the lookup returns the
        corpus count of each hash that the block emitted for that table, in the same order.
        """

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            def lookup_counts(table: int) -> np.ndarray:
                return _merge_response_counts(
                    responses.filter(responses["table"].to_numpy() == table)
                ).astype(np.int64)

            return transform_fn(_extract_block(block, 0), lookup_counts)

        return (
            self.rows.groupBy("block")
            .cogroup(counts_df.groupBy("sender"))
            .applyInArrow(process_block, schema)
        )


def _extract_block(batch: pa.RecordBatch | pa.Table, row_index: int) -> Block:
    return {
        name: batch[name][row_index].values
        for name in batch.schema.names
        if name != "block"
    }


def _resolve_global_counts(
    partial_counts_df: DataFrame,
    remaining_stages: Sequence[AggregationStage],
    table: int,
) -> DataFrame:
    """Return the global counts for the hashes in each partial count row, aggregating through `remaining_stages`."""

    def reduce_and_respond(partial_counts: pa.Table) -> pa.Table:
        reducer = _CountReducer(partial_counts)
        return reducer.answers(reducer.sums)

    def reduce_and_forward(partial_counts: pa.Table) -> pa.Table:
        reducer = _CountReducer(partial_counts)
        return remaining_stages[0].shares(
            partial_counts["station"][0].as_py(), reducer.hashes, reducer.sums
        )

    def distribute_totals(partial_counts: pa.Table, totals: pa.Table) -> pa.Table:
        return _CountReducer(partial_counts).answers(_merge_response_counts(totals))

    def materialise_responses(responses_df: DataFrame) -> DataFrame:
        return materialise_step(
            responses_df.withColumn("table", lit(table)), "counts", group_rows=FAN_OUT
        )

    if not remaining_stages:
        return materialise_responses(
            partial_counts_df.groupBy("station").applyInArrow(
                reduce_and_respond, _RESPONSE_SCHEMA
            )
        )
    # Partial counts are recomputed for the return pass; persisting them would use more disk than the text itself.
    totals_df = _resolve_global_counts(
        partial_counts_df.groupBy("station").applyInArrow(
            reduce_and_forward, _PARTIAL_COUNTS_SCHEMA
        ),
        remaining_stages[1:],
        table,
    )
    responses_df = materialise_responses(
        partial_counts_df.groupBy("station")
        .cogroup(totals_df.groupBy("sender"))
        .applyInArrow(distribute_totals, _RESPONSE_SCHEMA)
    )
    release(totals_df)
    return responses_df


class _CountReducer:
    """Merges one reducer's partial counts into distinct `hashes` and the `sums` of their counts."""

    def __init__(self, partial_counts: pa.Table):
        hashes_by_sender = [
            np.cumsum(deltas) for deltas in _decompress_arrays(partial_counts["hashes"])
        ]
        self.senders = partial_counts.select(["sender", "station"])
        self.ends = np.cumsum([len(chunk) for chunk in hashes_by_sender])
        self.hashes, self.entries = np.unique(
            np.concatenate(hashes_by_sender), return_inverse=True
        )
        self.sums = np.zeros(len(self.hashes), np.uint64)
        np.add.at(
            self.sums,
            self.entries,
            np.concatenate(_decompress_arrays(partial_counts["counts"])),
        )

    def answers(self, totals: np.ndarray) -> pa.Table:
        """Build one response row per sender, containing the `totals` for the hashes it sent."""
        return self.senders.append_column(
            "counts", _compress_arrays(np.split(totals[self.entries], self.ends[:-1]))
        )


def _merge_response_counts(responses: pa.Table) -> np.ndarray:
    """Concatenate the counts from all responses to one sender, in hash order."""
    return np.concatenate(
        [
            np.zeros(0, np.uint64),
            *_decompress_arrays(responses.sort_by("station")["counts"]),
        ]
    )


def _compress_arrays(arrays: Sequence[np.ndarray]) -> pa.Array:
    """Compress each unsigned integer array with zstd after byte-shuffling (grouping bytes by significance)."""

    def pack(values: np.ndarray) -> bytes:
        byte_width = np.min_scalar_type(values.max()).itemsize
        byte_planes = (
            values.astype(f"<u{byte_width}")
            .view(np.uint8)
            .reshape(-1, byte_width)
            .T.tobytes()
        )
        return (
            bytes([byte_width])
            + len(values).to_bytes(4, "little")
            + pa.compress(byte_planes, "zstd", asbytes=True)
        )

    return pa.array(map(pack, arrays), pa.binary())


def _decompress_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    def unpack(packed: bytes) -> np.ndarray:
        byte_width = packed[0]
        length = int.from_bytes(packed[1:5], "little")
        byte_planes = np.frombuffer(
            pa.decompress(packed[5:], byte_width * length, "zstd"), np.uint8
        )
        return (
            byte_planes.reshape(byte_width, length)
            .T.copy()
            .view(f"<u{byte_width}")
            .ravel()
            .astype(np.uint64)
        )

    return [unpack(packed) for packed in column.to_pylist()]
