"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bin packing runs on the length histogram, which has
at most `capacity` entries regardless of corpus size. Each bin starts with the longest remaining
piece, and a subset-sum over the available lengths finds the tightest fill. That combination is
repeated as often as the histogram allows. The pieces are then ranked within each length, using
equally sized ranges, and each rank maps to a slot in one of the bins.
"""

import os
from collections import Counter
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.steps import materialise_step, unique_column_name
from tillhouse.llm.tokens import Encoder
from tillhouse.llm.words import ranges, iter_slices
from tillhouse.operators.running import running

SEQUENCE_CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0

# A run describes the slots for pieces of one length across consecutive bins with the same layout.
_RUN_SCHEMA = "first_rank long, ranks long, first_sequence long, first_offset long, per_sequence long"


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces: `doc_id`, `piece`, `start`, `length` and `ids`.

    `end_id` is appended to each document's token ids, so a null or empty text yields one token.
    Only documents longer than `capacity` are split, into full pieces and a remainder. `ids` holds
    little-endian unsigned 32-bit integers. Each row is processed independently, including duplicates
    and rows with a null id. The tokenizer is a `tokenizers` file, by default in the `TOKENIZER_DIR`
    directory. An empty input yields no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    # Workers reuse a broadcast value across tasks, which also preserves the encoder's word cache.
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        {"definition": path.read_text(encoding="utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if "encoder" not in tokenizer_broadcast.value:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer_broadcast.value["encoder"] = Encoder(
                tokenizer_broadcast.value["definition"]
            )
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, token_counts = tokenizer_broadcast.value["encoder"].encode(
                    batch["text"][row_slice]
                )
                yield _build_piece_batch(
                    batch["doc_id"][row_slice],
                    np.insert(ids, np.cumsum(token_counts), end_id),
                    token_counts + 1,
                    capacity,
                )

    texts_df = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _build_piece_batch(
    doc_ids: pa.Array, token_ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(token_counts[doc_indices] - piece_indices * capacity, capacity)
    offsets = pa.array(np.append(0, 4 * np.cumsum(lengths)), pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(token_ids.astype("<u4"))]
    columns = [
        doc_ids.take(doc_indices),
        piece_indices.astype(np.int32),
        piece_indices * capacity,
        lengths,
    ]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
    return pa.record_batch(
        [*columns, packed_ids], ["doc_id", "piece", "start", "length", "ids"]
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_CAPACITY
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within it, replacing any columns with those names.

    `pieces` needs `doc_id`, `piece` and a `length` from 1 to `capacity`; any other length raises
    `ValueError`. All its columns go through two shuffles, so drop `ids` if only the assignments are
    needed. Pieces of equal length are assigned in a deterministic pseudo-random order.
    """
    payload_df = pieces.drop("sequence_id", "offset")
    struct_col = unique_column_name(payload_df, "row")
    keyed_df = payload_df.withColumn(struct_col, struct("*")).select(
        col(struct_col).alias("row"),
        col("length").cast("long").alias("length"),
        xxhash64("doc_id", "piece").alias("lot"),
        monotonically_increasing_id().alias("copy"),
    )
    keyed_df = materialise_step(keyed_df, "pieces")
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(keyed_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # The number of runs depends on the capacity, not on the number of pieces (see `choose_bins`).
    runs_df = pieces.sparkSession.createDataFrame(
        list(_generate_placement_runs(choose_bins(histogram, capacity))),
        f"of long, {_RUN_SCHEMA}",
    )
    ranked_df = running(
        keyed_df.withColumn("one", lit(1)), ["lot", "copy"], by=["length"], sums=["one"]
    )
    slot = col("one_before") - col("first_rank")
    assigned_df = ranked_df.join(
        broadcast(runs_df),
        (col("length") == col("of")) & (slot >= 0) & (slot < col("ranks")),
    )
    return assigned_df.select(
        "row.*",
        (col("first_sequence") + call_function("div", slot, col("per_sequence"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_CAPACITY,
) -> DataFrame:
    """Return the documents' pieces with their sequence assignments, token `ids` and checksum `ids_crc32`.

    The token ids are materialised once and joined back after the assignments are computed without them.
    """
    pieces = tokenize_into_pieces(documents, tokenizer_path, capacity)
    pieces = materialise_step(
        pieces.withColumns(
            {"ids_crc32": crc32("ids"), "key": monotonically_increasing_id()}
        ),
        "tokens",
    )
    assignments = assign_pieces_to_sequences(
        pieces.select("key", "doc_id", "piece", "length"), capacity
    )
    assigned_pieces = pieces.join(
        materialise_step(assignments.select("key", "sequence_id", "offset"), "places"),
        "key",
        "left",
    )
    return assigned_pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


def build_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into sequences: `sequence_id`, its `ids`, and the pieces' `doc_ids` and `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def choose_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield combinations of lengths, each with the number of bins it fills, until all pieces are packed.

    A combination is repeated until one of its lengths has too few pieces left. Each time a length is
    the limiting one, its remaining count is at least halved, so there are at most about
    `capacity * log2(capacity)` combinations.
    """
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    while remaining:
        longest = next(iter(remaining))
        combination = Counter([longest]) + _solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        num_bins = min(
            remaining[length] // count for length, count in combination.items()
        )
        for length, count in combination.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield combination, num_bins


def _solve_subset_sum(available: Mapping[int, int], target: int) -> Counter:
    """Return the lengths with the largest sum not exceeding `target`; `available` must be sorted longest first.

    Bit `s` of `reachable` is set if the sum `s` can be formed. Shorter lengths are only tried while
    the bin is not full, which saves them for later bins.
    """
    reachable = 1
    mask = 2 ** (target + 1) - 1
    steps = []
    for length, count in available.items():
        count = min(count, target // length)
        multiplier = 1
        while count and not reachable >> target:
            multiplier = min(multiplier, count)
            steps.append((reachable, length, multiplier))
            reachable |= reachable << length * multiplier & mask
            count = count - multiplier
            multiplier = 2 * multiplier
        if reachable >> target:
            break
    total = reachable.bit_length() - 1
    chosen = Counter()
    for reachable_before, length, multiplier in reversed(steps):
        if not reachable_before >> total & 1:
            chosen[length] += multiplier
            total -= length * multiplier
    return chosen


def _generate_placement_runs(
    combinations: Iterator[tuple[Counter, int]],
) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for combination, num_bins in combinations:
        offset = 0
        for length, count in sorted(combination.items(), reverse=True):
            yield length, next_rank[
                length
            ], num_bins * count, sequence_id, offset, count
            next_rank[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins
