"""Remove repeated passages by level-wise window doubling (after Karp, Miller and Rosenberg, 1972).

A window of words can only repeat if every shorter window inside it does. The first level therefore
counts short windows across the whole corpus and keeps the *candidate spans* in which all of them
repeat. The next level counts windows of twice the length within those spans only, and so on, until
no candidates remain or the requested length is reached. Each level reads only the output of the
previous one. Window counts are pre-aggregated within blocks (see `counting`), so even a passage that
occurs in a third of the corpus does not become a hot key.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm.counting import Block, Blocks
from tillhouse.llm.steps import materialise_step
from tillhouse.llm.words import Words, splitmix64_mix
from tillhouse.operators.columns import with_column_no_pushdown
from tillhouse.workspace import release

WINDOW_SIZE = 35
# Much shorter windows repeat by chance, so counting them would prune few candidates.
INITIAL_WINDOW_SIZE = 9

# A candidate span covers words `start` to `end` of the text in `row`, beginning at byte `offset`.
_SPAN_SCHEMA = "row long, start long, end long, offset long, text binary"
_OUTPUT_COLUMNS = ("text", "n_words", "n_removed", "spans")


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_SIZE,
    initial_window: int = INITIAL_WINDOW_SIZE,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove repeated passages, returning each row's `keep` columns, `text`, `n_words`, `n_removed` and `spans`.

    A word is removed if it lies in a sequence of `window` words that also occurs elsewhere, in the
    same text or another. All occurrences are removed, so no tie-breaking is needed, and repeats are
    detected on the original input. `spans` lists the removed ranges as zero-based word positions
    `start` and exclusive `end`. All bytes outside them are preserved. `initial_window` affects
    performance only, never the result.

    Words are split on ASCII whitespace and not normalised; windows are compared by 64-bit hashes.
    Texts are never truncated. Null or empty texts have no words and are returned unchanged, as are
    texts shorter than a window. Duplicate rows count as repeats of each other and are all returned.
    Nulls in other columns have no effect, columns not in `keep` are ignored, and an empty input
    yields no rows.
    """
    if min(window, initial_window) < 1:
        raise ValueError("window and first_length must be at least 1")
    passthrough_cols = [name for name in keep if name.lower() not in _OUTPUT_COLUMNS]
    zero_offsets = [lit(0).cast("long").alias(name) for name in ("start", "offset")]
    row_id = monotonically_increasing_id().alias("row")
    text = col("text").cast("binary").alias("text")
    corpus = Blocks.of(
        documents.select(
            *[col(name).alias(f"kept_{name}") for name in passthrough_cols],
            row_id,
            *zero_offsets,
            text,
        )
    )

    texts_df = corpus.texts(
        *[f"kept_{name}" for name in passthrough_cols], "row", "text", "n_words"
    )
    texts_df = texts_df.join(
        _find_repeated_spans(corpus, window, initial_window), "row", "left"
    )
    spans = coalesce("spans", array())
    return texts_df.select(
        *[col(f"kept_{name}").alias(name) for name in passthrough_cols],
        coalesce(
            _remove_spans(col("text"), col("spans")), col("text").cast("string")
        ).alias("text"),
        "n_words",
        aggregate(
            spans,
            lit(0).cast("long"),
            lambda total, span: total + span.end - span.start,
        ).alias("n_removed"),
        transform(spans, lambda span: span.dropFields("first_byte", "end_byte")).alias(
            "spans"
        ),
    )


def doubling_window_sizes(initial_window: int, window: int) -> Iterator[int]:
    """Yield the window size for each level. The last may be less than twice the previous one."""
    length = initial_window
    while length < window:
        yield length
        length *= 2
    yield window


def _find_repeated_spans(corpus: Blocks, window: int, initial_window: int) -> DataFrame:
    """Return `row` and `spans` for each text that contains a repeated passage."""
    level = corpus
    for length in doubling_window_sizes(initial_window, window):
        counts = level.corpus_counts(partial(_count_window_hashes, length=length))
        candidates = level.join_counts(
            counts, partial(_stretches, length=length, shortest=window), _SPAN_SCHEMA
        )
        intermediates = [counts] if level is corpus else [counts, level.rows]
        if length == window:
            break
        level = Blocks.of(candidates)
        release(*intermediates)
        if not level.words:
            candidates = level.texts(*candidates.columns)
            intermediates = [level.rows]
            break
    spans = materialise_step(_merge_spans(candidates), "spans")
    release(*intermediates)
    return spans


def _hash_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's starting word index and its hash, computed from the hashes of its two halves."""
    hashes, current_length = words.hashes(), 1
    for next_length in list(doubling_window_sizes(1, length))[1:]:
        step = next_length - current_length
        current_length = next_length
        hashes = splitmix64_mix(
            hashes[:-step] * np.uint64(0x9E3779B97F4A7C15) + hashes[step:]
        )
    starts = np.flatnonzero(words.places() >= length - 1) - (length - 1)
    return starts, hashes[starts]


def _count_window_hashes(block: Block, length: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        _hash_windows(Words.of(block["text"]), length)[1], return_counts=True
    )


def _stretches(
    block: Block, counts_in: Callable[[int], np.ndarray], length: int, shortest: int
) -> pa.Table:
    """Return a block's maximal spans of at least `shortest` words in which every window repeats."""
    words = Words.of(block["text"])
    starts, hashes = _hash_windows(words, length)
    repeated_starts = starts[
        counts_in(0)[np.unique(hashes, return_inverse=True)[1]] > 1
    ]
    text_indices = words.owners()[repeated_starts]
    is_span_start = (np.diff(repeated_starts, prepend=-2) > 1) | (
        np.diff(text_indices, prepend=-1) > 0
    )
    span_starts, span_ends, text_indices = (
        repeated_starts[is_span_start],
        repeated_starts[np.roll(is_span_start, -1)] + length,
        text_indices[is_span_start],
    )
    span_starts, span_ends, text_indices = (
        values[span_ends - span_starts >= shortest]
        for values in (span_starts, span_ends, text_indices)
    )

    byte_lengths = pc.binary_length(block["text"]).fill_null(0).to_numpy()
    word_offsets = (block["start"].to_numpy() - words.bounds[:-1])[text_indices]
    byte_offsets = (
        block["offset"].to_numpy() - (np.cumsum(byte_lengths) - byte_lengths)
    )[text_indices]
    texts = [
        words.data[begin:stop].tobytes()
        for begin, stop in zip(words.starts[span_starts], words.ends[span_ends - 1])
    ]
    return pa.table(
        {
            "row": block["row"].take(text_indices),
            "start": span_starts + word_offsets,
            "end": span_ends + word_offsets,
            "offset": words.starts[span_starts] + byte_offsets,
            "text": pa.array(texts, pa.binary()),
        }
    )


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Sort each text's spans and merge those that overlap or are adjacent. Assumes no span contains another."""
    end_byte = (col("offset") + F.length("text")).alias("end_byte")
    grouped_df = spans_df.groupBy("row").agg(
        collect_list(struct("start", "end", "offset", end_byte)).alias("all")
    )
    sorted_df = with_column_no_pushdown(grouped_df, "all", sort_array("all"))

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(earlier.end < later.start, lit(True))

    def build_span(first: Column, last: Column) -> Column:
        fields = {
            "start": first.start,
            "end": last.end,
            "first_byte": first.offset,
            "end_byte": last.end_byte,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    first_spans = F.filter("all", lambda span, i: has_gap(get("all", i - 1), span))
    last_spans = F.filter("all", lambda span, i: has_gap(span, get("all", i + 1)))
    return sorted_df.select(
        "row", zip_with(first_spans, last_spans, build_span).alias("spans")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return `text` with the spans' byte ranges removed, or null if `spans` is null."""

    def remove_byte_ranges(
        texts: pa.Array, start_bytes: pa.Array, end_bytes: pa.Array
    ) -> pa.Array:
        cleaned_texts = [
            text
            and b"".join(
                text[begin:stop] for begin, stop in zip([0, *ends], [*starts, None])
            )
            for text, starts, ends in zip(
                texts.to_pylist(), start_bytes.to_pylist(), end_bytes.to_pylist()
            )
        ]
        return pa.array(cleaned_texts, pa.binary())

    # Use a UDF because Spark's built-in `substring` would copy the whole text once per span.
    text_to_clean = when(spans.isNotNull(), text)
    return arrow_udf(remove_byte_ranges, "binary")(
        text_to_clean, spans["first_byte"], spans["end_byte"]
    ).cast("string")
