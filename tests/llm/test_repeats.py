import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    row,
    table,
    collect_sorted_tuples,
)
from tillhouse.llm.counting import Blocks
from tillhouse.llm.repeats import doubling_window_sizes, remove_repeats
from tillhouse.llm.words import SLICE_BYTES


def reference_remove_repeats(
    texts: list[str | None], window: int = 35
) -> list[tuple[int, list[int], list[str]]]:
    """Return the word count, removed word positions and remaining words for each text."""
    tokenized_texts = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    ngrams_by_text = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in tokenized_texts
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    results = []
    for words, ngrams in zip(tokenized_texts, ngrams_by_text):
        removed = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        results.append(
            (
                len(words),
                sorted(removed),
                [word for pos, word in enumerate(words) if pos not in removed],
            )
        )
    return results


def numbered(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


def generate_rows_with_repeats() -> list[tuple]:
    long_passage = numbered("é", 200).split()
    texts = [
        # Passages just below, at and just above the window size.
        *[
            f"{numbered(f'a{n}{variant}', 20)} {numbered(f'p{n}_', n)} end{variant}"
            for n in (34, 35, 36)
            for variant in "xy"
        ],
        # Each half of the first text is duplicated elsewhere, but the full text is not.
        *[
            f"{numbered(left, 20)} {numbered(right, 20)}"
            for left, right in ("hi", "hj", "ki")
        ],
        # Passages that overlap, are adjacent or are one word apart.
        *[
            " ".join(long_passage[start:end])
            for start, end in ((0, 200), (0, 40), (30, 70), (70, 110), (111, 150))
        ],
        *[
            f"{numbered('s', 40)} between\n\n{numbered('s', 40)}",
            "la " * 36,
            "lo " * 35,
            "tick tock " * 30,
        ],
        *[
            numbered("c", 50),
            numbered("C", 50),
            numbered("w", 50),
            numbered("w", 50).replace(" ", " \t\r\n"),
        ],
    ]
    return [row(doc_id, text) for doc_id, text in enumerate(texts)]


def assert_matches_reference_removal(result_df, rows: list[tuple], window: int) -> None:
    def summarise_row(r) -> tuple:
        removed_positions = [
            pos for span in r.spans for pos in range(span.start, span.end)
        ]
        assert len(removed_positions) == r.n_removed and all(
            a.end < b.start for a, b in zip(r.spans, r.spans[1:])
        )
        return (
            r.doc_id,
            r.n_words,
            removed_positions,
            [word.decode() for word in (r.text or "").encode().split()],
        )

    expected = reference_remove_repeats([r[1] for r in rows], window)
    assert sort_rows(map(summarise_row, result_df.collect())) == sort_rows(
        (r[0], *result) for r, result in zip(rows, expected)
    )


@pytest.fixture
def levels(monkeypatch) -> list[int]:
    """Patch `Blocks.of` to use small blocks and record the input word count at each doubling level."""
    original_of, word_counts = Blocks.of, []

    def build_small_blocks(texts):
        blocks = original_of(texts, block_bytes=3000, partition_entries=20_000)
        word_counts.append(blocks.words)
        return blocks

    monkeypatch.setattr(Blocks, "of", build_small_blocks)
    return word_counts


def test_injected_repeats_and_edge_cases_match_brute_force(spark, levels):
    rows = (
        generate_rows_with_repeats()
        + EDGE_CASE_ROWS
        + [row(77, generate_text(77, 50))] * 2
    )
    assert_matches_reference_removal(remove_repeats(table(spark, rows)), rows, 35)
    assert list(doubling_window_sizes(9, 35)) == [9, 18, 35]
    assert len(levels) == 3 and levels[0] > 60_000 and max(levels[1:]) < 1_000


@pytest.mark.parametrize("window, first_length", [(1, 9), (11, 1), (12, 3)])
def test_random_repeats_from_two_word_vocabulary_match_brute_force(
    spark, levels, window, first_length
):
    rng = random.Random(window)
    rows = [row(n, " ".join(rng.choices("ab", k=n))) for n in range(70)] + [
        row(99, "once")
    ]
    assert_matches_reference_removal(
        remove_repeats(table(spark, rows), window, first_length), rows, window
    )


def test_preserves_non_repeated_content_byte_for_byte(spark):
    passage = numbered("ü", 40)
    rows = [
        row(1, f"\tÄ  b\n{passage}\n\nc "),
        row(2, passage, None),
        row(3, " clean\r\n"),
        row(4, None),
    ]
    result_df = remove_repeats(
        table(spark, rows), keep=["doc_id", "lang", "row", "text"]
    )
    assert result_df.columns == [
        "doc_id",
        "lang",
        "row",
        "text",
        "n_words",
        "n_removed",
        "spans",
    ]
    expected = [
        (1, "en", "\tÄ  b\n\n\nc "),
        (2, None, ""),
        (3, "en", " clean\r\n"),
        (4, "en", None),
    ]
    assert collect_sorted_tuples(result_df, "doc_id", "lang", "text") == expected


def test_window_doubling_stops_when_no_candidates_remain(spark, levels):
    result_df = remove_repeats(
        table(spark, [row(1, numbered("a", 500)), row(2, numbered("a", 20))]),
        window=400,
    )
    assert collect_sorted_tuples(result_df, "n_removed") == [(0,), (0,)]
    assert levels == [520, 0]


def test_handles_empty_input(spark):
    assert remove_repeats(table(spark, [])).collect() == []


def test_counting_task_receives_blocks_in_small_arrow_batches(spark):
    def measure_batch_size(block) -> tuple[np.ndarray, np.ndarray]:
        """Return the batch size in bytes under a constant key; a block's texts are a view of the whole batch."""
        return np.ones(1, np.uint64), np.array([block["text"].get_total_buffer_size()])

    def get_total_bytes(block, get_counts) -> pa.Table:
        return pa.table({"bytes": get_counts(0)})

    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    texts_df = spark.range(8, numPartitions=1).selectExpr(
        f"repeat(repeat('x', 1023) || ' ', {SLICE_BYTES // 1024}) text"
    )
    blocks = Blocks.of(texts_df)
    totals = blocks.join_counts(
        blocks.corpus_counts(measure_batch_size), get_total_bytes, "bytes long"
    ).collect()
    assert len(totals) == 8 and totals[0].bytes / 8 < 3 * SLICE_BYTES
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
