import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text, row, table
from tillhouse.llm import packing, tokens


def tokenizer_path(name: str = packing.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    "name, by_word", [(packing.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_tokenizer_across_cache_evictions(name, by_word, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = tokens.Encoder(tokenizer.to_str())
    assert encoder.by_word == by_word
    for seed in range(3):
        texts = [
            generate_text(seed, 200),
            None,
            "",
            EDGE_CASE_ROWS[4][1],
            "It 's a<|endoftext|>B ́x \0 a\0 ΟΔΟΣ   '",
        ]
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        ids, sizes = encoder.encode(pa.array(texts))
        assert (ids.tolist(), sizes.tolist()) == (
            sum(expected, []),
            [*map(len, expected)],
        )


def test_each_bin_is_optimally_filled_given_its_longest_piece():
    rng = random.Random(0)
    for _ in range(150):
        remaining = Counter(rng.choices(range(1, 31), k=9))
        for lengths, num_bins in packing.choose_bins(dict(remaining), 30):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = (
                longest + sum(subset)
                for n in range(9)
                for subset in combinations(others, n)
            )
            assert sum(lengths.elements()) == max(
                total for total in subset_sums if total <= 30
            )
            remaining.subtract(
                {length: count * num_bins for length, count in lengths.items()}
            )
        assert not any(remaining.values())


def test_packed_sequences_round_trip_document_tokens(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        *[row(n, generate_text(n, n % 90)) for n in range(300)],
        row(400, "a " * 127),
        row(401, "a " * 128),
        *EDGE_CASE_ROWS,
    ]
    assigned_df = packing.assign_pieces_to_sequences(
        packing.tokenize_into_pieces(table(spark, rows), capacity=128), 128
    ).cache()
    sequences = {
        r.sequence_id: np.frombuffer(r.ids, "<u4").tolist()
        for r in packing.build_sequences(assigned_df).collect()
    }
    actual = [
        (
            r.doc_id,
            r.piece,
            r.start,
            sequences[r.sequence_id][r.offset : r.offset + r.length],
        )
        for r in assigned_df.collect()
    ]
    assigned_df.unpersist()

    tokenizer, expected = Tokenizer.from_file(tokenizer_path()), []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected += [
            (doc_id, start // 128, start, ids[start : start + 128])
            for start in range(0, len(ids), 128)
        ]
    assert sort_rows(actual) == sort_rows(expected)
    total_tokens = sum(len(piece[3]) for piece in expected)
    assert (
        sum(map(len, sequences.values())) == total_tokens
        and max(map(len, sequences.values())) == 128
    )
    assert len(sequences) <= 1.005 * total_tokens / 128 + 1


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = "doc_id long, piece int, length int, row string, lot string, offset string"
    pieces_df = spark.createDataFrame([(1, 0, 3, "a", "b", "c")], schema)
    assert [
        tuple(r) for r in packing.assign_pieces_to_sequences(pieces_df, 4).collect()
    ] == [(1, 0, 3, "a", "b", 0, 0)]
    with pytest.raises(ValueError, match="no length"):
        packing.assign_pieces_to_sequences(pieces_df, 2)


def test_handles_empty_input(spark):
    assert (
        packing.assign_pieces_to_sequences(
            packing.tokenize_into_pieces(table(spark, []))
        ).collect()
        == []
    )
