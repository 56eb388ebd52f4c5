"""Schema and value tests for the jobs on small tables. The two scan jobs are tested with their scanners."""

import hashlib
import os
import zlib
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    row,
    tokenize_words,
    write_documents,
)
from tests.llm.test_backoff import assert_scores_close, reference_scores
from tests.llm.test_mixing import reference_water_filling
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_similarity import brute_force_clusters
from tillhouse.llm import jobs
from tillhouse.llm.packing import TOKENIZER_FILE

ROWS = [
    row(n, generate_text(n % 70, 20 + n, lang), lang, f"s{n % 4}")
    for n, lang in enumerate(["en", "de"] * 50)
]
ROWS += [
    row(100, ROWS[0][1], source="s0"),
    row(101, ROWS[99][1] + " \n mehr", "de", "s1"),
    row(102, generate_text(102, 1500)),
]
ROWS += [r for r in EDGE_CASE_ROWS[:5] if r[3] == "web"]
EMBEDDING_VECTORS = (
    np.random.default_rng(0).normal(size=(90, 40)).astype(np.float32).astype(float)
)

EXPECTED_SCHEMAS = {
    "source_mix": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "near_duplicate_components": "doc_id bigint, n_shingles bigint, component_id bigint",
    "corpus_languages": "doc_id bigint, page_id bigint, language string, confidence double",
    "packed_pieces": """doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint,
        sequence_id bigint, offset bigint""",
    "document_shards": """doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint,
        grown_shard int""",
    "nearest_vectors": "query_id bigint, rank int, vec_id bigint, score double",
    "backoff_scores": "doc_id bigint, n_words bigint, n_backed_off bigint, log10_score double, perplexity double",
    "whitened_embeddings": """vec_id bigint, component int, n bigint, deviation bigint, whitened double,
        explained double, identity_error double""",
    "repeated_passages": "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
}


def write_embeddings(spark, data_dir, rows) -> None:
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(
        f"{data_dir}/embeddings.parquet"
    )


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Run the jobs concurrently, validate their leading columns, and yield a lookup of rows by job name."""
    data_dir = write_documents(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    write_embeddings(
        spark,
        data_dir,
        [*enumerate(EMBEDDING_VECTORS.tolist()), (100, None), (120, [None] * 40)],
    )
    pages = [
        (
            7,
            "https://made-up.example/",
            f"<html><p>{generate_text(500, 40, 'de')}</p></html>",
        )
    ]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{data_dir}/pages.parquet"
    )

    def run_job(name: str) -> list:
        df = getattr(jobs, name)(spark, data_dir)
        expected_dtypes = [
            tuple(field.split()) for field in EXPECTED_SCHEMAS[name].split(",")
        ]
        assert df.dtypes[: len(expected_dtypes)] == expected_dtypes
        return df.collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_job, name) for name in EXPECTED_SCHEMAS}
        yield lambda name: futures[name].result()


def test_source_mix(result):
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source, _ in ROWS:
        sizes[source] += len(tokenize_words(text))
    targets = reference_water_filling(sizes, dict(zip(sorted(sizes), [5, 2, 1] * 2)))
    expected = [
        (r[0], len(tokenize_words(r[1])), sizes[r[3]], pytest.approx(targets[r[3]]))
        for r in ROWS
    ]
    assert sorted(r[:4] for r in result("source_mix")) == expected
    for r in result("source_mix"):
        assert r.taken in (0, r.size, 2 * r.size)
        sampled_words[r.source] += r.taken
    assert sampled_words == pytest.approx(targets, abs=1500)


def test_near_duplicate_components(result):
    assert sort_rows(
        map(tuple, result("near_duplicate_components"))
    ) == brute_force_clusters(ROWS)


def test_corpus_languages(result):
    expected = [(r[0], None, r[2] if tokenize_words(r[1]) else "und") for r in ROWS] + [
        (None, 7, "de")
    ]
    assert sort_rows(r[:3] for r in result("corpus_languages")) == sort_rows(expected)


def test_packed_pieces(result):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    expected = []
    sequence_lengths = Counter()
    for doc_id, text, *_ in ROWS:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = [
            (start, ids[start : start + 2048]) for start in range(0, len(ids), 2048)
        ]
        expected += [
            (doc_id, start // 2048, start, len(piece), zlib.crc32(piece.tobytes()))
            for start, piece in pieces
        ]
    assert sorted(r[:5] for r in result("packed_pieces")) == expected and len(
        expected
    ) > len(ROWS)
    for r in sorted(result("packed_pieces"), key=lambda r: r.offset):
        assert r.offset == sequence_lengths[r.sequence_id] <= 2048 - r.length
        sequence_lengths[r.sequence_id] += r.length


def test_document_shards(result):
    texts = {r[0]: (r[1] or "").encode() for r in ROWS}
    slots_by_shard = defaultdict(list)
    actual = sorted(result("document_shards"))
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert [(*r[:4], r.grown_shard) for r in actual] == expected
    assert len({(texts[r.doc_id], r.shard) for r in actual}) == len(set(texts.values()))
    for r in actual:
        slots_by_shard[r.shard].append(r.slot)
    assert sorted(slots_by_shard) == list(range(24)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_nearest_vectors(result):
    actual = sorted(result("nearest_vectors"))
    scores = EMBEDDING_VECTORS @ EMBEDDING_VECTORS.T
    assert [r[:2] for r in actual] == [
        (query_id, rank) for query_id in range(0, 90, 20) for rank in range(1, 21)
    ]
    assert [r.score for r in actual] == pytest.approx(
        [scores[r.query_id, r.vec_id] for r in actual], rel=1e-12
    )
    assert actual == sorted(actual, key=lambda r: (r.query_id, -r.score))
    np.fill_diagonal(scores, -np.inf)
    assert (
        np.mean([r.vec_id in np.argsort(-scores[r.query_id])[:20] for r in actual])
        >= 0.9
    )


def test_backoff_scores(result):
    assert_scores_close(result("backoff_scores"), reference_scores(ROWS))


def test_whitened_embeddings(result):
    quantized = np.floor(64 * EMBEDDING_VECTORS).astype(int) + 1_000_000
    left_vectors, singular_values, _ = np.linalg.svd(
        quantized - quantized.mean(axis=0), full_matrices=False
    )
    deviations = ((90 * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    actual = sorted(result("whitened_embeddings"))
    assert [r[:4] for r in actual] == [
        (n, component, 90, deviations[n])
        for n in range(90)
        for component in range(1, 33)
    ]
    whitened = np.reshape([r.whitened for r in actual], (90, 32))
    assert whitened * np.sign(whitened[0]) == pytest.approx(
        left_vectors[:, :32] * np.sign(left_vectors[0, :32]) * 90**0.5, abs=1e-8
    )
    assert [r.explained for r in actual] == pytest.approx(
        [*(singular_values**2 / (singular_values**2).sum())[:32]] * 90
    )
    assert max(r.identity_error for r in actual) < 1e-12


def test_whitened_embeddings_handles_empty_input(spark, tmp_path):
    write_embeddings(spark, tmp_path, [])
    assert jobs.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_repeated_passages(result):
    expected = [
        (
            r[0],
            word_count,
            len(removed_positions),
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for r, (word_count, removed_positions, remaining_words) in zip(
            ROWS, reference_remove_repeats([r[1] for r in ROWS])
        )
    ]
    assert (
        sorted(map(tuple, result("repeated_passages"))) == expected
        and sum(r[2] > 0 for r in expected) > 10
    )
