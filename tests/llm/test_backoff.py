import math
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, row, table, tokenize_words
from tillhouse.llm import backoff
from tillhouse.llm.count_tables import NgramCountTables
from tillhouse.llm.counting import Blocks

ROWS = [
    *[row(seed, generate_text(seed % 50, seed * 3).title()) for seed in range(60)],
    *EDGE_CASE_ROWS,
]


def assert_scores_close(actual, expected) -> None:
    def sort_scores(scores) -> list[tuple]:
        return sorted(map(tuple, scores), key=lambda score: (repr(score[:3]), score[3]))

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_scores(actual), sort_scores(expected)):
        assert actual_row == pytest.approx(expected_row)


def reference_scores(rows: list[tuple]) -> list[tuple]:
    """Score each text with leave-one-out n-gram counts, using the recursive backoff definition."""
    tokenized_texts = [tuple(tokenize_words(r[1])) for r in rows]
    doc_counts = [
        Counter(
            words[i : i + n]
            for n in range(4)
            for i in range(len(words) - max(n, 1) + 1)
        )
        for words in tokenized_texts
    ]
    corpus_counts, scores = Counter(), []
    for counts in doc_counts:
        corpus_counts.update(counts)
    for (doc_id, *_), words, counts in zip(rows, tokenized_texts, doc_counts):

        def count_in_others(ngram: tuple) -> int:
            return corpus_counts[ngram] - counts[ngram]

        def score(ngram: tuple) -> float:
            return (
                max(count_in_others(ngram), 1) / count_in_others(ngram[:-1])
                if count_in_others(ngram) or len(ngram) == 1
                else 0.4 * score(ngram[1:])
            )

        ngrams = [words[max(i - 2, 0) : i + 1] for i in range(len(words))]
        log10_score = sum(math.log10(score(ngram)) for ngram in ngrams)
        num_backoffs = sum(not count_in_others(ngram) for ngram in ngrams[1:])
        scores.append(
            (
                doc_id,
                len(words),
                num_backoffs,
                log10_score,
                10 ** (-log10_score / len(words)) if words else None,
            )
        )
    return scores


def test_direct_and_stored_table_scores_match_reference(spark, tmp_path):
    documents = table(spark, ROWS)
    expected = reference_scores(ROWS)
    assert_scores_close(backoff.score_documents(documents).collect(), expected)
    NgramCountTables(spark, f"{tmp_path}/model").write(documents)
    assert_scores_close(
        NgramCountTables(spark, f"{tmp_path}/model")
        .score(documents, leave_own_out=True)
        .collect(),
        expected,
    )


def test_scores_match_reference_sql(spark, monkeypatch):
    original_of = Blocks.of
    monkeypatch.setattr(
        Blocks,
        "of",
        lambda texts: original_of(texts, block_bytes=2000, partition_entries=5000),
    )
    documents = table(spark, ROWS)
    connection = duckdb.connect()
    connection.register("documents", documents.toArrow())
    expected = connection.sql(
        (Path(backoff.__file__).parent / "sql/backoff_scores.sql").read_text()
    ).fetchall()
    assert_scores_close(backoff.score_documents(documents).collect(), expected)


def test_scores_against_separate_corpus_match_hand_computed_values(spark, tmp_path):
    corpus = table(spark, [row(1, "a b c"), row(2, "a b d"), row(3, "b c")])
    documents = table(spark, [row(7, "A b c b z")])
    count_tables = NgramCountTables(spark, f"{tmp_path}/model")
    count_tables.write(corpus)
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4 * 0.4 * 3 / 8, 0.4 * 0.4 * 1 / 8]
    for (score,) in (
        backoff.score_documents(documents, corpus).collect(),
        count_tables.score(documents).collect(),
    ):
        assert score[:3] == (7, 5, 2)
        assert score.log10_score == pytest.approx(math.log10(math.prod(word_scores)))


@pytest.mark.parametrize("rows", [[], [row(1, None)]])
def test_handles_corpus_without_words(spark, rows):
    assert [
        tuple(r) for r in backoff.score_documents(table(spark, rows)).collect()
    ] == [(1, 0, 0, 0, None)] * len(rows)
