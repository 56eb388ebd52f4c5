import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    row,
    table,
    collect_sorted_tuples,
    tokenize_words,
)
from tillhouse.llm import similarity
from tillhouse.llm.prefixes import prefix_signatures
from tillhouse.llm.words import splitmix64_mix


def shingles(text: str | None) -> set:
    words = tokenize_words(text)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def meets_jaccard_threshold(left: set, right: set, percent: int = 75) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text, *_ in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and meets_jaccard_threshold(
            shingle_sets[i], shingle_sets[j]
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]

    def get_min_doc_id(label: int) -> int | None:
        return min(
            (
                r[0]
                for r, row_label in zip(rows, labels)
                if row_label == label and r[0] is not None
            ),
            default=None,
        )

    return sort_rows(
        (r[0], len(shingle_set), get_min_doc_id(label))
        for r, shingle_set, label in zip(rows, shingle_sets, labels)
    )


def mutate_text(text: str, seed: int, num_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_changes):
        words[rng.randrange(len(words))] = f"w{rng.randrange(40)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    tokens = [f"n{i}" for i in range(400)]
    passage = generate_text(3, 80)
    texts = [
        # Near-duplicates around the threshold, a transitive chain, a shared passage, and sets of 3 and 4 shingles.
        *[mutate_text(generate_text(1, 120), seed, seed % 6) for seed in range(90)],
        *[" ".join(tokens[start : start + 60]) for start in range(0, 300, 7)],
        *[f"{passage} {generate_text(seed, seed % 40)}" for seed in range(100, 160)],
        *[
            "a b c d e f g",
            "a b c d e f g h",
            "Two  WORDS",
            "two words\n",
            "two words more",
            "É x",
            "é x",
        ],
    ]
    ids = random.Random(0).sample(range(1000), len(texts))
    return [
        *map(row, ids, texts),
        *EDGE_CASE_ROWS,
        row(9100, EDGE_CASE_ROWS[5][1] + " end"),
        row(9101, generate_text(10, 30)),
    ]


@pytest.mark.parametrize("limits", [(), (2,), (1, 4), (64, 8192)])
@pytest.mark.parametrize("percent", [40, 75, 100])
def test_similar_sets_share_signature_whose_bound_covers_overlap(limits, percent):
    rng = np.random.default_rng(percent)
    for overlap in [*range(1, 40), 63, 64, 65, 130, 500] * 3:
        hashes, counts = splitmix64_mix(
            rng.integers(1, 2**62, 3 * overlap).astype(np.uint64)
        ), rng.integers(2, 9, 3 * overlap)
        num_unshared = overlap * 100 // percent - overlap
        num_left_only = rng.integers(num_unshared + 1)
        sets = [
            np.arange(overlap + num_left_only),
            np.r_[
                :overlap,
                2 * overlap - (num_unshared - num_left_only) + overlap : 3 * overlap,
            ],
        ]
        signature_bounds = [
            dict(zip(*prefix_signatures(hashes[s], counts[s], len(s), percent, limits)))
            for s in sets
        ]
        assert any(
            min(bound, signature_bounds[1].get(signature, 0)) >= overlap
            for signature, bound in signature_bounds[0].items()
        )


@pytest.mark.parametrize("limits, comparisons", [((64, 8192), 32), ((2, 8), 0)])
def test_components_match_brute_force(spark, rows, limits, comparisons, monkeypatch):
    monkeypatch.setattr(similarity, "COMPARISONS_PER_POSTING", comparisons)
    monkeypatch.setattr(similarity, "TILE", 16)
    assert collect_sorted_tuples(
        similarity.find_jaccard_components(table(spark, rows), class_limits=limits)
    ) == brute_force_clusters(rows)


def generate_two_similar_clusters(cluster_size: int) -> list[tuple]:
    """Return two clusters of near-duplicates with a cross-cluster Jaccard similarity of 0.71."""
    base_texts = [
        " ".join(f"{'both' if i < 168 else version}{i}" for i in range(200))
        for version in "ab"
    ]
    return [row(n, f"{base_texts[n % 2]} own{n}") for n in range(2 * cluster_size)]


def test_clusters_below_threshold_need_linear_comparisons_and_merge_on_one_edge(
    spark, monkeypatch
):
    original_verified = similarity._Index.verified
    pair_counts = []

    def spy_verified(index, pairs):
        pair_counts.append(pairs.distinct().count())
        return original_verified(index, pairs)

    def find_component_ids(rows: list[tuple]) -> list[tuple]:
        pair_counts.clear()
        return collect_sorted_tuples(
            similarity.find_jaccard_components(table(spark, rows))
            .select("component_id")
            .distinct()
        )

    monkeypatch.setattr(similarity._Index, "verified", spy_verified)
    rows = generate_two_similar_clusters(400)
    assert find_component_ids(rows) == [(0,), (1,)] and sum(pair_counts) < 20 * len(
        rows
    )
    bridge_rows = [
        row(1000 + n, rows[n][1].rpartition(" ")[0] + " " + generate_text(5, 58))
        for n in range(2)
    ]
    assert (
        sum(
            meets_jaccard_threshold(shingles(a[1]), shingles(b[1]))
            for a in [rows[0], bridge_rows[0]]
            for b in [rows[1], bridge_rows[1]]
        )
        == 1
    )
    assert find_component_ids(rows + bridge_rows) == [(0,)] and sum(
        pair_counts
    ) < 20 * len(rows)


def test_finds_all_edges_between_distinct_texts(spark, rows):
    rows = [r for r in rows if r[0] is not None and r[0] < 9000]
    min_id_by_text = {
        text: min(r[0] for r in rows if r[1] == text) for _, text, *_ in rows
    }
    shingle_sets = {doc_id: shingles(text) for text, doc_id in min_id_by_text.items()}
    expected = [
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]
    edges_df, members_df = similarity.find_jaccard_edges(
        table(spark, rows), class_limits=(4, 30)
    )
    assert collect_sorted_tuples(
        edges_df, "left_id", "right_id", "n_common"
    ) == sort_rows(expected)
    assert collect_sorted_tuples(members_df) == sort_rows(
        (r[0], min_id_by_text[r[1]]) for r in rows
    )


def test_deduplication_keeps_one_row_per_component(spark):
    duplicates = [
        row(2, generate_text(1, 100)),
        row(1, generate_text(1, 100) + " more"),
        row(None, generate_text(1, 100)),
    ]
    deduplicated_df = similarity.deduplicate_by_component(
        table(spark, duplicates + EDGE_CASE_ROWS)
    )
    assert set(CONFLICTING_COLUMNS) <= set(deduplicated_df.columns)
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        r[:2] for r in {duplicates[1], *EDGE_CASE_ROWS}
    )


def test_empty_table_has_no_components(spark):
    assert similarity.find_jaccard_components(table(spark, [])).collect() == []
