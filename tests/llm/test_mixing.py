from collections import Counter

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    row,
    spark_xxhash64,
    table,
    collect_sorted_tuples,
    tokenize_words,
)
from tillhouse.llm.mixing import assign_cyclic_weights, mix_sources

SOURCES = ["big"] * 6 + ["mid"] * 3 + ["Tiny", "é", None]
ROWS = [
    row(n, generate_text(n, 5 + n % 20), source=SOURCES[n % len(SOURCES)])
    for n in range(360)
]


def reference_water_filling(sizes: dict, weights: dict) -> dict:
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        level = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source for source in sizes if level * weights[source] > 2 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(level * weights[source], 2 * sizes[source])
                for source in sizes
            }
        capped |= over_cap


def test_sources_reach_targets_in_weighted_fair_order(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    documents = table(spark, ROWS)
    weights = dict(assign_cyclic_weights(documents).collect())
    assert weights == {"Tiny": 5, "big": 2, "mid": 1, "é": 5, None: 2}

    mix = mix_sources(documents, weights)
    sizes = Counter()
    sampled_words = Counter()
    report = mix.report().collect()
    for record in report:
        assert (
            record.size == len(tokenize_words(ROWS[record.doc_id][1]))
            and record.copies <= 2
        )
        sizes[record.source] += record.size
        sampled_words[record.source] += record.taken
    targets = reference_water_filling(sizes, weights)
    assert {r.source: r.target for r in report} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=25)

    scheduled_words, finish_times = Counter(), []
    for draw in mix.schedule().orderBy("position").collect():
        assert draw.position == scheduled_words.total()
        assert draw.epoch == scheduled_words[draw.source] // sizes[draw.source]
        scheduled_words[draw.source] += draw.words
        finish_times.append(scheduled_words[draw.source] / weights[draw.source])
    assert finish_times == sorted(finish_times) and scheduled_words == sampled_words

    repartitioned_report_df = mix_sources(documents.repartition(5), weights).report()
    assert collect_sorted_tuples(
        repartitioned_report_df, "doc_id", "taken"
    ) == sort_rows((r.doc_id, r.taken) for r in report)


def test_schedule_matches_reference_fair_queue_including_ties(spark):
    # Two sources have equal weights and document sizes, so their virtual finish times tie on every draw.
    rows = [
        row(n, generate_text(n, 6 if n % 3 else 1 + n % 11), source="cab"[n % 3])
        for n in range(90)
    ]
    weights, draws = {"a": 2, "b": 2, "c": 1}, []
    for source, weight in weights.items():
        queue = []
        for epoch in range(2):
            for doc_id, text, *_ in (r for r in rows if r[3] == source):
                unit_key = f"{doc_id}:{len(tokenize_words(text))}:+{source}".encode()
                shuffle_key = (
                    spark_xxhash64(unit_key, epoch.to_bytes(4, "little"), bytes(4))
                    ^ 2**63
                )
                queue.append((epoch, shuffle_key, doc_id, len(tokenize_words(text))))
        cumulative_size = 0
        for epoch, _, doc_id, size in sorted(queue):
            cumulative_size += size
            draws.append((cumulative_size / weight, source, epoch, doc_id, size))
    expected = []
    position = 0
    budget = 1.5 * sum(len(tokenize_words(r[1])) for r in rows)
    for _, source, epoch, doc_id, size in sorted(draws):
        if position + size / 2 < budget:
            expected.append((position, doc_id, source, epoch, size))
        position += size
    assert collect_sorted_tuples(
        mix_sources(table(spark, rows), weights).schedule()
    ) == sort_rows(expected)


def test_edge_case_rows_are_reported_and_replicated_by_copy_count(spark):
    documents = table(spark, EDGE_CASE_ROWS)
    mix = mix_sources(documents, {"web": 1, None: 1, "é": 0}, budget_share=3)
    copies = [2 if r[3] in ("web", None) else 0 for r in EDGE_CASE_ROWS]
    expected = [
        (r[0], len(tokenize_words(r[1])), count)
        for r, count in zip(EDGE_CASE_ROWS, copies)
    ]
    assert collect_sorted_tuples(mix.report(), "doc_id", "size", "copies") == sort_rows(
        expected
    )
    mixed_df = mix.apply(documents)
    assert collect_sorted_tuples(mixed_df, "doc_id", "text") == sort_rows(
        r[:2] for r, n in zip(EDGE_CASE_ROWS, copies) for _ in range(n)
    )
    assert mixed_df.columns == documents.columns and collect_sorted_tuples(
        mixed_df.select(*CONFLICTING_COLUMNS).distinct()
    ) == [("extra",) * 22]


def test_handles_empty_input(spark):
    documents = table(spark, [])
    assert (
        mix_sources(documents, assign_cyclic_weights(documents)).report().collect()
        == []
    )
