import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    row,
    table,
    collect_sorted_tuples,
)
from tillhouse.llm import sharding
from tillhouse.llm.sharding import assign_shards, write_shards
from tillhouse.operators.running import running


def test_kd_tree_matches_hand_computed_shards(spark):
    # Both dimensions start with equal width, so the first is split; after that only the second has nonzero width.
    rows = [row(n, f"text {n:02}", "ab"[n % 2], f"s{n // 2}") for n in range(12)]
    sharded_df = assign_shards(
        table(spark, rows),
        target_bytes=30,
        dimensions=["lang", "source"],
        keep=["lang", "source"],
    )
    assert collect_sorted_tuples(sharded_df, "shard", "lang", "source") == [
        (n // 2, "ab"[n // 6], f"s{n % 6}") for n in range(12)
    ]


def reference_shard_assignments(rows: list[tuple], num_shards: int) -> dict[str, int]:
    """Map each distinct text to its shard by fully sorting and splitting each k-d tree node."""
    groups = defaultdict(list)
    for _, text, lang, source, _ in rows:
        groups[text].append((lang, source, len(text.encode()) + 8))
    coordinates = {text: [*map(min, zip(*members))] for text, members in groups.items()}
    weights = {
        text: sum(size for *_, size in members) for text, members in groups.items()
    }

    def compute_extents(texts: list[str]) -> list[int]:
        langs, sources, sizes = zip(*map(coordinates.get, texts))
        return [len(set(langs)) - 1, len(set(sources)) - 1, max(sizes) - min(sizes)]

    def compute_midpoints(texts: list[str]) -> dict[str, float]:
        return {
            text: end - weights[text] / 2
            for text, end in zip(texts, accumulate(map(weights.get, texts)))
        }

    def split_node(
        texts: list[str], first_shard: int, num_leaves: int
    ) -> dict[str, int]:
        if num_leaves == 1:
            return dict.fromkeys(texts, first_shard)
        widths = [
            node_extent / root_extent
            for node_extent, root_extent in zip(
                compute_extents(texts), compute_extents(list(groups))
            )
        ]
        axis = widths.index(max(widths))
        left_leaves = num_leaves // 2
        texts = sorted(
            texts,
            key=lambda text: (
                coordinates[text][axis],
                hashlib.sha256(text.encode()).digest(),
            ),
        )
        split_point = sum(map(weights.get, texts)) * left_leaves / num_leaves
        for text, midpoint in compute_midpoints(texts).items():
            if abs(midpoint - split_point) < weights[text] / 2:
                texts.remove(text)
                texts.insert(len(texts) if midpoint >= split_point else 0, text)
        children = [
            [
                text
                for text, midpoint in compute_midpoints(texts).items()
                if (midpoint >= split_point) == is_right
            ]
            for is_right in (False, True)
        ]
        return split_node(children[0], first_shard, left_leaves) | split_node(
            children[1], first_shard + left_leaves, num_leaves - left_leaves
        )

    return split_node(list(groups), 0, num_shards)


def test_kd_tree_matches_reference_weighted_medians(spark):
    rows = [
        row(
            n,
            generate_text(n % 150, 1 + (n % 150) ** 2 % 211),
            "ed"[n % 2],
            f"s{n % 5}",
        )
        for n in range(200)
    ]
    expected_shards = reference_shard_assignments(rows, 7)
    sharded_df = assign_shards(table(spark, rows), 7)
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard") == sort_rows(
        (r[0], expected_shards[r[1]]) for r in rows
    )


def test_sorts_only_units_near_the_median(spark, monkeypatch):
    sorted_unit_counts = []

    def running_spy(df, *args, **kwargs):
        if {"unit", "node"} <= set(df.columns):
            sorted_unit_counts.append(df.count())
        return running(df, *args, **kwargs)

    monkeypatch.setattr(sharding, "running", running_spy)
    rows = [
        row(n, f"{n} {'x' * (n * 7 % 401)}", "eed"[n % 3], f"s{n % 11 // 4}")
        for n in range(3000)
    ]
    expected_shards = reference_shard_assignments(rows, 8)
    sharded_df = assign_shards(table(spark, rows), 8)
    assert collect_sorted_tuples(sharded_df, "doc_id", "shard") == sort_rows(
        (r[0], expected_shards[r[1]]) for r in rows
    )
    assert len(sorted_unit_counts) == 3 and max(sorted_unit_counts) < len(rows) / 30


def test_colocates_duplicate_texts_and_balances_remaining_shards(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        row(
            n,
            generate_text(n % 500, 10 + n % 5),
            ["en", "de", None][n % 3],
            f"s{n % 7}",
        )
        for n in range(1000)
    ]
    # Add skew: one duplicate group exceeds the target shard size, and another fills half a shard.
    rows += [row(2000 + n, generate_text(0, 30)) for n in range(250)] + [
        row(3000 + n, generate_text(1, 30)) for n in range(55)
    ]
    actual = assign_shards(table(spark, rows), 5, keep=["text"]).collect()
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for r in actual:
        shard_sizes[r.shard] += r.size
        slots_by_shard[r.shard].append(r.slot)
        shards_by_text[r.text].add(r.shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert (shards_by_text[generate_text(0, 30)], len(slots_by_shard[4])) == ({4}, 250)
    del shard_sizes[4]
    assert shard_sizes == pytest.approx(
        dict.fromkeys(range(4), shard_sizes.total() / 4), abs=300
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_edge_case_rows_are_written_exactly_once(spark, tmp_path):
    documents = table(spark, EDGE_CASE_ROWS)
    expected_sizes = [(r[0], len((r[1] or "").encode()) + 8) for r in EDGE_CASE_ROWS]
    assert collect_sorted_tuples(
        assign_shards(documents, 3), "doc_id", "size"
    ) == sort_rows(expected_sizes)
    write_shards(documents, f"{tmp_path}/shards", shards=2)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_sorted_tuples(written_df, *documents.columns[:6]) == sort_rows(
        (*r, "extra") for r in EDGE_CASE_ROWS
    )
    assert len(written_df.inputFiles()) <= 2


def test_handles_empty_input(spark):
    assert assign_shards(table(spark, []), 2).collect() == []
