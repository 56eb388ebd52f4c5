import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tillhouse.llm.neighbours import (
    LshConfig,
    _Index,
    _to_sorted_matrix,
    _BlockIndex,
    find_nearest_neighbours,
)

SCHEMA = "vec_id long, embedding array<float>, block string, rank string"


def vectors(spark, rows):
    return spark.createDataFrame([(*row, "extra", "extra") for row in rows], SCHEMA)


@pytest.mark.parametrize("spread", [0, 1])
def test_recall_against_brute_force(spark, spread):
    rng = np.random.default_rng(spread)
    points = (
        rng.normal(size=(3000, 32)) * np.exp(spread * rng.normal(size=(3000, 1)))
    ).astype(np.float32)
    vectors_df = vectors(spark, enumerate(points.tolist()))
    actual = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        block_vectors=1200,
        group_queries=100,
    ).collect()
    scores = points.astype(float) @ points.astype(float).T
    np.fill_diagonal(scores, -math.inf)
    assert len(actual) == 150 * 20
    assert [r.score for r in actual] == pytest.approx(
        [scores[r.query_id, r.vec_id] for r in actual], rel=1e-12
    )
    top_k_thresholds = np.sort(scores, axis=1)[:, -20]
    assert (
        np.mean(
            [
                scores[r.query_id, r.vec_id] >= top_k_thresholds[r.query_id]
                for r in actual
            ]
        )
        >= 0.95
    )


def test_counts_collisions_in_query_centred_windows():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(256, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    index = _Index(points, LshConfig())
    windows = index.windows(points[:1], np.array([0.9]))
    expected = (np.abs((points - points[0]) @ index.directions.T) <= 0.9).sum(axis=1)
    assert index.collisions(*windows).tolist() == [expected.tolist()]


def test_search_verifies_few_candidates_on_sample_embeddings():
    block = pq.read_table(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet")
    )
    ids, points = _to_sorted_matrix(block)
    query_mask = ids % 20 == 0
    scores = np.where(
        ids[query_mask, None] == ids, -math.inf, points[query_mask] @ points.T
    )
    expected_pairs = {
        (query_id, vec_id)
        for query_id, top_ids in zip(ids[query_mask], ids[np.argsort(-scores)[:, :20]])
        for vec_id in top_ids
    }

    index = _BlockIndex(block, 20, LshConfig())
    actual = index.run(block.sort_by("vec_id").filter(query_mask)).to_pylist()
    assert len(
        expected_pairs & {(r["query_id"], r["vec_id"]) for r in actual}
    ) >= 0.95 * len(expected_pairs)
    assert index.verified <= 0.2 * scores.size


def test_only_queries_are_replicated(spark):
    vectors_df = vectors(spark, [(n, [1.0, float(n)]) for n in range(40)])
    neighbours_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id < 9"),
        k=1,
        block_vectors=10,
        group_queries=2,
    )
    assert (
        neighbours_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Generate explode")
        == 1
    )
    assert sorted(r.vec_id for r in neighbours_df.collect()) == [1, *[39] * 8]


def test_handles_invalid_vectors_ties_and_duplicate_ids(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
        (3, [1.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    vectors_df = vectors(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 10"), block_vectors=3
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_identical_vectors_are_ranked_by_id(spark):
    vectors_df = vectors(spark, [(n, [0.1, 0.7, 0.3]) for n in range(100)])
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 1"), k=3, block_vectors=30
    ).orderBy("rank")
    assert [r.vec_id for r in neighbours_df.collect()] == [0, 2, 3]


def test_handles_empty_input(spark):
    assert (
        find_nearest_neighbours(
            vectors(spark, []), vectors(spark, [(1, [1.0])])
        ).collect()
        == []
    )
