import math

import numpy as np
import pytest
from pyspark.sql.functions import col, transform

from tests.llm.corpus import collect_sorted_tuples
from tillhouse.llm.whitening import (
    cross_products,
    fit_whitening,
    identity_error,
    quantise,
)

SCHEMA = (
    "vec_id long, embedding array<double>, codes string, whitened string, count string"
)


def vectors(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra", "extra", "extra") for row in rows], SCHEMA
    )


def generate_correlated_vectors(num_rows: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(num_rows)
    return rng.normal(size=(num_rows, dimensions)) @ rng.normal(
        size=(dimensions, dimensions)
    )


@pytest.mark.parametrize("rows", [1, 63, 64, 65, 500])
@pytest.mark.parametrize("bits", [0, 1, 7, 61])
def test_popcount_cross_products_are_exact(rows, bits):
    codes = np.random.default_rng(bits).integers(1 - 2**bits, 2**bits, (rows, 5))
    design_matrix = np.column_stack([np.ones(rows, int), codes]).astype(object)
    assert cross_products(codes).tolist() == (design_matrix.T @ design_matrix).tolist()


def test_whitening_matches_svd(spark):
    points = generate_correlated_vectors(400, 12)
    quantised_df = quantise(vectors(spark, enumerate(points.tolist())))
    model = fit_whitening(quantised_df, components=5)
    whitened_df = model.apply(quantised_df)
    actual_rows = (
        whitened_df.withColumn("deviation", model.deviation(col("codes")))
        .orderBy("vec_id")
        .collect()
    )

    codes = np.floor(64 * points).astype(int)
    left_vectors, singular_values, _ = np.linalg.svd(
        codes - codes.mean(axis=0), full_matrices=False
    )
    values = np.array([r.whitened for r in actual_rows])
    assert values * np.sign(values[0]) == pytest.approx(
        left_vectors[:, :5] * np.sign(left_vectors[0, :5]) * math.sqrt(400)
    )
    assert model.explained == pytest.approx(
        (singular_values**2 / (singular_values**2).sum())[:5]
    )
    assert [r.deviation for r in actual_rows] == (
        (400 * codes - codes.sum(axis=0)) ** 2
    ).sum(axis=1).tolist()
    assert identity_error(whitened_df) < 1e-12
    rescaled_df = whitened_df.withColumn(
        "whitened", transform("whitened", lambda value: 2 * value + 7)
    )
    assert identity_error(rescaled_df) == pytest.approx(3)


def test_fit_is_invariant_to_zero_point_and_partitioning(spark):
    df = vectors(spark, enumerate(generate_correlated_vectors(300, 6).tolist()))
    baseline_df = quantise(df.coalesce(1))
    offset_df = quantise(df.repartition(7), zero_point=-(2**61))
    models = [fit_whitening(quantised_df) for quantised_df in (baseline_df, offset_df)]
    assert np.array_equal(models[0].axes, models[1].axes) and np.array_equal(
        models[0].variances, models[1].variances
    )
    assert identity_error(models[1].apply(offset_df)) < 1e-9


def test_handles_invalid_vectors_duplicates_and_tied_components(spark):
    valid_rows = [
        (1, [1.0, 0.0, 5.0]),
        (1, [1.0, 0.0, 5.0]),
        (2, [-1.0, 0.0, 5.0]),
        (2, [-1.0, 0.0, 5.0]),
    ]
    valid_rows += [(None, [0.0, sign, 5.0]) for sign in (1.0, 1.0, -1.0, -1.0)]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, 1.0, -math.inf],
        [1e300, 0.0, 0.0],
    ]
    quantised_df = quantise(
        vectors(spark, [*valid_rows, *enumerate(invalid_vectors, 10)])
    )
    model = fit_whitening(quantised_df)
    assert (model.n, model.sums, model.explained) == (8, (0, 0, 2560), [0.5, 0.5])
    assert collect_sorted_tuples(model.apply(quantised_df), "vec_id") == [
        (1,),
        (1,),
        (2,),
        (2,),
        *[(None,)] * 4,
    ]
    assert identity_error(model.apply(quantised_df)) < 1e-12


def test_deviation_is_null_on_long_overflow(spark):
    quantised_df = quantise(vectors(spark, [(1, [-1e12]), (2, [0.0]), (3, [1e12])]))
    deviation = fit_whitening(quantised_df).deviation(col("codes"))
    assert collect_sorted_tuples(
        quantised_df.select("vec_id", deviation.alias("deviation"))
    ) == [(1, None), (2, 0), (3, None)]


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_zero_variance_yields_no_components(spark, copies):
    quantised_df = quantise(vectors(spark, [(1, [0.5, 0.25])] * copies))
    model = fit_whitening(quantised_df)
    assert (model.n, model.explained) == (copies, [])
    assert (
        collect_sorted_tuples(model.apply(quantised_df), "whitened") == [([],)] * copies
    )
    assert identity_error(model.apply(quantised_df)) is None
