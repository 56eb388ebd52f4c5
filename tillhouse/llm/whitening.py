"""PCA whitening of embeddings, based on an exact, bit-sliced scatter matrix.

The input vectors are quantised to integers. Each task shifts every dimension so that its minimum is 0
and packs its bit planes across rows into 64-bit words. The dot product of two dimensions is then the
sum of the popcounts of their ANDed planes, weighted by powers of two. Aggregation in Spark and
centring both use exact integer arithmetic. Only the centred matrix is rounded to doubles, so the fit
is bit-for-bit identical regardless of row order or a constant offset in the data.

The amount of data collected to the driver or broadcast depends only on the number of dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

QUANTISATION_STEPS = 64
NUM_COMPONENTS = 32

# The difference of two values of this bit width fits in a long. Larger integers are split into digits of this width.
_BITS = 62
# Rows per slice, chosen so that the bit planes fit in the CPU cache.
_SLICE_ROWS = 8192


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on `n` vectors with per-dimension `sums`.

    Each component has one column in `axes` and one entry in `variances`.
    """

    n: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add or replace the `whitened` column, keeping only rows whose `codes` have the fitted length."""
        # Subtract the integer part of the mean in integer arithmetic, so a large offset loses no precision.
        mean_floor = np.array([total // self.n for total in self.sums], np.int64)
        mean_fraction = np.array([total % self.n / self.n for total in self.sums])
        projection = vectors.sparkSession.sparkContext.broadcast(
            self.axes / np.sqrt(self.variances)
        )

        def whiten(codes: pa.Array) -> pa.Array:
            whitened = (
                _to_matrix(codes) - mean_floor - mean_fraction
            ) @ projection.value
            offsets = np.arange(len(codes) + 1, dtype=np.int32) * whitened.shape[1]
            return pa.ListArray.from_arrays(offsets, whitened.ravel())

        return _filter_by_length(vectors, len(self.sums)).withColumn(
            "whitened", arrow_udf(whiten, "array<double>")("codes")
        )

    def deviation(self, codes: Column) -> Column:
        """Return the exact squared distance from the mean, scaled by `n ** 2`, or null on long overflow."""
        quotients, remainders = (
            [divmod(total, self.n)[i] for total in self.sums] for i in (0, 1)
        )
        scaled = zip_with(
            codes,
            _long_array_literal(quotients),
            lambda code, mean: try_multiply(code - mean, lit(self.n)),
        )
        centred = zip_with(scaled, _long_array_literal(remainders), try_subtract)
        zero = lit(0).cast("long")
        return aggregate(centred, zero, lambda acc, x: try_add(acc, try_multiply(x, x)))


def quantise(
    vectors: DataFrame, steps: float = QUANTISATION_STEPS, zero_point: int = 0
) -> DataFrame:
    """Add or replace `codes`, mapping each element c of `embedding` to the long `floor(steps * c) + zero_point`.

    Rows are dropped if the vector is null or has an element that is null, non-finite or too large for
    62 bits. All other rows are kept, including duplicates and rows without an id.
    """

    def is_valid(element: Column) -> Column:
        return coalesce(
            F.abs(element.cast("double") * steps) < float(2**_BITS - abs(zero_point)),
            lit(False),
        )

    codes = transform(
        "embedding",
        lambda element: try_add(floor(element.cast("double") * steps), lit(zero_point)),
    )
    return vectors.filter(forall("embedding", is_valid)).withColumn("codes", codes)


def fit_whitening(
    vectors: DataFrame, components: int = NUM_COMPONENTS
) -> WhiteningModel:
    """Fit a whitening model on the `codes` produced by `quantise`. Rows are not deduplicated.

    Components are unit eigenvectors of the population covariance, in descending order of eigenvalue.
    Each is signed so that its largest-magnitude entry is positive; tied eigenvalues get an arbitrary
    orthogonal basis of their eigenspace. Zero-variance directions cannot be whitened and are dropped,
    so an empty table, a single row or identical vectors yield no components. Only non-empty vectors of
    the most common length are used, with ties going to the shortest length.
    """
    if components < 1:
        raise ValueError("components must be at least 1")
    length_counts = (
        vectors.groupBy(size("codes").alias("length")).count().filter("length > 0")
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return WhiteningModel(0, (), np.zeros((0, 0)), np.zeros(0), 0.0)

    moments = _aggregate_cross_products(
        _filter_by_length(vectors, most_common.length).select("codes"),
        most_common.length,
    )
    n, sums = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)
    variances, axes = np.linalg.eigh((scatter / n**2).astype(np.float64))
    tolerance = variances[-1] * most_common.length * np.finfo(np.float64).eps
    selected = np.flatnonzero(variances > tolerance)[::-1][:components]
    axes = axes[:, selected] * np.sign(
        axes[np.abs(axes).argmax(axis=0)[selected], selected]
    )
    return WhiteningModel(
        n, tuple(sums), axes, variances[selected], np.trace(scatter) / n**2
    )


def identity_error(whitened: DataFrame) -> float | None:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity matrix.

    Returns None if there are no rows or no components.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack(
                [np.ones(len(batch)), _to_matrix(batch["whitened"])]
            )
            products = (values.T @ values).ravel()
            yield pa.record_batch(
                [np.arange(len(products)), products], ["cell", "product"]
            )

    partials = whitened.select("whitened").mapInArrow(
        compute_partial_moments, "cell long, product double"
    )
    totals = (
        partials.groupBy("cell")
        .agg(F.sum("product").alias("total"))
        .toArrow()
        .sort_by("cell")["total"]
        .to_numpy()
    )
    if len(totals) <= 1:
        return None
    means = totals.reshape(int(np.sqrt(len(totals))), -1) / totals[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def cross_products(codes: np.ndarray) -> np.ndarray:
    """Compute the exact Gram matrix of the columns as Python integers, using bitwise AND and popcount.

    A column of ones is prepended, so the first row holds the row count and the column sums.
    """
    minima = codes.min(axis=0)
    shifted = np.zeros((codes.shape[1] + 1, -(-len(codes) // 64) * 64), np.int64)
    shifted[0, : len(codes)], shifted[1:, : len(codes)] = 1, (codes - minima).T
    num_bits = int(shifted.max()).bit_length()
    planes = np.stack(
        [
            np.packbits(shifted >> bit & 1, axis=1).view(np.uint64)
            for bit in range(num_bits)
        ]
    )

    weights = np.array([2**power for power in range(2 * num_bits - 1)], object)
    products = np.zeros((len(shifted), len(shifted)), object)
    for column in range(len(shifted)):
        popcounts = np.zeros((len(weights), len(shifted) - column), np.int64)
        for bit, plane in enumerate(planes[:, column]):
            popcounts[bit : bit + num_bits] += np.bitwise_count(
                planes[:, column:] & plane
            ).sum(axis=2, dtype=np.int64)
        products[column, column:] = products[column:, column] = (
            weights @ popcounts.astype(object)
        )

    shift = np.append(0, minima).astype(object)
    return (
        products
        + np.outer(shift, products[0])
        + np.outer(products[0], shift)
        + len(codes) * np.outer(shift, shift)
    )


def _aggregate_cross_products(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Compute `cross_products` over all rows.

    Each task emits only the upper triangle, split into digits that Spark sums as decimals.
    """
    upper_triangle = np.triu_indices(dimensions + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(upper_triangle[0]), object)
        for batch in batches:
            for start in range(0, len(batch), _SLICE_ROWS):
                totals += cross_products(
                    _to_matrix(batch["codes"][start : start + _SLICE_ROWS])
                )[upper_triangle]
        signs = np.sign(totals)
        magnitudes = np.abs(totals)
        for shift in range(0, int(magnitudes.max()).bit_length(), _BITS):
            digits = (signs * (magnitudes >> shift & 2**_BITS - 1)).astype(np.int64)
            yield pa.record_batch(
                [np.arange(len(totals)), np.full(len(totals), shift), digits],
                column_names,
            )

    column_names = ["cell", "shift", "digit"]
    partials = vectors.mapInArrow(
        aggregate_partition, "cell long, shift long, digit long"
    )
    digit_sums = partials.groupBy("cell", "shift").agg(
        F.sum(col("digit").cast("decimal(28)"))
    )
    totals = np.zeros(len(upper_triangle[0]), object)
    for cell, shift, digit_sum in zip(
        *(column.to_pylist() for column in digit_sums.toArrow().columns)
    ):
        totals[cell] += int(digit_sum) << shift
    moments = np.zeros((dimensions + 1, dimensions + 1), object)
    moments[upper_triangle] = moments[upper_triangle[::-1]] = totals
    return moments


def _filter_by_length(vectors: DataFrame, length: int) -> DataFrame:
    return vectors.filter((size("codes") == length) & lit(length > 0))


def _to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    values = lists.flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def _long_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<long>")
