"""K-means segmentation of cafés by the distribution of their orders over the day.

A single k-means run can converge to a poor local optimum. Multiple restarts are therefore run on a
histogram of the profiles, whose size is bounded regardless of the number of cafés, and the best
result is then refined on the full dataset.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    floor,
    inline,
    lit,
    struct,
)

from tillhouse.functions.rules import DAY_PERIODS, OUT_OF_HOURS, day_period
from tillhouse.functions.times import utc_hour
from tillhouse.operators.history import cafe_orders
from tillhouse.sources.tables import read_table
from tillhouse.workspace import materialise

NUM_SEGMENTS = 4
MIN_ORDERS = 30

SHARE_COLUMNS = ("morning", "lunch", "afternoon", "evening", "night")
PERIODS = (*(label for label, _, _ in DAY_PERIODS), OUT_OF_HOURS)

# Shares sum to 1, so 40 bins per share give at most C(44, 4) = 135,751 histogram cells.
HISTOGRAM_BINS = 40
NUM_RESTARTS = 50
MAX_ITERATIONS = 100
CONVERGENCE_TOLERANCE = 1e-7

# After PATIENCE passes without convergence, stop early once MIN_STABLE_SHARE of assignments are unchanged.
PATIENCE = 20
MIN_STABLE_SHARE = 0.99
MAX_PASSES = 1000


def build_trade_profiles(orders: DataFrame, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Return the order count and share per day period for each café with at least `min_orders` orders."""
    period = day_period(utc_hour(col("order_time")))
    count = F.count("*")
    shares = [
        (count_if(period == label) / count).alias(name)
        for name, label in zip(SHARE_COLUMNS, PERIODS)
    ]
    return (
        cafe_orders(orders)
        .groupBy("establishment_id")
        .agg(count.alias("orders"), *shares)
        .filter(col("orders") >= min_orders)
    )


def _mean_profile() -> Column:
    # Round so that the result does not depend on floating-point summation order across tasks.
    return array(*[F.round(avg(name), 12) for name in SHARE_COLUMNS]).alias("mean")


def _run_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once on the histogram and return the cost and centroids."""
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    centroids, sampling_weights = points[:0], weights
    while len(centroids) < k and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(MAX_ITERATIONS):
        membership = (
            np.eye(len(centroids))[squared_distances(centroids).argmin(axis=1)]
            * weights[:, None]
        )
        membership = membership[:, membership.any(axis=0)]
        centroids, previous_centroids = (
            membership.T @ points / membership.sum(axis=0)[:, None],
            centroids,
        )
        if np.array_equal(centroids, previous_centroids):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids


def _starting_centres(profiles: DataFrame, k: int) -> list[list[float]]:
    bin_indices = [floor(col(name) * HISTOGRAM_BINS) for name in SHARE_COLUMNS[:-1]]
    histogram = profiles.groupBy(*bin_indices).agg(
        _mean_profile(), F.count("*").alias("cafes")
    )
    rows = sorted(histogram.select("mean", "cafes").collect())
    if not rows:
        return [[0.0] * len(SHARE_COLUMNS)]
    points, weights = (np.array(column, dtype=float) for column in zip(*rows))
    trials = (_run_kmeans(points, weights, k, seed) for seed in range(NUM_RESTARTS))
    return sorted(min(trials, key=lambda trial: trial[0])[1].tolist(), reverse=True)


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: list[list[float]]
) -> DataFrame:
    candidates = [
        struct(
            sum(
                (col(name) - coordinate) ** 2
                for name, coordinate in zip(SHARE_COLUMNS, centroid)
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids)
    ]
    return profiles.select("*", inline(array(array_min(array(*candidates)))))


def segment_profiles(profiles: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Add a zero-based `segment` column, using `k` segments unless there are fewer distinct profiles.

    Raises RuntimeError unless at least `MIN_STABLE_SHARE` of cafés end up nearest their own segment's mean.
    """
    profiles = materialise(profiles, "profiles")
    centroids = _starting_centres(profiles, k)
    farthest = F.max(struct("distance", array(*SHARE_COLUMNS).alias("profile"))).alias(
        "farthest"
    )
    for iteration in range(MAX_PASSES):
        assigned = _assign_nearest_centroid(profiles, centroids)
        segments = sorted(
            assigned.groupBy("segment").agg(_mean_profile(), farthest).collect()
        )
        means = [segment.mean for segment in segments]
        max_distance, outlier = max(
            (segment.farthest for segment in segments), default=(0, None)
        )
        if len(means) < k and max_distance > CONVERGENCE_TOLERANCE**2:
            means.append(outlier)
        elif not means or (
            len(means) == len(centroids)
            and np.allclose(means, centroids, 0, CONVERGENCE_TOLERANCE)
        ):
            return assigned.drop("distance")
        elif (
            iteration >= PATIENCE
            and len(means) == len(centroids)
            and _unchanged_assignment_share(assigned, means) >= MIN_STABLE_SHARE
        ):
            return assigned.drop("distance")
        centroids = means
    raise RuntimeError(f"the segments did not settle in {MAX_PASSES} passes")


def _unchanged_assignment_share(
    assigned: DataFrame, centroids: list[list[float]]
) -> float:
    reassigned = _assign_nearest_centroid(
        assigned.select(*SHARE_COLUMNS, col("segment").alias("before")), centroids
    )
    return reassigned.agg(avg((col("segment") == col("before")).cast("int"))).first()[0]


def cafe_trade_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each café's trading profile and assign it to one of four segments."""
    return segment_profiles(
        build_trade_profiles(read_table(spark, data_dir, "sales_orders"))
    )
