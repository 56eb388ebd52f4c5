"""Anomaly scoring of orders against per-cafe baselines.

Each of four features gets a surprise score: the log-likelihood ratio of the cafe's most likely value
to the order's value. All four are measured in nats and are summed to give the anomaly score, where 0
is a completely typical order.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    ln,
    log1p,
    lower,
    signum,
    struct,
    try_divide,
)

from tillhouse.functions.text import strip
from tillhouse.functions.times import utc_hour
from tillhouse.operators.history import distinct_orders, aggregate_lines_by_order
from tillhouse.operators.joins import SaltedJoinPartitioner, join_dimension
from tillhouse.sources.tables import read_table
from tillhouse.workspace import materialise

# Log amounts and log units are modelled with Student's t, whose heavy tails allow for catering orders.
DEGREES_OF_FREEDOM = 4

# Smooths the log-scale variance, so tiny deviations are not flagged at cafes with few or identical orders.
MIN_SCALE = 0.2

NUMERIC_FEATURES = ("amount", "basket")
CATEGORICAL_FEATURES = ("hour", "payment")


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value))


def _build_order_features(orders: DataFrame, items: DataFrame) -> DataFrame:
    units = aggregate_lines_by_order(
        items, ["quantity"], F.sum("quantity").alias("units")
    )
    headers = distinct_orders(
        orders, "establishment_id", "order_time", "payment_method", "total_amount"
    )
    # A struct join key still matches when one of its fields is null.
    join_key = struct(
        "establishment_id",
        utc_hour(col("order_time")).alias("hour"),
        lower(strip(col("payment_method"))).alias("payment"),
    )
    return headers.join(units, "order_id", "left").select(
        "order_id",
        join_key.alias("cell"),
        _signed_log(col("total_amount")).alias("amount"),
        _signed_log(coalesce("units", lit(0))).alias("basket"),
    )


def _compute_cafe_baselines(
    features: DataFrame, num_partitions: int | None
) -> DataFrame:
    """Return the cafe's baseline statistics for each observed (cafe, hour, payment method) `cell`."""
    moments = [
        aggregate.alias(f"{name}_{power}")
        for name in NUMERIC_FEATURES
        for power, aggregate in enumerate(
            [F.count(name), F.sum(name), F.sum(col(name) ** 2)]
        )
    ]
    cell_stats = (
        features.groupBy("cell")
        .agg(F.count("*").alias("orders"), *moments)
        .select("*", "cell.*")
    )
    if num_partitions:
        cell_stats = cell_stats.repartition(num_partitions, "establishment_id")

    cafe_window = Window.partitionBy("establishment_id")
    numeric_stats = {}
    for name in NUMERIC_FEATURES:
        count, total, sum_squares = (
            F.sum(f"{name}_{power}").over(cafe_window) for power in range(3)
        )
        mean = try_divide(total, count)
        numeric_stats[f"{name}_mean"] = mean
        numeric_stats[f"{name}_variance"] = (
            try_divide(sum_squares, count) - mean**2 + MIN_SCALE**2
        )
    category_windows = {
        name: Window.partitionBy("establishment_id", name)
        for name in CATEGORICAL_FEATURES
    }
    category_counts = {
        f"{name}_orders": F.sum("orders").over(category_windows[name])
        for name in CATEGORICAL_FEATURES
    }
    cell_stats = cell_stats.withColumns(numeric_stats | category_counts)
    category_scores = [
        ln(F.max(f"{name}_orders").over(cafe_window) / col(f"{name}_orders")).alias(
            f"{name}_surprise"
        )
        for name in CATEGORICAL_FEATURES
    ]
    return cell_stats.select("cell", *numeric_stats, *category_scores)


def score_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order's four surprise scores, their sum as `score` and the top feature as `main_reason`.

    A null hour or payment method is treated as its own category. A null amount contributes 0.
    """
    materialised_features = materialise(_build_order_features(orders, items), "aspects")
    # Repartition before aggregating the baselines too, or a single scan task would hold millions of groups.
    partitioner = SaltedJoinPartitioner(materialised_features, "cell")
    features = partitioner.deal(materialised_features, "order_id")
    baselines = partitioner.repeat(_compute_cafe_baselines(features, partitioner.tasks))

    def score_numeric_feature(name: str) -> Column:
        z_squared = (col(name) - col(f"{name}_mean")) ** 2 / col(f"{name}_variance")
        log_likelihood_ratio = (
            (DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_squared / DEGREES_OF_FREEDOM)
        )
        return coalesce(log_likelihood_ratio, lit(0.0))

    feature_scores = {
        name: F.round(score_numeric_feature(name), 6) for name in NUMERIC_FEATURES
    }
    feature_scores |= {
        name: F.round(f"{name}_surprise", 6) for name in CATEGORICAL_FEATURES
    }
    scored = join_dimension(
        features, baselines, ["cell", *partitioner.columns], "inner"
    ).select(
        "order_id",
        "cell.establishment_id",
        *[value.alias(f"{name}_surprise") for name, value in feature_scores.items()],
    )
    named_scores = [
        struct(col(f"{n}_surprise").alias("size"), lit(n).alias("reason"))
        for n in feature_scores
    ]
    return scored.select(
        "*",
        sum(col(f"{name}_surprise") for name in feature_scores).alias("score"),
        greatest(*named_scores)["reason"].alias("main_reason"),
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each order by how anomalous its amount, basket size, hour and payment method are for its cafe."""
    return score_orders(
        read_table(spark, data_dir, "sales_orders"),
        read_table(spark, data_dir, "sales_orders_items"),
    )
