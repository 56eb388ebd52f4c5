"""Daily order forecasting per cafe.

A forecast is the product of four factors: the cafe's level, the probability that it is still open,
day-of-week seasonality, and a chain-wide trend adjustment (`pace`). A single cafe has too few orders
to reveal a recent change, so its level uses a long history and the trend adjustment corrects for the
lag. All four factors are aggregates, so fitting a model per cafe takes a single `groupBy`.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
)

from tillhouse.operators.history import cafe_orders
from tillhouse.sources.tables import read_table
from tillhouse.workspace import materialise

CUTOFF_DATE = datetime.date(2024, 6, 17)
HORIZON_DAYS = 14
DAYS_PER_WEEK = 7

# Half-life of the exponentially weighted average that estimates the level.
HALF_LIFE_DAYS = 28

# The trend adjustment is the ratio of actual to expected orders in this window, smoothed towards 1 by the prior.
LEVEL_WINDOW_DAYS = 2 * DAYS_PER_WEEK
LEVEL_PRIOR_ORDERS = 50

# Weight, in orders, of the prior that shrinks a cafe's day-of-week seasonality towards the chain's.
SEASONALITY_PRIOR_ORDERS = 200

# The daily probability that a cafe closes permanently, and the grace period for days without orders.
DAILY_CLOSURE_PROBABILITY = 0.001
REST_DAYS = 2


def _summarise_cafe_history(daily_orders: DataFrame) -> DataFrame:
    """Aggregate to one row per cafe with an order before the cutoff. `day` is relative to the cutoff."""
    day, orders = col("day"), col("orders")
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)

    def sum_history(weight: Column) -> Column:
        return F.sum(when(day < 0, orders * weight))

    cafes = daily_orders.groupBy("establishment_id").agg(
        sum_history(lit(1)).alias("orders"),
        sum_history(F.pow(decay, -day - 1)).alias("weighted"),
        sum_history((day >= -LEVEL_WINDOW_DAYS).cast("int")).alias("latest"),
        array(
            *[
                sum_history((pmod(day, DAYS_PER_WEEK) == n).cast("int"))
                for n in range(DAYS_PER_WEEK)
            ]
        ).alias("week"),
        (-F.min(day)).alias("age"),
        (-F.max(when(day < 0, day)) - 1).alias("silence"),
        # Only used to report actuals and the baseline, never for fitting.
        map_from_entries(
            collect_list(when(day >= -DAYS_PER_WEEK, struct(day, orders)))
        ).alias("seen"),
    )

    # Average over all days since the first order, including days without orders, and over at least a week.
    age = greatest("age", lit(DAYS_PER_WEEK))
    inactive_days = col("silence")
    level = col("weighted") * (1 - decay) / (1 - F.pow(decay, age))
    daily_rate = col("orders") / greatest(
        col("age") - inactive_days, lit(DAYS_PER_WEEK)
    )
    p_inactive_if_open = exp(-daily_rate * greatest(inactive_days - REST_DAYS, lit(0)))
    p_open = p_inactive_if_open / (
        p_inactive_if_open + DAILY_CLOSURE_PROBABILITY * inactive_days
    )
    return cafes.filter(col("age") > 0).withColumns({"level": level, "open": p_open})


def _chain_factors(cafes: DataFrame) -> Column:
    """Return a scalar subquery with the chain's trend adjustment (`pace`) and order `shares` by weekday."""
    actual = F.sum(col("open") * col("latest"))
    expected = F.sum(col("open") * col("level") * least("age", lit(LEVEL_WINDOW_DAYS)))
    trend = (actual + LEVEL_PRIOR_ORDERS) / (expected + LEVEL_PRIOR_ORDERS)
    weekday_shares = array(
        *[F.sum(col("week")[n]) / F.sum("orders") for n in range(DAYS_PER_WEEK)]
    )
    return cafes.select(
        struct(trend.alias("pace"), weekday_shares.alias("shares"))
    ).scalar()


def forecast_orders(
    orders: DataFrame,
    cutoff_date: datetime.date = CUTOFF_DATE,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Forecast orders per cafe and day starting at `cutoff_date`, fitting only on earlier orders.

    The result also includes the actual orders and a seasonal naive baseline: the orders on the same
    weekday in the week before the cutoff.
    """
    day = col("day")
    daily_orders = (
        cafe_orders(orders)
        .groupBy(
            "establishment_id", datediff("order_date", lit(cutoff_date)).alias("day")
        )
        .agg(count("*").alias("orders"))
    )
    cafes = materialise(
        _summarise_cafe_history(daily_orders.filter(day < horizon_days)), "forecast"
    )

    weekday = day % DAYS_PER_WEEK
    chain = col("chain")
    weekday_share = (
        col("week")[weekday] + SEASONALITY_PRIOR_ORDERS * chain["shares"][weekday]
    ) / (col("orders") + SEASONALITY_PRIOR_ORDERS)
    forecast = (
        col("level") * col("open") * DAYS_PER_WEEK * weekday_share * chain["pace"]
    )

    def get_order_count(day_offset: Column) -> Column:
        return coalesce(try_element_at("seen", day_offset), lit(0))

    return (
        cafes.withColumn("chain", _chain_factors(cafes))
        .withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .select(
            "establishment_id",
            date_add(lit(cutoff_date), day).alias("forecast_date"),
            F.round(forecast, 6).alias("forecast_orders"),
            get_order_count(day).alias("actual_orders"),
            get_order_count(weekday - DAYS_PER_WEEK).alias("baseline_orders"),
        )
    )


def daily_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a two-week daily order forecast per cafe, alongside the actuals."""
    return forecast_orders(read_table(spark, data_dir, "sales_orders"))
