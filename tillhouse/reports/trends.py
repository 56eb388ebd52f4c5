"""Revenue trend reports per cafe. Each window partition holds one row per day or month for a single cafe."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    first,
    lag,
    last,
    last_day,
    lead,
    lit,
    month,
    sequence,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
    year,
)

from tillhouse.functions.money import (
    CENTS_SCALE,
    exact,
    exact_sum,
    excess,
    sum_to_cents,
    round_to_cents,
)
from tillhouse.functions.times import month_label
from tillhouse.operators.dimensions import cafe_dimension
from tillhouse.operators.history import cafe_orders
from tillhouse.sources.tables import read_table

# The anomaly baseline covers up to 28 preceding trading days and requires at least 14.
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 14
ANOMALY_Z_SCORE = 3


def _revenue_by_cafe(spark: SparkSession, data_dir: str, period: Column) -> DataFrame:
    orders_df = cafe_orders(read_table(spark, data_dir, "sales_orders"), "total_amount")
    return orders_df.groupBy("establishment_id", period).agg(
        exact_sum(col("total_amount")).alias("takings")
    )


def same_store_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue year over year, including only cafes that traded in both months."""
    monthly_df = _revenue_by_cafe(
        spark, data_dir, trunc("order_date", "month").alias("month")
    )
    prior_year_window = (
        Window.partitionBy("establishment_id")
        .orderBy(year("month") * 12 + month("month"))
        .rangeBetween(-12, -12)
    )
    comparable_df = monthly_df.withColumn(
        "prior", first("takings").over(prior_year_window)
    ).dropna(subset=["prior"])
    cafe_types_df = cafe_dimension(
        read_table(spark, data_dir, "cafes"), "establishment_type"
    )
    revenue = sum_to_cents(col("takings"))
    prior_revenue = sum_to_cents(col("prior"))
    return (
        comparable_df.join(cafe_types_df, "establishment_id")
        .groupBy(month_label(col("month")).alias("order_month"), "establishment_type")
        .agg(
            count("*").alias("cafes"),
            revenue.alias("revenue"),
            prior_revenue.alias("prior_revenue"),
            when(prior_revenue > 0, revenue / prior_revenue).alias("revenue_ratio"),
        )
    )


def rolling_cafe_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue and rolling totals for every date from a cafe's first order to its last."""
    date_window = Window.partitionBy("establishment_id").orderBy("order_date")
    cumulative_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    # Fill date gaps by expanding each trading day to cover the days without orders that follow it.
    last_covered = coalesce(lead("order_date").over(date_window) - 1, "order_date")
    components = {
        "fitting": exact(col("revenue"), CENTS_SCALE),
        "huge": excess(col("revenue")),
    }
    running_sums = [
        F.sum(component).over(cumulative_window).alias(name)
        for name, component in components.items()
    ]
    daily_df = (
        _revenue_by_cafe(spark, data_dir, col("order_date"))
        .withColumn("last_covered", last_covered)
        .withColumn(
            "offset", explode(sequence(lit(0), datediff("last_covered", "order_date")))
        )
        .select(
            "establishment_id",
            date_add("order_date", "offset").alias("order_date"),
            when(col("offset") == 0, round_to_cents(col("takings")))
            .otherwise(0)
            .alias("revenue"),
        )
        .withColumn("cumulative", struct(*running_sums))
    )

    cumulative = col("cumulative")
    month_end_total = when(col("order_date") == last_day("order_date"), cumulative)
    prior_month_end_total = last(month_end_total, ignorenulls=True).over(
        date_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def revenue_since(start_total: Column) -> Column:
        exact_part, overflow_part = (
            cumulative[name] - coalesce(start_total[name], lit(0))
            for name in components
        )
        return exact_part.cast("double") + overflow_part

    return daily_df.select(
        "establishment_id",
        "order_date",
        "revenue",
        revenue_since(lag(cumulative, 7).over(date_window)).alias("revenue_7d"),
        revenue_since(lag(cumulative, 28).over(date_window)).alias("revenue_28d"),
        revenue_since(prior_month_end_total).alias("month_to_date"),
    )


def daily_revenue_anomalies(
    spark: SparkSession, data_dir: str, z_threshold: float = ANOMALY_Z_SCORE
) -> DataFrame:
    """Return the days when a cafe's revenue is more than `z_threshold` standard deviations from its baseline."""
    daily_df = _revenue_by_cafe(spark, data_dir, col("order_date")).select(
        "establishment_id",
        "order_date",
        round_to_cents(col("takings")).alias("revenue"),
    )
    baseline_window = (
        Window.partitionBy("establishment_id")
        .orderBy("order_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    # A constant baseline has a standard deviation of exactly 0, which makes the z-score null.
    z_score = try_divide(col("revenue") - col("baseline_mean"), "baseline_stddev")
    return (
        daily_df.withColumns(
            {
                "baseline_days": count("*").over(baseline_window),
                "baseline_mean": avg("revenue").over(baseline_window),
                "baseline_stddev": stddev_samp("revenue").over(baseline_window),
            }
        )
        .withColumn("z_score", z_score)
        .filter(
            (col("baseline_days") >= MIN_BASELINE_DAYS)
            & (F.abs("z_score") > z_threshold)
        )
        .drop("baseline_days")
    )
