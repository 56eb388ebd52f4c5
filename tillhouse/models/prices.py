"""Least-squares models of menu prices: a price index per café and price elasticity of demand."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    explode,
    floor,
    lit,
    ln,
    lower,
    pmod,
    sequence,
    try_divide,
    var_pop,
    when,
    xxhash64,
)

from tillhouse.functions.text import strip
from tillhouse.operators.components import connected_components_by_key
from tillhouse.operators.history import lines_with_orders, timestamped_orders
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.listings import with_recent_listings
from tillhouse.operators.products import cafe_prices
from tillhouse.sources.tables import read_table
from tillhouse.tasks import run_concurrently
from tillhouse.workspace import cached, materialise, release

# Convergence threshold for the root mean square of the per-café mean residuals in log price.
TOLERANCE = 1e-10
MAX_ITERATIONS = 10_000
OFFERS_PER_PART = 1_000_000

SALES_WINDOW_DAYS = 28

_CAFE_KEY = "establishment_id"


def _sum_product_residuals(offers: DataFrame) -> DataFrame:
    """Return each café's `products` count and `excess`, the sum of `value` minus the product mean."""
    product_means = offers.groupBy("product").agg(avg("value").alias("mean"))
    return (
        join_dimension(offers, product_means, "product", "inner")
        .groupBy(_CAFE_KEY)
        .agg(
            F.count("*").alias("products"),
            F.sum(col("value") - col("mean")).alias("excess"),
        )
    )


def _estimate_cafe_effects(offers: DataFrame) -> DataFrame:
    """Solve `value` = café `effect` + product effect, up to a constant per connected component.

    Demeaning by product leaves one linear equation per café. The system is solved by preconditioned
    conjugate gradients, using the Chronopoulos and Gear (1989) variant that needs one pass per
    iteration. All vectors are columns of a state table with one row per café. Only scalar
    aggregates are sent to the driver, and each iteration's table replaces the previous one.
    """
    initial_vectors = dict.fromkeys(["effect", "direction", "response"], lit(0.0))
    state = _sum_product_residuals(offers).withColumnRenamed("excess", "residual")
    state = materialise(state.withColumns(initial_vectors), "effects")
    by_cafe = _partition_offers(offers, _CAFE_KEY, "product")
    by_product = _partition_offers(offers, "product", _CAFE_KEY)
    with cached(by_cafe), cached(by_product):
        return _solve(state, by_cafe, by_product)


def _partition_offers(offers: DataFrame, key: str, other_key: str) -> DataFrame:
    """Repartition and sort the offers once for all joins on `key`, salting keys with many offers."""
    bucket_counts = offers.groupBy(key).agg(_parts(F.count("*")).alias("parts"))
    salted = join_dimension(offers, bucket_counts, key, "inner").select(
        key, other_key, pmod(xxhash64(other_key), "parts").alias("part")
    )
    return salted.repartition(key, "part").sortWithinPartitions(key, "part")


def _parts(offer_count: Column) -> Column:
    return floor(offer_count / OFFERS_PER_PART) + 1


def _propagate_values(
    offers: DataFrame, values: DataFrame, key: str, other_key: str
) -> DataFrame:
    """Join `values` on `key` without reshuffling the offers, then count offers and sum `value` per `other_key`."""
    replicated = values.select(
        key, "value", explode(sequence(lit(0), _parts(col("offers")) - 1)).alias("part")
    )
    joined = offers.join(replicated, [key, "part"])
    return joined.groupBy(other_key).agg(
        F.count("*").alias("offers"), F.sum("value").alias("sum")
    )


def _solve(state: DataFrame, by_cafe: DataFrame, by_product: DataFrame) -> DataFrame:
    last_materialised = state
    preconditioned_residual = col("residual") / col("products")
    step_size = error = None
    for _ in range(MAX_ITERATIONS):
        cafe_values = state.select(
            _CAFE_KEY,
            col("products").alias("offers"),
            preconditioned_residual.alias("value"),
        )
        product_means = _propagate_values(
            by_cafe, cafe_values, _CAFE_KEY, "product"
        ).withColumn("value", col("sum") / col("offers"))
        evaluated = state.join(
            _propagate_values(by_product, product_means, "product", _CAFE_KEY),
            _CAFE_KEY,
        )
        evaluated = evaluated.withColumn("excess", col("residual") - col("sum"))
        metrics = Observation()
        evaluated = evaluated.observe(
            metrics,
            F.sum(preconditioned_residual * col("residual")).alias("error"),
            F.sum(preconditioned_residual * col("excess")).alias("curvature"),
            F.sum("products").alias("offers"),
        )
        evaluated = materialise(evaluated, "effects")
        release(last_materialised)
        last_materialised = evaluated
        previous_error = error
        error = metrics.get["error"]
        if not error or error <= TOLERANCE**2 * metrics.get["offers"]:
            return evaluated.select(_CAFE_KEY, "products", "effect")

        beta = error / previous_error if step_size else 0.0
        step_size = error / (
            metrics.get["curvature"] - (beta * error / step_size if step_size else 0.0)
        )
        direction = preconditioned_residual + beta * col("direction")
        response = col("excess") + beta * col("response")
        state = evaluated.select(
            _CAFE_KEY,
            "products",
            (col("residual") - step_size * response).alias("residual"),
            (col("effect") + step_size * direction).alias("effect"),
            direction.alias("direction"),
            response.alias("response"),
        )
    raise RuntimeError(
        f"the café effects did not converge in {MAX_ITERATIONS} iterations"
    )


def cafe_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each café's price index, controlling for its product mix.

    Only products listed by two or more cafés are included. Indices are comparable within a connected
    component of cafés linked by shared products, and have a geometric mean of 100 in each component.
    """
    prices = cafe_prices(read_table(spark, data_dir, "menu_items"))
    shared_products = prices.groupBy("product").count().filter(col("count") > 1)
    offers = join_dimension(prices, shared_products, "product", "left_semi")
    offers = materialise(
        offers.select(_CAFE_KEY, "product", ln("price").alias("value")), "offers"
    )
    results = run_concurrently(
        spark,
        {
            "effects": lambda: _estimate_cafe_effects(offers),
            "groups": lambda: connected_components_by_key(offers, _CAFE_KEY, "product"),
        },
    )
    cafes = (
        results["effects"]
        .join(results["groups"], _CAFE_KEY, "left")
        .withColumn("group_id", coalesce("group_id", _CAFE_KEY))
    )
    group_means = cafes.groupBy("group_id").agg(avg("effect").alias("level"))
    return join_dimension(cafes, group_means, "group_id", "inner").select(
        _CAFE_KEY,
        "products",
        (100 * exp(col("effect") - col("level"))).alias("price_index"),
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price elasticity per category: the percent change in units for a 1% change in price.

    An observation is an item's price in a menu snapshot, with the units sold in the next four weeks.
    The result is the slope of log units on log price with item fixed effects, so only within-item
    price changes contribute. It is null if no item's price ever changed.
    """
    purchased_lines = read_table(spark, data_dir, "sales_orders_items").filter(
        col("quantity") > 0
    )
    orders = timestamped_orders(read_table(spark, data_dir, "sales_orders"))
    sales = lines_with_orders(purchased_lines, orders, "menu_item_id", "quantity")
    observations = (
        with_recent_listings(
            sales,
            read_table(spark, data_dir, "menu_exports"),
            SALES_WINDOW_DAYS,
            purchased_lines,
        )
        .filter(col("menu_price") > 0)
        .groupBy("menu_item_id", "exported_at", "menu_price")
        .agg(F.sum("quantity").alias("units"))
    )

    log_price = ln("menu_price")
    log_units = ln("units")
    count = F.count("*")
    has_price_change = F.min("menu_price") < F.max("menu_price")
    item_stats = observations.groupBy("menu_item_id").agg(
        count.alias("observations"),
        when(has_price_change, covar_pop(log_price, log_units) * count).alias(
            "covariation"
        ),
        when(has_price_change, var_pop(log_price) * count).alias("variation"),
    )
    categories = read_table(spark, data_dir, "menu_items").select(
        col("id").alias("menu_item_id"), lower(strip(col("category"))).alias("category")
    )
    return (
        item_stats.join(categories.dropna(), "menu_item_id")
        .groupBy("category")
        .agg(
            F.sum("observations").alias("observations"),
            count.alias("menu_items"),
            try_divide(F.sum("covariation"), F.sum("variation")).alias("elasticity"),
        )
    )
