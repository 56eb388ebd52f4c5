"""Product recommendations for each café, based on what sells at cafés with similar sales.

Weighted MinHash avoids pairwise comparisons. For each hash function, a café samples one product with
probability proportional to its sales, and cafés that sample the same product form a peer group. All
cafés share the hash functions, so their collision probability approximates their sales overlap
(Moulton and Jiang, "Maximally Consistent Sampling", 2018). Each group then votes for its best sellers.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    ln,
    log2,
    min_by,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tillhouse.operators.joins import join_dimension, force_sort_merge_join
from tillhouse.operators.products import cafe_menus, menu_products, units_bought
from tillhouse.operators.running import running
from tillhouse.sources.tables import read_table
from tillhouse.workspace import materialise

NUM_RECOMMENDATIONS = 5
NUM_HASHES = 16

# Smoothing term added to a group's size to down-weight votes from groups of one or two cafés.
SMALL_GROUP_PENALTY = 5

# The group containing all cafés; also the cold-start fallback for those with no sales yet.
CHAIN_GROUP_ID = 0

# Multiplier for a café's search depth when its recommendations are not yet final.
DEPTH_GROWTH_FACTOR = 4

_CAFE_KEY = "establishment_id"
_VOTE_TYPE = "decimal(13,12)"


def _shuffle_lookup(
    facts: DataFrame, dimension: DataFrame, keys: str | list[str]
) -> DataFrame:
    """Inner join without broadcasting: these tables grow with the chain, are highly compressible and are joined often."""
    return join_dimension(facts, force_sort_merge_join(dimension), keys, "inner")


def _peer_groups(shares: DataFrame, cafes: DataFrame) -> DataFrame:
    uniform = (shiftrightunsigned(xxhash64("product", "lottery"), 11) + 0.5) / 2.0**53
    minhash = min_by(xxhash64("lottery", "product"), -ln(uniform) / col("share"))
    peers = (
        shares.withColumn("lottery", explode(sequence(lit(1), lit(NUM_HASHES))))
        .groupBy(_CAFE_KEY, "lottery")
        .agg(minhash.alias("group"))
    )
    return peers.select(_CAFE_KEY, "group").unionByName(
        cafes.withColumn("group", lit(CHAIN_GROUP_ID))
    )


def _page_number(rank: Column) -> Column:
    """Map a rank to its page. Page sizes double, so any search depth needs only a few page requests."""
    return floor(log2(rank + 1))


def recommend(
    sales: DataFrame,
    listings: DataFrame,
    num_recommendations: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top products each café does not list, ranked by `position` with ties broken by name.

    `sales` holds positive `units` per `establishment_id` and `product`; `listings` holds those two
    key columns. `score` is the product's mean vote across all of the café's groups, and estimates
    the product's share of units sold at its peers.

    The top of each group's ranking is used only for candidate generation. A café's search depth grows
    until its last recommendation beats the upper bound for unseen products (Fagin's threshold algorithm).
    """
    sales = materialise(sales, "sales")
    listings = materialise(listings, "menus")
    totals = sales.groupBy(_CAFE_KEY).agg(F.sum("units").alias("total"))
    shares = _shuffle_lookup(sales, totals, _CAFE_KEY).withColumn(
        "share", col("units") / col("total")
    )
    cafes = (
        listings.select(_CAFE_KEY, lit(1).alias("listed"))
        .unionByName(totals.select(_CAFE_KEY, lit(0).alias("listed")))
        .groupBy(_CAFE_KEY)
        .agg((F.sum("listed") + num_recommendations).alias("depth"))
    )
    members = materialise(
        _peer_groups(shares, cafes.select(_CAFE_KEY)).join(
            force_sort_merge_join(cafes), _CAFE_KEY
        ),
        "peers",
    )
    rankings = materialise(_rank_group_products(shares, members), "charts")

    results = []
    while not results or not members.isEmpty():
        top_candidates = materialise(
            _select_top_candidates(members, rankings, listings, num_recommendations),
            "suggestions",
        )
        results.append(top_candidates.filter("settled"))
        pending_members = members.join(
            force_sort_merge_join(top_candidates.filter("not settled")),
            _CAFE_KEY,
            "left_semi",
        )
        members = materialise(
            pending_members.withColumn("depth", col("depth") * DEPTH_GROWTH_FACTOR),
            "peers",
        )
    score = (col("votes") / (NUM_HASHES + 1)).cast("double").alias("score")
    return reduce(DataFrame.union, results).select(
        _CAFE_KEY, "position", "product", score
    )


def _rank_group_products(shares: DataFrame, members: DataFrame) -> DataFrame:
    """Rank each group's products by descending `vote`, starting from 0."""
    # Sum shares as decimals so that equal votes compare equal and ties are broken by name.
    share_sum = F.sum(col("share").cast(_VOTE_TYPE)).alias("sum")
    weights = (
        shares.join(force_sort_merge_join(members), _CAFE_KEY)
        .groupBy("group", "product")
        .agg(share_sum)
    )
    group_sizes = members.groupBy("group").agg(
        (count("*") + SMALL_GROUP_PENALTY).alias("voters")
    )
    votes = _shuffle_lookup(weights, group_sizes, "group").select(
        "group",
        "product",
        (col("sum") / col("voters")).cast(_VOTE_TYPE).alias("vote"),
        lit(1).alias("rank"),
    )
    ranked = running(votes, [desc("vote"), "product"], by=["group"], sums=["rank"])
    return ranked.select("group", col("rank_before").alias("rank"), "product", "vote")


def _select_top_candidates(
    members: DataFrame,
    rankings: DataFrame,
    listings: DataFrame,
    num_recommendations: int,
) -> DataFrame:
    """Return each café's top candidates within its search `depth`, flagged as `settled` if final.

    A ranking that extends past `depth` supplies more products than the café lists and needs combined,
    so a café with too few candidates has exhausted all of its rankings.
    """
    rank, depth = col("rank"), col("depth")
    page_requests = members.withColumn(
        "page", explode(sequence(lit(0).cast("long"), _page_number(depth)))
    )
    top_ranked = _shuffle_lookup(
        page_requests,
        rankings.withColumn("page", _page_number(rank)),
        ["group", "page"],
    ).filter(rank <= depth)
    upper_bounds = (
        top_ranked.filter(rank == depth)
        .groupBy(_CAFE_KEY)
        .agg(F.sum("vote").alias("bound"))
    )
    retrieved_products = top_ranked.select(_CAFE_KEY, "product").distinct()
    candidates = retrieved_products.join(
        force_sort_merge_join(listings), [_CAFE_KEY, "product"], "left_anti"
    )
    scores = (
        _shuffle_lookup(
            _shuffle_lookup(candidates, members, _CAFE_KEY),
            rankings,
            ["group", "product"],
        )
        .groupBy(_CAFE_KEY, "product")
        .agg(F.sum("vote").alias("votes"))
    )
    position = row_number().over(
        Window.partitionBy(_CAFE_KEY).orderBy(desc("votes"), "product")
    )
    top_candidates = scores.withColumn("position", position).filter(
        col("position") <= num_recommendations
    )
    top_candidates = top_candidates.join(
        force_sort_merge_join(upper_bounds), _CAFE_KEY, "left"
    )
    is_final = col("bound").isNull() | (
        F.min("votes").over(Window.partitionBy(_CAFE_KEY)) > col("bound")
    )
    return top_candidates.withColumn("settled", is_final)


def product_sales(items: DataFrame, orders: DataFrame, menu: DataFrame) -> DataFrame:
    """Return the total `units` sold per `establishment_id` and `product`."""
    products = menu_products(menu).select("menu_item_id", "product")
    return (
        _shuffle_lookup(units_bought(items, orders), products, "menu_item_id")
        .groupBy(_CAFE_KEY, "product")
        .agg(F.sum("units").alias("units"))
    )


def menu_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five products per café that it does not list and that sell at its peers."""
    menu = read_table(spark, data_dir, "menu_items")
    sales = product_sales(
        read_table(spark, data_dir, "sales_orders_items"),
        read_table(spark, data_dir, "sales_orders"),
        menu,
    )
    return recommend(sales, cafe_menus(menu))
