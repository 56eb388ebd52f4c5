"""Detection of duplicate cafe listings and near-duplicate menus."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    trim,
    when,
    xxhash64,
)

from tillhouse.functions.text import normalize_name_key
from tillhouse.operators.components import connected_components_by_key
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.pairs import cross_join_by_group, pairs_within_group
from tillhouse.operators.products import cafe_menus, product_set_fingerprint
from tillhouse.operators.running import running
from tillhouse.sources.tables import read_table
from tillhouse.workspace import materialise

MIN_SIMILARITY = Fraction(4, 5)

# Two menus share an LSH bucket if all MinHash values in any one band match. The collision
# probability is 99.99% at a Jaccard similarity of 0.8, and 3 in 100,000 at 0.1.
LSH_BANDS = 30
HASHES_PER_BAND = 6


def duplicate_cafe_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings that are transitively linked by the same map URL or the same name and district."""
    cafes = read_table(spark, data_dir, "cafes").withColumnRenamed("id", "cafe_id")
    name = normalize_name_key(col("name"))
    district = normalize_name_key(col("location"))
    match_keys = array(
        when(trim("map_url") != "", array("map_url")),
        when(name.isNotNull() & district.isNotNull(), array(name, district)),
    )
    groups = connected_components_by_key(
        cafes.select("cafe_id", explode(match_keys).alias("key")), "cafe_id", "key"
    )
    duplicate_counts = groups.groupBy("group_id").count()
    assignments = cafes.join(groups, "cafe_id", "left").select(
        "cafe_id", coalesce("group_id", "cafe_id").alias("group_id")
    )
    return join_dimension(assignments, duplicate_counts, "group_id").select(
        "cafe_id", "group_id", (coalesce("count", lit(0)) + 1).alias("group_size")
    )


def _assign_menu_ids(cafe_products: DataFrame) -> DataFrame:
    """Return each cafe's menu `size` and `menu` id, the lowest `establishment_id` with the same products."""
    cafes = cafe_products.groupBy("establishment_id").agg(
        count("*").alias("size"), product_set_fingerprint().alias("fingerprint")
    )
    menu_ids = cafes.groupBy("fingerprint").agg(F.min("establishment_id").alias("menu"))
    return join_dimension(cafes, menu_ids, "fingerprint", "inner").drop("fingerprint")


def _meets_min_ratio(part: Column, total: Column, min_ratio: Fraction) -> Column:
    return part * min_ratio.denominator >= total * min_ratio.numerator


def _find_shared_lsh_buckets(products: DataFrame) -> DataFrame:
    """Return each `menu` with its MinHash LSH `bucket` per band, dropping singleton buckets."""
    minhashes = [
        F.min(xxhash64("product", "band", lit(n))) for n in range(HASHES_PER_BAND)
    ]
    buckets = (
        products.withColumn("band", explode(sequence(lit(1), lit(LSH_BANDS))))
        .groupBy("menu", "band")
        .agg(xxhash64("band", *minhashes).alias("bucket"))
        .drop("band")
    )
    shared_buckets = buckets.groupBy("bucket").count().filter(col("count") > 1)
    return join_dimension(buckets, shared_buckets, "bucket", "left_semi")


def _select_prefix_products(products: DataFrame) -> DataFrame:
    """Return each `menu` and its `size` with the products in its prefix, ranked from rarest to most common.

    The rarest product shared with a match must be in the prefix, or too few products would be `left`
    to reach the threshold. This is the prefix filter of Xiao et al., "Efficient Similarity Joins" (2008).
    """
    frequencies = products.groupBy("product").agg(count("*").alias("menus"))
    with_frequencies = join_dimension(
        products, frequencies, "product", "inner"
    ).withColumn("rank", lit(1))
    ranked = running(with_frequencies, ["menus", "product"], by=["menu"], sums=["rank"])
    size = col("rank_total")
    remaining = col("rank_total") - col("rank_before")
    return ranked.filter(_meets_min_ratio(remaining, size, MIN_SIMILARITY)).select(
        "menu", "product", size.alias("size"), remaining.alias("left")
    )


def find_candidate_menu_pairs(products: DataFrame) -> DataFrame:
    """Generate candidate pairs of similar menus from (`menu`, `product`) rows.

    Candidates must share both an LSH bucket and a prefix product. LSH prunes dissimilar menus. The
    prefix filter prunes menus that only collide because they both carry the chain's core range.
    """
    index_entries = join_dimension(
        _select_prefix_products(products),
        _find_shared_lsh_buckets(products),
        "menu",
        "inner",
    ).select(xxhash64("bucket", "product").alias("key"), "menu", "size", "left")
    index_entries = materialise(index_entries, "buckets")

    # The smaller menu of a pair needs a higher overlap ratio, so a shorter prefix is enough.
    short_prefixes = index_entries.filter(
        _meets_min_ratio(col("left"), col("size"), 2 / (1 + 1 / MIN_SIMILARITY))
    )
    a, b = (struct("size", "menu").alias(side) for side in "ab")
    pairs = cross_join_by_group(
        short_prefixes.select("key", a), index_entries.select("key", b), ["key"]
    )
    size_a, size_b = col("a.size"), col("b.size")
    return (
        pairs.filter(
            (col("a") < col("b")) & _meets_min_ratio(size_a, size_b, MIN_SIMILARITY)
        )
        .select(col("a.menu"), col("b.menu"), size_a + size_b)
        .toDF("menu_a", "menu_b", "sizes")
        .distinct()
    )


def similar_cafe_menus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of cafes whose menus have a Jaccard similarity of at least 0.8.

    Identical menus are deduplicated before comparison and are never missed. Every candidate is
    verified, so the reported values are exact, but LSH misses about 1 in 10,000 pairs that lie
    exactly at the threshold.
    """
    cafe_products = materialise(
        cafe_menus(read_table(spark, data_dir, "menu_items")), "menus"
    )
    cafes = materialise(_assign_menu_ids(cafe_products), "menus")
    canonical_cafes = cafes.filter(col("establishment_id") == col("menu"))
    products = join_dimension(
        cafe_products, canonical_cafes, "establishment_id", "inner"
    ).select("menu", "product")
    products = materialise(products, "menus")

    candidate_products = find_candidate_menu_pairs(products).join(
        products.toDF("menu_a", "product"), "menu_a"
    )
    overlap = count("*")
    similar_menus = (
        candidate_products.join(
            products.toDF("menu_b", "product"), ["menu_b", "product"], "left_semi"
        )
        .groupBy("menu_a", "menu_b", "sizes")
        .agg(
            overlap.alias("shared"),
            (overlap / (col("sizes") - overlap)).alias("similarity"),
        )
        .filter(col("similarity") >= float(MIN_SIMILARITY))
    )
    menu_to_cafe = cafes.select("menu", "establishment_id")
    near_matches = similar_menus.join(
        menu_to_cafe.toDF("menu_a", "first"), "menu_a"
    ).join(menu_to_cafe.toDF("menu_b", "second"), "menu_b")
    exact_matches = pairs_within_group(
        cafes, ["menu", "size"], "establishment_id"
    ).select(
        "first", "second", col("size").alias("shared"), lit(1.0).alias("similarity")
    )
    return exact_matches.unionByName(
        near_matches.select(*exact_matches.columns)
    ).select(
        least("first", "second").alias("cafe_a"),
        greatest("first", "second").alias("cafe_b"),
        col("shared").cast("int").alias("shared_products"),
        "similarity",
    )
