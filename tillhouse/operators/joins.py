"""Fact-to-dimension joins that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.layout import (
    forget_partitioning,
    is_small,
    estimate_num_partitions,
)

# Minimum row share for a hot key (so at most 100 qualify), and the number of salt buckets for each.
HOT_KEY_SHARE = 0.01
HOT_KEY_SALT_BUCKETS = 1024

# A key is skewed if it occurs at least CROWDED_ROWS times in a sample of about SAMPLE_ROWS: 1 row in 10,000.
SAMPLE_ROWS = 1_000_000
CROWDED_ROWS = 100

# Salt buckets are hashed to tasks and may collide, so each holds only a fraction of a task's target size.
SALT_BUCKETS_PER_TASK = 8


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a `dimension` that has few rows per key, on identically named columns.

    Cafés, menus and orders all grow with the chain, so no broadcast is forced. Spark broadcasts the
    dimension if it is below the session's threshold. Otherwise it shuffles both sides, and adaptive
    query execution (AQE) splits skewed partitions across tasks.

    AQE only does so if both sides come directly from a shuffle and no downstream operator relies on
    the join's partitioning. The partitioning of both the dimension and the result is therefore hidden.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    joined = facts.join(forget_partitioning(dimension, keys[0]), keys, how)
    return forget_partitioning(joined, keys[0])


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint that the next join on `df` should be a sort-merge join, regardless of estimated size.

    Spark chooses broadcast joins by compressed size. Millions of low-cardinality rows can fall below
    the threshold and then be decompressed on the driver.
    """
    return df.hint("merge")


def salted_lookup(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Salted variant of `join_dimension` for facts read directly from storage, including duplicates.

    AQE measures skew in compressed bytes, and millions of identical rows compress to almost nothing.
    Hot keys are instead detected by scanning the key column and salted by input partition id. The
    dimension rows for those keys are replicated to every salt bucket.
    """
    if is_small(facts):
        return join_dimension(facts, dimension, key, how)
    (frequent_keys,) = facts.select(key).freqItems([key], HOT_KEY_SHARE).first()
    is_hot = col(key).isNull() | col(key).isin(
        [value for value in frequent_keys if value is not None]
    )
    fact_salt = when(is_hot, spark_partition_id() % HOT_KEY_SALT_BUCKETS).otherwise(0)
    dimension_salts = explode(
        sequence(lit(0), when(is_hot, HOT_KEY_SALT_BUCKETS - 1).otherwise(0))
    )
    salted_dimension = dimension.filter(col(key).isNotNull()).withColumn(
        "_part", dimension_salts
    )
    return (
        facts.withColumn("_part", fact_salt)
        .join(salted_dimension, [key, "_part"], how)
        .drop("_part")
    )


def detect_skewed_keys(df: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the skewed keys (possibly including null), or None if there are none.

    It matches at most `SAMPLE_ROWS / CROWDED_ROWS` keys. Sampling reads only the key column and
    affects only how rows are routed, never the query result.
    """
    if is_small(df):
        return None
    skewed_keys = [value for value, _ in _estimate_skewed_key_shares(df, key)]
    if not skewed_keys:
        return None
    is_skewed = col(key).isNotNull() & col(key).isin(
        [value for value in skewed_keys if value is not None]
    )
    return is_skewed | col(key).isNull() if None in skewed_keys else is_skewed


def _estimate_skewed_key_shares(df: DataFrame, key: str) -> list[tuple[object, float]]:
    """Return each skewed key with its estimated share of the rows."""
    row_count = max(df.count(), 1)
    sample = df.select(key).sample(min(SAMPLE_ROWS / row_count, 1.0), seed=0)
    key_counts = sample.groupBy(key).count().filter(col("count") >= CROWDED_ROWS)
    top_keys = key_counts.orderBy(desc("count")).take(SAMPLE_ROWS // CROWDED_ROWS)
    return [(value, count / min(SAMPLE_ROWS, row_count)) for value, count in top_keys]


def partitioned_lookup(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Alternative to `salted_lookup` for a dimension that is unique on `key` and already partitioned by it.

    The dimension's partitioning is reused, so each side is shuffled only once. Facts with skewed keys
    are not shuffled at all: the bounded set of dimension rows they match is broadcast instead.
    """
    if is_small(facts):
        return join_dimension(facts, dimension, key, how)
    is_skewed = detect_skewed_keys(facts, key)
    if is_skewed is None:
        return facts.join(dimension, key, how)
    broadcast_joined = facts.filter(is_skewed).join(
        broadcast(dimension.filter(is_skewed)), key, how
    )
    return (
        facts.filter(~is_skewed).join(dimension, key, how).unionByName(broadcast_joined)
    )


class SaltedJoinPartitioner:
    """Splits the facts of a large join into bounded partitions, however few shuffle partitions are configured.

    AQE does not split skewed partitions when the partition count is explicit. This class therefore
    salts each skewed key into as many buckets as it needs and replicates the dimension rows to each.
    The join keys must include `columns`.

    `source` is the facts' source table, which is cheap to count and sample. It affects only how rows
    are partitioned, never the query result. If it is small or None, both sides are left unchanged.
    """

    def __init__(self, source: DataFrame | None, key: str):
        self.key = key
        self.tasks = None if source is None else estimate_num_partitions(source)
        self.columns = ["_part"] if self.tasks else []
        self._parts = self._parts_of_keys(source) if self.tasks else None

    def _parts_of_keys(self, source: DataFrame) -> Column:
        # Hash the key to support nulls and structs. Round bucket counts up to powers of two to limit CASE branches.
        key_hash = xxhash64(col(self.key).try_cast(source.schema[self.key].dataType))
        hashes_by_bucket_count = defaultdict(list)
        for value, share in _estimate_skewed_key_shares(
            source.select(key_hash.alias("code")), "code"
        ):
            if (required_buckets := share * self.tasks * SALT_BUCKETS_PER_TASK) > 1:
                hashes_by_bucket_count[
                    2 ** math.ceil(math.log2(required_buckets))
                ].append(value)
        return coalesce(
            *[
                when(key_hash.isin(hashes), num_buckets)
                for num_buckets, hashes in hashes_by_bucket_count.items()
            ],
            lit(1),
        )

    def deal(self, facts: DataFrame, row_id: str, *extra_keys: str) -> DataFrame:
        """Salt and repartition the facts for the join. `row_id` distinguishes rows that share a key."""
        if not self.tasks:
            return facts
        salt = pmod(xxhash64(row_id), self._parts).cast("int")
        return facts.withColumn("_part", salt).repartition(
            self.tasks, self.key, *extra_keys, "_part"
        )

    def repeat(self, dimension: DataFrame) -> DataFrame:
        """Replicate each dimension row once per salt bucket of its key."""
        if not self.tasks:
            return dimension
        return dimension.withColumn("_part", explode(sequence(lit(0), self._parts - 1)))
