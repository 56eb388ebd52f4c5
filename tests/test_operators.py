"""Test the skew-handling operators against brute-force results on data with one dominant group."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    desc,
    element_at,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.building import LARGE_DATA_CONF, NO_COALESCE_CONF, create_df
from tests.comparing import rows_of
from tillhouse.operators.components import connected_components_by_key
from tillhouse.operators.joins import join_dimension, salted_lookup
from tillhouse.operators.layout import repartition_for_write
from tillhouse.operators.pairs import cross_join_by_group, pairs_within_group
from tillhouse.operators.running import running


def count_rows_per_partition(df: DataFrame) -> list[int]:
    partition_counts = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return list(partition_counts.values())


@pytest.mark.parametrize("by", [["group"], []])
def test_running_aggregates_across_range_partitions(spark, settings, by):
    settings(NO_COALESCE_CONF)
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None, None, "a", f"g{n}"]),
            n,
            rng.choice([-3, 1, 8, None]),
        )
        for n in range(600)
    ]
    df = create_df(spark, "group string, n bigint, x bigint", rows).withColumn(
        "y", col("x") * col("n")
    )
    result_df = running(df, [desc("n")], by, sums=["x"], maxima=["y"])

    expected = []
    for group, n, _ in rows:
        group_rows = [
            (m, x) for g, m, x in rows if (g == group or not by) and x is not None
        ]
        preceding = [(m, x) for m, x in group_rows if m > n]
        running_max = max((m * x for m, x in preceding), default=None)
        expected.append(
            (
                n,
                sum(x for _, x in preceding),
                sum(x for _, x in group_rows),
                running_max,
            )
        )
    assert rows_of(result_df, "n", "x_before", "x_total", "y_before") == expected


@pytest.mark.parametrize("chunk_size", [1, 7, 256])
def test_each_pair_is_emitted_once_for_any_chunk_size(spark, chunk_size):
    groups = {1: range(60), 2: range(55, 63), 3: [4], 4: [9, 2]}
    members_df = create_df(
        spark,
        "g bigint, m bigint",
        [(g, m) for g, members in groups.items() for m in members],
    )
    expected = [
        (g, *pair)
        for g, members in groups.items()
        for pair in itertools.combinations(sorted(members), 2)
    ]
    assert rows_of(pairs_within_group(members_df, ["g"], "m", chunk_size)) == expected


@pytest.mark.parametrize("chunk_size", [1, 7, 256])
def test_cross_join_by_group_is_correct_for_any_chunk_size(spark, chunk_size):
    left_rows = [(1, n) for n in range(40)] + [(2, 5), (2, 5), (3, None), (None, 1)]
    right_rows = [(1, n) for n in range(30)] + [(2, 6), (3, 7), (4, 8), (None, 9)]
    left_df = create_df(spark, "g bigint, a bigint", left_rows)
    right_df = create_df(spark, "g bigint, b bigint", right_rows)
    expected = [
        (g, a, b)
        for g, a in left_rows
        for h, b in right_rows
        if g == h and g is not None
    ]
    assert (
        rows_of(
            cross_join_by_group(left_df, right_df, ["g"], chunk_size), "g", "a", "b"
        )
        == expected
    )


def test_pairs_of_large_group_are_spread_across_partitions(spark, settings):
    settings(NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    members_df = spark.range(200).select(
        (col("id") % 1).alias("g"), col("id").alias("m")
    )
    for pairs_df in (
        pairs_within_group(members_df, ["g"], "m", chunk_size=10),
        cross_join_by_group(members_df, members_df.toDF("g", "n"), ["g"], chunk_size=5),
    ):
        partition_sizes = count_rows_per_partition(pairs_df)
        assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_connected_components_handle_long_chains_and_hot_keys(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(-500, 500), 420)
    chain_rows = [
        (node, f"link{n + step}")
        for n, node in enumerate(nodes[:130])
        for step in (0, 1)
    ]
    hot_key_rows = [(node, "hot") for node in nodes[130:270]]
    random_rows = [
        (rng.choice(nodes[270:]), rng.choice([None, f"k{n % 60}"])) for n in range(250)
    ]
    rows = chain_rows + hot_key_rows + random_rows

    nodes_by_key = defaultdict(set)
    for node, key in rows:
        nodes_by_key[key].add(node)
    components = {node: {node} for node in nodes}
    for key, linked_nodes in nodes_by_key.items():
        if key is not None:
            merged = set().union(*(components[node] for node in linked_nodes))
            components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )

    assert (
        rows_of(
            connected_components_by_key(
                create_df(spark, "n bigint, k string", rows), "n", "k"
            )
        )
        == expected
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_skew_join_applies_with_aggregated_dimension(spark, settings, hot_key):
    settings(LARGE_DATA_CONF)
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 1000)
    fact_df = spark.range(0, 30_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id")
    )
    dim_df = spark.range(5000).groupBy((col("id") % 1000).alias("key")).count()

    joined_df = join_dimension(fact_df, dim_df, "key")
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_applies_before_aggregation_on_join_key(spark, settings):
    settings(LARGE_DATA_CONF)
    key = when(col("id") % 3 == 0, 7).otherwise(col("id") % 1000)
    fact_df = spark.range(0, 30_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("x")
    )

    max_by_key_df = (
        join_dimension(fact_df, spark.range(1000).toDF("key"), "key")
        .groupBy("key")
        .max("x")
    )
    assert len(max_by_key_df.collect()) == 1000
    assert "skew=true" in max_by_key_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_salting_spreads_identical_rows_and_preserves_results(
    spark, settings, monkeypatch, how
):
    settings(NO_COALESCE_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("tillhouse.operators.layout.SMALL_BYTES", 0)
    key = element_at(
        array(lit(7), lit(None), col("id") % 2000), (col("id") % 3 + 1).cast("int")
    )
    fact_df = spark.range(0, 30_000, numPartitions=40).select(key.alias("key"))
    dim_df = create_df(
        spark, "key bigint, name string", [(n, f"n{n}") for n in [None, *range(1000)]]
    )

    joined_df = salted_lookup(fact_df, dim_df, "key", how)
    assert rows_of(joined_df) == rows_of(fact_df.join(dim_df, "key", how))
    assert max(count_rows_per_partition(joined_df)) < 7000


def test_large_output_partition_is_written_by_multiple_tasks(
    spark, settings, monkeypatch
):
    settings(LARGE_DATA_CONF)
    monkeypatch.setattr("tillhouse.operators.layout.SMALL_BYTES", 0)
    df = spark.range(0, 30_000, numPartitions=8).select(
        lit("hot").alias("day"), xxhash64("id")
    )

    assert len(count_rows_per_partition(repartition_for_write(df, "day"))) > 1
    assert (
        len(count_rows_per_partition(repartition_for_write(df, "day", may_split=False)))
        == 1
    )
