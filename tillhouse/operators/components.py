"""Connected components of ids linked through shared keys, over paths of any length.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations is
logarithmic in the component size. Edges always point from a `child` to a smaller `parent`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from tillhouse.operators.joins import join_dimension
from tillhouse.workspace import materialise, release


def connected_components_by_key(
    df: DataFrame, node_col: str, key_col: str
) -> DataFrame:
    """Return `node_col` and `group_id`, the smallest node in its component. Those root nodes are omitted.

    Nodes that share a non-null key are each linked to the key's smallest node rather than pairwise.
    """
    df = df.filter(col(key_col).isNotNull()).select(
        col(node_col).alias("child"), key_col
    )
    min_nodes = df.groupBy(key_col).agg(F.min("child").alias("parent"))
    return connected_components_from_edges(
        join_dimension(df, min_nodes, key_col, "inner"), "child", "parent"
    ).toDF(node_col, "group_id")


def connected_components_from_edges(
    pairs: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return `node` and `group_id` for an undirected edge list, as in `connected_components_by_key`."""
    edges = _materialise_edges(
        pairs.select(
            greatest(src_col, dst_col).alias("child"),
            least(src_col, dst_col).alias("parent"),
        )
    )
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = _materialise_edges(_small_star(_large_star(edges)))
        release(previous_edges)
    return edges.toDF("node", "group_id")


def _materialise_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(col("child") != col("parent")).select(
        "child", "parent"
    )
    return materialise(without_self_loops.distinct(), "links")


def _min_parents(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("child").alias(node_col)).agg(
        F.min(edges["parent"]).alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each child to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges, "node").withColumnRenamed("node", "parent")
    return join_dimension(edges, grandparents, "parent").select(
        "child", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each child and its other parents to its smallest parent."""
    return join_dimension(edges, _min_parents(edges, "child"), "child", "inner").select(
        explode(array("child", "parent")).alias("child"), col("lowest").alias("parent")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every child has exactly one parent and no children of its own."""
    endpoints = edges.select(posexplode(array("child", "parent")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("side") == 0).alias("is_child")
    )
    return nodes.filter(col("is_child") & (col("links") > 1)).isEmpty()
