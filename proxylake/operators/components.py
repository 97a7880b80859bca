"""Connected components using alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases. A node's neighbours are aggregated with ``min`` and never collected,
so the edges of a high-degree node stay distributed across the cluster.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from proxylake.operators.joins import skew_aware_left_join
from proxylake.workspace import Workspace


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its degree (``count``) and the minimum of itself and its neighbours (``lowest``)."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        count("*").alias("count"), F.min("low").alias("lowest")
    )


def _with_min_neighbour(endpoint_col: str, edges: DataFrame) -> DataFrame:
    return skew_aware_left_join(
        edges,
        _compute_node_stats(edges).withColumnRenamed("node", endpoint_col),
        endpoint_col,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour("low", edges)
        .select("high", col("lowest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        _with_min_neighbour("high", edges)
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    return _compute_node_stats(edges).filter("lowest < node AND count > 1").isEmpty()


def lowest_reachable(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to the ``root`` of its connected component.

    The root is the component's minimum node and has no row of its own. Each iteration is materialized
    to shared storage, which truncates the lineage and tolerates executor loss.
    """
    endpoint_cols = edge_list.columns
    oriented_edges = edge_list.select(
        greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
    )
    scratch = Workspace(edge_list.sparkSession, "components")
    edges = scratch.materialize(oriented_edges.filter("high != low").distinct())
    while not _is_star_forest(edges):
        with scratch as previous_scratch:
            large_star_edges = previous_scratch.materialize(_large_star(edges))
            scratch = Workspace(edge_list.sparkSession, "components")
            edges = scratch.materialize(_small_star(large_star_edges))
    return edges.toDF("node", "root")
