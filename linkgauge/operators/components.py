"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations grows with the logarithm of a component's size rather than with its
diameter, and the edge count never increases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    struct,
    when,
)

from linkgauge.operators import joins
from linkgauge.sources.scratch import materialize


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each connected ``node`` with the minimum node of its component as ``root``.

    Edges are (``node``, ``other``) pairs, and each value of ``keys`` defines a separate graph.
    Self-loops are ignored. Internally, edges always point from the larger node to the smaller one.
    """
    node, other = col("node"), col("other")
    edges = edges.filter(node != other).select(
        *keys, greatest(node, other).alias("node"), least(node, other).alias("other")
    )
    while True:
        edges = materialize(edges.distinct())
        unconverged_nodes = materialize(_find_unconverged_nodes(edges, keys))
        max_out_degree = unconverged_nodes.agg(F.max("smaller")).first()[0]
        if max_out_degree is None:
            break
        edges = _small_star(
            _large_star(edges, unconverged_nodes, keys), keys, max_out_degree
        )
    leaves = edges.select(*keys, node, other.alias("root"))
    return leaves.unionByName(leaves.withColumn("node", col("root")).distinct())


def _find_unconverged_nodes(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return nodes that have a smaller neighbour and a degree greater than one.

    Each row includes the minimum neighbour (``least``) and the number of ``smaller`` neighbours.
    An empty result means that every component is a star.
    """
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return (
        edges.select(*keys, inline(array(struct("node", "other"), reversed_edge)))
        .groupBy(*keys, "node")
        .agg(
            F.min("other").alias("least"),
            count_if(col("other") < col("node")).alias("smaller"),
            count("*").alias("degree"),
        )
        .filter("smaller > 0 AND degree > 1")
    )


def _large_star(
    edges: DataFrame, unconverged_nodes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    targets = unconverged_nodes.select(*keys, col("node").alias("other"), "least")
    return joins.lookup_join(edges, targets, [*keys, "other"], "left").select(
        *keys, "node", coalesce("least", "other").alias("other")
    )


def _small_star(
    edges: DataFrame, keys: Sequence[str], max_out_degree: int
) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them.

    A window function needs just one shuffle, but is only used if each node's edges fit in one task.
    """
    node_keys = [*keys, "node"]
    min_neighbour = F.min("other")
    if max_out_degree <= joins.MAX_ROWS_PER_KEY:
        edges = edges.withColumn(
            "least", min_neighbour.over(Window.partitionBy(node_keys))
        )
    else:
        node_stats = edges.groupBy(node_keys).agg(min_neighbour.alias("least"))
        edges = joins.join_group_stats(edges, node_stats, node_keys)
    source_node = when(col("other") == col("least"), col("node")).otherwise(
        col("other")
    )
    return edges.select(*keys, source_node.alias("node"), col("least").alias("other"))
