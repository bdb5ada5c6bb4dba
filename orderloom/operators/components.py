"""Connected components, using the alternating large-star and small-star steps of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

Label propagation needs as many iterations as the graph's diameter. These steps rewire the edges instead,
shortening every path by a constant factor per iteration. Each step is an aggregation and a lookup join, so
a node's neighbors are never collected in one place. A component that has converged to a star around its
minimum node is excluded from later iterations, which only process the unconverged components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, greatest, isnotnull, least, lit

from orderloom.operators.joins import lookup_join, union_all
from orderloom.sinks.scratch import IterationCheckpoint, materialize_with_metric


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its component. Root nodes have no row of their own."""
    oriented_edges = edges.where(f"{src_col} <> {dst_col}").select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    checkpoint = IterationCheckpoint("links")
    oriented_edges, n_active = checkpoint.advance(oriented_edges.distinct(), count("*"))
    if not n_active:
        return oriented_edges.toDF("node", "root")
    converged_stars = []
    while n_active:
        marked_edges, n_active = materialize_with_metric(
            _mark_active_edges(oriented_edges), "stars", count_if("is_open")
        )
        converged_stars.append(marked_edges.where("NOT is_open"))
        if n_active:
            oriented_edges, _ = checkpoint.advance(
                _small_star(_large_star(marked_edges.where("is_open"))), count("*")
            )
    checkpoint.release()
    return union_all(converged_stars).selectExpr("high AS node", "low AS root")


def _mark_active_edges(edges: DataFrame) -> DataFrame:
    """Add ``is_open``, whether the edge can still be rewired, and ``parent``, its lower endpoint's minimum neighbor.

    An edge has converged if that endpoint has no lower neighbor and no node pointing to it has another edge.
    """
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lower)")
    nodes = endpoints.groupBy("node").agg(
        F.min("lower").alias("parent"), count("*").alias("degree")
    )
    internal_nodes = nodes.where("parent IS NOT NULL AND degree > 1")
    lower_neighbors = lookup_join(
        edges, internal_nodes.selectExpr("node AS high"), "high", "left_semi"
    ).select("low")
    active_nodes = union_all(
        [internal_nodes.selectExpr("node AS low", "parent"), lower_neighbors]
    )
    active_nodes = active_nodes.groupBy("low").agg(
        F.min("parent").alias("parent"), lit(True).alias("is_open")
    )
    return lookup_join(edges, active_nodes, "low", "left").withColumn(
        "is_open", isnotnull("is_open")
    )


def _large_star(marked_edges: DataFrame) -> DataFrame:
    """Rewire each edge from its lower endpoint to that endpoint's ``parent`` (minimum neighbor), if it has one."""
    return marked_edges.selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbor, and connect its other lower neighbors to that minimum."""
    parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
    return (
        lookup_join(edges, parents, "high")
        .selectExpr("IF(low = parent, high, low) AS high", "parent AS low")
        .distinct()
    )
