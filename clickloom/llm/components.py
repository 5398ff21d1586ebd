"""Connected components for graphs of any size, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.lookups import Lookup, attach_lookups
from clickloom.sources.scratch import materialize_as_table


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with its ``component``, the smallest node reachable from it.

    ``raw_edges`` has two columns of the same orderable type. Edges are treated as undirected.
    Duplicates, self-loops and edges with a null endpoint are ignored.

    In each iteration, a node's smallest neighbour becomes its parent. The edge to that parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints (based on
    Liu and Tarjan, 2019). This halves path lengths without increasing the edge count, until every
    component is a star. No adjacency lists are collected, and each iteration is materialized, so
    losing an executor recomputes at most one iteration.
    """
    edges = _edges(raw_edges)
    while True:
        endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
        nodes = materialize_as_table(
            endpoints.groupBy("node").agg(
                F.expr("min(low) AS component"),
                F.expr("min(low) = max(low) AS settled"),
            )
        )
        if nodes.filter("NOT settled").isEmpty():
            return nodes.drop("settled")
        parent_lookups = [
            Lookup.from_stored(
                nodes.drop("settled").toDF(endpoint, f"above_{endpoint}"), [endpoint]
            )
            for endpoint in ("high", "low")
        ]
        edges_with_parents = attach_lookups(edges, *parent_lookups)
        edges = _edges(
            edges_with_parents.selectExpr(
                "IF(low = above_high, high, above_high)", "above_low"
            )
        )


def _edges(raw_edges: DataFrame) -> DataFrame:
    valid_edges = raw_edges.toDF("one", "other").filter("one != other")
    canonical_edges = valid_edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    return materialize_as_table(canonical_edges.distinct())
