"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, and in practice even a long chain converges in a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame

from carbonloom.operators.keys import aggregate, join_nullsafe
from carbonloom.runtime import materialize


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return aggregate(edges, ["high"], "min(low) AS lowest").withColumnRenamed(
        "high", node_col
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_nullsafe(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined = join_nullsafe(edges, _find_min_neighbours(edges, "high"), ["high"])
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    degrees = aggregate(
        endpoints, ["node"], "any(is_high) AS has_lower", "count(*) AS degree"
    )
    return degrees.filter("has_lower AND degree > 1").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to ``component``, the smallest node in its connected component.

    ``edge_list`` has two columns, one per endpoint. The smallest node of each component is omitted.
    """
    ordered = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(ordered.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
