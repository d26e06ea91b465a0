"""Connected components by alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases
the edge count, and a path of n nodes converges in about log n iterations. Neighbourhoods are
aggregated to their minimum, never collected, so high-degree nodes do not overload a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from simrec.llm.joins import join_key_totals
from simrec.llm.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), label each `node` with the smallest node of its `component`.

    The smallest nodes are omitted. Duplicate, reversed and null edges and self-loops are allowed.
    """
    edges = raw_edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    while True:
        edges = materialize(edges.distinct())
        num_edges, converged = _check_convergence(edges)
        if converged:
            return edges.selectExpr("high AS node", "low AS component")
        edges = _small_star(materialize(_large_star(edges, num_edges)), num_edges)


def _large_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    adjacency = edges.selectExpr("stack(2, low, low, high, low) AS (low, near)")
    minima = adjacency.groupBy("low").agg(
        F.min("near").alias("smallest"), count("*").alias("n")
    )
    joined = join_key_totals(edges, minima, "low", 2 * num_edges)
    return joined.selectExpr("high", "smallest AS low")


def _small_star(edges: DataFrame, num_edges: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    minima = edges.groupBy("high").agg(
        F.min("low").alias("smallest"), count("*").alias("n")
    )
    joined = join_key_totals(edges, minima, "high", num_edges)
    return joined.selectExpr("if(low = smallest, high, low) AS high", "smallest AS low")


def _check_convergence(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether every component is a star.

    This holds when every node with a smaller neighbour has degree 1.
    """
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, down)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("down").alias("down"), count("*").alias("links")
    )
    num_edges, num_unconverged = degrees.selectExpr(
        "sum(down)", "count_if(down > 0 AND links > 1)"
    ).first()
    return num_edges or 0, not num_unconverged
