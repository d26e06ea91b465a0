"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond" (2014). The number of iterations
grows logarithmically with the longest path, and no iteration has more edges than the input.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from simrec.functions.kernels import contract_edges
from simrec.operators.skew import join_totals
from simrec.settings import get_hot_key_threshold
from simrec.workspace import materialize


def component_roots(pairs: DataFrame, node_col: str) -> DataFrame:
    """Return (`node_col`, root) for each non-root node; `root` is its component's smallest node.

    Edges are given by the BIGINT columns `node_col`_1 and `node_col`_2 of `pairs`, in either order.
    """
    endpoints = f"{node_col}_1, {node_col}_2"
    edges = pairs.selectExpr(
        f"greatest({endpoints}) AS high", f"least({endpoints}) AS low"
    )
    edges = _contract_batches(materialize(edges.where("high > low")))
    while True:
        nodes = _summarize_nodes(edges)
        # Converged once every node with a parent has degree 1, as each component is then a star.
        if nodes.where("parent IS NOT NULL AND degree > 1").isEmpty():
            return edges.selectExpr(f"high AS {node_col}", "low AS root")
        edges = _small_star(_large_star(edges, nodes))


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Contract each bounded batch of edges into stars to sparsify dense clusters up front."""
    num_batches = edges.count() // get_hot_key_threshold(edges.sparkSession) + 1
    batched = edges.withColumn("batch", pmod(xxhash64("high", "low"), lit(num_batches)))
    star_edges = batched.groupBy("batch").applyInArrow(contract_edges, edges.schema)
    return materialize(star_edges.distinct())


def _summarize_nodes(edges: DataFrame) -> DataFrame:
    """Return (node, parent, degree); `parent` is the smallest neighbour below the node, or null."""
    return materialize(
        edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
        .groupBy("node")
        .agg(F.min("smaller").alias("parent"), count("*").alias("degree"))
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its parent."""
    joined = join_totals(
        edges, nodes.withColumnRenamed("node", "low"), ["low"], "degree", "left"
    )
    return materialize(joined.selectExpr("high", "coalesce(parent, low) AS low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its parent."""
    nodes = _summarize_nodes(edges).withColumnRenamed("node", "high")
    joined = join_totals(edges, nodes, ["high"], "degree")
    new_edges = joined.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    )
    return materialize(new_edges.distinct())
