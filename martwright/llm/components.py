"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The edge count never grows, and the iteration count is roughly logarithmic in the longest path. Each step is a per-node
minimum and a join, so a node of any degree is partially aggregated before the shuffle and split after it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from martwright.operators.joins import lookup
from martwright.sources.scratch import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return lookup(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    edges_with_min = lookup(edges, _min_neighbours(edges), "node")
    return edges_with_min.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(has_root) AND count(*) > 1 AS inside"))
        .where("inside")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges between `a` and `b`, map each `node` to its `root`, the smallest node in its component.

    Root nodes have no row of their own. Each iteration is materialized in the shared scratch directory.
    """
    edges = (
        edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
        .distinct()
    )
    edges = materialize(edges, "edges")
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges
