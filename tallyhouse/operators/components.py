"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of edges never grows,
and the number of iterations is polylogarithmic in the length of the longest path. A node's neighbours are never
collected: their minimum is aggregated and joined back, so high-degree nodes are spread over many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest node of its ``component``.

    The smallest node of each component is omitted from the result, as are isolated nodes.
    """
    edges = edge_list.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS neighbour"
    )
    edges = materialize(edges.where("node <> neighbour").distinct(), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges.withColumnRenamed("neighbour", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node's smallest neighbour. Edges point from larger to smaller nodes, so local minima have no row."""
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    targets = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    joined = lookup_join(edges, targets, ["neighbour"], "left")
    return joined.selectExpr("node", "coalesce(smallest, neighbour) AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    new_edges = joined.selectExpr(
        "if(neighbour = smallest, node, neighbour) AS node", "smallest AS neighbour"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("low"))
    )
    return nodes.where("low < node AND degree > 1").isEmpty()
