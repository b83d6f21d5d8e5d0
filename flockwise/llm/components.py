"""Connected components for graphs of any size, without collecting a node's neighbours in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from flockwise.llm.steps import settled, with_group_aggregates


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(left, right)``, where ``component`` is the smallest reachable node.

    The smallest node of each component is omitted from the result. Alternating large-star and small-star
    operations converge in a number of iterations logarithmic in the graph size (Kiveris et al., "Connected
    components in MapReduce and beyond", 2014).
    """
    oriented_edges = input_edges.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("other")
    )
    edges = settled(oriented_edges.filter("node != other").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = settled(_small_star(_large_star(edges)), "edges")
    return edges.withColumnRenamed("other", "component")


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", "other", {"least": F.min("other")})


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrise_edges(edges)).filter(
        "other > node"
    )
    return larger_neighbours.select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    star_edges = _with_min_neighbour(edges).select(
        explode(array("node", "other")).alias("member"), "least"
    )
    return star_edges.filter("member != least").toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrise_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter("least < node AND degree > 1").isEmpty()
