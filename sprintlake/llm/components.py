"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from sprintlake.llm.runtime import finish_step
from sprintlake.operators.joins import with_lookups


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    The number of iterations is logarithmic in the chain length. Adjacency lists are never collected.
    """
    oriented_edges = links.select(
        greatest(*links.columns).alias("node"), least(*links.columns).alias("root")
    )
    edges = finish_step(oriented_edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = finish_step(_small_star(finish_step(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_down)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(points_down) AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return with_lookups(edges, {"root": min_by_root}, "node").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to its minimum neighbour."""
    edges_with_min = with_lookups(edges, {"node": _min_neighbours(edges)}, "root")
    return edges_with_min.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()
