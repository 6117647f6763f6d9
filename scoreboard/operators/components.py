"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of passes
is logarithmic in the length of a chain, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.errors import ConvergenceError
from scoreboard.operators.joins import lookup
from scoreboard.session import materialize, materialize_iteration


def connected_components(edges: DataFrame, max_passes: int = 100) -> DataFrame:
    """Map each non-root `node` to its `root`, the lowest node in its component.

    `edges` has the columns `node` and `neighbour` and is treated as undirected.
    """
    edges = materialize(
        edges.filter("node <> neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
        .distinct()
    )
    for _ in range(max_passes):
        if _is_star_forest(edges):
            return edges.withColumnRenamed("neighbour", "root")
        edges = materialize_iteration(_small_star(_large_star(edges)))
    raise ConvergenceError(f"components were still merging after {max_passes} passes")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's lowest neighbour. Edges point from higher to lower ids."""
    next_hops = _min_neighbours(edges).withColumnRenamed("node", "neighbour")
    return (
        lookup(edges, next_hops, "neighbour")
        .selectExpr("node", "coalesce(lowest, neighbour) AS neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    return (
        lookup(edges, _min_neighbours(edges), "node")
        .selectExpr(
            "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges or a single edge to a root."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (id, upper)"
    )
    nodes = endpoints.groupBy("id").agg(F.expr("any(upper) AND count(*) > 1 AS loose"))
    return nodes.filter("loose").isEmpty()
