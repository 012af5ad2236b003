"""Connected components. Each step is an aggregation or lookup join, so high-degree nodes are not a bottleneck."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.stages import CheckpointChain

# Up to this many edges, each step broadcasts its per-node lookup instead of shuffling the edges.
_BROADCAST_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's smallest node, ``root``, given edges ``(high, low)`` with ``high > low``.

    Root nodes have no row of their own. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond", until the graph is a star forest. Path lengths halve
    in every iteration, so there is no limit on chain length.
    """
    checkpoints = CheckpointChain()
    while True:
        edges, metrics = checkpoints.store_and_measure(edges, edges=count("*"))
        if _is_star_forest(edges):
            return edges.selectExpr("high AS node", "low AS root")
        use_broadcast = metrics["edges"] <= _BROADCAST_EDGES
        edges = _small_star(_large_star(edges, use_broadcast), use_broadcast)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    nodes = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        nodes.groupBy("node")
        .agg(expr("any(is_high) AND count(*) > 1 AS is_inner"))
        .filter("is_inner")
        .isEmpty()
    )


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Replace each edge's lower endpoint with that node's smallest lower neighbour, if it has one."""
    min_neighbours = _find_min_neighbours(edges, use_broadcast).withColumnRenamed(
        "high", "low"
    )
    return lookup_join(edges, min_neighbours, "low").selectExpr(
        "high", "coalesce(smallest, low) AS low"
    )


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its other lower neighbours to its smallest neighbour."""
    joined = lookup_join(edges, _find_min_neighbours(edges, use_broadcast), "high")
    return joined.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _find_min_neighbours(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    return broadcast(min_neighbours) if use_broadcast else min_neighbours
