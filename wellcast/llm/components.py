"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from wellcast.operators.joins import broadcast_if_small
from wellcast.sources.storage import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of an edge list to its ``root``, the smallest id in its component.

    Self-loops and edges with a null endpoint are ignored. The number of iterations is logarithmic in the
    longest path. Neighbours are only aggregated or joined, never collected, so node degree is not limited.
    """
    pairs = links.toDF("one", "other").filter("one != other")
    edges = checkpoint(
        pairs.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low"
        ).distinct()
    )
    while not _is_all_stars(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return broadcast_if_small(
        checkpoint(edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")), 32
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's minimum neighbour, if it has a smaller one."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return checkpoint(
        joined.selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        ).distinct()
    )


def _is_all_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter("is_high = 1 AND degree > 1").count() == 0
