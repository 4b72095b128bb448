"""Connected components of a large graph, by contracting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erpflow.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """node and component (one of its nodes) for every node of ``edges`` (columns a and b, both long).

    Every round sends each node to its smallest neighbour, or keeps it if it is
    smaller, and goes on with the edges between what is left.  Nodes should be
    hashes: then the graph shrinks by a constant factor per round.  A hub only
    costs its edges, as minima are combined before the shuffle.
    """
    edges, labels = stored(edges.where("a <> b").distinct(), "components"), None
    while labels is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "components")
        if labels is None:
            labels = moves.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            labels = stored(labels.join(moves, labels["component"] == moves["a"], "left")
                            .select("node", F.coalesce("to", "component").alias("component")), "components")
        moved = edges.join(moves, "a").select(F.col("to").alias("x"), F.col("b").alias("a")).join(moves, "a").select(
            F.least("x", "to").alias("a"), F.greatest("x", "to").alias("b"))
        edges = stored(moved.where("a <> b").distinct(), "components")
    return labels
