"""Connected components of a graph given by its links, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

MOST_STEPS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that stands in ``links`` (a, b: bigint); the component is its
    smallest node.

    Alternates two rewritings of the links until nothing changes: every node hands its larger
    neighbours to its smallest one, then every node hands its smaller neighbours and itself to the
    smallest. Both keep components as they are and end in stars around the smallest nodes, after a
    number of steps that grows with the logarithm of the longest chain.
    """
    graph = materialize(_tidy(links.select("a", "b")), "links")
    state = None
    for _ in range(MOST_STEPS):
        both = graph.union(graph.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = _tidy(both.where("b > a").join(lowest, "a").select("b", "low"))
        # Each link now runs from the larger node to a smaller one.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b != low").select("b", "low").union(low.select("a", "low"))
        graph = materialize(_tidy(small), "links")
        before, state = state, graph.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                graph.select("b", "b").distinct())
    raise RuntimeError("components did not settle")


def _tidy(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller node."""
    a, b = links.columns
    return links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
