"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.frames import stored


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node: ``node``, ``root``.

    ``edges`` holds ``a`` and ``b``. In each round every node passes its smallest
    neighbour on to the others (alternating large and small stars), so the rounds
    grow with the logarithm of a chain's length. Nodes without edges are left out.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = stored(both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct(),
                       "edges")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        edges = stored(small.select("a", F.col("low").alias("b"))
                       .union(small.where("b <> low").select("b", "low")).distinct(), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
