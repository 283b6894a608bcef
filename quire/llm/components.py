"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, group)`` for every node of the edges ``(a, b)``; a group is named by
    its smallest node.

    Each step links every node's larger neighbours, and then its smaller ones, to
    the smallest node next to it. Edges turn into stars within a number of
    steps that grows with the logarithm of the longest path.
    """
    current = stored(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low").distinct(), "edges")
    before = None
    while True:
        both = current.unionByName(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        large = (both.where("low > high").join(smallest, "high").select(F.col("low").alias("high"), F.col("root").alias("low")).distinct())
        roots = large.groupBy("high").agg(F.min("low").alias("root"))
        small = (large.join(roots, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("root").alias("low"))
                 .where("high <> low").distinct())
        current = stored(small, "edges")
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return (current.select(F.col("high").alias("node"), F.col("low").alias("group"))
                    .unionByName(current.select(F.col("low").alias("node"), F.col("low").alias("group")).distinct()))
        before = state
