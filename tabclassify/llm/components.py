"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclassify.llm.storage import Workspace


def connected_components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the least node it is connected to,
    left out for that node itself.

    Each round moves every link towards the least neighbour of its ends, first to the larger
    and then to the smaller neighbours, until each component is a star. The number of rounds
    grows with the logarithm of the longest chain.
    """
    edges = work.keep(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .where("u <> v").distinct(), f"{name}-0")
    before, turn = None, 0
    while True:
        state = edges.agg(F.count("*"), F.sum(F.hash("u", "v"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before, turn = state, turn + 1
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = work.keep(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), f"{name}-{turn}")
        work.drop(f"{name}-{turn - 1}")
