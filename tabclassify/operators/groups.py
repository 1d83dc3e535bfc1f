"""Joining rows with their groups, and finding groups of linked rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabclassify.sources.sinks import materialize

# A group with one row in this many is sent to all tasks, so there are never more such groups.
HOT_ONE_IN = 200


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """``rows`` with the columns of their group, one row of ``groups``, where ``n`` counts its rows.

    The few groups that hold a large share of all rows are broadcast, so that none crowds one task.
    ``groups`` is read several times and should be a table or a checkpoint.
    """
    keys = list(keys)
    share = (groups.agg(F.sum(n)).first()[0] or 0) / HOT_ONE_IN
    hot, others = F.broadcast(groups.where(F.col(n) > share)), groups.where(F.col(n) <= share)
    return rows.join(hot, keys).unionByName(rows.join(hot.select(*keys), keys, "left_anti").join(others, keys))


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, first): the least node that each node of the links (a, b) is connected to.

    In each round a node takes the least label among its neighbours, and then the label of that.
    """
    both = materialize(links.select("a", "b").unionAll(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                         .select("node", F.least("node", "m").alias("first")))
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("first").alias("m"))
        moved = labels.join(near, "node").select("node", F.col("first").alias("before"), F.least("first", "m").alias("first"))
        further = moved.select(F.col("node").alias("first"), F.col("first").alias("next"))
        new = materialize(moved.join(further, "first").select("node", "before", F.least("first", "next").alias("first")))
        labels = new.select("node", "first")
        if new.where("first <> before").isEmpty():
            return labels
