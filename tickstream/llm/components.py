"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstream.session import written


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder.

    A checkpoint keeps the size that was estimated for its plan. For joins that is a
    product, so over many rounds the number itself would fill the memory of the driver.
    A table has the size of its files.
    """
    return written(df, "components")


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: the smallest node reachable from each node over ``(a, b)``.

    Every round gives a node the smallest label around it, offers that label to the node
    that its own label names, and then follows labels one step. So whole groups join at
    once, and rounds grow with the logarithm of a component's diameter. Minimums combine
    before each shuffle: a node with very many edges costs one row a task. Tables of nodes
    grow with the corpus, so none is broadcast. Each round is written to the shared folder.
    Only nodes that have an edge are returned.
    """
    both = _written(edges.select("a", "b").union(edges.select("b", "a")).where("a <> b").distinct())
    labels = _written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")))
    while True:
        near = (
            both.join(labels.hint("merge"), both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        least = F.least("component", "near").alias("component")
        own = F.struct("node", F.col("component").alias("old"), least)
        offered = F.struct(F.col("component").alias("node"), F.lit(None).cast("long").alias("old"), least)
        nearer = (
            labels.join(near.hint("merge"), "node")
            .select(F.inline(F.array(own, offered)))
            .groupBy("node")
            .agg(F.max("old").alias("old"), F.min("component").alias("component"))
        )
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        jumped = _written(
            nearer.join(further.hint("merge"), "component").select("node", "old", F.least("component", "next").alias("component"))
        )
        labels = jumped.select("node", "component")
        if jumped.where("component <> old").isEmpty():
            return labels
