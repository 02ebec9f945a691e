"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnmart.llm.tables import store


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge, as columns ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b`` of any one orderable type. The
    component is its smallest node. Every round hangs each node on its smallest
    neighbour and shrinks the graph to the nodes that are left, so a few rounds
    suffice, and a node with very many edges costs no more than those edges.
    """
    rest = store(edges.where("a <> b").distinct(), "edges")
    names = rest.select(F.col("a").alias("node")).union(rest.select("b")).distinct().withColumn("component", F.col("node"))
    while not rest.isEmpty():
        both = rest.union(rest.select("b", "a"))
        parent = both.groupBy(F.col("a").alias("child")).agg(F.least(F.min("a"), F.min("b")).alias("parent"))
        parent = store(parent, "parents")
        # A parent may hang on another node itself; go up until nothing changes would take a round
        # for each level, so go up twice and leave the rest to the next round.
        for _ in range(2):
            above = parent.select(F.col("child").alias("parent"), F.col("parent").alias("above"))
            parent = parent.join(above, "parent").select("child", F.col("above").alias("parent"))
        parent = store(parent, "parents")
        names = names.join(parent, F.col("component") == F.col("child"), "left")
        names = names.select("node", F.coalesce("parent", "component").alias("component"))
        for end in ("a", "b"):
            rest = rest.join(parent.select(F.col("child").alias(end), F.col("parent").alias(f"new_{end}")), end)
        rest = store(rest.where("new_a <> new_b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "edges")
    return store(names, "components")
