"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklink.llm.storage import stored


def _contraction(edges: DataFrame) -> DataFrame:
    """Map each node to a neighbour of lower priority, or to itself, two hops at once.

    Priorities are hashes of the ids, so a long chain has many local minima
    and shrinks by a constant factor per round whatever its ids are.
    """
    def priority(node):
        return F.struct(F.xxhash64(node).alias("h"), node.alias("n"))

    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    step = both.groupBy("a").agg(F.min(priority(F.col("b"))).alias("least")).select(
        F.col("a").alias("node"), F.least("least", priority(F.col("a")))["n"].alias("into")
    )
    step = stored(step, "component-steps")
    hop = step.select(F.col("node").alias("into"), F.col("into").alias("next"))
    return stored(step.join(hop, "into").select("node", F.col("next").alias("into")), "component-hops")


def merge_neighbours(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One round of contraction: ``(node, into)``, and the links left between different merged nodes."""
    into = _contraction(edges)
    left = into.select(F.col("node").alias("a"), F.col("into").alias("_a"))
    right = into.select(F.col("node").alias("b"), F.col("into").alias("_b"))
    rest = edges.join(left, "a").join(right, "b").where("_a <> _b")
    rest = rest.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct()
    return into, stored(rest, "component-links")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node of the link table ``(a, b)``.

    ``component_id`` is the smallest node reachable.  Each round merges
    every node into its neighbour of least priority and keeps the links
    between different merged nodes, so the link table shrinks geometrically
    and no group is ever gathered in one task.  Repeated links and links of
    a node to itself are allowed; an empty table gives an empty result.
    """
    edges = stored(links.select(F.col("a").cast("long"), F.col("b").cast("long")).distinct(), "component-links")
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = edges.where("a <> b")
    rounds = []
    while not edges.isEmpty():
        into, edges = merge_neighbours(edges)
        rounds.append(into)

    def follow(labels: DataFrame, into: DataFrame) -> DataFrame:
        into = into.select(F.col("node").alias("root"), F.col("into").alias("_next"))
        return labels.join(into, "root", "left").select("node", F.coalesce("_next", "root").alias("root"))

    labels = reduce(follow, rounds, nodes.withColumn("root", F.col("node")))
    labels = stored(labels, "component-roots")
    least = labels.groupBy("root").agg(F.min("node").alias("component_id"))
    return labels.join(least, "root").select("node", "component_id")
