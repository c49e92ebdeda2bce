"""Cycles of a directed graph: which nodes lie on one, and how large their sets are.

What cannot lie on a cycle is trimmed away first, which leaves nothing of a sound
hierarchy.  In the rest, every node follows one of its edges.  Such walks end in
cycles, and doubling the stride finds these in a number of steps that grows with
the logarithm of their length.  A cycle becomes one node, together with nodes that
walk into it and are a few edges behind it.  This is repeated until no cycle is left.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.operators.graph import cyclic_core
from arborist.session import materialize

# How many edges behind a cycle the nodes are that join it at once.
NEAR = 2


def _stride(walk: DataFrame) -> DataFrame:
    """Walks twice as long: ``next`` is where a node's walk stands, ``least`` the smallest node it has passed."""
    ahead = walk.select(F.col("node").alias("next"), F.col("next").alias("then"), F.col("least").alias("further"))
    return walk.join(ahead, "next").select("node", F.col("then").alias("next"), F.least("least", "further").alias("least"))


def _connected_sets(edges: DataFrame, nodes: int) -> DataFrame:
    """Some strongly connected nodes: ``node``, and ``rep``, a node that stands for its set.

    Every node of the graph has an edge out.  Sets do not overlap, and there is at
    least one.
    """
    follow = F.min_by("child", F.xxhash64("child", F.lit(nodes)))
    walk = edges.groupBy(F.col("parent").alias("node")).agg(follow.alias("next")).withColumn("least", F.col("node"))
    for _ in range(math.ceil(math.log2(nodes) / 2)):
        walk = materialize(_stride(_stride(walk)))
    # After as many steps as there are nodes, every walk stands on a cycle, and on each node of a cycle stands one.
    standing = walk.select(F.col("next").alias("node")).distinct()
    sets = materialize(walk.join(standing, "node").select("node", F.col("least").alias("rep")))
    ends = walk.select("node", "next").join(sets.withColumnRenamed("node", "next"), "next").select("node", "rep")
    inside = edges.join(ends.withColumnRenamed("node", "child"), "child")
    for _ in range(NEAR):  # what a set leads to, and walks back into it, belongs to it
        behind = inside.join(sets.withColumnRenamed("node", "parent"), ["parent", "rep"]).select(F.col("child").alias("node"), "rep")
        sets = sets.unionByName(behind).distinct()
    return materialize(sets)


def _merged(edges: DataFrame, sets: DataFrame) -> DataFrame:
    """The edges between nodes after every node of a set has become its ``rep``."""
    for end in ("parent", "child"):
        edges = edges.join(sets.select(F.col("node").alias(end), "rep"), end, "left").withColumn(end, F.coalesce("rep", end)).drop("rep")
    return edges.filter("parent != child").select("parent", "child").distinct()


def cycle_members(edges: DataFrame) -> DataFrame:
    """Nodes on a directed cycle: ``node`` and ``cycle_size``, the size of their strongly connected set.

    A node with no cycle but an edge to itself has size 1.  Repeated edges do not
    matter.  Only nodes and edges are ever stored, never pairs of the nodes of a
    cycle.
    """
    edges = cyclic_core(edges)
    loops = edges.filter("parent = child").select(F.col("parent").alias("node"))
    rest = cyclic_core(edges.filter("parent != child"))
    merges: list[DataFrame] = []
    while nodes := rest.select("parent").distinct().count():
        merges.append(_connected_sets(rest, nodes))
        rest = cyclic_core(_merged(rest, merges[-1]))
    sets = loops.limit(0).withColumn("component", F.col("node"))
    for merge in reversed(merges):  # a set belongs to the one that its representative joined later, or is one
        larger = sets.select(F.col("node").alias("rep"), "component")
        merged = merge.join(larger, "rep", "left").select("node", F.coalesce("component", "rep").alias("component"))
        sets = materialize(sets.join(merge, "node", "left_anti").unionByName(merged))
    sizes = sets.groupBy("component").agg(F.count(F.lit(1)).alias("cycle_size"))
    alone = loops.join(sets, "node", "left_anti").withColumn("cycle_size", F.lit(1).cast("bigint"))
    return sets.join(sizes, "component").select("node", "cycle_size").unionByName(alone)
