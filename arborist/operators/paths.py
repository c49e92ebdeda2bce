"""Shortest paths through the hierarchy, as lists of the nodes on them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.session import materialize


def shortest_paths(edges: DataFrame, nodes: DataFrame, targets: DataFrame) -> DataFrame:
    """The shortest path to each of the ``targets`` from every node that has one.

    ``edges`` has ``parent`` and ``child``, ``nodes`` has ``node`` and ``label``
    (unique nodes; those without a row have a null label), ``targets`` has
    ``node``.  Returns ``node``, ``target`` and ``path``, an array of
    (``node``, ``label``) with both ends.  A target's path to itself is itself
    alone.  Of several paths with the fewest edges, the one with the smaller node
    where they first differ is taken.

    The walk goes backwards from the targets and keeps one path for each pair.
    The best path from a node is the node before the path of its smallest child
    among those found last, so only ids are compared and a path is moved once.  Cycles end by themselves, as a
    pair that has a path is not entered again.
    """
    steps = materialize(edges.select("parent", F.col("child").alias("node")).distinct())
    start = targets.select("node").distinct().join(nodes, "node", "left")
    frontier = materialize(start.select("node", F.col("node").alias("target"), F.array(F.struct("node", "label")).alias("path")))
    found = [frontier]
    while not frontier.isEmpty():
        known = reduce(DataFrame.unionByName, [f.select("node", "target") for f in found])
        entered = (
            steps.join(frontier.select("node", "target"), "node")
            .groupBy(F.col("parent").alias("node"), "target")
            .agg(F.min("node").alias("next"))
            .join(known, ["node", "target"], "left_anti")
        )
        rest = frontier.select(F.col("node").alias("next"), "target", "path")
        longer = entered.join(rest, ["next", "target"]).join(nodes, "node", "left")
        frontier = materialize(longer.select("node", "target", F.concat(F.array(F.struct("node", "label")), "path").alias("path")))
        found.append(frontier)
    return reduce(DataFrame.unionByName, found)
