"""Carrying an ancestor closure over to a changed hierarchy.

A changed edge can only touch what lies at or below its child.  The ancestors of
those nodes are derived again from the closure of the nodes just above them,
which still holds; all other rows stay.  The work follows the number of nodes
below changed edges, not the size of the hierarchy.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.errors import HierarchyError
from arborist.operators.graph import PAIR_LEVELS_PER_JOB, reachable_nodes
from arborist.session import materialize, store_level_counts

PAIR = ["ancestor", "descendant"]
LEVELS = ["min_levels", "max_levels"]


@dataclass(frozen=True)
class ClosureUpdate:
    """The closure of the new hierarchy, and the pairs in which it differs from the old one.

    ``changes`` has the pair, ``change`` (``added``, ``removed`` or
    ``levels_changed``) and the new levels, null for a removed pair.
    """

    closure: DataFrame
    changes: DataFrame


def _levels(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PAIR).agg(F.min("min_levels").alias("min_levels"), F.max("max_levels").alias("max_levels"))


def changed_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """The (``parent``, ``child``) pairs that only one of two sets of edges holds."""
    sides = old.select("parent", "child", F.lit(1).alias("side")).unionByName(new.select("parent", "child", F.lit(2).alias("side")))
    return sides.groupBy("parent", "child").agg(F.bit_or("side").alias("sides")).filter("sides < 3").select("parent", "child")


def _paths_into(touched: DataFrame, edges: DataFrame, closure: DataFrame) -> DataFrame:
    """All pairs of the new closure whose descendant is ``touched``, with their levels.

    Ancestors enter from the parents above, whose closure holds, and then go
    down from touched node to touched node, several levels per job.
    """
    down = edges.join(touched.select(F.col("node").alias("child")), "child", "left_semi")
    above = down.join(touched.select(F.col("node").alias("parent")), "parent", "left_anti")
    inside = materialize(down.join(touched.select(F.col("node").alias("parent")), "parent", "left_semi").select("parent", "child"))
    entering = closure.withColumnRenamed("descendant", "parent").join(above, "parent").select(
        "ancestor", F.col("child").alias("descendant"), *[(F.col(c) + 1).alias(c) for c in LEVELS]
    )
    direct = down.select(F.col("parent").alias("ancestor"), F.col("child").alias("descendant"), *[F.lit(1).alias(c) for c in LEVELS])
    frontier, found, level = materialize(_levels(entering.unionByName(direct))), [], 0
    found.append(frontier)
    if not frontier.filter("ancestor = descendant").isEmpty():
        raise HierarchyError("closure: a concept reaches itself through the hierarchy")
    while True:
        batch, current = [], frontier
        for i in range(PAIR_LEVELS_PER_JOB):
            current = _levels(
                current.withColumnRenamed("descendant", "parent").join(inside, "parent").select(
                    "ancestor", F.col("child").alias("descendant"), *[(F.col(c) + 1).alias(c) for c in LEVELS]
                )
            )
            batch.append(current.withColumn("level", F.lit(level + i + 1)))
        stored, counts = store_level_counts(reduce(DataFrame.unionByName, batch), flag=F.col("ancestor") == F.col("descendant"))
        if any(loops for _, loops in counts.values()):
            raise HierarchyError("closure: a concept reaches itself through the hierarchy")
        found.append(stored.drop("level"))
        if len(counts) < PAIR_LEVELS_PER_JOB:
            return _levels(reduce(DataFrame.unionByName, found))
        level = max(counts)
        frontier = stored.filter(F.col("level") == level).drop("level")


def update_closure(closure: DataFrame, old_edges: DataFrame, new_edges: DataFrame) -> ClosureUpdate:
    """The closure after its hierarchy changed from ``old_edges`` to ``new_edges``.

    ``closure`` has ``ancestor``, ``descendant``, ``min_levels`` and ``max_levels``
    for every pair joined by one or more old edges, as
    :func:`arborist.operators.graph.path_length_closure` gives them.  Repeated edges
    do not matter.  Raises when a node reaches itself by new edges.
    """
    new_edges = materialize(new_edges.select("parent", "child").distinct())
    ends = materialize(changed_edges(old_edges, new_edges).select(F.col("child").alias("node")).distinct())
    # Behind the last ended edge of an old path, the rest of the path still stands.
    touched = materialize(ends.unionByName(reachable_nodes(new_edges, ends)).distinct())
    below = touched.select(F.col("node").alias("descendant"))
    derived = materialize(_paths_into(touched, new_edges, closure))
    was, now = F.struct(*[F.col(c).cast("int").alias(c) for c in LEVELS]).alias("was"), F.struct(*[F.col(c).cast("int").alias(c) for c in LEVELS]).alias("now")
    both = closure.join(below, "descendant", "left_semi").select(*PAIR, was).join(derived.select(*PAIR, now), PAIR, "full_outer")
    change = F.when(F.col("was").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("levels_changed")
    changes = both.filter(~F.col("was").eqNullSafe(F.col("now"))).select(*PAIR, change.alias("change"), "now.*")
    kept = closure.join(below, "descendant", "left_anti")
    return ClosureUpdate(kept.select(*PAIR, *LEVELS).unionByName(derived), changes)
