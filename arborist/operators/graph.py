"""Level-by-level walks over directed edge tables.

Spark's recursive CTE lists every path (``UNION ALL``) and caps rows, which
explodes over stacked diamonds.  The walks here instead run one Spark job per
level from the driver: the next frontier is the *distinct* set of nodes (or
node pairs) one edge below the current one.  Each frontier is computed and
counted in one job and checkpointed to the shared checkpoint folder, so plans
and lineage stay short however deep the walk goes.
Only row counts come back to the driver.  Joins between a frontier and the
edge table are left to Catalyst and adaptive execution, which broadcast a
frontier when its measured size is small and sort-merge it otherwise.

Edge tables use the columns ``parent`` and ``child``; node sets use ``node``.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.errors import HierarchyError
from arborist.session import materialize, store_level_counts

# Longest path an import or delete accepts below its starting node: 100
# recursions after the first level, so paths of up to 101 edges.
MAX_DEPTH = 101

# Levels a node walk expands per Spark job, whatever their size; a level is
# one broadcast or sort-merge semi-join, so a batch stays a short plan.
LEVELS_PER_JOB = 8

# Levels that a walk without a limit goes before it looks for a cycle.  Real
# hierarchies end earlier, and the search costs more than their whole walk.
LEVELS_BEFORE_SEARCH = 32

# Levels of (ancestor, descendant) pairs per job; each is deduplicated.
PAIR_LEVELS_PER_JOB = 4


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


@dataclass(frozen=True)
class LevelWalk:
    """Nodes reached by a walk, with every level at which each was reached.

    ``levels`` has columns ``node`` and ``level`` (1 for the start's children).
    A node of a DAG appears at every path length that reaches it, possibly
    more than once per level.
    ``depth`` is the number of non-empty levels, the longest path's length.
    """

    levels: DataFrame
    depth: int

    def nodes(self) -> DataFrame:
        """Distinct reached nodes, excluding the start unless reached again."""
        return self.levels.select("node").distinct()


def walk_levels(
    edges: DataFrame,
    start: DataFrame,
    *,
    max_depth: int | None = MAX_DEPTH,
    what: str = "hierarchy",
    levels_per_job: int = LEVELS_PER_JOB,
) -> LevelWalk:
    """Walk ``edges`` (``parent`` -> ``child``) down from the ``start`` nodes.

    No visited set is kept: a frontier still alive past ``max_depth`` levels
    means a cycle or a path that is too long, and raises ``HierarchyError``.
    With ``max_depth=None`` the walk goes as deep as the graph does; if it has
    not ended after ``LEVELS_BEFORE_SEARCH`` levels, the edges it can reach are
    checked for a cycle once.

    Levels are not deduplicated: the next level is a semi-join from the
    edge side, which yields each edge at most once however often a node
    repeats, so a level never exceeds the edge count and needs no shuffle.
    Several levels are expanded per Spark job, so a batch costs one job and
    one checkpoint instead of one per level.  ``levels`` may repeat a
    (node, level) pair; users aggregate or semi-join it.
    """
    e = edges.select("parent", F.col("child").alias("node"))
    start = start.select("node").distinct()
    frontier = start
    searched = max_depth is not None
    parts: list[DataFrame] = []
    level = 0
    while True:
        batch, current = [], frontier
        for i in range(levels_per_job):
            current = e.join(
                current.select(F.col("node").alias("parent")), "parent", "left_semi"
            ).select("node")
            batch.append(current.withColumn("level", F.lit(level + i + 1)))
        stored, counts = store_level_counts(_union(batch))
        present = sorted(k for k, (n, _) in counts.items() if n)
        if not present:
            break
        parts.append(stored)
        level = present[-1]
        if max_depth is not None and level > max_depth:
            raise HierarchyError(
                f"{what}: a path is longer than {max_depth} edges or reaches a cycle"
            )
        if len(present) < levels_per_job:
            break
        if not searched and level >= LEVELS_BEFORE_SEARCH:
            if has_reachable_cycle(edges, start):
                raise HierarchyError(f"{what}: a cycle is reachable from the start")
            searched = True
        frontier = stored.filter(F.col("level") == level).select("node")
    result = _union(parts) if parts else start.limit(0).withColumn("level", F.lit(None).cast("int"))
    return LevelWalk(levels=result, depth=level)


def reachable_nodes(edges: DataFrame, start: DataFrame) -> DataFrame:
    """Distinct nodes reachable from ``start`` by one or more edges (column ``node``).

    Keeps a visited set, so each node is expanded once and the walk ends on
    cyclic graphs too; a start node appears only when it is reached again.
    The visited set is stored each round, so later plans refer to the stored
    copy instead of every earlier level.
    """
    e = edges.select("parent", F.col("child").alias("node"))
    frontier = start.select("node").distinct()
    seen: DataFrame | None = None
    while True:
        step = e.join(frontier.select(F.col("node").alias("parent")), "parent", "left_semi").select("node").distinct()
        if seen is not None:
            step = step.join(seen, "node", "left_anti")
        step = materialize(step)
        if step.isEmpty():
            return seen if seen is not None else step
        seen = step if seen is None else materialize(seen.unionByName(step))
        frontier = step


def has_reachable_cycle(edges: DataFrame, start: DataFrame) -> bool:
    """Whether a walk from the ``start`` nodes can go round in a circle.

    A visited set finds the reached edges, and only those are trimmed down to
    their cycles, so the rest of the graph costs nothing.
    """
    nodes = start.select("node").unionByName(reachable_nodes(edges, start)).distinct()
    reached = edges.join(nodes.withColumnRenamed("node", "parent"), "parent", "left_semi")
    return not cyclic_core(reached).isEmpty()


def reached_edges(edges: DataFrame, start: DataFrame, walk: LevelWalk) -> DataFrame:
    """The edges whose parent is a start node or a reached node."""
    parents = start.select("node").unionByName(walk.levels.select("node")).distinct()
    return edges.join(parents.withColumnRenamed("node", "parent"), "parent", "left_semi")


def path_length_closure(edges: DataFrame, *, levels_per_job: int = PAIR_LEVELS_PER_JOB) -> DataFrame:
    """Every (ancestor, descendant) pair joined by a path of one or more edges.

    Columns ``ancestor``, ``descendant``, ``min_levels`` and ``max_levels``, the
    fewest and most edges on such a path.  Level ``k`` holds the distinct pairs
    with a path of exactly ``k`` edges; a pair ``(c, c)`` at any level is a
    cycle and raises ``HierarchyError``, so the walk always ends.  Several
    levels are computed per Spark job, as in :func:`walk_levels`.
    """
    e = materialize(edges.select("parent", "child").distinct())
    frontier = e.select(F.col("parent").alias("ancestor"), F.col("child").alias("descendant"))
    parts: list[DataFrame] = []
    level = 0
    first = True
    while True:
        batch, current = [], frontier
        for i in range(levels_per_job):
            if not (first and i == 0):
                current = (
                    current.join(e, current["descendant"] == e["parent"])
                    .select("ancestor", F.col("child").alias("descendant"))
                    .distinct()
                )
            batch.append(current.withColumn("level", F.lit(level + i + 1)))
        first = False
        stored, counts = store_level_counts(
            _union(batch), flag=F.col("ancestor") == F.col("descendant")
        )
        if any(loops for _, loops in counts.values()):
            raise HierarchyError("closure: a concept reaches itself through the hierarchy")
        present = sorted(k for k, (n, _) in counts.items() if n)
        if not present:
            break
        parts.append(stored)
        level = present[-1]
        if len(present) < levels_per_job:
            break
        frontier = stored.filter(F.col("level") == level).select("ancestor", "descendant")
    if not parts:
        return e.limit(0).select(
            F.col("parent").alias("ancestor"), F.col("child").alias("descendant"),
            F.lit(0).alias("min_levels"), F.lit(0).alias("max_levels"),
        )
    return _union(parts).groupBy("ancestor", "descendant").agg(
        F.min("level").alias("min_levels"), F.max("level").alias("max_levels")
    )


def reachability(edges: DataFrame) -> DataFrame:
    """Distinct (``ancestor``, ``descendant``) pairs joined by one or more edges.

    Semi-naive: each round extends only the pairs found in the round before
    and keeps those not yet known, so it ends on cyclic graphs too.  A node on
    a cycle appears as its own descendant.  The known pairs are stored each
    round, so plans do not grow with the number of rounds.
    """
    e = materialize(edges.select("parent", "child").distinct())
    known = materialize(e.select(F.col("parent").alias("ancestor"), F.col("child").alias("descendant")))
    delta = known
    while True:
        step = materialize(
            delta.join(e, delta["descendant"] == e["parent"])
            .select("ancestor", F.col("child").alias("descendant"))
            .distinct()
            .join(known, ["ancestor", "descendant"], "left_anti")
        )
        if step.isEmpty():
            return known
        known = materialize(known.unionByName(step))
        delta = step


def cyclic_core(edges: DataFrame) -> DataFrame:
    """The edges left after repeatedly removing sources and sinks.

    Every edge of a cycle survives; an acyclic graph leaves nothing.  Each
    round drops the edges whose parent has no incoming edge or whose child has
    no outgoing edge in what remains.  Each round reads the previous one three
    times, so every round is stored to keep plans flat.
    """
    current = materialize(edges.select("parent", "child").distinct())
    size = current.count()
    while size:
        has_in = current.select(F.col("child").alias("parent")).distinct()
        has_out = current.select(F.col("parent").alias("child")).distinct()
        nxt = materialize(current.join(has_in, "parent", "left_semi").join(has_out, "child", "left_semi"))
        nsize = nxt.count()
        if nsize == size:
            return nxt
        current, size = nxt, nsize
    return current
