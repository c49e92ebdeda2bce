"""Cycles, shortest paths, closure updates and catalog releases on small made-up hierarchies."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from arborist.errors import HierarchyError
from arborist.operators.catalog_release import apply_release
from arborist.operators.closure_update import LEVELS, PAIR, update_closure
from arborist.operators.cycles import cycle_members
from arborist.operators.graph import path_length_closure
from arborist.operators.importing import find_node
from arborist.operators.paths import shortest_paths
from arborist.plans import imports, releases
from arborist.session import materialize
from arborist.sources.tables import read_table

from .conftest import data_dir


def frame(spark, edges):
    return spark.createDataFrame(sorted(edges), "parent bigint, child bigint")


def reach(edges):
    """Every node with the set of nodes that one or more edges lead to."""
    down = {}
    for a, b in edges:
        down.setdefault(a, set()).add(b)
    found = {}
    for node in {n for e in edges for n in e}:
        seen, todo = set(), [node]
        while todo:
            new = down.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        found[node] = seen
    return found


def test_cycle_sizes_match_a_search_from_every_node(spark):
    draw, edges = random.Random(8), set()
    for graph in range(6):  # graphs apart from each other, from sparse to dense
        edges |= {(100 * graph + draw.randrange(12), 100 * graph + draw.randrange(12)) for _ in range(9 + 5 * graph)}
    edges |= {(2000, 2000), (2001, 2002), (2002, 2002)}
    below = reach(edges)
    expected = {(n, sum(n in below[m] for m in below[n])) for n in below if n in below[n]}
    assert {tuple(r) for r in cycle_members(frame(spark, edges)).collect()} == expected


def test_long_cycle_with_a_short_cut_and_side_chains(spark):
    ring = [(i, (i + 1) % 1000) for i in range(1000)]
    edges = ring + [(10, 500), (5, 2000), (2000, 2001), (3000, 7), (2001, 2002), (2002, 2001)]
    sizes = {r["node"]: r["cycle_size"] for r in cycle_members(frame(spark, edges)).collect()}
    assert sizes == {i: 1000 for i in range(1000)} | {2001: 2, 2002: 2}


def test_acyclic_hierarchy_has_no_cycle_members(spark):
    members = cycle_members(frame(spark, [(1, 2), (2, 3), (1, 3)]))
    assert members.columns == ["node", "cycle_size"] and members.count() == 0


def test_shortest_path_takes_the_smaller_node_at_the_first_difference(spark):
    # three diamonds on top of each other, and a longer way round with smaller ids
    edges = [(100, 22), (100, 21), (22, 30), (21, 30), (30, 42), (30, 41), (42, 50), (41, 50), (50, 62), (50, 61), (62, 70), (61, 70)]
    edges += [(100, 1), (1, 2), (2, 3), (3, 30), (70, 50)]
    nodes = spark.createDataFrame([(n, f"n{n}") for n in {n for e in edges for n in e} - {41}], "node bigint, label string")
    found = shortest_paths(frame(spark, edges), nodes, spark.createDataFrame([(70,), (999,)], "node bigint"))
    paths = {(r["node"], r["target"]): [tuple(s) for s in r["path"]] for r in found.collect()}
    assert [n for n, _ in paths[100, 70]] == [100, 21, 30, 41, 50, 61, 70]
    assert paths[30, 70][:2] == [(30, "n30"), (41, None)]
    assert paths[70, 70] == [(70, "n70")] and paths[999, 999] == [(999, None)]
    assert [n for n, _ in paths[1, 70]] == [1, 2, 3, 30, 41, 50, 61, 70]


def closure_rows(df):
    return sorted(tuple(r) for r in df.select(*PAIR, *LEVELS).collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_updated_closure_equals_a_new_one(spark, seed):
    draw = random.Random(seed)
    pairs = [(a, b) for a in range(30) for b in range(a + 1, 30)]
    old = set(draw.sample(pairs, 50))
    new = (old - set(draw.sample(sorted(old), 4 * seed))) | set(draw.sample(pairs, 3)) | {(28, 40)}
    before = path_length_closure(frame(spark, old))
    update = update_closure(before, frame(spark, old), frame(spark, new))
    fresh = closure_rows(path_length_closure(frame(spark, new)))
    assert closure_rows(update.closure) == fresh
    was, now = ({r[:2]: r[2:] for r in rows} for rows in (closure_rows(before), fresh))
    expected = {p: "added" if p not in was else "removed" if p not in now else "levels_changed" for p in was.keys() | now.keys() if was.get(p) != now.get(p)}
    assert {(r["ancestor"], r["descendant"]): r["change"] for r in update.changes.collect()} == expected
    assert all((r["min_levels"], r["max_levels"]) == now.get((r["ancestor"], r["descendant"]), (None, None)) for r in update.changes.collect())


def test_closure_update_leaves_untouched_parts_alone_and_refuses_cycles(spark):
    edges = [(1, 2), (2, 3), (3, 4), (10, 11)]
    # a wrong row far from the change shows that it is not derived again
    closure = path_length_closure(frame(spark, edges)).unionByName(
        spark.createDataFrame([(77, 11, 9, 9)], "ancestor bigint, descendant bigint, min_levels int, max_levels int")
    )
    same = update_closure(closure, frame(spark, edges), frame(spark, edges))
    assert same.changes.count() == 0 and closure_rows(same.closure) == closure_rows(closure)
    update = update_closure(closure, frame(spark, edges), frame(spark, edges[:3] + [(10, 11), (1, 4)]))
    assert [tuple(r) for r in update.changes.collect()] == [(1, 4, "levels_changed", 1, 3)]
    with pytest.raises(HierarchyError):
        update_closure(closure, frame(spark, edges), frame(spark, [*edges, (4, 2)]))


def test_applying_a_release_twice_changes_nothing(spark):
    location = data_dir("odd")
    imported = imports.import_hierarchy(spark, location)
    filters = imported.select(F.col("Id").alias("ConceptId"))  # made up: one on every node
    result = apply_release(
        imported, {"panel_filter": filters}, *(read_table(spark, location, f"next_{t}") for t in ("vocab_concept", "vocab_relationship")),
        find_node(imported, imports.IMPORT_NODE), 10010, "Has ", "condition_concept_id", run_id="r1", as_of="2026-02-01 00:00:00",
    )
    first = materialize(result.catalog)
    old, new, gone = ({r["Id"] for r in df.select("Id").collect()} for df in (imported, first, result.removed_ids))
    assert gone and new - old and gone == old - new
    assert {r["ConceptId"] for r in result.dependents["panel_filter"].collect()} == old - gone
    again = releases.apply_release_to_catalog(spark, location, first, as_of="2027-01-01 00:00:00")
    assert again.count() == first.count() and again.exceptAll(first).count() == 0


def test_a_release_cannot_be_applied_without_its_root(spark):
    location = data_dir("sf0.001")
    with pytest.raises(HierarchyError):
        releases.apply_release_to_catalog(spark, location, root_concept_id=-1)
    with pytest.raises(HierarchyError):
        releases.apply_release_to_catalog(spark, location, node_name="no such node")
