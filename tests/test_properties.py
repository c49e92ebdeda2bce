"""Properties on random acyclic hierarchies, against plain Python searches."""

from __future__ import annotations

from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arborist.operators import importing, pruning
from arborist.plans.vocabulary import derived_closure
from arborist.sources.schemas import CATALOG_CONCEPT

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def dags(draw):
    """Edges parent -> child with parent < child, so the graph has no cycle."""
    n = draw(st.integers(min_value=2, max_value=12))
    edges = draw(
        st.sets(st.tuples(st.integers(1, n), st.integers(1, n)).filter(lambda e: e[0] < e[1]), max_size=30)
    )
    return n, sorted(edges)


def _frames(spark, n, edges):
    concept = spark.createDataFrame(
        [(i, f"name {i}", f"C{i}", "Condition", "Finding") for i in range(1, n + 1)],
        "concept_id bigint, concept_name string, concept_code string, domain_id string, concept_class_id string",
    )
    rel = spark.createDataFrame(
        [(p, c, "Subsumes") for p, c in edges] or [(1, 1, "Is a")],
        "concept_id_1 bigint, concept_id_2 bigint, relationship_id string",
    )
    return concept, rel


def _reachable(edges, root):
    children = {}
    for p, c in edges:
        children.setdefault(p, set()).add(c)
    seen, queue = {root}, deque([root])
    while queue:
        for c in children.get(queue.popleft(), ()):
            if c not in seen:
                seen.add(c)
                queue.append(c)
    return {(p, c) for p, c in edges if p in seen}


def _paths(edges, n):
    lengths = {}
    children = {}
    for p, c in edges:
        children.setdefault(p, set()).add(c)

    def walk(a, node, k):
        for c in children.get(node, ()):
            lengths.setdefault((a, c), set()).add(k + 1)
            walk(a, c, k + 1)

    for a in range(1, n + 1):
        walk(a, a, 0)
    out = {pair: (min(ks), max(ks)) for pair, ks in lengths.items()}
    out.update({(i, i): (0, 0) for i in range(1, n + 1)})
    return out


@SETTINGS
@given(dags())
def test_reached_edges_equal_a_plain_search(spark, graph):
    n, edges = graph
    concept, rel = _frames(spark, n, edges)
    staged = importing.stage_edges(concept, rel, 1).collect()
    assert {(r["parent_concept_id"], r["child_concept_id"]) for r in staged} == _reachable(edges, 1)
    assert sorted(r["row_id"] for r in staged) == list(range(1, len(staged) + 1))


@SETTINGS
@given(dags())
def test_closure_equals_brute_force(spark, graph):
    n, edges = graph
    concept, rel = _frames(spark, n, edges)
    got = {
        (r[0], r[1]): (r[2], r[3]) for r in derived_closure(concept, rel).collect()
    }
    assert got == _paths(edges, n)


@SETTINGS
@given(dags())
def test_import_then_delete_restores_the_catalog(spark, graph):
    n, edges = graph
    concept, rel = _frames(spark, n, edges)
    catalog = spark.createDataFrame(
        [
            ("top", None, "top", None, None, True, 1, None, "Top", "Top", None, None),
            ("node", "top", "top", None, None, False, 2, None, "Node", "Node", None, None),
        ],
        CATALOG_CONCEPT,
    )
    result = importing.import_hierarchy(
        catalog, concept, rel, "node", 1, "Has ", "condition_concept_id", run_id="p", as_of="2026-01-01 00:00:00"
    )
    new = result.catalog.filter(~F.col("Id").isin("top", "node"))
    # every new row has one parent and leads up to the node
    parents = {r["Id"]: r["ParentId"] for r in result.catalog.collect()}
    for r in new.collect():
        node, steps = r["Id"], 0
        while node not in ("node", None) and steps < 50:
            node, steps = parents.get(node), steps + 1
        assert node == "node"
    forward = spark.createDataFrame(
        [("w", r["Id"], "top") for r in new.collect()] + [("w", "node", "top")], "Word string, ConceptId string, RootId string"
    )
    deleted = pruning.delete_children(result.catalog, {"concept_forward_index": forward}, "node")
    restored = {tuple(r) for r in deleted.catalog.collect()}
    original = {tuple(r) for r in catalog.collect()}
    stamped = {r for r in restored if r[0] == "node"}
    assert {r for r in restored if r[0] != "node"} == {r for r in original if r[0] != "node"}
    assert len(stamped) == 1
    left = deleted.dependents["concept_forward_index"].collect()
    assert [(r["ConceptId"], r["RootId"]) for r in left] == [("node", "top")]
