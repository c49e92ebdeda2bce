"""Hand-worked cases on a seven-concept graph with a diamond.

Concept 4 has parents 2 and 3, its name has no letter or digit, concept 7
(a condition) sits behind concept 6 (a drug), and the relationship table
holds a repeated edge, a dangling edge and a reverse 'Is a' row.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arborist.errors import HierarchyError
from arborist.operators import graph, importing, pruning, vocabulary
from arborist.operators.ids import generate_ids
from arborist.plans.vocabulary import derived_closure
from arborist.sources.schemas import CATALOG_CONCEPT

CONCEPTS = [
    (1, "Disorder", "R", "Condition", "Finding"),
    (2, "Heart", "A", "Condition", "Finding"),
    (3, "Vessel", "B", "Condition", "Finding"),
    (4, '""', "C", "Condition", "Code"),
    (5, "Aorta", "D", "Condition", "Code"),
    (6, "Aspirin", "E", "Drug", "Ingredient"),
    (7, "Allergy", "F", "Condition", "Finding"),
]
CONCEPT_SCHEMA = "concept_id bigint, concept_name string, concept_code string, domain_id string, concept_class_id string"

EDGES = [
    (1, 2, "Subsumes"), (1, 3, "Subsumes"), (2, 4, "Subsumes"), (3, 4, "Subsumes"),
    (4, 5, "Subsumes"), (1, 6, "Subsumes"), (6, 7, "Subsumes"),
    (1, 2, "Subsumes"), (1, 99, "Subsumes"), (2, 1, "Is a"),
]
EDGE_SCHEMA = "concept_id_1 bigint, concept_id_2 bigint, relationship_id string"


def catalog_rows(spark, rows=None):
    base = [
        ("top", None, "top", None, None, True, 1, None, "Top", "Top", None, None),
        ("node", "top", "top", None, None, False, 7, None, "Node", "Node", None, None),
    ]
    return spark.createDataFrame(base if rows is None else rows, CATALOG_CONCEPT)


@pytest.fixture(scope="module")
def small(spark):
    return (
        spark.createDataFrame(CONCEPTS, CONCEPT_SCHEMA),
        spark.createDataFrame(EDGES, EDGE_SCHEMA),
        catalog_rows(spark),
    )


def run(small, *, domains="", classes="", root=1, node="node", run_id="r1", catalog=None, concept=None, rel=None):
    c, r, cat = small
    return importing.import_hierarchy(
        cat if catalog is None else catalog, c if concept is None else concept, r if rel is None else rel,
        node, root, "Has ", "condition_concept_id", domains, classes, run_id=run_id, as_of="2026-01-01 00:00:00",
    )


def test_import_adds_one_labelled_linked_row_per_edge(small):
    result = run(small)
    edges = {(r["row_id"], r["parent_concept_id"], r["child_concept_id"]) for r in result.edges.collect()}
    assert edges == {(1, 4, 5), (2, 6, 7), (3, 1, 6), (4, 1, 2), (5, 1, 3), (6, 2, 4), (7, 3, 4)}
    rows = {r["Id"]: r for r in result.catalog.collect()}
    assert len(rows) == 9
    node = rows["node"]
    assert node["ExternalId"] == "OMOP:1:R" and node["IsParent"] is True and node["ParentId"] == "top"
    new = [r for r in rows.values() if r["Id"] not in ("top", "node")]
    by_ext = {}
    for r in new:
        by_ext.setdefault((r["ExternalId"], r["ExternalParentId"]), r)
        assert r["RootId"] == "top" and r["SqlSetId"] == 7
        assert str(r["AddDateTime"]) == "2026-01-01 00:00:00" == str(r["ContentLastUpdateDateTime"])
    assert by_ext[("OMOP:4:C", "OMOP:2:A")]["UiDisplayText"] == "Has C"
    assert by_ext[("OMOP:6:E", "OMOP:1:R")]["IsParent"] is True
    assert by_ext[("OMOP:7:F", "OMOP:6:E")]["IsParent"] is False
    # links: children of the root go to the node; concept 5 goes to the first copy of concept 4
    assert by_ext[("OMOP:2:A", "OMOP:1:R")]["ParentId"] == "node"
    assert by_ext[("OMOP:5:D", "OMOP:4:C")]["ParentId"] == by_ext[("OMOP:4:C", "OMOP:2:A")]["Id"]
    assert by_ext[("OMOP:4:C", "OMOP:3:B")]["ParentId"] == by_ext[("OMOP:3:B", "OMOP:1:R")]["Id"]
    assert by_ext[("OMOP:7:F", "OMOP:6:E")]["SqlSetWhere"] == (
        "EXISTS (SELECT 1 FROM concept_ancestor ca WHERE ca.descendant_concept_id = @.condition_concept_id "
        "AND ca.ancestor_concept_id = 7)"
    )
    assert all(len(r["Id"]) == 36 and r["Id"].count("-") == 4 for r in new)


@pytest.mark.parametrize(
    "domains, classes, expected",
    [
        (None, "", 7), ("", "", 7), ("*", "", 7), ("%", "", 7),
        (" condition , DRUG ", "", 7), ("Condition", "", 5), ("Drug", "", 1), ("Drug,*", "", 1),
        ("", "Finding", 2), ("Dr%", "", 0),
    ],
)
def test_allow_lists(small, domains, classes, expected):
    c, r, _ = small
    edges = importing.stage_edges(c, r, 1, domains, classes)
    assert edges.count() == expected


def test_drug_only_leaves_concept_six_a_leaf(small):
    c, r, _ = small
    rows = importing.stage_edges(c, r, 1, "Drug", "").collect()
    assert [(x["child_concept_id"], x["is_parent"]) for x in rows] == [(6, False)]


@pytest.mark.parametrize("kwargs", [{"domains": "Dr%"}, {"root": 5}])
def test_no_edges_leaves_catalog_unstamped(small, kwargs):
    result = run(small, **kwargs)
    assert not result.stamped
    assert sorted(tuple(r) for r in result.catalog.collect()) == sorted(tuple(r) for r in small[2].collect())


def test_guards(spark, small):
    with pytest.raises(HierarchyError):
        run(small, node="missing")
    no_root = catalog_rows(spark, [("node", None, None, None, None, False, 7, None, "Node", "Node", None, None)])
    with pytest.raises(HierarchyError):
        run(small, catalog=no_root)
    with pytest.raises(HierarchyError):
        run(small, root=99)


def test_cycle_fails(spark, small):
    rel = small[1].unionByName(spark.createDataFrame([(5, 1, "Subsumes")], EDGE_SCHEMA))
    with pytest.raises(HierarchyError):
        run(small, rel=rel)


@pytest.mark.parametrize("length, fails", [(101, False), (102, True)])
def test_depth_limit(spark, length, fails):
    concept = spark.range(length + 1).select(
        (F.col("id") + 1).alias("concept_id"), F.lit("n").alias("concept_name"),
        F.col("id").cast("string").alias("concept_code"), F.lit("Condition").alias("domain_id"),
        F.lit("Finding").alias("concept_class_id"),
    )
    rel = spark.range(1, length + 1).select(
        F.col("id").alias("concept_id_1"), (F.col("id") + 1).alias("concept_id_2"), F.lit("Subsumes").alias("relationship_id")
    )
    if fails:
        with pytest.raises(HierarchyError):
            importing.stage_edges(concept, rel, 1)
    else:
        assert importing.stage_edges(concept, rel, 1).count() == length


def test_null_label_fails(spark, small):
    concept = small[0].withColumn(
        "concept_name", F.when(F.col("concept_id") == 2, F.lit(None)).otherwise(F.col("concept_name"))
    )
    with pytest.raises(HierarchyError):
        run(small, concept=concept)


def test_second_run_adds_seven_more_rows(small):
    first = run(small).catalog
    second = run(small, catalog=first, run_id="r2").catalog
    assert second.count() == 16
    with pytest.raises(HierarchyError):
        run(small, catalog=first, run_id="r1")


def test_delete_counts(small):
    cat = run(small).catalog
    rows = {(r["ExternalId"], r["ExternalParentId"]): r["Id"] for r in cat.collect()}
    heart = rows[("OMOP:2:A", "OMOP:1:R")]
    vessel = rows[("OMOP:3:B", "OMOP:1:R")]
    aorta = rows[("OMOP:5:D", "OMOP:4:C")]
    for node, expected in (("node", 7), (heart, 2), (vessel, 1), (aorta, 0), ("nothing", 0), (None, 0)):
        assert pruning.count_descendants(cat, node).first()["descendant_count"] == expected


def test_delete_keeps_node_and_purges_either_forward_column(spark, small):
    cat = run(small).catalog
    rows = {(r["ExternalId"], r["ExternalParentId"]): r["Id"] for r in cat.collect()}
    heart = rows[("OMOP:2:A", "OMOP:1:R")]
    four = rows[("OMOP:4:C", "OMOP:2:A")]
    forward = spark.createDataFrame(
        [("w", four, "top"), ("w", "node", four), ("w", "node", "top"), ("w", None, None)],
        "Word string, ConceptId string, RootId string",
    )
    result = pruning.delete_children(cat, {"concept_forward_index": forward}, heart)
    left = sorted((r["ConceptId"] or "", r["RootId"] or "") for r in result.dependents["concept_forward_index"].collect())
    assert left == [("", ""), ("node", "top")]
    kept = {r["Id"] for r in result.catalog.collect()}
    assert heart in kept and four not in kept and len(kept) == 7


def test_closure_has_nineteen_rows(small):
    c, r, _ = small
    rows = derived_closure(c, r).collect()
    assert len(rows) == 19
    levels = {(x["ancestor_concept_id"], x["descendant_concept_id"]): (x[2], x[3]) for x in rows}
    assert levels[(1, 5)] == (3, 3) and levels[(1, 4)] == (2, 2) and levels[(4, 4)] == (0, 0)


@pytest.mark.parametrize("count, expected", [(None, 0), (-1, 0), (0, 0), (3, 3), (1000, 1000)])
def test_generate_ids(spark, count, expected):
    ids = [r["id"] for r in generate_ids(spark, count, seed=7).collect()]
    assert len(ids) == expected == len(set(ids))
    assert ids == sorted(ids)
    assert all(len(i) == 36 for i in ids)


def test_hierarchy_edges_drop_dangling_and_repeats(small):
    c, r, _ = small
    rows = vocabulary.hierarchy_edges(c, r).collect()
    assert len(rows) == 7
    assert {(x["parent_concept_id"], x["child_concept_id"]) for x in rows} == {
        (1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (1, 6), (6, 7)
    }


def test_tables_round_trip_in_other_formats(spark, small, tmp_path):
    from arborist.sources.tables import read_table

    concept = small[0]
    for fmt in ("orc", "json", "csv"):
        writer = concept.write.format(fmt)
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.save(str(tmp_path / f"vocab_concept.{fmt}"))
        back = read_table(spark, str(tmp_path), "vocab_concept", format=fmt)
        assert sorted(tuple(r) for r in back.select(concept.columns).collect()) == sorted(
            tuple(r) for r in concept.collect()
        )


def test_extra_catalog_columns_pass_through(small):
    catalog = small[2].withColumn("Note", F.when(F.col("Id") == "top", F.lit("kept")))
    result = run(small, catalog=catalog).catalog
    notes = {r["Id"]: r["Note"] for r in result.collect()}
    assert notes["top"] == "kept" and notes["node"] is None and len(notes) == 9
