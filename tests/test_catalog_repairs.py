"""Catalog repairs on small hand-made catalogs: collapsing re-imports and relinking."""

from __future__ import annotations

import datetime as dt

import duckdb

from arborist.operators import catalog as ops
from arborist.plans.catalog import RELINKED_CATALOG_SQL
from arborist.sources.schemas import CATALOG_CONCEPT

T0, T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3, 4))


def row(i, parent, ext=None, ext_parent=None, added=T1, root="R", name=None):
    return (i, parent, root, ext, ext_parent, False, 1, None, name or i, name or i, added, added)


def frame(spark, rows):
    return spark.createDataFrame(rows, CATALOG_CONCEPT)


def test_collapse_keeps_earliest_copy_and_relinks_survivors(spark):
    rows = [
        row("R", None, added=T0),
        row("A1", "R", "OMOP:1:a", "OMOP:0:r", T1),
        row("B1", "A1", "OMOP:2:b", "OMOP:1:a", T1),
        row("A2", "R", "OMOP:1:a", "OMOP:0:r", T2),
        row("B2", "A2", "OMOP:2:b", "OMOP:1:a", T2),
        row("C2", "B2", "OMOP:3:c", "OMOP:2:b", T2),
        row("H", "B2", added=T2),
        row("D1", "R", "OMOP:4:d", "OMOP:0:r", T3),
        row("D0", "R", "OMOP:4:d", "OMOP:0:r", T3),
        row("E", "R", "OMOP:5:e", "OMOP:0:r", None),
        row("E2", "R", "OMOP:5:e", "OMOP:0:r", T3),
    ]
    out = {r["Id"]: r["ParentId"] for r in ops.collapse_reimports(frame(spark, rows)).collect()}
    # A2 and B2 are later copies; H hangs below them and goes too; C2 is the only copy of its
    # edge and stays, relinked to the kept copy of its parent.  Same-time twins keep the
    # smaller id, and a known time wins over a missing one.
    assert out == {"R": None, "A1": "R", "B1": "A1", "C2": "B1", "D0": "R", "E2": "R"}


def test_relink_prefers_same_time_then_earliest(spark):
    rows = [
        row("R", None, added=T0),
        row("A1", "R", "OMOP:1:a", "OMOP:0:r", T1),
        row("A2", "R", "OMOP:1:a", "OMOP:0:r", T2),
        row("T1", None, "OMOP:2:b", "OMOP:1:a", T2),
        row("T2", None, "OMOP:3:c", "OMOP:1:a", T3),
        row("T3", None, "OMOP:9:z", "OMOP:9:z", T3),
        row("Z", "R", "OMOP:9:z", "OMOP:0:r", T3),
        row("T4", None, "OMOP:7:x", "OMOP:8:y", T3),
        row("L", "R", "OMOP:6:f", "OMOP:1:a", T1),
    ]
    df = frame(spark, rows)
    out = {r["Id"]: r["ParentId"] for r in ops.relink(df).collect()}
    assert out["T1"] == "A2" and out["T2"] == "A1" and out["T3"] == "Z" and out["T4"] is None
    assert out["L"] == "R" and out["A1"] == "R"
    con = duckdb.connect()
    con.register("catalog_concept", df.toPandas())
    expected = {r[0]: r[1] for r in con.sql(RELINKED_CATALOG_SQL).fetchall()}
    assert out == expected


def test_lineage_rejects_parent_cycles(spark):
    import pytest

    from arborist.errors import HierarchyError

    rows = [row("R", None, added=T0), row("X", "Y"), row("Y", "X"), row("Z", "X")]
    with pytest.raises(HierarchyError):
        ops.lineage(frame(spark, rows))


def test_root_mismatch_and_paths(spark):
    rows = [
        row("R", None, added=T0, name="Root"),
        row("A", "R", name="Alpha"),
        row("B", "A", root="WRONG", name=None),
        row("O", "MISSING", root="R", name="Orphan"),
        row("P", "O", root=None, name="Below orphan"),
        row("N", None, root="R", name="Loose top"),
    ]
    df = frame(spark, rows)
    mismatch = {r["Id"]: (r["reached_root"], r["broken"]) for r in ops.root_mismatches(df).collect()}
    assert mismatch == {"B": ("R", False), "O": (None, True), "N": ("N", False)}
    paths = {r["Id"]: (r["root_id"], r["depth"], r["path"]) for r in ops.paths(df).collect()}
    assert paths == {"R": ("R", 0, "Root"), "A": ("R", 1, "Root > Alpha"), "B": ("R", 2, "Root > Alpha > B")}


def test_word_indexes(spark):
    from arborist.operators import search_index

    rows = [
        row("R", None, name="Has  Heart heart valve"),
        row("A", "R", name="   "),
        row("B", "R", name="Zeta alpha"),
    ]
    df = frame(spark, rows)
    tokens = {r["ConceptId"]: r["JoinedTokens"] for r in search_index.tokenized_index(df).collect()}
    assert tokens == {"R": "has heart valve", "B": "alpha zeta"}
    forward = sorted((r["Word"], r["ConceptId"], r["RootId"]) for r in search_index.forward_index(df).collect())
    assert forward == [
        ("alpha", "B", "R"), ("has", "R", "R"), ("heart", "R", "R"), ("valve", "R", "R"), ("zeta", "B", "R")
    ]
    shipped = spark.createDataFrame(
        [("R", "has heart valve"), ("B", "alpha"), ("GONE", "old")], "ConceptId string, JoinedTokens string"
    )
    drift = {r["ConceptId"]: r["status"] for r in search_index.index_drift(df, shipped).collect()}
    assert drift == {"B": "stale", "GONE": "orphan"}
    assert {r["ConceptId"]: r["status"] for r in search_index.index_drift(df, shipped.limit(0)).collect()} == {
        "R": "missing", "B": "missing"
    }
