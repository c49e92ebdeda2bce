"""Table versions, merged releases and resumed imports, which build on what earlier runs wrote."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arborist.errors import HierarchyError
from arborist.operators import graph, search_index
from arborist.operators.importing import import_hierarchy
from arborist.operators.release import merge_release
from arborist.session import fresh_location
from arborist.sources import tables

from .conftest import data_dir

CONCEPT = "concept_id long, concept_name string, domain_id string, vocabulary_id string, concept_class_id string, standard_concept string, concept_code string, valid_start_date date, valid_end_date date, invalid_reason string"


def test_unfinished_versions_are_refused(spark, monkeypatch):
    numbers, folder = spark.range(3), fresh_location(spark, "version")
    original = tables.table_path
    monkeypatch.setattr(tables, "table_path", lambda place, name: original(place, name) if name == "a" else "nowhere://x")
    with pytest.raises(Exception):
        tables.write_tables({"a": numbers, "b": numbers}, folder)
    monkeypatch.undo()
    with pytest.raises(ValueError, match="unfinished"):
        tables.read_table(spark, folder, "a")
    whole = fresh_location(spark, "version")
    tables.write_tables({"a": numbers}, whole)
    assert tables.last_version(spark) == whole and tables.read_table(spark, whole, "a").count() == 3
    raw = fresh_location(spark, "raw")
    numbers.write.parquet(f"{raw}/a.parquet")
    assert tables.read_table(spark, raw, "a").count() == 3


def _concepts(spark, *rows):
    return spark.createDataFrame([(i, name, "Condition", "V", "C", "S", str(i), None, None, reason) for i, name, reason in rows], CONCEPT)


def test_two_merges_keep_both_histories(spark):
    none = {
        "vocab_relationship": spark.createDataFrame([], "concept_id_1 long, concept_id_2 long, relationship_id string, invalid_reason string"),
        "vocab_ancestor": spark.createDataFrame([], "ancestor_concept_id long, descendant_concept_id long"),
    }
    start = _concepts(spark, (1, "one", None), (2, "two", None), (3, "three", None))
    first = merge_release({"vocab_concept": start, **none}, {"vocab_concept": _concepts(spark, (1, "ONE", None), (2, "two", None), (4, "four", None)), **none}, "2026-01-01")
    report = {r["table_name"]: r.asDict() for r in first.changes.collect()}["vocab_concept"]
    assert (report["added"], report["changed"], report["unchanged"], report["kept"], report["rows_after"]) == (1, 1, 1, 1, 4)
    second = merge_release(first.tables, {"vocab_concept": _concepts(spark, (2, "two", "D")), **none}, "2026-07-01", first.concept_history)
    history = [(r["concept_id"], r["concept_name"], str(r["superseded_on"]), r["change"]) for r in second.concept_history.collect()]
    assert sorted(history) == [(1, "one", "2026-01-01", "changed"), (2, "two", "2026-07-01", "deprecated")]


def test_a_resumed_import_keeps_finished_rows(spark):
    place = data_dir("sf0.001")
    catalog, concept, relationship = (tables.read_table(spark, place, t) for t in ("catalog_concept", "vocab_concept", "vocab_relationship"))
    node = catalog.filter("UiDisplayName = 'Chronic circulatory conditions'").first()["Id"]

    def run(state, day, resume=False):
        return import_hierarchy(state, concept, relationship, node, 10000, "Has ", "condition_concept_id", run_id="t", as_of=f"2026-01-{day} 00:00:00", resume=resume)

    whole = run(catalog, "01")
    assert whole.new_rows.count() > 3
    edited, lost = sorted(r["Id"] for r in whole.new_rows.select("Id").collect())[:2]
    state = whole.catalog.filter(F.col("Id") != lost).withColumn("UiDisplayName", F.when(F.col("Id") == edited, "Edited").otherwise(F.col("UiDisplayName")))
    state = state.withColumn("ParentId", F.when(F.col("Id") != edited, F.col("ParentId")).otherwise(F.lit(None)))
    for day in ("02", "03"):
        result = run(state, day, resume=True)
        assert result.new_rows.count() == (1 if day == "02" else 0)
        state = result.catalog
    before, after = ({r["Id"]: r for r in c.collect()} for c in (whole.catalog, state))
    assert after.keys() == before.keys()
    assert {i for i in before if after[i] != before[i]} == {edited, lost}
    assert after[edited]["ParentId"] == before[edited]["ParentId"] and after[edited]["AddDateTime"] == before[edited]["AddDateTime"]
    assert after[edited]["UiDisplayName"] == "Edited" and str(after[lost]["AddDateTime"]).startswith("2026-01-02")


def test_an_unlimited_walk_fails_on_a_small_cycle_at_once(spark, monkeypatch):
    stored, original = [], graph.materialize
    monkeypatch.setattr(graph, "materialize", lambda df: stored.append(1) or original(df))
    counts = []
    for others in (20, 2000):
        edges = spark.createDataFrame([(0, 1), (1, 2), (2, 1)] + [(0, i) for i in range(10, others)], "parent long, child long")
        stored.clear()
        with pytest.raises(HierarchyError):
            graph.walk_levels(edges, spark.createDataFrame([(0,)], "node long"), max_depth=None)
        counts.append(len(stored))
    assert counts[0] == counts[1] < 15


def test_a_walk_that_ends_early_needs_no_search_for_cycles(spark, monkeypatch):
    searched, original = [], graph.has_reachable_cycle
    monkeypatch.setattr(graph, "has_reachable_cycle", lambda *args: searched.append(1) or original(*args))
    start = spark.createDataFrame([(0,)], "node long")
    chain = spark.createDataFrame([(i, i + 1) for i in range(9)], "parent long, child long")
    for limit, searches in ((graph.LEVELS_BEFORE_SEARCH, 0), (8, 1)):
        monkeypatch.setattr(graph, "LEVELS_BEFORE_SEARCH", limit)
        searched.clear()
        assert graph.walk_levels(chain, start, max_depth=None).depth == 9
        assert len(searched) == searches


def test_indexed_words_are_letters_and_digits(spark):
    text = spark.createDataFrame([("(caf\u00e9-au-lait) Stage 2, stage",), ("--",), (None,)], "t string")
    assert [r[0] for r in text.select(search_index.words("t")).collect()] == [["2", "au", "caf\u00e9", "lait", "stage"], [], []]
