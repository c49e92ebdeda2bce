"""Physical plan checks: no Python UDF, no nested-loop purge, no one-partition numbering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arborist.operators import numbering, pruning
from arborist.operators.graph import walk_levels
from arborist.operators.vocabulary import label_edges
from arborist.plans import catalog as C
from arborist.plans import facts as Fa
from arborist.plans import imports as I
from arborist.plans import vocabulary as V
from arborist.session import materialize

from .conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        I.reachable_edges, I.concept_labels, C.catalog_paths, C.delete_impact, V.ancestor_closure,
        Fa.concept_rollup_counts, Fa.approx_patient_counts, Fa.dedupe_condition_facts, Fa.predict_unmapped_concepts,
        Fa.evaluate_catalog_predicates,
    ],
)
def test_jobs_run_without_python_udfs(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_purge_plans_hash_joins(spark):
    ids = spark.range(100).select(F.col("id").cast("string").alias("Id"))
    forward = spark.range(1000).select(
        F.lit("w").alias("Word"), (F.col("id") % 200).cast("string").alias("ConceptId"),
        (F.col("id") % 300).cast("string").alias("RootId"),
    )
    purged = pruning.purge_references({"concept_forward_index": forward}, ids)["concept_forward_index"]
    text = plan_text(purged)
    assert "NestedLoopJoin" not in text
    assert text.count("Join") >= 2


def test_numbering_keeps_partitions(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(8)
    numbered = numbering.number_rows(df, ["k"])
    rows = numbered.collect()
    assert sorted(r["row_id"] for r in rows) == list(range(1, 5001))
    assert all(r["row_id"] == r["k"] + 1 for r in rows)
    # the rows stay spread over partitions; only the per-partition counts meet in one place
    assert numbered.rdd.getNumPartitions() > 1


def test_scans_prune_columns(spark):
    df = Fa.select_by_concept(spark, data_dir("sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in text or "ReadSchema" in text
    closure_scan = [line for line in text.splitlines() if "vocab_ancestor" in line]
    assert all("min_levels_of_separation" not in line for line in closure_scan)


def test_stored_tables_have_no_more_partitions_than_their_rows_need(spark):
    edges = spark.range(60).selectExpr("id AS parent", "id + 1 AS child").repartition(30)
    walk = walk_levels(edges, spark.range(1).withColumnRenamed("id", "node"))
    assert walk.depth == 60 and walk.levels.rdd.getNumPartitions() <= 8
    assert materialize(edges).rdd.getNumPartitions() == 1


def test_concept_names_are_not_sent_to_every_task(spark):
    concept = spark.range(50).selectExpr("id AS concept_id", "'name ' || id AS concept_name", "'c' AS concept_code")
    labelled = label_edges(spark.range(9).selectExpr("id AS parent", "id + 1 AS child"), concept)
    text = plan_text(labelled)
    assert "Broadcast" not in text and "SortMergeJoin" in text
    assert sorted(r["child_concept_name"] for r in labelled.collect()) == [f"name {i}" for i in range(1, 10)]
