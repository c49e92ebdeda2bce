"""Misspelt searches and overlaps of large cohorts, on rows made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from arborist.operators.word_search import search_nodes
from arborist.plans.saved_queries import cohort_sketches, estimated_overlaps


def test_misspelt_names_find_their_nodes_in_order(spark):
    nodes = {
        "a": "Has chronic asthma", "b": "Asthma, chronic!", "c": "chronic asthma asthma of lung", "d": "Has asthm chronic",
        "e": "acute asthma", "f": "Flu", "g": None, "h": "éclair", "i": "form", "j": "from",
    }
    searches = {
        1: "ASTHMA chronic", 2: "chronci asthma", 3: "astma", 4: "flue", 5: "fl", 6: "eclair", 7: "--", 8: None, 9: "from", 10: "asthma xyzzy", 11: "asthmaaa",
    }
    frames = [spark.createDataFrame([(str(k), v) for k, v in d.items()], "Id string, text string") for d in (searches, nodes)]
    found = {}
    for r in sorted(search_nodes(*frames, count=3).collect(), key=lambda r: (int(r["Id"]), r["rank"])):
        found.setdefault(int(r["Id"]), []).append((r["node_id"], r["misspelt_words"]))
    assert found == {
        1: [("b", 0), ("a", 0), ("c", 0)],
        2: [("b", 1), ("a", 1), ("c", 1)],
        3: [("b", 1), ("e", 1), ("a", 1)],
        4: [("f", 1)],
        6: [("h", 1)],
        9: [("j", 0), ("i", 1)],
    }


def test_common_words_bring_the_best_names_of_all_blocks(spark, monkeypatch):
    monkeypatch.setattr("arborist.operators.word_search.BLOCK", 3)
    names = [(f"{i:03}", "pain " + " ".join(f"w{j}" for j in range(40 - i % 40))) for i in range(120)]
    nodes = spark.createDataFrame(names, "Id string, text string")
    searches = spark.createDataFrame([("x", "Pain"), ("y", "pain, PAIN"), ("z", "pian")], "Id string, text string")
    found = sorted(tuple(r) for r in search_nodes(searches, nodes, count=4).collect())
    assert found == [(s, i + 1, n, int(s == "z")) for s in "xyz" for i, n in enumerate(["039", "079", "119", "038"])]


def test_overlap_of_large_cohorts_is_close(spark):
    persons = spark.range(150_000).select(F.col("id").alias("person_id"), F.when(F.col("id") < 90_000, 1).otherwise(2).cast("long").alias("condition_concept_id"))
    facts = persons.unionByName(spark.range(60_000, 90_000).select(F.col("id").alias("person_id"), F.lit(2).cast("long").alias("condition_concept_id")))
    ancestor = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "ancestor_concept_id long, descendant_concept_id long")
    concepts = ancestor.select(F.col("ancestor_concept_id").alias("concept_id"))
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "concept_a long, concept_b long")
    shared = {r["concept_b"]: r["shared_persons"] for r in estimated_overlaps(pairs, cohort_sketches(facts, ancestor, concepts)).collect()}
    assert abs(shared[2] - 30_000) <= 0.02 * 150_000 and shared[3] == 0
