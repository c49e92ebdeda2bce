"""Jobs over the concepts that saved queries combine.

A saved query combines two concepts when it depends on catalog nodes that stand
for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.operators import membership
from arborist.session import fresh_location, materialize
from arborist.sources.tables import read_table, write_tables

# A sketch keeps 2^15 persons; the error of an overlap is then about 0.6 % of all persons of the two cohorts.
SKETCH_SIZE = 15


def combined_concepts(spark: SparkSession, location: str) -> DataFrame:
    """Distinct pairs ``concept_a`` < ``concept_b`` that some saved query combines."""
    nodes = membership.catalog_concepts(read_table(spark, location, "catalog_concept")).withColumnRenamed("Id", "DependsOn")
    uses = read_table(spark, location, "query_concept_dependency").join(nodes, "DependsOn").select("QueryId", "concept_id").distinct()
    a, b = (uses.withColumnRenamed("concept_id", c) for c in ("concept_a", "concept_b"))
    return a.join(b, "QueryId").filter("concept_a < concept_b").select("concept_a", "concept_b").distinct()


def closest_common_ancestors(spark: SparkSession, location: str) -> DataFrame:
    """For every two concepts that a query combines, the closest concepts above both.

    A common ancestor is left out if it lies above another one.  As concepts can have
    several parents, more than one can be left.
    """
    closure = read_table(spark, location, "vocab_ancestor").groupBy("ancestor_concept_id", "descendant_concept_id").agg(
        F.min("min_levels_of_separation").alias("levels")
    )
    above = {
        c: closure.select("ancestor_concept_id", F.col("descendant_concept_id").alias(f"concept_{c}"), F.col("levels").alias(f"levels_{c}"))
        for c in ("a", "b")
    }
    pairs = combined_concepts(spark, location)
    common = materialize(pairs.join(above["a"], "concept_a").join(above["b"], ["concept_b", "ancestor_concept_id"]))
    higher = closure.filter("ancestor_concept_id != descendant_concept_id").select(
        F.col("descendant_concept_id").alias("lower"), "ancestor_concept_id"
    )
    key = ["concept_a", "concept_b", "ancestor_concept_id"]
    covering = common.select("concept_a", "concept_b", F.col("ancestor_concept_id").alias("lower")).join(higher, "lower").select(key)
    return common.join(covering, key, "left_anti").select(*key, "levels_a", "levels_b")


def cohort_sketches(facts: DataFrame, ancestor: DataFrame, concepts: DataFrame) -> DataFrame:
    """One theta sketch of the persons below each of the ``concepts`` (``concept_id``, ``sketch``).

    Facts are reduced to a sketch per code before they meet the closure.  Concepts
    without persons have no row.
    """
    coded = facts.groupBy("condition_concept_id").agg(F.theta_sketch_agg("person_id", SKETCH_SIZE).alias("sketch"))
    below = membership.facts_under(coded, ancestor, concepts)
    return below.groupBy(F.col("ancestor_concept_id").alias("concept_id")).agg(F.theta_union_agg("sketch", SKETCH_SIZE).alias("sketch"))


def estimated_overlaps(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """How many persons two cohorts share, for pairs ``concept_a`` and ``concept_b``, from stored sketches alone."""
    a, b = (sketches.select(F.col("concept_id").alias(f"concept_{c}"), F.col("sketch").alias(c)) for c in ("a", "b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double")
    return pairs.join(a, "concept_a", "left").join(b, "concept_b", "left").select(
        "concept_a", "concept_b", F.when(F.col("a").isNull() | F.col("b").isNull(), 0.0).otherwise(shared).alias("shared_persons")
    )


def cohort_overlaps(spark: SparkSession, location: str, *, output: str | None = None) -> DataFrame:
    """About how many patients any two concepts share that a saved query combines.

    The sketches of all catalog concepts are written as table ``cohort_sketch``;
    :func:`estimated_overlaps` answers any other pair from them, without the facts.
    """
    concepts = membership.catalog_concepts(read_table(spark, location, "catalog_concept")).select("concept_id").distinct()
    sketches = cohort_sketches(read_table(spark, location, "condition_occurrence"), read_table(spark, location, "vocab_ancestor"), concepts)
    stored = write_tables({"cohort_sketch": sketches}, output or fresh_location(spark, "cohort-sketches"))["cohort_sketch"]
    return estimated_overlaps(combined_concepts(spark, location), stored)


# Reference SQL (DuckDB, tables registered as views under their names).

_PAIRS_SQL = """
node AS (SELECT Id, CAST(regexp_extract(ExternalId, '^OMOP:([0-9]+):', 1) AS BIGINT) AS c
         FROM catalog_concept WHERE regexp_matches(ExternalId, '^OMOP:[0-9]+:')),
used AS (SELECT DISTINCT QueryId, c FROM query_concept_dependency JOIN node ON Id = DependsOn),
pair AS (SELECT DISTINCT a.c AS concept_a, b.c AS concept_b FROM used a JOIN used b ON a.QueryId = b.QueryId AND a.c < b.c),
closure AS (SELECT ancestor_concept_id AS x, descendant_concept_id AS c, min(min_levels_of_separation) AS n FROM vocab_ancestor GROUP BY 1, 2)"""

COMMON_ANCESTORS_SQL = f"""
WITH {_PAIRS_SQL},
common AS (SELECT p.*, a.x, a.n AS levels_a, b.n AS levels_b FROM pair p
           JOIN closure a ON a.c = concept_a JOIN closure b ON b.c = concept_b AND b.x = a.x)
SELECT concept_a, concept_b, x AS ancestor_concept_id, levels_a, levels_b FROM common o
WHERE NOT EXISTS (SELECT 1 FROM common i JOIN closure k ON k.c = i.x
                  WHERE i.concept_a = o.concept_a AND i.concept_b = o.concept_b AND i.x <> o.x AND k.x = o.x)
"""

# The exact numbers that the estimates are close to, with the size of both cohorts together.
SHARED_PERSONS_SQL = f"""
WITH {_PAIRS_SQL},
person AS (SELECT DISTINCT x, person_id FROM condition_occurrence JOIN closure ON c = condition_concept_id
           WHERE x IN (SELECT concept_a FROM pair UNION SELECT concept_b FROM pair)),
total AS (SELECT x, count(*) AS n FROM person GROUP BY 1),
shared AS (SELECT concept_a, concept_b, count(*) AS n FROM pair JOIN person a ON a.x = concept_a
           JOIN person b ON b.x = concept_b AND b.person_id = a.person_id GROUP BY 1, 2)
SELECT p.*, coalesce(s.n, 0) AS shared_persons, coalesce(a.n, 0) + coalesce(b.n, 0) - coalesce(s.n, 0) AS all_persons
FROM pair p LEFT JOIN shared s USING (concept_a, concept_b) LEFT JOIN total a ON a.x = concept_a LEFT JOIN total b ON b.x = concept_b
"""
