"""Which condition facts lie at or below a concept, and roll-ups along the hierarchy.

A fact is under concept X when the ancestor closure holds the pair
(X, the fact's concept); X itself counts only through its self pair.  The
closure is the vocabulary's shipped ancestor table, or one derived with
:func:`arborist.plans.vocabulary.derived_closure`.

Facts are the largest table and skewed: one concept codes about a tenth of
them.  Roll-ups therefore reduce facts per concept *before* the join with
the closure (distinct (concept, person) pairs, per-concept counts or
per-concept sketches), so the join multiplies small per-concept rows by
each concept's ancestors instead of multiplying every fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.functions.labels import EXTERNAL_ID_PATTERN


def closure_pairs(ancestor: DataFrame) -> DataFrame:
    """Distinct (``ancestor_concept_id``, ``descendant_concept_id``) pairs."""
    return ancestor.select("ancestor_concept_id", "descendant_concept_id").distinct()


def select_by_concept(
    facts: DataFrame, concept_column: str, ancestor: DataFrame, concept_id: int
) -> DataFrame:
    """Facts coded at or below ``concept_id``, each input row once, columns unchanged."""
    below = ancestor.filter(F.col("ancestor_concept_id") == concept_id).select(
        F.col("descendant_concept_id").alias("_code")
    )
    return facts.join(below, facts[concept_column] == below["_code"], "left_semi")


def facts_under(
    facts: DataFrame, ancestor: DataFrame, concepts: DataFrame | None = None, concept_column: str = "condition_concept_id"
) -> DataFrame:
    """Facts paired with each ancestor they lie under (column ``ancestor_concept_id``).

    ``concepts`` (column ``concept_id``) limits the ancestors considered.
    A fact appears once per ancestor it lies under.
    """
    pairs = closure_pairs(ancestor)
    if concepts is not None:
        pairs = pairs.join(
            concepts.select(F.col("concept_id").alias("ancestor_concept_id")), "ancestor_concept_id", "left_semi"
        )
    return facts.join(pairs, facts[concept_column] == pairs["descendant_concept_id"]).drop("descendant_concept_id")


def rollup_counts(
    facts: DataFrame, ancestor: DataFrame, concepts: DataFrame | None = None, by: tuple[str, ...] = ()
) -> DataFrame:
    """Per ancestor with facts under it: distinct persons, distinct occurrences, rows.

    ``by`` names further columns of ``facts`` to count by.  Persons are reduced
    to distinct (concept, person) pairs, which carry the row counts, before they
    meet the closure.  Nearly all occurrences are coded with one concept only;
    they lie under an ancestor once and add up as plain counts per concept.  Only
    occurrences coded with several concepts are copied to their ancestors and
    counted as distinct.
    """
    code, occurrence = "condition_concept_id", "condition_occurrence_id"
    under = ["ancestor_concept_id", *by]
    persons = facts.groupBy(code, *by, "person_id").agg(F.count(F.lit(1)).alias("_rows"))
    counts = facts_under(persons, ancestor, concepts).groupBy(under).agg(
        F.countDistinct("person_id").alias("person_count"), F.sum("_rows").cast("bigint").alias("row_count")
    )
    coded = facts.groupBy(occurrence, *by).agg(F.min(code).alias(code), F.max(code).alias("_last"))
    single = coded.filter(F.col(code) == F.col("_last")).groupBy(code, *by).agg(F.count(F.lit(1)).alias("_n"))
    several = coded.filter(F.col(code) < F.col("_last")).select(occurrence).distinct()
    several = facts.join(several, occurrence, "left_semi").groupBy(occurrence, *by).agg(F.collect_set(code).alias("_codes"))
    several = several.filter(F.size("_codes") > 1).select(occurrence, *by, F.explode("_codes").alias(code))
    occurrences = (
        facts_under(single, ancestor, concepts).select(*under, "_n")
        .unionByName(
            facts_under(several, ancestor, concepts).select(*under, occurrence).distinct().select(*under, F.lit(1).cast("bigint").alias("_n"))
        )
        .groupBy(under)
        .agg(F.sum("_n").alias("occurrence_count"))
    )
    return counts.join(occurrences, under).select(
        F.col("ancestor_concept_id").alias("concept_id"), *by, "person_count", "occurrence_count", "row_count"
    )


def approx_person_counts(
    facts: DataFrame, ancestor: DataFrame, lg_config_k: int = 16
) -> DataFrame:
    """Estimated distinct persons at or below every concept with facts.

    One HyperLogLog sketch is built per concept (map-side, mergeable) and the
    sketches of each ancestor's descendants are unioned, so the facts are
    scanned once and never joined with the closure.  ``lg_config_k=16``
    gives a relative standard error of about 0.4%; small counts are nearly
    exact.
    """
    sketches = facts.groupBy("condition_concept_id").agg(
        F.hll_sketch_agg("person_id", lg_config_k).alias("_sketch")
    )
    return (
        facts_under(sketches, ancestor)
        .groupBy("ancestor_concept_id")
        .agg(F.hll_union_agg("_sketch").alias("_sketch"))
        .select(
            F.col("ancestor_concept_id").alias("concept_id"),
            F.hll_sketch_estimate("_sketch").cast("double").alias("person_estimate"),
        )
    )


def predicate_targets(catalog: DataFrame) -> DataFrame:
    """The (column, concept) a stored membership predicate tests, for each catalog row.

    Recognises only the predicate text the import writes; rows with other
    text yield NULLs.  The text is never executed.
    """
    pattern = (
        r"^EXISTS \(SELECT 1 FROM concept_ancestor ca WHERE ca\.descendant_concept_id = @\.([A-Za-z_][A-Za-z0-9_]*)"
        r" AND ca\.ancestor_concept_id = ([0-9]+)\)$"
    )
    col = F.regexp_extract("SqlSetWhere", pattern, 1)
    cid = F.regexp_extract("SqlSetWhere", pattern, 2)
    return catalog.select(
        "Id",
        F.when(col != "", col).alias("fact_column"),
        F.when(cid != "", cid).try_cast("bigint").alias("concept_id"),
    )


def catalog_concepts(catalog: DataFrame) -> DataFrame:
    """Catalog rows standing for a vocabulary concept, from their external key."""
    digits = F.regexp_extract("ExternalId", EXTERNAL_ID_PATTERN, 1)
    return catalog.select("Id", F.when(digits != "", digits).try_cast("bigint").alias("concept_id")).filter(
        F.col("concept_id").isNotNull()
    )
