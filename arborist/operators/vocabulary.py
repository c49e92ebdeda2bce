"""The vocabulary's hierarchy: Subsumes edges, allow-list filters and mappings.

A hierarchy edge is a relationship row whose id, lower-cased and right-trimmed,
is ``subsumes``; ``concept_id_1`` is the parent.  Validity dates and flags are
not tested, and rows whose ends name no concept are dropped by inner joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.functions.allowlist import allow_list_filter, combine
from arborist.functions.labels import relationship_key

SUBSUMES = "subsumes"
IS_A = "is a"
MAPS_TO = "maps to"

EDGE_COLUMNS = (
    "parent_concept_id", "parent_concept_name", "parent_concept_code",
    "child_concept_id", "child_concept_name", "child_concept_code",
)


def relationship_pairs(relationship: DataFrame, relationship_id: str) -> DataFrame:
    """Distinct (``parent``, ``child``) = (concept_id_1, concept_id_2) of one type."""
    return (
        relationship.filter(relationship_key("relationship_id") == relationship_id)
        .select(F.col("concept_id_1").alias("parent"), F.col("concept_id_2").alias("child"))
        .distinct()
    )


def filter_concepts(concept: DataFrame, domains: str | None = "", classes: str | None = "") -> DataFrame:
    """Concepts whose domain and class both pass their allow-lists.

    Wildcards add no filter.  List items are trimmed and compared with the
    lower-cased, right-trimmed value; a NULL value fails a list.
    """
    predicate = combine(
        allow_list_filter("domain_id", domains), allow_list_filter("concept_class_id", classes)
    )
    return concept if predicate is None else concept.filter(predicate)


def subsumes_edges(
    concept: DataFrame,
    relationship: DataFrame,
    domains: str | None = "",
    classes: str | None = "",
) -> DataFrame:
    """Distinct Subsumes pairs (``parent``, ``child``) whose two ends are concepts.

    Only children passing the allow-lists are kept; parents are not tested.
    """
    pairs = relationship_pairs(relationship, SUBSUMES)
    parents = concept.select(F.col("concept_id").alias("parent"))
    children = filter_concepts(concept, domains, classes).select(F.col("concept_id").alias("child"))
    return pairs.join(parents, "parent", "left_semi").join(children, "child", "left_semi")


def label_edges(pairs: DataFrame, concept: DataFrame) -> DataFrame:
    """Attach id, name and code of both ends to (``parent``, ``child``) pairs."""
    # Names are long: a table that is small when compressed would be a large broadcast.
    names = concept.select("concept_id", "concept_name", "concept_code").hint("merge")
    p = names.select(
        F.col("concept_id").alias("parent"),
        F.col("concept_name").alias("parent_concept_name"),
        F.col("concept_code").alias("parent_concept_code"),
    )
    c = names.select(
        F.col("concept_id").alias("child"),
        F.col("concept_name").alias("child_concept_name"),
        F.col("concept_code").alias("child_concept_code"),
    )
    return (
        pairs.join(p, "parent")
        .join(c, "child")
        .select(
            F.col("parent").alias("parent_concept_id"), "parent_concept_name", "parent_concept_code",
            F.col("child").alias("child_concept_id"), "child_concept_name", "child_concept_code",
        )
    )


def hierarchy_edges(
    concept: DataFrame,
    relationship: DataFrame,
    domains: str | None = "",
    classes: str | None = "",
) -> DataFrame:
    """Every distinct Subsumes edge with the id, name and code of both ends."""
    return label_edges(subsumes_edges(concept, relationship, domains, classes), concept)


def standard_mappings(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """Live 'Maps to' pairs (``source``, ``target``) whose target is a standard concept."""
    live = relationship.filter(F.col("invalid_reason").isNull())
    standard = concept.filter(F.col("standard_concept") == "S").select(F.col("concept_id").alias("target"))
    return (
        relationship_pairs(live, MAPS_TO)
        .withColumnsRenamed({"parent": "source", "child": "target"})
        .join(standard, "target", "left_semi")
    )
