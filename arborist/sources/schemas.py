"""Declared schemas of the vocabulary, catalog, dependent and fact tables.

Integer ids of the vocabulary and the facts are 64-bit.  Catalog ids are
lower-case 36-character GUID strings; Spark has no UUID type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VOCAB_CONCEPT = _schema(
    ("concept_id", _L), ("concept_name", _S), ("domain_id", _S), ("vocabulary_id", _S),
    ("concept_class_id", _S), ("standard_concept", _S), ("concept_code", _S),
    ("valid_start_date", _D), ("valid_end_date", _D), ("invalid_reason", _S),
)

VOCAB_RELATIONSHIP = _schema(
    ("concept_id_1", _L), ("concept_id_2", _L), ("relationship_id", _S),
    ("valid_start_date", _D), ("valid_end_date", _D), ("invalid_reason", _S),
)

VOCAB_ANCESTOR = _schema(
    ("ancestor_concept_id", _L), ("descendant_concept_id", _L),
    ("min_levels_of_separation", _I), ("max_levels_of_separation", _I),
)

CATALOG_CONCEPT = _schema(
    ("Id", _S), ("ParentId", _S), ("RootId", _S), ("ExternalId", _S), ("ExternalParentId", _S),
    ("IsParent", _B), ("SqlSetId", _I), ("SqlSetWhere", _S), ("UiDisplayName", _S),
    ("UiDisplayText", _S), ("AddDateTime", _TS), ("ContentLastUpdateDateTime", _TS),
)

PANEL_FILTER = _schema(
    ("Id", _L), ("ConceptId", _S), ("IsInclusion", _B), ("UiDisplayText", _S),
    ("UiDisplayDescription", _S),
)

QUERY_CONCEPT_DEPENDENCY = _schema(("QueryId", _S), ("DependsOn", _S))

CONCEPT_CONSTRAINT = _schema(("ConceptId", _S), ("ConstraintId", _I), ("ConstraintValue", _S))

CONCEPT_SPECIALIZATION_GROUP = _schema(
    ("ConceptId", _S), ("SpecializationGroupId", _L), ("OrderId", _I),
)

CONCEPT_TOKENIZED_INDEX = _schema(("ConceptId", _S), ("JoinedTokens", _S))

CONCEPT_FORWARD_INDEX = _schema(("Word", _S), ("ConceptId", _S), ("RootId", _S))

CONDITION_OCCURRENCE = _schema(
    ("condition_occurrence_id", _L), ("person_id", _L), ("condition_concept_id", _L),
    ("condition_start_date", _D), ("condition_start_datetime", _TS), ("condition_end_date", _D),
    ("condition_type_concept_id", _L), ("visit_occurrence_id", _L),
    ("condition_source_value", _S), ("condition_source_concept_id", _L), ("loaded_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "vocab_concept": VOCAB_CONCEPT,
    "vocab_relationship": VOCAB_RELATIONSHIP,
    "vocab_ancestor": VOCAB_ANCESTOR,
    "catalog_concept": CATALOG_CONCEPT,
    "panel_filter": PANEL_FILTER,
    "query_concept_dependency": QUERY_CONCEPT_DEPENDENCY,
    "concept_constraint": CONCEPT_CONSTRAINT,
    "concept_specialization_group": CONCEPT_SPECIALIZATION_GROUP,
    "concept_tokenized_index": CONCEPT_TOKENIZED_INDEX,
    "concept_forward_index": CONCEPT_FORWARD_INDEX,
    "condition_occurrence": CONDITION_OCCURRENCE,
}

# Columns without which an operator cannot run; other declared columns are
# optional and pass through when present.
REQUIRED: dict[str, tuple[str, ...]] = {
    "vocab_concept": ("concept_id", "concept_name", "concept_code", "domain_id", "concept_class_id"),
    "vocab_relationship": ("concept_id_1", "concept_id_2", "relationship_id"),
    "vocab_ancestor": ("ancestor_concept_id", "descendant_concept_id"),
    "catalog_concept": ("Id", "ParentId", "RootId"),
    "panel_filter": ("ConceptId",),
    "query_concept_dependency": ("DependsOn",),
    "concept_constraint": ("ConceptId",),
    "concept_specialization_group": ("ConceptId",),
    "concept_tokenized_index": ("ConceptId",),
    "concept_forward_index": ("ConceptId", "RootId"),
    "condition_occurrence": ("condition_occurrence_id", "person_id", "condition_concept_id"),
}

# The tables that refer to catalog ids, in the order a delete purges them.
DEPENDENT_TABLES = (
    "panel_filter",
    "query_concept_dependency",
    "concept_constraint",
    "concept_specialization_group",
    "concept_tokenized_index",
    "concept_forward_index",
)

CATALOG_STATE_TABLES = ("catalog_concept",) + DEPENDENT_TABLES

# Which column of which dependent table refers to a catalog id.  A row goes
# with a deleted id when any of its rules matches.
REFERENCE_RULES: tuple[tuple[str, str], ...] = (
    ("panel_filter", "ConceptId"),
    ("query_concept_dependency", "DependsOn"),
    ("concept_constraint", "ConceptId"),
    ("concept_specialization_group", "ConceptId"),
    ("concept_tokenized_index", "ConceptId"),
    ("concept_forward_index", "ConceptId"),
    ("concept_forward_index", "RootId"),
)


def reference_columns(table: str) -> tuple[str, ...]:
    """The columns of ``table`` that hold catalog ids."""
    return tuple(col for name, col in REFERENCE_RULES if name == table)
