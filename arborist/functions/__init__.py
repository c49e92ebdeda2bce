"""Column expressions shared by the operators."""

from arborist.functions.allowlist import allow_list_filter, parse_allow_list
from arborist.functions.labels import (
    display_name,
    display_text,
    external_code,
    external_concept_id,
    external_id,
    guid_from_text,
    membership_predicate,
    relationship_key,
)

__all__ = [
    "allow_list_filter",
    "parse_allow_list",
    "display_name",
    "display_text",
    "external_code",
    "external_concept_id",
    "external_id",
    "guid_from_text",
    "membership_predicate",
    "relationship_key",
]
