"""Every exact job against its reference SQL in DuckDB over the same tables.

Runs on the small scale and on the odd tables (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from arborist.plans import catalog as C
from arborist.plans import facts as Fa
from arborist.plans import imports as I
from arborist.plans import releases as R
from arborist.plans import saved_queries as Q
from arborist.plans import vocabulary as V

from .conftest import assert_same_rows, data_dir, duck

PAIRS = {
    "vocabulary_release_diff": (R.vocabulary_release_diff, R.RELEASE_DIFF_SQL),
    "release_cohort_changes": (R.release_cohort_changes, R.COHORT_CHANGES_SQL),
    "saved_queries_at_risk": (R.saved_queries_at_risk, R.QUERIES_AT_RISK_SQL),
    "closest_common_ancestors": (Q.closest_common_ancestors, Q.COMMON_ANCESTORS_SQL),
    "concurrent_conditions": (Fa.concurrent_conditions, Fa.CONCURRENT_CONDITIONS_SQL),
    "search_catalog": (C.search_catalog, C.CATALOG_SEARCH_SQL),
    "catalog_intervals": (C.catalog_intervals, C.CATALOG_INTERVALS_SQL),
    "update_ancestor_closure": (R.update_ancestor_closure, R.CLOSURE_CHANGES_SQL),
    "evaluate_catalog_predicates": (Fa.evaluate_catalog_predicates, Fa.PREDICATE_PATIENTS_SQL),
    "concept_path_explain": (Fa.concept_path_explain, Fa.CONCEPT_PATHS_SQL),
    "condition_eras": (Fa.condition_eras, Fa.CONDITION_ERAS_SQL),
    "prune_empty_nodes": (C.prune_empty_nodes, C.NON_EMPTY_CATALOG_SQL),
    "reachable_edges": (I.reachable_edges, I.REACHABLE_EDGES_SQL),
    "reachable_edges_filtered": (I.reachable_edges_filtered, I.REACHABLE_EDGES_FILTERED_SQL),
    "hierarchy_edges": (I.hierarchy_edges, I.HIERARCHY_EDGES_SQL),
    "filter_concepts": (I.filter_concepts, I.FILTERED_CONCEPTS_SQL),
    "resolve_catalog_root": (I.resolve_catalog_root, I.CATALOG_ROOT_SQL),
    "resolve_vocabulary_root": (I.resolve_vocabulary_root, I.VOCABULARY_ROOT_SQL),
    "concept_labels": (I.concept_labels, I.CONCEPT_LABELS_SQL),
    "validate_import_request": (I.validate_import_request, I.SOUND_REQUEST_SQL),
    "import_summary": (I.import_summary, I.IMPORT_SUMMARY_SQL),
    "import_diff": (I.import_diff, I.IMPORT_DIFF_SQL),
    "import_hierarchy": (I.import_hierarchy, I.IMPORTED_CATALOG_SQL),
    "descendants": (C.descendants, C.DESCENDANTS_SQL),
    "count_descendants": (C.count_descendants, C.DESCENDANT_COUNT_SQL),
    "catalog_paths": (C.catalog_paths, C.CATALOG_PATHS_SQL),
    "catalog_root_mismatch": (C.catalog_root_mismatch, C.ROOT_MISMATCH_SQL),
    "catalog_subtree_sizes": (C.catalog_subtree_sizes, C.SUBTREE_SIZES_SQL),
    "catalog_orphans": (C.catalog_orphans, C.ORPHANS_SQL),
    "catalog_unlinked_rows": (C.catalog_unlinked_rows, C.UNLINKED_ROWS_SQL),
    "catalog_duplicate_external_ids": (C.catalog_duplicate_external_ids, C.DUPLICATE_EXTERNAL_IDS_SQL),
    "dangling_dependent_references": (C.dangling_dependent_references, C.DANGLING_REFERENCES_SQL),
    "load_catalog_state": (C.load_catalog_state, C.CATALOG_STATE_SQL),
    "delete_children": (C.delete_children, C.DELETE_CHILDREN_SQL),
    "prune_orphan_subtrees": (C.prune_orphan_subtrees, C.PRUNE_ORPHANS_SQL),
    "export_subtree": (C.export_subtree, C.EXPORTED_SUBTREE_SQL),
    "delete_impact": (C.delete_impact, C.DELETE_IMPACT_SQL),
    "relink_unlinked_rows": (C.relink_unlinked_rows, C.RELINKED_CATALOG_SQL),
    "refresh_catalog_labels": (C.refresh_catalog_labels, C.LABEL_CHANGES_SQL),
    "deprecated_concepts_in_catalog": (C.deprecated_concepts_in_catalog, C.STALE_CONCEPTS_SQL),
    "rebuild_search_index": (C.rebuild_search_index, C.REBUILT_TOKEN_INDEX_SQL),
    "search_index_drift": (C.search_index_drift, C.SEARCH_INDEX_DRIFT_SQL),
    "ancestor_closure": (V.ancestor_closure, V.DERIVED_CLOSURE_SQL),
    "closure_discrepancies": (V.closure_discrepancies, V.CLOSURE_DISCREPANCIES_SQL),
    "hierarchy_cycles": (V.hierarchy_cycles, V.HIERARCHY_CYCLES_SQL),
    "concept_descendant_counts": (V.concept_descendant_counts, V.DESCENDANT_COUNTS_SQL),
    "concept_depths": (V.concept_depths, V.CONCEPT_DEPTHS_SQL),
    "meaningless_concept_names": (V.meaningless_concept_names, V.MEANINGLESS_NAMES_SQL),
    "vocabulary_dangling_relationships": (V.vocabulary_dangling_relationships, V.DANGLING_RELATIONSHIPS_SQL),
    "missing_reverse_relationships": (V.missing_reverse_relationships, V.MISSING_REVERSE_SQL),
    "source_to_standard_map": (V.source_to_standard_map, V.SOURCE_TO_STANDARD_SQL),
    "load_vocabulary": (V.load_vocabulary, V.LOADED_VOCABULARY_SQL),
    "select_by_concept": (Fa.select_by_concept, Fa.SELECTED_FACTS_SQL),
    "concept_rollup_counts": (Fa.concept_rollup_counts, Fa.ROLLUP_COUNTS_SQL),
    "catalog_patient_counts": (Fa.catalog_patient_counts, Fa.CATALOG_PATIENT_COUNTS_SQL),
    "first_diagnosis_under_concept": (Fa.first_diagnosis_under_concept, Fa.FIRST_DIAGNOSIS_SQL),
    "yearly_prevalence": (Fa.yearly_prevalence, Fa.YEARLY_PREVALENCE_SQL),
    "top_concepts_by_persons": (Fa.top_concepts_by_persons, Fa.TOP_CONCEPTS_SQL),
    "concept_co_occurrence": (Fa.concept_co_occurrence, Fa.CO_OCCURRENCE_SQL),
    "dedupe_condition_facts": (Fa.dedupe_condition_facts, Fa.LATEST_DELIVERIES_SQL),
    "late_arriving_facts": (Fa.late_arriving_facts, Fa.LATE_ARRIVALS_SQL),
    "unmapped_source_values": (Fa.unmapped_source_values, Fa.UNMAPPED_SOURCE_VALUES_SQL),
    "facts_with_unknown_concepts": (Fa.facts_with_unknown_concepts, Fa.UNKNOWN_CONCEPT_FACTS_SQL),
    "facts_outside_domain": (Fa.facts_outside_domain, Fa.OUTSIDE_DOMAIN_SQL),
    "invalid_fact_dates": (Fa.invalid_fact_dates, Fa.INVALID_DATES_SQL),
    "remap_source_coded_facts": (Fa.remap_source_coded_facts, Fa.REMAPPED_FACTS_SQL),
}

_CONNECTIONS = {}


def _con(scale):
    if scale not in _CONNECTIONS:
        _CONNECTIONS[scale] = duck(data_dir(scale))
    return _CONNECTIONS[scale]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, scale, name):
    job, sql = PAIRS[name]
    assert_same_rows(job(spark, data_dir(scale)), _con(scale), sql)
