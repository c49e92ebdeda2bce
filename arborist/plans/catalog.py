"""Ready-to-run jobs that inspect, prune and repair the catalog and its dependents.

Each job takes a session and a data set folder and returns a DataFrame.  Jobs
that change tables write every changed table into one new version folder
(``output``, fresh by default), whose manifest is written last so that all
tables switch together; they return what they wrote or a per-table report.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.operators import catalog as ops
from arborist.operators import importing, pruning, search_index
from arborist.operators.graph import reachable_nodes
from arborist.operators.membership import catalog_concepts
from arborist.operators.word_search import search_nodes
from arborist.session import fresh_location, materialize
from arborist.sources.schemas import CATALOG_STATE_TABLES, DEPENDENT_TABLES, reference_columns
from arborist.sources.tables import read_table, read_tables, write_tables

DELETE_NODE = "Conditions by body system"


def _state(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    return read_tables(spark, location, CATALOG_STATE_TABLES)


def _run_time(as_of: str | dt.datetime | None):
    if as_of is None:
        return F.localtimestamp()
    text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def count_descendants(spark: SparkSession, location: str, *, node_name: str = "Diagnoses") -> DataFrame:
    """How many catalog nodes deleting the children of the named node would remove."""
    catalog = read_table(spark, location, "catalog_concept")
    return pruning.count_descendants(catalog, importing.find_node(catalog, node_name))


def descendants(spark: SparkSession, location: str, *, node_name: str = DELETE_NODE) -> DataFrame:
    """Every catalog node below the named node with its level, as a delete would remove them."""
    catalog = read_table(spark, location, "catalog_concept")
    return pruning.descendants(catalog, importing.find_node(catalog, node_name))


def _write_state_changes(
    spark: SparkSession,
    before: dict[str, DataFrame],
    after: dict[str, DataFrame],
    output: str | None,
    label: str,
) -> DataFrame:
    output = output or fresh_location(spark, label)
    written = write_tables({name: after[name] for name in before}, output)
    return pruning.table_changes(before, written)


def delete_children(
    spark: SparkSession,
    location: str,
    *,
    node_name: str = DELETE_NODE,
    output: str | None = None,
) -> DataFrame:
    """Delete every descendant of the named node and the dependent rows that refer to one.

    Writes all seven tables as one new version and reports, per table, rows
    before, removed and after.  Fails before writing on a cycle or a depth
    over 101.
    """
    tables = _state(spark, location)
    catalog = tables["catalog_concept"]
    node_id = importing.find_node(catalog, node_name)
    result = pruning.delete_children(catalog, {t: tables[t] for t in DEPENDENT_TABLES}, node_id)
    after = {"catalog_concept": result.catalog, **result.dependents}
    return _write_state_changes(spark, tables, after, output, "delete")


def prune_orphan_subtrees(spark: SparkSession, location: str, *, output: str | None = None) -> DataFrame:
    """Remove rows whose parent no longer exists, everything below them, and their dependents."""
    tables = _state(spark, location)
    catalog = tables["catalog_concept"]
    removed = materialize(pruning.subtree_ids(catalog, ops.orphans(catalog).select("Id")))
    after = {
        "catalog_concept": pruning.remove_concepts(catalog, removed),
        **pruning.purge_references({t: tables[t] for t in DEPENDENT_TABLES}, removed),
    }
    return _write_state_changes(spark, tables, after, output, "prune-orphans")


def prune_empty_nodes(spark: SparkSession, location: str, *, output: str | None = None) -> DataFrame:
    """Remove imported catalog rows below which no patient has any fact.

    A row stays when it or any row below it holds facts or was not imported.
    Writes the catalog without the others, and the dependent tables without the
    rows that refer to them, as one new version, and returns the new catalog.
    """
    tables = _state(spark, location)
    catalog = tables["catalog_concept"]
    coded = read_table(spark, location, "condition_occurrence").select(
        F.col("condition_concept_id").alias("descendant_concept_id")
    ).distinct()
    filled = (
        read_table(spark, location, "vocab_ancestor")
        .join(coded, "descendant_concept_id", "left_semi")
        .select(F.col("ancestor_concept_id").alias("concept_id"))
        .distinct()
    )
    imported = catalog_concepts(catalog.filter(F.col("ExternalParentId").isNotNull()))
    empty = imported.join(filled, "concept_id", "left_anti").select("Id")
    kept = materialize(catalog.join(empty, "Id", "left_anti").select(F.col("Id").alias("node")))
    upwards = pruning.catalog_edges(catalog).select(F.col("child").alias("parent"), F.col("parent").alias("child"))
    kept = kept.unionByName(reachable_nodes(upwards, kept)).distinct().withColumnRenamed("node", "Id")
    removed = materialize(catalog.select("Id").join(kept, "Id", "left_anti"))
    remaining = pruning.remove_concepts(catalog, removed)
    lost = catalog.join(removed, "Id", "left_semi").select(F.col("ParentId").alias("Id")).distinct()
    childless = lost.join(remaining.select(F.col("ParentId").alias("Id")), "Id", "left_anti").withColumn("_childless", F.lit(True))
    after = {
        "catalog_concept": remaining.join(childless, "Id", "left")
        .withColumn("IsParent", F.col("IsParent") & F.col("_childless").isNull())
        .select(*catalog.columns),
        **pruning.purge_references({t: tables[t] for t in DEPENDENT_TABLES}, removed),
    }
    return write_tables(after, output or fresh_location(spark, "prune-empty"))["catalog_concept"]


def delete_impact(spark: SparkSession, location: str) -> DataFrame:
    """For each hand-made node, the nodes and dependent rows deleting its children would remove.

    Dependent tables are first reduced to a row count per reference value,
    so a heavily referenced node costs one row in the join, not one per
    dependent row.
    """
    tables = _state(spark, location)
    catalog = tables["catalog_concept"]
    nodes = catalog.filter(F.col("ExternalParentId").isNull() & F.col("ExternalId").isNull()).select(
        F.col("Id").alias("node_id")
    )
    pairs = materialize(
        ops.ancestor_pairs(ops.lineage(catalog))
        .join(nodes.withColumnRenamed("node_id", "ancestor"), "ancestor", "left_semi")
        .select(F.col("ancestor").alias("node_id"), "Id")
    )
    counts = pairs.groupBy("node_id").agg(F.count(F.lit(1)).alias("descendant_count"))
    hits = []
    for table in DEPENDENT_TABLES:
        cols = reference_columns(table)
        refs = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        first = refs.join(pairs.withColumnRenamed("Id", cols[0]), cols[0])
        hits.append(first.select("node_id", "_n"))
        if len(cols) == 2:
            second = refs.join(pairs.withColumnRenamed("Id", cols[1]), cols[1])
            hits.append(second.select("node_id", "_n"))
            both = first.join(
                pairs.withColumnRenamed("Id", cols[1]), ["node_id", cols[1]], "left_semi"
            )
            hits.append(both.select("node_id", (-F.col("_n")).alias("_n")))
    dependent = reduce(lambda a, b: a.unionByName(b), hits).groupBy("node_id").agg(
        F.sum("_n").alias("dependent_rows")
    )
    return (
        nodes.join(counts, "node_id", "left")
        .join(dependent, "node_id", "left")
        .select(
            "node_id",
            F.coalesce("descendant_count", F.lit(0)).alias("descendant_count"),
            F.coalesce("dependent_rows", F.lit(0)).cast("bigint").alias("dependent_rows"),
        )
    )


def export_subtree(
    spark: SparkSession,
    location: str,
    *,
    node_name: str = "Chronic conditions",
    output: str | None = None,
) -> DataFrame:
    """Copy a node's subtree and the dependent rows referring to it into a new folder.

    The catalog rows and each dependent table go to their own table folder
    of one new version; the exported catalog rows are returned.
    """
    tables = _state(spark, location)
    catalog = tables["catalog_concept"]
    node = catalog.filter(F.col("Id") == importing.find_node(catalog, node_name)).select("Id")
    ids = materialize(pruning.subtree_ids(catalog, node))
    exported = {
        "catalog_concept": catalog.join(ids, "Id", "left_semi"),
        **pruning.referencing_rows({t: tables[t] for t in DEPENDENT_TABLES}, ids),
    }
    output = output or fresh_location(spark, "export")
    return write_tables(exported, output)["catalog_concept"]


def catalog_subtree_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Every catalog node with the size and height of the subtree below it."""
    return ops.subtree_sizes(read_table(spark, location, "catalog_concept"))


def catalog_paths(spark: SparkSession, location: str) -> DataFrame:
    """Every node under a true root with its depth and breadcrumb of display names."""
    return ops.paths(read_table(spark, location, "catalog_concept"))


def catalog_intervals(spark: SparkSession, location: str, *, output: str | None = None) -> DataFrame:
    """Number the catalog tree so that every subtree is one range of numbers.

    The catalog is written with its numbers and sorted by them: a filter on
    ``first_number`` then reads only the files that hold the subtree.
    """
    catalog = read_table(spark, location, "catalog_concept")
    numbers = materialize(ops.intervals(catalog))
    numbered = catalog.join(numbers, "Id").orderBy("first_number")
    write_tables({"catalog_concept": numbered}, output or fresh_location(spark, "numbered-catalog"))
    return numbers


def search_catalog(spark: SparkSession, location: str) -> DataFrame:
    """For each name that a curator typed, the ten catalog nodes it most likely means, despite typing errors."""
    typed = read_table(spark, location, "curated_concept").select("Id", F.col("UiDisplayName").alias("text"))
    nodes = read_table(spark, location, "catalog_concept").select("Id", F.col("UiDisplayText").alias("text"))
    return search_nodes(typed, nodes, count=10)


def catalog_root_mismatch(spark: SparkSession, location: str) -> DataFrame:
    """Rows whose stored root differs from the root their parent chain reaches."""
    return ops.root_mismatches(read_table(spark, location, "catalog_concept"))


def catalog_orphans(spark: SparkSession, location: str) -> DataFrame:
    """Rows whose parent link names a row that does not exist."""
    return ops.orphans(read_table(spark, location, "catalog_concept")).select("Id", "ParentId", "ExternalId")


def catalog_unlinked_rows(spark: SparkSession, location: str) -> DataFrame:
    """Imported rows never linked to a parent, grouped by the import time that added them."""
    return ops.unlinked_rows(read_table(spark, location, "catalog_concept"))


def catalog_duplicate_external_ids(spark: SparkSession, location: str) -> DataFrame:
    """External keys held by several rows, from two-parent concepts or repeated imports."""
    return ops.duplicate_external_ids(read_table(spark, location, "catalog_concept"))


def relink_unlinked_rows(spark: SparkSession, location: str, *, output: str | None = None) -> DataFrame:
    """Finish the parent linking of rows a stopped import left unlinked, and write the catalog."""
    fixed = ops.relink(read_table(spark, location, "catalog_concept"))
    output = output or fresh_location(spark, "relink")
    return write_tables({"catalog_concept": fixed}, output)["catalog_concept"]


def dedupe_catalog_reimports(spark: SparkSession, location: str, *, output: str | None = None) -> DataFrame:
    """Collapse subtrees imported more than once to their earliest copy, and write the catalog."""
    fixed = ops.collapse_reimports(read_table(spark, location, "catalog_concept"))
    output = output or fresh_location(spark, "dedupe-reimports")
    return write_tables({"catalog_concept": fixed}, output)["catalog_concept"]


def refresh_catalog_labels(
    spark: SparkSession,
    location: str,
    *,
    as_of: str | dt.datetime | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update display names of imported rows from current vocabulary names.

    Writes the updated catalog, stamping changed rows with the run time, and
    returns the changes (id, concept, old and new name).
    """
    catalog = read_table(spark, location, "catalog_concept")
    concept = read_table(spark, location, "vocab_concept")
    changes = materialize(ops.label_changes(catalog, concept))
    output = output or fresh_location(spark, "labels")
    write_tables({"catalog_concept": ops.apply_label_changes(catalog, changes, _run_time(as_of))}, output)
    return changes


def deprecated_concepts_in_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Catalog rows standing for concepts missing from the vocabulary or no longer valid."""
    return ops.stale_concepts(
        read_table(spark, location, "catalog_concept"), read_table(spark, location, "vocab_concept")
    )


def dangling_dependent_references(spark: SparkSession, location: str) -> DataFrame:
    """Dependent-table references to catalog ids that no longer exist, with row counts."""
    tables = _state(spark, location)
    ids = tables["catalog_concept"].select(F.col("Id").alias("reference_id")).distinct()
    parts = []
    for table in DEPENDENT_TABLES:
        for col in reference_columns(table):
            counted = (
                tables[table].filter(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("reference_id"))
                .agg(F.count(F.lit(1)).alias("row_count"))
            )
            parts.append(
                counted.join(ids, "reference_id", "left_anti").select(
                    F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "reference_id", "row_count"
                )
            )
    return reduce(lambda a, b: a.unionByName(b), parts)


def load_catalog_state(spark: SparkSession, location: str) -> DataFrame:
    """Read the catalog and its dependents with declared schemas and check their references.

    Fails on a missing required column or a NULL or repeated catalog id.
    Reports per table the rows, NULL references and references to no
    catalog id.  Rows are counted per reference before they meet the catalog,
    so neither NULLs nor a popular id gather in one task.
    """
    tables = _state(spark, location)
    catalog = tables["catalog_concept"]
    check = catalog.agg(
        F.count(F.when(F.col("Id").isNull(), 1)).alias("null_ids"),
        (F.count("Id") - F.countDistinct("Id")).alias("repeated_ids"),
    ).first()
    if check["null_ids"] or check["repeated_ids"]:
        raise ValueError(
            f"catalog_concept: {check['null_ids']} NULL and {check['repeated_ids']} repeated Id values"
        )
    ids = catalog.select(F.col("Id").alias("_known")).distinct().withColumn("_hit", F.lit(True))
    parts = []
    for table in CATALOG_STATE_TABLES:
        df = tables[table]
        cols = ("ParentId",) if table == "catalog_concept" else reference_columns(table)
        flagged = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        unknown_terms = []
        for i, col in enumerate(cols):
            k = ids.withColumnRenamed("_known", f"_k{i}").withColumnRenamed("_hit", f"_hit{i}")
            flagged = flagged.join(k, flagged[col] == k[f"_k{i}"], "left")
            unknown_terms.append(F.col(col).isNotNull() & F.col(f"_hit{i}").isNull())
        is_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in cols])
        is_unknown = reduce(lambda a, b: a | b, unknown_terms)
        parts.append(
            flagged.agg(
                *[
                    F.coalesce(F.sum(F.when(rows, F.col("_n"))), F.lit(0)).alias(name)
                    for name, rows in (("row_count", F.lit(True)), ("null_refs", is_null), ("unknown_refs", is_unknown))
                ]
            ).select(F.lit(table).alias("table_name"), "row_count", "null_refs", "unknown_refs")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return with their default parameters.


def _below_sql(node_name: str) -> str:
    return f"""
WITH RECURSIVE node AS (SELECT Id FROM catalog_concept WHERE UiDisplayName = '{node_name}'),
below(Id, level) AS (
  SELECT c.Id, 1 FROM catalog_concept c WHERE c.ParentId IN (SELECT Id FROM node)
  UNION
  SELECT c.Id, b.level + 1 FROM catalog_concept c JOIN below b ON c.ParentId = b.Id
)"""


DESCENDANTS_SQL = _below_sql(DELETE_NODE) + "\nSELECT Id, CAST(min(level) AS INTEGER) AS level FROM below GROUP BY Id"

DESCENDANT_COUNT_SQL = _below_sql("Diagnoses") + """
SELECT (SELECT Id FROM node) AS node_id, count(DISTINCT Id) AS descendant_count FROM below
"""

_LINEAGE_SQL = """
WITH RECURSIVE ids AS (SELECT Id FROM catalog_concept),
tops AS (
  SELECT Id, RootId, ParentId IS NOT NULL AS broken, UiDisplayName FROM catalog_concept
  WHERE ParentId IS NULL OR ParentId NOT IN (SELECT Id FROM ids)
),
walk(Id, top_id, broken, top_is_root, depth, names) AS (
  SELECT Id, Id, broken, (NOT broken AND RootId = Id), 0, [coalesce(UiDisplayName, '')] FROM tops
  UNION ALL
  SELECT c.Id, w.top_id, w.broken, w.top_is_root, w.depth + 1, list_append(w.names, coalesce(c.UiDisplayName, ''))
  FROM catalog_concept c JOIN walk w ON c.ParentId = w.Id
  WHERE c.ParentId IS NOT NULL AND c.Id NOT IN (SELECT Id FROM tops)
)"""

CATALOG_PATHS_SQL = _LINEAGE_SQL + """
SELECT Id, top_id AS root_id, CAST(depth AS INTEGER) AS depth, array_to_string(names, ' > ') AS path
FROM walk WHERE top_is_root
"""

ROOT_MISMATCH_SQL = _LINEAGE_SQL + """
SELECT c.Id, c.RootId, CASE WHEN NOT w.broken THEN w.top_id END AS reached_root, w.broken
FROM catalog_concept c JOIN walk w ON w.Id = c.Id
WHERE (CASE WHEN NOT w.broken THEN w.top_id END) IS DISTINCT FROM c.RootId
"""

SUBTREE_SIZES_SQL = """
WITH RECURSIVE up(Id, ancestor, distance) AS (
  SELECT c.Id, c.ParentId, 1 FROM catalog_concept c
  WHERE c.ParentId IN (SELECT Id FROM catalog_concept)
  UNION ALL
  SELECT u.Id, p.ParentId, u.distance + 1 FROM up u JOIN catalog_concept p ON p.Id = u.ancestor
  WHERE p.ParentId IN (SELECT Id FROM catalog_concept)
),
sizes AS (SELECT ancestor AS Id, count(DISTINCT Id) AS n, max(distance) AS h FROM up GROUP BY 1)
SELECT c.Id, coalesce(s.n, 0) AS descendant_count, CAST(coalesce(s.h, 0) AS INTEGER) AS height
FROM catalog_concept c LEFT JOIN sizes s ON s.Id = c.Id
"""

ORPHANS_SQL = """
SELECT Id, ParentId, ExternalId FROM catalog_concept
WHERE ParentId IS NOT NULL AND ParentId NOT IN (SELECT Id FROM catalog_concept)
"""

UNLINKED_ROWS_SQL = """
WITH imported AS (SELECT * FROM catalog_concept WHERE ExternalParentId IS NOT NULL),
unlinked AS (
  SELECT u.*, EXISTS (SELECT 1 FROM catalog_concept o WHERE o.ExternalId = u.ExternalParentId AND o.Id <> u.Id)
           AS linkable
  FROM imported u WHERE u.ParentId IS NULL
)
SELECT u.AddDateTime AS add_time, count(*) AS unlinked_rows,
       (SELECT count(*) FROM imported i WHERE i.AddDateTime IS NOT DISTINCT FROM u.AddDateTime) AS imported_rows,
       count(*) FILTER (WHERE linkable) AS linkable_rows
FROM unlinked u GROUP BY u.AddDateTime
"""

DUPLICATE_EXTERNAL_IDS_SQL = """
WITH keyed AS (SELECT * FROM catalog_concept WHERE ExternalId IS NOT NULL),
same_parent AS (SELECT ExternalId, max(n) AS m FROM (
  SELECT ExternalId, ExternalParentId, count(*) AS n FROM keyed GROUP BY 1, 2) GROUP BY 1)
SELECT k.ExternalId, count(*) AS row_count, count(DISTINCT k.ExternalParentId) AS parent_keys,
       count(DISTINCT k.AddDateTime) AS add_times,
       CASE WHEN max(s.m) >= 2 THEN 'reimport' ELSE 'multi_parent' END AS kind
FROM keyed k JOIN same_parent s ON s.ExternalId = k.ExternalId
GROUP BY k.ExternalId HAVING count(*) >= 2
"""

_REFERENCES_SQL = """
refs AS (
  SELECT 'panel_filter' AS table_name, 'ConceptId' AS column_name, ConceptId AS ref FROM panel_filter
  UNION ALL SELECT 'query_concept_dependency', 'DependsOn', DependsOn FROM query_concept_dependency
  UNION ALL SELECT 'concept_constraint', 'ConceptId', ConceptId FROM concept_constraint
  UNION ALL SELECT 'concept_specialization_group', 'ConceptId', ConceptId FROM concept_specialization_group
  UNION ALL SELECT 'concept_tokenized_index', 'ConceptId', ConceptId FROM concept_tokenized_index
  UNION ALL SELECT 'concept_forward_index', 'ConceptId', ConceptId FROM concept_forward_index
  UNION ALL SELECT 'concept_forward_index', 'RootId', RootId FROM concept_forward_index
)"""

DANGLING_REFERENCES_SQL = "WITH" + _REFERENCES_SQL + """
SELECT table_name, column_name, ref AS reference_id, count(*) AS row_count FROM refs
WHERE ref IS NOT NULL AND ref NOT IN (SELECT Id FROM catalog_concept)
GROUP BY 1, 2, 3
"""

CATALOG_STATE_SQL = """
WITH ids AS (SELECT Id FROM catalog_concept),
single AS (
  SELECT 'catalog_concept' AS table_name, ParentId AS ref FROM catalog_concept
  UNION ALL SELECT 'panel_filter', ConceptId FROM panel_filter
  UNION ALL SELECT 'query_concept_dependency', DependsOn FROM query_concept_dependency
  UNION ALL SELECT 'concept_constraint', ConceptId FROM concept_constraint
  UNION ALL SELECT 'concept_specialization_group', ConceptId FROM concept_specialization_group
  UNION ALL SELECT 'concept_tokenized_index', ConceptId FROM concept_tokenized_index
)
SELECT table_name, count(*) AS row_count, count(*) FILTER (WHERE ref IS NULL) AS null_refs,
       count(*) FILTER (WHERE ref IS NOT NULL AND ref NOT IN (SELECT Id FROM ids)) AS unknown_refs
FROM single GROUP BY table_name
UNION ALL
SELECT 'concept_forward_index', count(*),
       count(*) FILTER (WHERE ConceptId IS NULL AND RootId IS NULL),
       count(*) FILTER (WHERE (ConceptId IS NOT NULL AND ConceptId NOT IN (SELECT Id FROM ids))
                           OR (RootId IS NOT NULL AND RootId NOT IN (SELECT Id FROM ids)))
FROM concept_forward_index
"""


def _state_change_sql(removed_cte: str) -> str:
    return f"""
WITH RECURSIVE {removed_cte},
per_table AS (
  SELECT 'catalog_concept' AS table_name, count(*) AS rows_before,
         count(*) FILTER (WHERE Id IN (SELECT Id FROM removed)) AS rows_removed FROM catalog_concept
  UNION ALL SELECT 'panel_filter', count(*), count(*) FILTER (WHERE ConceptId IN (SELECT Id FROM removed))
  FROM panel_filter
  UNION ALL SELECT 'query_concept_dependency', count(*), count(*) FILTER (WHERE DependsOn IN (SELECT Id FROM removed))
  FROM query_concept_dependency
  UNION ALL SELECT 'concept_constraint', count(*), count(*) FILTER (WHERE ConceptId IN (SELECT Id FROM removed))
  FROM concept_constraint
  UNION ALL SELECT 'concept_specialization_group', count(*),
         count(*) FILTER (WHERE ConceptId IN (SELECT Id FROM removed)) FROM concept_specialization_group
  UNION ALL SELECT 'concept_tokenized_index', count(*),
         count(*) FILTER (WHERE ConceptId IN (SELECT Id FROM removed)) FROM concept_tokenized_index
  UNION ALL SELECT 'concept_forward_index', count(*),
         count(*) FILTER (WHERE ConceptId IN (SELECT Id FROM removed) OR RootId IN (SELECT Id FROM removed))
  FROM concept_forward_index
)
SELECT table_name, rows_before, rows_removed, rows_before - rows_removed AS rows_after FROM per_table
"""


DELETE_CHILDREN_SQL = _state_change_sql(f"""
node AS (SELECT Id FROM catalog_concept WHERE UiDisplayName = '{DELETE_NODE}'),
removed(Id) AS (
  SELECT c.Id FROM catalog_concept c WHERE c.ParentId IN (SELECT Id FROM node)
  UNION
  SELECT c.Id FROM catalog_concept c JOIN removed r ON c.ParentId = r.Id
)""")

PRUNE_ORPHANS_SQL = _state_change_sql("""
removed(Id) AS (
  SELECT Id FROM catalog_concept WHERE ParentId IS NOT NULL AND ParentId NOT IN (SELECT Id FROM catalog_concept)
  UNION
  SELECT c.Id FROM catalog_concept c JOIN removed r ON c.ParentId = r.Id
)""")

EXPORTED_SUBTREE_SQL = """
WITH RECURSIVE sub(Id) AS (
  SELECT Id FROM catalog_concept WHERE UiDisplayName = 'Chronic conditions'
  UNION
  SELECT c.Id FROM catalog_concept c JOIN sub s ON c.ParentId = s.Id
)
SELECT * FROM catalog_concept WHERE Id IN (SELECT Id FROM sub)
"""

DELETE_IMPACT_SQL = """
WITH RECURSIVE nodes AS (
  SELECT Id AS node_id FROM catalog_concept WHERE ExternalParentId IS NULL AND ExternalId IS NULL
),
below(node_id, Id) AS (
  SELECT n.node_id, c.Id FROM nodes n JOIN catalog_concept c ON c.ParentId = n.node_id
  UNION
  SELECT b.node_id, c.Id FROM below b JOIN catalog_concept c ON c.ParentId = b.Id
),
single AS (
  SELECT ConceptId AS ref FROM panel_filter
  UNION ALL SELECT DependsOn FROM query_concept_dependency
  UNION ALL SELECT ConceptId FROM concept_constraint
  UNION ALL SELECT ConceptId FROM concept_specialization_group
  UNION ALL SELECT ConceptId FROM concept_tokenized_index
),
hits AS (
  SELECT b.node_id, count(*) AS n FROM single s JOIN below b ON b.Id = s.ref GROUP BY 1
  UNION ALL
  SELECT n.node_id, count(*) FROM concept_forward_index f JOIN nodes n
    ON EXISTS (SELECT 1 FROM below b WHERE b.node_id = n.node_id AND (b.Id = f.ConceptId OR b.Id = f.RootId))
  GROUP BY 1
)
SELECT n.node_id,
       (SELECT count(*) FROM below b WHERE b.node_id = n.node_id) AS descendant_count,
       CAST(coalesce((SELECT sum(h.n) FROM hits h WHERE h.node_id = n.node_id), 0) AS BIGINT) AS dependent_rows
FROM nodes n
"""

RELINKED_CATALOG_SQL = """
WITH targets AS (SELECT * FROM catalog_concept WHERE ParentId IS NULL AND ExternalParentId IS NOT NULL),
choice AS (
  SELECT t.Id,
         arg_min(c.Id, struct_pack(same := NOT coalesce(c.AddDateTime = t.AddDateTime, FALSE),
                                   late := c.AddDateTime IS NULL, t := c.AddDateTime, id := c.Id)) AS parent
  FROM targets t JOIN catalog_concept c ON c.ExternalId = t.ExternalParentId AND c.Id <> t.Id
  GROUP BY t.Id
)
SELECT c.Id, coalesce(ch.parent, c.ParentId) AS ParentId, c.RootId, c.ExternalId, c.ExternalParentId, c.IsParent,
       c.SqlSetId, c.SqlSetWhere, c.UiDisplayName, c.UiDisplayText, c.AddDateTime, c.ContentLastUpdateDateTime
FROM catalog_concept c LEFT JOIN choice ch ON ch.Id = c.Id
"""

LABEL_CHANGES_SQL = """
WITH keyed AS (
  SELECT Id, UiDisplayName, TRY_CAST(regexp_extract(ExternalId, '^OMOP:([0-9]+):(.*)$', 1) AS BIGINT) AS concept_id
  FROM catalog_concept
)
SELECT k.Id, k.concept_id, k.UiDisplayName AS old_name,
       CASE WHEN regexp_matches(v.concept_name, '[0-9A-Za-z]') THEN v.concept_name ELSE v.concept_code END AS new_name
FROM keyed k JOIN vocab_concept v ON v.concept_id = k.concept_id
WHERE k.UiDisplayName IS DISTINCT FROM
      CASE WHEN regexp_matches(v.concept_name, '[0-9A-Za-z]') THEN v.concept_name ELSE v.concept_code END
"""

STALE_CONCEPTS_SQL = """
WITH keyed AS (
  SELECT Id, TRY_CAST(regexp_extract(ExternalId, '^OMOP:([0-9]+):(.*)$', 1) AS BIGINT) AS concept_id,
         regexp_extract(ExternalId, '^OMOP:([0-9]+):(.*)$', 2) AS code
  FROM catalog_concept WHERE regexp_matches(ExternalId, '^OMOP:([0-9]+):(.*)$')
)
SELECT k.Id, k.concept_id,
       CASE WHEN v.concept_id IS NULL THEN 'missing' ELSE v.invalid_reason END AS status,
       v.concept_id IS NOT NULL AND k.code IS DISTINCT FROM v.concept_code AS code_changed
FROM keyed k LEFT JOIN vocab_concept v ON v.concept_id = k.concept_id
WHERE v.concept_id IS NULL OR v.invalid_reason IS NOT NULL
"""


def rebuild_search_index(spark: SparkSession, location: str, *, output: str | None = None) -> DataFrame:
    """Rebuild the tokenized and forward word indexes from current display texts.

    Both indexes are written as one new version; the tokenized index is
    returned.  Run after imports, label refreshes or deletes, which change
    display texts without touching the indexes.
    """
    catalog = read_table(spark, location, "catalog_concept")
    output = output or fresh_location(spark, "search-index")
    written = write_tables(
        {
            "concept_tokenized_index": search_index.tokenized_index(catalog),
            "concept_forward_index": search_index.forward_index(catalog),
        },
        output,
    )
    return written["concept_tokenized_index"]


def search_index_drift(spark: SparkSession, location: str) -> DataFrame:
    """Catalog rows whose tokenized index entry is missing or stale, and entries for no row."""
    return search_index.index_drift(
        read_table(spark, location, "catalog_concept"),
        read_table(spark, location, "concept_tokenized_index"),
    )


_WORDS_SQL = (
    "list_sort(list_distinct(list_filter(string_split_regex(lower(coalesce(UiDisplayText, '')), '[^\\p{L}\\p{N}]+'), "
    "lambda w: w <> '')))"
)

REBUILT_TOKEN_INDEX_SQL = f"""
SELECT Id AS ConceptId, array_to_string({_WORDS_SQL}, ' ') AS JoinedTokens
FROM catalog_concept WHERE len({_WORDS_SQL}) > 0
"""

NON_EMPTY_CATALOG_SQL = """
WITH RECURSIVE filled AS (
  SELECT DISTINCT ancestor_concept_id AS c FROM vocab_ancestor
  WHERE descendant_concept_id IN (SELECT condition_concept_id FROM condition_occurrence)
),
bare AS (
  SELECT Id FROM catalog_concept
  WHERE ExternalParentId IS NOT NULL AND regexp_matches(ExternalId, '^OMOP:[0-9]+:')
    AND CAST(regexp_extract(ExternalId, '^OMOP:([0-9]+):', 1) AS BIGINT) NOT IN (SELECT c FROM filled)
),
keep(Id, ParentId) AS (
  SELECT Id, ParentId FROM catalog_concept WHERE Id NOT IN (SELECT Id FROM bare)
  UNION
  SELECT c.Id, c.ParentId FROM catalog_concept c JOIN keep k ON k.ParentId = c.Id
),
ids AS (SELECT DISTINCT Id FROM keep),
had AS (SELECT DISTINCT ParentId AS Id FROM catalog_concept WHERE ParentId IS NOT NULL AND Id NOT IN (SELECT Id FROM ids)),
has AS (SELECT DISTINCT ParentId AS Id FROM catalog_concept WHERE ParentId IS NOT NULL AND Id IN (SELECT Id FROM ids))
SELECT c.* REPLACE (IsParent AND NOT (c.Id IN (SELECT Id FROM had) AND c.Id NOT IN (SELECT Id FROM has)) AS IsParent)
FROM catalog_concept c WHERE c.Id IN (SELECT Id FROM ids)
"""

SEARCH_INDEX_DRIFT_SQL = f"""
WITH cur AS (
  SELECT Id AS ConceptId, array_to_string({_WORDS_SQL}, ' ') AS current_tokens
  FROM catalog_concept WHERE len({_WORDS_SQL}) > 0
),
shipped AS (SELECT ConceptId, min(JoinedTokens) AS indexed_tokens FROM concept_tokenized_index GROUP BY 1),
j AS (
  SELECT coalesce(s.ConceptId, c.ConceptId) AS ConceptId, s.indexed_tokens, c.current_tokens
  FROM shipped s FULL OUTER JOIN cur c ON s.ConceptId = c.ConceptId
),
k AS (
  SELECT j.*, CASE WHEN j.ConceptId NOT IN (SELECT Id FROM catalog_concept) THEN 'orphan'
                   WHEN indexed_tokens IS NULL THEN 'missing'
                   WHEN indexed_tokens IS DISTINCT FROM current_tokens THEN 'stale' END AS status
  FROM j
)
SELECT ConceptId, status, indexed_tokens, current_tokens FROM k WHERE status IS NOT NULL
"""

CATALOG_INTERVALS_SQL = """
WITH RECURSIVE ranked AS (
  SELECT Id, ParentId, row_number() OVER (ORDER BY UiDisplayName NULLS FIRST, Id) AS r FROM catalog_concept
),
walk(Id, chain) AS (
  SELECT Id, [r] FROM ranked WHERE ParentId IS NULL OR ParentId NOT IN (SELECT Id FROM catalog_concept)
  UNION ALL SELECT c.Id, list_append(w.chain, c.r) FROM walk w JOIN ranked c ON c.ParentId = w.Id
),
placed AS (SELECT Id, chain, row_number() OVER (ORDER BY chain) AS first_number FROM walk),
below AS (SELECT unnest(chain) AS r, first_number AS n FROM placed),
reach AS (SELECT r, max(n) AS last_number FROM below GROUP BY r)
SELECT p.Id, p.first_number, m.last_number FROM placed p JOIN ranked k ON k.Id = p.Id JOIN reach m ON m.r = k.r
"""

CATALOG_SEARCH_SQL = r"""
WITH s AS (SELECT Id, list_distinct(regexp_extract_all(lower(UiDisplayName), '[\p{L}\p{N}]+')) AS w FROM curated_concept),
n AS (SELECT Id AS node_id, list_distinct(regexp_extract_all(lower(UiDisplayText), '[\p{L}\p{N}]+')) AS h FROM catalog_concept),
word AS (SELECT Id, len(w) AS total, unnest(w) AS w FROM s),
held AS (SELECT node_id, len(h) AS length, unnest(h) AS h FROM n),
met AS (
  SELECT a.w, b.h, a.w = b.h AS right_spelt FROM (SELECT DISTINCT w FROM word) a JOIN (SELECT DISTINCT h FROM held) b
  ON a.w = b.h OR (length(a.w) >= 4 AND damerau_levenshtein(a.w, b.h) = 1)
),
best AS (SELECT Id, total, node_id, length, w, bool_or(right_spelt) AS right_spelt
         FROM word JOIN met USING (w) JOIN held USING (h) GROUP BY ALL),
hit AS (SELECT Id, node_id, length, count(*) FILTER (NOT right_spelt) AS wrong
        FROM best GROUP BY Id, total, node_id, length HAVING count(*) = total)
SELECT * FROM (SELECT Id, CAST(row_number() OVER (PARTITION BY Id ORDER BY wrong, length, node_id) AS INTEGER) AS rank,
                      node_id, CAST(wrong AS INTEGER) AS misspelt_words FROM hit) WHERE rank <= 10
"""
