"""Ready-to-run jobs around importing a vocabulary subtree into the catalog.

Each job takes a session and the folder of a data set (``<table>.parquet``
per table) and returns a DataFrame.  Keyword arguments carry the job's
parameters; their defaults describe the standard deployment's request (the
circulatory-conditions folder fed from concept 10010).  Jobs that change
tables write a new version to ``output`` (a fresh folder by default) and
return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.errors import HierarchyError
from arborist.functions.labels import display_name, display_text, external_id
from arborist.operators import graph, importing, pruning, vocabulary
from arborist.session import fresh_location, materialize
from arborist.sources.schemas import DEPENDENT_TABLES
from arborist.sources.tables import read_table, read_tables, write_tables

IMPORT_NODE = "Chronic circulatory conditions"
IMPORT_ROOT = 10010
IMPORT_PREFIX = "Has "
IMPORT_COLUMN = "condition_concept_id"

EDGE_REPORT_COLUMNS = ("row_id",) + vocabulary.EDGE_COLUMNS + ("is_parent",)


def _vocabulary(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, location, "vocab_concept"), read_table(spark, location, "vocab_relationship")


def hierarchy_edges(spark: SparkSession, location: str) -> DataFrame:
    """Every distinct parent-child Subsumes edge with id, name and code of both ends."""
    concept, relationship = _vocabulary(spark, location)
    return vocabulary.hierarchy_edges(concept, relationship)


def filter_concepts(
    spark: SparkSession,
    location: str,
    *,
    domains: str | None = " condition , Observation",
    classes: str | None = "Disorder,Finding",
) -> DataFrame:
    """Ids of the concepts that pass the domain and class allow-lists."""
    concept = read_table(spark, location, "vocab_concept")
    return vocabulary.filter_concepts(concept, domains, classes).select("concept_id")


def reachable_edges(
    spark: SparkSession,
    location: str,
    *,
    root_concept_id: int = IMPORT_ROOT,
    domains: str | None = "",
    classes: str | None = "",
) -> DataFrame:
    """The distinct edges an import would stage below the root, numbered in import order."""
    concept, relationship = _vocabulary(spark, location)
    edges = importing.stage_edges(
        concept, relationship, root_concept_id, domains, classes, check_labels=False
    )
    return edges.select(*EDGE_REPORT_COLUMNS)


def reachable_edges_filtered(
    spark: SparkSession,
    location: str,
    *,
    root_concept_id: int = 10001,
    domains: str | None = "Condition",
    classes: str | None = "Disorder, Finding",
) -> DataFrame:
    """Reachable edges when only children of allowed domains and classes may be entered."""
    return reachable_edges(
        spark, location, root_concept_id=root_concept_id, domains=domains, classes=classes
    )


def resolve_catalog_root(spark: SparkSession, location: str, *, node_name: str = IMPORT_NODE) -> DataFrame:
    """The node that would receive an import, with the root and SQL set its rows inherit."""
    catalog = read_table(spark, location, "catalog_concept")
    node = importing.resolve_catalog_root(catalog, importing.find_node(catalog, node_name))
    return catalog.filter(F.col("Id") == node.node_id).select(
        F.col("Id").alias("node_id"), F.col("RootId").alias("root_id"), F.col("SqlSetId").alias("sql_set_id")
    )


def resolve_vocabulary_root(spark: SparkSession, location: str, *, root_concept_id: int = IMPORT_ROOT) -> DataFrame:
    """The root concept and the external key that will stamp the catalog node."""
    concept = read_table(spark, location, "vocab_concept")
    importing.resolve_vocabulary_root(concept, root_concept_id)
    return concept.filter(F.col("concept_id") == root_concept_id).select(
        "concept_id", "concept_code", external_id("concept_id", "concept_code").alias("external_id")
    )


def concept_labels(spark: SparkSession, location: str, *, prefix: str | None = IMPORT_PREFIX) -> DataFrame:
    """External key, display name and display text an import would give each concept."""
    concept = read_table(spark, location, "vocab_concept")
    return concept.select(
        "concept_id",
        external_id("concept_id", "concept_code").alias("external_id"),
        display_name("concept_name", "concept_code").alias("display_name"),
        display_text(prefix, "concept_name", "concept_code").alias("display_text"),
    )


def run_import(
    spark: SparkSession,
    location: str,
    catalog: DataFrame | None = None,
    *,
    node_name: str = IMPORT_NODE,
    root_concept_id: int = IMPORT_ROOT,
    prefix: str | None = IMPORT_PREFIX,
    concept_column: str = IMPORT_COLUMN,
    domains: str | None = "",
    classes: str | None = "",
    run_id: str = "r1",
    as_of: str | dt.datetime = "2026-01-01 00:00:00",
    resume: bool = False,
) -> importing.ImportResult:
    """The import of the root's subtree below the named node, not yet written."""
    concept, relationship = _vocabulary(spark, location)
    if catalog is None:
        catalog = read_table(spark, location, "catalog_concept")
    node_id = importing.find_node(catalog, node_name)
    return importing.import_hierarchy(
        catalog, concept, relationship, node_id, root_concept_id, prefix, concept_column,
        domains, classes, run_id=run_id, as_of=as_of, resume=resume,
    )


def import_hierarchy(
    spark: SparkSession,
    location: str,
    *,
    output: str | None = None,
    **params,
) -> DataFrame:
    """Import the subtree, write the new catalog to a new folder and return it."""
    result = run_import(spark, location, **params)
    output = output or fresh_location(spark, "import")
    written = write_tables({"catalog_concept": result.catalog}, output)
    return written["catalog_concept"]


def import_summary(spark: SparkSession, location: str, **params) -> DataFrame:
    """The counts an import reports: edges found, rows added, parent rows, links set."""
    result = run_import(spark, location, **params)
    return importing.import_summary(result.edges, result.new_rows)


def resume_import(
    spark: SparkSession,
    location: str,
    catalog: DataFrame,
    *,
    output: str | None = None,
    **params,
) -> DataFrame:
    """Finish a stopped import on ``catalog``: same run id, only missing rows and links.

    Rows of the run already written are recognised by their ids, which the
    run id determines; the result equals one uninterrupted import and a
    further stop can be resumed the same way.
    """
    result = run_import(spark, location, catalog=catalog, resume=True, **params)
    output = output or fresh_location(spark, "resume")
    return write_tables({"catalog_concept": result.catalog}, output)["catalog_concept"]


def validate_import_request(
    spark: SparkSession,
    location: str,
    *,
    node_name: str = IMPORT_NODE,
    root_concept_id: int = IMPORT_ROOT,
    domains: str | None = "",
    classes: str | None = "",
) -> DataFrame:
    """Dry-run the guards of an import without failing or writing anything.

    One row: ``node_ok``, ``root_ok``, ``reached_edges``, ``has_cycle``,
    ``max_depth`` (NULL with a cycle), ``null_labels`` and ``would_fail``.
    """
    concept, relationship = _vocabulary(spark, location)
    catalog = read_table(spark, location, "catalog_concept")
    nodes = catalog.filter(F.col("UiDisplayName") == node_name).select("RootId").take(2)
    node_ok = len(nodes) == 1 and nodes[0]["RootId"] is not None
    root_ok = not concept.filter(F.col("concept_id") == root_concept_id).isEmpty()
    pairs = materialize(vocabulary.subsumes_edges(concept, relationship, domains, classes))
    start = concept.filter(F.col("concept_id") == root_concept_id).select(F.col("concept_id").alias("node"))
    try:
        # the common case: an acyclic subtree within the depth limit, answered by one walk
        walk = graph.walk_levels(pairs, start)
        edges = materialize(graph.reached_edges(pairs, start, walk))
        has_cycle, max_depth = False, walk.depth
    except HierarchyError:
        reached = graph.reachable_nodes(pairs, start)
        edges = materialize(
            pairs.join(start.unionByName(reached).withColumnRenamed("node", "parent"), "parent", "left_semi")
        )
        has_cycle = not graph.cyclic_core(edges).isEmpty()
        max_depth = None if has_cycle else graph.walk_levels(edges, start, max_depth=None).depth
    labelled = vocabulary.label_edges(edges, concept)
    null_labels = labelled.filter(
        F.greatest(*[F.col(c).isNull() for c in vocabulary.EDGE_COLUMNS])
    ).count()
    reached_count = edges.count()
    would_fail = (
        not node_ok or not root_ok or has_cycle or (max_depth or 0) > graph.MAX_DEPTH or null_labels > 0
    )
    return spark.createDataFrame(
        [(node_ok, root_ok, reached_count, has_cycle, max_depth, null_labels, would_fail)],
        "node_ok boolean, root_ok boolean, reached_edges bigint, has_cycle boolean, "
        "max_depth int, null_labels bigint, would_fail boolean",
    )


def import_diff(
    spark: SparkSession,
    location: str,
    *,
    root_concept_id: int = 10001,
    domains: str | None = "",
    classes: str | None = "",
) -> DataFrame:
    """Which reachable edges the catalog already holds (``present``) and which are ``new``."""
    concept, relationship = _vocabulary(spark, location)
    catalog = read_table(spark, location, "catalog_concept")
    edges = importing.stage_edges(
        concept, relationship, root_concept_id, domains, classes, check_labels=False
    ).select(
        "parent_concept_id",
        "child_concept_id",
        external_id("child_concept_id", "child_concept_code").alias("ExternalId"),
        external_id("parent_concept_id", "parent_concept_code").alias("ExternalParentId"),
    )
    held = (
        catalog.filter(F.col("ExternalId").isNotNull() & F.col("ExternalParentId").isNotNull())
        .groupBy("ExternalId", "ExternalParentId")
        .agg(F.count(F.lit(1)).alias("existing_rows"))
    )
    return (
        edges.join(held, ["ExternalId", "ExternalParentId"], "left")
        .select(
            "parent_concept_id",
            "child_concept_id",
            F.coalesce("existing_rows", F.lit(0)).alias("existing_rows"),
        )
        .withColumn("status", F.when(F.col("existing_rows") > 0, "present").otherwise("new"))
    )


def refresh_subtree(
    spark: SparkSession,
    location: str,
    *,
    node_name: str = IMPORT_NODE,
    root_concept_id: int = IMPORT_ROOT,
    prefix: str | None = IMPORT_PREFIX,
    concept_column: str = IMPORT_COLUMN,
    domains: str | None = "",
    classes: str | None = "",
    run_id: str = "r2",
    as_of: str | dt.datetime = "2026-02-01 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Replace what a node holds by a fresh import: delete its descendants, then import.

    Both parts run their guards before anything is written; the pruned
    dependents and the refreshed catalog are written together as one version.
    """
    tables = read_tables(spark, location, ("catalog_concept",) + DEPENDENT_TABLES)
    catalog = tables["catalog_concept"]
    node_id = importing.find_node(catalog, node_name)
    deleted = pruning.delete_children(catalog, {t: tables[t] for t in DEPENDENT_TABLES}, node_id)
    concept, relationship = _vocabulary(spark, location)
    imported = importing.import_hierarchy(
        materialize(deleted.catalog), concept, relationship, node_id, root_concept_id, prefix,
        concept_column, domains, classes, run_id=run_id, as_of=as_of,
    )
    output = output or fresh_location(spark, "refresh")
    written = write_tables({"catalog_concept": imported.catalog, **deleted.dependents}, output)
    return written["catalog_concept"]


__all__ = [
    "HierarchyError",
    "concept_labels",
    "filter_concepts",
    "hierarchy_edges",
    "import_diff",
    "import_hierarchy",
    "import_summary",
    "reachable_edges",
    "reachable_edges_filtered",
    "refresh_subtree",
    "resolve_catalog_root",
    "resolve_vocabulary_root",
    "resume_import",
    "validate_import_request",
]


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return with their default parameters.

_SUBSUMES_CTE = """
ids AS (SELECT concept_id FROM vocab_concept),
sub AS (
  SELECT DISTINCT concept_id_1 AS parent, concept_id_2 AS child
  FROM vocab_relationship
  WHERE lower(rtrim(relationship_id)) = 'subsumes'
    AND concept_id_1 IN (SELECT concept_id FROM ids)
    AND concept_id_2 IN (SELECT concept_id FROM ids)
)"""


def _reached_edges_sql(root: int, child_filter: str = "TRUE") -> str:
    return f"""
WITH RECURSIVE {_SUBSUMES_CTE},
allowed AS (
  SELECT s.parent, s.child FROM sub s JOIN vocab_concept c ON c.concept_id = s.child WHERE {child_filter}
),
reach(node) AS (
  SELECT CAST({root} AS BIGINT)
  UNION
  SELECT a.child FROM allowed a JOIN reach r ON a.parent = r.node
),
edges AS (SELECT a.parent, a.child FROM allowed a WHERE a.parent IN (SELECT node FROM reach)),
labelled AS (
  SELECT e.parent AS parent_concept_id, p.concept_name AS parent_concept_name,
         p.concept_code AS parent_concept_code, e.child AS child_concept_id,
         c.concept_name AS child_concept_name, c.concept_code AS child_concept_code,
         e.child IN (SELECT parent FROM edges) AS is_parent
  FROM edges e
  JOIN vocab_concept p ON p.concept_id = e.parent
  JOIN vocab_concept c ON c.concept_id = e.child
),
numbered AS (
  SELECT row_number() OVER (ORDER BY parent_concept_name, parent_concept_id,
                                     child_concept_name, child_concept_id) AS row_id, *
  FROM labelled
)"""


REACHABLE_EDGES_SQL = _reached_edges_sql(IMPORT_ROOT) + "\nSELECT * FROM numbered"

REACHABLE_EDGES_FILTERED_SQL = _reached_edges_sql(
    10001,
    "lower(rtrim(c.domain_id)) IN ('condition') AND lower(rtrim(c.concept_class_id)) IN ('disorder', 'finding')",
) + "\nSELECT * FROM numbered"

HIERARCHY_EDGES_SQL = f"""
WITH {_SUBSUMES_CTE}
SELECT s.parent AS parent_concept_id, p.concept_name AS parent_concept_name,
       p.concept_code AS parent_concept_code, s.child AS child_concept_id,
       c.concept_name AS child_concept_name, c.concept_code AS child_concept_code
FROM sub s
JOIN vocab_concept p ON p.concept_id = s.parent
JOIN vocab_concept c ON c.concept_id = s.child
"""

FILTERED_CONCEPTS_SQL = """
SELECT concept_id FROM vocab_concept
WHERE lower(rtrim(domain_id)) IN ('condition', 'observation')
  AND lower(rtrim(concept_class_id)) IN ('disorder', 'finding')
"""

CATALOG_ROOT_SQL = """
SELECT Id AS node_id, RootId AS root_id, SqlSetId AS sql_set_id
FROM catalog_concept WHERE UiDisplayName = 'Chronic circulatory conditions' AND RootId IS NOT NULL
"""

VOCABULARY_ROOT_SQL = """
SELECT concept_id, concept_code, 'OMOP:' || CAST(concept_id AS VARCHAR) || ':' || concept_code AS external_id
FROM vocab_concept WHERE concept_id = 10010
"""

CONCEPT_LABELS_SQL = """
SELECT concept_id,
       'OMOP:' || CAST(concept_id AS VARCHAR) || ':' || concept_code AS external_id,
       CASE WHEN regexp_matches(concept_name, '[0-9A-Za-z]') THEN concept_name ELSE concept_code END AS display_name,
       'Has ' || CASE WHEN regexp_matches(concept_name, '[0-9A-Za-z]') THEN concept_name ELSE concept_code END
         AS display_text
FROM vocab_concept
"""

IMPORT_SUMMARY_SQL = _reached_edges_sql(IMPORT_ROOT) + """
SELECT count(*) AS edges_found, count(*) AS rows_added,
       count(DISTINCT child_concept_id) AS distinct_concepts,
       count(*) FILTER (WHERE is_parent) AS parent_rows, count(*) AS links_set
FROM numbered
"""

IMPORT_DIFF_SQL = _reached_edges_sql(10001) + """,
held AS (
  SELECT ExternalId, ExternalParentId, count(*) AS n FROM catalog_concept
  WHERE ExternalId IS NOT NULL AND ExternalParentId IS NOT NULL GROUP BY 1, 2
)
SELECT e.parent_concept_id, e.child_concept_id, coalesce(h.n, 0) AS existing_rows,
       CASE WHEN coalesce(h.n, 0) > 0 THEN 'present' ELSE 'new' END AS status
FROM numbered e
LEFT JOIN held h
  ON h.ExternalId = 'OMOP:' || CAST(e.child_concept_id AS VARCHAR) || ':' || e.child_concept_code
 AND h.ExternalParentId = 'OMOP:' || CAST(e.parent_concept_id AS VARCHAR) || ':' || e.parent_concept_code
"""


def imported_catalog_sql(
    catalog: str = "catalog_concept",
    node_name: str = IMPORT_NODE,
    root: int = IMPORT_ROOT,
    run_id: str = "r1",
    as_of: str = "2026-01-01 00:00:00",
) -> str:
    """The catalog after an import, in SQL: stamped node, labelled and linked new rows."""
    return _reached_edges_sql(root) + f""",
node AS (SELECT Id, RootId, SqlSetId FROM {catalog} WHERE UiDisplayName = '{node_name}'),
hashed AS (
  SELECT n.*, md5('{run_id}:' || CAST(parent_concept_id AS VARCHAR) || ':' || CAST(child_concept_id AS VARCHAR)) AS h
  FROM numbered n
),
new_rows AS (
  SELECT row_id, parent_concept_id, child_concept_id,
         substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' || substr(h, 13, 4) || '-' || substr(h, 17, 4)
           || '-' || substr(h, 21, 12) AS Id,
         'OMOP:' || CAST(child_concept_id AS VARCHAR) || ':' || child_concept_code AS ExternalId,
         'OMOP:' || CAST(parent_concept_id AS VARCHAR) || ':' || parent_concept_code AS ExternalParentId,
         is_parent AS IsParent,
         'EXISTS (SELECT 1 FROM concept_ancestor ca WHERE ca.descendant_concept_id = @.condition_concept_id'
           || ' AND ca.ancestor_concept_id = ' || CAST(child_concept_id AS VARCHAR) || ')' AS SqlSetWhere,
         CASE WHEN regexp_matches(child_concept_name, '[0-9A-Za-z]') THEN child_concept_name
              ELSE child_concept_code END AS UiDisplayName
  FROM hashed
),
first_copy AS (SELECT child_concept_id AS concept, arg_min(Id, row_id) AS first_id FROM new_rows GROUP BY 1),
root_key AS (SELECT 'OMOP:' || CAST(concept_id AS VARCHAR) || ':' || concept_code AS k FROM vocab_concept
             WHERE concept_id = {root})
SELECT c.Id, c.ParentId, c.RootId,
       CASE WHEN c.Id = (SELECT Id FROM node) AND EXISTS (SELECT 1 FROM numbered)
            THEN (SELECT k FROM root_key) ELSE c.ExternalId END AS ExternalId,
       c.ExternalParentId,
       CASE WHEN c.Id = (SELECT Id FROM node) AND EXISTS (SELECT 1 FROM numbered)
            THEN TRUE ELSE c.IsParent END AS IsParent,
       c.SqlSetId, c.SqlSetWhere, c.UiDisplayName, c.UiDisplayText, c.AddDateTime, c.ContentLastUpdateDateTime
FROM {catalog} c
UNION ALL
SELECT r.Id,
       CASE WHEN r.parent_concept_id = {root} THEN (SELECT Id FROM node) ELSE f.first_id END AS ParentId,
       (SELECT RootId FROM node) AS RootId, r.ExternalId, r.ExternalParentId, r.IsParent,
       (SELECT SqlSetId FROM node) AS SqlSetId, r.SqlSetWhere, r.UiDisplayName,
       'Has ' || r.UiDisplayName AS UiDisplayText,
       CAST('{as_of}' AS TIMESTAMP) AS AddDateTime, CAST('{as_of}' AS TIMESTAMP) AS ContentLastUpdateDateTime
FROM new_rows r LEFT JOIN first_copy f ON f.concept = r.parent_concept_id
"""


IMPORTED_CATALOG_SQL = imported_catalog_sql()

# The dry run of a request that nothing speaks against.
SOUND_REQUEST_SQL = f"""
WITH RECURSIVE s AS (
  SELECT DISTINCT concept_id_1 AS parent, concept_id_2 AS child FROM vocab_relationship
  WHERE lower(rtrim(relationship_id)) = 'subsumes' AND concept_id_1 IN (SELECT concept_id FROM vocab_concept)
    AND concept_id_2 IN (SELECT concept_id FROM vocab_concept)
),
walk(node, level) AS (
  SELECT child, 1 FROM s WHERE parent = {IMPORT_ROOT} UNION SELECT s.child, w.level + 1 FROM walk w JOIN s ON s.parent = w.node
)
SELECT TRUE AS node_ok, TRUE AS root_ok,
       (SELECT count(*) FROM s WHERE parent = {IMPORT_ROOT} OR parent IN (SELECT node FROM walk)) AS reached_edges,
       FALSE AS has_cycle, coalesce(max(level), 0) AS max_depth, 0 AS null_labels, FALSE AS would_fail
FROM walk
"""
