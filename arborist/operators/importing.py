"""Import a vocabulary subtree into the catalog tree.

The import walks the Subsumes hierarchy down from a root concept, keeps one
staged edge per distinct (parent, child) pair, and adds one catalog row per
edge below a chosen catalog node.  A concept with two reached parents thus
gets two rows with the same external key; its own children are not repeated
per copy.  New rows are labelled, given the membership predicate text,
linked to their parent row, and the chosen node is stamped with the root's
external key.

The result is a new catalog DataFrame; nothing is changed in place.  New row
ids are the md5 of ``run_id:parent:child``, so a rerun with the same
``run_id`` reproduces the same rows, which is what lets a stopped import be
resumed without duplicates.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.errors import HierarchyError
from arborist.functions.labels import (
    EXTERNAL_PREFIX,
    check_identifier,
    display_name,
    display_text,
    external_id,
    guid_from_text,
    membership_predicate,
)
from arborist.operators.graph import MAX_DEPTH, reached_edges, walk_levels
from arborist.operators.numbering import number_rows
from arborist.operators.vocabulary import label_edges, subsumes_edges
from arborist.session import materialize
from arborist.sources.schemas import CATALOG_CONCEPT

# Staging order of reached edges, which also decides ties when linking.
STAGING_ORDER = ("parent_concept_name", "parent_concept_id", "child_concept_name", "child_concept_id")

CATALOG_COLUMNS = tuple(f.name for f in CATALOG_CONCEPT.fields)


@dataclass(frozen=True)
class CatalogNode:
    """The catalog node that receives an import, and what new rows inherit."""

    node_id: str
    root_id: str
    sql_set_id: int | None


@dataclass(frozen=True)
class VocabularyRoot:
    """The vocabulary concept an import starts from."""

    concept_id: int
    concept_code: str | None

    @property
    def external_id(self) -> str | None:
        if self.concept_code is None:
            return None
        return f"{EXTERNAL_PREFIX}{self.concept_id}:{self.concept_code}"


@dataclass(frozen=True)
class ImportResult:
    """The new catalog, the staged edges and the rows this import added."""

    catalog: DataFrame
    edges: DataFrame
    new_rows: DataFrame
    stamped: bool


def find_node(catalog: DataFrame, display_name_value: str) -> str:
    """The Id of the one catalog row with this exact ``UiDisplayName``."""
    rows = catalog.filter(F.col("UiDisplayName") == display_name_value).select("Id").take(2)
    if len(rows) != 1:
        raise HierarchyError(
            f"expected one catalog node named {display_name_value!r}, found {len(rows) or 'none'}"
        )
    return rows[0]["Id"]


def resolve_catalog_root(catalog: DataFrame, node_id: str) -> CatalogNode:
    """Check that the node exists with a non-null ``RootId``; return what it passes on.

    The node need not be a tree root: new rows take its ``RootId``.
    """
    rows = catalog.filter(F.col("Id") == node_id).select("Id", "RootId", "SqlSetId").take(2)
    if not rows:
        raise HierarchyError(f"catalog node {node_id!r} does not exist")
    if len(rows) > 1:
        raise HierarchyError(f"catalog node {node_id!r} is not unique")
    if rows[0]["RootId"] is None:
        raise HierarchyError(f"catalog node {node_id!r} has no RootId")
    return CatalogNode(rows[0]["Id"], rows[0]["RootId"], rows[0]["SqlSetId"])


def resolve_vocabulary_root(concept: DataFrame, root_concept_id: int) -> VocabularyRoot:
    """Check that the root concept exists; return its code."""
    rows = concept.filter(F.col("concept_id") == root_concept_id).select("concept_code").take(1)
    if not rows:
        raise HierarchyError(f"vocabulary concept {root_concept_id} does not exist")
    return VocabularyRoot(int(root_concept_id), rows[0]["concept_code"])


def _timestamp(as_of: str | dt.datetime) -> Column:
    text = as_of.isoformat(sep=" ") if isinstance(as_of, dt.datetime) else str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def flag_parents(edges: DataFrame) -> DataFrame:
    """Add ``is_parent``: the child is the parent of some edge of the same set."""
    parents = edges.select(F.col("parent_concept_id").alias("child_concept_id")).distinct()
    return edges.join(
        parents.withColumn("is_parent", F.lit(True)), "child_concept_id", "left"
    ).withColumn("is_parent", F.coalesce("is_parent", F.lit(False)))


def _incomplete() -> Column:
    return F.greatest(
        *[F.col(c).isNull() for c in
          ("parent_concept_id", "parent_concept_name", "parent_concept_code",
           "child_concept_id", "child_concept_name", "child_concept_code")]
    )


def require_complete_edges(edges: DataFrame) -> None:
    """Raise when a staged edge lacks an id, name or code at either end."""
    if not edges.filter(_incomplete()).isEmpty():
        raise HierarchyError("a reached edge has a NULL id, name or code")


def _staged(
    concept: DataFrame,
    relationship: DataFrame,
    root_concept_id: int,
    domains: str | None,
    classes: str | None,
    max_depth: int,
) -> DataFrame:
    pairs = materialize(subsumes_edges(concept, relationship, domains, classes))
    start = concept.filter(F.col("concept_id") == root_concept_id).select(
        F.col("concept_id").alias("node")
    )
    walk = walk_levels(pairs, start, max_depth=max_depth, what=f"import from {root_concept_id}")
    reached = flag_parents(label_edges(reached_edges(pairs, start, walk), concept))
    return number_rows(reached, list(STAGING_ORDER))


def stage_edges(
    concept: DataFrame,
    relationship: DataFrame,
    root_concept_id: int,
    domains: str | None = "",
    classes: str | None = "",
    *,
    max_depth: int = MAX_DEPTH,
    check_labels: bool = True,
) -> DataFrame:
    """The distinct edges an import would stage below the root, numbered.

    Columns: ``row_id`` (1..n in staging order), id, name and code of both
    ends, and ``is_parent``.  Allow-lists test children only, at every level,
    so an allowed concept reached only through a rejected one is left out.
    Raises on a cycle, on a path of more than ``max_depth`` edges and, when
    ``check_labels``, on a missing name or code.
    """
    numbered = _staged(concept, relationship, root_concept_id, domains, classes, max_depth)
    if check_labels:
        require_complete_edges(numbered)
    return numbered


def stage_edges_counted(
    concept: DataFrame,
    relationship: DataFrame,
    root_concept_id: int,
    domains: str | None = "",
    classes: str | None = "",
    *,
    max_depth: int = MAX_DEPTH,
) -> tuple[DataFrame, int]:
    """:func:`stage_edges` with its label check, and the number of staged edges.

    The check and the count share one job over the stored, numbered edges.
    """
    numbered = _staged(concept, relationship, root_concept_id, domains, classes, max_depth)
    stats = numbered.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(_incomplete(), 1)).alias("bad")).first()
    if stats["bad"]:
        raise HierarchyError("a reached edge has a NULL id, name or code")
    return numbered, stats["n"]


def concept_rows(
    edges: DataFrame,
    node: CatalogNode,
    display_prefix: str | None,
    concept_column: str,
    *,
    run_id: str,
    as_of: str | dt.datetime,
) -> DataFrame:
    """One unlinked catalog row per staged edge, keeping the edge keys for linking."""
    check_identifier(concept_column)
    now = _timestamp(as_of)
    return edges.select(
        "row_id",
        "parent_concept_id",
        "child_concept_id",
        guid_from_text(
            F.concat_ws(":", F.lit(run_id), F.col("parent_concept_id"), F.col("child_concept_id"))
        ).alias("Id"),
        F.lit(None).cast("string").alias("ParentId"),
        F.lit(node.root_id).cast("string").alias("RootId"),
        external_id("child_concept_id", "child_concept_code").alias("ExternalId"),
        external_id("parent_concept_id", "parent_concept_code").alias("ExternalParentId"),
        F.col("is_parent").alias("IsParent"),
        F.lit(node.sql_set_id).cast("int").alias("SqlSetId"),
        membership_predicate(concept_column, "child_concept_id").alias("SqlSetWhere"),
        display_name("child_concept_name", "child_concept_code").alias("UiDisplayName"),
        display_text(display_prefix, "child_concept_name", "child_concept_code").alias("UiDisplayText"),
        now.alias("AddDateTime"),
        now.alias("ContentLastUpdateDateTime"),
    )


def link_parents(rows: DataFrame, node_id: str, root_concept_id: int) -> DataFrame:
    """Set ``ParentId``: the node for the root's children, else the parent's row.

    A parent concept reached along several edges has several rows; the one
    staged first (lowest ``row_id``) is chosen, so links are reproducible.
    Candidates are grouped by concept before the join, which keeps the
    aggregation map-side and each candidate group to one row.
    """
    candidates = rows.groupBy(F.col("child_concept_id").alias("parent_concept_id")).agg(
        F.min_by("Id", "row_id").alias("_parent_row")
    )
    return (
        rows.drop("ParentId")
        .join(candidates, "parent_concept_id", "left")
        .withColumn(
            "ParentId",
            F.when(F.col("parent_concept_id") == F.lit(root_concept_id), F.lit(node_id)).otherwise(
                F.col("_parent_row")
            ),
        )
        .drop("_parent_row")
    )


def append_concepts(
    edges: DataFrame,
    node: CatalogNode,
    root_concept_id: int,
    display_prefix: str | None,
    concept_column: str,
    *,
    run_id: str,
    as_of: str | dt.datetime,
) -> DataFrame:
    """The catalog rows an import adds: one labelled, linked row per staged edge.

    Each row inherits the node's ``RootId`` and ``SqlSetId``; both of its
    timestamps get ``as_of``.  Columns are the catalog's.
    """
    rows = concept_rows(edges, node, display_prefix, concept_column, run_id=run_id, as_of=as_of)
    return link_parents(rows, node.node_id, root_concept_id).select(*CATALOG_COLUMNS)


def stamp_root(catalog: DataFrame, node_id: str, root_external_id: str | None) -> DataFrame:
    """Give the node the root's external key and mark it as a parent."""
    hit = F.col("Id") == F.lit(node_id)
    return catalog.withColumns(
        {
            "ExternalId": F.when(hit, F.lit(root_external_id)).otherwise(F.col("ExternalId")),
            "IsParent": F.when(hit, F.lit(True)).otherwise(F.col("IsParent")),
        }
    )


def import_hierarchy(
    catalog: DataFrame,
    concept: DataFrame,
    relationship: DataFrame,
    node_id: str,
    root_concept_id: int,
    display_prefix: str | None,
    concept_column: str,
    domains: str | None = "",
    classes: str | None = "",
    *,
    run_id: str,
    as_of: str | dt.datetime,
    max_depth: int = MAX_DEPTH,
    resume: bool = False,
) -> ImportResult:
    """Return the catalog with the vocabulary subtree of the root added below the node.

    Guards run first, in order: the node, then the root concept, then the
    walk (cycles and depth) and the labels.  With no reached edge the catalog
    comes back unchanged and the node is not stamped.

    Without ``resume``, new ids already present in the catalog are rejected.
    With ``resume``, rows this run already wrote keep every value and only get
    the parent link they lack; rows it has not written are added.
    """
    node = resolve_catalog_root(catalog, node_id)
    root = resolve_vocabulary_root(concept, root_concept_id)
    edges, staged = stage_edges_counted(concept, relationship, root.concept_id, domains, classes, max_depth=max_depth)
    if staged == 0:
        empty = catalog.limit(0)
        return ImportResult(catalog=catalog, edges=edges, new_rows=empty, stamped=False)
    new_rows = materialize(
        append_concepts(edges, node, root.concept_id, display_prefix, concept_column, run_id=run_id, as_of=as_of)
    )
    ids = new_rows.select("Id")
    if resume:
        links = new_rows.select("Id", F.col("ParentId").alias("_link"))
        new_rows = materialize(new_rows.join(catalog.select("Id"), "Id", "left_anti"))
        kept = (
            catalog.join(links, "Id", "left")
            .withColumn("ParentId", F.coalesce("ParentId", "_link"))
            .select(*catalog.columns)
        )
    else:
        if not catalog.join(ids, "Id", "left_semi").isEmpty():
            raise HierarchyError(f"run {run_id!r} was already imported; resume it or use a new run_id")
        kept = catalog
    stamped = stamp_root(kept, node.node_id, root.external_id).select(*catalog.columns)
    # columns of the catalog beyond the declared ones pass through; new rows leave them NULL
    result = stamped.unionByName(new_rows, allowMissingColumns=True)
    return ImportResult(catalog=result, edges=edges, new_rows=new_rows, stamped=True)


def import_summary(edges: DataFrame, new_rows: DataFrame) -> DataFrame:
    """One row of the counts an import reports.

    ``edges_found`` staged edges, ``rows_added`` catalog rows added,
    ``distinct_concepts`` distinct child concepts, ``parent_rows`` rows whose
    concept has children of its own, ``links_set`` rows given a parent.
    """
    none = F.lit(None).cast("bigint")
    e = edges.agg(
        F.count(F.lit(1)).alias("edges_found"),
        F.countDistinct("child_concept_id").alias("distinct_concepts"),
        F.count(F.when(F.col("is_parent"), 1)).alias("parent_rows"),
        none.alias("rows_added"),
        none.alias("links_set"),
    )
    r = new_rows.agg(
        none.alias("edges_found"),
        none.alias("distinct_concepts"),
        none.alias("parent_rows"),
        F.count(F.lit(1)).alias("rows_added"),
        F.count("ParentId").alias("links_set"),
    )
    names = ("edges_found", "rows_added", "distinct_concepts", "parent_rows", "links_set")
    return e.unionByName(r).agg(*[F.coalesce(F.max(n), F.lit(0)).alias(n) for n in names])
