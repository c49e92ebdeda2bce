"""Bringing an imported catalog subtree up to another vocabulary release.

An import derives the id of a row from its run and its edge.  The same edge thus
has the same id in every release, which tells surviving rows, new ones and those
whose edge has ended apart without looking at the release they came from.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.functions.labels import external_concept_id, guid_from_text
from arborist.operators import importing, pruning
from arborist.operators.graph import MAX_DEPTH
from arborist.session import materialize

TIMES = ("AddDateTime", "ContentLastUpdateDateTime")


@dataclass(frozen=True)
class ReleaseResult:
    """The catalog and dependent tables after a release, and the ids of the rows it ended."""

    catalog: DataFrame
    dependents: dict[str, DataFrame]
    removed_ids: DataFrame


def imported_by(run_id: str) -> Column:
    """Whether a catalog row was added by the import with this run id."""
    edge = F.concat_ws(":", F.lit(run_id), external_concept_id("ExternalParentId"), external_concept_id("ExternalId"))
    return F.coalesce(F.col("Id") == guid_from_text(edge), F.lit(False))


def apply_release(
    catalog: DataFrame,
    dependents: Mapping[str, DataFrame],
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
) -> ReleaseResult:
    """Make the rows that import ``run_id`` added below the node what an import of this release would add.

    Rows of edges that the release still has keep their ids and the time they
    were added; the time of their last change moves to ``as_of`` only if another
    column changes.  New edges get new rows; rows of ended edges go, and with them
    the dependent rows that refer to them.  The node takes the root concept's
    current key.  All other rows stay as they are, so applying a release again
    changes nothing.

    The guards of an import run first and in the same order.  If the release has no
    edge below the root, all imported rows go and the node keeps its key.
    """
    node = importing.resolve_catalog_root(catalog, node_id)
    root = importing.resolve_vocabulary_root(concept, root_concept_id)
    edges, count = importing.stage_edges_counted(concept, relationship, root.concept_id, domains, classes, max_depth=max_depth)
    wanted = materialize(
        importing.append_concepts(edges, node, root.concept_id, display_prefix, concept_column, run_id=run_id, as_of=as_of)
    )
    content = [c for c in importing.CATALOG_COLUMNS if c != "Id" and c not in TIMES]
    both = catalog.withColumn("_old", F.lit(True)).join(
        wanted.select("Id", F.struct(*content, *TIMES).alias("_new")), "Id", "full_outer"
    )
    both = materialize(both.withColumn("_ended", F.col("_new").isNull() & imported_by(run_id)))
    held, known = F.col("_new").isNotNull(), F.col("_old").isNotNull()
    same = F.lit(True)
    for c in content:
        same = same & F.col(c).eqNullSafe(F.col(f"_new.{c}"))
    columns = {c: F.when(held, F.col(f"_new.{c}")).otherwise(F.col(c)) for c in content}
    columns["AddDateTime"] = F.when(known, F.col("AddDateTime")).otherwise(F.col("_new.AddDateTime"))
    columns["ContentLastUpdateDateTime"] = F.when(held & ~(known & same), F.col("_new.ContentLastUpdateDateTime")).otherwise(
        F.col("ContentLastUpdateDateTime")
    )
    merged = both.filter(~F.col("_ended")).withColumns(columns).select(*catalog.columns)
    removed = both.filter("_ended").select("Id")
    return ReleaseResult(
        catalog=importing.stamp_root(merged, node.node_id, root.external_id).select(*catalog.columns) if count else merged,
        dependents=pruning.purge_references(dependents, removed),
        removed_ids=removed,
    )
