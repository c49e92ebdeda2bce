"""Delete catalog subtrees together with the dependent rows that refer to them.

Descendants are found by following ``ParentId`` down from a node, one level
per Spark job; the node itself stays.  Dependent rows go when a reference
column equals a removed id, by one anti-join per rule: a forward-index row is
checked against both of its columns.  Two equi anti-joins plan as hash or
sort-merge joins, where a single ``OR`` condition would plan a nested loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.operators.graph import MAX_DEPTH, reachable_nodes, walk_levels
from arborist.session import materialize
from arborist.sources.schemas import REFERENCE_RULES


def catalog_edges(catalog: DataFrame) -> DataFrame:
    """Parent links of the catalog as (``parent``, ``child``) id pairs."""
    return catalog.filter(F.col("ParentId").isNotNull()).select(
        F.col("ParentId").alias("parent"), F.col("Id").alias("child")
    )


def descendants(catalog: DataFrame, node_id: str | None, *, max_depth: int = MAX_DEPTH) -> DataFrame:
    """Distinct ids strictly below the node, with their ``level`` (1 = children).

    Ids compare exactly.  Rows sharing the node's ``RootId`` without being
    linked below it are not reached.  Raises on a ``ParentId`` cycle below the
    node or a level above ``max_depth``.  An unknown, NULL or childless node
    has no descendants.
    """
    spark = catalog.sparkSession
    start = spark.range(1).select(F.lit(node_id).cast("string").alias("node"))
    walk = walk_levels(catalog_edges(catalog), start, max_depth=max_depth, what="catalog subtree")
    return walk.levels.groupBy(F.col("node").alias("Id")).agg(F.min("level").cast("int").alias("level"))


def subtree_ids(catalog: DataFrame, roots: DataFrame) -> DataFrame:
    """Distinct ids of the ``roots`` (column ``Id``) and of every row below them.

    Each row is visited once, so subtrees of any depth and ``ParentId`` cycles end.
    """
    start = roots.select(F.col("Id").alias("node"))
    below = reachable_nodes(catalog_edges(catalog), start)
    return start.unionByName(below).distinct().withColumnRenamed("node", "Id")


def count_descendants(catalog: DataFrame, node_id: str | None) -> DataFrame:
    """One row: the node and how many rows deleting its children would remove."""
    return descendants(catalog, node_id).agg(
        F.lit(node_id).cast("string").alias("node_id"),
        F.count(F.lit(1)).alias("descendant_count"),
    )


def _anti(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    keys = ids.select(F.col("Id").alias("_removed"))
    return table.join(keys, table[column] == keys["_removed"], "left_anti")


def _semi(table: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    keys = ids.select(F.col("Id").alias("_removed"))
    return table.join(keys, table[column] == keys["_removed"], "left_semi")


def purge_references(
    dependents: Mapping[str, DataFrame],
    ids: DataFrame,
    rules: Sequence[tuple[str, str]] = REFERENCE_RULES,
) -> dict[str, DataFrame]:
    """The dependent tables without rows whose reference is a removed id.

    NULL references never match, repeated rows share one fate and the
    cascade is one hop.  Tables without a rule pass through.
    """
    out = dict(dependents)
    for table, column in rules:
        if table in out:
            out[table] = _anti(out[table], column, ids)
    return out


def referencing_rows(
    dependents: Mapping[str, DataFrame],
    ids: DataFrame,
    rules: Sequence[tuple[str, str]] = REFERENCE_RULES,
) -> dict[str, DataFrame]:
    """The dependent rows that refer to one of ``ids`` by any rule, each once.

    A row matching by a later rule is taken only if no earlier rule matched
    it, so a forward-index row matching by both columns is counted once.
    """
    out = {}
    for table, df in dependents.items():
        columns = [c for t, c in rules if t == table]
        if not columns:
            continue
        parts, remaining = [], df
        for c in columns:
            parts.append(_semi(remaining, c, ids))
            remaining = _anti(remaining, c, ids)
        out[table] = reduce(lambda a, b: a.unionByName(b), parts)
    return out


def remove_concepts(catalog: DataFrame, ids: DataFrame) -> DataFrame:
    """The catalog without the rows whose ``Id`` is one of ``ids``."""
    return _anti(catalog, "Id", ids)


@dataclass(frozen=True)
class DeleteResult:
    """The pruned catalog and dependent tables, and the ids that were removed."""

    catalog: DataFrame
    dependents: dict[str, DataFrame]
    removed_ids: DataFrame


def delete_children(
    catalog: DataFrame,
    dependents: Mapping[str, DataFrame],
    node_id: str | None,
    rules: Sequence[tuple[str, str]] = REFERENCE_RULES,
    *,
    max_depth: int = MAX_DEPTH,
) -> DeleteResult:
    """Remove every descendant of the node and every dependent row that refers to one.

    The node keeps its row, ``IsParent`` and ``ExternalId``.  The removed id
    set is checkpointed once and shared by all anti-joins.
    """
    ids = materialize(descendants(catalog, node_id, max_depth=max_depth).select("Id"))
    return DeleteResult(
        catalog=remove_concepts(catalog, ids),
        dependents=purge_references(dependents, ids, rules),
        removed_ids=ids,
    )


def table_changes(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``rows_before``, ``rows_removed`` and ``rows_after``."""
    parts = []
    for name, df in before.items():
        b = df.agg(F.count(F.lit(1)).alias("rows_before"))
        a = after[name].agg(F.count(F.lit(1)).alias("rows_after"))
        parts.append(
            b.select(F.lit(name).alias("table_name"), "rows_before", F.lit(None).cast("bigint").alias("rows_after"))
            .unionByName(a.select(F.lit(name).alias("table_name"), F.lit(None).cast("bigint").alias("rows_before"), "rows_after"))
        )
    return (
        reduce(lambda x, y: x.unionByName(y), parts)
        .groupBy("table_name")
        .agg(F.max("rows_before").alias("rows_before"), F.max("rows_after").alias("rows_after"))
        .select(
            "table_name",
            "rows_before",
            (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"),
            "rows_after",
        )
    )
