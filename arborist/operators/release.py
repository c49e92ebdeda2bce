"""Merge a new vocabulary release into the current concept, relationship and ancestor tables.

A release upserts rows by key: new keys are added, rows whose values differ
are replaced, and keys absent from the release are kept as they are.  For
concepts, every replaced row is kept in a history table with the date it
stopped being current, and each change is classified, so a concept that a
release deprecates can still be traced to its earlier name and code.

Each table is matched to its release by one full outer join on its key; rows
compare column by column with NULL-safe equality.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.session import materialize

RELEASE_KEYS: dict[str, tuple[str, ...]] = {
    "vocab_concept": ("concept_id",),
    "vocab_relationship": ("concept_id_1", "concept_id_2", "relationship_id"),
    "vocab_ancestor": ("ancestor_concept_id", "descendant_concept_id"),
}


@dataclass(frozen=True)
class MergeResult:
    """The merged tables, the concept history and one change row per key."""

    tables: dict[str, DataFrame]
    concept_history: DataFrame
    changes: DataFrame


def _one_per_key(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    values = [c for c in df.columns if c not in keys]
    if not values:
        return df.distinct()
    return df.groupBy(*keys).agg(F.max(F.struct(*values)).alias("_v")).select(*keys, "_v.*")


def _differs(columns: list[str]) -> Column:
    terms = [~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")) for c in columns]
    return reduce(lambda a, b: a | b, terms) if terms else F.lit(False)


def merge_table(current: DataFrame, release: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Current and release rows side by side with a ``change`` per key.

    Columns: the keys, structs ``_old`` and ``_new`` (NULL when absent) and
    ``change``: ``added``, ``changed``, ``unchanged`` or ``kept`` (not in the
    release).
    """
    values = [c for c in current.columns if c not in keys]
    cur = _one_per_key(current, keys).select(*keys, F.struct(*values).alias("_old"))
    rel = _one_per_key(release.select(*current.columns), keys).select(*keys, F.struct(*values).alias("_new"))
    joined = cur.join(rel, list(keys), "full_outer")
    change = (
        F.when(F.col("_old").isNull(), "added")
        .when(F.col("_new").isNull(), "kept")
        .when(_differs(values), "changed")
        .otherwise("unchanged")
    )
    return joined.withColumn("change", change)


def merge_release(
    current: dict[str, DataFrame],
    release: dict[str, DataFrame],
    release_date: str | dt.date,
    earlier_history: DataFrame | None = None,
) -> MergeResult:
    """Upsert the release tables into the current ones and record concept history.

    ``earlier_history`` is the history that previous merges wrote; the new
    history holds its rows too.  Each merged table is stored once and serves
    the tables, the history and the report.
    """
    date = F.lit(str(release_date)).cast("date")
    tables, changes = {}, []
    history = None
    for name, keys in RELEASE_KEYS.items():
        cur = current[name]
        values = [c for c in cur.columns if c not in keys]
        merged = materialize(merge_table(cur, release[name], keys))
        row = F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(F.col("_old"))
        tables[name] = merged.select(*keys, *[row[c].alias(c) for c in values]).select(*cur.columns)
        changes.append(merged.select(F.lit(name).alias("table_name"), "change"))
        if name == "vocab_concept":
            replaced = merged.filter(F.col("change") == "changed")
            deprecated = (
                F.col("_old.invalid_reason").isNull() & F.col("_new.invalid_reason").isNotNull()
            )
            history = replaced.select(
                *keys,
                *[F.col(f"_old.{c}").alias(c) for c in values],
                date.alias("superseded_on"),
                F.when(deprecated, "deprecated").otherwise("changed").alias("change"),
            ).select(*cur.columns, "superseded_on", "change")
            if earlier_history is not None:
                history = earlier_history.unionByName(history, allowMissingColumns=True)
    summary = (
        reduce(lambda a, b: a.unionByName(b), changes)
        .groupBy("table_name")
        .agg(
            F.count(F.when(F.col("change") == "added", 1)).alias("added"),
            F.count(F.when(F.col("change") == "changed", 1)).alias("changed"),
            F.count(F.when(F.col("change") == "unchanged", 1)).alias("unchanged"),
            F.count(F.when(F.col("change") == "kept", 1)).alias("kept"),
            F.count(F.lit(1)).alias("rows_after"),
        )
    )
    return MergeResult(tables=tables, concept_history=history, changes=summary)
