"""Structure, integrity and repair of the catalog tree.

Most reports here rest on :func:`lineage`, one top-down walk from every top
of the forest (rows without a parent, or whose parent row no longer exists)
that gives each row its top, depth, ancestor ids and breadcrumb names.  In a
forest every row has one parent, so a row that no walk from a top reaches
lies on a ``ParentId`` cycle or below one, and the walk fails.

Repairs that pick one row among candidates (relinking, keeping the earliest
re-imported copy) aggregate candidates per key with ``min`` over an ordering
struct, which Spark pre-aggregates map-side; no group is ever gathered whole
into one task, and targets never pair with every candidate of a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborist.errors import HierarchyError
from arborist.functions.labels import display_name, external_code, external_concept_id
from arborist.operators.numbering import number_rows
from arborist.operators.pruning import subtree_ids
from arborist.session import materialize, store_level_counts

PATH_SEPARATOR = " > "

# Levels of the top-down catalog walk per Spark job; rows carry arrays, so
# batches are kept shorter than for plain node walks.
LINEAGE_LEVELS_PER_JOB = 4


def _catalog_ids(catalog: DataFrame) -> DataFrame:
    return catalog.select("Id").distinct()


def orphans(catalog: DataFrame) -> DataFrame:
    """Rows whose ``ParentId`` is non-null and names no row (exact text match)."""
    ids = _catalog_ids(catalog).withColumnRenamed("Id", "_pid")
    linked = catalog.filter(F.col("ParentId").isNotNull())
    return linked.join(ids, linked["ParentId"] == ids["_pid"], "left_anti")


def lineage(catalog: DataFrame) -> DataFrame:
    """Every row with the top its parent chain reaches, walking down from the tops.

    Columns: ``Id``, ``top_id``, ``top_broken`` (the top's own parent is
    missing), ``top_is_root`` (the top has no parent and is its own
    ``RootId``), ``depth`` (steps below the top), ``ancestors`` (ids from the
    top down to the parent) and ``names`` (display names from the top down to
    the row, a NULL name as ``''``).  Raises ``HierarchyError`` when some row
    is not reached, which means a ``ParentId`` cycle.
    """
    rows = catalog.select("Id", "ParentId", "RootId", "UiDisplayName")
    broken = orphans(rows).select("Id").withColumn("_broken", F.lit(True))
    tops = (
        rows.filter(F.col("ParentId").isNull())
        .withColumn("_broken", F.lit(False))
        .select("Id", "RootId", "_broken", "UiDisplayName")
        .unionByName(
            rows.join(broken, "Id").select("Id", "RootId", "_broken", "UiDisplayName")
        )
    )
    frontier = tops.select(
        "Id",
        F.col("Id").alias("top_id"),
        F.col("_broken").alias("top_broken"),
        ((~F.col("_broken")) & (F.col("RootId") == F.col("Id"))).alias("top_is_root"),
        F.lit(0).alias("depth"),
        F.array().cast("array<string>").alias("ancestors"),
        F.array(F.coalesce("UiDisplayName", F.lit(""))).alias("names"),
    )
    children = rows.filter(F.col("ParentId").isNotNull()).select(
        F.col("ParentId").alias("_parent"), F.col("Id").alias("_child"), F.col("UiDisplayName").alias("_name")
    )
    parts = []
    depth = -1
    reached = 0
    while True:
        batch, current = [], frontier
        for i in range(LINEAGE_LEVELS_PER_JOB):
            if depth >= 0 or i > 0:
                current = current.join(children, current["Id"] == children["_parent"]).select(
                    F.col("_child").alias("Id"),
                    "top_id",
                    "top_broken",
                    "top_is_root",
                    (F.col("depth") + 1).alias("depth"),
                    F.concat("ancestors", F.array(F.col("Id"))).alias("ancestors"),
                    F.concat("names", F.array(F.coalesce("_name", F.lit("")))).alias("names"),
                )
            batch.append(current)
        stored, counts = store_level_counts(reduce(lambda a, b: a.unionByName(b), batch), level="depth")
        present = sorted(k for k, (n, _) in counts.items() if n)
        reached += sum(n for n, _ in counts.values())
        if not present:
            break
        parts.append(stored)
        depth = present[-1]
        if len(present) < LINEAGE_LEVELS_PER_JOB:
            break
        frontier = stored.filter(F.col("depth") == depth)
    result = reduce(lambda a, b: a.unionByName(b), parts) if parts else frontier.limit(0)
    total = catalog.count()
    if reached != total:
        raise HierarchyError(
            f"catalog: {total - reached} rows lie on or below a ParentId cycle"
        )
    return result


def ancestor_pairs(lineage_rows: DataFrame) -> DataFrame:
    """(``ancestor``, ``Id``, ``distance``) for every row and each row above it."""
    return lineage_rows.select(
        "Id", "depth", F.posexplode("ancestors").alias("_pos", "ancestor")
    ).select("ancestor", "Id", (F.col("depth") - F.col("_pos")).alias("distance"))


def subtree_sizes(catalog: DataFrame) -> DataFrame:
    """Every row with ``descendant_count`` and ``height`` of the subtree below it."""
    sizes = (
        ancestor_pairs(lineage(catalog))
        .groupBy(F.col("ancestor").alias("Id"))
        .agg(F.count(F.lit(1)).alias("descendant_count"), F.max("distance").cast("int").alias("height"))
    )
    return (
        catalog.select("Id")
        .join(sizes, "Id", "left")
        .select(
            "Id",
            F.coalesce("descendant_count", F.lit(0)).alias("descendant_count"),
            F.coalesce("height", F.lit(0)).alias("height"),
        )
    )


def intervals(catalog: DataFrame) -> DataFrame:
    """Every row with ``first_number`` and ``last_number``, the range of its subtree.

    ``first_number`` counts all rows from 1 in the order in which a user browses the
    tree: a row before all below it, siblings by display name and id, null first.
    Rows are ranked by name once, so the chain of ranks from the top down to a row
    sorts it into place.  Raises on a ``ParentId`` cycle.
    """
    ranked = number_rows(catalog.select("Id", "ParentId", "RootId", "UiDisplayName"), [F.col("UiDisplayName").asc_nulls_first(), "Id"], "rank")
    chains = lineage(ranked.withColumn("UiDisplayName", F.lpad(F.col("rank").cast("string"), 19, "0")))
    below = chains.select(F.explode("ancestors").alias("Id")).groupBy("Id").agg(F.count(F.lit(1)).alias("below"))
    numbered = number_rows(chains.select("Id", "names"), ["names"], "first_number")
    return numbered.join(below, "Id", "left").select(
        "Id", "first_number", (F.col("first_number") + F.coalesce("below", F.lit(0))).alias("last_number")
    )


def paths(catalog: DataFrame) -> DataFrame:
    """Rows below a true root with ``root_id``, ``depth`` and breadcrumb ``path``."""
    return (
        lineage(catalog)
        .filter(F.col("top_is_root"))
        .select(
            "Id",
            F.col("top_id").alias("root_id"),
            F.col("depth").cast("int").alias("depth"),
            F.array_join("names", PATH_SEPARATOR).alias("path"),
        )
    )


def root_mismatches(catalog: DataFrame) -> DataFrame:
    """Rows whose stored ``RootId`` differs from the top their chain reaches."""
    reach = lineage(catalog).select(
        "Id",
        F.when(~F.col("top_broken"), F.col("top_id")).alias("reached_root"),
        F.col("top_broken").alias("broken"),
    )
    return (
        catalog.select("Id", "RootId")
        .join(reach, "Id")
        .filter(~F.col("reached_root").eqNullSafe(F.col("RootId")))
        .select("Id", "RootId", "reached_root", "broken")
    )


def unlinked_rows(catalog: DataFrame) -> DataFrame:
    """Per ``AddDateTime``: imported rows never linked, all imported rows, linkable ones."""
    imported = catalog.filter(F.col("ExternalParentId").isNotNull())
    unlinked = imported.filter(F.col("ParentId").isNull())
    keys = catalog.filter(F.col("ExternalId").isNotNull()).groupBy(F.col("ExternalId").alias("_key")).agg(
        F.count(F.lit(1)).alias("_holders")
    )
    # A row is linkable when some *other* row holds its parent key.
    flagged = (
        unlinked.withColumn(
            "_self", F.when(F.col("ExternalId") == F.col("ExternalParentId"), 1).otherwise(0)
        )
        .join(keys, F.col("ExternalParentId") == keys["_key"], "left")
        .withColumn("_linkable", F.coalesce(F.col("_holders"), F.lit(0)) - F.col("_self") > 0)
    )
    per_time = flagged.groupBy(F.col("AddDateTime").alias("add_time")).agg(
        F.count(F.lit(1)).alias("unlinked_rows"),
        F.count(F.when(F.col("_linkable"), 1)).alias("linkable_rows"),
    )
    imported_per_time = imported.groupBy(F.col("AddDateTime").alias("add_time")).agg(
        F.count(F.lit(1)).alias("imported_rows")
    )
    return per_time.join(imported_per_time, per_time["add_time"].eqNullSafe(imported_per_time["add_time"])).select(
        per_time["add_time"], "unlinked_rows", "imported_rows", "linkable_rows"
    )


def duplicate_external_ids(catalog: DataFrame) -> DataFrame:
    """External keys held by several rows, typed ``reimport`` or ``multi_parent``."""
    keyed = catalog.filter(F.col("ExternalId").isNotNull())
    per_parent = keyed.groupBy("ExternalId", "ExternalParentId").agg(F.count(F.lit(1)).alias("_n"))
    repeated = per_parent.groupBy("ExternalId").agg(F.max("_n").alias("_max_same_parent"))
    return (
        keyed.groupBy("ExternalId")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("ExternalParentId").alias("parent_keys"),
            F.countDistinct("AddDateTime").alias("add_times"),
        )
        .filter(F.col("row_count") >= 2)
        .join(repeated, "ExternalId")
        .select(
            "ExternalId", "row_count", "parent_keys", "add_times",
            F.when(F.col("_max_same_parent") >= 2, "reimport").otherwise("multi_parent").alias("kind"),
        )
    )


def _earliest(time_col: str = "AddDateTime", id_col: str = "Id") -> Column:
    """Ordering struct: known times before NULL, then earliest time, then smallest id."""
    return F.struct(F.col(time_col).isNull().alias("_late"), F.col(time_col).alias("_t"), F.col(id_col).alias("_id"))


def relink(catalog: DataFrame) -> DataFrame:
    """Set ``ParentId`` of imported rows left unlinked by a stopped import.

    Targets have NULL ``ParentId`` and a parent key.  Candidates hold that key
    as ``ExternalId``; the target itself never counts.  A candidate added at
    the target's own time wins, else the earliest; ties go to the smallest id.
    Each choice is a best and second-best per key, so a target that is its
    own best candidate falls back to the next one.  Every task passes on at
    most two candidates of a key, however many rows hold it.
    """
    holders = catalog.filter(F.col("ExternalId").isNotNull()).select(
        F.col("ExternalId").alias("_key"), F.col("AddDateTime").alias("_time"), F.col("Id").alias("_cid")
    )
    order = _earliest("_time", "_cid")

    def best_two(keys: list[str]) -> DataFrame:
        ranked = holders.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(order)))
        return ranked.filter("_rank <= 2").groupBy(*keys).agg(
            *[F.min(F.when(F.col("_rank") == i, order)).alias(f"_b{i}") for i in (1, 2)]
        )

    overall = best_two(["_key"]).select("_key", F.col("_b1._id").alias("_o1"), F.col("_b2._id").alias("_o2"))
    same_time = best_two(["_key", "_time"]).select(
        "_key", "_time", F.col("_b1._id").alias("_s1"), F.col("_b2._id").alias("_s2")
    )
    target = F.col("ParentId").isNull() & F.col("ExternalParentId").isNotNull()
    cat = catalog.withColumn("_target", target)
    joined = cat.join(
        overall, cat["_target"] & (cat["ExternalParentId"] == overall["_key"]), "left"
    ).drop("_key")
    joined = joined.join(
        same_time,
        joined["_target"]
        & (joined["ExternalParentId"] == same_time["_key"])
        & (joined["AddDateTime"] == same_time["_time"]),
        "left",
    ).drop("_key", "_time")

    def pick(c1: str, c2: str) -> Column:
        return F.when(F.col(c1) == F.col("Id"), F.col(c2)).otherwise(F.col(c1))

    chosen = F.coalesce(pick("_s1", "_s2"), pick("_o1", "_o2"))
    return joined.withColumn(
        "ParentId", F.when(F.col("_target"), chosen).otherwise(F.col("ParentId"))
    ).select(*catalog.columns)


def collapse_reimports(catalog: DataFrame) -> DataFrame:
    """Keep the earliest copy of each imported edge and drop later copies' subtrees.

    Twins are imported rows equal in ``ExternalId``, ``ExternalParentId`` and
    ``RootId`` (NULLs equal).  Removed: redundant twins and every row below
    them, except rows that are themselves the kept twin of their group.  A
    kept row whose parent was removed is relinked to the kept twin of that
    parent when it has one.
    """
    twin_key = ["ExternalId", "ExternalParentId", "RootId"]
    imported = catalog.filter(F.col("ExternalParentId").isNotNull())
    kept_ids = materialize(
        imported.groupBy(*twin_key)
        .agg(F.min(_earliest()).alias("_k"))
        .select(*twin_key, F.col("_k._id").alias("_kept_id"))
    )
    kept = kept_ids.select(F.col("_kept_id").alias("Id"))
    redundant = imported.join(kept, "Id", "left_anti").select("Id")
    below = subtree_ids(catalog, redundant)
    removed = materialize(below.join(kept, "Id", "left_anti"))
    # Map a removed twin to the kept twin of its group, for relinking.
    twin_of = (
        catalog.join(removed, "Id", "left_semi")
        .filter(F.col("ExternalParentId").isNotNull())
        .join(kept_ids, [catalog[c].eqNullSafe(kept_ids[c]) for c in twin_key])
        .select(F.col("Id").alias("_removed_parent"), "_kept_id")
    )
    remaining = catalog.join(removed, "Id", "left_anti")
    relinked = remaining.join(
        twin_of, remaining["ParentId"] == twin_of["_removed_parent"], "left"
    ).withColumn("ParentId", F.coalesce(F.col("_kept_id"), F.col("ParentId")))
    return relinked.select(*catalog.columns)


def label_changes(catalog: DataFrame, concept: DataFrame) -> DataFrame:
    """Imported rows whose display name differs from the vocabulary's current one.

    Columns ``Id``, ``concept_id``, ``old_name`` and ``new_name``.  Malformed
    external keys and unknown concepts are skipped.
    """
    keyed = catalog.select("Id", "UiDisplayName", external_concept_id("ExternalId").alias("concept_id")).filter(
        F.col("concept_id").isNotNull()
    )
    names = concept.select(
        "concept_id", display_name("concept_name", "concept_code").alias("new_name")
    )
    return (
        keyed.join(names, "concept_id")
        .filter(~F.col("UiDisplayName").eqNullSafe(F.col("new_name")))
        .select("Id", "concept_id", F.col("UiDisplayName").alias("old_name"), "new_name")
    )


def apply_label_changes(catalog: DataFrame, changes: DataFrame, as_of: Column) -> DataFrame:
    """The catalog with changed display names and their update time set."""
    ch = changes.select(F.col("Id").alias("_cid"), F.col("new_name").alias("_new"))
    joined = catalog.join(ch, catalog["Id"] == ch["_cid"], "left")
    hit = F.col("_cid").isNotNull()
    return joined.withColumns(
        {
            "UiDisplayName": F.when(hit, F.col("_new")).otherwise(F.col("UiDisplayName")),
            "ContentLastUpdateDateTime": F.when(hit, as_of).otherwise(F.col("ContentLastUpdateDateTime")),
        }
    ).select(*catalog.columns)


def stale_concepts(catalog: DataFrame, concept: DataFrame) -> DataFrame:
    """Rows standing for concepts that are missing or carry an invalid reason."""
    keyed = catalog.select(
        "Id",
        external_concept_id("ExternalId").alias("concept_id"),
        external_code("ExternalId").alias("_code"),
    ).filter(F.col("concept_id").isNotNull())
    vocab = concept.select("concept_id", "invalid_reason", "concept_code", F.lit(True).alias("_known"))
    joined = keyed.join(vocab, "concept_id", "left")
    status = F.when(F.col("_known").isNull(), F.lit("missing")).otherwise(F.col("invalid_reason"))
    return joined.select(
        "Id",
        "concept_id",
        status.alias("status"),
        (F.col("_known").isNotNull() & ~F.col("_code").eqNullSafe(F.col("concept_code"))).alias("code_changed"),
    ).filter(F.col("status").isNotNull())
