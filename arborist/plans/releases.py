"""What the next vocabulary release would change, asked before it is merged.

The next release lies beside the current vocabulary, its tables named
``next_vocab_concept``, ``next_vocab_relationship`` and ``next_vocab_ancestor``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.operators import catalog_release, graph, importing, membership, vocabulary
from arborist.operators.closure_update import LEVELS, PAIR, update_closure
from arborist.plans.imports import IMPORT_COLUMN, IMPORT_NODE, IMPORT_PREFIX, IMPORT_ROOT
from arborist.session import fresh_location, materialize
from arborist.sources.schemas import DEPENDENT_TABLES, SCHEMAS
from arborist.sources.tables import conform, read_table, read_tables, write_tables


def _next(spark: SparkSession, location: str, name: str) -> DataFrame:
    return conform(read_table(spark, location, f"next_{name}"), name)


def _sorted_ids(condition: Column) -> Column:
    return F.array_sort(F.collect_set(F.when(condition, F.col("parent"))))


def vocabulary_release_diff(spark: SparkSession, location: str) -> DataFrame:
    """Every concept that a release adds, removes or changes, with changed columns and parents.

    Concepts are matched by one full outer join on their id.  Edges of both
    releases are counted per (parent, child) pair, so the tables of edges never
    meet each other in a join.
    """
    old, new = read_table(spark, location, "vocab_concept"), _next(spark, location, "vocab_concept")
    edges = [
        vocabulary.subsumes_edges(c, r).select("parent", "child", F.lit(i).alias("release"))
        for i, (c, r) in enumerate(
            [(old, read_table(spark, location, "vocab_relationship")), (new, _next(spark, location, "vocab_relationship"))]
        )
    ]
    parents = (
        edges[0].unionByName(edges[1])
        .groupBy("parent", "child")
        .agg(F.min("release").alias("first"), F.max("release").alias("last"))
        .filter(F.col("first") == F.col("last"))
        .groupBy(F.col("child").alias("concept_id"))
        .agg(_sorted_ids(F.col("first") == 1).alias("parents_added"), _sorted_ids(F.col("first") == 0).alias("parents_removed"))
    )
    columns = sorted(f.name for f in SCHEMAS["vocab_concept"].fields if f.name != "concept_id")
    both = old.select("concept_id", F.struct(*columns).alias("old")).join(
        new.select("concept_id", F.struct(*columns).alias("new")), "concept_id", "full_outer"
    )
    status = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    texts, ids = F.array().cast("array<string>"), F.array().cast("array<bigint>")
    moved = both.join(parents, "concept_id", "left").withColumn("status", status)
    # Parents of added and removed concepts follow from the concept itself.
    changed = F.col("status") == "changed"
    return moved.select(
        "concept_id",
        "status",
        F.when(changed, differing).otherwise(texts).alias("changed_columns"),
        F.col("old.concept_name").alias("old_name"),
        F.col("new.concept_name").alias("new_name"),
        F.col("old.concept_code").alias("old_code"),
        F.col("new.concept_code").alias("new_code"),
        F.coalesce("parents_added", ids).alias("parents_added"),
        F.coalesce("parents_removed", ids).alias("parents_removed"),
    ).filter(~changed | (F.size("changed_columns") + F.size("parents_added") + F.size("parents_removed") > 0))


def release_cohort_changes(spark: SparkSession, location: str) -> DataFrame:
    """Catalog concepts whose selected patients would differ with the next release's closure.

    Only pairs that one closure has and the other lacks can move a patient, so
    the work starts from concepts with such a pair and leaves the rest alone.
    """
    catalog = read_table(spark, location, "catalog_concept")
    wanted = membership.catalog_concepts(catalog).select(F.col("concept_id").alias("ancestor_concept_id")).distinct()
    before = membership.closure_pairs(read_table(spark, location, "vocab_ancestor")).withColumn("release", F.lit(1))
    after = membership.closure_pairs(_next(spark, location, "vocab_ancestor")).withColumn("release", F.lit(2))
    pairs = (
        before.unionByName(after)
        .join(wanted, "ancestor_concept_id", "left_semi")
        .groupBy("ancestor_concept_id", "descendant_concept_id")
        .agg(F.sum("release").alias("releases"))
    )
    moved = pairs.filter("releases < 3").select("ancestor_concept_id").distinct()
    pairs = pairs.join(moved, "ancestor_concept_id", "left_semi")
    persons = read_table(spark, location, "condition_occurrence").select("condition_concept_id", "person_id").distinct()
    # 1: selected before, 2: selected after, 3: both
    selected = (
        persons.join(pairs, persons["condition_concept_id"] == pairs["descendant_concept_id"])
        .groupBy("ancestor_concept_id", "person_id")
        .agg(F.bit_or("releases").alias("releases"))
    )

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    when = F.col("releases")
    return (
        selected.groupBy(F.col("ancestor_concept_id").alias("concept_id"))
        .agg(
            count(when != 2).alias("persons_before"),
            count(when != 1).alias("persons_after"),
            count(when == 1).alias("persons_lost"),
            count(when == 2).alias("persons_gained"),
        )
        .filter("persons_lost + persons_gained > 0")
    )


def saved_queries_at_risk(spark: SparkSession, location: str) -> DataFrame:
    """Saved queries that use a retired concept, with the catalog rows of its successors."""
    rows = membership.catalog_concepts(read_table(spark, location, "catalog_concept"))
    concept = _next(spark, location, "vocab_concept")
    relationship = _next(spark, location, "vocab_relationship")
    current = concept.select("concept_id", F.lit(True).alias("held"), F.col("invalid_reason").alias("reason"))
    missing = F.col("held").isNull()
    retired = (
        rows.select("concept_id").distinct().join(current, "concept_id", "left")
        .filter(missing | F.col("reason").isNotNull())
        .select("concept_id", F.when(missing, "missing").otherwise(F.col("reason")).alias("reason"))
    )
    valid = concept.filter(F.col("invalid_reason").isNull()).select(F.col("concept_id").alias("successor"))
    replacements = (
        relationship.filter(F.col("invalid_reason").isNull() & (F.lower(F.rtrim("relationship_id")) == "maps to"))
        .select(F.col("concept_id_1").alias("concept_id"), F.col("concept_id_2").alias("successor"))
        .distinct()
        .join(retired, "concept_id", "left_semi")
        .join(valid, "successor", "left_semi")
        .join(rows.select(F.col("concept_id").alias("successor"), F.col("Id").alias("replacement")), "successor")
        .groupBy("concept_id")
        .agg(F.array_sort(F.collect_set("replacement")).alias("replacement_ids"))
    )
    uses = read_table(spark, location, "query_concept_dependency").select("QueryId", "DependsOn").distinct()
    return (
        uses.join(rows.withColumnRenamed("Id", "DependsOn"), "DependsOn")
        .join(retired, "concept_id")
        .join(replacements, "concept_id", "left")
        .select(
            "QueryId", "DependsOn", "concept_id", "reason",
            F.coalesce("replacement_ids", F.array().cast("array<string>")).alias("replacement_ids"),
        )
    )


def apply_release_to_catalog(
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
    as_of: str | dt.datetime = "2026-02-01 00:00:00",
    output: str | None = None,
) -> DataFrame:
    """Bring the rows that import ``run_id`` added below the node up to the next release.

    Surviving nodes keep their ids, so saved queries and access rules stay valid.
    Writes the catalog and its six dependent tables as one new version and returns
    the catalog.
    """
    if catalog is None:
        catalog = read_table(spark, location, "catalog_concept")
    result = catalog_release.apply_release(
        catalog, read_tables(spark, location, DEPENDENT_TABLES),
        _next(spark, location, "vocab_concept"), _next(spark, location, "vocab_relationship"),
        importing.find_node(catalog, node_name), root_concept_id, prefix, concept_column, domains, classes,
        run_id=run_id, as_of=as_of,
    )
    written = write_tables({"catalog_concept": result.catalog} | result.dependents, output or fresh_location(spark, "release"))
    return written["catalog_concept"]


def update_ancestor_closure(
    spark: SparkSession, location: str, closure: DataFrame | None = None, *, output: str | None = None
) -> DataFrame:
    """The pairs in which the next release's ancestor closure differs from the current one.

    ``closure`` is the current one as an earlier run wrote it; without it, it is
    derived first.  Only what lies below changed edges is worked out again.  The new
    closure is written as table ``derived_ancestor``.
    """
    concept, following = read_table(spark, location, "vocab_concept"), _next(spark, location, "vocab_concept")
    old = materialize(vocabulary.subsumes_edges(concept, read_table(spark, location, "vocab_relationship")))
    new = vocabulary.subsumes_edges(following, _next(spark, location, "vocab_relationship"))
    ends = dict(zip(PAIR + LEVELS, (f.name for f in SCHEMAS["vocab_ancestor"].fields)))
    if closure is None:
        closure = materialize(graph.path_length_closure(old))
    else:
        closure = closure.withColumnsRenamed({v: k for k, v in ends.items()}).filter("ancestor != descendant")
    update = update_closure(closure, old, new)
    ids = [c.select(F.col("concept_id").alias("ancestor"), F.lit(i).alias("release")) for i, c in ((1, concept), (2, following))]
    selves = ids[0].unionByName(ids[1]).groupBy("ancestor").agg(F.sum("release").alias("releases"))
    selves = selves.withColumn("descendant", F.col("ancestor"))
    level = F.when(F.col("releases") == 2, 0)
    changed_selves = selves.filter("releases < 3").select(
        *PAIR, F.when(F.col("releases") == 1, "removed").otherwise("added").alias("change"), *[level.alias(c) for c in LEVELS]
    )
    rows = update.closure.unionByName(selves.filter("releases > 1").select(*PAIR, *[F.lit(0).alias(c) for c in LEVELS]))
    typed = [F.col(c).cast("int").alias(c) for c in LEVELS]
    changes = update.changes.unionByName(changed_selves).select(*PAIR, "change", *typed).withColumnsRenamed(ends)
    tables = {"derived_ancestor": rows.select(*PAIR, *typed).withColumnsRenamed(ends), "derived_ancestor_changes": changes}
    return write_tables(tables, output or fresh_location(spark, "closure"))["derived_ancestor_changes"]


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return.

_CONCEPT_COLUMNS = sorted(f.name for f in SCHEMAS["vocab_concept"].fields if f.name != "concept_id")


def _edges_sql(prefix: str) -> str:
    return f"""
  SELECT DISTINCT concept_id_1 AS parent, concept_id_2 AS child FROM {prefix}vocab_relationship
  WHERE lower(rtrim(relationship_id)) = 'subsumes'
    AND concept_id_1 IN (SELECT concept_id FROM {prefix}vocab_concept)
    AND concept_id_2 IN (SELECT concept_id FROM {prefix}vocab_concept)"""


_DIFFERING_SQL = reduce(
    lambda a, b: f"{a}, {b}", [f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in _CONCEPT_COLUMNS]
)

RELEASE_DIFF_SQL = f"""
WITH was AS ({_edges_sql('')}), is_now AS ({_edges_sql('next_')}),
gained AS (SELECT child, list(parent ORDER BY parent) AS ids FROM (SELECT * FROM is_now EXCEPT SELECT * FROM was) GROUP BY 1),
lost AS (SELECT child, list(parent ORDER BY parent) AS ids FROM (SELECT * FROM was EXCEPT SELECT * FROM is_now) GROUP BY 1),
d AS (
  SELECT coalesce(o.concept_id, n.concept_id) AS concept_id,
         CASE WHEN o.concept_id IS NULL THEN 'added' WHEN n.concept_id IS NULL THEN 'removed' ELSE 'changed' END AS status,
         CASE WHEN o.concept_id IS NULL OR n.concept_id IS NULL THEN []
              ELSE list_filter([{_DIFFERING_SQL}], lambda c: c IS NOT NULL) END AS changed_columns,
         o.concept_name AS old_name, n.concept_name AS new_name, o.concept_code AS old_code, n.concept_code AS new_code
  FROM vocab_concept o FULL OUTER JOIN next_vocab_concept n ON o.concept_id = n.concept_id
)
SELECT d.*, coalesce(g.ids, []) AS parents_added, coalesce(l.ids, []) AS parents_removed
FROM d LEFT JOIN gained g ON g.child = concept_id LEFT JOIN lost l ON l.child = concept_id
WHERE status <> 'changed' OR len(changed_columns) > 0 OR g.ids IS NOT NULL OR l.ids IS NOT NULL
"""

_CATALOG_CONCEPTS_SQL = """
SELECT Id, CAST(regexp_extract(ExternalId, '^OMOP:([0-9]+):', 1) AS BIGINT) AS concept_id
FROM catalog_concept WHERE regexp_matches(ExternalId, '^OMOP:[0-9]+:')"""

COHORT_CHANGES_SQL = f"""
WITH x AS (SELECT DISTINCT concept_id FROM ({_CATALOG_CONCEPTS_SQL})),
b AS (SELECT DISTINCT ancestor_concept_id AS c, person_id FROM condition_occurrence JOIN vocab_ancestor
      ON condition_concept_id = descendant_concept_id WHERE ancestor_concept_id IN (SELECT concept_id FROM x)),
a AS (SELECT DISTINCT ancestor_concept_id AS c, person_id FROM condition_occurrence JOIN next_vocab_ancestor
      ON condition_concept_id = descendant_concept_id WHERE ancestor_concept_id IN (SELECT concept_id FROM x))
SELECT coalesce(b.c, a.c) AS concept_id, count(b.c) AS persons_before, count(a.c) AS persons_after,
       count(*) FILTER (a.c IS NULL) AS persons_lost, count(*) FILTER (b.c IS NULL) AS persons_gained
FROM b FULL OUTER JOIN a ON a.c = b.c AND a.person_id = b.person_id
GROUP BY 1 HAVING persons_lost + persons_gained > 0
"""

QUERIES_AT_RISK_SQL = f"""
WITH k AS ({_CATALOG_CONCEPTS_SQL}),
retired AS (
  SELECT k.Id, k.concept_id, CASE WHEN n.concept_id IS NULL THEN 'missing' ELSE n.invalid_reason END AS reason
  FROM k LEFT JOIN next_vocab_concept n ON n.concept_id = k.concept_id
  WHERE n.concept_id IS NULL OR n.invalid_reason IS NOT NULL
),
r AS (
  SELECT m.concept_id_1 AS concept_id, list(DISTINCT k.Id ORDER BY k.Id) AS ids
  FROM next_vocab_relationship m JOIN next_vocab_concept n ON n.concept_id = m.concept_id_2 AND n.invalid_reason IS NULL
  JOIN k ON k.concept_id = m.concept_id_2
  WHERE m.invalid_reason IS NULL AND lower(rtrim(m.relationship_id)) = 'maps to' GROUP BY 1
)
SELECT DISTINCT q.QueryId, q.DependsOn, t.concept_id, t.reason, coalesce(r.ids, []) AS replacement_ids
FROM query_concept_dependency q JOIN retired t ON t.Id = q.DependsOn LEFT JOIN r ON r.concept_id = t.concept_id
"""


def _closure_sql(prefix: str) -> str:
    return f"""
  SELECT a, d, CAST(min(n) AS INTEGER) AS least, CAST(max(n) AS INTEGER) AS most FROM (
    SELECT a, d, n FROM {prefix}paths UNION ALL SELECT concept_id, concept_id, 0 FROM {prefix}vocab_concept) GROUP BY a, d"""


def _paths_sql(prefix: str) -> str:
    return f"""{prefix}edges AS ({_edges_sql(prefix)}), {prefix}paths(a, d, n) AS (
  SELECT parent, child, 1 FROM {prefix}edges
  UNION SELECT p.a, e.child, p.n + 1 FROM {prefix}paths p JOIN {prefix}edges e ON e.parent = p.d)"""


CLOSURE_CHANGES_SQL = f"""
WITH RECURSIVE {_paths_sql('')}, {_paths_sql('next_')}, was AS ({_closure_sql('')}), is_now AS ({_closure_sql('next_')})
SELECT coalesce(o.a, n.a) AS ancestor_concept_id, coalesce(o.d, n.d) AS descendant_concept_id,
       CASE WHEN o.a IS NULL THEN 'added' WHEN n.a IS NULL THEN 'removed' ELSE 'levels_changed' END AS change,
       n.least AS min_levels_of_separation, n.most AS max_levels_of_separation
FROM was o FULL OUTER JOIN is_now n ON o.a = n.a AND o.d = n.d
WHERE o.a IS NULL OR n.a IS NULL OR o.least <> n.least OR o.most <> n.most
"""
