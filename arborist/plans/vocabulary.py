"""Ready-to-run jobs that derive, check and load the vocabulary hierarchy.

Each job takes a session and a data set folder and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.errors import HierarchyError
from arborist.functions.labels import LETTER_OR_DIGIT
from arborist.operators import cycles, graph, vocabulary
from arborist.operators import release as release_ops
from arborist.session import fresh_location, materialize
from arborist.sources.schemas import SCHEMAS
from arborist.sources.tables import conform, has_table, read_table, table_path, write_tables

TOP_CONCEPT = 10000

# Table of replaced concept rows that merging a release writes.
HISTORY = "vocab_concept_history"


def _vocabulary(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, location, "vocab_concept"), read_table(spark, location, "vocab_relationship")


def derived_closure(concept: DataFrame, relationship: DataFrame) -> DataFrame:
    """The ancestor closure of the Subsumes edges with path lengths, plus self rows."""
    pairs = vocabulary.subsumes_edges(concept, relationship)
    paths = graph.path_length_closure(pairs).select(
        F.col("ancestor").alias("ancestor_concept_id"),
        F.col("descendant").alias("descendant_concept_id"),
        F.col("min_levels").cast("int").alias("min_levels_of_separation"),
        F.col("max_levels").cast("int").alias("max_levels_of_separation"),
    )
    selves = concept.select(
        F.col("concept_id").alias("ancestor_concept_id"),
        F.col("concept_id").alias("descendant_concept_id"),
        F.lit(0).alias("min_levels_of_separation"),
        F.lit(0).alias("max_levels_of_separation"),
    ).distinct()
    return paths.unionByName(selves)


def ancestor_closure(spark: SparkSession, location: str) -> DataFrame:
    """Derive the ancestor-descendant closure with shortest and longest path lengths."""
    return derived_closure(*_vocabulary(spark, location))


def closure_discrepancies(spark: SparkSession, location: str) -> DataFrame:
    """Pairs on which the derived closure and the shipped ancestor table disagree.

    Only pairs whose two ends are standard or classification concepts are
    compared.  ``kind`` is ``derived_only``, ``shipped_only`` or
    ``levels_differ``.
    """
    concept, relationship = _vocabulary(spark, location)
    shipped = (
        read_table(spark, location, "vocab_ancestor")
        .groupBy("ancestor_concept_id", "descendant_concept_id")
        .agg(F.min("min_levels_of_separation").alias("s_min"), F.max("max_levels_of_separation").alias("s_max"))
    )
    derived = derived_closure(concept, relationship).select(
        "ancestor_concept_id", "descendant_concept_id",
        F.col("min_levels_of_separation").alias("d_min"), F.col("max_levels_of_separation").alias("d_max"),
    )
    standard = concept.filter(F.col("standard_concept").isin("S", "C")).select("concept_id")
    key = ["ancestor_concept_id", "descendant_concept_id"]

    def both_standard(df: DataFrame) -> DataFrame:
        return df.join(
            standard.withColumnRenamed("concept_id", "ancestor_concept_id"), "ancestor_concept_id", "left_semi"
        ).join(standard.withColumnRenamed("concept_id", "descendant_concept_id"), "descendant_concept_id", "left_semi")

    joined = both_standard(derived).join(both_standard(shipped), key, "full_outer")
    kind = (
        F.when(F.col("s_min").isNull(), "derived_only")
        .when(F.col("d_min").isNull(), "shipped_only")
        .when((F.col("d_min") != F.col("s_min")) | (F.col("d_max") != F.col("s_max")), "levels_differ")
    )
    return joined.select(*key, kind.alias("kind")).filter(F.col("kind").isNotNull())


def hierarchy_cycles(spark: SparkSession, location: str) -> DataFrame:
    """Concepts on a cycle of Subsumes edges, with the size of their cycle set."""
    pairs = vocabulary.subsumes_edges(*_vocabulary(spark, location))
    return cycles.cycle_members(pairs).withColumnRenamed("node", "concept_id")


def concept_depths(spark: SparkSession, location: str, *, top_concept_id: int = TOP_CONCEPT) -> DataFrame:
    """Shortest and longest depth below the top concept, flagging paths too long to import."""
    concept, relationship = _vocabulary(spark, location)
    pairs = materialize(vocabulary.subsumes_edges(concept, relationship))
    start = concept.filter(F.col("concept_id") == top_concept_id).select(F.col("concept_id").alias("node"))
    walk = graph.walk_levels(pairs, start, max_depth=None, what=f"depths below {top_concept_id}")
    return (
        walk.levels.groupBy(F.col("node").alias("concept_id"))
        .agg(F.min("level").cast("int").alias("min_depth"), F.max("level").cast("int").alias("max_depth"))
        .withColumn("too_deep", F.col("max_depth") > graph.MAX_DEPTH)
    )


def concept_descendant_counts(spark: SparkSession, location: str) -> DataFrame:
    """Every concept with its number of direct children and of all descendants."""
    concept, relationship = _vocabulary(spark, location)
    pairs = materialize(vocabulary.subsumes_edges(concept, relationship))
    children = pairs.groupBy(F.col("parent").alias("concept_id")).agg(F.count(F.lit(1)).alias("child_count"))
    try:
        # acyclic: the batched closure walk; its pairs are distinct per ancestor
        reach = graph.path_length_closure(pairs).select("ancestor", "descendant")
    except HierarchyError:
        # a cycle: the visited-set search, which ends on cycles and keeps (c, c)
        reach = graph.reachability(pairs)
    below = reach.groupBy(F.col("ancestor").alias("concept_id")).agg(F.count(F.lit(1)).alias("descendant_count"))
    return (
        concept.select("concept_id")
        .join(children, "concept_id", "left")
        .join(below, "concept_id", "left")
        .select(
            "concept_id",
            F.coalesce("child_count", F.lit(0)).alias("child_count"),
            F.coalesce("descendant_count", F.lit(0)).alias("descendant_count"),
        )
    )


def meaningless_concept_names(spark: SparkSession, location: str) -> DataFrame:
    """Concepts whose names hold no ASCII letter or digit and are shown by their code."""
    concept = read_table(spark, location, "vocab_concept")
    return concept.filter(~F.coalesce(F.col("concept_name").rlike(LETTER_OR_DIGIT), F.lit(False))).select(
        "concept_id", "concept_name", "concept_code", F.char_length("concept_name").cast("int").alias("name_length")
    )


def vocabulary_dangling_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Relationship rows naming a concept that is missing from the vocabulary."""
    concept, relationship = _vocabulary(spark, location)
    ids = concept.select("concept_id").distinct()
    one = ids.select(F.col("concept_id").alias("concept_id_1"), F.lit(True).alias("_has1"))
    two = ids.select(F.col("concept_id").alias("concept_id_2"), F.lit(True).alias("_has2"))
    counted = relationship.groupBy("concept_id_1", "concept_id_2", "relationship_id").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    flagged = counted.join(one, "concept_id_1", "left").join(two, "concept_id_2", "left")
    missing = (
        F.when(F.col("_has1").isNull() & F.col("_has2").isNull(), "both")
        .when(F.col("_has1").isNull(), "1")
        .when(F.col("_has2").isNull(), "2")
    )
    return flagged.select(
        "concept_id_1", "concept_id_2", "relationship_id", missing.alias("missing_end"), "row_count"
    ).filter(F.col("missing_end").isNotNull())


def missing_reverse_relationships(spark: SparkSession, location: str) -> DataFrame:
    """Subsumes edges without their reverse 'Is a' row, and 'Is a' rows without a Subsumes."""
    concept, relationship = _vocabulary(spark, location)
    ids = concept.select("concept_id")

    def known_ends(pairs: DataFrame) -> DataFrame:
        return pairs.join(ids.withColumnRenamed("concept_id", "parent"), "parent", "left_semi").join(
            ids.withColumnRenamed("concept_id", "child"), "child", "left_semi"
        )

    s = known_ends(vocabulary.relationship_pairs(relationship, vocabulary.SUBSUMES)).withColumn("_s", F.lit(True))
    i = known_ends(
        vocabulary.relationship_pairs(relationship, vocabulary.IS_A).select(
            F.col("child").alias("parent"), F.col("parent").alias("child")
        )
    ).withColumn("_i", F.lit(True))
    joined = s.join(i, ["parent", "child"], "full_outer")
    missing = F.when(F.col("_i").isNull(), "is_a").when(F.col("_s").isNull(), "subsumes")
    return joined.select(
        F.col("parent").alias("parent_concept_id"), F.col("child").alias("child_concept_id"), missing.alias("missing")
    ).filter(F.col("missing").isNotNull())


def source_to_standard_map(spark: SparkSession, location: str) -> DataFrame:
    """Every non-standard source concept mapped to the standard concepts it maps to."""
    concept, relationship = _vocabulary(spark, location)
    sources = concept.filter(F.col("standard_concept").isNull()).select(F.col("concept_id").alias("source"))
    targets = concept.select(F.col("concept_id").alias("target"), F.col("domain_id").alias("target_domain"))
    return (
        vocabulary.standard_mappings(concept, relationship)
        .join(sources, "source", "left_semi")
        .join(targets, "target")
        .select(
            F.col("source").alias("source_concept_id"),
            F.col("target").alias("standard_concept_id"),
            "target_domain",
        )
    )


def load_vocabulary(spark: SparkSession, location: str, *, output: str | None = None) -> DataFrame:
    """Read raw vocabulary tables with declared schemas, validate, quarantine and write them.

    Concepts are all kept (a repeated ``concept_id`` fails the job).
    Relationship and ancestor rows naming no concept are quarantined with a
    reason; exact repeats of kept rows are written once.  Reports per table
    rows read, written, quarantined and repeats dropped.
    """
    raw = {
        name: conform(spark.read.parquet(table_path(location, name)), name)
        for name in ("vocab_concept", "vocab_relationship", "vocab_ancestor")
    }
    for name, df in raw.items():
        declared = {f.name for f in SCHEMAS[name].fields}
        if not declared.issubset(df.columns):
            raise ValueError(f"{name} lacks declared columns {sorted(declared - set(df.columns))}")
    concept = raw["vocab_concept"]
    repeats = concept.groupBy("concept_id").count().filter(F.col("count") > 1).limit(1).count()
    if repeats:
        raise ValueError("vocab_concept: concept_id repeats")
    ids = concept.select("concept_id")
    ends = {
        "vocab_relationship": ("concept_id_1", "concept_id_2"),
        "vocab_ancestor": ("ancestor_concept_id", "descendant_concept_id"),
    }
    clean = {"vocab_concept": concept}
    quarantined = {}
    for name, (a, b) in ends.items():
        df = raw[name]
        ka = ids.select(F.col("concept_id").alias("_ka"), F.lit(True).alias("_ha"))
        kb = ids.select(F.col("concept_id").alias("_kb"), F.lit(True).alias("_hb"))
        flagged = df.join(ka, df[a] == ka["_ka"], "left").join(kb, df[b] == kb["_kb"], "left")
        reason = (
            F.when(F.col("_ha").isNull() & F.col("_hb").isNull(), F.lit(f"{a} and {b} name no concept"))
            .when(F.col("_ha").isNull(), F.lit(f"{a} names no concept"))
            .when(F.col("_hb").isNull(), F.lit(f"{b} names no concept"))
        )
        flagged = flagged.withColumn("reason", reason).select(*df.columns, "reason")
        clean[name] = flagged.filter(F.col("reason").isNull()).drop("reason").distinct()
        quarantined[name + "_quarantine"] = flagged.filter(F.col("reason").isNotNull())
    output = output or fresh_location(spark, "vocabulary")
    written = write_tables({**clean, **quarantined}, output)
    parts = []
    for name in raw:
        rows_read = raw[name].count()
        rows_written = written[name].count()
        q = written.get(name + "_quarantine")
        rows_quarantined = q.count() if q is not None else 0
        parts.append(
            (name, rows_read, rows_written, rows_quarantined, rows_read - rows_written - rows_quarantined)
        )
    return spark.createDataFrame(
        parts, "table_name string, rows_read bigint, rows_written bigint, rows_quarantined bigint, repeats_dropped bigint"
    )


def merge_vocabulary_release(
    spark: SparkSession,
    location: str,
    *,
    release_location: str | None = None,
    release_prefix: str = "next_",
    release_date: str = "2026-01-01",
    output: str | None = None,
) -> DataFrame:
    """Upsert a vocabulary release into the current tables, keeping concept history.

    The release's tables lie in ``release_location``, by default beside the
    current ones, under their names after ``release_prefix``.  History that
    earlier merges wrote to ``location`` is carried on.
    Writes the merged concept, relationship and ancestor tables and the
    ``vocab_concept_history`` of replaced concept rows as one new version,
    and reports per table the keys added, changed, unchanged and kept.
    """
    names = tuple(release_ops.RELEASE_KEYS)
    current = {n: read_table(spark, location, n) for n in names}
    release = {
        n: conform(read_table(spark, release_location or location, release_prefix + n), n) for n in names
    }
    earlier = read_table(spark, location, HISTORY) if has_table(spark, location, HISTORY) else None
    result = release_ops.merge_release(current, release, release_date, earlier)
    output = output or fresh_location(spark, "vocabulary-release")
    write_tables({**result.tables, HISTORY: result.concept_history}, output)
    return result.changes


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return with their default parameters.

_SUBSUMES_CTE = """
ids AS (SELECT concept_id FROM vocab_concept),
sub AS (
  SELECT DISTINCT concept_id_1 AS parent, concept_id_2 AS child FROM vocab_relationship
  WHERE lower(rtrim(relationship_id)) = 'subsumes'
    AND concept_id_1 IN (SELECT concept_id FROM ids) AND concept_id_2 IN (SELECT concept_id FROM ids)
)"""

_DERIVED_CLOSURE_CTE = _SUBSUMES_CTE + """,
paths(a, d, lvl) AS (
  SELECT parent, child, 1 FROM sub
  UNION
  SELECT p.a, s.child, p.lvl + 1 FROM paths p JOIN sub s ON s.parent = p.d
),
derived AS (
  SELECT a AS ancestor_concept_id, d AS descendant_concept_id,
         CAST(min(lvl) AS INTEGER) AS min_levels_of_separation, CAST(max(lvl) AS INTEGER) AS max_levels_of_separation
  FROM paths GROUP BY 1, 2
  UNION ALL
  SELECT concept_id, concept_id, 0, 0 FROM vocab_concept
)"""

DERIVED_CLOSURE_SQL = "WITH RECURSIVE" + _DERIVED_CLOSURE_CTE + "\nSELECT * FROM derived"

CLOSURE_DISCREPANCIES_SQL = "WITH RECURSIVE" + _DERIVED_CLOSURE_CTE + """,
standard AS (SELECT concept_id FROM vocab_concept WHERE standard_concept IN ('S', 'C')),
shipped AS (
  SELECT ancestor_concept_id, descendant_concept_id, min(min_levels_of_separation) AS s_min,
         max(max_levels_of_separation) AS s_max
  FROM vocab_ancestor GROUP BY 1, 2
),
d AS (SELECT * FROM derived WHERE ancestor_concept_id IN (SELECT concept_id FROM standard)
        AND descendant_concept_id IN (SELECT concept_id FROM standard)),
s AS (SELECT * FROM shipped WHERE ancestor_concept_id IN (SELECT concept_id FROM standard)
        AND descendant_concept_id IN (SELECT concept_id FROM standard)),
j AS (
  SELECT coalesce(d.ancestor_concept_id, s.ancestor_concept_id) AS ancestor_concept_id,
         coalesce(d.descendant_concept_id, s.descendant_concept_id) AS descendant_concept_id,
         CASE WHEN s.ancestor_concept_id IS NULL THEN 'derived_only'
              WHEN d.ancestor_concept_id IS NULL THEN 'shipped_only'
              WHEN d.min_levels_of_separation <> s.s_min OR d.max_levels_of_separation <> s.s_max
                THEN 'levels_differ' END AS kind
  FROM d FULL OUTER JOIN s
    ON d.ancestor_concept_id = s.ancestor_concept_id AND d.descendant_concept_id = s.descendant_concept_id
)
SELECT * FROM j WHERE kind IS NOT NULL
"""

_REACH_CTE = _SUBSUMES_CTE + """,
reach(a, d) AS (
  SELECT parent, child FROM sub
  UNION
  SELECT r.a, s.child FROM reach r JOIN sub s ON s.parent = r.d
)"""

HIERARCHY_CYCLES_SQL = "WITH RECURSIVE" + _REACH_CTE + """
SELECT r.a AS concept_id, count(*) AS cycle_size
FROM reach r JOIN reach back ON back.a = r.d AND back.d = r.a
WHERE r.a IN (SELECT a FROM reach WHERE a = d)
GROUP BY r.a
"""

DESCENDANT_COUNTS_SQL = "WITH RECURSIVE" + _REACH_CTE + """
SELECT c.concept_id,
       (SELECT count(*) FROM sub s WHERE s.parent = c.concept_id) AS child_count,
       (SELECT count(*) FROM reach r WHERE r.a = c.concept_id) AS descendant_count
FROM vocab_concept c
"""

CONCEPT_DEPTHS_SQL = "WITH RECURSIVE" + _SUBSUMES_CTE + """,
depth(node, lvl) AS (
  SELECT child, 1 FROM sub WHERE parent = 10000
  UNION
  SELECT s.child, d.lvl + 1 FROM depth d JOIN sub s ON s.parent = d.node
)
SELECT node AS concept_id, CAST(min(lvl) AS INTEGER) AS min_depth, CAST(max(lvl) AS INTEGER) AS max_depth,
       max(lvl) > 101 AS too_deep
FROM depth GROUP BY node
"""

MEANINGLESS_NAMES_SQL = """
SELECT concept_id, concept_name, concept_code, CAST(length(concept_name) AS INTEGER) AS name_length
FROM vocab_concept WHERE NOT coalesce(regexp_matches(concept_name, '[0-9A-Za-z]'), FALSE)
"""

DANGLING_RELATIONSHIPS_SQL = """
SELECT concept_id_1, concept_id_2, relationship_id,
       CASE WHEN concept_id_1 NOT IN (SELECT concept_id FROM vocab_concept)
             AND concept_id_2 NOT IN (SELECT concept_id FROM vocab_concept) THEN 'both'
            WHEN concept_id_1 NOT IN (SELECT concept_id FROM vocab_concept) THEN '1' ELSE '2' END AS missing_end,
       count(*) AS row_count
FROM vocab_relationship
WHERE concept_id_1 NOT IN (SELECT concept_id FROM vocab_concept)
   OR concept_id_2 NOT IN (SELECT concept_id FROM vocab_concept)
GROUP BY 1, 2, 3
"""

MISSING_REVERSE_SQL = """
WITH ids AS (SELECT concept_id FROM vocab_concept),
known AS (SELECT * FROM vocab_relationship
          WHERE concept_id_1 IN (SELECT concept_id FROM ids) AND concept_id_2 IN (SELECT concept_id FROM ids)),
s AS (SELECT DISTINCT concept_id_1 AS p, concept_id_2 AS c FROM known WHERE lower(rtrim(relationship_id)) = 'subsumes'),
i AS (SELECT DISTINCT concept_id_2 AS p, concept_id_1 AS c FROM known WHERE lower(rtrim(relationship_id)) = 'is a')
SELECT p AS parent_concept_id, c AS child_concept_id, 'is_a' AS missing FROM (SELECT * FROM s EXCEPT SELECT * FROM i)
UNION ALL
SELECT p, c, 'subsumes' FROM (SELECT * FROM i EXCEPT SELECT * FROM s)
"""

SOURCE_TO_STANDARD_SQL = """
SELECT DISTINCT r.concept_id_1 AS source_concept_id, r.concept_id_2 AS standard_concept_id, t.domain_id AS target_domain
FROM vocab_relationship r
JOIN vocab_concept s ON s.concept_id = r.concept_id_1 AND s.standard_concept IS NULL
JOIN vocab_concept t ON t.concept_id = r.concept_id_2 AND t.standard_concept = 'S'
WHERE lower(rtrim(r.relationship_id)) = 'maps to' AND r.invalid_reason IS NULL
"""

LOADED_VOCABULARY_SQL = """
WITH ids AS (SELECT concept_id FROM vocab_concept),
rel_bad AS (SELECT count(*) AS n FROM vocab_relationship
            WHERE concept_id_1 NOT IN (SELECT concept_id FROM ids) OR concept_id_2 NOT IN (SELECT concept_id FROM ids)),
rel_good AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM vocab_relationship
            WHERE concept_id_1 IN (SELECT concept_id FROM ids) AND concept_id_2 IN (SELECT concept_id FROM ids))),
anc_bad AS (SELECT count(*) AS n FROM vocab_ancestor
            WHERE ancestor_concept_id NOT IN (SELECT concept_id FROM ids)
               OR descendant_concept_id NOT IN (SELECT concept_id FROM ids)),
anc_good AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM vocab_ancestor
            WHERE ancestor_concept_id IN (SELECT concept_id FROM ids)
              AND descendant_concept_id IN (SELECT concept_id FROM ids)))
SELECT 'vocab_concept' AS table_name, count(*) AS rows_read, count(*) AS rows_written,
       CAST(0 AS BIGINT) AS rows_quarantined, CAST(0 AS BIGINT) AS repeats_dropped FROM vocab_concept
UNION ALL
SELECT 'vocab_relationship', (SELECT count(*) FROM vocab_relationship), (SELECT n FROM rel_good),
       (SELECT n FROM rel_bad),
       (SELECT count(*) FROM vocab_relationship) - (SELECT n FROM rel_good) - (SELECT n FROM rel_bad)
UNION ALL
SELECT 'vocab_ancestor', (SELECT count(*) FROM vocab_ancestor), (SELECT n FROM anc_good), (SELECT n FROM anc_bad),
       (SELECT count(*) FROM vocab_ancestor) - (SELECT n FROM anc_good) - (SELECT n FROM anc_bad)
"""
