"""Ready-to-run jobs over coded condition facts.

Each job takes a session and a data set folder and returns a DataFrame.
Deliveries of facts repeat (exact copies, corrected re-sends); each job says
whether it counts deliveries (rows) or occurrences (distinct ids).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arborist.operators import membership
from arborist.operators.paths import shortest_paths
from arborist.operators.vocabulary import standard_mappings, subsumes_edges
from arborist.session import materialize
from arborist.sources.schemas import CONDITION_OCCURRENCE
from arborist.sources.tables import read_table

FACT_COLUMNS = tuple(f.name for f in CONDITION_OCCURRENCE.fields)

# The eight top-level condition categories, the children of concept 10000.
CATEGORIES = tuple(range(10001, 10009))


def _facts(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "condition_occurrence")


def _ancestor(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "vocab_ancestor")


def _lag_days() -> F.Column:
    return F.datediff(F.to_date("loaded_at"), F.col("condition_start_date"))


def latest_deliveries(facts: DataFrame) -> DataFrame:
    """One row per occurrence: the greatest ``loaded_at``, then greatest end date (NULL lowest).

    A ``max`` over an ordering struct of the whole row is pre-aggregated
    map-side, so an occurrence delivered many times never gathers in one task.
    """
    rest = [c for c in facts.columns if c not in ("condition_occurrence_id", "loaded_at", "condition_end_date")]
    best = F.max(F.struct("loaded_at", "condition_end_date", *rest)).alias("_best")
    return facts.groupBy("condition_occurrence_id").agg(best).select(
        "condition_occurrence_id", "_best.*"
    ).select(*facts.columns)


def select_by_concept(spark: SparkSession, location: str, *, concept_id: int = 10001) -> DataFrame:
    """Facts coded with a concept at or below ``concept_id``, by the shipped ancestor table."""
    return membership.select_by_concept(
        _facts(spark, location), "condition_concept_id", _ancestor(spark, location), concept_id
    )


def catalog_patient_counts(spark: SparkSession, location: str) -> DataFrame:
    """For each catalog row standing for a concept: patients and occurrences at or below it."""
    nodes = membership.catalog_concepts(read_table(spark, location, "catalog_concept"))
    counts = membership.rollup_counts(
        _facts(spark, location), _ancestor(spark, location), nodes.select("concept_id").distinct()
    )
    return nodes.join(counts, "concept_id", "left").select(
        "Id",
        "concept_id",
        F.coalesce("person_count", F.lit(0)).alias("person_count"),
        F.coalesce("occurrence_count", F.lit(0)).alias("fact_count"),
    )


def concept_rollup_counts(spark: SparkSession, location: str) -> DataFrame:
    """For every concept with facts under it: patients, occurrences and fact rows."""
    return membership.rollup_counts(_facts(spark, location), _ancestor(spark, location))


def first_diagnosis_under_concept(spark: SparkSession, location: str, *, concept_id: int = 10010) -> DataFrame:
    """Per patient with a fact under the concept: first and last dates and occurrences."""
    under = membership.select_by_concept(
        _facts(spark, location), "condition_concept_id", _ancestor(spark, location), concept_id
    )
    return under.groupBy("person_id").agg(
        F.min("condition_start_date").alias("first_date"),
        F.max("condition_start_date").alias("last_date"),
        F.countDistinct("condition_occurrence_id").alias("occurrences"),
    )


def _categories(spark: SparkSession, categories: tuple[int, ...]) -> DataFrame:
    return spark.createDataFrame([(c,) for c in categories], "concept_id bigint")


def yearly_prevalence(
    spark: SparkSession, location: str, *, categories: tuple[int, ...] = CATEGORIES
) -> DataFrame:
    """Patients and occurrences per calendar year under each top-level category."""
    facts = _facts(spark, location).select(
        "condition_concept_id", "person_id", "condition_occurrence_id",
        F.year("condition_start_date").alias("year"),
    )
    counts = membership.rollup_counts(facts, _ancestor(spark, location), _categories(spark, categories), by=("year",))
    return counts.select("concept_id", "year", "person_count", "occurrence_count")


def top_concepts_by_persons(spark: SparkSession, location: str, *, top: int = 20) -> DataFrame:
    """The condition concepts coded for the most distinct patients, ranked 1..``top``.

    The ranking takes the top rows per partition and merges them, so no
    window ever holds all concepts in one task.
    """
    counts = (
        _facts(spark, location)
        .filter(F.col("condition_concept_id") != 0)
        .groupBy(F.col("condition_concept_id").alias("concept_id"))
        .agg(F.countDistinct("person_id").alias("person_count"))
    )
    leaders = counts.orderBy(F.desc("person_count"), F.asc("concept_id")).limit(top)
    ranked = leaders.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("person_count"), F.asc("concept_id")))
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "concept_id", "person_count")


def concept_co_occurrence(
    spark: SparkSession, location: str, *, categories: tuple[int, ...] = CATEGORIES
) -> DataFrame:
    """Patients having conditions in both categories, for every pair of categories.

    Each patient's facts are reduced to the set of categories they lie in, and
    patients with equal sets are counted together.  Pairs are then listed from
    those few sets, not from patients.
    """
    below = membership.closure_pairs(_ancestor(spark, location)).join(
        _categories(spark, categories).withColumnRenamed("concept_id", "ancestor_concept_id"), "ancestor_concept_id", "left_semi"
    )
    lies_in = below.groupBy(F.col("descendant_concept_id").alias("condition_concept_id")).agg(
        F.collect_set("ancestor_concept_id").alias("categories")
    )
    sets = (
        _facts(spark, location)
        .select("condition_concept_id", "person_id")
        .distinct()
        .join(lies_in, "condition_concept_id")
        .select("person_id", F.explode("categories").alias("category"))
        .groupBy("person_id")
        .agg(F.array_sort(F.collect_set("category")).alias("found"))
        .groupBy("found")
        .agg(F.count(F.lit(1)).alias("persons"))
    )
    return (
        sets.select("found", "persons", F.explode("found").alias("category_a"))
        .select("category_a", "persons", F.explode("found").alias("category_b"))
        .filter(F.col("category_a") < F.col("category_b"))
        .groupBy("category_a", "category_b")
        .agg(F.sum("persons").alias("person_count"))
    )


def dedupe_condition_facts(spark: SparkSession, location: str) -> DataFrame:
    """The latest delivery of each condition occurrence, all columns as delivered."""
    return latest_deliveries(_facts(spark, location))


def condition_eras(spark: SparkSession, location: str, *, gap_days: int = 30) -> DataFrame:
    """Continuous eras of one condition per patient, bridging gaps of up to ``gap_days``.

    Counts the latest delivery of each occurrence, without facts coded 0.  A fact
    with no end, or one before its start, lasts its first day.  Facts of one patient
    and concept are read once in order of their start: a new era begins where the
    latest end so far lies more than the gap back.
    """
    patient = ["person_id", "condition_concept_id"]
    start, end = F.col("condition_start_date"), F.col("condition_end_date")
    facts = latest_deliveries(_facts(spark, location)).filter("condition_concept_id != 0")
    facts = facts.select(*patient, start.alias("start"), F.greatest(start, end).alias("end"))
    in_order = Window.partitionBy(*patient).orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff("start", reached) > gap_days, F.lit(True)).cast("int")
    return (
        facts.withColumn("begins", begins)
        .withColumn("era", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*patient, "era")
        .agg(
            F.min("start").alias("condition_era_start_date"),
            F.max("end").alias("condition_era_end_date"),
            F.count(F.lit(1)).alias("condition_occurrence_count"),
        )
        .drop("era")
    )


def concurrent_conditions(spark: SparkSession, location: str, *, span_days: int = 64) -> DataFrame:
    """Every two overlapping eras of different conditions of one patient, each two once.

    Eras meet in spans of ``span_days`` days, and two eras are paired only in the span
    where their overlap begins.  So eras of a patient that lie years apart are never
    compared, and a patient with very many of them is spread over many tasks.
    """
    start, end = F.col("condition_era_start_date"), F.col("condition_era_end_date")

    def span(day: F.Column) -> F.Column:
        return F.floor(F.unix_date(day) / span_days)

    eras = condition_eras(spark, location).select(
        "person_id", F.struct(F.col("condition_concept_id").alias("concept"), start.alias("start"), end.alias("end")).alias("era"),
        F.explode(F.sequence(span(start), span(end))).alias("span"),
    )
    eras = materialize(eras)
    a, b = (eras.withColumnRenamed("era", name) for name in ("a", "b"))
    begin = F.greatest("a.start", "b.start")
    meets = (F.col("a.concept") < F.col("b.concept")) & (begin <= F.least("a.end", "b.end")) & (span(begin) == F.col("span"))
    return a.join(b, ["person_id", "span"]).filter(meets).select(
        "person_id", F.col("a.concept").alias("concept_a"), F.col("a.start").alias("era_start_a"),
        F.col("b.concept").alias("concept_b"), F.col("b.start").alias("era_start_b"),
        begin.alias("overlap_start"), F.least("a.end", "b.end").alias("overlap_end"),
    )


def late_arriving_facts(spark: SparkSession, location: str, *, late_after_days: int = 30) -> DataFrame:
    """Per arrival month: deliveries, deliveries more than 30 days late, and the largest lag."""
    lag = _lag_days()
    return (
        _facts(spark, location)
        .groupBy(F.trunc(F.to_date("loaded_at"), "month").alias("arrival_month"))
        .agg(
            F.count(F.lit(1)).alias("all_rows"),
            F.count(F.when(lag > late_after_days, 1)).alias("late_rows"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
    )


def unmapped_source_values(spark: SparkSession, location: str) -> DataFrame:
    """Source codes of facts coded 0, normalised, most frequent first."""
    key = F.upper(F.trim("condition_source_value"))
    return (
        _facts(spark, location)
        .filter(F.col("condition_concept_id") == 0)
        .groupBy(key.alias("source_value"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("condition_occurrence_id").alias("occurrence_count"),
            F.countDistinct("person_id").alias("person_count"),
        )
        .orderBy(F.desc("row_count"), F.asc_nulls_last("source_value"))
    )


def facts_with_unknown_concepts(spark: SparkSession, location: str) -> DataFrame:
    """Facts coded with concept ids the vocabulary lacks, per concept id."""
    ids = read_table(spark, location, "vocab_concept").select(F.col("concept_id").alias("condition_concept_id"))
    return (
        _facts(spark, location)
        .filter(F.col("condition_concept_id") != 0)
        .join(ids, "condition_concept_id", "left_anti")
        .groupBy("condition_concept_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct("person_id").alias("person_count"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )


def facts_outside_domain(spark: SparkSession, location: str) -> DataFrame:
    """Facts coded with known concepts that are not valid standard condition concepts.

    Facts are counted per concept first, then the few counted rows meet the
    vocabulary, so the hot concept costs one row.
    """
    concept = read_table(spark, location, "vocab_concept").select(
        F.col("concept_id").alias("condition_concept_id"), "invalid_reason", "standard_concept", "domain_id"
    )
    counted = _facts(spark, location).groupBy("condition_concept_id").agg(F.count(F.lit(1)).alias("row_count"))
    reason = (
        F.when(F.col("invalid_reason").isNotNull(), "invalid")
        .when(~F.coalesce(F.col("standard_concept") == "S", F.lit(False)), "non_standard")
        .when(~F.coalesce(F.lower(F.trim("domain_id")) == "condition", F.lit(False)), "other_domain")
    )
    return (
        counted.join(concept, "condition_concept_id")
        .select("condition_concept_id", reason.alias("reason"), "row_count")
        .filter(F.col("reason").isNotNull())
    )


def invalid_fact_dates(spark: SparkSession, location: str) -> DataFrame:
    """Deliveries whose end date lies before their start date, once per (occurrence, arrival)."""
    bad = _facts(spark, location).filter(F.col("condition_end_date") < F.col("condition_start_date"))
    best = F.max(F.struct("person_id", "condition_start_date", "condition_end_date")).alias("_b")
    return bad.groupBy("condition_occurrence_id", "loaded_at").agg(best).select(
        "condition_occurrence_id",
        "loaded_at",
        "_b.person_id",
        "_b.condition_start_date",
        "_b.condition_end_date",
        F.datediff("_b.condition_start_date", "_b.condition_end_date").cast("int").alias("days_before"),
    )


def remap_source_coded_facts(spark: SparkSession, location: str) -> DataFrame:
    """Deliveries coded with a non-standard concept, with each standard concept it maps to."""
    concept = read_table(spark, location, "vocab_concept")
    relationship = read_table(spark, location, "vocab_relationship")
    non_standard = concept.filter(F.col("standard_concept").isNull()).select(
        F.col("concept_id").alias("original_concept_id")
    )
    mapping = standard_mappings(concept, relationship).select(
        F.col("source").alias("original_concept_id"), F.col("target").alias("mapped_concept_id")
    )
    facts = (
        _facts(spark, location)
        .select("condition_occurrence_id", "loaded_at", F.col("condition_concept_id").alias("original_concept_id"))
        .join(non_standard, "original_concept_id", "left_semi")
    )
    return facts.join(mapping, "original_concept_id", "left").select(
        "condition_occurrence_id", "loaded_at", "original_concept_id", "mapped_concept_id"
    )


def approx_patient_counts(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct patients at or below every concept with facts (HLL sketches)."""
    return membership.approx_person_counts(_facts(spark, location), _ancestor(spark, location))


def approx_top_concepts(spark: SparkSession, location: str, *, share: float = 0.01) -> DataFrame:
    """Concepts coding at least ``share`` of all deliveries, with their row counts.

    Counting per concept is combined map-side, so each task ships at most
    one row per concept it saw; the totals are therefore exact at the cost
    of an estimate.
    """
    facts = _facts(spark, location)
    counted = facts.groupBy("condition_concept_id").agg(F.count(F.lit(1)).alias("row_estimate"))
    total = facts.count()
    return counted.filter(F.col("row_estimate") >= F.lit(total * share)).select(
        "condition_concept_id", F.col("row_estimate").cast("double").alias("row_estimate")
    )


def approx_arrival_lag_quantiles(spark: SparkSession, location: str, *, accuracy: int = 10000) -> DataFrame:
    """Per arrival year: deliveries and the approximate median and 95th percentile lag."""
    lag = _lag_days()
    return (
        _facts(spark, location)
        .groupBy(F.year("loaded_at").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.percentile_approx(lag, [0.5, 0.95], accuracy).alias("_q"),
        )
        .select(
            F.col("year").cast("int").alias("year"),
            "row_count",
            F.col("_q")[0].cast("double").alias("median_lag"),
            F.col("_q")[1].cast("double").alias("p95_lag"),
        )
    )


def source_value_model(facts: DataFrame) -> DataFrame:
    """Per normalised source value: the concept mapped facts most often carry.

    Columns ``source_value``, ``proposed_concept_id``, ``support`` (facts
    with that value and concept) and ``confidence`` (their share of mapped
    facts with that value).  Ties go to the smallest concept id.
    """
    key = F.upper(F.trim("condition_source_value"))
    mapped = facts.filter((F.col("condition_concept_id") != 0) & key.isNotNull() & (key != ""))
    pairs = mapped.groupBy(key.alias("source_value"), "condition_concept_id").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("source_value").agg(
        F.max(F.struct("_n", (-F.col("condition_concept_id")).alias("_neg"))).alias("_best"),
        F.sum("_n").alias("_total"),
    ).select(
        "source_value",
        (-F.col("_best._neg")).alias("proposed_concept_id"),
        F.col("_best._n").alias("support"),
        (F.col("_best._n") / F.col("_total")).alias("confidence"),
    )


def propose_concepts(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Propose a concept for each fact coded 0.

    First choice: the standard concept its source concept maps to in the
    vocabulary (``method`` 'vocabulary', the smallest target when there are
    several).  Otherwise the concept that mapped facts with the same
    normalised source code carry most often (``method`` 'learned', with its
    ``support`` and ``confidence``).  Facts with neither get no row.
    """
    unmapped = facts.filter(F.col("condition_concept_id") == 0).select(
        "condition_occurrence_id", "loaded_at", "condition_source_concept_id",
        F.upper(F.trim("condition_source_value")).alias("source_value"),
    )
    by_vocabulary = mapping.groupBy(F.col("source").alias("condition_source_concept_id")).agg(
        F.min("target").alias("_vocab")
    )
    model = source_value_model(facts)
    joined = unmapped.join(by_vocabulary, "condition_source_concept_id", "left").join(model, "source_value", "left")
    use_vocab = F.col("_vocab").isNotNull()
    return joined.filter(use_vocab | F.col("proposed_concept_id").isNotNull()).select(
        "condition_occurrence_id",
        "loaded_at",
        "source_value",
        F.when(use_vocab, F.col("_vocab")).otherwise(F.col("proposed_concept_id")).alias("proposed_concept_id"),
        F.when(use_vocab, F.lit("vocabulary")).otherwise(F.lit("learned")).alias("method"),
        F.when(use_vocab, F.lit(None)).otherwise(F.col("support")).cast("bigint").alias("support"),
        F.when(use_vocab, F.lit(None)).otherwise(F.col("confidence")).cast("double").alias("confidence"),
    )


def predict_unmapped_concepts(spark: SparkSession, location: str) -> DataFrame:
    """Propose a concept for each fact coded 0, from the vocabulary or from mapped facts."""
    concept = read_table(spark, location, "vocab_concept")
    relationship = read_table(spark, location, "vocab_relationship")
    return propose_concepts(_facts(spark, location), standard_mappings(concept, relationship))


def evaluate_catalog_predicates(spark: SparkSession, location: str) -> DataFrame:
    """Patients each catalog row's stored membership predicate selects.

    The predicate text written by imports names a fact column and a concept;
    both are read from the text and evaluated as a join with the shipped
    ancestor table.  Rows whose text names another column or has another
    form select nothing.  Output one row per (catalog ``Id``, ``person_id``).
    """
    targets = membership.predicate_targets(read_table(spark, location, "catalog_concept")).filter(
        F.col("fact_column") == "condition_concept_id"
    )
    persons = _facts(spark, location).select("condition_concept_id", "person_id").distinct()
    pairs = membership.closure_pairs(_ancestor(spark, location)).join(
        targets.select(F.col("concept_id").alias("ancestor_concept_id")).distinct(), "ancestor_concept_id", "left_semi"
    )
    under = persons.join(pairs, persons["condition_concept_id"] == pairs["descendant_concept_id"]).select(
        "ancestor_concept_id", "person_id"
    ).distinct()
    return targets.join(under, targets["concept_id"] == under["ancestor_concept_id"]).select("Id", "person_id")


def concept_path_explain(spark: SparkSession, location: str) -> DataFrame:
    """Why facts appear under a catalog node: the hierarchy path to every concept coded below it.

    One row per node and concept, whatever the number of facts.  The path is the
    shortest one, by smaller ids where several are; it is null if the shipped
    ancestor table holds a pair that no edges join.
    """
    concept = read_table(spark, location, "vocab_concept")
    nodes = membership.catalog_concepts(read_table(spark, location, "catalog_concept"))
    coded = _facts(spark, location).select(F.col("condition_concept_id").alias("descendant_concept_id")).distinct()
    pairs = materialize(
        membership.closure_pairs(_ancestor(spark, location))
        .join(coded, "descendant_concept_id", "left_semi")
        .join(nodes.select(F.col("concept_id").alias("ancestor_concept_id")), "ancestor_concept_id", "left_semi")
    )
    paths = shortest_paths(
        subsumes_edges(concept, read_table(spark, location, "vocab_relationship")),
        concept.select(F.col("concept_id").alias("node"), F.col("concept_name").alias("label")),
        pairs.select(F.col("descendant_concept_id").alias("node")),
    ).withColumnsRenamed({"node": "ancestor_concept_id", "target": "descendant_concept_id"})
    explained = pairs.join(paths, ["ancestor_concept_id", "descendant_concept_id"], "left")
    return nodes.join(explained.withColumnRenamed("ancestor_concept_id", "concept_id"), "concept_id").select(
        "Id",
        F.col("descendant_concept_id").alias("condition_concept_id"),
        F.col("path.node").alias("path"),
        F.col("path.label").alias("path_names"),
    )


# Reference SQL (DuckDB, tables registered as views under their names) stating
# what the jobs above return with their default parameters.

SELECTED_FACTS_SQL = """
SELECT * FROM condition_occurrence f
WHERE EXISTS (SELECT 1 FROM vocab_ancestor a WHERE a.ancestor_concept_id = 10001
              AND a.descendant_concept_id = f.condition_concept_id)
"""

_UNDER_CTE = """
pairs AS (SELECT DISTINCT ancestor_concept_id, descendant_concept_id FROM vocab_ancestor),
under AS (
  SELECT p.ancestor_concept_id, f.* FROM condition_occurrence f
  JOIN pairs p ON p.descendant_concept_id = f.condition_concept_id
)"""

ROLLUP_COUNTS_SQL = "WITH" + _UNDER_CTE + """
SELECT ancestor_concept_id AS concept_id, count(DISTINCT person_id) AS person_count,
       count(DISTINCT condition_occurrence_id) AS occurrence_count, count(*) AS row_count
FROM under GROUP BY 1
"""

CATALOG_PATIENT_COUNTS_SQL = "WITH" + _UNDER_CTE + """,
nodes AS (
  SELECT Id, TRY_CAST(regexp_extract(ExternalId, '^OMOP:([0-9]+):(.*)$', 1) AS BIGINT) AS concept_id
  FROM catalog_concept WHERE regexp_matches(ExternalId, '^OMOP:([0-9]+):(.*)$')
),
counts AS (
  SELECT ancestor_concept_id, count(DISTINCT person_id) AS p, count(DISTINCT condition_occurrence_id) AS o
  FROM under GROUP BY 1
)
SELECT n.Id, n.concept_id, coalesce(c.p, 0) AS person_count, coalesce(c.o, 0) AS fact_count
FROM nodes n LEFT JOIN counts c ON c.ancestor_concept_id = n.concept_id
WHERE n.concept_id IS NOT NULL
"""

FIRST_DIAGNOSIS_SQL = "WITH" + _UNDER_CTE + """
SELECT person_id, min(condition_start_date) AS first_date, max(condition_start_date) AS last_date,
       count(DISTINCT condition_occurrence_id) AS occurrences
FROM under WHERE ancestor_concept_id = 10010 GROUP BY 1
"""

YEARLY_PREVALENCE_SQL = "WITH" + _UNDER_CTE + """
SELECT ancestor_concept_id AS concept_id, CAST(year(condition_start_date) AS INTEGER) AS year,
       count(DISTINCT person_id) AS person_count, count(DISTINCT condition_occurrence_id) AS occurrence_count
FROM under WHERE ancestor_concept_id BETWEEN 10001 AND 10008 GROUP BY 1, 2
"""

TOP_CONCEPTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY person_count DESC, concept_id) AS INTEGER) AS rank, concept_id, person_count
FROM (SELECT condition_concept_id AS concept_id, count(DISTINCT person_id) AS person_count
      FROM condition_occurrence WHERE condition_concept_id <> 0 GROUP BY 1)
ORDER BY rank LIMIT 20
"""

CO_OCCURRENCE_SQL = "WITH" + _UNDER_CTE + """,
has AS (SELECT DISTINCT person_id, ancestor_concept_id AS category FROM under
        WHERE ancestor_concept_id BETWEEN 10001 AND 10008)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS person_count
FROM has a JOIN has b ON a.person_id = b.person_id AND a.category < b.category
GROUP BY 1, 2
"""

LATEST_DELIVERIES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY condition_occurrence_id
    ORDER BY loaded_at DESC, condition_end_date DESC NULLS LAST, person_id DESC NULLS LAST,
             condition_concept_id DESC NULLS LAST, condition_start_date DESC NULLS LAST,
             condition_start_datetime DESC NULLS LAST, condition_type_concept_id DESC NULLS LAST,
             visit_occurrence_id DESC NULLS LAST, condition_source_value DESC NULLS LAST,
             condition_source_concept_id DESC NULLS LAST) AS rn
  FROM condition_occurrence
) WHERE rn = 1
"""

CONDITION_ERAS_SQL = f"""
WITH f AS (
  SELECT person_id, condition_concept_id, condition_start_date AS s,
         greatest(condition_start_date, coalesce(condition_end_date, condition_start_date)) AS e
  FROM ({LATEST_DELIVERIES_SQL}) WHERE condition_concept_id <> 0
),
g AS (
  SELECT *, coalesce(s - max(e) OVER (PARTITION BY person_id, condition_concept_id ORDER BY s, e
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 30, TRUE) AS begins
  FROM f
),
n AS (
  SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY person_id, condition_concept_id ORDER BY s, e
                                               ROWS UNBOUNDED PRECEDING) AS era FROM g
)
SELECT person_id, condition_concept_id, min(s) AS condition_era_start_date, max(e) AS condition_era_end_date,
       count(*) AS condition_occurrence_count
FROM n GROUP BY person_id, condition_concept_id, era
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS arrival_month, count(*) AS all_rows,
       count(*) FILTER (WHERE date_diff('day', condition_start_date, CAST(loaded_at AS DATE)) > 30) AS late_rows,
       CAST(max(date_diff('day', condition_start_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM condition_occurrence GROUP BY 1
"""

UNMAPPED_SOURCE_VALUES_SQL = """
SELECT upper(trim(condition_source_value)) AS source_value, count(*) AS row_count,
       count(DISTINCT condition_occurrence_id) AS occurrence_count, count(DISTINCT person_id) AS person_count
FROM condition_occurrence WHERE condition_concept_id = 0 GROUP BY 1
"""

UNKNOWN_CONCEPT_FACTS_SQL = """
SELECT condition_concept_id, count(*) AS row_count, count(DISTINCT person_id) AS person_count,
       min(loaded_at) AS first_loaded_at
FROM condition_occurrence
WHERE condition_concept_id <> 0 AND condition_concept_id NOT IN (SELECT concept_id FROM vocab_concept)
GROUP BY 1
"""

OUTSIDE_DOMAIN_SQL = """
SELECT f.condition_concept_id,
       CASE WHEN v.invalid_reason IS NOT NULL THEN 'invalid'
            WHEN v.standard_concept IS DISTINCT FROM 'S' THEN 'non_standard'
            WHEN lower(trim(v.domain_id)) IS DISTINCT FROM 'condition' THEN 'other_domain' END AS reason,
       count(*) AS row_count
FROM condition_occurrence f JOIN vocab_concept v ON v.concept_id = f.condition_concept_id
GROUP BY 1, 2 HAVING reason IS NOT NULL
"""

INVALID_DATES_SQL = """
SELECT DISTINCT condition_occurrence_id, loaded_at, person_id, condition_start_date, condition_end_date,
       CAST(date_diff('day', condition_end_date, condition_start_date) AS INTEGER) AS days_before
FROM condition_occurrence WHERE condition_end_date < condition_start_date
"""

REMAPPED_FACTS_SQL = """
WITH mapping AS (
  SELECT DISTINCT r.concept_id_1 AS src, r.concept_id_2 AS dst FROM vocab_relationship r
  JOIN vocab_concept t ON t.concept_id = r.concept_id_2 AND t.standard_concept = 'S'
  WHERE lower(rtrim(r.relationship_id)) = 'maps to' AND r.invalid_reason IS NULL
)
SELECT f.condition_occurrence_id, f.loaded_at, f.condition_concept_id AS original_concept_id,
       m.dst AS mapped_concept_id
FROM condition_occurrence f
JOIN vocab_concept v ON v.concept_id = f.condition_concept_id AND v.standard_concept IS NULL
LEFT JOIN mapping m ON m.src = f.condition_concept_id
"""

CONCEPT_PATHS_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT concept_id_1 AS parent, concept_id_2 AS child FROM vocab_relationship
  WHERE lower(rtrim(relationship_id)) = 'subsumes' AND concept_id_1 IN (SELECT concept_id FROM vocab_concept)
    AND concept_id_2 IN (SELECT concept_id FROM vocab_concept)
),
node AS (SELECT Id, CAST(regexp_extract(ExternalId, '^OMOP:([0-9]+):', 1) AS BIGINT) AS x
         FROM catalog_concept WHERE regexp_matches(ExternalId, '^OMOP:[0-9]+:')),
wanted AS (SELECT DISTINCT ancestor_concept_id AS x, descendant_concept_id AS y FROM vocab_ancestor
           WHERE ancestor_concept_id IN (SELECT x FROM node)
             AND descendant_concept_id IN (SELECT condition_concept_id FROM condition_occurrence)),
up(x, y, path) AS (
  SELECT DISTINCT y, y, [y] FROM wanted
  UNION ALL SELECT e.parent, u.y, list_prepend(e.parent, u.path) FROM up u JOIN edges e ON e.child = u.x
),
best AS (SELECT x, y, arg_min(path, {'n': len(path), 'p': path}) AS path FROM up GROUP BY x, y),
named AS (
  SELECT x, y, list(c.concept_name ORDER BY i) AS names
  FROM (SELECT x, y, unnest(path) AS c, unnest(range(len(path))) AS i FROM best) s
  LEFT JOIN vocab_concept c ON c.concept_id = s.c GROUP BY x, y
)
SELECT n.Id, w.y AS condition_concept_id, b.path, m.names AS path_names
FROM node n JOIN wanted w ON w.x = n.x LEFT JOIN best b ON b.x = w.x AND b.y = w.y LEFT JOIN named m ON m.x = w.x AND m.y = w.y
"""

CONCURRENT_CONDITIONS_SQL = f"""
WITH e AS ({CONDITION_ERAS_SQL})
SELECT a.person_id, a.condition_concept_id AS concept_a, a.condition_era_start_date AS era_start_a,
       b.condition_concept_id AS concept_b, b.condition_era_start_date AS era_start_b,
       greatest(a.condition_era_start_date, b.condition_era_start_date) AS overlap_start,
       least(a.condition_era_end_date, b.condition_era_end_date) AS overlap_end
FROM e a JOIN e b ON a.person_id = b.person_id AND a.condition_concept_id < b.condition_concept_id
 AND a.condition_era_start_date <= b.condition_era_end_date AND b.condition_era_start_date <= a.condition_era_end_date
"""

PREDICATE_PATIENTS_SQL = r"""
WITH t AS (
  SELECT Id, CAST(regexp_extract(SqlSetWhere, '([0-9]+)\)$', 1) AS BIGINT) AS x FROM catalog_concept
  WHERE regexp_matches(SqlSetWhere, '^EXISTS \(SELECT 1 FROM concept_ancestor ca WHERE ca\.descendant_concept_id = @\.condition_concept_id AND ca\.ancestor_concept_id = [0-9]+\)$')
)
SELECT DISTINCT t.Id, f.person_id FROM t JOIN vocab_ancestor a ON a.ancestor_concept_id = t.x
JOIN condition_occurrence f ON f.condition_concept_id = a.descendant_concept_id
"""
