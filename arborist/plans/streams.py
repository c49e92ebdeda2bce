"""Ready-to-run streaming jobs over a folder where fact deliveries land.

Each job takes a session, the landing folder and, optionally, the folders for
its state and output (fresh ones by default).  It processes everything that
has landed, writes its results and returns the current result.  Rerunning a
job with the same ``state`` and ``output`` after more files have landed
continues from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arborist.session import fresh_location
from arborist.sources.tables import read_table
from arborist.streaming import facts as streams


def _paths(
    spark: SparkSession, source: str, state: str | None, output: str | None, label: str, files_per_batch: int
) -> streams.StreamPaths:
    return streams.StreamPaths(
        source=source,
        checkpoint=state or fresh_location(spark, f"{label}-state"),
        output=output or fresh_location(spark, f"{label}-output"),
        files_per_batch=files_per_batch,
    )


def stream_concept_counts(
    spark: SparkSession, source: str, *, state: str | None = None, output: str | None = None,
    files_per_batch: int = 16,
) -> DataFrame:
    """Running occurrence and delivery counts per concept."""
    return streams.stream_concept_counts(spark, _paths(spark, source, state, output, "concept-counts", files_per_batch))


def stream_daily_fact_counts(
    spark: SparkSession, source: str, *, state: str | None = None, output: str | None = None,
    files_per_batch: int = 16,
) -> DataFrame:
    """Occurrences per event day from deliveries arriving within 30 days, and dropped ones."""
    return streams.stream_daily_fact_counts(spark, _paths(spark, source, state, output, "daily-counts", files_per_batch))


def stream_cohort_membership(
    spark: SparkSession,
    source: str,
    vocabulary_location: str,
    *,
    concept_id: int = 10010,
    state: str | None = None,
    output: str | None = None,
    files_per_batch: int = 16,
) -> DataFrame:
    """Patients entering the cohort of facts under ``concept_id``, with entry date and time."""
    ancestor = read_table(spark, vocabulary_location, "vocab_ancestor")
    return streams.stream_cohort_membership(
        spark, _paths(spark, source, state, output, "cohort", files_per_batch), ancestor, concept_id
    )


def ingest_condition_facts(
    spark: SparkSession,
    source: str,
    *,
    state: str | None = None,
    output: str | None = None,
    files_per_batch: int = 16,
    buckets: int = 64,
) -> DataFrame:
    """Upsert arriving deliveries into the fact table, without impossible rows.

    The table in ``output`` is cut into ``buckets`` parts, and a delivery rewrites
    only those it touches.  Choose their number so that a part is about as large as
    a file should be, and keep it: it belongs to the table.
    """
    paths = _paths(spark, source, state, output, "ingest", files_per_batch)
    streams.ingest_condition_facts(spark, paths, buckets)
    return streams.ingested_facts(spark, paths.output)[0]


def quarantined_facts(spark: SparkSession, output: str) -> DataFrame:
    """The deliveries that :func:`ingest_condition_facts` set aside in ``output``, each with its reason."""
    return streams.ingested_facts(spark, output)[1]
