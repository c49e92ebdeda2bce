"""Structured Streaming jobs over arriving condition-fact deliveries.

Deliveries land as Parquet files in a folder; each job reads that folder as
a stream with the declared fact schema, keeps its running state in Spark's
state store and writes every micro-batch's updated rows to a *changelog*:
one folder per batch id, overwritten if the batch is replayed after a
restart, so a restart neither loses nor doubles a batch.  The current result
is the latest changelog row of each key, see :func:`current_state`.

Results are defined by the delivered values (arrival times, dates and ids),
not by how the deliveries happen to be cut into micro-batches, so any
batching gives the same final tables.

Deduplication state is kept for every key seen, because a re-sent delivery
may arrive at any later time and must still not count twice.  On a cluster,
use the RocksDB state store provider to keep that state off the heap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.session import materialize
from arborist.sources.schemas import CONDITION_OCCURRENCE
from arborist.sources.tables import path_exists

# A delivery counts for its event day when it arrives within this many days.
ACCEPT_DAYS = 30


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads deliveries and keeps its state and output."""

    source: str
    checkpoint: str
    output: str
    files_per_batch: int = 16

    def sink(self, name: str) -> str:
        return f"{self.output.rstrip('/')}/{name}"

    def state(self, name: str) -> str:
        return f"{self.checkpoint.rstrip('/')}/{name}"


def fact_stream(spark: SparkSession, source: str, *, files_per_batch: int = 16) -> DataFrame:
    """The delivery folder as a stream with the declared fact schema, oldest files first."""
    return (
        spark.readStream.schema(CONDITION_OCCURRENCE)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def _changelog_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_to_end(*queries: tuple[DataFrame, str, str], mode: str = "update") -> None:
    """Run streaming queries over everything available now, writing their changelogs.

    Each query is ``(stream, sink, checkpoint)``; all are started before any
    is awaited, so their micro-batches run side by side.
    """
    started = [
        stream.writeStream.outputMode(mode)
        .foreachBatch(_changelog_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        for stream, sink, checkpoint in queries
    ]
    for query in started:
        query.awaitTermination()


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:  # nothing has been written there yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def current_state(spark: SparkSession, sink: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The latest changelog row per key: the current result of a streaming job.

    Each call that finds new micro-batches merges them into the snapshot that the
    call before it left beside the changelog, and leaves a new one.  Earlier
    micro-batches are not read again, however long the stream has run.  A ``max``
    over (batch id, row) per key is combined map-side.  Without any micro-batch
    the result is empty and has ``schema``.
    """
    log, kept = _read_or_none(spark, sink), _read_or_none(spark, f"{sink}-snapshots")
    if log is None:
        return spark.createDataFrame([], schema)
    done = kept.agg(F.max("upto")).first()[0] if kept is not None else None
    if done is not None:
        kept, log = kept.filter(F.col("upto") == done).drop("upto"), log.filter(F.col("batch_id") > done)
    last = log.agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], schema) if kept is None else kept
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    if done is not None:
        log = log.unionByName(kept.withColumn("batch_id", F.lit(done)))
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_latest"))
    latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values]).write.mode("overwrite").parquet(
        f"{sink}-snapshots/upto={last}"
    )
    return spark.read.parquet(f"{sink}-snapshots/upto={last}")


def _accepted() -> Column:
    deadline = F.date_add(F.col("condition_start_date"), ACCEPT_DAYS).cast("timestamp_ntz")
    return F.col("loaded_at") < deadline


def stream_concept_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Running counts per concept: distinct occurrences and deliveries.

    An occurrence re-delivered with another concept counts under each.
    """
    facts = fact_stream(spark, paths.source, files_per_batch=paths.files_per_batch)
    occurrences = (
        facts.dropDuplicates(["condition_concept_id", "condition_occurrence_id"])
        .groupBy("condition_concept_id")
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
    )
    rows = facts.groupBy("condition_concept_id").agg(F.count(F.lit(1)).alias("row_count"))
    run_to_end(
        (occurrences, paths.sink("occurrences"), paths.state("occurrences")),
        (rows, paths.sink("rows"), paths.state("rows")),
    )
    key = ["condition_concept_id"]
    occ = current_state(spark, paths.sink("occurrences"), key, "condition_concept_id bigint, occurrence_count bigint")
    cnt = current_state(spark, paths.sink("rows"), key, "condition_concept_id bigint, row_count bigint")
    return cnt.join(occ, key, "left").select(
        "condition_concept_id", F.coalesce("occurrence_count", F.lit(0)).alias("occurrence_count"), "row_count"
    )


def stream_daily_fact_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per event day: distinct occurrences among accepted deliveries, and dropped deliveries.

    A delivery is accepted when it arrives before its start date plus 30
    days; later ones are dropped and counted per day.
    """
    facts = fact_stream(spark, paths.source, files_per_batch=paths.files_per_batch)
    accepted = (
        facts.filter(_accepted())
        .dropDuplicates(["condition_start_date", "condition_occurrence_id"])
        .groupBy(F.col("condition_start_date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("occurrence_count"))
    )
    dropped = (
        facts.filter(~_accepted())
        .groupBy(F.col("condition_start_date").alias("event_date"))
        .agg(F.count(F.lit(1)).alias("dropped_rows"))
    )
    run_to_end(
        (accepted, paths.sink("accepted"), paths.state("accepted")),
        (dropped, paths.sink("dropped"), paths.state("dropped")),
    )
    key = ["event_date"]
    acc = current_state(spark, paths.sink("accepted"), key, "event_date date, occurrence_count bigint")
    drp = current_state(spark, paths.sink("dropped"), key, "event_date date, dropped_rows bigint")
    return acc.join(drp, key, "left").select(
        "event_date", "occurrence_count", F.coalesce("dropped_rows", F.lit(0)).alias("dropped_rows")
    )


def stream_cohort_membership(
    spark: SparkSession, paths: StreamPaths, ancestor: DataFrame, concept_id: int
) -> DataFrame:
    """Patients with a delivery under the concept: their entry date and arrival of entry.

    The stream meets the static set of concepts under ``concept_id`` in a
    stream-static join; each patient's entry is updated as earlier events
    arrive.
    """
    codes = (
        ancestor.filter(F.col("ancestor_concept_id") == concept_id)
        .select(F.col("descendant_concept_id").alias("condition_concept_id"))
        .distinct()
    )
    entries = (
        fact_stream(spark, paths.source, files_per_batch=paths.files_per_batch)
        .join(codes, "condition_concept_id")
        .groupBy("person_id")
        .agg(F.min("condition_start_date").alias("entry_date"), F.min("loaded_at").alias("entered_at"))
    )
    run_to_end((entries, paths.sink("entries"), paths.state("entries")))
    return current_state(
        spark, paths.sink("entries"), ["person_id"], "person_id bigint, entry_date date, entered_at timestamp_ntz"
    )


# Rows that one task writes of a part of the fact table, about.
ROWS_PER_FILE = 500_000

FACT_COLUMNS = tuple(f.name for f in CONDITION_OCCURRENCE.fields)

# Why a delivery is kept out of the fact table.
ENDS_EARLY = "condition_end_date before condition_start_date"


def _latest(deliveries: DataFrame) -> DataFrame:
    """The winning delivery of each occurrence: greatest ``loaded_at``, then greatest end date (NULL lowest)."""
    rest = [c for c in FACT_COLUMNS if c not in ("condition_occurrence_id", "loaded_at", "condition_end_date")]
    best = F.max(F.struct("loaded_at", "condition_end_date", *rest)).alias("_best")
    return deliveries.groupBy("bucket", "condition_occurrence_id").agg(best).select("bucket", "condition_occurrence_id", "_best.*")


def merge_deliveries(batch: DataFrame, batch_id: int, folder: str, buckets: int) -> None:
    """Merge one micro-batch into the table of winning deliveries.

    The table lies in ``<folder>/winners``, cut into ``buckets`` parts by a hash of
    the occurrence id.  Only parts that the batch touches are read and replaced.
    The merged rows are stored before the first part is replaced; a batch that is
    repeated after a stop takes them from there, so a half-replaced table is
    completed and never read as input.
    """
    spark, staged, table = batch.sparkSession, f"{folder}/merged/batch_id={batch_id}", f"{folder}/winners"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        bucket = F.pmod(F.xxhash64("condition_occurrence_id"), F.lit(buckets)).cast("int").alias("bucket")
        arrived = materialize(_latest(batch.select(bucket, *FACT_COLUMNS)))
        held = _read_or_none(spark, table)
        if held is not None:
            touched = [r["bucket"] for r in arrived.select("bucket").distinct().collect()]
            arrived = _latest(arrived.unionByName(held.filter(F.col("bucket").isin(touched)).select(arrived.columns)))
        arrived.write.mode("overwrite").parquet(staged)
    merged = spark.read.parquet(staged)
    files = 1 + merged.count() // (buckets * ROWS_PER_FILE)
    merged = merged.repartition(buckets * files, "bucket", F.pmod(F.hash("condition_occurrence_id"), F.lit(files)))
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)


def ingest_condition_facts(spark: SparkSession, paths: StreamPaths, buckets: int) -> None:
    """Upsert everything that has landed into the table of winning deliveries.

    The stream keeps no state of its own: what it knows is the stored table.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(batch, batch_id, paths.output, buckets)

    stream = fact_stream(spark, paths.source, files_per_batch=paths.files_per_batch)
    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", paths.state("facts"))
    writer.trigger(availableNow=True).start().awaitTermination()


def ingested_facts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The fact table that :func:`ingest_condition_facts` keeps in ``folder``, and its quarantine.

    The latest delivery of each occurrence counts.  If its end date precedes its
    start, it is quarantined with a ``reason`` instead of being a fact.
    """
    winners = _read_or_none(spark, f"{folder}/winners")
    if winners is None:
        winners = spark.createDataFrame([], CONDITION_OCCURRENCE)
    early = F.coalesce(F.col("condition_end_date") < F.col("condition_start_date"), F.lit(False))
    facts = winners.select(*FACT_COLUMNS)
    return facts.filter(~early), facts.filter(early).withColumn("reason", F.lit(ENDS_EARLY))
