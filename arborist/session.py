"""Session-level helpers: the shared checkpoint folder and fresh output folders.

Iterative graph walks cut their lineage with ``DataFrame.checkpoint``, which
needs a checkpoint directory on storage every executor can reach.  On a cluster
that folder is named by ``spark.checkpoint.dir``; it is read from the session
and never replaced.  Only a local session without one gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that one partition of a stored table holds, about; small tables have one partition.
ROWS_PER_PARTITION = 50_000

# Spark setting that lets a cached query end in fewer partitions than its last shuffle has.
FEWER_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

OUTPUT_DIR_CONF = "spark.arborist.outputDir"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that holds checkpoints for this session.

    Uses the session's own setting.  A local-mode session without one gets a
    fresh folder of its own; any other session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="arborist-checkpoints-")
    sc.setCheckpointDir(folder)
    return folder


def _cache(df: DataFrame) -> DataFrame:
    """Cache ``df``, with its small partitions joined by adaptive execution as in other queries."""
    spark = df.sparkSession
    before = spark.conf.get(FEWER_CACHED_PARTITIONS)
    spark.conf.set(FEWER_CACHED_PARTITIONS, "true")
    try:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        spark.conf.set(FEWER_CACHED_PARTITIONS, before)


def _store(cached: DataFrame, rows: int) -> DataFrame:
    """Checkpoint cached rows in as many partitions as they need, and drop the cache.

    A walk unites what it stored before with what it finds next.  If each part kept
    the partitions of its joins, their number would grow with every level.
    """
    stored = cached.coalesce(1 + rows // ROWS_PER_PARTITION).checkpoint(eager=True)
    cached.unpersist()
    return stored


def materialize(df: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Compute ``df`` once, store it in the checkpoint folder and cut its lineage.

    The rows are cached first so that writing the checkpoint does not compute
    them a second time; the cache is dropped once the stored copy exists.
    The stored copy survives the loss of executors, unlike a local checkpoint.
    With ``ordered``, the partitions and their order stay as they are.
    """
    checkpoint_root(df.sparkSession)
    if ordered:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        stored = cached.checkpoint(eager=True)
        cached.unpersist()
        return stored
    cached = _cache(df)
    return _store(cached, cached.count())


def store_level_counts(
    df: DataFrame, level: str = "level", flag: Column | None = None
) -> tuple[DataFrame, dict[int, tuple[int, int]]]:
    """Store a batch of walk levels and return, per level, its rows and flagged rows.

    The batch is computed once (cached), counted per level, and stored in
    the checkpoint folder, which keeps the next batch's plan flat; the cache
    is dropped afterwards.  The counts come back as one small row per level.
    ``flag`` is a boolean column whose true rows are counted separately (0
    when omitted).
    """
    checkpoint_root(df.sparkSession)
    cached = _cache(df)
    flagged = F.count(F.when(flag, 1)) if flag is not None else F.lit(0)
    counts = {
        r[0]: (r[1], r[2])
        for r in cached.groupBy(level).agg(F.count(F.lit(1)), flagged).collect()
    }
    return _store(cached, sum(n for n, _ in counts.values())), counts


def fresh_location(spark: SparkSession, label: str) -> str:
    """A folder name that no run has used yet, for a job's written output.

    It lies under ``spark.arborist.outputDir`` when that is set, else in the
    session's warehouse, so that clearing checkpoints deletes no result.
    Nothing is created here; writers create the folder.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/arborist-output"
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex}"
