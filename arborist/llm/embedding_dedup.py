"""Near-duplicate vectors by randomly rotated binary codes.

Vectors that differ by little fall on the same side of most random planes.  Each
of several random rotations sorts the vectors into buckets by the signs of a few
rotated coordinates; the number of rotations follows from the chance that a pair
at the similarity threshold may be missed.

Within a bucket, every vector is reduced to the signs of all rotated coordinates
and one correction factor.  They give an unbiased estimate of the inner product
with any other vector, and a bound on its error.  Only pairs whose bound reaches
the threshold are computed again in double precision, and only those that pass
are links.

Equal vectors are one vector with a count, and buckets that grow too large are
split into pairs of blocks, so no task ever holds more than two blocks.  Tasks
return link counts and one link per vector to its group, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.llm.components import connected_components
from arborist.llm.tables import without
from arborist.session import materialize

# Vectors that a bucket holds on average.
BUCKET = 256

# Most vectors of a block; larger buckets are compared block by block.
BLOCK = 2048

# Standard errors that the estimate of an inner product may be off.
CONFIDENCE = 3.0


@lru_cache(maxsize=256)
def rotation(size: int, number: int) -> np.ndarray:
    """The random rotation of vectors of ``size`` components with this number."""
    square = np.random.default_rng([size, number]).normal(size=(size, size))
    q, r = np.linalg.qr(square)
    return q * np.sign(np.diag(r))


def bucket_plan(vectors: int, threshold: float, miss: float) -> tuple[int, int]:
    """Signs per bucket key and number of rotations for a table of ``vectors`` rows.

    A pair at ``threshold`` shares a key with a known chance, so the rotations
    needed to miss it with a chance of at most ``miss`` follow.
    """
    signs = max(0, math.ceil(math.log2(max(1, vectors) / BUCKET)))
    together = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, 1 if together == 1 else math.ceil(math.log(miss) / math.log(1 - together))


def _keys(unit: np.ndarray, signs: int, number: int) -> np.ndarray:
    signs = min(signs, unit.shape[1])
    positive = unit @ rotation(unit.shape[1], number)[:, :signs] > 0
    return positive @ (1 << np.arange(signs, dtype=np.int64)) if signs else np.zeros(len(unit), np.int64)


def candidate_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors whose estimated inner product may reach ``threshold``.

    ``right`` takes part only as sign codes and correction factors.
    """
    size = left.shape[1]
    turn = rotation(size, 0)
    rotated = right @ turn
    codes = np.where(rotated > 0, 1.0, -1.0).astype(np.float32) / math.sqrt(size)
    factor = np.abs(rotated).sum(1) / math.sqrt(size)
    estimate = (left @ turn).astype(np.float32) @ codes.T / factor.astype(np.float32)
    error = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor**2) / max(1, size - 1)) / factor
    return np.nonzero(estimate >= (threshold - error - 1e-5).astype(np.float32))


def _unit(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)  # squares of extreme components stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _deal(signs: int, rotations: int):
    """A task that gives each vector its bucket in every rotation."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            for size in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == size))
                unit = _unit(rows.column(2))
                for number in range(1, rotations + 1):
                    dealt = {
                        "size": pa.array(np.full(len(unit), size), pa.int32()),
                        "number": pa.array(np.full(len(unit), number), pa.int32()),
                        "key": pa.array(_keys(unit, signs, number)),
                    }
                    yield pa.record_batch(dealt | dict(zip(("id", "copies", "vector"), rows.columns)))

    return run


def _link(signs: int, threshold: float):
    """A task that counts the links between two blocks of a bucket."""

    def run(table: pa.Table) -> pa.Table:
        ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
        number, lower, upper = (table.column(c)[0].as_py() for c in ("number", "lower", "upper"))
        unit = _unit(table.column("vector"))
        a, b = np.flatnonzero(block == lower), np.flatnonzero(block == upper)
        i, j = candidate_pairs(unit[a], unit[b], threshold) if len(a) and len(b) else (a[:0], b[:0])
        i, j = a[i], b[j]
        once = i < j if lower == upper else np.ones(len(i), bool)
        if lower == upper:  # an estimate may reach the threshold one way only
            i, j = np.unique(np.stack([np.minimum(i, j), np.maximum(i, j)]), axis=1)
            once = i < j
        i, j = i[once], j[once]
        exact = np.concatenate([np.einsum("ij,ij->i", unit[i[k:k + 65536]], unit[j[k:k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
        i, j = i[exact >= threshold], j[exact >= threshold]
        root = np.arange(len(ids))
        while len(i):
            low = np.minimum(root[i], root[j])
            new = root.copy()
            np.minimum.at(new, i, low)
            np.minimum.at(new, j, low)
            new = new[new]
            if (new == root).all():
                break
            root = new
        met = np.zeros(len(i), bool)  # pairs that an earlier rotation has counted
        for earlier in range(1, number):
            keys = _keys(unit, signs, earlier)
            met |= keys[i] == keys[j]
        i, j = i[~met], j[~met]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        some = (links > 0) | (root != np.arange(len(ids)))
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "other": ids[root[some]]})

    return run


def link_vectors(
    vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95, miss: float = 0.001
) -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold`` and group them.

    Returns the input rows without ``vector``, plus ``n_links`` (other rows
    linked directly) and ``component_id`` (the smallest ``key`` reachable by
    links, its own included); input columns of these names are replaced.  Every
    link is confirmed in double precision; a pair exactly at the threshold is
    missed with a chance of at most ``miss``, a closer pair more rarely.
    Vectors that are null, empty or zero, that hold a null or non-finite
    component, or whose ``key`` is null, link with nothing.  Vectors of
    different length never link.  Repeated rows link with each other.
    """
    v = F.col(vector)
    usable = F.col(key).isNotNull() & v.isNotNull() & F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(v, lambda x: x != 0)
    rows = without(vectors, "n_links", "component_id").withColumn("_same", F.when(usable, v.cast("array<double>")))
    distinct = materialize(
        rows.filter(F.col("_same").isNotNull())
        .groupBy("_same")
        .agg(F.min(key).alias("id"), F.count(F.lit(1)).alias("copies"))
    )
    signs, rotations = bucket_plan(distinct.count(), threshold, miss)
    dealt = distinct.select("id", "copies", F.col("_same").alias("vector")).mapInArrow(
        _deal(signs, rotations), "size int, number int, key long, id long, copies long, vector array<double>"
    )
    place = ["size", "number", "key"]
    blocks = dealt.groupBy(place).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > BLOCK).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).drop("n")
    blocked = (
        dealt.join(blocks, place, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"lower": F.least("block", "other"), "upper": F.greatest("block", "other")})
    )
    linked = materialize(
        blocked.groupBy(*place, "lower", "upper").applyInArrow(_link(signs, threshold), "id long, links long, other long")
    )
    groups = connected_components(linked.select("id", "other"))
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    summary = distinct.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "_same",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    return rows.drop(vector).join(summary, "_same", "left").drop("_same").withColumns(
        {"n_links": F.coalesce("n_links", F.lit(0)), "component_id": F.coalesce("component_id", F.col(key))}
    )
