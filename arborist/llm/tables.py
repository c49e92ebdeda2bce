"""Helpers shared by the text operators: Arrow columns in tasks, column clashes, reads."""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arborist.session import checkpoint_root

# Spark setting that removes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, location: str, name: str) -> DataFrame:
    """One Parquet table of a data set folder."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder beside the session's checkpoints and read it back.

    Cuts lineage like a checkpoint, in a columnar and compressed form: for tables
    with a row per word or anchor.  Shuffle files of the work are removed as soon
    as the table is complete.  The folder is left to whoever clears checkpoints.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


class Marks:
    """A fixed-size table of bits that tells which rows of a large table may be wanted.

    A task drops unmarked rows before it moves anything; an exact join follows.
    However many keys are marked, the table has ``SIZE`` bits; the more there are,
    the fewer rows it drops.
    """

    SIZE = 1 << 24

    def __init__(self, keys: Column, wanted: DataFrame):
        places = wanted.select(F.pmod(keys, F.lit(self.SIZE)).cast("int").alias("place")).distinct().toArrow()
        bits = np.zeros(self.SIZE, bool)
        bits[places.column("place").to_numpy()] = True
        self.bits = wanted.sparkSession.sparkContext.broadcast(np.packbits(bits, bitorder="little"))

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Which of these integer keys may be marked."""
        place = keys.astype(np.int64) % self.SIZE
        return (self.bits.value[place >> 3] >> (place & 7)) & 1 == 1


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` less the columns that an operator is about to add under these names.

    Spark resolves names without regard to case, and so does this.
    """
    taken = {n.lower() for n in names}
    return df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in taken])


def schema_with(df: DataFrame, **added: str) -> T.StructType:
    """The schema of ``df`` plus added columns, each given by its type in DDL."""
    fields = list(df.schema.fields)
    fields += [T.StructField(n, T.StructType.fromDDL(f"x {t}")[0].dataType) for n, t in added.items()]
    return T.StructType(fields)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column as one array, and the n + 1 offsets of its rows.

    Nulls are empty rows.  Nothing is copied unless the column holds nulls.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_binary(column.type) or pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(offsets, kind, len(column) + 1, column.offset * np.dtype(kind).itemsize)
    offsets = offsets.astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), offsets
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def count_rows(cells: np.ndarray, width: int) -> pa.RecordBatch:
    """The rows of a table of counts that hold anything, as ``part`` and ``cells``."""
    rows = cells.reshape(-1, width)
    used = np.flatnonzero(rows.any(1))
    offsets = pa.array(np.arange(len(used) + 1) * width, pa.int32())
    lists = pa.ListArray.from_arrays(offsets, pa.array(rows[used].ravel(), pa.int64()))
    return pa.record_batch({"part": pa.array(used, pa.int32()), "cells": lists})


def _add_rows(table: pa.Table) -> pa.Table:
    lists = table.column("cells").combine_chunks()
    total = lists.flatten().to_numpy().reshape(len(lists), -1).sum(0)
    return pa.table({"part": table.column("part").slice(0, 1), "cells": pa.array([total], pa.list_(pa.int64()))})


def total_counts(counts: DataFrame, size: int, width: int) -> np.ndarray:
    """The sum of all tables of ``size`` counts whose rows ``counts`` holds (see :func:`count_rows`).

    Rows are added up by Spark; the table that comes back has a fixed size.
    """
    rows = counts.groupBy("part").applyInArrow(_add_rows, "part int, cells array<long>").toArrow()
    total = np.zeros((size // width, width), np.int64)
    for part, cells in zip(rows.column("part").to_pylist(), rows.column("cells")):
        total[part] = cells.values.to_numpy()
    return total.ravel()
