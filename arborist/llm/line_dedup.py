"""Removal of lines that many documents share, through a minimal perfect hash index.

The lines of every document are counted once, as 128-bit hashes, in a grouped
count that Spark combines before it shuffles.  The hashes of common lines are
then laid out in shards.  A shard holds a minimal perfect hash function (about
three bits a key), which gives each key a slot of its own, and two arrays in
slot order: a 64-bit fingerprint and the number of documents.  A third array
holds the first document of each line if that one is to keep it.  Documents probe
those arrays inside their own task, so no line is ever joined or shuffled again.

Shards are handed to the executors in passes of at most ``bytes_per_pass``; a
larger index takes more passes over the documents, not more memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.llm.tables import schema_with, without
from arborist.session import materialize

# White space that is cut from both ends of a line before it is compared.
BLANKS = b" \t\n\v\f\r"

# Stands for the key of rows without one; it comes after all others.
_NO_KEY = 2**63 - 1

# Bits per key at the first level of the hash function; more bits, fewer levels.
_SPREAD = 2


def line_keys(text: bytes | None) -> list[bytes]:
    """What the lines of a text are compared by: trimmed, with A-Z in lower case."""
    return [line.strip(BLANKS).lower() for line in (text or b"").split(b"\n")]


def _slots(low: np.ndarray, high: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where the keys fall at one level: a mix of both halves that differs by level."""
    x = low ^ (high * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) % np.uint64(size)


class LineIndex:
    """Slots, fingerprints, document counts and first documents of the common lines of one shard.

    ``firsts`` is empty if no document keeps its common lines.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray, firsts: np.ndarray):
        self.levels, self.fingerprints, self.counts, self.firsts = levels, fingerprints, counts, firsts
        ones = np.bitwise_count(np.concatenate(levels)).astype(np.int64) if levels else np.zeros(0, np.int64)
        self._before = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def build(cls, low: np.ndarray, high: np.ndarray, counts: np.ndarray, firsts: np.ndarray | None = None) -> LineIndex:
        """Give each distinct key the first level at which no other key shares its slot."""
        levels, left = [], np.arange(len(low))
        while len(left):
            size = 64 * math.ceil(_SPREAD * len(left) / 64)
            slots = _slots(low[left], high[left], len(levels), size)
            alone = np.bincount(slots.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[slots.astype(np.int64)]]
        index = cls(levels, np.zeros(len(low), np.uint64), np.zeros(len(low), np.int64), np.zeros(0 if firsts is None else len(low), np.int64))
        place = index._places(low, high)
        index.fingerprints[place], index.counts[place] = high, counts
        if firsts is not None:
            index.firsts[place] = firsts
        return index

    def _places(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot number of each key; -1 where a key surely is not in the index."""
        place, left, first_word = np.full(len(low), -1, np.int64), np.arange(len(low)), 0
        for level, words in enumerate(self.levels):
            slots = _slots(low[left], high[left], level, 64 * len(words))
            word, bit = (slots >> np.uint64(6)).astype(np.int64), slots & np.uint64(63)
            found = (words[word] >> bit) & np.uint64(1) == 1
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            rank = self._before[first_word + word] + np.bitwise_count(below)
            place[left[found]] = rank[found]
            left, first_word = left[~found], first_word + len(words)
        return place

    def _look_up(self, values: np.ndarray, low: np.ndarray, high: np.ndarray, other: int) -> np.ndarray:
        """The value of each line, or ``other`` for lines that are not common."""
        if not len(values):
            return np.full(len(low), other)
        place = self._places(low, high)
        return np.where((place >= 0) & (self.fingerprints[place] == high), values[place], other)

    def documents_with(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """In how many documents each line stands; 0 for lines that are not common."""
        return self._look_up(self.counts, low, high, 0)

    def first_with(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first document of each common line; 0 for other lines."""
        return self._look_up(self.firsts, low, high, 0)

    def to_row(self) -> dict[str, list]:
        return {
            "levels": [[w.tobytes() for w in self.levels]],
            "fingerprints": [self.fingerprints.tobytes()],
            "counts": [self.counts.tobytes()],
            "firsts": [self.firsts.tobytes()],
        }

    @classmethod
    def from_row(cls, row) -> LineIndex:
        return cls(
            [np.frombuffer(w, np.uint64) for w in row["levels"]],
            np.frombuffer(row["fingerprints"], np.uint64),
            np.frombuffer(row["counts"], np.int64),
            np.frombuffer(row["firsts"], np.int64),
        )


def _halves(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each text, and beside each the other columns of its row."""
    for batch in batches:
        digests: list[bytes] = []
        ends = [0]
        for text in batch.column(0).to_pylist():
            digests += {xxhash.xxh3_128_digest(k) for k in set(line_keys(text)) if k}
            ends.append(len(digests))
        low, high = _halves(digests)
        rows = pa.array(np.repeat(np.arange(batch.num_rows), np.diff(ends)))
        rest = {name: batch.column(name).take(rows) for name in batch.schema.names[1:]}
        yield pa.record_batch({"low": low.view(np.int64), "high": high.view(np.int64)} | rest)


def _keys(key: str) -> Column:
    return F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY))


def common_line_index(
    documents: DataFrame, *, text: str = "text", min_documents: int = 10, keys_per_shard: int = 1_000_000, first_by: str | None = None
) -> DataFrame:
    """The index of all lines found in at least ``min_documents`` rows of ``documents``.

    One row per shard: ``shard``, ``levels``, ``fingerprints``, ``counts`` and
    ``firsts``, the smallest ``first_by`` of each line's rows (empty without
    that column).  The table is stored in the checkpoint folder.  Empty lines
    are never common.
    """
    columns, schema, found = [F.col(text).cast("binary").alias("text")], "low long, high long", [F.count(F.lit(1)).alias("n")]
    if first_by:
        columns.append(_keys(first_by).alias("id"))
        schema += ", id long"
        found.append(F.min("id").alias("first"))
    lines = documents.select(*columns).mapInArrow(_hash_lines, schema)
    common = materialize(lines.groupBy("low", "high").agg(*found).filter(F.col("n") >= min_documents))
    shards = max(1, math.ceil(common.count() / keys_per_shard))

    def build(table: pa.Table) -> pa.Table:
        low, high = (table.column(c).to_numpy().view(np.uint64) for c in ("low", "high"))
        firsts = table.column("first").to_numpy() if first_by else None
        row = LineIndex.build(low, high, table.column("n").to_numpy(), firsts).to_row()
        kinds = {"levels": pa.list_(pa.binary()), "fingerprints": pa.binary(), "counts": pa.binary(), "firsts": pa.binary()}
        shard = pa.array([table.column("shard")[0].as_py()], pa.int32())
        return pa.table({"shard": shard} | {c: pa.array(row[c], k) for c, k in kinds.items()})

    return materialize(
        common.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInArrow(build, "shard int, levels array<binary>, fingerprints binary, counts binary, firsts binary")
    )


def _passes(sizes: list[tuple[int, int]], limit: int) -> list[list[int]]:
    """Shards in runs of at most ``limit`` bytes; a larger shard makes a run of its own."""
    runs: list[list[int]] = []
    room = 0
    for shard, size in sizes:
        if not runs or size > room:
            runs.append([])
            room = limit
        runs[-1].append(shard)
        room -= size
    return runs


def remove_common_lines(
    documents: DataFrame,
    *,
    text: str = "text",
    min_documents: int = 10,
    keys_per_shard: int = 1_000_000,
    bytes_per_pass: int = 64 << 20,
    first_by: str | None = None,
) -> DataFrame:
    r"""Drop every line that stands in at least ``min_documents`` documents.

    It goes everywhere, or, if ``first_by`` names an integer column, everywhere
    but in the document where that is smallest.  Nulls come last there and count
    as equal, so a line that only such rows hold stays in all of them.

    Lines end at ``\n`` and are compared trimmed and with A-Z in lower case.
    Returns the input with its ``text`` replaced by the lines that stay, in
    order, plus ``n_lines`` (before) and ``n_dropped``; input columns of these
    two names are replaced.  Each row counts as one document, repeated rows
    too.  A null or empty text is one empty line, which always stays and comes
    back as an empty text.  An empty table gives an empty table.
    """
    index = common_line_index(
        documents, text=text, min_documents=min_documents, keys_per_shard=keys_per_shard, first_by=first_by
    )
    sizes = index.select("shard", (F.length("fingerprints") * F.lit(3) + F.length("firsts")).alias("bytes")).orderBy("shard").collect()
    total = max((r["shard"] for r in sizes), default=0) + 1
    names = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped")]
    result = (
        without(documents, "n_lines", "n_dropped")
        .withColumn(text, F.col(text).cast("binary"))
        .withColumns({"n_lines": F.lit(None).cast("long"), "n_dropped": F.lit(0).cast("long")})
    )
    schema = schema_with(result.select(*[f"`{c}`" for c in names]), n_lines="long", n_dropped="long")
    at = [c.lower() for c in names].index(text.lower())
    key_at = [c.lower() for c in names].index(first_by.lower()) if first_by else None
    for run in _passes([(r["shard"], r["bytes"]) for r in sizes], bytes_per_pass) or [[]]:
        rows = index.filter(F.col("shard").isin(run)).collect() if run else []
        shards = documents.sparkSession.sparkContext.broadcast({r["shard"]: LineIndex.from_row(r) for r in rows})
        result = result.mapInArrow(_line_filter(shards, total, at, key_at), schema)
    return result.withColumn(text, F.col(text).cast("string"))


def _line_filter(shards, total: int, at: int, key_at: int | None):
    """A task that drops the lines found in ``shards`` from column number ``at``.

    Where column number ``key_at`` names the first document of a line, it stays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(at).to_pylist()]
            keys = [line_keys(t) for t in texts]
            low, high = _halves([xxhash.xxh3_128_digest(k) for line in keys for k in line])
            common = np.zeros(len(low), bool)
            shard = high.view(np.int64) % total
            counts = np.array([len(k) for k in keys], np.int64)
            if key_at is not None:
                ids = np.repeat(batch.column(key_at).cast(pa.int64()).fill_null(_NO_KEY).to_numpy(), counts)
            for number, index in shards.value.items():
                here = np.flatnonzero(shard == number)
                common[here] = index.documents_with(low[here], high[here]) > 0
                if key_at is not None:
                    common[here] &= index.first_with(low[here], high[here]) != ids[here]
            ends = np.cumsum(counts)
            dropped = np.diff(np.concatenate([[0], np.cumsum(common)])[np.concatenate([[0], ends])])
            for i in np.flatnonzero(dropped):
                gone = common[ends[i] - counts[i]:ends[i]]
                texts[i] = b"\n".join(x for x, g in zip(texts[i].split(b"\n"), gone) if not g)
            columns = list(batch.columns)
            first = columns[-2]
            columns[at] = pa.array(texts, columns[at].type)
            columns[-2] = pa.array(counts) if first.null_count else first
            columns[-1] = pa.array(columns[-1].to_numpy() + dropped)
            yield pa.record_batch(columns, names=batch.schema.names)

    return run
