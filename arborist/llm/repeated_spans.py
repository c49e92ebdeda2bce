"""Removal of long byte strings that already stood earlier in the collection.

A suffix array of a whole collection fits nowhere, so the array is made sparse.
Every string of ``length`` bytes contains at least one anchor: a place whose
following bytes hash lowest nearby, which depends on those bytes alone.  Equal
strings therefore have equal anchors at equal places, and it is enough to sort
the suffixes that start at anchors with the same hash.

For each such group a task sorts the bytes after the anchors, takes the common
prefixes of neighbours, and walks the tree of common-prefix intervals with a
stack.  The occurrences of an interval are sorted again by the bytes before the
anchor.  Where those differ, the interval is extended as far left as each part of
it agrees; what results are the maximal repeats, each with all its occurrences.
All but the earliest occurrence are removed.

Anchors that occur once are dropped before any bytes are moved, and occurrences
with the same surroundings are one class with a first member.  Classes of an
anchor that are too many for one task are divided into groups that have more
bytes in common, until each group is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arborist.llm.shingles import mix
from arborist.llm.tables import flat_bytes, stored

# Most classes of one anchor whose common prefixes a single task compares.
GROUP_LIMIT = 20_000


def anchor_sizes(length: int) -> tuple[int, int]:
    """Bytes that are hashed at a place, and places of which the lowest hash is an anchor."""
    window = 1 << ((2 * length // 3).bit_length() - 1)
    return length - window + 1, window


class ByteHashes:
    """Hashes of any range of a text's bytes, from those of all ranges of 1, 2, 4, ... bytes."""

    def __init__(self, text: np.ndarray, longest: int):
        self.text, self.levels = text, [mix(text.astype(np.uint64) + np.uint64(1))]
        while 2 ** len(self.levels) <= min(longest, len(text)):
            h, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            self.levels.append(self._join(h[:-half], h[half:]))

    @staticmethod
    def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.uint64(0x9E3779B97F4A7C15) ^ (right + (right >> np.uint64(29)))

    def ranges(self, start: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the ``size`` bytes from each start."""
        level = size.bit_length() - 1
        h = self.levels[level]
        return mix(self._join(h[start], h[start + size - 2**level]) + np.uint64(size))


def anchors(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, ByteHashes]:
    """The anchors of a text and their hashes; every ``length`` bytes hold at least one."""
    size, window = anchor_sizes(length)
    hashes = ByteHashes(text, window - 1 + length)
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), hashes
    h = hashes.ranges(np.arange(len(text) - size + 1), size)
    lowest, step = h, 1
    while step < window:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    # A place is an anchor if it is the lowest of any window that holds it.
    edge = np.zeros(window - 1, np.uint64)
    highest, step = np.concatenate([edge, lowest, edge]), 1
    while step < window:
        highest = np.maximum(highest[:-step], highest[step:])
        step *= 2
    at = np.flatnonzero(highest == h)
    return at, h[at], hashes


def _find_anchors(length: int):
    """A task that lists the anchors of each text, with a hash of all bytes that may matter around each."""
    _, window = anchor_sizes(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flat_bytes(batch.column(1))
            found = []
            for i in range(batch.num_rows):
                text = data[offsets[i]:offsets[i + 1]]
                at, h, hashes = anchors(text, length)
                left = np.minimum(at, window - 1)
                size = left + np.minimum(length, len(text) - at)
                same = np.zeros(len(at), np.uint64)
                for n in np.unique(size):
                    same[size == n] = hashes.ranges((at - left)[size == n], int(n))
                found.append((np.full(len(at), i), at, h, same ^ mix(left.astype(np.uint64)), size))
            row, at, h, same, size = (np.concatenate(c) for c in zip(*found)) if found else np.zeros((5, 0), np.int64)
            yield pa.record_batch(
                {
                    "id": batch.column(0).take(pa.array(row.astype(np.int64))),
                    "at": pa.array(at.astype(np.int32)),
                    "anchor": pa.array(h.view(np.int64)),
                    "same": pa.array(same.view(np.int64)),
                    "size": pa.array(size.astype(np.int32)),
                }
            )

    return run


def _read_around(length: int):
    """A task that returns the bytes around each text's listed anchors: ``left`` before one and ``length`` from it on."""
    _, window = anchor_sizes(length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, places in zip(*(c.to_pylist() for c in batch.columns)):
                for p in places:
                    left = min(p["at"], window - 1)
                    rows.append((key, p["at"], p["anchor"], p["n"], left, (text or b"")[p["at"] - left:p["at"] + length]))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = {"id": pa.int64(), "at": pa.int32(), "anchor": pa.int64(), "n": pa.int64(), "left": pa.int32(), "around": pa.binary()}
            yield pa.record_batch({n: pa.array(c, k) for (n, k), c in zip(kinds.items(), columns)})

    return run


def common_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their start."""
    n = min(len(a), len(b))
    return n - ((int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])).bit_length() + 7) // 8


def prefix_intervals(strings: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """The intervals of sorted strings that share a prefix longer than their neighbours do.

    Yields the length of the common prefix and the first and last index.
    """
    stack: list[tuple[int, int]] = []  # common prefix and first index of the open intervals
    for i in range(1, len(strings) + 1):
        shared = common_prefix(strings[i - 1], strings[i]) if i < len(strings) else -1
        first = i - 1
        while stack and shared < stack[-1][0]:
            depth, first = stack.pop()
            yield depth, first, i - 1
        if i < len(strings) and (not stack or shared > stack[-1][0]):
            stack.append((shared, first))


def repeated_reach(before: list[bytes], after: list[bytes], order: list[tuple], length: int) -> list[tuple[int, int]]:
    """How far around its anchor each occurrence repeats an earlier one.

    ``before`` holds the bytes before each anchor in reverse, ``after`` those
    from the anchor on.  An occurrence that shares fewer than ``length`` bytes
    with every earlier one gets ``(0, 0)``.
    """
    reach = [(0, 0)] * len(order)
    by_after = sorted(range(len(order)), key=after.__getitem__)
    for right, first, last in prefix_intervals([after[i] for i in by_after]):
        if first == last:
            continue
        members = sorted(by_after[first:last + 1], key=before.__getitem__)
        for left, low, high in prefix_intervals([before[i] for i in members]):
            if low == high or left + right < length:
                continue
            group = members[low:high + 1]
            earliest = min(group, key=order.__getitem__)
            for i in group:
                if i != earliest:
                    reach[i] = max(left, reach[i][0]), max(right, reach[i][1])
    return reach


def _compare(length: int):
    """A task that compares the classes of each anchor; rows come sorted by anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[dict] = []
        for batch in batches:
            rows = rest + batch.to_pylist()
            last = rows[-1]["anchor"] if rows else None
            rest = [r for r in rows if r["anchor"] == last]
            yield from reached(rows[:len(rows) - len(rest)])
        yield from reached(rest)

    def reached(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        found = []
        start = 0
        for stop in range(1, len(rows) + 1):
            if stop == len(rows) or rows[stop]["anchor"] != rows[start]["anchor"]:
                group = rows[start:stop]
                reach = repeated_reach(
                    [r["around"][:r["left"]][::-1] for r in group],
                    [r["around"][r["left"]:] for r in group],
                    [(r["id"], r["at"]) for r in group],
                    length,
                )
                found += [(r["id"], r["at"], a, b) for r, (a, b) in zip(group, reach) if b]
                start = stop
        if found:
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*found), (pa.int64(), pa.int32(), pa.int32(), pa.int32()))], names=["id", "at", "back", "ahead"])

    return run


def _reach(classes: DataFrame, length: int) -> DataFrame:
    """How far around each anchor a class repeats an earlier one of the same anchor."""
    return (
        classes.select("anchor", "id", "at", "left", "around")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), "id long, at int, back int, ahead int")
    )


def _divided(classes: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Divide groups of classes by what else the strings around their anchor have in common.

    All strings of ``length`` bytes that start ``low`` to ``high`` bytes before an
    anchor share the bytes in their middle.  Half that range shares more bytes, and
    only classes that agree in these can hold equal strings.  Returns the smaller
    groups, with new values of ``anchor`` and ``n``, and the reach of those classes
    that repeat all the bytes an earlier one has in their half.
    """
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct(F.col("low").alias("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high").alias("high")))
    after = F.octet_length("around") - F.col("left")
    parts = (
        classes.withColumn("half", F.explode(halves))
        .select("anchor", "id", "at", "left", "around", "half.low", "half.high")
        .withColumns({"back": F.least("left", "high"), "ahead": F.least(after, length - F.col("low"))})
        .filter((F.col("low") <= F.col("high")) & (F.col("back") + F.col("ahead") >= length))
        .withColumn("around", F.substring("around", F.col("left") - F.col("back") + 1, F.col("back") + F.col("ahead")))
        .withColumn("same", F.sha2("around", 256))
        .drop("left")
    )
    parts = stored(parts, "anchor-halves")
    place, equal = F.struct("id", "at"), ["anchor", "low", "back", "same"]
    firsts = parts.groupBy(equal).agg(F.min(place).alias("first"))
    parts = parts.join(firsts, equal)
    later = parts.filter(place != F.col("first")).select("id", "at", "back", "ahead")
    shared = F.substring("around", F.col("back") - F.col("low") + 1, length - F.col("high") + F.col("low"))
    parts = stored(
        parts.filter(place == F.col("first")).select(
            F.xxhash64("anchor", "low", shared).alias("anchor"), "id", "at", F.col("back").alias("left"), "around", "low", "high"
        ),
        "divided-anchors",
    )
    several = parts.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return parts.join(several, "anchor"), later


def _compared(classes: DataFrame, length: int, limit: int) -> DataFrame:
    """The reach of all classes; groups of more than ``limit`` are divided until they are small."""
    reach = _reach(classes.filter(F.col("n") <= limit), length)
    large = classes.filter(F.col("n") > limit).withColumns({"low": F.lit(0), "high": F.lit(anchor_sizes(length)[1] - 1)})
    # A range of one start leaves no group, so the halving ends.
    while not large.isEmpty():
        divided, later = _divided(large, length)
        divided = stored(divided, "anchor-groups")
        reach = reach.unionByName(later).unionByName(_reach(divided.filter(F.col("n") <= limit), length))
        large = divided.filter(F.col("n") > limit)
    return reach


def repeated_spans(documents: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 100, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """The bytes that repeat earlier ones: ``id``, ``start`` and ``stop``; spans may overlap.

    A byte is in a span if a string of ``length`` bytes around it also starts
    earlier: in a row with a smaller ``key`` or further up in the same text.
    """
    _, window = anchor_sizes(length)
    source = _texts(documents, key, text)
    place = F.struct("id", "at")
    found = source.mapInArrow(_find_anchors(length), "id long, at int, anchor long, same long, size int").repartition("anchor")
    # Both sides read the same columns, so the anchors are shuffled once.
    repeated = found.groupBy("anchor").agg(F.min(F.struct("id", "at", "same", "size")).alias("a"), F.max(F.struct("id", "at", "same", "size")).alias("b"))
    around = stored(found.join(repeated.filter("a != b").select("anchor"), "anchor"), "repeated-anchors")
    classes = stored(around.groupBy("anchor", "same").agg(F.min(place).alias("first")), "anchor-classes")
    several = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    # Each text is sent the places to read in it, so only their surroundings move on.
    places = classes.join(several, "anchor").groupBy("first.id").agg(F.collect_list(F.struct("first.at", "anchor", "n")).alias("places"))
    members = stored(
        source.join(places, "id").select("id", "text", "places").mapInArrow(
            _read_around(length), "id long, at int, anchor long, n long, left int, around binary"
        ),
        "anchor-surroundings",
    )
    reach = _compared(members, length, group_limit)
    left = F.least(F.col("at"), F.lit(window - 1))
    firsts = reach.select("id", (F.col("at") - F.col("back")).alias("start"), (F.col("at") + F.col("ahead")).alias("stop"))
    # A later member of a class repeats all that surrounds it.
    later = (
        around.filter(F.col("size") >= length)
        .join(classes, ["anchor", "same"])
        .filter(place != F.col("first"))
        .select("id", (F.col("at") - left).alias("start"), (F.col("at") - left + F.col("size")).alias("stop"))
    )
    return firsts.unionByName(later)


def _texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The rows that have a key, as ``id`` and ``text``."""
    return documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text")).filter("id is not null")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove each row's spans from its text."""
    for batch in batches:
        sizes, kept, runs = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text, parts, end, count = text or b"", [], 0, 0
            for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                if start > end or not count:
                    parts.append(text[end:start])
                    count += 1
                end = max(end, stop)
            parts.append(text[end:])
            kept.append(b"".join(parts))
            sizes.append(len(text))
            runs.append(count)
        removed = [n - len(k) for n, k in zip(sizes, kept)]
        counts = {"n_bytes": sizes, "n_removed": removed, "n_spans": runs}
        yield pa.record_batch(
            {"id": batch.column(0), "kept": pa.array(kept, pa.binary())} | {n: pa.array(c, pa.int64()) for n, c in counts.items()}
        )


def remove_repeated_spans(documents: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Cut from every text what :func:`repeated_spans` finds.

    Returns ``key``, ``kept`` (the remaining bytes, which may end in half a
    character), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (runs of
    removed bytes).  Null and short texts lose nothing; a null ``text`` is
    empty.  ``key`` is a unique integer; a row without one is kept whole.
    """
    spans = repeated_spans(documents, key=key, text=text, length=length)
    spans = stored(spans.groupBy("id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")), "repeated-spans")
    cut = _texts(documents, key, text).join(spans, "id", "left")
    rest = documents.filter(F.col(key).isNull()).select(F.lit(None).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    cut = cut.unionByName(rest, allowMissingColumns=True)
    return cut.mapInArrow(_cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", key)
