"""Near-duplicate texts by an exact, size-aware set similarity join.

A text is the set of its word shingles, and two texts link when their sets'
Jaccard similarity reaches a threshold.  The join treats sets by size:

* Light sets are small.  Two sets of known sizes link exactly when they share a
  subset of a known size, so every such subset is enumerated and becomes a key.
* Heavy sets would have too many subsets.  They are posted to inverted lists
  under their rarest shingles only: so many that two linked sets must meet in
  several lists.

The boundary is the size up to which enumerating costs less than scanning lists
of the length that the corpus has.  Rarity comes from a count of all shingles
of all documents in a table of fixed size.

What meets under a key is a candidate.  In a first stage every member of a list
is compared with one hub only.  That joins most groups of copies at a cost that
grows with their size, not with its square.  Members of a list that are still in
different groups are then compared with each other, so no link is lost.  Texts
with equal sets are one set throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborist.llm.components import connected_components
from arborist.llm.shingles import chunks, mix, shingle_sets
from arborist.llm.tables import Marks, count_rows, flat_bytes, stored, total_counts, without
from arborist.session import materialize

# Cells of the table in which shingles are counted, in rows of _ROW cells.
CELLS = 1 << 20
_ROW = 1 << 10

# Largest set that may be enumerated, whatever the lists cost.
_MOST_LIGHT = 24

# Rare shingles that two heavy sets must share before they are compared.  Each
# set is posted under as many more shingles, so no linked pair shares fewer.
SHARED = 4

# What counts as more shared shingles than any pair needs.
PROOF = 1 << 20

# Rounds in which the members of a list are compared with one hub.
HUB_ROUNDS = 2

# Numbers of 64 bits that sketch the lists of a set.
SKETCH = 8


def least_overlap(a: int, b: int, percent: int) -> int:
    """Shingles that two sets of these sizes share at least when they link."""
    return -(-percent * (a + b) // (100 + percent))


def partner_sizes(size: int, percent: int) -> range:
    """Sizes of the sets that a set of this size can link with."""
    return range(-(-percent * size // 100), 100 * size // percent + 1)


def subset_count(size: int, percent: int) -> int:
    """Subsets that a set of this size is enumerated into."""
    return sum(math.comb(size, least_overlap(size, other, percent)) for other in partner_sizes(size, percent) if least_overlap(size, other, percent) <= size)


def light_boundary(list_length: float, percent: int) -> int:
    """The largest size at which enumerating subsets costs no more than scanning lists."""
    light = 0
    for size in range(1, _MOST_LIGHT + 1):
        scanned = (size - least_prefix(size, percent) + SHARED) * (1 + list_length)
        if subset_count(size, percent) > scanned:
            break
        light = size
    return light


def least_prefix(size: int, percent: int) -> int:
    """Shingles that a set of this size shares with any set that it links with."""
    return -(-percent * size // 100)


def _texts(batch: pa.RecordBatch, column: int, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row numbers with their shingle sets."""
    data, offsets = flat_bytes(batch.column(column))
    for start, stop in chunks(offsets):
        own = offsets[start:stop + 1] - offsets[start]
        sets, bounds = shingle_sets(data[offsets[start]:offsets[stop]], own, words)
        for i in range(stop - start):
            yield start + i, sets[bounds[i]:bounds[i + 1]]


def _count(words: int):
    """A task that counts the shingles of its texts by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CELLS, np.int64)
        for batch in batches:
            for _, own in _texts(batch, 0, words):
                np.add.at(cells, (own % np.uint64(CELLS)).astype(np.int64), 1)
        yield count_rows(cells, _ROW)

    return run


def shingle_counts(documents: DataFrame, text: str, words: int) -> np.ndarray:
    """How many shingles of all documents fall into each of ``CELLS`` cells."""
    counts = documents.select(F.col(text).cast("binary")).mapInArrow(_count(words), "part int, cells array<long>")
    return total_counts(counts, CELLS, _ROW)


def _post(words: int, percent: int, light: int, rarity):
    """A task that gives each text the size and hash of its set and the keys it is posted under."""
    posted_from = least_prefix(light + 1, percent)

    def keys_of(own: np.ndarray, size: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
        keys, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        if size >= posted_from:
            order = np.lexsort((own, rarity.value[(own % np.uint64(CELLS)).astype(np.int64)]))
            keys.append(own[order[:size - least_prefix(size, percent) + SHARED]])
            places.append(np.arange(len(keys[-1])))
        if size <= light:
            for other in partner_sizes(size, percent):
                share = least_overlap(size, other, percent)
                if other <= light and share <= size:
                    chosen = np.array(list(combinations(range(size), share)), np.int64)
                    pair = np.uint64(min(size, other) << 32 | max(size, other))
                    keys.append(mix(mix(own)[chosen].sum(1, dtype=np.uint64) ^ pair))
                    places.append(np.full(len(chosen), -1))
        return keys, places

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, same, keys, places = [], [], [], []
            for _, own in _texts(batch, 1, words):
                size = len(own)
                sizes.append(size)
                low, high = own.sum(dtype=np.uint64), mix(own ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)
                same.append(int(low).to_bytes(8) + int(high).to_bytes(8))
                k, p = keys_of(own, size) if size else ([], [])
                keys.append(np.concatenate(k).view(np.int64) if k else np.zeros(0, np.int64))
                places.append(np.concatenate(p).astype(np.int32) if p else np.zeros(0, np.int32))
            yield pa.record_batch(
                {
                    "id": batch.column(0),
                    "size": pa.array(sizes, pa.int64()),
                    "same": pa.array(same, pa.binary()),
                    "keys": pa.array(keys, pa.list_(pa.int64())),
                    "places": pa.array(places, pa.list_(pa.int32())),
                }
            )

    return run


def _sets(words: int, marks: Marks):
    """A task that turns texts with a marked id into their sorted shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(marks.of(batch.column(0).to_numpy())))
            sets = [own.view(np.int64) for _, own in _texts(batch, 1, words)]
            yield pa.record_batch({"id": batch.column(0), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    return run


def _sets_of(ids: DataFrame, source: DataFrame, words: int) -> DataFrame:
    """The shingle sets of these ids; only sets are moved, not texts."""
    marks = Marks(F.col("id"), ids)
    sets = source.filter("id is not null").mapInArrow(_sets(words, marks), "id long, shingles array<long>")
    return stored(sets.join(ids, "id", "left_semi"), "shingle-sets")


def _may_link(percent: int, a: str = "a", b: str = "b") -> Column:
    """Whether the sizes of two posted sets, and their places in the shared list, allow a link."""
    left, right = F.col(f"{a}.size"), F.col(f"{b}.size")
    shared = F.least(f"{a}.place", f"{b}.place") + 1 + F.least(left - F.col(f"{a}.place"), right - F.col(f"{b}.place")) - 1
    enough = shared * (100 + percent) >= F.lit(percent) * (left + right)
    return (F.least(left, right) * 100 >= F.greatest(left, right) * percent) & (enough | (F.col(f"{a}.place") < 0))


def _least_shared(percent: int, a: Column, b: Column) -> Column:
    """Rare shingles under which two linked sets of these sizes are both posted, at least.

    The set whose posted shingles end first in the order of rarity shares all of
    them but those that it may lack.
    """
    overlap = F.ceil(F.lit(percent) * (a + b) / (100 + percent))
    behind = [F.ceil(F.lit(percent) * size / 100) - SHARED for size in (a, b)]
    return overlap - F.greatest(*behind, F.lit(0))


def _sketch() -> list[Column]:
    """Aggregates ``bits0``, ``bits1``, ... with one bit for each list of a set; two lists may share one."""
    bit = F.expr("shiftleft(1L, cast(pmod(shiftright(list, 8), 64) as int))")
    return [F.bit_or(F.when(F.pmod("list", F.lit(SKETCH)) == k, bit).otherwise(0)).alias(f"bits{k}") for k in range(SKETCH)]


def _ones(*numbers: Column) -> Column:
    return sum((F.bit_count(n) for n in numbers[1:]), F.bit_count(numbers[0]))


def _most_common(a: str, b: str) -> Column:
    """Lists that two sets have in common, at most, by their sketches.

    Common lists lie behind common bits.  Lists of one set that share a bit hide
    each other there, so as many are added as either set has more lists than bits.
    """
    common = _ones(*[F.col(f"{a}.bits{k}").bitwiseAND(F.col(f"{b}.bits{k}")) for k in range(SKETCH)])
    return common + F.least(f"{a}.hidden", f"{b}.hidden")


def _met_by_all(open_lists: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of different groups that share as many lists as two linked sets of their sizes.

    The lists of a set are put in one order for all sets, short lists first.  Two
    sets that share enough lists meet in one that has enough others behind it in
    both sets, so a set is left out of the lists that come last.  These are the
    long ones, which a whole group of variants has in common.

    How many lists two sets share is bounded by sketches of a fixed size, so what is
    moved grows with the entries of the lists.  A few pairs that share less may come back.
    """
    size = F.col("size")
    ends = open_lists.groupBy("list").agg(
        F.min("size").alias("short"), F.max("size").alias("long"), F.count(F.lit(1)).alias("length"),
        F.min("component").alias("low"), F.max("component").alias("high"),
    )
    # Of all sizes between the ends, an end asks for the fewest shared shingles.
    least = F.least(_least_shared(percent, size, F.col("short")), _least_shared(percent, size, F.col("long")))
    able = open_lists.join(ends.filter("low < high").drop("low", "high"), "list").withColumn("least", least).filter("lists >= least")
    entry = F.struct("length", "list", "place", "least")
    bits = [f"bits{k}" for k in range(SKETCH)]
    own = able.groupBy("id", "size", "component").agg(F.sort_array(F.collect_list(entry)).alias("own"), *_sketch())
    own = own.withColumn("count", F.size("own")).withColumn("hidden", F.col("count") - _ones(*map(F.col, bits)))
    rest = (
        own.select("id", "size", "component", "count", "hidden", *bits, F.posexplode("own").alias("before", "x"))
        .withColumn("behind", F.when(F.col("x.place") < 0, PROOF).otherwise(F.col("count") - F.col("before")))
        .filter(F.col("behind") >= F.col("x.least"))
        .select(F.col("x.list").alias("list"), "id", "size", F.col("x.place").alias("place"), "component", "behind", "hidden", *bits)
    )
    rest = stored(rest, "open-lists")
    member = F.struct("id", "size", "place", "behind", "hidden", *bits)
    other = rest.select("list", member.alias("b"), F.col("component").alias("other"))
    least = _least_shared(percent, F.col("a.size"), F.col("b.size"))
    enough = (F.col("a.place") < 0) | (_most_common("a", "b") >= least)
    met = rest.select("list", member.alias("a"), "component").join(other, "list")
    return met.filter((F.col("component") < F.col("other")) & (F.least("a.behind", "b.behind") >= least) & enough).select("a", "b")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose similarity reaches the threshold, by their whole sets."""
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    shared = F.size(F.array_intersect("left", "right"))
    return both.filter(shared * (100 + percent) >= F.lit(percent) * (F.size("left") + F.size("right"))).select("a", "b")


def link_texts(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text", words: int = 4, percent: int = 85
) -> DataFrame:
    """Group all texts that a chain of near-duplicate links connects.

    Two texts link when ``percent`` of the shingles that either has are shared.
    Returns the input rows with ``n_shingles`` (size of the text's set) and
    ``component_id`` (the smallest ``key`` reachable by links, its own
    included); input columns of these names are replaced.  Texts that are null
    or hold no word link with nothing, and neither do rows without a ``key``.
    ``key`` is an integer; rows that repeat one stand for a single document.
    """
    source = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    counts = shingle_counts(source, "text", words)
    total = max(1, counts.sum())
    # Mean length of the list that a shingle lies in, less what shared cells add by chance.
    list_length = max(0.0, float((counts.astype(float) ** 2).sum() / total - total / CELLS))
    light = light_boundary(list_length, percent)
    rarity = documents.sparkSession.sparkContext.broadcast(np.minimum(counts, 2**32 - 1).astype(np.uint32))
    posted = stored(
        source.mapInArrow(_post(words, percent, light, rarity), "id long, size long, same binary, keys array<long>, places array<int>"),
        "posted-texts",
    )
    first = posted.filter("size > 0 and id is not null").groupBy("same", "size").agg(F.min("id").alias("first"))
    entries = (
        posted.join(first.select(F.col("first").alias("id")), "id", "left_semi")
        .select("id", F.col("size").cast("int").alias("size"), F.explode(F.arrays_zip("keys", "places")).alias("x"))
        .select(F.col("x.keys").alias("list"), "id", "size", F.col("x.places").alias("place"))
    )
    # Most lists have one member.  A window finds the others while every entry is moved once.
    members = Window.partitionBy("list")
    ends = {"low": F.min("id").over(members), "high": F.max("id").over(members)}
    lists = stored(entries.withColumns(ends).filter("low < high").drop("low", "high"), "shared-lists")
    links = _link_lists(lists, source, words, percent)
    groups = connected_components(links)
    summary = (
        posted.select("id", "size", "same")
        .join(first, ["same", "size"], "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("id", F.col("size").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id"))
        .dropDuplicates(["id"])
    )
    rest = without(documents, "n_shingles", "component_id").withColumn("_id", F.col(key).cast("long"))
    return rest.join(summary.withColumnRenamed("id", "_id"), "_id", "left").drop("_id")


def _link_lists(lists: DataFrame, source: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between sets that meet in a list: enough of them to connect all that link."""
    # In how many lists of rare shingles a set meets others; a shared subset is proof by itself.
    rare = lists.filter("place >= 0").groupBy("id").agg(F.count(F.lit(1)).alias("rare"))
    lists = lists.join(rare, "id", "left").withColumn("lists", F.when(F.col("place") < 0, PROOF).otherwise(F.col("rare"))).drop("rare")
    lists = stored(lists, "counted-lists")
    member = F.struct("id", "size", "place", "lists")
    groups = lists.select(F.col("id").alias("node"), F.col("id").alias("component")).limit(0)
    tried = links = groups.toDF("a", "b")
    sets = None
    open_lists = lists.withColumn("component", F.col("id"))
    for turn in range(HUB_ROUNDS + 1):
        if turn < HUB_ROUNDS:
            # The set with the fewest shingles of its own comes first: in a group of variants, that is their origin.
            order = F.struct(F.lit(0) if turn else -F.col("lists"), F.xxhash64("id", F.lit(turn)))
            several = open_lists.groupBy("list").agg(
                F.min(F.struct(order.alias("order"), member.alias("m"), "component")).alias("hub"),
                F.min("component").alias("low"),
                F.max("component").alias("high"),
            ).filter("low < high")
            met = open_lists.join(several.select("list", "hub"), "list").filter(F.col("component") != F.col("hub.component"))
            met, least = met.select(F.col("hub.m").alias("a"), member.alias("b")), SHARED
        else:
            met, least = _met_by_all(open_lists, percent), 1
        proof = F.when(F.col("a.place") < 0, PROOF).otherwise(1)
        pairs = (
            met.filter(_may_link(percent))
            .select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"), proof.alias("proof"))
            .groupBy("a", "b")
            .agg(F.sum("proof").alias("proof"))
            .filter(F.col("proof") >= least)
            .select("a", "b")
        )
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"), "text-pairs")
        if pairs.isEmpty():
            if turn < HUB_ROUNDS:
                continue
            break
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
        if sets is None:
            sets = _sets_of(ids, source, words)
        elif not (more := materialize(ids.join(sets.select("id"), "id", "left_anti"))).isEmpty():
            sets = sets.unionByName(_sets_of(more, source, words))
        links = stored(links.unionByName(_confirm(pairs, sets, percent)), "text-links")
        if turn < HUB_ROUNDS:
            tried = tried.unionByName(pairs)
            groups = connected_components(links)
            open_lists = lists.join(groups.withColumnRenamed("node", "id"), "id", "left")
            open_lists = stored(open_lists.withColumn("component", F.coalesce("component", "id")), "grouped-lists")
    return links
