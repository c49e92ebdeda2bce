"""Finding benchmark passages in documents with a prefix-filtered set join.

Each benchmark item is cut into windows of ``width`` consecutive words (an item
of fewer words is one window).  A window is a set of word shingles, and a
document holds the window only if it holds every one of them, so it is enough
to join on one: the shingle that is rarest in the documents.  The join gives a
place where the window would have to start; places outside the document are
dropped, and the words there are compared with the window's own.

Everything is built from Spark's column functions.  Documents are read once to
count how often the benchmark's shingles occur and once to join; only counts
and real occurrences are shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborist.llm.words import row_key, words
from arborist.session import materialize

# Words per shingle; windows of fewer words are one shingle.
SHINGLE = 3


def _shingles(tokens: Column, size: int) -> Column:
    """A hash of the ``size`` words that start at each word; shorter at the end."""
    return F.transform(tokens, lambda _, i: F.xxhash64(*[F.get(tokens, i + k) for k in range(size)]))


def item_windows(items: DataFrame, *, item_id: str = "item_id", text: str = "text", width: int = 13) -> DataFrame:
    """The distinct windows of all items: ``window`` (its words) and ``items`` (sorted ids as text).

    Items without words have no window; windows of items without an id have an
    empty ``items``.
    """
    return (
        items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("w"))
        .filter(F.size("w") > 0)
        .select("item", "w", F.least(F.size("w"), F.lit(width)).alias("n"))
        .select("item", "w", "n", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("n") + 1)).alias("at"))
        .groupBy(F.slice("w", F.col("at"), F.col("n")).alias("window"))
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )


def _document_shingles(documents: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """A row for every word of every document: the shingle of ``size`` words that starts there.

    The outer form of explode gives a document without words one row of nulls,
    which no join keeps.  The inner form would make Spark add a filter that
    splits the text anew for every word.
    """
    tokens = documents.select(row_key(F.col(key), F.col(text)).alias("row"), words(F.col(text)).alias("tokens"))
    hashed = tokens.withColumn("shingles", _shingles(F.col("tokens"), size))
    return hashed.select("row", "tokens", F.posexplode_outer("shingles").alias("at", "shingle"))


def window_occurrences(
    documents: DataFrame,
    windows: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    windows_per_pass: int = 200_000,
) -> DataFrame:
    """Every place where a window stands in a document: ``row``, ``start``, ``stop``, ``items``.

    ``row`` is the :func:`~arborist.llm.words.row_key` of the document.  At most
    ``windows_per_pass`` windows are sent to the executors at a time; more
    windows take more passes over the documents.
    """
    windows = materialize(windows.withColumn("size", F.least(F.size("window"), F.lit(SHINGLE))))
    sizes = {r["size"]: r["n"] for r in windows.groupBy("size").agg(F.count(F.lit(1)).alias("n")).collect()}
    found: list[DataFrame] = []
    for size, count in sorted(sizes.items()):
        parts = math.ceil(count / windows_per_pass)
        own = windows.filter(F.col("size") == size).select(
            "window",
            "items",
            F.posexplode(F.slice(_shingles(F.col("window"), size), 1, F.size("window") - size + 1)).alias("offset", "shingle"),
        )
        shingles = own.select("shingle").distinct()
        texts = _document_shingles(documents, key, text, size)
        counts = reduce(
            DataFrame.unionByName,
            [
                texts.join(F.broadcast(shingles.filter(F.pmod("shingle", F.lit(parts)) == part)), "shingle")
                .groupBy("shingle")
                .agg(F.count(F.lit(1)).alias("places"))
                for part in range(parts)
            ],
        )
        # A window with a shingle that no document holds cannot occur.
        rarest = (
            own.join(counts, "shingle", "left")
            .groupBy("window")
            .agg(
                F.first("items").alias("items"),
                F.min(F.struct(F.coalesce("places", F.lit(0)).alias("places"), "shingle", "offset")).alias("rarest"),
            )
            .filter("rarest.places > 0")
            .select("window", "items", "rarest.shingle", "rarest.offset")
        )
        rarest = materialize(rarest)
        for part in range(parts):
            prefix = rarest.filter(F.pmod(F.xxhash64("window"), F.lit(parts)) == part)
            start = F.col("at") - F.col("offset")
            length = F.size("window")
            fits = (start >= 0) & (start + length <= F.size("tokens"))
            same = F.slice("tokens", F.greatest(start, F.lit(0)) + 1, length) == F.col("window")
            found.append(
                texts.join(
                    F.broadcast(prefix.withColumnRenamed("shingle", "rare")), (F.col("shingle") == F.col("rare")) & fits & same
                ).select("row", start.alias("start"), (start + length).alias("stop"), "items")
            )
    if not found:
        return _document_shingles(documents, key, text, 1).limit(0).select(
            "row", F.col("at").alias("start"), F.col("at").alias("stop"), F.array(F.lit("")).alias("items")
        )
    return materialize(reduce(DataFrame.unionByName, found))


def contamination(
    documents: DataFrame,
    items: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 13,
    one_word_in: int = 20,
) -> DataFrame:
    """How much of each document stands in benchmark windows, and of which items.

    One row per input row: ``key``, ``row`` (id and content hash), ``n_words``,
    ``n_hit`` (words inside an occurrence of a window), ``items`` (ids as text,
    sorted) and ``contaminated`` (a word is hit, and at least one word in
    ``one_word_in`` is).  A document without words has none hit.  Repeated rows get
    equal results; a null id is an id like any other.  Items without an id
    count towards ``n_hit`` but are not listed.
    """
    occurrences = window_occurrences(
        documents, item_windows(items, item_id=item_id, text=item_text, width=width), key=key, text=text
    ).distinct()
    before = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("stop").over(before), F.lit(0))
    hit = (
        occurrences.withColumn("new", F.greatest(F.lit(0), F.col("stop") - F.greatest("start", reached)))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    )
    sizes = documents.select(
        F.col(key), row_key(F.col(key), F.col(text)).alias("row"), F.size(words(F.col(text))).cast("long").alias("n_words")
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(hit, "row", "left").select(
        F.col(key),
        "row",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit * one_word_in >= F.col("n_words"))).alias("contaminated"),
    )


def remove_contaminated(documents: DataFrame, items: DataFrame, *, key: str = "doc_id", text: str = "text", **rules) -> DataFrame:
    """The documents that :func:`contamination` does not flag, with their own columns only."""
    flagged = contamination(documents, items, key=key, text=text, **rules).filter("contaminated")
    marked = documents.withColumn("_row", row_key(F.col(key), F.col(text)))
    return marked.join(flagged.select(F.col("row").alias("_row")), "_row", "left_anti").drop("_row")
