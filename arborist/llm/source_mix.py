"""Mixing the sources of a text collection to target weights.

Sources share the words of the mix by weight, but no source is repeated more
than a few times: what is above that goes to the others.  Within its source,
every document lies at a random place of one long line of words, and the line is
cut into blocks of equal size.  A source whose target exceeds its size starts
again from its first block.

The order of the mix is a van der Corput sequence.  Its points fall between 0 and
1 so evenly that any stretch of them holds each part of the range by its length.
Every source owns a part as long as its number of blocks, so any stretch of the
mix holds the sources by their targets.  The blocks that a source gives are ranked
by their place in the mix, and joined to the documents that lie in them.

Running totals are taken per partition of a sorted table and then shifted, so a
source of any size is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborist.operators.numbering import number_rows
from arborist.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Blocks that one row of a source is unfolded into at a time.
RUN = 1 << 16


def running_total(rows: DataFrame, order: list[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all rows before this one in the order given, and a row id ``row``."""
    ordered = materialize(rows.orderBy(*order), ordered=True).withColumn("row", F.monotonically_increasing_id())
    parted = ordered.withColumn("_part", F.shiftright("row", 33))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parted.groupBy("_part").agg(F.sum(value).alias("_sum")).select("_part", F.sum("_sum").over(earlier).alias("_shift"))
    before = F.sum(value).over(Window.partitionBy("_part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition, whatever the size of the table.
    shifted = parted.withColumn("_before", before).join(F.broadcast(shifts), "_part")
    total = F.coalesce("_before", F.lit(0)) + F.coalesce("_shift", F.lit(0))
    return shifted.withColumn(name, total).drop("_part", "_before", "_shift")


def source_targets(sources: DataFrame, weights: Sequence[float], most: int) -> DataFrame:
    """Add ``target``, the words that each source gives, to ``number`` (from 1) and ``source_size``.

    Sources weigh ``weights`` in turn and share the sum of all sizes.  A target
    ends at ``most`` times the source's size, and the others share the rest by
    weight again, until none is above.
    """
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int")
    weighed = materialize(sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn)))
    limit = F.col("source_size") * F.lit(float(most))
    level, full_before = 0.0, -1  # words per unit of weight; it only rises, as sources reach their limit
    while True:
        full = limit < F.col("weight") * F.lit(level)
        words, given, open_weight, count = weighed.agg(
            F.sum("source_size"),
            F.sum(F.when(full, limit).otherwise(0.0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.count_if(full),
        ).first()
        if count == full_before or not open_weight:
            break
        level, full_before = (words - given) / open_weight, count
    return weighed.withColumn("target", F.least(limit, F.col("weight") * F.lit(level))).drop("weight")


def block_schedule(sources: DataFrame, block: int) -> DataFrame:
    """Which block of which source comes when, and how many of its words are taken.

    ``sources`` has ``number``, ``source_size`` and ``target``.  Returns ``number``,
    ``block`` (its place in the source, from 0), ``slot`` (ascending in the order of
    the mix) and ``taken``.  A source's last slot is cut short to meet its target.
    """
    size, wanted = F.col("source_size"), F.col("wanted")
    turns = F.floor(wanted / size)
    needs = sources.filter("source_size > 0").withColumns({"wanted": F.round("target").cast("long"), "blocks": F.ceil(size / block)})
    needs = needs.withColumn("slots", turns * F.col("blocks") + F.ceil((wanted - turns * size) / block))
    owned = materialize(running_total(needs, ["number"], "slots", "first").drop("row"))
    slots = owned.agg(F.sum("slots")).first()[0] or 0
    digits = max(1, int(slots).bit_length())
    runs = owned.filter("slots > 0").withColumn("run", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(RUN))))
    points = runs.repartition("number", "run").withColumn(
        "point", F.explode(F.sequence(F.col("first") + F.col("run"), F.col("first") + F.least(F.col("run") + RUN, "slots") - 1))
    )
    # The n-th van der Corput point has the binary digits of n in reverse order.
    turned = F.conv(F.reverse(F.lpad(F.bin("point"), digits, "0")), 2, 10).cast("long")
    ranked = number_rows(points.withColumn("slot", turned), ["number", "slot"], "place")
    rank = F.col("place") - 1 - F.col("first")
    at = ranked.withColumn("block", F.pmod(rank, F.col("blocks"))).withColumn("turn", F.floor(rank / F.col("blocks")))
    rest = wanted - F.col("turn") * size - F.col("block") * block
    return at.select("number", "block", "slot", F.least(F.lit(block), size - F.col("block") * block, rest).alias("taken"))


def mix_sources(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most: int = 3,
    block: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Which words of which documents stand where in a mix of all sources.

    One row per piece of a document: ``row`` (a number of the input row),
    ``key``, ``size`` (words of the text), ``source_size``, ``target`` (words that
    the source gives), ``slot`` and the words ``begin`` to ``end`` (exclusive) that
    are taken.  Pieces ordered by ``slot``, ``row`` are the mix.  A document that
    gives nothing has one row with null ``slot``, ``begin`` and ``end``.

    Sources weigh ``weights`` in turn, in the order of their code points with null
    last; null is a source like any other.  A null or empty text has size 0.
    Repeated rows are separate documents.  The same input and ``seed`` give the
    same mix; an empty table gives an empty one.
    """
    sized = documents.select(
        F.col(key).alias("id"),
        F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(key), F.col(text)).alias("chance"),
    )
    sized = materialize(sized)
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(number_rows(totals, [F.col("source").asc_nulls_last()], "number"), weights, most)
    sources = materialize(running_total(sources, ["number"], "source_size", "source_begin").drop("row"))
    order = [F.col("source").asc_nulls_last(), "chance", "id", "size"]
    lying = running_total(sized, order, "size", "begin").join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    lying = lying.withColumn("begin", F.col("begin") - F.col("source_begin"))
    inside = F.sequence(F.floor(F.col("begin") / block), F.floor((F.col("begin") + F.col("size") - 1) / block))
    pieces = lying.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, inside)))
    begin = F.greatest(F.col("block") * block - F.col("begin"), F.lit(0))
    end = F.least(F.col("block") * block + F.col("taken") - F.col("begin"), "size")
    taken = pieces.join(block_schedule(sources, block), ["number", "block"], "left").withColumns({"from": begin, "to": end})
    some = F.col("slot").isNotNull() & (F.col("to") > F.col("from"))
    given = taken.filter(some).select("row", "id", "size", "source_size", "target", "slot", F.col("from").alias("begin"), F.col("to").alias("end"))
    idle = lying.join(given.select("row"), "row", "left_anti").select("row", "id", "size", "source_size", "target")
    return given.unionByName(idle, allowMissingColumns=True).withColumnRenamed("id", key)
