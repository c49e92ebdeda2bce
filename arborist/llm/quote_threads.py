r"""Conversations rebuilt from messages that quote each other.

A quoted line starts with one ``>`` for every level of quotation.  Each quoted
line is a passage: it is normalised, hashed, and looked up among the lines that
messages wrote themselves.  The latest earlier message in the same place (a
mailing list, a channel) that wrote the line is its origin, and the message that
most lines of the shallowest quotation come from is the one replied to.
Following replies upwards gives each message its conversation and its depth.

Only column functions are used.  Origins are found with one ordered window over
written and quoted lines together, so a line that thousands of messages share
costs a pass over them, not a pair of each with each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborist.session import materialize

_MARKS = r"^[ \t]*(?:>[ \t]*)*"


def quote_level(line: Column) -> Column:
    """How many quotation marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def written_text(text: Column) -> Column:
    """The lines of a message that it does not quote, without blank lines at either end."""
    own = F.filter(F.split(text, "\n"), lambda line: quote_level(line) == 0)
    return F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", "")


def quoted_passages(messages: DataFrame) -> DataFrame:
    """Every line with a word in it: ``place``, ``sent``, ``id``, ``level`` and ``passage``, its normalised hash."""
    line = F.col("line")
    plain = F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))
    return (
        messages.select("place", "sent", "id", F.explode(F.split("text", "\n")).alias("line"))
        .select("place", "sent", "id", quote_level(line).alias("level"), plain.alias("plain"))
        .filter("plain != ''")
        .select("place", "sent", "id", "level", F.sha2("plain", 256).alias("passage"))
    )


def replies(messages: DataFrame) -> DataFrame:
    """The message that each message replies to: ``id`` and ``parent``; no row without a known quotation."""
    passages = quoted_passages(messages)
    written = F.when(F.col("level") == 0, F.struct("sent", "id"))
    # Lines of equal time see only what was written before that time.
    earlier = Window.partitionBy("place", "passage").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    origin = F.max(written).over(earlier)
    return (
        passages.withColumn("origin", origin)
        .filter("level > 0 and origin is not null")
        .groupBy("id", "level", "origin")
        .agg(F.count(F.lit(1)).alias("lines"))
        .groupBy("id")
        .agg(F.max(F.struct((-F.col("level")).alias("near"), "lines", "origin")).alias("best"))
        .select("id", F.col("best.origin.id").alias("parent"))
    )


def build_conversations(
    messages: DataFrame, *, key: str = "message_id", place: str = "place", sent: str = "sent", text: str = "text"
) -> DataFrame:
    """One row per message, with its conversation and without what it quotes.

    Returns ``key``, ``place``, ``sent``, ``conversation_id`` (the ``key`` of the
    message that began it), ``reply_to`` (null there), ``depth`` (replies above)
    and ``text``.  Sorting a conversation by ``depth`` and ``sent`` puts every
    reply after what it answers.  ``sent`` is an integer; only earlier messages
    can be replied to, so replies never form a circle.  Messages without a
    ``key`` are left out, those without ``sent`` are never linked, a null text
    is empty, and of rows that repeat a ``key`` the first by time and text counts.
    """
    rows = messages.select(
        F.col(key).alias("id"), F.col(place).alias("place"), F.col(sent).cast("long").alias("sent"), F.coalesce(F.col(text), F.lit("")).alias("text")
    ).filter("id is not null")
    rows = materialize(rows.groupBy("id").agg(F.min(F.struct("sent", "text", "place")).alias("m")).select("id", "m.*"))
    parents = materialize(replies(rows.filter("sent is not null")))
    # ``top`` is an ancestor ``depth`` replies up; each round doubles the distance.
    above = materialize(
        rows.select("id").join(parents, "id", "left").select("id", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("long").alias("depth"))
    )
    while True:
        further = above.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more")).filter("more > 0")
        if above.join(further, "top", "left_semi").isEmpty():
            break
        above = materialize(
            above.join(further, "top", "left").select("id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        )
    return (
        rows.join(above, "id")
        .join(parents, "id", "left")
        .select(
            F.col("id").alias(key),
            F.col("place").alias(place),
            F.col("sent").alias(sent),
            F.col("top").alias("conversation_id"),
            F.col("parent").alias("reply_to"),
            "depth",
            written_text(F.col("text")).alias(text),
        )
    )
