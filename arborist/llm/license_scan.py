"""Finding licence notices with a positional index of their rarest words.

Every known notice posts its words that are rarest in the documents at hand
(highest inverse document frequency), with their position in the notice.  Each
document looks its words up there.  A match says where the notice would begin;
matches that agree on that place are intersected, and the notice's key phrase
must stand word for word where it belongs.  A notice may thus have lost or
changed other words and is still found.  Where the key phrase of one notice is
part of a longer one's, only the longer one counts: "CC BY-NC-ND" is not "CC BY-NC".

Only column functions are used.  The notices are a fixed list, so the index is
small; what is shuffled are word counts and matches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arborist.llm.words import row_key, words


@dataclass(frozen=True)
class Notice:
    """A notice in plain lower-case words and the part of it that must stand unchanged."""

    label: str
    text: str
    key_phrase: str
    is_base: bool = False

    def key_offset(self) -> int:
        tokens, key = self.text.split(), self.key_phrase.split()
        return next(i for i in range(len(tokens)) if tokens[i:i + len(key)] == key)


# Short phrases that every scan reports, wherever they stand.
BASE_PHRASES = (
    Notice("cc-by", "cc by", "cc by", True),
    Notice("gpl", "general public license", "general public license", True),
    Notice("reserved", "all rights reserved", "all rights reserved", True),
)


def _phrases(label: str, *phrases: str) -> tuple[Notice, ...]:
    """Wordings that must stand unchanged as a whole."""
    return tuple(Notice(label, p, p) for p in phrases)


def _gnu(label: str, name: str, version: str) -> tuple[Notice, ...]:
    """The notice that the Free Software Foundation publishes for a licence, and shorter ones in use."""
    published = f"gnu {name} as published by the free software foundation"
    key = f"{published} either version {version} of the license"
    return (
        Notice(label, f"redistribute it and or modify it under the terms of the {key} or at your option any later version", key),
        *_phrases(label, f"{published} version {version}", f"gnu {name} version {version}", f"gnu {name} v{version}"),
    )


def _creative_commons(label: str, *names: str) -> tuple[Notice, ...]:
    """The full names of a Creative Commons licence and its address, each with what may follow them."""
    address = f"creativecommons org licenses {label.removeprefix('cc ')}"
    versions = ("4 0", "3 0", "2 5", "2 0")
    named = [f"creative commons {n} {end}" for n in names for end in (*versions, "license", "international")]
    return _phrases(label.replace(" ", "-"), *named, *[f"{address} {v}" for v in versions])


# Identifiers of the SPDX licence list, in words, and the labels given for them.
SPDX_IDENTIFIERS = {
    "agpl 3 0": "agpl-3.0",
    "apache 1 1": "apache-1.1",
    "apache 2 0": "apache-2.0",
    "bsd 2 clause": "bsd",
    "bsd 3 clause": "bsd",
    "bsl 1 0": "bsl-1.0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by nc 4 0": "cc-by-nc",
    "cc by nc nd 4 0": "cc-by-nc-nd",
    "cc by nc sa 4 0": "cc-by-nc-sa",
    "cc by nd 4 0": "cc-by-nd",
    "cc by sa 3 0": "cc-by-sa",
    "cc by sa 4 0": "cc-by-sa",
    "cc0 1 0": "cc0-1.0",
    "epl 1 0": "epl-1.0",
    "epl 2 0": "epl-2.0",
    "gpl 2 0": "gpl-2.0",
    "gpl 3 0": "gpl-3.0",
    "isc": "isc",
    "lgpl 2 0": "lgpl-2.0",
    "lgpl 2 1": "lgpl-2.1",
    "lgpl 3 0": "lgpl-3.0",
    "mit": "mit",
    "mit 0": "mit-0",
    "mpl 1 1": "mpl-1.1",
    "mpl 2 0": "mpl-2.0",
    "unlicense": "unlicense",
}

# Notices that the publishers of common licences give, and other wordings in wide use.
NOTICES = (
    *(Notice(label, f"spdx license identifier {name}", f"identifier {name}") for name, label in SPDX_IDENTIFIERS.items()),
    *_phrases("apache", "apache license", "apache software license"),
    *_phrases("apache-1.1", "apache license version 1 1", "apache software license version 1 1", "apache license 1 1"),
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("apache-2.0", "apache license version 2 0 january 2004 terms and conditions for use reproduction and distribution", "license version 2 0 january 2004"),
    *_phrases("apache-2.0", "apache license version 2 0", "apache license 2 0", "apache license v2 0", "mit or apache 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    *_phrases("bsd", "bsd license", "bsd 2 clause", "bsd 3 clause"),
    *_phrases("bsl-1.0", "boost software license version 1 0"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc-by-nc-nd", "licensed under cc by nc nd 4 0", "cc by nc nd"),
    Notice("cc-by-nc-sa", "licensed under cc by nc sa 4 0", "cc by nc sa"),
    Notice("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    *_creative_commons("cc by", "attribution"),
    *_creative_commons("cc by nc", "attribution noncommercial", "attribution non commercial"),
    *_creative_commons("cc by nc nd", "attribution noncommercial noderivatives", "attribution noncommercial noderivs"),
    *_creative_commons("cc by nc sa", "attribution noncommercial sharealike", "attribution noncommercial share alike"),
    *_creative_commons("cc by nd", "attribution noderivatives", "attribution noderivs"),
    *_creative_commons("cc by sa", "attribution sharealike", "attribution share alike"),
    *_phrases("cc0-1.0", "has waived all copyright and related or neighboring rights to", "cc0 1 0", "creativecommons org publicdomain zero 1 0"),
    *_phrases("epl-1.0", "eclipse public license v1 0", "eclipse public license version 1 0", "eclipse public license 1 0"),
    *_phrases("epl-2.0", "eclipse public license v 2 0", "eclipse public license v2 0", "eclipse public license version 2 0", "eclipse public license 2 0"),
    *_phrases("gfdl", "gnu free documentation license"),
    *_gnu("agpl-3.0", "affero general public license", "3"),
    *_gnu("gpl-2.0", "general public license", "2"),
    *_phrases("gpl-2.0", "the general public license version 2", "under general public license version 2"),
    *_gnu("gpl-3.0", "general public license", "3"),
    *_phrases("gpl-3.0", "the general public license version 3", "under general public license version 3"),
    *_gnu("lgpl-2.0", "library general public license", "2"),
    *_gnu("lgpl-2.1", "lesser general public license", "2 1"),
    *_gnu("lgpl-3.0", "lesser general public license", "3"),
    Notice(
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies",
        "fee is hereby granted provided that the above copyright notice and this permission notice appear",
    ),
    *_phrases("isc", "the isc license", "under isc license"),
    Notice("mit", "released under the mit license", "mit license"),
    *_phrases("mit", "the mit license", "apache 2 0 or mit"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "granted free of charge"),
    *_phrases("mpl", "mozilla public license"),
    *_phrases("mpl-1.1", "mozilla public license version 1 1", "mozilla public license v 1 1", "mozilla public license 1 1"),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    *_phrases("mpl-2.0", "mozilla public license version 2 0", "mozilla public license 2 0"),
    *_phrases("unlicense", "this is free and unencumbered software released into the public domain"),
)


def rare_word_index(documents: DataFrame, notices: tuple[Notice, ...], *, text: str = "text", words_per_notice: int = 4) -> DataFrame:
    """The rarest words of each notice: ``word``, its ``offset`` and ``weight``, and what the notice asks for.

    ``weight`` is the word's share of the summed inverse document frequency of
    the notice's posted words.  Frequencies are counted over all documents;
    words that no document holds are not posted.
    """
    spark = documents.sparkSession
    known = spark.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("notice"),
                        F.lit(n.label).alias("label"),
                        F.lit(n.is_base).alias("is_base"),
                        F.lit(n.text).alias("text"),
                        F.lit(n.key_phrase).alias("key_phrase"),
                        F.lit(n.key_offset()).alias("key_offset"),
                    )
                    for i, n in enumerate(notices)
                ]
            )
        )
    )
    posted = known.select(
        "notice", "label", "is_base", F.split("key_phrase", " ").alias("key"), "key_offset",
        F.posexplode(F.split("text", " ")).alias("offset", "word"),
    )
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for n in notices for w in n.text.split()})])
    used = (
        documents.select(F.explode_outer(F.array_intersect(words(F.col(text)), vocabulary)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    total = documents.count()
    idf = F.log((F.lit(total) + 2) / (F.col("documents") + 1))
    by_rarity = Window.partitionBy("notice").orderBy(F.desc("idf"), "offset")
    return (
        posted.join(used, "word")
        .withColumn("idf", idf)
        .withColumn("rank", F.row_number().over(by_rarity))
        .filter(F.col("rank") <= words_per_notice)
        .withColumn("weight", F.col("idf") / F.sum("idf").over(Window.partitionBy("notice")))
        .drop("idf", "rank", "documents")
    )


def scan_licenses(
    documents: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    notices: tuple[Notice, ...] = NOTICES,
    base_phrases: tuple[Notice, ...] = BASE_PHRASES,
    least_match: float = 0.5,
) -> DataFrame:
    """Which licences each document names, and where.

    One row per input row: ``key``, ``n_words``, ``n_base`` (places where a base
    phrase stands), ``first_word`` and ``last_word`` (their smallest and largest
    start, from 0, or null), ``base_labels`` and ``labels`` (base phrases and
    notices, sorted arrays) and ``score``, the largest matched share of a
    notice's rare words: 1 for an unchanged notice or phrase, 0 for none.  A
    notice counts from ``least_match`` on, unless its key phrase is part of the
    key phrase of another one that counts.  Null and empty texts have no words;
    repeated rows get equal results.
    """
    index = rare_word_index(documents, (*base_phrases, *notices), text=text)
    tokens = documents.select(row_key(F.col(key), F.col(text)).alias("row"), words(F.col(text)).alias("tokens"))
    start = F.col("at") - F.col("offset")
    key_at = start + F.col("key_offset")
    matches = (
        tokens.select("row", "tokens", F.posexplode_outer("tokens").alias("at", "token"))
        .join(
            F.broadcast(index),
            (F.col("token") == F.col("word"))
            & (key_at >= 0)
            & (F.slice("tokens", F.greatest(key_at, F.lit(0)) + 1, F.size("key")) == F.col("key")),
        )
        .select(
            "row", "notice", "label", "is_base", start.alias("start"),
            key_at.alias("key_at"), (key_at + F.size("key")).alias("key_end"), "offset", "weight",
        )
        .distinct()
    )
    places = Window.partitionBy("row").orderBy("key_at")
    notice_end = F.when(~F.col("is_base"), F.col("key_end"))
    longer = (F.max(notice_end).over(places.rangeBetween(0, 0)) > F.col("key_end")) | (
        F.max(notice_end).over(places.rangeBetween(Window.unboundedPreceding, -1)) >= F.col("key_end")
    )
    found = (
        matches.groupBy("row", "notice", "label", "is_base", "start", "key_at", "key_end")
        .agg(F.sum("weight").alias("share"))
        .filter((F.col("share") >= least_match) | F.col("is_base"))
        .withColumn("is_part", F.coalesce(longer, F.lit(False)))
        .filter(F.col("is_base") | ~F.col("is_part"))
        .groupBy("row")
        .agg(
            F.count(F.when(F.col("is_base"), 1)).alias("n_base"),
            F.min(F.when(F.col("is_base"), F.col("start"))).alias("first_word"),
            F.max(F.when(F.col("is_base"), F.col("start"))).alias("last_word"),
            F.array_sort(F.collect_set(F.when(F.col("is_base"), F.col("label")))).alias("base_labels"),
            F.array_sort(F.collect_set("label")).alias("labels"),
            F.least(F.max("share"), F.lit(1.0)).alias("score"),
        )
    )
    none = F.array().cast("array<string>")
    sizes = documents.select(
        F.col(key), row_key(F.col(key), F.col(text)).alias("row"), F.size(words(F.col(text))).cast("long").alias("n_words")
    )
    return sizes.join(found, "row", "left").select(
        F.col(key),
        "n_words",
        F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"),
        F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", none).alias("base_labels"),
        F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
