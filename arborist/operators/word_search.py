"""Finding catalog nodes by names that may be misspelt.

Two words are one typing error apart only if they share a variant: the word itself,
or the word without one of its characters.  Joining on variants finds all such
words without comparing every word with every other.

A node must meet every word of a search.  So only nodes that meet the search's
rarest word are looked at, however many nodes its common words would bring.
They lie in blocks, of which a search takes only the best names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arborist.operators.search_index import words
from arborist.session import materialize

# Shorter words must be spelt right.
LEAST_LENGTH = 4

# Names with the same word that a search looks through at a time.
BLOCK = 1_000


def _variants(word: Column) -> Column:
    """The word and all words that lack one of its characters."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.char_length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.char_length(word)))
    )
    return F.array_distinct(F.concat(F.array(word), shorter))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one character is added, missing or replaced, or two neighbours are swapped."""
    length = F.char_length(a)

    def swapped(i: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, length))

    places = F.when(length > 1, F.sequence(F.lit(1), length - 1)).otherwise(F.array().cast("array<int>"))
    swap = (length == F.char_length(b)) & (F.levenshtein(a, b) == 2) & F.exists(places, lambda i: swapped(i) == b)
    return (F.levenshtein(a, b) == 1) | swap


def word_matches(searched: DataFrame, held: DataFrame) -> DataFrame:
    """For every ``searched`` word, the ``held`` words that it meets; both have a column ``word``."""
    exact = searched.join(held, "word").select("word", F.col("word").alias("met"))
    variant = F.explode(_variants(F.col("word"))).alias("variant")
    near = (
        searched.filter(F.char_length("word") >= LEAST_LENGTH).select("word", variant)
        .join(held.select(F.col("word").alias("met"), variant), "variant")
        .filter(one_error_apart(F.col("word"), F.col("met")))
        .select("word", "met").distinct()
    )
    return exact.unionByName(near)


def search_nodes(searches: DataFrame, nodes: DataFrame, *, count: int = 10) -> DataFrame:
    """The ``count`` best nodes for each search: ``Id``, ``rank``, ``node_id`` and ``misspelt_words``.

    ``searches`` and ``nodes`` have ``Id`` and ``text``.  A node is a hit when every
    word of the search meets one of its words.  Fewer misspelt words come first, then
    nodes with fewer words, then smaller ids.  Texts without words take no part.
    """
    wanted = materialize(searches.select("Id", words("text").alias("wanted")).filter(F.size("wanted") > 0))
    held = nodes.select(F.col("Id").alias("node_id"), words("text").alias("held")).filter("node_id is not null AND size(held) > 0")
    # Nodes with the same words differ in their id alone, so the first ones stand for all.
    alike = Window.partitionBy("held").orderBy("node_id")
    names = materialize(
        held.withColumn("n", F.row_number().over(alike)).filter(F.col("n") <= count)
        .groupBy("held").agg(F.collect_list("node_id").alias("node_ids"))
    )
    postings = names.select(F.explode("held").alias("met"), "held", "node_ids")
    known = postings.groupBy(F.col("met").alias("word")).agg(F.count(F.lit(1)).alias("names"))
    single = wanted.select("wanted").distinct().select("wanted", F.explode("wanted").alias("word"))
    matches = materialize(word_matches(single.select("word").distinct(), known.select("word")))
    reach = matches.join(known.withColumnRenamed("word", "met"), "met").groupBy("word").agg(
        F.sum("names").alias("names"), F.collect_list("met").alias("met")
    )
    terms = single.join(reach, "word", "left").groupBy("wanted").agg(
        F.collect_list(F.struct("word", F.coalesce("met", F.array().cast("array<string>")).alias("met"))).alias("terms"),
        F.min(F.struct(F.coalesce("names", F.lit(0)).alias("names"), "word", "met")).alias("rarest"),
    )
    # A word that no node holds or nearly holds leaves the search without hits.
    sought = terms.filter("rarest.names > 0").select("wanted", "terms", F.col("rarest.met").alias("first"), F.explode("rarest.met").alias("met"))
    # Each search takes the best names of every block, so its many other hits are never moved.
    blocks = (
        postings.join(known.withColumnRenamed("word", "met"), "met")
        .groupBy("met", F.pmod(F.xxhash64("held"), F.ceil(F.col("names") / BLOCK)).alias("block"))
        .agg(F.collect_list(F.struct("held", "node_ids")).alias("block_names"))
    )

    def is_hit(name: Column) -> Column:
        """Whether a name meets all words; one that meets the rarest by several words counts under the first."""
        once = F.array_min(F.array_intersect("first", name["held"])) == F.col("met")
        return once & F.forall("terms", lambda t: F.arrays_overlap(t["met"], name["held"]))

    def ranked(name: Column) -> Column:
        return F.struct(
            F.size(F.array_except("wanted", name["held"])).alias("misspelt_words"), F.size(name["held"]).alias("length"), name["node_ids"].alias("node_ids")
        )

    hits = (
        sought.join(blocks, "met")
        .select("wanted", F.explode(F.slice(F.array_sort(F.transform(F.filter("block_names", is_hit), ranked)), 1, count)).alias("hit"))
        .select("wanted", "hit.misspelt_words", "hit.length", F.explode("hit.node_ids").alias("node_id"))
    )
    best = Window.partitionBy("wanted").orderBy("misspelt_words", "length", "node_id")
    found = hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
    return wanted.join(found, "wanted").select("Id", "rank", "node_id", "misspelt_words")
