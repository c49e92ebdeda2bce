"""Ready-to-run text jobs: each reads a data set folder and returns one row per document or vector."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.decontamination import contamination
from arborist.llm.embedding_dedup import link_vectors
from arborist.llm.hard_negatives import hard_negatives
from arborist.llm.jaccard_join import link_texts
from arborist.llm.lexical_search import search_documents
from arborist.llm.license_scan import scan_licenses
from arborist.llm.line_dedup import remove_common_lines
from arborist.llm.piece_sampling import decode_pieces, sample_pieces
from arborist.llm.quality import train_quality
from arborist.llm.repeated_spans import remove_repeated_spans
from arborist.llm.source_mix import mix_sources
from arborist.llm.tables import read
from arborist.llm.toxicity import train_toxicity

# From this chance on, a text counts as good or as toxic.
LEAST_CHANCE = 0.3


def _share_of_ids(parts: int, part: int) -> Column:
    """Whether a document falls into one of ``parts`` equal shares, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == part


def _scored(documents: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = documents.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_CHANCE).cast("int"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """The chance that each document is of good quality; a fifth of the labels is held out of training."""
    documents, held_out = read(spark, location, "documents"), _share_of_ids(5, 0)
    model = train_quality(documents, read(spark, location, "labels").filter(~held_out))
    return _scored(documents, held_out, model.score(F.col("text")))


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """The chance that each document is toxic; a quarter of the labels is held out of training."""
    documents, held_out = read(spark, location, "documents"), _share_of_ids(4, 2)
    model = train_toxicity(documents, read(spark, location, "labels").filter(~held_out))
    return _scored(documents, held_out, model.score(F.col("text")))


def near_duplicate_texts(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 percent or more."""
    linked = link_texts(read(spark, location, "documents"), words=4, percent=85)
    return linked.select("doc_id", "n_shingles", "component_id")


def near_duplicate_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more; the first of each group is kept."""
    linked = link_vectors(read(spark, location, "embeddings").select("vec_id", "embedding"), threshold=0.95)
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def common_lines_removed(spark: SparkSession, location: str) -> DataFrame:
    """What stays of each document without the lines that ten or more documents share."""
    kept = remove_common_lines(read(spark, location, "documents"), min_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document stand in 13-word passages of benchmark items, and of which items."""
    found = contamination(read(spark, location, "documents"), read(spark, location, "benchmark"), width=13, one_word_in=20)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, location: str) -> DataFrame:
    """The licence phrases and notices that each document holds, with their places."""
    found = scan_licenses(read(spark, location, "documents"))
    lists = {c: F.array_join(c, ",") for c in ("base_labels", "labels")}
    return found.withColumns(lists)


def repeated_spans_removed(spark: SparkSession, location: str) -> DataFrame:
    """What stays of each document without the 100-byte strings that already stood earlier."""
    cut = remove_repeated_spans(read(spark, location, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sampled_segmentations(spark: SparkSession, location: str) -> DataFrame:
    """Two different segmentations of each document, one per row, and whether they spell its text again.

    A null or empty text has no pieces and keeps one row, with nulls beside its id.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = read(spark, location, "documents").select("doc_id", "text")
    sampled = sample_pieces(documents.withColumn("content", F.xxhash64("text")), model, count=2)
    return sampled.select("doc_id", "content", F.posexplode_outer("samples").alias("sample", "s")).select(
        "doc_id",
        "sample",
        F.when(F.col("s").isNotNull(), F.size("s.ids")).alias("n_pieces"),
        "s.ids",
        "s.log_chance",
        "s.log_inclusion",
        F.when(F.col("s").isNotNull(), F.xxhash64(decode_pieces(model, F.col("s.ids"))) == F.col("content")).alias("spells_text"),
    )


def mixed_sources(spark: SparkSession, location: str) -> DataFrame:
    """How many words a mix of all sources, weighed 5, 2 and 1 in turn, takes of each document."""
    taken = F.coalesce(F.sum(F.col("end") - F.col("begin")), F.lit(0)).alias("taken")
    pieces = mix_sources(read(spark, location, "documents"), weights=(5, 2, 1), most=3)
    return pieces.groupBy("row", "doc_id", "size", "source_size", "target").agg(taken).drop("row")


def documents_for_items(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents that share the most telling words with each benchmark item."""
    return search_documents(read(spark, location, "documents"), read(spark, location, "benchmark"), count=10)


def mined_negatives(spark: SparkSession, location: str) -> DataFrame:
    """Ten hard negatives for each of the five positives of every hundredth embedding.

    Each seventh label is moved on by one first, so that close vectors with
    different labels exist.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read(spark, location, "embeddings"), F.col("vec_id") % 100 == 0, label=moved, positives=5, negatives=10)
