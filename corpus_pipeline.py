"""From raw documents to sampled training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last returns piece ids instead of text.
:func:`run` stores the result of every stage before the next one reads it, so a
stage that fails starts from there and not from the raw documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arborist.llm.decontamination import remove_contaminated
from arborist.llm.jaccard_join import link_texts
from arborist.llm.line_dedup import remove_common_lines
from arborist.llm.piece_sampling import sample_pieces
from arborist.llm.quality import train_quality
from arborist.llm.tables import read
from arborist.session import fresh_location

# Documents with a smaller chance of good quality go.
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labelled ones rejects."""
    model = train_quality(docs, read(spark, sf_dir, "labels"))
    return docs.filter(model.score(F.col("text")) >= LEAST_QUALITY)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that ten or more documents share in the one with the smallest id only; the documents stay.

    A text with many copies is thus not emptied in all of them.
    """
    kept = remove_common_lines(docs, min_documents=10, first_by="doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 percent of their 5-word shingles, keep the one with the smallest id."""
    linked = link_texts(docs, words=5, percent=80)
    return linked.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more stands in 13-word benchmark passages."""
    return remove_contaminated(docs, read(spark, sf_dir, "benchmark"), width=13, one_word_in=20)


def sample_token_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two different segmentations of each text into the pieces of the vocabulary in ``TOKENIZER_DIR``."""
    return sample_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), count=2)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_common_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", sample_token_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data set folder."""
    docs, folder = read(spark, sf_dir, "documents"), fresh_location(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
