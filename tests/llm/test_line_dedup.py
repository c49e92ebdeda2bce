"""Removal of common lines against a plain count of lines."""

from __future__ import annotations

from collections import Counter

import numpy as np

from arborist.llm.line_dedup import LineIndex, line_keys, remove_common_lines
from corpus_pipeline import drop_common_lines, keep_one_of_each_group

# Made-up texts with blank, repeated, padded and differently cased lines.
TEXTS = ["Shared\nonly here", " shared \t\nother\n", "SHARED", "", None, "\n\n", "shared\nshared\nÉ", "é\nonly"]


def expected(texts, least):
    found = Counter(k for t in texts for k in set(line_keys((t or "").encode())) if k)
    rows = []
    for t in texts:
        lines = (t or "").split("\n")
        kept = [x for x, k in zip(lines, line_keys((t or "").encode())) if found[k] < least]
        rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return rows


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", -1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, N_LINES int")


def test_drops_lines_found_in_enough_documents(spark):
    for least in (2, 4):
        for size in (1, 1000):  # one shard and pass for each key, or one for all
            kept = remove_common_lines(frame(spark, TEXTS), min_documents=least, keys_per_shard=size, bytes_per_pass=size)
            assert kept.columns == ["doc_id", "text", "lang", "n_lines", "n_dropped"]
            rows = sorted(kept.collect(), key=lambda r: r["doc_id"])
            assert [(r["text"], r["n_lines"], r["n_dropped"]) for r in rows] == expected(TEXTS, least)


def test_first_document_keeps_its_common_lines(spark):
    rows = [(7, "a\nb"), (3, "b\nx"), (None, "A\nn"), (None, "n"), (5, "c\na\na")]
    for size in (1, 1000):
        frame = spark.createDataFrame(rows, "doc_id int, text string")
        kept = remove_common_lines(frame, min_documents=2, keys_per_shard=size, bytes_per_pass=size, first_by="doc_id")
        assert sorted((r["doc_id"] or 99, r["text"], r["n_dropped"]) for r in kept.collect()) == [
            (3, "b\nx", 0), (5, "c\na\na", 0), (7, "", 2), (99, "n", 0), (99, "n", 1),
        ]


def test_text_with_many_copies_outlives_both_duplicate_stages(spark):
    text = "one line of several words that were made up\nand another line of as many words"
    rows = [(i, text, len(text)) for i in range(12)] + [(50, "a text of its own with a few words", 34)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    kept = keep_one_of_each_group(spark, drop_common_lines(spark, docs, ""), "")
    assert sorted(tuple(r) for r in kept.collect() if r["text"]) == [rows[0], rows[-1]]


def test_empty_table_stays_empty(spark):
    assert remove_common_lines(frame(spark, [])).count() == 0


def test_index_finds_its_keys_and_no_others():
    keys = np.random.default_rng(1).integers(0, 2**64, (20_000, 2), np.uint64)
    inside, outside = keys[:10_000], keys[10_000:]
    index = LineIndex.build(inside[:, 0], inside[:, 1], np.arange(1, 10_001))
    assert (index.documents_with(inside[:, 0], inside[:, 1]) == np.arange(1, 10_001)).all()
    assert not index.documents_with(outside[:, 0], outside[:, 1]).any()
    again = LineIndex.from_row({k: v[0] for k, v in index.to_row().items()})
    assert (again.documents_with(inside[:, 0], inside[:, 1]) == np.arange(1, 10_001)).all()
