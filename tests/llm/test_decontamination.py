"""Benchmark passages in documents against a search through all word positions."""

from __future__ import annotations

import re

from arborist.llm.decontamination import contamination, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}

# Made-up items: two that overlap, one shorter than a window, one of a single word, some without words.
ITEMS = [(1, "one two three four five six"), (2, "three four five six seven"), (3, "tiny item"), (4, "solo"), (5, "..."), (6, None), (None, "no id but words here"), (1, "one two three four five six")]
DOCUMENTS = [
    (1, "One, two THREE four five six seven eight"), (2, "one two three four x five six"), (3, "a tiny item; tiny item"),
    (4, None), (5, ""), (6, "solo " + "w " * 18), (7, "solo " + "w " * 20), (8, "solo É"), (9, "no id but words here"), (10, "words only"),
]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def expected(text, width, one_in):
    own, hit, found = words(text), set(), set()
    for item, passage in ITEMS:
        w = words(passage)
        n = min(width, len(w))
        for i in range(len(w) - n + 1) if n else ():
            for at in range(len(own) - n + 1):
                if own[at:at + n] == w[i:i + n]:
                    hit.update(range(at, at + n))
                    found |= {str(item)} if item is not None else set()
    return len(own), len(hit), sorted(found), bool(hit) and len(hit) * one_in >= len(own)


def test_counts_words_inside_item_windows(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    documents = spark.createDataFrame([(*d, 0) for d in DOCUMENTS] + [(1, DOCUMENTS[0][1], 5)], "doc_id long, text string, n_hit int")
    rows = contamination(documents, items, width=4, one_word_in=20).collect()
    assert len(rows) == len(documents.collect())
    texts = dict(DOCUMENTS)
    for r in rows:
        assert (r["n_words"], r["n_hit"], r["items"], r["contaminated"]) == expected(texts[r["doc_id"]], 4, 20), r
    kept = remove_contaminated(documents, items, width=4, one_word_in=20)
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, t in DOCUMENTS if not expected(t, 4, 20)[3]]


def test_empty_tables(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string")
    assert contamination(documents.limit(0), items).count() == 0
    assert not contamination(documents, items.limit(0)).filter("n_hit > 0 or contaminated").count()
