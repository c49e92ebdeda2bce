"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from arborist.llm.lexical_search import search_documents


def terms(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[0-9a-z\x80-\U0010FFFF]+", lowered)


def expected(documents, queries, count):
    held = [(i, Counter(terms(t))) for i, t in documents]
    total = sum(1 for _, c in held if c)
    length = sum(sum(c.values()) for _, c in held)
    holding = Counter(w for _, c in held for w in c)
    rows = []
    for item, text in queries:
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m))
                for w in set(terms(text)) if w in c
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:count], 1)]
    return sorted(rows)


@pytest.mark.parametrize("terms_per_pass", [10_000, 40])
def test_returns_the_best_of_all_scores(spark, terms_per_pass):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "Ünder", "x_y", "7"]

    def text(length):  # made-up words, a few of them in most texts
        return draw.choice([" ", "\n", ", "]).join(vocabulary[int(len(vocabulary) * draw.random() ** 3)].title() for _ in range(length))

    documents = [(i, text(draw.choice([0, 1, 5, 20, 300]))) for i in range(900)]
    documents += [(1000 + i, "w1 w2 W3 copied") for i in range(300)] + [(2000, None), (2001, ""), (2002, "?!"), (None, "w1 w2")]
    queries = [(i, text(8)) for i in range(20)] + [(50, None), (51, "--"), (52, "w1 w2 w3 copied"), (53, "nowhere")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in documents], "doc_id long, text string, SCORE int").repartition(3)
    items = spark.createDataFrame(queries + queries[:2], "item_id int, text string")
    found = search_documents(docs, items, count=10, terms_per_pass=terms_per_pass)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(documents, queries, 10)


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).count() == 0
    assert search_documents(docs, items.limit(0)).count() == 0
