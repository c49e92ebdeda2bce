"""Removed repeats against a search for every string of the given length."""

from __future__ import annotations

import random

import numpy as np

from pyspark.sql import functions as F

from arborist.llm.repeated_spans import _compared, _divided, anchors, prefix_intervals, remove_repeated_spans, repeated_spans


def expected(texts, length):
    seen, rows = set(), []
    for t in texts:
        data = (t or "").encode()
        hit = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            hit[i:i + length] |= data[i:i + length] in seen
            seen.add(data[i:i + length])
        runs = int((np.diff(hit.astype(int), prepend=0) == 1).sum())
        rows.append((bytes(np.frombuffer(data, np.uint8)[~hit]), len(data), int(hit.sum()), runs))
    return rows


def made_up_texts():
    pick = random.Random(9)
    base = "".join(pick.choices("abcdé ", k=500))
    texts = [None, "", "short", base, base, "ab" * 150, "x" * 400, base[:99], base[40:160]]
    for _ in range(25):
        copy = list(base[pick.randrange(200):])
        for _ in range(pick.randrange(5)):
            copy[pick.randrange(len(copy))] = "#"
        texts.append("".join(copy) + "ab" * pick.randrange(60))
    return texts


def test_removes_what_stood_earlier(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = sorted(remove_repeated_spans(frame, length=100).collect())
    assert [(bytes(r["kept"]), r["n_bytes"], r["n_removed"], r["n_spans"]) for r in rows] == expected(texts, 100)
    alone = spark.createDataFrame([(None, "kept whole " * 30)], "doc_id long, text string")
    assert remove_repeated_spans(alone).first()["n_removed"] == 0
    assert remove_repeated_spans(frame.limit(0)).count() == 0


def test_anchors_with_many_surroundings_give_the_same_bytes(spark):
    texts = made_up_texts()
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def covered(limit):
        return {(r["id"], b) for r in repeated_spans(frame, length=100, group_limit=limit).collect() for b in range(r["start"], r["stop"])}

    assert covered(1) == covered(20_000) != set()


def test_every_string_of_the_length_holds_an_anchor():
    text = np.random.default_rng(1).integers(97, 100, 5000).astype(np.uint8)
    at = anchors(text, 60)[0]
    assert np.diff(np.concatenate([[-1], at, [len(text) - 1]])).max() <= 60
    assert not len(anchors(text[:59], 60)[0])


def test_prefix_intervals_of_a_small_array():
    assert sorted(prefix_intervals([b"a", b"ab", b"abc", b"abd", b"b"])) == [(0, 0, 4), (1, 0, 3), (2, 1, 3)]


def test_dividing_a_large_group_adds_no_row_per_window(spark):
    # Made-up notices: the same 163 bytes but for the last 30, so that all classes of the anchor stay comparable.
    notices = [(7, i, 63, 40, 63, (b"n" * 133 + b"%030d" % i)) for i in range(40)]
    frame = spark.createDataFrame(notices, "anchor long, id long, at int, n long, left int, around binary")
    frame = frame.selectExpr("*", "0 AS low", "63 AS high")
    groups, later = _divided(frame, 100)
    # Strings that start 32 or more bytes before the anchor are equal, so one class stands for all.
    assert groups.count() <= 40
    assert {r["id"] for r in later.collect()} == set(range(1, 40))
    reach = _compared(frame.drop("low", "high"), 100, 2)
    assert {r["id"]: r["most"] for r in reach.groupBy("id").agg(F.max("ahead").alias("most")).collect()}[39] >= 68
