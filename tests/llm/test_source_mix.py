"""Mixed sources: shares, repetitions, evenness and odd rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from arborist.llm.source_mix import mix_sources

SIZES = {"a": 40_000, "b": 3_000, "c": 9_000, "é": 12, "z": 20_000, None: 700}


def documents(spark):
    rows = []
    for source, words in SIZES.items():
        while words:
            size = min(words, 1 + (len(rows) * 37) % 900)
            rows.append((len(rows), "w\u00a0x " * size, source, -1))
            words -= size
    rows += [(9000, None, "a", 1), (9001, "", "b", 1), (9001, "", "b", 1), (None, " \n", None, 1), (9002, "", "only empty", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, SIZE int").repartition(5)


def shared(sizes, weights, most):
    """Targets by filling up the sources step by step."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    full, left = {}, sum(sizes.values())
    while True:
        opened = sum(w for s, w in weight.items() if s not in full)
        above = {s: most * sizes[s] for s in sizes if s not in full and left * weight[s] / opened > most * sizes[s]}
        if not above:
            return {s: full.get(s, left * weight[s] / opened) for s in sizes}
        full |= above
        left -= sum(above.values())


@pytest.mark.parametrize("block", [64, 1024])
def test_sources_meet_their_targets(spark, block):
    docs = documents(spark)
    mix = mix_sources(docs, block=block)
    assert mix.columns == ["row", "doc_id", "size", "source_size", "target", "slot", "begin", "end"]
    taken = F.coalesce(F.sum(F.col("end") - F.col("begin")), F.lit(0)).alias("taken")
    rows = mix.groupBy("row", "doc_id", "size", "source_size", "target").agg(taken).collect()
    assert len(rows) == docs.count()
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    given, targets = defaultdict(int), shared(SIZES | {"only empty": 0}, (5, 2, 1), 3)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    for r in rows:
        name = source[r["doc_id"]]
        given[name] += r["taken"]
        assert r["source_size"] == SIZES.get(name, 0)
        assert r["target"] == pytest.approx(targets[name])
    assert given == {s: round(t) for s, t in targets.items()}


def test_reruns_agree_and_every_stretch_is_mixed(spark):
    docs = documents(spark)
    pieces = [
        sorted((r["slot"], r["doc_id"], r["begin"], r["end"]) for r in mix_sources(d, block=64).filter("slot IS NOT NULL").collect())
        for d in (docs, docs.repartition(2))
    ]
    assert pieces[0] == pieces[1]
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    total = sum(e - b for _, _, b, e in pieces[0])
    share = sum(e - b for _, i, b, e in pieces[0] if source[i] == "a") / total
    for k in range(4):  # quarters of the mix
        part = pieces[0][len(pieces[0]) * k // 4:len(pieces[0]) * (k + 1) // 4]
        assert sum(e - b for _, i, b, e in part if source[i] == "a") / sum(e - b for _, _, b, e in part) == pytest.approx(share, abs=0.04)


def test_empty_table_gives_an_empty_mix(spark):
    assert mix_sources(documents(spark).limit(0)).count() == 0
