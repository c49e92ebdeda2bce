"""Linked vectors against all cosines."""

from __future__ import annotations

import numpy as np

from arborist.llm import embedding_dedup
from arborist.llm.embedding_dedup import candidate_pairs, link_vectors


def vectors():
    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 32))
    rows = [c + random.normal(size=32) * s for c in centres for s in random.choice([0.0, 0.1, 0.2, 0.3], 12)]
    rows = [[float(x) for x in r] for r in rows]
    return [*rows, None, [], [0.0] * 32, [float("nan")] * 32, [None, *[1.0] * 31], [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0], [1e-200, 2e-200]]


def expected(rows, threshold):
    usable = {i: np.array(r, float) / np.abs(np.array(r, float)).max() for i, r in enumerate(rows) if r and None not in r and np.isfinite(r).all() and any(r)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    near = {i: {j for j in unit if j != i and len(unit[j]) == len(unit[i]) and unit[i] @ unit[j] >= threshold} for i in unit}
    found = {}
    for i in range(len(rows)):
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        found[i] = (len(near.get(i, ())), min(seen))
    return found


def test_finds_the_links_that_all_cosines_give(spark, monkeypatch):
    rows = vectors()
    frame = spark.createDataFrame([(i, v, 3) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, N_LINKS int")
    for block in (2048, 16):  # whole buckets, and buckets cut into blocks
        monkeypatch.setattr(embedding_dedup, "BUCKET", 64)
        monkeypatch.setattr(embedding_dedup, "BLOCK", block)
        linked = link_vectors(frame, threshold=0.95, miss=1e-5)
        assert linked.columns == ["vec_id", "n_links", "component_id"]
        assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in linked.collect()} == expected(rows, 0.95)
    assert link_vectors(frame.limit(0)).count() == 0


def test_estimates_keep_all_near_pairs_and_few_others():
    random = np.random.default_rng(2)
    a = random.normal(size=(600, 64))
    a[300:] = a[:300] + random.normal(size=(300, 64)) * 0.25
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    i, j = candidate_pairs(a, a, 0.95)
    assert set(zip(*np.nonzero(a @ a.T >= 0.95))) <= set(zip(i, j))
    assert len(i) < 0.02 * 600 * 600
