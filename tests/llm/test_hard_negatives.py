"""Hard negatives against all inner products, and the order of the Hilbert curve."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from arborist.llm import hard_negatives as module
from arborist.llm.hard_negatives import hard_negatives, hilbert_places


def test_neighbours_on_the_curve_are_neighbours_in_the_grid():
    for axes, bits in ((2, 4), (3, 3), (5, 2), (4, 1)):
        cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
        places = hilbert_places(cells, bits)
        assert sorted(places) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def expected(rows):
    usable = {i: ([int(np.floor(256 * x)) for x in v], k) for i, v, k in rows if i is not None and k is not None and v is not None and None not in v and np.isfinite(v).all()}
    found = []
    for a, (v, k) in usable.items():
        if a % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (w, other) in usable.items() if i != a)
        for positive, p in [(-s, i) for s, i, other in scores if other == k][:5]:
            fitting = [(i, -s) for s, i, other in scores if other != k and 30 * positive <= -100 * s <= 90 * positive]
            found += [(a, p, rank, i, positive, s) for rank, (i, s) in enumerate(fitting[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [512, 8])
def test_finds_what_all_inner_products_give(spark, monkeypatch, block):
    for name, value in {"BLOCK": block, "READ": 4 * block, "ZONES": 32 * block, "BATCH": 16}.items():
        monkeypatch.setattr(module, name, value)
    random = np.random.default_rng(6)
    centres = random.normal(size=(12, 20))
    rows = []
    for i in range(500):  # near ones, copies and ties
        v = centres[i % 12] + random.normal(size=20) * random.choice([0, 0.02, 0.4])
        rows.append((i, [float(x) for x in v / np.linalg.norm(v)], int(random.choice([i % 12, 3], p=[0.6, 0.4]))))
    rows += [(1000, None, 1), (1010, [float("nan")] * 20, 1), (1020, [None, 1.0], 1), (1030, [0.5], 3), (1040, [], 3), (1050, [0.0] * 20, 4), (None, [1.0], 1), (1060, [1.0], None)]
    frame = spark.createDataFrame([(*r, 7) for r in rows + rows[:20]], "vec_id long, embedding array<double>, label int, RANK int")
    found = hard_negatives(frame, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows)


def test_empty_table_gives_no_rows(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert hard_negatives(frame, F.col("vec_id") % 10 == 0).count() == 0
