"""Approximate and learned jobs against exact answers and stated tolerances."""

from __future__ import annotations

import bisect
import random

import pytest
from pyspark.sql import functions as F

from arborist.plans import facts as Fa
from arborist.sources.tables import read_table

from .conftest import data_dir, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_patient_estimates_within_two_percent(spark, scale):
    location = data_dir(scale)
    exact = {r["concept_id"]: r["person_count"] for r in Fa.concept_rollup_counts(spark, location).collect()}
    estimate = {r["concept_id"]: r["person_estimate"] for r in Fa.approx_patient_counts(spark, location).collect()}
    assert set(estimate) == set(exact)
    for concept, n in exact.items():
        allowed = 2 if n < 100 else 0.02 * n
        assert abs(estimate[concept] - n) <= allowed, (concept, n, estimate[concept])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_concepts_share(spark, scale):
    con = duck(data_dir(scale))
    counts = dict(con.sql("SELECT condition_concept_id, count(*) FROM condition_occurrence GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r["condition_concept_id"]: r["row_estimate"] for r in Fa.approx_top_concepts(spark, data_dir(scale)).collect()}
    for concept, c in counts.items():
        if c >= 0.01 * n:
            assert concept in got
        if c < 0.009 * n:
            assert concept not in got
    for concept, est in got.items():
        assert abs(est - counts[concept]) <= 0.001 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lag_quantiles_rank_error(spark, scale):
    con = duck(data_dir(scale))
    rows = con.sql(
        "SELECT year(loaded_at), date_diff('day', condition_start_date, CAST(loaded_at AS DATE)) "
        "FROM condition_occurrence"
    ).fetchall()
    by_year: dict[int, list[int]] = {}
    for year, lag in rows:
        by_year.setdefault(year, []).append(lag)
    got = Fa.approx_arrival_lag_quantiles(spark, data_dir(scale)).collect()
    assert {r["year"] for r in got} == set(by_year)
    for r in got:
        values = sorted(by_year[r["year"]])
        n = len(values)
        assert r["row_count"] == n
        for q, est in ((0.5, r["median_lag"]), (0.95, r["p95_lag"])):
            lo = bisect.bisect_left(values, est)
            hi = bisect.bisect_right(values, est)
            assert lo < hi, "estimate must be one of the values"
            # some rank r in [lo+1, hi] holding the value lies within 1% of q*n; for small
            # years no whole rank may lie that close, so one rank is always allowed
            target = q * n
            nearest = min(max(target, lo + 1), hi)
            assert abs(nearest - target) <= max(0.01 * n, 1.0)


def test_learned_codes_hold_out(spark):
    # Made-up facts for the test: each source code has a usual concept; 10% of facts carry noise.
    rng = random.Random(5)
    rows = []
    for i in range(4000):
        code = f"c{rng.randrange(40):02d}"
        usual = 1000 + int(code[1:])
        concept = usual if rng.random() > 0.1 else 2000 + rng.randrange(50)
        rows.append((i, i % 300, concept, f" {code.upper()} " if i % 7 == 0 else code))
    df = spark.createDataFrame(
        rows, "condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint, condition_source_value string"
    )
    held = F.col("condition_occurrence_id") % 5 == 0
    model = Fa.source_value_model(df.filter(~held))
    test = df.filter(held).withColumn("source_value", F.upper(F.trim("condition_source_value")))
    scored = test.join(model, "source_value").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("proposed_concept_id") == F.col("condition_concept_id")).cast("int")).alias("hits"),
    ).first()
    assert scored["n"] == test.count()
    assert scored["hits"] / scored["n"] >= 0.85


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_proposals_cover_only_unmapped_facts(spark, scale):
    location = data_dir(scale)
    proposals = Fa.predict_unmapped_concepts(spark, location)
    facts = read_table(spark, location, "condition_occurrence")
    coded = facts.filter(F.col("condition_concept_id") != 0).select("condition_occurrence_id", "loaded_at")
    unmapped = facts.filter(F.col("condition_concept_id") == 0).select("condition_occurrence_id", "loaded_at")
    assert proposals.join(unmapped, ["condition_occurrence_id", "loaded_at"], "left_anti").isEmpty()
    assert proposals.filter(F.col("proposed_concept_id").isNull()).isEmpty()
    assert {r["method"] for r in proposals.select("method").distinct().collect()} <= {"vocabulary", "learned"}
    assert coded.count() > 0
