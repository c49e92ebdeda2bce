"""Streaming jobs over a landing folder, restarted between two waves of files.

The deliveries are made up for the test: repeated copies, a corrected
re-send with a new concept and end date, a late delivery and an impossible
end date.  Each job runs after the first wave, then again on the same state
and output after the second; the final result must equal a brute-force
computation over all deliveries.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from arborist.plans import streams
from arborist.sources.schemas import CONDITION_OCCURRENCE
from arborist.streaming.facts import ingested_facts, merge_deliveries

D = dt.date
T = dt.datetime

# (occurrence, person, concept, start, end, loaded_at)
WAVE_ONE = [
    (1, 10, 501, D(2024, 1, 1), D(2024, 1, 5), T(2024, 1, 2, 8)),
    (1, 10, 501, D(2024, 1, 1), D(2024, 1, 5), T(2024, 1, 2, 8)),
    (2, 11, 502, D(2024, 1, 1), None, T(2024, 1, 3, 9)),
    (3, 12, 501, D(2024, 1, 2), D(2024, 1, 1), T(2024, 1, 4, 9)),
    (4, 13, 0, D(2024, 1, 3), None, T(2024, 1, 4, 10)),
]
WAVE_TWO = [
    (2, 11, 503, D(2024, 1, 1), D(2024, 1, 9), T(2024, 1, 20, 9)),
    (5, 10, 502, D(2024, 1, 2), None, T(2024, 3, 15, 9)),
    (3, 12, 501, D(2024, 1, 2), D(2024, 1, 8), T(2024, 1, 25, 9)),
    (6, 14, 9999, D(2024, 1, 3), D(2024, 1, 2), T(2024, 1, 26, 9)),
]
ANCESTORS = [(500, 501), (500, 502), (500, 500)]


def _rows(rows):
    out = []
    for occ, person, concept, start, end, loaded in rows:
        out.append((occ, person, concept, start, None, end, 32020, None, "X", 0, loaded))
    return out


def _land(spark, folder, name, rows):
    spark.createDataFrame(_rows(rows), CONDITION_OCCURRENCE).coalesce(1).write.parquet(os.path.join(folder, name))


@pytest.fixture()
def landing(spark):
    root = tempfile.mkdtemp(prefix="arborist-stream-")
    source = os.path.join(root, "landing")
    os.makedirs(source)
    return root, source


def _run_twice(spark, landing, job):
    root, source = landing
    state, output = os.path.join(root, "state"), os.path.join(root, "output")
    # files land as subfolders of the landing folder; the stream reads them as they appear
    _land(spark, source, "wave1", WAVE_ONE)
    flat = os.path.join(root, "flat")
    os.makedirs(flat)
    for wave in ("wave1",):
        for f in os.listdir(os.path.join(source, wave)):
            if f.endswith(".parquet"):
                os.link(os.path.join(source, wave, f), os.path.join(flat, f"{wave}-{f}"))
    job(flat, state, output)
    _land(spark, source, "wave2", WAVE_TWO)
    for f in os.listdir(os.path.join(source, "wave2")):
        if f.endswith(".parquet"):
            os.link(os.path.join(source, "wave2", f), os.path.join(flat, f"wave2-{f}"))
    return job(flat, state, output)


def test_concept_counts(spark, landing):
    result = _run_twice(
        spark, landing, lambda src, st, out: streams.stream_concept_counts(spark, src, state=st, output=out)
    )
    got = {r["condition_concept_id"]: (r["occurrence_count"], r["row_count"]) for r in result.collect()}
    assert got == {501: (2, 4), 502: (2, 2), 503: (1, 1), 0: (1, 1), 9999: (1, 1)}


def test_daily_counts_drop_late_deliveries(spark, landing):
    result = _run_twice(
        spark, landing, lambda src, st, out: streams.stream_daily_fact_counts(spark, src, state=st, output=out)
    )
    got = {r["event_date"]: (r["occurrence_count"], r["dropped_rows"]) for r in result.collect()}
    # occurrence 5 arrives 73 days after its start and is dropped
    assert got == {D(2024, 1, 1): (2, 0), D(2024, 1, 2): (1, 1), D(2024, 1, 3): (2, 0)}


def test_cohort_entries(spark, landing, tmp_path):
    vocab = str(tmp_path / "vocab")
    spark.createDataFrame(
        [(a, d, 0, 0) for a, d in ANCESTORS],
        "ancestor_concept_id bigint, descendant_concept_id bigint, min_levels_of_separation int, "
        "max_levels_of_separation int",
    ).write.parquet(os.path.join(vocab, "vocab_ancestor.parquet"))
    result = _run_twice(
        spark, landing,
        lambda src, st, out: streams.stream_cohort_membership(spark, src, vocab, concept_id=500, state=st, output=out),
    )
    got = {r["person_id"]: (r["entry_date"], r["entered_at"]) for r in result.collect()}
    assert got == {
        10: (D(2024, 1, 1), T(2024, 1, 2, 8)),
        11: (D(2024, 1, 1), T(2024, 1, 3, 9)),
        12: (D(2024, 1, 2), T(2024, 1, 4, 9)),
    }


def _ingest(spark, source, state, output):
    return streams.ingest_condition_facts(spark, source, state=state, output=output, buckets=8)


def test_ingest_keeps_latest_and_quarantines(spark, landing):
    result = _run_twice(spark, landing, lambda src, st, out: _ingest(spark, src, st, out))
    got = {r["condition_occurrence_id"]: (r["condition_concept_id"], r["condition_end_date"]) for r in result.collect()}
    assert got == {1: (501, D(2024, 1, 5)), 2: (503, D(2024, 1, 9)), 3: (501, D(2024, 1, 8)), 4: (0, None), 5: (502, None)}
    quarantine = streams.quarantined_facts(spark, os.path.join(landing[0], "output"))
    assert [(r["condition_occurrence_id"], r["reason"]) for r in quarantine.collect()] == [(6, "condition_end_date before condition_start_date")]


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_ingest_rewrites_only_what_a_delivery_touches(spark, tmp_path):
    output = str(tmp_path / "output")
    many = [(i, 1, 501, D(2024, 1, 1), None, T(2024, 1, 2)) for i in range(200)]
    merge_deliveries(spark.createDataFrame(_rows(many), CONDITION_OCCURRENCE), 0, output, 8)
    before = _files(f"{output}/winners")
    late = spark.createDataFrame(_rows([(7, 1, 777, D(2024, 1, 1), None, T(2024, 1, 9))]), CONDITION_OCCURRENCE)
    merge_deliveries(late, 1, output, 8)
    kept = before & _files(f"{output}/winners")
    assert len({os.path.dirname(f) for f in before}) == 8 and len({os.path.dirname(f) for f in kept}) == 7
    facts, _ = ingested_facts(spark, output)
    assert {r[0]: r[2] for r in facts.collect()} == {i: 777 if i == 7 else 501 for i in range(200)}


def test_ingest_writes_a_large_part_in_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("arborist.streaming.facts.ROWS_PER_FILE", 10)
    many = [(i, 1, 501, D(2024, 1, 1), None, T(2024, 1, 2)) for i in range(400)]
    merge_deliveries(spark.createDataFrame(_rows(many), CONDITION_OCCURRENCE), 0, str(tmp_path), 2)
    assert len(_files(f"{tmp_path}/winners")) > 10
    assert ingested_facts(spark, str(tmp_path))[0].count() == 400


def test_ingest_completes_a_half_replaced_table(spark, tmp_path):
    output = str(tmp_path / "output")
    rows = [(i, 1, 501, D(2024, 1, 1), None, T(2024, 1, 2)) for i in range(50)]
    batch = spark.createDataFrame(_rows(rows), CONDITION_OCCURRENCE)
    merge_deliveries(batch, 0, output, 4)
    merge_deliveries(batch.withColumn("loaded_at", F.lit(T(2024, 2, 2)).cast("timestamp_ntz")), 1, output, 4)
    for f in _files(f"{output}/winners/bucket=2"):  # a stop between removing a part and putting in the new one
        os.rename(f, f + ".gone")
    merge_deliveries(batch.limit(0), 1, output, 4)
    facts, _ = ingested_facts(spark, output)
    assert {r[0]: r["loaded_at"] for r in facts.collect()} == {i: T(2024, 2, 2) for i in range(50)}
