"""Sampled segmentations: exact round trips, no repeats, and the right chances."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from arborist.llm import piece_sampling
from arborist.llm.jobs import sampled_segmentations
from arborist.llm.piece_sampling import Lattices, Pieces, decode_pieces, distinct_samples, sample_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ["the cat sat", "a", "", None, " ", "  two  blanks ", "déçà 漢字𝔸😀\n\t\x00x", "ab" * 500, "z" * 3000, "the cat sat"]


def test_samples_spell_the_text_and_differ(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, samples string")
    sampled = sample_pieces(frame, MODEL, count=3)
    assert sampled.columns == ["doc_id", "samples"]
    spelled = sampled.select("doc_id", F.posexplode("samples").alias("n", "s")).select("doc_id", "s.*", decode_pieces(MODEL, F.col("s.ids")).alias("text"))
    found = spelled.collect()
    for i, t in enumerate(TEXTS):
        own = [r for r in found if r["doc_id"] == i]
        assert all(r["text"] == t and r["log_chance"] <= 0 and r["log_inclusion"] <= 0 for r in own)
        assert len({tuple(r["ids"]) for r in own}) == len(own) == (0 if not t else 2 if t in ("a", " ") else 3)
    again = {r["doc_id"]: r["samples"] for r in sample_pieces(frame.repartition(5), MODEL, count=3).collect()}
    assert again == {r["doc_id"]: r["samples"] for r in sampled.collect()}
    assert sample_pieces(frame.limit(0), MODEL).count() == 0


def test_lattices_are_built_for_few_texts_at_a_time(monkeypatch):
    sizes, build = [], piece_sampling.Lattices
    monkeypatch.setattr(piece_sampling, "Lattices", lambda pieces, words: sizes.append(sum(map(len, words))) or build(pieces, words))
    texts = [" ".join(f"w{i}x{n}" for n in range(300)) for i in range(150)] + [None, ""]
    batch = pa.record_batch({"doc_id": range(152), "_text": pa.array(texts, pa.string()).cast(pa.binary()), "_key": range(152)})
    found = pa.Table.from_batches(piece_sampling._encode(Pieces.load(MODEL), 2)(iter([batch])))
    assert found.column("doc_id").to_pylist() == list(range(152)) and max(sizes) < 80_000
    assert [len(s) for s in found.column("samples").to_pylist()] == [2] * 150 + [0] * 2


def test_texts_are_searched_side_by_side(monkeypatch):
    rounds, top = [], piece_sampling._top
    monkeypatch.setattr(piece_sampling, "_top", lambda *args: rounds.append(1) or top(*args))
    texts = [" ".join(f"w{i}x{n}" for n in range(i % 7 + 2)).encode() for i in range(200)] + [b"a", b"z" * 3000]
    batch = pa.record_batch({"doc_id": range(202), "_text": texts, "_key": range(202)})
    encode = piece_sampling._encode(Pieces.load(MODEL), 3)
    together = pa.Table.from_batches(encode(iter([batch]))).column("samples").to_pylist()
    assert len(rounds) <= 10  # about one for each sample, not for each sample of each text
    alone = pa.Table.from_batches(encode(batch.slice(i, 1) for i in range(202))).column("samples").to_pylist()
    assert together == alone and [len(s) for s in together] == [3] * 200 + [2, 3]


def test_every_place_where_a_piece_fits_is_found():
    pieces = Pieces.load(MODEL)
    ids = {t: i for i, t in enumerate(pieces.text) if t and i not in pieces.byte_ids}
    word = " internationalisation<déçà漢字>\n\tzz".encode()
    begin, length, found = pieces.edges(np.frombuffer(word, np.uint8), np.full(len(word), len(word)))
    fits = {(a, b - a, ids[word[a:b]]) for a in range(len(word)) for b in range(a + 1, len(word) + 1) if word[a:b] in ids}
    got = set(zip(begin.tolist(), length.tolist(), found.tolist()))
    assert fits == {e for e in got if e[2] not in pieces.byte_ids} and len(got) == len(begin)


def test_texts_without_pieces_keep_a_row(spark, tmp_path):
    texts = spark.createDataFrame([(1, "the cat sat"), (2, ""), (3, None)], "doc_id long, text string")
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    rows = sampled_segmentations(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["spells_text"]) for r in rows if r["doc_id"] == 1) == [(1, True)] * 2
    assert sorted(tuple(r) for r in rows if r["doc_id"] > 1) == [(i, *[None] * 6) for i in (2, 3)]


@pytest.mark.parametrize("word", [b" cat", b" hello"])
def test_ways_are_drawn_by_their_chance(word):
    lattices = Lattices(Pieces.load(MODEL), [word])
    firsts, chances, total, runs = Counter(), {}, 0.0, 4000
    for seed in range(runs):
        keys = [np.array([seed * 1000 + n], np.uint64) for n in range(2)]
        found = distinct_samples(lattices, seed, [lattices.sample(np.array([0]), k) for k in keys])
        firsts[found[0][0].tobytes()] += 1
        for edges, chance, inclusion in found:
            chances[edges.tobytes()] = math.exp(chance)
            total += math.exp(chance - inclusion) / runs
    for way, times in firsts.most_common(3):
        assert abs(times / runs - chances[way]) < 0.03
    assert abs(total - 1) < 0.05  # chances over inclusion chances add up to one
