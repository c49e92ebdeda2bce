"""The set similarity join against comparing each pair of texts."""

from __future__ import annotations

import random
import re

import pytest

from arborist.llm import jaccard_join
from arborist.llm.components import connected_components
from arborist.llm.jaccard_join import link_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def shingles(text, size):
    w = WORD.findall((text or "").translate(LOWER))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def expected(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        return i if group[i] == i else top(group[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_matches_every_pair_compared(spark, size, percent):
    # Invented words; families of copies with a few changed, added and removed ones.
    pick = random.Random(size)
    rows, vocabulary = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "one two"), (6, "x\x01y")], [f"w{i}" for i in range(300)]
    for length in (5, 8, 12, 17, 21, 26, 33, 60, 150):
        for _ in range(3):
            text = pick.choices(vocabulary, k=length)
            for _ in range(7):
                copy = list(text)
                for _ in range(pick.randrange(1 + length // 20 + 1)):
                    i = pick.randrange(len(copy))
                    copy[i:i + pick.randrange(2)] = pick.choices(vocabulary, k=pick.randrange(2))
                rows.append((len(rows), " ".join(copy)))
    frame = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    linked = link_texts(frame, words=size, percent=percent)
    assert linked.columns == ["doc_id", "text", "n_shingles", "component_id"]
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in linked.collect()} == expected(rows, size, percent)


def test_variants_that_hardly_link_are_not_paired_in_every_list(spark, monkeypatch):
    # Invented words; every text changes one to three words of the same text.
    pick = random.Random(3)
    origin, rows = [f"w{i}" for i in range(150)], []
    for i in range(120):
        text = list(origin)
        for place in pick.sample(range(4, 146), 1 + i % 3):
            text[place] = f"own{i}x{place}"
        rows.append((i, " ".join(text)))
    met, every = [], jaccard_join._met_by_all

    def counted(*args):
        pairs = every(*args)
        met.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_met_by_all", counted)
    linked = link_texts(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in linked.collect()} == expected(rows, 4, 85)
    assert len(met) == 1 and met[0] < len(rows) * (len(rows) - 1) // 2


def test_entries_of_lists_have_a_fixed_width(spark, monkeypatch):
    # Invented words; texts of 40 and of 400 words with one word changed near either end.
    texts = []
    for length in (40, 400):
        text = [f"w{length}x{i}" for i in range(length)]
        texts += [" ".join([*text[:i], f"own{i}", *text[i + 1:]]) for i in (0, 1, length - 2, length - 1)]
    rows = list(enumerate(texts))
    moved, store = {}, jaccard_join.stored

    def noted(df, label):
        moved[label] = df.dtypes
        return store(df, label)

    monkeypatch.setattr(jaccard_join, "stored", noted)
    monkeypatch.setattr(jaccard_join, "HUB_ROUNDS", 0)
    linked = link_texts(spark.createDataFrame(rows, "doc_id long, text string"), words=4, percent=85)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in linked.collect()} == expected(rows, 4, 85)
    assert moved["open-lists"] and not [name for name, kind in moved["open-lists"] if kind.startswith(("array", "struct"))]


def test_rows_without_id_and_empty_tables(spark):
    frame = spark.createDataFrame([(None, "a b c d e"), (7, "a b c d e"), (7, "a b c d e")], "doc_id long, text string")
    assert sorted((str(r["doc_id"]), r["component_id"]) for r in link_texts(frame).collect())[:2] == [("7", 7), ("7", 7)]
    assert link_texts(frame.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 160)}
