"""Quality and toxicity scores on invented texts, with rows held out of training."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest

from arborist.llm.quality import pack, train_quality, unpack
from arborist.llm.toxicity import DISGUISED, CharacterModel, _word_features, train_toxicity

SYLLABLES = ["ra", "mi", "ton", "el", "sa", "ver", "lo", "qui", "den", "po"]


def sentence(pick, words=30):
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def texts(spark):
    """Deliberately spoiled copies: shouting for poor quality; for toxicity two invented insults, partly disguised."""
    pick = random.Random(5)
    rows = []
    for i in range(600):
        text, poor, toxic = sentence(pick), i % 4 == 0, i % 5 == 0
        if toxic:
            text += " " + pick.choice(["grumbok", "grumbok", "gr4mb0k".replace("4", "u"), "g r u m b o k", "snarlip", "snarlip", "sn4rl1p", "snarliiiiip"])
        rows.append((i, text.upper() + " !!" if poor else text, int(not poor), int(toxic), 0.5))
    rows += [(1000, None, None, None, 0.5), (1001, "", None, None, 0.5), (1002, "x" * 300_000, None, None, 0.5), (599, "twice", None, None, 0.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int, score double")


@pytest.mark.parametrize(("train", "label"), [(train_quality, "quality"), (train_toxicity, "toxic")])
def test_held_out_rows_are_told_apart(texts, train, label):
    labels = texts.select("doc_id", label).filter("doc_id % 3 > 0")
    model = train(texts.select("doc_id", "text"), labels)
    rows = texts.withColumn("score", model.score(texts["text"])).collect()
    assert len(rows) == 604 and all(0 <= r["score"] <= 1 for r in rows)
    held = [(r["score"] >= 0.3, r[label] == 1) for r in rows if r["doc_id"] % 3 == 0 and r[label] is not None]
    assert sum(a == b for a, b in held) >= 0.97 * len(held)


@pytest.mark.parametrize(("train", "label"), [(train_quality, "quality"), (train_toxicity, "toxic")])
def test_without_labels_every_text_scores_alike(texts, train, label):
    model = train(texts.select("doc_id", "text"), texts.select("doc_id", label).limit(0))
    assert len({round(r["s"], 6) for r in texts.select(model.score(texts["text"]).alias("s")).collect()}) == 1
    assert texts.limit(0).select(model.score(texts["text"])).count() == 0


def test_disguised_words_are_spelled_out(spark):
    plain = spark.createDataFrame([("the loser met an idiot and a clown by the trash",)] * 50, "text string")
    model = CharacterModel.count(plain)
    restored = {t: model.restore(t).decode() for t in (b"l0ser", b"1diot", b"i d i o t", b"c-l-0-w-n", b"looooser", b"tr@sh!!", b"met an")}
    assert restored == {
        b"l0ser": "loser", b"1diot": "idiot", b"i d i o t": "idiot", b"c-l-0-w-n": "clown", b"looooser": "loser", b"tr@sh!!": "trash!!", b"met an": "met an",
    }


def test_words_that_are_spaced_out_together_come_apart(spark):
    """The insults are made up for the test."""
    plain = spark.createDataFrame([("you are a idiot and you met a loser by the trash",)] * 50, "text string")
    model = CharacterModel.count(plain)
    restored = {t: model.restore(t).decode() for t in (b"you are a i d i o t", b"y o u i d i o t", b"a-l-0-0-0-s-e-r", b"you m e t")}
    assert restored == {
        b"you are a i d i o t": "you are a idiot", b"y o u i d i o t": "you idiot", b"a-l-0-0-0-s-e-r": "a loser", b"you m e t": "you met",
    }


def test_long_disguised_words_are_spelled_out(spark):
    """The insults are made up for the test."""
    plain = spark.createDataFrame([("you are a idiot and you met a loser by the trash",)] * 50, "text string")
    model = CharacterModel.count(plain)
    assert model.restore(b"l" + b"o" * 100_000 + b"ser") == b"loser"
    assert model.restore(b" ".join([b"y o u i d i o t"] * 2_000)) == b" ".join([b"you idiot"] * 2_000)


@pytest.mark.parametrize("run", [b"ab", b"!", b"1|", b"a-", b"ab@", b"a!b"])
def test_signs_of_disguise_are_found_in_linear_time(run):
    start = time.process_time()
    DISGUISED.sub(b"", run * 500_000)
    assert time.process_time() - start < 10


def test_words_that_differ_late_are_different_words():
    words = [b"x" * 40 + b"a", b"x" * 40 + b"b", b"x" * 40 + b"a", b"y" * 24, b"y" * 25]
    data = np.frombuffer(b" ".join(words), np.uint8)
    buckets, _ = _word_features(data, np.array([0, len(data)]))
    whole = buckets[-len(words):]
    assert whole[0] == whole[2] and len(set(whole.tolist())) == 4


@pytest.mark.parametrize("count", [0, 1, 3000, 200_000])
def test_packed_features_come_back_in_little_memory(count):
    buckets = np.sort(np.random.default_rng(count).integers(0, 1 << 18, count) // 2 * 2)
    packed = pack(buckets)
    distinct, counts = np.unique(buckets, return_counts=True)
    assert [x.tolist() for x in unpack(np.frombuffer(packed, np.uint8))] == [distinct.tolist(), counts.tolist()]
    assert len(packed) <= count + (1 << 18) // 255
