"""Toxicity scores for texts whose words may be disguised.

Disguised words (``l0ser``, ``l o s e r``, ``looooser``) are read as the output of
a noisy channel.  The spellings that each character may stand for form a lattice,
in which a separator is either nothing or the end of a word.  A Viterbi search
finds its likeliest path under a character language model, which is counted over
all documents.  Words that show no sign of disguise are
left as they are.

The restored text is scored by the words and word beginnings that set toxic
documents apart from others.  How much each weighs is learned from a bounded
sample of the labelled rows, and so is the step from weights to a chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.llm.shingles import chunks, mix, random_odd
from arborist.llm.tables import count_rows, flat_bytes, total_counts

# Letters that a digit or sign may stand for.
STANDS_FOR = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "li", "+": "t"}

# Symbols of the language model: a-z are 1-26, other letters 27, everything else 0.
SYMBOLS = 28
ORDER = 4

# Buckets that words and word beginnings are hashed into.
BUCKETS = 1 << 20
_ROW = 1 << 10

# Bytes of a word's beginning that are a feature of their own.
BEGINNINGS = (4, 5)

# What the channel charges, in log units, by how often a letter stands in a row
# (3 for more) and how many of these are kept.
_CHARGE = {(1, 1): 0.0, (2, 1): 2.0, (2, 2): 0.0, (3, 1): 1.0, (3, 2): 1.0}

_SEPARATORS = " ._*-"

_SIGN = rb"[a-z013-57-9@$!|+]"
DISGUISED = re.compile(
    rb"(?<![a-z0-9])(?:" + _SIGN + rb"[ ._*-]){2,}" + _SIGN + rb"(?![a-z0-9])"  # s p a c e d
    rb"|(?<![a-z])[a-z]*?([a-z])\1\1[a-z]*"  # repeeeated; looked for once a word
    rb"|(?<![a-z0-9])(?<![013-57-9@$!|+]{2})[a-z]*[013-57-9@$!|+]+[a-z](?:[a-z013-57-9@$!|+]*[a-z0-9])?"  # l3tt3rs, less signs at the end
)

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:] = 27
_LETTER = _SYMBOL > 0


def _count_characters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SYMBOLS**ORDER, np.int64)
    for batch in batches:
        data, offsets = flat_bytes(batch.column(0))
        for start, stop in chunks(offsets):
            symbols = _SYMBOL[data[offsets[start]:offsets[stop]]]
            symbols = np.concatenate([np.zeros(ORDER - 1, np.int64), symbols, [0]])
            run = np.zeros(len(symbols) - ORDER + 1, np.int64)
            for k in range(ORDER):
                run = run * SYMBOLS + symbols[k:k + len(run)]
            counts += np.bincount(run, minlength=len(counts))
    yield count_rows(counts, SYMBOLS**2)


@dataclass
class CharacterModel:
    """The log chance of each symbol after the three before it."""

    log: np.ndarray
    known: dict[bytes, bytes] = field(default_factory=dict)

    @classmethod
    def count(cls, documents: DataFrame, text: str = "text") -> CharacterModel:
        """Count the characters of all documents, each run of ``ORDER`` of them."""
        runs = documents.select(F.col(text).cast("binary")).mapInArrow(_count_characters, "part int, cells array<long>")
        counts = total_counts(runs, SYMBOLS**ORDER, SYMBOLS**2).reshape(-1, SYMBOLS).astype(np.float64)
        shorter = counts.reshape(SYMBOLS, -1, SYMBOLS).sum(0) + 0.1
        shorter /= shorter.sum(1, keepdims=True)
        smooth = counts + 5 * np.tile(shorter, (SYMBOLS, 1))
        return cls(np.log(smooth / smooth.sum(1, keepdims=True)).astype(np.float32))

    def decode(self, token: bytes) -> bytes:
        """The likeliest plain spelling of a disguised word, or of several that separators run together.

        It holds lower-case letters, and a blank between words.
        """
        # By the last ORDER - 1 symbols and how often the last letter was read and kept:
        # log chance and spelling, the latter as pairs of what came before and a character.
        paths: dict[tuple[int, int, int], tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
        last = ""
        for character in re.sub(r"(.)\1{3,}", r"\1\1\1", token.decode("ascii")):
            ahead: dict[tuple[int, int, int], tuple[float, tuple | None]] = {}

            def reach(state: int, symbol: int, read: int, kept: int, chance: float, spelling: tuple | None) -> None:
                chance += float(self.log[state, symbol])
                key = (state * SYMBOLS + symbol) % SYMBOLS ** (ORDER - 1), read, kept
                if key not in ahead or chance > ahead[key][0]:
                    ahead[key] = (chance, (spelling, chr(96 + symbol) if symbol else " "))

            if character in _SEPARATORS:
                for (state, _, _), (chance, spelling) in paths.items():
                    reach(state, 0, 0, 0, chance, spelling)
                paths |= ahead
                continue
            symbols = [ord(x) - 96 for x in STANDS_FOR.get(character, character) if "a" <= x <= "z"]
            if not symbols:
                continue
            for (state, read, kept), (chance, spelling) in paths.items():
                if character != last or not read:
                    for symbol in symbols:
                        reach(state, symbol, 1, 1, chance, spelling)
                    continue
                if read == 1:
                    reach(state, state % SYMBOLS, 2, 2, chance, spelling)
                key = state, min(read + 1, 3), kept
                chance += _CHARGE[read, kept] - _CHARGE[key[1:]]
                if key not in ahead or chance > ahead[key][0]:
                    ahead[key] = (chance, spelling)
            paths, last = ahead, character
        _, spelling = max(((chance + float(self.log[key[0], 0]), spelling) for key, (chance, spelling) in paths.items()), key=lambda p: p[0])
        letters = []
        while spelling:
            spelling, letter = spelling
            letters.append(letter)
        return "".join(reversed(letters)).encode()

    def restore(self, text: bytes) -> bytes:
        """``text`` in lower case with every disguised word spelled out."""

        def plain(match: re.Match) -> bytes:
            token = match[0]
            if len(token) > 64:  # too long to keep in mind
                return self.decode(token)
            if token not in self.known:
                if len(self.known) >= 100_000:
                    self.known.clear()
                self.known[token] = self.decode(token)
            return self.known[token]

        return DISGUISED.sub(plain, text.lower())


def _word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the words and word beginnings of texts that lie end to end, and their text numbers."""
    letter = _LETTER[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = letter[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    after = np.flatnonzero(np.append(~letter, True))
    ends = np.minimum(after[np.searchsorted(after, starts)], np.append(starts[1:], len(data)))
    padded = np.concatenate([data, np.zeros(32, np.uint8)]).astype(np.uint64)
    text = np.searchsorted(offsets, starts, "right") - 1
    h = np.zeros(len(starts), np.uint64)
    found, texts = [], []
    for k in range(24):
        if k in BEGINNINGS:
            long = ends - starts > k
            found.append(mix(h[long] + np.uint64(k)))
            texts.append(text[long])
        inside = starts + k < ends
        h = np.where(inside, (h ^ padded[starts + k]) * np.uint64(0x100000001B3) + np.uint64(977), h)
    long = np.flatnonzero(ends - starts > 24)
    if len(long):  # a sum over all bytes, each weighed by its place
        sizes = (ends - starts)[long]
        begin = np.cumsum(sizes) - sizes
        place = np.arange(sizes.sum()) - np.repeat(begin, sizes)
        weights = random_odd(1 << max(10, int(sizes.max()).bit_length()))
        h[long] = np.add.reduceat((padded[np.repeat(starts[long], sizes) + place] + np.uint64(1)) * weights[place], begin)
    found.append(mix(h))
    texts.append(text)
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(texts)


@dataclass
class ToxicityModel:
    """Weights of words and word beginnings, and how they become a chance."""

    characters: CharacterModel
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """The largest weight found in each restored text; 0 where nothing speaks for toxicity."""
        best = np.zeros(len(texts))
        for start, buckets, numbers in _restored_features(texts, self.characters):
            np.maximum.at(best, numbers + start, self.weights[buckets])
        return best

    def score(self, text: Column) -> Column:
        """A column with the chance that a text is toxic; null texts score like empty ones."""
        model = self

        @F.arrow_udf("double")
        def chance(texts: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-(model.slope * model.evidence(texts) + model.shift))))

        return chance(text.cast("binary"))


def _restored_features(texts: pa.Array, characters: CharacterModel) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    _, offsets = flat_bytes(texts)
    for start, stop in chunks(offsets):
        plain = [characters.restore(t or b"") for t in texts.slice(start, stop - start).to_pylist()]
        data = np.frombuffer(b"".join(plain), np.uint8)
        yield start, *_word_features(data, np.concatenate([[0], np.cumsum([len(t) for t in plain])]))


def _count_words(characters: CharacterModel):
    """A task that counts, for each label, the texts that hold each feature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for start, buckets, numbers in _restored_features(batch.column(0), characters):
                once = np.unique(numbers * BUCKETS + buckets)
                for label in (0, 1):
                    own = once[labels[once // BUCKETS + start] == label] % BUCKETS
                    counts[label] += np.bincount(own, minlength=BUCKETS)
        yield count_rows(counts.ravel(), _ROW)

    return run


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    sample: int = 20_000,
) -> ToxicityModel:
    """Fit a model on at most ``sample`` rows of ``labels`` that hold 0 or 1.

    The sample is the rows whose hashed ``key`` is smallest.  Four fifths of it
    weigh the words, the rest sets the step from weights to a chance.  The
    character model is counted over all ``documents``.  Without toxic rows,
    every text gets the same low chance.
    """
    characters = CharacterModel.count(documents, text)
    order = F.xxhash64(F.col(key))
    chosen = labels.filter(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"), order.alias("order"))
    chosen = F.broadcast(chosen.orderBy("order", key).limit(sample))
    rows = documents.select(key, F.col(text).cast("binary").alias("text")).join(chosen, key).select("text", "label", "order")
    fit = F.pmod("order", F.lit(5)) > 0
    counted = rows.filter(fit).select("text", "label").mapInArrow(_count_words(characters), "part int, cells array<long>")
    counts = total_counts(counted, 2 * BUCKETS, _ROW).reshape(2, BUCKETS)
    sizes = {r["label"]: r["n"] for r in rows.filter(fit).groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    chance = [(counts[i] + 0.5) / (sizes.get(i, 0) + 1) for i in (0, 1)]
    # Less two standard errors, so that words seen in few toxic texts do not weigh much.
    error = 2 * np.sqrt(1 / (counts[1] + 0.5))
    weights = np.where(counts[1] > 1, np.maximum(0, np.log(chance[1] / chance[0]) - error), 0).astype(np.float32)
    model = ToxicityModel(characters, weights)

    @F.arrow_udf("double")
    def evidence(texts: pa.Array) -> pa.Array:
        return pa.array(model.evidence(texts))

    rest = rows.filter(~fit).select(evidence("text").alias("x"), "label").toArrow()
    return ToxicityModel(characters, weights, *_calibrate(rest.column("x").to_numpy(), rest.column("label").to_numpy()))


def _calibrate(x: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps with a mild pull to slope 1."""
    weights = np.array([1.0, -4.0])
    design = np.stack([x, np.ones(len(x))], 1)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (p - label) + 0.5 * (weights - [1.0, -4.0])
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.5 * np.eye(2)
        weights = weights - np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(weights[0], 0.01)), float(weights[1])
