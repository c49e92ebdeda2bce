"""A quality classifier on supervised subword embeddings.

A text is seen as a bag of hashed features: its words, its pairs of neighbouring
words, and its runs of a few bytes.  Each feature has a learned vector; the mean
of a text's vectors goes through a softmax layer.  Vectors and layer are trained
together by stochastic gradient descent in numpy, on a bounded sample of the
labelled rows.

After training, the product of each feature vector with the softmax layer is a
single number, so scoring adds up one table entry per feature.  All texts of an
Arrow batch are hashed together with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.llm.tables import flat_bytes

# Buckets that features are hashed into.
BUCKETS = 1 << 18

# Lengths, in bytes, of the character runs that are features.
RUNS = (3, 5)

# Bytes of text that are hashed at a time, which bounds the memory of a task.
_CHUNK = 1 << 17

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def _bucket(h: np.ndarray) -> np.ndarray:
    return (((h ^ (h >> np.uint64(32))) * _PRIME) >> np.uint64(46)).astype(np.int32)


def subword_features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The feature buckets of many texts that lie end to end in ``data``.

    Yields, per kind of feature, the buckets in text order and the ``n + 1``
    bounds between texts.  Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
    A word that follows itself gives one shared feature, whatever the word is.
    """
    wide = data.astype(np.uint64)
    for length in RUNS:
        h = np.full(max(0, len(data) - length + 1), length, np.uint64)
        for k in range(length):
            h = h * np.uint64(0x100000001B3) ^ wide[k:k + len(h)]
        inside = np.ones(len(data), bool)
        for k in range(1, length):
            ends = offsets[1:] - k
            inside[ends[ends >= offsets[:-1]]] = False
        inside = np.flatnonzero(inside[:len(h)])
        yield _bucket(h[inside]), np.searchsorted(inside, offsets)
    letter = data > 32
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    bounds = offsets[:-1][offsets[:-1] < len(data)]
    first[bounds] = letter[bounds]
    starts = np.flatnonzero(first)
    if not len(starts):
        return
    at = np.arange(len(data)) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(data)]])))
    power = np.cumprod(np.full(64, 0x5851F42D4C957F2D, np.uint64))
    words = np.add.reduceat(np.where(letter, (wide + np.uint64(1)) * power[at & 63], np.uint64(0)), starts)
    own = np.searchsorted(starts, offsets)
    yield _bucket(words + np.uint64(7)), own
    pairs = np.where(words[1:] == words[:-1], np.uint64(11), words[1:] * np.uint64(31) + words[:-1])
    last = own[1:][own[1:] > own[:-1]] - 1
    inside = np.ones(len(words), bool)
    inside[last] = False
    inside = np.flatnonzero(inside)
    yield _bucket(pairs[inside]), np.searchsorted(inside, own)


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``_CHUNK`` bytes; a longer text is a run of its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + _CHUNK, "right")) - 1)
        yield start, stop
        start = stop


@dataclass(frozen=True)
class QualityModel:
    """The learned share of every feature bucket in the log-odds of label 1."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The chance of label 1 for each text of a binary column."""
        data, offsets = flat_bytes(texts)
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for start, stop in _chunks(offsets):
            own = offsets[start:stop + 1] - offsets[start]
            for buckets, bounds in subword_features(data[offsets[start]:offsets[stop]], own):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
                total[start:stop] += np.diff(sums[bounds])
                count[start:stop] += np.diff(bounds)
        return 1 / (1 + np.exp(-np.clip(self.bias + total / np.maximum(count, 1), -30, 30)))

    def score(self, text: Column) -> Column:
        """A column with the chance of label 1; null texts score like empty ones."""
        model = self

        @F.arrow_udf("double")
        def chance(texts: pa.Array) -> pa.Array:
            return pa.array(model.scores(texts))

        return chance(text.cast("binary"))


def pack(buckets: np.ndarray) -> bytes:
    """Sorted buckets, with repeats, as the gaps between them: mostly a byte for each."""
    gaps = np.diff(buckets, prepend=0)
    ends = np.cumsum(gaps // 255 + 1)
    packed = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
    packed[ends - 1] = gaps % 255
    return packed.tobytes()


def unpack(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets that :func:`pack` was given, and how often each occurs."""
    buckets = np.cumsum(packed, dtype=np.int32)[packed < 255]
    new = np.flatnonzero(np.diff(buckets, prepend=-1))
    return buckets[new], np.diff(new, append=len(buckets))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's label with its packed feature buckets."""
    for batch in batches:
        data, offsets = flat_bytes(batch.column(0))
        packed = []
        for i in range(batch.num_rows):
            text = data[offsets[i]:offsets[i + 1]]
            kinds = [b for b, _ in subword_features(text, np.array([0, len(text)]))]
            packed.append(pack(np.sort(np.concatenate([*kinds, np.zeros(0, np.int32)]))))
        yield pa.record_batch({"label": batch.column(1), "features": pa.array(packed, pa.binary())})


def train_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample: int = 4000,
    size: int = 8,
    epochs: int = 12,
    rate: float = 2.0,
    seed: int = 7,
) -> QualityModel:
    """Fit a model on at most ``sample`` rows of ``labels`` that hold 0 or 1.

    The sample is the rows whose hashed ``key`` is smallest, so it does not
    depend on row order.  Labels without a document are left out.  With no
    rows, or one class only, every text gets that class's share.
    """
    chosen = labels.filter(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64(key), key).limit(sample))
    chosen = documents.select(key, F.col(text).cast("binary").alias("text")).join(chosen, key).select("text", "label")
    rows = chosen.mapInArrow(_features, "label int, features binary").toArrow()
    labels = rows.column("label").to_numpy()
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((size, 2), np.float32)
    bias = np.log([1 - share, share])
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(BUCKETS, np.float32), float(bias[1] - bias[0]))
    # Views of the collected rows: the sample is held once, and packed.
    bags = [np.frombuffer(b.as_buffer(), np.uint8) for b in rows.column("features")]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(bags)):
            buckets, counts = unpack(bags[i])
            shares = (counts / max(1, counts.sum())).astype(np.float32)
            own = vectors[buckets]
            mean = shares @ own
            z = mean @ layer + bias
            error = np.exp(z - z.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = (layer @ error).astype(np.float32)
            layer -= step * np.outer(mean, error).astype(np.float32)
            # Every feature moves by its share relative to the most frequent one.
            vectors[buckets] = own - step * (shares / max(shares.max(initial=0), 1e-9))[:, None] * back
            bias -= 0.01 * step * error
    del rows, bags, buckets, counts
    pa.default_memory_pool().release_unused()
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
