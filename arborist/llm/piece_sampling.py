"""Sampled subword segmentations without replacement, and their way back to text.

A text can be cut into the pieces of a SentencePiece vocabulary in very many
ways.  Each way has a chance that follows from the weights of its pieces.  This
operator draws several different ways per text with Gumbel top-k sampling: every
way carries its log chance plus Gumbel noise, and the highest values win.

The ways are never listed.  No piece crosses from a word into the blanks after
it, so the lattice of a text is a chain of word lattices.  An A* search over sets
of ways finds the winners: the set of all ways has a known best value; taking out
a drawn way leaves, for every word, the set of ways that first differ there, and
the best value of each such set can be drawn from its total chance alone.

Word lattices are summed and sampled with array operations for all words of a
block of texts together.  All noise is a hash of the row's key and the place in
the text, so a row gets the same samples in any partition and on any retry.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arborist.llm.shingles import mix, random_odd
from arborist.llm.tables import schema_with, without

# Bytes of text whose lattices are built at a time, which bounds the memory of a task.
_BLOCK = 1 << 16

SAMPLES = "array<struct<ids:array<int>,log_chance:double,log_inclusion:double>>"


def _seed(key: np.ndarray, place: np.ndarray | int) -> np.ndarray:
    """A new key for a place below ``key``."""
    return mix(key * np.uint64(0x9E3779B97F4A7C15) + np.asarray(place, np.uint64) + np.uint64(1))


def _uniform(key: np.ndarray, place: np.ndarray | int) -> np.ndarray:
    """Numbers in (0, 1) that depend on ``key`` and ``place`` only."""
    return ((_seed(key, place) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def _trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All beginnings of pieces, packed into arrays: ``base``, ``parent`` and the piece's id or -1.

    A beginning is a place in the arrays, the empty one is place 0.  With one more
    byte it is at its ``base`` plus that byte, if the place there has it as ``parent``.
    """
    rows: dict[bytes, list[int]] = {b"": []}
    for start in sorted({piece[:k] for piece in pieces for k in range(1, len(piece) + 1)}):
        rows[start] = []
        rows[start[:-1]].append(start[-1])
    free = np.ones(2 * len(rows) + 1024, bool)
    free[:257] = False
    base, size, low = {b"": 1}, 0, 257
    # Rows with many bytes are the hardest to fit in, so they choose first.
    for start in sorted((r for r in rows if r and len(rows[r]) > 1), key=lambda r: -len(rows[r])):
        row, fits = np.array(rows[start]), ()
        if len(row) != size:  # places without room for a row are passed over by all others of its size
            size, low = len(row), 257
        while not len(fits):
            if low + 512 > len(free):
                free = np.append(free, np.ones(len(free), bool))
            places = low + np.flatnonzero(free[low:low + 128]) - row[0]
            fits = places[free[places[:, None] + row].all(1)]
            low += 0 if len(fits) else 128
        base[start] = int(fits[0])
        free[fits[0] + row] = False
    single = [r for r in rows if r and len(rows[r]) == 1]
    free = np.append(free, np.ones(len(single), bool))
    base.update((r, place - rows[r][0]) for r, place in zip(single, np.flatnonzero(free).tolist()))
    place = {r: base[r[:-1]] + r[-1] if r else 0 for r in rows}
    bases, parents, ids = (np.full(max(base.values()) + 256, x, np.int32) for x in (0, -1, -1))
    for start, at in place.items():
        bases[at], ids[at] = base.get(start, 0), pieces.get(start, -1)
        parents[at] = place[start[:-1]] if start else -1
    return bases, parents, ids


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: the bytes and weight of each piece, and an index of all their beginnings."""

    text: list[bytes]
    byte_ids: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    longest: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model with byte fallback.

        Pieces are stored by how often they were useful, so a piece of rank r
        weighs -log(r + 1), as in Zipf's law.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        text, weights, byte_ids = [], np.full(model.vocab_size(), -np.inf), np.zeros(256, np.int64)
        index: dict[bytes, int] = {}
        for i in range(model.vocab_size()):
            piece = b""
            if model.is_byte(i):
                byte = int(model.id_to_piece(i)[1:-1], 16)
                piece, byte_ids[byte], weights[i] = bytes([byte]), i, -2 * np.log(model.vocab_size())
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace("▁", " ").encode()
                if re.search(rb"[^ ] ", piece):
                    raise ValueError(f"piece {i} crosses the end of a word")
                weights[i], index[piece] = -np.log(1 - model.get_score(i)), i
            text.append(piece)
        return cls(text, byte_ids, *_trie(index), weights, max(map(len, text)))

    def without_index(self) -> Pieces:
        """The same pieces for decoding only, which needs a small part of the memory."""
        none = np.zeros(0, np.int64)
        return replace(self, byte_ids=none, base=none, parent=none, ids=none, weights=none)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts that lists of pieces spell, each without the blank put before it."""
        bounds = ids.offsets.to_numpy().astype(np.int64)
        pieces = ids.values.to_numpy()[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        spelling, begin, length = self._spelling
        begin, length = begin[pieces], length[pieces]
        first = bounds[:-1][np.diff(bounds) > 0]
        begin[first] += 1
        length[first] -= 1
        ends = np.cumsum(length)
        data = spelling[np.repeat(begin - ends + length, length) + np.arange(length.sum())]
        offsets = np.concatenate([[0], ends])[bounds].astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        return pc.if_else(ids.is_null(), None, texts) if ids.null_count else texts

    @cached_property
    def _spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all pieces end to end, and where each piece begins and how long it is."""
        length = np.array([len(t) for t in self.text])
        return np.frombuffer(b"".join(self.text), np.uint8), np.cumsum(length) - length, length

    def edges(self, data: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All places where a piece fits: first byte, length and id; ``stop`` ends each byte's word."""
        active, place = np.arange(len(data)), np.zeros(len(data), np.int32)
        room = stop - active
        found, whole = [], np.zeros(len(data), bool)
        lead = np.select([data < 0x80, data >= 0xF0, data >= 0xE0, data >= 0xC0], [1, 4, 3, 2], 0)
        for length in range(1, self.longest + 1):
            fits = np.flatnonzero(room.take(active) >= length)
            active, before = active.take(fits), place.take(fits)
            place = self.base.take(before) + data.take(active + (length - 1))
            known = np.flatnonzero(self.parent.take(place) == before)
            if not len(known):
                break
            active, place = active.take(known), place.take(known)
            ids = self.ids.take(place)
            ends = np.flatnonzero(ids >= 0)
            at, ids = active.take(ends), ids.take(ends)
            found.append((at, np.full(len(at), length), ids))
            whole[at[lead[at] == length]] = True
        # Characters without a piece of their own are spelled byte by byte.
        start = np.maximum.accumulate(np.where(lead > 0, np.arange(len(data)), 0))
        single = np.flatnonzero(~whole[start])
        found.append((single, np.ones(len(single), np.int64), self.byte_ids[data[single]]))
        return tuple(np.concatenate(x) for x in zip(*found))


@dataclass(frozen=True)
class Words:
    """Words laid end to end: all their bytes, and the length of each."""

    data: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: Iterable[bytes]) -> Words:
        words = list(words)
        return cls(np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words], np.int64))

    def __len__(self) -> int:
        return len(self.lengths)

    def __iter__(self) -> Iterator[bytes]:
        ends = np.cumsum(self.lengths)
        return (self.data[a:b].tobytes() for a, b in zip(ends - self.lengths, ends))


def split_words(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray]:
    """The distinct words of texts, each word's number among them, and the bounds between texts.

    A word here has the blanks before it; the words of a text make up all of it.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    blank = data == 32
    first = blank.copy()
    first[1:] &= ~blank[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words.of([]), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    values = (data.astype(np.uint64) + np.uint64(1)) * random_odd(1 << max(10, int(lengths.max()).bit_length()))[place]
    _, example, words = np.unique(mix(np.add.reduceat(values, starts)), return_index=True, return_inverse=True)
    begins, lengths = starts[example], lengths[example]
    ends = np.cumsum(lengths)
    distinct = data.take(np.arange(ends[-1]) + np.repeat(begins - ends + lengths, lengths))
    return Words(distinct, lengths), words, np.searchsorted(starts, offsets)


class Lattices:
    """The lattices of many different words, laid end to end, ready to be sampled."""

    def __init__(self, pieces: Pieces, words: Words | list[bytes]):
        words = words if isinstance(words, Words) else Words.of(words)
        data, lengths = words.data, words.lengths
        self.stop = np.cumsum(lengths)
        self.start = self.stop - lengths
        begin, length, ids = pieces.edges(data, np.repeat(self.stop, lengths))
        # Node numbers leave room for the start node of every word.
        word = np.repeat(np.arange(len(words)), lengths).take(begin)
        self.first, self.last = self.start + np.arange(len(words)), self.stop + np.arange(len(words))
        source = begin + word
        depth = source + length - self.first[word]
        order = np.argsort((depth * (len(data) + len(words) + 1) + source + length) * (pieces.longest + 1) + length)
        source, length, ids, depth = (x.take(order) for x in (source, length, ids, depth))
        target = source + length
        new = np.flatnonzero(np.diff(target, prepend=-1))
        group = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(target))))
        total = np.full(len(data) + len(words), -np.inf)
        total[self.first] = 0
        weight = pieces.weights[ids]
        value = np.zeros(len(target))
        levels = np.flatnonzero(np.diff(depth[new], prepend=0))
        for low, high in zip(levels, np.append(levels[1:], len(new))):
            a, b = new[low], new[high] if high < len(new) else len(target)
            v = total[source[a:b]] + weight[a:b]
            own, begins = group[a:b] - low, new[low:high] - a
            most = np.maximum.reduceat(v, begins)
            v = np.exp(v - most[own])
            sums = np.add.reduceat(v, begins)
            total[target[new[low:high]]] = most + np.log(sums)
            value[a:b] = v / sums[own]
        self.chance, self.length, self.ids = value, length, ids
        with np.errstate(divide="ignore"):
            self.log_chance = np.log(value)
        # The chances of the edges before each one that end at the same node.
        before = np.cumsum(value) - value
        self.before = before - before[new][group]
        # The edges that end at a node are ``choices`` in a row, and ``edge`` is the last of them.
        self.edge, self.choices = np.zeros(len(total), np.int64), np.zeros(len(total), np.int64)
        self.edge[target[new]] = np.append(new[1:], len(target)) - 1
        self.choices[target[new]] = np.diff(np.append(new, len(target)))

    def sample(self, words: np.ndarray, key: np.ndarray) -> Way:
        """Cut each of ``words`` once, from its end to its start; ``key`` seeds each word."""
        node, first, step = self.last[words], self.first[words], 0
        active, found = np.arange(len(words)), []
        while len(active):
            at = node.take(active)
            edge, chosen = self.edge.take(at), _uniform(key.take(active), step)
            late = np.flatnonzero(self.before.take(edge) >= chosen)
            while len(late):  # long pieces come last and are likeliest
                edge[late] -= 1
                late = late[self.before[edge[late]] >= chosen[late]]
            found.append((active, edge, at))
            at = at - self.length.take(edge)
            node[active] = at
            active = active.take(np.flatnonzero(at > first.take(active)))
            step += 1
        counts = np.bincount(np.concatenate([a for a, _, _ in found]), minlength=len(words))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        edges, nodes = np.zeros(bounds[-1], np.int64), np.zeros(bounds[-1], np.int64)
        for step, (active, edge, at) in enumerate(found):
            place = bounds.take(active + 1) - (1 + step)
            edges[place], nodes[place] = edge, at
        return Way(edges, nodes, np.repeat(np.arange(len(words)), counts))


@dataclass(frozen=True)
class Way:
    """One way to cut a chain of words: each piece's edge, the node where it ends, and its word's number."""

    edges: np.ndarray
    nodes: np.ndarray
    words: np.ndarray

    def part(self, start: int, stop: int) -> Way:
        return Way(self.edges[start:stop], self.nodes[start:stop], self.words[start:stop])


def _top(log_mass: np.ndarray, below: np.ndarray, uniform: np.ndarray) -> np.ndarray:
    """The best value of sets with this total log chance, given that it lies below a value."""
    return -np.logaddexp(-below, -(log_mass - np.log(-np.log(uniform))))


class _Search:
    """The search for the different ways of one text: those found, and the sets of all others.

    The newest way, ``ways[-1]``, was branched off at the place ``at`` from the
    ``origin``, a way's number and a place in it.  The first way has no such place.
    """

    def __init__(self, draws: list[Way], best: float):
        self.draws, self.best = draws, best
        self.ways: list[Way] = [draws[0]]
        self.at, self.origin = len(draws[0].edges), (-1, -1)
        self.chances: list[float] = []
        self.sets: list[tuple[int, np.ndarray]] = []
        self.tops: list[float] = []
        self.taken: dict[tuple[int, int], list[int]] = {}

    def measure(self, lattices: Lattices) -> None:
        """Sum up the newest way from its end, and find what its branching place leaves."""
        way = self.ways[-1]
        self.log = lattices.log_chance.take(way.edges)
        self.after = np.zeros(len(self.log) + 1)
        np.cumsum(self.log[::-1], out=self.after[-2::-1])
        self.chances.append(float(self.after[0]))
        if len(self.ways) > 1:
            number, place = self.origin
            gone = self.taken.get(self.origin, [int(self.ways[number].edges[place])])
            gone = self.taken[len(self.ways) - 1, self.at] = [*gone, int(way.edges[self.at])]
            self.left = sum(_left(lattices, int(way.nodes[self.at]), gone)[1])

    def branch(self, lattices: Lattices, seed: np.ndarray) -> bool:
        """Take the best way out of the set that holds it; false if no more ways are wanted or left."""
        parent = max(range(len(self.tops)), key=self.tops.__getitem__)
        self.best, number = self.tops[parent], len(self.ways)
        if number == len(self.draws) or self.best == -np.inf:
            return False
        low, values = self.sets[parent]
        at = low + int(values.argmax())
        values[at - low], self.origin = -np.inf, (parent, at)
        self.tops[parent] = float(values.max())
        old = self.ways[parent]
        gone = self.taken.get(self.origin, [int(old.edges[at])])
        self.ways.append(_branch(lattices, old, at, gone, self.draws[number], seed, number))
        self.at = at + len(self.ways[-1].edges) - len(old.edges)
        return True

    def results(self) -> list[tuple[np.ndarray, float, float]]:
        found = []  # ``best`` is now the highest value that was not drawn.
        for way, chance in zip(self.ways, self.chances):
            above = chance - self.best
            found.append((way.edges, chance, above if above < -30 else math.log(-math.expm1(-math.exp(min(above, 5.0))))))
        return found


def _left(lattices: Lattices, node: int, taken: list[int]) -> tuple[int, list[float]]:
    """The first edge that ends at a node, and the chances of all of them; those ``taken`` have none."""
    stop = int(lattices.edge[node]) + 1
    start = stop - int(lattices.choices[node])
    chances = lattices.chance[start:stop].tolist()
    for edge in taken:
        chances[edge - start] = 0.0
    return start, chances


def _branch(lattices: Lattices, way: Way, at: int, taken: list[int], draw: Way, seed: np.ndarray, number: int) -> Way:
    """A way that keeps all pieces after ``at`` and has an edge there that is not ``taken``."""
    node, word = int(way.nodes[at]), int(way.words[at])
    first = int(lattices.first[lattices.first.searchsorted(node - 1, "right") - 1])
    edges, nodes = [], []
    for chosen in _uniform(_seed(seed, 1000 + number), np.arange(node - first)).tolist():
        start, chances = _left(lattices, node, [] if edges else taken)
        running = list(accumulate(chances))
        edges.append(start + bisect_left(running, running[-1] * chosen))
        nodes.append(node)
        node -= int(lattices.length[edges[-1]])
        if node == first:
            break
    kept = int(draw.words.searchsorted(word))
    return Way(
        np.concatenate([draw.edges[:kept], edges[::-1], way.edges[at + 1:]]),
        np.concatenate([draw.nodes[:kept], nodes[::-1], way.nodes[at + 1:]]),
        np.concatenate([draw.words[:kept], np.full(len(edges), word), way.words[at + 1:]]),
    )


def _value_sets(lattices: Lattices, searches: list[_Search], seeds: np.ndarray, reach: float) -> list[bool]:
    """Draw the best value of each set of ways that keep all of a newest way after a place and differ there.

    Only sets within ``reach`` of the likeliest are looked at.  Tells for each
    search whether one of the others might still hold the best way.
    """
    branched = len(searches[0].ways) > 1
    lows = [int(s.after[1:s.at + 1].searchsorted(s.after[s.at] - reach)) for s in searches]
    spans = [(s, low, s.at + branched) for s, low in zip(searches, lows)]
    sizes = np.array([stop - low for _, low, stop in spans])
    ends = np.cumsum(sizes)
    log = np.concatenate([s.log[low:stop] for s, low, stop in spans])
    choices = lattices.choices.take(np.concatenate([s.ways[-1].nodes[low:stop] for s, low, stop in spans]))
    others = np.where(choices > 1, np.log(np.maximum(-np.expm1(log), 1e-18)), -np.inf)
    if branched:  # the set that the newest way was taken from lacks all ways taken from it before
        others[ends - 1] = np.log([s.left for s in searches])
    mass = np.concatenate([s.after[low + 1:stop + 1] for s, low, stop in spans]) + others
    place = np.arange(ends[-1]) + np.repeat(np.array(lows) - ends + sizes, sizes)
    values = _top(mass, np.repeat([s.best for s in searches], sizes), _uniform(np.repeat(seeds, sizes), place))
    tops = np.maximum.reduceat(values, ends - sizes).tolist()
    for s, low, top, size, end in zip(searches, lows, tops, sizes.tolist(), ends.tolist()):
        number = len(s.ways) - 1
        s.sets[number:], s.tops[number:] = [(low, values[end - size:end])], [top]
    return [low > 0 and top <= s.after[s.at] - reach / 2 for s, low, top in zip(searches, lows, tops)]


def distinct_samples_of_texts(
    lattices: Lattices, keys: np.ndarray, draws: list[list[Way]]
) -> list[list[tuple[np.ndarray, float, float]]]:
    """What :func:`distinct_samples` finds for each of several texts, searched side by side."""
    searches = [_Search(d, best) for d, best in zip(draws, (-np.log(-np.log(_uniform(keys, 1)))).tolist())]
    active, number = list(range(len(searches))), 0
    with np.errstate(divide="ignore", over="ignore"):
        while active:
            for i in active:
                searches[i].measure(lattices)
            seeds, wanted, reach = _seed(keys, 2 + number), active, 60.0
            while wanted:
                more = _value_sets(lattices, [searches[i] for i in wanted], seeds[wanted], reach)
                wanted, reach = [i for i, m in zip(wanted, more) if m], reach * 8
            active, number = [i for i in active if searches[i].branch(lattices, keys[i:i + 1])], number + 1
    return [s.results() for s in searches]


def distinct_samples(lattices: Lattices, key: int, draws: list[Way]) -> list[tuple[np.ndarray, float, float]]:
    """As many different ways to cut a chain of words as there are ``draws``, best value first.

    ``draws`` are independent samples of the whole chain; they fill in what a
    search step leaves open.  Each way comes as its edges, its log chance and its
    log inclusion chance.  Fewer come back only if there are no more.  Sets with
    a share of less than e^-30 cannot win and are looked at only if no others are left.
    """
    return distinct_samples_of_texts(lattices, np.array([key], np.uint64), [draws])[0]


def _encode(pieces: Pieces, count: int):
    """A task that appends the samples to its rows; the last two columns are the text and the key's hash."""

    def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
        ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = min(len(ends), int(np.searchsorted(ends, before + _BLOCK, "right")) + 1)
            yield start, stop
            start = stop

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 2)
            keys = batch.column(batch.num_columns - 1).to_numpy().view(np.uint64)
            for start, stop in blocks(column):
                texts = [b" " + t if t else b"" for t in column.slice(start, stop - start).to_pylist()]
                distinct, words, bounds = split_words(texts)
                samples = _samples(distinct, words, bounds, keys[start:stop])
                kept = [c.slice(start, stop - start) for c in batch.columns[:-2]]
                yield pa.record_batch([*kept, samples], names=[*batch.schema.names[:-2], "samples"])

    def _samples(distinct: Words, words: np.ndarray, bounds: np.ndarray, keys: np.ndarray) -> pa.Array:
        found: list[list] = [[] for _ in keys]
        ids = np.zeros(0, np.int32)
        if len(distinct):
            lattices = Lattices(pieces, distinct)
            text = np.repeat(np.arange(len(keys)), np.diff(bounds))
            own = _seed(keys[text], np.arange(len(words)) - bounds[text])
            draws = [lattices.sample(words, _seed(own, n)) for n in range(count)]
            cuts = [np.searchsorted(d.words, bounds) for d in draws]
            some = np.flatnonzero(np.diff(bounds))
            parts = [[d.part(c[i], c[i + 1]) for d, c in zip(draws, cuts)] for i in some]
            for i, ways in zip(some, distinct_samples_of_texts(lattices, keys[some], parts)):
                found[i] = ways
            ids = lattices.ids[np.concatenate([edges for f in found for edges, _, _ in f])].astype(np.int32)
        flat = [s for f in found for s in f]
        offsets = np.concatenate([[0], np.cumsum([len(edges) for edges, _, _ in flat])]).astype(np.int32)
        values = pa.StructArray.from_arrays(
            [
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids)),
                pa.array([c for _, c, _ in flat], pa.float64()),
                pa.array([i for _, _, i in flat], pa.float64()),
            ],
            names=["ids", "log_chance", "log_inclusion"],
        )
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(f) for f in found])]), pa.int32()), values)

    return run


def sample_pieces(documents: DataFrame, model_file: str, *, key: str = "doc_id", text: str = "text", count: int = 2) -> DataFrame:
    """Draw up to ``count`` different segmentations of every text.

    Returns the input without ``text``, plus ``samples`` (which replaces an
    input column of that name): piece ids, the log of the segmentation's chance,
    and the log of the chance that a draw of this size includes it.  Dividing by
    that chance makes sums over the samples unbiased.  Null and empty texts have
    no samples; texts with fewer ways to be cut have fewer.  The same ``key``
    and text always give the same samples.
    """
    pieces = Pieces.load(model_file)
    rest = without(documents, text, "samples")
    names = [F.col(f"`{c}`") for c in rest.columns]
    rows = documents.select(*names, F.col(text).cast("binary").alias("_text"), F.xxhash64(F.col(key)).alias("_key"))
    return rows.mapInArrow(_encode(pieces, count), schema_with(rest, samples=SAMPLES))


def decode_pieces(model_file: str, ids: Column) -> Column:
    """The text that an array of piece ids spells; null for a null array."""
    pieces = Pieces.load(model_file).without_index()

    @F.arrow_udf("binary")
    def spell(arrays: pa.Array) -> pa.Array:
        return pa.concat_arrays([pieces.decode(arrays.slice(i, 200)) for i in range(0, max(1, len(arrays)), 200)])

    return spell(ids).cast("string")
