"""Word shingles of many texts at once, as 64-bit hashes computed with array operations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# Bytes of text that are hashed at a time, which bounds the memory of a task.
CHUNK = 1 << 17

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# White space that ends a word; other control characters belong to words.
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@lru_cache(maxsize=8)
def random_odd(count: int) -> np.ndarray:
    """Random odd numbers, one for each place in a word; a longer list starts like a shorter one."""
    return np.random.default_rng(5).integers(0, 2**64, count, np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over the whole number."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of texts that lie end to end, and the ``n + 1`` bounds between texts.

    Words are runs of bytes other than white space, with A-Z in lower case.
    """
    letter = ~_BLANK[data]
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    first[begins] = letter[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    many = random_odd(1 << max(10, int(lengths.max()).bit_length()))
    values = np.where(letter, _LOWER[data].astype(np.uint64) + np.uint64(1), np.uint64(0))[starts[0]:] * many[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of ``size`` words of each text, sorted, and the bounds between texts.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, np.minimum(counts, 1)))
    begin = np.concatenate([[0], np.cumsum(np.maximum(counts - size + 1, np.minimum(counts, 1)))])
    at = np.arange(len(text)) - begin[text] + bounds[text]
    h = np.zeros(len(text), np.uint64)
    for k in range(size):
        inside = at + k < bounds[text + 1]
        h = mix(h + np.where(inside, words[np.minimum(at + k, max(0, len(words) - 1))], np.uint64(0)) + np.uint64(k + 1)) if len(words) else h
    order = np.lexsort((h, text))
    h, text = h[order], text[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return h[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``CHUNK`` bytes; a longer text is a run of its own."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + CHUNK, "right")) - 1)
        yield start, stop
        start = stop
