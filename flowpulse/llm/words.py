"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space and tab to carriage return, so UTF-8 needs no decoding.
Two different words or shingles get the same hash with a chance of about one in 2**64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Bytes that are hashed at once; each takes about 50 bytes of memory meanwhile.
BLOCK = 1 << 16
ODD = [np.uint64(n) for n in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                              0xA0761D6478BD642F)]


class Words(NamedTuple):
    """Word ``i`` lies at bytes ``start[i]`` to ``end[i]``; text ``t`` has the words from ``first[t]`` to ``first[t + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finalizer)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash for each run of bytes ``start`` to ``end``; runs aren't empty, and equal runs have equal hashes."""
    hashes, sizes = np.empty(len(start), np.uint64), end - start
    if not len(start):
        return hashes
    total = np.cumsum(sizes)
    powers = np.cumprod(np.full(int(sizes.max()), ODD[1]))
    first = 0
    while first < len(start):
        last = max(first + 1, int(np.searchsorted(total, total[first] + BLOCK)))
        size = sizes[first:last]
        begins = np.cumsum(size) - size
        inside = np.arange(int(size.sum())) - np.repeat(begins, size)
        values = (data[np.repeat(start[first:last], size) + inside].astype(np.uint64) + np.uint64(1)) * powers[inside]
        hashes[first:last] = np.add.reduceat(values, begins)
        first = last
    return mix(hashes)


def split_words(data: np.ndarray, at: np.ndarray) -> Words:
    """The words of texts that lie in ``data`` one after another, text ``t`` from ``at[t]`` to ``at[t + 1]``."""
    inked = ~SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[at] = True
    opens, closes = edge[:-1].copy(), edge[1:].copy()
    opens[1:] |= ~inked[:-1]
    closes[:-1] |= ~inked[1:]
    start, end = np.flatnonzero(inked & opens), np.flatnonzero(inked & closes) + 1
    return Words(hash_runs(data, start, end), np.searchsorted(start, at), start, end)


def owners(first: np.ndarray) -> np.ndarray:
    """The text that each element belongs to."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def shingles(words: Words, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the position of each run's first word.

    With ``short``, a text of fewer words has one shingle of all its words.
    """
    count = np.diff(words.first)
    left = np.repeat(words.first[1:], count) - np.arange(len(words.hashes))  # words from here to the text's end
    places = left >= size
    if short:
        begins = words.first[:-1][(count > 0) & (count < size)]
        places[begins] = True
    where = np.flatnonzero(places)
    hashes = np.zeros(len(where), np.uint64)
    for k in range(size):
        inside = left[where] > k
        hashes[inside] += mix(words.hashes[where[inside] + k] + np.uint64(k)) * ODD[k % 5]
    return mix(hashes), where
