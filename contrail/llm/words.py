"""Vectorised word splitting and hashing over Arrow text columns.

Spark deals the rows out; inside a task these helpers work on the UTF-8 bytes
of many texts at once, so that no Python code runs per word. Hashes depend on
the bytes alone and agree between processes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
PIECE_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but letters, for features of words alone.
NOT_LETTERS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """Words of some texts: byte ranges in ``data``; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield runs of whole texts: index of the first, their bytes, and the offsets of each in them.

    A null text is an empty one. A run holds at most ``limit`` bytes, or one text.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def split_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE) -> Words:
    """Maximal runs of bytes that are no separators; none crosses from one text into the next."""
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return of(BASE), of(INVERSE)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A pseudo-random permutation of the 64-bit numbers, chosen by ``salt``."""
    x = values + np.uint64(salt * BASE & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte range, from one running sum over all bytes."""
    if not len(starts):
        return np.empty(0, dtype=np.uint64)
    size = max(PIECE_BYTES, 1 << int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts])


def word_hashes(words: Words) -> np.ndarray:
    """Hash of every word, with A-Z taken as a-z."""
    return hash_ranges(LOWER[words.data], words.starts, words.ends)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``size`` words, and the texts' bounds among them.

    A text with fewer words has its whole sequence as one; a text without words has none.
    """
    counts = np.diff(bounds)
    text_end = np.repeat(bounds[1:], counts)
    at = np.arange(len(hashes))
    total = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(size):
        there = at + k < text_end
        word = np.zeros(len(hashes), dtype=np.uint64)
        word[there] = hashes[k:][there[:len(hashes) - k]] if k < len(hashes) else 0
        total = total * SHINGLE_BASE + word
    valid = (at + size <= text_end) | (at == np.repeat(bounds[:-1], counts))
    kept = np.concatenate(([0], np.cumsum(valid)))
    return mix(total[valid], 1), kept[bounds]


def distinct_sets(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and the texts' new bounds."""
    sets = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.fromiter(map(len, sets), dtype=np.int64, count=len(sets))
    return (np.concatenate(sets) if sets else values[:0]), np.concatenate(([0], np.cumsum(sizes)))
