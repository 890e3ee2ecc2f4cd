"""Vectorised words and word hashes of whole Arrow text columns.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. The functions work on the UTF-8 bytes of many texts at once, in slices of a few
megabytes, so no Python loop runs over words and memory stays bounded by the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """What ``mix`` has spread."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Slice(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch: bytes, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of about ``most_bytes``; a longer text has its own slice."""
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most_bytes, "right")) - 1)
        yield Slice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per text the number of words before it (one more at the end)."""
    word = ~SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = word[:-1], word[1:]
    borders = offsets[(offsets > 0) & (offsets < len(data))]
    before[borders], after[borders - 1] = False, False
    starts = np.flatnonzero(word & ~before)
    return starts, np.flatnonzero(word & ~after) + 1, np.searchsorted(starts, offsets)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, 1 << 16)
        grown = []
        for base in (_BASE, _BASE_INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            grown.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tuple(grown)
    return _powers[0][:n], _powers[1][:n]


def prefix_hash(codes: np.ndarray) -> np.ndarray:
    """Running polynomial hash of 64-bit codes; ``span_hash`` turns it into the hash of any span."""
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(len(codes))[0], out=total[1:])
    return total


def span_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``starts`` to ``ends``, equal exactly for equal contents (64-bit collisions aside)."""
    return mix((prefix[ends] - prefix[starts]) * powers(len(prefix))[1][starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, with A-Z taken as a-z."""
    return span_hash(prefix_hash(BYTE_HASH[LOWER[data]]), starts, ends)
