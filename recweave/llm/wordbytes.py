"""Vectorised views of UTF-8 text: word boundaries and 64-bit hashes of byte ranges, without Python strings.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Those six are single bytes in UTF-8 and never part of another character, so
word boundaries can be found on the bytes of a whole batch of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15 | 1
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True


@lru_cache(1)
def byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte, so that hashes do not follow the byte order."""
    return np.random.default_rng(20_240_601).integers(0, 2**64, 256, dtype=np.uint64)


@lru_cache(4)
def powers(n: int, base: int = MULTIPLIER) -> np.ndarray:
    """``base`` to the powers 0..n-1, modulo 2**64."""
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array | pa.ChunkedArray, max_bytes: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows holding at most ``max_bytes``; a longer text comes alone.

    A null text counts as empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and document (row in the chunk) of every word; words never run across documents."""
    inside = ~SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[first] = inside[first]
    begin = np.flatnonzero(starts)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    last = first_of_next = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    stops[last] = inside[first_of_next]
    end = np.flatnonzero(stops) + 1
    return begin, end, np.searchsorted(offsets, begin, side="right") - 1


def range_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; equal bytes give equal hashes wherever they stand."""
    size = 1 << max(16, int(len(data)).bit_length())
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(byte_values()[data] * powers(size)[: len(data)], out=total[1:])
    back = powers(size, pow(MULTIPLIER, -1, 2**64))
    return mix((total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))
