"""Suffix arrays in numpy: Larsson and Sadakane's refinement, and common prefixes after Kasai."""

from __future__ import annotations

import numpy as np


def leading_words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position as one big-endian number; zeros follow the end."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)]).astype(np.uint64)
    out = np.zeros(len(text), dtype=np.uint64)
    for k in range(8):
        out = (out << np.uint64(8)) | padded[k : k + len(text)]
    return out


def group_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the place where each key's group begins."""
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    return np.maximum.accumulate(np.where(new, np.arange(len(keys)), 0))


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in lexicographic order; a suffix comes before its extensions.

    Suffixes are sorted by eight bytes, then groups that are still tied are sorted by the rank of what follows,
    which doubles the compared length each time. Sorted suffixes are not touched again.
    """
    n = len(text)
    words = leading_words(text)
    order = np.argsort(words, kind="stable")
    starts = group_starts(words[order]) if n else order
    rank = np.empty(n + 1, dtype=np.int64)
    rank[order] = starts + 1
    rank[n] = 0
    # The zeros after the end also stand for real zero bytes: the last suffixes are told apart by their length.
    length, tied = 8, np.arange(n)
    while True:
        size = np.diff(np.append(np.flatnonzero(starts == tied), len(tied))) if len(tied) else np.zeros(0, dtype=np.int64)
        keep = np.repeat(size > 1, size)
        tied, starts = tied[keep], starts[keep]
        if not len(tied):
            return order
        members = order[tied]
        follow = rank[np.minimum(members + length, n)] - np.maximum(0, members + length - n)
        keys = starts * (2 * n + 2 * length + 2) + follow + length
        by = np.argsort(keys, kind="stable")
        order[tied] = members[by]
        starts = tied[group_starts(keys[by])]
        rank[order[tied]] = starts + 1
        length *= 2


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each place in the suffix array, the length of the prefix shared with the suffix before it.

    Kasai's recurrence: stepping one byte ahead in the text shortens a shared prefix by one, unless the bytes
    before the two suffixes differ. Only those exceptions are compared, all at once and eight bytes at a time.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    before = np.empty(n, dtype=np.int64)
    before[order[1:]] = order[:-1]
    before[order[0]] = -1
    at = np.arange(n)
    fresh = (at == 0) | (before <= 0) | (text[at - 1] != text[np.maximum(before, 1) - 1])
    words = np.append(leading_words(text), np.uint64(0))
    shared = np.zeros(n, dtype=np.int64)
    left = np.flatnonzero(fresh & (before >= 0))
    while len(left):
        one, other = left + shared[left], before[left] + shared[left]
        differ = words[np.minimum(one, n)] ^ words[np.minimum(other, n)]
        same = np.full(len(left), 8)
        for k in range(7, -1, -1):
            same[(differ >> np.uint64(8 * (7 - k))) & np.uint64(255) != 0] = k
        shared[left] = np.minimum(shared[left] + same, n - np.maximum(left, before[left]))
        left = left[(same == 8) & (np.maximum(one, other) + 8 < n)]
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    return np.maximum(0, shared[last] - (at - last))[order]


def find_sorted(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` is among the sorted ``known`` ones, by binary search."""
    if not len(known):
        return np.zeros(len(keys), dtype=bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
