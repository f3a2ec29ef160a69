"""Stretches of text that repeat with a fixed period, found as maximal pairs of equal word sequences.

A run is a stretch of words with smallest period q, at least four periods and six words long, that no neighbouring
word continues. Its words from the first and from the second period on are equal for all but one period of its length,
and differ before and after: two places q apart that form a maximal pair. Read the other way round, every maximal pair
whose common words are at least three times as many as the words between its places is a run, with nothing left to
extend. The pairs come from the tree of common prefixes of a suffix array over words:

1. Only five words that stand twice in a document can belong to such a pair, so all other text is left out.
2. The intervals of the tree are closed bottom-up. Each keeps the places of its words in order, every place in the
   class of the word on its left. When two intervals join, places of different classes that become neighbours are
   maximal pairs. A run's second place is always the next one, as a place between would give a smaller period.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recweave.llm.wordbytes import MULTIPLIER, chunks, mix, range_hashes, word_spans

LEAST_WORDS = 6
LEAST_PERIODS = 4
# The fewest words that the places of a run have in common: one period less than six words of period one.
COMMON = LEAST_WORDS - 1
CHUNK_BYTES = 4_000_000
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def repeated_text(words: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretches made of word sequences that stand twice in a document, each with a number of its own after it.

    Returns the symbols and, for each, the place of its word, or -1 after a stretch. Words of different documents are
    different symbols.
    """
    words = mix(words ^ mix(doc.astype(np.uint64)))
    starts = np.arange(max(0, len(words) - COMMON + 1))
    starts = starts[doc[starts] == doc[starts + COMMON - 1]]
    key = np.zeros(len(starts), dtype=np.uint64)
    for k in range(COMMON):
        key = key * np.uint64(MULTIPLIER) + words[starts + k]
    _, which, count = np.unique(key, return_inverse=True, return_counts=True)
    again = starts[count[which] > 1]
    edges = np.bincount(again, minlength=len(words) + 1) - np.bincount(again + COMMON, minlength=len(words) + 1)
    kept = np.flatnonzero(np.cumsum(edges[: len(words)]) > 0)
    if not len(kept):
        return kept, kept
    new = np.append(True, (np.diff(kept) > 1) | (np.diff(doc[kept]) > 0))
    stretch = np.cumsum(new) - 1
    n = int(stretch[-1]) + 1
    at = np.arange(len(kept)) + stretch
    place = np.full(len(kept) + n, -1)
    place[at] = kept
    text = np.zeros(len(place), dtype=np.int64)
    text[at] = n + np.unique(words[kept], return_inverse=True)[1]
    text[place < 0] = np.arange(n)
    return text, place


def sorted_suffixes(text: np.ndarray) -> np.ndarray:
    """The suffixes of a sequence of numbers in order; the compared length doubles until all are told apart."""
    rank, length = np.unique(text, return_inverse=True)[1], 1
    while True:
        follow = np.zeros(len(text), dtype=np.int64)
        follow[:-length] = rank[length:] + 1
        key = rank * (len(text) + 1) + follow
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.cumsum(np.append(0, np.diff(key[order]) > 0))
        if rank[order[-1]] == len(text) - 1:
            return order
        length *= 2


def shared_lengths(text: list[int], order: list[int]) -> list[int]:
    """For each suffix in order, how many numbers it begins with like the one before it (Kasai's recurrence)."""
    rank, shared, common = [0] * len(text), [0] * len(text), 0
    for r, at in enumerate(order):
        rank[at] = r
    for at, r in enumerate(rank):
        if r:
            other = order[r - 1]
            while text[at + common] == text[other + common]:
                common += 1
            shared[r] = common
        common -= common > 0
    return shared


def maximal_pairs(order: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """(place, period, common words) of each run; ``left`` is the class of each place: the word on its left."""
    intervals: list[tuple[int, list[int]]] = []

    def join(one: list[int], other: list[int], common: int) -> Iterator[tuple[int, int, int]]:
        """Put the second list of places into the first; return the pairs of neighbours from both."""
        if len(other) * 16 < len(one):
            for place in other:
                insort(one, place)
        else:
            one += other
            one.sort()
        joined = set(other)
        for place in other:
            at = bisect_left(one, place)
            for near in one[max(0, at - 1) : at + 2]:
                period = abs(near - place)
                long = period * (LEAST_PERIODS - 1) <= common and period + common >= LEAST_WORDS
                if long and near not in joined and left[near] != left[place]:
                    yield min(near, place), period, common

    for r in range(1, len(order) + 1):
        places, common = [order[r - 1]], shared[r] if r < len(order) else 0
        while intervals and intervals[-1][0] >= common:
            depth, group = intervals.pop()
            if len(group) < len(places):
                group, places = places, group
            yield from join(group, places, depth)
            places = group
            if depth == common:
                break
        if common >= COMMON:
            intervals.append((common, places))


def runs_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Document, start, length and period of each run of a chunk of documents, in this order."""
    begin, end, doc = word_spans(data, offsets)
    words = range_hashes(data, begin, end)
    text, place = repeated_text(words, doc)
    if not len(text):
        return np.zeros((0, 4), dtype=np.int64)
    # The first word of a document has no word on its left, which is a class of its own.
    left = np.append(np.uint64(0), words[:-1])
    left[np.append(True, np.diff(doc) > 0)] = 0
    order = sorted_suffixes(text)
    shared = shared_lengths(text.tolist(), order.tolist())
    found = np.array([*maximal_pairs(order.tolist(), shared, left[place].tolist())], dtype=np.int64).reshape(-1, 3)
    at, period, common = place[found[:, 0]], found[:, 1], found[:, 2]
    first_word = np.searchsorted(doc, doc[at])
    rows = np.stack([doc[at], at - first_word, common + period, period], axis=1)
    return np.unique(rows, axis=0)


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its runs and by the words that no run repeats."""
    for docs in batches:
        runs: list[list] = [[] for _ in range(docs.num_rows)]
        for row, data, offsets in chunks(docs.column("text"), CHUNK_BYTES):
            for doc, start, length, period in runs_of(data, offsets).tolist():
                runs[row + doc].append({"start": start, "length": length, "period": period})
        collapsed = []
        for text, found in zip(docs.column("text"), runs, strict=True):
            words = (text.as_py() or "").encode().split()
            found.sort(key=lambda run: (run["start"], run["period"]))
            if found:
                again = np.zeros(len(words) + 1, dtype=np.int64)
                for run in found:
                    again[run["start"] + run["period"]] += 1
                    again[run["start"] + run["length"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(again[:-1]) == 0)]
            collapsed.append(b" ".join(words).decode())
        rest = docs.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(runs, RUNS), pa.array(collapsed, pa.string())], names=[*rest.schema.names, "runs", "collapsed"])


def collapsed_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed`` in place of ``text``; rows are judged one by one, without a shuffle.

    ``runs`` lists start (word number from 0), length and period, all in words, by start and then period.
    ``collapsed`` has the words that are in no run, or only in the first period of their runs, joined by one space.
    Words are separated by space, tab, line feed, vertical tab, form feed or carriage return. A null or empty text has
    no runs and an empty ``collapsed``. Columns called ``runs`` or ``collapsed`` are replaced.
    """
    documents = documents.drop("runs", "collapsed")
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text"]
    schema = ", ".join([*kept, "runs array<struct<start: long, length: long, period: long>>", "collapsed string"])
    return documents.mapInArrow(collapse, schema)
