"""Packing documents into training sequences of a fixed token capacity, with as few sequences as possible."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recweave.llm.ranking import range_count, unit_hash, with_rank
from recweave.llm.vocabularies import WordPieces, resident, shipped, vocabulary_path
from recweave.session import cut_lineage

CAPACITY = 4096
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY, end_id: int = 1) -> DataFrame:
    """Cut each document's tokens, with ``end_id`` after them, into pieces of ``capacity``; the last may be shorter.

    Returns doc_id, piece (from 0), start (the document's ids before it), length and the CRC-32 of the ids as
    little-endian unsigned 32-bit numbers. A null or empty text is the end id alone.
    """
    shared = shipped(documents.sparkSession, vocabulary or vocabulary_path("word_bpe_49k.json"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = resident(WordPieces, shared)
        for docs in batches:
            rows = []
            for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True):
                ids = encoder.ids(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return documents.select("doc_id", "text").mapInPandas(cut, PIECE)


class LengthIndex:
    """How many pieces of each length are left, with their lengths also as a bit set for complement searches."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = {n: c for n, c in counts.items() if c > 0}
        self.capacity = capacity
        self.bits = sum(1 << n for n in self.left)
        self.mirror = sum(1 << (capacity - n) for n in self.left)

    def take(self, length: int, count: int = 1) -> None:
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]
            self.bits ^= 1 << length
            self.mirror ^= 1 << (self.capacity - length)

    def put(self, length: int, count: int = 1) -> None:
        if length not in self.left:
            self.left[length] = 0
            self.bits ^= 1 << length
            self.mirror ^= 1 << (self.capacity - length)
        self.left[length] += count

    def largest(self, limit: int) -> int:
        """The largest length left that is at most ``limit``, or 0."""
        return max(0, (self.bits & ((1 << (limit + 1)) - 1)).bit_length() - 1)

    def pair(self, gap: int) -> tuple[int, ...]:
        """Two lengths left that add up to ``gap``: bit n of the mirrored set, moved by the gap, is length gap - n."""
        both = self.bits & ((1 << gap) - 2) & (self.mirror >> (self.capacity - gap))
        if gap % 2 == 0 and self.left.get(gap // 2, 0) == 1:
            both &= ~(1 << (gap // 2))
        if not both:
            return ()
        long = both.bit_length() - 1
        return (long, gap - long)

    def complement(self, gap: int) -> tuple[int, ...]:
        """One, two or three lengths left that fill ``gap`` exactly, longest first."""
        if gap in self.left:
            return (gap,)
        if found := self.pair(gap):
            return found
        first = self.largest(gap - 2)
        while first * 3 >= gap and first:
            self.take(first)
            rest = self.pair(gap - first)
            self.put(first)
            if rest:
                return (first, *rest)
            first = self.largest(first - 1)
        return ()


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each, using every counted piece once.

    A pattern starts with the longest length left. Its gap is filled exactly by one, two or three lengths
    when they exist; otherwise the longest length that fits goes in and the search repeats. A pattern is used
    as often as the counts allow, so the work depends on the number of distinct lengths, not of pieces.
    """
    index, patterns = LengthIndex(counts, capacity), []
    while index.left:
        pattern, gap = [], capacity
        while gap:
            exact = index.complement(gap) if pattern else ()
            best = exact or tuple(n for n in [index.largest(gap)] if n)
            if not best:
                break
            for n in best:
                index.take(n)
            pattern += best
            gap -= sum(best)
        times = 1 + min(index.left.get(n, 0) // pattern.count(n) for n in set(pattern))
        if times > 1:
            for n in pattern:
                index.take(n, times - 1)
        patterns.append((tuple(pattern), times))
    return patterns


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` (with doc_id, piece and length) a ``sequence_id`` and an ``offset`` in it.

    Only the counts of the at most ``capacity`` lengths reach the driver. The plan made from them tells which
    ranks among the pieces of a length go to which sequences; pieces are numbered within their length on the
    cluster and look their place up. Lengths must lie between 1 and ``capacity``. An empty table stays empty.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    used: dict[int, int] = dict.fromkeys(counts, 0)
    slots, sequence = [], 0
    for pattern, times in plan(counts, capacity):
        offset = 0
        for length in pattern:
            slots.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    by_length: dict[int, list] = {}
    for length, *slot in slots:
        by_length.setdefault(length, []).append(slot)
    places = spark.sparkContext.broadcast({n: np.array(v, dtype=np.int64).T for n, v in by_length.items()})

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.zeros((2, len(rows)), dtype=np.int64)
            rank = rows["_rank"].to_numpy()
            for length, at in rows.groupby("length").indices.items():
                first, start, offset = places.value[length]
                slot = np.searchsorted(first, rank[at], side="right") - 1
                found[:, at] = start[slot] + rank[at] - first[slot], offset[slot]
            yield rows.drop(columns="_rank").assign(sequence_id=found[0], offset=found[1])

    ranges = range_count(pieces, sum(counts.values()))
    spread = pieces.withColumn("_spread", unit_hash("doc_id", "piece"))
    ranked = with_rank(spread, ["length"], "_spread", ["doc_id", "piece"], ranges, "_rank").drop("_spread")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInPandas(look_up, f"{schema}, sequence_id long, offset long")


def packed_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole documents, cut those over ``capacity`` and pack the pieces; one row for each piece."""
    return pack(cut_lineage(token_pieces(documents, vocabulary, capacity)), capacity)
