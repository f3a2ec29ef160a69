"""Spelling variants: words of a corpus that differ by one letter, grouped under their most common form.

Words are arranged in a trie by how often they hold the letters of one group after another; the root tells their
length. One inserted, deleted or replaced letter changes these counts by one surplus and one deficit at most, so a
search that may spend one of each reaches all near words. Words at the leaves it ends in are compared letter by letter.

The upper levels of the trie deal the words to tasks. A word goes to the one place where it is an entry, and as a query
to those upper counts that one surplus and one deficit can lead to. Two such counts always differ in a fixed direction,
so only one of two words visits the other, and a task holds the entries of its part of the trie only.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recweave.session import cut_lineage

LEAST_LETTERS = 6
LEAST_COUNT = 5
DOMINANCE = 5
# Letters from common to rare. Groups take them in turn, so that the upper levels tell the most words apart.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
GROUPS = 14
DEALT = 4  # groups whose counts, with the length, deal the words to tasks
BITS = 4  # of a count; higher counts are kept as the highest, which an edit still moves by one at most
LENGTH_BITS = 7
COUNTED_WORDS = 500_000

WORD = re.compile(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}")
DEAL = pa.schema([("part", pa.int64()), ("query", pa.bool_()), ("surplus", pa.bool_()), ("deficit", pa.bool_()), ("word", pa.string()), ("n", pa.int64())])
NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and counts of a task's texts; counts are sent on whenever the table of words is full."""
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    for docs in batches:
        for text in docs.column("text"):
            # Only ASCII letters have another case as bytes.
            counts.update(WORD.findall((text.as_py() or "").encode().lower().decode()))
            if len(counts) >= COUNTED_WORDS:
                yield counted()
                counts.clear()
    yield counted()


def group_table() -> np.ndarray:
    """The letter group of each character up to U+00FF."""
    return np.array([(LETTERS.index(chr(c)) if chr(c) in LETTERS else c) % GROUPS for c in range(256)])


def letter_counts(words: list[str]) -> np.ndarray:
    """Length and letter-group counts of each word, one row for each word."""
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    length = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    cell = np.repeat(np.arange(len(words)) * GROUPS, length) + group_table()[letters]
    groups = np.bincount(cell, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
    return np.column_stack([np.minimum(length, (1 << LENGTH_BITS) - 2), np.minimum(groups, (1 << BITS) - 1)])


def packed(key: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A key followed by counts, as one number that sorts like them."""
    for count in counts.T:
        key = (key << BITS) | count
    return key


def detours() -> list[tuple[tuple[int, ...], bool, bool]]:
    """Changes of length and upper counts that one edit can make, in one direction, and whether it may still add or take."""
    out = []
    for change in product((-1, 0, 1), repeat=DEALT + 1):
        more, fewer = change[1:].count(1), change[1:].count(-1)
        surplus, deficit = (change[0] >= 0) - more, (change[0] <= 0) - fewer
        if surplus >= 0 and deficit >= 0 and change >= (0,) * len(change):
            out.append((change, surplus > 0, deficit > 0))
    return out


def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word as an entry of its own part of the trie and as a query to every part that an edit can lead to."""
    for rows in batches:
        if not rows.num_rows:
            continue
        counts = letter_counts(rows.column("word").to_pylist())[:, : DEALT + 1]
        plans = [((0,) * (DEALT + 1), False, False, False), *((change, True, *budget) for change, *budget in detours())]
        for change, query, surplus, deficit in plans:
            target = counts + np.array(change)
            there = np.flatnonzero((target >= 0).all(axis=1) & (target[:, 1:] < 1 << BITS).all(axis=1))
            part = packed(target[there, 0], target[there, 1:])
            flags = [pa.array(np.full(len(there), flag)) for flag in (query, surplus, deficit)]
            words = rows.take(pa.array(there))
            yield pa.RecordBatch.from_arrays([pa.array(part), *flags, words.column("word"), words.column("n")], schema=DEAL)


def word_ends(words: list[str]) -> np.ndarray:
    """The first and the last three letters of each word as two numbers; one edit leaves one of them as it is."""
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).astype(np.int64)
    end = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)))
    places = np.stack([np.append(0, end)[:-1], end - 3])
    return letters[places] << 16 | letters[places + 1] << 8 | letters[places + 2]


def one_edit(one: str, other: str) -> bool:
    """Whether one inserted, deleted or replaced letter makes two different words equal."""
    if len(one) > len(other):
        one, other = other, one
    for at, (a, b) in enumerate(zip(one, other, strict=False)):
        if a != b:
            return one[at + (len(one) == len(other)) :] == other[at + 1 :]
    return len(other) == len(one) + 1


class CountTrie:
    """Entries sorted by their counts: a node is the range of entries that share the counts down to its level."""

    def __init__(self, part: np.ndarray, words: list[str], n: np.ndarray) -> None:
        self.below = GROUPS - DEALT
        keys = packed(part, letter_counts(words)[:, DEALT + 1 :])
        order = np.argsort(keys, kind="stable")
        self.sorted, self.words, self.n = keys[order], [words[i] for i in order], n[order].tolist()
        self.ends = word_ends(self.words)

    def search(self, part: np.ndarray, counts: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Queries with first and last entry of each leaf they reach, depth first; many queries go down together."""

        def descend(level: int, node: np.ndarray, query: np.ndarray, more: np.ndarray, fewer: np.ndarray) -> Iterator[tuple]:
            width = BITS * (self.below - level)
            first = np.searchsorted(self.sorted, node << width)
            last = np.searchsorted(self.sorted, (node + 1) << width)
            live = np.flatnonzero(first < last)
            if not len(live):
                return
            if level == self.below:
                yield query[live], first[live], last[live]
                return
            node, query, more, fewer = node[live], query[live], more[live], fewer[live]
            count = counts[query, DEALT + 1 + level]
            yield from descend(level + 1, (node << BITS) | count, query, more, fewer)
            up = np.flatnonzero(more & (count < (1 << BITS) - 1))
            yield from descend(level + 1, (node[up] << BITS) | (count[up] + 1), query[up], np.zeros(len(up), dtype=bool), fewer[up])
            down = np.flatnonzero(fewer & (count > 0))
            yield from descend(level + 1, (node[down] << BITS) | (count[down] - 1), query[down], more[down], np.zeros(len(down), dtype=bool))

        yield from descend(0, part, np.arange(len(part)), surplus, deficit)


def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words, each pair in both directions, from rows that come with all entries first."""
    entries, trie = [], None
    for rows in batches:
        query = rows.column("query").to_numpy(zero_copy_only=False)
        entries += [rows.filter(pa.array(~query))] if not query.all() else []
        rows = rows.filter(pa.array(query))
        if not rows.num_rows or not entries:
            continue
        if trie is None:
            held = pa.Table.from_batches(entries)
            trie = CountTrie(held["part"].to_numpy(), held["word"].to_pylist(), held["n"].to_numpy())
        part, surplus, deficit = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("part", "surplus", "deficit"))
        words, n = rows.column("word").to_pylist(), rows.column("n").to_pylist()
        ends, own_part, found = word_ends(words), surplus & deficit, []
        for who, first, last in trie.search(part, letter_counts(words), surplus, deficit):
            size = last - first
            query = np.repeat(who, size)
            entry = np.arange(len(query)) + np.repeat(first - np.append(0, np.cumsum(size)[:-1]), size)
            alike = np.flatnonzero((ends[:, query] == trie.ends[:, entry]).any(axis=0))
            for i, j in zip(query[alike].tolist(), entry[alike].tolist(), strict=True):
                word, near = words[i], trie.words[j]
                # Words of one part are queries of each other, so one direction is enough.
                if (word < near or not own_part[i]) and one_edit(word, near):
                    found += [(word, near, trie.n[j]), (near, word, n[i])]
        columns = zip(*found, strict=True) if found else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, NEAR.types, strict=True)], schema=NEAR)


def near_words(words: DataFrame) -> DataFrame:
    """word, near and near_n for all ordered pairs of near words among distinct ``words`` (word, n)."""
    dealt = words.mapInArrow(deal, "part long, query boolean, surplus boolean, deficit boolean, word string, n long")
    return dealt.repartition("part").sortWithinPartitions("query").mapInArrow(search, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """word and ``root``, the end of its chain of forms. Chains are short, as counts grow along them."""
    roots = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        if longer.where("further is not null").isEmpty():
            return roots
        roots = longer.drop("further")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of all texts with the form they are a variant of: word, form, root, n, n_near and form_n.

    Words are longest runs of ASCII letters and characters from U+00C0 to U+00FF, with ASCII letters in lower case, of
    at least six letters and five occurrences (``n``). ``form`` is the most frequent of the ``n_near`` words that one
    inserted, deleted or replaced letter leads to, the first in code-point order if several are, provided it is at
    least five times as frequent as the word; otherwise it is null. ``root`` is the last of a chain of forms, or the
    word itself. Null and empty texts hold no words, and an empty table gives an empty result.
    """
    counted = documents.select("text").mapInArrow(count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = cut_lineage(counted.where(F.col("n") >= LEAST_COUNT))
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    )
    dominant = -F.col("best.n") >= DOMINANCE * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word",
        F.when(dominant, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(dominant, -F.col("best.n")).alias("form_n"),
    )
    judged = cut_lineage(judged)
    roots = last_forms(judged.where("form is not null"))
    named = judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
    return named.select("word", "form", "root", "n", "n_near", "form_n")
