"""Language-model scores of documents: a smoothed two-word model, walked as an automaton with failure arcs.

The model has a state for each word that training text continues, and a root. A state's arcs lead on by the words
seen after it; every other word takes the failure arc, at a price, to the root, whose arcs hold single words. One pass
from left to right over a text carries the state along and adds up the arcs' log-probabilities.

No task ever holds the whole model. Documents are dealt into shards, and each shard asks for the counts of just the
words and word pairs in it: it sends its own counts to buckets of the key space, which add them up and answer with the
sums in the same order. What is gathered grows with the corpus, while shards and buckets keep their size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recweave.llm.wordbytes import LOWER, chunks, mix, range_hashes, word_spans

SHARD_BYTES = 12_000_000
CHUNK_BYTES = 2_000_000
END = np.uint64(0x5DEECE66D1234567)
PAIR = np.uint64(0xD1342543DE82EF95)
KEY_BYTES = 6
KINDS = ["words", "pairs"]
# Words that the single-word model counts for in every state, and the count added to each single word.
PRIOR = 50.0
ADDED = 0.1


@dataclass(frozen=True)
class Tokens:
    """The tokens of a shard in reading order: words and an end after each document."""

    words: np.ndarray
    pairs: np.ndarray
    document: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> Tokens:
        hashes, owners = [], []
        for row, data, offsets in chunks(texts, CHUNK_BYTES):
            data = LOWER[data]
            begin, end, doc = word_spans(data, offsets)
            ends = np.searchsorted(doc, np.arange(len(offsets) - 1), side="right")
            hashes.append(np.insert(range_hashes(data, begin, end), ends, END))
            owners.append(row + np.insert(doc, ends, np.arange(len(offsets) - 1)))
        words = np.concatenate(hashes)
        # Each document starts from the state after an end.
        before = np.concatenate([[END], words[:-1]])
        return cls(words, mix(before * PAIR + words), np.concatenate(owners))


def counted(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, how often each occurs in training text, and the place of every key among them."""
    distinct, place = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(place[training], minlength=len(distinct)), place


def planes(counts: np.ndarray) -> bytes:
    """Counts as 64-bit numbers with all lowest bytes first, then all next ones: mostly zeros, which compress away."""
    return counts.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(content: bytes) -> np.ndarray:
    return np.frombuffer(content, dtype=np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def packed(keys: np.ndarray, counts: np.ndarray, shard: int, kind: int, bits: int) -> list[tuple]:
    """Sorted keys and their counts as one row for each bucket, that is, each value of the keys' first bits."""
    edges = np.searchsorted(keys >> np.uint64(64 - bits), np.arange((1 << bits) + 1, dtype=np.uint64))
    short = keys.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
    spans = enumerate(zip(edges, edges[1:], strict=False))
    return [(b, shard, kind, short[i:j].tobytes(), planes(counts[i:j])) for b, (i, j) in spans if i < j]


def kept_bits(bits: int) -> np.uint64:
    """The bits of a key that survive packing: those that name its bucket, and its last bytes."""
    return np.uint64((2**bits - 1 << 64 - bits) | (2 ** (8 * KEY_BYTES) - 1))


def unpacked(keys: bytes, bucket: int, bits: int) -> np.ndarray:
    """The keys of a packed row, with the bucket's bits in their place."""
    short = np.frombuffer(keys, dtype=np.uint8).reshape(-1, KEY_BYTES)
    wide = np.zeros((len(short), 8), dtype=np.uint8)
    wide[:, :KEY_BYTES] = short
    known = np.uint64((1 << (64 - bits)) - 1)
    return (wide.view("<u8").ravel() & known) | np.uint64(bucket << (64 - bits))


PLACE = [("bucket", pa.int32()), ("shard", pa.int32()), ("kind", pa.int32())]
ANSWER = pa.schema([*PLACE, ("counts", pa.binary())])
PACKED = pa.schema([*PLACE, ("keys", pa.binary()), ("counts", pa.binary())])
ANSWER_SQL = "bucket int, shard int, kind int, counts binary"
PACKED_SQL = "bucket int, shard int, kind int, keys binary, counts binary"


def as_table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(schema)
    return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def scored(documents: DataFrame, held_out) -> DataFrame:
    """Train on the rows of ``documents`` (doc_id, text) where the column ``held_out`` is false; score every row.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (single words with 0.1 added to each count) and score (the two-word model), both as log10 of the
    text's probability. In a state seen c times, a word that followed it n times has the probability
    (n + 50 p) / (c + 50), with p from the single-word model; its failure arc costs 50 / (c + 50).

    A-Z count as a-z. A null or empty text is an end alone. Null and repeated ids are scored like others.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    bits = max(1, int(shards - 1).bit_length())
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(shards)).cast("int"))

    def ask(docs: pa.Table, kinds: list[str]) -> pa.Table:
        tokens, training = Tokens.of(docs["text"]), ~docs["held_out"].to_numpy()
        training, shard, out = training[tokens.document], docs["shard"][0].as_py(), []
        for kind, name in enumerate(kinds):
            keys, counts, _ = counted(getattr(tokens, name) & kept_bits(bits), training)
            out += packed(keys, counts, shard, kind, bits)
        return as_table(out, PACKED)

    def together(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Corpus counts of a bucket's keys, and the place of every asked key among them; kinds share the key space."""
        bucket = asked["bucket"][0].as_py()
        keys = np.concatenate([unpacked(k.as_py(), bucket, bits) for k in asked["keys"]])
        counts = np.concatenate([from_planes(c.as_py()) for c in asked["counts"]])
        _, place = np.unique(keys, return_inverse=True)
        return np.bincount(place, weights=counts).astype(np.int64), place

    def total(asked: pa.Table) -> pa.Table:
        sums, _ = together(asked)
        return pa.table({"tokens": pa.array([int(sums.sum())]), "known": pa.array([int((sums > 0).sum())])})

    def answer(asked: pa.Table) -> pa.Table:
        """The corpus counts of each shard's keys, in the order in which it asked."""
        sums, place = together(asked)
        ends = np.cumsum([len(k.as_py()) // KEY_BYTES for k in asked["keys"]])
        counts = [planes(sums[part]) for part in np.split(place, ends[:-1])]
        return asked.select([name for name, _ in PLACE]).append_column("counts", pa.array(counts, pa.binary()))

    def ask_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in batches:
            if docs.num_rows:
                yield from ask(pa.Table.from_batches([docs]), KINDS[:1]).to_batches()

    by_shard = rows.groupBy("shard")
    words = rows.mapInArrow(ask_words, PACKED_SQL)
    sums = words.groupBy("bucket").applyInArrow(total, "tokens long, known long").agg(F.sum("tokens"), F.sum("known")).first()
    train_tokens, known_words = (int(x or 0) for x in sums)
    scale = np.log10(train_tokens + ADDED * (known_words + 1))

    def walk(docs: pa.Table, answers: pa.Table) -> pa.Table:
        if not docs.num_rows:
            return as_table([], SCORES)
        tokens, training = Tokens.of(docs["text"]), ~docs["held_out"].to_numpy()
        training = training[tokens.document]
        answers = answers.sort_by("bucket")

        def arcs(kind: int) -> np.ndarray:
            """Corpus counts of the tokens or pairs, from the answers of the buckets in key order."""
            _, _, place = counted(getattr(tokens, KINDS[kind]) & kept_bits(bits), training)
            mine = answers.filter(pc.equal(answers["kind"], kind))
            return np.concatenate([from_planes(c.as_py()) for c in mine["counts"]])[place].astype(np.float64)

        count = arcs(0)
        single = np.log10(count + ADDED) - scale
        end = tokens.words == END
        # The state before a token is the token before it; ends are all one state.
        state = np.concatenate([[count[end][0]], count[:-1]])
        follows = arcs(1)
        failure = np.log10(PRIOR) - np.log10(state + PRIOR) + single
        weight = np.where(follows > 0, np.log10((follows + PRIOR * 10.0**single) / (state + PRIOR)), failure)

        def add(values: np.ndarray) -> np.ndarray:
            return np.bincount(tokens.document, weights=values, minlength=docs.num_rows)

        n, n_known = (add(x).astype(np.int64) for x in (np.ones(len(count)), count > 0))
        train = np.full(docs.num_rows, train_tokens)
        columns = [docs["doc_id"], docs["held_out"], n, n_known, train, add(single), add(weight)]
        return pa.table(columns, schema=SCORES)

    asked = by_shard.applyInArrow(lambda docs: ask(docs, KINDS), PACKED_SQL)
    answers = asked.groupBy("bucket").applyInArrow(answer, ANSWER_SQL)
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return by_shard.cogroup(answers.groupBy("shard")).applyInArrow(walk, schema)


SCORES = pa.schema(
    [("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64())]
    + [("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]
)
