"""Removal of long byte strings that already stand earlier in the corpus, exactly and within bounded memory.

Strings of 100 bytes are compared by suffix arrays. So that all places of a string meet in one shard, each string
is dealt by an anchor: the 24 bytes in it with the least hash, which equal strings share at the same distance. The
neighbouring strings of one anchor form a piece of text. Three steps follow:

1. Every piece is looked up by anchor. A piece whose anchor stands nowhere else has no repeated string. Where all
   pieces of an anchor are equal, all but the earliest are repeats. Only the others need their text compared.
2. Those pieces are gathered by anchor into shards. Each shard gets a suffix array and its common prefixes; places
   with 100 bytes in common hold one string, and all but the earliest are repeats. Anchors with more text than a
   shard holds take several shards, merged by binary search of later strings among the sorted earlier ones.
3. The repeated strings of each document are cut out of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recweave.llm.suffixes import common_prefixes, find_sorted, suffix_array
from recweave.llm.wordbytes import chunks, range_hashes
from recweave.session import new_run_dir

LENGTH = 100
ANCHOR = 24
CHUNK_BYTES = 2_000_000
SHARD_BYTES = 1_000_000
PLACE_BITS = np.uint64(31)


def pieces_of(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Document, first and last string start, anchor and content hash of each piece of a chunk's documents.

    Within a string the anchor is the leftmost of the least hashes, so it depends on the string alone.
    """
    n = len(data) - length + 1
    if n <= 0:
        return tuple(np.zeros(0, dtype=t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(data) - ANCHOR + 1)
    hashes = range_hashes(data, at, at + ANCHOR)
    # The hash's high bits and then the place: the least such value in a window names the leftmost least hash.
    least = (hashes >> PLACE_BITS << PLACE_BITS) | at.astype(np.uint64)
    window, width = length - ANCHOR + 1, 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[: len(least) - step], least[step:])
        width += step
    anchor = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    starts = np.arange(n)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    whole = starts + length <= offsets[doc + 1]
    starts, doc, anchor = starts[whole], doc[whole], anchor[whole]
    if not len(starts):
        return pieces_of(data[:0], offsets[:1], length)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return doc[new], first - offsets[doc[new]], last - offsets[doc[new]], hashes[anchor[new]], range_hashes(data, first, last + length)


def repeated_starts(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Which string starts of a shard repeat an earlier one, and the places of its distinct strings in sorted order."""
    order = suffix_array(data)
    shared = common_prefixes(data, order)
    piece_end = offsets[np.searchsorted(offsets, order, side="right")]
    group = np.cumsum(shared < length)
    whole = order + length <= piece_end
    places, group = order[whole], group[whole]
    again = np.zeros(len(data), dtype=bool)
    if not len(places):
        return again, places
    new = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
    earliest = np.minimum.reduceat(places, new)
    again[places] = True
    again[earliest] = False
    return again, earliest


def runs(flags: np.ndarray) -> np.ndarray:
    """First and last place of each run of true flags, as rows."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return np.stack([edges[::2], edges[1::2] - 1], axis=1)


PIECE = pa.schema([("doc_id", pa.int64()), ("mark", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])
TEXTS = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("mark", pa.int64()), ("first", pa.int64()), ("text", pa.binary())])


def find_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All pieces of some documents; ``known`` marks those that repeat an earlier piece of the same batch."""
    for docs in batches:
        ids, marks = (docs.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "mark"))
        parts = []
        for row, data, offsets in chunks(docs.column("text"), CHUNK_BYTES):
            doc, first, last, anchor, content = pieces_of(data, offsets)
            parts.append((ids[row + doc], marks[row + doc], first, last, anchor.view(np.int64), content.view(np.int64)))
        if not parts:
            continue
        doc, mark, first, last, anchor, content = map(np.concatenate, zip(*parts, strict=True))
        order = np.lexsort((first, doc, content))
        start = np.maximum.accumulate(np.where(np.append(True, np.diff(content[order]) != 0)[: len(order)], np.arange(len(order)), 0))
        earliest = order[start]
        known = np.zeros(len(order), dtype=bool)
        known[order] = (doc[order] != doc[earliest]) | (first[order] != first[earliest])
        columns = [doc, mark, first, last, anchor, content, known]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*PIECE.names, "anchor", "content", "known"])


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of each piece that a document's ``open`` list names."""
    for docs in batches:
        rows = []
        for doc in docs.to_pylist():
            data = doc["text"].encode()
            rows += [(p["anchor"], doc["doc_id"], doc["mark"], p["first"], data[p["first"] : p["last"] + LENGTH]) for p in doc["open"]]
        columns = zip(*rows, strict=True) if rows else [[]] * len(TEXTS)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, TEXTS.types, strict=True)], schema=TEXTS)


def compare_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated strings among pieces that come sorted by anchor, document and place."""
    key, earlier = None, []
    before = None
    for batch in batches:
        place = np.stack([batch.column(c).to_numpy() for c in ("anchor", "doc_id", "mark", "first")], axis=1)
        # A row that the table holds twice is one document.
        fresh = np.append(before is None or (place[:1] != before).any(axis=1), (place[1:] != place[:-1]).any(axis=1))[: len(place)]
        before = place[-1:] if len(place) else before
        batch = batch.filter(pa.array(fresh.astype(bool)))
        for row, data, offsets in chunks(batch.column("text"), SHARD_BYTES):
            part = batch.slice(row, len(offsets) - 1)
            anchors = part.column("anchor").to_numpy()
            again, distinct = repeated_starts(data, offsets)
            of = anchors[np.searchsorted(offsets, distinct, side="right") - 1]
            if anchors[0] == key:  # this shard goes on with the anchor that ended the last one
                own = distinct[of == key]
                strings = range_hashes(data, own, own + LENGTH)
                for shard in earlier:
                    again[own[find_sorted(shard, strings)]] = True
            if anchors[-1] != key:
                key, earlier = anchors[-1], []
            own = distinct[of == key]
            earlier.append(np.sort(range_hashes(data, own, own + LENGTH)))
            found = runs(again)
            owner = np.searchsorted(offsets, found[:, 0], side="right") - 1
            shift = part.column("first").to_numpy()[owner] - offsets[owner]
            columns = [part.column(c).take(pa.array(owner)) for c in ("doc_id", "mark")]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(found[:, i] + shift) for i in (0, 1))], schema=PIECE)


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the list of repeated string starts by the byte spans they cover and the bytes that remain."""
    for docs in batches:
        spans, kept = [], []
        for text, found in zip(docs.column("text"), docs.column("_repeats"), strict=True):
            data, covered = (text.as_py() or "").encode(), []
            for first, last in sorted((r["first"], r["last"]) for r in found.as_py() or ()):
                if covered and first <= covered[-1][1]:
                    covered[-1][1] = max(covered[-1][1], last + LENGTH)
                else:
                    covered.append([first, last + LENGTH])
            ends = [0, *(x for span in covered for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(ends[::2], ends[1::2], strict=True)))
            spans.append([{"start": a, "end": b} for a, b in covered])
        rest = docs.drop_columns(["_repeats"])
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(spans, span), pa.array(kept, pa.binary())], names=[*rest.schema.names, "spans", "rest"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text and others) with ``spans``, the byte ranges that repeat earlier text, and the ``rest``.

    A byte is in a span when it belongs to a string of 100 bytes that also starts earlier: in a document with a smaller
    id, or earlier in the same one. Strings never cross documents and are judged on the whole input. ``rest`` holds the
    other bytes in order. Null, empty and short texts have no spans. Rows with a null id neither lose text nor take
    any; rows equal in id and text are one document and get the same result. Columns called ``spans`` or ``rest`` are
    replaced.
    """
    documents = documents.drop("spans", "rest")
    named = documents.where("doc_id is not null").withColumn("_mark", F.xxhash64("text"))
    texts = named.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("_mark").alias("mark"), "text")
    place = "doc_id long, mark long, first long, last long"
    found = texts.mapInArrow(find_pieces, f"{place}, anchor long, content long, known boolean")
    # Pieces known to repeat need no answer from the others of their anchor, so they are dealt out evenly.
    dealt = found.withColumn("deal", F.when(F.col("known"), F.xxhash64("doc_id", "first")).otherwise(F.col("anchor")))
    same = Window.partitionBy("deal", "known")
    dealt = dealt.select(
        *found.columns,
        (F.min("content").over(same) != F.max("content").over(same)).alias("open"),
        F.min(F.struct("doc_id", "first")).over(same).alias("earliest"),
    )
    later = F.col("known") | (F.col("earliest") != F.struct("doc_id", "first"))
    dealt = dealt.where((F.col("open") & ~F.col("known")) | later).withColumn("open", F.col("open") & ~F.col("known"))
    path = new_run_dir(documents.sparkSession, "repeated-pieces")
    dealt.select("doc_id", "mark", "first", "last", "anchor", "open").write.parquet(path)
    pieces = documents.sparkSession.read.parquet(path)

    doc = ["doc_id", "mark"]
    open_pieces = pieces.where("open").groupBy(*doc).agg(F.collect_list(F.struct("anchor", "first", "last")).alias("open"))
    texts_open = texts.join(open_pieces, doc).select(*doc, "text", "open")
    cut = texts_open.mapInArrow(cut_pieces, "anchor long, doc_id long, mark long, first long, text binary")
    shards = cut.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "mark", "first")
    repeats = pieces.where("not open").select(*PIECE.names).union(shards.mapInArrow(compare_pieces, place))
    repeats = repeats.groupBy(*doc).agg(F.collect_list(F.struct("first", "last")).alias("_repeats"))
    repeats = repeats.withColumnsRenamed({"doc_id": "_doc", "mark": "_of"})
    whole = named.join(repeats, (F.col("doc_id") == F.col("_doc")) & (F.col("_mark") == F.col("_of")), "left")
    whole = whole.select(*documents.columns, "_repeats")
    nameless = documents.where("doc_id is null").withColumn("_repeats", F.lit(None).cast(whole.schema["_repeats"].dataType))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return whole.union(nameless).mapInArrow(cut_out, f"{schema}, spans array<struct<start: long, end: long>>, rest binary")
