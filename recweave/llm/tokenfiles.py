"""Token ids of whole corpora in seekable zstandard files, from which single documents can be read.

A file holds the documents of one range of ids, each as a zstandard frame of its own with its own checksum:

    frame of document 0 | frame of document 1 | ... | skippable frame with the document ids | seek table

A frame decompresses to little-endian unsigned 32-bit token ids. The seek table is the one of the zstandard seekable
format: a skippable frame with the sizes of all frames before it, whose last bytes tell how many there are. Any
zstandard decoder reads the whole file; a reader of single documents fetches the tail and then only their frames.

The folder also holds ``manifest``, a Parquet table with one row for each file. Only files that it names count, so what
a lost or repeated task has left behind is never read.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.byteids import ByteIds
from recweave.llm.vocabularies import resident, shipped, vocabulary_path

END_ID = 2
LEVEL = 3
# A file is closed once it holds this many ids (1 GB of them before compression); a document never spans files.
FILE_IDS = 1 << 28
BATCH_BYTES = 8_000_000

SKIPPABLE, SEEK_TABLE, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
TAIL = struct.Struct("<IBI")  # number of frames, descriptor (0: no checksums in the table), magic number
MANIFEST = pa.schema(
    [("position", pa.int64()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64()), ("first_doc", pa.int64()), ("last_doc", pa.int64())]
)
DOCUMENT = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as Spark writes them, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


class TokenFile:
    """A file being written; nothing but the sizes and ids of its documents stays in memory."""

    def __init__(self, folder: str, position: int) -> None:
        self.name, self.position = f"tokens-{uuid.uuid4().hex}.zst", position
        files, root = store(folder)
        files.create_dir(root, recursive=True)
        self.out = files.open_output_stream(f"{root}/{self.name}", compression=None)
        self.frames = zstandard.ZstdCompressor(level=LEVEL, write_checksum=True, write_content_size=True)
        self.docs: list[int | None] = []
        self.sizes: list[tuple[int, int]] = []
        self.ids = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.frames.compress(ids)
        self.out.write(frame)
        self.docs.append(doc_id)
        self.sizes.append((len(frame), len(ids)))
        self.ids += len(ids) // 4

    def close(self) -> dict:
        """Write the document ids and the seek table; return the file's row of the manifest."""
        known = [i for i in self.docs if i is not None]
        names = struct.pack("<Q", len(self.docs) - len(known)) + np.array(known, dtype="<i8").tobytes()
        self.out.write(struct.pack("<II", SKIPPABLE, len(names)) + names)
        table = np.array([*self.sizes, (len(names) + 8, 0)], dtype="<u4").tobytes()
        tail = TAIL.pack(len(self.sizes) + 1, 0, SEEK_END)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(table) + len(tail)) + table + tail)
        self.out.close()
        ends = (known[0], known[-1]) if known else (None, None)
        return dict(zip(MANIFEST.names, (self.position, self.name, len(self.docs), self.ids, *ends), strict=True))


def write_token_files(documents: DataFrame, folder: str, vocabulary: str | None = None, end_id: int = END_ID) -> None:
    """Write the token ids of every row's text, each text followed by ``end_id``, in ascending order of doc_id.

    A null text counts as empty and is the end id alone. Rows with a null id come first; rows with the same id stand
    in the order of a hash of their texts, and all are kept. Other columns are ignored. An empty table gives an empty
    manifest. ``folder`` must be new and within reach of all executors.
    """
    shared = shipped(documents.sparkSession, vocabulary or vocabulary_path("byte_bpe_50k.json"))
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, rows = resident(ByteIds, shared), None, []
        position = TaskContext.get().partitionId() << 32
        for docs in batches:
            for doc_id, text in zip(docs.column("doc_id").to_pylist(), docs.column("text"), strict=True):
                file = file or TokenFile(folder, position + len(rows))
                file.add(doc_id, encoder.ids(text.as_py() or "") + end)
            if file and file.ids >= FILE_IDS:
                rows.append(file.close())
                file = None
        if file:
            rows.append(file.close())
        yield pa.RecordBatch.from_pylist(rows, schema=MANIFEST)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text").asc()]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = texts.repartitionByRange(*order).sortWithinPartitions(*order)
    files = ordered.mapInArrow(write, "position long, file string, documents long, ids long, first_doc long, last_doc long")
    files.write.parquet(f"{folder}/manifest")


def in_batches(rows: Iterator[tuple[int | None, int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Rows of DOCUMENT as record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(dict(zip(DOCUMENT.names, row, strict=True)))
        size += len(row[2])
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=DOCUMENT)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema=DOCUMENT)


class TokenReader:
    """Documents of one file by their place in it; only the tail and the frames asked for are fetched."""

    def __init__(self, folder: str, name: str) -> None:
        files, root = store(folder)
        self.source = files.open_input_file(f"{root}/{name}")
        size = self.source.size()
        frames, _, magic = TAIL.unpack(self.source.read_at(TAIL.size, size - TAIL.size))
        if magic != SEEK_END:
            raise ValueError(f"{name} does not end in a seek table")
        table = self.source.read_at(8 * frames, size - TAIL.size - 8 * frames)
        self.packed, self.sizes = np.frombuffer(table, dtype="<u4").astype(np.int64).reshape(-1, 2).T
        self.at = np.concatenate([[0], np.cumsum(self.packed)])
        self.before = np.concatenate([[0], np.cumsum(self.sizes)]) // 4
        names = self.source.read_at(int(self.packed[-1]) - 8, int(self.at[-2]) + 8)
        self.nameless = struct.unpack_from("<Q", names)[0]
        self.docs = np.frombuffer(names, dtype="<i8", offset=8)

    def places(self, doc_ids: list[int]) -> np.ndarray:
        """Places of the documents with these ids, in order; an id that several rows share gives them all."""
        return self.nameless + np.flatnonzero(np.isin(self.docs, doc_ids))

    def fetched(self, places: np.ndarray) -> Iterator[tuple[np.ndarray, bytes]]:
        """The frames at ascending places, neighbours together as long as they stay within BATCH_BYTES."""
        while len(places):
            near = (places - places[0] == np.arange(len(places))) & (self.at[places + 1] - self.at[places[0]] <= BATCH_BYTES)
            n = max(1, int(near.argmin()) or len(near) * bool(near[0]))
            yield places[:n], self.source.read_at(int(self.at[places[n - 1] + 1] - self.at[places[0]]), int(self.at[places[0]]))
            places = places[n:]

    def read(self, places: np.ndarray) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc_id, ids before it in the file, ids) of the documents at these ascending places."""
        unpack = zstandard.ZstdDecompressor()
        for group, data in self.fetched(places):
            for place in group.tolist():
                start = int(self.at[place] - self.at[group[0]])
                doc_id = int(self.docs[place - self.nameless]) if place >= self.nameless else None
                yield doc_id, int(self.before[place]), unpack.decompress(data[start : start + int(self.packed[place])])


def read_token_files(spark: SparkSession, folder: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it) and ``ids`` (little-endian unsigned 32-bit) from ``folder``.

    With ``doc_ids`` only these documents are fetched and decompressed; ids that the files do not hold give no row.
    The manifest has one row for each file and is read on the driver, which hands every task a file.
    """
    wanted = None if doc_ids is None else sorted(set(doc_ids))

    def holds(first: int | None, last: int | None) -> bool:
        return wanted is None or (first is not None and bisect_left(wanted, first) < bisect_right(wanted, last))

    tasks, start = [], 0
    for file in spark.read.parquet(f"{folder}/manifest").orderBy("position").collect():
        tasks += [(file["file"], start)] if holds(file["first_doc"], file["last_doc"]) else []
        start += file["ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for files in batches:
            for file in files.to_pylist():
                reader = TokenReader(folder, file["file"])
                places = np.arange(len(reader.sizes) - 1) if wanted is None else reader.places(wanted)
                yield from in_batches((doc_id, file["start"] + before, ids) for doc_id, before, ids in reader.read(places))

    files = spark.createDataFrame(tasks, "file string, start long").repartition(max(1, len(tasks)))
    return files.mapInArrow(read, "doc_id long, start long, ids binary")
