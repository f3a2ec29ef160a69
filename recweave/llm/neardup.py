"""Near-duplicate documents: a MinHash signature join over inverted lists, confirmed on whole shingle sets.

Every distinct shingle set has a signature of 256 coordinates, one byte each. A prefix of them is posted: under each
group of four coordinates and their values stands a list of the sets that have them. Two sets at the least similarity
miss each other in all 40 groups with a probability of about 3e-7. The coordinates after the prefix are never posted
("skipped"); they only count for pairs that met in a list, which go on when enough coordinates match.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recweave.llm.components import components
from recweave.llm.vocabularies import release
from recweave.llm.wordbytes import LOWER, chunks, mix, range_hashes, word_spans
from recweave.session import cut_lineage

SHINGLE = 5
LEAST_PERCENT = 75
COORDINATES = 256
LISTS, PER_LIST = 40, 4
# Of 256 coordinates, sets at 75 % agree in 192 on average with a deviation of 6.9.
LEAST_MATCHES = 160
# Members of a list that one task compares with each other; longer lists are cut into blocks, compared two by two.
BLOCK = 1024
ROWS_PER_TASK = 4 * BLOCK
SHINGLES_PER_BLOCK = 1_000_000
# Bounds on the shingle sets and on the pairs that meet in one task to be confirmed.
SET_BYTES_PER_TASK = 32_000_000
PAIRS_PER_TASK = 1_000_000
# Up to so many ids (16 MB) are broadcast to pick the texts of candidate pairs before these are shuffled.
BROADCAST_IDS = 1_000_000
CHUNK_BYTES = 2_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE) -> list[np.ndarray]:
    """For each document of a chunk, its distinct shingles as sorted 64-bit hashes; A-Z count as a-z.

    A document with fewer words than a shingle has all of them as one shingle; without words, it has none.
    """
    data = LOWER[data]
    begin, end, doc = word_spans(data, offsets)
    hashes = range_hashes(data, begin, end)
    count = np.bincount(doc, minlength=len(offsets) - 1)
    first = np.concatenate([[0], np.cumsum(count)])
    runs = np.zeros(max(0, len(hashes) - words + 1), dtype=np.uint64)
    for k in range(words):
        runs = mix(runs + hashes[k : k + len(runs)])
    out = []
    for n, at in zip(count, first[:-1], strict=True):
        if n >= words:
            out.append(np.unique(runs[at : at + n - words + 1]))
        else:
            whole = np.zeros(min(n, 1), dtype=np.uint64)
            for h in hashes[at : at + n]:
                whole = mix(whole + h)
            out.append(whole)
    return out


@lru_cache(1)
def factors() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(97)
    return random.integers(0, 2**31, (COORDINATES, 1), np.uint32) * np.uint32(2) + np.uint32(1), random.integers(0, 2**32, (COORDINATES, 1), np.uint32)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of 256 random orders over the set."""
    times, plus = factors()
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(COORDINATES, 2**32 - 1, dtype=np.uint32)
    for at in range(0, len(low), 1024):
        np.minimum(least, (low[at : at + 1024] * times + plus).min(axis=1), out=least)
    return least


def set_names(sets: list[np.ndarray]) -> list[pa.Array]:
    """A 128-bit name of each shingle set, in two columns."""
    names = np.array([(s.sum(), mix(s).sum()) for s in sets], dtype=np.uint64).reshape(-1, 2).view(np.int64)
    return [pa.array(half) for half in names.T.copy()]


def signatures(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles, a 128-bit name of the shingle set, its signature (``marks``) and the keys of its lists."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for docs in batches:
            sets = [s for _, data, offsets in chunks(docs.column("text"), CHUNK_BYTES) for s in shingle_sets(data, offsets)]
            size = np.array([len(s) for s in sets], dtype=np.int64)
            least = np.array([signature(s) for s in sets], dtype=np.uint32).reshape(-1, COORDINATES)
            marks = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
            keys = marks.view(np.uint32)[:, :LISTS] + (np.arange(LISTS) << 32)
            lists = pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * LISTS, keys.astype(np.int64).ravel())
            columns = [docs.column("doc_id"), pa.array(size), *set_names(sets)]
            columns += [pa.array([m.tobytes() for m in marks], pa.binary()), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "s0", "s1", "marks", "keys"])

    schema = "doc_id long, n_shingles long, s0 long, s1 long, marks binary, keys array<long>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, schema)


def packed_sets(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """id, name (s0, s1) and whole shingle set, as sorted 64-bit hashes in one binary, of every different text of ``ids``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in batches:
            at = 0
            for _, data, offsets in chunks(docs.column("text"), CHUNK_BYTES):
                sets = shingle_sets(data, offsets)
                columns = [docs.column("id").slice(at, len(sets)), *set_names(sets), pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "s0", "s1", "shingles"])
                at += len(sets)

    wanted = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")
    return texts.mapInArrow(pack, "id long, s0 long, s1 long, shingles binary").dropDuplicates(["id", "s0", "s1"])


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether two sorted shingle sets share at least 75 % of their joint shingles."""
    both = np.sort(np.concatenate([one, other]))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return shared > 0 and 100 * shared >= LEAST_PERCENT * (len(both) - shared)


class Groups:
    """Ids joined so far within one task."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (up := self.parent.get(x, x)) != x:
            self.parent[x] = self.parent.get(up, up)
            x = up
        return x

    def join(self, x: int, y: int) -> None:
        self.parent[self.root(x)] = self.root(y)


def link_table(links: list[tuple[int, int]]) -> pa.Table:
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def links_of_cell(pairs: pa.Table, sets: pa.Table) -> pa.Table:
    """The confirmed pairs of a cell that join what earlier ones left apart, those with most matches first."""
    texts: dict[int, set[bytes]] = {}
    for i, shingles in zip(sets["id"].to_pylist(), sets["shingles"].to_pylist(), strict=True):
        texts.setdefault(i, set()).add(shingles)
    arrays = {i: [np.frombuffer(t, dtype=np.uint64) for t in found] for i, found in texts.items()}
    groups, out = Groups(), []
    pairs = pairs.sort_by([("matches", "descending"), ("a", "ascending"), ("b", "ascending")])
    for a, b, of_a, of_b in zip(*(pairs[c].to_pylist() for c in ("a", "b", "of_a", "of_b")), strict=True):
        if groups.root(of_a) != groups.root(of_b) and any(similar(x, y) for x in arrays[a] for y in arrays[b]):
            groups.join(of_a, of_b)
            out.append((a, b))
    return link_table(out)


def confirmed(pairs: DataFrame, sizes: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) that join all that the similar ones among ``pairs`` join.

    ``pairs`` has a, b, the components of_a and of_b known so far, and matches. Ids are dealt into blocks, and each
    pair of blocks is a cell that gets every set it needs once, so a document with very many pairs is sent to few cells.
    """
    pairs = cut_lineage(pairs)
    ids = cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    total = ids.join(sizes, "id").agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    blocks = max(8, 16 * total // SET_BYTES_PER_TASK, isqrt(2 * pairs.count() // PAIRS_PER_TASK))
    one, other = (F.pmod(F.xxhash64(end), F.lit(blocks)) for end in ("a", "b"))
    placed = pairs.withColumn("cell", F.least(one, other) * blocks + F.greatest(one, other))
    sets = packed_sets(documents, ids)
    sets = placed.select("cell", F.explode(F.array("a", "b")).alias("id")).distinct().join(sets, "id").select(F.col("cell").alias("at"), "id", "shingles")
    return cut_lineage(placed.groupBy("cell").cogroup(sets.groupBy("at")).applyInArrow(links_of_cell, "a long, b long"))


def matching(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places and matches of the list members from different components that agree in enough coordinates.

    A pair counts only in the first list that both share. ``rows`` are sorted by key, low and high.
    """
    key, low, high, own, of, size = (rows[c].to_numpy() for c in ("key", "low", "high", "own", "of", "n_shingles"))
    marks = np.frombuffer(b"".join(rows["marks"].to_pylist()), dtype=np.uint8).reshape(-1, COORDINATES)
    posted = marks.view(np.uint32)[:, :LISTS]
    x, step = np.arange(len(key)), 0
    while len(x):
        step += 1
        x = x[x < len(key) - step]
        y = x + step
        x = x[(key[x] == key[y]) & (low[x] == low[y]) & (high[x] == high[y])]
        y = x + step
        near = np.minimum(size[x], size[y]) * 100 >= np.maximum(size[x], size[y]) * LEAST_PERCENT
        a = x[near & (of[x] != of[y]) & ((own[x] != own[y]) | (low[x] == high[x]))]
        a = a[np.argmax(posted[a] == posted[a + step], axis=1) == key[a] >> 32]
        matches = np.count_nonzero(marks[a] == marks[a + step], axis=1)
        yield a[matches >= LEAST_MATCHES], a[matches >= LEAST_MATCHES] + step, matches[matches >= LEAST_MATCHES]


def members_that_match(rows: pa.Table) -> pa.Table:
    """The list members that match another one; only these are compared on their whole sets."""
    rows = rows.sort_by([("key", "ascending"), ("low", "ascending"), ("high", "ascending")])
    met = np.zeros(len(rows), dtype=bool)
    for a, b, _ in matching(rows):
        met[a] = met[b] = True
    return rows.filter(pa.array(met))


def links_of_lists(rows: pa.Table) -> pa.Table:
    """Confirmed links between list members that join all that their similar pairs join, best matches first."""
    rows = rows.sort_by([("key", "ascending"), ("low", "ascending"), ("high", "ascending")])
    ids, of = rows["id"].to_pylist(), rows["of"].to_pylist()
    sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in rows["shingles"]]
    found = [np.empty((3, 0), dtype=np.int64), *(np.stack(m) for m in matching(rows))]
    a, b, matches = np.concatenate(found, axis=1)
    groups, out = Groups(), []
    for i in np.lexsort((b, a, -matches)):
        x, y = a[i], b[i]
        if groups.root(of[x]) != groups.root(of[y]) and similar(sets[x], sets[y]):
            groups.join(of[x], of[y])
            out.append((ids[x], ids[y]))
    return link_table(out)


def links_within(member: DataFrame, documents: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar members of each list across components.

    ``member`` has key, id, of (the component known so far), the name of the member's set, n_shingles and marks.
    Lists are cut into blocks by rows and by shingles, and each two blocks meet in one task. The task that finds a
    pair also confirms it, so only links leave it, at most one fewer than it has members.
    """
    held = member.groupBy("key").agg(F.count(F.lit(1)).alias("rows"), F.sum("n_shingles").alias("shingles"))
    blocks = F.ceil(F.greatest(F.col("rows") / BLOCK, F.col("shingles") / SHINGLES_PER_BLOCK))
    member = member.join(held.select("key", blocks.alias("blocks")), "key").withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
    member = member.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    member = cut_lineage(member.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("other", "blocks"))

    def task(tasks: int) -> Column:
        return F.pmod(F.xxhash64("key", "low", "high"), F.lit(tasks)).alias("task")

    met = cut_lineage(member.groupBy(task(1 + member.count() // ROWS_PER_TASK)).applyInArrow(members_that_match, member.schema))
    total = met.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    # Rows that share an id can have different sets; each is a member of its own.
    rows = met.join(packed_sets(documents, cut_lineage(met.select("id").distinct())), ["id", "s0", "s1"])
    return cut_lineage(rows.groupBy(task(1 + total // SHINGLES_PER_BLOCK)).applyInArrow(links_of_lists, "a long, b long"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row for each row of ``documents`` (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked when they share at least 75 % of their joint five-word shingles; a component is named by
    its smallest id, whose document is the one kept. Equal shingle sets are joined before anything else, so copies
    cost nothing further. Null and empty texts have no shingles and no links. Rows with a null id stay alone with a
    null component; rows that share an id share its component. An empty table gives an empty result.

    First every set is compared with one hub, a member that it shares most lists with; that joins most of a large group
    without pairing its members. Lists whose members all belong to one component are then done. In the others, all
    members of different components are compared by signature, in blocks, and the close ones on their whole sets.
    """
    signed = cut_lineage(signatures(documents))
    classes = signed.where("n_shingles > 0").groupBy("s0", "s1").agg(F.min("doc_id").alias("id"))
    sets = signed.where("n_shingles > 0").join(classes, ["s0", "s1"]).where("doc_id = id").dropDuplicates(["s0", "s1"])
    posted = sets.select("id", "s0", "s1", F.explode("keys").alias("key"))
    shared = posted.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    lists = cut_lineage(posted.join(shared.select("key"), "key"))
    sizes = sets.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles"))

    hubs = lists.groupBy("key").agg(F.min(F.struct(F.xxhash64("id"), "id")).alias("hub")).select("key", F.col("hub.id").alias("b"))
    met = lists.join(hubs, "key").where("id <> b").groupBy("id", "b").agg(F.count(F.lit(1)).alias("matches"))
    hub = met.groupBy(F.col("id").alias("a")).agg(F.max(F.struct("matches", "b")).alias("hub"))
    links = confirmed(hub.select("a", "hub.b", F.col("a").alias("of_a"), F.col("hub.b").alias("of_b"), "hub.matches"), sizes, documents)

    member = lists.join(components(links), "id", "left").select("key", "id", "s0", "s1", F.coalesce("component", "id").alias("of"))
    several = member.groupBy("key").agg(F.min("of").alias("least"), F.max("of").alias("most")).where("least < most")
    member = member.join(several.select("key"), "key", "left_semi").join(sets.select("id", "s0", "s1", "n_shingles", "marks"), ["id", "s0", "s1"])
    grouped = components(links.union(links_within(member, documents)))

    named = classes.join(grouped, "id", "left").select("s0", "s1", F.coalesce("component", "id").alias("component_id"))
    named = signed.drop("marks", "keys").join(named, ["s0", "s1"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return named.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
