"""Nearest neighbours by cosine through an index of centres, exact or approximate.

Vectors are listed under the nearest of about sqrt(n) centres. Every vector is first compared with the vectors of its
few nearest lists, which finds most neighbours. For exact results the similarity of the last one then serves as a
bound: by the triangle inequality of angles, a list can only hold something better if the angle to its centre is at
most the angle of that neighbour plus the radius of the list. All other lists are skipped whole.

Lists that lie near each other form a parcel, which one task holds in memory. A vector is sent once to a parcel, however
many of its lists it visits, and only neighbours that can still count leave the task.

Equal vectors have the same neighbours, so they are looked up once. Zero vectors have cosine 0 with everything. They
stand in no list; only those with the smallest ids can enter a result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recweave.functions.columns import dot
from recweave.session import cut_lineage, ship_by_value

# Python workers need not have this package installed: functions of this module are sent by value.
ship_by_value(__name__)

# Similarities that differ by less are ties, which the smaller id wins.
TIE_DECIMALS = 12
# Centres reach every task, so their number is bounded; beyond it lists grow and are compared in more blocks.
MOST_CENTRES = 1024
SAMPLED_PER_CENTRE = 8
ROUNDS = 6
PROBES = 3
# Vectors compared with all centres, or with a list, at once in a task.
ROWS_AT_ONCE = 1000
# Bounds on a parcel: its vectors and their entries (8 bytes each).
ROWS_PER_PARCEL = 1 << 15
VALUES_PER_PARCEL = 1 << 22
# The visitors of a parcel are shared out to tasks, in shares of up to so many times its size.
VISITORS_PER_MEMBER = 4
LEAST_VISITORS = 1024
USUAL_TASKS = 32
# Small angles are only known to about 1e-8.
ANGLE_ERROR = 4e-8
TOLERANCE = 10.0 ** (1 - TIE_DECIMALS)


def slices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches, at most ``ROWS_AT_ONCE`` together."""
    for rows in batches:
        for start in range(0, len(rows), ROWS_AT_ONCE):
            yield rows.iloc[start:start + ROWS_AT_ONCE]


def unit_vectors(df: DataFrame, vec: str = "features") -> DataFrame:
    """Replace a vector by itself over its norm; zero vectors stay zero (cosine 0 with all)."""
    # The norm is a column of its own: within the function for an entry, it would be worked out for every entry.
    norm = F.col("_norm")
    scaled = F.when(norm > 0, F.transform(vec, lambda x: x / norm)).otherwise(F.transform(vec, lambda x: x * 0.0))
    return df.withColumn("_norm", F.sqrt(dot(vec, vec))).withColumn(vec, scaled).drop("_norm")


def spread_centres(sample: np.ndarray, n: int) -> np.ndarray:
    """At most ``n`` unit centres of unit vectors, by a few rounds of k-means."""
    centres = np.unique(sample[:n], axis=0)
    for _ in range(ROUNDS):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centres)
    return centres


def by_place(centres: np.ndarray) -> np.ndarray:
    """The centres in an order that keeps near ones together: halves along the direction of widest spread, and so on."""
    if len(centres) < 3:
        return centres
    order = np.argsort(centres[:, np.argmax(centres.var(axis=0))], kind="stable")
    half = len(order) // 2
    return np.concatenate([by_place(centres[order[:half]]), by_place(centres[order[half:]])])


def reach(vectors: np.ndarray, centres: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """The highest cosine that each vector can have with a member of each list."""
    angle = np.arccos(np.clip(vectors @ centres.T, -1, 1))
    return np.cos(np.maximum(0, angle - radius - ANGLE_ERROR))


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


class Parcel:
    """The members (_id, _v, _list) that a task holds, searched list by list."""

    def __init__(self, members: pa.Table, centres: np.ndarray) -> None:
        members = members.sort_by("_id").combine_chunks()
        lists = members["_list"].to_numpy()
        vectors = matrix(members["_v"].combine_chunks())
        self.ids, self.lists = members["_id"], np.unique(lists)
        # Members are known by their place in the order of ids, which settles ties.
        self.places = [np.flatnonzero(lists == x) for x in self.lists]
        self.vectors = [vectors[at] for at in self.places]
        self.centres = centres[self.lists]
        self.radius = np.array([np.arccos(np.clip((v @ c).min(), -1, 1)) for v, c in zip(self.vectors, self.centres, strict=True)])

    def nearest(self, visitors: np.ndarray, least: np.ndarray, near: np.ndarray, k: int, first: bool) -> tuple[np.ndarray, ...]:
        """Row of the visitor, place of the member and cosine of the k most similar members that reach ``least``.

        The first time, a visitor is compared with its ``near`` lists; later with all others that can hold a neighbour.
        """
        least, limit = least.copy(), reach(visitors, self.centres, self.radius)
        limit[(near[:, :, None] == self.lists).any(axis=1) != first] = -np.inf
        best = (np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0))
        settled = 0
        for at in range(len(self.lists)):
            rows = np.flatnonzero(limit[:, at] >= np.maximum(least, -2) - TOLERANCE)
            if not len(rows):
                continue
            cos = visitors[rows] @ self.vectors[at].T
            close = cos >= (least[rows] - TOLERANCE)[:, None]
            many = np.flatnonzero(np.count_nonzero(close, axis=1) > k)
            if len(many):
                kth = np.partition(cos[many], -k, axis=1)[:, -k]
                close[many] &= cos[many] >= (kth - TOLERANCE)[:, None]
            row, member = np.nonzero(close)
            best = tuple(np.concatenate(x) for x in zip(best, (rows[row], self.places[at][member], cos[row, member]), strict=True))
            if len(best[0]) > settled + len(visitors) * k // 4:
                best = self._first(best, least, k)
                settled = len(best[0])
        return self._first(best, least, k)

    @staticmethod
    def _first(found: tuple[np.ndarray, ...], least: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """The k best of each row; ``least`` rises to the last of them."""
        row, member, cos = found
        key = np.round(cos, TIE_DECIMALS)
        order = np.lexsort((member, -key, row))
        nth = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        last = order[nth == k - 1]
        least[row[last]] = np.maximum(least[row[last]], key[last])
        order = order[nth < k]
        return row[order], member[order], cos[order]


@dataclass
class CentroidIndex:
    """``members`` (_id, _v, _list, _cos, _near): listed vectors, their cosine to the centre and their nearest lists.

    ``sizes`` and ``radius`` have the number of vectors in each list and their widest angle to the centre, -1 without any.
    """

    members: DataFrame
    centres: np.ndarray
    sizes: np.ndarray
    radius: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, probes: int = PROBES) -> CentroidIndex | None:
        """Index unit vectors (_id, _v) without zero vectors; None when there are none."""
        n = min(MOST_CENTRES, math.ceil(math.sqrt(vectors.count())))
        if not n:
            return None
        sample = vectors.orderBy(F.xxhash64("_id"), "_id").limit(n * SAMPLED_PER_CENTRE).select("_v").toPandas()["_v"]
        centres = by_place(spread_centres(np.stack(sample.to_numpy()), n))

        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in slices(batches):
                cos = np.stack(rows["_v"].to_numpy()) @ centres.T
                near = np.argsort(-cos, axis=1, kind="stable")[:, :probes]
                yield rows.assign(_list=near[:, 0], _cos=cos[np.arange(len(rows)), near[:, 0]], _near=list(near))

        id_type = vectors.schema["_id"].dataType.simpleString()
        schema = f"_id {id_type}, _v array<double>, _list int, _cos double, _near array<int>"
        members = cut_lineage(vectors.select("_id", "_v").mapInPandas(assign, schema))
        sizes, radius = np.zeros(len(centres), dtype=np.int64), np.full(len(centres), -1.0)
        for row in members.groupBy("_list").agg(F.count(F.lit(1)).alias("n"), F.min("_cos").alias("cos")).collect():
            sizes[row["_list"]], radius[row["_list"]] = row["n"], np.arccos(np.clip(row["cos"], -1, 1))
        return cls(members, centres, sizes, radius)

    def first_visits(self) -> DataFrame:
        """Each vector with its nearest lists, as (_id, _v, _list)."""
        return self.members.select("_id", "_v", F.explode("_near").alias("_list"))

    def further_visits(self, least: DataFrame) -> DataFrame:
        """Each vector with the other lists that can hold one more similar than ``least`` (_id, _least)."""
        return self.open_lists(least).select("_id", "_v", F.explode("_lists").alias("_list"))

    def open_lists(self, least: DataFrame) -> DataFrame:
        """The vectors that have further visits, each once, with all their lists (``_lists``)."""
        centres, radius = self.centres, self.radius

        def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in slices(batches):
                best = reach(np.stack(rows["_v"].to_numpy()), centres, radius)
                lists = (best >= rows["_least"].to_numpy()[:, None] - TOLERANCE) & (radius >= 0)
                np.put_along_axis(lists, np.stack(rows["_near"].to_numpy()), False, axis=1)
                some = lists.any(axis=1)
                if some.any():
                    yield rows[some].assign(_lists=[np.flatnonzero(x) for x in lists[some]])

        known = self.members.join(least, "_id", "left").withColumn("_least", F.coalesce("_least", F.lit(-2.0)))
        columns = known.select("_id", "_v", "_list", "_near", "_least")
        id_type = self.members.schema["_id"].dataType.simpleString()
        return columns.mapInPandas(visit, f"_id {id_type}, _v array<double>, _list int, _near array<int>, _least double, _lists array<int>")

    def parcels(self, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """The parcel of each list, and into how many parts each parcel is cut; only one with a single list can have several."""
        most = max(1, min(block_rows, VALUES_PER_PARCEL // self.centres.shape[1]))
        parcel, held = np.zeros(len(self.sizes), dtype=np.int64), [0]
        for at, size in enumerate(self.sizes.tolist()):
            if held[-1] and held[-1] + size > most:
                held.append(0)
            held[-1] += size
            parcel[at] = len(held) - 1
        return parcel, -(-np.maximum(held, 1) // most)

    def compare(self, visits: DataFrame, k: int, block_rows: int, first: bool) -> DataFrame:
        """The k most similar members of the lists that each vector visits, itself included: _id, nbr_id, sim.

        ``visits`` has _id, _v, _list, _near, _least and _lists: the nearest lists the first time, others later.
        Neighbours below ``_least`` are left out.
        """
        spark, centres = visits.sparkSession, self.centres
        parcel, parts = self.parcels(block_rows)
        of_list = F.array(*[F.lit(int(x)) for x in parcel])
        visits = visits.withColumn("_parcel", F.explode(F.array_distinct(F.transform("_lists", lambda x: F.get(of_list, x)))))
        visitors = np.zeros(len(parts), dtype=np.int64)
        for row in visits.groupBy("_parcel").count().collect():
            visitors[row["_parcel"]] = row["count"]
        share = min(VISITORS_PER_MEMBER * block_rows, max(LEAST_VISITORS, int(visitors.sum()) // USUAL_TASKS))
        shares = -(-visitors // share)
        tasks = np.concatenate([[0], np.cumsum(parts * shares)])
        plan = F.broadcast(spark.createDataFrame([tuple(map(int, x)) for x in zip(range(len(parts)), parts, shares, tasks[:-1], strict=True)],
                                                 "_parcel int, _parts int, _shares int, _first int").where("_shares > 0"))

        def dealt(rows: DataFrame, own: str, others: str, task: Column, least: Column) -> DataFrame:
            mine, other = F.pmod(F.xxhash64("_id"), F.col(own)).cast("int"), F.explode(F.sequence(F.lit(0), F.col(others) - 1))
            rows = rows.join(plan, "_parcel").withColumn("_own", mine).withColumn("_other", other)
            return rows.select((F.col("_first") + task).alias("_task"), "_id", "_v", "_list", "_near", least.alias("_least"))

        own, other = F.col("_own"), F.col("_other")
        members = self.members.withColumn("_parcel", F.get(of_list, F.col("_list")))
        members = dealt(members, "_parts", "_shares", own * F.col("_shares") + other, F.lit(None).cast("double"))
        guests = dealt(visits, "_shares", "_parts", other * F.col("_shares") + own, F.col("_least"))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, found = [], None
            for batch in batches:
                n = batch["_least"].null_count
                if n:
                    held.append(batch.slice(0, n).select(["_id", "_v", "_list"]))
                for start in range(n, batch.num_rows, ROWS_AT_ONCE):
                    if found is None:
                        found, held = Parcel(pa.Table.from_batches(held), centres), []
                    rows = batch.slice(start, ROWS_AT_ONCE)
                    row, member, cos = found.nearest(matrix(rows["_v"]), rows["_least"].to_numpy(), matrix(rows["_near"]), k, first)
                    nbr = pc.take(found.ids, pa.array(member)).combine_chunks()
                    yield pa.RecordBatch.from_arrays([pc.take(rows["_id"], pa.array(row)), nbr, pa.array(cos)], names=["_id", "nbr_id", "sim"])

        id_type = self.members.schema["_id"].dataType.simpleString()
        # Members (without a bound) come before visitors, and visitors of the same list together.
        rows = members.union(guests).repartitionById(max(1, int(tasks[-1])), F.col("_task")).sortWithinPartitions(F.col("_least").isNotNull(), "_list")
        return rows.mapInArrow(search, f"_id {id_type}, nbr_id {id_type}, sim double")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k most similar neighbours of each id, ties by the smaller neighbour id, with their rank."""
    order = Window.partitionBy("_id").orderBy(F.desc(F.round("sim", TIE_DECIMALS)), "nbr_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_different(vectors: DataFrame, k: int, exact: bool, block_rows: int, probes: int) -> DataFrame | None:
    """The k most similar of different unit vectors (_id, _v) to each, itself included: _id, nbr_id, sim."""
    index = CentroidIndex.of(vectors, probes)
    if index is None:
        return None
    first = index.members.select("_id", "_v", "_list", "_near", F.lit(-2.0).alias("_least"), F.col("_near").alias("_lists"))
    near = ranked(index.compare(first, k, block_rows, first=True), k)
    if exact:
        near = cut_lineage(near)
        least = near.where(F.col("rank") == k).select("_id", F.col("sim").alias("_least"))
        near = ranked(near.drop("rank").union(index.compare(cut_lineage(index.open_lists(least)), k, block_rows, first=False)), k)
    return near.drop("rank")


def nearest_neighbors(
    vectors: DataFrame, id_col: str, k: int = 10, vec: str = "features", exact: bool = True,
    candidates: DataFrame | None = None, block_rows: int = ROWS_PER_PARCEL, probes: int = PROBES,
) -> DataFrame:
    """The k other rows with the highest cosine for each row: ``id_col``, rank, nbr_id, sim (ties by smaller id).

    ``candidates`` optionally restricts both sides to the given ids. Without ``exact`` only the nearest ``probes`` lists
    are searched: reported similarities are still exact, but some neighbours can be missed.
    """
    v = vectors.select(F.col(id_col).alias("_id"), F.col(vec).cast("array<double>").alias("_v"))
    if candidates is not None:
        v = v.join(candidates.select(F.col(id_col).alias("_id")).distinct(), "_id", "left_semi")
    # Copies of a vector are named by their smallest id.
    copies = Window.partitionBy("_v").orderBy("_id")
    v = unit_vectors(v, "_v").select("_id", "_v", F.first("_id").over(copies).alias("_same"), F.row_number().over(copies).alias("_copy"))
    v = cut_lineage(v.withColumn("_zero", dot("_v", "_v") == 0))

    def entry(nbr: str, sim: Column) -> Column:
        return F.struct((F.lit(0.0) - F.round(sim, TIE_DECIMALS)).alias("far"), F.col(nbr).alias("nbr_id"), sim.alias("sim"))

    def first_ids(rows: DataFrame, name: str) -> DataFrame:
        return rows.orderBy("_id").limit(k + 1).agg(F.collect_list(entry("_id", F.lit(0.0))).alias(name))

    # A vector is among its own neighbours until the end, so one more is kept.
    zeros = v.where("_zero")
    lists = zeros.where("_copy = 1").select("_same").crossJoin(F.broadcast(first_ids(v, "near")))
    found = nearest_different(v.where("not _zero and _copy = 1").select("_id", "_v"), k + 1, exact, block_rows, probes)
    if found is not None:
        several = v.where(F.col("_copy") <= k + 1).groupBy(F.col("_same").alias("nbr_id")).agg(F.collect_list("_id").alias("_ids")).where("size(_ids) > 1")
        each = found.join(several, "nbr_id", "left").select("_id", "sim", F.explode(F.coalesce("_ids", F.array("nbr_id"))).alias("nbr_id"))
        near = each.groupBy(F.col("_id").alias("_same")).agg(F.collect_list(entry("nbr_id", F.col("sim"))).alias("near"))
        # A zero vector only gets into a list that is short or holds nothing above 0.
        near = near.crossJoin(F.broadcast(first_ids(zeros, "_zeros"))).select("_same", F.slice(F.array_sort(F.concat("near", "_zeros")), 1, k + 1).alias("near"))
        lists = lists.union(near)
    others = F.slice(F.filter("near", lambda x: x["nbr_id"] != F.col("_id")), 1, k)
    return v.select("_id", "_same").join(lists, "_same").select("_id", F.posexplode(others).alias("_at", "_near")).select(
        F.col("_id").alias(id_col), (F.col("_at") + 1).alias("rank"), "_near.nbr_id", "_near.sim"
    )
