"""The centroid index against all pairs: same neighbours from a fraction of the comparisons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from recweave.operators.centroids import ROWS_PER_PARCEL, CentroidIndex, nearest_neighbors, unit_vectors
from recweave.operators.features import business_feature_vectors
from tests.conftest import data_dir


def all_pairs(rows: list[tuple], k: int) -> dict:
    """id -> its k best (neighbour, cosine), ties by smaller id."""
    ids = [i for i, _ in rows]
    v = np.array([x for _, x in rows], dtype=float)
    norm = np.linalg.norm(v, axis=1, keepdims=True)
    v = np.divide(v, norm, out=np.zeros_like(v), where=norm > 0)
    sim = v @ v.T
    return {a: sorted(((-round(s, 11), b) for b, s in zip(ids, row, strict=True) if b != a))[:k] for a, row in zip(ids, sim, strict=True)}


def found(df, k: int) -> dict:
    out: dict = {}
    for r in df.orderBy("id", "rank").collect():
        out.setdefault(r["id"], []).append((-round(r["sim"], 11), r["nbr_id"]))
        assert r["rank"] == len(out[r["id"]]) <= k
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clustered vectors in shuffled order, with copies, opposite vectors and zero vectors."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    v = [centres[i % 12] + 0.1 * rng.normal(size=6) for i in range(500)]
    v += [v[3]] * 30 + [-v[4], 2 * v[5], np.zeros(6), np.zeros(6)]
    return [(int(i), x.tolist()) for i, x in zip(rng.permutation(len(v)), v, strict=True)]


def test_exact_neighbours_skip_most_lists(spark, rows):
    df = spark.createDataFrame(rows, "id long, features array<double>")
    assert found(nearest_neighbors(df, "id", 7, block_rows=50), 7) == all_pairs(rows, 7)
    unit = unit_vectors(df.withColumnsRenamed({"id": "_id", "features": "_v"}), "_v").where(F.exists("_v", lambda x: x != 0))
    index = CentroidIndex.of(unit)
    exact = all_pairs(rows, 7)
    least = spark.createDataFrame([(i, float(-near[-1][0])) for i, near in exact.items()], "_id long, _least double")
    visits = index.first_visits().union(index.further_visits(least))
    pairs = visits.join(index.members.groupBy("_list").count(), "_list").agg(F.sum("count")).first()[0]
    assert pairs < 0.35 * len(rows) ** 2


def test_vectors_leave_python_once_for_all_their_lists(spark, rows):
    df = spark.createDataFrame(rows, "_id long, _v array<double>")
    index = CentroidIndex.of(unit_vectors(df, "_v").where(F.exists("_v", lambda x: x != 0)))
    visits = index.further_visits(index.members.select("_id", F.lit(-1.0).alias("_least")))
    # Every list is open here, so most vectors visit several; their copies are made by Spark's explode.
    assert visits.groupBy("_id").count().agg(F.max("count")).first()[0] > 5
    assert "Generate explode(_lists" in visits._jdf.queryExecution().analyzed().toString()


def test_a_vector_is_sent_once_to_all_the_lists_of_a_task(spark, rows):
    df = spark.createDataFrame(rows, "_id long, _v array<double>")
    index = CentroidIndex.of(unit_vectors(df, "_v").where(F.exists("_v", lambda x: x != 0)))
    # All lists fit into one task; smaller bounds cut them at their ends, and a list above the bound into parts.
    assert set(index.parcels(ROWS_PER_PARCEL)[0]) == {0}
    parcel, parts = index.parcels(40)
    held = np.bincount(parcel, index.sizes)
    assert len(held) > 5 and (held <= 40 * parts).all() and parts.max() > 1
    visits = index.open_lists(index.members.select("_id", F.lit(-1.0).alias("_least")))
    assert visits.count() == visits.select("_id").distinct().count()


def test_small_and_empty_inputs(spark):
    schema = "id string, features array<double>"
    assert nearest_neighbors(spark.createDataFrame([], schema), "id").count() == 0
    assert nearest_neighbors(spark.createDataFrame([("a", [1.0])], schema), "id").count() == 0
    rows = [("b", [0.0, 0.0]), ("a", [0.0, 0.0]), ("c", [1.0, 0.0])]
    assert found(nearest_neighbors(spark.createDataFrame(rows, schema), "id", 2), 2) == all_pairs(rows, 2)


def test_approximate_neighbours_of_businesses(spark):
    """At least nine in ten true neighbours from under a fifth of all comparisons."""
    vectors = business_feature_vectors(spark.read.parquet(f"{data_dir('sf0.1')}/businesses.parquet")).withColumnRenamed("business_id", "id")
    rows = [tuple(r) for r in vectors.collect()]
    near = found(nearest_neighbors(vectors, "id", 10, exact=False), 10)
    exact = all_pairs(rows, 10)
    hits = sum(len({b for _, b in near.get(a, [])} & {b for _, b in best}) for a, best in exact.items())
    assert hits >= 0.9 * sum(map(len, exact.values()))
    index = CentroidIndex.of(unit_vectors(vectors.withColumnsRenamed({"id": "_id", "features": "_v"}), "_v"))
    pairs = index.first_visits().join(index.members.groupBy("_list").count(), "_list").agg(F.sum("count")).first()[0]
    assert pairs < 0.2 * len(rows) ** 2
