"""Neighbours, content recommenders, item-kNN scoring and list metrics against brute-force numpy/pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from recweave.operators import centroids, content, recommend
from recweave.plans import models
from tests.conftest import data_dir


def brute_topk(ids, vecs, k):
    v = np.asarray(vecs, dtype=float)
    n = np.linalg.norm(v, axis=1)
    u = np.divide(v, n[:, None], out=np.zeros_like(v), where=n[:, None] > 0)
    s = u @ u.T
    out = {}
    order_ids = np.array(ids, dtype=object)
    for a in range(len(ids)):
        cand = [(-round(s[a, b], 12), ids[b], s[a, b]) for b in range(len(ids)) if b != a]
        cand.sort(key=lambda t: (t[0], t[1]))
        out[ids[a]] = [(c[1], c[2]) for c in cand[:k]]
    del order_ids
    return out


@pytest.mark.parametrize("name,id_col", [("business_feature_vectors", "business_id"), ("reviewer_feature_vectors", "user_id")])
def test_feature_cosine_topk_is_exact(spark, name, id_col):
    vecs = getattr(models, name)(spark, data_dir("sf0.01")).toPandas()
    want = brute_topk(list(vecs[id_col]), list(vecs["features"]), 10)
    got = centroids.nearest_neighbors(
        spark.createDataFrame(vecs), id_col, 10, block_rows=64
    ).toPandas()
    for key, grp in got.groupby(id_col):
        g = grp.sort_values("rank")
        assert list(g["nbr_id"]) == [w[0] for w in want[key]]
        assert np.allclose(g["sim"], [w[1] for w in want[key]], atol=1e-9)
    assert set(got[id_col]) == set(want)


def test_feature_cosine_zero_vectors(spark):
    # Made-up vectors for the test: one all-zero row.
    df = spark.createDataFrame([("a", [0.0, 0.0]), ("b", [1.0, 0.0]), ("c", [1.0, 1.0])], "id string, features array<double>")
    got = {(r["id"], r["rank"]): (r["nbr_id"], r["sim"]) for r in centroids.nearest_neighbors(df, "id", 2).collect()}
    assert got[("a", 1)] == ("b", 0.0) and got[("a", 2)] == ("c", 0.0)
    assert got[("b", 1)][0] == "c" and got[("b", 2)] == ("a", 0.0)


def test_approx_neighbors_recall(spark):
    exact = models.business_cosine_neighbors(spark, data_dir("sf0.01")).select("business_id", "nbr_id").collect()
    approx = models.approx_business_neighbors(spark, data_dir("sf0.01"))
    approx_rows = approx.collect()
    found = {(r["business_id"], r["nbr_id"]) for r in approx_rows}
    recall = sum((r["business_id"], r["nbr_id"]) in found for r in exact) / len(exact)
    assert recall >= 0.8
    vecs = {r["business_id"]: np.array(r["features"]) for r in models.business_feature_vectors(spark, data_dir("sf0.01")).collect()}
    for r in approx_rows[:200]:
        a, b = vecs[r["business_id"]], vecs[r["nbr_id"]]
        assert math.isclose(r["sim"], float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b))), abs_tol=1e-9)


def test_approx_neighbors_hot_bucket_matches_exact(spark):
    # 60 identical vectors share every bucket (a hot bucket), plus a few distinct ones and a zero vector.
    rows = [(f"b{i:03d}", [1.0, 2.0, 0.0]) for i in range(60)]
    rows += [("c001", [0.0, 1.0, 3.0]), ("c002", [3.0, 0.0, 1.0]), ("c003", [0.0, 0.0, 0.0])]
    df = spark.createDataFrame(rows, "business_id string, features array<double>")
    got = centroids.nearest_neighbors(df, "business_id", k=5, block_rows=7, exact=False).collect()
    exact = centroids.nearest_neighbors(df, "business_id", k=5).collect()
    hot = lambda rs: sorted((r["business_id"], r["rank"], r["nbr_id"]) for r in rs if r["business_id"].startswith("b"))
    assert hot(got) == hot(exact)
    for r in got:
        assert 1 <= r["rank"] <= 5


def test_padded_lists_match_brute_force_and_read_scores_once(spark):
    rng = np.random.default_rng(4)
    catalog = [int(i) * 2 for i in range(25)]
    means = {u: float(rng.integers(0, 4)) for u in range(30)}
    scores = {(u, int(i)): float(rng.integers(-2, 5)) for u in range(2, 32) for i in rng.choice(catalog, size=int(rng.integers(1, 25)), replace=False)}
    scored = spark.createDataFrame([(u, i, x) for (u, i), x in scores.items()], "u long, i long, score double").where("score < 98765.5")
    users = spark.createDataFrame(list(means.items()), "u long, mean double")
    items = spark.createDataFrame([(i,) for i in catalog], "i long")
    lists = recommend.top_n_padded(scored, users, items, "u", "i", 6, default=F.col("mean"))
    assert lists._jdf.queryExecution().optimizedPlan().toString().count("98765.5") == 1
    got = {(r["u"], r["rank"]): (r["i"], r["score"]) for r in lists.collect()}
    want = {}
    for u in range(32):  # users 30 and 31 are not among those to pad
        row = [(i, scores.get((u, i), means.get(u))) for i in catalog]
        best = sorted((x for x in row if x[1] is not None), key=lambda x: (-x[1], x[0]))[:6]
        want |= {(u, rank): x for rank, x in enumerate(best, 1)}
    assert got == want


def test_scores_of_every_k_stay_with_their_user(spark):
    parts = [(u, f"b{i}", rank, float(u + i * rank)) for u in range(5) for i in range(4) for rank in range(1, 7) if (u + i + rank) % 3]
    scores = content._scores_by_k(spark.createDataFrame(parts, "u long, b string, rank int, part double"), [2, 4, 6], "u", "b")
    # One shuffle, by user, before the rows are counted for every k.
    plan = scores._jdf.queryExecution().sparkPlan().toString()
    executed = scores._jdf.queryExecution().executedPlan().toString()
    assert executed.count("Exchange") == 1 and plan.index("Generate") < plan.index("collect_list")
    got = {(r["k"], r["u"], r["b"]): r["score"] for r in scores.collect()}
    want: dict = {}
    for k in (2, 4, 6):
        for u, b, rank, part in parts:
            if rank <= k:
                want[k, u, b] = want.get((k, u, b), 0.0) + part
    assert got == want


def brute_content_item(split: pd.DataFrame, nb: pd.DataFrame, catalog: list[str], k: int, n: int):
    hist = split[split.part == "train"]
    out = {}
    cat = sorted(catalog)
    nbk = nb[nb["rank"] <= k]
    for u, g in hist.groupby("user_id"):
        scores = dict.fromkeys(cat, 0.0)
        for b in g["business_id"]:
            for _, r in nbk[nbk.business_id == b].iterrows():
                scores[r.nbr_id] += r.sim
        ranked = sorted(scores.items(), key=lambda t: (-round(t[1], 12), t[0]))[:n]
        out[u] = ranked
    return out


def test_content_item_lists_match_brute_force(spark):
    root = data_dir("sf0.01")
    split = models.review_split(spark, root).toPandas()
    vecs = models.business_feature_vectors(spark, root)
    nb = centroids.nearest_neighbors(vecs, "business_id", 10).toPandas()
    want = brute_content_item(split, nb, [r[0] for r in vecs.select("business_id").collect()], 10, 10)
    got = models.recommend_content_item(spark, root).toPandas()
    assert set(got.user_id) == set(want)
    for u, g in got.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g.business_id) == [b for b, _ in want[u]]
        assert np.allclose(g.score, [s for _, s in want[u]], atol=1e-9)


def test_content_user_lists_match_brute_force(spark):
    root = data_dir("sf0.01")
    split = models.review_split(spark, root).toPandas()
    train = split[split.part == "train"]
    users = sorted(set(train.user_id))
    vecs = models.reviewer_feature_vectors(spark, root).toPandas()
    vecs = vecs[vecs.user_id.isin(users)]
    sims = brute_topk(list(vecs.user_id), list(vecs.features), 10)
    catalog = sorted(set(split.business_id))
    got = models.recommend_content_user(spark, root).toPandas()
    by_user = {u: g for u, g in train.groupby("user_id")}
    for u in users:
        scores = dict.fromkeys(catalog, 0.0)
        for v, s in sims.get(u, []):
            for _, r in by_user[v].iterrows():
                scores[r.business_id] += s * r.rating
        want = sorted(scores.items(), key=lambda t: (-round(t[1], 12), t[0]))[:10]
        g = got[got.user_id == u].sort_values("rank")
        assert list(g.business_id) == [b for b, _ in want], u
        assert np.allclose(g.score, [s for _, s in want], atol=1e-9)


def test_recommend_unseen_never_lists_test_pairs(spark):
    from recweave.plans.preparation import movie_split

    split = movie_split(spark, data_dir("odd"))
    lists = models.recommend_unseen(spark, data_dir("odd"))
    test = split.where("part = 'test'").select("user_id", "movie_id")
    assert lists.join(test, ["user_id", "movie_id"]).count() == 0


@pytest.mark.parametrize("exclude", ["train", "all"])
def test_popular_unseen_exclusion_modes_match_brute_force(spark, exclude):
    from recweave.operators import recommend
    from recweave.plans.preparation import movie_split

    split = movie_split(spark, data_dir("odd")).cache()
    got = {(r["user_id"], r["rank"]): r["movie_id"] for r in recommend.popular_unseen(split, 10, exclude=exclude).collect()}
    pdf = split.toPandas()
    train = pdf[pdf["part"] == "train"]
    pop = train.groupby("movie_id")["user_id"].nunique()
    order = sorted(pop.index, key=lambda m: (-pop[m], m))
    banned = pdf[pdf["part"].isin(recommend.EXCLUDED_PARTS[exclude])].groupby("user_id")["movie_id"].apply(set).to_dict()
    want = {}
    for u in pdf["user_id"].unique():
        picks = [m for m in order if m not in banned.get(u, set())][:10]
        want.update({(u, k + 1): m for k, m in enumerate(picks)})
    assert got == want


def _elbow_brute(c: pd.DataFrame) -> int:
    c = c.sort_values("k").reset_index(drop=True)
    slope = c["rmse"].diff()
    change = slope.diff()
    pct = 100 * slope / c["rmse"].shift()
    roll = slope.rolling(5).mean()
    cands = sorted(
        int(s.min()) for s in (
            c["k"][change.abs() < 0.1 * change.abs().mean()],
            c["k"][pct < 0.5],
            c["k"][roll.abs() < 0.1 * roll.abs().mean()],
        ) if len(s)
    )
    if not cands:
        return int(c["k"].iloc[0])
    if len(cands) == 2:
        return (cands[0] + cands[1]) // 2
    return cands[len(cands) // 2]
