"""Recommender jobs: neighbours, predictions, top-N lists, tuning and list-quality metrics.

Movie jobs use the explicit movie ratings split newest first; review jobs use
the explicit review ratings split the same way, with business and reviewer
feature vectors for the content models.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.operators import centroids, content, features, itemknn, metrics, recommend, similarity
from recweave.operators.ratings import part
from recweave.plans.preparation import CHRONOLOGICAL_SPLIT_SQL as _SPLIT
from recweave.plans.preparation import movie_split, review_split_of
from recweave.session import cut_lineage, new_run_dir
from recweave.sources.store import write_table
from recweave.sources.tables import read_table

K = 10
N = 10


# ---------------------------------------------------------------- item kNN on movie ratings

def item_cosine_neighbors(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    split = movie_split(spark, root)
    return similarity.item_cosine_neighbors(part(split, "train"), k)


def _predict(spark: SparkSession, root: str, weight: str) -> DataFrame:
    split = movie_split(spark, root).cache()
    train = part(split, "train")
    nb = similarity.item_cosine_neighbors(train, K)
    test = part(split, "test").select("user_id", "movie_id", "rating")
    return itemknn.predict_item_knn(test, train, nb, weight=weight)


def predict_item_knn(spark: SparkSession, root: str) -> DataFrame:
    return _predict(spark, root, "distance")


def predict_item_knn_similarity(spark: SparkSession, root: str) -> DataFrame:
    return _predict(spark, root, "similarity")


def tune_k_rmse(spark: SparkSession, root: str, ks: tuple[int, ...] = tuple(range(5, 101, 5))) -> DataFrame:
    split = movie_split(spark, root).cache()
    train = part(split, "train")
    nb = similarity.item_cosine_neighbors(train, max(ks))
    val = part(split, "validation").select("user_id", "movie_id", "rating")
    curve = itemknn.tune_k_rmse(val, train, nb, ks)
    return content.mark_first_best(curve, "rmse", maximize=False)


def recommend_unseen(spark: SparkSession, root: str, n: int = N) -> DataFrame:
    return recommend.popular_unseen(movie_split(spark, root), n)


# ---------------------------------------------------------------- content kNN on reviews

def review_split(spark: SparkSession, root: str) -> DataFrame:
    return review_split_of(read_table(spark, root, "reviews"))


def business_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    return features.business_feature_vectors(read_table(spark, root, "businesses"))


def reviewer_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    return features.reviewer_feature_vectors(read_table(spark, root, "reviewers"))


def align_features(spark: SparkSession, root: str) -> DataFrame:
    return features.align_features(read_table(spark, root, "reviews"), reviewer_feature_vectors(spark, root))


def business_cosine_neighbors(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    return centroids.nearest_neighbors(business_feature_vectors(spark, root), "business_id", k)


def reviewer_cosine_neighbors(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    return centroids.nearest_neighbors(reviewer_feature_vectors(spark, root), "user_id", k)


def approx_business_neighbors(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    return centroids.nearest_neighbors(business_feature_vectors(spark, root), "business_id", k, exact=False)


def content_item_lists(spark: SparkSession, root: str, split: DataFrame, k: int = K, n: int = N,
                       history_part: str = "train") -> DataFrame:
    vecs = business_feature_vectors(spark, root)
    nb = centroids.nearest_neighbors(vecs, "business_id", k)
    history = part(split, history_part).select("user_id", "business_id")
    return content.recommend_content_item(history, nb, vecs.select("business_id"), k, n)


def content_user_lists(spark: SparkSession, root: str, split: DataFrame, k: int = K, n: int = N,
                       history_part: str = "train") -> DataFrame:
    hist = part(split, history_part)
    users = hist.select("user_id").distinct()
    nb = centroids.nearest_neighbors(reviewer_feature_vectors(spark, root), "user_id", k, candidates=users)
    catalog = split.select("business_id").distinct()
    return content.recommend_content_user(hist, nb, users, catalog, k, n)


def recommend_content_item(spark: SparkSession, root: str) -> DataFrame:
    split = review_split(spark, root).cache()
    return content_item_lists(spark, root, split)


def content_item_lists_validation_history(spark: SparkSession, root: str) -> DataFrame:
    """Lists from the businesses of the validation part, the history that k is tuned on."""
    return content_item_lists(spark, root, cut_lineage(review_split(spark, root)), history_part="validation")


def recommend_content_user(spark: SparkSession, root: str) -> DataFrame:
    split = review_split(spark, root).cache()
    return content_user_lists(spark, root, split)


def tune_k_f1_content_item(spark: SparkSession, root: str, ks: tuple[int, ...] = tuple(range(1, 31))) -> DataFrame:
    split = review_split(spark, root).cache()
    vecs = business_feature_vectors(spark, root)
    nb = centroids.nearest_neighbors(vecs, "business_id", max(ks))
    val = part(split, "validation")
    return content.tune_k_f1_item(val.select("user_id", "business_id"), val, nb, vecs.select("business_id"), ks)


def tune_k_f1_content_user(spark: SparkSession, root: str, ks: tuple[int, ...] = tuple(range(10, 301, 10))) -> DataFrame:
    split = review_split(spark, root).cache()
    val = part(split, "validation")
    users = val.select("user_id").distinct()
    nb = centroids.nearest_neighbors(reviewer_feature_vectors(spark, root), "user_id", max(ks), candidates=users)
    catalog = split.select("business_id").distinct()
    return content.tune_k_f1_user(val, val, nb, users, catalog, ks)


# ---------------------------------------------------------------- list-quality metrics

def content_eval(spark: SparkSession, root: str) -> metrics.EvalInput:
    """Content item-kNN lists (train history) against the test part of the review split."""
    split = review_split(spark, root).cache()
    lists = content_item_lists(spark, root, split).cache()
    n_users, n_items = metrics.universe_sizes(split, "user_id", "business_id")
    test = part(split, "test").select("user_id", "business_id", "rating")
    return metrics.EvalInput(lists, test, n_users, n_items, N, user="user_id", item="business_id")


def ranking_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.ranking_summary(content_eval(spark, root))


def item_popularity(spark: SparkSession, root: str) -> DataFrame:
    return metrics.item_popularity(content_eval(spark, root))


def recovery(spark: SparkSession, root: str) -> DataFrame:
    return metrics.recovery(content_eval(spark, root))


def aggdiv(spark: SparkSession, root: str) -> DataFrame:
    return metrics.aggdiv(content_eval(spark, root))


def item_space_coverage(spark: SparkSession, root: str) -> DataFrame:
    return metrics.item_space_coverage(content_eval(spark, root))


def normalized_item_deg(spark: SparkSession, root: str) -> DataFrame:
    return metrics.normalized_item_deg(content_eval(spark, root))


def unexpectedness_serendipity(spark: SparkSession, root: str) -> DataFrame:
    return metrics.unexpectedness_serendipity(content_eval(spark, root))


def test_set_stats(spark: SparkSession, root: str) -> DataFrame:
    return metrics.test_set_stats(content_eval(spark, root))


def metrics_summary(spark: SparkSession, root: str) -> DataFrame:
    return metrics.metrics_summary(content_eval(spark, root))


def pca_business_features(spark: SparkSession, root: str) -> DataFrame:
    """Both components of every business; their explained variance is written as a report to the work folder."""
    from recweave.operators.pca import explained_variance_report, pca_projection

    proj, explained = pca_projection(business_feature_vectors(spark, root), "business_id", 2)
    write_table(explained_variance_report(explained, spark), new_run_dir(spark, "pca-explained-variance"))
    return proj


def elbow_k(spark: SparkSession, root: str) -> DataFrame:
    from recweave.operators.tuning import elbow_k as elbow

    return elbow(tune_k_rmse(spark, root).select("k", "rmse"))


__all__ = [n for n in dir() if not n.startswith("_") and n not in ("F", "DataFrame", "SparkSession")]


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

TRAIN_SQL = f"SELECT user_id, movie_id, rating FROM ({_SPLIT}) WHERE part = 'train'"


def item_neighbors_sql(k: int) -> str:
    """Every other train movie as a candidate (distance 1 when not co-rated), k smallest distances."""
    return f"""
WITH tr AS ({TRAIN_SQL}),
nrm AS (SELECT movie_id, sqrt(sum(rating * rating)) AS nrm FROM tr GROUP BY movie_id),
dots AS (SELECT a.movie_id AS i, b.movie_id AS j, sum(a.rating * b.rating) AS d
         FROM tr a JOIN tr b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY 1, 2),
cand AS (SELECT x.movie_id AS i, y.movie_id AS j,
           1 - coalesce(d.d, 0) / (x.nrm * y.nrm) AS distance
         FROM nrm x JOIN nrm y ON x.movie_id <> y.movie_id LEFT JOIN dots d ON d.i = x.movie_id AND d.j = y.movie_id)
SELECT i AS movie_id, rank::INT AS rank, j AS nbr_id, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY i ORDER BY round(distance, 12), j) AS rank FROM cand) WHERE rank <= {k}"""


ITEM_COSINE_NEIGHBORS_SQL = item_neighbors_sql(10)


def predict_item_knn_sql(weight: str) -> str:
    w = "n.distance" if weight == "distance" else "1 - n.distance"
    return f"""
WITH s AS ({_SPLIT}), tr AS (SELECT user_id, movie_id, rating FROM s WHERE part = 'train'),
te AS (SELECT user_id, movie_id, rating FROM s WHERE part = 'test'),
n AS ({ITEM_COSINE_NEIGHBORS_SQL}),
c AS (SELECT te.user_id, te.movie_id, sum(({w}) * tr.rating) AS num, sum(abs({w})) AS den
      FROM te JOIN n ON n.movie_id = te.movie_id JOIN tr ON tr.user_id = te.user_id AND tr.movie_id = n.nbr_id GROUP BY 1, 2),
um AS (SELECT user_id, avg(rating) AS m FROM tr GROUP BY user_id),
ki AS (SELECT DISTINCT movie_id FROM tr)
SELECT te.user_id, te.movie_id, te.rating,
  CASE WHEN um.m IS NULL OR ki.movie_id IS NULL THEN 0.0
       WHEN c.den IS NULL OR c.den = 0 THEN um.m
       ELSE greatest(1.0, least(5.0, c.num / c.den)) END AS prediction
FROM te LEFT JOIN c USING (user_id, movie_id) LEFT JOIN um USING (user_id) LEFT JOIN ki USING (movie_id)"""


PREDICT_ITEM_KNN_SQL = predict_item_knn_sql("distance")
PREDICT_ITEM_KNN_SIMILARITY_SQL = predict_item_knn_sql("similarity")

ITEM_KNN_RMSE_JOB_SQL = f"""
SELECT count(*)::BIGINT AS test_pairs, sqrt(avg(power(rating - prediction, 2))) AS rmse FROM ({PREDICT_ITEM_KNN_SQL})"""

RECOMMEND_UNSEEN_SQL = f"""
WITH s AS ({_SPLIT}),
pop AS (SELECT movie_id, count(DISTINCT user_id) AS score FROM s WHERE part = 'train' GROUP BY movie_id),
u AS (SELECT DISTINCT user_id FROM s),
cand AS (SELECT u.user_id, pop.movie_id, pop.score FROM u CROSS JOIN pop
         WHERE pop.score > 0 AND NOT EXISTS (SELECT 1 FROM s t WHERE t.part = 'test' AND t.user_id = u.user_id AND t.movie_id = pop.movie_id))
SELECT user_id, rank::INT AS rank, movie_id, score::BIGINT AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM cand) WHERE rank <= 10"""
