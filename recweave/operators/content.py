"""Content-based kNN recommenders over feature-cosine neighbour tables, and their k tuning.

Item variant: every item in a user's history passes the similarity of its k
nearest items to them; the list ranks the summed similarities. User variant:
the k most similar users pass sim * rating for the items they rated. Seen
items are not excluded; items without a score score 0 and pad the lists.
Tuning builds neighbours once at the largest k and counts a neighbour of rank
r for every k >= r, so all k are scored in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recweave.operators.recommend import top_n_padded


def item_knn_scores(history: DataFrame, item_neighbors: DataFrame, k: int, user: str, item: str) -> DataFrame:
    nb = item_neighbors.where(F.col("rank") <= k).select(F.col(item).alias("_src"), F.col("nbr_id"), "sim")
    return (
        history.select(user, F.col(item).alias("_src")).join(nb, "_src")
        .groupBy(user, F.col("nbr_id").alias(item)).agg(F.sum("sim").alias("score"))
    )


def recommend_content_item(
    history: DataFrame, item_neighbors: DataFrame, catalog: DataFrame, k: int = 10, n: int = 10,
    user: str = "user_id", item: str = "business_id",
) -> DataFrame:
    """Top-n items per history user by summed similarity to the items in the user's history."""
    scored = item_knn_scores(history, item_neighbors, k, user, item)
    users = history.select(user).distinct()
    return top_n_padded(scored, users, catalog.select(item).distinct(), user, item, n)


def user_knn_scores(ratings: DataFrame, user_neighbors: DataFrame, k: int, user: str, item: str) -> DataFrame:
    nb = user_neighbors.where(F.col("rank") <= k).select(user, F.col("nbr_id").alias("_v"), "sim")
    r = ratings.select(F.col(user).alias("_v"), item, F.col("rating").alias("_r"))
    return nb.join(r, "_v").groupBy(user, item).agg(F.sum(F.col("sim") * F.col("_r")).alias("score"))


def recommend_content_user(
    ratings: DataFrame, user_neighbors: DataFrame, users: DataFrame, catalog: DataFrame, k: int = 10, n: int = 10,
    user: str = "user_id", item: str = "business_id",
) -> DataFrame:
    """Top-n items per user by the similarity-weighted ratings of the k most similar users."""
    scored = user_knn_scores(ratings, user_neighbors, k, user, item)
    return top_n_padded(scored, users.select(user).distinct(), catalog.select(item).distinct(), user, item, n)


def _scores_by_k(parts: DataFrame, ks: Sequence[int], user: str, item: str) -> DataFrame:
    """``k, user, item, score``: for every k the sum of ``part`` over the neighbours of rank up to k.

    ``parts`` are brought together by user before they are counted for every k, so only they are shuffled, and the lists
    of all k are made where they lie. The number of partitions is set, as the rows grow with the number of ks.
    """
    partitions = int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = parts.repartition(partitions, user).groupBy(user, item).agg(
        F.collect_list(F.struct("rank", "part")).alias("_parts"), F.min("rank").alias("_first")
    )
    grid = F.array(*[F.lit(k) for k in sorted(ks)])
    each = pairs.select(user, item, "_parts", F.explode(F.filter(grid, lambda k: k >= F.col("_first"))).alias("k"))
    score = F.aggregate("_parts", F.lit(0.0), lambda s, x: s + F.when(x["rank"] <= F.col("k"), x["part"]).otherwise(0.0))
    return each.select("k", user, item, score.alias("score"))


def f1_by_k(lists: DataFrame, test: DataFrame, ks: Sequence[int], user: str, item: str, threshold: float = 1.0) -> DataFrame:
    """Mean F1 at N per k over users with test pairs (users without a list count with pred = 0).

    ``test`` has one row per user and item.
    """
    rel = test.where(F.col("rating") >= threshold).select(user, item, F.lit(1).alias("_hit"))
    true = test.groupBy(user).agg(F.count_if(F.col("rating") >= threshold).alias("_t"))
    found = lists.join(rel, [user, item], "left").groupBy("k", user).agg(F.count(F.lit(1)).alias("_p"), F.count("_hit").alias("_h"))
    base = true.select(user, "_t", F.explode(F.array(*[F.lit(k) for k in sorted(ks)])).alias("k"))
    per = base.join(found, ["k", user], "left").select(
        "k", "_t", F.coalesce("_p", F.lit(0)).alias("_p"), F.coalesce("_h", F.lit(0)).alias("_h")
    )
    f1 = F.when(F.col("_p") + F.col("_t") > 0, 2.0 * F.col("_h") / (F.col("_p") + F.col("_t"))).otherwise(F.lit(0.0))
    return per.groupBy("k").agg(F.avg(f1).alias("f1"))


def mark_first_best(curve: DataFrame, metric: str, maximize: bool, decimals: int = 12) -> DataFrame:
    """Flag the smallest k attaining the best value (compared after rounding). The curve is small."""
    from pyspark.sql import Window

    key = F.bround(metric, decimals)
    w = Window.orderBy(key.desc() if maximize else key.asc(), F.col("k"))
    return curve.withColumn("_r", F.row_number().over(w)).select(
        F.col("k").cast("int"), metric, (F.col("_r") == 1).alias("is_best")
    ).orderBy("k")


def tune_k_f1_item(
    history: DataFrame, eval_pairs: DataFrame, item_neighbors_kmax: DataFrame, catalog: DataFrame, ks: Sequence[int],
    n: int = 10, user: str = "user_id", item: str = "business_id",
) -> DataFrame:
    """F1 at n of the content item-kNN lists for every k, from one neighbour table at max(ks)."""
    nb = item_neighbors_kmax.select(F.col(item).alias("_src"), "nbr_id", "sim", "rank")
    parts = history.select(user, F.col(item).alias("_src")).join(nb, "_src").select(user, F.col("nbr_id").alias(item), "rank", F.col("sim").alias("part"))
    scored = _scores_by_k(parts, ks, user, item)
    users = history.select(user).distinct().select(user, F.explode(F.array(*[F.lit(k) for k in sorted(ks)])).alias("k"))
    lists = top_n_padded(scored, users, catalog.select(item).distinct(), ["k", user], item, n)
    return mark_first_best(f1_by_k(lists, eval_pairs, ks, user, item), "f1", maximize=True)


def tune_k_f1_user(
    ratings: DataFrame, eval_pairs: DataFrame, user_neighbors_kmax: DataFrame, users: DataFrame, catalog: DataFrame,
    ks: Sequence[int], n: int = 10, user: str = "user_id", item: str = "business_id",
) -> DataFrame:
    """F1 at n of the content user-kNN lists for every k, from one neighbour table at max(ks)."""
    nb = user_neighbors_kmax.select(user, F.col("nbr_id").alias("_v"), "sim", "rank")
    r = ratings.select(F.col(user).alias("_v"), item, F.col("rating").alias("_r"))
    scored = _scores_by_k(nb.join(r, "_v").select(user, item, "rank", (F.col("sim") * F.col("_r")).alias("part")), ks, user, item)
    uk = users.select(user).distinct().select(user, F.explode(F.array(*[F.lit(k) for k in sorted(ks)])).alias("k"))
    lists = top_n_padded(scored, uk, catalog.select(item).distinct(), ["k", user], item, n)
    return mark_first_best(f1_by_k(lists, eval_pairs, ks, user, item), "f1", maximize=True)
