"""Whole jobs that write their results: ingestion, sample exports, item-kNN evaluation, serving tables.

Every job writes under ``out_dir`` when given, else under a fresh folder of
the shared work root (``spark.checkpoint.dir``). Overwrite mode makes a rerun
into the same folder leave the same content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.functions.columns import epoch_day, epoch_month, month_label, parse_utc_datetime, split_tokens, strip_ws
from recweave.operators import centroids, content, features, itemknn, metrics, similarity
from recweave.operators import ratings as rt
from recweave.operators import sample as smp
from recweave.operators.dimensions import clean_viewers, genre_flags, movie_release_year
from recweave.operators.explore import active_users_filter, valid_ratings
from recweave.operators.profile import describe, value_shares
from recweave.operators.ratings import part
from recweave.session import new_run_dir
from recweave.sources.store import load_model, save_model, write_and_reload, write_table
from recweave.sources.tables import read_table
from recweave.sources.text import parse_sectioned

SEED = 42


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, name)


# ---------------------------------------------------------------- ingestion

def ingest_movie_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the rating log against its dimensions, quarantine bad rows, write a month-partitioned table."""
    out = _out(spark, "ingest_movie_ratings", out_dir)
    log = read_table(spark, root, "movie_ratings")
    viewers = read_table(spark, root, "viewers").select("user_id").withColumn("_v", F.lit(True))
    movies = read_table(spark, root, "movies").select("movie_id").withColumn("_m", F.lit(True))
    j = log.join(viewers, "user_id", "left").join(movies, "movie_id", "left")
    reason = (
        F.when(F.col("rating").isNull(), F.lit("rating missing"))
        .when((F.col("rating") < 1) | (F.col("rating") > 5), F.lit("rating outside 1..5"))
        .when(F.col("_v").isNull(), F.lit("unknown viewer"))
        .when(F.col("_m").isNull(), F.lit("unknown movie"))
    )
    # Both outputs come from one pass over the log.
    tagged = j.select(*log.columns, reason.alias("reason")).persist()
    try:
        write_table(tagged.where(F.col("reason").isNotNull()), os.path.join(out, "quarantine"))
        clean = tagged.where(F.col("reason").isNull()).drop("reason").dropDuplicates()
        clean = clean.withColumn("year_month", epoch_month("rated_at"))
        path = os.path.join(out, "ratings")
        # Rebalance: adaptive execution splits a month holding much of the log over
        # several tasks (several files) and merges small months, before the partitioned write.
        write_table(clean.hint("rebalance", "year_month"), path, partition_by=["year_month"])
    finally:
        tagged.unpersist()
    return spark.read.parquet(path).select("user_id", "movie_id", "rating", "rated_at", "received_at", "year_month")


def ingest_reviews(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """One row per review id, invalid reviews quarantined with a reason, UTC timestamps, trimmed text."""
    out = _out(spark, "ingest_reviews", out_dir)
    reviews = read_table(spark, root, "reviews").dropDuplicates(["review_id"])
    biz = read_table(spark, root, "businesses").select("business_id").withColumn("_b", F.lit(True))
    j = reviews.join(biz, "business_id", "left").withColumn("ts", parse_utc_datetime("date"))
    reason = (
        F.when(F.col("stars").isNull(), F.lit("stars missing"))
        .when((F.col("stars") < 1) | (F.col("stars") > 5), F.lit("stars outside 1..5"))
        .when(F.col("date").isNull(), F.lit("date missing"))
        .when(F.col("ts").isNull(), F.lit("date not yyyy-MM-dd HH:mm:ss"))
        .when(F.col("_b").isNull(), F.lit("unknown business"))
    )
    # Both outputs come from one pass over the reviews.
    tagged = j.withColumn("reason", reason).persist()
    try:
        write_table(tagged.where(F.col("reason").isNotNull()).drop("_b", "ts"), os.path.join(out, "quarantine"))
        clean = tagged.where(F.col("reason").isNull()).select(
            "review_id", "user_id", "business_id", "stars", "ts", strip_ws("text").alias("text")
        )
        return write_and_reload(clean, os.path.join(out, "reviews"))
    finally:
        tagged.unpersist()


# ---------------------------------------------------------------- text sources

def read_sectioned_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse the sectioned export; write the parsed ratings and the quarantined lines."""
    out = _out(spark, "read_sectioned_ratings", out_dir)
    ratings, bad = parse_sectioned(read_table(spark, root, "title_rating_lines"))
    write_table(bad, os.path.join(out, "quarantine"))
    return write_and_reload(ratings, os.path.join(out, "ratings"))


# ---------------------------------------------------------------- sample exports

def rating_log_sample_export(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = SEED) -> DataFrame:
    """Sample the valid log by rating, then by viewer; write the sample, cleaned dimensions and comparisons."""
    out = _out(spark, "rating_log_sample_export", out_dir)
    log = valid_ratings(read_table(spark, root, "movie_ratings")).select("user_id", "movie_id", "rating", "rated_at")
    stage1 = write_and_reload(smp.exact_sample(log, 0.1, seed, strata=["rating"]), os.path.join(out, "stage1"))
    stage2 = smp.exact_key_sample(stage1, "user_id", 0.1, seed)
    day = epoch_day("rated_at")
    result = stage2.select("user_id", "movie_id", "rating", day.alias("day")).withColumn("year_month", month_label("day"))
    sample = write_and_reload(result, os.path.join(out, "sample_ratings"))
    chosen = sample.select("user_id").distinct()
    viewers = clean_viewers(read_table(spark, root, "viewers")).join(chosen, "user_id", "left_semi")
    write_table(viewers, os.path.join(out, "viewers"))
    movies = read_table(spark, root, "movies")
    flags = genre_flags(movies).groupBy("movie_id").pivot("genre").agg(F.first("flag"))
    write_table(movie_release_year(movies).join(flags, "movie_id", "left"), os.path.join(out, "movies"))
    write_table(smp.compare_distributions(log, stage1, "rating"), os.path.join(out, "compare_distributions"))
    write_table(smp.compare_uniques(log, stage1, ["user_id", "movie_id", "rating"]), os.path.join(out, "compare_uniques"))
    write_table(smp.monthly_counts_compare(log, stage1), os.path.join(out, "monthly_counts_compare"))
    return sample


def sectioned_sample_export(spark: SparkSession, root: str, out_dir: str | None = None, seed: int = SEED,
                            frac: float = 0.01, min_rows: int = 20) -> DataFrame:
    """Parse the sectioned export, keep active customers, sample by rating then by customer, write reports."""
    out = _out(spark, "sectioned_sample_export", out_dir)
    parsed, bad = parse_sectioned(read_table(spark, root, "title_rating_lines"))
    write_table(bad, os.path.join(out, "quarantine"))
    parsed = write_and_reload(parsed, os.path.join(out, "parsed"))
    active = active_users_filter(parsed, min_rows, user="customer_id")
    stage1 = write_and_reload(smp.exact_sample(active, frac, seed, strata=["rating"]), os.path.join(out, "stage1"))
    stage2 = smp.exact_key_sample(stage1, "customer_id", frac, seed)
    result = stage2.withColumn("year_month", month_label("rated_on"))
    sample = write_and_reload(result, os.path.join(out, "sample_ratings"))
    a = active.withColumn("year_month", month_label("rated_on"))
    s1 = stage1.withColumn("year_month", month_label("rated_on"))
    write_table(smp.monthly_counts_compare(a, s1, ts="year_month"), os.path.join(out, "monthly_counts_compare"))
    write_table(smp.compare_uniques(active, stage1, ["title_id", "customer_id", "rating"]), os.path.join(out, "compare_uniques"))
    return sample.select("title_id", "customer_id", "rating", "rated_on", "year_month")


def review_funnel_export(spark: SparkSession, root: str, out_dir: str | None = None, category: str = "Health & Medical",
                         threshold: int = 3, frac: float = 0.1, seed: int = SEED) -> DataFrame:
    """Reviews of open businesses in one category by reviewers with enough of them, then an exact 10% sample."""
    out = _out(spark, "review_funnel_export", out_dir)
    biz = read_table(spark, root, "businesses")
    kept = biz.where((F.col("is_open") == 1) & F.array_contains(split_tokens("categories", ";"), F.lit(category))).select("business_id")
    reviews = read_table(spark, root, "reviews")
    stage1 = reviews.join(kept, "business_id", "left_semi")
    busy = stage1.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= threshold).select("user_id")
    stage2 = write_and_reload(stage1.join(busy, "user_id", "left_semi"), os.path.join(out, "stage2"))
    # Identical repeated rows are told apart by their position among the copies, so each copy is drawn alone.
    from pyspark.sql import Window

    copies = stage2.withColumn("_copy", F.row_number().over(Window.partitionBy(*stage2.columns).orderBy(F.lit(1))))
    sample = smp.exact_sample(copies, frac, seed).drop("_copy")
    sample = write_and_reload(sample, os.path.join(out, "sample_reviews"))
    for name, df in (("sample", sample), ("stage2", stage2)):
        write_table(describe(df, ["stars", "useful", "funny", "cool"]), os.path.join(out, f"describe_{name}"))
        write_table(value_shares(df, "stars"), os.path.join(out, f"stars_counts_{name}"))
    return sample.select("review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date")


# ---------------------------------------------------------------- item kNN job, model folder, serving table

MODELS = {("item_knn", "movie_ratings")}


def item_knn_rmse_job(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Explicit ratings, split, neighbours on train, test predictions and RMSE; writes each stage."""
    out = _out(spark, "item_knn_rmse_job", out_dir)
    log = read_table(spark, root, "movie_ratings")
    split = write_and_reload(rt.chronological_split(rt.explicit_ratings(log)), os.path.join(out, "split"))
    train = part(split, "train")
    nb = similarity.item_cosine_neighbors(train, k)
    save_model({"neighbors": nb}, {"k": k, "weight": "distance", "train_pairs": train.count()}, os.path.join(out, "model"))
    tables, _ = load_model(spark, os.path.join(out, "model"))
    test = part(split, "test").select("user_id", "movie_id", "rating")
    pred = write_and_reload(itemknn.predict_item_knn(test, train, tables["neighbors"]), os.path.join(out, "predictions"))
    return metrics.rmse(pred).select(F.col("test_pairs").cast("long"), "rmse")


def model_tables_roundtrip(spark: SparkSession, root: str, out_dir: str | None = None, k: int = 10) -> DataFrame:
    """Save the neighbour model with its metadata and load it back."""
    out = _out(spark, "model_tables_roundtrip", out_dir)
    log = read_table(spark, root, "movie_ratings")
    split = write_and_reload(rt.chronological_split(rt.explicit_ratings(log)), os.path.join(out, "split"))
    train = part(split, "train")
    nb = similarity.item_cosine_neighbors(train, k)
    meta = {"k": k, "weight": "distance", "train_pairs": train.count()}
    save_model({"neighbors": nb}, meta, os.path.join(out, "model"))
    tables, loaded_meta = load_model(spark, os.path.join(out, "model"))
    if loaded_meta != meta:
        raise RuntimeError(f"model metadata changed on the round trip: {meta} != {loaded_meta}")
    return tables["neighbors"].select("movie_id", "rank", "nbr_id", "distance")


def batch_recommendations_serving(
    spark: SparkSession, root: str, out_dir: str | None = None, model: str = "item_knn", dataset: str = "movie_ratings",
    n: int = 10, k: int = 10, lookup_buckets: int = 64,
) -> DataFrame:
    """Precompute every train viewer's list and write it bucketed by user for point lookups."""
    if (model, dataset) not in MODELS:
        raise ValueError(f"unsupported model and dataset pair {(model, dataset)}; supported: {sorted(MODELS)}")
    out = _out(spark, "batch_recommendations_serving", out_dir)
    log = read_table(spark, root, dataset)
    split = write_and_reload(rt.chronological_split(rt.explicit_ratings(log)), os.path.join(out, "split"))
    train = part(split, "train")
    nb = write_and_reload(similarity.item_cosine_neighbors(train, k), os.path.join(out, "neighbors"))
    lists = itemknn.recommend_all(train, nb, n).select(
        F.lit(model).alias("model"), F.lit(dataset).alias("dataset"), "user_id", "rank", "movie_id", "score"
    )
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(lookup_buckets)).cast("int")
    path = os.path.join(out, "serving")
    # Rebalance keeps a bucket's rows together yet lets adaptive execution split a large bucket
    # over several writer tasks (files); ids sorted within each file keep row-group pruning.
    served = lists.withColumn("user_bucket", bucket).hint("rebalance", "user_bucket").sortWithinPartitions(
        "user_bucket", "user_id", "rank"
    )
    write_table(served, path, partition_by=["user_bucket"])
    return spark.read.parquet(path).select("model", "dataset", "user_id", "rank", "movie_id", "score")


# ---------------------------------------------------------------- content kNN tune and evaluate

def content_knn_tune_evaluate(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Tune k of both content models on validation F1, then score test lists with every list metric."""
    from recweave.plans.preparation import review_split_of

    out = _out(spark, "content_knn_tune_evaluate", out_dir)
    split = write_and_reload(review_split_of(read_table(spark, root, "reviews")), os.path.join(out, "split"))
    bvec = write_and_reload(features.business_feature_vectors(read_table(spark, root, "businesses")), os.path.join(out, "business_features"))
    rvec = write_and_reload(features.reviewer_feature_vectors(read_table(spark, root, "reviewers")), os.path.join(out, "reviewer_features"))
    val = part(split, "validation")
    test = part(split, "test").select("user_id", "business_id", "rating")
    train = part(split, "train")
    n_users, n_items = metrics.universe_sizes(split, "user_id", "business_id")
    catalog_b = bvec.select("business_id")
    catalog_s = split.select("business_id").distinct()
    reports = []

    ks_item = list(range(1, 31))
    nb_item = write_and_reload(centroids.nearest_neighbors(bvec, "business_id", max(ks_item)), os.path.join(out, "item_neighbors"))
    curve_i = write_and_reload(content.tune_k_f1_item(val.select("user_id", "business_id"), val, nb_item, catalog_b, ks_item),
                               os.path.join(out, "tune_item"))
    k_item = curve_i.where("is_best").first()["k"]
    lists_i = write_and_reload(content.recommend_content_item(train.select("user_id", "business_id"), nb_item, catalog_b, k_item),
                               os.path.join(out, "lists_item"))
    e_i = metrics.EvalInput(lists_i, test, n_users, n_items, 10, user="user_id", item="business_id")
    reports.append(metrics.metrics_summary(e_i).select(F.lit("content_item").alias("model"), F.lit(k_item).alias("k"), "metric", "area", "value"))

    ks_user = list(range(10, 301, 10))
    train_users = train.select("user_id").distinct()
    val_users = val.select("user_id").distinct()
    nb_user_v = centroids.nearest_neighbors(rvec, "user_id", max(ks_user), candidates=val_users)
    curve_u = write_and_reload(content.tune_k_f1_user(val, val, nb_user_v, val_users, catalog_s, ks_user), os.path.join(out, "tune_user"))
    k_user = curve_u.where("is_best").first()["k"]
    nb_user_t = centroids.nearest_neighbors(rvec, "user_id", k_user, candidates=train_users)
    lists_u = write_and_reload(content.recommend_content_user(train, nb_user_t, train_users, catalog_s, k_user),
                               os.path.join(out, "lists_user"))
    e_u = metrics.EvalInput(lists_u, test, n_users, n_items, 10, user="user_id", item="business_id")
    reports.append(metrics.metrics_summary(e_u).select(F.lit("content_user").alias("model"), F.lit(k_user).alias("k"), "metric", "area", "value"))
    report = reports[0].unionByName(reports[1])
    return write_and_reload(report, os.path.join(out, "report"))
