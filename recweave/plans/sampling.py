"""Sampling jobs over the rating log and comparisons of a sample with the full log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recweave.operators import explore
from recweave.operators import sample as smp
from recweave.sources.tables import read_table

SEED = 42
RATING_COLS = ["user_id", "movie_id", "rating", "rated_at"]


def valid_log(spark: SparkSession, root: str) -> DataFrame:
    return explore.valid_ratings(read_table(spark, root, "movie_ratings")).select(*RATING_COLS)


def stratified_sample(spark: SparkSession, root: str, frac: float = 0.1, seed: int = SEED) -> DataFrame:
    return smp.exact_sample(valid_log(spark, root), frac, seed, strata=["rating"])


def user_sample(spark: SparkSession, root: str, frac: float = 0.1, seed: int = SEED) -> DataFrame:
    return smp.exact_key_sample(valid_log(spark, root), "user_id", frac, seed)


def sample_by_rating_fast(spark: SparkSession, root: str, frac: float = 0.1, seed: int = SEED) -> DataFrame:
    log = valid_log(spark, root)
    copies = Window.partitionBy(*log.columns).orderBy(F.lit(0))
    numbered = log.withColumn("_copy", F.row_number().over(copies))
    return smp.bernoulli_sample(numbered, frac, seed).drop("_copy")


def compare_distributions(spark: SparkSession, root: str) -> DataFrame:
    o = valid_log(spark, root)
    return smp.compare_distributions(o, smp.exact_sample(o, 0.1, SEED, strata=["rating"]), "rating")


def compare_shares_top_movies(spark: SparkSession, root: str) -> DataFrame:
    o = valid_log(spark, root)
    return smp.compare_shares_top(o, smp.exact_sample(o, 0.1, SEED, strata=["rating"]), "movie_id", 20)


def compare_uniques(spark: SparkSession, root: str) -> DataFrame:
    o = valid_log(spark, root)
    return smp.compare_uniques(o, smp.exact_sample(o, 0.1, SEED, strata=["rating"]), ["user_id", "movie_id", "rating"])


def monthly_counts_compare(spark: SparkSession, root: str) -> DataFrame:
    o = valid_log(spark, root)
    return smp.monthly_counts_compare(o, smp.exact_sample(o, 0.1, SEED, strata=["rating"]))
