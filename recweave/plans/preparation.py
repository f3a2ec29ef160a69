"""Rating preparation jobs: interactions, splits, reconciliation reports and indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.functions.columns import utc_datetime_epoch, valid_rating
from recweave.operators import ratings as rt
from recweave.operators.ordering import dense_index
from recweave.sources.tables import read_table


def movie_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movie_ratings")


def explicit_ratings(spark: SparkSession, root: str) -> DataFrame:
    return rt.explicit_ratings(movie_log(spark, root))


def check_explicit(spark: SparkSession, root: str) -> DataFrame:
    log = movie_log(spark, root)
    return rt.check_explicit(log, rt.explicit_ratings(log))


def implicit_ratings(spark: SparkSession, root: str) -> DataFrame:
    return rt.implicit_ratings(movie_log(spark, root), threshold=4)


def check_implicit(spark: SparkSession, root: str) -> DataFrame:
    log = movie_log(spark, root)
    return rt.check_implicit(log, rt.implicit_ratings(log, threshold=4))


def movie_split(spark: SparkSession, root: str) -> DataFrame:
    """Explicit movie ratings split newest first into test, validation and train."""
    return rt.chronological_split(rt.explicit_ratings(movie_log(spark, root)))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return movie_split(spark, root)


def check_split(spark: SparkSession, root: str) -> DataFrame:
    return rt.check_split(movie_split(spark, root))


def review_ratings(reviews: DataFrame) -> DataFrame:
    """Explicit review ratings: valid stars and date, mean stars and latest epoch second per pair."""
    valid = reviews.where(valid_rating("stars") & F.col("date").isNotNull()).select(
        "user_id", "business_id", F.col("stars").alias("rating"), utc_datetime_epoch("date").alias("ts")
    )
    return rt.explicit_ratings(valid, user="user_id", item="business_id", rating="rating", ts="ts")


def review_split_of(reviews: DataFrame) -> DataFrame:
    return rt.chronological_split(review_ratings(reviews), user="user_id", item="business_id", ts="last_ts")


def review_split(spark: SparkSession, root: str) -> DataFrame:
    return review_split_of(read_table(spark, root, "reviews"))


def index_ids(spark: SparkSession, root: str) -> DataFrame:
    return dense_index(movie_log(spark, root), "user_id", "user_idx")


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

EXPLICIT_RATINGS_SQL = """
SELECT user_id, movie_id, avg(rating) AS rating, max(rated_at) AS last_ts FROM movie_ratings
WHERE rating BETWEEN 1 AND 5 GROUP BY user_id, movie_id"""

CHECK_EXPLICIT_SQL = f"""
WITH e AS ({EXPLICIT_RATINGS_SQL})
SELECT 'entries_in_ratings' AS "check", count(rating)::BIGINT AS value FROM e
UNION ALL SELECT 'entries_in_dates', count(last_ts)::BIGINT FROM e
UNION ALL SELECT 'pairs_in_source', count(*)::BIGINT FROM (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating BETWEEN 1 AND 5)"""

IMPLICIT_RATINGS_SQL = """
SELECT user_id, movie_id, count(*)::BIGINT AS weight FROM movie_ratings WHERE rating BETWEEN 4 AND 5 GROUP BY user_id, movie_id"""

CHECK_IMPLICIT_SQL = f"""
WITH p AS (SELECT * FROM movie_ratings WHERE rating BETWEEN 4 AND 5), i AS ({IMPLICIT_RATINGS_SQL})
SELECT 'positive_reviews' AS "check", (SELECT count(*) FROM p)::BIGINT AS value
UNION ALL SELECT 'interactions', (SELECT coalesce(sum(weight), 0) FROM i)::BIGINT
UNION ALL SELECT 'users_in_source', (SELECT count(DISTINCT user_id) FROM p)::BIGINT
UNION ALL SELECT 'users_in_implicit', (SELECT count(DISTINCT user_id) FROM i)::BIGINT
UNION ALL SELECT 'items_in_source', (SELECT count(DISTINCT movie_id) FROM p)::BIGINT
UNION ALL SELECT 'items_in_implicit', (SELECT count(DISTINCT movie_id) FROM i)::BIGINT"""


def split_sql(explicit_sql: str, user: str, item: str) -> str:
    """The chronological split in SQL: per-user floor cuts until a part's running total reaches nnz*r*r."""
    return f"""
WITH e AS ({explicit_sql}),
s AS (SELECT {user}, count(*) AS n FROM e GROUP BY {user}),
t AS (SELECT sum(n) AS nnz FROM s),
p AS (SELECT s.*, floor(n * 0.1::DOUBLE) AS f0, floor(n * 0.2::DOUBLE) AS f1,
        coalesce(sum(floor(n * 0.1::DOUBLE)) OVER (ORDER BY {user} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b0,
        coalesce(sum(floor(n * 0.2::DOUBLE)) OVER (ORDER BY {user} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b1
      FROM s),
z AS (SELECT p.{user}, p.n,
        least(CASE WHEN b0 >= t.nnz * 0.1::DOUBLE * 0.1::DOUBLE THEN round_even(n * 0.1::DOUBLE, 0) ELSE f0 END, n) AS s0,
        b1, f1, t.nnz
      FROM p, t),
z2 AS (SELECT {user}, s0, least(CASE WHEN b1 >= nnz * 0.2::DOUBLE * 0.2::DOUBLE THEN round_even(n * 0.2::DOUBLE, 0) ELSE f1 END, n - s0) AS s1 FROM z),
r AS (SELECT e.*, row_number() OVER (PARTITION BY e.{user} ORDER BY e.last_ts DESC, e.{item} DESC) AS rn FROM e)
SELECT r.{user}, r.{item}, r.rating, r.last_ts,
  CASE WHEN rn <= s0 THEN 'test' WHEN rn <= s0 + s1 THEN 'validation' ELSE 'train' END AS part
FROM r JOIN z2 USING ({user})"""


CHRONOLOGICAL_SPLIT_SQL = split_sql(EXPLICIT_RATINGS_SQL, "user_id", "movie_id")

CHECK_SPLIT_SQL = f"""
WITH s AS ({CHRONOLOGICAL_SPLIT_SQL}), t AS (SELECT count(*) AS n FROM s)
SELECT p.part, count(s.part)::BIGINT AS pairs, round(100.0 * count(s.part) / (SELECT n FROM t), 2) AS percent
FROM (SELECT unnest(['test', 'validation', 'train']) AS part) p LEFT JOIN s USING (part) GROUP BY p.part
UNION ALL SELECT 'total', (SELECT n FROM t)::BIGINT, 100.0"""

REVIEW_RATINGS_SQL = """
SELECT user_id, business_id, avg(stars) AS rating, max(epoch(try_strptime(date, '%Y-%m-%d %H:%M:%S')))::BIGINT AS last_ts
FROM reviews WHERE stars BETWEEN 1 AND 5 AND date IS NOT NULL GROUP BY user_id, business_id"""

REVIEW_SPLIT_SQL = split_sql(REVIEW_RATINGS_SQL, "user_id", "business_id")

INDEX_IDS_SQL = """
SELECT user_id, (dense_rank() OVER (ORDER BY user_id) - 1)::BIGINT AS user_idx FROM (SELECT DISTINCT user_id FROM movie_ratings)"""
