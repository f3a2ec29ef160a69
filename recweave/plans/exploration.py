"""Exploration and profiling jobs over the rating log and its dimensions.

Each job takes a session and the folder holding the raw tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.operators import dimensions as dims
from recweave.operators import explore, profile
from recweave.operators import sample as smp
from recweave.sources.tables import read_table

SEED = 42


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def ratings_with_dims(spark: SparkSession, root: str) -> DataFrame:
    return explore.ratings_with_dims(_t(spark, root, "movie_ratings"), _t(spark, root, "viewers"), _t(spark, root, "movies"))


def genre_totals_by_gender(spark: SparkSession, root: str) -> DataFrame:
    return explore.genre_totals_by_gender(
        _t(spark, root, "movie_ratings"), _t(spark, root, "viewers"), _t(spark, root, "movies")
    )


def rating_gender_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return explore.rating_gender_crosstab(_t(spark, root, "movie_ratings"), _t(spark, root, "viewers"))


def top_rated_count(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_rated_count(_t(spark, root, "movie_ratings"), _t(spark, root, "movies"))


def top_count_by_group(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_count_by_age_group(_t(spark, root, "movie_ratings"), _t(spark, root, "viewers"))


def top_rating_sum(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_rating_sum(_t(spark, root, "movie_ratings"), _t(spark, root, "movies"))


def top_sum_by_group(spark: SparkSession, root: str) -> DataFrame:
    return explore.top_sum_by_gender(_t(spark, root, "movie_ratings"), _t(spark, root, "viewers"))


def top_count_by_gender(spark: SparkSession, root: str) -> DataFrame:
    """The ten most-rated movies within each viewer gender."""
    return explore.top_count_by(_t(spark, root, "movie_ratings"), _t(spark, root, "viewers"), "gender")


def top_sum_by_age_group(spark: SparkSession, root: str) -> DataFrame:
    """The ten movies with the largest rating total within each viewer age group."""
    return explore.top_sum_by(_t(spark, root, "movie_ratings"), _t(spark, root, "viewers"), "age_group")


def low_total_weights(spark: SparkSession, root: str) -> DataFrame:
    return explore.low_total_weights(_t(spark, root, "movie_ratings"))


def monthly_mean_rating(spark: SparkSession, root: str) -> DataFrame:
    return explore.monthly_mean_rating(_t(spark, root, "movie_ratings"))


def monthly_rating_composition(spark: SparkSession, root: str) -> DataFrame:
    return explore.monthly_rating_composition(_t(spark, root, "movie_ratings"))


def active_users_filter(spark: SparkSession, root: str) -> DataFrame:
    return explore.active_users_filter(_t(spark, root, "movie_ratings"))


def activity_split(spark: SparkSession, root: str) -> DataFrame:
    return explore.activity_split(_t(spark, root, "movie_ratings"))


def viewer_group_shares(spark: SparkSession, root: str) -> DataFrame:
    return explore.viewer_group_shares(_t(spark, root, "viewers"))


def clean_viewers(spark: SparkSession, root: str) -> DataFrame:
    return dims.clean_viewers(_t(spark, root, "viewers"))


def movie_release_year(spark: SparkSession, root: str) -> DataFrame:
    return dims.movie_release_year(_t(spark, root, "movies"))


def movie_genre_tokens(spark: SparkSession, root: str) -> DataFrame:
    return dims.genre_tokens(_t(spark, root, "movies"))


def movie_genre_flags(spark: SparkSession, root: str) -> DataFrame:
    return dims.genre_flags(_t(spark, root, "movies"))


def rating_days(spark: SparkSession, root: str) -> DataFrame:
    return dims.rating_days(_t(spark, root, "movie_ratings"))


def review_epoch(spark: SparkSession, root: str) -> DataFrame:
    return dims.review_epoch(_t(spark, root, "reviews"))


def table_info(spark: SparkSession, root: str) -> DataFrame:
    return profile.table_info(_t(spark, root, "movie_ratings"))


def describe_ratings(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(_t(spark, root, "movie_ratings"), ["user_id", "movie_id", "rating", "rated_at"])


def null_percent(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_percent(_t(spark, root, "viewers"))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_counts(_t(spark, root, "reviews"))


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    a = profile.duplicate_rows(_t(spark, root, "movie_ratings")).select(F.lit("movie_ratings").alias("table"), "duplicates")
    b = profile.duplicate_rows(_t(spark, root, "reviews")).select(F.lit("reviews").alias("table"), "duplicates")
    return a.unionByName(b)


def unique_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.unique_counts(_t(spark, root, "movie_ratings"))


def approx_unique_counts(spark: SparkSession, root: str) -> DataFrame:
    return profile.unique_counts(
        _t(spark, root, "movie_ratings"), ["user_id", "movie_id", "rating", "rated_at"], approx_rsd=0.02
    )


def rating_value_shares(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_shares(_t(spark, root, "movie_ratings"), "rating").select("rating", "rows", "percent")


def genre_frequency(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import Window

    counts = dims.genre_tokens(_t(spark, root, "movies")).groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))
    # One row for each genre is left here; one ordered window suffices.
    return counts.select(
        "genre", "movies", F.row_number().over(Window.orderBy(F.desc("movies"), "genre")).cast("int").alias("rank")
    )


def yearly_title_counts(spark: SparkSession, root: str) -> DataFrame:
    y = dims.movie_release_year(_t(spark, root, "movies")).where(F.col("release_year").isNotNull())
    return y.groupBy("release_year").agg(F.count(F.lit(1)).alias("movies"))


def random_rows(spark: SparkSession, root: str, n: int = 10, seed: int = SEED) -> DataFrame:
    return smp.random_rows(_t(spark, root, "movies"), n, seed, "movie_id")


def approx_rating_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per movie quartiles of rating time with a bounded-memory sketch (error 1/10000 of rank)."""
    v = explore.valid_ratings(_t(spark, root, "movie_ratings"))
    q = v.groupBy("movie_id").agg(F.percentile_approx("rated_at", [0.25, 0.5, 0.75], 10000).alias("q"))
    return q.select("movie_id", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["q25", "q50", "q75"])])


# ---------------------------------------------------------------- reference SQL (DuckDB, raw tables as views)

GENDER_SQL = "nullif(lower(trim(gender, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))), '')"
AGE_GROUP_SQL = """CASE WHEN age IS NULL THEN 'Unknown' WHEN age BETWEEN 5 AND 12 THEN 'Gradeschooler'
  WHEN age BETWEEN 13 AND 19 THEN 'Teenager' WHEN age BETWEEN 20 AND 35 THEN 'Young'
  WHEN age BETWEEN 36 AND 55 THEN 'Midlife' ELSE 'Old' END"""
MONTH_SQL = "strftime(epoch_ms(rated_at * 1000), '%Y-%m')"
VALID_SQL = "rating BETWEEN 1 AND 5"

CLEAN_VIEWERS_SQL = f"""
SELECT user_id, {GENDER_SQL} AS gender, age, {AGE_GROUP_SQL} AS age_group, occupation, zip_code FROM viewers"""

RATINGS_WITH_DIMS_SQL = f"""
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, v.gender, v.age_group, m.title, m.genres
FROM movie_ratings r JOIN ({CLEAN_VIEWERS_SQL}) v USING (user_id) JOIN movies m USING (movie_id)"""

GENRE_TOKENS_SQL = """
SELECT movie_id, genre FROM (
  SELECT movie_id, trim(t, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS genre
  FROM movies, unnest(string_split(lower(genres), '|')) AS u(t) WHERE genres IS NOT NULL) WHERE genre <> ''"""

GENRE_FLAGS_SQL = f"""
SELECT m.movie_id, v.genre, CASE WHEN m.genres IS NOT NULL AND contains(lower(m.genres), v.genre) THEN 1 ELSE 0 END AS flag
FROM movies m, (SELECT DISTINCT genre FROM ({GENRE_TOKENS_SQL})) v"""

GENRE_TOTALS_BY_GENDER_SQL = f"""
WITH j AS (SELECT r.movie_id, v.gender FROM movie_ratings r JOIN ({CLEAN_VIEWERS_SQL}) v USING (user_id)
           JOIN movies m USING (movie_id) WHERE v.gender IS NOT NULL)
SELECT f.genre, g.gender, coalesce(sum(CASE WHEN f.flag = 1 AND j.movie_id IS NOT NULL THEN 1 ELSE 0 END), 0)::BIGINT AS ratings
FROM ({GENRE_FLAGS_SQL}) f CROSS JOIN (SELECT DISTINCT gender FROM j) g
LEFT JOIN j ON j.movie_id = f.movie_id AND j.gender = g.gender
GROUP BY f.genre, g.gender"""

RATING_GENDER_CROSSTAB_SQL = f"""
WITH j AS (SELECT r.rating, v.gender FROM movie_ratings r JOIN ({CLEAN_VIEWERS_SQL}) v USING (user_id)
           WHERE {VALID_SQL} AND v.gender IS NOT NULL)
SELECT r.rating, g.gender, count(j.rating)::BIGINT AS ratings
FROM (SELECT DISTINCT rating FROM j) r CROSS JOIN (SELECT DISTINCT gender FROM j) g
LEFT JOIN j ON j.rating = r.rating AND j.gender = g.gender GROUP BY r.rating, g.gender"""

TOP_RATED_COUNT_SQL = f"""
WITH c AS (SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM movie_ratings WHERE {VALID_SQL} GROUP BY movie_id)
SELECT (row_number() OVER (ORDER BY ratings DESC, movie_id))::INT AS rank, c.movie_id, m.title, c.ratings::BIGINT AS ratings, c.mean_rating
FROM c LEFT JOIN movies m USING (movie_id) ORDER BY ratings DESC, movie_id LIMIT 10"""

TOP_COUNT_BY_GROUP_SQL = f"""
WITH c AS (SELECT v.age_group, r.movie_id, count(*) AS ratings FROM movie_ratings r
           JOIN ({CLEAN_VIEWERS_SQL}) v USING (user_id) WHERE {VALID_SQL} GROUP BY 1, 2)
SELECT age_group, rank::INT AS rank, movie_id, ratings::BIGINT AS ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY ratings DESC, movie_id) AS rank FROM c) WHERE rank <= 10"""

TOP_RATING_SUM_SQL = f"""
WITH c AS (SELECT movie_id, sum(rating) AS total FROM movie_ratings WHERE {VALID_SQL} GROUP BY movie_id)
SELECT (row_number() OVER (ORDER BY total DESC, movie_id))::INT AS rank, c.movie_id, m.title, c.total::BIGINT AS total
FROM c LEFT JOIN movies m USING (movie_id) ORDER BY total DESC, movie_id LIMIT 10"""

TOP_SUM_BY_GROUP_SQL = f"""
WITH c AS (SELECT v.gender, r.movie_id, sum(r.rating) AS total FROM movie_ratings r
           JOIN ({CLEAN_VIEWERS_SQL}) v USING (user_id) WHERE {VALID_SQL} AND v.gender IS NOT NULL GROUP BY 1, 2)
SELECT gender, rank::INT AS rank, movie_id, total::BIGINT AS total FROM (
  SELECT *, row_number() OVER (PARTITION BY gender ORDER BY total DESC, movie_id) AS rank FROM c) WHERE rank <= 10"""

TOP_COUNT_BY_GENDER_SQL = f"""
WITH c AS (SELECT v.gender, r.movie_id, count(*) AS ratings FROM movie_ratings r
           JOIN ({CLEAN_VIEWERS_SQL}) v USING (user_id) WHERE {VALID_SQL} AND v.gender IS NOT NULL GROUP BY 1, 2)
SELECT gender, rank::INT AS rank, movie_id, ratings::BIGINT AS ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY gender ORDER BY ratings DESC, movie_id) AS rank FROM c) WHERE rank <= 10"""

TOP_SUM_BY_AGE_GROUP_SQL = f"""
WITH c AS (SELECT v.age_group, r.movie_id, sum(r.rating) AS total FROM movie_ratings r
           JOIN ({CLEAN_VIEWERS_SQL}) v USING (user_id) WHERE {VALID_SQL} GROUP BY 1, 2)
SELECT age_group, rank::INT AS rank, movie_id, total::BIGINT AS total FROM (
  SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY total DESC, movie_id) AS rank FROM c) WHERE rank <= 10"""

LOW_TOTAL_WEIGHTS_SQL = f"""
SELECT movie_id, total::BIGINT AS total, (11 - total)::BIGINT AS weight FROM (
  SELECT movie_id, sum(rating) AS total FROM movie_ratings WHERE {VALID_SQL} GROUP BY movie_id) WHERE total > 0 AND total <= 10"""

MONTHLY_MEAN_RATING_SQL = f"""
WITH v AS (SELECT date_trunc('month', epoch_ms(rated_at * 1000)) AS m, rating FROM movie_ratings WHERE {VALID_SQL}),
months AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM v)
SELECT strftime(months.m, '%Y-%m') AS year_month, avg(v.rating) AS mean_rating
FROM months LEFT JOIN v USING (m) GROUP BY months.m"""

MONTHLY_RATING_COMPOSITION_SQL = f"""
WITH v AS (SELECT {MONTH_SQL} AS year_month, rating FROM movie_ratings WHERE {VALID_SQL})
SELECT g.year_month, g.rating::INT AS rating, count(v.rating)::BIGINT AS ratings
FROM (SELECT DISTINCT year_month, unnest([1, 2, 3, 4, 5]) AS rating FROM v) g
LEFT JOIN v USING (year_month, rating) GROUP BY g.year_month, g.rating"""

MOVIE_RELEASE_YEAR_SQL = r"""
SELECT movie_id, title, CAST(nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS DOUBLE) AS release_year FROM movies"""

RATING_DAYS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, CAST(epoch_ms(rated_at * 1000) AS DATE) AS day, {MONTH_SQL} AS year_month
FROM movie_ratings"""

REVIEW_EPOCH_SQL = """
SELECT review_id, user_id, business_id, stars,
  CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN epoch(try_strptime(date, '%Y-%m-%d %H:%M:%S'))::BIGINT END AS ts
FROM reviews"""

DESCRIBE_RATINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
  quantile_cont({c}, 0.75) AS q75, max({c})::DOUBLE AS max FROM movie_ratings"""
    for c in ["user_id", "movie_id", "rating", "rated_at"]
)

NULL_PERCENT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls,
  100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS percent FROM viewers HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"""
    for c in ["user_id", "gender", "age", "occupation", "zip_code"]
)

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS nulls FROM reviews"""
    for c in ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]
)

DUPLICATE_ROWS_SQL = """
SELECT 'movie_ratings' AS "table", ((SELECT count(*) FROM movie_ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM movie_ratings)))::BIGINT AS duplicates
UNION ALL
SELECT 'reviews', ((SELECT count(*) FROM reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews)))::BIGINT"""

UNIQUE_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(DISTINCT {c})::BIGINT AS "distinct" FROM movie_ratings"""
    for c in ["user_id", "movie_id", "rating", "rated_at", "received_at"]
)

RATING_VALUE_SHARES_SQL = """
SELECT rating, count(*)::BIGINT AS rows, 100.0 * count(*) / (SELECT count(*) FROM movie_ratings) AS percent
FROM movie_ratings GROUP BY rating"""

GENRE_FREQUENCY_SQL = f"""
SELECT genre, count(*)::BIGINT AS movies, (row_number() OVER (ORDER BY count(*) DESC, genre))::INT AS rank
FROM ({GENRE_TOKENS_SQL}) GROUP BY genre"""

YEARLY_TITLE_COUNTS_SQL = f"""
SELECT release_year, count(*)::BIGINT AS movies FROM ({MOVIE_RELEASE_YEAR_SQL}) WHERE release_year IS NOT NULL GROUP BY release_year"""

ACTIVE_USERS_FILTER_SQL = """
SELECT * FROM movie_ratings WHERE user_id IN (SELECT user_id FROM movie_ratings GROUP BY user_id HAVING count(*) > 20)"""

ACTIVITY_SPLIT_SQL = """
WITH c AS (SELECT user_id, count(*) AS n FROM movie_ratings GROUP BY user_id),
g AS (SELECT count(*) FILTER (WHERE n > 20) AS more, count(*) FILTER (WHERE n < 20) AS less FROM c)
SELECT 'more_than_20' AS "group", more::BIGINT AS users, CASE WHEN more + less > 0 THEN 100.0 * more / (more + less) END AS percent FROM g
UNION ALL
SELECT 'less_than_20', less::BIGINT, CASE WHEN more + less > 0 THEN 100.0 * less / (more + less) END FROM g"""

VIEWER_GROUP_SHARES_SQL = f"""
WITH v AS ({CLEAN_VIEWERS_SQL}), t AS (SELECT count(*) AS n FROM v)
SELECT 'age_group' AS attribute, age_group AS value, count(*)::BIGINT AS viewers, 100.0 * count(*) / (SELECT n FROM t) AS percent FROM v GROUP BY age_group
UNION ALL
SELECT 'occupation', CAST(occupation AS VARCHAR), count(*)::BIGINT, 100.0 * count(*) / (SELECT n FROM t) FROM v GROUP BY occupation"""
