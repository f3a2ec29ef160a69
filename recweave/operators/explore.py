"""Exploration joins, aggregations and rankings over the rating log.

Dimension joins are plain equi joins: Spark broadcasts a dimension when its
size is under the broadcast threshold (statically or, with AQE, at run time)
and otherwise sort-merge joins with skew splitting. Top-n per group uses
``row_number() <= n``, which Spark plans as a partial group limit before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recweave.functions.columns import epoch_month, month_label, valid_rating
from recweave.operators.dimensions import clean_viewers, genre_flags

RATING_VALUES = [1, 2, 3, 4, 5]


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return ratings.where(valid_rating("rating"))


def ratings_with_dims(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner join of the log with cleaned viewer attributes and movie title/genres."""
    v = clean_viewers(viewers).select("user_id", "gender", "age_group")
    m = movies.select("movie_id", "title", "genres")
    return ratings.select("user_id", "movie_id", "rating", "rated_at").join(v, "user_id").join(m, "movie_id").select(
        "user_id", "movie_id", "rating", "rated_at", "gender", "age_group", "title", "genres"
    )


def genre_totals_by_gender(ratings: DataFrame, viewers: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings per (genre, gender): pre-aggregate the log per (movie, gender), then spread over genre flags."""
    v = clean_viewers(viewers).where(F.col("gender").isNotNull()).select("user_id", "gender")
    per_movie = (
        ratings.select("user_id", "movie_id")
        .join(v, "user_id")
        .join(movies.select("movie_id"), "movie_id", "left_semi")
        .groupBy("movie_id", "gender")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flags = genre_flags(movies)
    return (
        flags.join(per_movie, "movie_id")
        .groupBy("genre", "gender")
        .agg(F.sum(F.col("flag") * F.col("n")).cast("long").alias("ratings"))
    )


def rating_gender_crosstab(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Counts per (rating 1..5, gender), zero-filled: every rating value of the valid log with every gender that rated."""
    v = clean_viewers(viewers).where(F.col("gender").isNotNull()).select("user_id", "gender")
    valid = valid_ratings(ratings).select("user_id", "rating")
    counts = valid.join(v, "user_id").groupBy("rating", "gender").agg(F.count(F.lit(1)).alias("ratings"))
    # At most five rating values meet the few genders.
    grid = valid.select("rating").distinct().crossJoin(counts.select("gender").distinct())
    return grid.join(counts, ["rating", "gender"], "left").select(
        F.col("rating").cast("int").alias("rating"), "gender", F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings")
    )


def _ranked(df: DataFrame, n: int, order: list, group: list | None = None) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def top_rated_count(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The n movies with most valid ratings (ties by smaller id), with title and mean rating."""
    per = valid_ratings(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg(F.col("rating").cast("double")).alias("mean_rating")
    )
    top = per.orderBy(F.desc("ratings"), "movie_id").limit(n)
    top = _ranked(top, n, [F.desc("ratings"), "movie_id"])
    return top.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        F.col("rank").cast("int"), "movie_id", "title", F.col("ratings").cast("long"), "mean_rating"
    )


def top_rating_sum(ratings: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """The n movies with the largest rating total (ties by smaller id), with title."""
    per = valid_ratings(ratings).groupBy("movie_id").agg(F.sum("rating").cast("long").alias("total"))
    top = _ranked(per.orderBy(F.desc("total"), "movie_id").limit(n), n, [F.desc("total"), "movie_id"])
    return top.join(movies.select("movie_id", "title"), "movie_id", "left").select(
        F.col("rank").cast("int"), "movie_id", "title", "total"
    )


def _viewer_groups(viewers: DataFrame, group: str) -> DataFrame:
    """``user_id`` and one cleaned viewer attribute (``gender`` or ``age_group``), null groups dropped."""
    return clean_viewers(viewers).where(F.col(group).isNotNull()).select("user_id", group)


def top_count_by(ratings: DataFrame, viewers: DataFrame, group: str, n: int = 10) -> DataFrame:
    """Per viewer group, the n most-rated movies (ties by smaller id)."""
    per = (
        valid_ratings(ratings).select("user_id", "movie_id").join(_viewer_groups(viewers, group), "user_id")
        .groupBy(group, "movie_id").agg(F.count(F.lit(1)).alias("ratings"))
    )
    return _ranked(per, n, [F.desc("ratings"), "movie_id"], [group]).select(
        group, F.col("rank").cast("int"), "movie_id", F.col("ratings").cast("long")
    )


def top_sum_by(ratings: DataFrame, viewers: DataFrame, group: str, n: int = 10) -> DataFrame:
    """Per viewer group, the n movies with the largest rating total (ties by smaller id)."""
    per = (
        valid_ratings(ratings).select("user_id", "movie_id", "rating").join(_viewer_groups(viewers, group), "user_id")
        .groupBy(group, "movie_id").agg(F.sum("rating").cast("long").alias("total"))
    )
    return _ranked(per, n, [F.desc("total"), "movie_id"], [group]).select(
        group, F.col("rank").cast("int"), "movie_id", "total"
    )


def top_count_by_age_group(ratings: DataFrame, viewers: DataFrame, n: int = 10) -> DataFrame:
    """Per viewer age group, the n most-rated movies."""
    return top_count_by(ratings, viewers, "age_group", n)


def top_sum_by_gender(ratings: DataFrame, viewers: DataFrame, n: int = 10) -> DataFrame:
    """Per viewer gender (null dropped), the n movies with the largest rating total."""
    return top_sum_by(ratings, viewers, "gender", n)


def low_total_weights(ratings: DataFrame, limit: int = 10) -> DataFrame:
    """Movies whose rating total is in (0, limit], weighted limit + 1 - total."""
    per = valid_ratings(ratings).groupBy("movie_id").agg(F.sum("rating").cast("long").alias("total"))
    return per.where((F.col("total") > 0) & (F.col("total") <= limit)).select(
        "movie_id", "total", (F.lit(limit + 1) - F.col("total")).cast("long").alias("weight")
    )


def monthly_mean_rating(ratings: DataFrame) -> DataFrame:
    """Mean rating per UTC month from the first to the last month with valid rows; empty months null."""
    v = valid_ratings(ratings).select(F.floor(F.col("rated_at") / 86400).alias("_d"), "rating")
    v = v.withColumn("_m", F.trunc(F.date_from_unix_date(F.col("_d").cast("int")), "month"))
    per = v.groupBy("_m").agg(F.avg(F.col("rating").cast("double")).alias("mean_rating"))
    span = per.agg(F.min("_m").alias("lo"), F.max("_m").alias("hi"))
    months = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("_m")
    )
    return months.join(per, "_m", "left").select(month_label("_m").alias("year_month"), "mean_rating")


def monthly_counts(ratings: DataFrame, name: str = "ratings") -> DataFrame:
    return ratings.groupBy(epoch_month("rated_at").alias("year_month")).agg(F.count(F.lit(1)).alias(name))


def monthly_rating_composition(ratings: DataFrame) -> DataFrame:
    """Counts per (month, rating 1..5), zero-filled for months having valid rows."""
    v = valid_ratings(ratings).select(epoch_month("rated_at").alias("year_month"), "rating")
    counts = v.groupBy("year_month", "rating").agg(F.count(F.lit(1)).alias("ratings"))
    grid = counts.select("year_month").distinct().select(
        "year_month", F.explode(F.array(*[F.lit(r) for r in RATING_VALUES])).alias("rating")
    )
    return grid.join(counts, ["year_month", "rating"], "left").select(
        "year_month", F.col("rating").cast("int"), F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings")
    )


def user_activity(ratings: DataFrame, user: str = "user_id") -> DataFrame:
    return ratings.groupBy(user).agg(F.count(F.lit(1)).alias("n"))


def active_users_filter(ratings: DataFrame, min_rows: int = 20, user: str = "user_id") -> DataFrame:
    """Rows of users with more than ``min_rows`` rows (left-semi join, rows unchanged)."""
    active = user_activity(ratings, user).where(F.col("n") > min_rows).select(user)
    return ratings.join(active, user, "left_semi")


def activity_split(ratings: DataFrame, min_rows: int = 20, user: str = "user_id") -> DataFrame:
    """Users with more than versus fewer than ``min_rows`` rows; exactly ``min_rows`` in neither."""
    act = user_activity(ratings, user).agg(
        F.count_if(F.col("n") > min_rows).alias("more"), F.count_if(F.col("n") < min_rows).alias("less")
    )
    both = F.col("more") + F.col("less")
    return act.select(
        F.expr("stack(2, 'more_than_20', more, 'less_than_20', less) as (group, users)"), both.alias("_b")
    ).select(
        "group",
        F.col("users").cast("long"),
        F.when(F.col("_b") > 0, F.lit(100.0) * F.col("users") / F.col("_b")).alias("percent"),
    )


def viewer_group_shares(viewers: DataFrame) -> DataFrame:
    """Viewers and percent per age group and per occupation (null is its own value)."""
    v = clean_viewers(viewers)
    total = v.agg(F.count(F.lit(1)).alias("_t"))
    ag = v.groupBy(F.col("age_group").alias("value")).agg(F.count(F.lit(1)).alias("viewers"))
    oc = v.groupBy(F.col("occupation").cast("string").alias("value")).agg(F.count(F.lit(1)).alias("viewers"))
    both = ag.select(F.lit("age_group").alias("attribute"), "value", "viewers").unionByName(
        oc.select(F.lit("occupation").alias("attribute"), "value", "viewers")
    )
    return both.crossJoin(total).select(
        "attribute", "value", F.col("viewers").cast("long"), (F.lit(100.0) * F.col("viewers") / F.col("_t")).alias("percent")
    )
