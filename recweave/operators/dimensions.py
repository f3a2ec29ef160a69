"""Cleaning and feature preparation of the dimension tables and rating logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recweave.functions.columns import (
    age_group,
    epoch_day,
    month_label,
    norm_text,
    release_year,
    split_tokens,
    utc_datetime_epoch,
)


def lower_column_names(df: DataFrame) -> DataFrame:
    """Lower-case and trim every column name."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def clean_viewers(viewers: DataFrame) -> DataFrame:
    """Trimmed lower-case gender (empty becomes null) and an age group label."""
    v = lower_column_names(viewers)
    return v.select(
        "user_id",
        norm_text("gender").alias("gender"),
        "age",
        age_group("age").alias("age_group"),
        "occupation",
        "zip_code",
    )


def movie_release_year(movies: DataFrame) -> DataFrame:
    """Movie id, title and the release year of its first '(dddd)' group."""
    return movies.select("movie_id", "title", release_year("title").alias("release_year"))


def genre_tokens(movies: DataFrame) -> DataFrame:
    """One row per movie and genre token (lower-cased, '|'-split, trimmed, empty dropped)."""
    return movies.select("movie_id", F.explode(split_tokens("genres", r"\|", lower=True)).alias("genre"))


def genre_flags(movies: DataFrame) -> DataFrame:
    """Long 0/1 flags: one row per movie and genre token, 1 when the lower-cased genres contain it.

    Containment is by substring, so a token inside a longer one also flags. The result has a row for every movie and
    token by definition, whatever the number of tokens.
    """
    text = F.lower(F.col("genres"))
    flag = F.coalesce((F.instr(text, F.col("genre")) > 0).cast("int"), F.lit(0))
    return movies.crossJoin(genre_tokens(movies).select("genre").distinct()).select("movie_id", "genre", flag.alias("flag"))


def rating_days(ratings: DataFrame) -> DataFrame:
    """Add the UTC day and 'yyyy-MM' label of ``rated_at``; drop ``received_at``."""
    r = lower_column_names(ratings)
    day = epoch_day("rated_at")
    cols = [c for c in r.columns if c != "received_at"]
    return r.select(*cols, day.alias("day")).withColumn("year_month", month_label("day"))


def review_epoch(reviews: DataFrame) -> DataFrame:
    """Reviews projected to rating columns with the date as whole UTC epoch seconds."""
    return reviews.select("review_id", "user_id", "business_id", "stars", utc_datetime_epoch("date").alias("ts"))
