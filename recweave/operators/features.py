"""Numeric feature vectors of businesses and reviewers, and their alignment to rating indices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recweave.functions.columns import split_tokens, valid_rating
from recweave.operators.encoding import dense_vector, sparse_vector, with_positions
from recweave.operators.ordering import dense_index

BUSINESS_NUMERIC = ["latitude", "longitude", "stars", "review_count"]

# Reviewer account counters used as features, in vector order.
REVIEWER_NUMERIC = [
    "review_count", "useful", "funny", "cool", "fans", "average_stars",
    "compliment_hot", "compliment_more", "compliment_cool", "compliment_funny",
]
# One-hot gender levels kept; 'unknown' is the dropped level.
REVIEWER_GENDERS = ["female", "male"]


def business_sparse_vectors(businesses: DataFrame) -> DataFrame:
    """Numbers, one-hot city and state (exact text) and multi-hot ';' categories of each business as a sparse vector.

    Tokens stand in code-point order within their stretch. Dictionaries may have any size.
    """
    b, hot = businesses.select("business_id", *BUSINESS_NUMERIC, "city", "state", "categories"), []
    for column, tokens in (("city", F.array), ("state", F.array), ("categories", lambda c: split_tokens(c, ";"))):
        b, size = with_positions(b, column, tokens, f"_{column}")
        hot.append((f"_{column}", size))
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in BUSINESS_NUMERIC]
    return b.select("business_id", sparse_vector(numbers, hot).alias("features"))


def business_feature_vectors(businesses: DataFrame) -> DataFrame:
    """The vectors of ``business_sparse_vectors`` as arrays of doubles, all of the same length."""
    return business_sparse_vectors(businesses).select("business_id", dense_vector("features").alias("features"))


def reviewer_feature_vectors(reviewers: DataFrame) -> DataFrame:
    """Account counters and one-hot gender (female, male; unknown dropped) as one double array."""
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in REVIEWER_NUMERIC]
    g = F.lower(F.col("gender"))
    gender = [(g == F.lit(v)).cast("double") for v in REVIEWER_GENDERS]
    return reviewers.select("user_id", F.array(*nums, *[F.coalesce(x, F.lit(0.0)) for x in gender]).alias("features"))


def align_features(reviews: DataFrame, features: DataFrame, id_col: str = "user_id") -> DataFrame:
    """Indexed users (valid stars and date) joined to their feature rows by id, never by position."""
    users = reviews.where(valid_rating("stars") & F.col("date").isNotNull()).select(id_col)
    idx = dense_index(users, id_col, "user_idx")
    return idx.join(features.select(id_col, "features"), id_col, "left").select(
        id_col, "user_idx", F.col("features").isNotNull().alias("has_features"), "features"
    )
