"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

The raw tables are expected as views under their own names. Tests run these
statements next to the Spark jobs on the same tables and compare the results.
"""

from __future__ import annotations

from recweave.plans import exploration as ex
from recweave.plans import models as md
from recweave.plans import preparation as pr
from recweave.plans import svd as sv


def reference_sql() -> dict[str, str]:
    """Job name to SQL text."""
    return {
        "ratings_with_dims": ex.RATINGS_WITH_DIMS_SQL,
        "genre_totals_by_gender": ex.GENRE_TOTALS_BY_GENDER_SQL,
        "rating_gender_crosstab": ex.RATING_GENDER_CROSSTAB_SQL,
        "top_rated_count": ex.TOP_RATED_COUNT_SQL,
        "top_count_by_group": ex.TOP_COUNT_BY_GROUP_SQL,
        "top_rating_sum": ex.TOP_RATING_SUM_SQL,
        "top_sum_by_group": ex.TOP_SUM_BY_GROUP_SQL,
        "top_count_by_gender": ex.TOP_COUNT_BY_GENDER_SQL,
        "top_sum_by_age_group": ex.TOP_SUM_BY_AGE_GROUP_SQL,
        "low_total_weights": ex.LOW_TOTAL_WEIGHTS_SQL,
        "monthly_mean_rating": ex.MONTHLY_MEAN_RATING_SQL,
        "monthly_rating_composition": ex.MONTHLY_RATING_COMPOSITION_SQL,
        "clean_viewers": ex.CLEAN_VIEWERS_SQL,
        "movie_release_year": ex.MOVIE_RELEASE_YEAR_SQL,
        "movie_genre_tokens": ex.GENRE_TOKENS_SQL,
        "movie_genre_flags": ex.GENRE_FLAGS_SQL,
        "rating_days": ex.RATING_DAYS_SQL,
        "review_epoch": ex.REVIEW_EPOCH_SQL,
        "describe_ratings": ex.DESCRIBE_RATINGS_SQL,
        "null_percent": ex.NULL_PERCENT_SQL,
        "null_counts": ex.NULL_COUNTS_SQL,
        "duplicate_rows": ex.DUPLICATE_ROWS_SQL,
        "unique_counts": ex.UNIQUE_COUNTS_SQL,
        "rating_value_shares": ex.RATING_VALUE_SHARES_SQL,
        "genre_frequency": ex.GENRE_FREQUENCY_SQL,
        "yearly_title_counts": ex.YEARLY_TITLE_COUNTS_SQL,
        "active_users_filter": ex.ACTIVE_USERS_FILTER_SQL,
        "activity_split": ex.ACTIVITY_SPLIT_SQL,
        "viewer_group_shares": ex.VIEWER_GROUP_SHARES_SQL,
        "explicit_ratings": pr.EXPLICIT_RATINGS_SQL,
        "check_explicit": pr.CHECK_EXPLICIT_SQL,
        "implicit_ratings": pr.IMPLICIT_RATINGS_SQL,
        "check_implicit": pr.CHECK_IMPLICIT_SQL,
        "chronological_split": pr.CHRONOLOGICAL_SPLIT_SQL,
        "check_split": pr.CHECK_SPLIT_SQL,
        "review_split": pr.REVIEW_SPLIT_SQL,
        "index_ids": pr.INDEX_IDS_SQL,
        "item_cosine_neighbors": md.ITEM_COSINE_NEIGHBORS_SQL,
        "predict_item_knn": md.PREDICT_ITEM_KNN_SQL,
        "predict_item_knn_similarity": md.PREDICT_ITEM_KNN_SIMILARITY_SQL,
        "item_knn_rmse_job": md.ITEM_KNN_RMSE_JOB_SQL,
        "recommend_unseen": md.RECOMMEND_UNSEEN_SQL,
        "validate_implicit": sv.VALIDATE_IMPLICIT_SQL,
    }
