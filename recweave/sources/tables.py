"""Declared schemas of the raw tables and readers that use them.

Reading with a declared schema avoids inference and fails early on a type
drift; Parquet column pruning and filter pushdown still apply.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "movie_ratings": _schema(("user_id", L), ("movie_id", L), ("rating", I), ("rated_at", L), ("received_at", TS)),
    "viewers": _schema(("user_id", L), ("gender", S), ("age", I), ("occupation", I), ("zip_code", S)),
    "movies": _schema(("movie_id", L), ("title", S), ("genres", S)),
    "title_rating_lines": _schema(("line_id", L), ("file_name", S), ("line_no", L), ("line", S)),
    "businesses": _schema(
        ("business_id", S), ("name", S), ("address", S), ("postal_code", S), ("city", S), ("state", S),
        ("neighborhood", S), ("latitude", D), ("longitude", D), ("stars", D), ("review_count", I),
        ("is_open", I), ("categories", S),
    ),
    "reviewers": _schema(
        ("user_id", S), ("name", S), ("member_since", S), ("review_count", I), ("friends", S), ("useful", I),
        ("funny", I), ("cool", I), ("fans", I), ("elite", S), ("average_stars", D), ("compliment_hot", I),
        ("compliment_more", I), ("compliment_cool", I), ("compliment_funny", I), ("gender", S),
    ),
    "reviews": _schema(
        ("review_id", S), ("user_id", S), ("business_id", S), ("stars", I), ("useful", I), ("funny", I),
        ("cool", I), ("text", S), ("date", S),
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
