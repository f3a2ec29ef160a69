"""Order-dependent helpers that never put a whole table into one task.

A window without ``partitionBy`` sends every row to a single task. Dense
indices and prefix sums are instead computed in two levels: rows are cut into
key ranges whose boundaries come from a bounded sample, a window runs inside
each range, and a small per-range total supplies the offsets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
SAMPLE_PER_BUCKET = 64
MAX_BUCKETS = 4096


def range_boundaries(df: DataFrame, key: str, n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> list:
    """Sorted cut points splitting ``df[key]`` into ranges of about ``rows_per_bucket`` rows.

    Only a bounded sample (about 64 values per range) reaches the driver.
    """
    n_buckets = min(MAX_BUCKETS, max(1, math.ceil(n_rows / max(1, rows_per_bucket))))
    if n_buckets <= 1:
        return []
    want = n_buckets * SAMPLE_PER_BUCKET
    frac = min(1.0, 2.0 * want / max(1, n_rows))
    sample = [r[0] for r in df.select(key).where(F.col(key).isNotNull()).sample(False, frac, seed=17).collect()]
    sample.sort()
    if not sample:
        return []
    cuts = []
    for i in range(1, n_buckets):
        v = sample[min(len(sample) - 1, (i * len(sample)) // n_buckets)]
        if not cuts or v > cuts[-1]:
            cuts.append(v)
    return cuts


def bucket_of(key: str | Column, cuts: list) -> Column:
    """Range number of a key: how many cut points are at or below it."""
    k = F.col(key) if isinstance(key, str) else key
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= k))


def _offsets(bucketed: DataFrame, sum_cols: dict[str, Column]) -> DataFrame:
    """Per range: exclusive running totals of earlier ranges (small table)."""
    totals = bucketed.groupBy("_bucket").agg(*[F.sum(c).alias(n) for n, c in sum_cols.items()])
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        "_bucket", *[F.coalesce(F.sum(n).over(w), F.lit(0)).alias(f"_off_{n}") for n in sum_cols]
    )


def dense_index(keys: DataFrame, key: str, index_col: str, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """0-based rank of each distinct key in ascending order, without gaps."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return ordered_index(distinct, key, [], index_col, rows_per_bucket).select(key, index_col)


def ordered_index(
    rows: DataFrame, first: str, rest: list[str], index_col: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """0-based position of each row in ascending (first, *rest) order; rows must be unique in that order.

    Ranges are cut on ``first`` only, so rows sharing it stay in one range.
    """
    n = rows.count()
    cuts = range_boundaries(rows, first, n, rows_per_bucket)
    b = rows.withColumn("_bucket", bucket_of(first, cuts))
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(first, *rest)) - 1)
    offs = _offsets(b, {"n": F.lit(1)})
    return (
        local.join(F.broadcast(offs), "_bucket")
        .withColumn(index_col, (F.col("_off_n") + F.col("_local")).cast("long"))
        .drop("_bucket", "_local", "_off_n")
    )


def exclusive_prefix_sums(
    df: DataFrame, key: str, cols: list[str], rows_per_bucket: int = ROWS_PER_BUCKET, n_rows: int | None = None
) -> DataFrame:
    """Add ``<c>_before`` = sum of ``c`` over all rows with a smaller ``key`` (key unique)."""
    n = df.count() if n_rows is None else n_rows
    cuts = range_boundaries(df, key, n, rows_per_bucket)
    b = df.withColumn("_bucket", bucket_of(key, cuts))
    w = Window.partitionBy("_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = b.select("*", *[F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"_loc_{c}") for c in cols])
    offs = _offsets(b, {c: F.col(c) for c in cols})
    out = local.join(F.broadcast(offs), "_bucket")
    return out.select(
        *df.columns, *[(F.col(f"_off_{c}") + F.col(f"_loc_{c}")).alias(f"{c}_before") for c in cols]
    )
