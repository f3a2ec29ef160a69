"""Row numbers within groups of any size, without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 500_000


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """A seeded hash of the columns as an even spread over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(1 << 53))


def range_count(df: DataFrame, n_rows: int) -> int:
    """Ranges to cut [0, 1) into: a few for each shuffle partition, and more once they would grow too large."""
    return max(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_rows // ROWS_PER_RANGE)


def with_rank(df: DataFrame, group: list[str], place: str, ties: list[str], ranges: int, name: str) -> DataFrame:
    """Add ``name``: the row's 0-based position in its group by (``place``, *ties).

    ``place`` lies in [0, 1) and must be spread about evenly within each large group. Each group is cut
    into ranges of ``place``; rows are numbered within a range and shifted by the sizes of the ranges
    before it. Group columns may be null. Only the sizes of ranges meet in one window.
    """
    cut = df.withColumn("_range", F.floor(F.col(place) * ranges))
    sizes = cut.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        *[F.col(g).alias(f"_group{i}") for i, g in enumerate(group)],
        F.col("_range").alias("_of"),
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"),
    )
    local = Window.partitionBy(*group, "_range").orderBy(place, *ties)
    same = F.col("_range") == F.col("_of")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_group{i}"))
    numbered = cut.withColumn("_local", F.row_number().over(local) - 1)
    return numbered.join(sizes, same).select(*df.columns, (F.col("_before") + F.col("_local")).alias(name))
