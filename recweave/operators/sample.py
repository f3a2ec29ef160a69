"""Seeded sampling and sample-versus-full comparisons.

Exact-size samples are drawn without sorting a stratum in one task: every
row gets a uniform number from a seeded hash of its content (so the choice
does not depend on partitioning), numbers are binned, a small histogram per
(stratum, bin) fixes which bins are taken whole, and only the single boundary
bin of each stratum is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recweave.functions.columns import epoch_month
from recweave.operators.explore import monthly_counts

N_BINS = 1 << 16
_MASK = 0x7FFFFFFFFFFFFFFF


def _q(c: str) -> Column:
    return F.col("`" + c + "`")


def row_uniform(cols: list[str], seed: int) -> Column:
    """Uniform number in [0, 1) from a seeded 64-bit hash of the given columns."""
    h = F.xxhash64(F.lit(seed), *[_q(c) for c in cols])
    return (h.bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(float(1 << 63)))


def exact_sample(
    df: DataFrame, frac: float, seed: int, strata: list[str] | None = None, key_cols: list[str] | None = None
) -> DataFrame:
    """Exactly round_half_even(n * frac) rows of each stratum, chosen by seed.

    Identical rows receive the same number, so which copy is taken does not
    matter; the multiset of output rows is fixed by the seed and the input.
    """
    strata = strata or []
    keys = key_cols or df.columns
    u = row_uniform(keys, seed)
    x = df.withColumn("_u", u).withColumn("_bin", F.floor(F.col("_u") * N_BINS).cast("int"))
    hist = x.groupBy(*strata, "_bin").agg(F.count(F.lit(1)).alias("_c"))
    per_stratum = hist.groupBy(*strata).agg(F.sum("_c").alias("_n")) if strata else hist.agg(F.sum("_c").alias("_n"))
    want = F.bround(F.col("_n") * F.lit(frac), 0).cast("long")
    wb = (Window.partitionBy(*strata) if strata else Window.partitionBy(F.lit(0))).orderBy("_bin")
    status = (
        hist.withColumn("_before", F.coalesce(F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .join(per_stratum.select(*strata, want.alias("_k")), strata, "inner") if strata else
        hist.withColumn("_before", F.coalesce(F.sum("_c").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .crossJoin(F.broadcast(per_stratum.select(want.alias("_k"))))
    )
    status = status.where(F.col("_before") < F.col("_k")).select(
        *strata, "_bin", "_before", "_k", (F.col("_before") + F.col("_c") <= F.col("_k")).alias("_whole")
    )
    tagged = x.join(status, [*strata, "_bin"])
    whole = tagged.where(F.col("_whole"))
    edge = tagged.where(~F.col("_whole"))
    we = Window.partitionBy(*strata, "_bin").orderBy("_u", *[_q(c) for c in keys])
    edge = edge.withColumn("_r", F.row_number().over(we)).where(F.col("_before") + F.col("_r") <= F.col("_k"))
    cols = [_q(c) for c in df.columns]
    return whole.select(*cols).unionByName(edge.select(*cols))


def exact_key_sample(df: DataFrame, key: str, frac: float, seed: int) -> DataFrame:
    """All rows of exactly round_half_even(U * frac) distinct keys, chosen by seed."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    chosen = exact_sample(keys, frac, seed, strata=None, key_cols=[key])
    return df.join(chosen, key, "left_semi")


def bernoulli_sample(df: DataFrame, frac: float, seed: int, key_cols: list[str] | None = None, salt: Column | None = None) -> DataFrame:
    """Keep each row independently with probability ``frac`` (seeded, partition independent).

    Identical rows share one hash unless ``salt`` tells copies apart, e.g. a
    row number within the copies.
    """
    keys = key_cols or df.columns
    u = row_uniform(keys, seed) if salt is None else (
        F.xxhash64(F.lit(seed), salt, *[_q(c) for c in keys]).bitwiseAND(F.lit(_MASK)).cast("double") / F.lit(float(1 << 63))
    )
    return df.where(u < F.lit(frac))


def random_rows(df: DataFrame, n: int, seed: int, key: str) -> DataFrame:
    """``n`` distinct rows chosen by a seeded hash of the key (partial top-k per partition)."""
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)


def compare_distributions(original: DataFrame, sample: DataFrame, column: str = "rating") -> DataFrame:
    """Per value: rows and percent of rows in the original and in the sample (0 when absent)."""
    o = original.groupBy(column).agg(F.count(F.lit(1)).alias("original_rows"))
    s = sample.groupBy(column).agg(F.count(F.lit(1)).alias("sample_rows"))
    ot = original.agg(F.count(F.lit(1)).alias("_ot"))
    st = sample.agg(F.count(F.lit(1)).alias("_st"))
    j = o.join(s, column, "full").crossJoin(F.broadcast(ot)).crossJoin(F.broadcast(st))
    orow = F.coalesce("original_rows", F.lit(0)).cast("long")
    srow = F.coalesce("sample_rows", F.lit(0)).cast("long")
    return j.select(
        column,
        orow.alias("original_rows"),
        srow.alias("sample_rows"),
        F.when(F.col("_ot") > 0, F.lit(100.0) * orow / F.col("_ot")).alias("original_pct"),
        F.when(F.col("_st") > 0, F.lit(100.0) * srow / F.col("_st")).alias("sample_pct"),
    )


def compare_shares_top(original: DataFrame, sample: DataFrame, column: str = "movie_id", top: int = 20) -> DataFrame:
    """Shares (fractions) of the ``top`` most frequent original values in both tables, flagging missing ones."""
    o = original.groupBy(column).agg(F.count(column).alias("_o"))
    topv = o.orderBy(F.desc("_o"), column).limit(top)
    s = sample.join(topv.select(column), column, "left_semi").groupBy(column).agg(F.count(F.lit(1)).alias("_s"))
    ot = original.agg(F.count(column).alias("_ot"))
    st = sample.agg(F.count(column).alias("_st"))
    j = topv.join(s, column, "left").crossJoin(F.broadcast(ot)).crossJoin(F.broadcast(st))
    return j.select(
        column,
        (F.col("_o") / F.col("_ot")).alias("original_share"),
        F.when(F.col("_st") > 0, F.coalesce("_s", F.lit(0)) / F.col("_st")).otherwise(F.lit(0.0)).alias("sample_share"),
        F.col("_s").isNull().alias("missing"),
    )


def compare_uniques(original: DataFrame, sample: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values per column in both tables, their difference and its percent (2 dp)."""
    def counts(df: DataFrame, name: str) -> DataFrame:
        parts = ", ".join(f"'{c}', `{c}`" for c in columns)
        agg = df.agg(*[F.count_distinct(_q(c)).alias(c) for c in columns])
        return agg.select(F.expr(f"stack({len(columns)}, {parts}) as (column, {name})"))

    j = counts(original, "original_distinct").join(counts(sample, "sample_distinct"), "column")
    diff = F.col("original_distinct") - F.col("sample_distinct")
    return j.select(
        "column",
        F.col("original_distinct").cast("long"),
        F.col("sample_distinct").cast("long"),
        diff.cast("long").alias("difference"),
        F.when(F.col("original_distinct") > 0, F.round(F.lit(100.0) * diff / F.col("original_distinct"), 2)).alias(
            "difference_pct"
        ),
    )


def monthly_counts_compare(original: DataFrame, sample: DataFrame, ts: str = "rated_at") -> DataFrame:
    """Per month present in either table: rows of each, 0 when missing."""
    if ts == "rated_at":
        o = monthly_counts(original, "original_rows")
        s = monthly_counts(sample, "sample_rows")
    else:
        o = original.groupBy(F.col("year_month")).agg(F.count(F.lit(1)).alias("original_rows"))
        s = sample.groupBy(F.col("year_month")).agg(F.count(F.lit(1)).alias("sample_rows"))
    return o.join(s, "year_month", "full").select(
        "year_month",
        F.coalesce("original_rows", F.lit(0)).cast("long").alias("original_rows"),
        F.coalesce("sample_rows", F.lit(0)).cast("long").alias("sample_rows"),
    )


__all__ = [
    "exact_sample", "exact_key_sample", "bernoulli_sample", "random_rows", "compare_distributions",
    "compare_shares_top", "compare_uniques", "monthly_counts_compare", "epoch_month",
]
