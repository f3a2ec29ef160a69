"""Table profiling: types, null counts, duplicates, distinct counts, summary statistics, value shares.

Each profile is one aggregation pass over the table, unpivoted into one row
per column with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _unpivot(one_row: DataFrame, names: list[str], value_cols: list[str], out_cols: list[str]) -> DataFrame:
    """Turn a one-row aggregate with columns ``<name>__<value>`` into one row per name."""
    parts = []
    for n in names:
        parts.append(f"'{n}'")
        parts.extend(_q(f"{n}__{v}") for v in value_cols)
    expr = f"stack({len(names)}, {', '.join(parts)}) as ({', '.join(out_cols)})"
    return one_row.select(F.expr(expr))


def table_info(df: DataFrame) -> DataFrame:
    """Column name, Spark type name and non-null count of every column."""
    names = df.columns
    agg = df.agg(*[F.count(F.col(_q(c))).alias(f"{c}__n") for c in names])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    out = _unpivot(agg, names, ["n"], ["column", "non_null"])
    type_map = F.create_map(*[x for c in names for x in (F.lit(c), F.lit(types[c]))])
    return out.select("column", type_map[F.col("column")].alias("type"), F.col("non_null").cast("long"))


def null_counts(df: DataFrame) -> DataFrame:
    """Null count of every column."""
    names = df.columns
    agg = df.agg(*[F.count_if(F.col(_q(c)).isNull()).alias(f"{c}__n") for c in names])
    return _unpivot(agg, names, ["n"], ["column", "nulls"]).select("column", F.col("nulls").cast("long"))


def null_percent(df: DataFrame) -> DataFrame:
    """Null count and percent of rows, only for columns having nulls."""
    names = df.columns
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(_q(c)).isNull()).alias(f"{c}__n") for c in names]
    )
    out = _unpivot(agg.drop("_rows"), names, ["n"], ["column", "nulls"]).crossJoin(agg.select("_rows"))
    return out.where(F.col("nulls") > 0).select(
        "column", F.col("nulls").cast("long"), (F.lit(100.0) * F.col("nulls") / F.col("_rows")).alias("percent")
    )


def duplicate_rows(df: DataFrame) -> int | DataFrame:
    """One-row frame: rows minus distinct full rows (nulls equal to nulls)."""
    grouped = df.groupBy(*[F.col(_q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_c"))
    return grouped.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("duplicates"))


def unique_counts(df: DataFrame, columns: list[str] | None = None, approx_rsd: float | None = None) -> DataFrame:
    """Distinct non-null values per column; ``approx_rsd`` switches to HyperLogLog++ sketches."""
    names = columns or df.columns
    if approx_rsd is None:
        aggs = [F.count_distinct(F.col(_q(c))).alias(f"{c}__d") for c in names]
    else:
        aggs = [F.approx_count_distinct(F.col(_q(c)), rsd=approx_rsd).alias(f"{c}__d") for c in names]
    out = _unpivot(df.agg(*aggs), names, ["d"], ["column", "distinct"])
    return out.select("column", F.col("distinct").cast("long"))


def describe(df: DataFrame, columns: list[str], approx_accuracy: int | None = None) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation), max per numeric column.

    Exact quartiles use ``percentile``; ``approx_accuracy`` switches to
    ``percentile_approx`` for very large, high-cardinality columns.
    """
    aggs = []
    for c in columns:
        x = F.col(_q(c)).cast("double")
        if approx_accuracy is None:
            q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
        else:
            q = F.percentile_approx(x, [0.25, 0.5, 0.75], approx_accuracy)
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            q.alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    out = _unpivot(df.agg(*aggs), columns, ["count", "mean", "std", "min", "q", "max"],
                   ["column", "count", "mean", "std", "min", "q", "max"])
    return out.select(
        "column",
        F.col("count").cast("long"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("q")[0].cast("double").alias("q25"),
        F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"),
        "max",
    )


def value_shares(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows and percent of all rows per value of a column (null is its own value)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.crossJoin(total).select(
        column, F.col(count_name).cast("long"), (F.lit(100.0) * F.col(count_name) / F.col("_total")).alias("percent")
    )


def column_type_name(dt: T.DataType) -> str:
    return dt.simpleString()
