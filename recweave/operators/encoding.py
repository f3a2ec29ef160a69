"""One-hot and multi-hot features of any vocabulary: tokens get positions from a dictionary table, rows sparse vectors.

A sparse vector is a struct of its ``size``, the ascending ``indices`` of its entries and their ``values``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recweave.operators.ordering import dense_index


def dictionary(tokens: DataFrame, column: str) -> DataFrame:
    """token and position: the distinct non-null values of a column, numbered from 0 in ascending order."""
    return dense_index(tokens.select(F.col(column).alias("token")), "token", "position")


def with_positions(df: DataFrame, column: str, tokens: Callable[[Column], Column], name: str) -> tuple[DataFrame, int]:
    """Add ``name``, the sorted dictionary positions of the tokens of each row's ``column``; also return the dictionary's size.

    ``tokens`` turns the column into an array of tokens. Each distinct value is looked up once and joined back, so
    rows stay as they are; a null value or one without tokens has no positions.
    """
    values = df.select(F.col(column).alias("_value")).where("_value is not null").distinct()
    found = values.select("_value", F.explode(tokens(F.col("_value"))).alias("token"))
    words = dictionary(found, "token")
    coded = found.join(words, "token").groupBy("_value").agg(F.sort_array(F.collect_set("position")).alias(name))
    joined = df.join(coded, df[column] == F.col("_value"), "left").drop("_value")
    return joined.withColumn(name, F.coalesce(name, F.array().cast("array<bigint>"))), words.count()


def _shifted(positions: str, by: int) -> Column:
    return F.transform(positions, lambda p: p + by)


def sparse_vector(numbers: list[Column], hot: list[tuple[str, int]]) -> Column:
    """Numbers, then a 0/1 stretch for each (positions column, dictionary size), as one sparse vector."""
    indices, values, size = [F.array(*map(F.lit, range(len(numbers)))).cast("array<bigint>")], [F.array(*numbers).cast("array<double>")], len(numbers)
    for positions, width in hot:
        indices.append(_shifted(positions, size))
        values.append(F.array_repeat(F.lit(1.0), F.size(positions)))
        size += width
    return F.struct(F.lit(size).alias("size"), F.concat(*indices).alias("indices"), F.concat(*values).alias("values"))


def dense_vector(sparse: str) -> Column:
    """A sparse vector column as an array of doubles: every entry after the zeros since the one before it."""
    indices, values = F.col(f"{sparse}.indices"), F.col(f"{sparse}.values")

    def zeros(start: Column, end: Column) -> Column:
        return F.array_repeat(F.lit(0.0), (end - start).cast("int"))

    def entry(index: Column, at: Column) -> Column:
        start = F.when(at == 0, F.lit(0)).otherwise(F.get(indices, at - 1) + 1)
        return F.concat(zeros(start, index), F.array(F.get(values, at)))

    last = F.coalesce(F.array_max(indices) + 1, F.lit(0))
    return F.concat(F.flatten(F.transform(indices, entry)), zeros(last, F.col(f"{sparse}.size")))
