"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recweave.llm.ranking import range_count, unit_hash, with_rank


def interleaved_shards(rows: DataFrame, shards: int, stratum: str = "source", key: str = "doc_id", seed: int = 7) -> DataFrame:
    """Deal all rows into ``shards`` shards of equal row counts (one apart at most) and equal source mixture.

    Rows are shuffled by a seeded hash within each source and get the fraction of their source that
    lies before them. The order by that fraction is a proportional interleaving of the sources, and
    the shards are consecutive cuts of it. Adds ``shard`` and ``slot`` (place in the shard, without gaps).

    A null source is a source of its own; rows with a null or repeated key are kept and dealt like others.
    An empty table gives an empty result. Other columns pass through untouched; names that begin with
    ``_`` are reserved for the steps.
    """
    total = rows.count()
    ranges = range_count(rows, total)
    sizes = rows.groupBy(F.col(stratum).alias("_stratum")).agg(F.count(F.lit(1)).alias("_of_source"))
    placed = rows.withColumn("_shuffled", unit_hash(F.col(key), seed=seed))
    # Copies of one key share a hash; the ranges stay even as long as keys do not repeat massively.
    ranked = with_rank(placed, [stratum], "_shuffled", [key], ranges, "_rank")
    ranked = ranked.join(sizes, F.col(stratum).eqNullSafe(F.col("_stratum")))
    ranked = ranked.withColumn("_fraction", (F.col("_rank") + 0.5) / F.col("_of_source")).withColumn("_all", F.lit(0))
    ordered = with_rank(ranked, ["_all"], "_fraction", [stratum, "_rank"], ranges, "_position")
    shard = F.expr(f"_position * {shards} div {max(1, total)}")
    first = F.expr(f"(_position * {shards} div {max(1, total)} * {max(1, total)} + {shards - 1}) div {shards}")
    return ordered.select(*rows.columns, shard.cast("int").alias("shard"), (F.col("_position") - first).cast("long").alias("slot"))
