"""Incremental jobs over rating and review files as they land in a folder.

Each job is a Structured Streaming query over a file source. Micro-batches
are written with ``foreachBatch`` into a folder keyed by the batch id and
written in overwrite mode, so a batch replayed after a failure replaces its
own output instead of adding to it; together with the query checkpoint this
gives exactly-once results across restarts. Readers combine the per-batch
parts (merge on read); the parts are small aggregates, not raw rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.functions.columns import epoch_month, valid_rating
from recweave.sources.tables import SCHEMAS

LATE_SECONDS = 30 * 86400


def _run(query_builder, checkpoint: str, max_files: int | None) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _source(spark: SparkSession, path: str, table: str, max_files: int | None) -> DataFrame:
    r = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(path)


def _batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id:012d}")


# ---------------------------------------------------------------- explicit interactions kept current

def explicit_upsert_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = 1,
    compact_every: int = 16,
) -> None:
    """Merge every arriving batch of raw ratings into per-pair count, sum and latest time.

    After the run, when ``compact_every`` or more batch parts lie beyond the
    newest snapshot, the state is folded into a new snapshot (see
    ``compact_explicit_state``), so reads do not grow with the number of batches.
    """
    stream = _source(spark, source, "movie_ratings", max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        part = (
            batch.where(valid_rating("rating"))
            .groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").cast("long").alias("rating_sum"),
                 F.max("rated_at").alias("last_ts"))
        )
        part.write.mode("overwrite").parquet(_batch_path(os.path.join(target, "parts"), batch_id))

    _run(stream.writeStream.foreachBatch(merge), checkpoint, max_files)
    snap = _latest_snapshot(spark, target)
    newer = [b for b in _batch_ids(spark, os.path.join(target, "parts")) if snap is None or b > snap]
    if compact_every and len(newer) >= compact_every:
        compact_explicit_state(spark, target)


_STATE_COLS = ["user_id", "movie_id", "ratings", "rating_sum", "last_ts"]


def _list_names(spark: SparkSession, path: str, complete_only: bool = False) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    names = []
    for st in fs.listStatus(p):
        if st.isDirectory() and (not complete_only or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            names.append(st.getPath().getName())
    return names


def _batch_ids(spark: SparkSession, parts: str) -> list[int]:
    return sorted(int(n.split("=", 1)[1]) for n in _list_names(spark, parts, complete_only=True) if n.startswith("batch="))


def _latest_snapshot(spark: SparkSession, target: str) -> int | None:
    ids = [int(n.split("=", 1)[1]) for n in _list_names(spark, os.path.join(target, "snapshots"), complete_only=True)
           if n.startswith("upto=")]
    return max(ids) if ids else None


def _explicit_totals(spark: SparkSession, target: str) -> DataFrame | None:
    """Per pair count, rating sum and latest time: newest complete snapshot plus the parts after it."""
    snap = _latest_snapshot(spark, target)
    frames = []
    if snap is not None:
        frames.append(spark.read.parquet(os.path.join(target, "snapshots", f"upto={snap:012d}")).select(*_STATE_COLS))
    parts = os.path.join(target, "parts")
    if _has_data(spark, parts):
        p = spark.read.parquet(parts)
        if snap is not None:
            # The batch folder is a partition column, so older parts are pruned without being read.
            p = p.where(F.col("batch").cast("long") > F.lit(snap))
        frames.append(p.select(*_STATE_COLS))
    if not frames:
        return None
    allp = frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])
    return allp.groupBy("user_id", "movie_id").agg(
        F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"), F.max("last_ts").alias("last_ts")
    )


def compact_explicit_state(spark: SparkSession, target: str) -> int | None:
    """Fold the state up to the newest batch part into one snapshot folder; returns its batch id.

    Rewriting the same snapshot gives the same content, and a snapshot is only
    read once its write has completed, so an interrupted compaction is harmless.
    """
    ids = _batch_ids(spark, os.path.join(target, "parts"))
    if not ids:
        return None
    upto = ids[-1]
    snap = _latest_snapshot(spark, target)
    parts = spark.read.parquet(os.path.join(target, "parts"))
    parts = parts.where(F.col("batch").cast("long") <= F.lit(upto))
    if snap is not None:
        base = spark.read.parquet(os.path.join(target, "snapshots", f"upto={snap:012d}")).select(*_STATE_COLS)
        parts = parts.where(F.col("batch").cast("long") > F.lit(snap)).select(*_STATE_COLS).unionByName(base)
    totals = parts.select(*_STATE_COLS).groupBy("user_id", "movie_id").agg(
        F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum"), F.max("last_ts").alias("last_ts")
    )
    totals.write.mode("overwrite").parquet(os.path.join(target, "snapshots", f"upto={upto:012d}"))
    return upto


def read_explicit_state(spark: SparkSession, target: str) -> DataFrame:
    """Current explicit table: the newest snapshot and the batch parts after it, combined per pair."""
    agg = _explicit_totals(spark, target)
    if agg is None:
        return spark.createDataFrame([], "user_id long, movie_id long, ratings long, rating double, last_ts long")
    return agg.select("user_id", "movie_id", F.col("ratings").cast("long"),
                      (F.col("rating_sum") / F.col("ratings")).alias("rating"), "last_ts")


def _has_data(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ---------------------------------------------------------------- monthly counts with late rows set aside

def monthly_counts_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = 1,
    late_seconds: int = LATE_SECONDS,
) -> None:
    """Count valid ratings per event month; rows arriving more than ``late_seconds`` late go to a side table."""
    stream = _source(spark, source, "movie_ratings", max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        lag = F.unix_micros(F.col("received_at")) - F.col("rated_at") * 1_000_000
        tagged = batch.withColumn("_late", lag > F.lit(late_seconds * 1_000_000)).persist()
        try:
            tagged.where("_late").drop("_late").write.mode("overwrite").parquet(
                _batch_path(os.path.join(target, "late"), batch_id)
            )
            counts = (
                tagged.where(~F.col("_late") & valid_rating("rating"))
                .groupBy(epoch_month("rated_at").alias("year_month"))
                .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").cast("long").alias("rating_sum"))
            )
            counts.write.mode("overwrite").parquet(_batch_path(os.path.join(target, "parts"), batch_id))
        finally:
            tagged.unpersist()

    _run(stream.writeStream.foreachBatch(handle), checkpoint, max_files)


def read_monthly_counts(spark: SparkSession, target: str) -> DataFrame:
    parts = os.path.join(target, "parts")
    if not _has_data(spark, parts):
        return spark.createDataFrame([], "year_month string, ratings long, mean_rating double")
    agg = spark.read.parquet(parts).groupBy("year_month").agg(F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("s"))
    return agg.select("year_month", F.col("ratings").cast("long"), (F.col("s") / F.col("ratings")).alias("mean_rating"))


# ---------------------------------------------------------------- per-business review statistics

def business_stats_stream(spark: SparkSession, source: str, target: str, checkpoint: str, max_files: int | None = 1) -> None:
    """Deduplicate redelivered reviews by id across batches and keep per-business count and mean stars.

    The deduplication and the aggregation keep their state in the query
    checkpoint; every batch rewrites the current result (complete mode).
    """
    stream = _source(spark, source, "reviews", max_files)
    stats = (
        stream.dropDuplicates(["review_id"])
        .where(F.col("stars").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("stars").cast("long").alias("star_sum"))
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(target, "current"))

    _run(stats.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, max_files)


def read_business_stats(spark: SparkSession, target: str) -> DataFrame:
    cur = os.path.join(target, "current")
    if not _has_data(spark, cur):
        return spark.createDataFrame([], "business_id string, reviews long, mean_stars double")
    return spark.read.parquet(cur).select(
        "business_id", F.col("reviews").cast("long"), (F.col("star_sum") / F.col("reviews")).alias("mean_stars")
    )
