"""Whole-table jobs of the training-text operators: each takes (spark, folder) and returns one digest row per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.interleave import interleaved_shards
from recweave.llm.neardup import near_duplicates
from recweave.llm.packing import packed_documents
from recweave.llm.pagetext import main_text
from recweave.llm.periodic import collapsed_runs
from recweave.llm.quality import judged
from recweave.llm.repeats import without_repeats
from recweave.llm.scoring import scored
from recweave.llm.templates import contaminated
from recweave.llm.tokencounts import token_counts
from recweave.llm.tokenfiles import read_token_files, write_token_files
from recweave.session import new_run_dir

SHARDS = 24
TOKEN_LIMIT = 4096


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 24 shards of one mixture of sources and equal row counts."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    dealt = interleaved_shards(documents, SHARDS)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "source")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text(table(spark, folder, "pages"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096."""
    return packed_documents(table(spark, folder, "documents"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, vocabulary fit and verdict of every document."""
    return judged(table(spark, folder, "documents"))


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it is over the limit."""
    counted = token_counts(table(spark, folder, "documents"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when strings of 100 bytes that stand earlier in the corpus are removed."""
    cut = without_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("rest") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; about a tenth, chosen by a checksum of the id, is held out of training."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")
    return scored(table(spark, folder, "documents"), F.crc32(name) % 10 == 0)


def find_benchmark_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def describe_runs(documents: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest one, and checksums of all runs and of the words kept."""
    found = collapsed_runs(documents.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    length, start, period = (F.col("longest")[f"col{i}"] for i in (1, 2, 3))
    return found.withColumn("longest", longest.cast("struct<col1: bigint, col2: bigint, col3: bigint>")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(1000 * length / -period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def round_trip_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as seekable files and describe every document as read back from them."""
    files = new_run_dir(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), files)
    read = read_token_files(spark, files)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
