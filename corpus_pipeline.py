"""From raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

``run`` applies the stages in order. Each writes its result to the shared work folder, where the next one reads it,
so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recweave.llm.neardup import near_duplicates
from recweave.llm.packing import packed_documents
from recweave.llm.quality import judged
from recweave.llm.repeats import without_repeats
from recweave.llm.templates import contaminated
from recweave.session import new_run_dir


def named(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that names each row by a 64-bit hash of its id, text and language, and the column's name.

    Verdicts are found and applied by this name, so a row without an id is judged like any other, and rows that share an
    id are judged one by one. Equal rows have one name.
    """
    name = "row_name"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64("doc_id", "text", "lang")), name


def without(docs: DataFrame, failed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that are not among those that ``failed`` returns; it gets the row names as doc_id."""
    rows, name = named(docs)
    found = failed(rows.withColumn("doc_id", F.col(name))).select(F.col("doc_id").alias(name)).distinct()
    return rows.join(found, name, "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return without(docs, lambda rows: judged(rows).where("not kept"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id stays; one without an id only if none has one.

    Repeated rows are copies too, and one of them stays.
    """
    rows, name = named(docs)
    groups = near_duplicates(rows.select(F.col(name).alias("doc_id"), "text")).select(F.col("doc_id").alias(name), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", name))[name]
    kept = rows.select("doc_id", name).join(groups.distinct(), name).groupBy("component_id").agg(first.alias(name))
    return rows.join(kept, name, "left_semi").dropDuplicates([name]).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that stand earlier in the corpus are cut out; a document that was nothing else goes.

    Spans are bytes, so a cut may split a character; what is left of it is removed.
    """
    cut = without_repeats(docs)
    text = F.regexp_replace(F.make_valid_utf8(F.col("rest").cast("string")), "�", "")
    cut = cut.withColumn("text", F.when(F.size("spans") > 0, text).otherwise(F.col("text")))
    cut = cut.where((F.size("spans") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def remove_benchmark_questions(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, lambda rows: contaminated(rows, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packed_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", remove_benchmark_questions),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder; returns the packed pieces."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
