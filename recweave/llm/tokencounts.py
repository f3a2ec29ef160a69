"""Token counts of whole documents without shuffling a single word."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recweave.llm.vocabularies import SentenceCounts, resident, shipped, vocabulary_path

# The table of frequent words is read from about this many documents and holds this many words. It decides
# only which lengths workers need not work out for themselves, never a result.
SAMPLED_DOCUMENTS = 4_000
FREQUENT_WORDS = 50_000


def frequent_lengths(documents: DataFrame, model: bytes, total: int) -> dict[str, int]:
    """Token counts of the most frequent words of a bounded sample of documents."""
    sample = documents.where(F.col("text").isNotNull()).sample(min(1.0, SAMPLED_DOCUMENTS / max(1, total)), seed=11)
    words = sample.select(F.explode(F.split(F.regexp_replace("text", "\n", " \n"), " ")).alias("word"))
    top = words.where(F.length("word").between(1, 32)).groupBy("word").count().orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS)
    counter = SentenceCounts(model)
    return {r["word"]: counter.length(r["word"]) for r in top.select("word").toLocalIterator() if "▁" not in r["word"]}


def token_counts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each row's whole text; null counts as empty, rows are kept as they are.

    Word lengths are looked up in two tiers: a broadcast table of the most frequent words (bounded), then a
    table that each worker fills as it meets other words. The counts equal those of encoding the whole text.
    """
    spark = documents.sparkSession
    model = shipped(spark, vocabulary or vocabulary_path("piece_bpe_32k.model"))
    frequent = spark.sparkContext.broadcast(frequent_lengths(documents, model.value, documents.count()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = resident(SentenceCounts, model, frequent)
        for docs in batches:
            tokens = [counter.count(text or "") for text in docs["text"]]
            yield docs[["doc_id", "n_bytes"]].assign(n_tokens=tokens).astype({"doc_id": "Int64"})

    sized = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return sized.mapInPandas(count, "doc_id long, n_bytes long, n_tokens long")

