"""The stages of the corpus pipeline on rows with null, shared and repeated ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ARTICLE = (
    "The old harbour was rebuilt after the storm of last winter, and fishing boats have returned to its northern quay. "
    "Engineers raised the wall by two metres and replaced the wooden gates, which had let sea water into the cellars of "
    "nearby houses. Residents say they sleep better now, although some miss the view from their kitchen windows."
)
OTHER_ARTICLE = (
    "A group of teachers has written a guide to the birds that visit school gardens in spring. It explains how to build "
    "a nesting box from scrap timber, what to plant for insects, and why cats should wear a bell. Printed copies are free "
    "for every class in the district, and an illustrated edition will follow before the summer holidays begin."
)
COMMON = "the of and to in that was with for on this from have they which their when people water country small house".split()


def prose(seed: int, n: int = 90) -> str:
    """Made-up sentences of common words, different for each seed."""
    rng = random.Random(seed)
    return " ".join(" ".join(rng.choice(COMMON) for _ in range(9)).capitalize() + "." for _ in range(n // 9))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    question = "How many apples does the gardener carry to the market when every basket holds twelve apples and nine stay behind?"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def apply(spark, folder, stage: str, texts: list[tuple]) -> list[tuple]:
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts], SCHEMA)
    out = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert out.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_rows_are_judged_one_by_one_for_quality(spark, folder):
    good, junk = ARTICLE, "*** $$$"
    assert apply(spark, folder, "quality rules", [(1, good), (1, junk), (None, junk), (None, good), (2, None)]) == sorted([(1, good), (None, good)], key=str)


def test_one_row_of_each_group_of_copies_stays(spark, folder):
    one, two, three = prose(1), prose(2), prose(3)
    rows = [(5, one), (5, one), (4, one + " End."), (None, one), (None, two), (None, two), (6, three), (6, prose(4)), (7, None), (7, None), (8, "")]
    left = [(4, one + " End."), (None, two), (6, three), (6, prose(4)), (7, None), (8, "")]
    assert apply(spark, folder, "near duplicates", rows) == sorted(left, key=str)


def test_benchmark_items_are_found_in_rows_of_any_id(spark, folder):
    question = spark.read.parquet(f"{folder}/benchmark.parquet").first()["text"]
    rows = [(1, prose(1)), (1, f"{prose(2)} {question}"), (None, question), (None, prose(3))]
    assert apply(spark, folder, "benchmark decontamination", rows) == sorted([(1, prose(1)), (None, prose(3))], key=str)


def test_all_stages_run_over_odd_and_empty_tables(spark, folder):
    rows = [(1, ARTICLE, "en", "web", 1), (1, ARTICLE, "en", "web", 1), (None, OTHER_ARTICLE, None, None, None), (3, None, None, None, None)]
    for name, texts in (("odd", rows), ("empty", [])):
        table = f"{folder}/{name}"
        spark.createDataFrame(texts, SCHEMA).write.parquet(f"{table}/documents.parquet")
        spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{table}/benchmark.parquet")
        pieces = corpus_pipeline.run(spark, table).collect()
        assert sorted((r["doc_id"] for r in pieces), key=str) == ([1, None] if texts else [])
