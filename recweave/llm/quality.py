"""Quality rules on whole documents: repetition and symbols, and how well public vocabularies fit the text."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recweave.llm.vocabularies import WordTable, resident, sentence_model, shipped, vocabulary_path
from recweave.llm.wordbytes import SPACE, chunks, mix, range_hashes, word_spans
from recweave.session import cut_lineage

CHUNK_BYTES = 2_000_000
WINDOW = 8
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy"]

# Base rules: fewest words, and the largest percentage of words in repeated windows.
LEAST_WORDS = 20
MOST_REPEATED = 30
# How well the shipped vocabulary fits ordinary text, by language: characters per token, and token entropy at 512 tokens.
# Fitted on 16,000 labelled texts of 32 to 30,000 tokens. Characters per token do not depend on the length; entropy
# follows a parabola in the doublings of the token count, with the same slope and bend in all languages.
LEVELS = {"de": (2.236, 0.715), "en": (2.213, 0.730), "es": (1.939, 0.717), "fr": (1.987, 0.710)}
ENTROPY_SLOPE, ENTROPY_BEND = -0.0545, 0.0015
# What counts as one step of shortfall: at 512 tokens, the power of the token count by which it shrinks, and its least
# value. A text may fall short by so many steps in both measures together.
STEPS = {"chars_per_token": (0.03, 0.35, 0.008), "token_entropy": (0.013, 0.1, 0.006)}
MOST_SHORTFALL = 7.0
# Share of byte-fallback tokens allowed above what is usual in the language.
MOST_EXTRA_BYTES = 0.2


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether it occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, several = np.zeros((2, len(keys)), dtype=bool)
    again[order[1:]] = same
    several[order[1:]] = same
    several[order[:-1]] |= same
    return several, again


def text_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The columns of COUNTS for each document of a chunk.

    word_chars: characters in words; n_dup_lines: lines with a word that equal an earlier line of the document;
    n_repeat_words: words inside an 8-word window that the document has twice or more.
    """
    n = len(offsets) - 1
    begin, end, doc = word_spans(data, offsets)
    out = np.zeros((n, len(COUNTS)), dtype=np.int64)
    out[:, 0] = np.bincount(doc, minlength=n)

    def inside(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

    filled = ~SPACE[data]
    out[:, 1] = inside(filled & ((data & 0xC0) != 0x80))
    out[:, 2] = inside(SYMBOLS[data])

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    # A line stops at its line feed, or at the end of its document.
    owner = np.searchsorted(offsets, starts, side="right") - 1
    next_break = np.concatenate([breaks, [len(data)]])[np.searchsorted(breaks, starts)]
    stops = np.minimum(next_break, offsets[owner + 1])
    words_before = np.concatenate([[0], np.cumsum(filled)])
    spoken = words_before[stops] > words_before[starts]
    starts, stops, owner = starts[spoken], stops[spoken], owner[spoken]
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    _, again = repeats(range_hashes(data, starts, stops) ^ salt[owner])
    out[:, 3] = np.bincount(owner[again], minlength=n)

    if len(begin) >= WINDOW:
        hashes = range_hashes(data, begin, end)
        windows = np.zeros(len(begin) - WINDOW + 1, dtype=np.uint64)
        for k in range(WINDOW):
            windows = mix(windows + hashes[k : k + len(windows)])
        whole = np.flatnonzero(doc[: len(windows)] == doc[WINDOW - 1 :])
        several, _ = repeats(windows[whole] ^ salt[doc[whole]])
        edges = np.zeros(len(begin) + 1, dtype=np.int64)
        edges[whole[several]] += 1
        np.subtract.at(edges, whole[several] + WINDOW, 1)
        out[:, 4] = np.bincount(doc[np.cumsum(edges[:-1]) > 0], minlength=n)
    return out


class Fertility:
    """How a sentencepiece vocabulary with byte fallback splits the words of a text."""

    def __init__(self, content: bytes) -> None:
        self.model = sentence_model(content)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.get_piece_size())])
        self.words = WordTable(lambda word: np.array(self.model.encode(word), dtype=np.uint16).tobytes())

    def measure(self, text: str) -> tuple[float, float, float] | tuple[None, None, None]:
        """Characters per token, share of byte-fallback tokens, and entropy of the tokens over its largest value."""
        words = text.split()
        ids = np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype=np.uint16)
        if not len(ids):
            return None, None, None
        counts = np.bincount(ids)
        share = counts[counts > 0] / len(ids)
        entropy = float(-(share * np.log(share)).sum() / np.log(len(ids))) if len(ids) > 1 else 1.0
        return sum(map(len, words)) / len(ids), float(self.is_byte[ids].mean()), entropy


def script_of(text: str) -> str | None:
    """The script of the first letter, as the first word of its Unicode name."""
    letter = next(filter(str.isalpha, text), None)
    return unicodedata.name(letter, "").partition(" ")[0].lower() or None if letter else None


def measured(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """doc_id, language, the COUNTS and the MEASURES of every row's whole text (null text: no words, null measures).

    ``language`` is ``lang``, or the script of the text where ``lang`` is null.
    """
    shared = shipped(documents.sparkSession, vocabulary or vocabulary_path("piece_bpe_32k.model"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fertility = resident(Fertility, shared)
        for docs in batches:
            texts = docs.column("text")
            counts = [text_counts(data, offsets) for _, data, offsets in chunks(texts, CHUNK_BYTES)]
            table = np.concatenate(counts) if counts else np.zeros((0, len(COUNTS)), dtype=np.int64)
            fits = [fertility.measure(t.as_py() or "") for t in texts]
            languages = [x.as_py() or script_of(t.as_py() or "") for x, t in zip(docs.column("lang"), texts, strict=True)]
            columns = [docs.column("doc_id"), pa.array(languages, pa.string()), *map(pa.array, table.T)]
            columns += [pa.array([f[i] for f in fits], pa.float64()) for i in range(len(MEASURES))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "language", *COUNTS, *MEASURES])

    schema = ", ".join(["doc_id long", "language string", *(f"{c} long" for c in COUNTS), *(f"{m} double" for m in MEASURES)])
    return documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").mapInArrow(measure, schema)


def usual_fit(rows: DataFrame, levels: dict[str, tuple[float, float]]) -> DataFrame:
    """One row for each language that ``levels`` lacks: medians over its different texts, so that copies count once.

    ``rows`` has ``entropy_level``, a text's token entropy carried to 512 tokens; texts of all lengths are taken together.
    """
    unknown = rows.where(F.col("chars_per_token").isNotNull() & ~F.coalesce(F.col("language").isin(*levels), F.lit(False)))
    different = unknown.dropDuplicates(["language", *COUNTS, *MEASURES])
    usual = {"usual_chars": "chars_per_token", "usual_entropy": "entropy_level", "usual_bytes": "byte_share"}
    medians = [F.percentile_approx(column, 0.5, 1000).alias(name) for name, column in usual.items()]
    return different.groupBy(F.col("language").alias("_language")).agg(*medians)


def judged(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every row's counts and measures with two verdicts: ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 20 words or with over 30 % of its words in repeated 8-word windows.
    Others are kept unless a public vocabulary fits them much worse than ordinary texts of their language and length:
    their characters per token and token entropy lie too far below the usual, or too many tokens are single bytes.
    What is usual is known for the languages in LEVELS, so neither copies nor rare lengths among ``documents`` change
    a verdict there. For other languages, and with another vocabulary, it is the median of the different texts of the
    language. Null and empty texts fail. An empty table gives an empty result.
    """
    levels = {} if vocabulary else LEVELS
    measures = cut_lineage(measured(documents, vocabulary))
    doublings = F.log2(F.col("word_chars") / F.col("chars_per_token")) - 9
    rows = measures.withColumn("doublings", doublings)
    carried = F.col("token_entropy") - ENTROPY_SLOPE * F.col("doublings") - ENTROPY_BEND * F.col("doublings") ** 2
    rows = rows.withColumn("entropy_level", carried)
    # One row for each language, however many documents there are.
    rows = rows.join(F.broadcast(usual_fit(rows, levels)), F.col("language").eqNullSafe(F.col("_language")), "left")

    def known(at: int, other: str) -> Column:
        cases = [F.when(F.col("language") == language, level[at]) for language, level in levels.items()]
        return F.coalesce(*cases, F.col(other))

    def steps(measure: str, below: Column) -> Column:
        width, power, least = STEPS[measure]
        return F.greatest(below / F.greatest(width * F.pow(F.lit(2.0), -power * F.col("doublings")), F.lit(least)), F.lit(0.0))

    shortfall = steps("chars_per_token", known(0, "usual_chars") - F.col("chars_per_token"))
    shortfall += steps("token_entropy", known(1, "usual_entropy") - F.col("entropy_level"))
    misfit = (shortfall > MOST_SHORTFALL) | (F.col("byte_share") > F.coalesce("usual_bytes", F.lit(0.0)) + MOST_EXTRA_BYTES)
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    kept = ~failed & ~F.coalesce(misfit, F.lit(False))
    return rows.select(*measures.columns, failed.alias("base_failed"), kept.alias("kept"))
