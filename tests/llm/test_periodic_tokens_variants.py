"""Periodic runs, token files and spelling variants against brute force, on made-up rows with nulls, empty and long texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
import zstandard

from recweave.llm.byteids import ByteIds
from recweave.llm.periodic import collapsed_runs
from recweave.llm.queries import describe_runs
from recweave.llm.tokenfiles import read_token_files, write_token_files
from recweave.llm.variants import spelling_variants
from recweave.llm.vocabularies import vocabulary_path


def periodic_stretches(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, by trying every start, end and period."""
    found = []
    for start in range(len(words)):
        for end in range(start + 6, len(words) + 1):
            part = words[start:end]
            period = next(p for p in range(1, len(part) + 1) if part[p:] == part[: len(part) - p])
            before = start > 0 and words[start - 1] == words[start + period - 1]
            after = end < len(words) and words[end] == words[end - period]
            if len(part) >= 4 * period and not before and not after:
                found.append((start, len(part), period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_brute_force(spark):
    rng = random.Random(6)
    texts: list[str | None] = [None, "", " \n", "a b", "w " * 20_000]
    for _ in range(120):
        words: list[str] = []
        while len(words) < 25:
            words += [rng.choice("abc") for _ in range(rng.randint(1, 4))] * rng.randint(1, 7)
        texts.append(" \t".join(words))
    rows = [(i % 60, text, "kept", [i]) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs array<long>").repartition(3)
    out = Counter((r["doc_id"], tuple(tuple(run) for run in r["runs"]), r["collapsed"]) for r in collapsed_runs(frame).collect())
    expected: Counter = Counter()
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = periodic_stretches(words) if len(words) < 100 else [(0, len(words), 1)]
        again = {i for start, length, period in runs for i in range(start + period, start + length)}
        expected[doc_id, tuple(runs), " ".join(w for i, w in enumerate(words) if i not in again)] += 1
    assert out == expected
    assert collapsed_runs(frame.where("false")).count() == 0


def test_longest_run_is_described(spark):
    text = "x x x x x x y a b a b a b a b z"
    rows = {r["doc_id"]: r for r in describe_runs(spark.createDataFrame([(1, text), (None, None)], "doc_id long, text string")).collect()}
    assert tuple(rows[1])[1:6] == (2, 7, 8, 2, 4000)
    assert tuple(rows[None])[1:6] == (0, None, None, None, None)


@pytest.fixture(scope="module")
def encoder() -> ByteIds:
    with open(vocabulary_path("byte_bpe_50k.json"), "rb") as f:
        return ByteIds(f.read())


def test_ids_of_words_equal_those_of_whole_texts(encoder):
    rng = random.Random(7)
    parts = ["a", "The", " ", "  ", "\n", "\n\n", "\t", "é", "字", "<|endoftext|>", "\x1c", ". ", "'s", "12", "\xa0", "X#", "--"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 9)))
        assert encoder.ids(text) == encoder.encode(text), repr(text)


def test_token_files_give_every_document_back(spark, encoder, tmp_path):
    texts = ["one two", "", "three\nfour " * 40, None, "long " * 30_000, "last"]
    rows = [(i, text, 1) for i, text in enumerate(texts)] + [(None, "no id", 1), (2, "same id", 1), (-4, "first id", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(4)
    write_token_files(frame, str(tmp_path / "all"))
    out = sorted(read_token_files(spark, str(tmp_path / "all")).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in out] == [None, -4, 0, 1, 2, 2, 3, 4, 5]
    end = np.array([2], dtype="<u4").tobytes()
    assert Counter((r["doc_id"], bytes(r["ids"])) for r in out) == Counter((i, encoder.encode(text or "") + end) for i, text, _ in rows)
    assert [r["start"] for r in out] == np.cumsum([0] + [len(r["ids"]) // 4 for r in out])[:-1].tolist()
    some = read_token_files(spark, str(tmp_path / "all"), [5, 2, 77]).collect()
    assert Counter(map(tuple, some)) == Counter(tuple(r) for r in out if r["doc_id"] in (2, 5))
    write_token_files(frame.where("false"), str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_any_zstandard_reader_can_read_a_token_file_and_finds_damage(spark, encoder, tmp_path):
    write_token_files(spark.createDataFrame([(1, "some words"), (2, "more")], "doc_id long, text string").coalesce(1), str(tmp_path / "t"))
    files = [name for name in os.listdir(tmp_path / "t") if name.endswith(".zst")]
    data = b"".join((tmp_path / "t" / name).read_bytes() for name in sorted(files))
    whole = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert len(whole) == len(encoder.encode("some words") + encoder.encode("more")) + 8
    name = tmp_path / "t" / files[0]
    name.write_bytes(name.read_bytes()[:12] + b"\xff" + name.read_bytes()[13:])
    with pytest.raises(Exception, match="(?i)zstd|decompress"):
        read_token_files(spark, str(tmp_path / "t")).collect()


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice("aboé") for _ in range(rng.randint(6, 8))) for _ in range(40)] + ["e" * 20, "e" * 21, "a" * 200, "a" * 201]
    words = []
    for _ in range(6000):
        word = stems[min(int(rng.expovariate(0.2)), len(stems) - 1)]
        at, kind = rng.randrange(len(word)), rng.random()
        if kind < 0.4:
            word = word[:at] + rng.choice(["", "a", word[at] + "o"]) + word[at + 1 :]
        words.append(word.upper() if kind > 0.9 and word.isascii() else word)
    texts = [" ".join(words[i : i + 9]) for i in range(0, len(words), 9)] + [None, "", "short 1abcde2"]
    counts = {w: n for w, n in Counter(w.lower() if w.isascii() else w for w in words).items() if len(w) >= 6 and n >= 5}
    expected = {}
    for word, n in counts.items():
        near = [other for other in counts if one_letter_apart(word, other)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        form = form if form and counts[form] >= 5 * n else None
        expected[word] = (form, n, len(near), counts.get(form))
    frame = spark.createDataFrame([(text, i) for i, text in enumerate(texts)], "text string, word int").repartition(4)
    out = {r["word"]: r for r in spelling_variants(frame).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in out.items()} == expected
    assert sum(form is not None for form, *_ in expected.values()) > 20
    for word, r in out.items():
        while expected[word][0]:
            word = expected[word][0]
        assert r["root"] == word
    assert spelling_variants(frame.where("false")).count() == 0
