"""Training-text operators against brute-force versions, on small rows with nulls, empty texts, copies and ties.

All texts, questions and messages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from recweave.llm.interleave import interleaved_shards
from recweave.llm import neardup
from recweave.llm.neardup import near_duplicates
from recweave.llm.packing import pack, packed_documents, plan
from recweave.llm.pagetext import main_text, text_lines, without_template
from recweave.llm.quality import judged
from recweave.llm.quotes import linked_messages
from recweave.llm.repeats import LENGTH, without_repeats
from recweave.llm.scoring import scored
from recweave.llm.suffixes import common_prefixes, suffix_array
from recweave.llm.templates import contaminated
from recweave.llm.tokencounts import token_counts
from recweave.llm.vocabularies import WordPieces, sentence_model, vocabulary_path
from tests.conftest import data_dir

WORD = re.compile("[^\x20\x09-\x0d]+")
DOCUMENTS = "doc_id long, text string, lang string, source string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdeinorst") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    texts = [words(rng, rng.randint(1, 120)) for _ in range(40)]
    shared = words(rng, 40)
    texts += [texts[3], texts[3], texts[5] + " end", texts[7].upper(), f"{words(rng, 30)} {shared}", f"{shared} {words(rng, 30)}"]
    texts += [None, "", "  \n\t ", "one", "One", "ä ß 字 " * 40, words(rng, 6000)]
    return [(i, t, rng.choice(["en", "de", None]), "big" if i % 3 else f"s{i % 7}") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).cache()


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_shards_have_equal_sizes_and_mixture(documents, rows):
    out = interleaved_shards(documents, 4).collect()
    assert len(out) == len(rows)
    for shard, n in Counter(r["shard"] for r in out).items():
        assert len(rows) // 4 <= n <= -(-len(rows) // 4)
        assert sorted(r["slot"] for r in out if r["shard"] == shard) == list(range(n))
        big = sum(r["source"] == "big" for r in out if r["shard"] == shard)
        assert abs(big - sum(r[3] == "big" for r in rows) / 4) <= 1.5
    assert interleaved_shards(documents.where("false"), 4).count() == 0


def test_near_duplicates_equal_brute_force(documents, rows):
    def shingles(text):
        found = WORD.findall((text or "").lower())
        return {tuple(found[i : i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}

    sets = {r[0]: shingles(r[1]) for r in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    out = by_id(near_duplicates(documents))
    assert {i: r["component_id"] for i, r in out.items()} == component
    assert all(r["n_shingles"] == len(sets[i]) and r["kept"] == (component[i] == i) for i, r in out.items())


def test_near_duplicates_in_lists_longer_than_a_block(spark, monkeypatch):
    """A chain in which only neighbours are similar, so that hubs cannot join it, and lists cut into many blocks."""
    monkeypatch.setattr(neardup, "BLOCK", 3)
    monkeypatch.setattr(neardup, "ROWS_PER_TASK", 12)
    text = words(random.Random(11), 400).split()
    chain = [(i, " ".join(text[10 * i : 10 * i + 100])) for i in range(30)]
    lone = [(100, " ".join(text[:60])), (101, None), (102, chain[4][1])]
    out = by_id(near_duplicates(spark.createDataFrame(chain + lone, "doc_id long, text string")))
    assert {i: r["component_id"] for i, r in out.items()} == {i: i if i in (100, 101) else 0 for i in out}


def test_suffix_array_and_prefixes_equal_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(200):
        text = np.tile(rng.integers(0, 3, rng.integers(1, 40)).astype(np.uint8), rng.integers(1, 4))
        raw = text.tobytes()
        order = sorted(range(len(raw)), key=lambda i: raw[i:])
        assert suffix_array(text).tolist() == order
        prefixes = [0] + [len(os.path.commonprefix([raw[i:], raw[j:]])) for i, j in zip(order, order[1:], strict=False)]
        assert common_prefixes(text, np.array(order)).tolist() == prefixes


def test_repeated_strings_are_cut_exactly(documents, rows):
    seen, out = set(), by_id(without_repeats(documents))
    assert len(out) == len(rows)
    for i, text, *_ in rows:
        data, covered = (text or "").encode(), set()
        for at in range(len(data) - LENGTH + 1):
            if data[at : at + LENGTH] in seen:
                covered.update(range(at, at + LENGTH))
            seen.add(data[at : at + LENGTH])
        assert bytes(out[i]["rest"]) == bytes(b for at, b in enumerate(data) if at not in covered)
        assert out[i]["source"] == rows[i][3]


def test_packing_uses_every_piece_once(spark, documents):
    rng = random.Random(2)
    counts = Counter(rng.randint(1, 100) for _ in range(3000))
    used = Counter()
    patterns = plan(dict(counts), 100)
    for pattern, times in patterns:
        assert sum(pattern) <= 100
        used.update({n: times * k for n, k in Counter(pattern).items()})
    assert used == counts
    # No packing beats the total length, nor the number of pieces that are over half of a sequence.
    least = max(sum(n * c for n, c in counts.items()) / 100, sum(c for n, c in counts.items() if n > 50))
    assert sum(t for _, t in patterns) <= 1.01 * least + 1
    out = packed_documents(documents, capacity=64).collect()
    ends: dict = {}
    for r in sorted(out, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64
    encoder = WordPieces(open(vocabulary_path("word_bpe_49k.json"), "rb").read())
    total = sum(len(encoder.encode(r["text"] or "")) // 4 + 1 for r in documents.collect())
    assert sum(r["length"] for r in out) == total
    assert pack(spark.createDataFrame([], "doc_id long, piece int, length long")).count() == 0


def test_token_counts_equal_whole_texts(spark):
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "▁", "\t", "é", "字", "<s>", "\x1c", ". ", "Σ"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(2000)] + [None]
    out = by_id(token_counts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    model = sentence_model(open(vocabulary_path("piece_bpe_32k.model"), "rb").read())
    assert all(out[i]["n_tokens"] == len(model.encode(t or "")) for i, t in enumerate(texts))
    encoder = WordPieces(open(vocabulary_path("word_bpe_49k.json"), "rb").read())
    assert all(encoder.ids(t) == encoder.encode(t) for t in texts if t)


def test_quality_counts_and_base_rules(documents, rows):
    out = by_id(judged(documents))
    for i, text, *_ in rows:
        found = WORD.findall(text or "")
        windows = Counter(tuple(found[k : k + 8]) for k in range(len(found) - 7))
        inside = {k + j for k in range(len(found) - 7) if windows[tuple(found[k : k + 8])] > 1 for j in range(8)}
        r = out[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(found), sum(map(len, found)), len(inside))
        assert r["base_failed"] == (len(found) < 20 or 100 * len(inside) > 30 * len(found))
        assert not (r["base_failed"] and r["kept"])


def test_fit_is_judged_apart_from_the_other_texts(spark):
    """A junk text that is alone in its length, and clean texts among many copies; the junk is made up for the test."""
    rng = random.Random(8)
    texts = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("lang = 'en' and text is not null")
    good = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").where("quality = 1")
    pool = " ".join(r["text"] for r in texts.join(good, "doc_id").orderBy("doc_id").select("text").limit(200).collect()).split()

    def prose(n: int) -> str:
        return " ".join(rng.choices(pool, k=n))

    junk = " ".join(word + rng.choice(["***", "$$$", "###", "%%%", "&&&"]) for word in prose(6000).split())
    copy, clean = prose(200), [prose(200) for _ in range(10)]
    rows = [junk, *clean, *[copy] * 90]
    for lang in ("en", "xx"):
        out = by_id(judged(spark.createDataFrame([(i, t, lang, "s") for i, t in enumerate(rows)], DOCUMENTS)))
        assert [i for i, r in out.items() if not r["kept"]] == [0]


def test_scores_add_up_to_a_distribution_and_beat_single_words(spark):
    rng = random.Random(4)
    follow = {w: rng.sample("abcdefgh", 2) for w in "abcdefgh"}
    texts = []
    for _ in range(300):
        line = ["a"]
        while len(line) < 30:
            line.append(rng.choice(follow[line[-1]]))
        texts.append(" ".join(line))
    frame = spark.createDataFrame([*enumerate(texts), (300, None), (301, "")], "doc_id long, text string")
    out = scored(frame, frame["doc_id"] % 10 == 0).collect()
    held = [r for r in out if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.6 * sum(r["base_score"] for r in held)
    assert {r["n_tokens"] for r in out if r["doc_id"] >= 300} == {1}
    assert {r["train_tokens"] for r in out} == {sum(len((t or "").split()) + 1 for i, t in enumerate([*texts, None, ""]) if i % 10)}


def test_benchmark_questions_with_other_values_are_found(spark):
    item = "Last week Anna bought 12 apples and gave 5 of them to Anna before she sold the rest for 3 dollars at the market"
    other = item.replace("Anna", "Peter").replace("12", "40").replace("5", "7").replace("3", "9")
    mixed = item.replace("Anna bought", "Peter bought").replace("12", "40")
    texts = [f"Well. {item}", f"so {other} today", mixed, "nothing of that kind stands here at all, only other words", None, ""]
    found = contaminated(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, item), (2, None), (None, "x"), (3, "")], "item_id long, text string"),
    ).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(0, 1), (1, 1)}


def test_names_at_sentence_starts_and_of_several_words_are_exchanged(spark):
    item = "At the market there are many red apples. Tom gives 2 to Ann. After that both of them walk home and count how many apples are left in the old basket"
    texts = [
        item.replace("Tom gives 2 to Ann", "Bob gives 3 to Eve"),
        item.replace("Tom gives 2 to Ann", "Tom gives 2 to Anna Maria"),
        item.replace("Tom gives 2 to Ann", "Dr. Eva Lee gives 10 000 to J. Smith"),
        item.replace("Tom gives 2 to Ann", "Bob gives 3 to Eve").replace("apples", "pears").replace("home", "away"),
    ]
    found = contaminated(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, item)], "item_id long, text string"),
    ).collect()
    assert {r["doc_id"]: r["share"] for r in found} == {0: 1.0, 1: 1.0, 2: 1.0}


def test_part_of_a_benchmark_question_is_found_in_a_longer_text(spark):
    first = "Under the old bridge a grey cat waits for the fishermen who come back every morning with their small boats and"
    item = f"{first} on 12 days Maria counted 40 fish: how many?"
    texts = [f"{first} nothing else of it is here, only words that go on about 99 other things and Berlin for a long while", f"By Anna Lee\n{first} then it ends"]
    found = contaminated(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(1, item)], "item_id long, text string"),
    ).collect()
    assert {r["doc_id"]: r["changed"] for r in found} == {0: 0, 1: 0}


def test_pages_lose_furniture_and_templates(spark):
    page = '<head><title>T</title></head><nav>Menu</nav><div class="ad">Buy</div><article><h1>A &amp; B</h1><p>One <b>t</b>wo<br>three</article><footer>F'
    assert text_lines(page) == (["A & B", "One two three"], True)
    assert without_template(["m", "a", "f"], [["m", "b", "f"]]) == ["a"]
    plain = [(i, f"http://h.example/{i}", f"<p>Welcome<p>Story {i}<p>Bye") for i in range(4)]
    rows = [*plain, (9, None, None), (10, "http://h.example/x", page)]
    out = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {0: "Story 0", 1: "Story 1", 2: "Story 2", 3: "Story 3", 9: "", 10: "A & B\nOne two three"}


def test_copies_of_a_page_lose_the_template_too(spark):
    story = "<p>Welcome<p>Story {}<p>Bye"
    rows = [(i, f"http://h.example/a?session={i}", story.format("A")) for i in range(5)]
    rows += [(5, "http://h.example/b", story.format("B")), (6, "http://h.example/c", "<p>Welcome<p>Bye"), (7, "http://h.example/d", "<p> ")]
    out = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert out == {**dict.fromkeys(range(5), "Story A"), 5: "Story B", 6: "", 7: ""}


def test_marked_articles_lose_template_lines_but_no_repeated_prose(spark):
    article = "<nav>Menu {0}</nav><article><div>Share this</div><h1>Story {0}</h1><p>Once upon a time<p>it was {0}</p><div>Words of {0}</div></article>"
    rows = [(i, f"http://h.example/{i}", article.format(i)) for i in range(3)]
    # A copy of an article with one line more, and a page without a marked article between them.
    rows += [(3, "http://h.example/1/print", article.format(1) + "<article>Printed</article>"), (4, "http://h.example/1/a", "<p>Share this<p>Alone")]
    out = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    own = {i: f"Story {i}\nOnce upon a time\nit was {i}\nWords of {i}" for i in range(3)}
    assert out == {**own, 3: own[1] + "\nPrinted", 4: "Share this\nAlone"}


def test_quotes_are_linked_and_removed(spark):
    rows = [(1, 0, "Hello there"), (1, 1, "Hi!\n> Hello  there"), (1, 2, "Fine.\n> Hi!\n> > hello there"), (2, 0, "> Hello there\nlost"), (None, 0, None)]
    out = {(r["conv_id"], r["turn"]): r for r in linked_messages(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    assert [out[1, t]["own_text"] for t in range(3)] == ["Hello there", "Hi!", "Fine."]
    assert [out[1, t]["reply_to"] for t in range(3)] == [None, 0, 1]
    assert (out[1, 2]["quote_depth"], out[1, 2]["n_linked"], out[2, 0]["n_linked"], out[2, 0]["own_text"]) == (2, 2, 0, "lost")
    assert [out[1, t]["position"] for t in range(3)] == [0, 1, 2]


def test_trimmed_quotes_are_linked(spark):
    """Made-up messages that quote one paragraph, one line, or a line that nobody wrote."""
    first = "Dear all,\nthe boat leaves at nine.\n\nPlease bring a coat,\nit will be cold."
    texts = [first, "Thanks!", "I have one.\n> Please bring a coat,\n> it will be cold.", "At nine?\n> the boat leaves at nine.", "No.\n> Nobody wrote this."]
    frame = spark.createDataFrame([(1, i, t) for i, t in enumerate(texts)], "conv_id long, turn long, text string")
    out = {r["turn"]: r for r in linked_messages(frame).collect()}
    assert [out[t]["reply_to"] for t in range(5)] == [None, None, 0, 0, None]
    assert [(out[t]["n_quotes"], out[t]["n_linked"]) for t in range(5)] == [(0, 0), (0, 0), (1, 1), (1, 1), (1, 0)]
    assert out[0]["own_text"] == first
