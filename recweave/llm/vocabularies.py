"""Public tokenizer vocabularies on executors: loaded once per worker, with encoded words kept for reuse.

Both supported kinds encode the parts between white space independently, so a text's tokens follow from
those of its words. Words repeat far more often than texts do, which makes a word table per worker process
several times faster than encoding whole texts. The table is emptied when full; that changes speed only.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Mapping
from unicodedata import is_normalized

import numpy as np
from pyspark.sql import SparkSession

CACHED_WORDS = 400_000
LONGEST_CACHED = 64
# Python splits texts at these control characters; the vocabularies do not.
SEPARATORS = re.compile("[\x1c-\x1f]")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str):
    """The file's content as a broadcast variable, so that executors need no copy of it (a few MB)."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


_resident: dict = {}


def resident(kind: Callable, *shared):
    """``kind`` made from the contents of broadcast variables, kept by the worker process for its next tasks.

    Workers outlive jobs, so only the last vocabulary asked for stays, with its word tables; those of earlier jobs would
    take memory from the one at hand.
    """
    key = (kind, *shared)
    if key not in _resident:
        release()
        _resident[key] = kind(*(s.value for s in shared))
    return _resident[key]


def release() -> None:
    """Free what earlier jobs left in this worker process; for tasks that need the memory and no vocabulary."""
    _resident.clear()


class WordTable(dict):
    """Word -> value, computed on first use; ``lasting`` entries survive when the table is emptied."""

    def __init__(self, compute: Callable, lasting: Mapping | None = None) -> None:
        super().__init__(lasting or {})
        self.compute, self.lasting = compute, lasting or {}

    def __missing__(self, word: str):
        value = self.compute(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS + len(self.lasting):
                self.clear()
                self.update(self.lasting)
            self[word] = value
        return value


class WordPieces:
    """Token ids by a ``tokenizers`` byte-level BPE vocabulary that lower-cases texts and drops white space.

    Most words are letters and then punctuation, which such a vocabulary encodes separately. Their letters
    are looked up in lower case in a table of their own, and on a miss go straight to the BPE model.
    """

    def __init__(self, content: bytes) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        self.model, self.as_bytes = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = WordTable(self.encode_letters)
        self.words = WordTable(self.encode_word)

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def encode_letters(self, letters: str) -> bytes:
        text = letters if letters.isascii() else self.as_bytes.pre_tokenize_str(letters)[0][0]
        return np.array([t.id for t in self.model.tokenize(text)], dtype="<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        letters = word.rstrip(".,")
        lower = letters.lower()
        # A capital sigma is lower-cased by its place in the word here, but not in the vocabulary.
        if not lower.isalpha() or "Σ" in letters or not is_normalized("NFC", letters):
            return self.encode(word)
        return self.letters[lower] + (self.words[word[len(letters) :]] if len(letters) < len(word) else b"")

    def ids(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit numbers."""
        if SEPARATORS.search(text):
            return self.encode(text)
        return b"".join(map(self.words.__getitem__, text.split()))


def sentence_model(content: bytes):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=content)


class SentenceCounts:
    """Token counts of whole texts by a ``sentencepiece`` model, from the counts of their words.

    A word's key is the text after the space before it; a word that begins a line has the line feed in its
    key. No piece of the model may span a space or a line feed after another character; this is checked.
    Texts with runs of spaces, where pieces of several spaces compete, are encoded line by line instead.
    """

    def __init__(self, content: bytes, frequent: Mapping[str, int] | None = None) -> None:
        self.model = sentence_model(content)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any("\n" in p or "▁" in p.lstrip("▁") for p in pieces):
            raise ValueError("the model has pieces across words or lines")
        self.words = WordTable(self.length, {"": 1} | dict(frequent or {}))

    def length(self, word: str) -> int:
        return len(self.model.encode(word)) - word.startswith("\n")

    def count(self, text: str) -> int:
        if not text:
            return 0
        if "▁" in text:
            return len(self.model.encode(text))
        spaced = text.replace("\n", " \n")
        if "  " in spaced or text[0] == " " or text[-1] == " ":
            first, *rest = text.split("\n")
            return (self.length(first) if first else 1) + sum(self.length("\n" + line) for line in rest)
        return sum(map(self.words.__getitem__, spaced.split(" ")))
