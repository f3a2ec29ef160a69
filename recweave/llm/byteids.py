"""Token ids by a ``tokenizers`` byte-level BPE vocabulary, put together from the ids of words."""

from __future__ import annotations

import re
import struct
from collections.abc import Callable

CACHED_WORDS = 300_000
LONGEST_CACHED = 48
MARKS = ".,;:!?#%&*$()\"-"
# White space after a space or line feed, where the vocabulary's own split looks at the whole run.
RUN = re.compile(r"[ \n](?:\s|$)")
WORD_START = re.compile(r"(?=[ \n]\S)")


class RecentWords(dict):
    """Word -> value, computed on first use. When the table is full it starts anew and takes over words as they recur."""

    def __init__(self, compute: Callable[[str], bytes]) -> None:
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, word: str) -> bytes:
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(word) <= LONGEST_CACHED:
            if len(self) >= CACHED_WORDS:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value


class ByteIds:
    """The ids of whole texts as ``Tokenizer.encode`` gives them, as little-endian unsigned 32-bit numbers.

    The vocabulary splits texts before it merges bytes, and always does so before a space or line feed that a visible
    character follows. The parts between such places are looked up in a table; on a miss, letters and the marks after
    them, which are split as well, are looked up on their own. Texts with special tokens are encoded as a whole.
    """

    def __init__(self, content: bytes) -> None:
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        self.model, self.as_bytes = self.tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts, self.marks = RecentWords(self.encode_part), RecentWords(self.encode)

    def encode(self, text: str) -> bytes:
        found = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def encode_letters(self, letters: str) -> bytes:
        """Ids of letters, with or without a space before them."""
        mapped = letters.replace(" ", "\u0120") if letters.isascii() else self.as_bytes.pre_tokenize_str(letters)[0][0]
        found = self.model.tokenize(mapped)
        return struct.pack(f"<{len(found)}I", *[token.id for token in found])

    def encode_part(self, part: str) -> bytes:
        """Ids of a part without the space before it; a part that follows a line feed has it instead."""
        if part.isalpha():
            return self.encode_letters(" " + part)
        if part[0] == "\n":
            return self.marks["\n"] + self.encode(part[1:])
        letters = part.rstrip(MARKS)
        return self.parts[letters] + self.marks[part[len(letters) :]] if letters.isalpha() else self.encode(" " + part)

    def ids(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return self.encode(text)
        if RUN.search(text):
            first, *parts = WORD_START.split(text)
            parts = [part.removeprefix(" ") for part in parts]
        else:
            first, *parts = text.replace("\n", " \n").split(" ")
        return (self.encode(first) if first else b"") + b"".join(map(self.parts.__getitem__, parts))
