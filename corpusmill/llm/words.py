"""Tokenizing by distinct words.

Vocabulary merges never cross a pre-token, so the ids of a text are the ids of
its pre-tokens in order, and each distinct pre-token needs the merges only once
per worker. A worker keeps what it has encoded for its later tasks, up to a
fixed number of entries.

Only texts of characters whose classes never changed between Unicode versions
are cut here. Others, and texts that spell a special token, go to the tokenizer
library whole, so the result is the library's in every case.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

from tokenizers import Tokenizer

#: Anything else sends a text to the library: ASCII and the Latin ranges, without U+0130 (its lower case is two characters).
ODD = re.compile("[^\t\n\r -~\xa0-\u012f\u0131-\u024f]")

NUMBER = "\\d\xb2\xb3\xb9\xbc-\xbe"
ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
#: How byte-level vocabularies cut a text, with the space before a word inside the pre-token.
SPACED = re.compile(rf"{ENDINGS}| ?[^\W_{NUMBER}]+| ?[{NUMBER}]+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: How lower-case word vocabularies cut a text between white space; digits stand alone.
BARE = re.compile(rf"{ENDINGS}|[^\W_{NUMBER}]+|[{NUMBER}]|(?:[^\s\w]|_)+")

#: Entries a worker keeps before it starts anew, about 100 bytes each.
REMEMBERED = 400_000


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for themselves, others follow from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Remembering(dict):
    """Works out a missing entry once; starts anew when full."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, word):
        made = self.make(word)
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = made
        return made


class Vocabulary:
    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.pieces_of = _Remembering(lambda pre_token: len(self._merge(pre_token)))
        self.ids_of = _Remembering(self._word_ids)

    def _merge(self, pre_token: str):
        return self.model.tokenize(pre_token.encode().decode("latin-1").translate(self.letters))

    def _word_ids(self, word: str) -> bytes:
        parts = BARE.findall(word)
        if len(parts) != 1:
            return b"".join([self.ids_of[p] for p in parts])
        ids = [t.id for t in self._merge(parts[0])]
        return struct.pack(f"<{len(ids)}I", *ids)

    def plain(self, text: str) -> bool:
        return not ODD.search(text) and not any(s in text for s in self.special)

    def ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers, for a vocabulary that lower-cases and drops white space."""
        if self.plain(text):
            return b"".join(map(self.ids_of.__getitem__, text.lower().split()))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """One per worker and file, kept between tasks."""
    return Vocabulary(path)
