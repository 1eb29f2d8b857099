"""Encode texts word by word and remember the ids of every word seen.

Byte-level BPE never merges across the pieces of its split pattern, so a text's
ids are the ids of its pieces in order. Corpora repeat their words far more
often than they bring new ones: encoding each different word once, and looking
the others up, gives the same ids for a fraction of the work.
"""

from __future__ import annotations

import re
import struct
import sys
import types
from collections.abc import Callable

import numpy as np

# White space as Unicode defines it. Python's own class for it also holds
# U+001C to U+001F, which the tokenizers' split patterns treat as symbols.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"

# Boundaries that every split pattern of this family also has: a run of other
# characters takes one space before it; white space before that stays apart.
_PIECE = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_SAFE_CUT = re.compile(f"(?<=[^{_SPACE}])(?= [^{_SPACE}])")

# A line break, a word in Latin letters with the space before it, and marks after
# it: split patterns keep these three apart and break none of them further.
_PLAIN = re.compile("(\\n?)( ?[A-Za-zÀ-ÖØ-öø-ɏ]+)([!#$%&*,.:;?|]*)")

# Texts longer than this many characters are cut at piece boundaries and encoded part by part.
PART_CHARS = 1 << 20

# What a dictionary entry takes beside its characters and ids: two object headers and its slot.
_ENTRY_BYTES = 180


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in byte order.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(own)]
    table = {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [table[b] for b in range(256)]


def once_per_worker(key: tuple, build: Callable[[], object]):
    """What ``build`` returns, kept for later tasks of the same Python worker."""
    kept = sys.modules.setdefault("packrat_worker_state", types.ModuleType("packrat_worker_state"))
    if key not in kept.__dict__.setdefault("values", {}):
        kept.values[key] = build()
    return kept.values[key]


class PieceMemo(dict):
    """Ids of texts as little-endian unsigned 32-bit integers.

    ``tokenizer`` is a byte-level BPE tokenizer of the tokenizers library. The
    dictionary maps words to their ids; once it takes about ``max_bytes`` it starts
    anew, so its size is bounded whatever the corpus holds. A key is a word after
    a space (without that space), a line break and the word after it, or a
    carriage return before any other piece.
    """

    def __init__(self, tokenizer, max_bytes: int = 200 << 20):
        super().__init__()
        # Strings of special tokens in a text are ordinary text.
        tokenizer.encode_special_tokens = True
        tokenizer.model._resize_cache(0)
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        self.max_bytes, self.bytes = max_bytes, 0
        self.characters = dict(enumerate(byte_characters()))
        self.marks: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        if len(text) <= PART_CHARS:
            return self._encode_part(text)
        parts, at = [], 0
        while at < len(text):
            cut = _SAFE_CUT.search(text, at + PART_CHARS)
            end = cut.start() if cut else len(text)
            parts.append(self._encode_part(text[at:end]))
            at = end
        return b"".join(parts)

    def _encode_part(self, text: str) -> bytes:
        if self.bytes > self.max_bytes:
            self.clear()
            self.bytes = 0
        # Words parted by single spaces or line breaks need no pattern.
        if text and text.split() == text.replace("\n", " ").split(" "):
            first, *keys = text.replace("\n", " \n").split(" ")
            return self["\r" + first] + b"".join(map(self.__getitem__, keys))
        return b"".join([self["\r" + piece] for piece in _PIECE.findall(text)])

    def __missing__(self, key: str) -> bytes:
        piece = key[1:] if key[0] == "\r" else key if key[0] == "\n" else " " + key
        plain = _PLAIN.fullmatch(piece)
        if plain:
            line, word, marks = plain.groups()
            ids = self._marks(line) + self._word(word) + self._marks(marks)
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        self[key] = ids
        self.bytes += _ENTRY_BYTES + 4 * len(key) + len(ids)
        return ids

    def _word(self, piece: str) -> bytes:
        ids = [t.id for t in self.tokenize(piece.encode().decode("latin-1").translate(self.characters))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _marks(self, marks: str) -> bytes:
        if marks not in self.marks:
            if len(self.marks) > 10_000:
                self.marks = {"": b""}
            self.marks[marks] = self._word(marks)
        return self.marks[marks]
