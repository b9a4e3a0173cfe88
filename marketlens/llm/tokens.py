"""Token ids of whole texts, with the work remembered by word.

Encoding a text costs far more than looking up a word. A tokenizer whose
pre-tokenizer drops white space encodes the parts between spaces and line ends
independently of each other, so their ids are kept by part and joined.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from marketlens.llm.worker_memory import remember_for

REMEMBERED_PARTS = 400_000

#: Letters, then ASCII signs up to the end: the two sides are encoded independently.
_WORD_AND_SIGNS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]*)")
#: Below this character, lower-casing letter by letter and in context agree.
_SIMPLE_CASE_END = "ɐ"


def read_tokenizer(path: str) -> str:
    """Text of a tokenizer file, to hand to executors that may not have the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder(dict):
    """Ids of text parts as little-endian bytes of ``dtype``, computed when first asked for."""

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.dtype = np.dtype("<u2" if self.vocabulary <= 1 << 16 else "<u4")
        self._format = {2: "<%dH", 4: "<%dI"}[self.dtype.itemsize]
        self._words: dict[str, bytes] = {}

    def _packed(self, ids: list[int]) -> bytes:
        # For the few ids of one word, this takes a fraction of the time of an array.
        return struct.pack(self._format % len(ids), *ids)

    def _encode(self, part: str) -> bytes:
        known = self._words.get(part)
        if known is None:
            if len(self._words) >= REMEMBERED_PARTS:
                self._words.clear()
            if part.isascii():
                # Lower-case ASCII letters, or signs alone, are one piece that normalizing leaves as it is.
                ids = [token.id for token in self.tokenizer.model.tokenize(part)]
            else:
                ids = self.tokenizer.encode(part, add_special_tokens=False).ids
            known = self._words[part] = self._packed(ids)
        return known

    def __missing__(self, part: str) -> bytes:
        match = _WORD_AND_SIGNS.fullmatch(part)
        word = match[1].lower() if match else ""
        # A letter that lower-cases to a letter and a mark joins that mark to the signs behind it.
        if word and (part.isascii() or word.isalpha() and max(match[1]) < _SIMPLE_CASE_END):
            ids = self._encode(word)
            if match[2]:
                ids += self._encode(match[2])
        else:
            ids = self._packed(self.tokenizer.encode(part, add_special_tokens=False).ids)
        if len(self) >= REMEMBERED_PARTS:
            self.clear()
        self[part] = ids
        return ids

    def encode(self, text: str | None, end_id: int) -> bytes:
        """Ids of the whole text and then ``end_id``; a null text is empty."""
        parts = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, parts)) + self._packed([end_id])


_encoder = lru_cache(maxsize=1)(WordEncoder)


def word_encoder(definition: str) -> WordEncoder:
    """The worker's encoder for a tokenizer, shared by the tasks that it runs."""
    remember_for("token ids", _encoder.cache_clear)
    return _encoder(definition)
