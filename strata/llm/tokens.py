"""Token ids of whole texts, with one tokenizer call for each distinct word of a worker.

Word tokenizers never join text across white space, so a text's ids are those of its words in turn.
``Encoder`` keeps the ids of words it has met and asks the tokenizer only for new ones. Texts whose
white space or special tokens could be read otherwise go to the tokenizer whole.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

CACHED_WORDS = 1_000_000

_UNITS = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_OTHER_SPACE = "\t\r\v\f\x85\xa0     　" + "".join(map(chr, range(0x2000, 0x200B)))
_encoders: dict[str, Encoder] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The contents of a tokenizer file in ``folder`` (by default the one named by ``TOKENIZER_DIR``)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class _Known(dict):
    """Ids by word; forgets all when full, which frequent words soon make up for."""

    def __init__(self, encode, marks: dict[str, bytes]):
        super().__init__()
        self.encode, self.marks = encode, marks

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in self.marks and word[-2:-1].isalpha():  # a mark after a letter is a token of its own
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self.encode(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids


class Encoder:
    """Texts to little-endian ids of ``dtype``, as ``encode(text, add_special_tokens=False)`` gives them."""

    def __init__(self, content: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.code = "H" if self.dtype.itemsize == 2 else "I"
        self.special = {t.content[0] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.drops_space = self._whole(" a") == self._whole("a")
        self.space = "" if self.drops_space else self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        marks = {mark: self._whole(mark) for mark in ",."}
        self.alone = _Known(self._word, marks)
        self.spaced = _Known(lambda word: self._word(word if word[0] == "\n" else " " + word), marks)

    @classmethod
    def of(cls, content: str) -> Encoder:
        """The encoder of this worker process for a tokenizer file's contents."""
        key = hashlib.sha1(content.encode()).hexdigest()
        if key not in _encoders:
            _encoders[key] = cls(content)
        return _encoders[key]

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def _word(self, word: str) -> bytes:
        t = self.tokenizer
        text = t.normalizer.normalize_str(word) if t.normalizer else word
        if text.isascii() and text.lstrip(" ").isalpha():  # a single piece
            pieces = [text.replace(" ", self.space)]
        else:
            pieces = [piece for piece, _ in t.pre_tokenizer.pre_tokenize_str(text)]
        return array(self.code, [x.id for piece in pieces for x in t.model.tokenize(piece)]).tobytes()

    def __call__(self, text: str) -> bytes:
        if any(c in text for c in self.special) or any(c in text for c in _SEPARATORS):
            return self._whole(text)
        if self.drops_space:
            return b"".join(map(self.alone.__getitem__, text.split()))
        if any(c in text for c in _OTHER_SPACE):
            return self._whole(text)
        if not text or text[0] in " \n" or text[-1] in " \n" or any(x in text for x in ("  ", " \n", "\n ", "\n\n")):
            return b"".join(map(self.alone.__getitem__, _UNITS.findall(text)))
        first, *rest = text.replace("\n", " \n").split(" ")
        return self.alone[first] + b"".join(map(self.spaced.__getitem__, rest))


def ids_crc32(ids: Column | str, dtype: str) -> Column:
    """Unsigned crc32 of token ids stored as ``dtype``, taken over them as little-endian 32-bit integers."""

    @F.pandas_udf("long")
    def crc(values: pd.Series) -> pd.Series:
        return values.map(lambda x: zlib.crc32(np.frombuffer(x, dtype).astype("<u4")))

    return crc(ids)
