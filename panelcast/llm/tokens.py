"""Token ids of whole texts by a tokenizer file, word by word.

The tokenizer drops white space, takes letters and marks apart and never joins
two words, so the ids of a text are the ids of its words in turn.  Each task keeps the ids of
the words it has met, which spares most of the encoding work.
"""

from __future__ import annotations

from array import array
from unicodedata import is_normalized

import numpy as np
from pyspark import SparkContext

# Ids in memory and in intermediate tables; vocabularies beyond 65,536 ids are refused.
ID_TYPE = np.dtype("<u2")
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64
MARKS = ".,;:!?%&*#$"


class TokenizerFile:
    """A tokenizer file, read once and shipped to the workers.

    Only for tokenizers that drop white space and encode each word by itself.
    """

    def __init__(self, sc: SparkContext, path: str):
        with open(path, "rb") as f:
            self._content = sc.broadcast(f.read())

    def encoder(self) -> WordEncoder:
        """An encoder for one task; its memory is free again for what the worker does next."""
        return WordEncoder(self._content.value)


class WordEncoder(dict):
    """The ids of each word, found when it is first asked for."""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = t = Tokenizer.from_str(content.decode())
        t.encode_special_tokens = True
        if t.get_vocab_size() > np.iinfo(ID_TYPE).max + 1:
            raise ValueError("the vocabulary has ids beyond 16 bits")
        self._letters = _Letters(t)

    def encode(self, texts: list[bytes | None]) -> list[bytes]:
        """The ids of each UTF-8 text as little-endian integers of ``ID_TYPE``; a null has none."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return [b"".join(map(self.__getitem__, t.split())) if t else b"" for t in texts]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        core = text.rstrip(MARKS)
        if core and core != text and core[-1].isalpha():  # letters and marks are pieces apart
            ids = self[core.encode()] + self[text[len(core) :].encode()]
        else:
            ids = array("H", self._ids_of(text)).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = ids
        return ids

    def _ids_of(self, text: str) -> list[int]:
        """A word of letters is one piece and goes straight to the model, which spares most of the time."""
        if text.isalpha() and is_normalized("NFC", text):
            try:
                return [t.id for t in self._tokenizer.model.tokenize(text.translate(self._letters))]
            except ValueError:
                pass
        return self._tokenizer.encode(text, add_special_tokens=False).ids


class _Letters(dict):
    """How the tokenizer hands each letter to its model; refuses a letter that it does not keep as one piece."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        pieces = self._tokenizer.pre_tokenizer.pre_tokenize_str(self._tokenizer.normalizer.normalize_str(chr(letter)))
        if len(pieces) != 1:
            raise ValueError(f"no single piece: {chr(letter)!r}")
        self[letter] = pieces[0][0]
        return self[letter]
