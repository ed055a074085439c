"""Byte-level BPE encoding and decoding from a local rank file.

Long texts are encoded in stretches that begin at a blank after a character
that is not white space.  No match of the split pattern reaches over such a
place, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 100_000
SAFE_START = re.compile(r"(?<=\S) ")


class RankFile:
    """A rank file (base64 token and rank a line), read once and shipped to the workers."""

    def __init__(self, sc: SparkContext, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as f:
            self._content = sc.broadcast(f.read())
        self._key = path, pattern

    def encoding(self):
        if self._key not in _ENCODINGS:
            import tiktoken

            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, self._content.value.splitlines())}
            _ENCODINGS[self._key] = tiktoken.Encoding(
                self._key[0], pat_str=self._key[1], mergeable_ranks=ranks, special_tokens={}
            )
        return _ENCODINGS[self._key]


_ENCODINGS: dict = {}


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only where no match can reach over."""
    at = 0
    while len(text) - at > size:
        safe = SAFE_START.search(text, at + size)
        if not safe:
            break
        yield text[at : safe.start()]
        at = safe.start()
    yield text[at:]


def encode_texts(docs: DataFrame, ranks: RankFile, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids array<int>) of every row; a null text has no ids.

    Special tokens written in a text are ordinary text.  Repeated rows and null
    ids are kept; other columns are ignored.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _encode(ranks), "doc_id long, ids array<int>"
    )


def decode_ids(encoded: DataFrame, ranks: RankFile) -> DataFrame:
    """``encoded`` (doc_id, ids) with ``decoded``, the raw bytes of the ids; null ids give null."""
    return encoded.select("doc_id", "ids").mapInArrow(_decode(ranks), "doc_id long, ids array<int>, decoded binary")


def _encode(ranks: RankFile) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = ranks.encoding()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [
                    list(chain.from_iterable(map(encoding.encode_ordinary, stretches(t or ""))))
                    for t in part.column(1).to_pylist()
                ]
                ids = pa.array(found, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return encode


def _decode(ranks: RankFile) -> Callable:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = ranks.encoding()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [None if x is None else encoding.decode_bytes(x) for x in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return decode
