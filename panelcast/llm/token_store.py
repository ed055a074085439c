"""Compact files of token ids.

Ids are written with one canonical, length-limited Huffman code built from
their counts over the whole corpus.  A store is a folder of two Parquet
tables:

* ``lengths`` (id, length): the code length of every id, which fixes the code;
* ``blocks``: independent runs of whole documents in ascending id order.  A
  block holds its documents' ids and token counts, the coded ``bits``, and the
  bit offset of every ``CHECKPOINT``-th token.  ``shard`` and ``start`` (tokens
  before it in its shard) give its place.

A reader looks up each code in a table of all ``LONGEST`` -bit patterns.  It
starts at all checkpoints of a block at once, so decoding runs in step over
many places of the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tokens import ID_TYPE, TokenizerFile
from panelcast.session import Stage

LONGEST = 20
CHECKPOINT = 128
BLOCK_TOKENS = 1 << 18
BLOCK_SCHEMA = "shard int, start long, doc_ids array<long>, counts array<int>, checkpoints array<int>, bits binary"


def write_token_store(
    docs: DataFrame, tokenizer: str, path: str, end_id: int | None = 1, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text by the tokenizer file and store the ids at ``path``.

    ``end_id`` is appended to each document.  A null text has no ids of its
    own.  Documents lie in ascending id order, null ids first; repeated ids are
    stored as often as they come, next to each other.  Other columns are
    ignored; an empty table gives a store without blocks.
    """
    spark = docs.sparkSession
    stage = Stage(spark, "token-ids")
    source = TokenizerFile(spark.sparkContext, tokenizer)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    encoded = stage.write(texts.mapInArrow(_encode(source, end_id), "doc_id long, ids binary"), "ids")
    counts = encoded.mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    ids, n = np.asarray(counts["id"], np.int64), np.asarray(counts["n"], np.int64)
    lengths = code_lengths(n, LONGEST)
    code = spark.createDataFrame(pa.table({"id": ids, "length": lengths.astype(np.int32)}))
    code.coalesce(1).write.parquet(f"{path}/lengths")
    shared = spark.sparkContext.broadcast((ids, lengths))
    (
        encoded.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(_pack(shared), BLOCK_SCHEMA)
        .write.parquet(f"{path}/blocks")
    )
    stage.drop("ids")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document of the store at ``path``.

    ``ids`` are little-endian unsigned 32-bit integers; ``start`` counts the
    tokens of all documents before this one.
    """
    code = spark.read.parquet(f"{path}/lengths").toArrow()
    shared = spark.sparkContext.broadcast((np.asarray(code["id"], np.int64), np.asarray(code["length"], np.int64)))
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row a shard, of which there are as many as the writing job had partitions.
    tokens = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    size = blocks.groupBy("shard").agg(F.max(F.col("start") + tokens).alias("size")).orderBy("shard").toArrow()
    ends = np.cumsum(np.asarray(size["size"], np.int64))
    before = dict(zip(size["shard"].to_pylist(), [0, *ends.tolist()]))
    return blocks.mapInArrow(_unpack(shared, before), "doc_id long, start long, n_tokens long, ids binary")


def _encode(source: TokenizerFile, end_id: int | None) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = source.encoder()
        end = b"" if end_id is None else np.array([end_id], ID_TYPE).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                found = encoder.encode(part.column(1).cast(pa.binary()).to_pylist())
                ids = pa.array([x + end for x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])

    return encode


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        n = np.bincount(np.frombuffer(b"".join(batch.column(1).to_pylist()), ID_TYPE), minlength=len(total))
        n[: len(total)] += total
        total = n
    ids = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Code lengths of at most ``longest`` bits with the least total size (package-merge).

    A single symbol gets one bit; more than ``2 ** longest`` are refused.
    """
    if len(counts) > 1 << longest:
        raise ValueError("too many symbols for codes of this length")
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    single = counts[order]
    rows = []  # of each level: which entries are packages, in order of weight
    packages = np.empty(0, np.int64)
    for _ in range(longest):
        weight = np.concatenate([single, packages])
        sort = np.argsort(weight, kind="stable")
        rows.append(sort >= len(single))
        weight = weight[sort][: len(weight) // 2 * 2]
        packages = weight[::2] + weight[1::2]
    lengths = np.zeros(len(counts), np.int64)
    take = 2 * len(counts) - 2
    for packed in reversed(rows):
        n_packages = int(packed[:take].sum())
        lengths[order[: take - n_packages]] += 1
        take = 2 * n_packages
    return lengths


def canonical_codes(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids by code order, with their lengths and codes: shorter codes first, then smaller ids."""
    order = np.lexsort((ids, lengths))
    lengths = lengths[order]
    step = 1 << (LONGEST - lengths)
    return ids[order], lengths, (np.cumsum(step) - step) >> (LONGEST - lengths)


def _pack(shared) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, codes = canonical_codes(*shared.value)
        size = int(ids.max(initial=0)) + 1
        length_of, code_of = np.zeros(size, np.int64), np.zeros(size, np.uint64)
        length_of[ids], code_of[ids] = lengths, codes
        names, streams, held, start = [], [], 0, 0
        shard = 0

        def block() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(streams), ID_TYPE)
            counts = [len(s) // ID_TYPE.itemsize for s in streams]
            bits, marks = encode_bits(tokens, length_of, code_of)
            columns = [[shard], [start], [names], [counts], [marks], [bits]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, BLOCK_TYPES)], BLOCK_NAMES)

        for batch in batches:
            for name, stream, shard in zip(*(batch.column(i).to_pylist() for i in range(3))):
                names.append(name)
                streams.append(stream)
                held += len(stream) // ID_TYPE.itemsize
                if held >= BLOCK_TOKENS:
                    yield block()
                    names, streams, held, start = [], [], 0, start + held
        if names:
            yield block()

    return pack


BLOCK_NAMES = ["shard", "start", "doc_ids", "counts", "checkpoints", "bits"]
BLOCK_TYPES = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]


def encode_bits(tokens: np.ndarray, length_of: np.ndarray, code_of: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``tokens`` end to end, highest bit first, and the bit offset of every checkpoint."""
    n = length_of[tokens]
    at = np.cumsum(n) - n
    total = int(n.sum())
    words = np.zeros(total // 64 + 2, np.uint64)
    if len(tokens):
        code = code_of[tokens] << (64 - n).astype(np.uint64)  # left-aligned
        word, shift = at >> 6, (at & 63).astype(np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.bitwise_or.reduceat(code >> shift, first)
        over = np.flatnonzero((at & 63) + n > 64)  # at most one code crosses into each next word
        words[word[over] + 1] |= code[over] << (np.uint64(64) - shift[over])
    return words.astype(">u8").tobytes()[: (total + 7) // 8], at[::CHECKPOINT].astype(np.int32)


def decode_bits(bits: bytes, marks: np.ndarray, n_tokens: int, table: np.ndarray) -> np.ndarray:
    """The ids of a block; ``table`` has id and length for every pattern of ``LONGEST`` bits."""
    data = np.frombuffer(bits + bytes(8), np.uint8).astype(np.uint32)
    # The 32 bits from each byte on; a pattern begins within their first eight.
    window = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
    at = marks.astype(np.int64)
    out = np.zeros((CHECKPOINT, len(at)), np.uint32)
    last = len(window) - 1
    for i in range(CHECKPOINT):
        pattern = (window[np.minimum(at >> 3, last)] << (at & 7).astype(np.uint32)) >> (32 - LONGEST)
        entry = table[pattern]
        out[i] = entry >> 8
        at += entry & 255
    return out.T.reshape(-1)[:n_tokens]


def decoding_table(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    ids, lengths, _ = canonical_codes(ids, lengths)
    table = np.repeat((ids << 8) | lengths, 1 << (LONGEST - lengths))
    return np.append(table, np.ones((1 << LONGEST) - len(table), np.int64))


def _unpack(shared, before: dict[int, int]) -> Callable:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(*shared.value)
        for batch in batches:
            for b in range(batch.num_rows):
                shard, start, names, counts, marks, bits = (batch.column(i)[b] for i in range(6))
                first = before[shard.as_py()] + start.as_py()
                counts = np.asarray(counts.values, np.int64)
                tokens = decode_bits(bits.as_py(), np.asarray(marks.values), int(counts.sum()), table)
                ends = np.cumsum(counts)
                data = pa.py_buffer(tokens.astype("<u4").tobytes())
                offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int32).tobytes())
                ids = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, data])
                columns = [names.values, pa.array(first + ends - counts), pa.array(counts), ids]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    return unpack
