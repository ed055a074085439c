"""Packing of training examples into fixed-length sequences.

A sequence has three limits: tokens, segments (pieces of examples), and tokens
that bear loss.  The next piece is the one whose needs point most nearly where
the sequence has room, by the dot product of both vectors.  When no whole
piece fits, one is cut to fill the gap, so that sequences end full.

Each partition packs its own examples in one pass over them, with a bounded
pool of waiting pieces, and no shuffle.  What is left at a partition's end is
cut into sequences of powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tokens import ID_TYPE, TokenizerFile

POOL = 4096
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_examples(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = 2,
    max_tokens: int = 4096,
    max_segments: int = 512,
    max_loss_tokens: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """One row per piece: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    An example is its prompt (if ``prompt_col`` is given), which bears no loss,
    then its text and ``end_id``, which do.  Every id lies in exactly one piece;
    ``start`` is the piece's place in its example and ``offset`` its place in
    the sequence.  ``ids`` are little-endian unsigned 32-bit integers.

    A null prompt or text counts as empty, so each row gives at least the end
    id.  Repeated rows are packed as often as they come, and null ids are kept.
    Other columns are ignored; an empty table gives an empty result.
    """
    limits = (max_tokens, max_segments, max_loss_tokens)
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    examples = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), prompt.alias("prompt"))
    source = TokenizerFile(docs.sparkSession.sparkContext, tokenizer)
    return examples.mapInArrow(_pack(source, end_id, np.array(limits, np.int64)), PIECES)


class _Waiting:
    """Examples not yet packed: what is left of each, and how much of it bears loss."""

    def __init__(self):
        self.names, self.ids = [], []
        self.start, self.left, self.loss_from = (np.empty(0, np.int64) for _ in range(3))

    def add(self, names: list, ids: list[np.ndarray], loss_from: list[int]) -> None:
        open_ = np.flatnonzero(self.left)
        self.names = [self.names[i] for i in open_] + names
        self.ids = [self.ids[i] for i in open_] + ids
        self.start = np.append(self.start[open_], np.zeros(len(ids), np.int64))
        self.left = np.append(self.left[open_], [len(x) for x in ids]).astype(np.int64)
        self.loss_from = np.append(self.loss_from[open_], loss_from).astype(np.int64)
        self.needs = np.stack([self.left, np.ones_like(self.left), self.loss()])

    def loss(self) -> np.ndarray:
        return np.minimum(self.left, np.maximum(0, self.start + self.left - self.loss_from))

    def take(self, i: int, n: int) -> tuple[int, int, int, int]:
        """The next ``n`` tokens of example ``i``: (example, start, length, tokens with loss)."""
        start = int(self.start[i])
        loss = min(n, max(0, start + n - int(self.loss_from[i])))
        self.start[i] += n
        self.left[i] -= n
        self.needs[0, i] -= n
        self.needs[2, i] -= loss
        return i, start, n, loss


def fill(waiting: _Waiting, room: np.ndarray, limits: np.ndarray, last: bool) -> tuple[list[tuple[int, int, int, int]], bool]:
    """Pieces for a sequence that has ``room`` left, and whether it is then closed.

    Without ``last`` the sequence stays open when the pool runs low, so that
    the next examples can join it.
    """
    pieces = []
    while room[0] and room[1]:
        open_ = waiting.left > 0
        if not open_.any():
            return pieces, last
        fits = open_ & (waiting.needs[0] <= room[0]) & (waiting.needs[2] <= room[2])
        towards = (room / (limits.astype(float) ** 2)) @ waiting.needs
        i = int(np.where(fits if fits.any() else open_, towards, -1.0).argmax())
        n = int(waiting.left[i])
        if not fits[i]:
            prompt_left = max(0, int(waiting.loss_from[i] - waiting.start[i]))
            n = int(min(n, room[0], prompt_left + room[2]))
            if not n:
                break  # no room for loss: only prompts could follow
        piece = waiting.take(i, n)
        pieces.append(piece)
        room -= (n, 1, piece[3])
    return pieces, True


def _pack(source: TokenizerFile, end_id: int, limits: np.ndarray) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = source.encoder()
        waiting, room, held = _Waiting(), limits.copy(), []
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for at in range(0, batch.num_rows, POOL):
                part = batch.slice(at, POOL)
                texts, prompts = (encoder.encode(part.column(c).cast(pa.binary()).to_pylist()) for c in (1, 2))
                end = np.array([end_id], ID_TYPE).tobytes()
                ids = [np.frombuffer(p + t + end, ID_TYPE) for p, t in zip(prompts, texts)]
                waiting.add(part.column(0).to_pylist(), ids, [len(p) // ID_TYPE.itemsize for p in prompts])
                out = []
                while True:
                    pieces, closed = fill(waiting, room, limits, last=False)
                    held += [_cut(waiting, *p[:3]) for p in pieces]
                    if not closed:
                        break
                    out += _placed(held, sequence)
                    sequence, room, held = sequence + 1, limits.copy(), []
                yield _rows(out)
        yield _rows(_powers_of_two(held, sequence, int(limits[0])))

    return pack


def _cut(waiting: _Waiting, i: int, start: int, n: int) -> tuple:
    return waiting.names[i], start, waiting.ids[i][start : start + n], len(waiting.ids[i])


def _placed(pieces: list[tuple], sequence: int) -> list[tuple]:
    """Rows of one sequence, its pieces end to end."""
    rows, offset = [], 0
    for name, start, ids, total in pieces:
        rows.append((name, start, len(ids), ids.astype("<u4").tobytes(), total, sequence, offset))
        offset += len(ids)
    return rows


def _powers_of_two(pieces: list[tuple], sequence: int, longest: int) -> list[tuple]:
    """The last, unfilled sequence cut into sequences whose lengths are powers of two."""
    left = sum(len(p[2]) for p in pieces)
    if left == longest:
        return _placed(pieces, sequence)
    rows, pieces = [], pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        part = []
        while room:
            name, start, ids, total = pieces.pop()
            if len(ids) > room:
                pieces.append((name, start + room, ids[room:], total))
                ids = ids[:room]
            part.append((name, start, ids, total))
            room -= len(ids)
        rows += _placed(part, sequence)
        sequence += 1
    return rows


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
