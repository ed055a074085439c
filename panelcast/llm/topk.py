"""Exact top-k inner-product search by distributed histogram selection.

Every candidate is scored against a block of queries.  Each task counts its
scores in histogram bins, the counts are summed over all tasks, and the bin
that holds a query's k-th highest score becomes its next, finer range.  Once
that range is one score wide the k-th value is known exactly; a last pass
keeps the scores at or above it and breaks ties by the smaller id.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import Stage

# Queries held in memory at once, by the driver and by each task.
QUERY_BLOCK = 2048
CHUNK = 1024
BINS = 1024
EXACT_IN_DOUBLE = 2**53


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: float = 256.0,
) -> DataFrame:
    """The ``k`` best candidates of every query, as (query_id, rank, vec_id, score).

    Components are taken as ``floor(scale * x)`` and scores are integer inner
    products.  A query never returns a row with its own id; with fewer than
    ``k`` candidates it returns them all.  Ties go to the smaller id.

    Rows whose id or vector is null, or whose vector holds a null or
    non-finite component, take no part.  Vectors of different lengths have no
    score with each other.  An id repeated among the queries asks once, with
    its smallest vector; repeated candidate rows each count.  An empty input
    gives an empty result.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    candidates = _usable(vectors, id_col, vector_col)
    asking = _usable(queries, id_col, vector_col).groupBy("id").agg(F.min("vector").alias("vector"))
    largest = candidates.agg(
        F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.pow(F.floor(x.cast("double") * scale), F.lit(2.0))))
    ).first()[0]
    stage = Stage(spark, "top-k")
    blocks = max(1, math.ceil(asking.count() / QUERY_BLOCK))
    for b in range(blocks):
        block = asking.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow()
        hits = _search_block(candidates, _Block(block, scale), k, scale, math.sqrt(largest or 0.0))
        found = stage.write(hits, "hits")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _usable(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    finite = F.forall(F.col(vector_col), lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return df.where(F.col(id_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )


def _by_length(vectors: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and scaled components of the vectors of each length."""
    lengths = np.asarray(vectors.value_lengths())
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    flat = np.floor(np.asarray(vectors.flatten(), np.float64) * scale)
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        yield rows, flat[starts[rows][:, None] + np.arange(n)]


class _Block:
    """One block of queries with the range that holds each k-th score."""

    def __init__(self, table: pa.Table, scale: float):
        table = table.combine_chunks()
        self.ids = np.asarray(table["id"], np.int64)
        self.groups = {}
        self.norms = np.zeros(len(self.ids))
        if len(self.ids):
            for rows, m in _by_length(table["vector"].chunk(0), scale):
                self.groups[m.shape[1]] = rows, m
                self.norms[rows] = np.sqrt((m * m).sum(1))

    def scores(self, batch: pa.RecordBatch, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Candidate ids, query rows and their scores, a bounded chunk at a
        time; a query's score with its own id is the lowest long."""
        ids = np.asarray(batch.column(0), np.int64)
        for rows, m in _by_length(batch.column(1), scale):
            if m.shape[1] not in self.groups:
                continue
            asked, q = self.groups[m.shape[1]]
            bound = max(1.0, np.abs(m).max(initial=0)) * max(1.0, np.abs(q).max(initial=0)) * max(1, m.shape[1])
            exact = np.float64 if bound < EXACT_IN_DOUBLE else np.int64
            q = q.astype(exact).T
            order = np.argsort(ids[rows], kind="stable")
            own_ids, m = ids[rows][order], m[order]
            for at in range(0, len(m), CHUNK):
                own = own_ids[at : at + CHUNK]
                s = (m[at : at + CHUNK].astype(exact) @ q).astype(np.int64)
                s[own[:, None] == self.ids[asked][None, :]] = np.iinfo(np.int64).min
                yield own, asked, s


def _search_block(candidates: DataFrame, block: _Block, k: int, scale: float, largest: float) -> DataFrame:
    sc = candidates.sparkSession.sparkContext
    n = len(block.ids)
    reach = np.ceil(block.norms * largest).astype(np.int64) + 1
    low, span = -reach, 2 * reach + 1
    wanted = np.full(n, k, np.int64)
    searching = np.ones(n, bool)
    while searching.any():
        width = -(-span // BINS)
        shared = sc.broadcast((block, low, span, wanted, searching))
        counts = candidates.mapInArrow(_histogram(shared, scale), "query int, bin int, n long, wanted long")
        above = Window.partitionBy("query").orderBy(F.desc("bin"))
        located = (
            counts.groupBy("query", "bin")
            .agg(F.sum("n").alias("n"), F.max("wanted").alias("wanted"))
            .withColumn("upto", F.sum("n").over(above))
            .where((F.col("upto") >= F.col("wanted")) & (F.col("upto") - F.col("n") < F.col("wanted")))
            .select("query", "bin", (F.col("upto") - F.col("n")).alias("above"))
            .toArrow()
        )
        q, bin_, over = (np.asarray(located[c], np.int64) for c in ("query", "bin", "above"))
        few = searching.copy()
        few[q] = False
        low[few] = np.iinfo(np.int64).min + 1  # fewer than k candidates: all of them are results
        low[q] += bin_ * width[q]
        wanted[q] -= over
        searching[:] = False
        searching[q[width[q] > 1]] = True
        span[q] = width[q]
    return candidates.mapInArrow(_at_least(sc.broadcast((block, low)), k, scale), "query_id long, vec_id long, score long")


def _histogram(shared, scale: float) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, low, span, wanted, searching = shared.value
        width = -(-span // BINS)
        counts = np.zeros((len(low), BINS), np.int64)
        for batch in batches:
            for _, asked, s in block.scores(batch, scale):
                live = np.flatnonzero(searching[asked])
                rows = asked[live]
                at = s[:, live]
                inside = (at >= low[rows]) & (at < low[rows] + span[rows])
                bins = (np.where(inside, at, low[rows]) - low[rows]) // width[rows]
                flat = (rows * BINS + bins)[inside]
                counts += np.bincount(flat, minlength=counts.size).reshape(counts.shape)
        # Bins below the one with this task's own k-th score cannot hold the overall k-th.
        upto = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
        q, b = np.nonzero((counts > 0) & (upto - counts < wanted[:, None]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(q, pa.int32()), pa.array(b, pa.int32()), pa.array(counts[q, b]), pa.array(wanted[q])],
            ["query", "bin", "n", "wanted"],
        )

    return count


def _at_least(shared, k: int, scale: float) -> Callable:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, low = shared.value
        best = np.empty((0, 3), np.int64)  # query row, score, candidate id
        for batch in batches:
            for own, asked, s in block.scores(batch, scale):
                tied = s == low[asked]
                # Candidates come in id order, so the first k of equal scores are the ones that can stay.
                hit = (s > low[asked]) & (s != np.iinfo(np.int64).min) | tied & (np.cumsum(tied, axis=0) <= k)
                i, j = np.nonzero(hit)
                best = _first(np.concatenate([best, np.stack([asked[j], s[i, j], own[i]], 1)]), k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids[best[:, 0]]), pa.array(best[:, 2]), pa.array(best[:, 1])], ["query_id", "vec_id", "score"]
        )

    return keep


def _first(rows: np.ndarray, k: int) -> np.ndarray:
    """Per query the ``k`` first rows by falling score, then id."""
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    new = np.flatnonzero(np.diff(rows[:, 0], prepend=-1))
    place = np.arange(len(rows)) - np.repeat(new, np.diff(np.append(new, len(rows))))
    return rows[place < k]
