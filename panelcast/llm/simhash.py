"""SimHash near-duplicate groups through a Gray-ordered hierarchical index.

Distinct fingerprints that differ in at most ``d`` of 64 bits agree on at
least two of ``d + 2`` bit blocks, so they are dealt out once for each pair of
blocks.  The fingerprints that share such a pair are sorted by Gray rank and
summarised in a tree whose nodes hold the bits common to all below them; two
nodes are compared further only while their common bits differ in at most
``d`` places, and joined as a whole when no two of their members can differ in
more.  Links leave a task as one star per local group, never as all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components, merge_labels
from panelcast.llm.texts import values
from panelcast.session import Stage

SEED = 42
FAN_OUT = 16
PAIRS_AT_ONCE = 1 << 20
# Fingerprints compared within one task; more with equal blocks are dealt to several.
LARGE_GROUP = 1 << 16


def fingerprint(text: Column, words: int = 4) -> Column:
    """The 64-bit SimHash of a text as a signed long; a null or blank text has 0.

    Features are the shingles of ``words`` words, repeats included, in lower
    case (A-Z only), joined by single spaces; a shorter text is one shingle.  A
    bit is set if it is set in more than half of the shingles' XXH64 values.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([_simhash(t, words) for t in values(texts, pa.binary())], pa.int64())

    return simhash(text)


def _simhash(text: bytes | None, words: int) -> int:
    w = text.lower().split() if text else []
    if not w:
        return 0
    shingles = map(b" ".join, zip(*(w[i:] for i in range(words)))) if len(w) >= words else [b" ".join(w)]
    digest = xxhash.xxh64_intdigest
    h = np.array([digest(s, SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(h), 8192):
        bits = np.unpackbits(h[at : at + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(h), bitorder="little").view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, max_bits: int = 4, words: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest id reachable over links
    of any documents.  Texts without a word share the fingerprint 0 and are
    linked like any other.  Repeated rows are returned as often as they come; a
    row without an id is returned and links others, but never names a group
    (a group of only such rows has a null ``component_id``).  Other columns
    are ignored; an empty table gives an empty result.
    """
    stage = Stage(docs.sparkSession, "near-duplicates")
    marked = stage.write(
        docs.select(F.col(id_col).cast("long").alias("doc_id"), fingerprint(F.col(text_col), words).alias("f")), "fingerprints"
    )
    distinct = stage.write(marked.groupBy("f").agg(F.min("doc_id").alias("first")), "distinct")
    groups = connected_components(similar_fingerprints(distinct.select("f"), max_bits), stage)
    placed = distinct.join(groups, distinct.f == groups.node, "left").withColumn("root", F.coalesce("component", "f"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stage.write(placed.select("f", "root").join(smallest, "root").select("f", "component_id"), "named")
    return marked.join(named, "f").select(
        "doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id"
    )


def similar_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``f`` within ``max_bits`` bits
    of each other, directly or over others."""
    if not 0 <= max_bits <= 62:
        raise ValueError("max_bits must lie between 0 and 62")
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.array(a | b, np.uint64).astype(np.int64)) for a, b in combinations(blocks, 2)]
    dealt = distinct.select(
        "f", F.explode(F.array(*[F.struct(F.lit(i).alias("m"), F.col("f").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)])).alias("k")
    ).select("f", "k.m", "k.key")
    # A large group is cut in parts, and each two parts meet in a task of their own.
    large = dealt.groupBy("m", "key").count().where(F.col("count") > LARGE_GROUP)
    parts = F.coalesce(F.ceil(F.col("count") / LARGE_GROUP), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("f"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(own, j) * F.col("parts") + F.greatest(own, j))
    return (
        dealt.join(large, ["m", "key"], "left")
        .withColumn("parts", parts)
        .select("f", F.explode(meets).alias("part"), "m", "key")
        .select("f", F.xxhash64("m", "key", "part").alias("g"))
        .repartition("g")
        .sortWithinPartitions("g")
        .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long")
    )


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal ``g``; a run cut by a batch's end waits for the next."""
    f, g = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        f = np.concatenate([f, np.asarray(batch.column(0))])
        g = np.concatenate([g, np.asarray(batch.column(1))])
        whole = int(np.searchsorted(g, g[-1])) if len(g) else 0
        if whole:
            yield _linked(f[:whole], g[:whole], max_bits)
            f, g = f[whole:], g[whole:]
    yield _linked(f, g, max_bits)


def _linked(f: np.ndarray, g: np.ndarray, max_bits: int) -> pa.RecordBatch:
    shared = np.zeros(len(g), bool)
    same = g[1:] == g[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    f, g = f[shared], g[shared]
    order = np.lexsort((gray_rank(f.view(np.uint64)), g))
    f = f[order]
    labels = GrayIndex(f.view(np.uint64), g[order]).components(max_bits)
    linked = labels != np.arange(len(f))
    return pa.RecordBatch.from_arrays([pa.array(f[linked]), pa.array(f[labels[linked]])], ["a", "b"])


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The position of each 64-bit code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """A tree over codes sorted by group and Gray rank.

    Level 0 holds the codes; a node above covers up to ``FAN_OUT`` neighbours
    of one group.  ``every`` and ``some`` are the bits set in all and in any of
    the codes below a node; where they agree, the bit is common to all.
    """

    def __init__(self, codes: np.ndarray, groups: np.ndarray):
        first = np.arange(len(codes))
        self.levels = [(codes, codes, first, first, first + 1)]  # every, some, first child, first code, end of codes
        while len(groups) and (groups[1:] == groups[:-1]).any():
            starts = np.flatnonzero(np.diff(groups, prepend=groups[0] - 1))
            place = np.arange(len(groups)) - np.repeat(starts, np.diff(np.append(starts, len(groups))))
            child = np.flatnonzero(place % FAN_OUT == 0)
            every, some, _, begin, end = self.levels[-1]
            last = np.append(child[1:], len(groups)) - 1
            self.levels.append((np.bitwise_and.reduceat(every, child), np.bitwise_or.reduceat(some, child), child, begin[child], end[last]))
            groups = groups[child]

    def components(self, max_bits: int) -> np.ndarray:
        """For each code the first code it is connected to over differences of at most ``max_bits``."""
        labels = np.arange(len(self.levels[0][0]))
        top = len(self.levels) - 1
        roots = np.arange(len(self.levels[top][0]))
        waiting = [(top, roots, roots)]
        while waiting:
            level, a, b = waiting.pop()
            every, some, child, begin, end = self.levels[level]
            children = np.diff(child, append=len(self.levels[max(level - 1, 0)][0]))
            if len(a) > 1 and (children[a] * children[b]).sum() > PAIRS_AT_ONCE:
                half = len(a) // 2
                waiting += [(level, a[:half], b[:half]), (level, a[half:], b[half:])]
                continue
            common = ~(every[a] ^ some[a]) & ~(every[b] ^ some[b])
            near = np.bitwise_count((every[a] ^ every[b]) & common) <= max_bits
            a, b = a[near], b[near]
            whole = np.bitwise_count((some[a] | some[b]) ^ (every[a] & every[b])) <= max_bits
            x, y = begin[a[whole]], begin[b[whole]]
            own = a[whole][a[whole] == b[whole]]
            members = _ranges(begin[own], end[own])
            labels = merge_labels(labels, np.concatenate([x, members]), np.concatenate([y, np.repeat(begin[own], end[own] - begin[own])]))
            a, b = a[~whole], b[~whole]
            if level and len(a):
                na, nb = children[a], children[b]
                pair = np.repeat(np.arange(len(a)), na * nb)
                at = _ranges(np.zeros(len(a), np.int64), na * nb)
                left, right = child[a][pair] + at // nb[pair], child[b][pair] + at % nb[pair]
                once = left <= right
                waiting.append((level - 1, left[once], right[once]))
        return labels


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All integers of the ranges [start, end), one range after the other."""
    n = end - start
    return np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
