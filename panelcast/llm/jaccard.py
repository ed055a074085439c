"""Documents that share most of their word runs, joined by adaptive prefixes.

Each document is the set of hashes of its runs of words.  Put in one order,
two sets that share ``t`` members share ``l`` of them among the first
``n - t + l`` of each, for every ``l``.  All sets begin with a short prefix and few
shared members asked for.  Where the members that a set shares with others
promise many candidates, its prefix is lengthened and as many more must be
shared: of these the most common don't count, so that two similar sets still
meet in one of the rarest.

Sets that meet are candidates.  They are only joined to the first that meets
there, never in pairs, and each group of candidates is then compared whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components, merge_labels
from panelcast.llm.texts import values
from panelcast.operators.lookup import bounded_broadcast
from panelcast.session import Stage

# Sixteenths of the shared members that a prefix leaves out, from the shortest prefix to the whole set.
LEFT_OUT = (15, 12, 0)
# Sets with no more expected candidates are not worth a longer prefix.
CHEAP = 50
# Members compared within one task; larger groups are dealt to several.
LARGE_GROUP = 1 << 21


def similar_documents(
    docs: DataFrame, min_percent: int = 80, words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    A document's shingles are its distinct runs of ``words`` words in lower case
    (A-Z only); a shorter text is one shingle.  Two documents are linked if they
    share at least ``min_percent`` per cent of the shingles that either has.
    ``component_id`` is the smallest id reachable over links, its own included.

    A null text or one without a word has no shingles and no links.  Repeated
    rows and rows that repeat an id are each returned.  A row without an id is
    returned and links others, but never names a group.  Texts are taken whole,
    other columns are ignored, and an empty table gives an empty result.
    """
    stage = Stage(docs.sparkSession, "similar-documents")
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    short = _sets(F.col("text"), words, min_percent, LEFT_OUT[0])
    marked = stage.write(texts.select("doc_id", short.alias("set")).select("doc_id", "set.*"), "marked")
    # Equal sets are one from here on.
    distinct = marked.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.any_value("n").alias("n"), F.any_value("members").alias("members"))
    sets = stage.write(distinct.withColumn("set", F.monotonically_increasing_id()), "sets")
    marked = stage.write(marked.select("doc_id", "n", "digest"), "named")
    stage.drop("marked")

    met = stage.write(_meeting(sets, min_percent, LEFT_OUT[0]), "met-0")
    links = [_first_links(met, last=False)]
    # Only sets that may have a partner are needed whole.
    chosen = sets.join(met.select("set"), "set", "left_semi").select("digest", "set", "first_id")
    chosen = stage.write(chosen, "chosen")
    ids = bounded_broadcast(chosen.select(F.coalesce("first_id", F.lit(0)).alias("id")))
    again = texts.join(ids, F.coalesce("doc_id", F.lit(0)) == F.col("id"), "left_semi")
    whole = again.select(_sets(F.col("text"), words, min_percent, 0).alias("set")).select("set.*").dropDuplicates(["digest"])
    whole = stage.write(whole.join(chosen, "digest").select("set", "n", "members"), "whole")
    for level, left_out in enumerate(LEFT_OUT[1:], 1):
        dear = whole.join(met.where(F.col("candidates") > CHEAP).select("set"), "set", "left_semi")
        met = stage.write(_meeting(dear, min_percent, left_out), f"met-{level}")
        links.append(_first_links(met, last=left_out == 0))

    found = links[0].union(links[1]).union(links[2])
    groups = connected_components(found, stage)
    similar = _compared(whole, groups, min_percent)
    linked = connected_components(similar, stage)
    placed = sets.select("set", "digest", "first_id").join(linked, F.col("set") == F.col("node"), "left")
    placed = placed.withColumn("root", F.coalesce("component", "set"))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stage.write(placed.select("digest", "root").join(smallest, "root").select("digest", "component_id"), "classes")
    stage.drop("whole", "sets", "chosen", *[f"met-{i}" for i in range(len(LEFT_OUT))])
    return marked.select("doc_id", "n", "digest").join(classes, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def _needed(n, min_percent: int):
    """How many members two similar sets share at least, if one has ``n``."""
    return (n * min_percent + 99) // 100


def _sets(text: Column, words: int, min_percent: int, left_out: int) -> Column:
    """A struct of the number of shingles, a digest of them all and the first of them in order."""

    @F.arrow_udf("n long, digest binary, members array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        n, digests, kept = [], [], []
        for t in values(texts, pa.binary()):
            found = shingles(t, words)
            n.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found))
            kept.append(found[: len(found) - _needed(len(found), min_percent) * left_out // 16].copy())
        offsets = np.cumsum([0, *map(len, kept)])
        members = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *kept])))
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(digests, pa.binary()), members], ["n", "digest", "members"])

    return sets(text)


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of words."""
    w = text.lower().split() if text else []
    if not w:
        return np.empty(0, np.int64)
    h = np.fromiter(map(xxhash.xxh64_intdigest, w), np.uint64, len(w))
    size = min(words, len(w))
    mixed = np.full(len(w) - size + 1, size, np.uint64)
    for i in range(size):
        mixed = (mixed ^ h[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def _meeting(sets: DataFrame, min_percent: int, left_out: int) -> DataFrame:
    """(set, members, candidates): the members in which a set may meet a similar one, and how many others have them.

    Of its prefix these are the rarest ``n - t + 1``; sets that are alone with all of them drop out.
    """
    needed = F.floor((F.col("n") * min_percent + 99) / 100)
    length = F.col("n") - F.floor(needed * left_out / 16)
    posted = sets.select("set", "n", F.explode(F.slice("members", F.lit(1), length.cast("int"))).alias("member"))
    shared = posted.groupBy("member").agg(F.count("*").alias("times")).where("times > 1")
    own = posted.join(shared, "member").groupBy("set", "n").agg(F.sort_array(F.collect_list(F.struct("times", "member"))).alias("shared"))
    rarest = F.greatest(F.size("shared") + F.col("n") - needed + 1 - length, F.lit(0)).cast("int")
    kept = own.select("set", F.slice("shared", F.lit(1), rarest).alias("kept")).where(F.size("kept") > 0)
    candidates = F.aggregate("kept", F.lit(0).cast("long"), lambda sum_, x: sum_ + x["times"] - 1)
    return kept.select("set", F.col("kept.member").alias("members"), candidates.alias("candidates"))


def _first_links(met: DataFrame, last: bool) -> DataFrame:
    """Links (a, b) from each set to the first that it meets; sets that go on to a longer prefix only link where others stay."""
    stays = F.lit(True) if last else F.col("candidates") <= CHEAP
    places = met.select("set", stays.alias("stays"), F.explode("members").alias("member"))
    first = places.groupBy("member").agg(F.min("set").alias("b"), F.bool_or("stays").alias("used"), F.count("*").alias("times"))
    return places.join(first.where("used and times > 1"), "member").where("set != b").select(F.col("set").alias("a"), "b").distinct()


def _compared(whole: DataFrame, groups: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each group of candidates."""
    members = whole.join(groups, whole.set == groups.node).select("set", "members", "component", (F.col("n") + 32).alias("weight"))
    # A large group is cut in parts, and each two parts meet in a task of their own.
    large = members.groupBy("component").agg(F.sum("weight").alias("total")).where(F.col("total") > LARGE_GROUP)
    parts = F.coalesce(F.ceil(F.col("total") / LARGE_GROUP), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.least(own, j) * F.col("parts") + F.greatest(own, j))
    return (
        members.join(large, "component", "left")
        .withColumn("parts", parts)
        .select("set", "members", "component", F.explode(meets).alias("part"))
        .repartition("component", "part")
        .sortWithinPartitions("component", "part")
        .mapInArrow(_similar(min_percent), "a long, b long")
    )


def _similar(min_percent: int) -> Callable:
    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares each run of rows of one group and part; a run may span batches."""
        held: list[tuple[int, np.ndarray]] = []
        group = None
        for batch in batches:
            names, groups = batch.column(0).to_pylist(), list(zip(*(batch.column(c).to_pylist() for c in (2, 3))))
            offsets, all_members = np.asarray(batch.column(1).offsets), np.asarray(batch.column(1).values)
            for i, name in enumerate(names):
                if groups[i] != group:
                    yield _linked(held, min_percent)
                    held, group = [], groups[i]
                held.append((name, all_members[offsets[i] : offsets[i + 1]].copy()))
        yield _linked(held, min_percent)

    return similar


def _linked(held: list[tuple[int, np.ndarray]], min_percent: int) -> pa.RecordBatch:
    names = np.array([name for name, _ in held], np.int64)
    labels = similar_sets([members for _, members in held], min_percent)
    linked = labels != np.arange(len(names))
    return pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[labels[linked]])], ["a", "b"])


def similar_sets(sets: list[np.ndarray], min_percent: int) -> np.ndarray:
    """For each set the first that it is connected to over similar ones.

    Sets are compared with all others at once.  Those of the largest connected
    group need no turn of their own: of two sets in different groups, one lies outside it.
    """
    labels, sizes = np.arange(len(sets)), np.array([len(s) for s in sets], np.int64)
    if len(sets) < 2:
        return labels
    _, member = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(member, kind="stable")
    owner = np.repeat(labels, sizes)[order]
    begin = np.append(0, np.cumsum(np.bincount(member)))
    places = np.append(0, np.cumsum(sizes))
    waiting, largest = np.ones(len(sets), bool), 0
    while (turn := np.flatnonzero(waiting & (labels != largest))).size:
        for x in turn.tolist():
            if labels[x] == largest:
                continue
            waiting[x] = False
            own = member[places[x] : places[x + 1]]
            shared = np.bincount(np.concatenate([owner[begin[m] : begin[m + 1]] for m in own.tolist()]), minlength=len(sets))
            near = np.flatnonzero(100 * shared >= min_percent * (sizes + sizes[x] - shared))
            if (labels[near] != labels[x]).any():
                labels = merge_labels(labels, near, np.full(len(near), x))
                largest = int(np.bincount(labels).argmax())
    return labels
