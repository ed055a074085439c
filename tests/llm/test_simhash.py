import random
import re

import numpy as np
import pytest
import xxhash

from panelcast.llm.components import connected_components
from panelcast.llm.simhash import GrayIndex, gray_rank, near_duplicate_groups, similar_fingerprints
from panelcast.session import Stage
from tests.llm.rows import frame, odd_rows, prose, row


def simhash(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not w:
        return 0
    s = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))]
    h = [xxhash.xxh64_intdigest(x.encode(), 42) for x in s]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def groups(codes, bits):
    """The smallest linked index of every code, by comparing all pairs."""
    label = list(range(len(codes)))
    for i, a in enumerate(codes):
        for j in range(i):
            if (a ^ codes[j]).bit_count() <= bits and label[i] != label[j]:
                lo, hi = sorted((label[i], label[j]))
                label = [lo if x == hi else x for x in label]
    return label


def clustered(n, seed=1):
    r = random.Random(seed)
    centres = [r.getrandbits(64) for _ in range(n // 8)]
    codes = {0, 2**64 - 1, *centres}
    while len(codes) < n:
        c = r.choice(centres)
        for _ in range(r.randint(1, 7)):
            c ^= 1 << r.randrange(64)
        codes.add(c)
    return sorted(codes)


@pytest.mark.parametrize("bits", [0, 1, 4])
def test_gray_index_finds_the_groups_of_all_pairs(bits):
    codes = clustered(600)
    found = np.array(codes, np.uint64)
    found = found[np.argsort(gray_rank(found))]
    got = GrayIndex(found, np.zeros(len(found), np.int64)).components(bits)
    assert got.tolist() == groups(found.tolist(), bits)


def test_gray_neighbours_differ_in_one_bit():
    i = np.arange(1000, dtype=np.uint64)
    assert (gray_rank(i ^ (i >> np.uint64(1))) == i).all()


def test_links_over_tables_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("panelcast.llm.simhash.LARGE_GROUP", 5)  # the large-group path too
    codes = clustered(500, 3)
    df = spark.createDataFrame([(int(np.uint64(c).astype(np.int64)),) for c in codes], "f long")
    links = connected_components(similar_fingerprints(df, 4), Stage(spark, "t"))
    label = {int(np.int64(r.node).astype(np.uint64)): r.component for r in links.collect()}
    want = groups(codes, 4)
    assert len({(w, label.get(c, c)) for c, w in zip(codes, want)}) == len(set(want))


def test_documents(spark):
    base = prose(1, 300)
    near = base.replace("\n", " extra\n", 1)
    rows = [row(10, base), row(4, near), row(7, base.upper()), row(8, prose(2, 50)), *odd_rows()]
    got = near_duplicate_groups(frame(spark, rows)).collect()
    assert len(got) == len(rows)
    named = [(r[0], simhash(r[1])) for r in rows]
    label = groups([f for _, f in named], 4)
    first = {k: min((i for (i, _), x in zip(named, label) if x == k and i is not None), default=None) for k in label}
    want = sorted((str(i), f"{f:016x}", str(first[k])) for (i, f), k in zip(named, label))
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == want


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 200)] + [(500, 501), (7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links, Stage(spark, "t")).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_empty(spark):
    assert near_duplicate_groups(frame(spark, [])).count() == 0
