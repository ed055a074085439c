import random

import numpy as np
import pytest

from panelcast.llm import jaccard
from panelcast.llm.jaccard import similar_documents, similar_sets
from tests.llm.rows import frame, odd_rows, prose, row


def shingle_set(text, words=5):
    w = [x for x in (text or "").encode().lower().split()]
    return {tuple(w[i : i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set()


def groups_by_hand(rows, percent=80):
    """The smallest id of each row's group, from comparing every two sets."""
    sets = [shingle_set(r[1]) for r in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = {}
    for i, r in enumerate(rows):
        ids.setdefault(find(i), []).append(r[0])
    smallest = {k: min((x for x in v if x is not None), default=None) for k, v in ids.items()}
    return sorted(((r[0], len(sets[i]), smallest[find(i)]) for i, r in enumerate(rows)), key=repr)


def edited(text, changes, r):
    w = text.split()
    for _ in range(changes):
        w[r.randrange(len(w))] = r.choice(["new", "words", "here"])
    return " ".join(w)


def corpus(seed):
    """Families of texts around the limit, texts that share a long notice, and short ones."""
    r = random.Random(seed)
    notice = prose(1, 40)
    rows = [row(i, f"{prose(i, r.randint(1, 80))} {notice if i % 3 == 0 else ''}") for i in range(60)]
    for family in range(6):
        base = prose(500 + family, r.choice([6, 9, 30, 120]))
        rows += [row(1000 * (family + 1) + i, edited(base, r.randint(0, 3), r)) for i in range(25)]
    rows += [row(9000 + i, " ".join(prose(77, 12).split()[: i % 12 + 1]).upper()) for i in range(24)]
    r.shuffle(rows)
    return rows


@pytest.mark.parametrize(("seed", "cheap", "large"), [(0, 50, 1 << 21), (1, 0, 1 << 21), (2, 5, 3000)])
def test_groups_equal_those_of_comparing_all_pairs(spark, monkeypatch, seed, cheap, large):
    monkeypatch.setattr(jaccard, "CHEAP", cheap)
    monkeypatch.setattr(jaccard, "LARGE_GROUP", large)
    rows = corpus(seed)
    assert sorted(map(tuple, similar_documents(frame(spark, rows)).collect()), key=repr) == groups_by_hand(rows)


def test_odd_rows(spark):
    rows = odd_rows() + [row(None, prose(3, 50)), row(4, prose(3, 50)), row(9, prose(3, 50)), row(4, "another text of the same id")]
    assert sorted(map(tuple, similar_documents(frame(spark, rows)).collect()), key=repr) == groups_by_hand(rows)
    assert similar_documents(frame(spark, [])).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_groups_within_a_task(seed):
    r = random.Random(seed)
    bases = [r.sample(range(1000), 20) for _ in range(4)]
    sets = [np.unique([x if r.random() < 0.93 else r.randrange(1000) for x in r.choice(bases)]) for _ in range(60)]
    labels = np.arange(60)
    for _ in range(60):
        for i in range(60):
            near = [j for j in range(60) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
            labels[near] = labels[near].min()
    assert (similar_sets(sets, 80) == labels).all()
