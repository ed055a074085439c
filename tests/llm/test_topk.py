import math

import numpy as np
import pytest

from panelcast.llm.topk import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, id int, score string, label int"


def brute(rows, asks, k):
    ok = [(i, [math.floor(256.0 * float(np.float32(x))) for x in v]) for i, v in rows
          if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for q, a in ok:
        if q in asks:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in ok if i != q and len(a) == len(b))
            out |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:k])}
    return out


@pytest.mark.parametrize("n", [3, 400])
def test_equals_brute_force_with_ties_and_odd_vectors(spark, n):
    r = np.random.default_rng(n)
    rows = [(i, r.normal(size=8).tolist()) for i in range(n)]
    rows += [(1000 + i, rows[0][1]) for i in range(n // 3)]  # equal vectors: ties go to the smaller id
    rows += [(5000, None), (5001, [None] * 8), (5002, [float("nan")] * 8), (5003, [float("inf")] * 8), (5004, [1.0, 2.0]), (5005, [0.5, 2.0])]
    df = spark.createDataFrame([(i, v, 1, "s", None) for i, v in rows], SCHEMA).repartition(5)
    got = exact_top_k(df, df.where("vec_id % 50 = 0 or vec_id > 4999"), k=5)
    asks = {i for i, _ in rows if i % 50 == 0 or i > 4999}
    assert {tuple(x) for x in got.collect()} == brute(rows, asks, 5)


def test_large_components_are_scored_exactly(spark):
    rows = [(i, [2.0**20 * (i + 1), 3.0]) for i in range(4)]
    df = spark.createDataFrame([(i, v, 1, "s", None) for i, v in rows], SCHEMA)
    assert {tuple(x) for x in exact_top_k(df, df, k=2).collect()} == brute(rows, {0, 1, 2, 3}, 2)


def test_empty_tables(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert exact_top_k(df, df).count() == 0
    full = spark.createDataFrame([(1, [1.0], 1, "s", None)], SCHEMA)
    assert exact_top_k(full, df).count() == 0
    assert exact_top_k(full, full).count() == 0
