"""Partial pooling against maximising the likelihood of whole covariance matrices."""

import numpy as np
import pytest

from panelcast.operators.pooling import fit_partial_pooling


def dense(groups, factor):
    """(deviance, coefficients, deviations by group) with each group's full covariance matrix."""
    a, b, n, log_det = 0, 0, 0, 0
    inverse = {}
    for g, (x, z, y) in groups.items():
        v = np.eye(len(y)) + z @ factor @ factor.T @ z.T
        inverse[g] = np.linalg.inv(v)
        a, b, n, log_det = a + x.T @ inverse[g] @ x, b + x.T @ inverse[g] @ y, n + len(y), log_det + np.linalg.slogdet(v)[1]
    beta = np.linalg.solve(a, b)
    rest = {g: y - x @ beta for g, (x, _, y) in groups.items()}
    sse = sum(rest[g] @ inverse[g] @ rest[g] for g in groups)
    own = {g: factor @ factor.T @ z.T @ inverse[g] @ rest[g] for g, (_, z, _) in groups.items()}
    return log_det + n * np.log(sse), beta, own


def search(groups):
    """The best factor by trying smaller and smaller steps in every direction."""
    best, step = np.array([1.0, 0.0, 0.1]), 0.5
    value = lambda p: dense(groups, np.array([[p[0], 0], [p[1], p[2]]]))[0]
    now = value(best)
    while step > 1e-7:
        tries = [best + step * s * d for d in [*np.eye(3), np.array([1, -1, 0]), np.array([0, 1, 1]), np.array([1, 0, 1])] for s in (1, -1)]
        values = [value(t) for t in tries]
        if min(values) < now:
            now, best = min(values), tries[int(np.argmin(values))]
        else:
            step /= 2
    return np.array([[best[0], 0], [best[1], best[2]]])


@pytest.mark.parametrize(("spread", "base"), [(3.0, 0), (3.0, 1900), (0.0, 0)])
def test_deviations_and_coefficients(spark, spread, base):
    rng = np.random.default_rng(5)
    rows = []
    for model in ("a", "b"):
        for g in range(12):
            level, gain = rng.normal(0, spread), rng.normal(0, spread / 10)
            for t in range(int(rng.integers(1, 12))):
                u = rng.normal()
                rows.append((model, g, float(base + t), u, 1.0, float(20 + level + (0.5 + gain) * t + 2 * u + rng.normal())))
    few = [("few", 1, 1.0, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows + few, "crop string, county long, trend double, u double, fixed double, y double")
    own, shared = fit_partial_pooling(df, "crop", ["county"], "y", "trend", ["trend", "u", "fixed"], min_rows=30)
    assert set(shared) == {"a", "b"} and all(set(b) == {"Intercept", "trend", "u"} for b in shared.values())
    got = {(r.crop, r.county): r for r in own.collect()}
    for model in shared:
        groups = {}
        for g in {r[1] for r in rows if r[0] == model}:
            r = np.array([x[2:] for x in rows if x[:2] == (model, g)])
            t = r[:, 0] - base
            groups[g] = np.column_stack([np.ones(len(t)), t, r[:, 1]]), np.column_stack([np.ones(len(t)), t]), r[:, 3]
        _, beta, deviations = dense(groups, search(groups))
        b = shared[model]
        assert [b["Intercept"] + b["trend"] * base, b["trend"], b["u"]] == pytest.approx(beta, rel=1e-4, abs=1e-4)
        for g, (level, gain) in deviations.items():
            r = got[model, g]
            assert r.n_obs == len(groups[g][2])
            assert (r.own_intercept + r.own_slope * base, r.own_slope) == pytest.approx((level, gain), rel=1e-3, abs=1e-3)
