import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import ols
from panelcast.operators.stats import betainc, f_upper_p, t_quantile, t_two_sided_p


def _design(spark, groups):
    rows = []
    for g, (terms, X, y) in groups.items():
        for xi, yi in zip(X, y):
            rows.append((g, terms, [float(v) for v in xi], float(yi)))
    return spark.createDataFrame(rows, "g string, terms array<string>, x array<double>, y double")


def test_simple_line_metrics(spark):
    X = [[0], [1], [2], [3]]
    y = [0, 1, 1, 2]
    m = ols.fit(_design(spark, {"a": (["x"], X, y)}), ["g"], 1).first()
    assert m["coef"] == pytest.approx([0.1, 0.6])
    assert (m["n_obs"], m["rank"]) == (4, 2)
    assert m["r2"] == pytest.approx(0.9)
    assert m["r2_adj"] == pytest.approx(0.85)
    assert m["rmse"] == pytest.approx(math.sqrt(0.1))


def test_all_zero_term_gets_zero(spark):
    X = [[0, 0], [1, 0], [2, 0], [3, 0]]
    y = [0, 1, 1, 2]
    m = ols.fit(_design(spark, {"a": (["x", "z"], X, y)}), ["g"], 2).first()
    assert m["coef"] == pytest.approx([0.1, 0.6, 0.0])
    assert m["rank"] == 2
    assert m["r2"] == pytest.approx(0.9)
    assert m["aliased"] == [False, False, True]
    assert m["se"][2] is None


def test_collinear_terms_give_minimum_norm_solution(spark):
    rng = np.random.default_rng(3)
    x1 = rng.normal(size=30)
    X = np.column_stack([x1, 2 * x1, rng.normal(size=30), np.ones(30) * 5])
    y = 1 + X[:, 0] + 0.5 * X[:, 2] + rng.normal(scale=0.1, size=30)
    m = ols.fit(_design(spark, {"a": (["a", "b", "c", "k"], X, y)}), ["g"], 4).first()
    full = np.column_stack([np.ones(30), X])
    want = np.linalg.pinv(full) @ y
    assert m["rank"] == np.linalg.matrix_rank(full) == 3
    assert m["coef"] == pytest.approx(want, abs=1e-8)


def test_many_groups_match_numpy(spark):
    rng = np.random.default_rng(7)
    groups = {}
    for g in range(12):
        n = 20 + g
        X = np.column_stack([np.arange(n) + 1988.0 - 1987, rng.normal(size=n), rng.normal(size=n) ** 2,
                             rng.normal(70, 3, size=n)])
        beta = rng.normal(size=4)
        y = 3 + X @ beta + rng.normal(scale=0.5, size=n)
        groups[f"g{g}"] = (["t", "a", "b", "c"], X, y)
    fits = {r["g"]: r for r in ols.fit(_design(spark, groups), ["g"], 4, inference=True).collect()}
    for g, (_, X, y) in groups.items():
        full = np.column_stack([np.ones(len(y)), X])
        coef, sse, *_ = np.linalg.lstsq(full, y, rcond=None)
        n, k = full.shape
        sigma2 = sse[0] / (n - k)
        se = np.sqrt(np.diag(sigma2 * np.linalg.inv(full.T @ full)))
        f = fits[g]
        assert f["coef"] == pytest.approx(coef, rel=1e-8, abs=1e-9)
        assert f["se"] == pytest.approx(se, rel=1e-7)
        assert f["sse"] == pytest.approx(sse[0], rel=1e-7)
        llf = -n / 2 * (math.log(2 * math.pi * sse[0] / n) + 1)
        assert f["llf"] == pytest.approx(llf, rel=1e-9)
        assert f["aic"] == pytest.approx(-2 * llf + 2 * k, rel=1e-9)
        resid = y - full @ coef
        assert abs(resid.sum()) < 1e-8 and np.abs(X.T @ resid).max() < 1e-6


def test_prediction_expression(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [10.0, 100.0])], "coef array<double>, x array<double>")
    assert df.select(ols.linear_predictor(F.col("coef"), F.col("x"))).first()[0] == 321.0


def test_distribution_tails():
    assert betainc(2.0, 3.0, 0.4) == pytest.approx(0.5248, abs=1e-4)
    assert t_two_sided_p(2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)
    assert t_quantile(0.975, 10) == pytest.approx(2.228138851986, abs=1e-9)
    assert t_quantile(0.975, 30) == pytest.approx(2.042272456301, abs=1e-9)
    assert f_upper_p(3.325834530413, 5, 10) == pytest.approx(0.05, abs=1e-9)
