"""Model jobs against a brute-force NumPy fit of the same panel rows."""

import numpy as np
import pytest

from panelcast.plans import models, panels

TERMS = {
    "national_baseline": ["trend", "jun_shortfall", "temp_JA", "prec_JA", "prec_JA_squared"],
    "national_baseline_dummy": ["trend", "jun_shortfall", "temp_JA", "prec_JA", "prec_JA_squared", "dummy_2003"],
    "entity_baseline_dummy": ["trend", "jun_shortfall", "temp_JA", "prec_JA", "prec_JA_squared", "dummy_2003"],
}
WINDOWS = {"national_baseline": (1988, 2013), "national_baseline_dummy": (1988, 2019), "entity_baseline_dummy": (1988, 2019)}


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    pdf = panels.model_panel(spark, f"{data_dir}/sf0.1").toPandas()
    pdf["prec_JA_squared"] = pdf["prec_JA"] ** 2
    return pdf


def brute_fit(rows, terms):
    rows = rows.dropna(subset=["yield_bu_acre", *terms])
    X = np.column_stack([np.ones(len(rows)), rows[terms].to_numpy(float)])
    y = rows["yield_bu_acre"].to_numpy(float)
    coef = np.linalg.pinv(X) @ y
    resid = y - X @ coef
    n, rank = len(y), np.linalg.matrix_rank(X)
    sse, sst = resid @ resid, ((y - y.mean()) ** 2).sum()
    r2 = 1 - sse / sst
    return dict(n=n, rank=rank, coef=coef, r2=r2, r2_adj=1 - (1 - r2) * (n - 1) / (n - rank),
                rmse=np.sqrt(sse / (n - rank)))


def test_national_comparison(spark, data_dir, panel):
    got = {r["spec"]: r for r in models.national_model_comparison(spark, f"{data_dir}/sf0.1").collect()}
    us = panel[panel.state == "US"]
    for spec in ("national_baseline", "national_baseline_dummy"):
        lo, hi = WINDOWS[spec]
        want = brute_fit(us[(us.year >= lo) & (us.year <= hi)], TERMS[spec])
        g = got[spec]
        assert (g["n_obs"], g["rank"]) == (want["n"], want["rank"])
        assert g["r2"] == pytest.approx(want["r2"], rel=1e-9)
        assert g["rmse"] == pytest.approx(want["rmse"], rel=1e-9)


def test_entity_backtest(spark, data_dir, panel):
    got = {r["state"]: r for r in models.entity_backtest_baseline(spark, f"{data_dir}/sf0.1").collect()}
    terms = TERMS["entity_baseline_dummy"]
    assert got
    for state, g in got.items():
        rows = panel[(panel.state == state)]
        want = brute_fit(rows[(rows.year >= 1988) & (rows.year <= 2019)], terms)
        hold = rows[rows.year == 2020].iloc[0]
        forecast = want["coef"][0] + hold[terms].to_numpy(float) @ want["coef"][1:]
        assert g["n_obs"] == want["n"] and g["rank"] == want["rank"]
        assert g["r2_adj"] == pytest.approx(want["r2_adj"], rel=1e-9)
        assert g["forecast"] == pytest.approx(forecast, rel=1e-9)
        assert g["error"] == pytest.approx(forecast - hold["yield_bu_acre"], rel=1e-8, abs=1e-9)


def test_rolling_origin(spark, data_dir, panel):
    got = models.rolling_origin_backtest(spark, f"{data_dir}/sf0.1").toPandas()
    terms = TERMS["entity_baseline_dummy"]
    assert len(got)
    for r in got.itertuples():
        rows = panel[panel.state == r.state]
        want = brute_fit(rows[(rows.year >= 1988) & (rows.year <= r.holdout_year - 1)], terms)
        hold = rows[rows.year == r.holdout_year].iloc[0]
        forecast = want["coef"][0] + hold[terms].to_numpy(float) @ want["coef"][1:]
        assert r.n_obs == want["n"]
        assert r.forecast == pytest.approx(forecast, rel=1e-7)


def test_residuals_are_orthogonal(spark, data_dir, panel):
    res = models.training_residuals(spark, f"{data_dir}/sf0.1").toPandas()
    for (spec, state), g in res.groupby(["spec", "state"]):
        assert abs(g.residual.sum()) < 1e-7 * len(g)
        assert np.allclose(g.actual, g.fitted + g.residual)
