"""Jobs without reference SQL, checked against brute-force recomputation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.plans import conditions, exploration, models, panels
from panelcast.plans.study import Study

FEATURES = ["gex_JA_min", "gex_JA_mean", "gex_week31", "gex_trend", "fair_JA_mean", "pvp_JA_max", "cond_index_JA_mean"]
BASE = ["trend", "jun_shortfall", "temp_JA", "prec_JA", "prec_JA_squared", "dummy_2003"]


def fit(df, terms):
    df = df.dropna(subset=["yield_bu_acre", *terms])
    X = np.column_stack([np.ones(len(df)), df[terms].to_numpy(float)])
    y = df["yield_bu_acre"].to_numpy(float)
    coef = np.linalg.pinv(X) @ y
    n, rank = X.shape[0], np.linalg.matrix_rank(X)
    sse = ((y - X @ coef) ** 2).sum()
    r2 = 1 - sse / ((y - y.mean()) ** 2).sum()
    return coef, n, 1 - (1 - r2) * (n - 1) / (n - rank), X, sse / (n - rank)


@pytest.fixture(scope="module")
def us(spark, data_dir):
    pdf = panels.model_panel(spark, f"{data_dir}/sf0.1").toPandas()
    pdf["prec_JA_squared"] = pdf["prec_JA"] ** 2
    return pdf[(pdf.state == "US") & (pdf.year.between(1988, 2019))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_coverage_within_tolerance(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    approx = {(r[0], r[1], r[2]): r[3] for r in conditions.county_coverage_approx(spark, path).collect()}
    clean = Study(spark, path).conditions_clean.where(F.col("county_ansi") != "")
    exact = {(r[0], r[1], r[2]): r[3] for r in clean.groupBy("state_alpha", "commodity_desc", "year")
             .agg(F.count_distinct("county_ansi")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_approximate_shortfall(spark, data_dir):
    path = f"{data_dir}/sf0.1"
    keys = ["state_alpha", "county_ansi", "commodity_desc", "year"]
    exact = panels.county_feature_panel(spark, path).toPandas()
    approx = panels.jun_shortfall_approx(spark, path).toPandas()
    m = exact.merge(approx, on=keys, suffixes=("", "_approx"))
    assert len(m) == len(exact) == len(approx)
    for _, g in m.groupby(["state_alpha", "county_ansi", "commodity_desc"]):
        if g.yield_bu_acre.isna().any():
            assert (g.jun_shortfall_approx == 0).all()
            continue
        p_exact = np.percentile(g.yield_bu_acre, 10)
        for r in g.itertuples():
            if not np.isclose(r.jun_shortfall, r.jun_shortfall_approx):
                assert r.yield_bu_acre >= min(p_exact, r.yield_bu_acre) - 1e-9
                ranks = (g.yield_bu_acre <= r.yield_bu_acre).sum()
                assert abs(ranks - 0.1 * len(g)) <= 0.01 * len(g) + 1


def test_forward_selection_matches_greedy_search(spark, data_dir, us):
    got = models.forward_feature_selection(spark, f"{data_dir}/sf0.1").orderBy("step").collect()
    chosen, current = [], fit(us, BASE)[2]
    assert got[0]["r2_adj"] == pytest.approx(current, rel=1e-9)
    for step in got[1:]:
        scores = sorted(((-fit(us, BASE + chosen + [c])[2], c) for c in FEATURES if c not in chosen))
        best = scores[0]
        assert step["added"] == best[1] and step["r2_adj"] == pytest.approx(-best[0], rel=1e-9)
        chosen.append(best[1])
        current = -best[0]
    remaining = [c for c in FEATURES if c not in chosen]
    if remaining:
        assert max(fit(us, BASE + chosen + [c])[2] for c in remaining) <= current + 1e-12


def test_scenario_and_inference(spark, data_dir, us):
    rows = {r["term"]: r for r in models.scenario_contributions(spark, f"{data_dir}/sf0.1").collect()}
    coef, *_ = fit(us, BASE)
    train = us.dropna(subset=["yield_bu_acre", *BASE])
    values = {"Intercept": 1.0, "trend": train.trend.max(), "jun_shortfall": 0.0, "dummy_2003": 0.0,
              "prec_JA_squared": train.prec_JA.mean() ** 2, "temp_JA": train.temp_JA.mean(), "prec_JA": train.prec_JA.mean()}
    forecast = sum(c * values[t] for c, t in zip(coef, ["Intercept", *BASE]))
    for t, c in zip(["Intercept", *BASE], coef):
        assert rows[t]["coef"] == pytest.approx(c, rel=1e-8)
        assert rows[t]["value"] == pytest.approx(values[t], rel=1e-12)
        assert rows[t]["forecast"] == pytest.approx(forecast, rel=1e-9)
    inf = models.ols_inference(spark, f"{data_dir}/sf0.1").where("spec = 'national_baseline_dummy'").toPandas()
    coef, n, _, X, sigma2 = fit(us, BASE)
    se = np.sqrt(np.diag(sigma2 * np.linalg.pinv(X.T @ X)))
    got = inf.set_index("term").loc[["Intercept", *BASE]]
    assert np.allclose(got.coef, coef, rtol=1e-8, atol=1e-12)
    # A term that is constant zero in the window is aliased: no standard error.
    zero = np.concatenate([[False], (X[:, 1:] == 0).all(axis=0)])
    assert list(got.se.isna()) == list(zero)
    assert np.allclose(got.se[~zero], se[~zero], rtol=1e-7)


def test_rank_by_entity(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    study = Study(spark, path)
    keys = ["state_alpha", "county_ansi", "commodity_desc"]
    joined = study.county_panel().join(study.conditions_annual, [*keys, "year"]).toPandas()
    got = exploration.univariate_rank_by_entity(spark, path).toPandas().set_index([*keys, "feature"])
    n_checked = 0
    for key, g in joined.groupby(keys):
        for f in FEATURES:
            pairs = g[[f, "yield_bu_acre"]].dropna()
            if len(pairs) < 5:
                assert (*key, f) not in got.index
                continue
            r = got.loc[(*key, f)]
            if pairs[f].var() > 0:
                slope, intercept = np.polyfit(pairs[f], pairs.yield_bu_acre, 1)
                assert r.coef == pytest.approx(slope, rel=1e-6, abs=1e-9)
                assert r.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)
            n_checked += 1
    assert n_checked == len(got)
