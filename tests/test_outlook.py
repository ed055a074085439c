"""Outlook, reconciled forecasts and selected months against plain NumPy computations."""

import numpy as np
import pandas as pd
import pytest

from panelcast.operators.hierarchy import reconcile
from panelcast.operators.lasso import shrinkage_path
from panelcast.plans import outlook
from panelcast.plans.study import Study

COUNTY = ["state_alpha", "county_ansi"]
TERMS = ["trend", "jun_shortfall", "temp_JA", "prec_JA", "prec_JA_sq"]


@pytest.fixture(scope="module")
def large(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="module")
def panel(spark, large):
    rows = Study(spark, large).county_panel(rain_shortfall=True).toPandas()
    return rows.dropna(subset=[*TERMS, "yield_bu_acre"])


def fit(rows):
    x = np.column_stack([np.ones(len(rows)), rows[TERMS].to_numpy(float)])
    coef, _, rank, _ = np.linalg.lstsq(x / np.abs(x).max(0).clip(1e-9), rows.yield_bu_acre.to_numpy(float), rcond=1e-10)
    coef = coef / np.abs(x).max(0).clip(1e-9)
    rest = rows.yield_bu_acre.to_numpy(float) - x @ coef
    return (coef, np.sqrt(rest @ rest / (len(rows) - 6))) if len(rows) >= 15 and rank == 6 else None


def test_weather_outlook(spark, large, panel):
    weather = Study(spark, large).county_weather.toPandas().dropna(subset=["temp_JA", "prec_JA"])
    shortfall = outlook._complete_weather(Study(spark, large), (1988, 2024)).toPandas()
    weather = shortfall.merge(weather[[*COUNTY, "year"]], on=[*COUNTY, "year"]).assign(trend=38.0)
    by_county = dict(list(weather.groupby(COUNTY)))
    expected, everywhere = {}, []
    for (state, county, crop), rows in panel[panel.year.between(1988, 2024)].groupby([*COUNTY, "commodity_desc"]):
        if (model := fit(rows)) is None:
            continue
        past = by_county[state, county]
        y = model[0][0] + past[TERMS].to_numpy(float) @ model[0][1:]
        expected[state, county, crop] = pd.Series(y, past.year.to_numpy())
        everywhere.append(pd.DataFrame({"crop": crop, "year": past.year.to_numpy(), "w": rows.harvest_ha.mean(), "wy": rows.harvest_ha.mean() * y}))
    for crop, rows in pd.concat(everywhere).groupby("crop"):
        sums = rows.groupby("year")[["w", "wy"]].sum()
        expected["US", "", crop] = (sums.wy / sums.w)[sums.w > 0]
    got = outlook.weather_outlook(spark, large).collect()
    assert len(got) > 50 and {r[:3] for r in got} == {k for k, y in expected.items() if len(y)}
    for r in got:
        y = expected[r[:3]]
        assert r.weather_years == len(y) and r.worst_year == y.idxmin()
        assert (r.expected, r.low, r.high) == pytest.approx((y.mean(), y.quantile(0.1), y.quantile(0.9)), rel=1e-6)


def least_change(forecast, rmse, sums):
    """The nearest values for which every row of ``sums`` gives zero."""
    v = np.diag(rmse**2)
    return forecast - v @ sums.T @ np.linalg.solve(sums @ v @ sums.T, sums @ forecast)


def test_reconcile_equals_the_matrix_solution(spark):
    r = np.random.default_rng(3)
    parts = pd.DataFrame({"crop": "x", "state": list("aaabbc"), "county": range(6), "forecast": r.normal(50, 9, 6), "rmse": r.uniform(1, 5, 6), "weight": r.uniform(1, 9, 6)})
    groups = pd.DataFrame({"crop": "x", "state": list("abc"), "forecast": r.normal(50, 9, 3), "rmse": [2.0, 0.0, 3.0], "weight": parts.groupby("state").weight.sum().to_numpy()})
    totals = pd.DataFrame({"crop": ["x"], "forecast": [44.0], "rmse": [1.5]})
    sums = np.zeros((4, 10))
    for i, s in enumerate("abc"):
        sums[i, :6] = np.where(parts.state == s, parts.weight, 0) / groups.weight[i]
        sums[i, 6 + i] = -1
    sums[3, 6:] = [*groups.weight / groups.weight.sum(), -1]
    tables = [parts, groups, totals]
    expected = least_change(*(np.concatenate([t[c] for t in tables]) for c in ("forecast", "rmse")), sums)
    found = reconcile(*map(spark.createDataFrame, tables), ["crop"], ["state"])
    got = [x for t, by in zip(found, ("county", "state", "crop")) for x in t.orderBy(by).toPandas().reconciled]
    assert got == pytest.approx(expected) and got[7] == pytest.approx(groups.forecast[1])


def test_reconciled_forecasts(spark, large, panel):
    got = outlook.reconciled_forecasts(spark, large).toPandas()
    counties = got[got.county_ansi != ""].merge(panel[panel.year == 2020][[*COUNTY, "commodity_desc", "harvest_ha"]])
    rows = panel[panel.harvest_ha > 0]
    fits = {key: fit(g[g.year.between(1988, 2019)]) for key, g in rows.groupby([*COUNTY, "commodity_desc"]) if (g.year == 2020).any()}
    fits = {key: f for key, f in fits.items() if f}
    assert len(counties) == len(fits) > 40
    for r in counties.itertuples():
        assert r.rmse == pytest.approx(fits[r.state_alpha, r.county_ansi, r.commodity_desc][1], rel=1e-6)
    upper = got[got.county_ansi == ""].set_index(["commodity_desc", "state_alpha"])
    for value in ("reconciled", "actual"):
        counties["part"] = counties[value] * counties.harvest_ha
        for keys, name in ((["commodity_desc", "state_alpha"], None), (["commodity_desc"], "US")):
            sums = counties.groupby(keys)[["part", "harvest_ha"]].sum()
            for key, mean in (sums.part / sums.harvest_ha).items():
                assert upper.loc[key if name is None else (key, name), value] == pytest.approx(mean)
    # A total is forecast from the means of its counties.
    crop = "SOYBEANS"
    part = rows.merge(counties[counties.commodity_desc == crop][[*COUNTY, "commodity_desc"]])
    mean = part.groupby("year").apply(lambda g: pd.Series({c: np.average(g[c], weights=g.harvest_ha) for c in ["yield_bu_acre", *TERMS]})).reset_index()
    mean["prec_JA_sq"] = mean.prec_JA**2
    coef, rmse = fit(mean[mean.year.between(1988, 2019)])
    at = mean[mean.year == 2020][TERMS].to_numpy(float)[0]
    assert upper.loc[crop, "US"][["forecast", "rmse"]].tolist() == pytest.approx([coef[0] + at @ coef[1:], rmse], rel=1e-6)


def test_shrinkage_path_is_optimal(spark):
    """At the optimum, selected features pull exactly as strongly as the penalty and no other more."""
    r = np.random.default_rng(5)
    rows = pd.DataFrame([{"g": "x", "e": e, "t": t} for e in range(8) for t in range(2000, 2012 - e % 3)] + [{"g": "x", "e": 99, "t": t} for t in range(4)])
    for c in "abc":
        rows[c] = r.normal(20, 3, len(rows)) + rows.e * 4
    rows["b"] += rows.a
    rows["flat"] = rows.e * 0.1 + rows.t * 0.3
    rows["y"] = 3 * rows.a - 0.5 * rows.c + rows.t * rows.e + r.normal(0, 1, len(rows))
    features = ["a", "b", "c", "flat"]
    got = shrinkage_path(spark.createDataFrame(rows), "g", ["e"], "t", "y", features).toPandas()

    long_enough = rows[rows.e != 99]
    rest = np.concatenate([g[["y", *features]] - np.column_stack([np.polyval(np.polyfit(g.t - 2000, g[c], 1), g.t - 2000) for c in ["y", *features]]) for _, g in long_enough.groupby("e")])
    y, x = rest[:, 0], rest[:, 1:4] / np.sqrt((rest[:, 1:4] ** 2).mean(0))
    assert len(got) == 21 * 4 and (got.n_obs == len(y)).all() and (got[got.feature == "flat"].coef == 0).all()
    largest = np.abs(x.T @ y / len(y)).max()
    for step, at in got[got.feature != "flat"].groupby("step"):
        b, penalty = at.set_index("feature").coef[["a", "b", "c"]].to_numpy(), at.penalty.iloc[0]
        pull = x.T @ (y - x @ b) / len(y)
        assert penalty == pytest.approx(largest * 10 ** (-step / 10))
        assert (b != 0).any() == (step > 0)
        assert np.abs(pull).max() <= penalty * (1 + 1e-9) and pull[b != 0] == pytest.approx(penalty * np.sign(b[b != 0]))


def test_lasso_path_covers_every_crop(spark, large):
    got = outlook.lasso_path(spark, large).toPandas()
    assert (got.groupby("commodity_desc").size() == 21 * 12).all() and len(got)
    assert set(got.feature) == {f"{v}_{m:02d}" for v in ("temp", "prec") for m in range(4, 10)}
    assert (got[got.step == 0].coef == 0).all() and (got[got.step == 20].coef != 0).any()
