"""Fitted lines, county forecasts and residual diagnostics against NumPy, on panels made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from panelcast.operators.ratings import ANNUAL_FEATURES
from panelcast.plans import exploration, models
from panelcast.plans.study import Study

TERMS = ["trend", "jun_shortfall", "temp_JA", "prec_JA", "prec_JA_squared", "dummy_2003"]


@pytest.fixture()
def exploration_panel(spark, monkeypatch):
    """Twelve years; one feature lacks a value in a year with a yield, another only where the yield is missing too."""
    rng = np.random.default_rng(3)
    panel = pd.DataFrame(rng.uniform(10, 70, (12, len(ANNUAL_FEATURES))), columns=ANNUAL_FEATURES)
    panel.insert(0, "yield_bu_acre", 20 + 0.4 * panel.gex_JA_min + rng.normal(0, 2, 12))
    panel.loc[4, "gex_week31"] = np.nan
    panel.loc[7, ["yield_bu_acre", "gex_trend"]] = np.nan
    rows = [[None if np.isnan(v) else float(v) for v in r] for r in panel.to_numpy()]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in panel.columns))
    monkeypatch.setattr(Study, "exploration_panel", lambda self: df)
    return panel.dropna(subset=["yield_bu_acre"])


@pytest.mark.parametrize("centered", [False, True])
def test_fitted_lines(spark, exploration_panel, centered):
    job = exploration.centered_fit_lines if centered else exploration.fit_lines
    got = job(spark, "unused").toPandas()
    assert set(got.feature) == set(ANNUAL_FEATURES) - {"gex_week31"}
    for feature, line in got.groupby("feature"):
        x = exploration_panel[feature] - (exploration_panel[feature].mean() if centered else 0)
        slope, intercept = np.polyfit(x, exploration_panel.yield_bu_acre, 1)
        line = line.sort_values("point")
        assert line.point.tolist() == list(range(100))
        assert np.allclose(line.x, np.linspace(x.min(), x.max(), 100))
        assert np.allclose(line.y, intercept + slope * line.x)


def county_rows(county, years, rng):
    n = len(years)
    rows = pd.DataFrame({"year": years, "trend": np.array(years) - 1987.0, "jun_shortfall": rng.uniform(0, 3, n)})
    rows["temp_JA"], rows["prec_JA"] = rng.uniform(18, 26, n), rng.uniform(40, 160, n)
    rows["dummy_2003"] = (rows.year == 2003).astype(float)
    rows["yield_bu_acre"] = 30 + 0.5 * rows.trend + 0.1 * rows.prec_JA - 4 * rows.dummy_2003 + rng.normal(0, 1, n)
    rows.insert(0, "county_ansi", county)
    return rows


def test_county_backtest(spark, data_dir, monkeypatch):
    rng = np.random.default_rng(5)
    counties = {
        "001": county_rows("001", range(1985, 2022), rng),
        "003": county_rows("003", range(1988, 2021), rng),
        "005": county_rows("005", range(2016, 2021), rng),
        "007": county_rows("007", range(1988, 2020), rng),
        "009": county_rows("009", range(1988, 2021), rng),
    }
    # 003 has no yield to compare with; 005 too few years; 007 no row and 009 no rain in 2020.
    counties["003"].loc[counties["003"].year == 2020, "yield_bu_acre"] = np.nan
    counties["009"].loc[counties["009"].year == 2020, "prec_JA"] = np.nan
    panel = pd.concat(counties.values())
    rows = [[None if v != v else v for v in r] for r in panel.astype(object).to_numpy().tolist()]
    schema = ", ".join(f"{c} {dict(county_ansi='string', year='int').get(c, 'double')}" for c in panel.columns)
    df = spark.createDataFrame(rows, schema).select(
        F.lit("IA").alias("state_alpha"), F.lit("SOYBEANS").alias("commodity_desc"), "*"
    )
    monkeypatch.setattr(Study, "county_panel", lambda self: df)
    got = models.county_backtest(spark, f"{data_dir}/sf0.01").toPandas().set_index("county_ansi")
    assert set(got.index) == {"001", "003"}
    for county, r in got.iterrows():
        rows = counties[county].assign(prec_JA_squared=lambda d: d.prec_JA**2)
        train, target = rows[rows.year.between(1988, 2019)], rows[rows.year == 2020].iloc[0]
        design = np.column_stack([np.ones(len(train)), train[TERMS]])
        coef, *_ = np.linalg.lstsq(design, train.yield_bu_acre, rcond=None)
        left = train.yield_bu_acre - design @ coef
        assert (r.n_obs, r["rank"]) == (32, 7)
        assert r.r2 == pytest.approx(1 - left.var() / train.yield_bu_acre.var(), rel=1e-8)
        forecast = coef[0] + target[TERMS].to_numpy(float) @ coef[1:]
        assert r.forecast == pytest.approx(forecast, rel=1e-7)
        if county == "003":
            assert np.isnan(r.actual) and np.isnan(r.error)
        else:
            assert r.error == pytest.approx(forecast - target.yield_bu_acre, rel=1e-6)
