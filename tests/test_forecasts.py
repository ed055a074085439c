"""Forecast and comparison jobs against plain NumPy and pandas recomputation."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators.within import pooled_fit
from panelcast.plans import climate, conditions, models, panels
from panelcast.plans.study import CONDITION_COLUMNS, Study
from panelcast.sources.conditions import latest_conditions

ENTITY = ["state_alpha", "county_ansi", "commodity_desc"]


@pytest.fixture(scope="module")
def large(data_dir):
    return f"{data_dir}/sf0.1"


def by_hand(panel, specs):
    """Coefficients and holdout forecast of every specification and state, by pseudo-inverse."""
    panel = panel.assign(prec_JA_squared=panel["prec_JA"] ** 2)
    found = {}
    for spec in specs.itertuples():
        terms = list(spec.terms)
        for state, rows in panel.groupby("state"):
            if (state == "US") != (spec.scope == "national"):
                continue
            rows = rows.dropna(subset=terms)
            train = rows[rows.year <= spec.train_to].dropna(subset=[spec.target])
            if spec.train_from == spec.train_from and spec.train_from is not None:
                train = train[train.year >= spec.train_from]
            held = rows[rows.year == spec.holdout_year]
            if len(train) and len(held):
                x = np.column_stack([np.ones(len(train)), train[terms].to_numpy(float)])
                coef = np.linalg.pinv(x) @ train[spec.target].to_numpy(float)
                forecast = coef[0] + held[terms].to_numpy(float)[0] @ coef[1:]
                found[spec.spec, state] = dict(zip(["Intercept", *terms], coef)), forecast, held[spec.target].iloc[0], len(train)
    return found


def test_backtests_and_their_reports(spark, large):
    specs = spark.read.parquet(f"{large}/model_specs.parquet").toPandas()
    expected = by_hand(panels.model_panel(spark, large).toPandas(), specs)
    assert expected
    for r in models.holdout_forecast(spark, large).collect():
        assert r.forecast == pytest.approx(expected[r.spec, r.state][1], rel=1e-6)
    augmented = models.entity_backtest_augmented(spark, large).collect()
    assert {r.state for r in augmented} == {s for spec, s in expected if spec == models.AUGMENTED_SPEC}
    for r in augmented:
        _, forecast, actual, n = expected[models.AUGMENTED_SPEC, r.state]
        assert (r.n_obs, r.forecast, r.actual) == (n, pytest.approx(forecast, rel=1e-6), pytest.approx(actual))
        assert r.error == pytest.approx(forecast - actual, abs=1e-4)
    coefficients = models.entity_coefficients(spark, large).collect()
    assert len(coefficients) == sum(spec in (models.BASELINE_SPEC, models.AUGMENTED_SPEC) for spec, _ in expected)
    for r in coefficients:
        coef = expected[r.spec, r.state][0]
        for term in ["Intercept", *models.ALL_TERMS]:
            assert r[term] == (pytest.approx(coef[term], rel=1e-4, abs=1e-6) if term in coef else None)
    report = {(r.source, r.state, r["index"]): r["value"] for r in models.results_report(spark, large).collect()}
    for (spec, state), (coef, forecast, _, _) in expected.items():
        if spec in (models.BASELINE_SPEC, models.AUGMENTED_SPEC):
            assert report[spec, state, "forecast"] == pytest.approx(forecast, rel=1e-6)
            assert report[f"{spec}_coef", state, "trend"] == pytest.approx(coef["trend"], rel=1e-4, abs=1e-6)


def test_pooled_fit_equals_a_fit_with_a_column_for_every_entity(spark):
    rng = np.random.default_rng(1)
    rows = [(c, e, y, *rng.normal(size=2).tolist(), 7.0 * e) for c in "ab" for e in range(5) for y in range(2000, 2012)]
    rows = [(*r, float(3 * r[1] + 2 * r[3] - r[4] + rng.normal())) for r in rows]
    names = ["crop", "county", "year", "u", "v", "fixed", "yield"]
    df = spark.createDataFrame([*rows, ("a", 1, 2013, None, 1.0, 7.0, 2.0), ("few", 1, 2000, 1.0, 1.0, 1.0, 1.0)], names)
    out = pooled_fit(df, ["crop"], ["county"], "year", "yield", {"u": "u", "v": "v", "fixed": "fixed"}).toPandas().set_index(["crop", "term"])
    for crop in "ab":
        own = pd.DataFrame([r for r in rows if r[0] == crop], columns=names)
        x = np.column_stack([own.u, own.v, pd.get_dummies(own.county).to_numpy(float)])
        coef, y = np.linalg.lstsq(x, own["yield"], rcond=None)[0], own["yield"].to_numpy()
        rest = y - x @ coef
        scores = np.stack([x[own.year == t].T @ rest[own.year == t] for t in own.year.unique()])
        inverse = np.linalg.inv(x.T @ x)
        se = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
        r2 = 1 - (rest**2).sum() / ((y - own.groupby("county")["yield"].transform("mean")) ** 2).sum()
        for i, term in enumerate("uv"):
            got = out.loc[crop, term]
            assert (got.n_obs, got.counties) == (60, 5)
            assert [got.coef, got.se, got.r2_within] == pytest.approx([coef[i], se[i], r2])
        assert np.isnan(out.loc[crop, "fixed"].coef)
    assert out.loc["few"][["coef", "se", "r2_within"]].isna().all(axis=None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_climate_departures(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    raw = Study(spark, path).climate_long.toPandas()
    raw = raw[~(raw.source.str.contains("temp") & (raw.value <= -90)) & ~(raw.source.str.contains("prec") & (raw.value < 0))]
    series = ["source", "state_alpha", "division", "month"]
    key = ["source", "state_alpha", "division", "year", "month"]
    months = raw.groupby(key).value.mean().reset_index()
    months["rank"] = months.groupby(series).value.rank(method="min")
    months["years"] = months.groupby(series).value.transform("count")
    normal = months[months.year.between(1991, 2020)].groupby(series).value.agg(normal="mean", normal_years="count")
    months = months.merge(normal, left_on=series, right_index=True, how="left").set_index(key).sort_index()
    got = climate.climate_departures(spark, path).toPandas().set_index(key).sort_index()
    assert got.index.equals(months.index)
    for c in ("value", "normal", "years"):
        np.testing.assert_allclose(got[c].astype(float), months[c].astype(float))
    np.testing.assert_array_equal(got["normal_years"], months["normal_years"].fillna(0))
    assert (got["rank"] == months["rank"]).mean() > 0.999  # means of repeated lines may round apart
    np.testing.assert_allclose(got.departure.astype(float), (months.value - months.normal).astype(float), atol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_crop_progress_pace(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    rows = latest_conditions(Study(spark, path).landed("condition_records", CONDITION_COLUMNS), "PROGRESS").where("pct is not null")
    series = ["state_alpha", "county_ansi", "commodity_desc", "condition", "week"]
    known = {tuple(r[c] for c in [*series, "year"]): r.pct for r in rows.collect()}
    got = conditions.crop_progress_pace(spark, path).withColumnRenamed("stage", "condition").collect()
    assert len(got) == len(known)
    for r in got:
        key = tuple(r[c] for c in series)
        before = [known[(*key, r.year - i)] for i in range(1, 6) if (*key, r.year - i) in known]
        assert (r.pct, r.last_year, r.n_years) == (known[(*key, r.year)], known.get((*key, r.year - 1)), len(before))
        assert r.pace == (pytest.approx(r.pct - np.mean(before), abs=1e-9) if before else None)


def test_national_shares_by_the_area_of_the_year_before(spark, large):
    weekly = Study(spark, large).conditions_weekly.where(F.col("county_ansi") == "").toPandas()
    area = panels.final_crop_area(spark, large).where("agg_level_desc = 'STATE'").toPandas()
    area = area.groupby(["state_alpha", "commodity_desc", "year"]).acres_harvested.sum().reset_index()
    rows = weekly.merge(area.assign(year=area.year + 1), on=["state_alpha", "commodity_desc", "year"], how="left").fillna({"acres_harvested": 0})
    rows["part"] = rows.GE * rows.acres_harvested
    sums = rows.groupby(["commodity_desc", "year", "week"]).agg(part=("part", "sum"), w=("acres_harvested", "sum"), n=("GE", "size"))
    got = conditions.national_condition_weekly_prior_area(spark, large).toPandas().set_index(["commodity_desc", "year", "week"])
    assert len(got) == len(sums) and (sums.w > 0).any()
    got = got.loc[sums.index]
    np.testing.assert_allclose(got.GE.astype(float), (sums.part / sums.w.where(sums.w > 0)).astype(float))
    assert (got.states == sums.n).all()
