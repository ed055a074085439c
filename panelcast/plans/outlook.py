"""County yields under the weather of other years, forecasts that add up, and
the months whose weather matters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import ols
from panelcast.operators.hierarchy import reconcile
from panelcast.operators.lasso import shrinkage_path
from panelcast.operators.shortfall import tail_shortfall
from panelcast.plans.study import FEATURE_YEARS, TOTAL_LABEL, Study, trend_of
from panelcast.plans.weather import PREC_SOURCE, TEMP_SOURCE
from panelcast.session import materialize

COUNTY = ["state_alpha", "county_ansi"]
CROP = "commodity_desc"
TERMS = ["trend", "jun_shortfall", "temp_JA", "prec_JA", "prec_JA_sq"]
GROWING_MONTHS = range(4, 10)


def _fits(rows: DataFrame, keys: list[str], min_rows: int = 15) -> DataFrame:
    """The yield model of each of ``keys`` whose rows are enough and determine every coefficient."""
    design = rows.select(*keys, F.array(*map(F.lit, TERMS)).alias("terms"), F.array(*TERMS).alias("x"), F.col("yield").alias("y"), "harvest_ha")
    fits = ols.fit(design, keys, len(TERMS), {"mean_ha": F.avg("harvest_ha")})
    return fits.where((F.col("n_obs") >= min_rows) & (F.col("rank") == len(TERMS) + 1)).select(*keys, "coef", "rmse", "mean_ha")


def _complete_weather(study: Study, years: tuple[int, int]) -> DataFrame:
    """The weather terms of every county and year, with the shortfall of June rain over all years on record."""
    weather = tail_shortfall(study.county_weather, COUNTY, "prec_jun").where(F.col("year").between(*years))
    return weather.select(*COUNTY, "year", trend_of(F.col("year")).alias("trend"), *TERMS[1:]).dropna(subset=TERMS)


def weather_outlook(spark: SparkSession, folder: str, past: tuple[int, int] = FEATURE_YEARS, year: int = 2025) -> DataFrame:
    """What each county's and each crop's yield in ``year`` would be if the
    summer of any past year came again: the mean, a bad and a good case, and
    the worst of these summers.

    A crop's figures come from each summer's forecasts in all counties, weighted
    by area, so that they show how far bad weather strikes everywhere at once.
    """
    study = Study(spark, folder)
    weather = materialize(_complete_weather(study, past), "outlook-weather")
    yields = study.county_yields().where(F.col("yield").isNotNull()).select(*COUNTY, CROP, "year", "yield", "harvest_ha")
    fits = _fits(weather.join(yields, [*COUNTY, "year"]), [*COUNTY, CROP])
    next_season = F.array(trend_of(F.lit(year)), *TERMS[1:])
    forecasts = materialize(
        weather.join(fits, COUNTY).select(*COUNTY, CROP, "year", "mean_ha", ols.linear_predictor(F.col("coef"), next_season).alias("forecast")),
        "outlook-forecasts",
    )
    ha = F.col("mean_ha")
    total = forecasts.where(ha > 0).groupBy(CROP, "year").agg((F.sum(ha * F.col("forecast")) / F.sum(ha)).alias("forecast"))
    everywhere = total.select(F.lit(TOTAL_LABEL).alias("state_alpha"), F.lit("").alias("county_ansi"), CROP, "year", "forecast")
    return forecasts.select(everywhere.columns).union(everywhere).groupBy(*COUNTY, CROP).agg(
        F.count("*").alias("weather_years"),
        F.avg("forecast").alias("expected"),
        F.percentile("forecast", 0.1).alias("low"),
        F.percentile("forecast", 0.9).alias("high"),
        F.min_by("year", F.struct("forecast", "year")).alias("worst_year"),
    )


def reconciled_forecasts(spark: SparkSession, folder: str, trained: tuple[int, int] = (1988, 2019), year: int = 2020) -> DataFrame:
    """Yield forecasts of ``year`` for counties, states and each crop's total
    that add up: each level is forecast on its own, then all are moved as
    little as their usual errors allow until they agree.

    States and totals are made of the counties that can be forecast themselves.
    """
    study = Study(spark, folder)
    yields = study.county_yields().where(F.col("yield").isNotNull() & (F.col("harvest_ha") > 0))
    weather = _complete_weather(study, (trained[0], year))
    panel = materialize(weather.join(yields.select(*COUNTY, CROP, "year", "yield", "harvest_ha"), [*COUNTY, "year"]), "reconciled-panel")
    counties = materialize(_forecasts(panel, [CROP, *COUNTY], trained, year), "reconciled-counties")

    ha = F.col("harvest_ha")
    means = [(F.sum(ha * F.col(c)) / F.sum(ha)).alias(c) for c in ("yield", "jun_shortfall", "temp_JA", "prec_JA")]
    taking_part = panel.join(counties.select(CROP, *COUNTY), [CROP, *COUNTY], "left_semi")

    def combined(keys: list[str]) -> DataFrame:
        rows = taking_part.groupBy(*keys, "year", "trend").agg(*means, F.sum(ha).alias("harvest_ha"))
        return _forecasts(rows.withColumn("prec_JA_sq", F.col("prec_JA") * F.col("prec_JA")), keys, trained, year)

    levels = reconcile(counties, combined([CROP, "state_alpha"]), combined([CROP]), [CROP], ["state_alpha"])

    def rows(level: DataFrame, state: Column, county: Column) -> DataFrame:
        return level.select(state.alias("state_alpha"), county.alias("county_ansi"), CROP, "forecast", "rmse", "reconciled", "actual")

    state, none = F.col("state_alpha"), F.lit("")
    return rows(levels[0], state, F.col("county_ansi")).union(rows(levels[1], state, none)).union(rows(levels[2], F.lit(TOTAL_LABEL), none))


def _forecasts(rows: DataFrame, keys: list[str], trained: tuple[int, int], year: int) -> DataFrame:
    """Forecast, its usual error, weight and outcome of each of ``keys`` that has a model and a row in ``year``."""
    fits = _fits(rows.where(F.col("year").between(*trained)), keys)
    return rows.where(F.col("year") == year).join(fits, keys).select(
        *keys,
        ols.linear_predictor(F.col("coef"), F.array(*TERMS)).alias("forecast"),
        "rmse",
        F.col("harvest_ha").alias("weight"),
        F.col("yield").alias("actual"),
    )


def lasso_path(spark: SparkSession, folder: str, years: tuple[int, int] = FEATURE_YEARS) -> DataFrame:
    """The months from April to September whose temperature and rain explain a
    crop's county yields, from the strictest choice to nearly all of them."""
    study = Study(spark, folder)
    months = {
        f"{name}_{month:02d}": F.avg(F.when((F.col("source") == source) & (F.col("month") == month), F.col("value")))
        for name, source in (("temp", TEMP_SOURCE), ("prec", PREC_SOURCE))
        for month in GROWING_MONTHS
    }
    weather = study.county_climate.where(F.col("year").between(*years)).groupBy(*COUNTY, "year").agg(*[v.alias(c) for c, v in months.items()])
    yields = study.county_yields().where(F.col("yield").isNotNull()).select(*COUNTY, CROP, "year", "yield")
    return shrinkage_path(weather.dropna().join(yields, [*COUNTY, "year"]), CROP, COUNTY, "year", "yield", list(months))
