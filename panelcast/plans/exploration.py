"""Exploration jobs: rank the condition features by how well each alone
explains yield, and the data behind the fitted-line plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import ratings as R
from panelcast.operators import univariate as U
from panelcast.operators.significance import adjust_p_values, slope_p_value
from panelcast.plans.study import Study

TARGET = "yield_bu_acre"
# The rating features in the order they are reported.
RANKED_FEATURES = [
    "gex_JA_min",
    "gex_JA_mean",
    "gex_week31",
    "gex_trend",
    "fair_JA_mean",
    "pvp_JA_max",
    "cond_index_JA_mean",
]
COUNTY_KEYS = ["state_alpha", "county_ansi", "commodity_desc"]


def univariate_feature_rank(spark: SparkSession, folder: str) -> DataFrame:
    """The seven condition features ranked by R-squared against national yield."""
    lines = U.univariate_lines(Study(spark, folder).exploration_panel(), [], TARGET, RANKED_FEATURES)
    return U.rank_lines(lines, []).select("feature", "n_pairs", "coef", "intercept", "r2", "rank")


def univariate_rank_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """The same ranking for every county and commodity at once."""
    study = Study(spark, folder)
    panel = study.county_panel().select(*COUNTY_KEYS, "year", TARGET)
    joined = panel.join(study.conditions_annual, [*COUNTY_KEYS, "year"], "inner")
    lines = U.univariate_lines(joined, COUNTY_KEYS, TARGET, RANKED_FEATURES)
    return U.rank_lines(lines, COUNTY_KEYS).select(
        *COUNTY_KEYS, "feature", "n_pairs", "coef", "intercept", "r2", "rank"
    )


def feature_significance(spark: SparkSession, folder: str, false_share: float = 0.05) -> DataFrame:
    """Which of the many county feature rankings are more than chance, with an
    expected ``false_share`` of false ones among those called significant."""
    ranked = univariate_rank_by_entity(spark, folder).where(F.col("r2").isNotNull())
    tests = ranked.withColumn("p_value", slope_p_value(F.col("n_pairs"), F.col("r2")))
    return adjust_p_values(tests).select(
        *COUNTY_KEYS, "feature", "n_pairs", "coef", "r2", "p_value", "q_value", (F.col("q_value") <= false_share).alias("significant")
    )


def _plot_lines(study: Study) -> DataFrame:
    panel = study.exploration_panel()
    lines = U.univariate_lines(panel, [], TARGET, RANKED_FEATURES)
    gaps = (
        panel.where(F.col(TARGET).isNotNull())
        .unpivot([TARGET], R.ANNUAL_FEATURES, "feature", "x")
        .groupBy("feature")
        .agg(F.count_if(F.col("x").isNull()).alias("_gaps"))
    )
    return lines.join(gaps.where(F.col("_gaps") == 0), "feature", "left_semi")


def fit_lines(spark: SparkSession, folder: str, points: int = 100) -> DataFrame:
    """Points of each gap-free feature's fitted line against yield."""
    return U.line_points(_plot_lines(Study(spark, folder)), [], points)


def centered_fit_lines(spark: SparkSession, folder: str, points: int = 100) -> DataFrame:
    """Fitted lines on feature deviations from their mean."""
    return U.line_points(_plot_lines(Study(spark, folder)), [], points, centered=True)
