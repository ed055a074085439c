"""Panel jobs: the state and county feature panels, their roll-ups, and the
national feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.measures import ACRE_TO_HA
from panelcast.operators import ratings as R
from panelcast.operators.panel import edge_rows
from panelcast.operators.rollup import plain_mean, weighted_mean, weighted_rollup
from panelcast.operators.shortfall import mean_and_quantile, tail_shortfall
from panelcast.plans import specs as SP
from panelcast.plans.study import (
    FEATURE_YEARS,
    MODEL_PANEL_COLUMNS,
    PANEL_COLUMNS,
    STUDY_STATES,
    TOTAL_LABEL,
    Study,
    dummy_of,
)
from panelcast.session import output_dir
from panelcast.sources.sinks import csv_sink, parquet_sink, read_back_csv

TARGET = "yield_bu_acre"

PANEL_SCHEMA = T.StructType(
    [T.StructField("state", T.StringType()), T.StructField("year", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in PANEL_COLUMNS[2:]]
)


def entity_mean_p10(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: rows, mean and exact tenth percentile of yield over all
    feature years (both NULL when any yield is NULL)."""
    stats = mean_and_quantile(Study(spark, folder).entity_panel_detail(), ["state"], TARGET, 0.1)
    return stats.select("state", "n", F.col("mean").alias("mean_yield"), F.col("pq").alias("p10_yield"))


def jun_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Per state and year: mean - yield when yield is at or below the state's
    tenth percentile, else 0."""
    return Study(spark, folder).entity_panel_detail().select("state", "year", "jun_shortfall")


def june_rain_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Per study state and year: mean - June rainfall when that lies at or below
    the state's tenth percentile, else 0: a drought regressor that knows no yield."""
    rain = Study(spark, folder).weather.where(
        F.col("state_alpha").isin(STUDY_STATES) & F.col("year").between(*FEATURE_YEARS)
    )
    rain = rain.select(F.col("state_alpha").alias("state"), "year", "prec_jun")
    return tail_shortfall(rain, ["state"], "prec_jun")


def final_crop_area(spark: SparkSession, folder: str) -> DataFrame:
    """Final planted and harvested area per entity, crop and year; forecasts are left out."""
    planted, harvested = F.col("acres_planted"), F.col("acres_harvested")
    return (
        Study(spark, folder)
        .final_area()
        .withColumn("harvest_ha", harvested * ACRE_TO_HA)
        .withColumn("harvested_share", F.when(planted != 0, harvested / planted))
    )


def jun_shortfall_approx(spark: SparkSession, folder: str) -> DataFrame:
    """County shortfall with an approximate tenth percentile, for very many
    groups: a bounded-size quantile sketch per group instead of a sort."""
    return Study(spark, folder).county_panel(exact=False).select(
        "state_alpha", "county_ansi", "commodity_desc", "year", "jun_shortfall"
    )


def entity_feature_panel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The state feature panel with area-weighted 'US' rows, written as a
    headed CSV stage table replacing earlier output."""
    out = out or output_dir(spark, "entity_feature_panel")
    csv_sink(Study(spark, folder).entity_panel(), out)
    return read_back_csv(spark, out, PANEL_SCHEMA)


def county_feature_panel(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The feature panel of every county and commodity with a bushel yield."""
    out = out or output_dir(spark, "county_feature_panel")
    parquet_sink(Study(spark, folder).county_panel(), out)
    return spark.read.parquet(out)


def county_rollup_to_state(spark: SparkSession, folder: str) -> DataFrame:
    """County rows rolled up to state rows, weighted by harvested hectares."""
    panel = Study(spark, folder).county_panel()
    return weighted_rollup(
        panel,
        ["state_alpha", "commodity_desc", "year"],
        "harvest_ha",
        ["yield_bu_acre", "temp_JA", "prec_JA", "jun_shortfall"],
        sum_cols=["harvest_ha", "acres_harvested"],
        extra={"counties": F.count(F.lit(1))},
    )


def _national_features(study: Study, weighted: bool) -> DataFrame:
    detail = study.entity_panel_detail()
    cols = ["jun_shortfall", "temp_JA", "prec_JA"]
    if weighted:
        means = {c: weighted_mean(c, "harvest_ha", fill_weight=False) for c in cols}
        total_ha = F.sum("harvest_ha")
    else:
        means = {c: plain_mean(c) for c in cols}
        total_ha = F.count(F.lit(1)).cast("double")
    agg = detail.groupBy("year").agg(
        *[e.alias(c) for c, e in means.items()],
        F.sum("acres_harvested").alias("harvest_total_acres"),
        total_ha.alias("harvest_total_ha"),
    )
    published = study.national_yield(FEATURE_YEARS)
    return agg.join(published, "year", "left").select(
        "year",
        "yield_bu_acre",
        "yield_t_ha",
        (F.col("year") - F.lit(1987)).cast("int").alias("trend"),
        "jun_shortfall",
        "temp_JA",
        "prec_JA",
        (F.col("prec_JA") * F.col("prec_JA")).alias("prec_JA_sq"),
        dummy_of(F.col("year")).cast("int").alias("dummy_2003"),
        "harvest_total_acres",
        "harvest_total_ha",
    )


def national_features_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """National features per year as harvest-weighted state means (weights
    not filled), joined to the published national yield."""
    return _national_features(Study(spark, folder), weighted=True)


def national_features_equal(spark: SparkSession, folder: str) -> DataFrame:
    """National features per year with every state weighted equally."""
    return _national_features(Study(spark, folder), weighted=False)


def rollup_vs_published_yield(spark: SparkSession, folder: str) -> DataFrame:
    """The study states' weighted yield against the published national yield."""
    study = Study(spark, folder)
    us = study.entity_panel().where(F.col("state") == TOTAL_LABEL).select(
        "year", F.col(TARGET).alias("rolled_up")
    )
    pub = study.national_yield(FEATURE_YEARS).select("year", F.col(TARGET).alias("published"))
    return us.join(pub, "year", "left").select(
        "year", "rolled_up", "published", (F.col("rolled_up") - F.col("published")).alias("gap")
    )


def latest_periods(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The ``n`` latest years of the national total rows, oldest first."""
    us = Study(spark, folder).entity_panel().where(F.col("state") == TOTAL_LABEL)
    return edge_rows(us, ["year"], n, last=True)


def model_panel(spark: SparkSession, folder: str) -> DataFrame:
    """State features with condition features joined on, plus rebuilt 'US' rows."""
    return Study(spark, folder).model_panel()


def exploration_panel(spark: SparkSession, folder: str) -> DataFrame:
    """National panel for feature exploration, years with a yield only."""
    return Study(spark, folder).exploration_panel()


def feature_coverage(spark: SparkSession, folder: str, min_pairs: int = 5) -> DataFrame:
    """Per rating feature: complete pairs with the target, all rows, whether
    the pairs suffice for a fit and whether the feature has no gaps."""
    panel = Study(spark, folder).exploration_panel()
    pairs = [F.count_if(F.col(f).isNotNull() & F.col(TARGET).isNotNull()).alias(f) for f in R.ANNUAL_FEATURES]
    counts = panel.agg(F.count(F.lit(1)).alias("n_rows"), F.count(TARGET).alias("_n_target"), *pairs)
    return counts.unpivot(["n_rows", "_n_target"], R.ANNUAL_FEATURES, "feature", "n_pairs").select(
        "feature",
        "n_pairs",
        "n_rows",
        (F.col("n_pairs") >= min_pairs).alias("enough"),
        (F.col("n_pairs") == F.col("_n_target")).alias("no_gaps"),
    )


def training_span(spark: SparkSession, folder: str, min_rows: int = 5) -> DataFrame:
    """Per specification and entity: first and last complete training year and
    the number of training rows; entities without one get 0 rows."""
    study = Study(spark, folder)
    rows = SP.spec_rows(study.model_panel(), study.table("model_specs"))
    return rows.groupBy("spec", "state").agg(
        F.min(F.when(F.col("is_train"), F.col("year"))).alias("first_year"),
        F.max(F.when(F.col("is_train"), F.col("year"))).alias("last_year"),
        F.count_if("is_train").alias("n_train"),
    ).withColumn("ok", F.col("n_train") >= min_rows)


__all__ = [
    "MODEL_PANEL_COLUMNS",
    "county_feature_panel",
    "county_rollup_to_state",
    "entity_feature_panel",
    "entity_mean_p10",
    "exploration_panel",
    "feature_coverage",
    "jun_shortfall",
    "jun_shortfall_approx",
    "latest_periods",
    "model_panel",
    "national_features_equal",
    "national_features_weighted",
    "rollup_vs_published_yield",
    "training_span",
]
