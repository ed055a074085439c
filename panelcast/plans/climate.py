"""Climate jobs: parse the fixed-width lines, quarantine rejects, and derive
the monthly and summer weather tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.plans.study import Study
from panelcast.plans.weather import PREC_SOURCE, TEMP_SOURCE, monthly_wide
from panelcast.session import output_dir
from panelcast.sources.climate import accepted_months, classify_with_states
from panelcast.sources.climate import climate_line_rejects as _rejects
from panelcast.sources.sinks import parquet_sink


def climate_lines_parse(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Parse the landed climate lines into one row per accepted line and month.

    Writes the parsed table to ``out/parsed`` and the rejected lines with
    their reason to ``out/quarantine``; returns the written parsed table.
    """
    out = out or output_dir(spark, "climate_lines_parse")
    study = Study(spark, folder)
    lines = study.landed("climate_lines", ["source", "line"])
    classified = classify_with_states(lines, study.table("state_codes"))
    parquet_sink(classified.where(F.col("reason").isNotNull()).select("source", "line", "reason"), f"{out}/quarantine")
    parquet_sink(accepted_months(classified), f"{out}/parsed")
    return spark.read.parquet(f"{out}/parsed")


def climate_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every climate line the parser rejects, with the first rule it breaks."""
    return _rejects(Study(spark, folder).landed("climate_lines", ["source", "line"]))


def climate_monthly_wide(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per (source, state_alpha, year) with twelve monthly means over
    all divisions of the state, written as a table replacing earlier output."""
    out = out or output_dir(spark, "climate_monthly_wide")
    wide = monthly_wide(Study(spark, folder).climate_long, ["source", "state_alpha", "year"])
    parquet_sink(wide, out)
    return spark.read.parquet(out)


def weather_features(
    spark: SparkSession, folder: str, years: tuple[int, int] | None = None, states: list[str] | None = None
) -> DataFrame:
    """Summer weather per (state_alpha, year) present in both climate sources;
    optionally limited to an inclusive year range and a state list."""
    w = Study(spark, folder).weather
    if years:
        w = w.where(F.col("year").between(*years))
    if states:
        w = w.where(F.col("state_alpha").isin(list(states)))
    return w


def county_weather_features(spark: SparkSession, folder: str) -> DataFrame:
    """Summer weather per climate division (county) and year."""
    return Study(spark, folder).county_weather


def climate_departures(spark: SparkSession, folder: str, normal: tuple[int, int] = (1991, 2020)) -> DataFrame:
    """Each observed month against the mean of the ``normal`` years and its
    rank among all years on record, per source, state and division.

    Sentinels of months not yet observed (-90 degrees or less, negative
    rainfall) are left out before anything is counted.
    """
    source, value = F.col("source"), F.col("value")
    unobserved = ((source == TEMP_SOURCE) & (value <= -90)) | ((source == PREC_SOURCE) & (value < 0))
    series = ["source", "state_alpha", "division", "month"]
    # The mean of equal values can differ from them in the last bit, and would then not tie with other years.
    mean = F.when(F.min("value") == F.max("value"), F.min("value")).otherwise(F.avg("value"))
    months = Study(spark, folder).climate_long.where(~unobserved).groupBy(*series, "year").agg(mean.alias("value"))
    record = Window.partitionBy(*series)
    in_normal = F.when(F.col("year").between(*normal), value)
    return (
        months.withColumn("rank", F.rank().over(record.orderBy("value")))
        .withColumn("normal_years", F.count(in_normal).over(record))
        .withColumn("normal", F.avg(in_normal).over(record))
        .withColumn("years", F.count("value").over(record))
        .select(
            "source", "state_alpha", "division", "year", "month", "value", "normal_years", "normal",
            (value - F.col("normal")).alias("departure"), "years", "rank",
        )
    )
