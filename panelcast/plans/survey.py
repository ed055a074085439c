"""Survey jobs: parse landed API pages, audit them, and derive the annual
yield and area series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.plans.study import AREA_UNIT, FEATURE_YEARS, STUDY_STATES, SURVEY_PAGE_COLUMNS, Study
from panelcast.session import Stage, materialize, output_dir
from panelcast.sources import survey as S
from panelcast.sources.sinks import parquet_sink

PER_ACRE = " / ACRE"
# The statistic behind each column of the filled table.
MEASURED = {"yield": "YIELD", "acres": "AREA HARVESTED", "production": "PRODUCTION"}

SERIES_KEYS = [
    "agg_level_desc",
    "state_alpha",
    "county_ansi",
    "commodity_desc",
    "statisticcat_desc",
    "year",
    "reference_period_desc",
]


def survey_pages_parse(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per survey record of the latest counting pages.

    Writes the records to ``out/records`` (with the raw year text) and the
    pages that are not status 200 or not valid JSON to ``out/quarantine``.  If a
    required field is absent from every record it fails before either is
    replaced.
    """
    out = out or output_dir(spark, "survey_pages_parse")
    pages = Study(spark, folder).landed("survey_pages", SURVEY_PAGE_COLUMNS)
    stage = Stage(spark, "survey_pages_parse")
    records = stage.write(S.survey_records(pages).select(*S.RECORD_COLUMNS, "year_text"), "records")
    S.check_required_fields(records)
    rejects = S.page_rejects(pages).where(F.col("reason").isin("http_error", "bad_json"))
    parquet_sink(rejects, f"{out}/quarantine")
    parquet_sink(records, f"{out}/records")
    stage.drop("records")
    return spark.read.parquet(f"{out}/records").select(*S.RECORD_COLUMNS)


def withheld_values_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Final yields, areas and productions side by side, per place, crop, year
    and measure; one that is missing is worked out from the other two.

    ``filled`` names the statistic that was worked out, and ``ratio`` shows how
    far three reported figures contradict each other."""
    place = ["agg_level_desc", "state_alpha", "county_ansi", "commodity_desc"]
    statistic, unit = F.col("statisticcat_desc"), F.col("unit_desc")
    finals = Study(spark, folder).survey_records.where((F.col("reference_period_desc") == "YEAR") & F.col("year").isNotNull())
    per_acre = (statistic == "YIELD") & unit.endswith(PER_ACRE)
    area = (statistic == "AREA HARVESTED") & (unit == AREA_UNIT)
    measure = F.when(per_acre, F.replace(unit, F.lit(PER_ACRE), F.lit(""))).when(statistic == "PRODUCTION", unit)
    means = finals.where(per_acre | area | (statistic == "PRODUCTION")).groupBy(*place, "year", measure.alias("measure")).agg(
        *[F.avg(F.when(statistic == s, F.col("value"))).alias(c) for c, s in MEASURED.items()], F.bool_or(per_acre).alias("per_acre")
    )
    means = materialize(means, "measures")
    # One entry a measure and year, and the area, which is the same for every measure.
    entry = F.struct("measure", "yield", "production", "per_acre")
    crops = means.where("per_acre").select("commodity_desc", "measure").distinct()
    years = means.groupBy(*place, "year").agg(
        F.max("acres").alias("acres"), F.collect_list(F.when(F.col("measure").isNotNull(), entry)).alias("entries")
    )
    rows = years.select(*place, "year", "acres", F.inline("entries")).join(F.broadcast(crops), ["commodity_desc", "measure"])
    expected = F.col("yield") * F.col("acres")
    derived = {
        "yield": F.when(F.col("acres") != 0, F.col("production") / F.nullif("acres", F.lit(0.0))),
        "acres": F.when(F.col("yield") != 0, F.col("production") / F.nullif("yield", F.lit(0.0))),
        "production": expected,
    }
    filled = F.coalesce(*[F.when(F.col(c).isNull() & d.isNotNull(), MEASURED[c]) for c, d in derived.items()])
    return rows.select(
        *place, "year", "measure", *[F.coalesce(c, d).alias(c) for c, d in derived.items()],
        filled.alias("filled"), F.when(expected != 0, F.col("production") / F.nullif(expected, F.lit(0.0))).alias("ratio"),
    )


def survey_page_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed pages that add no record, with the reason."""
    return S.page_rejects(Study(spark, folder).landed("survey_pages", SURVEY_PAGE_COLUMNS))


def page_completeness_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per request, whether the counting pages form a complete run 1..n.

    The requests that are not complete are written to ``out`` as the list to
    fetch again.
    """
    out = out or output_dir(spark, "page_completeness_check")
    check = S.page_completeness(Study(spark, folder).landed("survey_pages", SURVEY_PAGE_COLUMNS))
    parquet_sink(check, f"{out}/check")
    written = spark.read.parquet(f"{out}/check")
    parquet_sink(written.where(~F.col("complete")).select("request", "missing_pages", "max_page"), f"{out}/refetch")
    return written


def survey_metric_by_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Annual yield and harvested area per level, entity, commodity and year."""
    return Study(spark, folder).survey_metrics


def state_yield_area(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Study-state soybean yield and harvested area, written as a yield stage
    table and an area stage table."""
    out = out or output_dir(spark, "state_yield_area")
    sya = Study(spark, folder).state_yield_area(STUDY_STATES, FEATURE_YEARS)
    parquet_sink(sya, f"{out}/combined")
    both = spark.read.parquet(f"{out}/combined")
    parquet_sink(both.select("state", "year", "yield_bu_acre"), f"{out}/yield")
    parquet_sink(both.select("state", "year", "acres_harvested", "harvest_ha"), f"{out}/area")
    y = spark.read.parquet(f"{out}/yield")
    a = spark.read.parquet(f"{out}/area")
    return y.join(a, ["state", "year"], "inner").select(
        "state", "year", "yield_bu_acre", "acres_harvested", "harvest_ha"
    )


def national_yield_series(spark: SparkSession, folder: str) -> DataFrame:
    """National soybean yield per year in bu/acre and t/ha."""
    return Study(spark, folder).national_yield(FEATURE_YEARS)


def forecast_vs_final(spark: SparkSession, folder: str) -> DataFrame:
    """Each in-season forecast against the final annual estimate.

    One aggregation per (series, year, period), combined map-side, then a
    window over the aggregated rows of each series-year attaches the final to
    its forecasts; the pages are parsed once.
    """
    period = F.col("reference_period_desc")
    is_final = period == "YEAR"
    is_forecast = period.startswith("YEAR - ") & period.endswith("FORECAST")
    recs = Study(spark, folder).survey_records.where(
        F.col("agg_level_desc").isin("STATE", "NATIONAL")
        & F.col("year").isNotNull()
        & F.col("value").isNotNull()
        & (is_final | is_forecast)
    )
    keys = ["state_alpha", "commodity_desc", "statisticcat_desc", "year"]
    per_period = recs.groupBy(*keys, "reference_period_desc").agg(F.avg("value").alias("mean"))
    w = Window.partitionBy(*keys)
    with_final = per_period.withColumn("final", F.max(F.when(is_final, F.col("mean"))).over(w))
    revision = F.col("final") - F.col("forecast")
    return (
        with_final.where(~is_final & F.col("final").isNotNull())
        .withColumnRenamed("mean", "forecast")
        .select(
            *keys,
            "reference_period_desc",
            "forecast",
            "final",
            revision.alias("revision"),
            F.when(F.col("final") != 0, 100.0 * revision / F.col("final")).alias("revision_pct"),
        )
    )


def reduce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Each survey series reduced to one number: the mean of its values and
    the first landed value (smallest page_id, then position in the page)."""
    recs = Study(spark, folder).survey_records.where(F.col("value").isNotNull())
    return recs.groupBy(*SERIES_KEYS).agg(
        F.avg("value").alias("mean_value"),
        F.min_by("value", F.struct("page_id", "record_pos")).alias("first_value"),
        F.count("value").alias("n"),
    )
