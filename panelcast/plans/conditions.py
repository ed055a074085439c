"""Condition jobs: clean the weekly ratings, compact them to buckets, derive
the seasonal features, and audit the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.parsing import integral_or_null, normalize_entity
from panelcast.operators import ratings as R
from panelcast.operators.alignment import most_alike
from panelcast.operators.rollup import weighted_rollup
from panelcast.plans.study import CONDITION_COLUMNS, STUDY_COMMODITY, Study
from panelcast.session import output_dir
from panelcast.sources.conditions import CONDITION_KEY, ENTITY_WEEK, condition_rows, latest_conditions
from panelcast.sources.sinks import parquet_sink, read_back_csv, save_by_extension


def condition_records_clean(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed, deduplicated ratings, the latest revision per key, written as a
    table."""
    out = out or output_dir(spark, "condition_records_clean")
    parquet_sink(Study(spark, folder).conditions_clean, out)
    return spark.read.parquet(out)


def condition_weekly_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly GE, FAIR, PVP shares and the condition index per entity-week."""
    return Study(spark, folder).conditions_weekly


def rating_sum_check(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Entity-weeks whose five shares are incomplete or do not add to about
    100; they are written to a quarantine table."""
    out = out or output_dir(spark, "rating_sum_check")
    issues = R.rating_sum_issues(Study(spark, folder).conditions_clean, ENTITY_WEEK)
    parquet_sink(issues, out)
    return spark.read.parquet(out)


def condition_annual_features(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """The seven mid-season features per entity, commodity and year.

    Written to ``out``, Parquet or CSV by its extension; the weekly table is
    available from ``condition_features`` for callers that need both.
    """
    out = out or output_dir(spark, "condition_annual_features") + ".parquet"
    _, annual = condition_features(spark, folder)
    written = save_by_extension(annual, out)
    if written.lower().endswith(".csv"):
        return read_back_csv(spark, written, annual.schema)
    return spark.read.parquet(written)


def condition_features(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The weekly compact table and the annual features, both lazy."""
    study = Study(spark, folder)
    return study.conditions_weekly, study.conditions_annual


def national_condition_weekly(spark: SparkSession, folder: str) -> DataFrame:
    """National weekly shares: state shares weighted by the state's harvested
    acres of the same commodity and year."""
    study = Study(spark, folder)
    return _national_shares(study, study.survey_metrics, F.col("year"))


def national_condition_weekly_prior_area(spark: SparkSession, folder: str) -> DataFrame:
    """National weekly shares that can be computed in season: state shares
    weighted by the final harvested acres of the year before."""
    study = Study(spark, folder)
    return _national_shares(study, study.final_area(), F.col("year") + 1)


def _national_shares(study: Study, areas: DataFrame, serves: Column) -> DataFrame:
    """State shares weighted by ``areas``; ``serves`` is the year that an area is used for."""
    weekly = study.conditions_weekly.where(F.col("county_ansi") == "")
    area = areas.where(F.col("agg_level_desc") == "STATE").select(
        "state_alpha", "commodity_desc", serves.alias("year"), F.col("acres_harvested").alias("_w")
    )
    joined = weekly.join(area, ["state_alpha", "commodity_desc", "year"], "left")
    shares = ["GE", "FAIR", "PVP", "cond_index"]
    out = weighted_rollup(
        joined, ["commodity_desc", "year", "week"], "_w", shares, extra={"states": F.count(F.lit(1))}
    )
    return out.select("commodity_desc", "year", "week", *shares, "states")


def late_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rating values that changed after their first load, and how late."""
    rows = condition_rows(Study(spark, folder).landed("condition_records", CONDITION_COLUMNS)).where(
        F.col("year").isNotNull() & F.col("week").isNotNull()
    )
    return R.revision_audit(rows, CONDITION_KEY)


def condition_vintages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Every crop rating with the period in which it was the latest known
    value, written as the history table.

    ``ratings.known_at`` gives all ratings as they were known at a moment, so
    that past forecasts can be redone with what was known then."""
    out = out or output_dir(spark, "condition_vintages")
    rows = condition_rows(Study(spark, folder).landed("condition_records", CONDITION_COLUMNS))
    rows = rows.where(F.col("year").isNotNull() & F.col("week").isNotNull())
    parquet_sink(R.rating_versions(rows, CONDITION_KEY), out)
    return spark.read.parquet(out)


def crop_progress_pace(spark: SparkSession, folder: str) -> DataFrame:
    """How far each crop stage has come per entity and week, against the year
    before and the mean of the five years before.

    Missing years are neither filled nor replaced by older ones."""
    records = Study(spark, folder).landed("condition_records", CONDITION_COLUMNS)
    stages = latest_conditions(records, "PROGRESS").withColumnRenamed("condition", "stage").where("pct is not null")
    series = ["state_alpha", "county_ansi", "commodity_desc", "stage"]
    years = Window.partitionBy(*series, "week").orderBy("year")
    five = years.rangeBetween(-5, -1)
    return stages.select(
        *series,
        "year",
        "week",
        "pct",
        F.max("pct").over(years.rangeBetween(-1, -1)).alias("last_year"),
        F.count("pct").over(five).cast("int").alias("n_years"),
        F.avg("pct").over(five).alias("avg_5yr"),
    ).withColumn("pace", F.col("pct") - F.col("avg_5yr"))


def county_coverage_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct counties reporting per state, commodity and year
    (HyperLogLog++; a fixed-size sketch per group, merged map-side)."""
    clean = Study(spark, folder).conditions_clean.where(F.col("county_ansi") != "")
    return clean.groupBy("state_alpha", "commodity_desc", "year").agg(
        F.approx_count_distinct("county_ansi", rsd).alias("counties")
    )


def dedup_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The first landed condition record (smallest record_id) per normalised
    key; NULL keys form their own group."""
    recs = Study(spark, folder).landed("condition_records", CONDITION_COLUMNS).where(
        F.col("statisticcat_desc") == "CONDITION"
    )
    norm = recs.select(
        "record_id",
        "loaded_at",
        "commodity_desc",
        "unit_desc",
        normalize_entity("state_alpha").alias("state_alpha"),
        "county_ansi",
        integral_or_null("year").alias("year"),
        "reference_period_desc",
        "Value",
    )
    keys = ["state_alpha", "county_ansi", "commodity_desc", "year", "reference_period_desc", "unit_desc"]
    first = norm.groupBy(*keys).agg(
        F.min_by(F.struct("record_id", "loaded_at", "Value"), F.col("record_id")).alias("f")
    )
    return first.select(
        "f.record_id",
        "f.loaded_at",
        "commodity_desc",
        "unit_desc",
        "state_alpha",
        "county_ansi",
        "year",
        "reference_period_desc",
        "f.Value",
    )


def collapse_duplicate_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Soybean annual condition rows of all counties of a state and year
    collapsed to one row of feature means."""
    annual = Study(spark, folder).conditions_annual.where(F.col("commodity_desc") == STUDY_COMMODITY)
    return annual.groupBy("state_alpha", "year").agg(
        *[F.avg(c).alias(c) for c in R.ANNUAL_FEATURES],
        F.count(F.lit(1)).alias("rows"),
    )


__all__ = [
    "collapse_duplicate_periods",
    "condition_annual_features",
    "condition_features",
    "condition_records_clean",
    "condition_vintages",
    "condition_weekly_compact",
    "county_coverage_approx",
    "crop_progress_pace",
    "dedup_keys",
    "late_revision_audit",
    "national_condition_weekly",
    "national_condition_weekly_prior_area",
    "rating_sum_check",
]


def analog_seasons(spark: SparkSession, folder: str, weeks: tuple[int, int] = (24, 35)) -> DataFrame:
    """For each season of a state's or county's crop, the three earlier ones
    whose ratings developed most alike, even if somewhat earlier or later."""
    weekly = Study(spark, folder).conditions_weekly.where(F.col("week").between(*weeks))
    return most_alike(weekly, ["state_alpha", "county_ansi", "commodity_desc"], "GE")
