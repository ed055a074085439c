"""The study's stage tables, built lazily from one folder of landed tables.

``Study(spark, folder)`` exposes each intermediate table of the yield study as
a lazy DataFrame.  Nothing runs until a job acts on a result, and each job
composes only the stages it needs, so Catalyst prunes columns and pushes
filters down to the landed Parquet scans.

Stages and the landed tables they read:

* climate_lines, state_codes -> ``climate_long`` -> ``weather`` /
  ``county_weather``
* survey_pages -> ``survey_records`` -> ``survey_metrics``, ``state_yield_area``,
  ``national_yield``
* condition_records -> ``conditions_clean`` -> ``conditions_weekly`` ->
  ``conditions_annual``
* all of them -> ``entity_panel`` (state panel with US rows), ``model_panel``,
  ``exploration_panel``, ``county_panel``
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.measures import ACRE_TO_HA, BU_ACRE_TO_T_HA
from panelcast.functions.parsing import normalize_entity
from panelcast.operators import ratings as R
from panelcast.operators.rollup import append_total_rows, weighted_rollup
from panelcast.operators.shortfall import tail_shortfall
from panelcast.plans import weather as W
from panelcast.session import read_table
from panelcast.sources.climate import parse_climate_lines
from panelcast.sources.conditions import ENTITY_WEEK, condition_rows, latest_conditions
from panelcast.sources.survey import survey_records

# The seven states of the study and its feature years.
STUDY_STATES = ["IA", "IL", "IN", "OH", "MO", "MN", "NE"]
FEATURE_YEARS = (1988, 2024)
RATING_YEARS = (1987, 2024)
# Trend counts years from this base; the dummy marks the drought year.
TREND_BASE = 1987
DUMMY_YEAR = 2003
TOTAL_LABEL = "US"
STUDY_COMMODITY = "SOYBEANS"
YIELD_UNIT = "BU / ACRE"
AREA_UNIT = "ACRES"

ENTITY_YEAR = ["state_alpha", "county_ansi", "commodity_desc", "year"]

SURVEY_PAGE_COLUMNS = ["page_id", "request", "page_no", "fetched_at", "http_status", "body"]
CONDITION_COLUMNS = [
    "record_id", "loaded_at", "commodity_desc", "statisticcat_desc", "unit_desc",
    "state_alpha", "county_ansi", "year", "reference_period_desc", "Value",
]

PANEL_COLUMNS = [
    "state",
    "year",
    "yield_bu_acre",
    "trend",
    "jun_shortfall",
    "temp_JA",
    "prec_JA",
    "prec_JA_sq",
    "dummy_2003",
    "acres_harvested",
    "harvest_ha",
]


def trend_of(year) -> F.Column:
    return (year - F.lit(TREND_BASE)).cast("double")


def dummy_of(year) -> F.Column:
    return (year == F.lit(DUMMY_YEAR)).cast("double")


class Study:
    """Lazy stage tables of the yield study over the landed tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def landed(self, name: str, columns: list[str]) -> DataFrame:
        """A landed raw table, pruned to ``columns``."""
        return self.table(name).select(*columns)

    # ---- climate -------------------------------------------------------
    @cached_property
    def climate_long(self) -> DataFrame:
        return parse_climate_lines(self.landed("climate_lines", ["source", "line"]), self.table("state_codes"))

    @cached_property
    def weather(self) -> DataFrame:
        """Summer weather per (state_alpha, year), all states and years."""
        return W.summer_weather(self.climate_long, ["state_alpha"])

    @cached_property
    def county_climate(self) -> DataFrame:
        """The accepted months of division lines, with the division as county."""
        return self.climate_long.where(F.col("division") > 0).withColumn(
            "county_ansi", F.lpad(F.col("division").cast("string"), 3, "0")
        )

    @cached_property
    def county_weather(self) -> DataFrame:
        """Summer weather per (state_alpha, county_ansi, year) from division lines."""
        return W.summer_weather(self.county_climate, ["state_alpha", "county_ansi"])

    # ---- survey --------------------------------------------------------
    @cached_property
    def survey_records(self) -> DataFrame:
        return survey_records(self.landed("survey_pages", SURVEY_PAGE_COLUMNS))

    @cached_property
    def survey_metrics(self) -> DataFrame:
        """Yield and harvested area per (level, state, county, commodity, year)."""
        recs = self.survey_records.where(
            F.col("statisticcat_desc").isin("YIELD", "AREA HARVESTED") & F.col("year").isNotNull()
        )
        is_yield = F.col("statisticcat_desc") == "YIELD"
        is_area = F.col("statisticcat_desc") == "AREA HARVESTED"
        acres = F.coalesce(F.sum(F.when(is_area, F.col("value"))), F.lit(0.0))
        return (
            recs.groupBy("agg_level_desc", "state_alpha", "county_ansi", "commodity_desc", "year")
            .agg(
                F.avg(F.when(is_yield, F.col("value"))).alias("yield"),
                F.min(F.when(is_yield, F.col("unit_desc"))).alias("yield_unit"),
                acres.alias("acres_harvested"),
            )
            .withColumn("harvest_ha", F.col("acres_harvested") * F.lit(ACRE_TO_HA))
        )

    def study_series(self, states=STUDY_STATES, years=FEATURE_YEARS) -> DataFrame:
        """State yield and area of the study states and the published national
        yield, from one aggregation over the survey records.

        Rows are keyed by (agg_level_desc, state, year), with a NULL state on
        the national rows.  Jobs that need both
        the state and the national series filter this one table, so the pages
        are parsed once and the shared exchange is reused.
        """
        level, stat, unit = F.col("agg_level_desc"), F.col("statisticcat_desc"), F.col("unit_desc")
        state_rows = (
            (level == "STATE")
            & F.col("state_alpha").isin(list(states))
            & stat.isin("YIELD", "AREA HARVESTED")
        )
        national_rows = (
            (level == "NATIONAL") & (stat == "YIELD") & (unit == YIELD_UNIT)
            & (F.col("reference_period_desc") == "YEAR")
        )
        recs = self.survey_records.where(
            (F.col("commodity_desc") == STUDY_COMMODITY) & F.col("year").between(*years) & (state_rows | national_rows)
        )
        is_yield = (stat == "YIELD") & (unit == YIELD_UNIT)
        is_area = (stat == "AREA HARVESTED") & (unit == AREA_UNIT)
        acres = F.coalesce(F.sum(F.when(is_area, F.col("value"))), F.lit(0.0))
        state = F.when(level == "STATE", F.col("state_alpha")).alias("state")
        return recs.groupBy("agg_level_desc", state, "year").agg(
            F.avg(F.when(is_yield, F.col("value"))).alias("yield_bu_acre"),
            F.round(acres).cast("long").alias("acres_harvested"),
        )

    def state_yield_area(self, states=STUDY_STATES, years=FEATURE_YEARS) -> DataFrame:
        """State yield (BU / ACRE) and harvested acres of the study commodity."""
        return (
            self.study_series(states, years)
            .where(F.col("agg_level_desc") == "STATE")
            .select("state", "year", "yield_bu_acre", "acres_harvested")
            .withColumn("harvest_ha", F.col("acres_harvested") * F.lit(ACRE_TO_HA))
        )

    def national_yield(self, years=FEATURE_YEARS) -> DataFrame:
        """Published national yield per year, in bu/acre and t/ha."""
        return (
            self.study_series(STUDY_STATES, years)
            .where(F.col("agg_level_desc") == "NATIONAL")
            .select("year", "yield_bu_acre")
            .withColumn("yield_t_ha", F.col("yield_bu_acre") * F.lit(BU_ACRE_TO_T_HA))
        )

    def final_area(self) -> DataFrame:
        """Mean final planted and harvested acres per level, entity, commodity and year."""
        statistic = F.col("statisticcat_desc")
        finals = self.survey_records.where(
            (F.col("reference_period_desc") == "YEAR")
            & (F.col("unit_desc") == AREA_UNIT)
            & F.col("year").isNotNull()
            & statistic.isin("AREA PLANTED", "AREA HARVESTED")
        )
        return finals.groupBy("agg_level_desc", "state_alpha", "county_ansi", "commodity_desc", "year").agg(
            F.avg(F.when(statistic == "AREA PLANTED", F.col("value"))).alias("acres_planted"),
            F.avg(F.when(statistic == "AREA HARVESTED", F.col("value"))).alias("acres_harvested"),
        )

    # ---- conditions ----------------------------------------------------
    @cached_property
    def conditions_clean(self) -> DataFrame:
        return latest_conditions(self.landed("condition_records", CONDITION_COLUMNS))

    @cached_property
    def conditions_weekly(self) -> DataFrame:
        rows = condition_rows(self.landed("condition_records", CONDITION_COLUMNS))
        return R.latest_weekly(rows.where(F.col("year").isNotNull() & F.col("week").isNotNull()), ENTITY_WEEK)

    @cached_property
    def conditions_annual(self) -> DataFrame:
        return R.annual_features(self.conditions_weekly, ENTITY_YEAR)

    def state_conditions(self, years: tuple[int, int] | None = None) -> DataFrame:
        """Annual condition features of state rows of the study commodity,
        one row per (state, year).

        Cleaning already strips and upper-cases the state and types the year,
        and county and commodity are fixed here, so the annual rows are unique
        per (state, year) without another grouping.
        """
        a = self.conditions_annual.where(
            (F.col("county_ansi") == "") & (F.col("commodity_desc") == STUDY_COMMODITY)
        )
        if years:
            a = a.where(F.col("year").between(*years))
        return a.select(F.col("state_alpha").alias("state"), "year", *R.ANNUAL_FEATURES)

    # ---- panels --------------------------------------------------------
    def entity_panel_detail(
        self, states=STUDY_STATES, years=FEATURE_YEARS, shortfall_of: str = "yield_bu_acre"
    ) -> DataFrame:
        """State rows of the feature panel: weather decides which rows exist,
        yield and area are left-joined, then shortfall, trend and dummy.

        ``shortfall_of`` is the column whose tail gives ``jun_shortfall``:
        the yield itself, or ``prec_jun`` for one that knows no yield."""
        weather = self.weather.where(
            F.col("state_alpha").isin(list(states)) & F.col("year").between(*years)
        ).withColumnRenamed("state_alpha", "state")
        joined = weather.join(self.state_yield_area(states, years), ["state", "year"], "left")
        panel = tail_shortfall(joined, ["state"], shortfall_of)
        return panel.select(
            "state",
            "year",
            "yield_bu_acre",
            trend_of(F.col("year")).alias("trend"),
            "jun_shortfall",
            "temp_JA",
            "prec_JA",
            "prec_JA_sq",
            dummy_of(F.col("year")).alias("dummy_2003"),
            F.col("acres_harvested").cast("double").alias("acres_harvested"),
            "harvest_ha",
        )

    def entity_panel(self) -> DataFrame:
        """The state feature panel plus one area-weighted 'US' row per year."""
        detail = self.entity_panel_detail()
        means = [c for c in PANEL_COLUMNS if c not in ("state", "year", "harvest_ha")]
        totals = weighted_rollup(detail, ["year"], "harvest_ha", means, weight_out="harvest_ha")
        return append_total_rows(detail, totals, "state", TOTAL_LABEL).select(*PANEL_COLUMNS)

    def model_panel(self, shortfall_of: str = "yield_bu_acre") -> DataFrame:
        """State features with condition features left-joined, plus rebuilt
        'US' rows (areas summed, other columns area-weighted)."""
        features = self.entity_panel_detail(shortfall_of=shortfall_of).select(
            normalize_entity("state").alias("state"), *[c for c in PANEL_COLUMNS if c != "state"]
        )
        detail = features.join(self.state_conditions(), ["state", "year"], "left")
        cols = MODEL_PANEL_COLUMNS
        means = [c for c in cols if c not in ("state", "year", "harvest_ha", "acres_harvested")]
        totals = weighted_rollup(
            detail, ["year"], "harvest_ha", means, sum_cols=["harvest_ha", "acres_harvested"]
        )
        return append_total_rows(detail.select(*cols), totals, "state", TOTAL_LABEL).select(*cols)

    def exploration_panel(self, years=RATING_YEARS) -> DataFrame:
        """National exploration panel: state ratings with yield and area
        left-joined, rolled up per year, years with a yield only."""
        ratings = self.state_conditions(years)
        detail = self.entity_panel_detail().select("state", "year", "yield_bu_acre", "harvest_ha", "acres_harvested")
        joined = ratings.join(detail, ["state", "year"], "left")
        means = ["yield_bu_acre", *R.ANNUAL_FEATURES]
        out = weighted_rollup(joined, ["year"], "harvest_ha", means, sum_cols=["harvest_ha", "acres_harvested"])
        return out.where(F.col("yield_bu_acre").isNotNull()).select(*EXPLORATION_COLUMNS)

    def county_yields(self) -> DataFrame:
        """Yield in bushels and harvested area per county, commodity and year."""
        return self.survey_metrics.where(
            (F.col("agg_level_desc") == "COUNTY") & (F.col("yield_unit") == YIELD_UNIT)
        ).select("state_alpha", "county_ansi", "commodity_desc", "year", "yield", "acres_harvested", "harvest_ha")

    def county_panel(self, exact: bool = True, rain_shortfall: bool = False) -> DataFrame:
        """Feature panel per county and commodity with a bushel yield.

        With ``exact=False`` the shortfall threshold is an approximate
        percentile with rank error at most 1e-4 of the group size.  With
        ``rain_shortfall`` it is that of June rain over all weather years."""
        metrics = self.county_yields()
        county = ["state_alpha", "county_ansi"]
        if rain_shortfall:
            weather = tail_shortfall(self.county_weather, county, "prec_jun", exact=exact)
            panel = weather.join(metrics, [*county, "year"], "inner")
        else:
            joined = self.county_weather.join(metrics, [*county, "year"], "inner")
            panel = tail_shortfall(joined, [*county, "commodity_desc"], "yield", exact=exact)
        return panel.select(
            "state_alpha",
            "county_ansi",
            "commodity_desc",
            "year",
            F.col("yield").alias("yield_bu_acre"),
            trend_of(F.col("year")).alias("trend"),
            "jun_shortfall",
            "temp_JA",
            "prec_JA",
            "prec_JA_sq",
            dummy_of(F.col("year")).alias("dummy_2003"),
            "acres_harvested",
            "harvest_ha",
        )


MODEL_PANEL_COLUMNS = [
    "state",
    "year",
    "yield_bu_acre",
    "harvest_ha",
    "acres_harvested",
    "trend",
    "jun_shortfall",
    "temp_JA",
    "prec_JA",
    "prec_JA_sq",
    "dummy_2003",
    *R.ANNUAL_FEATURES,
]

EXPLORATION_COLUMNS = ["year", "yield_bu_acre", "harvest_ha", "acres_harvested", *R.ANNUAL_FEATURES]

