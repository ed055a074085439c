"""Monthly climate tables and summer weather features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.measures import mean_of_present
from panelcast.sources.climate import MONTHS

TEMP_SOURCE = "climate-temp-monthly-v2"
PREC_SOURCE = "climate-prec-monthly-v2"


def monthly_wide(climate_long: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with ``jan..dec``: the mean of all values of the
    month (repeated and revised lines are averaged), NULL when absent.

    A pivot with the twelve months listed, i.e. one conditional aggregation.
    """
    return climate_long.groupBy(*keys).agg(
        *[F.avg(F.when(F.col("month") == i + 1, F.col("value"))).alias(m) for i, m in enumerate(MONTHS)]
    )


def summer_weather(
    climate_long: DataFrame,
    entity_keys: list[str],
    temp_source: str = TEMP_SOURCE,
    prec_source: str = PREC_SOURCE,
) -> DataFrame:
    """Summer features per entity and year present in both sources:
    temp_JA and prec_JA (mean of the non-null July and August monthly means),
    prec_JA_sq (prec_JA squared) and prec_jun.

    Both sources are read in one scan and reduced in one aggregation keyed by
    entity and year, instead of two pivots and a join.
    """
    t = F.col("source") == temp_source
    p = F.col("source") == prec_source

    def month_mean(src, m):
        return F.avg(F.when(src & (F.col("month") == m), F.col("value")))

    agg = (
        climate_long.where(F.col("source").isin(temp_source, prec_source) & F.col("month").isin(6, 7, 8))
        .groupBy(*entity_keys, "year")
        .agg(
            F.max(t).alias("_has_t"),
            F.max(p).alias("_has_p"),
            month_mean(t, 7).alias("_t7"),
            month_mean(t, 8).alias("_t8"),
            month_mean(p, 6).alias("_p6"),
            month_mean(p, 7).alias("_p7"),
            month_mean(p, 8).alias("_p8"),
        )
        .where(F.col("_has_t") & F.col("_has_p"))
    )
    prec_ja = mean_of_present(F.col("_p7"), F.col("_p8"))
    return agg.select(
        *entity_keys,
        "year",
        mean_of_present(F.col("_t7"), F.col("_t8")).alias("temp_JA"),
        prec_ja.alias("prec_JA"),
        (prec_ja * prec_ja).alias("prec_JA_sq"),
        F.col("_p6").alias("prec_jun"),
    )
