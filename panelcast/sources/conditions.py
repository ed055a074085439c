"""Weekly crop-condition records.

The feed mixes CONDITION and PROGRESS statistics, repeats loads and revises
values later.  ``condition_rows`` types one landed row; ``latest_conditions``
keeps the latest revision per key.  The dedup is a grouped ``max_by`` so
repeated loads collapse in the map-side partial aggregate before any shuffle,
however many copies of one record land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.parsing import (
    condition_label,
    decimal_or_null,
    integral_or_null,
    normalize_entity,
    week_number,
)

ENTITY_WEEK = ["state_alpha", "county_ansi", "commodity_desc", "year", "week"]
CONDITION_KEY = ENTITY_WEEK + ["condition"]


def condition_rows(records: DataFrame, statistic: str = "CONDITION", also: list[str] | None = None) -> DataFrame:
    """Typed rows of one statistic, before dedup.

    Columns: state_alpha (whitespace removed, upper case), county_ansi,
    commodity_desc, year, week, condition, pct, record_id, loaded_at.  Year
    and week may be NULL here.  ``also`` names landed columns to keep as they are.
    """
    return records.where(F.col("statisticcat_desc") == statistic).select(
        normalize_entity("state_alpha").alias("state_alpha"),
        "county_ansi",
        "commodity_desc",
        integral_or_null("year").alias("year"),
        week_number("reference_period_desc").alias("week"),
        condition_label("unit_desc").alias("condition"),
        decimal_or_null("Value").alias("pct"),
        "record_id",
        "loaded_at",
        *(also or []),
    )


def latest_conditions(records: DataFrame, statistic: str = "CONDITION") -> DataFrame:
    """Cleaned rows of one statistic: those with a readable year and week, one per key, the
    latest revision by ``(loaded_at, record_id)``."""
    win = latest_per_key(condition_rows(records, statistic))
    return win.where(F.col("year").isNotNull() & F.col("week").isNotNull())


def latest_per_key(rows: DataFrame) -> DataFrame:
    order = F.struct("loaded_at", "record_id")
    win = (
        rows.groupBy(*CONDITION_KEY)
        .agg(F.max_by(F.struct("pct", "record_id", "loaded_at"), order).alias("w"))
    )
    return win.select(*CONDITION_KEY, "w.pct", "w.record_id", "w.loaded_at")
