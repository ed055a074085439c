"""Incremental condition tables: the weekly compact table from a stream of
condition records, and the annual features merged batch by batch.

State lives in three keyed logs under one folder:

* ``clean_log``  - per batch, the latest revision of every rating key the
  batch touched (partitioned by year, sorted by week),
* ``weekly_log`` - per batch, the recomputed rows of the touched entity-weeks,
* ``annual_log`` - per batch, the recomputed rows of the touched entity-years.

A batch first reduces its own rows to one winner per rating key (a grouped
``max_by``, so repeated loads collapse map-side), then recomputes only the
entity-weeks and entity-years it touched, reading only the touched weeks
(or the season weeks) of the clean log.  The current tables are the latest logged row per key.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import ratings as R
from panelcast.plans.study import ENTITY_YEAR
from panelcast.session import output_dir
from panelcast.sources.conditions import CONDITION_KEY, ENTITY_WEEK, condition_rows, latest_per_key
from panelcast.streaming import log as L

CLEAN_LOG = "clean_log"
WEEKLY_LOG = "weekly_log"
ANNUAL_LOG = "annual_log"
CHECKPOINT = "_checkpoint"

CONDITION_COLUMNS = [
    "record_id", "loaded_at", "commodity_desc", "statisticcat_desc", "unit_desc",
    "state_alpha", "county_ansi", "year", "reference_period_desc", "Value",
]


def merge_condition_batch(
    batch: DataFrame,
    batch_id: int,
    state_dir: str,
    weekly: bool = True,
    annual: bool = False,
    season_weeks: tuple[int, int] = (24, 35),
) -> None:
    """Merge one batch of landed condition records into the logs.

    The clean log is partitioned by year and sorted by week within its
    files, so recomputing the touched entity-weeks reads the touched weeks,
    and recomputing the touched entity-years the ``season_weeks`` the annual
    features use, skipping other weeks by row-group statistics.
    """
    spark = batch.sparkSession
    rows = condition_rows(batch).where(F.col("year").isNotNull() & F.col("week").isNotNull())
    clean_path = f"{state_dir}/{CLEAN_LOG}"
    # Folders by year, rows sorted by week within each file, so reads of a
    # few weeks skip the rest by row-group statistics.
    winners = latest_per_key(rows).sortWithinPartitions("year", "week")
    L.write_batch(winners, clean_path, batch_id, ["year"])
    log = L.read_log(spark, clean_path)
    if log is None:
        return
    changed = log.where(F.col(L.BATCH) == batch_id)
    # The touched (year, week) pairs are a short list: at most one per week of each season.
    touched_weeks = changed.select("year", "week").distinct().collect()
    if not touched_weeks:
        return
    years = sorted({r["year"] for r in touched_weeks})
    history = L.read_log(spark, clean_path, upto=batch_id).where(F.col("year").isin(years)).drop(L.BATCH)
    if weekly:
        weeks = sorted({r["week"] for r in touched_weeks})
        current = L.latest(history.where(F.col("week").isin(weeks)), CONDITION_KEY, order=["loaded_at", "record_id"])
        touched = changed.select(*ENTITY_WEEK).distinct()
        rows_w = R.weekly_compact(current.join(touched, ENTITY_WEEK, "left_semi"), ENTITY_WEEK)
        L.write_batch(rows_w, f"{state_dir}/{WEEKLY_LOG}", batch_id, ["year"])
    if annual:
        lo, hi = season_weeks
        current = L.latest(history.where(F.col("week").between(lo, hi)), CONDITION_KEY, order=["loaded_at", "record_id"])
        touched = changed.select(*ENTITY_YEAR).distinct()
        weeks = R.weekly_compact(current.join(touched, ENTITY_YEAR, "left_semi"), ENTITY_WEEK)
        L.write_batch(R.annual_features(weeks, ENTITY_YEAR), f"{state_dir}/{ANNUAL_LOG}", batch_id, ["year"])


def _no_conditions(spark: SparkSession) -> DataFrame:
    """An empty table of clean condition rows."""
    types = {"record_id": "long", "loaded_at": "timestamp_ntz"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in CONDITION_COLUMNS)
    return latest_per_key(condition_rows(spark.createDataFrame([], schema)))


def weekly_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current weekly compact table maintained under ``state_dir``."""
    df = L.latest_rows(spark, f"{state_dir}/{WEEKLY_LOG}", ENTITY_WEEK)
    if df is None:
        df = R.weekly_compact(_no_conditions(spark), ENTITY_WEEK)
    return df.select(*ENTITY_WEEK, "GE", "FAIR", "PVP", "cond_index")


def annual_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current annual feature table maintained under ``state_dir``."""
    df = L.latest_rows(spark, f"{state_dir}/{ANNUAL_LOG}", ENTITY_YEAR)
    if df is None:
        df = R.annual_features(R.weekly_compact(_no_conditions(spark), ENTITY_WEEK), ENTITY_YEAR)
    return df.select(*ENTITY_YEAR, *R.ANNUAL_FEATURES)


def run_weekly_stream(
    spark: SparkSession, landing: str, state_dir: str, schema, max_files_per_trigger: int = 1
) -> None:
    """Process every condition file landed under ``landing`` and stop.

    Files are read oldest first, ``max_files_per_trigger`` per micro-batch.
    The checkpoint under ``state_dir`` records finished batches, so a later
    call picks up only files landed since, and a batch cut short by a failure
    is run again with the same id and the same files.
    """
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
        .select(*CONDITION_COLUMNS)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: merge_condition_batch(df, bid, state_dir))
        .option("checkpointLocation", f"{state_dir}/{CHECKPOINT}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def load_ranges(records: DataFrame, parts: int, column: str = "loaded_at") -> list[Column]:
    """Conditions that split ``records`` into about equal ranges of a timestamp
    column, oldest first.  They compare it with literals, which reach the scan."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {column})")
    qs = [i / parts for i in range(1, parts)]
    cuts = sorted(set(records.agg(F.percentile_approx(micros, qs, 10_000).alias("q")).first()["q"] or []))
    edges = [F.expr(f"TIMESTAMP_NTZ'{datetime(1970, 1, 1) + timedelta(microseconds=q)}'") for q in cuts]
    at = F.col(column)
    if not edges:
        return [F.lit(True)]
    between = [(at > lo) & (at <= hi) for lo, hi in zip(edges, edges[1:])]
    return [at <= edges[0], *between, at > edges[-1]]


def condition_annual_upsert(
    spark: SparkSession, folder: str, batches: int = 4, state_dir: str | None = None
) -> DataFrame:
    """Merge the landed condition records into the annual feature table in
    ``batches`` loaded_at ranges, oldest first, and return the table."""
    from panelcast.session import read_table

    state_dir = state_dir or output_dir(spark, "condition_annual_upsert")
    records = read_table(spark, folder, "condition_records").select(*CONDITION_COLUMNS)
    for i, part in enumerate(load_ranges(records, batches)):
        merge_condition_batch(records.where(part), i, state_dir, weekly=False, annual=True)
    return annual_table(spark, state_dir)
