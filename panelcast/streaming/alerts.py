"""Season alerts from the stream of condition records.

A week's rating closes three days after the week: later records change no
alert.  Each micro-batch adds its records to a log of entity-weeks, moves the
stream's clock to its latest load time and raises the alerts whose deadline the
clock has passed.  All logs are keyed by batch id, so a batch that is run again
after a stop writes the same alerts, and none is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.sources.conditions import ENTITY_WEEK, condition_rows
from panelcast.streaming import log as L

WEEK_LOG = "week_log"
CLOCK_LOG = "clock_log"
ALERT_LOG = "alert_log"
CHECKPOINT = "_checkpoint"

COUNTED_DAYS = 3
LATE_DAYS = 10
SHARP_DROP = 15.0
WATCHED_WEEKS = (28, 35)
ALERT = [*ENTITY_WEEK, "alert"]
ALERT_COLUMNS = [*ALERT, "change"]


def _after(days: int) -> Column:
    """The moment so many days after the end of the week."""
    return F.date_add("ending", days).cast("timestamp_ntz")


def counted_weeks(records: DataFrame) -> DataFrame:
    """Per entity and week with a rating loaded in time, the latest good and excellent share and the week's last day."""
    rows = condition_rows(records, also=["week_ending"]).withColumn("ending", F.col("week_ending").try_cast("date"))
    in_time = rows.where(F.col("year").isNotNull() & F.col("week").isNotNull() & (F.col("loaded_at").cast("timestamp_ntz") < _after(COUNTED_DAYS)))
    load = F.struct("loaded_at", "record_id", "pct")
    return in_time.groupBy(*ENTITY_WEEK).agg(
        F.max("ending").alias("ending"), *[F.max(F.when(F.col("condition") == label.upper(), load)).alias(label) for label in ("good", "excellent")]
    )


def watch_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Take in one batch of landed records and raise the alerts that have become due."""
    spark = batch.sparkSession
    L.write_batch(batch.agg(F.max(F.col("loaded_at").cast("timestamp_ntz")).alias("clock")), f"{state_dir}/{CLOCK_LOG}", batch_id)
    L.write_batch(counted_weeks(batch), f"{state_dir}/{WEEK_LOG}", batch_id, ["year"])
    clock = L.read_log(spark, f"{state_dir}/{CLOCK_LOG}", upto=batch_id)
    earlier = F.max(F.when(F.col(L.BATCH) < batch_id, F.col("clock")))
    before, now = clock.agg(earlier, F.max("clock")).first()
    weeks = L.read_log(spark, f"{state_dir}/{WEEK_LOG}", upto=batch_id)
    if weeks is None or now is None:
        return
    # The years of this batch, and those in which a deadline has passed since the last one; at most one value a season.
    years = {r["year"] for r in weeks.where(F.col(L.BATCH) == batch_id).select("year").distinct().collect()}
    years |= set(range(before.year - 1, now.year + 1)) if before else set()
    due = standing_alerts(weeks.where(F.col("year").isin(sorted(years))), F.lit(now))
    raised = L.read_log(spark, f"{state_dir}/{ALERT_LOG}", upto=batch_id - 1)
    if raised is not None:
        due = due.join(raised.where(F.col("year").isin(sorted(years))).select(*ALERT), ALERT, "left_anti")
    L.write_batch(due, f"{state_dir}/{ALERT_LOG}", batch_id, ["year"])


def standing_alerts(weeks: DataFrame, clock: Column, ended: bool = False) -> DataFrame:
    """The alerts that the counted ``weeks`` of all batches give when the clock stands at ``clock``.

    With ``ended`` no more records will come, so that every week counts as closed.
    """
    latest = weeks.groupBy(*ENTITY_WEEK).agg(*[F.max(c).alias(c) for c in ("ending", "good", "excellent")])
    season = Window.partitionBy(*ENTITY_WEEK[:-1]).orderBy("week")
    share, week = F.col("good.pct") + F.col("excellent.pct"), F.col("week")
    known = latest.withColumn("share", share).withColumns(
        {"last_week": F.lag("week").over(season), "last_share": F.lag("share").over(season), "next_week": F.lead("week").over(season)}
    )
    change = F.when(F.col("last_week") == week - 1, F.col("share") - F.col("last_share"))
    closed = F.lit(True) if ended else _after(COUNTED_DAYS) <= clock
    drop = F.when(closed & (change <= -SHARP_DROP), F.struct(week.alias("week"), F.lit("drop").alias("alert"), change.alias("change")))
    missing = (week + 1).between(*WATCHED_WEEKS) & ~F.col("next_week").eqNullSafe(week + 1) & (_after(LATE_DAYS) <= clock)
    late = F.when(missing, F.struct((week + 1).alias("week"), F.lit("late").alias("alert"), F.lit(None).cast("double").alias("change")))
    found = known.select(*ENTITY_WEEK[:-1], F.inline(F.array_compact(F.array(drop, late))))
    return found.select(*ALERT_COLUMNS)


def alerts_table(spark: SparkSession, state_dir: str, ended: bool = False) -> DataFrame:
    """All alerts raised so far; with ``ended`` also those of the last weeks, whose deadline no later record has shown to be past."""
    raised = L.read_log(spark, f"{state_dir}/{ALERT_LOG}")
    weeks = L.read_log(spark, f"{state_dir}/{WEEK_LOG}")
    if weeks is None:
        types = ["string", "string", "string", "int", "int", "string", "double"]
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in zip(ALERT_COLUMNS, types)))
    clock = L.read_log(spark, f"{state_dir}/{CLOCK_LOG}").agg(F.max("clock")).first()[0]
    # Only weeks about the clock can still be open.
    last = weeks.where(F.col("year") >= clock.year - 1)
    rest = standing_alerts(last if ended else last.limit(0), F.lit(clock), ended)
    if raised is None:
        return rest
    raised = raised.select(*ALERT_COLUMNS)
    return raised.unionByName(rest.join(raised.select(*ALERT), ALERT, "left_anti"))


def run_alert_stream(spark: SparkSession, landing: str, state_dir: str, schema, max_files_per_trigger: int = 1) -> None:
    """Watch every condition file landed under ``landing`` and stop; a later call goes on from the checkpoint."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, batch_id: watch_batch(df, batch_id, state_dir))
        .option("checkpointLocation", f"{state_dir}/{CHECKPOINT}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
