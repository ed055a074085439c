"""Weekly and seasonal condition features from cleaned ratings.

All three steps are single conditional aggregations: the buckets of a week
are pivoted with ``avg(when(...))`` and the seven seasonal features of a year
are computed in one pass over its weeks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.measures import RATING_BUCKETS, RATING_LABELS, bucket_of, condition_index, mean_of_present

ANNUAL_FEATURES = [
    "gex_JA_mean",
    "gex_JA_min",
    "fair_JA_mean",
    "pvp_JA_max",
    "cond_index_JA_mean",
    "gex_week31",
    "gex_trend",
]


def weekly_compact(
    clean: DataFrame, keys: list[str], mapping: dict[str, str] | None = None, agg: str = "mean"
) -> DataFrame:
    """One row per ``keys`` (an entity-week) with GE, FAIR, PVP and cond_index.

    Each bucket is the mean (or with ``agg="sum"`` the sum) of the pct of its
    labels; a bucket without a non-null value is 0.  Labels outside the
    mapping are dropped, and entity-weeks with no mapped label have no row.
    """
    mapping = mapping or RATING_BUCKETS
    reducer = F.avg if agg == "mean" else F.sum
    b = clean.withColumn("_bucket", bucket_of("condition", mapping)).where(F.col("_bucket").isNotNull())
    shares = {
        name: F.coalesce(reducer(F.when(F.col("_bucket") == name, F.col("pct"))), F.lit(0.0)).alias(name)
        for name in ("GE", "FAIR", "PVP")
    }
    out = b.groupBy(*keys).agg(*shares.values())
    return out.withColumn("cond_index", condition_index(F.col("GE"), F.col("FAIR"), F.col("PVP")))


def latest_weekly(rows: DataFrame, keys: list[str]) -> DataFrame:
    """:func:`weekly_compact` of typed rows that still hold repeated and revised loads.

    The latest value of each label, by ``(loaded_at, record_id)``, is found in
    the same aggregation that makes the week's row, so the records are shuffled
    once, already combined.
    """
    order = F.struct("loaded_at", "record_id")

    def latest(label: str):
        return F.max_by("pct", F.when(F.col("condition") == label, order)).alias(label)

    weeks = rows.where(F.col("condition").isin(RATING_LABELS)).groupBy(*keys).agg(*map(latest, RATING_LABELS))
    buckets = {
        bucket: F.coalesce(mean_of_present(*[F.col(f"`{r}`") for r in RATING_LABELS if RATING_BUCKETS[r] == bucket]), F.lit(0.0))
        for bucket in ("GE", "FAIR", "PVP")
    }
    out = weeks.select(*keys, *[share.alias(bucket) for bucket, share in buckets.items()])
    return out.withColumn("cond_index", condition_index(F.col("GE"), F.col("FAIR"), F.col("PVP")))


def annual_features(
    weekly: DataFrame,
    keys: list[str],
    season: tuple[int, int] = (27, 35),
    point_week: int = 31,
    trend_weeks: tuple[int, int] = (24, 35),
) -> DataFrame:
    """The seven mid-season features per ``keys`` (an entity-year).

    Means, minimum and maximum run over the inclusive ``season`` weeks;
    ``gex_week31`` is GE in ``point_week`` and ``gex_trend`` is GE in the last
    trend week minus GE in the first, each 0 when the week is absent.  Groups
    with no week in the season have no row.
    """
    lo, hi = season
    in_season = F.col("week").between(lo, hi)

    def seas(c: str):
        return F.when(in_season, F.col(c))

    def at_week(w: int):
        return F.coalesce(F.avg(F.when(F.col("week") == w, F.col("GE"))), F.lit(0.0))

    start, end = trend_weeks
    return (
        weekly.where(F.col("week").between(min(lo, start, point_week), max(hi, end, point_week)))
        .groupBy(*keys)
        .agg(
            F.count_if(in_season).alias("_season_weeks"),
            F.avg(seas("GE")).alias("gex_JA_mean"),
            F.min(seas("GE")).alias("gex_JA_min"),
            F.avg(seas("FAIR")).alias("fair_JA_mean"),
            F.max(seas("PVP")).alias("pvp_JA_max"),
            F.avg(seas("cond_index")).alias("cond_index_JA_mean"),
            at_week(point_week).alias("gex_week31"),
            (at_week(end) - at_week(start)).alias("gex_trend"),
        )
        .where(F.col("_season_weeks") > 0)
        .drop("_season_weeks")
    )


def rating_sum_issues(clean: DataFrame, keys: list[str], tolerance: float = 1.0) -> DataFrame:
    """Entity-weeks whose five labels are not all present with a value
    (``missing_label``) or whose shares do not add to 100 within
    ``tolerance`` (``bad_total``).  ``clean`` has one row per label."""
    five = clean.where(F.col("condition").isin(RATING_LABELS))
    per_week = five.groupBy(*keys).agg(
        F.count_if(F.col("pct").isNotNull()).cast("int").alias("labels"),
        F.sum("pct").alias("total"),
    )
    issue = F.when(F.col("labels") < len(RATING_LABELS), "missing_label").when(
        F.abs(F.col("total") - 100.0) > tolerance, "bad_total"
    )
    return per_week.withColumn("issue", issue).where(F.col("issue").isNotNull())


def revision_audit(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose value changed between the first and the latest load.

    First and last are by ``(loaded_at, record_id)``; NULL counts as a value.
    """
    order = F.struct("loaded_at", "record_id")
    v = F.struct("pct", "loaded_at")
    agg = rows.groupBy(*keys).agg(
        F.min_by(v, order).alias("f"),
        F.max_by(v, order).alias("l"),
        F.count(F.lit(1)).alias("versions"),
    )
    micros = F.expr("timestampdiff(MICROSECOND, f.loaded_at, l.loaded_at)")
    return agg.where(~F.col("f.pct").eqNullSafe(F.col("l.pct"))).select(
        *keys,
        F.col("f.pct").alias("first_pct"),
        F.col("l.pct").alias("last_pct"),
        F.col("f.loaded_at").alias("first_loaded_at"),
        F.col("l.loaded_at").alias("last_loaded_at"),
        F.floor(micros / F.lit(86_400_000_000)).cast("int").alias("days_late"),
        "versions",
    )


def rating_versions(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Every value that each key has had, with the time in which it was the latest known.

    ``rows`` holds all loads.  Of loads at one time the largest ``record_id``
    counts, and a load that repeats the value before it opens no version.
    ``valid_to`` is null for the value that still holds.  All steps run over one
    sorted exchange of the rows.
    """
    loads = Window.partitionBy(*keys).orderBy("loaded_at", "record_id")
    final = rows.withColumn("_next", F.lead("loaded_at").over(loads)).where(~F.col("_next").eqNullSafe(F.col("loaded_at")))
    changed = F.lag("record_id").over(loads).isNull() | ~F.lag("pct").over(loads).eqNullSafe(F.col("pct"))
    versions = final.withColumn("_changed", changed).where("_changed")
    return versions.select(
        *keys,
        F.row_number().over(loads).alias("version"),
        "pct",
        "record_id",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(loads).alias("valid_to"),
    )


def known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The rows of :func:`rating_versions` that held at ``moment``.

    The moment may depend on the row, such as a number of days after its week,
    which gives each season as it looked while it ran.
    """
    return history.where((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
