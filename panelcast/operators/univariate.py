"""Univariate least-squares lines of a target on each of many features.

Features are unpivoted to ``(keys, feature, x)`` and every line is one
aggregation with Spark's ``regr_*`` functions, partial-aggregated map-side.
Constant targets and features are guarded explicitly: a constant target has
no R-squared and a constant feature no line at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_pairs(df: DataFrame, keys: list[str], target: str, features: list[str]) -> DataFrame:
    """Long form ``(keys, feature, x, y)`` of the complete (feature, target) pairs."""
    long = df.select(*keys, F.col(target).cast("double").alias("y"), *[F.col(f).cast("double") for f in features])
    long = long.unpivot([*keys, "y"], features, "feature", "x")
    return long.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def univariate_lines(df: DataFrame, keys: list[str], target: str, features: list[str], min_pairs: int = 5) -> DataFrame:
    """Per ``keys`` and feature with at least ``min_pairs`` pairs: n_pairs,
    coef (slope), intercept, r2, and the x range and means for plotting."""
    pairs = feature_pairs(df, keys, target, features)
    agg = pairs.groupBy(*keys, "feature").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.regr_slope("y", "x").alias("_slope"),
        F.regr_intercept("y", "x").alias("_intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.min("x").alias("x_min"),
        F.max("x").alias("x_max"),
        F.avg("x").alias("x_mean"),
        F.avg("y").alias("y_mean"),
    )
    has_line = F.col("_vx") > 0
    return agg.where(F.col("n_pairs") >= min_pairs).select(
        *keys,
        "feature",
        "n_pairs",
        F.when(has_line, F.col("_slope")).alias("coef"),
        F.when(has_line, F.col("_intercept")).alias("intercept"),
        F.when(has_line & (F.col("_vy") > 0), F.col("_r2")).alias("r2"),
        "x_min",
        "x_max",
        "x_mean",
        "y_mean",
    )


def rank_lines(lines: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``: 1 for the highest r2 within ``keys``, NULLs last, ties by feature."""
    w = Window.orderBy(F.col("r2").desc_nulls_last(), F.col("feature"))
    if keys:
        w = Window.partitionBy(*keys).orderBy(F.col("r2").desc_nulls_last(), F.col("feature"))
    return lines.withColumn("rank", F.row_number().over(w).cast("int"))


def line_points(lines: DataFrame, keys: list[str], points: int = 100, centered: bool = False) -> DataFrame:
    """``points`` evenly spaced points of each line from the minimum to the
    maximum x; with ``centered`` x is measured from its mean and the line's
    intercept is the mean target."""
    lo = F.col("x_min") - F.col("x_mean") if centered else F.col("x_min")
    hi = F.col("x_max") - F.col("x_mean") if centered else F.col("x_max")
    intercept = F.col("y_mean") if centered else F.col("intercept")
    pts = lines.select(*keys, "feature", "coef", intercept.alias("_b0"), lo.alias("_lo"), hi.alias("_hi"),
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("_lo") + F.col("point") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1)
    return pts.select(
        *keys, "feature", F.col("point").cast("int").alias("point"), x.alias("x"),
        (F.when(F.col("coef").isNotNull(), F.col("_b0")) + F.col("coef") * x).alias("y"),
    )
