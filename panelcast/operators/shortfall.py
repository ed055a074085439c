"""Tail shortfall: how far a low value falls below its entity's mean.

For each row, ``mean - x`` when ``x`` is at or below the entity's q-quantile,
else 0.  The statistics span all rows of the entity, and one NULL value zeroes
the whole entity.  The per-entity mean and quantile are window aggregates over
``partitionBy(keys)``, so the rows shuffle once and are never joined back.
An entity holds one row per period, so a window partition stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_tail_stats(
    df: DataFrame, keys: list[str], col: str, q: float = 0.1, exact: bool = True, accuracy: int = 10_000
) -> DataFrame:
    """Add ``_n``, ``_n_val``, ``_mean`` and ``_pq`` (the q-quantile) per entity.

    The exact quantile interpolates linearly between order statistics; the
    approximate one has a rank error of at most ``n / accuracy``.
    """
    w = Window.partitionBy(*keys)
    pq = F.percentile(col, q) if exact else F.percentile_approx(col, q, accuracy)
    return df.withColumns(
        {
            "_n": F.count(F.lit(1)).over(w),
            "_n_val": F.count(col).over(w),
            "_mean": F.avg(col).over(w),
            "_pq": pq.over(w),
        }
    )


def tail_shortfall(
    df: DataFrame,
    keys: list[str],
    col: str,
    out: str = "jun_shortfall",
    q: float = 0.1,
    exact: bool = True,
    accuracy: int = 10_000,
) -> DataFrame:
    """Add ``out`` = entity mean - ``col`` where ``col`` <= its entity's
    q-quantile (ties included), else 0; 0 throughout an entity with a NULL."""
    stats = with_tail_stats(df, keys, col, q, exact, accuracy)
    value = (
        F.when(F.col("_n_val") < F.col("_n"), F.lit(0.0))
        .when(F.col(col) <= F.col("_pq"), F.col("_mean") - F.col(col))
        .otherwise(F.lit(0.0))
    )
    return stats.withColumn(out, value).drop("_n", "_n_val", "_mean", "_pq")


def mean_and_quantile(df: DataFrame, keys: list[str], col: str, q: float = 0.1) -> DataFrame:
    """One row per entity: n, the mean and the exact q-quantile of ``col``,
    both NULL when any value is NULL."""
    complete = F.count(col) == F.count(F.lit(1))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.when(complete, F.avg(col)).alias("mean"),
        F.when(complete, F.percentile(col, q)).alias("pq"),
    )
