"""Which of very many tests are more than chance."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators import stats
from panelcast.session import materialize

# Executors then need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(stats)


def slope_p_value(n_pairs: Column, r2: Column) -> Column:
    """Two-sided p-value of the slope of a line through ``n_pairs`` points (Student's t)."""

    @F.pandas_udf("double")
    def p_value(df: pd.Series, rest: pd.Series) -> pd.Series:
        # df / (df + t^2) is the share of the variance that the line leaves.
        return pd.Series([stats.betainc(d / 2, 0.5, x) for d, x in zip(df, rest)], dtype=float)

    return p_value((n_pairs - 2).cast("double"), F.greatest(1 - r2, F.lit(0.0)))


def adjust_p_values(tests: DataFrame, p_value: str = "p_value") -> DataFrame:
    """``tests`` with ``q_value``, the p-value adjusted by Benjamini and Hochberg over all rows.

    Calling every row with a ``q_value`` up to a limit a finding keeps the
    expected share of false ones at that limit.  Rows with a null p-value do not
    count and have a null ``q_value``.

    The rank of a p-value among all is found without sorting them in one place:
    distinct values are dealt out by range, each range counts its own rows, and
    only one figure for each range is carried to the others.
    """
    spark, p = tests.sparkSession, F.col(p_value)
    tests = materialize(tests, "tests")
    counted = tests.where(p.isNotNull()).groupBy(p_value).agg(F.count("*").alias("n"))
    ranges = materialize(counted.repartitionByRange(p_value).withColumn("part", F.spark_partition_id()), "p-values")
    sizes = {r["part"]: r["n"] for r in ranges.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    if not sizes:
        return tests.withColumn("q_value", F.lit(None).cast("double"))
    parts = sorted(sizes)
    before = dict(zip(parts, np.cumsum([0, *(sizes[k] for k in parts)]).tolist()))
    offsets = spark.createDataFrame([(k, before[k]) for k in parts], "part int, before long")
    upwards = Window.partitionBy("part").orderBy(p)
    rank = F.col("before") + F.sum("n").over(upwards)
    rated = ranges.join(F.broadcast(offsets), "part").withColumn("rate", p * sum(sizes.values()) / rank)
    lowest = {r["part"]: r["rate"] for r in rated.groupBy("part").agg(F.min("rate").alias("rate")).collect()}
    beyond, least = [], 1.0
    for k in reversed(parts):
        beyond.append((k, least))
        least = min(least, lowest[k])
    downwards = Window.partitionBy("part").orderBy(p.desc())
    q = F.least(F.min("rate").over(downwards), F.col("beyond"))
    adjusted = rated.join(F.broadcast(spark.createDataFrame(beyond, "part int, beyond double")), "part").select(p_value, q.alias("q_value"))
    return tests.join(adjusted, p_value, "left")
