"""Forecasts of parts, groups and a total made to add up.

Each forecast is moved as little as possible, in units of its usual error, until
every group is the weighted mean of its parts and the total that of its groups.

In a tree this least-squares problem needs no matrix.  On the way up, a node
joins its own forecast with the one that its parts give it, each weighted by
its precision.  On the way down, the change of a node is shared among its parts
by their weight and variance.  Both ways are sums per node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reconcile(parts: DataFrame, groups: DataFrame, totals: DataFrame, total: list[str], group: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three tables with a column ``reconciled``.

    Each has a ``forecast`` and its ``rmse``; parts and groups have a positive
    ``weight`` in the node above them.  ``totals`` has one row per ``total``
    and ``groups`` one per ``total`` and ``group``.  A forecast whose error is
    zero stays as it is, unless all that it must agree with are as certain.
    """
    rmse = F.col("rmse")
    groups = _joined(groups, parts, [*total, *group], F.col("forecast"), rmse * rmse)
    totals = _joined(totals, groups, total, F.col("best"), F.col("variance")).withColumn("reconciled", F.col("best"))
    groups = _handed_down(groups, totals, total, "best", F.col("variance"))
    parts = _handed_down(parts, groups, [*total, *group], "forecast", rmse * rmse)
    return parts, groups, totals


def _joined(nodes: DataFrame, parts: DataFrame, keys: list[str], value: Column, variance: Column) -> DataFrame:
    """``nodes`` with what their parts say of them, and the ``best`` value from both sources."""
    w = F.col("weight")
    sums = parts.groupBy(*keys).agg(
        F.sum(w).alias("parts_weight"),
        (F.sum(w * value) / F.sum(w)).alias("parts_value"),
        (F.sum(w * w * variance) / (F.sum(w) * F.sum(w))).alias("parts_variance"),
    )
    own, theirs = F.col("rmse") * F.col("rmse"), F.col("parts_variance")
    trust = F.coalesce(F.try_divide(theirs, own + theirs), F.lit(0.0))
    change = trust * (F.col("forecast") - F.col("parts_value"))
    return nodes.join(sums, keys).withColumns({"best": F.col("parts_value") + change, "variance": trust * own})


def _handed_down(parts: DataFrame, nodes: DataFrame, keys: list[str], value: str, variance: Column) -> DataFrame:
    above = nodes.select(
        *keys,
        (F.col("reconciled") - F.col("parts_value")).alias("change_above"),
        (F.col("parts_weight") * F.col("parts_variance")).alias("spread_above"),
    )
    share = F.coalesce(F.try_divide(F.col("weight") * variance, F.col("spread_above")), F.lit(0.0))
    return parts.join(above, keys).withColumn("reconciled", F.col(value) + share * F.col("change_above")).drop("change_above", "spread_above")
