"""Weighted roll-ups of entity rows to total rows.

A weighted mean is ``sum(w * x) / sum(w)`` with explicit guards: it is NULL
when any value in the group is NULL (a bare ratio of sums would silently skip
it) or when the weight sum is not positive.  All columns of a roll-up are one
grouped aggregation, so partial sums combine map-side before the shuffle and
a group holding a third of the rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame, exclude: list[str] = ()) -> list[str]:
    """Numeric columns of ``df`` in schema order, except ``exclude``."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, _NUMERIC) and f.name not in exclude]


def weighted_mean(x: str, weight: str, fill_weight: bool = True) -> Column:
    """Aggregate expression: the guarded weighted mean of ``x``.

    With ``fill_weight`` a NULL weight counts as 0; otherwise a NULL weight
    also makes the mean NULL.
    """
    w = F.coalesce(F.col(weight), F.lit(0.0)) if fill_weight else F.col(weight)
    xv = F.col(x).cast("double")
    wsum = F.sum(w)
    complete = F.count(xv) == F.count(F.lit(1))
    if not fill_weight:
        complete = complete & (F.count(F.col(weight)) == F.count(F.lit(1)))
    positive = wsum > 0 if fill_weight else wsum != 0
    return F.when(complete & positive, F.sum(w * xv) / wsum)


def plain_mean(x: str) -> Column:
    """Aggregate expression: the mean of ``x``, NULL if any value is NULL."""
    xv = F.col(x).cast("double")
    return F.when(F.count(xv) == F.count(F.lit(1)), F.avg(xv))


def sum_as_zero(x: str) -> Column:
    """Aggregate expression: the sum of ``x`` with NULL counted as 0."""
    return F.coalesce(F.sum(F.col(x).cast("double")), F.lit(0.0))


def weighted_rollup(
    df: DataFrame,
    group_keys: list[str],
    weight: str,
    mean_cols: list[str],
    sum_cols: list[str] = (),
    weight_out: str | None = None,
    fill_weight: bool = True,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per ``group_keys``: guarded weighted means of ``mean_cols``,
    sums (NULL as 0) of ``sum_cols``, the sum of the weight as ``weight_out``
    if given, and any ``extra`` named aggregates, all in one aggregation."""
    aggs = [weighted_mean(c, weight, fill_weight).alias(c) for c in mean_cols]
    aggs += [sum_as_zero(c).alias(c) for c in sum_cols]
    if weight_out:
        aggs.append(sum_as_zero(weight).alias(weight_out))
    aggs += [e.alias(name) for name, e in (extra or {}).items()]
    return df.groupBy(*group_keys).agg(*aggs)


def append_total_rows(detail: DataFrame, totals: DataFrame, entity: str, label: str = "US") -> DataFrame:
    """Label roll-up rows with the total entity and append them to the detail."""
    labelled = totals.withColumn(entity, F.lit(label))
    return detail.unionByName(labelled.select(*[c for c in detail.columns if c in labelled.columns]),
                              allowMissingColumns=True)
