"""Which earlier season of a series developed most like a given one.

Two seasons are compared by time warping: each week of one is paired with a
near week of the other so that the values differ least in sum.  All pairs of
seasons of many series are aligned at once, cell by cell.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors then need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A series of 50 years has 1,225 pairs of seasons.
SERIES_AT_ONCE = 100


def most_alike(weekly: DataFrame, series: list[str], value: str, nearest: int = 3, reach: int = 2) -> DataFrame:
    """Per ``series``, year and rank: the earlier ``analog_year`` and its ``distance``.

    ``weekly`` has one row and a non-null ``value`` per series, ``year`` and
    ``week``.  The earlier season is cut off after the last week of the later
    one, so that a running season is compared with the same part of others.
    Weeks more than ``reach`` apart are never paired; seasons that cannot be
    aligned so are left out.  Of equal distances the later year comes first.

    A series is gathered in one row: a few values for each year on record.
    """
    rows = weekly.groupBy(*series).agg(F.sort_array(F.collect_list(F.struct("year", "week", F.col(value).alias("value")))).alias("on_record"))
    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*series).schema)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SERIES_AT_ONCE):
                part = batch.iloc[at : at + SERIES_AT_ONCE]
                of, found = _compare(part["year"], part["week"], part["value"], nearest, reach)
                yield pd.concat([part[series].iloc[of].reset_index(drop=True), found], axis=1)

    return rows.select(*series, "on_record.year", "on_record.week", "on_record.value").mapInPandas(
        compare, f"{keys}, year int, rank int, analog_year int, distance double"
    )


def _compare(years: pd.Series, weeks: pd.Series, values: pd.Series, nearest: int, reach: int) -> tuple[np.ndarray, pd.DataFrame]:
    """The nearest seasons of all series, and the place of the series that each belongs to."""
    owner = np.repeat(np.arange(len(years)), years.map(len))
    year, week, value = (np.concatenate(list(c)) for c in (years, weeks, values))
    begins = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(year, prepend=year[0] - 1))
    size = np.diff(begins, append=len(year))
    season = np.repeat(np.arange(len(begins)), size)
    place = np.arange(len(year)) - begins[season]
    # One column a season; absent weeks are NaN and pair with none.
    week_of, value_of = np.full((2, size.max(), len(begins)), np.nan)
    week_of[place, season], value_of[place, season] = week, value
    owner, year, last = owner[begins], year[begins], week[begins + size - 1]

    n_earlier = np.arange(len(owner)) - np.searchsorted(owner, owner)
    later = np.repeat(np.arange(len(owner)), n_earlier)
    earlier = later - 1 - (np.arange(len(later)) - np.repeat(np.cumsum(n_earlier) - n_earlier, n_earlier))
    cut = (week_of[:, earlier] <= last[later]).sum(0)
    later, earlier, cut = later[cut > 0], earlier[cut > 0], cut[cut > 0]
    cost = alignment_cost(week_of[:, later], value_of[:, later], size[later], week_of[:, earlier], value_of[:, earlier], cut, reach)
    distance = cost / (size[later] + cut)

    order = np.lexsort((-year[earlier], distance, later))
    order = order[np.isfinite(distance[order])]
    rank = np.arange(len(order)) - np.searchsorted(later[order], later[order]) + 1
    order, rank = order[rank <= nearest], rank[rank <= nearest]
    found = {"year": year[later[order]], "rank": rank, "analog_year": year[earlier[order]], "distance": distance[order]}
    return owner[later[order]], pd.DataFrame(found)


def alignment_cost(
    week_a: np.ndarray, a: np.ndarray, size_a: np.ndarray, week_b: np.ndarray, b: np.ndarray, size_b: np.ndarray, reach: int
) -> np.ndarray:
    """The least cost of aligning season ``a`` with ``b``, one pair in each column.

    A pair of weeks costs the difference of its values, twice if it is the
    first or follows a step in both seasons.  Infinite where no alignment keeps
    all pairs within ``reach`` weeks.
    """
    total = np.full(a.shape[1], np.inf)
    above = np.full((len(b) + 1, a.shape[1]), np.inf)
    for i in range(len(a)):
        row = np.full_like(above, np.inf)
        for j in range(len(b)):
            cost = np.where(np.abs(week_a[i] - week_b[j]) <= reach, np.abs(a[i] - b[j]), np.inf)
            both = above[j] if i or j else 0.0
            row[j + 1] = np.minimum(np.minimum(above[j + 1], row[j]) + cost, both + 2 * cost)
        ends = np.flatnonzero(size_a == i + 1)
        total[ends] = row[size_b[ends], ends]
        above = row
    return total
