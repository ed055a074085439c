import random
from functools import cache

import pytest

from panelcast.operators.alignment import most_alike
from panelcast.plans import conditions


def by_recursion(later, earlier, reach=2):
    """The distance of two seasons ({week: value}), by following every alignment."""
    earlier = {w: v for w, v in earlier.items() if w <= max(later)}
    a, b = sorted(later.items()), sorted(earlier.items())

    @cache
    def cost(i, j):
        if i < 0 or j < 0 or abs(a[i][0] - b[j][0]) > reach:
            return float("inf")
        own = abs(a[i][1] - b[j][1])
        if i == j == 0:
            return 2 * own
        return min(cost(i - 1, j) + own, cost(i, j - 1) + own, cost(i - 1, j - 1) + 2 * own)

    return cost(len(a) - 1, len(b) - 1) / (len(a) + len(b)) if b else float("inf")


def expected(weekly):
    seasons = {}
    for *series, year, week, value in weekly:
        seasons.setdefault(tuple(series), {}).setdefault(year, {})[week] = value
    rows = []
    for series, years in seasons.items():
        for year in years:
            found = sorted((by_recursion(years[year], years[y]), -y) for y in years if y < year)
            rows += [(*series, year, rank, -y, pytest.approx(d)) for rank, (d, y) in enumerate(found[:3], 1) if d < float("inf")]
    return sorted(rows, key=lambda r: r[:-2])


def test_gaps_short_seasons_and_ties(spark):
    r = random.Random(1)
    weekly = [
        (s, y, w, float(r.randint(40, 44)))
        for s in ("a", "b", "c")
        for y in range(2000, 2012)
        for w in range(24, 36)
        if r.random() < 0.8 and not (y == 2011 and w > 27) and not (y == 2003 and w < 33)
    ] + [("alone", 2000, 30, 50.0)]
    got = most_alike(spark.createDataFrame(weekly, "s string, year int, week int, v double"), ["s"], "v")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:-2]) == expected(weekly)


def test_no_seasons(spark):
    assert most_alike(spark.createDataFrame([], "s string, year int, week int, v double"), ["s"], "v").count() == 0


def test_analog_seasons(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    weekly = conditions.condition_weekly_compact(spark, folder).where("week between 24 and 35")
    rows = [tuple(r) for r in weekly.select("state_alpha", "county_ansi", "commodity_desc", "year", "week", "GE").collect()]
    got = conditions.analog_seasons(spark, folder).collect()
    assert sorted(map(tuple, got), key=lambda r: r[:-2]) == expected(rows) and got
