import random
from collections import Counter
from itertools import combinations
from math import sqrt
from statistics import median

import pytest

from panelcast.operators.robust import median_trends


def by_hand(points):
    points = sorted(points)
    slopes = [(y2 - y1) / (t2 - t1) for (t1, y1), (t2, y2) in combinations(points, 2)]
    s = sum((x > 0) - (x < 0) for x in slopes)
    n, ties = len(points), Counter(y for _, y in points).values()
    deviation = sqrt((n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties)) / 18)
    return median(slopes), (s - (s > 0) + (s < 0)) / deviation if deviation else 0.0


def test_slopes_and_rank_test(spark):
    r = random.Random(4)
    series = {k: [(t, float(round(k * t / 4 + r.gauss(0, 3)))) for t in r.sample(range(1980, 2020), r.randint(10, 30))] for k in range(-2, 6)}
    series[8] = [(t, 7.0) for t in range(2000, 2012)]
    series[9] = [(t, 2.0 * t - 500 * (t == 2005)) for t in range(2000, 2012)]
    series[10] = series[9][:9]
    rows = spark.createDataFrame([(k, t, y) for k, points in series.items() for t, y in points], "k int, year int, y double")
    got = {row.k: row for row in median_trends(rows, ["k"], "year", "y").collect()}
    assert set(got) == set(series) - {10}
    for k, row in got.items():
        assert (row.slope, row.z) == pytest.approx(by_hand(series[k])) and row.low <= row.slope <= row.high
        assert row.n_obs == len(series[k]) and row.significant == (abs(row.z) > 1.96)
    # One lost harvest leaves the trend as it was.
    assert got[9].slope == 2.0 and got[9].significant and not got[8].significant


def test_true_slope_is_nearly_always_inside(spark):
    r = random.Random(8)
    rows = [(k, t, 1.5 * t + r.gauss(0, 5)) for k in range(400) for t in range(2000, 2025)]
    got = median_trends(spark.createDataFrame(rows, "k int, year int, y double"), ["k"], "year", "y")
    assert 0.92 <= got.where("low <= 1.5 and high >= 1.5").count() / 400 <= 0.99
