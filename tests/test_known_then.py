"""What was known when: rating history, forecast ranges, and findings that are more than chance."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.operators.ratings import known_at, rating_versions
from panelcast.operators.significance import adjust_p_values, slope_p_value
from panelcast.plans import conditions, exploration
from panelcast.sources.conditions import latest_conditions

SERIES = ["state_alpha", "county_ansi", "commodity_desc", "unit_desc"]


def test_versions_of_one_value(spark):
    """Loads made up for the test: a repeat, two at one time, a null and a value that returns."""
    loads = [(1, 1, 50.0), (2, 2, 50.0), (3, 3, 40.0), (3, 4, 60.0), (4, 5, None), (5, 6, None), (6, 7, 60.0)]
    rows = spark.createDataFrame([("k", datetime(2020, 7, day), record, pct) for day, record, pct in loads], "k string, loaded_at timestamp, record_id long, pct double")
    got = rating_versions(rows, ["k"]).orderBy("version").collect()
    assert [(r.version, r.pct, r.record_id, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (1, 50.0, 1, 1, 3), (2, 60.0, 4, 3, 4), (3, None, 5, 4, 6), (4, 60.0, 7, 6, None),
    ]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_gives_what_was_known_at_any_moment(spark, data_dir, folder):
    path = f"{data_dir}/{folder}"
    history = conditions.condition_vintages(spark, path)
    records = spark.read.parquet(f"{path}/condition_records.parquet")
    keys = ["state_alpha", "county_ansi", "commodity_desc", "year", "week", "condition", "pct"]
    for moment in records.select("loaded_at").orderBy(F.xxhash64("record_id")).limit(3).collect():
        then = F.lit(moment[0])
        want = latest_conditions(records.where(F.col("loaded_at") <= then)).select(keys)
        got = known_at(history, then).select(keys)
        assert got.count() > 0 and got.exceptAll(want).count() == 0 == want.exceptAll(got).count()


def adjusted(p):
    """By the definition: the least p' * m / rank(p') over all p' that are no smaller."""
    p = np.asarray(p)
    rate = p * len(p) / (p[None, :] <= p[:, None]).sum(1)
    return np.array([rate[p >= x].min() for x in p])


@pytest.mark.parametrize("n", [1, 7, 500])
def test_adjusted_p_values(spark, n):
    rng = np.random.default_rng(n)
    p = np.round(np.where(rng.random(n) < 0.3, rng.random(n) / 500, rng.random(n)), 4).tolist()
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(p)] + [(-1, None)], "i long, p_value double")
    got = {r.i: r.q_value for r in adjust_p_values(rows).collect()}
    assert got.pop(-1) is None
    assert [got[i] for i in range(n)] == pytest.approx(adjusted(p))
    assert adjust_p_values(rows.where("i < 0")).count() == 1


def test_slope_p_values(spark):
    """Values from tables of Student's t: 2.571 and 2.228 are the 5 % points of 5 and 10 degrees of freedom."""
    points = [(n, t * t / (t * t + n - 2)) for n, t in ((7, 2.570582), (12, 2.228139))]
    df = spark.createDataFrame([*points, (9, 1.0), (9, 0.0)], "n long, r2 double")
    got = [r.p for r in df.select(slope_p_value(F.col("n"), F.col("r2")).alias("p")).collect()]
    assert got == pytest.approx([0.05, 0.05, 0.0, 1.0], abs=1e-6)


def test_feature_significance(spark, data_dir):
    got = exploration.feature_significance(spark, f"{data_dir}/sf0.01").toPandas()
    assert len(got) and got.q_value.to_numpy() == pytest.approx(adjusted(got.p_value))
    assert (got.significant == (got.q_value <= 0.05)).all() and isinstance(got, pd.DataFrame)
