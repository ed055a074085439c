"""Keyed change logs: batches replace themselves, reads take the latest row."""

import datetime as dt

from pyspark.sql import functions as F

from panelcast.sources.conditions import CONDITION_KEY
from panelcast.streaming import conditions as C
from panelcast.streaming import log as L


def test_rerun_and_latest_and_compact(spark, out_dir):
    path = f"{out_dir}/log"
    b0 = spark.createDataFrame([("a", 2000, 1.0), ("b", 2000, 2.0)], "k string, year int, v double")
    b1 = spark.createDataFrame([("a", 2000, 5.0)], "k string, year int, v double")
    L.write_batch(b0, path, 0, ["year"])
    L.write_batch(b1, path, 1, ["year"])
    L.write_batch(b1, path, 1, ["year"])
    rows = {r["k"]: r["v"] for r in L.latest_rows(spark, path, ["k"]).collect()}
    assert rows == {"a": 5.0, "b": 2.0}
    assert L.read_log(spark, path).count() == 3
    L.compact(spark, path, f"{out_dir}/compacted", ["k"], ["year"])
    assert {r["k"]: r["v"] for r in L.latest_rows(spark, f"{out_dir}/compacted", ["k"]).collect()} == rows


def test_late_revision_in_a_later_batch(spark, out_dir):
    t = dt.datetime(2020, 7, 6, 12)
    cols = "record_id bigint, loaded_at timestamp_ntz, commodity_desc string, statisticcat_desc string, " \
           "unit_desc string, state_alpha string, county_ansi string, year string, reference_period_desc string, Value string"
    first = [(1, t, "SOYBEANS", "CONDITION", "PCT GOOD", "IA", "", "2020", "WEEK #28", "50"),
             (2, t, "SOYBEANS", "CONDITION", "PCT EXCELLENT", "IA", "", "2020", "WEEK #28", "20")]
    # The revision of GOOD arrives in the second batch; an older copy of it arrives in the third.
    second = [(3, t + dt.timedelta(days=20), "SOYBEANS", "CONDITION", "PCT GOOD", " ia", "", "2020.0", "WEEK # 28", "60")]
    third = [(0, t - dt.timedelta(days=1), "SOYBEANS", "CONDITION", "PCT GOOD", "IA", "", "2020", "WEEK #28", "10")]
    state = f"{out_dir}/state"
    for i, rows in enumerate([first, second, third]):
        C.merge_condition_batch(spark.createDataFrame(rows, cols), i, state, weekly=True, annual=False)
    week = C.weekly_table(spark, state).collect()
    assert len(week) == 1 and week[0]["GE"] == 40.0
    assert set(CONDITION_KEY) >= {"state_alpha", "week"}
    assert C.weekly_table(spark, state).where(F.col("state_alpha") != "IA").count() == 0
