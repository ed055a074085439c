import datetime as dt

import pytest

from panelcast.operators import ratings as R
from panelcast.sources.conditions import ENTITY_WEEK, latest_per_key

KEYS = ["e", "year", "week"]


def _clean(spark, rows):
    return spark.createDataFrame(rows, "e string, year int, week int, condition string, pct double")


def test_buckets_are_means(spark):
    clean = _clean(spark, [("a", 2000, 30, "EXCELLENT", 20.0), ("a", 2000, 30, "GOOD", 50.0),
                           ("a", 2000, 30, "FAIR", 20.0), ("a", 2000, 30, "POOR", 6.0),
                           ("a", 2000, 30, "VERY POOR", 4.0), ("a", 2000, 30, "ODD", 99.0)])
    r = R.weekly_compact(clean, KEYS).collect()[0]
    assert (r["GE"], r["FAIR"], r["PVP"]) == (35.0, 20.0, 5.0)
    assert r["cond_index"] == pytest.approx(2.40)


def test_missing_bucket_is_zero_and_unmapped_week_dropped(spark):
    clean = _clean(spark, [("a", 2000, 30, "GOOD", 50.0), ("a", 2000, 31, "ODD", 10.0),
                           ("a", 2000, 32, "FAIR", None)])
    rows = {r["week"]: r for r in R.weekly_compact(clean, KEYS).collect()}
    assert set(rows) == {30, 32}
    assert (rows[30]["FAIR"], rows[30]["PVP"]) == (0.0, 0.0)
    assert rows[32]["FAIR"] == 0.0


def test_annual_endpoints(spark):
    weekly = spark.createDataFrame(
        [("a", 2000, 35, 30.0, 10.0, 5.0, 1.0), ("b", 2000, 24, 30.0, 10.0, 5.0, 1.0),
         ("c", 2000, 24, 10.0, 0.0, 0.0, 0.5), ("c", 2000, 27, 40.0, 0.0, 2.0, 2.0),
         ("c", 2000, 31, 20.0, 6.0, 4.0, 1.0), ("c", 2000, 35, 25.0, 0.0, 0.0, 1.5)],
        "e string, year int, week int, GE double, FAIR double, PVP double, cond_index double",
    )
    out = {r["e"]: r for r in R.annual_features(weekly, ["e", "year"]).collect()}
    assert set(out) == {"a", "c"}
    assert (out["a"]["gex_trend"], out["a"]["gex_week31"]) == (30.0, 0.0)
    c = out["c"]
    assert c["gex_JA_mean"] == pytest.approx(85 / 3)
    assert (c["gex_JA_min"], c["pvp_JA_max"], c["gex_week31"], c["gex_trend"]) == (20.0, 4.0, 20.0, 15.0)
    assert c["fair_JA_mean"] == pytest.approx(2.0)
    assert c["cond_index_JA_mean"] == pytest.approx(1.5)


def test_rating_sum_issues(spark):
    rows = [("a", 2000, 30, lab, v) for lab, v in zip(R.RATING_LABELS, [20.0, 50.0, 20.0, 6.0, 4.0])]
    rows += [("b", 2000, 30, lab, v) for lab, v in zip(R.RATING_LABELS, [20.0, 50.0, 20.0, 6.0, 8.0])]
    rows += [("c", 2000, 30, lab, v) for lab, v in zip(R.RATING_LABELS, [20.0, 50.0, 20.0, 6.0, None])]
    out = {r["e"]: r for r in R.rating_sum_issues(_clean(spark, rows), KEYS).collect()}
    assert set(out) == {"b", "c"}
    assert (out["b"]["issue"], out["b"]["total"]) == ("bad_total", 104.0)
    assert (out["c"]["issue"], out["c"]["labels"]) == ("missing_label", 4)


def test_revision_audit(spark):
    t0 = dt.datetime(2020, 7, 1, 12)
    rows = [("k1", 10.0, t0, 1), ("k1", 12.0, t0 + dt.timedelta(days=3, hours=23), 2),
            ("k2", 10.0, t0, 3), ("k2", 10.0, t0 + dt.timedelta(days=9), 4),
            ("k3", None, t0, 5), ("k3", 7.0, t0 + dt.timedelta(days=1), 6)]
    df = spark.createDataFrame(rows, "k string, pct double, loaded_at timestamp_ntz, record_id bigint")
    out = {r["k"]: r for r in R.revision_audit(df, ["k"]).collect()}
    assert set(out) == {"k1", "k3"}
    assert (out["k1"]["days_late"], out["k1"]["versions"], out["k1"]["last_pct"]) == (3, 2, 12.0)
    assert out["k3"]["first_pct"] is None


def test_latest_weekly_equals_dedup_then_compact(spark):
    # Made-up loads: a revision, a tie of load times, a revision to null, a repeated row, an unknown label.
    rows = [
        ("GOOD", 40.0, 1, "2020-01-01"), ("GOOD", 50.0, 2, "2020-01-02"), ("EXCELLENT", 20.0, 3, "2020-01-01"),
        ("EXCELLENT", 30.0, 4, "2020-01-01"), ("FAIR", 10.0, 5, "2020-01-01"), ("FAIR", None, 6, "2020-01-03"),
        ("POOR", 8.0, 7, "2020-01-01"), ("POOR", 8.0, 7, "2020-01-01"), ("SHORT", 90.0, 8, "2020-01-01"),
    ]
    schema = "condition string, pct double, record_id long, loaded_at string"
    typed = spark.createDataFrame(rows, schema).selectExpr(
        "'IA' state_alpha", "'' county_ansi", "'CORN' commodity_desc", "2019 year", "if(condition = 'SHORT', 31, 30) week", "*"
    )
    got = R.latest_weekly(typed, ENTITY_WEEK).collect()
    assert got == R.weekly_compact(latest_per_key(typed), ENTITY_WEEK).collect()
    assert [(r["week"], r["GE"], r["FAIR"], r["PVP"]) for r in got] == [(30, 40.0, 0.0, 8.0)]
