import pytest

from panelcast.operators.panel import (
    center_on_mean,
    complete_cases,
    edge_rows,
    entity_period_filter,
    fill_missing,
    survey_slice,
)


@pytest.fixture()
def df(spark):
    rows = [("IA", 2000, 1.0, None), ("IA", 2001, 3.0, 2.0), ("IL", 2000, 5.0, 4.0), ("OH", 2002, None, 6.0)]
    return spark.createDataFrame(rows, "s string, year int, a double, b double")


def test_filters(df):
    got = survey_slice(df, {"s": "IA"}, (2001, 2005), ["IA", "IL"], entity="s").collect()
    assert [(r["s"], r["year"]) for r in got] == [("IA", 2001)]
    assert entity_period_filter(df, "s", None, "year", 2001, None).count() == 2
    assert complete_cases(df, ["a", "b"]).count() == 2


def test_fill_adds_absent_columns(df):
    out = fill_missing(df, ["b", "c"]).orderBy("s", "year").collect()
    assert out[0]["b"] == 0.0 and all(r["c"] == 0.0 for r in out)
    assert out[-1]["a"] is None


def test_centering(df):
    by = {(r["s"], r["year"]): r["a"] for r in center_on_mean(df, ["s"], ["a"]).collect()}
    assert by[("IA", 2000)] == -1.0 and by[("IL", 2000)] == 0.0 and by[("OH", 2002)] is None
    glob = {(r["s"], r["year"]): r["a"] for r in center_on_mean(df, [], ["a"]).collect()}
    assert glob[("IL", 2000)] == pytest.approx(2.0)


def test_edge_rows(df):
    assert [r["year"] for r in edge_rows(df.select("year").distinct(), ["year"], 2).collect()] == [2001, 2002]
    assert [r["year"] for r in edge_rows(df.select("year").distinct(), ["year"], 1, last=False).collect()] == [2000]
