"""Survey pages and incremental tables at their edges.  All page bodies are made up for the test."""

import json
import re
from datetime import datetime

import numpy as np
import pytest

from panelcast.operators.stats import f_upper_p
from panelcast.plans import panels
from panelcast.plans.survey import survey_pages_parse
from panelcast.sources.sinks import csv_sink, read_back_csv
from panelcast.sources.survey import classify_pages, survey_records
from panelcast.streaming import conditions as C
from panelcast.streaming import survey as SV

PAGES = "page_id long, request string, page_no int, fetched_at timestamp_ntz, http_status int, body string"
RECORD = {"year": 2020, "state_alpha": "IA", "county_ansi": "", "unit_desc": "ACRES", "reference_period_desc": "YEAR", "Value": "1,000",
          "statisticcat_desc": "AREA HARVESTED", "commodity_desc": "CORN", "agg_level_desc": "STATE"}


def pages(spark, *bodies, status=200):
    rows = [(i, "r", i, datetime(2025, 1, 1 + i), status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGES)


def test_only_one_json_object_counts(spark):
    good = json.dumps({"data": [RECORD]})
    df = pages(spark, good, f" {good}\n", f"{good} xyz", good + good, f"{good},{good}", good[:-5], "[1]", "", "{}")
    got = [r.reason for r in classify_pages(df).orderBy("page_id").collect()]
    assert got == [None, None, *["bad_json"] * 6, "no_data"]
    assert sorted(r.page_id for r in survey_records(df).collect()) == [0, 1]


def test_page_bodies_are_not_shuffled(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = pages(spark, "{}")
        for frame in (classify_pages(df), survey_records(df)):
            plan = spark._jvm.PythonSQLUtils.explainString(frame._jdf.queryExecution(), "formatted")
            moved = re.findall(r"\(\d+\) (?:Exchange|Sort)\nInput \[\d+\]: \[(.*)\]", plan)
            assert moved and not any("body#" in columns for columns in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_failed_load_leaves_the_old_table(spark, out_dir):
    def land(name, record):
        pages(spark, json.dumps({"data": [record]})).write.parquet(f"{out_dir}/{name}/survey_pages.parquet")
        return f"{out_dir}/{name}"

    out = f"{out_dir}/table"
    before = survey_pages_parse(spark, land("good", RECORD), out).collect()
    with pytest.raises(ValueError, match="Value"):
        survey_pages_parse(spark, land("bad", {k: v for k, v in RECORD.items() if k != "Value"}), out)
    assert [r.value for r in spark.read.parquet(f"{out}/records").collect()] == [r.value for r in before] == [1000.0]


def test_csv_keeps_empty_and_null_strings_apart(spark, out_dir):
    df = spark.createDataFrame([("", 1.5), (None, None), ("a,\"b", 2.0)], "s string, x double")
    assert set(read_back_csv(spark, csv_sink(df, f"{out_dir}/t.csv"), df.schema).collect()) == set(df.collect())


def test_incremental_tables_before_anything_counts(spark, out_dir):
    types = {"record_id": "long", "loaded_at": "timestamp_ntz"}
    schema = ", ".join(f"{c} {types.get(c, 'string')}" for c in C.CONDITION_COLUMNS)
    progress = [(1, datetime(2020, 7, 1), "CORN", "PROGRESS", "PCT PLANTED", "IA", "001", "2020", "WEEK #27", "50")]
    condition = [(2, datetime(2020, 7, 2), "CORN", "CONDITION", "PCT GOOD", "IA", "001", "2020", "WEEK #27", "60")]
    C.merge_condition_batch(spark.createDataFrame(progress, schema), 0, f"{out_dir}/c", annual=True)
    assert C.weekly_table(spark, f"{out_dir}/c").count() == C.annual_table(spark, f"{out_dir}/c").count() == 0
    for _ in range(2):  # a repeated batch changes nothing
        C.merge_condition_batch(spark.createDataFrame(condition, schema), 1, f"{out_dir}/c", annual=True)
        assert C.weekly_table(spark, f"{out_dir}/c").count() == C.annual_table(spark, f"{out_dir}/c").count() == 1
    SV.ingest_pages_batch(pages(spark, "no json"), 0, f"{out_dir}/s")
    assert SV.records_table(spark, f"{out_dir}/s").count() == 0
    SV.ingest_pages_batch(pages(spark, json.dumps({"data": [RECORD]})), 1, f"{out_dir}/s")
    assert [r.value for r in SV.records_table(spark, f"{out_dir}/s").collect()] == [1000.0]


def test_f_tail_with_very_many_degrees_of_freedom():
    assert f_upper_p(1, 1e8, 1e8) == pytest.approx(0.5, abs=1e-6)


def test_june_rain_shortfall_against_numpy(spark, data_dir):
    got = panels.june_rain_shortfall(spark, f"{data_dir}/sf0.01").toPandas()
    assert len(got)
    for _, g in got.groupby("state"):
        rain = g["prec_jun"].to_numpy(float)
        want = np.zeros(len(rain))
        if not np.isnan(rain).any():
            want = np.where(rain <= np.percentile(rain, 10), rain.mean() - rain, 0)
        assert np.allclose(g["jun_shortfall"], want)


def test_final_area_ignores_forecasts(spark, out_dir):
    forecast = RECORD | {"reference_period_desc": "YEAR - AUG FORECAST", "Value": "5"}
    planted = RECORD | {"statisticcat_desc": "AREA PLANTED", "Value": "2,000"}
    pages(spark, json.dumps({"data": [RECORD, RECORD, forecast, planted]})).write.parquet(f"{out_dir}/survey_pages.parquet")
    (r,) = panels.final_crop_area(spark, out_dir).collect()
    assert (r.acres_planted, r.acres_harvested, r.harvested_share) == (2000.0, 1000.0, 0.5)
    assert r.harvest_ha == pytest.approx(404.68564224)
