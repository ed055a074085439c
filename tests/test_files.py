"""File readers round-trip the landed tables exactly."""

import json
import os

from pyspark.sql import functions as F

from panelcast.plans.panels import PANEL_SCHEMA
from panelcast.sources.climate import parse_climate_lines
from panelcast.sources.files import read_climate_text, read_csv_table, read_survey_page_files
from panelcast.sources.sinks import csv_sink, save_by_extension
from panelcast.sources.survey import survey_records


def test_climate_text_round_trip(spark, data_dir, out_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/climate_lines.parquet")
    codes = spark.read.parquet(f"{data_dir}/sf0.001/state_codes.parquet")
    for src in [r["source"] for r in lines.select("source").distinct().collect()]:
        with open(os.path.join(out_dir, f"{src}.txt"), "w") as f:
            for r in lines.where(F.col("source") == src).collect():
                f.write(r["line"].replace("\n", " ") + "\n")
    from_files = read_climate_text(spark, out_dir)
    assert sorted(from_files.collect()) == sorted(lines.select("source", "line").collect())
    assert sorted(parse_climate_lines(from_files, codes).collect()) == sorted(parse_climate_lines(lines, codes).collect())


def test_survey_page_files(spark, out_dir):
    # Made-up API responses for the test: one good page, one empty, one cut short.
    pages = {
        "a.json": {"data": [{"year": 2020, "state_alpha": " ia", "unit_desc": "BU / ACRE", "Value": "1,234",
                             "reference_period_desc": "YEAR"}, {"year": "2021.0", "Value": "(D)"}]},
        "b.json": {},
    }
    for name, doc in pages.items():
        with open(os.path.join(out_dir, name), "w") as f:
            json.dump(doc, f)
    with open(os.path.join(out_dir, "c.json"), "w") as f:
        f.write('{"data": [{"year"')
    recs = survey_records(read_survey_page_files(spark, out_dir)).orderBy("record_pos").collect()
    assert [(r["year"], r["state_alpha"], r["value"]) for r in recs] == [(2020, "IA", 1234.0), (2021, None, None)]


def test_csv_and_extension_sinks(spark, data_dir, out_dir):
    rows = [("IA", 2000, *[float(i) for i in range(9)]), ("US", 2001, *([None] * 9))]
    df = spark.createDataFrame(rows, PANEL_SCHEMA)
    csv_sink(df, f"{out_dir}/panel")
    assert sorted(read_csv_table(spark, f"{out_dir}/panel", PANEL_SCHEMA).collect()) == sorted(df.collect())
    assert save_by_extension(df, f"{out_dir}/a.CSV").endswith(".CSV")
    assert save_by_extension(df, f"{out_dir}/b").endswith("b.parquet")
    assert save_by_extension(df, None) is None
    assert sorted(spark.read.parquet(f"{out_dir}/b.parquet").collect()) == sorted(df.collect())
