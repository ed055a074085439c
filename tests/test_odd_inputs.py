"""Landed text that only looks like JSON or a number.  All of it is made up for the test."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators.ols import solve_one
from panelcast.sources.climate import classify_climate_lines
from panelcast.sources.survey import is_json_object

BODIES = [
    '{"data":[]}', '{"data":[]}] junk', "{'a':1}", '{"a":1,"a":2}', '{"data":[]},1] junk', '{"data":[]} x', ' {"a":{"b":[1,{"c":null}]}}\n',
    '{"a":1}{"b":2}', '{"a":1},{"b":2}', "{\"a\":'x'}", '{"a":"it\'s"}', '{"a":1', "[1]", "", "5", "null", '{"data":5}', '{"data":[5]}', "{}",
    '{"a":01}', '{"a":1,}', "{a:1}", '{"a":tru}', '{"a":"\\x"}', '{"a":/*c*/1}', '{"a":"\t"}', '{"a":[1,2}', '{"a":"' + "y" * 2_000_000 + '"}',
]


def test_json_objects_are_those_of_a_strict_parser(spark):
    def strict(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    df = spark.createDataFrame(list(enumerate(BODIES)), "i int, body string").select("i", is_json_object(F.col("body")).alias("ok"))
    assert {r.i: r.ok for r in df.collect()} == {i: strict(b) for i, b in enumerate(BODIES)}


@pytest.mark.parametrize("end", ["\x85", " ", "x", "\n1.0"])
def test_text_after_a_climate_value_is_quarantined(spark, end):
    line = "0010011990" + "".join(f"{v:7.2f}" for v in range(1, 12)) + f" 12.00{end}"
    rows = [("climate-temp-monthly-v2", line + " 1"), ("climate-temp-monthly-v2", "001001199\x85" + "   1.00" * 12)]
    got = [r.reason for r in classify_climate_lines(spark.createDataFrame(rows, "source string, line string")).collect()]
    assert got == ["bad_value" if end != "\n1.0" else None, "bad_key"]


def test_condition_number_is_that_of_the_whole_design():
    rng = np.random.default_rng(3)
    x, y = rng.normal(5, 2, (40, 3)) * [1, 10, 0.1], rng.normal(size=40)
    c = np.cov(x.T, bias=True)
    flat = [c[i, j] for i in range(3) for j in range(i, 3)]
    fit = solve_one(40, y.mean(), y.var(), x.mean(0), [np.cov(x[:, i], y, bias=True)[0, 1] for i in range(3)], flat, 3, 3, False)
    assert fit["cond_no"] == pytest.approx(np.linalg.cond(np.column_stack([np.ones(40), x])), rel=1e-6)
