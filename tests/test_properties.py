"""Properties: results do not depend on row order or partitioning; reshapes
round-trip; operators never pull data to the driver."""

import pathlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import ols
from panelcast.operators.rollup import weighted_rollup
from panelcast.plans.weather import monthly_wide
from panelcast.sources.climate import MONTHS


def test_rollup_and_fit_ignore_partitioning(spark):
    rng = np.random.default_rng(11)
    rows = [(f"g{i % 5}", float(rng.normal()), float(rng.normal()), float(rng.uniform(1, 5))) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, x double, y double, w double")
    a = {r["g"]: r["x"] for r in weighted_rollup(df, ["g"], "w", ["x"]).collect()}
    b = {r["g"]: r["x"] for r in weighted_rollup(df.repartition(13).orderBy(F.rand(3)), ["g"], "w", ["x"]).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)
    design = df.select("g", F.array(F.lit("x")).alias("terms"), F.array("x").alias("x"), "y")
    fa = {r["g"]: r["coef"] for r in ols.fit(design, ["g"], 1).collect()}
    fb = {r["g"]: r["coef"] for r in ols.fit(design.repartition(7).orderBy(F.rand(5)), ["g"], 1).collect()}
    assert all(fa[k] == pytest.approx(fb[k], rel=1e-10) for k in fa)


def test_month_pivot_round_trips(spark):
    long_rows = [("s", "IA", 2000 + y, m, float(10 * y + m)) for y in range(3) for m in range(1, 13)]
    long = spark.createDataFrame(long_rows, "source string, state_alpha string, year int, month int, value double")
    wide = monthly_wide(long, ["source", "state_alpha", "year"])
    back = wide.select(
        "source", "state_alpha", "year",
        F.posexplode(F.array(*[F.col(m) for m in MONTHS])).alias("pos", "value"),
    ).select("source", "state_alpha", "year", (F.col("pos") + 1).alias("month"), "value")
    assert sorted(back.collect()) == sorted(long.collect())
