import pytest

from panelcast.operators.rollup import weighted_rollup
from panelcast.operators.shortfall import mean_and_quantile, tail_shortfall


def test_acres_weighted_mean_versus_sum(spark):
    df = spark.createDataFrame([(1, 100.0, 1.0), (1, 300.0, 3.0)], "y int, acres double, w double")
    mean = weighted_rollup(df, ["y"], "w", ["acres"]).first()["acres"]
    total = weighted_rollup(df, ["y"], "w", [], sum_cols=["acres"]).first()["acres"]
    assert (mean, total) == (250.0, 400.0)


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([(10.0, 1.0), (20.0, None)], 10.0),
        ([(10.0, 1.0), (None, 0.0)], None),
        ([(10.0, 0.0), (20.0, 0.0)], None),
    ],
)
def test_guarded_weighted_mean(spark, rows, expected):
    df = spark.createDataFrame([(1, x, w) for x, w in rows], "y int, x double, w double")
    assert weighted_rollup(df, ["y"], "w", ["x"]).first()["x"] == expected


def test_scaling_weights_keeps_means(spark):
    rows = [(1, float(i), float(i % 3 + 1)) for i in range(20)]
    df = spark.createDataFrame(rows, "y int, x double, w double")
    a = weighted_rollup(df, ["y"], "w", ["x"]).first()["x"]
    b = weighted_rollup(df.withColumn("w", df.w * 7.0), ["y"], "w", ["x"]).first()["x"]
    assert a == pytest.approx(b, rel=1e-12)


def test_square_after_averaging_differs_from_mean_of_squares(spark):
    df = spark.createDataFrame([(1, 2.0, 4.0, 1.0), (1, 4.0, 16.0, 1.0)], "y int, p double, p2 double, w double")
    r = weighted_rollup(df, ["y"], "w", ["p", "p2"]).first()
    assert (r["p2"], r["p"] * r["p"]) == (10.0, 9.0)


@pytest.mark.parametrize(
    "values,p10,shortfalls",
    [([1.0, 2.0, 4.0, 9.0], 1.3, [3.0, 0.0, 0.0, 0.0]), ([1.0, 1.0, 4.0, 10.0], 1.0, [3.0, 3.0, 0.0, 0.0])],
)
def test_shortfall(spark, values, p10, shortfalls):
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)], "e string, t int, v double")
    stats = mean_and_quantile(df, ["e"], "v").first()
    assert stats["pq"] == pytest.approx(p10)
    got = [r["s"] for r in tail_shortfall(df, ["e"], "v", out="s").orderBy("t").collect()]
    assert got == pytest.approx(shortfalls)


def test_null_zeroes_the_entity(spark):
    df = spark.createDataFrame([("a", 0, 1.0), ("a", 1, None), ("a", 2, 9.0), ("b", 0, 1.0), ("b", 1, 5.0)],
                               "e string, t int, v double")
    out = {(r["e"], r["t"]): r["s"] for r in tail_shortfall(df, ["e"], "v", out="s").collect()}
    assert [out[("a", i)] for i in range(3)] == [0.0, 0.0, 0.0]
    assert out[("b", 0)] == pytest.approx(2.0)
    stats = {r["e"]: r for r in mean_and_quantile(df, ["e"], "v").collect()}
    assert stats["a"]["mean"] is None and stats["a"]["pq"] is None


def test_approximate_threshold_rank_error(spark):
    rows = [("g", i, float((i * 7919) % 1000)) for i in range(1000)]
    df = spark.createDataFrame(rows, "e string, t int, v double")
    approx = tail_shortfall(df, ["e"], "v", out="s", exact=False)
    exact = {r["t"]: r["s"] for r in tail_shortfall(df, ["e"], "v", out="s").collect()}
    values = sorted(v for _, _, v in rows)
    p_exact = mean_and_quantile(df, ["e"], "v").first()["pq"]
    for r in approx.collect():
        if r["s"] != exact[r["t"]]:
            v = r["v"]
            rank = sum(1 for x in values if x <= v)
            assert abs(rank - 0.1 * 1000) <= 0.01 * 1000 + 1
            assert min(v, p_exact) <= v <= max(v, p_exact)
