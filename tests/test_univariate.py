import pytest

from panelcast.operators.univariate import line_points, rank_lines, univariate_lines


def test_constant_target_and_short_feature(spark):
    rows = [(i, 5.0, float(i), float(i) if i < 4 else None, 2.0) for i in range(6)]
    df = spark.createDataFrame(rows, "t int, y double, a double, b double, c double")
    lines = {r["feature"]: r for r in univariate_lines(df, [], "y", ["a", "b", "c"]).collect()}
    assert set(lines) == {"a", "c"}
    assert lines["a"]["r2"] is None and lines["a"]["coef"] == pytest.approx(0.0)
    assert lines["c"]["coef"] is None and lines["c"]["r2"] is None


def test_rank_and_points(spark):
    rows = [(i, 2.0 * i + 1.0 + (0.5 if i % 2 else -0.5), float(i), float((i * 3) % 7)) for i in range(10)]
    df = spark.createDataFrame(rows, "t int, y double, a double, b double")
    lines = rank_lines(univariate_lines(df, [], "y", ["a", "b"]), [])
    ranked = {r["feature"]: r for r in lines.collect()}
    assert ranked["a"]["rank"] == 1 and ranked["b"]["rank"] == 2
    pts = line_points(lines, [], 100).where("feature = 'a'").orderBy("point").collect()
    assert len(pts) == 100 and pts[0]["x"] == 0.0 and pts[-1]["x"] == pytest.approx(9.0)
    assert pts[-1]["y"] == pytest.approx(ranked["a"]["intercept"] + 9 * ranked["a"]["coef"])
    centered = line_points(lines, [], 100, centered=True).where("feature = 'a'").orderBy("point").collect()
    assert centered[0]["x"] == pytest.approx(-4.5)
    mean_y = sum(r[1] for r in rows) / 10
    assert centered[0]["y"] == pytest.approx(mean_y - 4.5 * ranked["a"]["coef"])
