from pyspark.sql import functions as F

from panelcast.functions.parsing import (
    condition_label,
    decimal_or_null,
    integral_or_null,
    normalize_entity,
    week_number,
)


def _one(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["o"] for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def test_numbers_with_commas_and_markers(spark):
    values = ["1,234", "(D)", "1d", "NaN", "", None, " 52 ", "-3.5", ".5", "1e3", "12,5"]
    assert _one(spark, values, decimal_or_null) == [1234.0, None, None, None, None, None, 52.0, -3.5, 0.5, None, 125.0]


def test_integral_years(spark):
    values = ["1995", "1995.0", " 1995 ", "1995.5", "abc", None, "1,995"]
    assert _one(spark, values, integral_or_null) == [1995, 1995, 1995, None, None, None, None]


def test_week_numbers(spark):
    values = ["WEEK #27", "WEEK # 27", "MARKETING YEAR", None, "WEEK #7 (LATE)"]
    assert _one(spark, values, week_number) == [27, 27, None, None, 7]


def test_labels_and_entities(spark):
    assert _one(spark, ["PCT GOOD", "PCT  GOOD", "PCT VERY POOR", "GOOD"], condition_label) == [
        "GOOD", "GOOD", "VERY POOR", "GOOD"
    ]
    assert _one(spark, [" ia", "Il\t", "n e", None], normalize_entity) == ["IA", "IL", "NE", None]
