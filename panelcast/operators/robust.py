"""Trends of many short series that a single odd year cannot bend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The normal quantile of a two-sided test at 5 percent.
CERTAIN = 1.959964


def median_trends(values: DataFrame, series: list[str], year: str, value: str, min_values: int = 10) -> DataFrame:
    """Per series: n_obs, slope, low, high, z and significant.

    ``slope`` is the median of the slopes between any two years; ``low`` and
    ``high`` hold the true one nineteen times in twenty.  ``z`` is the rank test
    of Mann and Kendall for a rise or fall of any shape, corrected for equal
    values and zero where all are equal.

    ``values`` has one non-null value per series and year, so that a series is
    an array of a few dozen entries.  Series with fewer than ``min_values`` are
    left out.
    """
    points = F.sort_array(F.collect_list(F.struct(F.col(year).alias("t"), F.col(value).cast("double").alias("y"))))
    known = values.groupBy(*series).agg(points.alias("points")).where(F.size("points") >= min_values)

    def slopes_from(a: Column) -> Column:
        later = F.filter("points", lambda b: b["t"] > a["t"])
        return F.transform(later, lambda b: (b["y"] - a["y"]) / (b["t"] - a["t"]))

    def tied(a: Column) -> Column:
        """Summed over all values, what ties take off the variance of the test."""
        same = F.size(F.filter("points", lambda b: b["y"] == a["y"]))
        return ((same - 1) * (2 * same + 5)).cast("double")

    def total(numbers: Column) -> Column:
        return F.aggregate(numbers, F.lit(0.0), lambda x, y: x + y)

    n, m = F.size("points"), F.size("slopes")
    rising = total(F.transform("slopes", F.signum))
    found = known.withColumn("slopes", F.sort_array(F.flatten(F.transform("points", slopes_from)))).withColumn(
        "deviation", F.sqrt((n * (n - 1) * (2 * n + 5) - total(F.transform("points", tied))) / 18)
    )
    # The test moves one step towards zero, as its sum changes in steps of two.
    z = F.coalesce(F.try_divide(rising - F.signum(rising), F.col("deviation")), F.lit(0.0))
    beyond = (m - CERTAIN * F.col("deviation")) / 2

    def at(place: Column) -> Column:
        return F.element_at("slopes", F.least(F.greatest(place, F.lit(1)), m).cast("int"))

    return found.select(
        *series,
        n.cast("long").alias("n_obs"),
        ((at(F.floor((m + 1) / 2)) + at(F.ceil((m + 1) / 2))) / 2).alias("slope"),
        at(F.floor(beyond)).alias("low"),
        at(m + 1 - F.floor(beyond)).alias("high"),
        z.alias("z"),
        (F.abs(z) > CERTAIN).alias("significant"),
    )
