"""Which of many features explain a target, by least squares with shrinkage.

The penalty on the size of the coefficients keeps those of weak features at
exactly zero.  Every penalty needs only the cross products of the features, so
one aggregation over the rows serves the whole path.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Executors then need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A feature whose squares fall below this share of their former sum has no variation but rounding.
NO_VARIATION = 1e-20


def shrinkage_path(
    rows: DataFrame, group: str, entity: list[str], period: str, target: str, features: list[str], steps: int = 21, min_rows: int = 5
) -> DataFrame:
    """Per ``group``, step and feature: n_obs, the penalty and the coefficient.

    Target and features are first freed of each entity's own level and linear
    trend over ``period``; the features are then scaled to mean square 1.  Step
    0 has the smallest penalty at which no feature is selected, and ten steps
    divide it by ten.  ``rows`` has no nulls in these columns and one row per
    group, entity and period; entities with fewer than ``min_rows`` are left out.
    """
    names = [target, *features]
    own = Window.partitionBy(group, *entity)
    t = F.col(period).cast("double")
    long_enough = rows.withColumn("n_own", F.count("*").over(own)).where(F.col("n_own") >= min_rows)

    def rest(c: str):
        slope = F.coalesce(F.try_divide(F.covar_pop(t, c).over(own), F.var_pop(t).over(own)), F.lit(0.0))
        return F.col(c) - F.avg(c).over(own) - slope * (t - F.avg(t).over(own))

    values = long_enough.select(group, *[rest(c).alias(f"r{i}") for i, c in enumerate(names)], *[F.col(c).alias(f"x{i}") for i, c in enumerate(names)])
    at = range(len(names))
    sums = values.groupBy(group).agg(
        F.count("*").alias("n"),
        F.array(*[F.sum(F.col(f"r{i}") * F.col(f"r{j}")) for i in at for j in at if i <= j]).alias("products"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{i}")) for i in at]).alias("squares"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, n, products, squares in batch.itertuples(index=False):
                full = np.zeros((len(names), len(names)))
                full[np.triu_indices(len(names))] = products
                full = (full + np.triu(full, 1).T) / n
                still = np.diag(full) * n <= NO_VARIATION * np.asarray(squares)
                full[still], full[:, still] = 0.0, 0.0
                scale = np.sqrt(np.where(still, 1.0, np.diag(full)))[1:]
                for step, (penalty, b) in enumerate(descend(full[1:, 1:] / np.outer(scale, scale), full[0, 1:] / scale, steps)):
                    yield pd.DataFrame({group: key, "step": step, "feature": features, "n_obs": n, "penalty": penalty, "coef": b})

    key = f"`{group}` {sums.schema[group].dataType.simpleString()}"
    return sums.mapInPandas(solve, f"{key}, step int, feature string, n_obs long, penalty double, coef double")


def descend(gram: np.ndarray, cross: np.ndarray, steps: int) -> Iterator[tuple[float, np.ndarray]]:
    """(penalty, coefficients) at each step, by coordinate descent from the step before.

    ``gram`` holds the features' mean products, with 1 or 0 on its diagonal, and
    ``cross`` those with the target.
    """
    largest = float(np.abs(cross).max())
    b = np.zeros(len(cross))
    for step in range(steps):
        penalty = largest * 10 ** (-step / 10)
        moved = np.inf
        while moved > 1e-13 * largest:
            moved = 0.0
            for j in np.flatnonzero(np.diag(gram)):
                pull = cross[j] - gram[j] @ b + gram[j, j] * b[j]
                new = np.sign(pull) * max(abs(pull) - penalty, 0.0) / gram[j, j]
                moved, b[j] = max(moved, abs(new - b[j])), new
        yield penalty, b.copy()
