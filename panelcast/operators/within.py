"""Least squares with one intercept per entity and shared slopes.

Values are taken relative to their entity's mean, which removes the
intercepts.  One aggregation then gives the cross products of each group and
period, and these few rows are all that the solve needs, for the slopes and
for standard errors clustered by period.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.ols import RANK_TOL

# Executors then need only numpy and pandas for the solve.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pooled_fit(
    panel: DataFrame, group: list[str], entity: list[str], period: str, target: str, terms: dict[str, str]
) -> DataFrame:
    """Per ``group`` and term: n_obs, counties, coef, se and r2_within.

    ``terms`` maps each term's name to its column.  ``panel`` has one row per
    group, entity and period; rows with a null target or term are left out.  A
    term that varies within no entity is left out of the fit and has null
    results.  All results are null when the rows are too few or the remaining
    terms collinear.
    """
    names = list(terms)
    k = len(names)
    values = [F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(terms.values())]
    rows = panel.select(*group, *entity, period, F.col(target).cast("double").alias("y"), *values).dropna(
        subset=["y", *[f"x{i}" for i in range(k)]]
    )
    own = Window.partitionBy(*group, *entity)
    varies = {c: F.max(c).over(own) != F.min(c).over(own) for c in ["y", *[f"x{i}" for i in range(k)]]}
    within = rows.select(
        *group,
        period,
        (F.col(period) == F.min(period).over(own)).alias("first"),
        *[F.when(v, F.col(c) - F.avg(c).over(own)).otherwise(0.0).alias(c) for c, v in varies.items()],
        *[varies[f"x{i}"].alias(f"v{i}") for i in range(k)],
    )
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = within.groupBy(*group, period).agg(
        F.count("*").alias("n"),
        F.count_if("first").alias("entities"),
        F.sum(F.col("y") * F.col("y")).alias("yy"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col("y")) for i in range(k)]).alias("xy"),
        F.array(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).alias("xx"),
        F.array(*[F.bool_or(f"v{i}") for i in range(k)]).alias("varies"),
    )

    def solve(key: tuple, by_period: pd.DataFrame) -> pd.DataFrame:
        xx = np.zeros((len(by_period), k, k))
        for at, (i, j) in enumerate(pairs):
            xx[:, i, j] = xx[:, j, i] = [v[at] for v in by_period["xx"]]
        used = np.stack(by_period["varies"]).any(0)
        n, entities = int(by_period["n"].sum()), int(by_period["entities"].sum())
        coef, se, r2 = solve_within(np.stack(by_period["xy"])[:, used], xx[:, used][:, :, used], by_period["yy"].sum(), n, entities)
        out = pd.DataFrame({"term": names, "n_obs": n, "counties": entities, "coef": np.nan, "se": np.nan, "r2_within": r2})
        out.loc[used, "coef"], out.loc[used, "se"] = coef, se
        for at, c in enumerate(group):
            out.insert(at, c, key[at])
        return out.astype({"r2_within": float})

    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sums.select(*group).schema)
    fitted = sums.groupBy(*group).applyInPandas(
        solve, f"{keys}, term string, n_obs long, counties long, coef double, se double, r2_within double"
    )
    return fitted.select(*group, "term", "n_obs", "counties", *[F.nanvl(c, F.lit(None)).alias(c) for c in ("coef", "se", "r2_within")])


def solve_within(xy: np.ndarray, xx: np.ndarray, yy: float, n: int, entities: int) -> tuple:
    """Slopes, their standard errors and the R-squared within entities, from
    the cross products of each period; NaN where the fit is not determined."""
    total, k = xx.sum(0), xy.shape[1]
    none = np.full(k, np.nan), np.full(k, np.nan), np.nan
    if n <= entities + k:
        return none
    if not k:
        return *none[:2], 0.0 if yy > 0 else np.nan
    scale = np.sqrt(np.diag(total))
    spread = np.linalg.eigvalsh(total / np.outer(scale, scale))
    if spread[0] <= RANK_TOL * spread[-1]:
        return none
    inverse = np.linalg.inv(total / np.outer(scale, scale)) / np.outer(scale, scale)
    coef = inverse @ xy.sum(0)
    scores = xy - xx @ coef
    variance = inverse @ (scores.T @ scores) @ inverse
    rest = yy - 2 * coef @ xy.sum(0) + coef @ total @ coef
    return coef, np.sqrt(np.diag(variance)), 1 - max(rest, 0.0) / yy if yy > 0 else np.nan
