"""Partial pooling: one model for many groups, from which each may deviate.

    y = shared coefficients * terms + the group's own intercept and slope + error

The deviations of a group are normal with mean zero and any covariance, so a
group with few rows stays near the shared line.  All parameters are found by
maximum likelihood.

A group enters the likelihood only by the cross products of its rows.  They are
summed once, and each round of the search is one pass over this small table:
for every model and trial covariance it sums what the groups contribute.  No
group's rows meet in one place, and only a few sums per model reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import materialize

# Executors then need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEP = 1e-4
ROUNDS = 60


def fit_partial_pooling(
    rows: DataFrame, model: str, group: list[str], target: str, slope: str, terms: list[str], min_rows: int = 50
) -> tuple[DataFrame, dict[str, dict]]:
    """The deviations of every group and, by model, the shared coefficients.

    ``rows`` has complete rows only.  The first result has a row (model, group,
    n_obs, own_intercept, own_slope) for each group with rows.  The second maps
    each model with at least ``min_rows`` rows to the coefficients of the
    intercept and of those ``terms`` that vary in it, ``slope`` among them.
    """
    names = ["Intercept", *terms]
    spread = rows.groupBy(model).agg(
        F.count("*").alias("n"), *[F.avg(t).alias(f"mean_{t}") for t in terms], *[F.stddev_pop(t).alias(f"sd_{t}") for t in terms], *[F.max(t) != F.min(t) for t in terms]
    ).where(F.col("n") >= min_rows).collect()
    # Terms are taken relative to their mean and spread, which keeps the sums well scaled.
    scales = {}
    for r in spread:
        varies = [True, *r[-len(terms):]]
        scales[r[model]] = varies, np.array([0.0, *(r[f"mean_{t}"] for t in terms)]), np.array([1.0, *(r[f"sd_{t}"] if v else 1.0 for t, v in zip(terms, varies[1:]))])
    if not scales:
        nothing = rows.select(model, *group).limit(0)
        return nothing.selectExpr("*", "0L n_obs", "0D own_intercept", "0D own_slope"), {}

    def scaled(i: int):
        if i == 0:
            return F.lit(1.0)
        case = F.lit(None).cast("double")
        for m, (varies, mean, sd) in scales.items():
            case = F.when(F.col(model) == m, (F.col(terms[i - 1]) - float(mean[i])) / float(sd[i]) if varies[i] else F.lit(0.0)).otherwise(case)
        return case

    known = rows.where(F.col(model).isin(list(scales)))
    columns = [f"x{i}" for i in range(len(names))]
    design = known.select(model, *group, *[scaled(i).alias(c) for i, c in enumerate(columns)], F.col(target).cast("double").alias("y"))
    columns.append("y")
    products = [F.sum(F.col(a) * F.col(b)) for i, a in enumerate(columns) for b in columns[i:]]
    crossed = materialize(design.groupBy(model, *group).agg(F.count("*").alias("n_obs"), F.array(*products).alias("products")), "cross-products")

    at = 1 + terms.index(slope)
    size = len(columns)
    search = {m: _Search(sum_n, [*v, True]) for m, (v, _, _) in scales.items() for sum_n in [next(r["n"] for r in spread if r[model] == m)]}
    for _ in range(ROUNDS):
        trials = {m: s.trials() for m, s in search.items() if not s.done}
        if not trials:
            break
        sums = crossed.mapInPandas(_contributions(model, trials, size, at), "model string, trial int, place int, value double")
        totals: dict = {}
        for r in sums.groupBy("model", "trial", "place").agg(F.sum("value").alias("value")).collect():
            totals.setdefault(r["model"], {}).setdefault(r["trial"], {})[r["place"]] = r["value"]
        for m, found in totals.items():
            search[m].learn([np.array([found[t][p] for p in range(len(found[t]))]) for t in range(len(found))])

    shared, solved = {}, {}
    for m, (varies, mean, sd) in scales.items():
        beta = search[m].beta(size - 1)
        solved[m] = search[m].factor, beta
        unscaled = beta / sd
        unscaled[0] -= (unscaled[1:] * mean[1:]).sum()
        shared[m] = {name: float(b) for name, b, v in zip(names, unscaled, varies) if v}
    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in crossed.select(model, *group).schema)
    own = crossed.mapInPandas(_deviations(model, group, solved, scales, size, at), f"{keys}, n_obs long, own_intercept double, own_slope double")
    return own, shared


def _unfold(products: pd.Series, size: int) -> np.ndarray:
    """Symmetric matrices from their upper triangles."""
    flat = np.stack(products.to_numpy())
    i, j = np.triu_indices(size)
    full = np.zeros((len(flat), size, size))
    full[:, i, j] = full[:, j, i] = flat
    return full


def _inner(full: np.ndarray, factor: np.ndarray, at: int) -> tuple[np.ndarray, np.ndarray]:
    """What pooling takes off the cross products, and the logarithm of the determinant, per group.

    The deviations' covariance is ``factor @ factor.T`` in units of the error variance.
    """
    own = [0, at]
    z = factor.T @ full[:, own]
    core = np.eye(2) + factor.T @ full[:, own][:, :, own] @ factor
    return z.transpose(0, 2, 1) @ np.linalg.solve(core, z), np.linalg.slogdet(core)[1]


def _contributions(model: str, trials: dict, size: int, at: int):
    def contributions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums over the groups of each batch: the weighted cross products, then the log determinant."""
        for batch in batches:
            for m, part in batch.groupby(model):
                full = _unfold(part["products"], size) if m in trials else None
                for t, factor in enumerate(trials.get(m, [])):
                    taken, log_det = _inner(full, factor, at)
                    values = np.append((full - taken).sum(0)[np.triu_indices(size)], log_det.sum())
                    yield pd.DataFrame({"model": m, "trial": t, "place": np.arange(len(values)), "value": values})

    return contributions


def _deviations(model: str, group: list[str], solved: dict, scales: dict, size: int, at: int):
    def deviations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The expected deviations of each group given its rows."""
        for batch in batches:
            for m, part in batch.groupby(model):
                (factor, beta), (_, mean, sd) = solved[m], scales[m]
                full = _unfold(part["products"], size)
                own = full[:, [0, at]]
                rest = own[:, :, -1] - own[:, :, :-1] @ beta
                core = np.eye(2) + factor.T @ own[:, :, [0, at]] @ factor
                b = (factor @ np.linalg.solve(core, (rest @ factor)[:, :, None]))[:, :, 0]
                slope = b[:, 1] / sd[at]
                yield part[[model, *group, "n_obs"]].assign(own_intercept=b[:, 0] - slope * mean[at], own_slope=slope)

    return deviations


class _Search:
    """Newton's method on the three free entries of the covariance's triangular factor."""

    def __init__(self, n: int, varies: list[bool]):
        self.n, self.used, self.done = n, np.array(varies), False
        self.at = np.array([0.5, 0.0, 0.5])
        self.best, self.sums = np.inf, None
        self.step = np.zeros(3)

    @property
    def factor(self) -> np.ndarray:
        return _triangle(self.at)

    def trials(self) -> list[np.ndarray]:
        """Shorter and longer steps, and at the present place its surroundings."""
        if self.sums is None or self.step.any():
            self.tried = [self.at + self.step * 2.0**-k for k in range(-1, 12)] if self.step.any() else [self.at]
        else:
            e = np.eye(3) * STEP
            self.tried = [self.at + s * e[i] + t * e[j] for i in range(3) for j in range(i, 3) for s, t in ((1, 1), (1, -1), (-1, 1), (-1, -1))]
        return [_triangle(x) for x in self.tried]

    def learn(self, sums: list[np.ndarray]) -> None:
        found = [self.deviance(s) for s in sums]
        if self.sums is None or self.step.any():
            k = int(np.argmin(found))
            gained = self.best - found[k]
            if gained > 0:
                self.at, self.best, self.sums = self.tried[k], found[k], sums[k]
            self.done = gained <= 1e-12 * max(1.0, abs(self.best))
            self.step = np.zeros(3)
            return
        bend, slope, place = np.zeros((3, 3)), np.zeros(3), 0
        for i in range(3):
            for j in range(i, 3):
                pp, pm, mp, mm = found[place : place + 4]
                place += 4
                bend[i, j] = bend[j, i] = (pp - pm - mp + mm) / (4 * STEP**2)
                if i == j:
                    slope[i] = (pp - mm) / (4 * STEP)
        # Directions that bend the wrong way are followed downhill.
        values, vectors = np.linalg.eigh(bend)
        self.step = -vectors @ ((vectors.T @ slope) / np.maximum(np.abs(values), 1e-6 * np.abs(values).max() + 1e-12))
        self.done = not self.step.any()

    def deviance(self, sums: np.ndarray) -> float:
        """Minus twice the log likelihood, but for a constant, at the best coefficients."""
        return sums[-1] + self.n * np.log(max(self._solve(sums)[1], 1e-300))

    def _solve(self, sums: np.ndarray) -> tuple[np.ndarray, float]:
        size = len(self.used)
        full = np.zeros((size, size))
        i, j = np.triu_indices(size)
        full[i, j] = full[j, i] = sums[:-1]
        full = full[self.used][:, self.used]
        beta = np.linalg.lstsq(full[:-1, :-1], full[:-1, -1], rcond=1e-12)[0]
        return beta, full[-1, -1] - beta @ full[:-1, -1]

    def beta(self, size: int) -> np.ndarray:
        """The shared coefficients, 0 for terms left out."""
        out = np.zeros(size)
        out[self.used[:-1]] = self._solve(self.sums)[0]
        return out


def _triangle(x: np.ndarray) -> np.ndarray:
    return np.array([[x[0], 0.0], [x[1], x[2]]])
