"""Ordinary least squares with an intercept, for every group at once.

A *design* has one row per observation: the group keys, ``terms`` (the term
names, the same within a group), ``x`` (their values) and ``y``.  Only
complete rows belong in it.

Fitting is two steps:

1. ``design_moments`` - one grouped aggregation computes n, the means and the
   population co-moments of every term pair and of each term with the target
   (Spark's ``covar_pop``, which merges partial results stably).  Partial
   aggregates combine map-side, so a group with a third of all rows adds one
   partial row per task to the shuffle.
2. ``solve_moments`` - ``mapInPandas`` over the one-row-per-group moments
   solves the small normal equations: centred and scaled to unit variance,
   an eigen-decomposition decides the rank, and for a singular design the
   minimum-norm solution of the uncentred problem is taken.

The result is a *model table*: one row per group with ``coef`` (intercept
first), standard errors, fit metrics and, on request, t and F inference.
Scoring joins the model table to rows and evaluates the dot product as a
column expression.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import stats
from panelcast.operators.stats import f_upper_p, t_quantile, t_two_sided_p

# The per-group solve runs in Python workers; shipping this module and the
# distribution tails by value means executors need only numpy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(stats)

INTERCEPT = "Intercept"

# Relative eigenvalue of the term correlation matrix below which a direction
# counts as collinear.
RANK_TOL = 1e-12

_MODEL_FIELDS = [
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("n_obs", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("coef", T.ArrayType(T.DoubleType())),
    T.StructField("se", T.ArrayType(T.DoubleType())),
    T.StructField("aliased", T.ArrayType(T.BooleanType())),
    T.StructField("x_mean", T.ArrayType(T.DoubleType())),
    T.StructField("y_mean", T.DoubleType()),
    T.StructField("sse", T.DoubleType()),
    T.StructField("sst", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("r2_adj", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("sigma2", T.DoubleType()),
    T.StructField("f_stat", T.DoubleType()),
    T.StructField("llf", T.DoubleType()),
    T.StructField("aic", T.DoubleType()),
    T.StructField("bic", T.DoubleType()),
    T.StructField("t", T.ArrayType(T.DoubleType())),
    T.StructField("p_value", T.ArrayType(T.DoubleType())),
    T.StructField("ci_low", T.ArrayType(T.DoubleType())),
    T.StructField("ci_high", T.ArrayType(T.DoubleType())),
    T.StructField("f_p_value", T.DoubleType()),
    T.StructField("cond_no", T.DoubleType()),
]


def design_moments(
    design: DataFrame, keys: list[str], max_terms: int, extra: dict[str, Column] | None = None
) -> DataFrame:
    """One row per group: n, y mean and variance, term means, co-moments.

    ``extra`` adds named aggregate expressions (such as the first and last
    training period) that pass through to the model table.
    """
    xs = [F.try_element_at(F.col("x"), F.lit(i + 1)) for i in range(max_terms)]
    aggs = [
        F.any_value("terms").alias("terms"),
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.var_pop("y").alias("vy"),
    ]
    aggs += [F.avg(xs[i]).alias(f"_mx{i}") for i in range(max_terms)]
    aggs += [F.covar_pop(xs[i], F.col("y")).alias(f"_cxy{i}") for i in range(max_terms)]
    aggs += [
        F.covar_pop(xs[i], xs[j]).alias(f"_cxx{i}_{j}") for i in range(max_terms) for j in range(i, max_terms)
    ]
    aggs += [e.alias(name) for name, e in (extra or {}).items()]
    m = design.groupBy(*keys).agg(*aggs)
    return m.select(
        *keys,
        "terms",
        "n",
        "my",
        "vy",
        F.array(*[F.col(f"_mx{i}") for i in range(max_terms)]).alias("mx"),
        F.array(*[F.col(f"_cxy{i}") for i in range(max_terms)]).alias("cxy"),
        F.array(*[F.col(f"_cxx{i}_{j}") for i in range(max_terms) for j in range(i, max_terms)]).alias("cxx"),
        *list((extra or {}).keys()),
    )


def _unpack_cov(flat, k: int, max_terms: int) -> np.ndarray:
    c = np.zeros((k, k))
    pos = 0
    for i in range(max_terms):
        for j in range(i, max_terms):
            if i < k and j < k:
                v = flat[pos]
                c[i, j] = c[j, i] = 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else v
            pos += 1
    return c


def solve_one(n: int, my: float, vy: float, mx, cxy, cxx_flat, k: int, max_terms: int, inference: bool) -> dict:
    """Fit one group from its moments.  Returns the model-table fields."""
    n = int(n)
    m = np.array([mx[i] for i in range(k)], dtype=float)
    c = np.array([cxy[i] for i in range(k)], dtype=float)
    C = _unpack_cov(cxx_flat, k, max_terms)
    d = np.diag(C).copy()
    zero = d <= 1e-13 * np.maximum(m * m, 1e-300)
    nz = np.where(~zero)[0]
    s = np.sqrt(d[nz])
    R = C[np.ix_(nz, nz)] / np.outer(s, s) if len(nz) else np.zeros((0, 0))
    cs = c[nz] / s if len(nz) else np.zeros(0)
    if len(nz):
        w, V = np.linalg.eigh(R)
        keep = w > RANK_TOL * max(w.max(), 0.0)
    else:
        w, V, keep = np.zeros(0), np.zeros((0, 0)), np.zeros(0, dtype=bool)
    winv = np.where(keep, 1.0 / np.where(keep, w, 1.0), 0.0)
    Rp = (V * winv) @ V.T if len(nz) else np.zeros((0, 0))
    b = np.zeros(k)
    Cp = np.zeros((k, k))
    if len(nz):
        b[nz] = (Rp @ cs) / s
        Cp[np.ix_(nz, nz)] = Rp / np.outer(s, s)
    rank = 1 + int(keep.sum())
    # Null directions of the full design [1, X]: (-m'v, v) for v in null(C).
    null_dirs = []
    for i in np.where(zero)[0]:
        v = np.zeros(k)
        v[i] = 1.0
        null_dirs.append(v)
    for j in np.where(~keep)[0] if len(nz) else []:
        v = np.zeros(k)
        v[nz] = V[:, j] / s
        null_dirs.append(v)
    theta = np.concatenate([[my - m @ b], b])
    aliased = np.zeros(k + 1, dtype=bool)
    if null_dirs:
        Z = np.array([np.concatenate([[-m @ v], v]) for v in null_dirs]).T
        Z = Z / np.linalg.norm(Z, axis=0)
        theta = theta - Z @ np.linalg.lstsq(Z, theta, rcond=None)[0]
        aliased = np.abs(Z).max(axis=1) > 1e-8
    b = theta[1:]
    # Condition number of the uncentred design [1, X], from its Gram matrix.
    gram = np.empty((k + 1, k + 1))
    gram[0, 0] = 1.0
    gram[0, 1:] = gram[1:, 0] = m
    gram[1:, 1:] = C + np.outer(m, m)
    eig = np.linalg.eigvalsh(gram)
    cond_no = math.sqrt(eig.max() / eig.min()) if eig.min() > 0 else None
    sst = n * vy
    sse = max(0.0, n * (vy - float(b @ c))) if k else max(0.0, sst)
    dof = n - rank
    out = dict(
        n_obs=n,
        rank=rank,
        coef=[float(v) for v in theta],
        aliased=[bool(a) for a in aliased],
        x_mean=[float(v) for v in m],
        y_mean=float(my),
        sse=float(sse),
        sst=float(sst),
        cond_no=cond_no,
    )
    ok = dof > 0
    sigma2 = sse / dof if ok else None
    out["sigma2"] = sigma2
    out["r2"] = 1.0 - sse / sst if ok and sst > 0 else None
    out["r2_adj"] = 1.0 - (1.0 - out["r2"]) * (n - 1) / dof if out["r2"] is not None else None
    out["rmse"] = math.sqrt(sigma2) if ok else None
    if ok:
        g_diag = np.concatenate([[1.0 / n + m @ Cp @ m / n], np.diag(Cp) / n])
        se = [None if a else math.sqrt(max(sigma2 * g, 0.0)) for a, g in zip(aliased, g_diag)]
    else:
        se = [None] * (k + 1)
    out["se"] = se
    out["f_stat"] = ((sst - sse) / (rank - 1)) / sigma2 if ok and rank > 1 and sigma2 > 0 else None
    if ok and sse > 0:
        llf = -n / 2.0 * (math.log(2.0 * math.pi * sse / n) + 1.0)
        out.update(llf=llf, aic=-2.0 * llf + 2.0 * rank, bic=-2.0 * llf + rank * math.log(n))
    else:
        out.update(llf=None, aic=None, bic=None)
    if inference and ok:
        tq = t_quantile(0.975, dof)
        out["t"] = [None if e is None or e == 0 else theta[i] / e for i, e in enumerate(se)]
        out["p_value"] = [None if t is None else t_two_sided_p(t, dof) for t in out["t"]]
        out["ci_low"] = [None if e is None else theta[i] - tq * e for i, e in enumerate(se)]
        out["ci_high"] = [None if e is None else theta[i] + tq * e for i, e in enumerate(se)]
        out["f_p_value"] = f_upper_p(out["f_stat"], rank - 1, dof) if out["f_stat"] is not None else None
    else:
        out.update(t=None, p_value=None, ci_low=None, ci_high=None, f_p_value=None)
    return out


def solve_moments(moments: DataFrame, keys: list[str], max_terms: int, inference: bool = False) -> DataFrame:
    """Model table from ``design_moments``: one solve per row, on executors."""
    extra = [c for c in moments.columns if c not in set(keys) | {"terms", "n", "my", "vy", "mx", "cxy", "cxx"}]
    key_fields = [moments.schema[c] for c in keys + extra]
    schema = T.StructType(key_fields + _MODEL_FIELDS)
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                rec = r._asdict()
                terms = list(rec["terms"]) if rec["terms"] is not None else []
                fit = solve_one(
                    rec["n"], rec["my"], rec["vy"], rec["mx"], rec["cxy"], rec["cxx"],
                    len(terms), max_terms, inference,
                )
                fit["terms"] = terms
                for c in keys + extra:
                    fit[c] = rec[c]
                rows.append(fit)
            yield pd.DataFrame(rows, columns=names)

    return moments.mapInPandas(run, schema)


def fit(
    design: DataFrame,
    keys: list[str],
    max_terms: int,
    extra: dict[str, Column] | None = None,
    inference: bool = False,
) -> DataFrame:
    """Fit every group of ``design``; see the module docstring."""
    return solve_moments(design_moments(design, keys, max_terms, extra), keys, max_terms, inference)


def linear_predictor(coef: Column, x: Column) -> Column:
    """``coef[0] + sum(coef[i] * x[i - 1])`` as a column expression."""
    slopes = F.slice(coef, 2, F.greatest(F.size(coef) - 1, F.lit(0)))
    products = F.zip_with(slopes, x, lambda c, v: c * v)
    return F.aggregate(products, F.element_at(coef, 1), lambda acc, v: acc + v)
