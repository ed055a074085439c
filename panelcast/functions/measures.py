"""Unit conversions, rating buckets and small derived measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hectares per acre, and tonnes per hectare for one bushel of soybeans per acre.
ACRE_TO_HA = 0.40468564224
BU_ACRE_TO_T_HA = 0.0272155422 / 0.40468564224

# Rating labels grouped into the three condition buckets.
RATING_BUCKETS = {
    "EXCELLENT": "GE",
    "GOOD": "GE",
    "FAIR": "FAIR",
    "POOR": "PVP",
    "VERY POOR": "PVP",
}

# The five rating labels of a complete entity-week.
RATING_LABELS = ["EXCELLENT", "GOOD", "FAIR", "POOR", "VERY POOR"]

# Weights of the condition index: (5 * GE + 3 * FAIR + 1 * PVP) / 100.
INDEX_WEIGHTS = {"GE": 5.0, "FAIR": 3.0, "PVP": 1.0}
INDEX_SCALE = 100.0


def bucket_of(label: str | Column, mapping: dict[str, str] | None = None) -> Column:
    """The bucket of a rating label; labels outside the mapping give NULL."""
    mapping = mapping or RATING_BUCKETS
    lab = F.col(label) if isinstance(label, str) else label
    expr = None
    for k, v in mapping.items():
        expr = (F.when(lab == k, v) if expr is None else expr.when(lab == k, v))
    return expr


def condition_index(ge: Column, fair: Column, pvp: Column) -> Column:
    """Weighted condition index of the three bucket shares."""
    w = INDEX_WEIGHTS
    return (w["GE"] * ge + w["FAIR"] * fair + w["PVP"] * pvp) / INDEX_SCALE


def mean_of_present(*cols: Column) -> Column:
    """Mean of the non-null columns of a row; NULL when all are NULL."""
    total = sum((F.coalesce(c, F.lit(0.0)) for c in cols), F.lit(0.0))
    n = sum((c.isNotNull().cast("int") for c in cols), F.lit(0))
    return F.when(n > 0, total / n)
