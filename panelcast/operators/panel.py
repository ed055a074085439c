"""General panel operators: slicing, completeness, filling, centring and
edge rows.  Each is a thin composition of DataFrame operations that Catalyst
pushes into the scan where it can (filters and projections)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survey_slice(
    df: DataFrame,
    equals: dict[str, str] | None = None,
    years: tuple[int, int] | None = None,
    entities: list[str] | None = None,
    year: str = "year",
    entity: str = "state_alpha",
) -> DataFrame:
    """Rows matching every ``column == value`` pair, an inclusive year range
    and an entity list; all are plain filters that reach the scan."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == v)
    if years:
        cond = cond & F.col(year).between(*years)
    if entities:
        cond = cond & F.col(entity).isin(list(entities))
    return df.where(cond)


def entity_period_filter(df: DataFrame, entity: str, entities: list[str] | None, period: str,
                         lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Listed entities (all when None) in an inclusive period range."""
    cond = F.lit(True)
    if entities is not None:
        cond = cond & F.col(entity).isin(list(entities))
    if lo is not None:
        cond = cond & (F.col(period) >= lo)
    if hi is not None:
        cond = cond & (F.col(period) <= hi)
    return df.where(cond)


def complete_cases(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=list(cols))


def fill_missing(df: DataFrame, cols: list[str], value: float = 0.0) -> DataFrame:
    """Fill NULLs of the listed columns with ``value``, adding absent columns
    as that constant."""
    present = [c for c in cols if c in df.columns]
    out = df.fillna(value, subset=present) if present else df
    return out.withColumns({c: F.lit(float(value)) for c in cols if c not in df.columns})


def center_on_mean(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Each column minus its mean within ``keys`` (NULLs ignored in the mean).

    With keys the mean is a window aggregate; without keys the means are one
    aggregate row whose values are added back as literals, so no single
    partition ever holds the whole table.
    """
    if keys:
        w = Window.partitionBy(*keys)
        return df.withColumns({c: F.col(c) - F.avg(c).over(w) for c in cols})
    means = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.col(c) - F.lit(means[c]) for c in cols})


def edge_rows(df: DataFrame, order: list[str], n: int, last: bool = True) -> DataFrame:
    """The last (or first) ``n`` rows by ``order``, returned in ascending
    order; planned as a top-k, not a full sort."""
    sort = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    return df.orderBy(*sort).limit(n).orderBy(*order)
