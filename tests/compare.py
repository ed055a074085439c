"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["climate_lines", "state_codes", "survey_pages", "condition_records", "model_specs"]


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v + 0.0:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str], digits: int = 9) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and pd.isna(v)) else v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same_rows(spark_df, duck_df: pd.DataFrame, digits: int = 6) -> None:
    """Same multiset of rows; floats agree to a relative 1e-9.

    Rows are ordered by their values rounded to ``digits`` significant digits
    and then compared value by value with the tolerance.
    """
    cols = spark_df.columns
    missing = [c for c in cols if c not in duck_df.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a_full, b_full = rows_of(spark_df.toPandas(), cols, 17), rows_of(duck_df, cols, 17)
    key = lambda r: tuple((x is None, str(_norm(x, digits))) for x in r)
    a, b = sorted(a_full, key=key), sorted(b_full, key=key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    diff = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
