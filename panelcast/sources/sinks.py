"""Writers for stage tables.

Stage outputs replace earlier ones.  ``save_by_extension`` picks Parquet or
CSV from the path, as the feature jobs allow callers to choose either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

NULL_MARK = "\\N"


def csv_sink(df: DataFrame, path: str) -> str:
    """Write ``df`` as headed CSV under ``path``, replacing earlier output.

    A null is written as ``\\N`` and an empty string as ``""``, so both come back."""
    df.write.mode("overwrite").option("header", True).option("nullValue", NULL_MARK).csv(path)
    return path


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet under ``path``, replacing earlier output."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def save_by_extension(df: DataFrame, path: str | None) -> str | None:
    """Write to ``path`` as CSV when it ends in ``.csv`` and as Parquet when it
    ends in ``.parquet`` (any case); any other path gets ``.parquet`` appended.
    No path writes nothing."""
    if not path:
        return None
    lower = path.lower()
    if lower.endswith(".csv"):
        return csv_sink(df, path)
    if not lower.endswith(".parquet"):
        path = path + ".parquet"
    return parquet_sink(df, path)


def read_back_csv(spark, path: str, schema) -> DataFrame:
    """Read a headed CSV stage table written by ``csv_sink``."""
    return spark.read.schema(schema).option("header", True).option("nullValue", NULL_MARK).csv(path)
