"""Keyed change logs: the upsert tables of the incremental jobs.

An incremental job writes the rows it recomputes in batch ``n`` to
``<path>/batch_id=n`` (partitioned further by ``year`` where given).  Writing
a batch replaces exactly that batch's partitions, so re-running a batch after
a failure or by hand leaves the table as it was.  Reading takes, per key,
the row of the latest batch: an upsert resolved on read.  ``compact``
rewrites the latest rows as one base batch when the log grows long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace batch ``batch_id`` of the log at ``path`` with ``df``."""
    (
        df.withColumn(BATCH, F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), BATCH)
        .parquet(path)
    )


def read_log(spark: SparkSession, path: str, upto: int | None = None) -> DataFrame | None:
    """All rows of the log, optionally only of batches up to ``upto``; None before the first row."""
    try:
        df = spark.read.parquet(path)
    except AnalysisException:
        return None
    return df.where(F.col(BATCH) <= upto) if upto is not None else df


def latest(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """Per key, the row with the largest ``order`` (default: the batch id)."""
    order = order or [BATCH]
    cols = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def latest_rows(spark: SparkSession, path: str, keys: list[str], upto: int | None = None) -> DataFrame | None:
    """The current table: the latest batch's row of every key, without the batch id."""
    log = read_log(spark, path, upto)
    if log is None:
        return None
    return latest(log, keys).drop(BATCH)


def compact(spark: SparkSession, path: str, out: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Write the current rows of the log at ``path`` as batch 0 of a new log at ``out``."""
    rows = latest_rows(spark, path, keys)
    if rows is not None:
        write_batch(rows, out, 0, partition_by)
