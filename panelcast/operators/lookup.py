"""Joins against small lookup tables, broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a table marked for broadcast.
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (file sizes for a scan), without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``max_bytes``.

    The estimate comes from plan statistics, as Spark's own broadcast
    threshold does.  A larger table is returned unmarked, so the join falls
    back to a shuffle join that AQE may still turn into a broadcast once the
    real size is known.  ``max_rows`` additionally caps the row count, at the
    cost of one small job.
    """
    if estimated_bytes(df) > max_bytes:
        return df
    if max_rows is not None and df.limit(max_rows + 1).count() > max_rows:
        return df
    return F.broadcast(df)
