"""Session helpers: input tables by name and a shared scratch location.

Jobs write stage tables and cut lineage under the folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh private folder under the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOT: dict[int, str] = {}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the landed parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster session must name it in ``spark.checkpoint.dir``.  A local
    session without it gets its own folder, set as the checkpoint dir.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    key = id(sc)
    if key not in _LOCAL_ROOT:
        _LOCAL_ROOT[key] = tempfile.mkdtemp(prefix="panelcast-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOT[key], "checkpoints"))
    return _LOCAL_ROOT[key]


def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the outputs of one job run, under the shared folder."""
    return f"{shared_dir(spark)}/panelcast-out/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Cuts the lineage of a small intermediate that several branches of a job
    reuse, in a single pass over the plan; the files survive executor loss.
    """
    path = output_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


class Stage:
    """Written intermediates of one job run, under the shared folder.

    ``write`` stores a table once and reads it back, so later steps neither
    recompute it nor depend on the executors that made it; a second write under
    the same name adds rows.  ``drop`` removes tables of this run that no later
    step reads.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = output_dir(spark, name)
        self._made: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = self._made.setdefault(name, f"{self.root}/{name}")
        df.write.mode("append").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = hadoop.Path(self._made.pop(name))
            path.getFileSystem(conf).delete(path, True)
