"""Readers for inputs landed as files rather than tables.

* ``read_climate_text`` - fixed-width climate text files, one line per row,
  tagged with their source (given, or the file's base name).
* ``read_survey_page_files`` - one JSON API response per file, as page rows
  that ``sources.survey`` classifies and explodes like landed pages.
* ``read_csv_table`` - a headed CSV stage table with an explicit schema.

All are plain Spark file scans, split across tasks by the file source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _base_name(path_col) -> F.Column:
    return F.regexp_extract(path_col, r"([^/]+?)(\.[^./]*)?$", 1)


def read_climate_text(spark: SparkSession, path: str, source: str | None = None) -> DataFrame:
    """Lines of fixed-width climate text files as (source, line)."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    tag = F.lit(source) if source is not None else _base_name(F.input_file_name())
    return lines.select(tag.alias("source"), "line")


def read_survey_page_files(spark: SparkSession, path: str, request: str | None = None) -> DataFrame:
    """Each file under ``path`` as one fetched page.

    Columns match the landed page table: page_id (a stable hash of the file
    path), request (given, or the file's base name), page_no 1, fetched_at
    (the file's modification time), http_status 200 and body.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select(
        F.xxhash64("path").alias("page_id"),
        (F.lit(request) if request is not None else _base_name(F.col("path"))).alias("request"),
        F.lit(1).alias("page_no"),
        F.col("modificationTime").cast("timestamp_ntz").alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.col("content").cast("string").alias("body"),
    )


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV table read with an explicit schema (no inference)."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
