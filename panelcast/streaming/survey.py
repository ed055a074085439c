"""Incremental ingest of landed survey pages.

Each micro-batch classifies its pages, writes the bad ones to a quarantine
log, the counting pages to a page index and their records to a records log.
A newer counting fetch of the same request and page supersedes an older one
on read: the records table keeps the records of the latest page per
``(request, page_no)`` in the index, empty pages included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.sources import survey as S
from panelcast.streaming import log as L

PAGE_LOG = "page_log"
RECORD_LOG = "record_log"
QUARANTINE_LOG = "quarantine_log"
CHECKPOINT = "_checkpoint"
PAGE_COLUMNS = ["page_id", "request", "page_no", "fetched_at", "http_status", "body"]


def ingest_pages_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Merge one batch of landed pages into the logs."""
    pages = S.classify_pages(batch.select(*PAGE_COLUMNS))
    L.write_batch(
        pages.where(F.col("reason").isin("http_error", "bad_json")).select("page_id", "request", "page_no", "reason"),
        f"{state_dir}/{QUARANTINE_LOG}",
        batch_id,
    )
    L.write_batch(
        pages.where("is_latest").select("page_id", "request", "page_no", "fetched_at", "n_records"),
        f"{state_dir}/{PAGE_LOG}",
        batch_id,
    )
    L.write_batch(S.survey_records(batch.select(*PAGE_COLUMNS)), f"{state_dir}/{RECORD_LOG}", batch_id)


def records_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current records table: records of the latest counting page per
    (request, page_no), with the same columns as a full parse."""
    index = L.read_log(spark, f"{state_dir}/{PAGE_LOG}")
    records = L.read_log(spark, f"{state_dir}/{RECORD_LOG}")
    if index is None or records is None:
        types = ["long", "string", "int", "timestamp_ntz", "int", "string"]
        schema = ", ".join(f"{c} {t}" for c, t in zip(PAGE_COLUMNS, types))
        return S.survey_records(spark.createDataFrame([], schema))
    winners = L.latest(index.drop(L.BATCH), ["request", "page_no"], order=["fetched_at", "page_id"])
    return records.join(winners.select("page_id"), "page_id", "left_semi")


def run_pages_stream(
    spark: SparkSession, landing: str, state_dir: str, schema, max_files_per_trigger: int = 1
) -> None:
    """Ingest every page file landed under ``landing`` and stop; resumable
    from the checkpoint under ``state_dir``."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_pages_batch(df, bid, state_dir))
        .option("checkpointLocation", f"{state_dir}/{CHECKPOINT}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
