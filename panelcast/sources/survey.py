"""Landed pages of the survey statistics API.

Every page is one JSON document ``{"data": [record, ...]}`` stored as text
with its request, page number, HTTP status and fetch time.  A page *counts*
when its status is 200 and its body is a valid JSON object; for each
``(request, page_no)`` only the latest counting fetch is used.  Records are
read with an explicit schema that names only the fields the jobs use, so the
JSON parser materialises nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.parsing import decimal_or_null, integral_or_null, normalize_entity

RECORD_FIELDS = [
    "year",
    "state_alpha",
    "county_ansi",
    "agg_level_desc",
    "source_desc",
    "commodity_desc",
    "statisticcat_desc",
    "unit_desc",
    "reference_period_desc",
    "Value",
]

# Fields without which the records cannot be used at all.
REQUIRED_FIELDS = ["year", "reference_period_desc", "state_alpha", "unit_desc", "Value"]

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in RECORD_FIELDS])
PAGE_SCHEMA = T.StructType([T.StructField("data", T.ArrayType(RECORD_SCHEMA))])

RECORD_COLUMNS = [
    "page_id",
    "year",
    "state_alpha",
    "county_ansi",
    "agg_level_desc",
    "commodity_desc",
    "statisticcat_desc",
    "unit_desc",
    "reference_period_desc",
    "value_text",
    "value",
]


def is_json_object(body: Column) -> Column:
    """Whether the text is one valid JSON object with nothing after it."""
    # As an array's only member and as the first of two: text that itself ends the array has one length in both.
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    first = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]"))) == 2
    # The functions above take single quotes for double ones.
    faulty = F.from_json(body, "faulty string", {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "faulty"})["faulty"]
    return F.coalesce(F.btrim(body, F.lit(" \t\r\n")).startswith("{") & alone & first & faulty.isNull(), F.lit(False))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The ``page_id`` of the latest fetch per (request, page_no), for pages that count."""
    return pages.groupBy("request", "page_no").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))


def classify_pages(pages: DataFrame) -> DataFrame:
    """Pages with ``counts``, ``n_records``, ``is_latest`` (the winning counting
    fetch of its request and page) and ``reason``, why the page adds no record
    (NULL when it does).

    Bodies are reduced to these values in the scan and never shuffled.
    """
    ok = F.col("http_status") == 200
    data = F.from_json("body", PAGE_SCHEMA)["data"]
    narrow = pages.select(
        "page_id", "request", "page_no", "fetched_at", ok.alias("ok"), (ok & is_json_object(F.col("body"))).alias("counts"),
        F.coalesce(F.when(data.isNotNull(), F.size(data)), F.lit(0)).alias("n"),
    )
    winners = latest_pages(narrow.where("counts")).select("page_id", F.lit(True).alias("_won"))
    return narrow.join(winners, "page_id", "left").select(
        "page_id", "request", "page_no", "fetched_at", "counts",
        F.coalesce("_won", F.lit(False)).alias("is_latest"),
        F.when(F.col("counts"), F.col("n")).alias("n_records"),
        F.when(~F.col("ok"), "http_error")
        .when(~F.col("counts"), "bad_json")
        .when(F.col("_won").isNull(), "superseded")
        .when(F.col("n") == 0, "no_data")
        .alias("reason"),
    )


def survey_records(pages: DataFrame) -> DataFrame:
    """One row per record of the latest counting pages, with its landing
    position (``page_id``, ``record_pos``) and the typed fields.

    Pages are parsed where they are read; only the typed rows meet the ids of
    the winning pages.
    """
    counting = pages.where((F.col("http_status") == 200) & is_json_object(F.col("body")))
    rec = F.col("rec")
    typed = counting.select(
        "page_id", F.posexplode(F.from_json("body", PAGE_SCHEMA)["data"]).alias("record_pos", "rec")
    ).select(
        "page_id",
        "record_pos",
        integral_or_null(rec["year"]).alias("year"),
        rec["year"].alias("year_text"),
        normalize_entity(rec["state_alpha"]).alias("state_alpha"),
        rec["county_ansi"].alias("county_ansi"),
        rec["agg_level_desc"].alias("agg_level_desc"),
        rec["source_desc"].alias("source_desc"),
        rec["commodity_desc"].alias("commodity_desc"),
        rec["statisticcat_desc"].alias("statisticcat_desc"),
        rec["unit_desc"].alias("unit_desc"),
        rec["reference_period_desc"].alias("reference_period_desc"),
        rec["Value"].alias("value_text"),
        decimal_or_null(rec["Value"]).alias("value"),
    )
    # An inner join on the unique id: a semi join would be moved below the parse, onto the bodies.
    return typed.join(latest_pages(counting).select("page_id"), "page_id")


def missing_required_fields(records: DataFrame) -> list[str]:
    """Required fields that no record carries (one aggregate, one row back).

    Landed records with no value in a field are treated as lacking it.
    """
    present = {
        "year": "year_text",
        "reference_period_desc": "reference_period_desc",
        "state_alpha": "state_alpha",
        "unit_desc": "unit_desc",
        "Value": "value_text",
    }
    row = records.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count(F.col(c)).alias(f) for f, c in present.items()],
    ).first()
    if row["_n"] == 0:
        return []
    return [f for f in REQUIRED_FIELDS if row[f] == 0]


def check_required_fields(records: DataFrame) -> None:
    missing = missing_required_fields(records)
    if missing:
        raise ValueError(f"survey records lack required fields: {', '.join(missing)}")


def page_rejects(pages: DataFrame) -> DataFrame:
    """Pages that add no record, with the first reason: http_error, bad_json,
    superseded, no_data."""
    return (
        classify_pages(pages.select("page_id", "request", "page_no", "fetched_at", "http_status", "body"))
        .where(F.col("reason").isNotNull())
        .select("page_id", "request", "page_no", "reason")
    )


def page_completeness(pages: DataFrame) -> DataFrame:
    """Per request, whether its counting pages form a complete run 1..n.

    ``complete`` needs no gap below the largest page and a last page shorter
    than the ``page_size`` of the request (an empty page qualifies).
    """
    pages_c = classify_pages(
        pages.select("page_id", "request", "page_no", "fetched_at", "http_status", "body")
    )
    page_size = F.regexp_extract("request", r"(?:^|&)page_size=([0-9]+)", 1).try_cast("int")
    per_request = (
        pages_c.groupBy("request")
        .agg(
            F.count_distinct(F.when(F.col("is_latest"), F.col("page_no"))).alias("pages"),
            F.max(F.when(F.col("is_latest"), F.col("page_no"))).alias("max_page"),
            F.coalesce(F.sum(F.when(F.col("is_latest"), F.col("n_records"))), F.lit(0))
            .cast("long")
            .alias("records"),
            F.collect_set(F.when(F.col("is_latest"), F.col("page_no"))).alias("_have"),
            F.max_by(F.col("n_records"), F.when(F.col("is_latest"), F.col("page_no"))).alias("_last_n"),
        )
    )
    missing = F.when(
        F.col("max_page").isNull(), F.array().cast("array<int>")
    ).otherwise(
        F.array_except(F.sequence(F.lit(1), F.col("max_page")), F.col("_have"))
    )
    return per_request.select(
        "request",
        "pages",
        "max_page",
        "records",
        missing.alias("missing_pages"),
        (
            F.col("max_page").isNotNull()
            & (F.size(missing) == 0)
            & F.coalesce(F.col("_last_n") < page_size, F.lit(False))
        ).alias("complete"),
    )
