"""Fixed-width monthly climate lines.

Each landed line holds a three-digit state code (characters 1-3), a division
(4-6, 000 for statewide), a year (7-10) and then twelve whitespace-separated
monthly values.  Parsing runs entirely as column expressions: one pass, no
Python, and the classification of bad lines is the same expression that
accepts good ones, so accepted plus rejected lines always make up the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.parsing import PLAIN_DECIMAL, strip_whitespace
from panelcast.operators.lookup import bounded_broadcast

# Integer text as Python's int() reads it: optional blanks and sign, digits.
_INTEGER_TEXT = r"\A\s*[+-]?[0-9]+\s*\z"

# Codes kept: states are 1..50, the national total is 110.
MAX_STATE_CODE = 50
NATIONAL_CODE = 110

MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

REJECT_REASONS = ["blank", "bad_key", "code_out_of_range", "short", "bad_value"]


def classify_climate_lines(lines: DataFrame) -> DataFrame:
    """Add the parsed fields of each line and ``reason``, the first rule it
    breaks (NULL for an accepted line).

    Rules, in order: blank after stripping; non-integer code or year;
    code above 50 other than 110; fewer than twelve values; a non-decimal
    value among the first twelve.
    """
    s = strip_whitespace(F.col("line"))
    code_txt = F.substring(s, 1, 3)
    div_txt = F.substring(s, 4, 3)
    year_txt = F.substring(s, 7, 4)
    rest = strip_whitespace(F.expr("substring(line_s, 11)"))
    tokens = F.when(F.col("rest") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("rest"), r"\s+")
    )
    first12 = F.slice(F.col("tokens"), 1, 12)
    key_ok = code_txt.rlike(_INTEGER_TEXT) & year_txt.rlike(_INTEGER_TEXT)
    code = F.when(key_ok, F.trim(code_txt).try_cast("int"))
    reason = (
        F.when(F.col("line_s") == "", "blank")
        .when(~key_ok, "bad_key")
        .when((code > MAX_STATE_CODE) & (code != NATIONAL_CODE), "code_out_of_range")
        .when(F.size("tokens") < 12, "short")
        .when(~F.forall(first12, lambda t: t.rlike(PLAIN_DECIMAL)), "bad_value")
    )
    return (
        lines.withColumn("line_s", s)
        .withColumn("rest", rest)
        .withColumn("tokens", tokens)
        .withColumns(
            {
                "state_code": code,
                "division": F.when(key_ok, F.trim(div_txt).try_cast("int")),
                "year": F.when(key_ok, F.trim(year_txt).try_cast("int")),
                "reason": reason,
            }
        )
    )


def climate_line_rejects(lines: DataFrame) -> DataFrame:
    """Every rejected line, exactly as landed, with the first rule it breaks."""
    return (
        classify_climate_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("source", "line", "reason")
    )


def parse_climate_lines(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Accepted lines as one row per line and month.

    Columns: source, state_code, state_alpha, division, year, month, value.
    Sentinel values are kept as ordinary numbers and repeated lines give
    repeated rows; codes missing from ``state_codes`` are dropped.
    """
    return accepted_months(classify_with_states(lines, state_codes))


def classify_with_states(lines: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Classified lines with ``state_alpha`` joined on; a line that passes
    every format rule but has no state gets the reason ``unmapped_code``."""
    codes = bounded_broadcast(state_codes.select(F.col("code").alias("state_code"), "state_alpha"))
    joined = classify_climate_lines(lines).join(codes, "state_code", "left")
    return joined.withColumn(
        "reason",
        F.when(F.col("reason").isNull() & F.col("state_alpha").isNull(), F.lit("unmapped_code")).otherwise(
            F.col("reason")
        ),
    )


def accepted_months(classified: DataFrame) -> DataFrame:
    """One row per accepted classified line and month."""
    return (
        classified.where(F.col("reason").isNull())
        .select(
            "source", "state_code", "state_alpha", "division", "year",
            F.posexplode(F.slice("tokens", 1, 12)).alias("pos", "token"),
        )
        .select(
            "source", "state_code", "state_alpha", "division", "year",
            (F.col("pos") + 1).alias("month"),
            F.col("token").cast("double").alias("value"),
        )
    )
