"""Fill-in-the-middle examples: the middle of a text moved behind its rest.

A text is cut into units, each a word with the blanks before it.  Their number
is counted by a regular expression, two cuts are drawn from it, and one match
of a pattern made for the row captures all three parts: ``unit{a}`` the prefix
and ``unit{b-a}`` the middle.  The counted groups are possessive, so a match
never steps back and needs no stack, however long the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"\x20\x09-\x0D"
UNIT = rf"(?:[{BLANKS}]*+[^{BLANKS}]++|[{BLANKS}]++)"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def fill_in_middle(
    docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n, form, output) for every row of ``docs``; ``n`` is the number of units.

    ``percent`` of the texts are rearranged, ``suffix_first_percent`` of these
    as ``spm`` (suffix, prefix, middle) and the others as ``psm``.  Each part
    follows its mark.  All other texts stay as they are (``plain``), as do
    empty ones and those that hold a mark themselves.

    Cuts and forms depend only on the seed and the id, so repeated rows are
    treated alike.  A null text counts as empty, and a null id as an empty one.
    Texts are taken whole at any length, other columns are ignored, and an
    empty table gives an empty result.
    """
    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), name), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)]
    counted = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), *draws)
    counted = counted.withColumn("n", F.regexp_count("text", F.lit(UNIT)).cast("long"))
    one, other = F.col("h1") % (F.col("n") + 1), F.col("h2") % (F.col("n") + 1)
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | marked | (F.col("h3") % 100 >= percent)
    form = F.when(plain, "plain").when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut = counted.select("doc_id", "text", "n", form.alias("form"), F.least(one, other).alias("a"), F.greatest(one, other).alias("b"))
    pattern = F.format_string(rf"(?s)\A({UNIT}{{%d}}+)({UNIT}{{%d}}+)(.*)\z", "a", F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    return cut.select("doc_id", "n", "form", output.alias("output"))


def parts(output: Column, form: Column) -> tuple[Column, Column, Column]:
    """Prefix, middle and suffix of a rearranged text; all null for a plain one."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    psm = form == "psm"
    mark = F.when(psm, SUFFIX).otherwise(PREFIX)
    first = F.substr(F.split_part(head, mark, F.lit(1)), F.lit(len(PREFIX) + 1))
    second = F.split_part(head, mark, F.lit(2))
    moved = form != "plain"
    return (
        F.when(moved, F.when(psm, first).otherwise(second)),
        F.when(moved, middle),
        F.when(moved, F.when(psm, second).otherwise(first)),
    )


def original_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given, rebuilt from what it made."""
    return F.when(form == "plain", output).otherwise(F.concat(*parts(output, form)))
