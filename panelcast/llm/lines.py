"""Removal of boilerplate lines that many sites share, in DataFrame functions only.

Per line hash HyperLogLog sketches of its sites and of the texts that hold it
are merged by aggregation.  Lines with an estimate near the threshold get exact
distinct counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.names import unused
from panelcast.session import Stage

SKETCH_BITS = 12
# Relative error of such a sketch, times four.
NEAR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def drop_boilerplate_lines(
    docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """``docs`` without the lines that stand on at least ``min_sites`` sites.

    Lines are split at newlines and compared without surrounding blanks; blank
    lines stay.  A line must also stand in as many different texts, so that
    copied documents are not mistaken for boilerplate.  The document with the
    smallest id keeps the line, so no text is lost from the corpus.  Documents are never
    dropped; one that held only boilerplate is left with an empty text.

    Columns and rows are those of ``docs``.  A null text stays null, a null
    site counts for none, and a row without an id keeps its text.  Repeated
    rows are treated alike.
    """
    stage = Stage(docs.sparkSession, "lines")
    held = docs.select(
        F.col(id_col).alias("id"), F.col(site_col).alias("site"), F.xxhash64(text_col).alias("body"), F.explode(_hashes(F.col(text_col))).alias("line")
    ).where("line is not null")
    placed = stage.write(held.groupBy("line", "body", "site").agg(F.min("id").alias("first")), "placed")
    sited = F.when(F.col("site").isNotNull(), F.col("body"))
    estimate = [F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)) for c in (F.col("site"), sited)]
    spread = stage.write(
        placed.groupBy("line")
        .agg(F.least(*estimate).alias("least"), F.min("first").alias("first"), F.count("site").alias("n"))
        .where((F.col("n") >= min_sites) & (F.col("least") >= min_sites * (1 - NEAR) - 1)),
        "spread",
    )
    unsure = F.col("least") <= min_sites * (1 + NEAR) + 1
    exact = (
        placed.join(spread.where(unsure), "line", "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"), F.count_distinct(sited).alias("texts"))
        .where((F.col("sites") >= min_sites) & (F.col("texts") >= min_sites))
    )
    boilerplate = spread.where(~unsure).select("line", "first").union(
        spread.join(exact, "line", "left_semi").select("line", "first")
    )
    unwanted = (
        held.select("id", "line").join(boilerplate, "line").where("id != first").groupBy("id").agg(F.collect_set("line").alias("lines"))
    )
    doc, out = (unused(docs, name) for name in ("doc", "unwanted"))
    kept = F.filter(F.split(text_col, "\n"), lambda x: ~F.coalesce(F.array_contains(out, _hash(x)), F.lit(False)))
    text = F.when(F.col(out).isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    marked = docs.join(unwanted.select(F.col("id").alias(doc), F.col("lines").alias(out)), F.col(id_col) == F.col(doc), "left")
    return marked.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])


def _hash(line: Column) -> Column:
    bare = F.btrim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def _hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), _hash)
