"""Model specifications as data.

A specification names a scope (``national`` fits the total rows, ``entity``
fits each entity), a target, its terms and a training window.  ``spec_rows``
pairs every panel row with the specifications of its scope through an
equi-join on the scope, and evaluates the terms by name from a map of the
panel's numeric columns; a term ``<column>_squared`` is that column squared.
No specification is hard-coded, and all of them are fitted in one
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.lookup import bounded_broadcast
from panelcast.operators.rollup import numeric_columns

SQUARED_SUFFIX = "_squared"
NATIONAL = "national"
ENTITY = "entity"


def term_map(df: DataFrame, exclude: list[str] = ()) -> Column:
    """Map from term name to value: every numeric column and its square."""
    entries: list[Column] = []
    for c in numeric_columns(df, exclude):
        v = F.col(c).cast("double")
        entries += [F.lit(c), v, F.lit(c + SQUARED_SUFFIX), v * v]
    return F.create_map(*entries)


def term_values(terms: Column, values: Column) -> Column:
    """The values of the named terms, in order (NULL for an unknown name)."""
    return F.transform(terms, lambda t: F.try_element_at(values, t))


def all_present(x: Column) -> Column:
    return F.forall(x, lambda v: v.isNotNull())


def max_terms(specs: DataFrame) -> int:
    """The largest number of terms of any specification (one scalar back)."""
    return int(specs.agg(F.max(F.size("terms"))).first()[0] or 0)


def spec_rows(
    panel: DataFrame,
    specs: DataFrame,
    entity: str = "state",
    period: str = "year",
    total_label: str = "US",
    scope: Column | None = None,
) -> DataFrame:
    """Panel rows paired with the specifications of their scope.

    Adds spec, terms, x (term values), y (target), holdout_year, and the
    flags ``is_train`` (complete, inside the training window) and
    ``is_holdout`` (the holdout period with every term present).
    """
    if scope is None:
        scope = F.when(F.col(entity) == total_label, F.lit(NATIONAL)).otherwise(F.lit(ENTITY))
    values = term_map(panel)
    spec_cols = specs.select("spec", "scope", "target", "terms", "train_from", "train_to", "holdout_year")
    rows = panel.withColumn("_values", values).withColumn("scope", scope)
    joined = rows.join(bounded_broadcast(spec_cols), "scope", "inner")
    x = term_values(F.col("terms"), F.col("_values"))
    y = F.try_element_at(F.col("_values"), F.col("target"))
    p = F.col(period)
    in_window = (p <= F.col("train_to")) & (F.col("train_from").isNull() | (p >= F.col("train_from")))
    return (
        joined.withColumn("x", x)
        .withColumn("y", y)
        .withColumn("_terms_ok", all_present(F.col("x")))
        .withColumn("is_train", F.col("_terms_ok") & F.col("y").isNotNull() & in_window)
        .withColumn("is_holdout", F.col("_terms_ok") & (p == F.col("holdout_year")))
        .drop("_values", "_terms_ok")
    )
