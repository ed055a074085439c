"""Model jobs: fit the specifications of ``model_specs`` for the nation and
for every entity, backtest them on the holdout year, and report.

Every job fits all of its models in one grouped aggregation (see
``panelcast.operators.ols``) and scores rows by joining the model table,
so the number of Spark jobs does not grow with the number of entities.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import ols
from panelcast.operators.diagnostics import residual_diagnostics
from panelcast.operators import ratings as R
from panelcast.plans import specs as SP
from panelcast.plans.study import TOTAL_LABEL, Study
from panelcast.session import materialize, output_dir
from panelcast.sources.sinks import csv_sink

BASELINE_SPEC = "entity_baseline_dummy"
AUGMENTED_SPEC = "entity_augmented_dummy"
NATIONAL_SELECTION_SPEC = "national_baseline_dummy"
ALL_TERMS = ["trend", "jun_shortfall", "temp_JA", "prec_JA", "prec_JA_squared", "dummy_2003", "gex_JA_min"]
METRICS = ["n_obs", "r2", "r2_adj", "rmse"]
BACKTEST_METRICS = METRICS + ["actual", "forecast", "error"]
BENCHMARK_YIELD = 49.8
TARGET = "yield_bu_acre"


class Models:
    """The fitted models of the study over one folder of landed tables."""

    def __init__(self, spark: SparkSession, folder: str, shortfall_of: str = TARGET):
        self.study = Study(spark, folder)
        self.specs = self.study.table("model_specs")
        self.k = SP.max_terms(self.specs)
        # The panel has one row per entity and year; it is written once to the
        # shared checkpoint folder so every fit, score and join of the job
        # reads it instead of recomputing the whole feature pipeline.
        self.panel = materialize(self.study.model_panel(shortfall_of), "model-panel")
        self.rows = SP.spec_rows(self.panel, self.specs)

    @cached_property
    def models(self) -> DataFrame:
        """Model table of every specification and group, with inference,
        fitted in one aggregation and checkpointed for the job's branches."""
        design = self.rows.where("is_train").select("scope", "spec", "state", "terms", "x", "y", "year")
        extra = {"first_year": F.min("year"), "last_year": F.max("year")}
        fitted = ols.fit(design, ["scope", "spec", "state"], self.k, extra, inference=True)
        return materialize(fitted, "models")

    def fits(self, scope: str | None = None, spec: str | None = None) -> DataFrame:
        """Model table, one row per (spec, state) with a training row."""
        models = self.models
        if scope:
            models = models.where(F.col("scope") == scope)
        if spec:
            models = models.where(F.col("spec") == spec)
        return models.drop("scope")

    def holdout_rows(self) -> DataFrame:
        return self.rows.where("is_holdout").select(
            "spec", "state", "year", "x", F.col("y").alias("actual")
        )

    def backtest(self, scope: str | None = None, spec: str | None = None) -> DataFrame:
        """Models joined to their holdout row, all of them or those of one scope or spec."""
        models = self.fits(scope, spec)
        scored = models.join(self.holdout_rows(), ["spec", "state"], "inner")
        forecast = ols.linear_predictor(F.col("coef"), F.col("x"))
        return scored.withColumn("forecast", forecast).withColumn("error", F.col("forecast") - F.col("actual"))

    def backtested_models(self) -> DataFrame:
        """National models and the entity models that have a holdout row."""
        national = self.fits(SP.NATIONAL)
        entity = self.fits(SP.ENTITY).join(
            self.holdout_rows().select("spec", "state"), ["spec", "state"], "left_semi"
        )
        return national.unionByName(entity)


def _backtest_columns(df: DataFrame) -> DataFrame:
    return df.select("state", "n_obs", "rank", "r2", "r2_adj", "rmse", "actual", "forecast", "error")


def national_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fit metrics of every national specification on the 'US' rows."""
    return Models(spark, folder).fits(SP.NATIONAL).select(
        "spec", "n_obs", "rank", "r2", "r2_adj", "rmse", "first_year", "last_year"
    )


def entity_backtest_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: baseline-plus-dummy fit, holdout forecast and error."""
    return _backtest_columns(Models(spark, folder).backtest(SP.ENTITY, BASELINE_SPEC))


def entity_backtest_augmented(spark: SparkSession, folder: str) -> DataFrame:
    """Per state: the backtest with the condition feature gex_JA_min added."""
    return _backtest_columns(Models(spark, folder).backtest(SP.ENTITY, AUGMENTED_SPEC))


def _coefficients(backtests: DataFrame) -> DataFrame:
    def coef_of(term: str):
        pos = F.array_position(F.col("terms"), term)
        return F.when(pos > 0, F.try_element_at(F.col("coef"), (pos + 1).cast("int")))

    return backtests.select(
        "spec",
        "state",
        F.element_at("coef", 1).alias(ols.INTERCEPT),
        *[coef_of(t).alias(t) for t in ALL_TERMS],
    )


def _entity_backtests(m: Models) -> DataFrame:
    return m.backtest(SP.ENTITY, BASELINE_SPEC).unionByName(m.backtest(SP.ENTITY, AUGMENTED_SPEC))


def entity_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """One row per backtested state and spec, one column per term."""
    return _coefficients(_entity_backtests(Models(spark, folder)))


def ols_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Per model and term: coefficient, standard error, t, p and 95% interval,
    with the model's F test, log-likelihood, AIC and BIC."""
    m = Models(spark, folder)
    models = m.backtested_models().where(
        (F.col("spec").isin(BASELINE_SPEC, AUGMENTED_SPEC)) | (F.col("state") == TOTAL_LABEL)
    )
    names = F.concat(F.array(F.lit(ols.INTERCEPT)), F.col("terms"))
    n = F.size("coef")

    def arr(c: str):
        return F.coalesce(F.col(c), F.array_repeat(F.lit(None).cast("double"), n))

    zipped = F.arrays_zip(
        names.alias("term"),
        F.col("coef").alias("coef"),
        arr("se").alias("se"),
        arr("t").alias("t"),
        arr("p_value").alias("p_value"),
        arr("ci_low").alias("ci_low"),
        arr("ci_high").alias("ci_high"),
    )
    return models.select(
        "spec", "state", F.inline(zipped), "f_stat", "f_p_value", "llf", "aic", "bic"
    ).select("spec", "state", "term", "coef", "se", "t", "p_value", "ci_low", "ci_high",
             "f_stat", "f_p_value", "llf", "aic", "bic")


def _residuals(m: Models) -> DataFrame:
    models = m.backtested_models().select("spec", "state", "coef")
    train = m.rows.where("is_train").select("spec", "state", "year", "x", F.col("y").alias("actual"))
    fitted = ols.linear_predictor(F.col("coef"), F.col("x"))
    return (
        train.join(models, ["spec", "state"], "inner")
        .withColumn("fitted", fitted)
        .select("spec", "state", "year", "actual", "fitted", (F.col("actual") - F.col("fitted")).alias("residual"))
    )


def training_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Fitted value and residual of every training row of every model."""
    return _residuals(Models(spark, folder))


def ols_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Residual diagnostics of every fitted model: Durbin-Watson, skewness,
    kurtosis, Jarque-Bera and omnibus tests, and the design's condition
    number."""
    m = Models(spark, folder)
    models = m.backtested_models().select("spec", "state", "cond_no")
    diag = residual_diagnostics(_residuals(m), ["spec", "state"], "year")
    return diag.join(models, ["spec", "state"], "inner")


def holdout_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the holdout-year rows by each fitted model."""
    m = Models(spark, folder)
    models = m.backtested_models().select("spec", "state", "coef")
    return (
        m.holdout_rows()
        .join(models, ["spec", "state"], "inner")
        .select("spec", "state", "year", ols.linear_predictor(F.col("coef"), F.col("x")).alias("forecast"))
    )


def scenario_contributions(
    spark: SparkSession,
    folder: str,
    spec: str = NATIONAL_SELECTION_SPEC,
    benchmark: float = BENCHMARK_YIELD,
    at_max: tuple[str, ...] = ("trend",),
    at_zero: tuple[str, ...] = ("jun_shortfall", "dummy_2003"),
) -> DataFrame:
    """A national forecast explained as coefficient x scenario value per term.

    Terms in ``at_max`` take their training maximum, terms in ``at_zero`` 0,
    a squared term the square of its base term's training mean, the
    intercept 1 and other terms their training mean.
    """
    m = Models(spark, folder)
    model = m.fits(SP.NATIONAL, spec).select("spec", "coef", "terms")
    train = m.rows.where(F.col("is_train") & (F.col("spec") == spec))
    long = train.select("spec", F.posexplode(F.arrays_zip("terms", "x")).alias("pos", "tx"))
    stats = long.groupBy("spec", F.col("tx.terms").alias("term")).agg(
        F.avg("tx.x").alias("mean"), F.max("tx.x").alias("max")
    )
    means = stats.select("spec", F.col("term").alias("base"), F.col("mean").alias("base_mean"))
    terms = model.select(
        "spec", F.posexplode(F.concat(F.array(F.lit(ols.INTERCEPT)), F.col("terms"))).alias("pos", "term"), "coef"
    ).withColumn("coef", F.element_at("coef", F.col("pos") + 1))
    terms = terms.withColumn(
        "base",
        F.when(F.col("term").endswith(SP.SQUARED_SUFFIX),
               F.expr(f"substring(term, 1, length(term) - {len(SP.SQUARED_SUFFIX)})")),
    )
    joined = terms.join(stats, ["spec", "term"], "left").join(means, ["spec", "base"], "left")
    value = (
        F.when(F.col("term") == ols.INTERCEPT, F.lit(1.0))
        .when(F.col("term").isin(list(at_max)), F.col("max"))
        .when(F.col("term").isin(list(at_zero)), F.lit(0.0))
        .when(F.col("base").isNotNull(), F.col("base_mean") * F.col("base_mean"))
        .otherwise(F.col("mean"))
    )
    w = Window.partitionBy("spec")
    out = joined.withColumn("value", value).withColumn("contribution", F.col("coef") * F.col("value"))
    out = out.withColumn("forecast", F.sum("contribution").over(w)).withColumn("benchmark", F.lit(float(benchmark)))
    return out.select(
        "term", "coef", "value", "contribution", "forecast", "benchmark",
        (F.col("forecast") - F.col("benchmark")).alias("error"),
    )


def results_report(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All national and per-state model results stacked into one long table
    (source, state, index, value) and written as headed CSV.  NULL values,
    such as the coefficient of a term outside a spec, are kept."""
    out = out or output_dir(spark, "results_report")
    m = Models(spark, folder)
    national = m.fits(SP.NATIONAL).select(
        F.col("spec").alias("source"), "state", *[F.col(c).cast("double").alias(c) for c in METRICS]
    )
    backtests = _entity_backtests(m)
    entity = backtests.select(
        F.col("spec").alias("source"), "state", *[F.col(c).cast("double").alias(c) for c in BACKTEST_METRICS]
    )
    coefs = _coefficients(backtests)
    coef_long = coefs.select(
        F.concat(F.col("spec"), F.lit("_coef")).alias("source"), "state", ols.INTERCEPT, *ALL_TERMS
    ).unpivot(["source", "state"], [ols.INTERCEPT, *ALL_TERMS], "index", "value")
    stacked = (
        national.unpivot(["source", "state"], METRICS, "index", "value")
        .unionByName(entity.unpivot(["source", "state"], BACKTEST_METRICS, "index", "value"))
        .unionByName(coef_long)
    )
    csv_sink(stacked, out)
    schema = T.StructType([
        T.StructField("source", T.StringType()), T.StructField("state", T.StringType()),
        T.StructField("index", T.StringType()), T.StructField("value", T.DoubleType()),
    ])
    return spark.read.schema(schema).option("header", True).csv(out)


def forward_feature_selection(
    spark: SparkSession,
    folder: str,
    spec: str = NATIONAL_SELECTION_SPEC,
    candidates: tuple[str, ...] = tuple(R.ANNUAL_FEATURES),
    window: tuple[int, int] = (1988, 2019),
) -> DataFrame:
    """Greedy forward selection on the national model by adjusted R-squared.

    Each step fits the current terms plus every remaining candidate in one
    aggregation (rows are repeated once per candidate) and keeps the best if
    it improves on the current model.  The loop runs over steps, at most one
    per candidate; only the winner's name returns to the driver per step.
    """
    study = Study(spark, folder)
    specs = study.table("model_specs").where(F.col("spec") == spec)
    base_terms = list(specs.select("terms").first()["terms"])
    panel = study.model_panel().where(
        (F.col("state") == TOTAL_LABEL) & F.col("year").between(*window)
    )
    values = SP.term_map(panel)
    panel = materialize(panel.withColumn("_values", values).select("year", "_values"), "selection-panel")
    k_max = len(base_terms) + len(candidates)

    def fit_sets(cands: list[str | None], chosen: list[str]) -> DataFrame:
        sets = [
            F.struct(F.lit(c).cast("string").alias("cand"),
                     F.array(*[F.lit(t) for t in base_terms + chosen + ([c] if c else [])]).alias("terms"))
            for c in cands
        ]
        rows = panel.select("_values", F.explode(F.array(*sets)).alias("s")).select("_values", "s.cand", "s.terms")
        rows = rows.withColumn("x", SP.term_values(F.col("terms"), F.col("_values"))).withColumn(
            "y", F.try_element_at(F.col("_values"), F.lit("yield_bu_acre"))
        )
        design = rows.where(SP.all_present(F.col("x")) & F.col("y").isNotNull())
        return ols.fit(design.select("cand", "terms", "x", "y"), ["cand"], k_max)

    schema = "step int, added string, terms array<string>, n_obs bigint, r2_adj double"
    start = fit_sets([None], []).first()
    if start is None:
        return spark.createDataFrame([], schema)
    steps = [(0, None, base_terms, start["n_obs"], start["r2_adj"])]
    chosen: list[str] = []
    current = start["r2_adj"]
    while len(chosen) < len(candidates):
        remaining = [c for c in candidates if c not in chosen]
        fits = fit_sets(remaining, chosen).where(F.col("r2_adj").isNotNull())
        best = fits.orderBy(F.col("r2_adj").desc(), F.col("cand")).select("cand", "n_obs", "r2_adj").first()
        if best is None or current is not None and not best["r2_adj"] > current:
            break
        chosen.append(best["cand"])
        current = best["r2_adj"]
        steps.append((len(chosen), best["cand"], base_terms + chosen, best["n_obs"], best["r2_adj"]))
    return spark.createDataFrame(steps, schema)


def rolling_origin(
    rows: DataFrame,
    keys: list[str],
    max_terms: int,
    origins: tuple[int, int] = (2000, 2020),
    first_year: int = 1988,
    min_rows: int = 5,
) -> DataFrame:
    """Per entity (``keys``) and holdout year h: fit on complete rows from
    ``first_year`` to h - 1 and forecast h.

    ``rows`` are spec rows (``terms``, ``x``, ``y``, ``year``).  Each training
    row is repeated once per origin it serves, at most one per origin, so all
    (entity, origin) models are fitted in the same aggregation.
    """
    lo, hi = origins
    complete = rows.where(SP.all_present(F.col("x")))
    train = complete.where(F.col("y").isNotNull() & (F.col("year") >= first_year) & (F.col("year") <= hi - 1))
    train = train.withColumn(
        "holdout_year", F.explode(F.sequence(F.greatest(F.lit(lo), F.col("year") + 1), F.lit(hi)))
    )
    fitted = ols.fit(train.select(*keys, "holdout_year", "terms", "x", "y"), [*keys, "holdout_year"], max_terms)
    fitted = fitted.where(F.col("n_obs") >= min_rows)
    target = complete.where(F.col("year").between(lo, hi)).select(
        *keys, F.col("year").alias("holdout_year"), "x", F.col("y").alias("actual")
    )
    scored = fitted.join(target, [*keys, "holdout_year"], "inner").withColumn(
        "forecast", ols.linear_predictor(F.col("coef"), F.col("x"))
    )
    return scored.select(
        *keys, "holdout_year", "n_obs", "forecast", "actual", (F.col("forecast") - F.col("actual")).alias("error")
    )


def rolling_origin_backtest(spark: SparkSession, folder: str, spec: str = BASELINE_SPEC) -> DataFrame:
    """Per state and holdout year 2000-2020: fit on all earlier years from
    1988 and forecast that year."""
    m = Models(spark, folder)
    rows = m.rows.where((F.col("spec") == spec) & (F.col("scope") == SP.ENTITY))
    return rolling_origin(rows, ["state"], m.k)


def county_rolling_origin_backtest(spark: SparkSession, folder: str, spec: str = BASELINE_SPEC) -> DataFrame:
    """The rolling-origin backtest for every county and commodity at once."""
    study = Study(spark, folder)
    specs = study.table("model_specs").where(F.col("spec") == spec)
    rows = SP.spec_rows(study.county_panel(), specs, entity="state_alpha", scope=F.lit(SP.ENTITY))
    return rolling_origin(rows, ["state_alpha", "county_ansi", "commodity_desc"], SP.max_terms(specs))


def county_backtest(
    spark: SparkSession,
    folder: str,
    spec: str = BASELINE_SPEC,
    window: tuple[int, int] = (1988, 2019),
    holdout: int = 2020,
    min_rows: int = 5,
) -> DataFrame:
    """Baseline-plus-dummy fitted for every county and commodity at once and
    scored on the holdout year, which is forecast even without a yield."""
    study = Study(spark, folder)
    specs = study.table("model_specs").where(F.col("spec") == spec)
    k = SP.max_terms(specs)
    keys = ["state_alpha", "county_ansi", "commodity_desc"]
    panel = study.county_panel()
    rows = SP.spec_rows(panel, specs, entity="state_alpha", scope=F.lit(SP.ENTITY))
    usable = rows.where(SP.all_present(F.col("x")))
    train = usable.where(F.col("y").isNotNull() & F.col("year").between(*window))
    models = ols.fit(train.select(*keys, "terms", "x", "y"), keys, k).where(F.col("n_obs") >= min_rows)
    target = usable.where(F.col("year") == holdout).select(*keys, "x", F.col("y").alias("actual"))
    scored = models.join(target, keys, "inner").withColumn("forecast", ols.linear_predictor(F.col("coef"), F.col("x")))
    return scored.select(
        *keys, "n_obs", "rank", "r2", "r2_adj", "rmse", "actual", "forecast",
        (F.col("forecast") - F.col("actual")).alias("error"),
    )
