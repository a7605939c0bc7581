"""Two-level imputation: fill a period's missing target values from the other indicators.

Level one fills gaps among the predictors (mean, KNN or chained equations);
level two fits a tree model with cohort weights, chosen by cross-validated
depth, and predicts the cohort's gaps with a 90% interval. The jobs in this
module expose every step on its own with the default request, and
:func:`two_level_imputation` runs the whole pipeline and publishes the
merged values, the nested report and a run record.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators import design as d
from lacuna.operators import ensembles, modelling, requests, selection
from lacuna.operators import panel as panel_ops
from lacuna.operators.iterative import fill_chained
from lacuna.operators.panel import cohort_members
from lacuna.operators.profile import eligible_indicators
from lacuna.plans import defaults
from lacuna.session import cut_lineage, work_dir
from lacuna.sources import catalogs
from lacuna.sources.indicator_file import load_panel, load_period
from lacuna.sources.tables import read_table

log = logging.getLogger("lacuna.imputation")

SCHEME_NAMES = {"manual": ("MANUAL", "Chosen by hand"), "rfe": ("AFS", "Automatic via feature selection"), "pca": ("PCA", "Automatic by components")}


@dataclass
class Design:
    panel: DataFrame
    cohort: DataFrame
    period: int
    target: str
    split: DataFrame
    pruned: DataFrame
    features: list
    matrix: DataFrame


def build_design(spark: SparkSession, data_dir: str, period: int = defaults.PERIOD, target: str = defaults.TARGET) -> Design:
    """Split, features and matrix of one request, from a checkpointed slice of the panel.

    The ingested panel holds a row for every period of every key, so the
    period's slice still lists every entity and indicator of the panel; all
    later steps read the slice (one period of data) instead of re-running
    the ingest.
    """
    panel = load_period(spark, data_dir, period)
    cohort = read_table(spark, data_dir, "cohort")
    split = cut_lineage(d.train_predict_split(panel, cohort, period, target))
    pruned = cut_lineage(d.prune_predictors(panel, split, period, target))
    features = d.feature_list(pruned)
    matrix = cut_lineage(d.feature_matrix(panel, split, period, features))
    return Design(panel, cohort, period, target, split, pruned, features, matrix)


def fill(design: Design, imputer: str = "knn") -> DataFrame:
    """The matrix with level-one fills: x complete, ``filled`` marks former gaps."""
    if imputer == "mean":
        return d.impute_mean(design.matrix, design.features)
    if imputer == "knn":
        return cut_lineage(d.impute_knn(design.matrix, design.features))
    if imputer == "iterative":
        return fill_chained(design.matrix.withColumn("donor", F.col("role") == d.TRAIN)).drop("donor")
    raise ValueError(f"unknown imputer {imputer!r}")


def _long_fill(design: Design, filled: DataFrame) -> DataFrame:
    return d.to_long(filled, design.features, "x", {"filled": "filled"})


# Step jobs -------------------------------------------------------------------


def train_predict_split(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir)
    return d.train_predict_split(panel, read_table(spark, data_dir, "cohort"), defaults.PERIOD, defaults.TARGET)


def prune_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_design(spark, data_dir).pruned


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = build_design(spark, data_dir)
    return d.minmax_scale(ds.matrix, ds.features)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = build_design(spark, data_dir)
    return _long_fill(ds, fill(ds, "mean"))


def impute_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = build_design(spark, data_dir)
    return _long_fill(ds, fill(ds, "knn"))


def impute_iterative(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = build_design(spark, data_dir)
    return _long_fill(ds, fill(ds, "iterative"))


def select_manual(spark: SparkSession, data_dir: str, predictors: list[str] | None = None) -> DataFrame:
    """Check a user's predictor list (default: every usable feature, by code) and number it."""
    ds = build_design(spark, data_dir)
    chosen = predictors if predictors is not None else sorted(ds.features)
    return d.select_manual(ds.pruned, chosen)


def _chosen(design: Design, imputer: str, scheme: str, n: int) -> DataFrame:
    """(position, indicator) of the features that a scheme chooses."""
    rows = fill(design, imputer).withColumn("donor", F.col("role") == d.TRAIN).withColumn("_all", F.lit(0))
    codes = _codes(design)
    choose = {"rfe": selection.eliminate, "pca": selection.by_loadings}[scheme]
    return selection.keep_positions(codes, choose(rows, codes, ["_all"], n), ["_all"], "codes").select(F.posexplode("codes").alias("p", "indicator")).select(
        (F.col("p") + 1).alias("position"), "indicator"
    )


def _codes(design: Design) -> DataFrame:
    """The request's feature codes as one row."""
    return design.matrix.sparkSession.range(1).select(F.lit(0).alias("_all"), F.array(*(F.lit(c) for c in design.features)).cast("array<string>").alias("codes"))


def select_rfe(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return _chosen(build_design(spark, data_dir), "knn", "rfe", n).select("indicator")


def select_pca(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return _chosen(build_design(spark, data_dir), "mean", "pca", n)


def cohort_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = load_panel(spark, data_dir)
    cohort = read_table(spark, data_dir, "cohort")
    return d.cohort_weights(d.train_predict_split(panel, cohort, defaults.PERIOD, defaults.TARGET), cohort)


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = build_design(spark, data_dir)
    return d.feature_correlation(fill(ds, "mean"), ds.features)


def normalized_rmse(spark: SparkSession, data_dir: str, rmse: float = 1.0) -> DataFrame:
    return d.normalized_rmse(train_predict_split(spark, data_dir), rmse)


def category_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals of stand-in importances (1 / feature count per feature)."""
    ds = build_design(spark, data_dir)
    catalog = catalogs.prune_indicator_catalog(catalogs.read_indicator_catalog(spark, data_dir), ds.panel)
    share = 1.0 / len(ds.features) if ds.features else 0.0
    imp = spark.createDataFrame([(f, share) for f in ds.features], "feature string, importance double")
    return d.category_importance(imp, catalog)


def merge_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed cohort values merged with stand-in predictions (training mean within [min, max])."""
    panel = load_panel(spark, data_dir)
    cohort = read_table(spark, data_dir, "cohort")
    split = d.train_predict_split(panel, cohort, defaults.PERIOD, defaults.TARGET)
    stand_in = (
        split.where(F.col("role") == d.TRAIN)
        .agg(F.avg("label").alias("mean"), F.min("label").alias("lo"), F.max("label").alias("hi"))
        .first()
    )
    preds = split.where(F.col("role") == d.PREDICT).select(
        "entity",
        F.lit(stand_in["mean"]).cast("double").alias("prediction"),
        F.lit(stand_in["lo"]).cast("double").alias("lower"),
        F.lit(stand_in["hi"]).cast("double").alias("upper"),
    )
    return d.merge_predictions(panel, cohort, defaults.PERIOD, defaults.TARGET, preds)


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """(entity, x, label, weight) of the default request: weighted training rows, and rows to predict without a label."""
    ds = build_design(spark, data_dir)
    weights = d.cohort_weights(ds.split, ds.cohort).select("entity", "weight")
    return cut_lineage(fill(ds, "knn").join(weights, "entity", "left").select("entity", "x", "label", "weight"))


def _forest(spark: SparkSession, data_dir: str, family: str, trees: int, depth: int | None) -> DataFrame:
    """(entity, tree, prediction) for the rows to predict."""
    grown = ensembles.grow(model_rows(spark, data_dir), (), family, trees, (depth,))
    return grown.select("entity", "tree", F.col("values")[0].alias("prediction"))


def fit_random_forest(spark: SparkSession, data_dir: str, trees: int = 10, depth: int | None = None) -> DataFrame:
    return _forest(spark, data_dir, "rfr", trees, depth).groupBy("entity").agg(F.avg("prediction").alias("prediction"))


def fit_extra_trees(spark: SparkSession, data_dir: str, trees: int = 10, depth: int | None = None) -> DataFrame:
    return _forest(spark, data_dir, "etr", trees, depth).groupBy("entity").agg(F.avg("prediction").alias("prediction"))


def fit_boosting(spark: SparkSession, data_dir: str, trees: int = 10, depth: int | None = 3) -> DataFrame:
    return ensembles.boost(model_rows(spark, data_dir), (), [(depth, None)], trees).select("entity", "prediction")


def fit_quantile_boosting(spark: SparkSession, data_dir: str, alpha: float = 0.5, trees: int = 10, depth: int | None = 3) -> DataFrame:
    return ensembles.boost(model_rows(spark, data_dir), (), [(depth, alpha)], trees).select("entity", "prediction")


def depth_grid_search(spark: SparkSession, data_dir: str, model: str = "rfr", trees: int = 10, interval: str | None = None) -> DataFrame:
    """Errors of all candidates; with ``interval`` 'quantile' boosting is scored as fitted to the median."""
    return modelling.fit_requests(model_rows(spark, data_dir), (), model, trees, interval).candidates


def out_of_fold_residuals(spark: SparkSession, data_dir: str, model: str = "rfr", trees: int = 10) -> DataFrame:
    rows = model_rows(spark, data_dir).withColumn("_all", F.lit(0))
    best = modelling.fit_requests(rows, ["_all"], model, trees, None).choices
    return modelling.out_of_fold_residuals(rows, best, ["_all"], trees).drop("_all")


def interval_bootstrap(spark: SparkSession, data_dir: str, model: str = "rfr", trees: int = 10) -> DataFrame:
    return modelling.fit_requests(model_rows(spark, data_dir), (), model, trees, "bootstrap").predictions


def interval_forest(spark: SparkSession, data_dir: str, trees: int = 10, depth: int | None = None) -> DataFrame:
    return modelling.interval_forest(_forest(spark, data_dir, "rfr", trees, depth))


def interval_boosting(spark: SparkSession, data_dir: str, trees: int = 10) -> DataFrame:
    return modelling.fit_requests(model_rows(spark, data_dir), (), "gbr", trees, "quantile").predictions


def feature_importance(spark: SparkSession, data_dir: str, model: str = "rfr", trees: int = 10) -> DataFrame:
    result = run_two_level(spark, data_dir, model=model, trees=trees)
    return result.importances.select("target", "feature", "importance")


# The whole pipeline ----------------------------------------------------------


@dataclass
class Result:
    """One request's outcome: merged values and the pieces of its report."""

    panel: DataFrame
    cohort: DataFrame
    period: int
    target: str
    merged: DataFrame
    candidates: DataFrame
    importances: DataFrame
    chosen: list
    seconds: int


def check_target(panel: DataFrame, period: int, target: str) -> None:
    ok = (
        eligible_indicators(panel)
        .where((F.col("period") == period) & (F.col("indicator") == target) & (F.col("role") == "target"))
        .take(1)
    )
    if not ok:
        raise ValueError(f"target {target!r} is not an eligible target in {period}")


def run_two_level(
    spark: SparkSession,
    data_dir: str,
    period: int = defaults.PERIOD,
    target: str = defaults.TARGET,
    imputer: str = "knn",
    scheme: str = "manual",
    predictors: list[str] | None = None,
    n: int = 10,
    model: str = "rfr",
    interval: str = "quantile",
    trees: int = 10,
) -> Result:
    """Answer one request with the jobs that answer all of them (:mod:`lacuna.operators.requests`)."""
    started = time.time()
    panel = load_period(spark, data_dir, period)
    cohort = read_table(spark, data_dir, "cohort")
    check_target(panel, period, target)
    if scheme == "manual" and predictors is not None:
        d.select_manual(d.prune_predictors(panel, d.train_predict_split(panel, cohort, period, target), period, target), predictors)
    wanted = spark.range(1).select(F.lit(period).cast("int").alias("period"), F.lit(target).alias("target"))
    labels, asked = requests.observed_and_asked(panel, cohort, wanted)
    fits, codes = requests.impute_requests(panel, cohort, labels, asked, requests.REQUEST, imputer, scheme, predictors, n, model, interval, trees)
    merged = cut_lineage(requests.merge_observed(labels, fits.predictions, cohort))
    named = codes.select("period", "target", F.posexplode("codes").alias("position", "feature"))
    importances = fits.importances.withColumnRenamed("feature", "position").join(named, ["period", "target", "position"]).drop("position")
    chosen = codes.first()["codes"]
    return Result(panel, cohort, period, target, merged, fits.candidates, cut_lineage(importances), chosen, int(time.time() - started))


def imputation_record(spark: SparkSession, data_dir: str, result: Result) -> DataFrame:
    """The nested report row for one (period, target)."""
    chosen = result.chosen
    catalog = catalogs.prune_indicator_catalog(catalogs.read_indicator_catalog(spark, data_dir), result.panel)
    cats = d.category_importance(result.importances, catalog).collect()
    split = cut_lineage(d.train_predict_split(result.panel, result.cohort, result.period, result.target))
    matrix = d.impute_mean(d.feature_matrix(result.panel, split, result.period, chosen), chosen)
    corr = {(r["feature_a"], r["feature_b"]): r["corr"] for r in d.feature_correlation(matrix, chosen).collect()}
    best = result.candidates.where("best").first()
    rmse = best["rmse"] if best else None
    norm = d.normalized_rmse(split, rmse).first()["rmse_norm"] if rmse is not None else None

    def as_map(pairs):
        if not pairs:
            return F.create_map().cast("map<string,double>")
        return F.map_from_arrays(
            F.array(*[F.lit(k) for k, _ in pairs]), F.array(*[F.lit(v).cast("double") for _, v in pairs])
        )

    def entries(col):
        return F.map_from_entries(F.collect_list(F.when(F.col(col).isNotNull(), F.struct(F.col("entity"), F.col(col)))))

    record = result.merged.agg(
        entries("value").alias("data"),
        entries("lower").alias("lower_intervals"),
        entries("upper").alias("upper_intervals"),
    )
    pairs = F.array(
        *[F.array(*[F.lit(corr.get((a, b))).cast("double") for b in chosen]) for a in chosen]
    ) if chosen else F.array().cast("array<array<double>>")
    names = F.array(*[F.lit(c) for c in chosen]) if chosen else F.array().cast("array<string>")
    return record.select(
        F.lit(result.period).cast("int").alias("period"),
        F.lit(result.target).alias("target"),
        F.coalesce("data", F.create_map().cast("map<string,double>")).alias("data"),
        F.coalesce("lower_intervals", F.create_map().cast("map<string,double>")).alias("lower_intervals"),
        F.coalesce("upper_intervals", F.create_map().cast("map<string,double>")).alias("upper_intervals"),
        as_map([(r["feature"], r["importance"]) for r in result.importances.collect()]).alias("feature_importances"),
        as_map([(r["category"], r["importance"]) for r in cats]).alias("category_importances"),
        F.struct(names.alias("index"), names.alias("columns"), pairs.alias("data")).alias("correlation"),
        F.lit(rmse).cast("double").alias("rmse"),
        F.lit(norm).cast("double").alias("rmse_deviation"),
    )


def run_record_line(result: Result, scheme: str, n: int, imputer: str, model: str, interval: str, trees: int) -> str:
    """The service's run record for the log, readable by the run-log parser."""
    name, label = SCHEME_NAMES[scheme]
    manual = repr(list(result.chosen)) if scheme == "manual" else "None"
    number = str(n) if scheme != "manual" else "None"
    return (
        f"Time Consumed(s)={result.seconds} manual_predictors={manual} number_predictor={number} "
        f"target_year='{result.period}' target='{result.target}' interpolator=<Interpolator.{imputer}: '{imputer}'> "
        f"scheme=<Schema.{name}: '{label}'> estimators={trees} model=<Model.{model}: '{model}'> "
        f"interval=<Interval.{interval}: '{interval}'>"
    )


def two_level_imputation(
    spark: SparkSession,
    data_dir: str,
    period: int = defaults.PERIOD,
    target: str = defaults.TARGET,
    imputer: str = "knn",
    scheme: str = "manual",
    predictors: list[str] | None = None,
    n: int = 10,
    model: str = "rfr",
    interval: str = "quantile",
    trees: int = 10,
    out_dir: str | None = None,
) -> DataFrame:
    """Impute one period's target for the cohort; write the values, the report and log a run record."""
    out = out_dir or work_dir(spark, "two-level")
    result = run_two_level(spark, data_dir, period, target, imputer, scheme, predictors, n, model, interval, trees)
    merged = result.merged.select("period", F.col("target").alias("indicator"), "entity", "value", "lower", "upper", "imputed")
    merged.write.mode("errorifexists").parquet(f"{out}/values")
    imputation_record(spark, data_dir, result).write.mode("errorifexists").json(f"{out}/report")
    log.info(run_record_line(result, scheme, n, imputer, model, interval, trees))
    return spark.read.parquet(f"{out}/values")


def imputation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nested report of the default request, written as JSON and returned."""
    out = out_dir or work_dir(spark, "report")
    record = imputation_record(spark, data_dir, run_two_level(spark, data_dir))
    record.write.mode("errorifexists").json(f"{out}/report")
    return spark.read.schema(record.schema).json(f"{out}/report")


def imputation_backtest(
    spark: SparkSession,
    data_dir: str,
    period: int = defaults.PERIOD,
    target: str = defaults.TARGET,
    imputer: str = "knn",
    scheme: str = "pca",
    predictors: list[str] | None = None,
    n: int = 10,
    model: str = "rfr",
    interval: str = "quantile",
    trees: int = 10,
    runs: int = 5,
) -> DataFrame:
    """Hide each known cohort value once, impute it from the rest and compare, also with interpolation over time.

    A hash deals the cohort's values over ``runs`` runs. A run is a request of its own that
    treats its values as missing, so all runs are answered in the same jobs.
    """
    whole = load_panel(spark, data_dir)
    panel = cut_lineage(whole.where(F.col("period") == period))
    cohort = read_table(spark, data_dir, "cohort")
    check_target(panel, period, target)
    if scheme == "manual" and predictors is not None:
        d.select_manual(d.prune_predictors(panel, d.train_predict_split(panel, cohort, period, target), period, target), predictors)
    wanted = spark.range(1).select(F.lit(period).cast("int").alias("period"), F.lit(target).alias("target"))
    labels, _ = requests.observed_and_asked(panel, cohort, wanted)
    own = cohort_members(cohort).select("entity", F.pmod(F.xxhash64("entity"), F.lit(runs)).cast("int").alias("_run"))
    known = cut_lineage(labels.join(own, "entity", "left"))
    each = known.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    hidden = F.coalesce(F.col("_run") == F.col("run"), F.lit(False))
    keys = [*requests.REQUEST, "run"]
    fits, _ = requests.impute_requests(panel, cohort, each.where(~hidden), each.where(hidden), keys, imputer, scheme, predictors, n, model, interval, trees)
    series = panel_ops.filter_cohort(whole.where((F.col("indicator") == target) & F.col("value").isNotNull()), cohort)
    covered = (F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))
    return (
        known.where("_run IS NOT NULL").select(*requests.REQUEST, "entity", F.col("label").alias("actual"))
        .join(fits.predictions.drop("run"), [*requests.REQUEST, "entity"], "left")
        .join(around(series, period), "entity", "left")
        .select("period", F.col("target").alias("indicator"), "entity", "actual", F.col("prediction").alias("predicted"), "lower", "upper", covered.alias("covered"), "interpolated")
    )


def around(series: DataFrame, period: int) -> DataFrame:
    """(entity, interpolated): the straight line at ``period`` between an entity's nearest other values; at an edge the nearest."""
    cell, p = F.struct("period", "value"), F.col("period")
    ends = series.where(p != period).groupBy("entity").agg(F.max(F.when(p < period, cell)).alias("a"), F.min(F.when(p > period, cell)).alias("b"))
    share = (period - F.col("a.period")) / (F.col("b.period") - F.col("a.period"))
    line = F.col("a.value") + (F.col("b.value") - F.col("a.value")) * share
    return ends.select("entity", F.coalesce(line, "a.value", "b.value").alias("interpolated"))
