"""The imputation design for one period and target: rows, labels, features and level-one fills.

Training rows are the entities with the target observed in the period, cohort
or not; predict rows are cohort entities of the panel without it. Features
are the other indicators with under 30% missing among training rows, in
missingness order. The feature list is model-sized (at most the number of
indicator codes) and travels as a driver-side list; the matrix itself is one
row per entity with the feature values in an array in list order, so codes
never become column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.expressions import percent
from lacuna.operators.neighbours import fill_from_neighbours
from lacuna.operators.panel import cohort_members, panel_entities

TRAIN = "train"
PREDICT = "predict"


def train_predict_split(panel: DataFrame, cohort: DataFrame, period: int, target: str) -> DataFrame:
    """(entity, role, label): 'train' with the observed target, 'predict' for cohort gaps."""
    labels = panel.where(
        (F.col("period") == period) & (F.col("indicator") == target) & F.col("value").isNotNull()
    ).select("entity", F.col("value").alias("label"))
    train = labels.select("entity", F.lit(TRAIN).alias("role"), "label")
    predict = (
        panel_entities(panel)
        .join(cohort_members(cohort), "entity", "left_semi")
        .join(labels, "entity", "left_anti")
        .select("entity", F.lit(PREDICT).alias("role"), F.lit(None).cast("double").alias("label"))
    )
    return train.unionByName(predict)


def prune_predictors(
    panel: DataFrame, split: DataFrame, period: int, target: str, threshold: float = 30.0
) -> DataFrame:
    """Features under ``threshold`` percent missing among training rows, numbered by percent then code."""
    train = split.where(F.col("role") == TRAIN).select("entity")
    n_train = train.select(F.count(F.lit(1))).scalar()
    observed = (
        panel.where((F.col("period") == period) & (F.col("indicator") != target) & F.col("value").isNotNull())
        .join(train, "entity", "left_semi")
        .groupBy("indicator")
        .agg(F.count(F.lit(1)).alias("_obs"))
    )
    pct = percent(n_train - F.col("_obs"), n_train)
    kept = observed.select("indicator", pct.alias("percent")).where(F.col("percent") < threshold)
    # one row per indicator code: the unpartitioned window orders a catalog-sized list
    w = Window.orderBy(F.col("percent").asc(), F.col("indicator").asc())
    return kept.select(
        F.lit(period).cast("int").alias("period"),
        F.lit(target).alias("target"),
        F.row_number().over(w).cast("int").alias("position"),
        "indicator",
        "percent",
    )


def feature_list(pruned: DataFrame) -> list[str]:
    """The pruned features in position order (model-sized)."""
    return [r["indicator"] for r in pruned.orderBy("position").select("indicator").collect()]


def _codes(features: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in features]) if features else F.array().cast("array<string>")


def feature_matrix(panel: DataFrame, split: DataFrame, period: int, features: Sequence[str]) -> DataFrame:
    """(entity, role, label, x): x holds the entity's values in feature order, NULL for gaps."""
    cells = (
        panel.where((F.col("period") == period) & F.col("value").isNotNull() & F.col("indicator").isin(list(features)))
        .groupBy("entity")
        .agg(F.map_from_entries(F.collect_list(F.struct("indicator", "value"))).alias("_cells"))
    )
    order = _codes(features)
    return split.join(cells, "entity", "left").select(
        "entity",
        "role",
        "label",
        F.transform(order, lambda c: F.try_element_at(F.col("_cells"), c)).cast("array<double>").alias("x"),
    )


def to_long(matrix: DataFrame, features: Sequence[str], value: str = "x", extra: dict[str, str] | None = None) -> DataFrame:
    """Explode a matrix's arrays to one row per (entity, indicator)."""
    order = _codes(features)
    cols = {"value": value, **(extra or {})}
    z = F.arrays_zip(order.alias("indicator"), *[F.col(c).alias(name) for name, c in cols.items()])
    return matrix.select("entity", F.inline(z))


def train_stats(matrix: DataFrame, p: int) -> dict[str, list]:
    """Per feature mean, min and max of observed training values (model-sized)."""
    train = matrix.where(F.col("role") == TRAIN)
    aggs = []
    for i in range(p):
        aggs += [F.avg(F.col("x")[i]).alias(f"mean{i}"), F.min(F.col("x")[i]).alias(f"lo{i}"), F.max(F.col("x")[i]).alias(f"hi{i}")]
    if not aggs:
        return {"mean": [], "lo": [], "hi": []}
    r = train.agg(*aggs).first()
    return {
        "mean": [r[f"mean{i}"] for i in range(p)],
        "lo": [r[f"lo{i}"] for i in range(p)],
        "hi": [r[f"hi{i}"] for i in range(p)],
    }


def _lit_array(values: Sequence[float | None]) -> Column:
    return F.array(*[F.lit(v).cast("double") for v in values]) if values else F.array().cast("array<double>")


def minmax_scaled(matrix: DataFrame, stats: dict[str, list]) -> Column:
    """(x - lo) / range per feature, range = hi - lo taken as 1 when 0; NULL stays NULL, no clipping."""
    lo = [v if v is not None else 0.0 for v in stats["lo"]]
    rng = [
        1.0 if (h is None or l is None or h - l == 0) else h - l for l, h in zip(stats["lo"], stats["hi"])
    ]
    return F.zip_with(
        F.zip_with("x", _lit_array(lo), lambda v, l: v - l), _lit_array(rng), lambda d, r: d / r
    )


def minmax_scale(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Long (entity, indicator, value, scaled) with training-range scaling."""
    stats = train_stats(matrix, len(features))
    scaled = matrix.withColumn("scaled", minmax_scaled(matrix, stats))
    return to_long(scaled, features, "x", {"scaled": "scaled"})


def impute_mean(matrix: DataFrame, features: Sequence[str], stats: dict[str, list] | None = None) -> DataFrame:
    """Matrix with gaps filled by the training mean: adds ``filled`` (array<boolean>) and replaces x."""
    stats = stats or train_stats(matrix, len(features))
    means = _lit_array(stats["mean"])
    return matrix.withColumn("filled", F.transform("x", lambda v: v.isNull())).withColumn(
        "x", F.zip_with("x", means, lambda v, m: F.coalesce(v, m))
    )


def impute_knn(matrix: DataFrame, features: Sequence[str], k: int = 5, block_rows: int | None = None) -> DataFrame:
    """Fill each gap with the mean raw value of the k nearest training rows that have the feature; adds ``filled``."""
    if not features:
        return impute_mean(matrix, features)
    return fill_from_neighbours(matrix.withColumn("donor", F.col("role") == TRAIN), (), k, block_rows).drop("donor")


def cohort_weights(split: DataFrame, cohort: DataFrame) -> DataFrame:
    """(entity, in_cohort, weight): 1 / (training entities in its class)."""
    members = cohort_members(cohort).withColumn("in_cohort", F.lit(True))
    train = split.where(F.col("role") == TRAIN).select("entity").join(members, "entity", "left")
    train = train.withColumn("in_cohort", F.coalesce("in_cohort", F.lit(False)))
    sizes = train.groupBy("in_cohort").agg(F.count(F.lit(1)).alias("_n"))
    # two rows (cohort / other): small by construction
    return train.join(F.broadcast(sizes), "in_cohort").select(
        "entity", "in_cohort", (F.lit(1.0) / F.col("_n")).alias("weight")
    )


def feature_correlation(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered feature pair over training rows; NULL without variance.

    Features are first brought to the range 0 to 1, which leaves correlations as
    they are and keeps large features from drowning small ones. The F x F result
    is model-sized.
    """
    spark, p = matrix.sparkSession, len(features)
    schema = "feature_a string, feature_b string, corr double"
    if p == 0:
        return spark.createDataFrame([], schema)
    train, x = matrix.where(F.col("role") == TRAIN), F.col("x")
    ends = train.agg(F.count(F.lit(1)).alias("n"), *(f(x[i]).alias(f"{k}{i}") for i in range(p) for k, f in (("lo", F.min), ("hi", F.max)))).first()
    varies = [ends[f"lo{i}"] is not None and ends[f"hi{i}"] > ends[f"lo{i}"] for i in range(p)]
    used = [i for i in range(p) if varies[i]]
    if used:
        scaled = F.array(*((x[i] - F.lit(ends[f"lo{i}"])) / F.lit(ends[f"hi{i}"] - ends[f"lo{i}"]) for i in used))
        r = Correlation.corr(train.select(array_to_vector(scaled).alias("v")), "v").first()[0].toArray()
        at = {feature: k for k, feature in enumerate(used)}
    rows = [
        (features[i], features[j], max(-1.0, min(1.0, float(r[at[i], at[j]]))) if varies[i] and varies[j] else None)
        for i in range(p) for j in range(p)
    ]
    return spark.createDataFrame(rows, schema)


def normalized_rmse(split: DataFrame, rmse: float) -> DataFrame:
    """rmse / mean(label); the range instead when that is outside [0, 1] or the mean is 0."""
    y = split.where(F.col("role") == TRAIN)
    r = F.lit(float(rmse))
    mean = F.avg("label")
    by_mean = F.try_divide(r, F.when(mean != 0, mean))
    by_range = F.try_divide(r, F.when(F.max("label") - F.min("label") != 0, F.max("label") - F.min("label")))
    norm = F.when(by_mean.isNull() | (by_mean > 1) | (by_mean < 0), by_range).otherwise(by_mean)
    return y.agg(r.alias("rmse"), norm.alias("rmse_norm"))


def category_importance(importances: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum of feature importance per category over distinct (category, indicator) catalog pairs."""
    pairs = catalog.select("category", "indicator").distinct()
    return (
        importances.select(F.col("feature").alias("indicator"), "importance")
        .join(pairs, "indicator")
        .groupBy("category")
        .agg(F.sum("importance").alias("importance"))
    )


def merge_predictions(panel: DataFrame, cohort: DataFrame, period: int, target: str, predictions: DataFrame) -> DataFrame:
    """Cohort panel entities: observed target kept (no bounds), otherwise the prediction and its bounds."""
    members = panel_entities(panel).join(cohort_members(cohort), "entity", "left_semi")
    observed = panel.where(
        (F.col("period") == period) & (F.col("indicator") == target) & F.col("value").isNotNull()
    ).select("entity", F.col("value").alias("_obs"))
    merged = members.join(observed, "entity", "left").join(
        predictions.select("entity", "prediction", "lower", "upper"), "entity", "left"
    )
    seen = F.col("_obs").isNotNull()
    return merged.select(
        "entity",
        F.when(seen, F.col("_obs")).otherwise(F.col("prediction")).alias("value"),
        F.when(seen, F.lit(None).cast("double")).otherwise(F.col("lower")).alias("lower"),
        F.when(seen, F.lit(None).cast("double")).otherwise(F.col("upper")).alias("upper"),
        (~seen).alias("imputed"),
    )


def select_manual(pruned: DataFrame, predictors: Sequence[str]) -> DataFrame:
    """The named predictors in the given order; an error names any that was pruned or is absent."""
    allowed = set(feature_list(pruned))
    bad = [c for c in predictors if c not in allowed]
    if bad:
        raise ValueError(f"predictor {bad[0]!r} is not usable for this period and target (pruned or absent)")
    spark = pruned.sparkSession
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(predictors)], "position int, indicator string")
