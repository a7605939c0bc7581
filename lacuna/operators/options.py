"""What a user may request: datasets, targets, dimensions and predictors per period.

All options derive from the eligibility table and the pruned catalogs. The
catalogs are bounded by the number of indicator codes, so these joins are
small; Spark's adaptive execution turns them into broadcast joins when the
runtime size is under its threshold and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.sources.catalogs import first_names


def _targets(eligible: DataFrame) -> DataFrame:
    return eligible.where(F.col("role") == "target").select("period", "indicator")


def _predictors(eligible: DataFrame) -> DataFrame:
    return eligible.where(F.col("role") == "predictor").select("period", "indicator")


def dataset_options(eligible: DataFrame, catalog: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per period, the pruned datasets with at least one eligible target, with their names."""
    pairs = (
        _targets(eligible)
        .join(catalog.select("indicator", "dataset"), "indicator")
        .select("period", "dataset")
        .distinct()
    )
    return pairs.join(datasets.select("dataset", "dataset_name"), "dataset").select(
        "period", "dataset", "dataset_name"
    )


def target_options(eligible: DataFrame, catalog: DataFrame, dataset: str | None = None) -> DataFrame:
    """Per period, eligible targets with a catalog line (in ``dataset`` if given), named by their first name."""
    listed = catalog if dataset is None else catalog.where(F.col("dataset") == dataset)
    targets = _targets(eligible).join(listed.select("indicator").distinct(), "indicator", "left_semi")
    return targets.join(first_names(catalog).select("indicator", "name"), "indicator").select(
        "period", "indicator", "name"
    )


def dimension_options(eligible: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per period and name, the eligible target codes carrying that name, with their dimension."""
    return (
        _targets(eligible)
        .join(catalog.select("indicator", "name", "dimension"), "indicator")
        .select("period", "name", "dimension", "indicator")
        .distinct()
    )


def predictor_options(eligible: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per period and eligible target, the other eligible predictors with a 'name-dimension' label."""
    named = first_names(catalog).select(
        F.col("indicator").alias("predictor"),
        F.concat("name", F.lit("-"), F.coalesce("dimension", F.lit(""))).alias("label"),
    )
    predictors = _predictors(eligible).withColumnRenamed("indicator", "predictor").join(named, "predictor")
    targets = _targets(eligible).withColumnRenamed("indicator", "target")
    # Per period there are only tens of eligible codes on each side; the pair
    # list is the user-facing menu and is bounded by (targets x predictors).
    return (
        targets.join(predictors, "period")
        .where(F.col("target") != F.col("predictor"))
        .select("period", "target", "predictor", "label")
    )
