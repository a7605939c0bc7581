"""Missing-data profiles of the panel and the eligibility rules built on them.

Two rules from the long form: an absent row and a NULL value both count as
missing, so ``missing = n - count(value)``; and the entity set is panel-wide,
so an entity counts in every period's denominator even with no value there.
All profiles are partial aggregations keyed by indicator, period or series;
the entity count is a scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.expressions import percent
from lacuna.functions.positions import with_positions
from lacuna.operators.panel import cohort_members, entity_count
from lacuna.sources.tables import YEARS

TARGET_MAX_MISSING = 80.0
PREDICTOR_MAX_MISSING = 30.0


def indicator_missingness(panel: DataFrame) -> DataFrame:
    """Per period and indicator: entities missing, and missing * 100 / entities."""
    n = entity_count(panel)
    observed = panel.groupBy("period", "indicator").agg(F.count("value").alias("_obs"))
    missing = n - F.col("_obs")
    return observed.select(
        F.col("period").cast("int").alias("period"),
        "indicator",
        missing.cast("long").alias("missing"),
        percent(missing, n).alias("percent"),
    )


def rank_indicator_missingness(missingness: DataFrame) -> DataFrame:
    """Rank indicators within each period by percent, ties by code (the feature order)."""
    w = Window.partitionBy("period").orderBy(F.col("percent").asc(), F.col("indicator").asc())
    return missingness.select(
        "period", "indicator", "percent", F.row_number().over(w).cast("int").alias("rank")
    )


def series_missingness(panel: DataFrame, periods: int = len(YEARS)) -> DataFrame:
    """Per series: periods missing and observed, missing/observed ratio and true percent."""
    obs = panel.groupBy("entity", "indicator").agg(F.count("value").alias("observed"))
    missing = F.lit(periods) - F.col("observed")
    return obs.select(
        "entity",
        "indicator",
        F.concat_ws("-", "entity", "indicator").alias("label"),
        missing.cast("long").alias("missing"),
        F.col("observed").cast("long").alias("observed"),
        percent(missing, "observed").alias("ratio"),
        percent(missing, F.lit(periods)).alias("percent"),
    )


def rank_series_missingness(profile: DataFrame) -> DataFrame:
    """Rank every series by ratio ascending, NULL last, ties by label, entity, indicator.

    A global order: Spark range-partitions the rows by the sort key and numbers
    them per partition, so no single task holds the whole table.
    """
    order = [
        F.col("ratio").asc_nulls_last(),
        F.col("label").asc(),
        F.col("entity").asc(),
        F.col("indicator").asc(),
    ]
    ranked = profile.select("entity", "indicator", "label", "ratio").orderBy(*order)
    return with_positions(ranked, "rank", start=1)


def eligible_from_missingness(
    missingness: DataFrame,
    target_max: float = TARGET_MAX_MISSING,
    predictor_max: float = PREDICTOR_MAX_MISSING,
) -> DataFrame:
    """Rows per (period, indicator, role): target when 0 < percent < target_max,
    predictor when percent < predictor_max; all bounds strict."""
    roles = F.array(
        F.when((F.col("percent") > 0) & (F.col("percent") < target_max), F.lit("target")),
        F.when(F.col("percent") < predictor_max, F.lit("predictor")),
    )
    return (
        missingness.select("period", "indicator", "percent", F.explode(roles).alias("role"))
        .where(F.col("role").isNotNull())
        .select("period", "indicator", "role", "percent")
    )


def eligible_indicators(panel: DataFrame, **thresholds) -> DataFrame:
    """Eligible targets and predictors per period, judged over all panel entities."""
    return eligible_from_missingness(indicator_missingness(panel), **thresholds)


def cohort_missingness(panel: DataFrame, cohort: DataFrame) -> DataFrame:
    """Indicator missingness over the cohort members that are panel entities."""
    members = panel.join(cohort_members(cohort), "entity", "left_semi")
    m = members.select(F.count_distinct("entity")).scalar()
    observed = (
        panel.select("indicator", "period")
        .distinct()
        .join(
            members.groupBy("period", "indicator").agg(F.count("value").alias("_obs")),
            ["period", "indicator"],
            "left",
        )
    )
    missing = m - F.coalesce(F.col("_obs"), F.lit(0))
    return observed.select(
        F.col("period").cast("int").alias("period"),
        "indicator",
        missing.cast("long").alias("missing"),
        percent(missing, m).alias("percent"),
    )


def eligible_in_cohort(panel: DataFrame, cohort: DataFrame, **thresholds) -> DataFrame:
    """Eligible targets and predictors per period judged on cohort entities only."""
    return eligible_from_missingness(cohort_missingness(panel, cohort), **thresholds)


def sample_size_thresholds(
    panel: DataFrame,
    target_max: int = int(TARGET_MAX_MISSING),
    predictor_max: int = int(PREDICTOR_MAX_MISSING),
) -> DataFrame:
    """Minimum entities with data for a target and a predictor: ceil(n * (100 - t) / 100), in integers."""
    n = F.count_distinct("entity").cast("long")

    def need(t: int):
        # ceil(n * (100 - t) / 100) with integer division only.
        return F.floor((n * (100 - t) + 99) / 100).cast("long")

    return panel.agg(n.alias("entities"), need(target_max).alias("target_min"), need(predictor_max).alias("predictor_min"))


def entities_for_indicator(panel: DataFrame, cohort: DataFrame) -> DataFrame:
    """Per indicator, cohort entities with a series for it and their observed count."""
    return (
        panel.join(cohort_members(cohort), "entity", "left_semi")
        .groupBy("indicator", "entity")
        .agg(F.count("value").cast("long").alias("observed"))
    )


def drop_sparse_indicators(panel: DataFrame, profile: DataFrame, threshold: float = 90.0) -> DataFrame:
    """Remove indicators whose every series has ratio >= threshold (NULL counts as sparse)."""
    sparse = (
        profile.groupBy("indicator")
        .agg(F.bool_and(F.coalesce(F.col("ratio") >= threshold, F.lit(True))).alias("_sparse"))
        .where("_sparse")
        .select("indicator")
    )
    return panel.join(sparse, "indicator", "left_anti").select(*panel.columns)
