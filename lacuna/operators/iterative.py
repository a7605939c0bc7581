"""Chained imputation: every feature with gaps is predicted from the others, round after round.

Gaps start at the donors' means. In each round one ensemble of extremely randomised trees
for each request and feature learns the feature from up to ``related`` others, those that
correlate most with it, on the donor rows where it was observed; a straight-line fit
comes first, so that trees only learn where the relation bends. All ensembles of a round
read the fills of the round before, so that they grow in one job. Rounds stop when no
fill moves by more than ``tol`` of its feature's range, or after ``max_iter`` rounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators import ensembles, selection
from lacuna.operators.neighbours import feature_stats, fill_mean
from lacuna.session import cut_lineage


def _related(rows: DataFrame, keys: list[str], related: int) -> DataFrame:
    """(*keys, j, others): the features that predict feature j, the most correlated first."""
    half = selection.covariances(rows, keys)
    own = half.where("i = j").select(*keys, F.col("i").alias("j"), F.col("v").alias("own"))
    both = half.where("i <> j")
    both = both.unionByName(both.select(*keys, F.col("j").alias("i"), F.col("i").alias("j"), "v"))
    # the variance of j scales all its correlations alike
    strength = F.coalesce(F.abs(F.try_divide(F.col("v"), F.sqrt("own"))), F.lit(0.0))
    ranked = both.join(own.withColumnRenamed("j", "i"), [*keys, "i"]).groupBy(*keys, "j").agg(F.sort_array(F.collect_list(F.struct((-strength).alias("s"), "i")))["i"].alias("o"))
    return ranked.select(*keys, "j", F.slice("o", 1, related).alias("others"))


def fill_chained(
    rows: DataFrame, keys: Sequence[str] = (), max_iter: int = 10, tol: float = 1e-3, trees: int = 10, related: int = 100, seed: int = 0
) -> DataFrame:
    """``x`` of every request without gaps; ``filled`` marks former gaps. Other columns stay."""
    if not keys:
        return fill_chained(rows.withColumn("_all", F.lit(0)), ["_all"], max_iter, tol, trees, related, seed).drop("_all")
    keys = list(keys)
    state = cut_lineage(fill_mean(rows, keys))
    spread = feature_stats(rows, keys).select(*keys, "spread")
    gaps = state.select(*keys, F.posexplode("filled").alias("j", "gap")).where("gap").select(*keys, "j").distinct()
    plan = cut_lineage(gaps.join(_related(state, keys, related), [*keys, "j"]))
    if plan.isEmpty():
        return state
    plan = plan.groupBy(*keys).agg(F.collect_list(F.struct("j", "others")).alias("plan"))
    for _ in range(max_iter):
        each = state.join(plan, keys).select(*keys, "entity", "donor", "x", "filled", F.inline("plan"))
        gap = F.col("filled")[F.col("j")]
        fit = each.where(gap | F.col("donor")).select(
            *keys, "j", "entity", F.transform("others", lambda i: F.col("x")[i]).alias("x"), F.when(~gap, F.col("x")[F.col("j")]).alias("label"), F.lit(1.0).alias("weight")
        )
        grown = ensembles.grow(fit, [*keys, "j"], "etr", trees, seed=seed, trend=True)
        new = grown.groupBy(*keys, "entity", "j").agg(F.avg(F.col("values")[0]).alias("v"))
        fills = new.groupBy(*keys, "entity").agg(F.map_from_entries(F.collect_list(F.struct("j", "v"))).alias("_fills"))
        refilled = F.transform("x", lambda v, j: F.coalesce(F.try_element_at("_fills", j), v))
        moved = state.join(fills, [*keys, "entity"], "left").join(spread, keys).withColumn("_new", refilled)
        change = F.array_max(F.zip_with(F.zip_with("x", "_new", lambda a, b: F.abs(a - b)), "spread", lambda d, s: d / s))
        moved = cut_lineage(moved.withColumn("_change", change).withColumn("x", F.col("_new")).drop("_new", "_fills", "spread"))
        state = moved.drop("_change")
        if (moved.agg(F.max("_change")).first()[0] or 0.0) < tol:
            break
    return state
