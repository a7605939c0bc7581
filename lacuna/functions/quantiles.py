"""Exact weighted quantiles per group without sorting or gathering a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.session import cut_lineage


def weighted_quantile(df: DataFrame, keys: Sequence[str], value: str, weight: str, alpha: float, bins: int = 1024) -> DataFrame:
    """Per group: the smallest value whose cumulative weight reaches ``alpha`` of the group's total.

    Each pass sums the weights of a group into equal-width bins of the range
    that still holds its quantile and keeps the one bin in which the share is
    reached. Tasks combine these histograms before the shuffle, so a large group
    costs no more than a small one. Least and greatest value of a range fall into
    different bins, so every pass narrows it until one value is left.
    """
    keys = list(keys)
    rows = df.select(*keys, F.col(value).alias("_v"), F.col(weight).cast("double").alias("_w")).where("_v IS NOT NULL AND _w > 0")
    need = F.sum("_w") * alpha * (1 - 1e-12)
    found = cut_lineage(
        rows.groupBy(*keys).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.lit(0.0).alias("_below"), need.alias("_need"))
    )
    by_bin = Window.partitionBy(*keys).orderBy("_bin")
    while not (wide := found.where("_lo < _hi")).isEmpty():
        place = F.floor((F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * bins)
        sums = (
            rows.join(wide, keys)
            .where("_v BETWEEN _lo AND _hi")
            .groupBy(*keys, "_below", "_need", F.least(place, F.lit(bins - 1)).alias("_bin"))
            .agg(F.sum("_w").alias("_w"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
            .withColumn("_run", F.col("_below") + F.sum("_w").over(by_bin))
            .withColumn("_last", F.max("_bin").over(Window.partitionBy(*keys)))
        )
        reached = sums.where((F.col("_run") >= F.col("_need")) | (F.col("_bin") == F.col("_last")))
        narrowed = reached.groupBy(*keys).agg(F.min_by(F.struct("_lo", "_hi", (F.col("_run") - F.col("_w")).alias("_below"), "_need"), "_bin").alias("_b"))
        found = cut_lineage(found.where("_lo = _hi").unionByName(narrowed.select(*keys, "_b.*")))
    return found.select(*keys, F.col("_lo").alias("quantile"))
