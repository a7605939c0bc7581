"""Connected components of a large edge table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.session import cut_lineage


def _stars(pairs: DataFrame, keep) -> DataFrame:
    """Point the ``v`` of every (u, v) that ``keep`` accepts, and u itself, to the least of u and its neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = pairs.join(least, "u")
    return joined.where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """(node, component) for every node of ``edges`` (long columns a, b); component is the least node reachable.

    Each round links larger neighbours, then smaller ones, to the least node of
    the neighbourhood, until all edges form stars. Minima combine before the
    shuffle and rounds grow with the logarithm of a component's diameter. An
    empty edge table gives an empty result; self-links are ignored.
    """
    a, b = F.col("a"), F.col("b")
    now = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    mark = None
    for _ in range(max_rounds):
        both = now.union(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both, F.col("v") > F.col("u")).where("u != v").distinct()
        # every edge now points from a larger to a smaller node
        small = _stars(large, F.lit(True)).union(
            large.groupBy("u").agg(F.min("v").alias("v"))
        )
        now = cut_lineage(small.where("u != v").distinct())
        seen = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        mark = seen
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")
