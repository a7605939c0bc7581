"""Choosing predictors: recursive elimination with a forest, and principal-component loadings.

Both choose for many requests at once and return the positions to keep, in order,
as (*keys, keep).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators import ensembles
from lacuna.session import cut_lineage


def keep_positions(df: DataFrame, keep: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Cut the array ``column`` down to the positions its request keeps."""
    return df.join(keep, list(keys)).withColumn(column, F.transform("keep", lambda i: F.col(column)[i])).drop("keep")


def eliminate(rows: DataFrame, codes: DataFrame, keys: Sequence[str], n: int = 10, trees: int = 100) -> DataFrame:
    """Recursive elimination: fit an unweighted forest, drop up to ``n`` of the least important, until ``n`` remain.

    Every round fits the forests of all requests that still have too many features.
    """
    keys = list(keys)
    donors = rows.where("donor").select(*keys, "entity", "x", "label", F.lit(1.0).alias("weight"))
    keep = cut_lineage(codes.select(*keys, F.transform("codes", lambda c, i: i).alias("keep")))
    names = codes.select(*keys, F.posexplode("codes").alias("position", "code"))
    while not (long := keep.where(F.size("keep") > n)).isEmpty():
        grown = ensembles.grow(keep_positions(donors, long, keys, "x"), keys, "rfr", trees, gains=True)
        gains = grown.where("feature IS NOT NULL").groupBy(*keys, "feature").agg(F.sum("gain").alias("gain"))
        each = long.select(*keys, F.posexplode("keep").alias("feature", "position")).join(gains, [*keys, "feature"], "left").join(names, [*keys, "position"])
        ranked = each.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.coalesce("gain", F.lit(0.0)).alias("gain"), "code", "position")))["position"].alias("p"))
        drop = F.least(F.lit(n), F.size("p") - n)
        kept = ranked.select(*keys, F.sort_array(F.slice("p", drop + 1, F.size("p"))).alias("keep"))
        keep = cut_lineage(keep.where(F.size("keep") <= n).unionByName(kept))
    return keep


def covariances(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(*keys, i, j, v) with i <= j: covariance of every feature pair over the donor rows."""
    keys = list(keys)
    donors = rows.where("donor")
    means = donors.select(*keys, F.posexplode("x").alias("i", "v")).groupBy(*keys, "i").agg(F.avg("v").alias("m"))
    means = means.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("i", "m")))["m"].alias("m"))
    centred = donors.join(means, keys).select(*keys, F.zip_with("x", "m", lambda v, m: v - m).alias("c"))
    pairs = centred.select(*keys, "c", F.posexplode("c").alias("i", "a")).select(*keys, "i", "a", F.posexplode("c").alias("j", "b")).where("i <= j")
    return pairs.groupBy(*keys, "i", "j").agg(F.avg(F.col("a") * F.col("b")).alias("v"))


def rank_by_loadings(covariance: np.ndarray, names: Sequence[str], n: int, variance: float = 0.95) -> list[int]:
    """Positions of the first ``n`` features by their loadings on the components that explain ``variance``.

    Each component in order contributes the feature with its largest absolute loading
    unless already picked; the others follow by their largest loading, then by name.
    """
    share, loadings = np.linalg.eigh(covariance)
    order = np.argsort(-share, kind="stable")
    share, loadings = np.maximum(share[order], 0.0), np.abs(loadings[:, order])
    total = share.sum()
    used = 1 if total <= 0 else min(int(np.searchsorted(np.cumsum(share) / total, variance - 1e-12)) + 1, len(share))
    picked = list(dict.fromkeys(int(np.argmax(loadings[:, c])) for c in range(used)))
    best = loadings[:, :used].max(axis=1)
    rest = sorted(set(range(len(names))) - set(picked), key=lambda j: (-best[j], names[j]))
    return (picked + rest)[:n]


def by_loadings(rows: DataFrame, codes: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """Original features ranked by their loadings on each request's leading principal components."""
    keys = list(keys)

    def rank(pdf: pd.DataFrame) -> pd.DataFrame:
        names = list(pdf["codes"].iloc[0])
        c = np.zeros((len(names), len(names)))
        c[pdf["i"], pdf["j"]] = c[pdf["j"], pdf["i"]] = pdf["v"]
        return pdf[keys].head(1).assign(keep=[rank_by_loadings(c, names, n)])

    fields = "".join(f"`{k}` {rows.schema[k].dataType.simpleString()}, " for k in keys)
    # one group holds the feature pairs of a request, never its rows
    ranked = covariances(rows, keys).join(codes, keys).groupBy(*keys).applyInPandas(rank, fields + "keep array<int>")
    return ranked.unionByName(codes.where(F.size("codes") == 0).select(*keys, F.array().cast("array<int>").alias("keep")))
