"""k-means over rows with gaps: gaps are filled from the row's own cluster centre.

Rows are ``(entity, x)`` with NULL for gaps. Start: gaps take feature means
and centres are seeded k-means++-style from a bounded sample. Each round

1. fills every gap with the coordinate of the row's current centre,
2. assigns every row to its nearest centre (squared Euclidean, ties to the
   lower cluster),
3. sets every centre coordinate to the mean of its members' *observed*
   values of that feature (the value that a centre and its members' filled
   gaps settle on together); a coordinate no member observes keeps its
   previous value, and an empty cluster moves to the row farthest from its
   own centre.

Rounds go on until no label changes; after ``max_rounds`` the fit fails. The result is a
fixed point: observed cells unchanged, each gap equal to its centre's
coordinate, each row nearest its own centre, each centre the mean of its
members' filled vectors.

Row labels are state that changes every round: the labelled rows stay in
memory between rounds and are checkpointed every few rounds, so lineage
stays short; the centres are model-sized and travel with the task closure.
One aggregation per round yields the new centres and whether any row moved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lacuna.operators.centroids import number_by_smallest_member
from lacuna.session import cut_lineage

_STATE_SCHEMA = T.StructType(
    [
        T.StructField("entity", T.StringType()),
        T.StructField("x", T.ArrayType(T.DoubleType())),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("changed", T.BooleanType()),
        T.StructField("distance", T.DoubleType()),
    ]
)


def _as_matrix(values, p: int) -> np.ndarray:
    return np.array([[np.nan if v is None else v for v in r] for r in values], dtype=float).reshape(len(values), p)


def _step(centres: np.ndarray, means: np.ndarray):
    k, p = centres.shape

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            X = _as_matrix(pdf["x"].tolist(), p)
            prev = pdf["cluster"].to_numpy()
            has_prev = prev >= 0
            fill = np.where(has_prev[:, None], centres[np.where(has_prev, prev, 0)], means[None, :])
            Xh = np.where(np.isnan(X), fill, X)
            d = ((Xh[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
            lab = d.argmin(axis=1)
            yield pd.DataFrame(
                {
                    "entity": pdf["entity"], "x": pdf["x"], "cluster": lab.astype("int32"), "changed": lab != prev,
                    "distance": d[np.arange(len(lab)), lab],
                }
            )

    return kernel


def _seed(rows: DataFrame, means: np.ndarray, k: int, seed: int) -> np.ndarray:
    p = len(means)
    pool = rows.dropDuplicates(["x"]).orderBy(F.xxhash64(F.lit(seed), "entity")).limit(max(64, 16 * k)).toPandas()
    X = _as_matrix(pool["x"].tolist(), p)
    X = np.where(np.isnan(X), means[None, :], X)
    uniq = np.unique(X, axis=0)
    rng = np.random.default_rng(seed)
    k = min(k, len(uniq))
    chosen = [int(rng.integers(len(uniq)))]
    for _ in range(1, k):
        d = ((uniq[:, None, :] - uniq[chosen][None, :, :]) ** 2).sum(axis=2).min(axis=1)
        chosen.append(int(rng.choice(len(uniq), p=d / d.sum())) if d.sum() > 0 else int(rng.integers(len(uniq))))
    return uniq[chosen].copy()


def _farthest(labelled: DataFrame, centres: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` distinct rows that lie farthest from their centres, gaps filled; none where every row is its centre."""
    rows = labelled.where("distance > 0").orderBy(F.desc("distance"), "entity").select("x", "cluster").limit(n).toPandas()
    own = _as_matrix(rows["x"].tolist(), centres.shape[1])
    return np.unique(np.where(np.isnan(own), centres[rows["cluster"].to_numpy(dtype=int)], own), axis=0)


def fit(
    rows: DataFrame, p: int, k: int, max_rounds: int = 200, seed: int = 0, checkpoint_every: int = 5
) -> tuple[DataFrame, np.ndarray]:
    """Cluster ``rows`` (entity, x array<double> of length p with NULL gaps) into at most k clusters.

    Returns (entity, cluster, filled) with clusters numbered from 0 by
    smallest member entity, and the final centres. Rounds end when no label
    changes, or after ``max_rounds``.
    """
    spark = rows.sparkSession
    means_row = rows.agg(*[F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(p)]).first() if p else []
    means = np.array([means_row[f"m{i}"] if means_row[f"m{i}"] is not None else 0.0 for i in range(p)], dtype=float)
    if rows.isEmpty():
        return spark.createDataFrame([], "entity string, cluster int, filled array<double>"), np.zeros((0, p))
    centres = _seed(rows, means, k, seed)
    state = cut_lineage(rows.select("entity", "x", F.lit(-1).cast("int").alias("cluster")))
    held = None
    for round_no in range(max_rounds):
        labelled = state.mapInPandas(_step(centres, means), _STATE_SCHEMA)
        # reliable checkpoint every few rounds; in between the labels are kept in memory
        labelled = cut_lineage(labelled) if round_no % checkpoint_every == 0 else labelled.persist()
        cells = labelled.select("cluster", "changed", F.posexplode("x").alias("j", "v")).where(F.col("v").isNotNull())
        stats = (
            cells.groupBy("cluster", "j")
            .agg(F.avg("v").alias("m"), F.max(F.col("changed").cast("int")).alias("moved"))
            .collect()
        )
        new = centres.copy()
        for r in stats:
            new[r["cluster"], r["j"]] = r["m"]
        centres = new
        empty = sorted(set(range(len(centres))) - {r["cluster"] for r in stats})
        far = _farthest(labelled, centres, len(empty)) if empty else centres[:0]
        centres[empty[: len(far)]] = far
        if held is not None:
            held.unpersist()
        held, state = labelled, labelled.select("entity", "x", "cluster")
        if not len(far) and not any(r["moved"] for r in stats):
            # ties go to the lower cluster, so the final numbers must hold before rows settle
            first = {r["cluster"]: r["e"] for r in labelled.groupBy("cluster").agg(F.min("entity").alias("e")).collect()}
            order = sorted(range(len(centres)), key=lambda c: (c not in first, first.get(c, "")))
            if order == list(range(len(centres))):
                break
            centres = centres[order]
            place = F.array(*(F.lit(order.index(c)) for c in range(len(order))))
            state = state.withColumn("cluster", place[F.col("cluster")])
    # the last labels leave memory, so a fit keeps nothing cached
    state = cut_lineage(state)
    held.unpersist()
    k_eff = centres.shape[0]
    table = [F.array(*[F.lit(float(v)) for v in centres[c]]) for c in range(k_eff)]
    centre_of = F.array(*table)
    filled = F.zip_with("x", centre_of[F.col("cluster")], lambda v, c: F.coalesce(v, c))
    out = state.select("entity", "cluster", filled.alias("filled"))
    return number_by_smallest_member(out, key="entity").select("entity", "cluster", "filled"), centres
