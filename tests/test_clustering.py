"""Clustering laws: fixed points of k-means, k-modes, k-prototypes and k-means with gaps; the elbow rule."""

from __future__ import annotations

import numpy as np
import pytest

from lacuna.operators import gapped_kmeans


def _planted(spark, n=60, seed=1):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0], [10.0, 10.0], [0.0, 10.0]])
    rows = []
    for i in range(n):
        c = i % 3
        x = centres[c] + rng.normal(0, 0.5, 2)
        rows.append((i, [float(v) for v in x], ["a" if c == 0 else "b", "z"], c))
    return spark.createDataFrame(rows, "row_id long, x array<double>, c array<string>, truth int")


def F_empty(rows):
    from pyspark.sql import functions as F

    return F.array().cast("array<string>").alias("c")


def test_gapped_kmeans_fixed_point(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(40):
        base = np.array([0.0, 0.0, 0.0]) if i % 2 else np.array([20.0, 20.0, 20.0])
        x = base + rng.normal(0, 1, 3)
        x[rng.random(3) < 0.2] = np.nan
        if np.isnan(x).all():
            x[0] = base[0]
        rows.append((f"e{i:02d}", [None if np.isnan(v) else float(v) for v in x]))
    df = spark.createDataFrame(rows, "entity string, x array<double>")
    out, centres = gapped_kmeans.fit(df, 3, 2)
    got = {r["entity"]: r for r in out.collect()}
    filled = np.array([got[e]["filled"] for e, _ in rows])
    lab = np.array([got[e]["cluster"] for e, _ in rows])
    cen = np.array([filled[lab == c].mean(axis=0) for c in range(2)])
    for (e, x), f, c in zip(rows, filled, lab):
        for j, v in enumerate(x):
            if v is None:
                assert f[j] == pytest.approx(cen[c][j])
            else:
                assert f[j] == v
    d = ((filled[:, None, :] - cen[None, :, :]) ** 2).sum(axis=2)
    assert (d.argmin(axis=1) == lab).all()
    assert got["e00"]["cluster"] == 0
