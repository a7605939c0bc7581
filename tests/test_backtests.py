"""Interpolation errors, complete panels and cluster profiles on hand-built rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lacuna.operators import gapped_kmeans
from tests.helpers import panel


def test_gapped_clusters_give_ties_to_the_lower_number(spark):
    # every second row lies halfway between two centres at some point
    rows = [(f"e{i:02d}", [float(v), None if i % 5 == 4 else 0.0]) for i, v in enumerate([9, 0, 4, 5, 9, 0, 1, 8, 4, 5, 2, 7])]
    df = spark.createDataFrame(rows, "entity string, x array<double>")
    for seed in range(3):
        out, centres = gapped_kmeans.fit(df, 2, 3, seed=seed)
        got = {r["entity"]: (r["cluster"], r["filled"]) for r in out.collect()}
        members = {c: [e for e, (k, _) in got.items() if k == c] for c in range(3)}
        assert [min(members[c]) for c in range(3)] == sorted(min(m) for m in members.values())
        mean = [np.mean([got[e][1] for e in members[c]], axis=0) for c in range(3)]
        for cluster, filled in got.values():
            near = [math.dist(filled, m) for m in mean]
            assert cluster == next(c for c in range(3) if near[c] <= min(near) + 1e-12)
