"""Correlations of values on very different scales, tie rules of clusters and seeds from distinct rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lacuna.operators import gapped_kmeans
from lacuna.operators.design import TRAIN, feature_correlation
from lacuna.operators.iterative import fill_chained


def test_feature_correlation_with_a_feature_a_million_times_larger(spark):
    rng = np.random.default_rng(1)
    small = rng.random(50)
    large = 1e6 * (5 + small + 0.05 * rng.random(50))
    rows = [(TRAIN, [float(a), float(b), 3.0]) for a, b in zip(small, large)]
    got = {(r.feature_a, r.feature_b): r.corr for r in feature_correlation(spark.createDataFrame(rows, "role string, x array<double>"), ["a", "b", "c"]).collect()}
    assert got["a", "b"] == pytest.approx(np.corrcoef(small, large)[0, 1])
    assert got["a", "a"] == pytest.approx(1) and got["a", "c"] is None and got["c", "c"] is None


def test_all_clusters_are_used_when_rows_repeat(spark):
    rows = spark.createDataFrame([(f"e{i}", [float(10 ** (i % 7))]) for i in range(700)], "entity string, x array<double>")
    labels, _ = gapped_kmeans.fit(rows, 1, 4)
    assert labels.select("cluster").distinct().count() == 4


def test_chained_regressions_are_not_led_by_a_large_feature(spark):
    rng = np.random.default_rng(2)
    a, large = rng.random(120) * 10, 1e6 * rng.random(120)
    rows = [(f"e{i}", TRAIN, [float(a[i]), None if i % 6 == 0 else float(2 * a[i] + 1), float(large[i])]) for i in range(120)]
    df = spark.createDataFrame(rows, "entity string, role string, x array<double>").withColumn("donor", F.lit(True))
    got = {r.entity: r.x for r in fill_chained(df).collect()}
    assert all(got[f"e{i}"][1] == pytest.approx(2 * a[i] + 1, rel=0.01) for i in range(120))
    assert all(got[f"e{i}"][2] == large[i] for i in range(120))
