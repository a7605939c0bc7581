"""Folds, model choice, intervals, selection and chained fills on planted data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lacuna.operators import selection
from lacuna.operators.design import impute_mean
from lacuna.operators.iterative import fill_chained
from tests.test_ensembles import planted, rows_of


def _request(spark, X, y):
    rows = rows_of(spark, X, y).withColumn("donor", F.lit(True)).withColumn("k", F.lit(0))
    codes = spark.createDataFrame([(0, [f"f{i}" for i in range(X.shape[1])])], "k int, codes array<string>")
    return rows, codes


def test_selection_recovers_planted_feature(spark):
    rng = np.random.default_rng(1)
    X = rng.uniform(0, 1, size=(60, 5))
    rows, codes = _request(spark, X, 5 * X[:, 2])
    kept = selection.eliminate(rows, codes, ["k"], n=2, trees=20).first()["keep"]
    assert 2 in kept and len(kept) == 2
    X[:, 4] *= 100  # the widest feature dominates the first component
    rows, codes = _request(spark, X, np.zeros(60))
    assert selection.by_loadings(rows, codes, ["k"], 1).first()["keep"] == [4]


def test_chained_trees_follow_a_bent_relation(spark):
    # b is the square of a; no straight line through the other features can fill it
    rng = np.random.default_rng(5)
    a = rng.uniform(-3, 3, 200)
    truth = np.stack([a, a**2, rng.uniform(0, 1, 200)], axis=1)
    gap = rng.random(200) < 0.2
    X = [[float(v[0]), None if g else float(v[1]), float(v[2])] for v, g in zip(truth, gap)]
    m = spark.createDataFrame([(f"e{i:03d}", "train", x) for i, x in enumerate(X)], "entity string, role string, x array<double>")
    got = fill_chained(m.withColumn("donor", F.lit(True))).collect()
    error = np.mean([(r["x"][1] - truth[int(r["entity"][1:]), 1]) ** 2 for r in got if r["filled"][1]])
    A = np.c_[truth[:, [0, 2]], np.ones(200)]
    line = A @ np.linalg.lstsq(A[~gap], truth[~gap, 1], rcond=None)[0]
    assert error < ((line - truth[:, 1])[gap] ** 2).mean() / 20
    assert all(r["x"][0] == truth[int(r["entity"][1:]), 0] for r in got)
    mean = {r["entity"]: r["filled"] for r in impute_mean(m, ["a", "b", "c"]).collect()}
    assert {r["entity"]: r["filled"] for r in got} == mean
