"""Profiles, eligibility, weights, merges and level-one fills on hand-built panels."""

from __future__ import annotations

import numpy as np
import pytest

from lacuna.operators import design, neighbours, profile
from lacuna.operators import panel as panel_ops
from lacuna.sources.indicator_file import load_panel, load_period
from tests.helpers import panel


def test_series_ratio_and_percent(spark):
    p = panel(spark, [("A", "i", y, 1.0 if y in (1, 2) else None) for y in range(4)])
    row = profile.series_missingness(p, periods=4).first()
    assert row["ratio"] == 100.0 and row["percent"] == 50.0


def test_eligibility_bounds_are_strict(spark):
    # 10 entities; indicators missing in 0, 2, 3 and 8 of them
    rows = []
    for ind, gaps in (("a", 0), ("b", 2), ("c", 3), ("d", 8)):
        for e in range(10):
            rows.append((f"E{e}", ind, 2000, None if e < gaps else 1.0))
    el = profile.eligible_indicators(panel(spark, rows)).collect()
    predictors = sorted(r["indicator"] for r in el if r["role"] == "predictor")
    targets = sorted(r["indicator"] for r in el if r["role"] == "target")
    assert predictors == ["a", "b"]
    assert targets == ["b", "c"]


def test_cohort_weights(spark):
    split = spark.createDataFrame([(f"E{i}", "train", 1.0) for i in range(6)], "entity string, role string, label double")
    cohort = spark.createDataFrame([("E0", "g"), ("E1", "g")], "country_code string, group_name string")
    w = {r["entity"]: r["weight"] for r in design.cohort_weights(split, cohort).collect()}
    assert w["E0"] == 0.5 and w["E5"] == 0.25


def test_normalized_rmse(spark):
    split = spark.createDataFrame([(f"E{i}", "train", v) for i, v in enumerate([0.0, 1.0, 5.0])], "entity string, role string, label double")
    assert design.normalized_rmse(split, 1.0).first()["rmse_norm"] == pytest.approx(0.5)
    assert design.normalized_rmse(split, 3.0).first()["rmse_norm"] == pytest.approx(0.6)


def test_merge_predictions(spark):
    p = panel(spark, [("A", "t", 2000, 5.0), ("B", "t", 2000, None), ("C", "u", 2000, 1.0)])
    cohort = spark.createDataFrame([("A", "g"), ("B", "g"), ("C", "g")], "country_code string, group_name string")
    preds = spark.createDataFrame([("B", 7.0, 6.0, 8.0), ("C", 2.0, 1.0, 3.0)], "entity string, prediction double, lower double, upper double")
    got = {r["entity"]: tuple(r)[1:] for r in design.merge_predictions(p, cohort, 2000, "t", preds).collect()}
    assert got == {"A": (5.0, None, None, False), "B": (7.0, 6.0, 8.0, True), "C": (2.0, 1.0, 3.0, True)}


def _matrix(spark):
    rows = [("r1", "train", 1.0, [0.0, 0.0]), ("r2", "train", 1.0, [4.0, 8.0]), ("r3", "train", 1.0, [6.0, 4.0]), ("r4", "predict", None, [10.0, None])]
    return spark.createDataFrame(rows, "entity string, role string, label double, x array<double>")


def test_mean_and_knn_fill(spark):
    m = _matrix(spark)
    mean = {r["entity"]: r["x"] for r in design.impute_mean(m, ["f1", "f2"]).collect()}
    assert mean["r4"][1] == pytest.approx(4.0)
    knn = {r["entity"]: r for r in design.impute_knn(m, ["f1", "f2"], k=2).collect()}
    assert knn["r4"]["x"][1] == pytest.approx(6.0)
    assert knn["r4"]["filled"] == [False, True]
    assert knn["r1"]["x"] == [0.0, 0.0]


def test_knn_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    n, p = 40, 4
    X = rng.integers(0, 5, size=(n, p)).astype(float)  # small integers make distance ties
    X[rng.random((n, p)) < 0.25] = np.nan
    roles = ["train" if i < 30 else "predict" for i in range(n)]
    rows = [(f"e{i:02d}", roles[i], 1.0, [None if np.isnan(v) else float(v) for v in X[i]]) for i in range(n)]
    m = spark.createDataFrame(rows, "entity string, role string, label double, x array<double>")
    got = {r["entity"]: r["x"] for r in design.impute_knn(m, [f"f{j}" for j in range(p)], k=3, block_rows=7).collect()}
    train = X[:30]
    lo, hi = np.nanmin(train, axis=0), np.nanmax(train, axis=0)
    rng_ = np.where(hi - lo == 0, 1.0, hi - lo)
    S = (X - lo) / rng_
    means = np.nanmean(train, axis=0)
    for i in range(n):
        for j in range(p):
            if not np.isnan(X[i, j]):
                assert got[f"e{i:02d}"][j] == X[i, j]
                continue
            cands = []
            for d in range(30):
                if np.isnan(X[d, j]):
                    continue
                shared = ~np.isnan(S[i]) & ~np.isnan(S[d])
                if shared.sum() == 0:
                    continue
                dist = np.sqrt(p / shared.sum() * np.sum((S[i, shared] - S[d, shared]) ** 2))
                cands.append((round(dist, 9), f"e{d:02d}", X[d, j]))
            cands.sort()
            expect = np.mean([c[2] for c in cands[:3]]) if cands else means[j]
            assert got[f"e{i:02d}"][j] == pytest.approx(expect)


def test_nearest_rows_leave_far_donors_alone(monkeypatch):
    rng = np.random.default_rng(3)
    donors = rng.random((6000, 3))
    donors[rng.random(donors.shape) < 0.2] = np.nan
    donors[:50] = donors[0] = [0.5, 0.5, 0.5]
    gaps = np.vstack([donors[np.isnan(donors).any(axis=1)][:400], [[0.5, 0.5, np.nan]] * 3])
    looked = []
    counted = neighbours.np.round
    monkeypatch.setattr(neighbours.np, "round", lambda v, n: looked.append(v.size) or counted(v, n))
    gap, j, distance, donor = neighbours.nearest_rows(gaps, donors, np.arange(len(donors)), 5)
    got = {}
    for g, f, d in zip(gap, j, donor):
        got.setdefault((g, f), []).append(d)
    for g, row in enumerate(gaps):
        for f in np.flatnonzero(np.isnan(row)):
            both = ~np.isnan(donors) & ~np.isnan(row)
            square = np.where(both, (donors - row) ** 2, 0.0).sum(axis=1).round(12)
            with np.errstate(divide="ignore", invalid="ignore"):
                far = np.where(both.any(axis=1) & ~np.isnan(donors[:, f]), np.sqrt(3 / both.sum(axis=1) * square), np.inf)
            order = np.lexsort((np.arange(len(donors)), far))
            assert got.get((g, f), []) == [d for d in order[:5] if np.isfinite(far[d])]
    assert sum(looked) < len(gaps) * len(donors) / 3


def test_gaps_in_donors_do_not_widen_the_search(monkeypatch):
    rng = np.random.default_rng(4)
    donors = rng.random((6000, 4)).round(3)
    donors[rng.random(donors.shape) < 0.2] = np.nan
    gaps = donors[np.isnan(donors).any(axis=1)][:400]
    place = rng.permutation(len(donors))
    looked = []
    counted = neighbours.np.round
    monkeypatch.setattr(neighbours.np, "round", lambda v, n: looked.append(v.size) or counted(v, n))
    by_pattern = neighbours.nearest_rows(gaps, donors, place, 5)
    assert sum(looked) < len(gaps) * len(donors) / 10
    monkeypatch.setattr(neighbours, "PATTERN_PAIRS", 0)
    found = [{(g, j, d): round(r, 9) for g, j, r, d in zip(*rows)} for rows in (by_pattern, neighbours.nearest_rows(gaps, donors, place, 5))]
    assert found[0] == found[1]


def test_one_year_of_the_panel_lists_every_key(spark, small_dir):
    whole = load_panel(spark, small_dir)
    year = load_period(spark, small_dir, 2015)
    assert sorted(map(str, year.collect())) == sorted(map(str, whole.where("period = 2015").collect()))
    assert year.select("entity", "indicator").distinct().count() == whole.select("entity", "indicator").distinct().count()
    assert load_period(spark, small_dir, 1900).isEmpty()


def test_matrix_places_cells_in_the_order_asked(spark):
    cells = [("a", "i1", 2015, 1.0), ("a", "i3", 2015, 3.0), ("a", "i2", 2014, 9.0), ("b", "i2", 2015, None), ("c", "i2", 2015, 2.0)]
    p = panel(spark, cells)
    got = {r["entity"]: r["values"] for r in panel_ops.period_matrix(p, 2015, ["i3", "none", "i1", "i3", "i2"]).collect()}
    assert got == {"a": [3.0, None, 1.0, 3.0, None], "b": [None] * 5, "c": [None] * 4 + [2.0]}
    assert [r["values"] for r in panel_ops.period_matrix(p, 2015, []).collect()] == [[]] * 3
    assert {r["entity"]: r["values"] for r in panel_ops.period_matrix(p, 2015).collect()}["a"] == [1.0, None, 3.0]
