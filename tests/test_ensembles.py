"""Tree ensembles: equal to plain recursive trees, the same whether nodes are split by Spark or in one task."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lacuna.functions.quantiles import weighted_quantile
from lacuna.operators import ensembles
from lacuna.operators.tree_kernel import boost_rows, grow_tree, sorted_rows

SCHEMA = "entity string, x array<double>, label double, weight double"


def rows_of(spark, X, y, w=None):
    data = [(f"e{i:03d}", [float(v) for v in X[i]], None if np.isnan(y[i]) else float(y[i]), float(w[i]) if w is not None else 1.0) for i in range(len(X))]
    return spark.createDataFrame(data, SCHEMA)


def planted(spark, n=80, constant=False):
    """60 labelled rows that follow their first feature, and 20 to be predicted."""
    rng = np.random.default_rng(0)
    X = rng.uniform(0, 10, size=(n, 3))
    truth = np.full(n, 4.0) if constant else 3 * X[:, 0] + rng.normal(0, 0.1, n)
    y = np.where(np.arange(n) < 60, truth, np.nan)
    return rows_of(spark, X, y, 1.0 + np.arange(n) % 2), truth


def plain_tree(x, y, w, depth):
    """The definition, node by node: the cut that reduces the weighted variance most, first feature and lowest cut on ties."""
    mean = np.average(y, weights=w)
    best = None
    for j in range(x.shape[1]):
        values = np.unique(x[:, j])
        for a, b in zip(values, values[1:]):
            left = x[:, j] <= a
            gain = (w[left] * (y[left] - mean)).sum() ** 2 * w.sum() / (w[left].sum() * w[~left].sum())
            if best is None or gain > best[0] + 1e-9:
                best = (gain, j, (a + b) / 2, left)
    if depth == 0 or best is None or y.min() == y.max():
        return lambda q: mean
    _, j, cut, left = best
    low, high = plain_tree(x[left], y[left], w[left], depth - 1), plain_tree(x[~left], y[~left], w[~left], depth - 1)
    return lambda q: low(q) if q[j] <= cut else high(q)


def test_kernel_equals_plain_trees():
    rng = np.random.default_rng(1)
    for _ in range(40):
        n = rng.integers(1, 50)
        x, y, w, ask = rng.integers(0, 9, (n, 3)) * 1.0, np.round(rng.normal(size=n), 3), rng.random(n) + 0.1, rng.random((15, 3)) * 9
        values, _, _ = grow_tree(x, y, w, ask, (1, 3, None))
        for i, depth in enumerate((1, 3, 99)):
            tree = plain_tree(x, y, w, depth)
            assert np.allclose(values[:, i], [tree(q) for q in ask])


def test_boosting_sorts_rows_once_for_all_its_trees():
    rng = np.random.default_rng(3)
    x, y, w = rng.integers(0, 9, (60, 3)) * 1.0, rng.normal(size=60), rng.random(60) + 0.1
    order = sorted_rows(x)
    before, score = order.copy(), np.full(60, np.average(y, weights=w))
    for _ in range(4):
        score += 0.5 * grow_tree(x, y - score, w, x, (2,), order=order)[0][:, 0]
    assert (order == before).all()
    assert np.allclose(score, boost_rows(x, y, w, x, 4, 2, 0.5, None)[0])


def test_nodes_split_by_spark_give_the_same_trees(spark):
    rng = np.random.default_rng(2)
    n = 150
    X = rng.integers(0, 20, (n, 3))
    y = np.where(rng.random(n) < 0.8, X[:, 0] * 3.0 + X[:, 1] ** 2 + rng.integers(0, 5, n), np.nan)
    rows = rows_of(spark, X, y).withColumn("fold", F.when(F.col("label").isNotNull(), F.pmod(F.hash("entity"), F.lit(2))))
    both = rows.withColumn("k", F.lit("a")).union(rows.withColumn("k", F.lit("b")).withColumn("label", F.col("label") + 1))
    near, far = (
        {
            (r["k"], r["held"], r["tree"], r["entity"]): (r["level"], r["values"])
            for r in ensembles.grow(both, ["k"], "rfr", 2, (2, 4, None), folds=2, max_cells=cells).collect()
        }
        for cells in (10**6, 150)
    )
    assert near.keys() == far.keys() and len(near) == 600
    for key, (level, values) in near.items():
        assert far[key][0] == level and far[key][1] == pytest.approx(values)


def test_large_requests_boost_alike(spark):
    rng = np.random.default_rng(3)
    X = rng.integers(0, 15, (120, 2))
    rows = rows_of(spark, X, np.where(np.arange(120) < 90, X[:, 0] * 2.0 + X[:, 1], np.nan), rng.integers(1, 4, 120))
    settings = [(1, 0.3)]
    near, far = (
        {(r["setting"], r["entity"] or r["feature"]): r["prediction"] or r["gain"] for r in ensembles.boost(rows, (), settings, 2, gains=True, max_cells=cells).collect()}
        for cells in (10**6, 200)
    )
    assert len(near) > 30 and far == pytest.approx(near)


def test_forest_stays_in_range_and_beats_the_mean(spark):
    rows, truth = planted(spark)
    for family in ("rfr", "etr"):
        got = ensembles.grow(rows, (), family, 10, gains=True).toPandas()
        mean = got.dropna(subset="entity").assign(v=lambda d: d["values"].str[0]).groupby("entity")["v"].mean()
        assert len(mean) == 20 and truth[:60].min() <= mean.min() and mean.max() <= truth[:60].max()
        assert ((mean - truth[60:]) ** 2).mean() < ((truth[:60].mean() - truth[60:]) ** 2).mean() / 4
        assert got.groupby("feature")["gain"].sum().idxmax() == 0


def test_constant_label_is_predicted_exactly(spark):
    rows, _ = planted(spark, constant=True)
    for family in ("rfr", "etr"):
        assert {v for r in ensembles.grow(rows, (), family, 5, (3,)).collect() for v in r["values"]} == {4.0}
    assert {r["prediction"] for r in ensembles.boost(rows, (), [(3, None), (3, 0.05)]).collect()} == {4.0}


def test_extra_trees_fit_training_rows_exactly(spark):
    rows, truth = planted(spark)
    got = ensembles.grow(rows, (), "etr", 3, fitted=True).where("entity < 'e060'").collect()
    assert len(got) == 180 and all(r["values"][0] == pytest.approx(truth[int(r["entity"][1:])]) for r in got)


def test_trees_grow_past_thirty_levels(spark):
    # the label alternates, so that every row needs a leaf of its own and each cut splits off a single one
    y = np.array([(-3.0) ** i for i in range(44)])
    rows = rows_of(spark, np.arange(44)[:, None], y)
    cart = ensembles.grow(rows, (), "cart", 1, (30, 100), fitted=True).toPandas()
    assert cart["level"].max() > 30
    exact = [v[1] == pytest.approx(y[int(e[1:])]) for e, v in zip(cart["entity"], cart["values"])]
    assert all(exact) and any(v[0] != v[1] for v in cart["values"])
    # a random threshold splits little more than the largest value off such a series
    sparse = rows_of(spark, 100.0 ** -np.arange(44)[:, None], np.arange(44) % 2)
    etr = ensembles.grow(sparse, (), "etr", 1, fitted=True).toPandas()
    assert etr["level"].max() > 30 and all(v[0] == int(e[1:]) % 2 for e, v in zip(etr["entity"], etr["values"]))


def test_boosting_counts_late_trees_by_what_they_gain(spark):
    # the first tree explains nearly all through the first feature; later ones only trim small rests
    i = np.arange(84)
    rows = rows_of(spark, np.stack([i % 2, i % 7], axis=1), 100.0 * (i % 2) + 0.1 * (i % 7))
    gains = {r["feature"]: r["gain"] for r in ensembles.boost(rows, (), [(1, None)], 6, rate=1.0, gains=True).collect() if r["feature"] is not None}
    assert gains[0] / sum(gains.values()) > 0.99


def test_quantile_boosting_starts_at_and_moves_to_its_quantile(spark):
    rows, truth = planted(spark)
    start = ensembles.boost(rows, (), [(3, 0.5)], 0).first()["prediction"]
    known = rows.where("label IS NOT NULL").toPandas().sort_values("label")
    assert start == known["label"][known["weight"].cumsum() >= known["weight"].sum() / 2].iloc[0]
    got = ensembles.boost(rows, (), [(3, None), (3, 0.05), (3, 0.95)], 40).toPandas().pivot(index="entity", columns="setting", values="prediction")
    assert ((got[0] - truth[60:]) ** 2).mean() < ((truth[:60].mean() - truth[60:]) ** 2).mean() / 4
    assert (got[1] <= truth[60:]).mean() > 0.6 and (got[2] >= truth[60:]).mean() > 0.6


def test_weighted_quantile_is_exact(spark):
    rng = np.random.default_rng(4)
    data = [(g, float(np.round(np.exp(rng.normal(0, 9)), 3)), float(rng.integers(1, 5))) for g in ("a", "b") for _ in range(300)] + [("c", 7.0, 1.0)]
    df = spark.createDataFrame(data, "g string, v double, w double")
    for alpha in (0.3, 1.0):
        got = {r["g"]: r["quantile"] for r in weighted_quantile(df, ["g"], "v", "w", alpha, bins=64).collect()}
        for g in "abc":
            v = sorted((v, w) for k, v, w in data if k == g)
            cum = np.cumsum([w for _, w in v])
            assert got[g] == v[int(np.argmax(cum >= alpha * cum[-1] * (1 - 1e-12)))][0]


def test_many_requests_keep_one_mean_for_each_held_out_row(spark):
    rng = np.random.default_rng(5)
    x = rng.random((12, 2))
    rows = [(q, f"e{i:02d}", [float(v) for v in x[i]], None if i > 9 else float(x[i, 0] * (q + 1)), 1.0, i % 2 if i < 10 else None) for q in range(8) for i in range(12)]
    df = spark.createDataFrame(rows, "q int, entity string, x array<double>, label double, weight double, fold int")
    each, pooled = (ensembles.grow(df, ["q"], "rfr", 4, (2, None), folds=2, pooled=p).collect() for p in (False, True))

    def by_row(found):
        groups = {}
        for r in found:
            groups.setdefault((r["q"], r["held"], r["entity"]), []).append(r["values"])
        return groups

    each, pooled = by_row(each), by_row(pooled)
    assert each.keys() == pooled.keys() and len(each) == 8 * 12
    for key, values in pooled.items():
        assert len(each[key]) == 4 and len(values) == (4 if key[1] == ensembles.FULL else 1)
        assert np.mean(values, axis=0) == pytest.approx(np.mean(each[key], axis=0))
