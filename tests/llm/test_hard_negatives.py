"""Hard negatives equal a comparison of every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from lacuna.llm import hard_negatives as hn


def plain(rows, positives=5, negatives=3):
    rows = [r for r in rows if None not in r and all(v is not None and math.isfinite(v) for v in r[2])]
    vectors = {i: [math.floor(256 * v) for v in x] for i, _, x in rows}
    score = lambda a, b: sum(p * q for p, q in zip(vectors[a], vectors[b]))
    out = []
    for a, label, _ in rows:
        if a % 50:
            continue
        ranked = sorted((-score(a, i), i, other) for i, other, _ in rows if i != a)
        for s, p, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [(n, i) for n, i, other in ranked if other != label and 50 * -s <= 100 * -n <= 95 * -s]
            out += [(a, p, k + 1, i, -s, -n) for k, (n, i) in enumerate(inside[:negatives])]
    return sorted(out)


def test_clusters_copies_and_broken_rows(spark, monkeypatch):
    monkeypatch.setattr(hn, "LEAF", 20)  # several leaves and blocks at this size
    monkeypatch.setattr(hn, "BLOCK", 300)
    monkeypatch.setattr(hn, "SAMPLE", 100)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, 5))
    rows = [(i, i % 4, [float(v) for v in centres[i % 6] + rng.normal(0, 0.3, 5)]) for i in range(600)]
    rows += [(i, i % 2, [0.5] * 5) for i in range(600, 680)]  # equal vectors
    rows += [(700, None, [1.0] * 5), (701, 1, None), (702, 1, [1.0, None, 1.0, 1.0, 1.0]), (750, 1, [float("nan")] * 5), (None, 1, [1.0] * 5), (800, 9, [0.1] * 5), (850, 3, [0.0] * 5), (900, 2, [2.0, 1.0]), (951, 2, [])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").repartition(3)
    assert sorted(map(tuple, hn.mine(df.union(df.where("vec_id < 9")), F.col("vec_id") % 50 == 0).collect())) == plain(rows)


def test_tree_passes_over_branches_but_loses_no_match():
    rng = np.random.default_rng(1)
    x = np.floor(256 * np.concatenate([rng.normal(c, 0.1, (200, 4)) for c in (-3, 0, 3)]))
    tree = hn.plant(x[::5], 3)
    leaf = hn.leaves(tree, x)
    each = [np.stack([hn._distance(x, tree.top), *[hn._distance(x, b) for b in tree.below]])]
    low, high = np.full((9, 7), np.inf), np.full((9, 7), -np.inf)
    for i in np.unique(leaf):
        own = np.c_[each[0][0][leaf == i], each[0][1 + i // 3][leaf == i], (x[leaf == i] ** 2).sum(axis=1)]
        low[i], high[i] = own.min(axis=0), own.max(axis=0)
    both = np.stack([low, high], axis=-1).reshape(3, 3, 7, 2)
    tree.top_range = np.stack([both[:, :, :3, 0].min(axis=1).T, both[:, :, :3, 1].max(axis=1).T], axis=-1)
    tree.below_range, tree.norms = both[:, :, 3:6].transpose(0, 2, 1, 3), both[:, :, 6]
    score = x[:50] @ x.T
    least, most = np.quantile(score, 0.9, axis=1), np.quantile(score, 0.95, axis=1)
    go = hn.reachable(tree, x[:50], least, most)
    row, at = np.nonzero((score >= least[:, None]) & (score <= most[:, None]))
    assert go[row, leaf[at]].all() and not go.all()


def test_query_over_all_vectors(spark, small_dir):
    rows = [(r["vec_id"], r["label"], r["embedding"]) for r in spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()]
    noisy = [(i, (y + 1) % 10 if y is not None and i % 7 == 0 else y, x) for i, y, x in rows]
    got = sorted(map(tuple, hn.hard_negatives(spark, small_dir).collect()))
    assert got == plain(noisy) and got


def test_empty_table(spark):
    assert hn.mine(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.lit(True)).count() == 0
