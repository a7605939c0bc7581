"""Tree ensembles for many requests at once.

Input rows carry the request's key columns, ``entity``, ``x`` (array<double>
without NULLs), ``label`` (NULL: only to be predicted), ``weight`` and, for
cross-validation, ``fold``. The rows to be predicted travel down the trees
together with the training rows, so no model is stored, joined or collected.

Nodes are grown where their rows are. A node with more cells than fit into a task
(``max_cells``) is split by Spark: one aggregation sums its rows into bins
between sketched quantiles of each feature, and the best boundary sends every row
to its child. As soon as the rows of a node fit, one task grows the whole subtree
below it (:mod:`lacuna.operators.tree_kernel`), trying every cut. Requests of
ordinary size start there, and all their trees and folds grow in a single job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lacuna.functions.quantiles import weighted_quantile
from lacuna.operators.tree_kernel import boost_rows, grow_tree
from lacuna.session import cut_lineage, spread_rows, task_count

MAX_CELLS = 4_000_000
BINS = 128
FULL = -1  # the model that no fold is held out from


def _draws(seed: int, tree: Column) -> Column:
    """How often a bootstrap sample holds a row: Poisson(1) counts from a hash of tree and entity."""
    u = F.pmod(F.xxhash64(F.lit(seed), tree, "entity"), F.lit(1 << 40)) / float(1 << 40)
    below = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return sum((F.when(u >= F.lit(float(c)), 1.0).otherwise(0.0) for c in below), F.lit(0.0))


def _key_fields(df: DataFrame, keys: Sequence[str]) -> str:
    return "".join(f"`{k}` {df.schema[k].dataType.simpleString()}, " for k in keys)


def _arrays(table: pa.Table):
    n = table.num_rows
    flat = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    label = table["label"].to_numpy().astype(float)
    return flat.reshape(n, len(flat) // n), label, table["weight"].to_numpy().astype(float), table["fold"].to_numpy()


def _table(keys: Sequence[str], key: tuple, n: int, columns: dict) -> pa.Table:
    same = {k: pa.array([v.as_py()] * n, v.type) for k, v in zip(keys, key)}
    return pa.table(same | columns)


def _straight(x: np.ndarray, y: np.ndarray, w: np.ndarray, ask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted least-squares values at ``x`` and ``ask``; features are scaled alike first."""
    middle, spread = x.mean(axis=0), x.std(axis=0)
    z, q = ((np.c_[(v - middle) / np.where(spread > 0, spread, 1.0), np.ones(len(v))]) for v in (x, ask))
    root = np.sqrt(w)
    fit = np.linalg.lstsq(z * root[:, None], y * root, rcond=None)[0]
    return z @ fit, q @ fit


def _grow_group(keys: list[str], family: str, depths: Sequence[int | None], seed: int, fitted: bool, gains: bool, alpha: float | None, trend: bool, pooled: bool):
    """Grow what is left of some trees: of all their folds' models, or of one node of one model."""

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        *request, first, held, path, level = key
        draws = table["draws"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
        own = table["weight"].to_numpy().astype(float)
        each = [one(request, pa.scalar(first.as_py() + i, first.type), held, path, level, table, own * draws[:, i]) for i in range(draws.shape[1])]
        if not pooled or len(each) == 1:
            return pa.concat_tables(each)
        # all trees ask the same rows in the same order
        out = [t.filter(pc.equal(t["held"], FULL)) for t in each]
        rest = [t.filter(pc.not_equal(t["held"], FULL)) for t in each]
        if rest[0].num_rows:
            mean = sum(t["values"].combine_chunks().flatten().to_numpy() for t in rest) / len(rest)
            ends = pa.array(np.arange(rest[0].num_rows + 1, dtype=np.int32) * len(depths))
            at = rest[0].schema.get_field_index("values")
            out.append(rest[0].set_column(at, "values", pa.ListArray.from_arrays(ends, pa.array(mean))))
        return pa.concat_tables(out)

    def one(request, tree, held, path, level, table: pa.Table, weight: np.ndarray) -> pa.Table:
        x, label, _, fold = _arrays(table)
        known = ~np.isnan(label)
        residual = table["residual"].to_numpy().astype(float)
        entity, before = table["entity"].combine_chunks(), table["before"].combine_chunks()
        parts = []
        for out in [FULL, *np.unique(fold[known & (fold >= 0)])] if held.as_py() is None else [held.as_py()]:
            if held.as_py() is not None:
                train, asked = known, table["ask"].to_numpy(zero_copy_only=False)
            elif out == FULL:
                train, asked = known, ~known | fitted
            else:
                train, asked = known & (fold != out), fold == out
            ask = np.flatnonzero(asked)
            if not train.any() or not (len(ask) or gains):
                continue
            # a bootstrap sample of few rows can come out empty
            w = np.where(weight > 0, weight, 0.0) if (weight[train] > 0).any() else np.ones(len(weight))
            train = train & (w > 0)
            start = None if family != "etr" else path.as_py() % 2**64 or (seed * 1_000_003 + tree.as_py() * 7919 + 1)
            line, asked_line = _straight(x[train], label[train], w[train], x[ask]) if trend else (0.0, np.zeros(len(ask)))
            values, levels, found = grow_tree(
                x[train], label[train] - line, w[train], x[ask], depths, start, level.as_py(),
                residual[train] if alpha is not None else None, alpha or 0.5,
            )
            values += asked_line[:, None]
            if before.null_count == 0:
                old = before.flatten().to_numpy(zero_copy_only=False).reshape(len(label), -1)[ask]
                values[:, : old.shape[1]] = old
            n = len(ask)
            found = [(lv, f, g) for lv, each in found for f, g in enumerate(each) if g > 0] if gains and out == FULL else []
            m = len(found)
            parts.append(
                _table(keys, request, n + m, {
                    "held": pa.array(np.full(n + m, out, np.int32)),
                    "tree": pa.array(np.full(n + m, tree.as_py(), np.int32)),
                    "entity": pa.concat_arrays([entity.take(pa.array(ask)), pa.nulls(m, entity.type)]),
                    "level": pa.array(np.r_[levels, [f[0] for f in found]].astype(np.int32)),
                    "values": pa.concat_arrays([
                        pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(depths)), pa.array(values.ravel())),
                        pa.nulls(m, pa.list_(pa.float64())),
                    ]),
                    "feature": pa.array([None] * n + [f[1] for f in found], pa.int32()),
                    "gain": pa.array([None] * n + [float(f[2]) for f in found], pa.float64()),
                })
            )
        if parts:
            return pa.concat_tables(parts)
        return _table(keys, request, 0, {
            "held": pa.array([], pa.int32()), "tree": pa.array([], pa.int32()), "entity": pa.array([], entity.type), "level": pa.array([], pa.int32()),
            "values": pa.array([], pa.list_(pa.float64())), "feature": pa.array([], pa.int32()), "gain": pa.array([], pa.float64()),
        })

    return grow


def _cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    cells = F.count(F.lit(1)) * F.greatest(F.max(F.size("x")), F.lit(1))
    return rows.groupBy(*keys).agg(cells.alias("_cells"))


def _large(rows: DataFrame, keys: list[str], max_cells: int) -> DataFrame:
    """Keys whose rows don't fit into one task."""
    return _cells(rows, keys).where(F.col("_cells") > max_cells).select(*keys)


def _together(requests: int, trees: int, tasks: int) -> int:
    """How many trees of a request one task grows: one if requests are few, all if they alone keep all tasks busy."""
    return max(n for n in range(1, trees + 1) if trees % n == 0 and (n == 1 or requests * trees >= n * tasks))


def grow(
    rows: DataFrame,
    keys: Sequence[str] = (),
    family: str = "rfr",
    trees: int = 10,
    depths: Sequence[int | None] = (None,),
    folds: int = 0,
    seed: int = 7,
    fitted: bool = False,
    gains: bool = False,
    alpha: float | None = None,
    trend: bool = False,
    pooled: bool = False,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Predictions of every tree for every row outside its training set, at every depth limit.

    ``family`` is 'rfr' (bootstrap sample, every cut), 'etr' (all rows, random
    thresholds) or 'cart' (all rows, every cut). Besides the model of all rows
    (``held`` -1) one is grown without each of ``folds`` folds. Returns (*keys, held,
    tree, entity, level of the leaf, values in the order of ``depths``); ``fitted``
    adds the training rows themselves, ``gains`` adds rows with a ``feature``, the
    level and the variance reduction of its splits there. With ``alpha`` leaves hold
    that quantile of the column ``residual`` instead of the mean label; ``depths``
    is then a single limit. With ``trend`` trees learn what a straight-line fit leaves over
    (in requests too large for a task, one fit for each node that a task takes over).
    With ``pooled`` held-out rows have the mean of the trees that grow in one task, equally
    many in each task, in place of every tree's value.
    """
    if not keys:
        return grow(rows.withColumn("_all", F.lit(0)), ["_all"], family, trees, depths, folds, seed, fitted, gains, alpha, trend, pooled, max_cells).drop("_all")
    keys = list(keys)
    for name, empty in (("fold", "cast(-1 as int)"), ("residual", "cast(NULL as double)")):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.expr(empty))
    rows = rows.select(*keys, "entity", "x", "label", "weight", F.coalesce("fold", F.lit(FULL)).alias("fold"), "residual")
    sizes = _cells(rows, keys)
    requests, too_large = sizes.agg(F.count(F.lit(1)), F.count_if(F.col("_cells") > max_cells)).first()
    together = _together(requests - too_large, trees, task_count(rows.sparkSession))
    settled: list[DataFrame] = []
    small, nodes = rows, []
    if too_large:
        large = cut_lineage(sizes.where(F.col("_cells") > max_cells).select(*keys))
        small, rest = rows.join(large, keys, "left_anti"), rows.join(large, keys, "left_semi")
        planted = rest.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
        if family == "rfr":
            planted = planted.withColumn("weight", F.col("weight") * _draws(seed, F.col("tree")))
        nodes, settled = _split_large(rest, planted, keys, family, depths, folds, seed, fitted, gains, alpha, max_cells)
        nodes = [n.withColumn("draws", F.array(F.lit(1).cast("tinyint"))) for n in nodes]
    # rows go to a task once for all trees that it grows
    batches = small.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1), F.lit(together))))
    draws = F.array(*((_draws(seed, F.col("tree") + i) if family == "rfr" else F.lit(1)).cast("tinyint") for i in range(together)))
    whole = {"held": "int", "before": "array<double>", "ask": "boolean"}
    ready = batches.withColumn("draws", draws).selectExpr("*", *(f"cast(NULL as {t}) AS {c}" for c, t in whole.items()), "0L AS path", "0 AS level")
    ready = reduce(DataFrame.unionByName, [ready, *nodes])
    schema = _key_fields(rows, keys) + "held int, tree int, entity string, level int, values array<double>, feature int, gain double"
    kernel = _grow_group(keys, family, depths, seed, fitted, gains, alpha, trend, pooled)
    group = [*keys, "tree", "held", "path", "level"]
    grown = spread_rows(ready, *group).groupBy(*group).applyInArrow(kernel, schema)
    return reduce(DataFrame.unionByName, [grown, *settled])


def _cuts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key and feature the sketched quantiles between which large nodes are split."""
    shares = F.array(*(F.lit(i / BINS) for i in range(1, BINS)))
    cells = rows.where("label IS NOT NULL").select(*keys, F.posexplode("x").alias("j", "v"))
    each = cells.groupBy(*keys, "j").agg(F.array_distinct(F.percentile_approx("v", shares, F.lit(10000))).alias("cuts"))
    return each.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("j", "cuts")))["cuts"].alias("cuts"))


def _split_large(rows, planted, keys, family, depths, folds, seed, fitted, gains, alpha, max_cells):
    """Split nodes level by level until their rows fit into a task; returns these nodes and the rows of finished leaves."""
    held = F.explode(F.sequence(F.lit(FULL), F.lit(folds - 1))) if folds else F.lit(FULL)
    out = (F.col("held") != FULL) & (F.col("fold") == F.col("held"))
    ask = F.when(F.col("held") == FULL, F.col("label").isNull() | F.lit(fitted)).otherwise(F.coalesce(out, F.lit(False)))
    bins = F.transform("x", lambda v, j: F.size(F.filter(F.col("cuts")[j], lambda c: c < v)))
    state = (
        planted.join(_cuts(rows, keys), keys, "left")
        .withColumn("b", bins)
        .drop("cuts")
        .withColumn("held", held)
        .withColumn("ask", ask)
        .withColumn("label", F.when(~out & (F.col("weight") > 0), F.col("label")))
        .where("ask OR label IS NOT NULL")
        .withColumn("path", F.xxhash64(F.lit(seed), "tree"))
        .withColumn("before", F.array().cast("array<double>"))
    )
    state = cut_lineage(state)
    node = [*keys, "tree", "held", "path"]
    limits = [math.inf if d is None else d for d in depths]
    ready, settled, level = [], [], 0
    kept = [*keys, "entity", "x", "label", "weight", "fold", "residual", "tree", "held", "path", "before", "ask"]
    while not state.isEmpty():
        train = state.where("label IS NOT NULL")
        nodes = train.groupBy(*node).agg(
            (F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias("mean"), F.min("label").alias("low"), F.max("label").alias("high")
        )
        if level < max(limits):
            cells = train.select(*node, "weight", (F.col("weight") * F.col("label")).alias("wy"), F.posexplode(F.arrays_zip("b", "x")).alias("j", "c"))
            sums = cells.groupBy(*node, "j", F.col("c.b").alias("bin")).agg(
                F.sum("weight").alias("w"), F.sum("wy").alias("wy"), F.min("c.x").alias("first"), F.max("c.x").alias("last")
            )
            by_bin, all_bins = Window.partitionBy(*node, "j").orderBy("bin"), Window.partitionBy(*node, "j")
            run = sums.select(
                *node, "j", "bin", "last", F.lead("first").over(by_bin).alias("next"), F.sum("w").over(by_bin).alias("lw"), F.sum("wy").over(by_bin).alias("ly"),
                F.sum("w").over(all_bins).alias("sw"), F.sum("wy").over(all_bins).alias("sy"), F.min("first").over(all_bins).alias("least"), F.max("last").over(all_bins).alias("most"),
            ).where("next IS NOT NULL")
            cut = F.col("last") + (F.col("next") - F.col("last")) / 2
            if family == "etr":
                u = F.pmod(F.xxhash64(F.lit(seed), "path", "j"), F.lit(1 << 40)) / float(1 << 40)
                drawn = F.col("least") + u * (F.col("most") - F.col("least"))
                run = run.where((F.col("last") <= drawn) & (drawn < F.col("next")))
            gain = (F.col("ly") - F.col("lw") * F.col("sy") / F.col("sw")) ** 2 * F.col("sw") / (F.col("lw") * (F.col("sw") - F.col("lw")))
            best = run.groupBy(*node).agg(
                F.max_by(F.struct("j", F.when(cut < F.col("next"), cut).otherwise(F.col("last")).alias("cut"), gain.alias("gain")), F.struct(gain, -F.col("j"), -F.col("bin"))).alias("s")
            )
            nodes = nodes.join(best, node, "left").withColumn("s", F.when(F.col("low") < F.col("high"), F.col("s")))
        else:
            nodes = nodes.withColumn("s", F.lit(None).cast("struct<j int, cut double, gain double>"))
        nodes = cut_lineage(nodes.select(*node, "mean", "s"))
        if gains:
            found = nodes.where(f"s IS NOT NULL AND held = {FULL}").groupBy(*keys, "held", "tree", F.col("s.j").alias("feature")).agg(F.sum("s.gain").alias("gain"))
            settled.append(found.selectExpr(*keys, "held", "tree", "cast(NULL as string) AS entity", f"{level} AS level", "cast(NULL as array<double>) AS values", "feature", "gain"))
        state = state.join(nodes, node)
        if any(d == level for d in limits):
            state = state.withColumn("before", F.concat("before", F.array_repeat("mean", sum(d == level for d in limits))))
        leaves = state.where("s IS NULL")
        if alpha is not None:
            leaves = leaves.drop("mean").join(weighted_quantile(leaves.where("label IS NOT NULL"), node, "residual", "weight", alpha).withColumnRenamed("quantile", "mean"), node)
            leaves = leaves.withColumn("before", F.array().cast("array<double>"))
        rest = F.concat("before", F.array_repeat("mean", F.lit(len(limits)) - F.size("before")))
        settled.append(cut_lineage(leaves.where("ask").select(*keys, "held", "tree", "entity", F.lit(level).alias("level"), rest.alias("values"), F.lit(None).cast("int").alias("feature"), F.lit(None).cast("double").alias("gain"))))
        side = F.when(F.col("x")[F.col("s.j")] <= F.col("s.cut"), 0).otherwise(1)
        moved = cut_lineage(state.where("s IS NOT NULL").withColumn("path", F.xxhash64("path", side)).drop("mean", "s"))
        level += 1
        still = F.broadcast(cut_lineage(_large(moved, node, max_cells)))  # at most (cells / max_cells) nodes
        ready.append(moved.join(still, node, "left_anti").select(*kept, F.lit(level).alias("level")))
        state = moved.join(still, node, "left_semi")
    return ready, settled


# Boosting --------------------------------------------------------------------


def _boost_group(keys: list[str], settings, rounds: int, rate: float, gains: bool):
    def boost(key: tuple, table: pa.Table) -> pa.Table:
        *request, setting, held = key
        depth, alpha = settings[setting.as_py()]
        x, label, weight, fold = _arrays(table)
        known = ~np.isnan(label)
        train = known & (fold != held.as_py()) if held.as_py() != FULL else known
        ask = np.flatnonzero(~known if held.as_py() == FULL else known & (fold == held.as_py()))
        score, found = np.zeros(0), []
        if train.any():
            score, found = boost_rows(x[train], label[train], weight[train], x[ask], rounds, depth, rate, alpha)
        ask = ask[: len(score)]
        total = sum((g for _, g in found), np.zeros(x.shape[1]))
        pairs = [(f, g) for f, g in enumerate(total) if g > 0] if gains and held.as_py() == FULL else []
        n, m = len(ask), len(pairs)
        entity = table["entity"].combine_chunks()
        return _table(keys, request, n + m, {
            "setting": pa.array(np.full(n + m, setting.as_py(), np.int32)),
            "held": pa.array(np.full(n + m, held.as_py(), np.int32)),
            "entity": pa.concat_arrays([entity.take(pa.array(ask, pa.int64())), pa.nulls(m, entity.type)]),
            "prediction": pa.array([*score, *[None] * m], pa.float64()),
            "feature": pa.array([None] * n + [f for f, _ in pairs], pa.int32()),
            "gain": pa.array([None] * n + [float(g) for _, g in pairs], pa.float64()),
        })

    return boost


def boost(
    rows: DataFrame,
    keys: Sequence[str] = (),
    settings: Sequence[tuple[int | None, float | None]] = ((3, None),),
    rounds: int = 10,
    rate: float = 0.1,
    folds: int = 0,
    gains: bool = False,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Gradient boosting for every request and every setting (depth limit, quantile or None for squared loss).

    Squared loss starts from the weighted mean and adds ``rate`` times a tree fitted
    to the residuals; pinball loss starts from the weighted quantile, fits trees to
    the sign of the residuals and sets each leaf to the quantile of its residuals.
    Returns (*keys, setting, held, entity, prediction), and with ``gains`` rows with
    the total variance reduction of each feature.
    """
    if not keys:
        return boost(rows.withColumn("_all", F.lit(0)), ["_all"], settings, rounds, rate, folds, gains, max_cells).drop("_all")
    keys = list(keys)
    if "fold" not in rows.columns:
        rows = rows.withColumn("fold", F.lit(FULL))
    rows = rows.select(*keys, "entity", "x", "label", "weight", F.coalesce("fold", F.lit(FULL)).alias("fold"))
    large = _large(rows, keys, max_cells)
    schema = _key_fields(rows, keys) + "setting int, held int, entity string, prediction double, feature int, gain double"
    parts, small = [], rows
    if not large.isEmpty():
        large = cut_lineage(large)
        small = rows.join(large, keys, "left_anti")
        parts = [_boost_large(rows.join(large, keys, "left_semi"), keys, i, *s, rounds, rate, folds, gains, max_cells) for i, s in enumerate(settings)]
    spread = small.withColumn("setting", F.explode(F.sequence(F.lit(0), F.lit(len(settings) - 1)))).withColumn(
        "held", F.explode(F.sequence(F.lit(FULL), F.lit(folds - 1))) if folds else F.lit(FULL)
    )
    group = [*keys, "setting", "held"]
    grown = spread_rows(spread, *group).groupBy(*group).applyInArrow(_boost_group(keys, list(settings), rounds, rate, gains), schema)
    return reduce(DataFrame.unionByName, [grown, *parts])


def _boost_large(rows, keys, setting, depth, alpha, rounds, rate, folds, gains, max_cells):
    """One boosting of requests that don't fit into a task: a round grows one tree for each model and moves all scores."""
    model = [*keys, "held"]
    held = F.explode(F.sequence(F.lit(FULL), F.lit(folds - 1))) if folds else F.lit(FULL)
    out = (F.col("held") != FULL) & (F.col("fold") == F.col("held"))
    state = rows.withColumn("held", held).withColumn("ask", F.when(F.col("held") == FULL, F.col("label").isNull()).otherwise(out))
    state = cut_lineage(state.withColumn("label", F.when(~out, F.col("label"))).where("ask OR label IS NOT NULL"))
    train = state.where("label IS NOT NULL")
    if alpha is None:
        start = train.groupBy(*model).agg((F.sum(F.col("weight") * F.col("label")) / F.sum("weight")).alias("score"))
    else:
        start = weighted_quantile(train, model, "label", "weight", alpha).withColumnRenamed("quantile", "score")
    state, found = state.join(start, model), []
    for _ in range(rounds):
        rest = F.col("label") - F.col("score")
        target = rest if alpha is None else F.when(rest > 0, alpha).when(rest <= 0, alpha - 1.0)
        fit = state.select(*model, "entity", "x", "weight", target.alias("label"), rest.alias("residual"))
        grown = cut_lineage(grow(fit.withColumnRenamed("held", "_model"), [*keys, "_model"], "cart", 1, (depth,), fitted=True, gains=gains, alpha=alpha, max_cells=max_cells))
        step = grown.where("entity IS NOT NULL").select(*keys, F.col("_model").alias("held"), "entity", F.col("values")[0].alias("step"))
        state = cut_lineage(state.join(step, [*model, "entity"]).withColumn("score", F.col("score") + rate * F.col("step")).drop("step"))
        found.append(grown.where(f"feature IS NOT NULL AND _model = {FULL}").select(*keys, "feature", "gain"))
    scores = state.where("ask").select(*keys, F.lit(setting).alias("setting"), "held", "entity", F.col("score").alias("prediction"), F.lit(None).cast("int").alias("feature"), F.lit(None).cast("double").alias("gain"))
    if gains and found:
        total = reduce(DataFrame.unionByName, found).groupBy(*keys, "feature").agg(F.sum("gain").alias("gain"))
        scores = scores.unionByName(total.select(*keys, F.lit(setting).alias("setting"), F.lit(FULL).alias("held"), F.lit(None).cast("string").alias("entity"), F.lit(None).cast("double").alias("prediction"), "feature", "gain"))
    return scores
