"""Growing one regression tree over rows that fit into a task.

Trees grow level by level, all open nodes of a level at once. Labels are
centred on their node before sums are formed, so that a node of small values
keeps its precision beside a node of large ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def uniform(path: np.ndarray, features: int) -> np.ndarray:
    """A number in [0, 1) for every (feature, node), hashed from the node's path."""
    with np.errstate(over="ignore"):
        return _mix(path[None, :] + np.arange(1, features + 1, dtype=np.uint64)[:, None]) / 2.0**64


def _mix(h: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


def _starts(node: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, node[1:] != node[:-1]])


def _within(run: np.ndarray, starts: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Running sums that begin anew at every node."""
    before = np.where(starts > 0, run[:, starts - 1], 0.0)
    run -= np.repeat(before, count, axis=1)
    return run


def _best_cuts(v, starts, count, w, wy, sw):
    """Per node the cut between two neighbouring values that reduces the variance most."""
    cw, cy = (_within(np.cumsum(c, axis=1), starts, count) for c in (w, wy))
    gain = np.full(v.shape, -1.0)
    cut = v[:, 1:] > v[:, :-1]
    cut[:, starts[1:] - 1] = False
    total = np.broadcast_to(np.repeat(sw, count), v.shape)[:, :-1][cut]
    left = cw[:, :-1][cut]
    gain[:, :-1][cut] = cy[:, :-1][cut] ** 2 * total / (left * np.maximum(total - left, 1e-300))
    best = np.maximum.reduceat(gain, starts, axis=1)
    top = best.max(axis=0)
    # cuts that differ by rounding alone count as ties: the first feature and the lowest cut win
    near = top - np.abs(top) * 1e-10
    j = (best >= near).argmax(axis=0)
    places = np.arange(v.shape[1])
    hit = gain[np.repeat(j, count), places] >= np.repeat(near, count)
    at = np.minimum.reduceat(np.where(hit, places, len(places)), starts)
    low, high = v[j, at], v[j, np.minimum(at + 1, len(places) - 1)]
    middle = low + (high - low) / 2
    return j, np.where(middle < high, middle, low), top


def _random_cuts(v, starts, count, w, wy, sw, path):
    """Per node the best of one random threshold for each feature."""
    low, high = np.minimum.reduceat(v, starts, axis=1), np.maximum.reduceat(v, starts, axis=1)
    cut = low + uniform(path, len(v)) * (high - low)
    cut = np.where(cut < high, cut, low)
    left = v <= np.repeat(cut, count, axis=1)
    lw, ly = np.add.reduceat(w * left, starts, axis=1), np.add.reduceat(wy * left, starts, axis=1)
    gain = np.where(high > low, ly**2 * sw / (np.maximum(lw, 1e-300) * np.maximum(sw - lw, 1e-300)), -1.0)
    j = gain.argmax(axis=0)
    nodes = np.arange(len(j))
    return j, cut[j, nodes], gain[j, nodes]


def leaf_quantiles(leaf: np.ndarray, value: np.ndarray, weight: np.ndarray, alpha: float) -> np.ndarray:
    """Per leaf 0, 1, ... the least value at which the leaf's weight reaches the share ``alpha``."""
    order = np.lexsort((value, leaf))
    leaf, value, weight = leaf[order], value[order], weight[order]
    starts = _starts(leaf)
    total = np.add.reduceat(weight, starts)
    run = np.cumsum(weight)
    run -= (run[starts] - weight[starts])[np.searchsorted(starts, np.arange(len(leaf)), "right") - 1]
    seg = np.searchsorted(starts, np.arange(len(leaf)), "right") - 1
    reached = run >= alpha * total[seg] * (1 - 1e-12)
    first = np.minimum.reduceat(np.where(reached, np.arange(len(leaf)), len(leaf)), starts)
    last = np.r_[starts[1:], len(leaf)] - 1
    out = np.zeros(int(leaf[-1]) + 1)
    out[leaf[starts]] = value[np.minimum(first, last)]
    return out


def _kept(nodes: np.ndarray, count: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """Columns of rows that lie node by node, without the rows of other ``nodes``."""
    if nodes.all():
        return columns
    rows = np.flatnonzero(np.repeat(nodes, count))
    return tuple(c.take(rows, axis=1) for c in columns)


def sorted_rows(x: np.ndarray) -> np.ndarray:
    """The row numbers of ``x`` in the order of each feature."""
    return np.argsort(np.ascontiguousarray(x.T), axis=1, kind="stable").astype(np.int32)


def grow_tree(
    x: np.ndarray,
    y: np.ndarray,
    w: np.ndarray,
    ask: np.ndarray,
    depths: Sequence[int | None],
    path: int | None = None,
    level: int = 0,
    residual: np.ndarray | None = None,
    alpha: float = 0.5,
    order: np.ndarray | None = None,
):
    """Grow a tree on (x, y, w) and read off the rows ``ask`` at each depth limit; None is unlimited.

    With ``path`` thresholds are random (extremely randomised trees), otherwise
    every cut is tried. A tree cut off at some depth is the tree grown with that
    limit, so one growth serves all limits. Leaves hold their weighted mean, or
    the weighted ``alpha`` quantile of ``residual`` where that is given. ``order``
    has the :func:`sorted_rows` of ``x`` for callers that grow many trees on it. Returns
    (values per row and limit, leaf level per row, [(level, gain per feature)]).
    """
    n, p = x.shape
    limits = [np.inf if d is None else d for d in depths]
    values = np.full((len(ask), len(limits)), np.nan)
    levels = np.zeros(len(ask), dtype=np.int32)
    gains: list[tuple[int, np.ndarray]] = []
    leaf, asked_leaf, leaves = np.zeros(n, dtype=np.int64), np.zeros(len(ask), dtype=np.int64), 0
    # Open rows lie node by node: in each feature's order where every cut is tried, else in one order for all.
    # Their values, weights and labels lie alike, so that a level reads memory in sequence.
    v = np.ascontiguousarray(x.T)
    if path is None and p:
        order = sorted_rows(x) if order is None else order
        v = np.take_along_axis(v, order, 1)
    else:
        order = np.arange(n, dtype=np.int32)[None, :]
    wo, yo = w[order], y[order]
    count, asked = np.array([n]), np.zeros(len(ask), dtype=np.int64)
    paths = np.array([path or 0], dtype=np.uint64)
    right = np.zeros(n, dtype=bool)
    while True:
        rows, size = order[0], count
        starts = np.cumsum(count) - count
        low, high = np.minimum.reduceat(yo[0], starts), np.maximum.reduceat(yo[0], starts)
        sw = np.add.reduceat(wo[0], starts)
        mean = np.clip(np.add.reduceat(wo[0] * yo[0], starts) / sw, low, high)
        live = np.flatnonzero(asked >= 0)
        for i, limit in enumerate(limits):
            if limit == level:
                values[live, i] = mean[asked[live]]
        split = (high > low) & (level < max(limits)) & (p > 0)
        j, cut = np.zeros(len(starts), dtype=np.int64), np.zeros(len(starts))
        if split.any():
            ids = np.flatnonzero(split)
            order, v, wo, yo = _kept(split, count, order, v, wo, yo)
            count = count[ids]
            first = np.cumsum(count) - count
            wy = wo * (yo - np.repeat(mean[ids], count))
            if path is None:
                found = _best_cuts(v, first, count, wo, wy, sw[ids])
            else:
                found = _random_cuts(v, first, count, wo[0], wy[0], sw[ids], paths[ids])
            j[ids], cut[ids], gain = found
            split[ids] = gain >= 0
            gains.append((level, np.bincount(found[0][gain >= 0], gain[gain >= 0], minlength=p)))
            order, v, wo, yo = _kept(gain >= 0, count, order, v, wo, yo)
            count = count[gain >= 0]
        # rows of finished nodes
        done = live[~split[asked[live]]]
        for i, limit in enumerate(limits):
            if limit > level:
                values[done, i] = mean[asked[done]]
        levels[done] = level
        number = leaves + np.cumsum(~split) - 1
        leaves += int((~split).sum())
        asked_leaf[done] = number[asked[done]]
        if residual is not None:
            closed = np.repeat(~split, size)
            leaf[rows[closed]] = np.repeat(number, size)[closed]
        asked[done] = -1
        if not split.any():
            break
        # rows of split nodes move to their child, in the order they had
        best, places = np.repeat(j[split], count), np.arange(order.shape[1])
        above = v[best, places] > np.repeat(cut[split], count)
        right[order[best if len(order) > 1 else 0, places]] = above
        ups = np.add.reduceat(above, np.cumsum(count) - count, dtype=np.int64)
        count = np.stack([count - ups, ups], axis=1).ravel()
        upper = np.repeat(np.arange(len(count)) % 2 == 1, count)
        side = right[order]
        move = np.empty(order.shape, dtype=np.int64)
        move[:, np.flatnonzero(~upper)] = np.flatnonzero(~side).reshape(len(order), -1)
        move[:, np.flatnonzero(upper)] = np.flatnonzero(side).reshape(len(order), -1)
        order, wo, yo = (c.take(move) for c in (order, wo, yo))
        v = v.take(move) if len(move) == len(v) else v.take(move[0], axis=1)
        live = np.flatnonzero(asked >= 0)
        node = asked[live]
        child = 2 * (np.cumsum(split) - 1)
        asked[live] = child[node] + (ask[live, j[node]] > cut[node])
        if path is not None:
            with np.errstate(over="ignore"):
                kept = paths[split] * np.uint64(2)
                paths = _mix(np.stack([kept, kept + np.uint64(1)], axis=1).ravel() + np.uint64(0x9E3779B97F4A7C15))
        level += 1
    if residual is not None:
        values[:, 0] = leaf_quantiles(leaf, residual, w, alpha)[asked_leaf]
    return values, levels, gains


def boost_rows(
    x: np.ndarray, y: np.ndarray, w: np.ndarray, ask: np.ndarray, rounds: int, depth: int | None, rate: float, alpha: float | None
):
    """Gradient boosting from the weighted mean, or from the ``alpha`` quantile under pinball loss; scores of ``ask``."""
    if alpha is None:
        start = float(np.clip(np.average(y, weights=w), y.min(), y.max()))
    else:
        start = float(leaf_quantiles(np.zeros(len(y), dtype=np.int64), y, w, alpha)[0])
    both, order = np.vstack([x, ask]), sorted_rows(x)
    score = np.full(len(both), start)
    gains: list[tuple[int, np.ndarray]] = []
    for _ in range(rounds):
        rest = y - score[: len(y)]
        if alpha is None:
            step, _, gain = grow_tree(x, rest, w, both, (depth,), order=order)
        else:
            step, _, gain = grow_tree(x, np.where(rest > 0, alpha, alpha - 1.0), w, both, (depth,), residual=rest, alpha=alpha, order=order)
        score += rate * step[:, 0]
        gains += gain
    return score[len(y):], gains
