"""Gaps filled from the most similar rows, for many requests at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATS = ("mean", "low", "spread")
#: Blocks of a search: cells of the rows with gaps and of the donors, but never fewer rows than this.
GAP_CELLS, DONOR_CELLS, LEAST_ROWS = 200_000, 4_000_000, 2000
#: Up to so many pairs of patterns of missing features, each pattern of the donors has search trees of its own.
PATTERN_PAIRS = 4096


def feature_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per request the mean, least value and range (0 counts as 1) of every feature over the donor rows, as arrays."""
    cells = rows.where("donor").select(*keys, F.posexplode("x").alias("j", "v"))
    spread = F.max("v") - F.min("v")
    each = cells.groupBy(*keys, "j").agg(F.avg("v").alias("mean"), F.min("v").alias("low"), F.when(spread > 0, spread).otherwise(1.0).alias("spread"))
    packed = each.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("j", *STATS))).alias("s"))
    return packed.select(*keys, *(F.col("s")[c].alias(c) for c in STATS))


def with_stats(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    stats = feature_stats(rows, keys)
    return rows.join(stats, list(keys), "left") if keys else rows.crossJoin(F.broadcast(stats))  # one row without keys


def fill_mean(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every gap takes the feature's mean over the donor rows; ``filled`` marks former gaps."""
    known = F.zip_with("x", "mean", lambda v, m: F.coalesce(v, m))
    return with_stats(rows, keys).withColumn("filled", F.transform("x", lambda v: v.isNull())).withColumn("x", known).drop(*STATS)


def _matrix(column: pa.ChunkedArray, n: int) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(n, len(flat) // max(n, 1))


def _boxes(x: np.ndarray, size: int, used: np.ndarray) -> list[np.ndarray]:
    """Row numbers in groups of at most ``size`` rows that miss the same features, as far as possible, and lie close together in the ``used`` ones."""
    seen, filled = ~np.isnan(x), np.nan_to_num(x)
    found, open_ = [], [np.arange(len(x))]
    while open_:
        rows = open_.pop()
        if len(rows) <= size:
            found.append(rows)
            continue
        have = seen[rows].sum(axis=0)
        split = np.minimum(have, len(rows) - have)
        if 4 * split.max() >= size:
            left = seen[rows, split.argmax()]
        else:
            v = filled[rows]
            left = np.zeros(len(rows), bool)
            left[np.argpartition(v[:, np.where(used, np.ptp(v, axis=0), -1.0).argmax()], len(rows) // 2)[: len(rows) // 2]] = True
        open_ += [rows[left], rows[~left]]
    return found


def _bounds(x: np.ndarray, boxes: list[np.ndarray]):
    """Per box the range of every feature, and whether all or any of its rows observe it."""
    order, starts = np.concatenate(boxes), np.r_[0, np.cumsum([len(b) for b in boxes])[:-1]]
    v, seen = x[order], ~np.isnan(x[order])
    low = np.minimum.reduceat(np.where(seen, v, np.inf), starts)
    high = np.maximum.reduceat(np.where(seen, v, -np.inf), starts)
    return low, high, np.logical_and.reduceat(seen, starts), np.logical_or.reduceat(seen, starts)


def nearest_rows(gaps: np.ndarray, donors: np.ndarray, place: np.ndarray, k: int, size: int = 32, asked_size: int = 8):
    """(gap row, feature, distance, donor row) of the ``k`` nearest donors for every missing feature.

    Equally distant donors rank by ``place``.
    """
    # equal rows are equally far from all others: one search serves all gaps, and the first k donors are enough
    gaps, same = np.unique(np.where(np.isnan(gaps), np.inf, gaps), axis=0, return_inverse=True)
    gaps, same = np.where(np.isinf(gaps), np.nan, gaps), same.ravel()
    if len(gaps) and len(_patterns(gaps)[0]) * len(_patterns(donors)[0]) <= PATTERN_PAIRS:
        return _repeat(same, *_search_patterns(gaps, donors, place, k))
    alike = np.unique(np.where(np.isnan(donors), np.inf, donors), axis=0, return_inverse=True)[1].ravel()
    order = np.lexsort((place, alike))
    kept = np.sort(order[np.arange(len(order)) - np.searchsorted(alike[order], alike[order]) < k])
    donors, place = donors[kept], place[kept]
    # rows that observe the same features share boxes made for these; where they are few, boxes over all features do
    masks, kind, count = np.unique(~np.isnan(gaps), axis=0, return_inverse=True, return_counts=True)
    kind = np.where(count[kind.ravel()] >= 8 * size, kind.ravel(), -1)
    found = []
    for i in np.unique(kind):
        rows = np.flatnonzero(kind == i)
        found += [(rows[g], *rest) for g, *rest in _search(gaps[rows], donors, place, k, size, asked_size, masks[i] if i >= 0 else np.ones(gaps.shape[1], bool))]
    if not found:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0), np.zeros(0, int)
    gap, j, distance, donor = (np.concatenate(c) for c in zip(*found))
    return _repeat(same, gap, j, distance, kept[donor])


def _repeat(same: np.ndarray, gap: np.ndarray, j: np.ndarray, distance: np.ndarray, donor: np.ndarray):
    """What was found for distinct rows, for every row; ``same`` has its distinct row."""
    order = np.argsort(gap, kind="stable")
    count = np.bincount(gap, minlength=same.max() + 1)
    first, times = (np.cumsum(count) - count)[same], count[same]
    take = order[np.repeat(first - (np.cumsum(times) - times), times) + np.arange(times.sum())]
    return np.repeat(np.arange(len(same)), times), j[take], distance[take], donor[take]


def _patterns(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct patterns of observed features, and the pattern of every row."""
    seen = ~np.isnan(x)
    codes = np.packbits(seen, axis=1)
    _, first, kind = np.unique(np.ascontiguousarray(codes).view(f"V{codes.shape[1]}").ravel(), return_index=True, return_inverse=True)
    return seen[first], kind.ravel()


def _search_patterns(gaps: np.ndarray, donors: np.ndarray, place: np.ndarray, k: int):
    """Nearest donors by pattern: the features that two patterns share are observed in all their rows, so a plain search tree over these serves them."""
    p = gaps.shape[1]
    by_place = np.argsort(place, kind="stable")
    donors = donors[by_place]
    (mine, kind), (theirs, donor_kind) = _patterns(gaps), _patterns(donors)
    best, who = np.full((len(gaps), p, k), np.inf), np.full((len(gaps), p, k), len(donors))
    for q in np.argsort(-np.bincount(donor_kind), kind="stable"):
        own, shared = donors[donor_kind == q], mine & theirs[q]
        number = np.flatnonzero(donor_kind == q)
        useful = shared.any(axis=1) & (theirs[q] & ~mine).any(axis=1)
        for used in np.unique(shared[useful], axis=0):
            rows = np.flatnonzero((useful & (shared == used).all(axis=1))[kind])
            asked = np.flatnonzero(theirs[q] & ~used)
            scale = p / used.sum()
            limit = best[rows][:, asked, -1].max(axis=1) ** 2 / scale
            square, donor = _nearest_points(own[:, used], gaps[np.ix_(rows, np.flatnonzero(used))], limit, k)
            distance, donor = np.sqrt(scale * square), np.where(np.isfinite(square), number[donor], len(donors))
            at = np.ix_(rows, asked)
            shape = (len(rows), len(asked), k)
            d = np.concatenate([best[at], np.broadcast_to(distance[:, None], shape)], axis=2)
            i = np.concatenate([who[at], np.broadcast_to(donor[:, None], shape)], axis=2)
            order = np.lexsort((i, d), axis=2)[:, :, :k]
            best[at], who[at] = np.take_along_axis(d, order, 2), np.take_along_axis(i, order, 2)
    gap, j, n = np.nonzero(np.isfinite(best))
    return gap, j, best[gap, j, n], by_place[who[gap, j, n]]


def _tree(x: np.ndarray, leaf: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Rows halved along their widest feature down to ``leaf`` rows: the rows of each leaf (len(x): none) and per level the boxes."""
    levels = max(0, int(np.ceil(np.log2(len(x) / leaf))))
    width = -(-len(x) // 2**levels)
    order = np.minimum(np.arange(width * 2**levels), len(x))[None, :]
    points, empty = np.vstack([x, np.full(x.shape[1], np.inf)]), np.vstack([x, np.full(x.shape[1], -np.inf)])
    low, high = x.min(axis=0)[None], x.max(axis=0)[None]
    for _ in range(levels):
        widest = (high - low).argmax(axis=1)[:, None]
        half = order.shape[1] // 2
        value = points[order, widest]
        split = np.argpartition(value, half, axis=1)
        order = np.take_along_axis(order, split, 1).reshape(-1, half)
        middle = np.take_along_axis(value, split[:, half, None], 1)
        low, high = np.repeat(low, 2, axis=0), np.repeat(high, 2, axis=0)
        np.put_along_axis(high[::2], widest, np.minimum(middle, np.take_along_axis(high[::2], widest, 1)), 1)
        np.put_along_axis(low[1::2], widest, middle, 1)
    boxes = [(points[order].min(axis=1), empty[order].max(axis=1))]
    for _ in range(levels):
        low, high = (v.reshape(-1, 2, v.shape[1]) for v in boxes[0])
        boxes.insert(0, (low.min(axis=1), high.max(axis=1)))
    return order, boxes


def _nearest_points(x: np.ndarray, asked: np.ndarray, limit: np.ndarray, k: int, chunk: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances and numbers of the ``k`` nearest rows of ``x`` for every row of ``asked``; infinite where none is within ``limit``.

    Equally distant rows rank by number.
    """
    # of equal rows the first k are enough
    order = np.lexsort(x.T)
    first = np.r_[True, (x[order[1:]] != x[order[:-1]]).any(axis=1)]
    run = np.arange(len(x)) - np.maximum.accumulate(np.where(first, np.arange(len(x)), 0))
    kept = np.sort(order[run < k])
    x = x[kept]
    leaves, boxes = _tree(x, max(16, 2 * k))
    points = np.vstack([x, np.full(x.shape[1], np.inf)])
    squares, numbers = np.full((len(asked), k), np.inf), np.zeros((len(asked), k), int)

    def apart(t: np.ndarray, box: tuple[np.ndarray, np.ndarray], node: np.ndarray) -> np.ndarray:
        return (np.maximum(np.maximum(box[0][node] - t, t - box[1][node]), 0.0) ** 2).sum(axis=1)

    for at in range(0, len(asked), chunk):
        t = asked[at : at + chunk]
        node = np.zeros(len(t), int)
        for box in boxes[1:]:
            node = 2 * node + (apart(t, box, 2 * node + 1) < apart(t, box, 2 * node))
        # rounding keeps equally distant rows equal
        near = np.round(((points[leaves[node]] - t[:, None]) ** 2).sum(axis=2), 12)
        most = limit[at : at + chunk] + 1e-12
        if near.shape[1] >= k:
            most = np.minimum(most, np.partition(near, k - 1, axis=1)[:, k - 1])
        row, node = np.arange(len(t)), np.zeros(len(t), int)
        for box in boxes[1:]:
            row, node = np.repeat(row, 2), np.stack([2 * node, 2 * node + 1], axis=1).ravel()
            close = apart(t[row], box, node) <= most[row] + 1e-12
            row, node = row[close], node[close]
        own = leaves[node]
        near = np.round(((points[own] - t[row][:, None]) ** 2).sum(axis=2), 12)
        i, j = np.nonzero((near <= most[row][:, None]) & (own < len(x)))
        row, near, own = row[i], near[i, j], own[i, j]
        order = np.lexsort((own, near, row))
        row, near, own = row[order], near[order], own[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        row, near, own, rank = (v[rank < k] for v in (row, near, own, rank))
        squares[at + row, rank], numbers[at + row, rank] = near, kept[own]
    return squares, numbers


def _search(gaps: np.ndarray, donors: np.ndarray, place: np.ndarray, k: int, size: int, asked_size: int, used: np.ndarray) -> list[tuple]:
    """Nearest donors box by box.

    The distance between two boxes is a lower bound for their rows, so that a feature's
    search ends as soon as no box left can hold a nearer donor.
    """
    p = gaps.shape[1]
    seen, b = ~np.isnan(donors), np.nan_to_num(donors)
    boxes = _boxes(donors, size, used)
    low, high, all_, any_ = _bounds(donors, boxes)
    own = _boxes(gaps, asked_size, used)
    found = []
    for rows, lo, hi, every, some in zip(own, *_bounds(gaps, own)):
        with np.errstate(invalid="ignore", divide="ignore"):
            apart = np.where(all_ & every, np.maximum(np.maximum(low - hi, lo - high), 0.0), 0.0)
            shared = (any_ & some).sum(axis=1)
            bound = np.where(shared > 0, p / shared * (apart**2).sum(axis=1), np.inf)
        mine = ~np.isnan(gaps[rows])
        a, asked = np.nan_to_num(gaps[rows]), np.flatnonzero(~mine.all(axis=0))
        near = np.flatnonzero(any_[:, asked].any(axis=1) & np.isfinite(bound))
        near = near[np.argsort(bound[near], kind="stable")]
        step, limit = 4, np.full(len(asked), np.inf)
        ids, distance = np.zeros(0, int), np.zeros((len(rows), 0))
        while len(near):
            more = np.concatenate([boxes[i] for i in near[:step]])
            near, step = near[step:], 2 * step
            s, v = seen[more].T.astype(float), b[more].T
            both = mine.astype(float) @ s
            square = (a**2) @ s + mine.astype(float) @ v**2 - 2 * a @ v
            # rounding keeps equally distant donors equal
            square = np.round(np.maximum(square, 0.0), 12)
            with np.errstate(divide="ignore", invalid="ignore"):
                distance = np.hstack([distance, np.where(both > 0, np.sqrt(p / both * square), np.inf)])
            ids = np.r_[ids, more]
            for i, j in enumerate(asked):
                have = distance[np.ix_(~mine[:, j], seen[ids, j])]
                limit[i] = np.partition(have, k - 1, axis=1)[:, k - 1].max() if have.shape[1] >= k else np.inf
            # bounds are squares; those of distances are rounded
            near = near[(any_[near][:, asked] & (bound[near, None] <= limit**2 + 1e-12 * p)).any(axis=1)]
        for j in asked:
            need, have = np.flatnonzero(~mine[:, j]), np.flatnonzero(seen[ids, j])
            if not len(have):
                continue
            d = distance[np.ix_(need, have)]
            last = np.partition(d, min(k, len(have)) - 1, axis=1)[:, min(k, len(have)) - 1]
            row, col = np.nonzero((d <= last[:, None]) & np.isfinite(d))
            order = np.lexsort((place[ids[have[col]]], d[row, col], row))
            row, col = row[order], col[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < k
            row, col = row[best], col[best]
            found.append((rows[need[row]], np.full(len(row), j), d[row, col], ids[have[col]]))
    return found


def _nearest(keys: Sequence[str], k: int):
    """The ``k`` nearest donors of every gap among one block of donors."""

    def search(key: tuple, gaps: pa.Table, donors: pa.Table) -> pa.Table:
        gap, j, distance, donor, value = [np.zeros(0, int)] * 5
        if gaps.num_rows and donors.num_rows:
            names = np.array(donors["entity"].to_pylist(), dtype=object)
            place = np.argsort(np.argsort(names, kind="stable"), kind="stable")
            gap, j, distance, donor = nearest_rows(_matrix(gaps["s"], gaps.num_rows), _matrix(donors["s"], donors.num_rows), place, k)
            value = _matrix(donors["x"], donors.num_rows)[donor, j]
        # one row for each gap, with its donors as a list
        first = np.flatnonzero(np.r_[True, (gap[1:] != gap[:-1]) | (j[1:] != j[:-1])]) if len(gap) else np.zeros(0, int)
        names = donors["entity"].combine_chunks().take(pa.array(donor, pa.int64()))
        near = pa.StructArray.from_arrays([pa.array(distance, pa.float64()), names, pa.array(value, pa.float64())], ["distance", "donor", "value"])
        same = {c: pa.array([v.as_py()] * len(first), v.type) for c, v in zip(keys, key)}
        return pa.table(same | {
            "entity": gaps["entity"].combine_chunks().take(pa.array(gap[first], pa.int64())), "j": pa.array(j[first], pa.int32()),
            "near": pa.ListArray.from_arrays(pa.array(np.r_[first, len(gap)].astype(np.int32)), near),
        })

    return search


def fill_from_neighbours(rows: DataFrame, keys: Sequence[str] = (), k: int = 5, block_rows: int | None = None) -> DataFrame:
    """Fill each gap with the mean raw value of the ``k`` nearest donor rows that have the feature.

    ``rows`` carry the request's keys, ``entity``, ``donor`` and ``x`` (NULL for gaps).
    Distances use values scaled to the donors' range over the features both rows
    observe: sqrt(features / shared * sum of squared differences). Both sides are hashed
    into blocks of ``block_rows``, by default as many as a task holds well; every pair of
    blocks meets in one task, which searches near rows only, and the ``k`` best donors of a
    block go on. Ties go to the lower donor code; a gap without a usable donor takes the
    donors' mean. Adds ``filled`` (former gaps).
    """
    if not keys:
        return fill_from_neighbours(rows.withColumn("_all", F.lit(0)), ["_all"], k, block_rows).drop("_all")
    keys = list(keys)
    scaled = with_stats(rows, keys).withColumn("s", F.zip_with("x", F.arrays_zip("low", "spread"), lambda v, t: (v - t["low"]) / t["spread"]))
    gap = F.exists("x", lambda v: v.isNull())
    sizes = rows.groupBy(*keys).agg(F.count_if(gap).alias("_gaps"), F.count_if("donor").alias("_donors"), F.greatest(F.max(F.size("x")), F.lit(1)).alias("_p"))

    def blocks_of(count: str, cells: int):
        most = F.greatest(F.lit(LEAST_ROWS), F.lit(cells) / F.col("_p")) if block_rows is None else F.lit(block_rows)
        return F.greatest(F.ceil(F.col(count) / most), F.lit(1)).cast("int")

    blocks = sizes.select(*keys, blocks_of("_gaps", GAP_CELLS).alias("_g"), blocks_of("_donors", DONOR_CELLS).alias("_d"))
    scaled = scaled.join(blocks, keys)
    own = F.xxhash64("entity")
    gaps = scaled.where(gap).select(*keys, "entity", "s", F.pmod(own, "_g").cast("int").alias("g"), F.explode(F.expr("sequence(0, _d - 1)")).alias("d"))
    donors = scaled.where("donor").select(*keys, "entity", "s", "x", F.pmod(own, "_d").cast("int").alias("d"), F.explode(F.expr("sequence(0, _g - 1)")).alias("g"))
    donors = donors.select(*(F.col(c).alias(c) for c in donors.columns))  # columns of its own, apart from those of the gaps
    fields = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keys)
    found = (
        gaps.groupBy(*keys, "g", "d").cogroup(donors.groupBy(*keys, "g", "d"))
        .applyInArrow(_nearest(keys, k), fields + "entity string, j int, near array<struct<distance: double, donor: string, value: double>>")
    )
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, k)["value"]
    fills = (
        found.groupBy(*keys, "entity", "j").agg(nearest.alias("v"))
        .groupBy(*keys, "entity").agg(F.map_from_entries(F.collect_list(F.struct("j", (F.aggregate("v", F.lit(0.0), lambda a, v: a + v) / F.size("v")).alias("v")))).alias("_fills"))
    )
    filled = F.transform("x", lambda v, j: F.coalesce(v, F.try_element_at("_fills", j), F.col("mean")[j]))
    out = with_stats(rows, keys).join(fills, [*keys, "entity"], "left")
    return out.withColumn("filled", F.transform("x", lambda v: v.isNull())).withColumn("x", filled).drop("_fills", *STATS)
