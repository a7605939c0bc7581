"""Hard negatives for contrastive training: rows of another label that score nearly as high as a true match.

A score is the integer inner product of two vectors, so a range of scores is an
annulus around the anchor. Rows lie in a two-level multiway tree: a bounded sample
gives the split points, every row belongs to its nearest one, and each split point keeps
the range of its distances to the rows below each sibling. A branch whose ranges
cannot meet the annulus is passed over; leaves are searched in full, in blocks of bounded
size, so that results are exact whatever the tree looks like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.session import work_dir, write_stage

SAMPLE = 8192
LEAF = 8192
BLOCK = 32768
ANCHORS = 8192
AT_ONCE = 256


@dataclass
class Tree:
    """Split points of both levels, and for (split point, sibling) the least and greatest distance to the rows below."""

    top: np.ndarray  # m, d
    below: np.ndarray  # m, m, d
    top_range: np.ndarray | None = None  # m, m, 2
    below_range: np.ndarray | None = None  # m, m, m, 2
    norms: np.ndarray | None = None  # m, m, 2: squared lengths


def _vectors(column, dims: int) -> np.ndarray:
    """Components as integers; shorter vectors end in zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, size = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    if len(flat) == len(column) * dims:
        return np.floor(256.0 * flat.astype(float)).reshape(len(column), dims)
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < size[:, None]] = np.floor(256.0 * flat.astype(float))
    return out


def _distance(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    square = (x**2).sum(axis=1)[:, None] + (points**2).sum(axis=1) - 2 * x @ points.T
    return np.sqrt(np.maximum(square, 0.0))


def _spread(x: np.ndarray, m: int) -> np.ndarray:
    """``m`` split points far from one another; fewer distinct rows repeat."""
    chosen, gap = [0], _distance(x, x[:1])[:, 0]
    for _ in range(m - 1):
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distance(x, x[chosen[-1:]])[:, 0])
    return x[chosen]


def plant(sample: np.ndarray, m: int) -> Tree:
    top = _spread(sample, m)
    near = _distance(sample, top).argmin(axis=1)
    return Tree(top, np.stack([_spread(sample[near == i] if (near == i).any() else top[i : i + 1], m) for i in range(m)]))


def leaves(tree: Tree, x: np.ndarray) -> np.ndarray:
    m = len(tree.top)
    branch, leaf = _distance(x, tree.top).argmin(axis=1), np.zeros(len(x), np.int64)
    for i in np.unique(branch):
        own = branch == i
        leaf[own] = i * m + _distance(x[own], tree.below[i]).argmin(axis=1)
    return leaf


def reachable(tree: Tree, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which leaves may hold a row whose score with ``x`` lies between ``low`` and ``high``: rows by leaves."""
    m, own = len(tree.top), (x**2).sum(axis=1)[:, None, None]
    # the annulus of distances; half a unit covers rounding
    inner = np.sqrt(np.maximum(tree.norms[..., 0] + own - 2 * high[:, None, None], 0.0)) - 0.5
    outer = np.sqrt(np.maximum(tree.norms[..., 1] + own - 2 * low[:, None, None], 0.0)) + 0.5
    open_ = np.broadcast_to(tree.norms[..., 0] <= tree.norms[..., 1], inner.shape) & (outer >= 0.5) & (low <= high)[:, None, None]

    def meets(to_points, ranges, inner, outer):
        """By the triangle inequality over every split point: (rows, points) and (points, siblings, 2) to (rows, siblings)."""
        near = np.maximum(to_points[:, :, None] - ranges[None, ..., 1], ranges[None, ..., 0] - to_points[:, :, None]).max(axis=1)
        far = (to_points[:, :, None] + ranges[None, ..., 1]).min(axis=1)
        return (near <= outer) & (far >= inner)

    branch = meets(_distance(x, tree.top), tree.top_range, inner.min(axis=2), outer.max(axis=2))
    out = np.zeros((len(x), m, m), bool)
    for i in range(m):
        go = np.flatnonzero(branch[:, i])
        if len(go):
            out[go, i] = open_[go, i] & meets(_distance(x[go], tree.below[i]), tree.below_range[i], inner[go, i], outer[go, i])
    return out.reshape(len(x), m * m)


def best_scores(score: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the ``k`` highest allowed scores of every row; ties by smaller id."""
    masked = np.where(allowed, score, -np.inf)
    k = min(k, score.shape[1])
    limit = -np.partition(-masked, k - 1, axis=1)[:, k - 1]
    row, at = np.nonzero(allowed & (masked >= limit[:, None]))
    order = np.lexsort((ids[at], -masked[row, at], row))
    row, at = row[order], at[order]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], at[keep]


def _ranges(tree: Tree, dims: int):
    m = len(tree.top)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        low, high = np.full((m * m, 2 * m + 1), np.inf), np.full((m * m, 2 * m + 1), -np.inf)
        for batch in batches:
            x, leaf = _vectors(batch["embedding"], dims), batch["leaf"].to_numpy()
            for i in np.unique(leaf):
                own = x[leaf == i]
                each = np.c_[_distance(own, tree.top), _distance(own, tree.below[i // m]), (own**2).sum(axis=1)]
                low[i], high[i] = np.minimum(low[i], each.min(axis=0)), np.maximum(high[i], each.max(axis=0))
        used = np.flatnonzero(low[:, 0] < np.inf)
        yield pa.record_batch({"leaf": pa.array(used), "low": pa.array(low[used].tolist(), pa.list_(pa.float64())), "high": pa.array(high[used].tolist(), pa.list_(pa.float64()))})

    return measure


def _measure(tree: Tree, placed: DataFrame, dims: int) -> None:
    """Fill in the tree's ranges from all rows; one row per leaf and task comes back."""
    m = len(tree.top)
    low, high = np.full((m * m, 2 * m + 1), np.inf), np.full((m * m, 2 * m + 1), -np.inf)
    size = 2 * m + 1
    parts = placed.select("embedding", "leaf").mapInArrow(_ranges(tree, dims), "leaf long, low array<double>, high array<double>")
    ends = parts.groupBy("leaf").agg(F.array(*(F.min(F.col("low")[i]) for i in range(size))).alias("low"), F.array(*(F.max(F.col("high")[i]) for i in range(size))).alias("high"))
    for r in ends.collect():
        low[r["leaf"]], high[r["leaf"]] = r["low"], r["high"]
    both = np.stack([low, high], axis=-1).reshape(m, m, size, 2)
    tree.top_range = np.stack([both[:, :, :m, 0].min(axis=1).T, both[:, :, :m, 1].max(axis=1).T], axis=-1)
    tree.below_range = both[:, :, m : 2 * m].transpose(0, 2, 1, 3)
    tree.norms = both[:, :, 2 * m]


def _visits(tree: Tree, dims: int, known: tuple[np.ndarray, np.ndarray, np.ndarray] | None, positives: int):
    """Leaves to search for each anchor: for matches that beat the sample's, or for the windows ``low`` to ``high``."""

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, AT_ONCE):
                own = batch.slice(start, AT_ONCE)
                x, ids, label = _vectors(own["embedding"], dims), own["vec_id"].to_numpy(), own["label"].to_numpy()
                if known is not None:
                    score = x @ known[0].T
                    masked = np.where((known[1] == label[:, None]) & (known[2] != ids[:, None]), score, -np.inf)
                    k = min(positives, masked.shape[1])
                    least = -np.partition(-masked, k - 1, axis=1)[:, k - 1] if k == positives else np.full(len(x), -np.inf)
                    go = reachable(tree, x, least, np.full(len(x), np.inf))
                else:
                    go = np.zeros((len(x), len(tree.top) ** 2), bool)
                    match = own["matches"]
                    size = match.value_lengths().to_numpy(zero_copy_only=False)
                    low, high = (match.flatten().field(f).to_numpy().astype(float) for f in ("low", "high"))
                    row = np.repeat(np.arange(len(x)), size)
                    hit = reachable(tree, x[row], low, high)
                    np.logical_or.at(go, row, hit)
                at, leaf = np.nonzero(go)
                yield pa.record_batch({**{c: own[c].take(pa.array(at)) for c in own.schema.names}, "leaf": pa.array(leaf)})

    return visit


def _search(dims: int, positives: int, negatives: int, windows: bool):
    """Best rows of one block for every anchor that visits it."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if anchors.num_rows and rows.num_rows:
            y, ids, labels = _vectors(rows["embedding"], dims), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for start in range(0, anchors.num_rows, AT_ONCE):
                own = anchors.slice(start, AT_ONCE)
                anchor, label = own["vec_id"].to_numpy(), own["label"].to_numpy()
                score = _vectors(own["embedding"], dims) @ y.T
                same = labels == label[:, None]
                if not windows:
                    row, at = best_scores(score, same & (ids != anchor[:, None]), ids, positives)
                    out.append((anchor[row], np.zeros(len(row), np.int64), ids[at], score[row, at]))
                    continue
                match = own["matches"].combine_chunks()
                size = match.value_lengths().to_numpy(zero_copy_only=False)
                first = np.r_[0, np.cumsum(size)[:-1]]
                match_id, low, high = (match.flatten().field(f).to_numpy() for f in ("id", "low", "high"))
                for turn in range(int(size.max(initial=0))):
                    has = np.flatnonzero(size > turn)
                    m = first[has] + turn
                    inside = ~same[has] & (score[has] >= low[m][:, None]) & (score[has] <= high[m][:, None])
                    row, at = best_scores(score[has], inside, ids, negatives)
                    out.append((anchor[has][row], match_id[m][row], ids[at], score[has[row], at]))
        anchor, match_id, found, score = (np.concatenate(c) for c in zip(*out)) if out else [np.zeros(0)] * 4
        return pa.table({c: pa.array(v.astype(np.int64)) for c, v in (("anchor_id", anchor), ("match_id", match_id), ("found_id", found), ("score", score))})

    return search


FOUND = "anchor_id long, match_id long, found_id long, score long"


def _blocks(visits: DataFrame, rows: DataFrame, n_rows: int, n_anchors: int, kernel) -> DataFrame:
    """Meet anchors and the rows of the leaves they visit, in pairs of blocks of bounded size."""
    parts, chunks = -(-n_rows // BLOCK), -(-n_anchors // ANCHORS)
    part, chunk = F.pmod(F.xxhash64("vec_id"), F.lit(parts)), F.pmod(F.xxhash64("vec_id"), F.lit(chunks))
    every = {n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in (parts, chunks)}
    left = visits.withColumn("chunk", chunk).withColumn("part", every[parts] if parts > 1 else F.lit(0).cast("long"))
    right = rows.withColumn("part", part).withColumn("chunk", every[chunks] if chunks > 1 else F.lit(0).cast("long"))
    right = right.select(*(F.col(c).alias(c) for c in right.columns))  # columns of its own, apart from those of the anchors
    return left.groupBy("leaf", "part", "chunk").cogroup(right.groupBy("leaf", "part", "chunk")).applyInArrow(kernel, FOUND)


def mine(rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """Hard negatives of every anchor and each of its best matches of the same label.

    ``rows`` hold ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` is a condition on them.
    Scores of negatives lie between ``low`` and ``high`` percent of the match's; higher ones
    come first, ties by smaller id. Rows with a missing id, label or vector, or a component
    that is missing or not finite, take no part; of rows with the same id the least
    (label, vector) counts; short vectors end in zeros.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "hard-negatives")
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    used = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(sound)
    used = used.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "embedding")).alias("r")).select("vec_id", "r.*")
    used = write_stage(used, f"{folder}/rows")
    total = used.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("d"), F.count_if(is_anchor).alias("anchors")).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not total["anchors"]:
        return spark.createDataFrame([], schema)
    dims = max(total["d"], 1)
    sample = used.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    points = _vectors(sample["embedding"], dims)
    tree = plant(points, int(np.clip(np.ceil(np.sqrt(total["n"] / LEAF)), 2, 32)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(leaves(tree, _vectors(batch["embedding"], dims))))

    fields = f"vec_id long, label long, embedding {used.schema['embedding'].dataType.simpleString()}"
    placed = write_stage(used.mapInArrow(place, f"{fields}, leaf long"), f"{folder}/leaves")
    _measure(tree, placed, dims)
    anchors = placed.where(is_anchor).select("vec_id", "label", "embedding")
    known = (points, sample["label"].to_numpy(), sample["vec_id"].to_numpy())
    visits = anchors.mapInArrow(_visits(tree, dims, known, positives), f"{fields}, leaf long")
    found = _blocks(visits, placed, total["n"], total["anchors"], _search(dims, positives, negatives, False))
    nearest = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("found_id").alias("id")))), 1, positives)
    # scores s with low * match <= 100 * s <= high * match, as whole numbers
    least, most = (lambda m: F.ceil(-m["s"] * low / F.lit(100))), (lambda m: F.floor(-m["s"] * high / F.lit(100)))
    window = F.transform("m", lambda m: F.struct(m["id"].alias("id"), (-m["s"]).alias("score"), least(m).cast("long").alias("low"), most(m).cast("long").alias("high")))
    matches = write_stage(found.groupBy(F.col("anchor_id").alias("vec_id")).agg(nearest.alias("m")).select("vec_id", window.alias("matches")), f"{folder}/matches")
    asked = anchors.join(matches, "vec_id")
    more = f"{fields}, matches array<struct<id: long, score: long, low: long, high: long>>"
    visits = asked.select("vec_id", "label", "embedding", "matches").mapInArrow(_visits(tree, dims, None, positives), f"{more}, leaf long")
    found = _blocks(visits, placed, total["n"], total["anchors"], _search(dims, positives, negatives, True))
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), F.col("found_id").alias("id")))), 1, negatives)
    ranked = found.groupBy("anchor_id", F.col("match_id").alias("positive_id")).agg(best.alias("b")).select("anchor_id", "positive_id", F.posexplode("b").alias("at", "b"))
    scores = matches.select(F.col("vec_id").alias("anchor_id"), F.inline("matches")).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return ranked.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias("negative_id"), "positive_score", (-F.col("b.s")).alias("negative_score")
    )


def hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every 50th vector; every seventh vector carries the next label, as noisy labels do."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(rows.select("vec_id", label.alias("label"), "embedding"), F.col("vec_id") % 50 == 0)
