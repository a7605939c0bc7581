"""SimHash near-duplicates by multi-index hashing.

A document's 64-bit fingerprint takes each bit from the majority of its word
shingles' hashes. Fingerprints within four bits of each other must agree on one
of three segments up to a small distance (1, 1 and 0 bits: if they exceeded all
three, they would differ in five bits or more). So every fingerprint is filed
under its own segment values, looks up the values in the small Hamming ball
around them, and the full distance of whatever it meets there is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm.components import connected_components
from lacuna.session import cut_lineage

MAX_BITS = 4
#: (lowest bit, width, radius of the ball looked up) of each segment.
SEGMENTS = ((0, 22, 1), (22, 22, 1), (44, 20, 0))
#: Buckets with more rows are linked through shared midpoints instead of by comparison.
LARGE_BUCKET = 8192
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    if len(words) <= shingle:
        grams, n = [b" ".join(words)], 1
    else:
        grams, n = map(b" ".join, zip(*(words[k:] for k in range(shingle)))), len(words) - shingle + 1
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, grams, repeat(42)), np.uint64, n)
    places = hashes.view(np.uint8).reshape(n, 8) + np.arange(0, 2048, 256, dtype=np.int64)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits((2 * counts.ravel() > n), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """Add ``fingerprint``: the SimHash as a signed long."""

    def kernel(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            marks = np.fromiter((fingerprint(t, shingle) for t in batch), np.uint64, len(batch))
            yield pd.Series(marks.view(np.int64))

    return docs.withColumn("fingerprint", F.pandas_udf(kernel, "long")("text"))


def _segment_rows(prints: DataFrame) -> DataFrame:
    """File each (fp, node) under its segment values and under the ball values it looks up.

    A lookup only sets bits that are 0, so two values one bit apart meet exactly once.
    """
    probes = [
        F.struct(F.lit(k).alias("k"), F.lit(low).alias("low"), F.lit((1 << width) - 1).cast("long").alias("mask"), F.lit(flip).cast("long").alias("flip"))
        for k, (low, width, radius) in enumerate(SEGMENTS)
        for flip in [0, *(1 << b for b in range(width if radius else 0))]
    ]
    rows = prints.withColumn("p", F.explode(F.array(*probes)))
    value = F.expr("shiftright(fp, p.low) & p.mask")
    return rows.where(value.bitwiseAND(F.col("p.flip")) == 0).select(
        (F.shiftleft(F.col("p.k").cast("long"), 32) + value.bitwiseOR(F.col("p.flip"))).alias("bucket"),
        (F.col("p.flip") == 0).alias("filed"), "fp", "node",
    )


def _unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes of a[i] and b[i]; labels stay the least row of their class."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return label
        np.minimum.at(label, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(label, flat := label[label]):
            label = flat


def bucket_links(bucket: np.ndarray, filed: np.ndarray, fp: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs that span every class of close fingerprints within each bucket; rows are sorted by bucket."""
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.array([], int)
    sizes = np.diff(np.r_[starts, len(bucket)])
    left, right = [], []
    crowded = np.repeat(sizes > 64, sizes)
    rows = np.flatnonzero(~crowded)
    step = 1
    while len(rows := rows[rows + step < len(bucket)]):
        rows = rows[bucket[rows] == bucket[rows + step]]
        near = (filed[rows] | filed[rows + step]) & (np.bitwise_count(fp[rows] ^ fp[rows + step]) <= max_bits)
        left.append(rows[near])
        right.append(rows[near] + step)
        step += 1
    for start, size in zip(starts[sizes > 64], sizes[sizes > 64]):
        own, use = fp[start : start + size], filed[start : start + size]
        label = np.arange(size)
        for step in range(1, size):
            near = np.flatnonzero((label[:-step] != label[step:]) & (np.bitwise_count(own[:-step] ^ own[step:]) <= max_bits) & (use[:-step] | use[step:]))
            if len(near):
                label = _unite(label, near, near + step)
        linked = np.flatnonzero(label != np.arange(size))
        left.append(start + linked)
        right.append(start + label[linked])
    empty = [np.array([], int)]
    return np.concatenate(left or empty), np.concatenate(right or empty)


def _compare(rows: DataFrame) -> DataFrame:
    """Edges within buckets; whole buckets stay in one partition and are compared batch by batch."""

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None

        def edges(part: pd.DataFrame) -> pd.DataFrame:
            node = part["node"].to_numpy()
            a, b = bucket_links(part["bucket"].to_numpy(), part["filed"].to_numpy(), part["fp"].to_numpy().view(np.uint64))
            return pd.DataFrame({"a": node[a], "b": node[b]})

        for batch in batches:
            part = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            last = int(np.searchsorted(part["bucket"].to_numpy(), part["bucket"].iloc[-1])) if len(part) else 0
            rest = part.iloc[last:]
            if last:
                yield edges(part.iloc[:last])
        if rest is not None and len(rest):
            yield edges(rest)

    return rows.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(kernel, "a long, b long")


def _midpoint_links(prints: DataFrame) -> DataFrame:
    """Edges that connect all fingerprints within four bits, at fixed cost for each fingerprint.

    Two fingerprints are within four bits exactly if some 64-bit value is within
    two bits of both, so linking each to the least one around that value suffices.
    """
    ones = [1 << b for b in range(64)]
    flips = [0, *ones, *(x | y for i, x in enumerate(ones) for y in ones[:i])]
    signed = np.array(flips, np.uint64).view(np.int64)
    balls = prints.select("node", F.col("fp"), F.explode(F.array(*(F.lit(int(x)) for x in signed))).alias("flip"))
    around = balls.select("node", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    least = around.groupBy("middle").agg(F.min("node").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return around.join(least, "middle").select(F.col("node").alias("a"), "b").where("a != b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id, the least doc_id reachable over links of up to four bits.

    Equal fingerprints are one node, so copies never multiply. Texts without
    words share fingerprint zero and are linked like any other. Rows whose id is
    NULL keep their row and do not serve as a component's name unless nothing
    else can; repeated rows each keep their own row.
    """
    marked = cut_lineage(with_fingerprints(docs.select("doc_id", "text"), shingle).select("doc_id", "fingerprint"))
    prints = marked.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("node")).where("node IS NOT NULL")
    # one id may stand on several rows with different texts: those fingerprints then share a node
    rows = cut_lineage(_segment_rows(prints))
    large = rows.groupBy("bucket").count().where(F.col("count") > LARGE_BUCKET).select("bucket")
    large = cut_lineage(large)
    edges = _compare(rows.join(large, "bucket", "left_anti"))
    if not large.isEmpty():
        edges = edges.union(_midpoint_links(rows.join(large, "bucket", "left_semi").select("fp", "node").distinct()))
    classes = connected_components(edges)
    named = prints.join(classes, "node", "left").select(
        F.col("fp").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint as 16 hexadecimal digits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
