"""Removal of long byte strings that occur more than once in a corpus.

The work is that of a suffix sort cut off at the match length, by bucket-pointer
refinement: suffixes start in buckets of their first eight bytes, and a bucket of
depth d is refined by the bucket identifiers found d bytes later, which doubles
the depth; refined identifiers are reused at once for the next step. Identifiers
are content hashes, so every task derives the same ones and only suffixes that
may share a bucket with another need to travel:

1. Each match-length window is filed under the least half-length identifier in
   it. Neighbouring windows agree on that, which gives runs of about 100 windows.
2. Runs equal as a whole are repeated as a whole. Runs that share the identifier
   but differ somewhere, or may repeat within themselves, are refined to
   parts of 34 windows, and parts that differ within their bucket to windows.
3. Windows whose full-depth identifier occurs twice are repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.session import work_dir, write_stage

MATCH = 400
HALF = MATCH // 2
PART = 34
CHUNK = 1 << 16
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _refine(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifier of the deeper bucket from those of a suffix and of the suffix that starts later."""
    mixed = (bucket ^ (bucket >> np.uint64(31))) * _A
    mixed += (later ^ (later >> np.uint64(29))) * _B
    mixed ^= mixed >> np.uint64(32)
    return mixed


def bucket_identifiers(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the half-length and full-length string at every position of ``data`` (uint8) that holds one."""
    if len(data) < MATCH:
        return np.array([], np.uint64), np.array([], np.uint64)
    own = np.ascontiguousarray(data)
    ids, depth = np.ndarray((len(own) - 7,), "<u8", own, strides=(1,)).copy(), 8
    while depth < HALF:
        step = min(depth, HALF - depth)
        ids, depth = _refine(ids[:-step], ids[step:]), depth + step
    return ids, _refine(ids[:-HALF], ids[HALF:])


def _least_ahead(ids: np.ndarray) -> np.ndarray:
    """Least identifier among the HALF + 1 positions from each one on."""
    width = 1
    while 2 * width <= HALF + 1:
        ids, width = np.minimum(ids[:-width], ids[width:]), 2 * width
    rest = HALF + 1 - width
    return np.minimum(ids[: len(ids) - rest], ids[rest:]) if rest else ids


def _folded(ids: np.ndarray, filed: np.ndarray) -> np.ndarray:
    """Which runs' shared identifiers occur twice within a short distance, so that a run may repeat within itself."""
    marks = np.zeros(1 << 16, bool)
    marks[filed.astype(np.uint16)] = True
    at = np.flatnonzero(marks[ids.astype(np.uint16)])
    at = at[np.argsort(ids[at], kind="stable")]
    near = (ids[at[1:]] == ids[at[:-1]]) & (at[1:] - at[:-1] < MATCH)
    return np.isin(filed, ids[at[1:][near]])


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, joined bytes, where texts start) for groups of about CHUNK bytes."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK or i == len(texts) - 1:
            own = texts[first : i + 1]
            yield first, np.frombuffer(b"".join(own), np.uint8), np.cumsum([0, *map(len, own)])
            first, size = i + 1, 0


def window_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows filed alike: text index, first position, windows, shared identifier, identifier of the run, may repeat within itself."""
    out = []
    for first, data, starts in _chunks(texts):
        ids, full = bucket_identifiers(data)
        if not len(full):
            continue
        filed = _least_ahead(ids)
        owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[: len(full)]
        at = np.arange(len(full))
        inside = at + MATCH <= starts[owner + 1]
        begins = np.r_[True, (filed[1:] != filed[:-1]) | (owner[1:] != owner[:-1])]
        begins |= (at - np.maximum.accumulate(np.where(begins, at, 0))) % HALF == 0
        begins &= inside
        lo = np.flatnonzero(begins)
        if not len(lo):
            continue
        # a run ends before the next one, or where its text has no more windows
        hi = np.minimum(np.r_[lo[1:], len(full)], starts[owner[lo] + 1] - MATCH + 1) - 1
        whole = _refine(_refine(full[lo], full[hi]), (hi - lo).astype(np.uint64))
        out.append((first + owner[lo], lo - starts[owner[lo]], hi - lo + 1, filed[lo], whole, _folded(ids, filed[lo])))
    if not out:
        return tuple(np.array([], np.int64) for _ in range(6))
    return tuple(map(np.concatenate, zip(*out)))


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _runs(docs: DataFrame) -> DataFrame:
    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["text_hash"].to_numpy()
            text, lo, n, filed, whole, folded = window_runs([_bytes(t) for t in batch["text"]])
            yield pd.DataFrame({
                "text_hash": own[text], "lo": lo.astype(np.int32), "n": n.astype(np.int32), "bucket": filed.view(np.int64), "whole": whole.view(np.int64),
                "folded": folded.astype(bool),
            })

    return docs.where(F.octet_length("text") >= MATCH).mapInPandas(kernel, "text_hash long, lo int, n int, bucket long, whole long, folded boolean")


def run_parts(text: bytes, los, ns, fileds) -> dict[str, np.ndarray]:
    """Runs of a text cut into parts of up to PART windows that start equally far from their filed identifier.

    ``core`` identifies the bytes that all windows of a full part have in common:
    parts with different cores share no window.
    """
    ids, full = bucket_identifiers(np.frombuffer(text, np.uint8))
    at, anchor = [], []
    for lo, n, filed in zip(los, ns, np.asarray(fileds, np.int64).view(np.uint64)):
        own = np.arange(lo, lo + n)
        marks = lo + np.flatnonzero(ids[lo : lo + n + HALF] == filed)
        at.append(own)
        anchor.append(marks[np.searchsorted(marks, own)])
    at, anchor = np.concatenate(at), np.concatenate(anchor)
    step = (anchor - at) // PART
    begins = np.flatnonzero(np.r_[True, (at[1:] != at[:-1] + 1) | (anchor[1:] != anchor[:-1]) | (step[1:] != step[:-1])])
    lo, hi = at[begins], at[np.r_[begins[1:], len(at)] - 1]
    nearest = anchor[begins] - PART * step[begins]
    return {
        "lo": lo.astype(np.int32), "n": (hi - lo + 1).astype(np.int32),
        "bucket": _refine(ids[nearest], ids[nearest - PART + 1 + HALF]).view(np.int64),
        "whole": _refine(_refine(full[lo], full[hi]), (hi - lo).astype(np.uint64)).view(np.int64),
    }


def part_windows(text: bytes, los, ns) -> dict[str, np.ndarray]:
    """Every window of the given parts with its full-depth identifier."""
    _, full = bucket_identifiers(np.frombuffer(text, np.uint8))
    at = np.concatenate([np.arange(lo, lo + n) for lo, n in zip(los, ns)])
    return {"lo": at.astype(np.int32), "bucket": full[at].view(np.int64)}


def _refined(texts: DataFrame, rows: DataFrame, fields: list[str], cut: Callable[..., dict[str, np.ndarray]], schema: str) -> DataFrame:
    """``cut`` applied to each text and its ``rows``; copies of a text have the same rows, so one of them is cut."""
    listed = rows.groupBy("text_hash").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("r"))
    once = texts.groupBy("text_hash").agg(F.first("text").alias("text"))

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                own = batch.iloc[at : at + 200]
                cuts = [cut(_bytes(text), *values) for _, text, *values in own.itertuples(index=False)]
                columns = {c: np.concatenate([x[c] for x in cuts]) for c in cuts[0]}
                yield pd.DataFrame({"text_hash": np.repeat(own["text_hash"].to_numpy(), [len(x["lo"]) for x in cuts]), **columns})

    return once.join(listed.select("text_hash", *(F.col(f"r.{f}").alias(f) for f in fields)), "text_hash").mapInPandas(kernel, f"text_hash long, {schema}")


def _sort_out(rows: DataFrame, folder: str, folded: str = "false") -> tuple[DataFrame, DataFrame]:
    """Spans of the rows that are repeated as a whole, and one row of each kind where a bucket holds several kinds.

    Most buckets hold a single row, so these go first and only the others are told apart.
    """
    seen = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("found"), (F.expr(f"min(whole) < max(whole) OR max({folded})")).alias("mixed")
    ).where("found > 1 OR mixed")
    shared = write_stage(rows.join(seen.select("bucket", "mixed"), "bucket").select("text_hash", "lo", "n", "bucket", "whole", "mixed"), folder)
    mixed = shared.where("mixed")
    kinds = mixed.groupBy("bucket", "whole").agg(F.count(F.lit(1)).alias("found"), F.min(F.struct("text_hash", "lo", "n")).alias("first"))
    repeated = mixed.join(kinds.where("found > 1").select("bucket", "whole"), ["bucket", "whole"], "left_semi")
    spans = shared.where("NOT mixed").unionByName(repeated).select("text_hash", "lo", (F.col("lo") + F.col("n") - 1 + MATCH).alias("hi"))
    return spans, kinds.select("bucket", "first.*")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(text_hash, spans) of texts with repeated bytes; spans are [lo, hi) byte ranges in order, which may overlap."""
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    folder = work_dir(docs.sparkSession, "window-runs")
    runs = write_stage(_runs(texts), f"{folder}/runs")
    whole_runs, open_runs = _sort_out(runs, f"{folder}/shared-runs", "folded")
    parts = write_stage(_refined(texts, open_runs, ["lo", "n", "bucket"], run_parts, "lo int, n int, bucket long, whole long"), f"{folder}/parts")
    whole_parts, open_parts = _sort_out(parts, f"{folder}/shared-parts")
    windows = write_stage(_refined(texts, open_parts, ["lo", "n"], part_windows, "lo int, bucket long"), f"{folder}/windows")
    twice = windows.groupBy("bucket").agg(F.count(F.lit(1)).alias("found")).where("found > 1").select("bucket")
    single = windows.join(twice, "bucket", "left_semi").select("text_hash", "lo", (F.col("lo") + MATCH).alias("hi"))
    spans = whole_runs.union(whole_parts).union(single).groupBy("text_hash", "lo").agg(F.max("hi").alias("hi"))
    return write_stage(spans.groupBy("text_hash").agg(F.array_sort(F.collect_list(F.struct("lo", "hi"))).alias("spans")), f"{folder}/spans")


def cut_spans(data: bytes, los, his) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of ``data``, and the maximal ranges removed."""
    merged: list[list[int]] = []
    for lo, hi in zip(los, his):
        if merged and lo <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], int(hi))
        else:
            merged.append([int(lo), int(hi)])
    edges = [0, *(x for span in merged for x in span), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), [tuple(s) for s in merged]


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed (maximal byte ranges) and kept (the remaining bytes) of every document.

    A byte goes if some 400-byte string that covers it also starts elsewhere, in
    the same document or another; all occurrences go. Matches lie within one
    document. NULL texts count as empty, and repeated rows are copies.
    """
    spans = repeated_spans(docs).select(F.col("text_hash").alias("_hash"), F.col("spans.lo").alias("lo"), F.col("spans.hi").alias("hi"))
    joined = docs.select("doc_id", "text", F.xxhash64("text").alias("_hash")).join(spans, "_hash", "left").select("doc_id", "text", "lo", "hi")

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, lo, hi in batch.itertuples(index=False):
                data = _bytes(text)
                kept, removed = cut_spans(data, lo, hi) if lo is not None else (data, [])
                rows.append((doc, len(data), [{"lo": a, "hi": b} for a, b in removed], kept))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "removed", "kept"]).astype({"doc_id": "Int64"})

    return joined.mapInPandas(kernel, "doc_id long, n_bytes long, removed array<struct<lo: long, hi: long>>, kept binary")


def passage_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and ranges removed from every document, with a digest of what is left."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda a, x: a + x["hi"] - x["lo"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
