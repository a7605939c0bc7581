"""Removal of word passages that an earlier document already holds, by seed and extend.

1. Equal texts are taken together: only the first document can keep its words.
2. Seeds are anchors of SEED words, chosen by winnowing: of the anchors inside any
   PASSAGE consecutive words the least hash is taken, so two texts that share a
   passage share a seed within it. Seeds are joined by hash; a seed that only one
   text holds needs no further look.
3. Around each shared seed the match is extended both ways, to every passage that
   contains the seed. A passage found in an earlier document counts as repeated, and
   overlapping passages join up to the longest repeats.

Both joins go through an aggregated first document per hash, never through pairs of
documents, so a passage that very many documents share costs one row for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.session import work_dir, write_stage

PASSAGE = 13
SEED = 5
AHEAD = PASSAGE - SEED + 1
CHUNK = 1 << 20
LAST = 2**63 - 1
_STEP, _BACK = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def words_of(data: np.ndarray, ends: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte, end and text of every word in texts that lie behind one another and end at ``ends``; ``gaps`` marks the bytes between words."""
    letter = ~gaps[data]
    opens, closes = letter.copy(), letter.copy()
    opens[1:] &= ~letter[:-1]
    closes[:-1] &= ~letter[1:]
    edge = np.unique(ends[(ends > 0) & (ends < len(data))])
    opens[edge] = letter[edge]
    closes[edge - 1] = letter[edge - 1]
    lo, hi = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    powers = np.cumprod(np.full(len(data), _STEP))
    sums = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)]
    # dividing by the power at its first byte gives a word the same hash wherever it stands
    back = np.cumprod(np.full(len(data), _BACK))
    return mix((sums[hi] - sums[lo]) * back[lo]), lo, hi, np.searchsorted(ends, lo, side="right")


def seeds_and_passages(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all anchors, positions of the seeds, hashes of all passages, and which passages lie in one text."""
    none = np.zeros(0, np.int64)
    if len(words) < PASSAGE:
        return none.astype(np.uint64), none, none.astype(np.uint64), none.astype(bool)
    n = len(words) - SEED + 1
    anchor = np.zeros(n, np.uint64)
    for i in range(SEED):
        anchor = mix(anchor + words[i : i + n] * _STEP)
    whole = text[: len(words) - PASSAGE + 1] == text[PASSAGE - 1 :]
    m = len(whole)
    passage = mix(mix(anchor[:m] * _STEP + anchor[SEED : SEED + m]) * _STEP + anchor[AHEAD - 1 : AHEAD - 1 + m])
    least, at = anchor[:m].copy(), np.arange(m)
    for i in range(1, AHEAD):
        ahead = anchor[i : i + m]
        better = ahead < least
        least[better], at[better] = ahead[better], np.arange(i, i + m)[better]
    return anchor, np.unique(at[whole]), passage, whole


def chunks_of(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, bytes, ends of the texts) for groups of texts of about CHUNK bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first + 1 : last + 1] - offsets[first]
        first = last


def _places(text: np.ndarray) -> np.ndarray:
    """Position of every word within its text."""
    new = np.r_[True, text[1:] != text[:-1]] if len(text) else np.zeros(0, bool)
    at = np.arange(len(text))
    return at - np.maximum.accumulate(np.where(new, at, 0)) if len(text) else at


def _seed_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc, mark_of = batch["doc"].to_numpy(), batch["g"].to_numpy()
        for first, data, ends in chunks_of(batch["text"]):
            words, _, _, text = words_of(data, ends)
            anchor, seeds, _, _ = seeds_and_passages(words, text)
            yield pa.record_batch({
                "doc": pa.array(doc[first + text[seeds]]), "g": pa.array(mark_of[first + text[seeds]]), "at": pa.array(_places(text)[seeds].astype(np.int32)), "seed": pa.array(anchor[seeds].view(np.int64))
            })


def _passage_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every passage around a shared seed; ``ask`` where an earlier document has the seed."""
    for batch in batches:
        doc, mark_of, marks = batch["doc"].to_numpy(), batch["g"].to_numpy(), batch["marks"]
        ends_of = np.r_[0, np.cumsum(marks.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
        mark, early = (marks.flatten().field(f).to_numpy(zero_copy_only=False) for f in ("at", "early"))
        for first, data, ends in chunks_of(batch["text"]):
            words, _, _, text = words_of(data, ends)
            _, _, passage, whole = seeds_and_passages(words, text)
            n = len(passage)
            if not n:
                continue
            begin = np.searchsorted(text, np.arange(len(ends)))
            own = slice(ends_of[first], ends_of[first + len(ends)])
            at = mark[own] + np.repeat(begin, np.diff(ends_of[first : first + len(ends) + 1]))
            near, ask = np.zeros(n + AHEAD, np.int32), np.zeros(n + AHEAD, np.int32)
            for flag, on in ((near, np.ones(len(at), bool)), (ask, early[own])):
                np.add.at(flag, np.maximum(at[on] - AHEAD + 1, 0), 1)
                np.add.at(flag, np.minimum(at[on] + 1, n + AHEAD - 1), -1)
            s = np.flatnonzero((np.cumsum(near)[:n] > 0) & whole)
            yield pa.record_batch({
                "doc": pa.array(doc[first + text[s]]), "g": pa.array(mark_of[first + text[s]]), "at": pa.array(_places(text)[s].astype(np.int32)),
                "passage": pa.array(passage[s].view(np.int64)), "ask": pa.array(np.cumsum(ask)[s] > 0),
            })


def cut_words(data: bytes, starts: np.ndarray | None) -> tuple[int, int, str]:
    """Words of a text, words covered by a passage that begins at one of ``starts``, and the others joined by spaces."""
    array = np.frombuffer(data, np.uint8)
    if not len(array):
        return 0, 0, ""
    letter = np.r_[False, ~_SPACE[array], False]
    edges = np.flatnonzero(letter[1:] != letter[:-1])
    lo, hi = edges[::2], edges[1::2]
    gone = np.zeros(len(lo) + 1, np.int64)
    if starts is not None and len(starts):
        np.add.at(gone, starts, 1)
        np.add.at(gone, np.minimum(np.asarray(starts) + PASSAGE, len(lo)), -1)
    kept = np.flatnonzero(np.cumsum(gone)[:-1] == 0)
    return len(lo), len(lo) - len(kept), b" ".join(data[a:b] for a, b in zip(lo[kept], hi[kept])).decode("utf-8", "surrogatepass")


def _cut_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, starts = batch["text"].cast(pa.binary()).fill_null(b""), batch["starts"]
        done = [cut_words(t.as_py(), s.values.to_numpy() if s.is_valid else None) for t, s in zip(texts, starts)]
        n, removed, kept = zip(*done) if done else ((), (), ())
        yield pa.record_batch({
            "h": batch["h"], "g": batch["g"], "doc": batch["doc"], "n_words": pa.array(n, pa.int64()), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.string())
        })


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with each word cut that lies in PASSAGE consecutive words which also occur in a document with a smaller doc_id.

    Words are separated by white space; those left are joined by single spaces. Adds
    ``passage_cut`` (n_words, n_removed). A missing text counts as empty and stays empty.
    Rows with the same doc_id count as one document, rows without one as the last; within
    such a document nothing is cut on its own account.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "passages")
    # (doc, g) names a text even where ids repeat
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), text.alias("text"), F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"))
    keyed = rows.select("row", "doc", "text", F.xxhash64("text").alias("h"), F.hash("text").alias("g"))
    texts = write_stage(keyed.groupBy("h", "g").agg(F.min("doc").alias("doc"), F.any_value("text").alias("text")), f"{folder}/texts")

    seeds = texts.select("doc", "g", "text").mapInArrow(_seed_kernel, "doc long, g int, at int, seed long")
    holders = seeds.groupBy("seed").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high")
    shared = seeds.join(holders, "seed").groupBy("doc", "g").agg(F.sort_array(F.collect_list(F.struct("at", (F.col("low") < F.col("doc")).alias("early")))).alias("marks"))
    shared = write_stage(shared, f"{folder}/seeds")

    passages = write_stage(
        texts.select("doc", "g", "text").join(shared, ["doc", "g"]).mapInArrow(_passage_kernel, "doc long, g int, at int, passage long, ask boolean"), f"{folder}/near"
    )
    first = passages.groupBy("passage").agg(F.min("doc").alias("low"), F.max("doc").alias("high")).where("low < high").select("passage", "low")
    repeated = passages.where("ask").join(first, "passage").where("low < doc")
    starts = write_stage(repeated.groupBy("doc", "g").agg(F.sort_array(F.collect_set("at")).alias("starts")), f"{folder}/repeats")

    cut = texts.join(starts, ["doc", "g"], "left").select("h", "g", "doc", "text", "starts").mapInArrow(
        _cut_kernel, "h long, g int, doc long, n_words long, n_removed long, kept string"
    )
    again = (F.col("d.doc") > F.col("c.doc")) & (F.col("n_words") >= PASSAGE)
    out = keyed.drop("text").alias("d").join(cut.alias("c"), ["h", "g"]).select(
        "row", F.when(again, "").otherwise(F.col("kept")).alias("text"), F.struct("n_words", F.when(again, F.col("n_words")).otherwise(F.col("n_removed")).alias("n_removed")).alias("passage_cut")
    )
    return out.select(*(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns), "passage_cut")


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its words, how many of them an earlier document already holds, and the digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "passage_cut.*", F.sha2("text", 256).alias("kept_sha256"))
