"""Packing documents into training sequences with a controlled mixture of sources.

Every source is a queue of documents. Over a mixing window each source earns
credit in proportion to its target share and sends the segments that its credit
covers; what is left over is its deficit, carried into the next window. The
order this round robin gives needs no simulation: the segment that ends at
token ``e`` of a queue of weight ``w`` is sent once ``e / w`` of credit has been
earned, in whichever window and partition that falls. Sequences are cut from
the resulting stream, so only the very last one can be short.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.session import cut_lineage

SEQUENCE = 2048
END_ID = 1
MIX_TOKENS = 1 << 20
MAX_WINDOWS = 4096
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Token ids of whole texts as little-endian 32-bit integers.

    Byte-level vocabularies with the usual word pattern are run by the faster of
    the two installed encoders, which gives the same ids. Other files are read by
    their own library.
    """

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        before, special = spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
        plain = (
            spec["model"]["type"] == "BPE" and not spec.get("normalizer")
            and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in special)
        )
        if plain:
            shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
            hidden = [b for b in range(256) if b not in set(shown)]
            byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
            added = {t["content"]: t["id"] for t in special}
            ranks = {bytes(byte[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in added}
            own = tiktoken.Encoding("own", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=added)
            self.fast = own.encode_to_numpy
        else:
            self.fast = None
        self.file, self.slow = file, None

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.fast:
            try:
                return self.fast(text, allowed_special="all").astype("<u4", copy=False).tobytes()
            except ValueError:
                # its pattern search gives up on white space of about a million characters
                pass
        self.slow = self.slow or tokenizers.Tokenizer.from_file(self.file)
        return np.array(self.slow.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def encoder_for(file: str) -> ByteEncoder:
    """One encoder for each worker process, so that its tasks share the loaded file."""
    return ByteEncoder(file)


def _lengths(docs: DataFrame, file: str) -> DataFrame:
    """(doc_id, text_hash, source, copies, n): tokens of every document with its end mark."""

    def kernel(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder_for(file)
        for batch in batches:
            yield pd.Series([len(encode(t)) // 4 + 1 for t in batch], dtype="int64")

    sized = docs.withColumn("n", F.pandas_udf(kernel, "long")("text")).drop("text")
    return cut_lineage(sized.groupBy("doc_id", "text_hash", "source").agg(F.count(F.lit(1)).alias("copies"), F.max("n").alias("n")))


def schedule(lengths: DataFrame, weights: dict[str, float] | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Pieces of every document: doc_id, text_hash, copy, source, n, start, length, sequence_id, offset.

    ``weights`` are target shares of the sources; sources left out, and all of
    them by default, weigh as much as they hold, so that every queue lasts to
    the end. A queue that runs dry leaves its share to the others.
    """
    rows = lengths.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).drop("copies")
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    n_rows = lengths.agg(F.sum("copies")).first()[0] or 0
    parts = max(64, n_rows // 200_000)
    rows = rows.withColumn("queue", source).withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash", "copy"), F.lit(parts)))
    # a queue is numbered in parts, so that no source is gathered in one task
    sums = rows.groupBy("queue", "part").agg(F.sum("n").alias("tokens"))
    before = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = cut_lineage(sums.withColumn("begin", F.coalesce(F.sum("tokens").over(before), F.lit(0))))
    totals = {r["queue"]: r["t"] for r in starts.groupBy("queue").agg(F.sum("tokens").alias("t")).collect()}
    if not totals:
        totals = {"": 1}
    share = {q: float((weights or {}).get(q[1:], t)) if q else float(t) for q, t in totals.items()}
    spark = lengths.sparkSession
    weighed = spark.createDataFrame(list(share.items()), "queue string, weight double")
    starts = starts.join(weighed, "queue").drop("tokens")
    so_far = Window.partitionBy("queue", "part").orderBy("doc_id", "text_hash", "copy").rowsBetween(Window.unboundedPreceding, -1)
    queued = rows.withColumn("within", F.coalesce(F.sum("n").over(so_far), F.lit(0))).join(starts, ["queue", "part"])
    segments = queued.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(sequence).cast("long"))))
    segments = segments.withColumn("length", F.least(F.lit(sequence), F.col("n") - F.col("start")))
    credit = (F.col("begin") + F.col("within") + F.col("start") + F.col("length")) / F.col("weight")
    # all queues together send at most sum(weights) tokens for each unit of credit
    total = sum(totals.values())
    windows = min(MAX_WINDOWS, max(1, total // MIX_TOKENS))
    unit = total / windows / sum(share.values())
    sent = segments.withColumn("credit", credit).withColumn("window", F.floor(F.col("credit") / F.lit(unit)))
    by_window = sent.groupBy("window").agg(F.sum("length").alias("tokens"))
    earlier = Window.orderBy("window").rowsBetween(Window.unboundedPreceding, -1)
    opened = by_window.select("window", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("opens"))
    turn = Window.partitionBy("window").orderBy("credit", "queue", "doc_id", "text_hash", "copy", "start").rowsBetween(Window.unboundedPreceding, -1)
    placed = sent.withColumn("ahead", F.coalesce(F.sum("length").over(turn), F.lit(0))).join(opened, "window")
    placed = placed.withColumn("at", F.col("opens") + F.col("ahead"))
    size = F.lit(sequence).cast("long")
    last = F.col("at") + F.col("length") - 1
    cut = placed.withColumn("sequence_id", F.explode(F.sequence(F.expr(f"at div {sequence}"), F.floor(last / size))))
    begins = F.greatest(F.col("at"), F.col("sequence_id") * size)
    ends = F.least(last + 1, (F.col("sequence_id") + 1) * size)
    return cut.select(
        "doc_id", "text_hash", "copy", "source", "n", (F.col("start") + begins - F.col("at")).alias("start"),
        (ends - begins).alias("length"), "sequence_id", (begins - F.col("sequence_id") * size).alias("offset"),
    )


def pack(docs: DataFrame, tokenizer_file: str, weights: dict[str, float] | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """One row for each piece of a document in a sequence, with its token ids.

    Columns: doc_id, source, start (tokens of the document before the piece),
    length, ids (little-endian 32-bit integers), doc_tokens, sequence_id and
    offset. Each document ends with the end id, so NULL and empty texts take
    one token. Repeated rows are packed as often as they occur; a NULL source
    is a queue of its own.
    """
    own = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", "text")
    lengths = _lengths(own, tokenizer_file)
    pieces = schedule(lengths, weights, sequence)
    fields = ["start", "length", "sequence_id", "offset"]
    listed = pieces.groupBy("doc_id", "text_hash", "source", "copy").agg(
        F.max("n").alias("n"), F.array_sort(F.collect_list(F.struct(*fields))).alias("p")
    )
    listed = listed.select("doc_id", "text_hash", "source", *(F.col(f"p.{f}").alias(f) for f in fields))
    texts = own.select("doc_id", "text_hash", "text")
    if not lengths.groupBy("doc_id", "text_hash").agg(F.sum("copies").alias("c")).where("c > 1").isEmpty():
        texts = texts.groupBy("doc_id", "text_hash").agg(F.first("text").alias("text"))
    texts = texts.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
    joined = texts.join(listed, F.col("_id").eqNullSafe(F.col("doc_id")) & (F.col("_hash") == F.col("text_hash")))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder_for(tokenizer_file)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows = batch.iloc[at : at + 500], []
                for doc, src, text, *own in zip(part["doc_id"], part["source"], part["text"], *(part[f] for f in fields)):
                    ids = ids_of(text) + end
                    rows += [(doc, src, s, n, ids[4 * s : 4 * (s + n)], len(ids) // 4, q, o) for s, n, q, o in zip(*own)]
                out = pd.DataFrame(rows, columns=["doc_id", "source", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
                yield out.astype({"doc_id": "Int64"})

    schema = "doc_id long, source string, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return joined.select("doc_id", "source", "text", *fields).mapInPandas(encode, schema)


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = pack(docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
