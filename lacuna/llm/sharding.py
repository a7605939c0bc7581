"""Shards of near-equal size by sampled splitters.

Records are ordered by a hash of their text. A sample in which large records are
likelier gives quantiles of the bytes; those split the order into ranges of about
equal size, many for each shard. Ranges that turn out overfull are subdivided,
and the exact range sizes decide which shard takes which range.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.session import cut_lineage

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 20
ROWS_PER_RANGE = 1_000_000
OVERHEAD = 16


def _splitters(records: DataFrame, ranges: int, total: int) -> np.ndarray:
    """Quantile boundaries of the key from a size-weighted sample; a key that fills a range alone is fenced in."""
    wanted = ranges * SAMPLES_PER_RANGE
    chance = F.col("size") * wanted / total
    # a fixed pseudo-random number for each record, so that a repeated task draws the same sample
    drawn = F.pmod(F.xxhash64("doc_id", "key", F.lit("draw")), F.lit(1 << 30)) / (1 << 30)
    sample = records.where(drawn < chance).select("key", F.greatest("size", F.lit(total / wanted)).alias("weight")).toPandas()
    if sample.empty:
        return np.array([], np.int64)
    sample = sample.sort_values("key")
    sums = sample["weight"].cumsum().to_numpy()
    at = np.searchsorted(sums, sums[-1] * np.arange(1, ranges) / ranges)
    keys, times = np.unique(sample["key"].to_numpy()[at], return_counts=True)
    alone = keys[(times > 1) & (keys < np.iinfo(np.int64).max)]
    return np.unique(np.concatenate([keys, alone + 1]))


def deal_ranges(cells: list[tuple[int, int, int]], shards: int) -> dict[tuple[int, int], int]:
    """Shard of each (range, part) from (range, part, bytes): largest first, each to the emptiest shard.

    Parts of one range stay together unless the range exceeds a shard's share.
    """
    total: dict[int, int] = {}
    for r, _, size in cells:
        total[r] = total.get(r, 0) + size
    share = sum(total.values()) / shards
    units: dict[tuple, list] = {}
    for r, part, size in cells:
        unit = units.setdefault((r, part if total[r] > share else -1), [0, []])
        unit[0] += size
        unit[1].append((r, part))
    heap = [(0, s) for s in range(shards)]
    dealt = {}
    for _, (size, own) in sorted(units.items(), key=lambda x: (-x[1][0], x[0])):
        filled, shard = heapq.heappop(heap)
        heapq.heappush(heap, (filled + size, shard))
        dealt.update(dict.fromkeys(own, shard))
    return dealt


def shard_records(docs: DataFrame, shards: int) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row.

    Size is the text's UTF-8 bytes plus 16. Equal texts share a shard unless they
    alone exceed a shard's share. NULL texts count as empty; repeated rows each
    take a slot. Slots run from 0 in each shard without gaps.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    records = cut_lineage(docs.select(
        "doc_id", (F.octet_length(text) + OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")
    ))
    rows, total = records.agg(F.count(F.lit(1)), F.sum("size")).first()
    ranges = max(shards * RANGES_PER_SHARD, (rows or 0) // ROWS_PER_RANGE)
    borders = spark.sparkContext.broadcast(_splitters(records, ranges, total or 1))

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            yield pd.Series(np.searchsorted(borders.value, keys.to_numpy(), "right").astype(np.int64))

    ranged = records.withColumn("range", F.pandas_udf(find, "long")("key"))
    counts = ranged.groupBy("range").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).toPandas()
    over = np.ceil(np.maximum(counts["rows"] * ranges / max(1, rows), counts["bytes"] * ranges / max(1, total or 1)) / 2)
    split = pd.DataFrame({"range": counts["range"], "parts": over.clip(lower=1).astype(np.int64)})
    parts = spark.createDataFrame(list(split.itertuples(index=False, name=None)), "range long, parts long")
    # one small row for each range
    cut = ranged.join(F.broadcast(parts), "range").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), "parts"))
    cut = cut_lineage(cut.drop("parts"))
    cells = cut.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows")).orderBy("range", "part").collect()
    shard_of = deal_ranges([(c["range"], c["part"], c["bytes"]) for c in cells], shards)
    begin, table = [0] * shards, []
    for c in cells:
        shard = shard_of[c["range"], c["part"]]
        table.append((c["range"], c["part"], shard, begin[shard]))
        begin[shard] += c["rows"]
    places = spark.createDataFrame(table, "range long, part long, shard int, begin long")
    within = Window.partitionBy("range", "part").orderBy("key", "doc_id")
    numbered = cut.withColumn("within", F.row_number().over(within) - 1).join(F.broadcast(places), ["range", "part"])
    return numbered.select("doc_id", "size", "text_crc32", "shard", (F.col("begin") + F.col("within")).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """All documents in shards with near-equal bytes."""
    sharded = shard_records(spark.read.parquet(f"{sf_dir}/documents.parquet"), shards)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
