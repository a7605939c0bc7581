"""From raw documents to packed training sequences, one written table after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.llm import decontamination, line_spread, packing, simhash, toxicity
from lacuna.session import cut_lineage, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is under one half."""
    model = toxicity.fit_on_tables(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_of(spark, "text", model) < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share; ``n_chars`` follows the text."""
    return line_spread.remove_boilerplate(docs).drop("lines_removed").selectExpr(
        *("cast(length(text) as bigint) AS n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: the least id, then the least text hash; rows without an id come last."""
    text, row = F.xxhash64("text"), F.xxhash64(*docs.columns)
    # groups are formed by text, so that missing and repeated ids do not matter
    groups = simhash.near_duplicate_groups(docs.select(text.alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("_text"), "component_id").distinct()
    rows = docs.select("doc_id", text.alias("_text"), row.alias("_row")).groupBy("doc_id", "_text", "_row").agg(F.count(F.lit(1)).alias("n"))
    least = rows.groupBy("_text").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_text", "_row", "n")).alias("first"))
    first = cut_lineage(least.join(groups, "_text").groupBy("component_id").agg(F.min("first").alias("first")).select("first._row", "first.n"))
    keyed = docs.withColumn("_row", row)
    # only rows that occur more than once need their texts shuffled
    single = keyed.join(first.where("n = 1"), "_row", "left_semi")
    repeated = keyed.join(first.where("n > 1"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.union(repeated).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of 2,048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's table is written to shared storage and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
