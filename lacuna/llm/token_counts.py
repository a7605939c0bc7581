"""Token counts through a digest cache.

Counts are stored under the digest of the content and the digest of the
tokenizer file. A run joins its texts to the stored counts, encodes each
distinct missing text once, and appends the new counts to the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.session import work_dir

CACHE_SCHEMA = "content string, tokenizer string, n_tokens long"


@lru_cache(maxsize=2)
def model_for(file: str) -> sentencepiece.SentencePieceProcessor:
    """One loaded model for each worker process."""
    return sentencepiece.SentencePieceProcessor(model_file=file)


def tokenizer_digest(model_file: str) -> str:
    with open(model_file, "rb") as f:
        return hashlib.sha256(f.read()).hexdigest()


def count_tokens(docs: DataFrame, model_file: str, cache: str) -> DataFrame:
    """``docs`` with ``n_tokens`` of each whole text; NULL counts as empty, and equal texts are encoded once.

    ``cache`` is a folder on shared storage that grows by one append for each
    run; rows written twice by concurrent runs agree and are read as one. The
    content is digested without other normalisation than NULL to empty, since
    case, Unicode form and white space all change the count.
    """
    spark, version = docs.sparkSession, tokenizer_digest(model_file)
    text = F.coalesce(F.col("text"), F.lit(""))
    digested = docs.withColumn("_content", F.sha2(text, 256))
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    stored = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    missing = digested.select("_content", text.alias("text")).join(stored.select(F.col("content").alias("_content")), "_content", "left_anti")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_for(model_file)
        for batch in batches:
            own = batch.drop_duplicates("_content")
            for at in range(0, len(own), 256):
                part = own.iloc[at : at + 256]
                yield pd.DataFrame({"content": part["_content"], "tokenizer": version, "n_tokens": [len(x) for x in model.encode(part["text"].tolist(), num_threads=1)]})

    distinct = missing.groupBy("_content").agg(F.first("text").alias("text"))
    distinct.mapInPandas(encode, CACHE_SCHEMA).write.mode("append").parquet(cache)
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    counts = counts.groupBy(F.col("content").alias("_content")).agg(F.max("n_tokens").alias("n_tokens"))
    return digested.drop("n_tokens").join(counts, "_content", "left").drop("_content")


def token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, cache: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document and whether it exceeds ``limit`` tokens; without ``cache`` a new one is begun."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    counted = count_tokens(sized, model_file, cache or work_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
