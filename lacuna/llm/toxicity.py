"""Toxicity scores from subword-bag embeddings averaged into a linear softmax.

A document is a bag of the character n-grams of its words, each with a hashed
embedding; a two-class softmax reads their weighted mean. Embeddings and softmax
are trained together, so a misspelling never seen in training still inherits the
meaning of the n-grams it shares with known words.

The model is linear after the embedding, so scoring needs only one number per
n-gram bucket: the difference of the class weights applied to its embedding.
That table has a fixed size and travels with the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 16
DIM = 8
SHORTEST, LONGEST = 3, 5
#: Characters of a text that are hashed at once.
STRETCH = 1 << 20
#: An n-gram must occur in so many training texts to be trained on.
MIN_TEXTS = 8
#: Weight of neutral n-grams added to every mean, so that a few odd words cannot decide a very short text.
PADDING = 300
#: Toxic words are rare, so their trace in a mean is small.
SCALE = 20.0
#: Clean texts for each toxic one that scores are calibrated to.
CLEAN_RATIO = 4.0
#: Control characters, white space and punctuation end a word.
ENDS_WORD = np.array([not chr(c).isalnum() for c in range(128)])


def gram_buckets(text: str | None) -> np.ndarray:
    """Hash bucket of every character n-gram of the lower-cased words, whose ends count as a character."""
    text = f"\0{(text or '').lower()}\0"
    found = [np.zeros(0, np.uint32)]
    for start in range(0, len(text), STRETCH):
        stretch = text[start : start + STRETCH + LONGEST - 1]
        codes = np.frombuffer(stretch.encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = np.where((codes < 128) & ENDS_WORD[np.minimum(codes, 127)], np.uint32(0), codes)
        mixed, whole = codes * np.uint32(0x9E3779B1), np.ones(len(codes), bool)
        for size in range(2, LONGEST + 1):
            starts = max(0, len(codes) - size + 1)
            mixed = (mixed[:starts] ^ (mixed[:starts] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[size - 1 :]
            if size >= SHORTEST:
                # only the first and the last place may be the end of a word
                whole = whole[:starts] & (codes[size - 2 : size - 2 + starts] != 0)
                found.append((mixed[:STRETCH][whole[:STRETCH]] * np.uint32(0xC2B2AE3D)) >> np.uint32(16))
    return np.concatenate(found)


@dataclass
class ToxicityModel:
    """Per-bucket logit contributions and the bias of the toxic class."""

    gram_logits: np.ndarray
    bias: float

    def logit(self, text: str | None) -> float:
        """Logit of the toxic class; an n-gram found n times weighs as much as the root of n."""
        buckets = gram_buckets(text).astype(np.int64)
        weights = 1 / np.sqrt(np.bincount(buckets)[buckets])
        # sums rather than dot products, which start threads of their own in every task
        return self.bias + float((self.gram_logits[buckets] * weights).sum()) / (float(weights.sum()) + PADDING)


def _train(doc: np.ndarray, bucket: np.ndarray, weight: np.ndarray, toxic: np.ndarray, epochs: int, rate: float, decay: float, seed: int) -> ToxicityModel:
    """Joint full-batch Adam on embeddings, class direction and bias; both classes weigh the same.

    With two classes the softmax depends on the difference of their weights alone,
    and every gradient on one number for each document.
    """
    rng = np.random.default_rng(seed)
    table, toward, bias = rng.normal(0, 0.1, (BUCKETS, DIM)).astype(np.float32), rng.normal(0, 0.1, DIM).astype(np.float32), np.zeros(1, np.float32)
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    params = [table, toward, bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, epochs + 1):
        logits = np.bincount(doc, (table @ toward)[bucket] * weight, len(toxic)) + bias[0]
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic) * share
        pull = np.bincount(bucket, error[doc] * weight, BUCKETS).astype(np.float32)
        grads = [np.outer(pull, toward) + decay * table, pull @ table + decay * toward, np.array([error.sum()], np.float32)]
        for p, g, (m, v) in zip(params, grads, moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    trained = np.bincount(bucket, minlength=BUCKETS) > 0
    return ToxicityModel((table @ toward * SCALE * trained).astype(np.float32), float(bias[0]))


def _calibration(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make ``logits`` right for texts outside the training, at ``CLEAN_RATIO`` clean ones for each toxic one."""
    weight = np.where(toxic == 1, 1 / max(1, toxic.sum()), CLEAN_RATIO / max(1, (1 - toxic).sum())) * len(toxic) / (1 + CLEAN_RATIO)
    inputs, fitted = np.column_stack([logits, np.ones(len(logits))]), np.array([1.0, 0.0])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
        # one pseudo-text holds slope and shift near 1 and 0 where there is little to learn from
        slope = inputs.T @ (weight * (chance - toxic)) + fitted - (1.0, 0.0)
        fitted = fitted - np.linalg.solve((inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + np.eye(2), slope)
    return max(float(fitted[0]), 0.1), float(fitted[1])


def fit(texts: list[str], toxic: np.ndarray, epochs: int = 60, rate: float = 0.05, decay: float = 1e-4, seed: int = 7) -> ToxicityModel:
    """Train on three quarters of the texts of each class and calibrate the scores on the last quarter.

    Labels of one class only, or none, give a model that answers with that class, or not toxic.
    """
    toxic = np.asarray(toxic, dtype=np.int64)
    if min(toxic.sum(), (1 - toxic).sum()) < 2:
        prior, edge = float(toxic.mean()) if len(toxic) else 0.0, 1e-3
        return ToxicityModel(np.zeros(BUCKETS, np.float32), float(np.log((prior + edge) / (1 - prior + edge))))
    turn = np.where(toxic == 1, np.cumsum(toxic), np.cumsum(1 - toxic))
    aside = turn % 4 == 0
    own = np.flatnonzero(~aside)
    bags = [np.unique(gram_buckets(texts[i]), return_counts=True) for i in own]
    roots = [np.sqrt(n) for _, n in bags]
    doc = np.repeat(np.arange(len(own)), [len(r) for r in roots])
    bucket = np.concatenate([b for b, _ in bags]).astype(np.int64)
    weight = np.concatenate([r * SCALE / (r.sum() + PADDING) for r in roots])
    common = np.bincount(bucket, minlength=BUCKETS)[bucket] >= MIN_TEXTS
    model = _train(doc[common], bucket[common], weight[common], toxic[own], epochs, rate, decay, seed)
    slope, shift = _calibration(np.array([model.logit(texts[i]) for i in np.flatnonzero(aside)]), toxic[aside])
    return ToxicityModel(model.gram_logits * np.float32(slope), model.bias * slope + shift)


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int) -> pd.DataFrame:
    """At most ``max_rows`` labelled texts, half of them toxic where there are enough, chosen by a hash of the id."""
    known = labels.where(F.col("toxic").isNotNull()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    ordered = F.xxhash64("doc_id")
    picked = [
        known.where(F.col("toxic") == value).orderBy(ordered, "doc_id").limit(max_rows // 2) for value in (0, 1)
    ]
    rows = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    return rows.select("text", "toxic").toPandas()


def toxicity_of(spark: SparkSession, text: str, model: ToxicityModel) -> F.Column:
    """Probability of the toxic class from the whole text; empty and NULL texts are judged by the bias alone."""
    shared = spark.sparkContext.broadcast((model.gram_logits, model.bias))

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ToxicityModel(*shared.value)
        for batch in batches:
            logits = np.array([own.logit(t) for t in batch], dtype="float64")
            yield pd.Series(1 / (1 + np.exp(-np.clip(logits, -30, 30))))

    return F.pandas_udf(scores, "double")(text)


def held_out(doc_id) -> F.Column:
    """Every fifth document by a checksum of its id is kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_tables(docs: DataFrame, labels: DataFrame, max_rows: int = 3000) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents outside the held-out fifth."""
    rows = training_rows(docs, labels.where(~held_out("doc_id")), max_rows)
    rows = rows.fillna({"text": ""}).sort_values(["text", "toxic"])
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy())


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document: probability, 0/1 prediction and whether it was held out of training."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_on_tables(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", toxicity_of(spark, "text", model).alias("score"))
    return scored.select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
