"""Benchmark leaks found through templates.

Numbers, units and names are replaced with typed placeholders, so a question
whose parameters were changed still has the same template. A capitalised word
that opens a sentence may or may not be a name, so the windows around it are
looked up both with the word and with a placeholder. Windows of five
template words are joined by hash with those of the benchmark; what stood in
the placeholders must then correspond one to one between the item and the
document, or the stretch of the document where the item would stand: a worksheet
may hold one item several times, each time with other parameters.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 5
MIN_SHARE = 0.8
#: Words that are a unit of measure when they follow a number.
UNITS = frozenset(
    "mm cm m km in ft yd mi mile miles metre metres meter meters inch inches foot feet g kg mg lb lbs oz tonne tonnes "
    "gram grams kilogram kilograms ml l litre litres liter liters s sec second seconds min minute minutes h hour hours "
    "day days week weeks month months year years percent % dollar dollars euro euros pound pounds cent cents "
    "kmh km/h mph degrees celsius fahrenheit w kw kwh v hz gb mb kb".split()
)
#: Words that are no names where they open a sentence.
OPENERS = frozenset(
    "a an the this that these those each every all some any many most both no one there here it its he his she her they their "
    "we our you your i my who whom whose what which when where why how is are was were do does did can could will would shall "
    "should may might must has have had if in on at by for from of to with without about after before during until while as "
    "since because and or but so then thus hence also not now today yesterday tomorrow finally first next later find calculate "
    "compute determine estimate give given let suppose assume consider show prove explain describe define name list write "
    "choose select solve add subtract multiply divide".split()
)
EDGE = ".,;:!?\"'()[]{}<>*#&|-…“”‘’«»"
NAME, ENDS, NUMBER, UNIT, BLANK, OPENER = 1, 2, 4, 8, 16, 32
FLAGS = 6
CACHED_WORDS = 400_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 24


class _Words(dict):
    """Raw word -> hash of its plain form, with what the word looks like in the low bits."""

    def __missing__(self, raw: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        plain = raw.strip(EDGE)
        flags = ENDS if raw.rstrip("\"')”’»")[-1:] in (".", "!", "?") else 0
        if not plain:
            flags |= BLANK
        elif plain[0].isdigit() and not any(c.isalpha() for c in plain):
            flags |= NUMBER
        elif plain.lower() in UNITS:
            flags |= UNIT
        if plain[:1].isupper() and plain[1:].islower():
            flags |= NAME | (OPENER if plain.lower() in OPENERS else 0)
        code = xxhash.xxh64_intdigest(plain.lower().encode("utf-8", "surrogatepass"))
        value = self[raw] = (code >> FLAGS << FLAGS) | flags
        return value


def template_windows(text: str | None, words: _Words) -> tuple[list[str], list[tuple[np.ndarray, np.ndarray]]]:
    """A text's words and the forms of its template, each as (hashes of all windows, which words are placeholders).

    The first form takes capitalised words that open a sentence as words, the
    second as names. Windows that say nothing, or the same as in the first form,
    have hash 0.
    """
    raw = (text or "").split()
    codes = np.fromiter(map(words.__getitem__, raw), np.uint64, len(raw))
    if (codes & np.uint64(BLANK)).any():
        solid = (codes & np.uint64(BLANK)) == 0
        raw, codes = [w for w, ok in zip(raw, solid) if ok], codes[solid]
    if len(raw) < WINDOW:
        return raw, []
    has = lambda flag: (codes & np.uint64(flag)) != 0
    number, opens = has(NUMBER), np.r_[True, has(ENDS)[:-1]]
    unit = has(UNIT) & np.r_[False, number[:-1]]
    name = has(NAME) & ~unit
    unclear = name & opens & ~has(OPENER)

    def form(name: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        kinds = np.select([number, unit, name], [np.uint64(3), np.uint64(2), np.uint64(1)], codes >> np.uint64(FLAGS))
        with np.errstate(over="ignore"):
            mixed = (kinds ^ (kinds >> np.uint64(29))) * _STEP
            windows = np.zeros(len(raw) - WINDOW + 1, np.uint64)
            for k in range(WINDOW):
                windows = (windows ^ (windows >> np.uint64(31))) * _STEP + mixed[k : len(mixed) - WINDOW + 1 + k]
            windows = (windows ^ (windows >> np.uint64(32))) * _STEP
        slots = number | unit | name
        # a window of placeholders alone says nothing about the text
        windows[np.convolve(slots, np.ones(WINDOW, int), "valid") == WINDOW] = 0
        return windows, slots

    forms = [form(name & ~opens)]
    if unclear.any():
        windows, slots = form(name & ~opens | unclear)
        windows[np.convolve(unclear, np.ones(WINDOW, int), "valid") == 0] = 0
        forms.append((windows, slots))
    return raw, forms


def _rows(key, text: str | None, words: _Words, wanted: np.ndarray | None) -> Iterator[tuple]:
    raw, forms = template_windows(text, words)
    for windows, slots in forms:
        use = windows != 0
        if wanted is not None:
            use &= wanted[windows >> np.uint64(64 - FILTER_BITS)]
        for at in np.flatnonzero(use):
            own = "\t".join(raw[i].strip(EDGE).lower() for i in range(at, at + WINDOW) if slots[i])
            yield key, int(at), int(windows[at].astype(np.int64)), own


def _windows(texts: DataFrame, key: str, wanted=None) -> DataFrame:
    """(key, at, window, slots) of each text's template windows, where ``wanted`` may hold them."""

    def kernel(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, bits = _Words(), None if wanted is None else np.unpackbits(np.frombuffer(zlib.decompress(wanted.value), np.uint8)).astype(bool)
        for batch in batches:
            found = [r for k, t in zip(batch[key], batch["text"]) for r in _rows(k, t, words, bits)]
            yield pd.DataFrame(found, columns=[key, "at", "window", "slots"])

    return texts.select(key, "text").mapInPandas(kernel, f"{key} long, at long, window long, slots string")


def consistent_share(total: int, hits: list[tuple[int, str, str]]) -> float:
    """Share of an item's windows found with consistent slots; hits: (item position, item slots, document slots).

    Each value in the item stands for the value it meets most often in the
    document, and no two item values may stand for the same one.
    """
    met: dict[str, Counter] = defaultdict(Counter)
    pairs = [(at, list(zip(a.split("\t"), b.split("\t")))) for at, a, b in hits]
    for _, own in pairs:
        for a, b in own:
            met[a][b] += 1
    stands, taken = {}, set()
    for a, options in sorted(met.items(), key=lambda x: (-max(x[1].values()), x[0])):
        free = [(-n, b != a, b) for b, n in options.items() if b not in taken]
        if free:
            stands[a] = min(free)[2]
            taken.add(stands[a])
    good = {at for at, own in pairs if all(a in stands and stands[a] == b for a, b in own)}
    return len(good) / total if total else 0.0


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """(text_hash, item_id, share) of documents that hold at least ``min_share`` of an item's template windows.

    ``text_hash`` is ``xxhash64(text)``: leaks depend on the text alone, so
    copies are judged once. Items and texts of fewer than five words cannot
    leak, nor can NULL texts. Equal items are each reported.
    """
    spark = docs.sparkSession
    items = _windows(benchmark.where("item_id IS NOT NULL").dropDuplicates(["item_id"]), "item_id")
    totals = items.groupBy("item_id").agg(F.countDistinct("at").alias("total"))
    places = items.select(F.shiftrightunsigned("window", 64 - FILTER_BITS).alias("place")).distinct()
    # one bit for each possible hash prefix: 2 MB whatever the benchmark holds
    bits = np.zeros(1 << FILTER_BITS, bool)
    for row in places.toLocalIterator():
        bits[row.place] = True
    wanted = spark.sparkContext.broadcast(zlib.compress(np.packbits(bits).tobytes(), 1))
    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").where("text IS NOT NULL")
    found = _windows(texts, "text_hash", wanted).dropDuplicates(["text_hash", "at", "window"])
    sides = items.join(totals, "item_id").select("window", "item_id", "total", F.col("at").alias("item_at"), F.col("slots").alias("item_slots"))
    # stretches of half an item's length, by where the item would begin, overlap by half; NULL is the whole document
    begin = F.floor((F.col("at") - F.col("item_at")) / (F.floor(F.col("total") / 4) + 1))
    stretches = F.explode(F.array(begin, begin - 1, F.lit(None).cast("long"))).alias("stretch")
    hits = found.join(sides, "window").select("text_hash", "item_id", "total", stretches, "item_at", "item_slots", "slots").distinct()
    enough = hits.groupBy("text_hash", "item_id", "total", "stretch").agg(
        F.countDistinct("item_at").alias("found"), F.collect_list(F.struct("item_at", "item_slots", "slots")).alias("hits")
    )
    enough = enough.where(F.col("found") >= min_share * F.col("total"))

    def share(total: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([consistent_share(n, [(h["item_at"], h["item_slots"], h["slots"]) for h in own]) for n, own in zip(total, hits)], dtype="float64")

    scored = enough.withColumn("share", F.pandas_udf(share, "double")("total", "hits"))
    return scored.where(F.col("share") >= min_share).groupBy("text_hash", "item_id").agg(F.max("share").alias("share"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    leaked = find_leaks(docs, benchmark, min_share).select(F.col("text_hash").alias("_text")).distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["_text"], "left_anti")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every leak as (doc_id, item_id, share of the item's windows found)."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(leaks, "text_hash").select("doc_id", "item_id", "share")
