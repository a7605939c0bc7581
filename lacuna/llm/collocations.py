"""Word pairs and longer phrases that occur together more than apart, for every language.

Every word opens one window of up to LONGEST words, which stand in columns of their own
and are padded where the piece of text ends. Only these longest windows are counted;
a ROLLUP over the columns then sums them to the counts of all shorter phrases.

Most windows are rare, and no phrase can be more frequent than its own beginning. A first
pass therefore counts the hashes of all words and phrases, of which two bytes each are
shuffled. Hashes are shared, so that a count can only come out too high: windows end where a
phrase stays under the least count, rare words are counted together, and no frequent phrase
is lost. What tasks get to know of this is one bit for each of BITS groups of hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lacuna.llm.seed_extend import chunks_of, mix, words_of
from lacuna.session import cut_lineage

LONGEST = 4
#: Hashes have 34 bits: the part that one group counts, the range within it, and two bytes that are shuffled.
PARTS, RANGES, LOW = 1 << 12, 1 << 6, 1 << 16
BITS = 1 << 27
HELD = 1 << 23  # hashes that a task gathers before it passes them on
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]
_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?\n\v\f\r"]] = True
_GAP = _BREAK.copy()
_GAP[[*b" \t"]] = True


def _phrases(data: np.ndarray, ends: np.ndarray):
    """Lower-cased bytes; hash, start, end and text of every word; and for 1 to LONGEST words the hash of the phrase from each word on and whether it lies in one piece."""
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    word, lo, hi, text = words_of(data, ends, _GAP)
    piece = np.cumsum(_BREAK[data], dtype=np.int64)[lo]
    joined = np.r_[(piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), np.zeros(min(len(word), 1), bool)]
    key, whole = word, np.ones(len(word), bool)
    phrases = [(key >> np.uint64(30), whole)]
    for k in range(1, LONGEST):
        whole = whole & np.r_[joined[k - 1 :], np.zeros(min(len(word), k - 1), bool)]
        key = mix(key * np.uint64(3) + np.r_[word[k:], np.zeros(min(len(word), k), np.uint64)])
        phrases.append((key >> np.uint64(30), whole))
    return data, word, lo, hi, text, phrases


def _packed(hashes: list[np.ndarray], least: int) -> pa.RecordBatch:
    """Hashes by part: how many lie in each range, and the low bytes of each; more than ``least`` equal ones tell nothing new."""
    own = np.sort(np.concatenate(hashes))
    own = own[np.r_[np.ones(min(least, len(own)), bool), own[least:] != own[:-least]]]
    sizes = np.bincount((own >> np.uint64(16)).astype(np.int64), minlength=PARTS * RANGES).astype(np.int32).reshape(PARTS, RANGES)
    low, ends = own.astype(np.uint16), np.cumsum(sizes.sum(axis=1))
    used = np.flatnonzero(sizes.any(axis=1))
    return pa.record_batch({
        "part": pa.array(used.astype(np.int32)), "sizes": pa.array([sizes[i].tobytes() for i in used], pa.binary()),
        "low": pa.array([low[ends[i] - sizes[i].sum() : ends[i]].tobytes() for i in used], pa.binary()),
    })


def _hash_kernel(least: int):
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, ends in chunks_of(batch["text"]):
                held += [key[whole] for key, whole in _phrases(data, ends)[-1]]
                size += sum(map(len, held[-LONGEST:]))
                if size >= HELD:
                    yield _packed(held, least)
                    held, size = [], 0
        if size:
            yield _packed(held, least)

    return gather


def frequent_bits(texts: DataFrame, least: int) -> np.ndarray:
    """BITS bits; those of all words and phrases with at least ``least`` occurrences are set."""
    width = BITS // PARTS

    def count(key: tuple, table: pa.Table) -> pa.Table:
        ranges = np.arange(RANGES, dtype=np.uint32) * LOW
        own = np.sort(np.concatenate([
            np.repeat(ranges, np.frombuffer(sizes.as_buffer(), np.int32)) + np.frombuffer(low.as_buffer(), np.uint16) for sizes, low in zip(table["sizes"], table["low"])
        ]))
        bits = np.zeros(width, bool)
        bits[own[least - 1 :][own[least - 1 :] == own[: max(len(own) - least + 1, 0)]] // (RANGES * LOW // width)] = True
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    gathered = texts.select("text").mapInArrow(_hash_kernel(least), "part int, sizes binary, low binary")
    bits = np.zeros((PARTS, width // 8), np.uint8)
    # BITS / 8 bytes in all
    for row in gathered.groupBy("part").applyInArrow(count, "part int, bits binary").collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _window_kernel(shared):
    def frequent(key: np.ndarray) -> np.ndarray:
        bit = (key // np.uint64(PARTS * RANGES * LOW // BITS)).astype(np.int64)
        return (shared.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 > 0

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code = batch["lang"].dictionary_encode()
            langs, names = code.indices.to_numpy(), code.dictionary
            for first, data, ends in chunks_of(batch["text"]):
                data, word, lo, hi, text, phrases = _phrases(data, ends)
                if not len(word):
                    continue
                n = len(word)
                going = frequent(phrases[0][0])
                reach, key = going.astype(np.int64), np.where(going, word, np.uint64(0)) + langs[first + text].astype(np.uint64)
                for k in range(1, LONGEST):
                    going = going & phrases[k][1] & frequent(phrases[k][0])
                    reach += going
                    key = mix(key * np.uint64(5) + np.where(going, np.r_[word[k:], np.zeros(min(n, k), np.uint64)], np.uint64(k)))
                _, at, count = np.unique(key, return_index=True, return_counts=True)
                # the chunk's words as one string column, from which windows take theirs
                length = hi - lo
                offsets = np.r_[0, np.cumsum(length)].astype(np.int32)
                flat = data[np.arange(offsets[-1]) + np.repeat(lo - offsets[:-1], length)]
                strings = pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(flat))
                columns = {"lang": names.take(pa.array(langs[first + text[at]]))}
                for k, name in enumerate(WORDS):
                    columns[name] = strings.take(pa.array(np.minimum(at + k, n - 1), mask=reach[at] <= k)).fill_null("")
                yield pa.record_batch(columns | {"n": pa.array(count)})

    return windows


def phrase_counts(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """(lang, n) with all word occurrences, and (lang, words, a) for phrases of 1 to LONGEST words with at least ``least``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(frequent_bits(texts, least))
    windows = texts.mapInArrow(_window_kernel(shared), f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long")
    # equal windows of all tasks are added up before each is summed at all its lengths; words hold no spaces
    whole = windows.groupBy("lang", F.concat_ws(" ", *WORDS).alias("window")).agg(F.sum("n").alias("n"))
    whole = whole.withColumn("window", F.split("window", " ")).select("lang", *(F.col("window")[k].alias(w) for k, w in enumerate(WORDS)), "n")
    sums = whole.rollup("lang", *WORDS).agg(F.sum("n").alias("a"), F.grouping_id().alias("level"))
    # level 2^k - 1 leaves out the last k columns; a padded last column belongs to a shorter phrase
    size = F.element_at(F.create_map(*(F.lit(x) for k in range(LONGEST + 1) for x in ((1 << k) - 1, LONGEST - k))), F.col("level").cast("int"))
    words = F.slice(F.array(*WORDS), 1, size)
    kept = cut_lineage(sums.where(f"lang IS NOT NULL AND level < {(1 << LONGEST + 1) - 1}").where((size == 0) | (F.col("a") >= least)).select("lang", words.alias("words"), "a"))
    return kept.where("size(words) = 0").select("lang", F.col("a").alias("n")), kept.where("size(words) > 0 AND element_at(words, -1) <> ''")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000, inside: int = 80) -> DataFrame:
    """The ``top`` phrases of every language whose words belong together.

    ``a`` counts a phrase, ``l`` and ``r`` its parts at the cut where it holds together
    least: 2,000,000 * a / (l + r), rounded down. A phrase gives way to a longer one that
    holds it in at least ``inside`` percent of its occurrences. A missing language counts
    as 'und', a missing text as empty; rows that repeat count each time.
    """
    totals, counts = phrase_counts(docs, least)
    phrase = F.concat_ws(" ", "words").alias("phrase")
    known = counts.select("lang", phrase, "a")
    long = counts.where("size(words) > 1")
    cuts = long.select("lang", "words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    part = {name: known.select("lang", F.col("phrase").alias(f"p{name}"), F.col("a").alias(name)) for name in ("l", "r")}
    cuts = cuts.withColumn("pl", F.concat_ws(" ", F.expr("slice(words, 1, k)"))).withColumn("pr", F.concat_ws(" ", F.expr("slice(words, k + 1, size(words))")))
    scored = cuts.join(part["l"], ["lang", "pl"]).join(part["r"], ["lang", "pr"])
    scored = scored.withColumn("score", F.expr("(cast(2000000 AS decimal(10, 0)) * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)"))
    weakest = scored.groupBy("lang", "words", "a").agg(F.min_by(F.struct("l", "r", "score"), F.struct("score", "k")).alias("c")).select("lang", phrase, "a", "c.*")
    spans = long.where("size(words) > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), m -> transform(sequence(1, size(words) - m + 1), i -> concat_ws(' ', slice(words, i, m)))))"
    )).alias("phrase"))
    holders = spans.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = weakest.join(holders, ["lang", "phrase"], "left").where(f"longer IS NULL OR cast(longer AS decimal(20, 0)) * 100 < cast(a AS decimal(20, 0)) * {inside}")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strongest phrases of every language over all documents."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet").select("lang", "text"))
