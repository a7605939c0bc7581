"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs misjudge languages with long words and sources with many tables.
Here every rule's measure is summed up in a mergeable quantile sketch for each
language and source. Quantiles of a source are drawn towards those of its
language's merged sketch, the more so the fewer documents it has. A document
fails a rule when it lies far outside the bulk of its peers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.session import cut_lineage

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED = 30
#: The language counts as much as so many documents of the source.
LANGUAGE_WEIGHT = 200
#: Each measure with the slack added to the spread of its peers: most texts have no symbols, repeats or equal lines at all.
MEASURES = {"symbol_share": 0.02, "word_length": 0.2, "repeat_share": 0.07, "dup_line_share": 0.1}
#: A document fails beyond so many spreads (median to outer fifth, with slack) from the median.
REACH = 4.0
SPACE = r"[\x20\x09-\x0D]+"


def text_measures(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each whole text; NULL has none."""
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.withColumn("_w", F.filter(F.split(text, SPACE), lambda w: w != ""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = split.withColumn("_lines", lines).withColumns({
        "n_words": F.size("_w").cast("long"),
        "word_chars": F.char_length(F.array_join("_w", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_h": F.transform("_w", lambda w: F.xxhash64(w)),
    })
    at = F.when(F.size("_h") >= WINDOW, F.sequence(F.lit(0), F.size("_h") - WINDOW)).otherwise(F.array().cast("array<int>"))
    hashed = counted.withColumn("_g", F.transform(at, lambda i: F.xxhash64(*(F.get("_h", i + k) for k in range(WINDOW)))))
    repeated = F.size(F.array_distinct("_g")) < F.size("_g")
    # equal windows become neighbours when sorted with their positions
    ordered = hashed.withColumn("_s", F.when(repeated, F.array_sort(F.transform("_g", lambda g, i: F.struct(g.alias("g"), i.alias("i"))))))
    twice = F.filter(
        "_s", lambda x, k: F.coalesce(F.get("_s", k - 1)["g"] == x["g"], F.lit(False)) | F.coalesce(F.get("_s", k + 1)["g"] == x["g"], F.lit(False))
    )
    placed = ordered.withColumn("_p", F.array_sort(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("_p", lambda p, k: F.least(F.coalesce(F.get("_p", k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, x: a + x
    )
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).withColumn(
        "n_lines", F.size("_lines").cast("long")
    ).drop("_w", "_lines", "_h", "_g", "_s", "_p")


def peer_bounds(measured: DataFrame) -> DataFrame:
    """``<measure>_from`` and ``<measure>_to`` of every measure for each ``_lang`` and ``_source``."""
    own = measured.groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("peers"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))
    whole = own.groupBy("_lang").agg(*(F.kll_merge_agg_double(m).alias(f"{m}_all") for m in MEASURES))
    bounds = []
    for m, slack in MEASURES.items():
        low, middle, high = (
            (F.col("peers") * F.kll_sketch_get_quantile_double(m, F.lit(q)) + LANGUAGE_WEIGHT * F.kll_sketch_get_quantile_double(f"{m}_all", F.lit(q)))
            / (F.col("peers") + LANGUAGE_WEIGHT)
            for q in (0.2, 0.5, 0.8)
        )
        bounds += [(middle - REACH * (middle - low + slack)).alias(f"{m}_from"), (middle + REACH * (high - middle + slack)).alias(f"{m}_to")]
    return own.join(whole, "_lang").select("_lang", "_source", *bounds)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """``text_measures`` of ``docs`` without the text, with base_failed, failed_rules and kept.

    Fixed rules come first: too few words, or too many in repeated windows.
    Sketches are built from what passes them. NULL languages and sources form
    groups of their own.
    """
    n = F.greatest("n_words", F.lit(1))
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    # read twice below, and a filter must not be pushed into the array expressions
    measured = cut_lineage(text_measures(docs.select("doc_id", "lang", "source", "text")).drop("text")).withColumns({
        "base_failed": base,
        "symbol_share": F.col("n_symbols") / n,
        "word_length": F.col("word_chars") / n,
        "repeat_share": F.col("n_repeat_words") / n,
        "dup_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    })
    group = measured.withColumns({"_lang": F.coalesce("lang", F.lit("")), "_source": F.coalesce("source", F.lit(""))})
    limits = peer_bounds(group.where(~base))
    judged = group.join(limits, ["_lang", "_source"], "left")
    failed = [F.when(~F.col(m).between(F.col(f"{m}_from"), F.col(f"{m}_to")), F.lit(m)) for m in MEASURES]
    judged = judged.withColumn("failed_rules", F.array_compact(F.array(*failed)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("_lang", "_source", *limits.columns[2:])


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules"]
    return quality_verdicts(spark.read.parquet(f"{sf_dir}/documents.parquet")).select(*columns)
