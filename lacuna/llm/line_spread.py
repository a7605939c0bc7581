"""Cross-site boilerplate: lines that many distinct sites carry.

Each line's spread is a HyperLogLog sketch of the sites it stands on, merged by
aggregation. Where the estimate is too close to the threshold to trust, the
distinct sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.session import work_dir, write_stage

#: 2**8 registers: a standard error of 6.5%.
SKETCH_BITS = 8
MARGIN = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def boilerplate_lines(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``line`` (hash) and ``sites`` of every non-blank line found on at least ``min_sites`` distinct sites.

    NULL sites count as none and NULL texts have no lines.
    """
    lines = docs.where(F.col(site).isNotNull()).select(F.xxhash64(site).alias("site"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("l"))
    lines = lines.where("trim(l) != ''").select(F.xxhash64("l").alias("line"), "site")
    # sketches merge before the shuffle, so that a line on every page is one row for each task
    spread = lines.groupBy("line").agg(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sketch"))
    spread = spread.select("line", F.hll_sketch_estimate("sketch").alias("about")).where(F.col("about") >= min_sites * (1 - MARGIN))
    # as a written table its size is known, so Spark broadcasts it while it is small and common lines stay where they are
    spread = write_stage(spread, f"{work_dir(docs.sparkSession, 'line-spread')}/spread")
    sure = spread.where(F.col("about") > min_sites * (1 + MARGIN)).select("line", F.col("about").alias("sites"))
    close = spread.where(F.col("about") <= min_sites * (1 + MARGIN)).select("line")
    exact = lines.join(close, "line", "left_semi").distinct().groupBy("line").agg(F.count(F.lit(1)).alias("sites"))
    return sure.union(exact.where(F.col("sites") >= min_sites))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """``docs`` with cross-site lines cut from ``text``, plus ``lines_removed``.

    A document that has no other lines but blank ones is a copy rather than a
    page with boilerplate; it stays as it is, for near-duplicate removal to
    judge. NULL and blank texts are unchanged.
    Decisions depend on the text alone, so repeated rows are treated alike.
    """
    spread = boilerplate_lines(docs, min_sites, site)
    lines = docs.select(F.xxhash64("text").alias("_text"), F.explode(F.array_distinct(F.split("text", "\n"))).alias("l"))
    found = lines.select("_text", F.xxhash64("l").alias("line")).join(spread, "line", "left_semi")
    found = found.groupBy("_text").agg(F.collect_set("line").alias("_cut"))
    # the row travels as one value, so that its columns may have any names
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.xxhash64("text").alias("_text"))
    own = F.split("row.text", "\n")
    kept = F.filter(own, lambda x: ~F.array_contains(F.col("_cut"), F.xxhash64(x)))
    cut = rows.join(found, "_text", "left").withColumn("kept", F.when(F.col("_cut").isNotNull(), kept))
    cut = cut.withColumn("short", F.array_join("kept", "\n"))
    trimmed = F.coalesce(F.exists("kept", lambda x: F.trim(x) != ""), F.lit(False))
    return cut.select(
        *(
            F.when(trimmed, F.col("short")).otherwise(F.col("row.text")).alias("text") if c == "text" else F.col(f"row.`{c}`")
            for c in docs.columns if c != "lines_removed"
        ),
        F.when(trimmed, F.size(own) - F.size("kept")).otherwise(F.lit(0)).alias("lines_removed"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "text", "lines_removed")
