"""Dense row positions in the current order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.session import cut_lineage


def with_positions(df: DataFrame, name: str = "position", start: int = 1) -> DataFrame:
    """Add ``name`` = start, start + 1, ... following the frame's partition order.

    ``monotonically_increasing_id`` encodes (partition, offset); counting rows
    per partition gives each partition's first position. Only one row per
    partition is combined on a single task, never the data itself. The tagged
    rows are checkpointed once, so the counts and the rows read the same ids
    even if the plan would not reproduce the same partitioning twice.
    """
    tagged = cut_lineage(df.withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_mid"), 33)).withColumn(
        "_off", F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), 33), 33)
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_start"))
    # one row per input partition: small by construction
    return (
        tagged.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + F.col("_off") + start).cast("long"))
        .drop("_mid", "_part", "_off", "_start")
    )
