"""Streaming jobs over the service log.

Log files arrive in a folder (Parquet with the run-log schema) in
``ingested_at`` order. Both jobs keep their progress in a checkpoint folder,
so a stopped job restarts where it left off, and write through sinks that
are idempotent per micro-batch: a batch replayed after a failure replaces its
own output instead of adding to it.

* :func:`start_run_records` appends parsed run records to a Parquet table
  (the file sink's commit log makes each batch visible exactly once).
* :func:`start_sliding_runtime` adds up the records of each hour and scheme,
  and :func:`read_sliding_runtime` puts the three-day windows together from
  these sums. The stream itself keeps no state, so a line counts however late
  it arrives, and a record is stored once instead of in 72 windows.
  :func:`merge_hourly_sums` folds many small batches into one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lacuna.operators.runlog import parse_run_log
from lacuna.sources.tables import RUN_LOG_SCHEMA


def read_log_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The log folder (or file pattern) as a stream of rows."""
    reader = spark.readStream.schema(RUN_LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_run_records(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Parse new log lines into the run-record table at ``table_path``."""
    records = parse_run_log(read_log_stream(spark, source, files_per_batch))
    writer = (
        records.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_sliding_runtime(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Add up the run records of every UTC hour and scheme in ``table_path``, from which all windows are read."""
    runs = parse_run_log(read_log_stream(spark, source, files_per_batch))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sums = batch.groupBy(F.window("ts", "1 hour")["start"].alias("hour"), "scheme").agg(
            F.count(F.lit(1)).alias("runs"), F.count("seconds").alias("timed"), F.sum("seconds").cast("long").alias("seconds")
        )
        # Overwriting the batch's own folder makes a replayed batch idempotent.
        sums.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = runs.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def hourly_sums(spark: SparkSession, table_path: str) -> DataFrame:
    """(hour, scheme, runs, timed, seconds) over all batches.

    A merged table of the batches up to N is stored as batch -1 - N; the newest one replaces those.
    """
    parts = spark.read.parquet(table_path)
    merged = F.least(parts.select(F.min("batch_id")).scalar(), F.lit(0))
    current = parts.where((F.col("batch_id") == merged) | (F.col("batch_id") > -1 - merged))
    return current.groupBy("hour", "scheme").agg(*(F.sum(c).alias(c) for c in ("runs", "timed", "seconds")))


def merge_hourly_sums(spark: SparkSession, table_path: str) -> None:
    """Store the sums of all batches so far as one small table, so that reading stays fast as batches pile up."""
    last = spark.read.parquet(table_path).agg(F.max(F.greatest("batch_id", -1 - F.col("batch_id")))).first()[0]
    hourly_sums(spark, table_path).coalesce(1).write.mode("overwrite").parquet(f"{table_path}/batch_id={-1 - last}")


def read_sliding_runtime(spark: SparkSession, table_path: str, hours: int = 72) -> DataFrame:
    """Runs and mean seconds of every window of ``hours`` that starts on a full UTC hour and holds a run."""
    start = F.explode(F.sequence(F.col("hour") - F.make_dt_interval(hours=F.lit(hours - 1)), F.col("hour"), F.make_dt_interval(hours=F.lit(1))))
    windows = hourly_sums(spark, table_path).withColumn("window_start", start).groupBy("window_start", "scheme")
    return windows.agg(F.sum("runs").alias("runs"), F.try_divide(F.sum("seconds"), F.sum("timed")).alias("avg_seconds")).select(
        "window_start", (F.col("window_start") + F.make_dt_interval(hours=F.lit(hours))).alias("window_end"), "scheme", "runs", "avg_seconds"
    )
