"""Run-log parsing, runtime summaries and the restartable streams."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from lacuna.operators import runlog
from lacuna.sources.runtime_json import publish_summary, read_summary
from lacuna.sources.tables import RUN_LOG_SCHEMA
from lacuna.streaming import runlog_stream

T0 = dt.datetime(2026, 10, 1, 12, 0, 0)

# Log lines below are made up for the test.
LINES = [
    "Time Consumed(s)=12 manual_predictors=['a-X.Y', 'b-Z'] number_predictor=None target_year='2010' target='c-Q' scheme=<Schema.MANUAL: 'Chosen by hand'> estimators=10 dataset='c'",
    "time consumed(s)=7 scheme=<Schema.AFS: 'Automatic'> in lower case",
    "Time Consumed(s)=abc number_predictor=5 scheme=<Schema.PCA: 'Automatic by components'> x",
    "Time Consumed(s)=9 scheme=<Schema.PCA: 'needs a field between seconds and scheme'>",
    "Time Consumed(s)=5",
    "INFO: 10.0.0.1 - POST /predict 200",
    "Time Consumed(s)=3 first\nTraceback (most recent call last):\n scheme=<Schema.AFS: 'multi\nline'> end",
]


def _log(spark, lines, start=T0):
    rows = [(start + dt.timedelta(hours=i), start + dt.timedelta(hours=i, seconds=1), "pod-1", "stdout", line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)


def test_parse_edge_cases(spark):
    got = runlog.parse_run_log(_log(spark, LINES)).orderBy("ts").collect()
    assert [(r["seconds"], r["scheme"], r["label"]) for r in got] == [
        (12, "MANUAL", "Chosen by hand"),
        (None, "", ""),
        (None, "PCA", "Automatic by components"),
        (None, "", ""),
        (None, "", ""),
        (3, "AFS", "multi\nline"),
    ]


def test_mean_runtime_window_and_estimate(spark):
    runs = runlog.parse_run_log(_log(spark, LINES))
    as_of = T0 + dt.timedelta(hours=6)
    rows = {r["scheme_e"]: r["avg_time_parsed"] for r in runlog.mean_runtime(runs, as_of).collect()}
    assert rows == {"MANUAL": 12.0, "": None, "PCA": None, "AFS": 3.0}
    est = {r["scheme"]: r["seconds"] for r in runlog.runtime_estimate(runlog.mean_runtime(runs, as_of), ["MANUAL", "AFS", "PCA"], 120.0).collect()}
    assert est == {"MANUAL": 12.0, "AFS": 3.0, "PCA": 120.0}


def test_summary_publish_is_whole_and_repeatable(spark, scratch):
    rows = spark.createDataFrame([("MANUAL", 3.5), ("AFS", None)], "scheme_e string, avg_time_parsed double")
    path = os.path.join(scratch, "summary.json")
    publish_summary(rows, path)
    first = open(path).read()
    publish_summary(rows, path)
    assert open(path).read() == first
    assert first.startswith('{"value":[{"scheme_e":"AFS","avg_time_parsed":null}')
    back = {r["scheme_e"]: r["avg_time_parsed"] for r in read_summary(spark, path).collect()}
    assert back == {"MANUAL": 3.5, "AFS": None}


def _write_arrivals(spark, log, folder, pieces=4):
    """Split a log into files by arrival order, as a shipper would deliver them."""
    ordered = log.withColumn("_b", F.ntile(pieces).over(Window.orderBy("ingested_at")))
    for b in range(1, pieces + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.parquet(os.path.join(folder, f"part{b}"))


def test_run_records_survive_restarts(spark, small_dir, scratch):
    log = spark.read.schema(RUN_LOG_SCHEMA).parquet(os.path.join(small_dir, "run_log.parquet"))
    src = os.path.join(scratch, "incoming")
    _write_arrivals(spark, log, src)
    table, ckpt = os.path.join(scratch, "records"), os.path.join(scratch, "ckpt")
    for _ in range(3):  # stop after each batch and start again
        q = runlog_stream.start_run_records(spark, src + "/*", table, ckpt, files_per_batch=1)
        q.awaitTermination()
    got = spark.read.parquet(table).select(*runlog.RUN_COLUMNS)
    expected = runlog.parse_run_log(log)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_sliding_stream_equals_batch(spark, small_dir, scratch):
    log = spark.read.schema(RUN_LOG_SCHEMA).parquet(os.path.join(small_dir, "run_log.parquet"))
    src = os.path.join(scratch, "incoming")
    _write_arrivals(spark, log, src)
    table, ckpt = os.path.join(scratch, "windows"), os.path.join(scratch, "ckpt")
    for _ in range(2):
        q = runlog_stream.start_sliding_runtime(spark, src + "/*", table, ckpt, files_per_batch=2)
        q.awaitTermination()
        # merged sums take the place of earlier batches, not of later ones
        runlog_stream.merge_hourly_sums(spark, table)
    got = runlog_stream.read_sliding_runtime(spark, table)
    batch = runlog.sliding_runtime(runlog.parse_run_log(log))
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0
