"""Jobs over the service log: run records, run-time summaries and request checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lacuna.operators import options, profile, runlog
from lacuna.plans import defaults
from lacuna.session import checkpoint_root, work_dir
from lacuna.sources import catalogs
from lacuna.sources.indicator_file import load_panel
from lacuna.sources.runtime_json import publish_summary, read_summary
from lacuna.sources.tables import read_table, table_path
from lacuna.streaming import runlog_stream


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def _as_of(log: DataFrame, as_of):
    """``as_of`` as given, or the log's latest timestamp."""
    return runlog.latest_ts(log) if as_of is None else as_of


def parse_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return runlog.parse_run_log(_log(spark, data_dir))


def mean_runtime(spark: SparkSession, data_dir: str, as_of=None, lookback: str = "3 days") -> DataFrame:
    """Mean seconds per scheme over the ``lookback`` before ``as_of`` (default: the log's end)."""
    log = _log(spark, data_dir)
    return runlog.mean_runtime(runlog.parse_run_log(log), _as_of(log, as_of), lookback)


def runtime_summary_refresh(
    spark: SparkSession, data_dir: str, as_of=None, summary_path: str | None = None
) -> DataFrame:
    """Hourly job: publish the last three days' mean run time per scheme as the summary document.

    ``as_of`` defaults to the log's latest timestamp, which in a live log is the
    time of the run. Every run replaces the document at ``summary_path``, by
    default one fixed file on shared storage.
    """
    rows = mean_runtime(spark, data_dir, as_of)
    path = summary_path or f"{checkpoint_root(spark)}/lacuna-runtime-summary/time_consumption.json"
    publish_summary(rows, path)
    return read_summary(spark, path)


def service_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and error rate of every service endpoint per hour."""
    return runlog.service_load(_log(spark, data_dir))


def runtime_json_roundtrip(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Publish mean_runtime (default as of the log's end) as the summary document and read it back."""
    path = f"{work_dir(spark, 'runtime-roundtrip')}/time_consumption.json"
    publish_summary(mean_runtime(spark, data_dir, as_of), path)
    return read_summary(spark, path)


def runtime_estimate(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Expected seconds per scheme from the published summary, 120 s when a scheme has no run."""
    summary = runtime_json_roundtrip(spark, data_dir, as_of)
    return runlog.runtime_estimate(summary, defaults.SCHEMES, defaults.DEFAULT_RUNTIME_SECONDS)


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request field the panel cannot support, with the reason."""
    panel = load_panel(spark, data_dir)
    catalog = catalogs.prune_indicator_catalog(catalogs.read_indicator_catalog(spark, data_dir), panel)
    datasets = catalogs.prune_dataset_catalog(catalogs.read_dataset_catalog(spark, data_dir), catalog)
    eligible = profile.eligible_indicators(panel)
    ds_options = options.dataset_options(eligible, catalog, datasets)
    requests = runlog.logged_requests(_log(spark, data_dir))
    return runlog.invalid_selections(requests, ds_options, eligible)


def _log_files(data_dir: str) -> str:
    """The log table as a file pattern, which the streaming file source accepts like a folder."""
    return table_path(data_dir, "run_log") + "*"


def sliding_runtime(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the sliding-window stream over the log until it has caught up, then read the window table."""
    out = out_dir or work_dir(spark, "sliding-runtime")
    query = runlog_stream.start_sliding_runtime(
        spark, _log_files(data_dir), f"{out}/windows", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return runlog_stream.read_sliding_runtime(spark, f"{out}/windows")


def run_record_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the run-record stream over the log until it has caught up, then read the record table."""
    out = out_dir or work_dir(spark, "run-records")
    query = runlog_stream.start_run_records(
        spark, _log_files(data_dir), f"{out}/records", f"{out}/checkpoint"
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/records").select(*runlog.RUN_COLUMNS)
