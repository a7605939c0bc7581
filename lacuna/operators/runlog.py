"""Run-time analytics over the service log: parse run records and average them per scheme."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.functions import logparse

RUN_COLUMNS = ["ts", "container", "seconds", "scheme", "label"]


def parse_run_log(log: DataFrame, keep_line: bool = False) -> DataFrame:
    """One row per run-record line: ts, container, seconds (NULL if unreadable), scheme, label."""
    cols = [
        "ts",
        "container",
        logparse.seconds().alias("seconds"),
        logparse.scheme().alias("scheme"),
        logparse.scheme_label().alias("label"),
    ]
    if keep_line:
        cols.append("line")
    return log.where(logparse.is_run_record()).select(*cols)


def latest_ts(log: DataFrame) -> Column:
    """The log's latest timestamp as a scalar subquery."""
    return log.select(F.max("ts")).scalar()


def mean_runtime(runs: DataFrame, as_of, lookback: str = "3 days") -> DataFrame:
    """Mean seconds per scheme name over (as_of - lookback, as_of]."""
    as_of = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")
    start = as_of - F.expr(f"INTERVAL {lookback}")
    return (
        runs.where((F.col("ts") > start) & (F.col("ts") <= as_of))
        .groupBy(F.col("scheme").alias("scheme_e"))
        .agg(F.avg("seconds").alias("avg_time_parsed"))
    )


def sliding_runtime(runs: DataFrame, window: str = "3 days", slide: str = "1 hour") -> DataFrame:
    """Runs and mean seconds per scheme over sliding windows on whole UTC hours (batch form)."""
    return (
        runs.groupBy(F.window("ts", window, slide).alias("w"), "scheme")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("seconds").alias("avg_seconds"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "scheme",
            "runs",
            "avg_seconds",
        )
    )


def service_load(log: DataFrame) -> DataFrame:
    """Requests, errors (status 400 and above), error rate and requests a minute per UTC hour and path.

    Lines equal in ts, container and text are one request that was shipped more than once.
    """
    access = log.select("ts", "container", "line").where(logparse.access_status().isNotNull()).distinct()
    return (
        access.groupBy(F.window("ts", "1 hour")["start"].alias("hour"), logparse.access_path().alias("path"))
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(logparse.access_status() >= 400).alias("errors"))
        .select("*", (F.col("errors") / F.col("requests")).alias("error_rate"), (F.col("requests") / 60).alias("per_minute"))
    )


def runtime_estimate(summary: DataFrame, schemes: Sequence[str], default_seconds: float) -> DataFrame:
    """Seconds per requested scheme: the summary's mean, or ``default_seconds`` without one."""
    spark = summary.sparkSession
    wanted = spark.createDataFrame([(s,) for s in schemes], "scheme string")
    # The summary holds one row per scheme name, so it is small by construction.
    means = summary.select(F.col("scheme_e").alias("scheme"), "avg_time_parsed")
    return wanted.join(F.broadcast(means), "scheme", "left").select(
        "scheme", F.coalesce(F.col("avg_time_parsed"), F.lit(float(default_seconds))).alias("seconds")
    )


def logged_requests(log: DataFrame) -> DataFrame:
    """Distinct imputation requests of run records that name a scheme, year, dataset and target."""
    records = parse_run_log(log, keep_line=True).where(F.col("scheme") != "")
    req = records.select(
        logparse.quoted_field("target_year").alias("target_year"),
        logparse.quoted_field("dataset").alias("dataset"),
        logparse.quoted_field("target").alias("target"),
        logparse.manual_predictors().alias("predictors"),
    )
    return req.where(
        F.col("target_year").isNotNull() & F.col("dataset").isNotNull() & F.col("target").isNotNull()
    ).distinct()


def invalid_selections(
    requests: DataFrame,
    dataset_options: DataFrame,
    eligible: DataFrame,
    first_year: int = 2000,
    last_year: int = 2019,
) -> DataFrame:
    """One row per request field the data cannot support: year, dataset, target or predictor."""
    year = F.col("target_year").try_cast("int")
    r = requests.withColumn("_year", year)
    keys = ["target_year", "dataset", "target"]
    bad_year = r.where(year.isNull() | (year < first_year) | (year > last_year)).select(
        *keys, F.col("target_year").alias("item"), F.lit("year").alias("reason")
    )
    ds = dataset_options.select(F.col("period").alias("_year"), "dataset")
    bad_dataset = r.join(ds, ["_year", "dataset"], "left_anti").select(
        *keys, F.col("dataset").alias("item"), F.lit("dataset").alias("reason")
    )
    targets = eligible.where(F.col("role") == "target").select(
        F.col("period").alias("_year"), F.col("indicator").alias("target")
    )
    bad_target = r.join(targets, ["_year", "target"], "left_anti").select(
        *keys, F.col("target").alias("item"), F.lit("target").alias("reason")
    )
    predictors = eligible.where(F.col("role") == "predictor").select(
        F.col("period").alias("_year"), F.col("indicator").alias("item")
    )
    listed = r.select(*keys, "_year", F.explode("predictors").alias("item"))
    not_eligible = listed.join(predictors, ["_year", "item"], "left_anti")
    is_target = listed.where(F.col("item") == F.col("target"))
    bad_predictor = not_eligible.unionByName(is_target).select(*keys, "item", F.lit("predictor").alias("reason"))
    return bad_year.unionByName(bad_dataset).unionByName(bad_target).unionByName(bad_predictor).distinct()
