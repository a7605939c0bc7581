"""Small hand-built inputs for unit tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PANEL_SCHEMA = "entity string, indicator string, period int, value double"


def panel(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, PANEL_SCHEMA)


def series(spark: SparkSession, values: dict[int, float | None], entity: str = "E1", indicator: str = "ind") -> DataFrame:
    return panel(spark, [(entity, indicator, p, v) for p, v in sorted(values.items())])
