"""Explicit schemas and readers for the service's tables.

Every reader takes the folder that holds the tables and names its columns,
so that scans prune columns and push filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FIRST_YEAR = 2000
LAST_YEAR = 2023
YEARS = list(range(FIRST_YEAR, LAST_YEAR + 1))


def year_column(year: int) -> str:
    """Name of the wide file's column for one year."""
    return f"y{year}"


INDICATOR_DATA_SCHEMA = T.StructType(
    [
        T.StructField("country_code", T.StringType()),
        T.StructField("indicator_code", T.StringType()),
    ]
    + [T.StructField(year_column(y), T.DoubleType()) for y in YEARS]
)

INDICATOR_META_SCHEMA = T.StructType(
    [
        T.StructField("row_no", T.LongType()),
        T.StructField("indicator_code", T.StringType()),
        T.StructField("indicator", T.StringType()),
        T.StructField("dimension", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("source_note", T.StringType()),
    ]
)

DATASET_META_SCHEMA = T.StructType(
    [
        T.StructField("dataset_code", T.StringType()),
        T.StructField("dataset_name", T.StringType()),
        T.StructField("publisher", T.StringType()),
    ]
)

COHORT_SCHEMA = T.StructType(
    [T.StructField("country_code", T.StringType()), T.StructField("group_name", T.StringType())]
)

SURVEY_QUESTIONS_SCHEMA = T.StructType(
    [
        T.StructField("question_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("factor", T.StringType()),
        T.StructField("label", T.StringType()),
    ]
)

SURVEY_RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("gps_lon", T.DoubleType()),
        T.StructField("gps_lat", T.DoubleType()),
        T.StructField("q_dwelling", T.StringType()),
        T.StructField("q_roof", T.StringType()),
        T.StructField("q_tenure", T.StringType()),
        T.StructField("q_water", T.StringType()),
        T.StructField("q_fuel", T.StringType()),
        T.StructField("q_income", T.DoubleType()),
        T.StructField("q_hh_size", T.DoubleType()),
        T.StructField("q_land_ha", T.DoubleType()),
        T.StructField("q_travel_min", T.DoubleType()),
        T.StructField("q_comment", T.StringType()),
    ]
)

RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("container", T.StringType()),
        T.StructField("stream", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "indicator_data": INDICATOR_DATA_SCHEMA,
    "indicator_meta": INDICATOR_META_SCHEMA,
    "dataset_meta": DATASET_META_SCHEMA,
    "cohort": COHORT_SCHEMA,
    "survey_questions": SURVEY_QUESTIONS_SCHEMA,
    "survey_responses": SURVEY_RESPONSES_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
