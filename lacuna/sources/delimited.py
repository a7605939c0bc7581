"""The wide indicator file and the two catalogs from comma-separated text.

Columns are found by header name, in any order. Quoted fields may hold commas,
doubled quotes, line breaks and outer spaces, all of which are kept; an empty
field is missing. A path may name one file or a folder of part files with equal
headers. A quoted line break means that a file can't be split, so deliver a
large indicator file as many parts: each is read by a task of its own.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.positions import with_positions
from lacuna.sources.tables import year_column

KEY_HEADERS = {"Country Code": "country_code", "Indicator Code": "indicator_code"}
CATALOG_HEADERS = {
    "Indicator Code": "indicator", "Indicator": "name", "Dimension": "dimension", "Dataset": "dataset", "Category": "category",
}
DATASET_HEADERS = {"Dataset Code": "dataset", "Dataset Name": "dataset_name"}


def _read_text(spark: SparkSession, path: str, needed: dict[str, str]) -> DataFrame:
    """All fields as strings, empty ones as NULL; fails when a needed column is missing."""
    raw = spark.read.csv(
        path, header=True, multiLine=True, quote='"', escape='"', enforceSchema=False, ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False, encoding="UTF-8", mode="FAILFAST",
    )
    missing = [c for c in needed if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks the column {', '.join(map(repr, missing))}")
    return raw


def _field(header: str):
    return F.nullif(F.col(f"`{header}`"), F.lit(""))


def read_indicator_csv(spark: SparkSession, path: str) -> tuple[DataFrame, list[int]]:
    """The wide indicator rows under their table names, and the years the file has.

    Fails when a code column is missing or any other column is not a year.
    """
    raw = _read_text(spark, path, KEY_HEADERS)
    others = [c for c in raw.columns if c not in KEY_HEADERS]
    wrong = [c for c in others if not re.fullmatch(r"[0-9]{4}", c)]
    if wrong:
        raise ValueError(f"{path} has the column {', '.join(map(repr, wrong))}, which is not a year")
    years = sorted(map(int, others))
    return raw.select(
        *(_field(c).alias(name) for c, name in KEY_HEADERS.items()), *(_field(str(y)).cast("double").alias(year_column(y)) for y in years)
    ), years


def read_indicator_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Indicator catalog records with ``row_no``, their place below the header from 1."""
    raw = _read_text(spark, path, CATALOG_HEADERS)
    # a file lies within one partition, so ids rise in the order of its records; part files follow each other by name
    placed = raw.select(
        *(_field(c).alias(name) for c, name in CATALOG_HEADERS.items()),
        F.col("_metadata.file_name").alias("_file"), F.monotonically_increasing_id().alias("_at"),
    )
    return with_positions(placed.orderBy("_file", "_at"), "row_no").select("row_no", *CATALOG_HEADERS.values())


def read_dataset_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Dataset catalog records."""
    return _read_text(spark, path, DATASET_HEADERS).select(*(_field(c).alias(name) for c, name in DATASET_HEADERS.items()))
