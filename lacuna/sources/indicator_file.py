"""Ingest of the wide indicator file into the long panel.

The file holds one row per (entity, indicator) and one column per year. The
panel is the long form ``(entity string, indicator string, period int,
value double)`` with one row per key and year, whether or not the cell holds
a value; NaN becomes NULL. Rows without a code are dropped, exact repeats
count once, and a key that still appears with different values is moved to
quarantine as a whole.

Conflict detection is one aggregation per key of the least and the greatest row, with
all years of a row as one value: a key is clean when both are equal. Tasks reduce their
rows before the shuffle, so a key holding a large share of the rows never lands whole in
one task. In a comparison NULL equals NULL and NaN equals NaN, so either of them next to a
number is a conflict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.session import cut_lineage
from lacuna.sources.tables import YEARS, read_table, year_column

PANEL_COLUMNS = ["entity", "indicator", "period", "value"]
KEYS = ["country_code", "indicator_code"]


def read_indicator_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide file as stored, with its explicit schema."""
    return read_table(spark, data_dir, "indicator_data")


def _with_codes(wide: DataFrame) -> DataFrame:
    return wide.where(F.col("country_code").isNotNull() & F.col("indicator_code").isNotNull())


def _key_status(wide: DataFrame, years: list[int]) -> DataFrame:
    cells = F.struct(*(year_column(y) for y in years))
    status = wide.groupBy(*KEYS).agg(F.min(cells).alias("_lo"), F.max(cells).alias("_hi"))
    return status.withColumn("_clean", F.col("_lo").eqNullSafe(F.col("_hi")))


def clean_wide(wide: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """One row per key without conflicts: exact repeats collapse into one."""
    return _key_status(_with_codes(wide), years).where("_clean").select(*KEYS, "_lo.*")


def quarantine(wide: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """Every stored row of a key whose repeats disagree, with the reason."""
    coded = _with_codes(wide)
    bad = _key_status(coded, years).where(~F.col("_clean")).select(*KEYS)
    return coded.join(bad, KEYS, "left_semi").withColumn(
        "reason", F.lit("conflicting values for a repeated (country_code, indicator_code)")
    )


def melt(wide: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """Wide rows to long panel rows; every year gives a row, NaN turns into NULL."""
    long = wide.select(
        F.col("country_code").alias("entity"),
        F.col("indicator_code").alias("indicator"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(y).cast("int").alias("period"),
                        F.nanvl(F.col(year_column(y)), F.lit(None).cast("double")).alias("value"),
                    )
                    for y in years
                ]
            )
        ),
    )
    return long


def panel_from_wide(wide: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """The long panel from the wide file: drop uncoded rows, collapse repeats, quarantine conflicts, melt."""
    return melt(clean_wide(wide, years), years)


def load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel computed from the wide file in ``data_dir`` (lazy)."""
    return panel_from_wide(read_indicator_file(spark, data_dir))


def load_period(spark: SparkSession, data_dir: str, period: int) -> DataFrame:
    """One year of the panel, kept for the several readers of a request (none of its rows for a year outside the file).

    It has a row for every key, so it still lists every entity and indicator of the panel.
    All years decide on conflicts, but only the wanted one becomes rows.
    """
    clean = clean_wide(read_indicator_file(spark, data_dir))
    return cut_lineage(melt(clean, [period]) if period in YEARS else melt(clean).where(F.col("period") == period))


def read_panel(spark: SparkSession, panel_path: str) -> DataFrame:
    """A panel written by :func:`write_panel`; filters on ``period`` prune partitions."""
    return spark.read.parquet(panel_path).select(*PANEL_COLUMNS)


def write_panel(panel: DataFrame, panel_path: str) -> None:
    """Write the panel partitioned by period, so period filters read one folder; the folder must not exist yet.

    A range exchange on (period, entity) keeps each task to a few period
    folders while still splitting a large period over many tasks.
    """
    panel.repartitionByRange("period", "entity").write.mode("errorifexists").partitionBy("period").parquet(panel_path)


def write_ingest(wide: DataFrame, out_dir: str, years: list[int] = YEARS) -> dict[str, str]:
    """Write the long panel of ``wide`` by period, and its quarantined rows; returns the two output paths."""
    paths = {"panel": f"{out_dir}/panel", "quarantine": f"{out_dir}/quarantine"}
    write_panel(panel_from_wide(wide, years), paths["panel"])
    quarantine(wide, years).write.mode("errorifexists").parquet(paths["quarantine"])
    return paths


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """``write_ingest`` of the wide file in ``data_dir``."""
    return write_ingest(read_indicator_file(spark, data_dir), out_dir)
