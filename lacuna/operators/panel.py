"""Slices and reshapes of the long panel.

The panel is ``(entity, indicator, period, value)`` with one row per key and
period; a NULL value and an absent row both mean "no data". Operators stay in
long form: a period slice is a filter (partition pruning on a written panel),
and a matrix is an array per entity in a fixed indicator order rather than a
pivot with one column per code, so codes with dots never become column names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lacuna.sources.tables import YEARS


def panel_entities(panel: DataFrame) -> DataFrame:
    """Distinct entities of the panel, including those with no observed cell."""
    return panel.select("entity").distinct()


def entity_count(panel: DataFrame):
    """Number of distinct panel entities, as a scalar subquery column."""
    return panel.select(F.count_distinct("entity")).scalar()


def cohort_members(cohort: DataFrame) -> DataFrame:
    """Cohort table as a one-column ``entity`` frame."""
    return cohort.select(F.col("country_code").alias("entity")).distinct()


def filter_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rows whose entity is a cohort member (exact match)."""
    return df.join(cohort_members(cohort), "entity", "left_semi")


def category_indicators(catalog: DataFrame, dataset: str, category: str) -> DataFrame:
    """Codes with at least one catalog line in ``dataset`` and ``category``."""
    return (
        catalog.where((F.col("dataset") == dataset) & (F.col("category") == category))
        .select("indicator")
        .distinct()
    )


def category_panel(panel: DataFrame, catalog: DataFrame, dataset: str, category: str) -> DataFrame:
    """Panel rows whose indicator belongs to one dataset's category."""
    return panel.join(category_indicators(catalog, dataset, category), "indicator", "left_semi").select(
        *panel.columns
    )


def observed_cells(panel: DataFrame) -> DataFrame:
    """Only the observed cells."""
    return panel.where(F.col("value").isNotNull())


def period_matrix(panel: DataFrame, period: int, indicators: Sequence[str] | None = None) -> DataFrame:
    """One period as an entity x indicator matrix: ``(entity, indicators, values)``.

    ``indicators`` fixes the column order; by default all panel indicators by
    code. Every panel entity gets a row; absent or unobserved cells are NULL.
    The order list is a small driver-side parameter (the set of codes). Cells
    take their places from it, and runs of NULLs fill a row between them, so that
    an entity's few cells are not searched for every code.
    """
    if indicators is None:
        indicators = [
            r[0] for r in panel.select("indicator").distinct().orderBy("indicator").collect()
        ]
    order = F.array(*[F.lit(c) for c in indicators]) if indicators else F.array().cast("array<string>")
    places = panel.sparkSession.range(1).select(F.posexplode(order).alias("_at", "indicator"))
    cells = (
        panel.where((F.col("period") == period) & F.col("value").isNotNull())
        .join(F.broadcast(places), "indicator")
        .groupBy("entity")
        .agg(F.sort_array(F.map_entries(F.map_from_entries(F.collect_list(F.struct("_at", "value"))))).alias("_cells"))
    )
    rows = panel_entities(panel).join(cells, "entity", "left").withColumn("_cells", F.coalesce("_cells", F.array()))

    def gap(first, end):
        return F.array_repeat(F.lit(None).cast("double"), (end - first).cast("int"))

    after = F.concat(F.array(F.lit(0)), F.transform("_cells", lambda c: c["key"] + 1))
    rows = rows.withColumn("_after", after)
    filled = F.flatten(F.transform("_cells", lambda c, i: F.concat(gap(F.col("_after")[i], c["key"]), F.array(c["value"]))))
    values = F.concat(filled, gap(F.element_at("_after", -1), F.lit(len(indicators))))
    return rows.select("entity", order.alias("indicators"), values.alias("values"))


def series_grid(panel: DataFrame, periods: Sequence[int] = YEARS) -> DataFrame:
    """One row per series with data and per period of the grid, NULL for gaps.

    A series is an (entity, indicator) with at least one observed cell. The
    ingested panel already holds a row for every period of the file for each
    key, so the grid is the panel restricted to series with data. The test is
    a window over (entity, indicator): its hash exchange is the one that the
    interpolation windows downstream reuse, so filling gaps costs a single
    shuffle of the panel.
    """
    w = Window.partitionBy("entity", "indicator")
    return (
        panel.where(F.col("period").isin(list(periods)))
        .withColumn("_has", F.max(F.col("value").isNotNull()).over(w))
        .where("_has")
        .drop("_has")
    )
