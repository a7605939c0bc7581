"""Jobs over the indicator panel: ingest, catalogs, slices, profiles and request options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lacuna.operators import options, panel as panel_ops, profile
from lacuna.plans import defaults
from lacuna.session import work_dir
from lacuna.sources import catalogs, delimited
from lacuna.sources.indicator_file import ingest, load_panel, load_period, read_panel, write_ingest
from lacuna.sources.tables import YEARS, read_table


def _panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_panel(spark, data_dir)


def _catalog(spark: SparkSession, data_dir: str, panel: DataFrame) -> DataFrame:
    return catalogs.prune_indicator_catalog(catalogs.read_indicator_catalog(spark, data_dir), panel)


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort")


def panel_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the long panel (partitioned by period) and the quarantine; return the written panel."""
    paths = ingest(spark, data_dir, out_dir or work_dir(spark, "panel"))
    return read_panel(spark, paths["panel"])


def _write_catalogs(catalog: DataFrame, datasets: DataFrame, out: str) -> DataFrame:
    """Write the pruned indicator catalog and the datasets it uses; return the former."""
    catalog.write.mode("errorifexists").parquet(f"{out}/indicator_catalog")
    written = catalog.sparkSession.read.parquet(f"{out}/indicator_catalog")
    catalogs.prune_dataset_catalog(datasets, written).write.mode("errorifexists").parquet(f"{out}/dataset_catalog")
    return written.select(*catalogs.CATALOG_COLUMNS)


def catalog_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pruned indicator and dataset catalogs; return the indicator catalog."""
    catalog = _catalog(spark, data_dir, _panel(spark, data_dir))
    return _write_catalogs(catalog, catalogs.read_dataset_catalog(spark, data_dir), out_dir or work_dir(spark, "catalog"))


def csv_ingest(spark: SparkSession, indicators: str, indicator_catalog: str, dataset_catalog: str, out_dir: str | None = None) -> DataFrame:
    """Ingest comma-separated deliveries: write panel, quarantine and both pruned catalogs; return the written panel."""
    out = out_dir or work_dir(spark, "csv-ingest")
    wide, years = delimited.read_indicator_csv(spark, indicators)
    panel = read_panel(spark, write_ingest(wide, out, years)["panel"])
    catalog = catalogs.prune_indicator_catalog(delimited.read_indicator_catalog_csv(spark, indicator_catalog), panel)
    _write_catalogs(catalog, delimited.read_dataset_catalog_csv(spark, dataset_catalog), out)
    return panel


def cohort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.filter_cohort(_panel(spark, data_dir), _cohort(spark, data_dir))


def category_panel(
    spark: SparkSession, data_dir: str, dataset: str = defaults.DATASET, category: str = defaults.CATEGORY
) -> DataFrame:
    panel = _panel(spark, data_dir)
    return panel_ops.category_panel(panel, _catalog(spark, data_dir, panel), dataset, category)


def observed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.observed_cells(_panel(spark, data_dir))


def period_matrix(spark: SparkSession, data_dir: str, period: int = defaults.PERIOD, indicators=None) -> DataFrame:
    # any year lists all entities and indicators
    return panel_ops.period_matrix(load_period(spark, data_dir, period if period in YEARS else YEARS[0]), period, indicators)


def series_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel_ops.series_grid(_panel(spark, data_dir))


def indicator_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.indicator_missingness(_panel(spark, data_dir))


def indicator_missingness_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rank_indicator_missingness(profile.indicator_missingness(_panel(spark, data_dir)))


def series_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.series_missingness(_panel(spark, data_dir))


def series_missingness_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rank_series_missingness(profile.series_missingness(_panel(spark, data_dir)))


def eligible_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.eligible_indicators(_panel(spark, data_dir))


def eligible_in_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.eligible_in_cohort(_panel(spark, data_dir), _cohort(spark, data_dir))


def sample_size_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.sample_size_thresholds(_panel(spark, data_dir))


def entities_for_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.entities_for_indicator(_panel(spark, data_dir), _cohort(spark, data_dir))


def sparse_indicator_drop(spark: SparkSession, data_dir: str, threshold: float = 90.0) -> DataFrame:
    panel = _panel(spark, data_dir)
    return profile.drop_sparse_indicators(panel, profile.series_missingness(panel), threshold)


def _options_inputs(spark: SparkSession, data_dir: str):
    panel = _panel(spark, data_dir)
    catalog = _catalog(spark, data_dir, panel)
    return profile.eligible_indicators(panel), catalog


def dataset_options(spark: SparkSession, data_dir: str) -> DataFrame:
    eligible, catalog = _options_inputs(spark, data_dir)
    datasets = catalogs.prune_dataset_catalog(catalogs.read_dataset_catalog(spark, data_dir), catalog)
    return options.dataset_options(eligible, catalog, datasets)


def target_options(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    eligible, catalog = _options_inputs(spark, data_dir)
    return options.target_options(eligible, catalog, dataset)


def dimension_options(spark: SparkSession, data_dir: str) -> DataFrame:
    eligible, catalog = _options_inputs(spark, data_dir)
    return options.dimension_options(eligible, catalog)


def predictor_options(spark: SparkSession, data_dir: str) -> DataFrame:
    eligible, catalog = _options_inputs(spark, data_dir)
    return options.predictor_options(eligible, catalog)
