"""lacuna: Spark jobs for sparse indicator panels and household surveys.

The package profiles missing data in an (entity, indicator, period) panel,
fills gaps in time series, imputes missing indicator values with tree
ensembles and prediction intervals, ranks and clusters similar entities,
clusters survey respondents, and summarises the service run log in batch or
as a stream. Every operator takes and returns Spark DataFrames.
"""

__version__ = "0.1.0"
