"""loadlens: versioned time series and forecast evaluation on Spark.

Electricity readings land as JSON responses, are flattened into an append-only
raw table, resolved to their newest version, rolled up to hours, audited for
revisions and data quality, turned into calendar and lag features and scored
in walk-forward backtests against the grid operator's published forecast.

Every operator is a ``DataFrame -> DataFrame`` function keyed by area, so one
job handles any number of series.
"""

__version__ = "0.1.0"
