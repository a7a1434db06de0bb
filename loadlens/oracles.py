"""Reference SQL of the queries by name. Each constant lives beside its query's code.

The SQL is DuckDB over the input tables registered as views under their names,
with the session zone UTC; it states what each query returns, independently
of how the Spark plan computes it.
"""

from loadlens.operators.catalog import INGEST_PROFILE_SQL, SERIES_CATALOG_SQL
from loadlens.operators.gaps import COVERAGE_BY_DAY_SQL, HOUR_SPINE_SQL, MISSING_HOURS_SQL, SERIES_BOUNDS_SQL
from loadlens.operators.pairing import (
    ACTUAL_FORECAST_WIDE_SQL,
    COMPONENT_PIVOT_SQL,
    DEFINITION_MISMATCH_SQL,
    FORECAST_ACCURACY_SQL,
)
from loadlens.operators.quality import RESIDUAL_IDENTITY_SQL
from loadlens.operators.reports import (
    ERROR_BY_MONTH_SQL,
    FORECAST_METRICS_SQL,
    HOURLY_ERROR_PROFILE_SQL,
    REVISION_SETTLE_TIME_SQL,
    WEEKEND_EFFECT_SQL,
    WORST_DAYS_SQL,
)
from loadlens.operators.resample import HOURLY_ALL_SERIES_SQL, LOAD_HOURLY_SQL
from loadlens.operators.versions import LATEST_VERSION_SQL, LOAD_REVISIONS_SQL, STAGED_LOAD_SQL, VERSION_HISTORY_SQL

ORACLES: dict[str, str] = {
}
