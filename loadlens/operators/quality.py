"""Data-quality checks. Each check returns its violating rows; none means pass.

A suite turns each check into pass, warn or error by a fixed severity: one
failing row is enough to trigger it. Apart from uniqueness, the checks of a
table are computed in one aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import (
    ACCEPTED_INTERVALS,
    ACCEPTED_SERIES_TYPES,
    ACTUAL_SOURCE,
    FRESHNESS_ERROR_HOURS,
    FRESHNESS_WARN_HOURS,
    IDENTITY_TOLERANCE_MW,
)
from loadlens.functions.timecols import fractional_hours
from loadlens.operators.gaps import missing_hours
from loadlens.operators.pairing import COMPONENT_PIVOT_SQL, component_pivot

ERROR, WARN = "error", "warn"

# Columns of the identity check: residual load should equal load minus solar and wind.
IDENTITY_SERIES = {
    "load": "load_mw",
    "residual_load": "residual_mw",
    "solar": "solar_mw",
    "wind_onshore": "wind_on_mw",
    "wind_offshore": "wind_off_mw",
}


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values that occur more than once, with their count.

    Nulls count as 0 instead of being filtered, so that the rows of a derived table are shuffled once for this and all other checks.
    """
    return df.groupBy(column).agg(F.count(column).alias("count")).where(F.col("count") > 1)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Distinct non-null values outside the list, with their count; nulls pass."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values)).groupBy(column).count()


def residual_identity_check(raw: DataFrame, tolerance: float = IDENTITY_TOLERANCE_MW, source: str = ACTUAL_SOURCE) -> DataFrame:
    """Instants where residual load differs from load - solar - onshore - offshore by more than `tolerance`.

    Each series takes its greatest value over all versions at that instant, per area.
    A null solar or wind value makes the expected value null, and the instant passes.
    """
    wide = component_pivot(raw, source, IDENTITY_SERIES)
    expected = F.col("load_mw") - F.col("solar_mw") - F.col("wind_on_mw") - F.col("wind_off_mw")
    return (
        wide.select(
            "country",
            "ts_utc",
            "residual_mw",
            "load_mw",
            expected.alias("expected_residual_mw"),
        )
        .withColumn("discrepancy_mw", F.col("residual_mw") - F.col("expected_residual_mw"))
        .where(F.col("load_mw").isNotNull() & F.col("residual_mw").isNotNull() & (F.abs("discrepancy_mw") > tolerance))
        .select("country", "ts_utc", "residual_mw", "expected_residual_mw", "discrepancy_mw")
    )


def freshness_status(age_hours: Column, warn: float = FRESHNESS_WARN_HOURS, error: float = FRESHNESS_ERROR_HOURS) -> Column:
    return (
        F.when(age_hours.isNull(), F.lit(ERROR))
        .when(age_hours > error, F.lit(ERROR))
        .when(age_hours > warn, F.lit(WARN))
        .otherwise(F.lit("pass"))
    )


def source_freshness(raw: DataFrame, now: Column) -> DataFrame:
    """Age of the newest fetch against the warn and error limits; one row even when empty."""
    agg = raw.agg(F.max("ingested_at").alias("max_ingested_at"))
    age = fractional_hours("max_ingested_at", now)
    return agg.select("max_ingested_at", age.alias("age_hours")).withColumn("status", freshness_status(F.col("age_hours")))


def feed_freshness(raw: DataFrame, now: Column) -> DataFrame:
    """Per (country, source): newest fetch, newest reading, age and status."""
    agg = raw.groupBy("country", "source").agg(
        F.max("ingested_at").alias("max_ingested_at"), F.max("ts_utc").alias("last_ts_utc")
    )
    return agg.withColumn("age_hours", fractional_hours("max_ingested_at", now)).withColumn(
        "status", freshness_status(F.col("age_hours"))
    )


def _named(name: str, severity: str, failures: Column) -> Column:
    return F.struct(F.lit(name).alias("check"), F.lit(severity).alias("severity"), failures.cast("bigint").alias("failures"))


def counted_check(name: str, severity: str, violations: DataFrame) -> DataFrame:
    """One row for a check: check, severity and its number of violating rows."""
    counted = violations.agg(F.count(F.lit(1)).alias("n"))
    return counted.select(F.inline(F.array(_named(name, severity, F.col("n")))))


def table_checks(
    table_name: str,
    df: DataFrame,
    unique: list[str] = (),
    not_null_error: list[str] = (),
    not_null_warn: list[str] = (),
    accepted: list[tuple[str, list, str]] = (),
) -> list[DataFrame]:
    """The checks of one table, each a row of check, severity and failures.

    Checks of nulls and of accepted values share one aggregate, whose columns are turned into rows. A value outside its list counts once,
    however many rows hold it.
    """
    nulls = [(f"{table_name}.{c}.not_null", ERROR, F.count_if(F.col(c).isNull())) for c in not_null_error]
    nulls += [(f"{table_name}.{c}.not_null", WARN, F.count_if(F.col(c).isNull())) for c in not_null_warn]
    wrong = [
        (f"{table_name}.{c}.accepted", severity, F.count_distinct(F.when(~F.col(c).isin(*values), F.col(c))))
        for c, values, severity in accepted
    ]
    out = [counted_check(f"{table_name}.{c}.unique", ERROR, check_unique(df, c)) for c in unique]
    if nulls or wrong:
        totals = df.agg(*[failures.alias(f"_{i}") for i, (_, _, failures) in enumerate(nulls + wrong)])
        rows = [_named(name, severity, F.col(f"_{i}")) for i, (name, severity, _) in enumerate(nulls + wrong)]
        out.append(totals.select(F.explode(F.array(*rows)).alias("row")).select("row.*"))
    return out


def staged_checks(staged: DataFrame) -> list[DataFrame]:
    return table_checks(
        "staged_load",
        staged,
        unique=["observation_key"],
        not_null_error=["observation_key", "country", "ts_utc", "series_type"],
        not_null_warn=["load_mw"],
        accepted=[("series_type", ACCEPTED_SERIES_TYPES, ERROR), ("interval_minutes", ACCEPTED_INTERVALS, WARN)],
    )


def hourly_checks(hourly: DataFrame) -> list[DataFrame]:
    return table_checks(
        "load_hourly",
        hourly,
        unique=["load_hour_key"],
        not_null_error=["load_hour_key", "hour_utc", "is_complete_hour"],
        not_null_warn=["load_mw"],
    ) + [counted_check("load_hourly.hour_utc.missing_hours", WARN, missing_hours(hourly))]


def accuracy_checks(accuracy: DataFrame) -> list[DataFrame]:
    return table_checks(
        "forecast_accuracy",
        accuracy,
        unique=["accuracy_key"],
        not_null_error=["accuracy_key", "actual_mw", "forecast_mw", "abs_pct_error"],
    )


def raw_checks(raw: DataFrame) -> list[DataFrame]:
    return [counted_check("observations.value.residual_identity_check", WARN, residual_identity_check(raw))]


def suite_table(spark: SparkSession, checks: list[DataFrame]) -> DataFrame:
    """One row per check: check, severity, failures and status (pass, or the severity)."""
    if not checks:
        return spark.createDataFrame([], "check string, severity string, failures bigint, status string")
    out = checks[0]
    for more in checks[1:]:
        out = out.unionByName(more)
    return out.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.col("severity"))
    )


# Reference SQL (DuckDB) over a view `observations`.
RESIDUAL_IDENTITY_SQL = f"""
WITH w AS ({COMPONENT_PIVOT_SQL})
SELECT country, ts_utc, residual_mw, load_mw - solar_mw - wind_on_mw - wind_off_mw AS expected_residual_mw,
       residual_mw - (load_mw - solar_mw - wind_on_mw - wind_off_mw) AS discrepancy_mw
FROM w
WHERE load_mw IS NOT NULL AND residual_mw IS NOT NULL
  AND abs(residual_mw - (load_mw - solar_mw - wind_on_mw - wind_off_mw)) > 1.0
"""
