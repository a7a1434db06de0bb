"""Actual beside forecast: the accuracy mart, the model's wide frame and feed comparisons.

Pairs are built by a conditional aggregate on (country, hour_utc) rather than a
self-join: the hourly table is already partitioned by those columns, so the
pairing adds no shuffle and a missing side is visible as a zero count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import ACCURACY_COLUMNS, LOCAL_ZONE
from loadlens.functions.timecols import calendar_columns, calendar_sql, pipe_key, utc_stamp
from loadlens.operators.resample import LOAD_HOURLY_SQL


def _side(series_type: str, column: str):
    return F.max(F.when(F.col("series_type") == series_type, F.col(column)))


def forecast_accuracy(hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Inner pairing of actual and forecast hours with signed, absolute and relative error.

    Rows that are dealt by a column `_day` need no further shuffle.
    """
    day = [c for c in hourly.columns if c == "_day"]
    pairs = (
        hourly.groupBy(*day, "country", "hour_utc")
        .agg(
            F.count_if(F.col("series_type") == "actual").alias("_n_actual"),
            F.count_if(F.col("series_type") == "forecast").alias("_n_forecast"),
            _side("actual", "load_mw").alias("actual_mw"),
            _side("forecast", "load_mw").alias("forecast_mw"),
            _side("actual", "is_complete_hour").alias("is_complete_hour"),
        )
        .where((F.col("_n_actual") > 0) & (F.col("_n_forecast") > 0))
    )
    err = F.col("actual_mw") - F.col("forecast_mw")
    hod, dow, month, date_local, weekend = calendar_columns("hour_utc", zone)
    return pairs.select(
        pipe_key(F.col("country"), utc_stamp("hour_utc", "yyyyMMddHH")).alias("accuracy_key"),
        "country",
        "hour_utc",
        date_local,
        "actual_mw",
        "forecast_mw",
        err.alias("error_mw"),
        F.abs(err).alias("abs_error_mw"),
        F.try_divide(F.abs(err), F.nullif(F.col("actual_mw"), F.lit(0.0))).alias("abs_pct_error"),
        hod,
        dow,
        month,
        weekend,
        "is_complete_hour",
    ).select(*ACCURACY_COLUMNS)


def actual_forecast_wide(hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Per (country, hour_utc): actual_mw and tso_forecast_mw with the local calendar.

    An hour is kept when either value is not null.
    """
    wide = (
        hourly.where(F.col("series_type").isin("actual", "forecast"))
        .groupBy("country", "hour_utc")
        .agg(_side("actual", "load_mw").alias("actual_mw"), _side("forecast", "load_mw").alias("tso_forecast_mw"))
        .where(F.col("actual_mw").isNotNull() | F.col("tso_forecast_mw").isNotNull())
    )
    hod, dow, month, date_local, weekend = calendar_columns("hour_utc", zone)
    return wide.select(
        "country", "hour_utc", date_local, hod, dow, month, weekend, "actual_mw", "tso_forecast_mw"
    )


def definition_mismatch(hourly: DataFrame) -> DataFrame:
    """Distribution of actual minus forecast per (country, actual feed type).

    A difference that never changes sign means the two feeds measure different things.
    """
    # The rows of an hour, one for each feed, are together after the hourly rollup, so no second read or join is needed.
    forecast = F.max(F.when(F.col("series_type") == "forecast", F.col("load_mw"))).over(Window.partitionBy("country", "hour_utc"))
    diff = F.col("load_mw") - F.col("_forecast")
    return (
        hourly.select("country", "hour_utc", "series_type", "load_mw", forecast.alias("_forecast"))
        .where((F.col("series_type") != "forecast") & diff.isNotNull())
        .groupBy("country", "series_type")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(diff).alias("min_diff_mw"),
            F.max(diff).alias("max_diff_mw"),
            F.avg(diff).alias("mean_diff_mw"),
            F.avg((diff > 0).cast("double")).alias("share_positive"),
        )
    )


def component_pivot(raw: DataFrame, source: str, series: dict[str, str]) -> DataFrame:
    """Greatest value of each named series per (country, ts_utc) over all versions.

    `series` maps series ids to output column names. One scan, one aggregate.
    """
    rows = raw.where((F.col("source") == source) & F.col("series_id").isin(*series.keys()))
    aggs = [F.max(F.when(F.col("series_id") == sid, F.col("value"))).alias(name) for sid, name in series.items()]
    return rows.groupBy("country", "ts_utc").agg(*aggs)


# Reference SQL (DuckDB, session zone UTC) over a view `observations`.
FORECAST_ACCURACY_SQL = f"""
WITH hourly AS ({LOAD_HOURLY_SQL}),
a AS (SELECT * FROM hourly WHERE series_type = 'actual'),
f AS (SELECT * FROM hourly WHERE series_type = 'forecast')
SELECT a.country || '|' || strftime(a.hour_utc, '%Y%m%d%H') AS accuracy_key, a.country, a.hour_utc, a.date_local,
       a.load_mw AS actual_mw, f.load_mw AS forecast_mw, a.load_mw - f.load_mw AS error_mw,
       abs(a.load_mw - f.load_mw) AS abs_error_mw, abs(a.load_mw - f.load_mw) / nullif(a.load_mw, 0) AS abs_pct_error,
       a.hour_of_day_local, a.day_of_week_local, a.month_local, a.is_weekend, a.is_complete_hour
FROM a JOIN f ON a.country = f.country AND a.hour_utc = f.hour_utc
"""

ACTUAL_FORECAST_WIDE_SQL = f"""
WITH hourly AS ({LOAD_HOURLY_SQL}),
w AS (
  SELECT country, hour_utc, max(CASE WHEN series_type = 'actual' THEN load_mw END) AS actual_mw,
         max(CASE WHEN series_type = 'forecast' THEN load_mw END) AS tso_forecast_mw
  FROM hourly WHERE series_type IN ('actual', 'forecast') GROUP BY 1, 2)
SELECT country, hour_utc, {calendar_sql('hour_utc')}, actual_mw, tso_forecast_mw
FROM w WHERE actual_mw IS NOT NULL OR tso_forecast_mw IS NOT NULL
"""

DEFINITION_MISMATCH_SQL = f"""
WITH hourly AS ({LOAD_HOURLY_SQL}),
p AS (
  SELECT a.country, a.series_type, a.load_mw - f.load_mw AS d
  FROM hourly a JOIN hourly f ON a.country = f.country AND a.hour_utc = f.hour_utc AND f.series_type = 'forecast'
  WHERE a.series_type <> 'forecast' AND a.load_mw IS NOT NULL AND f.load_mw IS NOT NULL)
SELECT country, series_type, count(*) AS n, min(d) AS min_diff_mw, max(d) AS max_diff_mw, avg(d) AS mean_diff_mw,
       avg(CASE WHEN d > 0 THEN 1.0 ELSE 0.0 END) AS share_positive
FROM p GROUP BY 1, 2
"""

COMPONENT_PIVOT_SQL = """
SELECT country, ts_utc,
       max(CASE WHEN series_id = 'load' THEN value END) AS load_mw,
       max(CASE WHEN series_id = 'residual_load' THEN value END) AS residual_mw,
       max(CASE WHEN series_id = 'solar' THEN value END) AS solar_mw,
       max(CASE WHEN series_id = 'wind_onshore' THEN value END) AS wind_on_mw,
       max(CASE WHEN series_id = 'wind_offshore' THEN value END) AS wind_off_mw
FROM observations
WHERE source = 'energy_charts.public_power'
  AND series_id IN ('load', 'residual_load', 'solar', 'wind_onshore', 'wind_offshore')
GROUP BY 1, 2
"""
