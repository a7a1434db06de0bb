"""Hourly rollups of instantaneous readings.

Values are power, so they are averaged, never summed, over an hour. Hours are
grouped in UTC and labelled in local time. A short hour is flagged, not dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.config import HOURLY_COLUMNS, LOCAL_ZONE
from loadlens.functions.timecols import calendar_columns, calendar_sql, pipe_key, utc_stamp
from loadlens.operators.versions import LATEST_VERSION_SQL, STAGED_LOAD_SQL, current_load, latest_version


def _completeness(max_interval: str) -> list:
    expected = F.expr(f"60 div nullif({max_interval}, 0)")
    return [
        expected.alias("readings_expected"),
        (F.col("readings_present") == expected).alias("is_complete_hour"),
    ]


def hourly_rollup(staged_by_hour: DataFrame, zone: str = LOCAL_ZONE, keep_day: bool = False) -> DataFrame:
    """load_hourly from staged rows that carry hour_utc.

    Rows that are partitioned by area and day (``current_load(..., by_hour=True)``) need no further shuffle.
    With `keep_day` neither do their pairs.
    """
    day = [c for c in staged_by_hour.columns if c == "_day"]
    agg = staged_by_hour.groupBy(*day, "country", "series_type", "hour_utc").agg(
        F.avg("load_mw").alias("load_mw"),
        F.min("load_mw").alias("load_mw_min"),
        F.max("load_mw").alias("load_mw_max"),
        F.count("load_mw").alias("readings_present"),
        F.max("interval_minutes").alias("_max_interval"),
        F.max("ingested_at").alias("ingested_at"),
    )
    return agg.select(
        pipe_key(F.col("country"), F.col("series_type"), utc_stamp("hour_utc", "yyyyMMddHH")).alias("load_hour_key"),
        "country", "series_type", "hour_utc", "load_mw", "load_mw_min", "load_mw_max", "readings_present",
        *_completeness("_max_interval"),
        *calendar_columns("hour_utc", zone),
        "ingested_at",
        *day,
    ).select(*HOURLY_COLUMNS, *(day if keep_day else []))


def load_hourly(raw: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Hourly load per (country, series_type, hour_utc) from raw readings, in one shuffle."""
    return hourly_rollup(current_load(raw, by_hour=True), zone)


def hourly_all_series(raw: DataFrame) -> DataFrame:
    """Hourly mean, min, max and completeness of every series of every feed and area."""
    latest = latest_version(raw, by_hour=True)
    agg = latest.groupBy("_day", "country", "source", "series_id", "hour_utc").agg(
        F.avg("value").alias("value_mean"),
        F.min("value").alias("value_min"),
        F.max("value").alias("value_max"),
        F.count("value").alias("readings_present"),
        F.max("interval_minutes").alias("_max_interval"),
    )
    return agg.select(
        "country", "source", "series_id", "hour_utc", "value_mean", "value_min", "value_max",
        "readings_present", *_completeness("_max_interval"),
    )


# Reference SQL (DuckDB, session zone UTC) over a view `observations`.
LOAD_HOURLY_SQL = f"""
WITH staged AS ({STAGED_LOAD_SQL}),
h AS (
  SELECT country, series_type, date_trunc('hour', ts_utc) AS hour_utc, avg(load_mw) AS load_mw,
         min(load_mw) AS load_mw_min, max(load_mw) AS load_mw_max, count(load_mw) AS readings_present,
         60 // nullif(max(interval_minutes), 0) AS readings_expected, max(ingested_at) AS ingested_at
  FROM staged GROUP BY 1, 2, 3)
SELECT country || '|' || series_type || '|' || strftime(hour_utc, '%Y%m%d%H') AS load_hour_key,
       country, series_type, hour_utc, load_mw, load_mw_min, load_mw_max, readings_present,
       readings_expected::BIGINT AS readings_expected, readings_present = readings_expected AS is_complete_hour,
       {calendar_sql('hour_utc')}, ingested_at
FROM h
"""

HOURLY_ALL_SERIES_SQL = f"""
WITH latest AS ({LATEST_VERSION_SQL})
SELECT country, source, series_id, date_trunc('hour', ts_utc) AS hour_utc, avg(value) AS value_mean,
       min(value) AS value_min, max(value) AS value_max, count(value) AS readings_present,
       (60 // nullif(max(interval_minutes), 0))::BIGINT AS readings_expected,
       count(value) = 60 // nullif(max(interval_minutes), 0) AS is_complete_hour
FROM latest GROUP BY 1, 2, 3, 4
"""
