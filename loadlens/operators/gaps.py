"""Time coverage of hourly series: bounds, interior gaps, the hour spine and day coverage.

Gaps are found from consecutive present hours (a window ordered by hour within
each series) instead of exploding a full spine and anti-joining it back, so
the work is proportional to the rows held plus the gaps found. An hourly
series holds at most one row per hour, so a series' rows are bounded by its
time span, not by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.functions.timecols import hours_between, local_day_hours
from loadlens.operators.resample import LOAD_HOURLY_SQL

SERIES_KEY = ["country", "series_type"]


def series_bounds(hourly: DataFrame, key: list[str] = SERIES_KEY) -> DataFrame:
    """First and last hour, hours held and span per series."""
    return (
        hourly.groupBy(*key)
        .agg(F.min("hour_utc").alias("first_hour"), F.max("hour_utc").alias("last_hour"), F.count(F.lit(1)).alias("hours"))
        .withColumn("span_hours", hours_between("first_hour", "last_hour") + 1)
    )


def missing_hours(hourly: DataFrame, key: list[str] = SERIES_KEY) -> DataFrame:
    """Every whole UTC hour between a series' first and last hour that has no row."""
    hours = hourly.select(*key, "hour_utc").dropDuplicates()
    w = Window.partitionBy(*key).orderBy("hour_utc")
    gaps = hours.withColumn("_next", F.lead("hour_utc").over(w)).where(
        F.col("_next") > F.col("hour_utc") + F.expr("INTERVAL 1 HOUR")
    )
    return gaps.select(
        *key,
        F.explode(
            F.sequence(
                F.col("hour_utc") + F.expr("INTERVAL 1 HOUR"),
                F.col("_next") - F.expr("INTERVAL 1 HOUR"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("missing_hour"),
    )


def hour_spine(hourly: DataFrame, key: list[str] = SERIES_KEY) -> DataFrame:
    """Every hour from first to last per series, flagged present or missing. Each row also gives the hours up to the next one."""
    hours = hourly.select(*key, "hour_utc").dropDuplicates()
    following = F.lead("hour_utc").over(Window.partitionBy(*key).orderBy("hour_utc"))
    one = F.expr("INTERVAL 1 HOUR")
    spans = hours.withColumn("_last", F.coalesce(following - one, F.col("hour_utc")))
    spine = spans.select(*key, F.col("hour_utc").alias("_own"), F.explode(F.sequence("hour_utc", "_last", one)).alias("hour_utc"))
    return spine.select(*key, "hour_utc", (F.col("hour_utc") == F.col("_own")).alias("present"))


def coverage_by_day(hourly: DataFrame) -> DataFrame:
    """Hours held, complete and null per local day, against the hours that day has."""
    return (
        hourly.groupBy("country", "series_type", "date_local")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.count_if(F.col("is_complete_hour")).alias("complete_hours"),
            F.count_if(F.col("load_mw").isNull()).alias("null_hours"),
        )
        .withColumn("day_hours", local_day_hours("date_local"))
        .withColumn("missing", F.col("day_hours") - F.col("hours"))
    )


def refetch_ranges(hourly: DataFrame) -> DataFrame:
    """Runs of local dates with fewer complete hours than the date has, as ranges to fetch again."""
    series = ["country", "series_type"]
    held = hourly.groupBy(*series, "date_local").agg(F.count_if(F.coalesce("is_complete_hour", F.lit(False))).alias("complete"))
    dates = held.groupBy(*series).agg(F.explode(F.sequence(F.min("date_local"), F.max("date_local"))).alias("date_local"))
    lacking = local_day_hours("date_local") - F.coalesce("complete", F.lit(0))
    short = dates.join(held, [*series, "date_local"], "left").select(*series, "date_local", lacking.alias("lacking")).where("lacking > 0")
    place = F.row_number().over(Window.partitionBy(*series).orderBy("date_local"))
    # Neighbouring dates minus their place give the same day.
    return (
        short.withColumn("run", F.date_sub("date_local", place))
        .groupBy(*series, "run")
        .agg(
            F.min("date_local").alias("start_date"), F.max("date_local").alias("end_date"),
            F.count(F.lit(1)).alias("days"), F.sum("lacking").alias("hours_short"),
        )
        .drop("run")
    )


# Reference SQL (DuckDB, session zone UTC): a full spine anti-joined to the hourly table.
SERIES_BOUNDS_SQL = f"""
WITH hourly AS ({LOAD_HOURLY_SQL})
SELECT country, series_type, min(hour_utc) AS first_hour, max(hour_utc) AS last_hour, count(*) AS hours,
       date_sub('hour', min(hour_utc), max(hour_utc)) + 1 AS span_hours
FROM hourly GROUP BY 1, 2
"""

HOUR_SPINE_SQL = f"""
WITH hourly AS ({LOAD_HOURLY_SQL}),
b AS (SELECT country, series_type, min(hour_utc) AS h0, max(hour_utc) AS h1 FROM hourly GROUP BY 1, 2),
s AS (SELECT country, series_type, unnest(generate_series(h0, h1, INTERVAL 1 HOUR)) AS hour_utc FROM b)
SELECT s.country, s.series_type, s.hour_utc,
       EXISTS (SELECT 1 FROM hourly h WHERE h.country = s.country AND h.series_type = s.series_type
               AND h.hour_utc = s.hour_utc) AS present
FROM s
"""

MISSING_HOURS_SQL = f"""
SELECT country, series_type, hour_utc AS missing_hour FROM ({HOUR_SPINE_SQL}) WHERE NOT present
"""

COVERAGE_BY_DAY_SQL = f"""
WITH hourly AS ({LOAD_HOURLY_SQL})
SELECT country, series_type, date_local, count(*) AS hours,
       sum(CASE WHEN is_complete_hour THEN 1 ELSE 0 END)::BIGINT AS complete_hours,
       sum(CASE WHEN load_mw IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_hours,
       date_sub('hour', timezone('Europe/Berlin', date_local::TIMESTAMP),
                timezone('Europe/Berlin', (date_local + 1)::TIMESTAMP)) AS day_hours,
       date_sub('hour', timezone('Europe/Berlin', date_local::TIMESTAMP),
                timezone('Europe/Berlin', (date_local + 1)::TIMESTAMP)) - count(*) AS missing
FROM hourly GROUP BY 1, 2, 3
"""
