"""Profiles of the raw table: what arrived, per feed and per series, exact and approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.config import LOAD_SERIES
from loadlens.functions.timecols import parse_iso_instant, iso_offset_minutes

# In microseconds.
QUARTER_HOUR = 900_000_000


def ingest_profile(raw: DataFrame) -> DataFrame:
    """Per source: rows, load rows, sorted distinct units, distinct areas and series, fetch time range."""
    return raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("series_id") == LOAD_SERIES).alias("load_rows"),
        F.array_sort(F.collect_set("unit")).alias("units"),
        F.count_distinct("country").alias("countries"),
        F.count_distinct("series_id").alias("series"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    )


def approx_ingest_profile(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source: exact rows; HyperLogLog++ counts of readings, areas and fetches.

    Sketches merge map-side, so the cost is one pass and a tiny shuffle whatever the volume.
    """
    return raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("country", "ts_utc", "series_id"), rsd).alias("readings"),
        F.approx_count_distinct("country", rsd).alias("areas"),
        F.approx_count_distinct(F.struct("country", "ingested_at"), rsd).alias("fetches"),
    )


def series_catalog(raw: DataFrame) -> DataFrame:
    """Every series per area and feed: time range, readings, resolutions, units, names and nulls.

    Distinct instants are counted with a bit for each quarter-hour of a UTC day, so that a day of a series is one small row. An instant
    between quarter-hours has a row of its own, and the count is exact for any input.
    """
    series = ["country", "source", "series_id"]
    micros = F.unix_micros("ts_utc")
    whole = micros % QUARTER_HOUR == 0
    quarter = F.when(whole, F.pmod(F.floor(micros / QUARTER_HOUR), F.lit(96))).when(~whole, 0).cast("int")
    days = (
        raw.withColumn("_quarter", quarter)
        .withColumn("_bit", F.expr("shiftleft(1L, _quarter % 48)"))
        .groupBy(*series, F.when(whole, F.date_trunc("day", "ts_utc")).otherwise(F.col("ts_utc")).alias("_slot"))
        .agg(
            F.bit_or(F.when(F.col("_quarter") < 48, F.col("_bit"))).alias("_morning"),
            F.bit_or(F.when(F.col("_quarter") >= 48, F.col("_bit"))).alias("_afternoon"),
            F.min("ts_utc").alias("first_ts"),
            F.max("ts_utc").alias("last_ts"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
        )
    )
    held = F.coalesce(F.bit_count("_morning"), F.lit(0)) + F.coalesce(F.bit_count("_afternoon"), F.lit(0))
    counts = days.groupBy(*series).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum(held).alias("readings"),
        F.sum("rows").alias("rows"),
        F.sum("null_values").alias("null_values"),
    )
    seen = raw.select(*series, "interval_minutes", "unit", "series_name").distinct().groupBy(*[F.col(c).alias(f"_{c}") for c in series]).agg(
        F.array_sort(F.collect_set("interval_minutes")).alias("intervals"),
        F.array_sort(F.collect_set("unit")).alias("units"),
        F.array_sort(F.collect_set("series_name")).alias("names"),
    )
    return counts.join(seen, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in series]).select(
        *series, "first_ts", "last_ts", "readings", "rows", "intervals", "units", "names", "null_values"
    )


def normalize_timestamps(raw: DataFrame) -> DataFrame:
    """Per distinct ts_local text: the instant and offset it denotes, rows, and rows whose ts_utc disagrees."""
    parsed = parse_iso_instant("ts_local")
    agg = raw.groupBy("ts_local").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(F.col("ts_utc") == parsed, F.lit(False))).alias("mismatched"),
    )
    return agg.select(
        "ts_local",
        parse_iso_instant("ts_local").alias("parsed_utc"),
        iso_offset_minutes("ts_local").alias("offset_minutes"),
        "rows",
        "mismatched",
    )


# Reference SQL (DuckDB) over a view `observations`.
INGEST_PROFILE_SQL = """
SELECT source, count(*) AS rows, sum(CASE WHEN series_id = 'load' THEN 1 ELSE 0 END)::BIGINT AS load_rows,
       coalesce(list_sort(list_distinct(list(unit) FILTER (WHERE unit IS NOT NULL))), []) AS units,
       count(DISTINCT country) AS countries, count(DISTINCT series_id) AS series,
       min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM observations GROUP BY 1
"""

SERIES_CATALOG_SQL = """
SELECT country, source, series_id, min(ts_utc) AS first_ts, max(ts_utc) AS last_ts,
       count(DISTINCT ts_utc) AS readings, count(*) AS rows,
       coalesce(list_sort(list_distinct(list(interval_minutes) FILTER (WHERE interval_minutes IS NOT NULL))), []) AS intervals,
       coalesce(list_sort(list_distinct(list(unit) FILTER (WHERE unit IS NOT NULL))), []) AS units,
       coalesce(list_sort(list_distinct(list(series_name) FILTER (WHERE series_name IS NOT NULL))), []) AS names,
       sum(CASE WHEN value IS NULL THEN 1 ELSE 0 END)::BIGINT AS null_values
FROM observations GROUP BY 1, 2, 3
"""
