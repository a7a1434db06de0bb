"""Versioned readings: the newest version of each reading, history and restatements.

The raw table is append-only; a later fetch of the same reading adds a version
ordered by ``ingested_at``. The newest version wins even when its value is
null, with no lateness limit. Versions that share an ``ingested_at`` are
ordered by all remaining columns, so the pick is deterministic and identical
copies are always adjacent (a copy therefore never looks like a change).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import (
    ACTUAL_SOURCE,
    FORECAST_SOURCE,
    LOAD_SERIES,
    RAW_COLUMNS,
    REVISION_COLUMNS,
    REVISION_TOLERANCE,
    STAGED_COLUMNS,
)
from loadlens.functions.timecols import hour_floor, hours_between, pipe_key, utc_stamp

# Rows that a task sorts in memory.
TASK_ROWS = 250_000
READING_KEY = ["country", "ts_utc", "series_id", "source"]
LOAD_KEY = ["country", "ts_utc", "series_type"]
# What an hourly mean of a reading rests on, in the order that decides between versions of one fetch time.
HOURLY_MEAN_COLUMNS = RAW_COLUMNS[: RAW_COLUMNS.index("interval_minutes") + 1]


def series_type(source: str | Column = "source") -> Column:
    """actual and forecast for the two load feeds; any other feed keeps its own label."""
    s = F.col(source) if isinstance(source, str) else source
    return F.when(s == ACTUAL_SOURCE, F.lit("actual")).when(s == FORECAST_SOURCE, F.lit("forecast")).otherwise(s)


def load_versions(raw: DataFrame) -> DataFrame:
    """Raw rows of the load series, labelled with their series type."""
    return raw.where(F.col("series_id") == LOAD_SERIES).withColumn("series_type", series_type())


def _tie_columns(df: DataFrame, key: list[str]) -> list[str]:
    return [c for c in df.columns if c not in key and c != "ingested_at"]


def newest_first(df: DataFrame, key: list[str]) -> list[Column]:
    """Newest version first; equal fetch times ordered by every other column."""
    return [F.col("ingested_at").desc()] + [F.col(c).desc_nulls_last() for c in _tie_columns(df, key)]


def oldest_first(df: DataFrame, key: list[str]) -> list[Column]:
    """Oldest version first, with the same tie order as `newest_first` reversed."""
    return [F.col("ingested_at").asc()] + [F.col(c).asc_nulls_first() for c in _tie_columns(df, key)]


def _digest(columns: list[str]) -> Column:
    """A 64-bit hash of several columns, in which a null is a value of its own. Most of them repeat through a fetch, and so does the hash."""
    return F.xxhash64(*columns, *[F.isnull(c) for c in columns])


def deal(rows: DataFrame, *columns: str) -> DataFrame:
    """Bring rows that are equal in `columns` into one task. The number of tasks follows the number of rows, so tasks do not grow with the data."""
    return rows.repartition(max(-(-rows.count() // TASK_ROWS), 1), *columns)


def by_area_and_day(rows: DataFrame) -> DataFrame:
    """Adds `_day`, the UTC date of ts_utc, and brings the rows of an area and day into one task.

    Windows and groups on `_day`, country and more columns then need no further shuffle. What a fetch repeats on every row stays side by
    side on the way, which takes a third of the space that single readings take. The number of tasks follows the number of rows.
    """
    tasks = -(-rows.count() // TASK_ROWS)
    return rows.withColumn("_day", F.to_date("ts_utc")).repartition(max(tasks, 1), "country", "_day")


def by_day(rows: DataFrame, time_column: str = "ts_utc") -> DataFrame:
    """Adds `_day` and brings the rows of a UTC date into one task, so that they can be stored by date without another shuffle.

    A large date is split by area: `_day` is a number that stands for a date and some of its areas.
    """
    date = F.to_date(time_column)
    most, total = rows.groupBy(date).count().agg(F.max("count"), F.sum("count")).first()
    # Several small parts to a task even out their sizes.
    parts = -(-4 * (most or 1) // TASK_ROWS) if (most or 1) > TASK_ROWS // 4 else 1
    day = F.unix_date(date) * parts + F.pmod(F.xxhash64("country"), F.lit(parts))
    return rows.withColumn("_day", day).repartition(-(-(total or 1) // TASK_ROWS), "_day")


def pick_newest(df: DataFrame, key: list[str], keep_day: bool = False, to_store: bool = False) -> DataFrame:
    """One row per key, which holds country and ts_utc: the newest version.

    With `keep_day` the result also carries `_day` and stays dealt by it, for an aggregate without another shuffle.
    With `to_store` it is dealt as `by_day` does.
    """
    w = Window.partitionBy("_day", *key).orderBy(*newest_first(df, key))
    dealt = by_day(df) if to_store else by_area_and_day(df)
    newest = dealt.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return newest if keep_day else newest.drop("_day")


def latest_version(raw: DataFrame, by_hour: bool = False) -> DataFrame:
    """The newest row of every (country, ts_utc, series_id, source), all 16 columns.

    With `by_hour` the result has hour_utc, `_day` and only the columns that an hourly aggregate needs, and is partitioned by area and day.
    """
    columns = list(dict.fromkeys([*HOURLY_MEAN_COLUMNS, "source", "ingested_at"])) if by_hour else RAW_COLUMNS
    newest = pick_newest(raw.select(*columns), READING_KEY, keep_day=by_hour)
    return newest.withColumn("hour_utc", hour_floor("ts_utc")) if by_hour else newest


def _staged_projection(df: DataFrame) -> DataFrame:
    extra = [c for c in ("available_until", "ingested_at", "hour_utc", "_day") if c in df.columns]
    return df.select(
        pipe_key(F.col("country"), F.col("series_type"), utc_stamp("ts_utc", "yyyyMMddHHmm")).alias("observation_key"),
        "country",
        "ts_utc",
        "ts_local",
        "series_type",
        F.col("value").alias("load_mw"),
        "interval_minutes",
        *extra,
    )


def current_load(raw: DataFrame, by_hour: bool = False, to_store: bool = False, keep_day: bool = False) -> DataFrame:
    """The staged load rows; with `by_hour`, partitioned by area and day and carrying hour_utc and `_day`, but not available_until.

    Only the columns the staged table keeps (plus those that break ties) are read.
    """
    last = [] if by_hour else ["available_until"]
    versions = load_versions(raw).select(
        "country", "ts_utc", "ts_local", "series_type", "value", "interval_minutes", *last, "ingested_at"
    )
    staged = _staged_projection(pick_newest(versions, LOAD_KEY, by_hour or keep_day, to_store))
    return staged.withColumn("hour_utc", hour_floor("ts_utc")) if by_hour else staged


def staged_load(raw: DataFrame, to_store: bool = False, keep_day: bool = False) -> DataFrame:
    """The current value of every load reading, newest version per (country, ts_utc, series_type).

    `to_store` and `keep_day` are those of `pick_newest`.
    """
    return current_load(raw, to_store=to_store, keep_day=keep_day).select(*STAGED_COLUMNS, *(["_day"] if keep_day else []))


def as_of(raw: DataFrame, moment) -> DataFrame:
    """Raw rows fetched at or before `moment`: the table as it was known then."""
    return raw.where(F.col("ingested_at") <= F.lit(moment).cast("timestamp"))


def version_history(raw: DataFrame) -> DataFrame:
    """Every distinct version of every load reading with the version just before it.

    Rows are shuffled once; the exact-copy removal and the window both reuse that partitioning. Columns that are not returned only tell
    copies from versions. Those that come after the value in the order of versions move as one hash.
    """
    first = [c for c in RAW_COLUMNS[: RAW_COLUMNS.index("value") + 1] if c != "series_id"]
    rest = [c for c in RAW_COLUMNS if c not in (*first, "series_id", "ingested_at")]
    versions = load_versions(raw).select(*first, "series_type", "ingested_at", _digest(rest).alias("_rest"))
    distinct = by_area_and_day(versions).dropDuplicates()
    w = Window.partitionBy("_day", *LOAD_KEY).orderBy(*oldest_first(versions, LOAD_KEY))
    return distinct.select(
        "country",
        "ts_utc",
        "series_type",
        "ingested_at",
        "value",
        F.row_number().over(w).cast("bigint").alias("version_no"),
        F.lag("value").over(w).alias("previous_mw"),
        F.lag("ingested_at").over(w).alias("previous_ingested_at"),
    )


def load_revisions(raw: DataFrame, tolerance: float = REVISION_TOLERANCE) -> DataFrame:
    """Later versions that filled a null or moved the value by more than `tolerance`.

    Exact copies need no removal: versions of one fetch time are ordered by value, so copies sit next to each
    other, and a version compared with its own copy is never a revision. No other column changes the log.
    """
    versions = load_versions(raw).select("country", "ts_utc", "series_type", "value", "ingested_at")
    w = Window.partitionBy("_day", *LOAD_KEY).orderBy(*oldest_first(versions, LOAD_KEY))
    with_prev = by_area_and_day(versions).select(
        "country",
        "ts_utc",
        "series_type",
        F.col("value").alias("revised_mw"),
        F.col("ingested_at").alias("revised_at"),
        F.lag("value").over(w).alias("previous_mw"),
        F.lag("ingested_at").over(w).alias("previous_ingested_at"),
        F.row_number().over(w).alias("_version"),
    )
    prev, new = F.col("previous_mw"), F.col("revised_mw")
    changed = (prev.isNull() & new.isNotNull()) | (
        F.abs(F.coalesce(new, F.lit(0.0)) - F.coalesce(prev, F.lit(0.0))) > F.lit(tolerance)
    )
    revision = new - prev
    return (
        with_prev.where((F.col("_version") > 1) & changed)
        .withColumn("revision_mw", revision)
        .withColumn("revision_pct", F.try_divide(revision, F.nullif(prev, F.lit(0.0))))
        .withColumn("hours_after_observation", hours_between("ts_utc", "revised_at"))
        .select(*REVISION_COLUMNS)
    )


def version_ties(raw: DataFrame) -> DataFrame:
    """Readings whose newest fetch time carries several different rows.

    What is neither returned nor changes from reading to reading moves as one hash.
    """
    kept = [*READING_KEY, "ingested_at", "value", "ts_local"]
    rows = by_area_and_day(raw.select(*kept, _digest([c for c in RAW_COLUMNS if c not in kept]).alias("_rest")))
    w = Window.partitionBy("_day", *READING_KEY)
    newest = rows.withColumn("_max", F.max("ingested_at").over(w)).where(F.col("ingested_at") == F.col("_max")).drop("_max")
    return (
        newest.dropDuplicates()
        .groupBy("_day", *READING_KEY, "ingested_at")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .where(F.col("variants") > 1)
        .select(*READING_KEY, "ingested_at", "variants", "min_value", "max_value")
    )


# Reference SQL (DuckDB, session zone UTC) over a view `observations`; same tie order as above.
LOAD_VERSIONS_SQL = """
SELECT *, CASE WHEN source = 'energy_charts.public_power' THEN 'actual'
               WHEN source = 'energy_charts.public_power_forecast' THEN 'forecast'
               ELSE source END AS series_type
FROM observations WHERE series_id = 'load'
"""

STAGED_LOAD_SQL = f"""
WITH v AS ({LOAD_VERSIONS_SQL}),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY country, ts_utc, series_type
    ORDER BY ingested_at DESC, ts_local DESC NULLS LAST, value DESC NULLS LAST,
             interval_minutes DESC NULLS LAST, available_until DESC NULLS LAST) AS rn
  FROM v)
SELECT country || '|' || series_type || '|' || strftime(ts_utc, '%Y%m%d%H%M') AS observation_key,
       country, ts_utc, ts_local, series_type, value AS load_mw, interval_minutes, available_until, ingested_at
FROM r WHERE rn = 1
"""

LATEST_VERSION_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY country, ts_utc, series_id, source
    ORDER BY ingested_at DESC, bidding_zone DESC NULLS LAST, ts_local DESC NULLS LAST,
             series_name DESC NULLS LAST, value DESC NULLS LAST, unit DESC NULLS LAST,
             interval_minutes DESC NULLS LAST, source_url DESC NULLS LAST, schema_version DESC NULLS LAST,
             available_until DESC NULLS LAST, generated_at DESC NULLS LAST, payload_sha256 DESC NULLS LAST) AS rn
  FROM observations)
WHERE rn = 1
"""

VERSION_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM ({LOAD_VERSIONS_SQL})),
w AS (
  SELECT *, row_number() OVER o AS version_no, lag(value) OVER o AS previous_mw,
         lag(ingested_at) OVER o AS previous_ingested_at
  FROM v
  WINDOW o AS (PARTITION BY country, ts_utc, series_type
               ORDER BY ingested_at, bidding_zone NULLS FIRST, ts_local NULLS FIRST, series_id NULLS FIRST,
                        series_name NULLS FIRST, value NULLS FIRST, unit NULLS FIRST, interval_minutes NULLS FIRST,
                        source NULLS FIRST, source_url NULLS FIRST, schema_version NULLS FIRST,
                        available_until NULLS FIRST, generated_at NULLS FIRST, payload_sha256 NULLS FIRST))
SELECT country, ts_utc, series_type, ingested_at, value, version_no, previous_mw, previous_ingested_at FROM w
"""

LOAD_REVISIONS_SQL = f"""
WITH v AS ({LOAD_VERSIONS_SQL}),
w AS (
  SELECT country, ts_utc, series_type, value AS revised_mw, ingested_at AS revised_at,
         lag(value) OVER o AS previous_mw, lag(ingested_at) OVER o AS previous_ingested_at,
         row_number() OVER o AS version
  FROM v
  WINDOW o AS (PARTITION BY country, ts_utc, series_type
               ORDER BY ingested_at, value NULLS FIRST, ts_local NULLS FIRST, interval_minutes NULLS FIRST,
                        available_until NULLS FIRST, payload_sha256 NULLS FIRST))
SELECT country, ts_utc, series_type, previous_mw, revised_mw, revised_mw - previous_mw AS revision_mw,
       (revised_mw - previous_mw) / nullif(previous_mw, 0) AS revision_pct, previous_ingested_at, revised_at,
       date_sub('hour', ts_utc, revised_at) AS hours_after_observation
FROM w
WHERE version > 1
  AND ((previous_mw IS NULL AND revised_mw IS NOT NULL)
       OR abs(coalesce(revised_mw, 0) - coalesce(previous_mw, 0)) > 0.001)
"""
