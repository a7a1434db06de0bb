"""Names, feeds, schemas and default parameters shared by the whole library."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Feed labels as they appear in `source`, and the series type each one maps to.
ACTUAL_SOURCE = "energy_charts.public_power"
FORECAST_SOURCE = "energy_charts.public_power_forecast"
TOTAL_SOURCE = "energy_charts.total_power"
SOURCE_TYPES = {ACTUAL_SOURCE: "actual", FORECAST_SOURCE: "forecast"}

LOAD_SERIES = "load"
# Components of the residual load identity: residual = load - solar - onshore - offshore.
COMPONENT_SERIES = ["load", "residual_load", "solar", "wind_onshore", "wind_offshore"]

LOCAL_ZONE = "Europe/Berlin"
# Time zones of areas outside Central European Time, by the first two letters of their codes.
AREA_ZONES = {
    "pt": "Europe/Lisbon", "gb": "Europe/London", "ie": "Europe/Dublin", "fi": "Europe/Helsinki", "ee": "Europe/Tallinn",
    "lv": "Europe/Riga", "lt": "Europe/Vilnius", "ro": "Europe/Bucharest", "bg": "Europe/Sofia", "gr": "Europe/Athens",
}
EXPECTED_SCHEMA_VERSION = "2.0"
REVISION_TOLERANCE = 0.001
IDENTITY_TOLERANCE_MW = 1.0
FRESHNESS_WARN_HOURS = 26.0
FRESHNESS_ERROR_HOURS = 48.0
ACCEPTED_SERIES_TYPES = ["actual", "forecast"]
ACCEPTED_INTERVALS = [15, 60]

# Lags in rows of hourly data (1, 2, 7 and 14 days) and the trailing-mean frame.
LAG_ROWS = {"lag_1d": 24, "lag_2d": 48, "lag_7d": 168, "lag_14d": 336}
TRAILING_MEAN_FIRST = 191
TRAILING_MEAN_LAST = 24
TRAILING_MEAN_ROWS = 168

MIN_TRAIN_MONTHS = 12
WARMUP_MONTHS = 2

# The raw observations table: one row per area, timestamp, series and feed per fetch.
RAW_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("bidding_zone", StringType()),
        StructField("ts_utc", TimestampType()),
        StructField("ts_local", StringType()),
        StructField("series_id", StringType()),
        StructField("series_name", StringType()),
        StructField("value", DoubleType()),
        StructField("unit", StringType()),
        StructField("interval_minutes", LongType()),
        StructField("source", StringType()),
        StructField("source_url", StringType()),
        StructField("schema_version", StringType()),
        StructField("available_until", StringType()),
        StructField("generated_at", StringType()),
        StructField("payload_sha256", StringType()),
        StructField("ingested_at", TimestampType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# A landed response: one row per fetch.
LANDING_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("source", StringType()),
        StructField("url", StringType()),
        StructField("fetched_at", TimestampType()),
        StructField("body", StringType()),
    ]
)
FETCH_KEY = ["country", "source", "url", "fetched_at"]

# The response body. `series` entries are string maps so that an explicit
# `"unit": null` can be told apart from an absent unit key, and `values` are
# strings so that numeric strings and numbers both survive before the cast.
BODY_SCHEMA = StructType(
    [
        StructField("schema_version", StringType()),
        StructField("deprecated", BooleanType()),
        StructField("bidding_zone", StringType()),
        StructField("unit", StringType()),
        StructField("interval_minutes", LongType()),
        StructField("available_until", StringType()),
        StructField("generated_at", StringType()),
        StructField("series", ArrayType(MapType(StringType(), StringType()))),
        StructField(
            "data",
            ArrayType(
                StructType(
                    [
                        StructField("timestamp", StringType()),
                        StructField("values", MapType(StringType(), StringType())),
                    ]
                )
            ),
        ),
    ]
)

# Column lists of the marts.
STAGED_COLUMNS = [
    "observation_key", "country", "ts_utc", "ts_local", "series_type", "load_mw",
    "interval_minutes", "available_until", "ingested_at",
]
CALENDAR_COLUMNS = ["hour_of_day_local", "day_of_week_local", "month_local", "date_local", "is_weekend"]
HOURLY_COLUMNS = [
    "load_hour_key", "country", "series_type", "hour_utc", "load_mw", "load_mw_min", "load_mw_max",
    "readings_present", "readings_expected", "is_complete_hour", "hour_of_day_local",
    "day_of_week_local", "month_local", "date_local", "is_weekend", "ingested_at",
]
ACCURACY_COLUMNS = [
    "accuracy_key", "country", "hour_utc", "date_local", "actual_mw", "forecast_mw", "error_mw",
    "abs_error_mw", "abs_pct_error", "hour_of_day_local", "day_of_week_local", "month_local",
    "is_weekend", "is_complete_hour",
]
REVISION_COLUMNS = [
    "country", "ts_utc", "series_type", "previous_mw", "revised_mw", "revision_mw", "revision_pct",
    "previous_ingested_at", "revised_at", "hours_after_observation",
]
FEATURE_COLUMNS = [
    "country", "hour_utc", "date_local", "hour_of_day_local", "day_of_week_local", "month_local",
    "is_weekend", "actual_mw", "tso_forecast_mw", "is_holiday", "is_bridge_day", "is_easter_period",
    "is_christmas_period", "is_special_day", "lag_1d", "lag_2d", "lag_7d", "lag_14d", "lag_7d_mean",
]
# Model inputs in order; the operator's forecast is never one of them and the
# one-day lag leaks the target's own recent past, so it is only added on request.
MODEL_FEATURES = [
    "hour_of_day_local", "day_of_week_local", "month_local", "is_weekend", "is_holiday",
    "is_bridge_day", "is_easter_period", "is_christmas_period", "is_special_day",
    "lag_2d", "lag_7d", "lag_14d", "lag_7d_mean",
]
LEAKY_FEATURE = "lag_1d"
RESULT_COLUMNS = FEATURE_COLUMNS + ["month_start", "model_mw"]

# Boosted-tree settings of the load model: 400 trees, learning rate 0.05,
# at most 31 leaves (depth 4 in a level-wise learner: at most 16), seed 42.
GBT_TREES = 400
GBT_LEARNING_RATE = 0.05
GBT_MAX_DEPTH = 4
GBT_SEED = 42
