"""Calendar, special-day and lag features of the load model.

Lags count rows, not hours, within each area ordered by hour: a missing hour
shifts them, which is why the gap check exists. All lags, the trailing mean and
the area's year range come from one window partitioning by area. The feature
frame has one row per area and hour, so an area's partition is bounded by the
hours in its span (about 8,800 a year), not by the volume of raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.config import (
    FEATURE_COLUMNS,
    LAG_ROWS,
    LEAKY_FEATURE,
    MODEL_FEATURES,
    TRAILING_MEAN_FIRST,
    TRAILING_MEAN_LAST,
    TRAILING_MEAN_ROWS,
)
from loadlens.functions.holidays import holiday_name, with_special_day_flags


def holiday_calendar(spark: SparkSession, first_year: int | None, last_year: int | None) -> DataFrame:
    """One row per holiday date of every year in [first_year, last_year]."""
    return holiday_calendar_for(spark.range(1).select(F.lit(first_year).alias("y0"), F.lit(last_year).alias("y1")))


def holiday_calendar_for(bounds: DataFrame) -> DataFrame:
    """Holidays for a one-row frame of year bounds `y0`, `y1` (nulls give no rows)."""
    days = bounds.where(F.col("y0").isNotNull() & F.col("y1").isNotNull()).select(
        F.explode(F.sequence(F.make_date("y0", F.lit(1), F.lit(1)), F.make_date("y1", F.lit(12), F.lit(31)))).alias("d")
    )
    return (
        days.select(F.col("d").alias("holiday_date"), holiday_name("d").alias("holiday_name"))
        .where(F.col("holiday_name").isNotNull())
    )


def special_day_calendar(dates: DataFrame) -> DataFrame:
    """Flags for every date from the least to the greatest of `dates.date_local`.

    Holidays count only for the years of that date range.
    """
    bounds = dates.agg(F.min("date_local").alias("d0"), F.max("date_local").alias("d1"))
    days = bounds.where(F.col("d0").isNotNull()).select(
        F.explode(F.sequence("d0", "d1")).alias("date_local"),
        F.year("d0").alias("_y0"),
        F.year("d1").alias("_y1"),
    )
    flagged = with_special_day_flags(days, "date_local", "_y0", "_y1")
    return flagged.select(
        "date_local",
        F.dayofweek("date_local").isin(1, 7).cast("int").alias("is_weekend"),
        "is_holiday", "is_bridge_day", "is_easter_period", "is_christmas_period", "is_special_day",
    )


def feature_table(wide: DataFrame) -> DataFrame:
    """Calendar flags and lagged actuals per area and hour, without rows lacking full history.

    Rows with a null actual stay (they have no label but keep their place in the lags).
    """
    by_area = Window.partitionBy("country")
    ordered = by_area.orderBy("hour_utc")
    trailing = ordered.rowsBetween(-TRAILING_MEAN_FIRST, -TRAILING_MEAN_LAST)
    y = F.year("date_local")
    enriched = wide.select(
        "*",
        F.min(y).over(by_area).alias("_y0"),
        F.max(y).over(by_area).alias("_y1"),
        *[F.lag("actual_mw", n).over(ordered).alias(name) for name, n in LAG_ROWS.items()],
        F.when(
            F.count("actual_mw").over(trailing) == TRAILING_MEAN_ROWS, F.avg("actual_mw").over(trailing)
        ).alias("lag_7d_mean"),
    )
    kept = enriched.na.drop(subset=[*LAG_ROWS.keys(), "lag_7d_mean"]).withColumn("is_weekend", F.col("is_weekend").cast("int"))
    return with_special_day_flags(kept, "date_local", "_y0", "_y1").select(*FEATURE_COLUMNS)


def model_features(allow_leakage: bool = False) -> list[str]:
    return MODEL_FEATURES + ([LEAKY_FEATURE] if allow_leakage else [])


def feature_matrix(features: DataFrame, allow_leakage: bool = False) -> DataFrame:
    """Labelled rows: label and the ordered feature array; lag_1d only on request."""
    names = model_features(allow_leakage)
    return features.where(F.col("actual_mw").isNotNull()).select(
        "country",
        "hour_utc",
        F.col("actual_mw").alias("label"),
        F.array(*[F.col(c).cast("double") for c in names]).alias("features"),
    )
