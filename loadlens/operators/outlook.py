"""Looking ahead from the stored hourly table: bands around the operator's forecast, and load of the next day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import GBT_TREES, LOCAL_ZONE
from loadlens.functions.holidays import with_special_day_flags
from loadlens.functions.timecols import calendar_columns
from loadlens.operators.backtest import predict_by_area
from loadlens.operators.features import feature_table
from loadlens.operators.pairing import actual_forecast_wide

MONTHS_TO_LEARN = 12
BAND = (0.1, 0.9)
# Hours before the day in which an area must have load to get a forecast.
RECENT_HOURS = 336
LAGS = {"lag_2d": 48, "lag_7d": 168, "lag_14d": 336}


def _quantile(ordered: str, share: float):
    """A quantile of a sorted array, interpolated between the closest ranks."""
    place = (F.size(ordered) - 1) * F.lit(share)
    low = F.floor(place).cast("int")
    first, second = F.get(ordered, low), F.get(ordered, F.least(low + 1, F.size(ordered) - 1))
    return first + (place - low) * (second - first)


def forecast_bands(hours: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """The operator's forecast, corrected for its past bias, with a band that held 80 % of past errors.

    Errors (actual minus forecast) are learned per area and local hour from all earlier local months. A forecast is reported once 12 earlier
    months have errors. `start` and `end`, inclusive local dates, limit the rows returned and not what is learned.
    """
    wide = actual_forecast_wide(hours.where(F.col("series_type").isin("actual", "forecast"))).where("tso_forecast_mw is not null")
    if end is not None:
        wide = wide.where(F.col("date_local") <= F.lit(end))
    wide = wide.withColumn("month", F.trunc("date_local", "month"))
    error = F.col("actual_mw") - F.col("tso_forecast_mw")
    hour = F.struct("hour_utc", "date_local", "actual_mw", "tso_forecast_mw")
    # One row per area, local hour and month, with at most 31 hours (32 where clocks go back). All of an area's rows are in one task.
    monthly = wide.groupBy("country", "hour_of_day_local", F.trunc("date_local", "month").alias("month")).agg(
        F.collect_list(hour).alias("hours"), F.collect_list(error).alias("errors")
    )
    earlier = Window.partitionBy("country", "hour_of_day_local").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    # The same for all hours of the day: months begin more than a day apart.
    all_earlier = Window.partitionBy("country").orderBy(F.unix_date("month")).rangeBetween(Window.unboundedPreceding, -1)
    with_errors = F.collect_set(F.when(F.size("errors") > 0, F.col("month"))).over(all_earlier)
    past = F.flatten(F.collect_list("errors").over(earlier))
    learned = monthly.select("country", "hours", F.size(with_errors).alias("months"), past.alias("past")).where(F.col("months") >= MONTHS_TO_LEARN)
    total = F.aggregate("past", F.lit(0.0), lambda x, y: x + y)
    stats = learned.withColumn("past", F.array_sort("past")).select(
        "country", "hours", F.try_divide(total, F.size("past")).alias("bias_mw"),
        *[_quantile("past", share).alias(name) for name, share in zip(("low", "high"), BAND)],
    )
    rows = stats.select("country", F.inline("hours"), "bias_mw", "low", "high")
    if start is not None:
        rows = rows.where(F.col("date_local") >= F.lit(start))
    forecast = F.col("tso_forecast_mw")
    return rows.select(
        "country", "hour_utc", "actual_mw", "tso_forecast_mw", "bias_mw", (forecast + F.col("bias_mw")).alias("corrected_mw"),
        (forecast + F.col("low")).alias("low_mw"), (forecast + F.col("high")).alias("high_mw"),
    )


def _day_features(wide: DataFrame, day: date) -> DataFrame:
    """Calendar, special-day flags and past load of every hour of a local day, for areas with recent load.

    `known_lag_7d` is the load a week before, or null; the features fill what is missing with the area's recent mean.
    """
    midnight = F.to_utc_timestamp(F.lit(day).cast("timestamp"), LOCAL_ZONE)
    after = F.to_utc_timestamp(F.date_add(F.lit(day), 1).cast("timestamp"), LOCAL_ZONE)
    ago = (F.unix_seconds(midnight) - F.unix_seconds("hour_utc")) / 3600
    recent = wide.where((ago > 0) & (ago <= RECENT_HOURS) & F.col("actual_mw").isNotNull())
    mean = F.coalesce(F.avg(F.when(ago <= 168, F.col("actual_mw"))), F.avg("actual_mw")).alias("lag_7d_mean")
    areas = recent.groupBy("country").agg(mean, F.year(F.min("date_local")).alias("first_year"))
    hours = areas.withColumn("hour_utc", F.explode(F.sequence(midnight, after - F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 1 HOUR"))))
    # Each past hour is a lag of up to three hours of the day.
    moved = F.explode(F.array(*[F.struct(F.lit(name).alias("lag"), F.timestamp_seconds(F.unix_seconds("hour_utc") + 3600 * n).alias("at")) for name, n in LAGS.items()]))
    lagged = recent.select("country", "actual_mw", moved.alias("to")).groupBy("country", F.col("to.at").alias("hour_utc")).agg(
        *[F.max(F.when(F.col("to.lag") == name, F.col("actual_mw"))).alias(name) for name in LAGS]
    )
    rows = hours.join(lagged, ["country", "hour_utc"], "left").withColumn("known_lag_7d", F.col("lag_7d"))
    filled = rows.select(
        "country", "hour_utc", "known_lag_7d", "lag_7d_mean", "first_year", F.lit(day.year).alias("last_year"), *calendar_columns("hour_utc"),
        *[F.coalesce(name, "lag_7d", "lag_14d", "lag_2d", "lag_7d_mean").alias(name) for name in LAGS],
    )
    return with_special_day_flags(filled, "date_local", "first_year", "last_year")


def day_ahead_forecast(hours: DataFrame, day: date | None = None, trees: int = GBT_TREES) -> DataFrame:
    """Hourly load of every area on a local day, from boosted trees trained on all earlier days: country, hour_utc, lag_7d, model_mw.

    The default is the day after the last one with load. Areas without load in the two weeks before get no forecast.
    Each area has a model of its own; where its history is too short for one, the load of a week ago is the best guess.
    """
    wide = actual_forecast_wide(hours.where("series_type = 'actual'"))
    if day is None:
        last = wide.where("actual_mw is not null").agg(F.date_add(F.max("date_local"), 1)).first()[0]
        day = last or date(1970, 1, 1)
    wide = wide.where(F.col("date_local") < F.lit(day)).checkpoint()
    rows = _day_features(wide, day).checkpoint()
    predicted = predict_by_area(feature_table(wide), rows, trees)
    return rows.select("country", "hour_utc", F.col("known_lag_7d").alias("lag_7d")).join(predicted, ["country", "hour_utc"])
