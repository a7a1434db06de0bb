"""Solar and wind beside load: monthly energy and residual peaks, and what sunshine does to the forecast error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import ACTUAL_SOURCE
from loadlens.functions.timecols import local_wall_clock
from loadlens.operators.resample import hourly_all_series

GENERATION = {"load": "load", "solar": "solar", "wind_onshore": "onshore", "wind_offshore": "offshore"}


def hourly_generation(raw: DataFrame, series: list[str]) -> DataFrame:
    """Hourly means of some series of the public power feed, one column each. Hours without any value are left out."""
    wanted = raw.where((F.col("source") == ACTUAL_SOURCE) & F.col("series_id").isin(series))
    value = {name: F.max(F.when(F.col("series_id") == name, F.col("value_mean"))) for name in series}
    wide = hourly_all_series(wanted).groupBy("country", "hour_utc").agg(*[value[name].alias(GENERATION[name]) for name in series])
    return wide.where(F.coalesce(*[GENERATION[name] for name in series]).isNotNull())


def generation_report(raw: DataFrame) -> DataFrame:
    """Monthly load, solar and wind energy per area, and the greatest load that is left for other plants.

    Shares and residual load rest on the hours in which load, solar and both kinds of wind are known.
    """
    hours = hourly_generation(raw, list(GENERATION))
    load, solar = F.col("load"), F.col("solar")
    wind = F.when(F.coalesce("onshore", "offshore").isNotNull(), F.coalesce("onshore", F.lit(0.0)) + F.coalesce("offshore", F.lit(0.0)))
    residual = load - solar - F.col("onshore") - F.col("offshore")
    full = residual.isNotNull()
    # Of equal residuals the earliest hour counts.
    peak = F.max(F.when(full, F.struct(residual.alias("mw"), (-F.unix_seconds("hour_utc")).alias("before"))))
    green = F.sum(F.when(full, solar + F.col("onshore") + F.col("offshore")))
    months = hours.groupBy("country", F.trunc(local_wall_clock("hour_utc"), "month").alias("month_start")).agg(
        F.sum(load).alias("load_mwh"),
        F.sum(solar).alias("solar_mwh"),
        F.sum(wind).alias("wind_mwh"),
        F.count(residual).alias("full_hours"),
        F.try_divide(100 * green, F.sum(F.when(full, load))).alias("renewable_pct"),
        peak.alias("peak"),
        F.count_if(residual < 0).alias("surplus_hours"),
    )
    return months.select(
        "country", "month_start", "load_mwh", "solar_mwh", "wind_mwh", "full_hours", "renewable_pct",
        F.col("peak.mw").alias("peak_residual_mw"), F.timestamp_seconds(-F.col("peak.before")).alias("peak_hour_utc"), "surplus_hours",
    )


def solar_error_link(accuracy: DataFrame, raw: DataFrame) -> DataFrame:
    """Whether the operator's error follows unusually sunny or dull hours, per area and local hour.

    An hour's solar power is compared with the mean of its local hour in its month. `slope` is the change of the error for each MW
    above that mean. It is null where the sun never differs, and `corr` also where the error never does.
    """
    pairs = accuracy.where("error_mw is not null").join(hourly_generation(raw, ["solar"]), ["country", "hour_utc"])
    alike = Window.partitionBy("country", "hour_of_day_local", F.trunc("date_local", "month"))
    anomaly, error = F.col("anomaly"), F.col("error_mw")
    differs = F.max(F.abs(anomaly)) > 0.01
    shared = F.covar_pop(error, anomaly)
    return (
        pairs.withColumn("anomaly", F.col("solar") - F.avg("solar").over(alike))
        .groupBy("country", "hour_of_day_local")
        .agg(
            F.count("*").alias("n"),
            F.avg("solar").alias("mean_solar_mw"),
            F.avg(F.abs(error)).alias("mae_mw"),
            F.when(differs, F.try_divide(shared, F.var_pop(anomaly))).alias("slope"),
            F.when(differs & (F.max(error) > F.min(error)), F.try_divide(shared, F.stddev_pop(error) * F.stddev_pop(anomaly))).alias("corr"),
        )
    )
