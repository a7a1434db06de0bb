"""Accuracy reports over the accuracy mart and over backtest results.

Backtest results carry actual_mw, the operator's tso_forecast_mw and the
model's model_mw per area and hour. Every report is one aggregate, grouped by
area and a small label, so it scales with the number of series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.config import AREA_ZONES, LOCAL_ZONE, WARMUP_MONTHS
from loadlens.functions.metrics import abs_pct, accuracy_metrics, error, forecaster_metrics
from loadlens.functions.timecols import local_wall_clock
from loadlens.operators.pairing import FORECAST_ACCURACY_SQL
from loadlens.operators.versions import LOAD_REVISIONS_SQL

FORECASTERS = {"operator": "tso_forecast_mw", "model": "model_mw"}


def accuracy_summary(accuracy: DataFrame, *by: str) -> DataFrame:
    """n, MAE, MAPE (percent) and bias of the operator forecast per group."""
    return accuracy.groupBy(*by).agg(*accuracy_metrics())


def error_by_month(accuracy: DataFrame) -> DataFrame:
    return accuracy_summary(accuracy.withColumn("month_start", F.trunc("date_local", "month")), "country", "month_start")


def weekend_effect(accuracy: DataFrame) -> DataFrame:
    """Weekend versus weekday accuracy beside mean load: a lower denominator inflates MAPE."""
    return accuracy.groupBy("country", "is_weekend").agg(*accuracy_metrics(), F.avg("actual_mw").alias("mean_actual_mw"))


def worst_days(accuracy: DataFrame, k: int = 10) -> DataFrame:
    """Per area, the k local dates with the highest daily MAPE (earlier date first on ties)."""
    daily = (
        accuracy.groupBy("country", "date_local")
        .agg((F.avg("abs_pct_error") * 100).alias("mape_pct"), F.count(F.lit(1)).alias("hours"))
        .where(F.col("mape_pct").isNotNull())
    )
    w = Window.partitionBy("country").orderBy(F.col("mape_pct").desc(), F.col("date_local").asc())
    return (
        daily.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("country", "rank", "date_local", "mape_pct", "hours")
    )


def _long(results: DataFrame, *keep: str) -> DataFrame:
    """One row per result row and forecaster, with its prediction."""
    stack = F.explode(
        F.array(*[F.struct(F.lit(name).alias("forecaster"), F.col(c).alias("prediction")) for name, c in FORECASTERS.items()])
    )
    return results.select(*keep, "actual_mw", stack.alias("_f")).select(*keep, "actual_mw", "_f.forecaster", "_f.prediction")


def _rounded(cols: list[str], places: int = 3) -> list:
    return [F.bround(c, places).alias(c) for c in cols]


def compare_forecasters(results: DataFrame) -> DataFrame:
    """Per (country, forecaster): n, MAE, MAPE and bias, rounded half-even to 3 decimals."""
    agg = _long(results, "country").groupBy("country", "forecaster").agg(
        F.count(F.lit(1)).alias("n"), *forecaster_metrics("actual_mw", "prediction")
    )
    return agg.select("country", "forecaster", "n", *_rounded(["mae_mw", "mape_pct", "bias_mw"]))


def with_warm_flag(results: DataFrame, warmup: int = WARMUP_MONTHS) -> DataFrame:
    """Marks rows from each area's (warmup + 1)-th result month on."""
    months = results.select("country", "month_start").distinct()
    w = Window.partitionBy("country").orderBy("month_start")
    ranked = months.withColumn("_result_month", F.dense_rank().over(w) - 1)
    return results.join(ranked, ["country", "month_start"]).withColumn("_warm", F.col("_result_month") >= warmup)


def backtest_report(results: DataFrame, warmup: int = WARMUP_MONTHS) -> DataFrame:
    """Per (country, segment, forecaster): full, warm, warm_ordinary and warm_special metrics."""
    flagged = with_warm_flag(results, warmup)
    segments = F.filter(
        F.array(
            F.lit("full"),
            F.when(F.col("_warm"), F.lit("warm")),
            F.when(F.col("_warm") & (F.col("is_special_day") == 0), F.lit("warm_ordinary")),
            F.when(F.col("_warm") & (F.col("is_special_day") == 1), F.lit("warm_special")),
        ),
        lambda s: s.isNotNull(),
    )
    seg = flagged.withColumn("segment", F.explode(segments))
    agg = _long(seg, "country", "segment").groupBy("country", "segment", "forecaster").agg(
        F.count(F.lit(1)).alias("n"), *forecaster_metrics("actual_mw", "prediction")
    )
    return agg.select("country", "segment", "forecaster", "n", *_rounded(["mae_mw", "mape_pct", "bias_mw"]))


def dashboard_headline(results: DataFrame) -> DataFrame:
    """Model MAPE, MAE and bias and their differences from the operator, over all rows."""
    agg = results.groupBy("country").agg(
        *forecaster_metrics("actual_mw", "model_mw", "model_"),
        *forecaster_metrics("actual_mw", "tso_forecast_mw", "operator_"),
    )
    return agg.select(
        "country",
        "model_mape_pct",
        "model_mae_mw",
        "model_bias_mw",
        (F.col("model_mape_pct") - F.col("operator_mape_pct")).alias("mape_delta_pp"),
        (F.col("model_mae_mw") - F.col("operator_mae_mw")).alias("mae_delta_mw"),
        "operator_bias_mw",
    )


def error_by_hour(results: DataFrame) -> DataFrame:
    return results.groupBy("country", "hour_of_day_local").agg(
        F.avg(F.abs(error("actual_mw", "tso_forecast_mw"))).alias("operator_mae_mw"),
        F.avg(F.abs(error("actual_mw", "model_mw"))).alias("model_mae_mw"),
    )


def day_type_breakdown(results: DataFrame) -> DataFrame:
    """Ordinary versus special days: hours, MAPE (3 decimals) and bias (whole MW) of both forecasters."""
    day_type = F.when(F.col("is_special_day") == 1, F.lit("special")).otherwise(F.lit("ordinary"))
    agg = results.where(F.col("is_special_day").isNotNull()).groupBy("country", day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("n_hours"),
        (F.avg(abs_pct("actual_mw", "tso_forecast_mw")) * 100).alias("operator_mape_pct"),
        (F.avg(abs_pct("actual_mw", "model_mw")) * 100).alias("model_mape_pct"),
        F.avg(error("actual_mw", "tso_forecast_mw")).alias("operator_bias_mw"),
        F.avg(error("actual_mw", "model_mw")).alias("model_bias_mw"),
    )
    return agg.select(
        "country",
        "day_type",
        "n_hours",
        F.bround("operator_mape_pct", 3).alias("operator_mape_pct"),
        F.bround("model_mape_pct", 3).alias("model_mape_pct"),
        F.bround("operator_bias_mw", 0).alias("operator_bias_mw"),
        F.bround("model_bias_mw", 0).alias("model_bias_mw"),
    )


def utc_date_slice(results: DataFrame, start, end) -> DataFrame:
    """Result rows whose UTC date of hour_utc lies in [start, end]."""
    return results.where(F.to_date("hour_utc").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def results_slice(results: DataFrame, start, end) -> DataFrame:
    return utc_date_slice(results, start, end).select("country", "hour_utc", "actual_mw", "tso_forecast_mw", "model_mw")


def special_dates(results: DataFrame, start, end) -> DataFrame:
    """Distinct local special dates among result rows in a UTC date range."""
    return (
        utc_date_slice(results, start, end)
        .where(F.col("is_special_day") == 1)
        .select("country", "date_local")
        .distinct()
    )


def leakage_ablation(variants: dict[str, DataFrame], warmup: int = WARMUP_MONTHS) -> DataFrame:
    """Per (country, variant): model metrics after warm-up, the operator's MAPE on the same rows, and gain."""
    parts = []
    for name, results in variants.items():
        warm = with_warm_flag(results, warmup).where(F.col("_warm"))
        agg = warm.groupBy("country").agg(
            F.count(F.lit(1)).alias("n"),
            *forecaster_metrics("actual_mw", "model_mw"),
            (F.avg(abs_pct("actual_mw", "tso_forecast_mw")) * 100).alias("operator_mape_pct"),
        )
        parts.append(agg.withColumn("variant", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "country", "variant", "n", "mae_mw", "mape_pct", "bias_mw", "operator_mape_pct",
        (1 - F.try_divide(F.col("mape_pct"), F.col("operator_mape_pct"))).alias("gain"),
    )


def settle_time(revisions: DataFrame) -> DataFrame:
    """Per (country, series_type): revisions, exact 95th percentile and greatest hours to restatement.

    The exact percentile keeps a count per distinct value, and hour offsets have
    few distinct values, so a hot group stays small in memory.
    """
    return revisions.groupBy("country", "series_type").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.percentile(F.col("hours_after_observation").cast("double"), 0.95).alias("p95_hours"),
        F.max("hours_after_observation").alias("max_hours"),
    )


def approx_settle_time(revisions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As `settle_time` with a mergeable quantile sketch (rank error 1/accuracy)."""
    return revisions.groupBy("country", "series_type").agg(
        F.count(F.lit(1)).alias("revisions"),
        F.percentile_approx("hours_after_observation", 0.95, accuracy).cast("bigint").alias("p95_hours"),
    )


def approx_error_quantiles(accuracy: DataFrame, sketch_accuracy: int = 10000) -> DataFrame:
    """Per area: n and approximate 50th, 90th and 99th percentiles of the hourly relative error."""
    q = F.percentile_approx("abs_pct_error", [0.5, 0.9, 0.99], sketch_accuracy)
    return (
        accuracy.where(F.col("abs_pct_error").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("country", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def energy_report(hourly: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Energy, peak and load factor of each area and local month. The mean load of an hour in MW is its energy in MWh."""
    hours = hourly.where(F.col("series_type") == "actual").dropDuplicates(["country", "hour_utc"])
    month = F.trunc(F.to_date(local_wall_clock("hour_utc", zone)), "month")
    load = F.col("load_mw")
    # The greatest load, and of equal ones the earliest hour.
    peak = F.min(F.when(load.isNotNull(), F.struct((-load).alias("low"), "hour_utc")))
    monthly = hours.groupBy("country", month.alias("month_start")).agg(
        F.sum(load).alias("energy_mwh"), F.count(load).alias("hours_present"), F.avg(load).alias("mean_mw"), peak.alias("peak")
    )
    begin, end = (F.to_utc_timestamp(d.cast("timestamp"), zone) for d in (F.col("month_start"), F.add_months("month_start", 1)))
    peak_mw = -F.col("peak.low")
    return monthly.select(
        "country", "month_start", "energy_mwh", "hours_present",
        ((F.unix_seconds(end) - F.unix_seconds(begin)) / 3600).cast("bigint").alias("month_hours"),
        peak_mw.alias("peak_mw"), F.col("peak.hour_utc").alias("peak_hour_utc"), F.try_divide("mean_mw", peak_mw).alias("load_factor"),
    )


def own_time_profile(hourly: DataFrame, zones: dict[str, str] = AREA_ZONES) -> DataFrame:
    """Typical load of weekdays and weekends by each area's own local hour.

    `zones` gives the time zone for the first two letters of an area's code, in any case; all others keep Central European Time.
    """
    rows = hourly.where((F.col("series_type") == "actual") & F.col("load_mw").isNotNull())
    known = F.create_map(*[F.lit(text) for pair in zones.items() for text in pair])
    zone = F.coalesce(F.try_element_at(known, F.lower(F.substring("country", 1, 2))), F.lit(LOCAL_ZONE))
    wall = local_wall_clock("hour_utc", F.col("time_zone"))
    key = ["country", "time_zone", "is_weekend", "hour_local"]
    hours = (
        rows.withColumn("time_zone", zone)
        .select("country", "time_zone", F.dayofweek(wall).isin(1, 7).alias("is_weekend"), F.hour(wall).cast("bigint").alias("hour_local"), "load_mw")
        .groupBy(*key)
        .agg(F.count("*").alias("hours"), F.sum("load_mw").alias("total"))
    )
    area = Window.partitionBy("country")  # at most 48 rows each
    mean = F.col("total") / F.col("hours")
    return hours.select(*key, "hours", mean.alias("mean_mw"), F.try_divide(mean, F.sum("total").over(area) / F.sum("hours").over(area)).alias("relative"))


def dashboard_views(results: DataFrame) -> DataFrame:
    """Errors of operator and model per area, overall, by local hour, by type of day and by month: one row per view and bucket."""
    views = {
        "all": F.lit("all"),
        "hour": F.lpad(F.col("hour_of_day_local").cast("string"), 2, "0"),
        "day_type": F.when(F.col("is_special_day") == 1, "special").otherwise("ordinary"),
        "month": F.date_format("month_start", "yyyy-MM"),
    }
    split = results.withColumn("to", F.explode(F.array(*[F.struct(F.lit(name).alias("view"), bucket.alias("bucket")) for name, bucket in views.items()])))
    metrics = []
    for name, column in (("operator", "tso_forecast_mw"), ("model", "model_mw")):
        error = F.col("actual_mw") - F.col(column)
        share = F.try_divide(F.abs(error), F.when(F.col("actual_mw") != 0, F.col("actual_mw")))
        metrics += [F.avg(F.abs(error)).alias(f"{name}_mae_mw"), (100 * F.avg(share)).alias(f"{name}_mape_pct"), F.avg(error).alias(f"{name}_bias_mw")]
    return split.groupBy("country", F.col("to.view").alias("view"), F.col("to.bucket").alias("bucket")).agg(F.count("*").alias("n"), *metrics)


# Reference SQL (DuckDB, session zone UTC) over a view `observations`.
def _accuracy_summary_sql(*by: str) -> str:
    keys = ", ".join(by)
    return f"""
WITH acc AS ({FORECAST_ACCURACY_SQL})
SELECT {keys}, count(*) AS n, avg(abs_error_mw) AS mae_mw, 100 * avg(abs_pct_error) AS mape_pct,
       avg(error_mw) AS bias_mw
FROM acc GROUP BY {keys}
"""


FORECAST_METRICS_SQL = _accuracy_summary_sql("country")
HOURLY_ERROR_PROFILE_SQL = _accuracy_summary_sql("country", "hour_of_day_local")

ERROR_BY_MONTH_SQL = f"""
WITH acc AS ({FORECAST_ACCURACY_SQL})
SELECT country, date_trunc('month', date_local)::DATE AS month_start, count(*) AS n, avg(abs_error_mw) AS mae_mw,
       100 * avg(abs_pct_error) AS mape_pct, avg(error_mw) AS bias_mw
FROM acc GROUP BY 1, 2
"""

WEEKEND_EFFECT_SQL = f"""
WITH acc AS ({FORECAST_ACCURACY_SQL})
SELECT country, is_weekend, count(*) AS n, avg(abs_error_mw) AS mae_mw, 100 * avg(abs_pct_error) AS mape_pct,
       avg(error_mw) AS bias_mw, avg(actual_mw) AS mean_actual_mw
FROM acc GROUP BY 1, 2
"""

WORST_DAYS_SQL = f"""
WITH acc AS ({FORECAST_ACCURACY_SQL}),
d AS (SELECT country, date_local, 100 * avg(abs_pct_error) AS mape_pct, count(*) AS hours
      FROM acc GROUP BY 1, 2 HAVING avg(abs_pct_error) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY country ORDER BY mape_pct DESC, date_local) AS rank FROM d)
SELECT country, rank::INTEGER AS rank, date_local, mape_pct, hours FROM r WHERE rank <= 10
"""

REVISION_SETTLE_TIME_SQL = f"""
WITH rev AS ({LOAD_REVISIONS_SQL})
SELECT country, series_type, count(*) AS revisions,
       quantile_cont(hours_after_observation::DOUBLE, 0.95) AS p95_hours, max(hours_after_observation) AS max_hours
FROM rev GROUP BY 1, 2
"""
