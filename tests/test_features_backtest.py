"""Lags, folds and the least-squares walk-forward against brute-force pandas and numpy versions."""

import numpy as np
import pandas as pd

from loadlens.operators import  features

WIDE_SCHEMA = (
    "country string, hour_utc timestamp, date_local date, hour_of_day_local bigint, day_of_week_local bigint, "
    "month_local bigint, is_weekend boolean, actual_mw double, tso_forecast_mw double"
)


def synthetic_wide(spark, hours: int, start="2024-01-01", countries=("aa", "bb"), holes=()):
    """Made-up hourly load with a daily shape, a few null actuals and the calendar of each hour (UTC as local)."""
    rows = []
    t0 = pd.Timestamp(start, tz="UTC")
    rng = np.random.default_rng(7)
    for c_i, c in enumerate(countries):
        for i in range(hours):
            t = t0 + pd.Timedelta(hours=i)
            actual = None if (i in holes) else float(1000 + 100 * c_i + 50 * np.sin(i / 24 * 2 * np.pi) + rng.normal(0, 5))
            rows.append((c, t.to_pydatetime(), t.date(), t.hour, (t.dayofweek + 1) % 7 + 1, t.month,
                         t.dayofweek >= 5, actual, 1000.0))
    return spark.createDataFrame(rows, WIDE_SCHEMA)


def expected_features(wide: pd.DataFrame) -> dict:
    """By plain row numbers: row i sees rows i-24, i-48, i-168 and i-336 and the mean of rows i-191 to i-24."""
    expected = {}
    for country, rows in wide.groupby("country"):
        rows = rows.sort_values("hour_utc")
        hours, load = rows["hour_utc"].tolist(), rows["actual_mw"].tolist()
        for i in range(336, len(load)):
            seen = [load[i - 24], load[i - 48], load[i - 168], load[i - 336]]
            week = load[i - 191 : i - 23]
            if not any(np.isnan(value) for value in seen + week):
                expected[country, hours[i]] = [*seen, sum(week) / 168, load[i]]
    return expected


def test_lags_match_brute_force(spark):
    wide = synthetic_wide(spark, 24 * 20, holes={400})
    got = features.feature_table(wide).toPandas()
    expected = expected_features(wide.toPandas())
    assert set(zip(got["country"], got["hour_utc"])) == set(expected) and len(got) == len(expected) > 0
    for _, row in got.iterrows():
        values = row[["lag_1d", "lag_2d", "lag_7d", "lag_14d", "lag_7d_mean", "actual_mw"]].to_numpy(float)
        np.testing.assert_allclose(values, expected[row["country"], row["hour_utc"]], rtol=1e-12, equal_nan=True)
    # a null actual stays as a row (one per area) but costs the rows whose lags or mean it feeds
    assert got["actual_mw"].isna().sum() == 2


def test_feature_matrix_order_and_leakage(spark):
    wide = synthetic_wide(spark, 24 * 20, countries=("aa",))
    ft = features.feature_table(wide)
    clean = features.feature_matrix(ft).first()
    leaky = features.feature_matrix(ft, allow_leakage=True).first()
    assert len(clean["features"]) == 13 and len(leaky["features"]) == 14
    assert leaky["features"][:13] == clean["features"]
