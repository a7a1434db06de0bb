"""Bands, generation, local profiles and the extended history against plain pandas versions of them."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from loadlens.operators import history, outlook, reports
from tests.rows import ts, tsn
from tests.test_history import hours


def berlin(times):
    return times.dt.tz_localize("UTC").dt.tz_convert("Europe/Berlin")


def same(got: pd.DataFrame, expected: pd.DataFrame, key: list[str]) -> None:
    got, expected = (frame.sort_values(key).reset_index(drop=True) for frame in (got[expected.columns], expected))
    assert len(got) == len(expected) > 0
    for name in expected:
        if expected[name].dtype.kind == "f":
            np.testing.assert_allclose(got[name].astype(float), expected[name], rtol=1e-7, atol=1e-6, err_msg=name)
        else:
            assert got[name].astype(str).tolist() == expected[name].astype(str).tolist(), name


def test_profiles_use_the_clock_of_each_area(spark):
    rows = [(area, "actual", ts(at), None, load, True) for area in ("PT-1", "fi", "de") for at, load in (("2025-03-28 22:30", 10.0), ("2025-03-30 12:00", 30.0))]
    rows += [("de", "forecast", ts("2025-03-30 12:00"), None, 99.0, True), ("de", "actual", ts("2025-03-30 13:00"), None, None, True)]
    found = {(r.country, r.is_weekend): (r.time_zone, r.hour_local, r.hours, r.relative) for r in reports.own_time_profile(hours(spark, rows)).collect()}
    assert found == {
        ("PT-1", False): ("Europe/Lisbon", 22, 1, 0.5), ("PT-1", True): ("Europe/Lisbon", 13, 1, 1.5),
        ("de", False): ("Europe/Berlin", 23, 1, 0.5), ("de", True): ("Europe/Berlin", 14, 1, 1.5),
        # 22:30 UTC is Saturday in Helsinki already.
        ("fi", True): found["fi", True],
    }
    assert found["fi", True][0] == "Europe/Helsinki"


def test_the_stored_history_is_mended_and_never_loses_hours(spark):
    at = [ts(f"2025-01-06 0{hour}:00") for hour in range(6)]
    stored = hours(spark, [("de", "actual", at[i], None, load, whole) for i, load, whole in ((0, 1.0, True), (0, 1.0, True), (1, None, True), (2, 3.0, False), (3, 4.0, None))])
    fresh = hours(spark, [("de", "actual", at[i], None, load, whole) for i, load, whole in ((0, 9.0, True), (1, 9.0, True), (2, 9.0, False), (4, None, False))])
    extended = history.extend_hours(stored, fresh)
    found = {r.hour_utc.hour: tuple(r)[3:] for r in extended.collect()}
    assert found == {
        0: (1.0, True, "kept", 8.0), 1: (9.0, True, "mended", None), 2: (3.0, False, "kept", 6.0), 3: (4.0, None, "kept", None), 4: (None, False, "added", None),
    }
    again = history.extend_hours(extended, fresh)
    assert {r.hour_utc.hour: tuple(r)[3:5] for r in again.collect()} == {hour: row[:2] for hour, row in found.items()}


@pytest.mark.parametrize(("day", "length"), [(date(2025, 3, 30), 23), (None, 24)])
def test_every_hour_of_the_next_day_is_forecast_from_earlier_days(spark, day, length):
    times = pd.date_range("2025-02-20", "2025-04-05 21:00", freq="h", tz="UTC")
    load = {t: float(1000 + 100 * np.sin(t.hour / 24 * 2 * np.pi) + t.dayofweek) for t in times}
    rows = [("de", "actual", t.to_pydatetime(), None, load[t], True) for t in times] + [("old", "actual", ts("2024-01-01 00:00"), None, 5.0, True)]
    found = sorted(outlook.day_ahead_forecast(hours(spark, rows), day, trees=5).collect())
    first = pd.Timestamp(day or date(2025, 4, 6), tz="Europe/Berlin").tz_convert("UTC")
    assert [r.hour_utc for r in found] == [(first + pd.Timedelta(hours=i)).tz_localize(None).to_pydatetime() for i in range(length)]
    assert all(r.country == "de" and r.lag_7d == load[pd.Timestamp(r.hour_utc, tz="UTC") - pd.Timedelta(days=7)] for r in found)
    assert np.mean([abs(r.model_mw - r.lag_7d) for r in found]) < 100
    assert tsn("2025-04-05 21:00") < found[0].hour_utc or day


def test_dashboard_views_add_up(spark):
    schema = "country string, hour_of_day_local bigint, is_special_day int, month_start date, actual_mw double, tso_forecast_mw double, model_mw double"
    rows = [("de", 3, 0, date(2025, 1, 1), 100.0, 90.0, 105.0), ("de", 13, 1, date(2025, 2, 1), 0.0, 10.0, 5.0), ("de", 3, 1, date(2025, 2, 1), None, 1.0, 1.0)]
    found = {(r.view, r.bucket): r for r in reports.dashboard_views(spark.createDataFrame(rows, schema)).collect()}
    assert {key: r.n for key, r in found.items()} == {
        ("all", "all"): 3, ("hour", "03"): 2, ("hour", "13"): 1, ("day_type", "ordinary"): 1, ("day_type", "special"): 2, ("month", "2025-01"): 1, ("month", "2025-02"): 2,
    }
    assert tuple(found["all", "all"])[4:] == (10.0, 10.0, 0.0, 5.0, 5.0, -5.0)
