import datetime as dt

from loadlens.functions.holidays import easter_sunday
from loadlens.operators import features, gaps, pairing, resample
from tests.rows import FORECAST, raw_df, raw_row


def test_completeness_rules(spark):
    rows = [raw_row(at=f"2025-01-06 10:{m:02d}", value=float(m), interval=15) for m in (0, 15, 30, 45)]
    rows += [raw_row(at=f"2025-01-06 11:{m:02d}", value=1.0, interval=15) for m in (0, 15, 30)]
    rows += [raw_row(at="2025-01-06 12:00", value=1.0, interval=15), raw_row(at="2025-01-06 12:15", value=1.0, interval=60)]
    rows += [raw_row(at="2025-01-06 13:00", value=None, interval=None)]
    rows += [raw_row(at="2025-01-06 14:00", value=1.0, interval=90)]
    out = {r["hour_utc"].hour: r for r in resample.load_hourly(raw_df(spark, rows)).collect()}
    assert (out[10]["readings_present"], out[10]["readings_expected"], out[10]["is_complete_hour"]) == (4, 4, True)
    assert out[10]["load_mw"] == 22.5 and out[10]["load_mw_min"] == 0.0 and out[10]["load_mw_max"] == 45.0
    assert out[11]["is_complete_hour"] is False
    assert (out[12]["readings_expected"], out[12]["is_complete_hour"]) == (1, False)
    assert out[13]["load_mw"] is None and out[13]["readings_expected"] is None and out[13]["is_complete_hour"] is None
    assert (out[14]["readings_expected"], out[14]["is_complete_hour"]) == (0, False)
    assert out[10]["load_hour_key"] == "de|actual|2025010610"


def test_local_calendar_across_autumn_clock_change(spark):
    rows = [raw_row(at=f"2024-10-27 {h:02d}:00") for h in range(0, 3)]
    out = sorted(resample.load_hourly(raw_df(spark, rows)).collect(), key=lambda r: r["hour_utc"])
    assert [r["hour_of_day_local"] for r in out] == [2, 2, 3]
    assert all(r["day_of_week_local"] == 1 and r["is_weekend"] for r in out)
    assert out[0]["date_local"] == dt.date(2024, 10, 27)


def test_accuracy_pairs_inner_and_relative_error(spark):
    rows = [
        raw_row(at="2025-01-06 10:00", value=100.0), raw_row(at="2025-01-06 10:00", value=110.0, source=FORECAST),
        raw_row(at="2025-01-06 11:00", value=0.0), raw_row(at="2025-01-06 11:00", value=5.0, source=FORECAST),
        raw_row(at="2025-01-06 12:00", value=7.0),
    ]
    acc = {r["hour_utc"].hour: r for r in pairing.forecast_accuracy(resample.load_hourly(raw_df(spark, rows))).collect()}
    assert set(acc) == {10, 11}
    assert acc[10]["error_mw"] == -10.0 and acc[10]["abs_error_mw"] == 10.0 and acc[10]["abs_pct_error"] == 0.1
    assert acc[11]["abs_pct_error"] is None
    assert acc[10]["accuracy_key"] == "de|2025010610"


def test_missing_hours_equals_brute_force_spine(spark):
    present = [0, 1, 4, 5, 9]
    rows = [raw_row(at=f"2025-01-06 {h:02d}:00") for h in present]
    hourly = resample.load_hourly(raw_df(spark, rows))
    missing = sorted(r["missing_hour"].hour for r in gaps.missing_hours(hourly).collect())
    assert missing == [h for h in range(0, 10) if h not in present]
    spine = gaps.hour_spine(hourly).collect()
    assert len(spine) == 10 and sorted(r["hour_utc"].hour for r in spine if not r["present"]) == missing
    (b,) = gaps.series_bounds(hourly).collect()
    assert (b["hours"], b["span_hours"]) == (5, 10)


def test_coverage_day_hours_follow_clock_changes(spark):
    rows = [raw_row(at="2025-03-30 05:00"), raw_row(at="2024-10-27 05:00"), raw_row(at="2025-01-06 05:00")]
    out = {r["date_local"]: r for r in gaps.coverage_by_day(resample.load_hourly(raw_df(spark, rows))).collect()}
    assert out[dt.date(2025, 3, 30)]["day_hours"] == 23
    assert out[dt.date(2024, 10, 27)]["day_hours"] == 25
    assert out[dt.date(2025, 1, 6)]["missing"] == 23


def test_easter_dates(spark):
    years = [2000, 2008, 2019, 2024, 2025, 2038]
    df = spark.createDataFrame([(y,) for y in years], "y int").select("y", easter_sunday("y").alias("e"))
    got = {r["y"]: r["e"] for r in df.collect()}
    assert got == {
        2000: dt.date(2000, 4, 23), 2008: dt.date(2008, 3, 23), 2019: dt.date(2019, 4, 21),
        2024: dt.date(2024, 3, 31), 2025: dt.date(2025, 4, 20), 2038: dt.date(2038, 4, 25),
    }


def test_holiday_calendar_rows(spark):
    days = {r["holiday_date"] for r in features.holiday_calendar(spark, 2008, 2008).collect()}
    assert len(days) == 8  # 1 May 2008 is also Ascension Day
    assert len(features.holiday_calendar(spark, 2017, 2017).collect()) == 10
    assert len(features.holiday_calendar(spark, 2024, 2025).collect()) == 18


def test_special_day_flags(spark):
    dates = spark.createDataFrame([(dt.date(2025, 4, 16),), (dt.date(2025, 12, 31),)], "date_local date")
    cal = {r["date_local"]: r for r in features.special_day_calendar(dates).collect()}
    # 2 May 2025 is the Friday after Labour Day: a bridge day.
    assert cal[dt.date(2025, 5, 2)]["is_bridge_day"] == 1 and cal[dt.date(2025, 5, 2)]["is_special_day"] == 1
    assert cal[dt.date(2025, 4, 19)]["is_easter_period"] == 0  # the Saturday is not
    assert cal[dt.date(2025, 4, 20)]["is_easter_period"] == 1 and cal[dt.date(2025, 4, 20)]["is_holiday"] == 0
    assert cal[dt.date(2025, 12, 24)]["is_christmas_period"] == 1
    assert cal[dt.date(2025, 5, 3)]["is_special_day"] == 0 and cal[dt.date(2025, 5, 3)]["is_weekend"] == 1
    assert cal[dt.date(2025, 10, 3)]["is_holiday"] == 1


def test_bridge_day_needs_the_holiday_year_in_range(spark):
    # Monday 31 December 2029: the next day is a holiday only if 2030 is in the data's years.
    dates = spark.createDataFrame([(dt.date(2029, 12, 30),), (dt.date(2029, 12, 31),)], "date_local date")
    cal = {r["date_local"]: r for r in features.special_day_calendar(dates).collect()}
    assert cal[dt.date(2029, 12, 31)]["is_bridge_day"] == 0
