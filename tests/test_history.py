"""Queries on versions, stored hours and coverage, checked with results worked out by hand."""

from datetime import date

from pyspark.sql import functions as F

from loadlens.config import FORECAST_SOURCE, LANDING_SCHEMA
from loadlens.operators import gaps, history, reports
from loadlens.sources import landing
from loadlens.sources import raw as rawtable
from tests.rows import raw_df, raw_row, ts, tsn


def test_definitions_change_only_with_a_known_new_value(spark):
    fetched = [("2025-01-0%d 06:00" % day, unit) for day, unit in enumerate(["MW", None, "MW", "GW", "MW"], 1)]
    rows = [raw_row(fetched=at, unit=unit) for at, unit in fetched] + [raw_row(fetched=fetched[0][0], unit="MW")]
    found = history.definition_history(raw_df(spark, rows)).orderBy("valid_from").collect()
    assert [(r.unit, r.valid_from, r.valid_to, r.fetches) for r in found] == [
        ("MW", tsn("2025-01-01 06:00"), tsn("2025-01-04 06:00"), 3),
        ("GW", tsn("2025-01-04 06:00"), tsn("2025-01-05 06:00"), 1),
        ("MW", tsn("2025-01-05 06:00"), None, 1),
    ]


def test_settlement_compares_what_was_known_with_the_final_value(spark):
    rows = [
        raw_row(at="2025-01-01 10:00", value=None, fetched="2025-01-02 06:00"),
        raw_row(at="2025-01-01 10:00", value=90.0, fetched="2025-01-03 06:00"),
        raw_row(at="2025-01-01 10:00", value=100.0, fetched="2025-01-05 06:00"),
        raw_row(at="2025-01-01 10:00", value=99.0, fetched="2025-01-05 06:00"),
        raw_row(at="2025-01-05 10:00", value=7.0, fetched="2025-01-06 11:00"),
    ]
    found = {r.age_days: tuple(r)[2:] for r in history.settlement_curve(raw_df(spark, rows)).collect()}
    assert found == {1: (2, 0, 0, None), 2: (1, 1, 0, 10.0), 3: (1, 1, 0, 10.0), 5: (1, 1, 1, 0.0)}


def test_lags_are_those_known_when_the_forecast_came_out(spark):
    rows = [raw_row(at="2025-01-08 10:15", source=FORECAST_SOURCE, fetched="2025-01-07 12:00")]
    for minute, early, late in (("00", 10.0, 12.0), ("15", 20.0, None), ("30", None, 5.0)):
        rows.append(raw_row(at=f"2025-01-07 10:{minute}", value=early, fetched="2025-01-07 11:00"))
        rows.append(raw_row(at=f"2025-01-07 10:{minute}", value=late, fetched="2025-01-09 11:00"))
    rows.append(raw_row(at="2025-01-06 10:00", value=8.0, fetched="2025-01-07 13:00"))
    row = history.point_in_time_lags(raw_df(spark, rows)).collect()
    assert [tuple(r)[1:] for r in row] == [(tsn("2025-01-08 10:00"), tsn("2025-01-07 12:00"), 15.0, None, None, None, 8.5, 8.0)]


def test_fetches_are_compared_with_the_rows_they_left(spark):
    body = '{"data": [{"timestamp": "2025-01-06T10:00:00Z", "values": {"load": %s, "solar": 2}}]}'
    made = [("full", body % 1), ("half", body % 1), ("other", body % 1), ("gone", body % 1), ("none", '{"data": []}'), ("full", body % 1)]
    fetches = spark.createDataFrame([("de", "feed", url, ts("2025-01-07 06:00"), text) for url, text in made], LANDING_SCHEMA)
    rows = landing.flatten(fetches)
    kept = rows.where("source_url in ('full', 'other') or (source_url = 'half' and series_id = 'load')")
    stored = kept.withColumn("value", F.when(F.expr("source_url = 'other' and series_id = 'load'"), 5.0).otherwise(F.col("value")))
    found = {r.url: tuple(r)[4:] for r in history.reconcile(rows, fetches, stored).collect()}
    assert found == {
        "full": (2, 2, 0, 0, 0, "complete"),
        "half": (2, 1, 1, 0, 0, "partial"),
        "other": (2, 2, 0, 0, 1, "partial"),
        "gone": (2, 0, 2, 0, 0, "absent"),
        "none": (0, 0, 0, 0, 0, "empty"),
    }


def test_a_rewrite_drops_copies_and_nothing_else(spark, scratch):
    first = raw_row(value=None)
    rows = raw_df(spark, [first, first, raw_row(value=1.0), raw_row(at="2025-01-07 10:00"), raw_row(at="2025-01-07 10:00", country="DE")])
    found = {r.date_utc: tuple(r)[1:] for r in rawtable.rewrite(rows, f"{scratch}/new").collect()}
    assert found == {date(2025, 1, 6): (3, 2, 1), date(2025, 1, 7): (2, 2, 0)}
    assert [r.copies_removed for r in rawtable.rewrite(rawtable.read_raw(spark, f"{scratch}/new"), f"{scratch}/again").collect()] == [0, 0]


def hours(spark, rows):
    return spark.createDataFrame(rows, "country string, series_type string, hour_utc timestamp, date_local date, load_mw double, is_complete_hour boolean")


def test_a_rewrite_shares_a_large_date_between_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(rawtable, "TASK_ROWS", 4)
    rows = raw_df(spark, [raw_row(country=f"c{i}") for i in range(40)] * 2)
    found = rawtable.rewrite(rows, f"{scratch}/new").collect()
    assert [tuple(r)[1:] for r in found] == [(80, 40, 40)]
    files = rawtable.read_raw(spark, f"{scratch}/new").select(F.input_file_name()).distinct().count()
    assert files > 1


def test_short_days_become_ranges_with_clock_changes_counted(spark):
    # 30 March 2025 has 23 hours in Berlin.
    rows = [("de", "actual", None, date(2025, 3, day), 1.0, True) for day, held in ((29, 24), (30, 23), (31, 23)) for _ in range(held)]
    rows += [("de", "actual", None, date(2025, 3, 31), 1.0, None), ("de", "actual", None, date(2025, 4, 2), 1.0, True)]
    found = [tuple(r)[2:] for r in gaps.refetch_ranges(hours(spark, rows)).select("country", "series_type", "start_date", "end_date", "days", "hours_short").collect()]
    assert found == [(date(2025, 3, 31), date(2025, 4, 2), 3, 1 + 24 + 23)]


def test_energy_counts_an_hour_once_in_its_local_month(spark):
    rows = [("de", "actual", ts("2025-02-28 23:00"), None, 4.0, True)] * 2
    rows += [("de", "actual", ts("2025-03-01 10:00"), None, 8.0, False), ("de", "actual", ts("2025-03-01 09:00"), None, 8.0, True)]
    rows += [("de", "forecast", ts("2025-03-01 09:00"), None, 99.0, True), ("fr", "actual", ts("2025-01-01 09:00"), None, None, True)]
    found = sorted(tuple(r) for r in reports.energy_report(hours(spark, rows)).collect())
    assert found == [
        ("de", date(2025, 3, 1), 20.0, 3, 743, 8.0, tsn("2025-03-01 09:00"), 20 / 3 / 8),
        ("fr", date(2025, 1, 1), None, 0, 744, None, None, None),
    ]
