import pytest
from pyspark.sql import functions as F

from loadlens.operators import resample, versions
from tests.rows import ACTUAL, FORECAST, raw_df, raw_row, ts


def test_newest_version_wins_even_when_null(spark):
    raw = raw_df(spark, [
        raw_row(value=100.0, fetched="2025-01-07 06:00"),
        raw_row(value=None, fetched="2025-01-08 06:00"),
        raw_row(value=90.0, fetched="2025-01-06 12:00"),
    ])
    rows = versions.staged_load(raw).collect()
    assert len(rows) == 1
    assert rows[0]["load_mw"] is None
    assert rows[0]["observation_key"] == "de|actual|202501061000"


def test_series_type_labels_and_other_feeds_pass_through(spark):
    raw = raw_df(spark, [
        raw_row(source=ACTUAL), raw_row(source=FORECAST), raw_row(source="energy_charts.total_power"),
        raw_row(series="solar"),
    ])
    types = sorted(r["series_type"] for r in versions.staged_load(raw).collect())
    assert types == ["actual", "energy_charts.total_power", "forecast"]


def test_text_is_exact_and_copies_change_nothing(spark):
    base = [raw_row(country="de", value=1.0), raw_row(country="DE", value=2.0)]
    once = versions.staged_load(raw_df(spark, base)).orderBy("country").collect()
    twice = versions.staged_load(raw_df(spark, base + base)).orderBy("country").collect()
    assert [r["country"] for r in once] == ["DE", "de"]
    assert once == twice


def test_ties_pick_one_row_deterministically(spark):
    rows = [raw_row(value=1.0, sha="a"), raw_row(value=2.0, sha="b")]
    a = versions.staged_load(raw_df(spark, rows)).collect()
    b = versions.staged_load(raw_df(spark, list(reversed(rows)))).collect()
    assert len(a) == 1 and a == b


def test_revision_rules(spark):
    raw = raw_df(spark, [
        # first version is never a revision
        raw_row(at="2025-01-06 10:00", value=None, fetched="2025-01-06 11:00"),
        # null -> 0 counts
        raw_row(at="2025-01-06 10:00", value=0.0, fetched="2025-01-07 11:00"),
        # move by less than the tolerance does not count
        raw_row(at="2025-01-06 10:00", value=0.0005, fetched="2025-01-08 11:00"),
        # an exact copy does not count
        raw_row(at="2025-01-06 10:00", value=0.0005, fetched="2025-01-08 11:00"),
        # value -> null counts only when the old magnitude exceeds the tolerance
        raw_row(at="2025-01-06 10:00", value=None, fetched="2025-01-09 11:00"),
        raw_row(at="2025-01-06 11:00", value=50.0, fetched="2025-01-06 12:00"),
        raw_row(at="2025-01-06 11:00", value=None, fetched="2025-01-06 13:30"),
        raw_row(at="2025-01-06 11:00", value=40.0, fetched="2025-01-06 14:00"),
    ])
    out = versions.load_revisions(raw).orderBy("ts_utc", "revised_at").collect()
    got = [(r["ts_utc"].hour, r["previous_mw"], r["revised_mw"], r["revision_mw"], r["revision_pct"], r["hours_after_observation"]) for r in out]
    assert got == [
        (10, None, 0.0, None, None, 25),
        (11, 50.0, None, None, None, 2),
        (11, None, 40.0, None, None, 3),
    ]


def test_forecast_revision_hours_are_negative_and_truncate_toward_zero(spark):
    raw = raw_df(spark, [
        raw_row(at="2025-01-06 10:00", value=1.0, fetched="2025-01-05 06:00", source=FORECAST),
        raw_row(at="2025-01-06 10:00", value=2.0, fetched="2025-01-06 08:30", source=FORECAST),
    ])
    (r,) = versions.load_revisions(raw).collect()
    assert r["hours_after_observation"] == -1
    assert r["revision_pct"] == 1.0


def test_version_history_numbers_distinct_versions(spark):
    raw = raw_df(spark, [
        raw_row(value=1.0, fetched="2025-01-07 06:00"),
        raw_row(value=1.0, fetched="2025-01-07 06:00"),
        raw_row(value=2.0, fetched="2025-01-08 06:00"),
    ])
    out = versions.version_history(raw).orderBy("version_no").collect()
    assert [(r["version_no"], r["value"], r["previous_mw"]) for r in out] == [(1, 1.0, None), (2, 2.0, 1.0)]


def test_as_of_ignores_later_fetches(spark):
    raw = raw_df(spark, [raw_row(value=1.0, fetched="2025-01-07 06:00"), raw_row(value=2.0, fetched="2025-01-08 06:00")])
    (r,) = versions.staged_load(versions.as_of(raw, ts("2025-01-07 12:00"))).collect()
    assert r["load_mw"] == 1.0


def test_version_ties_reports_ambiguous_newest(spark):
    raw = raw_df(spark, [
        raw_row(value=1.0, sha="a"), raw_row(value=3.0, sha="b"), raw_row(value=3.0, sha="b"),
        raw_row(at="2025-01-06 11:00", value=5.0),
    ])
    (r,) = versions.version_ties(raw).collect()
    assert (r["variants"], r["min_value"], r["max_value"]) == (2, 1.0, 3.0)


def test_latest_version_plan_has_no_python(spark):
    raw = raw_df(spark, [raw_row()])
    plan = versions.latest_version(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert versions.latest_version(raw).where(F.col("value") == 100.0).count() == 1


@pytest.mark.parametrize("query", [
    versions.latest_version, versions.version_ties, versions.version_history, versions.load_revisions, versions.staged_load,
    resample.load_hourly, resample.hourly_all_series,
])
def test_rows_move_once_and_stay_together_by_area_and_day(spark, monkeypatch, query):
    monkeypatch.setattr(versions, "TASK_ROWS", 5)
    rows = raw_df(spark, [raw_row(at=f"2025-01-06 {hour:02}:00") for hour in range(24)])
    plan = query(rows)._jdf.queryExecution().executedPlan().toString()
    moves = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(moves) == 1 and "hashpartitioning(country" in moves[0] and "_day" in moves[0]
