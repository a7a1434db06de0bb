"""What moves between tasks: columns that can't change a result stay behind, and copies go before rows are sorted."""

import pytest

from loadlens.operators import catalog, history, quality, resample, versions
from loadlens.plans import marts
from loadlens.sources import landing
from loadlens.sources.store import TableStore
from tests.rows import FORECAST, raw_df, raw_row, ts
from tests.test_landing_ingest import landed_df

WIDE = {"source_url", "schema_version", "available_until", "generated_at", "payload_sha256"}


@pytest.mark.parametrize(
    "job", [versions.version_ties, versions.version_history, versions.load_revisions, resample.hourly_all_series, resample.load_hourly]
)
def test_what_a_fetch_repeats_is_not_shuffled(spark, monkeypatch, job):
    moved, deal = [], versions.by_area_and_day
    monkeypatch.setattr(versions, "by_area_and_day", lambda rows: moved.extend(rows.columns) or deal(rows))
    assert job(raw_df(spark, [raw_row()])) is not None
    assert moved and not WIDE & set(moved)


def test_versions_that_differ_only_in_their_digest_stay_apart(spark):
    raw = raw_df(spark, [raw_row(sha="a"), raw_row(sha="b"), raw_row(sha="b"), raw_row(sha=None)])
    assert [r.variants for r in versions.version_ties(raw).collect()] == [3]
    assert sorted(r.version_no for r in versions.version_history(raw).collect()) == [1, 2, 3]


def test_catalog_counts_every_distinct_instant_without_sets_of_them(spark):
    times = ["2025-01-06 00:00", "2025-01-06 00:00", "2025-01-06 00:00:01", "2025-01-06 11:45", "2025-01-06 12:00", "2025-01-06 23:45", "2025-01-07 00:00"]
    raw = raw_df(spark, [raw_row(at=at, value=None if at.endswith("45") else 1.0) for at in times])
    found = catalog.series_catalog(raw)
    row = found.first()
    assert (row.readings, row.rows, row.null_values) == (6, 7, 2)
    assert "distinct" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_definitions_lose_their_copies_before_they_are_compared(spark):
    raw = raw_df(spark, [raw_row(at=f"2025-01-06 {hour:02}:00") for hour in range(24)])
    periods = history.definition_history(raw)
    assert [r.fetches for r in periods.collect()] == [1]
    assert periods._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 3


def test_a_merge_says_which_dates_it_rewrote(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = raw_df(spark, [raw_row(), raw_row(at="2025-01-08 10:00"), raw_row(at="2025-01-09 10:00", series="solar")])
    assert sorted(marts.merge_staged(store, rows)) == [ts("2025-01-06 00:00").date(), ts("2025-01-08 00:00").date()]


def shuffles(frame):
    return frame._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_readings_of_a_fetch_are_compared_after_one_shuffle_and_without_days_that_did_not_land(spark, monkeypatch):
    # Made-up readings: an expected null is stored as null, and a value as the second of two copies that differ.
    body = '{"data": [{"timestamp": "2025-01-06T10:00:00Z", "values": {"load": null, "solar": 2}}]}'
    fetches = landed_df(spark, [body])
    rows = landing.flatten(fetches)
    read, keep = [], history.on_dates
    monkeypatch.setattr(history, "on_dates", lambda raw, column, days: read.append((column, days)) or keep(raw, column, days))
    stored = rows.unionByName(rows.where("series_id = 'solar'").selectExpr(*[c if c != "value" else "9.0D as value" for c in rows.columns]))
    found = history.reconcile(rows, fetches, stored)
    assert [tuple(r)[4:] for r in found.collect()] == [(2, 2, 0, 0, 0, "complete")]
    fetched = fetches.first().fetched_at.date()
    assert read == [("ingested_at", [fetched])]


def test_nulls_are_no_repeated_values(spark):
    rows = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "key string")
    assert [tuple(r) for r in quality.check_unique(rows, "key").collect()] == [("a", 2)]


def test_lags_move_the_readings_once(spark, monkeypatch):
    monkeypatch.setattr(versions, "TASK_ROWS", 1)
    assert shuffles(history.point_in_time_lags(raw_df(spark, [raw_row(), raw_row(source=FORECAST)]))) == 1
