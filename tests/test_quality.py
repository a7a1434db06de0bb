"""Each check is seen to pass and to fail."""

from pyspark.sql import functions as F

from loadlens.operators import quality, resample, versions
from tests.rows import raw_df, raw_row, ts


def suite_of(spark, raw):
    staged = versions.staged_load(raw)
    hourly = resample.load_hourly(raw)
    checks = quality.staged_checks(staged) + quality.hourly_checks(hourly) + quality.raw_checks(raw)
    return {r["check"]: (r["failures"], r["status"]) for r in quality.suite_table(spark, checks).collect()}


def test_clean_rows_pass(spark):
    raw = raw_df(spark, [raw_row(at=f"2025-01-06 {h:02d}:00") for h in range(3)])
    assert all(status == "pass" for _, status in suite_of(spark, raw).values())


def test_faults_are_found_with_their_severity(spark):
    rows = [raw_row(at="2025-01-06 00:00", value=None), raw_row(at="2025-01-06 03:00", interval=30),
            raw_row(at="2025-01-06 03:00", source="energy_charts.total_power")]
    rows += [raw_row(at="2025-01-06 05:00", series=s, value=v) for s, v in
             [("load", 100.0), ("residual_load", 50.0), ("solar", 10.0), ("wind_onshore", 10.0), ("wind_offshore", 10.0)]]
    out = suite_of(spark, raw_df(spark, rows))
    assert out["staged_load.load_mw.not_null"] == (1, "warn")
    assert out["staged_load.interval_minutes.accepted"] == (1, "warn")
    assert out["staged_load.series_type.accepted"] == (1, "error")
    assert out["load_hourly.hour_utc.missing_hours"][1] == "warn"
    assert out["observations.value.residual_identity_check"] == (1, "warn")
    assert out["staged_load.observation_key.unique"] == (0, "pass")


def test_unique_check_counts_distinct_repeated_values(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert quality.check_unique(df, "k").count() == 1


def test_freshness_thresholds(spark):
    raw = raw_df(spark, [raw_row(fetched="2025-01-07 06:00")])
    def status(now):
        return quality.source_freshness(raw, F.lit(ts(now))).first()["status"]
    assert status("2025-01-08 07:00") == "pass"
    assert status("2025-01-08 09:00") == "warn"
    assert status("2025-01-09 07:00") == "error"
    empty = raw.where(F.lit(False))
    (r,) = quality.source_freshness(empty, F.lit(ts("2025-01-08 07:00"))).collect()
    assert r["max_ingested_at"] is None and r["status"] == "error"
