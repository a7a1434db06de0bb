"""Builders of small raw rows for tests. All values are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from loadlens.config import ACTUAL_SOURCE, FORECAST_SOURCE, RAW_SCHEMA


def ts(s: str) -> datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if s.count(":") == 2 else "%Y-%m-%d %H:%M"
    return datetime.strptime(s, fmt).replace(tzinfo=timezone.utc)


def tsn(s: str) -> datetime:
    """The same instant as `ts`, as Spark returns it in a UTC session (naive)."""
    return ts(s).replace(tzinfo=None)


def raw_row(country="de", at="2025-01-06 10:00", series="load", value=100.0, fetched="2025-01-07 06:00",
            source=ACTUAL_SOURCE, interval=60, unit="MW", sha="x", ts_local=None):
    return (
        country, None, ts(at), ts_local or at.replace(" ", "T") + ":00Z", series, series.title(), value, unit, interval,
        source, "https://feed.example/v2?start=2025-01-06&end=2025-01-06", "2.0", None, None, sha, ts(fetched),
    )


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


ACTUAL, FORECAST = ACTUAL_SOURCE, FORECAST_SOURCE
