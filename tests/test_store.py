"""Tables of a store: whole before and after a stop, by date, and with linked files. All readings are made up."""

import json
from datetime import date

import pytest

from loadlens.config import RAW_SCHEMA
from loadlens.sources.raw import open_store
from loadlens.sources.store import TableStore
from tests.rows import  raw_df, raw_row


def values(frame):
    return sorted(r.load_mw for r in frame.collect())


def test_two_runs_at_once_are_not_mixed(spark, scratch):
    one, other = TableStore(spark, scratch), TableStore(spark, scratch)
    for store in (one, other):
        store.create("t", RAW_SCHEMA, "ts_utc")
    one.switch()
    with pytest.raises(RuntimeError, match="another run"):
        other.switch()


def test_dates_of_linked_and_own_rows(spark, scratch):
    raw_df(spark, [raw_row(at=f"2025-01-0{day} 23:00", value=float(day)) for day in (1, 2, 3)]).write.parquet(f"{scratch}/given")
    store = open_store(TableStore(spark, f"{scratch}/store"), f"{scratch}/given")
    store.add("observations", raw_df(spark, [raw_row(at="2025-01-02 00:00", value=9.0)]), "ts_utc", [], "later")
    assert sorted(r.value for r in store.read("observations", [date(2025, 1, 2), date(2025, 1, 9)]).collect()) == [2.0, 9.0]
    assert store.read("observations", []).count() == 0 and store.dates("observations") == ["2025-01-02"]
    assert [r.value for r in store.added("observations", "later").collect()] == [9.0]
