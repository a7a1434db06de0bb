"""Continuous ingest when fetches share a time, and after a stop in the middle of a batch. All responses are made up."""

import json

import pytest

from loadlens.config import LANDING_SCHEMA
from loadlens.sources.store import TableStore
from loadlens.streaming import fetches
from tests.rows import ts


def response(spark, url: str, series: str):
    data = [{"timestamp": f"2025-01-06T{hour:02d}:00:00Z", "values": {series: hour}} for hour in range(6)]
    return spark.createDataFrame([("de", "feed", url, ts("2025-01-07 06:00"), json.dumps({"data": data}))], LANDING_SCHEMA)


def rows(spark, path):
    return sorted((r.source_url, r.series_id, r.ts_utc, r.value) for r in TableStore(spark, path).read("observations").collect())


def run(spark, scratch):
    return fetches.stream_ingest(spark, [f"{scratch}/landed"], TableStore(spark, f"{scratch}/store"), f"{scratch}/run", files_per_batch=3)


def test_two_urls_of_one_fetch_time_are_both_loaded_and_a_restart_adds_nothing(spark, scratch):
    for url, series in (("a", "load"), ("b", "solar"), ("b", "solar")):
        response(spark, url, series).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
    assert run(spark, scratch).count() == 12 and len(rows(spark, f"{scratch}/store")) == 12
    assert run(spark, scratch).count() == 12 and len(rows(spark, f"{scratch}/store")) == 12


def test_a_batch_that_stopped_before_the_switch_is_done_again(spark, scratch, monkeypatch):
    response(spark, "a", "load").coalesce(1).write.parquet(f"{scratch}/landed")
    switch = TableStore.switch

    def stop(store, stream=None, batch=0):
        if stream is not None:
            raise OSError("stopped")
        switch(store)

    monkeypatch.setattr(TableStore, "switch", stop)
    with pytest.raises(Exception, match="stopped"):
        run(spark, scratch)
    assert rows(spark, f"{scratch}/store") == []
    monkeypatch.setattr(TableStore, "switch", switch)
    run(spark, scratch)
    assert [value for *_, value in rows(spark, f"{scratch}/store")] == [0, 1, 2, 3, 4, 5]
