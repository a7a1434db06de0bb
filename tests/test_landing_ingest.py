"""Landed responses: flattening rules, metadata, digests, issues, ingest and merges.

Every body below is made up for the tests, including the deliberately broken ones.
"""

import json

from loadlens.config import LANDING_SCHEMA
from loadlens.plans import ingest
from loadlens.sources import landing, raw as rawtable
from loadlens.sources.store import TableStore
from tests.rows import ts, tsn

URL = "https://feed.example/v2/public_power?country=de&start=2025-01-06&end=2025-01-06"
SRC = "energy_charts.public_power"

DIRTY = {
    "schema_version": "1.9",
    "deprecated": True,
    "bidding_zone": "DE-LU",
    "unit": "MW",
    "interval_minutes": 60,
    "series": [
        {"id": "load", "name": "Old load"},
        {"id": "solar", "name": "Solar", "unit": None},
        {"id": "load", "name": "Load"},
    ],
    "data": [
        {"timestamp": "2025-01-06T10:00:00+01:00", "values": {"load": 100.5, "solar": "7.25", "wind": None}},
        {"timestamp": "2025-01-06T11:00:00Z", "values": None},
        {"values": {"load": 1.0}},
        {"timestamp": "not a time", "values": {"load": 2.0}},
    ],
}


def landed_df(spark, bodies, fetched="2025-01-07 06:00", country="de", url=URL, source=SRC):
    rows = [(country, source, url, ts(fetched), b if isinstance(b, str) else json.dumps(b)) for b in bodies]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_flatten_rules(spark):
    rows = {r["series_id"]: r for r in landing.flatten(landed_df(spark, [DIRTY])).collect()}
    assert set(rows) == {"load", "solar", "wind"}
    assert rows["load"]["series_name"] == "Load" and rows["load"]["unit"] == "MW" and rows["load"]["value"] == 100.5
    assert rows["solar"]["unit"] is None and rows["solar"]["value"] == 7.25
    assert rows["wind"]["series_name"] is None and rows["wind"]["unit"] == "MW" and rows["wind"]["value"] is None
    assert rows["load"]["ts_utc"] == tsn("2025-01-06 09:00")
    assert rows["load"]["ts_local"] == "2025-01-06T10:00:00+01:00"
    assert rows["load"]["ingested_at"] == tsn("2025-01-07 06:00") and rows["load"]["source_url"] == URL
    assert rows["load"]["bidding_zone"] == "DE-LU" and len(rows["load"]["payload_sha256"]) == 64


def test_series_metadata_includes_undeclared(spark):
    out = {r["series_id"]: r for r in landing.series_metadata(landed_df(spark, [DIRTY, DIRTY])).collect()}
    assert out["wind"]["declared"] is False and out["wind"]["unit"] == "MW"
    assert out["solar"]["declared"] is True and out["solar"]["unit"] is None
    assert out["load"]["series_name"] == "Load"


def test_digest_ignores_key_order_whitespace_and_escapes(spark):
    a = '{"a": 1, "b": "\\u00e9t\\u00e9", "c": [1, 2]}'
    b = '{\n  "c": [1,2],\n  "b": "été",\n  "a": 1\n}'
    c = '{"a": 2, "b": "été", "c": [1, 2]}'
    out = landing.fingerprints(landed_df(spark, [a, b, c])).collect()
    digests = sorted(r["digest"] for r in out)
    assert len(set(digests)) == 2
    assert sorted(r["n_same"] for r in out) == [1, 2, 2]


def test_contract_issues(spark):
    issues = {r["issue"]: r["n"] for r in landing.contract_issues(landed_df(spark, [DIRTY])).collect()}
    assert issues == {"schema_version": 1, "deprecated": 1, "no_timestamp": 1, "bad_timestamp": 1, "null_values": 1}
    empty = {**DIRTY, "schema_version": "2.0", "deprecated": False, "data": []}
    assert {r["issue"] for r in landing.contract_issues(landed_df(spark, [empty])).collect()} == {"empty"}
    assert {r["issue"] for r in landing.contract_issues(landed_df(spark, ["<html>"])).collect()} == {"not_json"}


def test_payload_scan_range(spark):
    df = landed_df(spark, [DIRTY]).unionByName(landed_df(spark, [DIRTY], url=URL.replace("end=2025-01-06", "end=2025-01-09")))
    assert landing.payload_scan(df, "de", "2025-01-05", "2025-01-07").count() == 1
    (r,) = landing.payload_scan(df, "de", "2025-01-05", "2025-01-07").collect()
    assert (r["n_series"], r["n_records"], r["deprecated"]) == (3, 4, True)


def test_ingest_twice_appends_nothing_and_refuses_empty(spark, scratch):
    good = {**DIRTY, "schema_version": "2.0"}
    empty = {**good, "data": []}
    landed = landed_df(spark, [good, good]).unionByName(landed_df(spark, [empty], fetched="2025-01-08 06:00"))
    first = ingest.ingest(landed, TableStore(spark, f"{scratch}/a")).count()
    assert first == 3
    again = TableStore(spark, f"{scratch}/a")
    assert ingest.ingest(landed, again).count() == 0
    # A refused fetch stays pending, so each run reports its two issues.
    assert again.read("observations").count() == 3 and again.read("payload_issues").count() == 4 + 2 + 2
    other = TableStore(spark, f"{scratch}/b")
    status = {r["fetched_at"]: (r["status"], r["rows"]) for r in ingest.raw_append(landed, other).collect()}
    assert status == {tsn("2025-01-07 06:00"): ("appended", 3), tsn("2025-01-08 06:00"): ("refused", 0)}
    assert ingest.ingest(landed, other).count() == 0
    ingest.raw_append(landed, other)
    assert other.read("observations").count() == 6


def test_pending_fetches_are_found_without_reading_the_raw_table(spark, scratch):
    from tests.rows import raw_df, raw_row

    raw_df(spark, [raw_row(at="2025-01-06 09:00", source=SRC, value=1.0)]).write.parquet(f"{scratch}/given")
    store = rawtable.open_store(TableStore(spark, f"{scratch}/store"), f"{scratch}/given")
    later = landed_df(spark, [DIRTY], fetched="2025-01-08 06:00")
    landed = landed_df(spark, [DIRTY]).unionByName(later)
    pending = ingest.pending_fetches(landed, store.read("loaded_fetches"))
    assert all("loaded_fetches" in file for file in pending.inputFiles())
    assert [r.fetched_at for r in pending.collect()] == [tsn("2025-01-08 06:00")]
    assert ingest.ingest(landed, store).count() == 3 and store.read("observations").count() == 4


def test_dry_run_writes_json_lines_and_leaves_raw(spark, scratch):
    loaded = spark.createDataFrame([], "country string, source string, fetched_at timestamp")
    preview = ingest.dry_run(landed_df(spark, [DIRTY]), loaded, f"{scratch}/preview", n=2)
    assert preview.count() == 2
    assert all(json.loads(line) for line in open(next(
        f"{scratch}/preview/{p}" for p in __import__("os").listdir(f"{scratch}/preview") if p.endswith(".json"))))
