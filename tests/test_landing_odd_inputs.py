"""Responses that do not match the usual schema lose only what is wrong in them. All bodies are made up."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from loadlens.config import LANDING_SCHEMA
from loadlens.functions.timecols import iso_offset_minutes, parse_iso_instant
from loadlens.plans import ingest
from loadlens.sources import landing
from tests.rows import ts

RECORDS = [{"timestamp": "2025-01-06T10:00:00+01:00", "values": {"load": 1, "solar": 2}}]


def landed(spark, *bodies):
    texts = [body if isinstance(body, str) else json.dumps(body) for body in bodies]
    return spark.createDataFrame([("de", "feed", f"u{i}", ts("2025-01-07 06:00"), text) for i, text in enumerate(texts)], LANDING_SCHEMA)


def body(**changes):
    return {"schema_version": "2.0", "deprecated": False, "unit": "MW", "interval_minutes": 60, "series": [{"id": "load", "name": "Load"}], "data": RECORDS} | changes


def test_a_mistyped_field_costs_only_itself(spark):
    bodies = [body(interval_minutes="60"), body(interval_minutes=60.0), body(deprecated="false"), body(interval_minutes="often"), body(series=5)]
    rows = landing.flatten(landed(spark, *bodies)).where("series_id = 'load'").orderBy("source_url").collect()
    assert [r.interval_minutes for r in rows] == [60, 60, 60, None, 60]
    assert [r.series_name for r in rows] == ["Load"] * 4 + [None]
    assert landing.payload_scan(landed(spark, body(interval_minutes="60")), "de").first().schema_version == "2.0"
    issues = landing.contract_issues(landed(spark, *bodies)).select("issue").distinct().collect()
    assert [r.issue for r in issues] == []


def test_a_bad_record_leaves_the_others(spark):
    mixed = body(data=[*RECORDS, {"timestamp": "2025-01-06T11:00:00Z", "values": []}, 7])
    assert landing.flatten(landed(spark, mixed)).count() == 2
    issues = {r.issue: r.n for r in landing.contract_issues(landed(spark, mixed, "[1]", "{oops")).collect() if r.url == "u0"}
    assert issues == {"null_values": 2, "no_timestamp": 1}


def test_only_text_that_is_no_json_is_reported_as_such(spark):
    issues = landing.contract_issues(landed(spark, "[1]", "{oops")).collect()
    assert {r.url for r in issues if r.issue == "not_json"} == {"u1"}


def test_of_a_series_sent_twice_the_last_value_counts(spark):
    text = '{"data": [{"timestamp": "2025-01-06T10:00:00Z", "values": {"load": 1, "solar": 5, "load": 3}}]}'
    table = landed(spark, text)
    assert sorted((r.series_id, r.value) for r in landing.flatten(table).collect()) == [("load", 3.0), ("solar", 5.0)]
    assert ingest.expected_rows(table).first()["_rows"] == 2


def test_a_mistyped_field_beside_a_series_sent_twice_loses_nothing(spark):
    text = '{"interval_minutes": "60", "series": [{"id": "load", "name": "Load"}], "data": [{"timestamp": "2025-01-06T10:00:00Z", "values": {"load": 1, "solar": 5, "load": 3}}]}'
    table = landed(spark, text, "{'unit': 'MW'}")
    assert sorted((r.series_id, r.value, r.series_name) for r in landing.flatten(table).collect()) == [("load", 3.0, "Load"), ("solar", 5.0, None)]
    scan = landing.payload_scan(table, "de").orderBy("url").first()
    assert (scan.interval_minutes, scan.n_series, scan.n_records) == (60, 1, 1)
    assert {r.series_id: r.declared for r in landing.series_metadata(table).collect()} == {"load": True, "solar": False}
    assert {r.url for r in landing.contract_issues(table).collect() if r.issue == "not_json"} == {"u1"}


def test_digests_see_every_digit_and_no_key_order(spark):
    long = "1234567890123456789012345678901234567890"
    twice = '{"unit": "MW", "data": [{"timestamp": "t", "values": {"load": %s, "solar": 5, "load": %s}}]}'
    other = '{"data": [{"values": {"solar": 5, "load": 1, "load": 3}, "timestamp": "t"}],\n "unit": "MW"}'
    bodies = ['{"a": %s, "b": 1}' % long, '{"b": 1, "a": %s}' % long, '{"a": %s1, "b": 1}' % long[:-1], twice % (1, 3), other, twice % (3, 1), twice % (1, 4)]
    digests = {r.url: r.digest for r in landing.fingerprints(landed(spark, *bodies)).collect()}
    assert digests["u0"] == digests["u1"] and digests["u3"] == digests["u4"] and len(set(digests.values())) == 5


def test_equal_numbers_share_a_digest_and_strings_do_not(spark):
    table = landed(spark, '{"a": 100, "b": "1.0,"}', '{"b": "1.0,", "a": 1e2}', '{"a": 100.0, "b": "1,"}')
    digests = [r.d for r in table.orderBy("url").select(landing.body_digest().alias("d")).collect()]
    assert digests[0] == digests[1] != digests[2]


def test_every_iso_form_with_an_offset_is_read(spark):
    same = ["2025-01-06T10:00:00+01:00", "2025-01-06T10:00:00.000+01:00", "2025-01-06T10:00+01:00", "2025-01-06T10:00:00+0100", "2025-01-06T10:00:00+01", "2025-01-06 09:00:00Z"]
    wrong = ["2025-01-06T10:00:00", "2025-01-06", "2025-13-06T10:00:00Z", "soon", None]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(same + wrong)], "i int, t string")
    rows = table.orderBy("i").select(parse_iso_instant("t").alias("at"), iso_offset_minutes("t").alias("offset")).collect()
    assert [r["at"] for r in rows] == [datetime(2025, 1, 6, 9)] * 6 + [None] * 5
    assert [r["offset"] for r in rows] == [60] * 5 + [0] + [None] * 5
    late = spark.range(1).select(parse_iso_instant(F.lit("2025-01-06T10:00:00,25-03:30")).alias("at"), iso_offset_minutes(F.lit("2025-01-06T10:00:00,25-03:30")).alias("offset")).first()
    assert (late["at"], late["offset"]) == (datetime(2025, 1, 6, 13, 30, 0, 250_000), -210)
