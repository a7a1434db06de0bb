"""Landed feed responses: one row per fetch with its JSON body.

Bodies are parsed with an explicit schema in the JVM (``from_json``), and all
per-payload work (declaration lookup, digest) is projected once before the
records are exploded, so flattening is a pair of generators with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadlens.config import (
    ACTUAL_SOURCE,
    BODY_SCHEMA,
    EXPECTED_SCHEMA_VERSION,
    FETCH_KEY,
    LANDING_SCHEMA,
    RAW_COLUMNS,
)
from loadlens.functions.timecols import parse_iso_instant, url_date


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """A landing table read with its fixed schema."""
    return spark.read.schema(LANDING_SCHEMA).parquet(path)


CORRUPT = "_corrupt_body"
_PARSE_SCHEMA = StructType(BODY_SCHEMA.fields + [StructField(CORRUPT, StringType())])


# Quotes must be double, as JSON says.
_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"}


def _read_head(body: Column) -> Column:
    """The top-level fields as text. `CORRUPT` is null if the body is a JSON object; its fields may have any type and come twice."""
    return F.from_json(body, ", ".join(f"{name} string" for name in [*BODY_SCHEMA.names, CORRUPT]), _JSON_OPTIONS)


def _is_json(body: Column) -> Column:
    """Spark's JSON value type rejects objects with repeated keys, which are JSON all the same."""
    return (_read_head(body).isNotNull() & _read_head(body)[CORRUPT].isNull()) | F.try_parse_json(body).isNotNull()


def _parse_leniently(body: Column) -> Column:
    """The body field by field: what has an unexpected type becomes null and costs nothing else."""
    head = _read_head(body)

    def read_record(text: Column) -> Column:
        record = F.from_json(text, "timestamp string, values string")
        values = F.from_json(record["values"], "map<string,string>")
        return F.struct(record["timestamp"].alias("timestamp"), values.alias("values"))

    series = F.transform(F.from_json(head["series"], "array<string>"), lambda text: F.from_json(text, "map<string,string>"))
    typed = {
        "deprecated": head["deprecated"].try_cast("boolean"),
        "interval_minutes": head["interval_minutes"].try_cast("double").try_cast("bigint"),
        "series": series,
        "data": F.transform(F.from_json(head["data"], "array<string>"), read_record),
    }
    fields = [typed.get(field.name, head[field.name]).alias(field.name) for field in BODY_SCHEMA]
    return F.struct(*fields, F.lit(None).cast("string").alias(CORRUPT))


def parse_body(landed: DataFrame) -> DataFrame:
    """Adds `doc`, the parsed body; null only when the body is not JSON.

    Nearly all bodies match the schema and are parsed once. One that does not is read field by field.
    """
    body = F.col("body")
    parsed = F.from_json(body, _PARSE_SCHEMA, _JSON_OPTIONS)
    return landed.withColumn("_parsed", parsed).withColumn(
        "doc",
        F.when(F.col("_parsed").isNotNull() & F.col("_parsed")[CORRUPT].isNull(), F.col("_parsed")).when(
            _is_json(body), _parse_leniently(body)
        ),
    ).drop("_parsed")


_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# A JSON string, kept as it is, or a whole number written with a fraction of zeros.
_STRING_OR_WHOLE_NUMBER = rf"({_STRING})|(-?\d+)\.0+(?=[,}}\]]|$)"
# More digits than a JSON value of Spark keeps.
_LONG_NUMBER = r"\d[\d.]{15,}"
_TOKEN = rf'{_STRING}|[^\s,:\[\]{{}}"]+'


def _sorted_fields(body: Column) -> Column:
    """A body with repeated keys as text that doesn't depend on the order of different keys: its tokens, and what belongs together."""
    doc = _parse_leniently(body)
    others = F.filter(last_values(F.from_json(body, "map<string,string>")), lambda entry: ~entry["key"].isin("series", "data"))
    series = F.transform(doc["series"], lambda fields: F.array_sort(last_values(fields)))
    data = F.transform(doc["data"], lambda record: F.struct(record["timestamp"], F.array_sort(last_values(record["values"])).alias("values")))
    tokens = F.array_sort(F.regexp_extract_all(body, F.lit(_TOKEN), 0))
    return F.to_json(F.struct(F.array_sort(others).alias("others"), series.alias("series"), data.alias("data"), tokens.alias("tokens")))


def body_digest(body: str | Column = "body") -> Column:
    """SHA-256 hex of a canonical form of the body: keys sorted, no white space, escapes decoded, whole numbers plain.

    Bodies equal as JSON values share a digest, and numbers count with all their digits; a body that is not JSON is hashed as text.
    """
    b = F.col(body) if isinstance(body, str) else body
    plain = F.regexp_replace(F.to_json(F.try_parse_json(b)), _STRING_OR_WHOLE_NUMBER, "$1$2")
    exact = F.when(b.rlike(_LONG_NUMBER), F.concat_ws(" ", plain, F.array_sort(F.regexp_extract_all(b, F.lit(_LONG_NUMBER), 0)))).otherwise(plain)
    canonical = F.when(plain.isNotNull(), exact).when(_is_json(b), _sorted_fields(b)).otherwise(b)
    return F.sha2(canonical, 256)


def last_values(values: Column) -> Column:
    """Entries of a record's values; of a series sent twice, the last one counts."""
    entries = F.map_entries(values)
    return F.filter(
        entries, lambda entry, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == entry["key"])
    )


def _declarations(doc: Column) -> Column:
    """Map from series id to its last declaration (a string map with id, name and maybe unit)."""
    series = F.filter(doc["series"], lambda s: s.isNotNull() & s["id"].isNotNull())
    last = F.filter(
        series,
        lambda s, i: ~F.exists(F.slice(series, i + 2, F.greatest(F.size(series), F.lit(1))), lambda t: t["id"] == s["id"])
        | (i + 1 == F.size(series)),
    )
    return F.map_from_entries(F.transform(last, lambda s: F.struct(s["id"], s)))


def _record_ok(r: Column) -> Column:
    """A record yields rows when it has a parseable timestamp and a values object."""
    return r["timestamp"].isNotNull() & parse_iso_instant(r["timestamp"]).isNotNull() & r["values"].isNotNull()


def payload_scan(landed: DataFrame, country: str | None, first=None, last=None) -> DataFrame:
    """Landed rows of one area whose URL start and end dates lie in [first, last], with body header fields."""
    rows = landed
    if country is not None:
        rows = rows.where(F.col("country") == country)
    start, end = url_date("url", "start"), url_date("url", "end")
    if first is not None:
        rows = rows.where((start >= F.lit(first).cast("date")) & (end >= F.lit(first).cast("date")))
    if last is not None:
        rows = rows.where((start <= F.lit(last).cast("date")) & (end <= F.lit(last).cast("date")))
    doc = F.col("doc")
    return parse_body(rows).select(
        "country",
        "source",
        "url",
        "fetched_at",
        doc["schema_version"].alias("schema_version"),
        doc["deprecated"].alias("deprecated"),
        doc["unit"].alias("unit"),
        doc["interval_minutes"].alias("interval_minutes"),
        F.when(doc["series"].isNotNull(), F.size(doc["series"])).cast("bigint").alias("n_series"),
        F.when(doc["data"].isNotNull(), F.size(doc["data"])).cast("bigint").alias("n_records"),
    )


def flatten(landed: DataFrame) -> DataFrame:
    """One raw row per record with a timestamp and per key of its values, in the 16 raw columns."""
    doc = F.col("doc")
    per_payload = parse_body(landed).select(
        "country",
        "source",
        F.col("url").alias("source_url"),
        F.col("fetched_at").alias("ingested_at"),
        body_digest().alias("payload_sha256"),
        doc["bidding_zone"].alias("bidding_zone"),
        doc["interval_minutes"].alias("interval_minutes"),
        doc["schema_version"].alias("schema_version"),
        doc["available_until"].alias("available_until"),
        doc["generated_at"].alias("generated_at"),
        doc["unit"].alias("_default_unit"),
        _declarations(doc).alias("_decl"),
        F.filter(doc["data"], _record_ok).alias("_records"),
    )
    records = per_payload.withColumn("_r", F.explode("_records")).drop("_records")
    readings = records.select(
        "*",
        F.col("_r")["timestamp"].alias("ts_local"),
        F.explode(last_values(F.col("_r")["values"])).alias("_entry"),
    ).select("*", F.col("_entry.key").alias("series_id"), F.col("_entry.value").alias("_value"))
    decl = F.col("_decl")[F.col("series_id")]
    unit = F.when(decl.isNotNull() & F.map_contains_key(decl, F.lit("unit")), decl["unit"]).otherwise(F.col("_default_unit"))
    return readings.select(
        "country",
        "bidding_zone",
        parse_iso_instant("ts_local").alias("ts_utc"),
        "ts_local",
        "series_id",
        decl["name"].alias("series_name"),
        F.col("_value").try_cast("double").alias("value"),
        unit.alias("unit"),
        "interval_minutes",
        "source",
        "source_url",
        "schema_version",
        "available_until",
        "generated_at",
        "payload_sha256",
        "ingested_at",
    ).select(*RAW_COLUMNS)


def series_metadata(landed: DataFrame) -> DataFrame:
    """Name and unit of every series each response declares or sends, and whether it was declared."""
    doc = F.col("doc")
    fetches = parse_body(landed.dropDuplicates(["url", "fetched_at"])).where(F.col("doc").isNotNull())
    ids = F.array_distinct(
        F.concat(
            F.coalesce(F.transform(F.filter(doc["series"], lambda s: s.isNotNull()), lambda s: s["id"]), F.array().cast("array<string>")),
            F.coalesce(
                F.flatten(F.transform(F.filter(doc["data"], lambda r: r["values"].isNotNull()), lambda r: F.map_keys(r["values"]))),
                F.array().cast("array<string>"),
            ),
        )
    )
    per = fetches.select(
        "url", "fetched_at", doc["unit"].alias("_default_unit"), _declarations(doc).alias("_decl"),
        F.explode(F.filter(ids, lambda x: x.isNotNull())).alias("series_id"),
    )
    decl = F.col("_decl")[F.col("series_id")]
    return per.select(
        "url",
        "fetched_at",
        "series_id",
        decl["name"].alias("series_name"),
        F.when(decl.isNotNull() & F.map_contains_key(decl, F.lit("unit")), decl["unit"]).otherwise(F.col("_default_unit")).alias("unit"),
        decl.isNotNull().alias("declared"),
    )


def fingerprints(landed: DataFrame) -> DataFrame:
    """url, fetched_at and body digest of every landed row, with how many landed rows share the digest.

    Counting is an aggregate (combined map-side) joined back on the digest, so
    a body landed many times is not gathered into one task. The digests are stored first, so each body is parsed once.
    """
    rows = landed.select("url", "fetched_at", body_digest().alias("digest")).checkpoint()
    counts = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n_same"))
    return rows.join(counts, "digest").select("url", "fetched_at", "digest", "n_same")


def contract_issues(landed: DataFrame, expected_version: str = EXPECTED_SCHEMA_VERSION) -> DataFrame:
    """One row per distinct fetch and issue; a clean fetch has none.

    Issues: not_json, schema_version, deprecated, no_timestamp, bad_timestamp,
    null_values (record issues count records) and empty (no record gives a row).
    """
    doc = F.col("doc")
    data = F.coalesce(doc["data"], F.array().cast(BODY_SCHEMA["data"].dataType))

    def n_records(pred) -> Column:
        return F.size(F.filter(data, pred)).cast("bigint")

    no_ts = n_records(lambda r: r["timestamp"].isNull())
    bad_ts = n_records(lambda r: r["timestamp"].isNotNull() & parse_iso_instant(r["timestamp"]).isNull())
    null_values = n_records(lambda r: r["values"].isNull())
    yielding = n_records(lambda r: _record_ok(r) & (F.size(r["values"]) > 0))
    one = F.lit(1).cast("bigint")
    def issue(name: str, n: Column) -> Column:
        return F.struct(F.lit(name).alias("issue"), n.alias("n"))

    json_issues = F.array(
        issue("schema_version", F.when(~F.coalesce(doc["schema_version"] == expected_version, F.lit(False)), one).otherwise(0)),
        issue("deprecated", F.when(F.coalesce(doc["deprecated"], F.lit(False)), one).otherwise(0)),
        issue("no_timestamp", no_ts),
        issue("bad_timestamp", bad_ts),
        issue("null_values", null_values),
        issue("empty", F.when(yielding == 0, one).otherwise(0)),
    )
    all_issues = F.when(doc.isNull(), F.array(issue("not_json", one))).otherwise(json_issues)
    fetches = parse_body(landed.dropDuplicates(FETCH_KEY))
    return (
        fetches.select(*FETCH_KEY, F.explode(all_issues).alias("_i"))
        .select(*FETCH_KEY, F.col("_i.issue").alias("issue"), F.col("_i.n").alias("n"))
        .where(F.col("n") > 0)
    )


def feed_table(actual: DataFrame, forecast: DataFrame, feed: str) -> DataFrame:
    """The landing rows of one feed type: `actual` (public power only) or `forecast`."""
    if feed == "actual":
        return actual.where(F.col("source") == ACTUAL_SOURCE)
    if feed == "forecast":
        return forecast
    raise ValueError(f"unknown feed {feed!r}: expected 'actual' or 'forecast'")
