"""Ingest runs: landed responses into the append-only raw table.

A fetch is a distinct landed (country, source, url, fetched_at); copies landed
twice count once. The store of the raw table keeps a record of loaded fetches by
(country, source, fetched_at). What it lists is skipped, so a rerun appends nothing,
and no run reads the raw table to find that out. A fetch that yields no rows, or whose fetch fields are
null, is refused whole. Every check is made per landed row before its records
are exploded, so validation needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadlens.config import FETCH_KEY, RAW_COLUMNS, RAW_SCHEMA
from loadlens.sources import landing, raw as rawtable
from loadlens.sources.store import TableStore
from loadlens.functions.timecols import url_date

ISSUES = "payload_issues"
PREVIEW_ROWS = 200
PREVIEW_ORDER = ["country", "source", "ingested_at", "ts_utc", "series_id"]
# Microsecond text timestamps so a JSON preview keeps every instant exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def union_feeds(*landed: DataFrame) -> DataFrame:
    out = landed[0]
    for other in landed[1:]:
        out = out.unionByName(other)
    return out


def fetch_fields_present() -> Column:
    """The fields every raw row takes from its fetch are all present."""
    return F.col("country").isNotNull() & F.col("source").isNotNull() & F.col("fetched_at").isNotNull()


def expected_rows(landed: DataFrame) -> DataFrame:
    """Adds `_rows`, the number of raw rows the landed row flattens to (no explode needed)."""
    data = F.col("doc")["data"]
    usable = F.filter(data, landing._record_ok)
    n = F.aggregate(usable, F.lit(0).cast("bigint"), lambda acc, r: acc + F.size(landing.last_values(r["values"])).cast("bigint"))
    return landing.parse_body(landed).withColumn("_rows", F.coalesce(n, F.lit(0).cast("bigint"))).drop("doc")


def pending_fetches(landed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct landed fetches that are not among the loaded ones (country, source, fetched_at)."""
    return landed.dropDuplicates(FETCH_KEY).join(loaded, ["country", "source", "fetched_at"], "left_anti")


def accepted_rows(fetches: DataFrame) -> DataFrame:
    """Flattened rows of the fetches that pass validation (refused fetches give nothing)."""
    return landing.flatten(fetches.where(fetch_fields_present()))


def rows_to_append(landed: DataFrame, loaded: DataFrame) -> DataFrame:
    """The rows an ingest run would append: pending fetches, validated and flattened."""
    return accepted_rows(pending_fetches(landed, loaded))


def restrict_to_range(landed: DataFrame, country: str | None, start=None, end=None) -> DataFrame:
    """Landed rows of one area whose URL start and end dates both lie in [start, end]."""
    rows = landed if country is None else landed.where(F.col("country") == country)
    s, e = url_date("url", "start"), url_date("url", "end")
    if start is not None:
        d = F.lit(start).cast("date")
        rows = rows.where((s >= d) & (e >= d))
    if end is not None:
        d = F.lit(end).cast("date")
        rows = rows.where((s <= d) & (e <= d))
    return rows


def append_pending(landed: DataFrame, store: TableStore, run: str = "ingest") -> DataFrame:
    """Add every pending fetch to the raw table, and what is wrong with it to the issues table; returns the added rows.

    Others see them after the store's next switch.
    """
    pending = pending_fetches(landed, store.read(rawtable.LOADED_FETCHES)).persist()
    store.add(ISSUES, landing.contract_issues(pending), "fetched_at", ["country", "source"], run, "year")
    rows = rawtable.add_rows(store, accepted_rows(pending), run)
    pending.unpersist()
    return rows


def ingest(landed: DataFrame, store: TableStore) -> DataFrame:
    """Append every pending landed fetch to the raw table of a store; return the rows appended."""
    rows = append_pending(landed, rawtable.open_store(store))
    store.switch()
    return rows


def raw_append(landed: DataFrame, store: TableStore) -> DataFrame:
    """Append each landed fetch as one batch; return one status row per batch.

    A batch is refused when it yields no rows or its fetch fields are null.
    No skip of loaded fetches here: appending a batch again adds a second copy.
    """
    rawtable.open_store(store)
    fetches = expected_rows(landed.dropDuplicates(FETCH_KEY))
    status = fetches.select(
        *FETCH_KEY,
        F.col("_rows").alias("rows"),
        F.when(fetch_fields_present() & (F.col("_rows") > 0), F.lit("appended")).otherwise(F.lit("refused")).alias("status"),
    ).checkpoint(eager=True)
    appended = landed.dropDuplicates(FETCH_KEY).join(
        status.where(F.col("status") == "appended").select(*FETCH_KEY), FETCH_KEY, "left_semi"
    )
    rawtable.add_rows(store, landing.flatten(appended))
    store.switch()
    return status


def landing_backlog(landed: DataFrame, raw: DataFrame) -> DataFrame:
    """Every distinct landed fetch: whether it is in the raw table, copies landed and rows held."""
    fetches = rawtable.landed_fetches(landed)
    loaded = rawtable.loaded_fetches(raw).withColumnRenamed("ingested_at", "fetched_at")
    return fetches.join(loaded, ["country", "source", "fetched_at"], "left").select(
        *FETCH_KEY,
        F.col("rows_in_table").isNotNull().alias("loaded"),
        "copies",
        F.coalesce("rows_in_table", F.lit(0)).cast("bigint").alias("rows_in_table"),
    )


def dry_run(landed: DataFrame, loaded: DataFrame, preview_path: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """Write the first `n` rows an ingest would append as JSON Lines; the raw table is untouched.

    Ordering with a limit runs as a per-partition top-n and a merge, never a full sort.
    """
    preview = rows_to_append(landed, loaded).orderBy(*PREVIEW_ORDER).limit(n)
    preview.coalesce(1).write.option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(preview_path)
    spark = landed.sparkSession
    return spark.read.schema(RAW_SCHEMA).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(preview_path).select(*RAW_COLUMNS)
