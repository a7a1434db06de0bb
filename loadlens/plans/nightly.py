"""The nightly run: load what has landed, bring the derived tables up to date, check them, and switch over.

Every derived row rests on raw rows of its own UTC date only. The run therefore rebuilds the dates that the new rows touch, by the same
functions as a full build, and leaves all others alone. The raw table, the record of loaded fetches and all derived tables are switched together.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.config import REVISION_COLUMNS
from loadlens.functions.timecols import hour_floor
from loadlens.operators import quality
from loadlens.operators.versions import load_revisions, load_versions, staged_load
from loadlens.plans.ingest import append_pending
from loadlens.plans.marts import ACCURACY, HOURLY, REVISIONS, STAGED, refresh_hours
from loadlens.sources.raw import OBSERVATIONS
from loadlens.sources.store import TableStore

CHECKS = "checks"


def build(store: TableStore, dates: list | None = None) -> None:
    """Build the derived tables of a store from its raw table, in full or for some UTC dates. The caller switches."""
    raw = store.read(OBSERVATIONS, dates)
    store.replace(STAGED, staged_load(raw, to_store=True), "ts_utc", ["country", "series_type"], dates, dealt=True)
    refresh_hours(store, dates)
    store.replace(REVISIONS, load_revisions(raw).select(*REVISION_COLUMNS), "ts_utc", ["country"], dates)


def check(store: TableStore) -> DataFrame:
    """Run all declared checks on the tables as they are now, and add the results to the store."""
    checks = (
        quality.staged_checks(store.read(STAGED))
        + quality.hourly_checks(store.read(HOURLY))
        + quality.accuracy_checks(store.read(ACCURACY))
        + quality.raw_checks(store.read(OBSERVATIONS))
    )
    results = quality.suite_table(store.spark, checks).withColumn("checked_at", F.current_timestamp())
    return store.add(CHECKS, results, "checked_at", ["check"])


def refresh(store: TableStore, landed: DataFrame) -> DataFrame:
    """Load pending fetches and update the tables that `build` made; returns what changed per table and country.

    Columns: table_name, country, rows_before, rows_after, touched. In a derived table, a row is touched when its reading or hour got a new
    raw row, even if its value stays. Failed checks are logged and kept in the store; they don't stop the switch.
    """
    tables = [OBSERVATIONS, STAGED, HOURLY, ACCURACY]
    before = [store.read(table) for table in tables]
    rows = append_pending(landed, store, "nightly")
    load = load_versions(rows).select("country", "series_type", "ts_utc").distinct()
    dates = [r[0] for r in load.select(F.to_date("ts_utc")).distinct().collect()]
    if dates:
        build(store, dates)
        failed = check(store).where("status = 'error'").count()
        if failed:
            logging.getLogger(__name__).warning("%d checks failed", failed)
    store.switch()

    hours = load.select("country", "series_type", hour_floor("ts_utc").alias("hour_utc")).distinct()
    pairs = hours.where(F.col("series_type").isin("actual", "forecast")).select("country", "hour_utc").distinct()
    touched = [
        rows,
        store.read(STAGED, dates).join(load, ["country", "series_type", "ts_utc"], "left_semi"),
        store.read(HOURLY, dates).join(hours, ["country", "series_type", "hour_utc"], "left_semi"),
        store.read(ACCURACY, dates).join(pairs, ["country", "hour_utc"], "left_semi"),
    ]
    counts = None
    for table, old, changed in zip(tables, before, touched):
        for column, frame in (("rows_before", old), ("rows_after", store.read(table)), ("touched", changed)):
            part = frame.groupBy("country").count().select(F.lit(table).alias("table_name"), "country", F.lit(column).alias("kind"), "count")
            counts = part if counts is None else counts.union(part)
    summed = [F.sum(F.when(F.col("kind") == kind, F.col("count")).otherwise(0)).alias(kind) for kind in ("rows_before", "rows_after", "touched")]
    return counts.groupBy("table_name", "country").agg(*summed).where("rows_after > 0")
