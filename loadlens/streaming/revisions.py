"""Restatement detection on a stream of raw rows.

Rows arrive in fetch-time order. A table beside the log holds the last version of every load reading. Each
micro-batch puts the stored version of the readings it touches before the new ones and applies the rule of
the batch revision log, so a change is found whether both versions arrive together or months apart.

Both tables move on together, so a stop neither loses a change nor logs it twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import LOAD_SERIES, RAW_SCHEMA, REVISION_COLUMNS
from loadlens.operators.versions import load_revisions
from loadlens.plans.marts import REVISIONS, merge_newest
from loadlens.sources.store import TableStore
from loadlens.streaming.common import file_stream, run_batches

LAST = "last_versions"
READING = ["country", "ts_utc", "source"]
VERSION_COLUMNS = ["country", "ts_utc", "series_id", "source", "value", "ingested_at"]


def revision_log(spark: SparkSession, source_path: str, base: str, files_per_batch: int = 1) -> DataFrame:
    """Stream raw files into an append-only revision log below `base`; returns the log."""
    store = TableStore(spark, f"{base}/tables")

    def log(batch: DataFrame) -> None:
        rows = batch.where(F.col("series_id") == LOAD_SERIES).select(*VERSION_COLUMNS).persist()
        versions = rows
        if LAST in store:
            dates = [r[0] for r in rows.select(F.to_date("ts_utc")).distinct().collect()]
            versions = store.read(LAST, dates).join(rows.select(*READING).distinct(), READING, "left_semi").unionByName(rows)
        store.add(REVISIONS, load_revisions(versions).select(*REVISION_COLUMNS), "revised_at", ["country"])
        merge_newest(store, LAST, rows, READING, "ts_utc", ["country", "source"])
        rows.unpersist()

    run_batches(file_stream(spark, source_path, RAW_SCHEMA, files_per_batch), store, log, f"{base}/_checkpoint")
    return store.read(REVISIONS) if REVISIONS in store else load_revisions(spark.createDataFrame([], RAW_SCHEMA))
