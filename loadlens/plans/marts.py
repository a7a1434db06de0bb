"""Mart builds and incremental merges.

Staging is a view; the hourly and accuracy marts are rewritten in full,
partitioned by UTC date and clustered by key; the revision log is rewritten in
full, clustered by area. Each model is followed by its checks, and a model is
skipped when an error-severity check failed on a model it reads.

Merges recompute only what a new batch touches and write only the dates
that hold changed keys. They work on tables of a store, which shows a merge
once all of it is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import ACCURACY_COLUMNS, HOURLY_COLUMNS
from loadlens.operators import quality
from loadlens.operators.pairing import forecast_accuracy
from loadlens.operators.resample import hourly_rollup, load_hourly
from loadlens.operators.versions import LOAD_KEY, _staged_projection, by_day, load_versions, load_revisions, pick_newest, staged_load
from loadlens.functions.timecols import hour_floor
from loadlens.sources.store import DATE_PARTITION, TableStore, on_dates

# Tables of a store.
STAGED, HOURLY, ACCURACY, REVISIONS = "staged_load", "load_hourly", "forecast_accuracy", "load_revisions"


def write_table(df: DataFrame, path: str, time_column: str | None, cluster_by: list[str], mode: str = "overwrite") -> None:
    """Write a mart as Parquet, partitioned by the UTC date of `time_column` when given.

    Rows are rebalanced by date (small dates packed together, large ones
    split) and sorted by the clustering columns inside each file so that key
    filters skip row groups.
    """
    writer_df = df
    if time_column is not None:
        writer_df = df.withColumn(DATE_PARTITION, F.to_date(time_column)).hint("rebalance", DATE_PARTITION)
        writer_df = writer_df.sortWithinPartitions(DATE_PARTITION, *cluster_by, time_column)
        writer_df.write.mode(mode).partitionBy(DATE_PARTITION).parquet(path)
    else:
        # Rebalancing splits an area that holds a large share of the rows over several files.
        writer_df.hint("rebalance", *cluster_by).sortWithinPartitions(*cluster_by).write.mode(mode).parquet(path)


def read_table(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def _check_counts(table: DataFrame, checks: list[DataFrame]) -> tuple[int, int, int]:
    """Rows of a table and numbers of its failed error and warn checks.

    All are one query, in which Spark shuffles the rows of a view once, so the view need not be kept in memory or on disk.
    """
    size, *results = quality.suite_table(table.sparkSession, [quality.counted_check("", "size", table), *checks]).orderBy("check").collect()
    failed = [r["severity"] for r in results if r["status"] != "pass"]
    return size["failures"], failed.count(quality.ERROR), failed.count(quality.WARN)


def build_marts(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Rebuild staging, hourly, accuracy and revision marts from raw, checking each one."""
    results = []
    staged = staged_load(raw)
    staged.createOrReplaceTempView("staged_load")
    staged_rows, s_err, s_warn = _check_counts(staged, quality.staged_checks(staged))
    results.append(("staged_load", "built", staged_rows, s_err, s_warn))

    hourly_ok = False
    if s_err == 0:
        path = f"{out_dir}/load_hourly"
        write_table(load_hourly(raw), path, "hour_utc", ["country", "series_type"])
        hourly = read_table(spark, path, HOURLY_COLUMNS)
        hourly_rows, h_err, h_warn = _check_counts(hourly, quality.hourly_checks(hourly))
        results.append(("load_hourly", "built", hourly_rows, h_err, h_warn))
        hourly_ok = h_err == 0
    else:
        results.append(("load_hourly", "skipped", None, None, None))

    if hourly_ok:
        path = f"{out_dir}/forecast_accuracy"
        write_table(forecast_accuracy(hourly), path, "hour_utc", ["country"])
        accuracy = read_table(spark, path, [c for c in spark.read.parquet(path).columns if c != DATE_PARTITION])
        accuracy_rows, a_err, a_warn = _check_counts(accuracy, quality.accuracy_checks(accuracy))
        results.append(("forecast_accuracy", "built", accuracy_rows, a_err, a_warn))
    else:
        results.append(("forecast_accuracy", "skipped", None, None, None))

    path = f"{out_dir}/load_revisions"
    write_table(load_revisions(raw), path, None, ["country"])
    results.append(("load_revisions", "built", spark.read.parquet(path).count(), 0, 0))
    return spark.createDataFrame(
        results, "model string, status string, rows bigint, failed_errors bigint, failed_warnings bigint"
    )


def _touched_dates(keys: DataFrame, time_column: str) -> list:
    """Distinct UTC dates a batch touches: a handful per batch, so they come to the driver."""
    return [r[0] for r in keys.select(F.to_date(time_column).alias("d")).distinct().collect()]


def merge_newest(
    store: TableStore, table: str, rows: DataFrame, key: list[str], time_column: str, cluster_by: list[str]
) -> list:
    """Merge rows into a table holding the newest row per key; returns the UTC dates of these rows.

    Only dates that hold a key of `rows` are read and replaced. The merge is a maximum, so it is order-free and
    merging the same rows again changes nothing. The caller switches.
    """
    dates = _touched_dates(rows, time_column)
    if dates:
        merged = store.read(table, dates).unionByName(rows) if table in store else rows
        store.replace(table, pick_newest(merged, key, to_store=True), time_column, cluster_by, dates, dealt=True)
    return dates


def merge_staged(store: TableStore, batch: DataFrame) -> list:
    """Merge a batch of raw rows into the stored current-load table; returns the UTC dates of its load readings."""
    columns = ["country", "ts_utc", "ts_local", "series_type", "value", "interval_minutes", "available_until", "ingested_at"]
    return merge_newest(store, STAGED, _staged_projection(load_versions(batch).select(*columns)), LOAD_KEY, "ts_utc", ["country", "series_type"])


def refresh_hours(store: TableStore, dates: list | None = None, accuracy: bool = True) -> None:
    """Rebuild the hours of some UTC dates, or all, from the stored current load, and then their forecast errors. The caller switches.

    Whole dates are rolled up in one pass, without a search for the hours that changed. Rows move once for each table.
    """
    current = by_day(store.read(STAGED, dates)).withColumn("hour_utc", hour_floor("ts_utc"))
    store.replace(HOURLY, hourly_rollup(current).select(*HOURLY_COLUMNS), "hour_utc", ["country", "series_type"], dates, dealt=True)
    if accuracy:
        # An hour appears once both sides exist.
        errors = forecast_accuracy(by_day(store.read(HOURLY, dates), "hour_utc")).select(*ACCURACY_COLUMNS)
        store.replace(ACCURACY, errors, "hour_utc", ["country"], dates, dealt=True)


def staged_upsert(store: TableStore, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw rows into the stored current-load table; return the table afterwards.

    For each key the batch touches, the newest of the stored current row and the
    batch's versions wins; other keys keep their rows. Merging twice equals merging once.
    """
    merge_staged(store, batch)
    store.switch()
    return store.read(STAGED)


def hourly_upsert(store: TableStore, raw: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the stored hourly table, recomputing only the hours it touches.

    The touched hours are rebuilt from every version of their readings in the
    raw table plus the batch; hours the batch does not touch keep their rows.
    """
    key = ["country", "series_type", "hour_utc"]
    batch_versions = load_versions(batch).withColumn("hour_utc", hour_floor("ts_utc"))
    touched = batch_versions.select(*key).distinct().persist()
    dates = _touched_dates(touched, "hour_utc")
    if dates:
        raw_versions = (
            load_versions(on_dates(raw, "ts_utc", dates))
            .withColumn("hour_utc", hour_floor("ts_utc"))
            .join(touched, key, "left_semi")
        )
        versions = raw_versions.unionByName(batch_versions).select(
            "country", "ts_utc", "ts_local", "series_type", "value", "interval_minutes", "available_until",
            "ingested_at", "hour_utc",
        )
        picked = _staged_projection(pick_newest(versions, LOAD_KEY + ["hour_utc"], keep_day=True))
        kept = store.read(HOURLY, dates).join(touched, key, "left_anti")
        merged = kept.unionByName(hourly_rollup(picked).select(*HOURLY_COLUMNS))
        store.replace(HOURLY, merged, "hour_utc", ["country", "series_type"], dates)
        store.switch()
    touched.unpersist()
    return store.read(HOURLY)
