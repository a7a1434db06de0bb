"""The append-only raw observations table.

Appends never update rows: a later fetch of a reading adds a version, and a
repeated append adds copies that the version operators collapse. The table is
stored as Parquet partitioned by UTC date of ``ts_utc`` and sorted by area and
series within each file, so date filters prune partitions and area filters
skip row groups.

Ingest runs keep the table in a store, beside a record of the fetches it holds. A run looks up there what is
already loaded, and both change together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.config import FETCH_KEY, RAW_COLUMNS, RAW_SCHEMA
from loadlens.sources.store import TableStore

PARTITION_COLUMN = "date_utc"
# Tables of a store: the raw rows, and one row for each fetch among them.
OBSERVATIONS, LOADED_FETCHES = "observations", "loaded_fetches"
CLUSTER_BY = ["country", "series_id", "source"]
# Rows that a rewrite leaves to one task.
TASK_ROWS = 250_000


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The raw table with its fixed 16-column schema (partition column dropped)."""
    return spark.read.schema(RAW_SCHEMA).parquet(path).select(*RAW_COLUMNS)


def conform(rows: DataFrame) -> DataFrame:
    """Rows cast to the raw schema, in its column order."""
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def append(rows: DataFrame, path: str) -> None:
    """Append rows to the raw table at `path`, creating it with the fixed schema if absent.

    Rows are conformed to the schema and rebalanced by UTC date: adaptive
    execution packs small dates into one task and splits a large date over
    several, so each task writes few, well-sized files. Inside each file rows
    are sorted by area, series and feed.
    """
    out = conform(rows).withColumn(PARTITION_COLUMN, F.to_date("ts_utc"))
    (
        out.hint("rebalance", PARTITION_COLUMN)
        .sortWithinPartitions(PARTITION_COLUMN, *CLUSTER_BY, "ts_utc")
        .write.mode("append")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def rewrite(raw: DataFrame, path: str) -> DataFrame:
    """Write every distinct row of a raw table once to a new one at `path`; rows before and after per UTC date.

    Rows are copies only if all columns are equal, so versions and their ties stay. Rows move once, to the task that drops the copies of
    their date and writes it. Where a date has many rows, its areas are dealt to several such tasks.
    """
    date = F.to_date("ts_utc").alias(PARTITION_COLUMN)
    before = raw.groupBy(date).agg(F.count(F.lit(1)).alias("rows_before")).checkpoint(eager=True)
    most, rows = before.agg(F.max("rows_before"), F.sum("rows_before")).first()
    share = F.pmod(F.xxhash64("country"), F.lit(-(-(most or 1) // TASK_ROWS)))
    tasks = -(-(rows or 1) // TASK_ROWS)
    dealt = conform(raw).select("*", date, share.alias("_share")).repartition(tasks, PARTITION_COLUMN, "_share")
    (
        dealt.distinct()
        .drop("_share")
        .sortWithinPartitions(PARTITION_COLUMN, *CLUSTER_BY, "ts_utc")
        .write.mode("append")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    after = read_raw(raw.sparkSession, path).groupBy(date).agg(F.count(F.lit(1)).alias("rows_after"))
    return before.join(after, PARTITION_COLUMN).withColumn("copies_removed", F.col("rows_before") - F.col("rows_after"))


def loaded_fetches(raw: DataFrame) -> DataFrame:
    """Distinct (country, source, ingested_at) of the raw table with their row counts.

    Only three columns are read and the count is combined map-side.
    """
    return raw.groupBy("country", "source", "ingested_at").agg(F.count(F.lit(1)).alias("rows_in_table"))


def open_store(store: TableStore, path: str | None = None) -> TableStore:
    """Begin the raw table of a store, with the record of its loaded fetches.

    The Parquet table at `path`, if given, becomes its first part. It is read once, for the fetches that it holds.
    """
    if OBSERVATIONS not in store:
        store.create(OBSERVATIONS, RAW_SCHEMA, "ts_utc")
        if path is not None:
            store.link(OBSERVATIONS, path, RAW_SCHEMA, "ts_utc")
        record_fetches(store, store.read(OBSERVATIONS))
        store.switch()
    return store


def add_rows(store: TableStore, rows: DataFrame, run: str = "ingest") -> DataFrame:
    """Add rows to the raw table of a store and their fetches to the record; returns the rows as written. The caller switches."""
    written = store.add(OBSERVATIONS, conform(rows), "ts_utc", CLUSTER_BY, run)
    record_fetches(store, written)
    return written


def record_fetches(store: TableStore, rows: DataFrame) -> None:
    fetches = rows.select("country", "source", F.col("ingested_at").alias("fetched_at")).distinct()
    store.add(LOADED_FETCHES, fetches, "fetched_at", ["country", "source"], period="year")


def landed_fetches(*landed: DataFrame) -> DataFrame:
    """Distinct landed fetches of several landing tables, with the number of identical copies."""
    rows = landed[0]
    for other in landed[1:]:
        rows = rows.unionByName(other)
    return rows.groupBy(*FETCH_KEY).agg(F.count(F.lit(1)).alias("copies"))
