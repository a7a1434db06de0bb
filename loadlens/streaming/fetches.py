"""Fetch-arrival watch and continuous ingest.

Fetch gaps: each micro-batch adds its distinct fetch times per (country,
source) to a small table, one row per fetch. The report is made from the whole table at the end.

Ingest: each micro-batch of landed responses is an ingest run. Its rows and the record of
its fetches appear together, so a stop at any point neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadlens.config import FRESHNESS_WARN_HOURS, LANDING_SCHEMA, RAW_SCHEMA
from loadlens.functions.timecols import fractional_hours
from loadlens.operators.quality import freshness_status
from loadlens.plans import ingest as ingestplan
from loadlens.sources import raw as rawtable
from loadlens.sources.store import TableStore
from loadlens.streaming.common import file_stream, run_batches

GAP_COLUMNS = ["country", "source", "previous_at", "next_at", "gap_hours", "status"]


def gaps_of(fetches: DataFrame, warn_hours: float = FRESHNESS_WARN_HOURS) -> DataFrame:
    """Consecutive distinct fetch times per (country, source) further apart than `warn_hours`."""
    w = Window.partitionBy("country", "source").orderBy("ingested_at")
    pairs = fetches.select("country", "source", "ingested_at").distinct().select(
        "country", "source", F.lag("ingested_at").over(w).alias("previous_at"), F.col("ingested_at").alias("next_at")
    )
    gap = fractional_hours("previous_at", "next_at")
    return (
        pairs.where(F.col("previous_at").isNotNull())
        .withColumn("gap_hours", gap)
        .where(F.col("gap_hours") > warn_hours)
        .withColumn("status", freshness_status(F.col("gap_hours")))
        .select(*GAP_COLUMNS)
    )


def fetch_gaps(spark: SparkSession, source_path: str, base: str, files_per_batch: int = 1) -> DataFrame:
    """Stream raw files, note the fetch times of each batch, and report the gaps among all of them."""
    store = TableStore(spark, f"{base}/tables")

    def note(batch: DataFrame) -> None:
        store.add("fetches", batch.select("country", "source", "ingested_at").distinct(), "ingested_at", ["country", "source"], period="year")

    run_batches(file_stream(spark, source_path, RAW_SCHEMA, files_per_batch), store, note, f"{base}/_checkpoint")
    if "fetches" not in store:
        return gaps_of(spark.createDataFrame([], "country string, source string, ingested_at timestamp"))
    return gaps_of(store.read("fetches"))


def stream_ingest(
    spark: SparkSession, landing_paths: list[str], store: TableStore, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Stream landed responses into the raw table of a store; returns every row that streams have appended to it."""
    streams = [file_stream(spark, p, LANDING_SCHEMA, files_per_batch) for p in landing_paths]
    source = streams[0]
    for s in streams[1:]:
        source = source.unionByName(s)
    rawtable.open_store(store)
    run_batches(source, store, lambda batch: ingestplan.append_pending(batch, store, "stream"), checkpoint)
    return store.added(rawtable.OBSERVATIONS, "stream")
