"""Turns raw documents into a training mix.

Each stage takes what the one before it kept, and works on all of it:

1. documents of low quality go;
2. boilerplate lines of each source are cut out of the texts;
3. one document of each group of near duplicates stays;
4. documents that repeat benchmark passages go;
5. sources are mixed by weight and dealt to shuffled shards.

Run it with `run(spark, data_dir)`, where the folder holds the tables `documents`, `labels` and `benchmark`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm import decontamination, line_dedup, mixing, near_dedup, quality
from loadlens.llm.tables import save


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def cut_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    cut = line_dedup.drop_boilerplate(docs)
    length = F.when(F.col("n_dropped") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).drop("n_dropped")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return mixing.write_order(mixing.mix_sources(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", cut_boilerplate_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result of each is written before the next one starts."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, data_dir), name)
    return docs
