"""Reading the corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.session import fresh_dir


def read_documents(documents: DataFrame) -> DataFrame:
    """The two columns every text operator needs; rows without a doc_id are left out."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where(
        "doc_id is not null"
    )


def save(frame: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    What follows starts from the files, so a lost executor costs no more than its own
    tasks, and a table that is used twice is computed once.
    """
    spark: SparkSession = frame.sparkSession
    path = fresh_dir(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
