"""Bounded samples of labelled documents for training small models on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a document id, written as text, falls into a fold."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds)) == fold, F.lit(False))


def training_texts(documents: DataFrame, labels: DataFrame, per_label: int) -> pa.Table:
    """doc_id, label and text of at most `per_label` documents of each label, sorted by doc_id.

    `labels` has doc_id and label. A hash of the doc_id picks the sample, so it is the same on every run, and
    its size does not depend on the corpus. Rows with a null label or text are never picked, and repeated labels count once.
    """
    known = labels.where("doc_id is not null and label is not null").select("doc_id", "label").distinct()
    # Of hashes spread evenly, far more than per_label lie below this share, so few rows are left to rank.
    share = (2.0 * per_label + 200) / F.count("*")
    limits = known.groupBy("label").agg((share * 2.0**64 - 2.0**63).alias("limit"))
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        known.join(F.broadcast(limits), "label")  # one row for each label
        .where(F.xxhash64("doc_id").cast("double") <= F.col("limit"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_label)
        .select("doc_id", "label")
    )
    # At most per_label rows for each label, so the broadcast is bounded.
    texts = documents.where("text is not null").select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return texts.select("doc_id", "label", "text").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def text_column(table: pa.Table) -> pa.Array:
    column = table.column("text").combine_chunks()
    return column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
