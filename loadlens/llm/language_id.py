"""Tells the language of a text by its nearest centroid.

A text becomes a vector of byte n-gram counts, weighted by TF-IDF and normalised. Every language
is described by several centroids, found by clustering its training vectors, since one language can look different in
prose, lists or code. A text gets the language of the centroid with the greatest cosine; if even that one
is too far away, the text is in none of the languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.sampling import in_fold, text_column, training_texts
from loadlens.llm.tables import read_documents
from loadlens.llm.words import LOWER, chunks, text_bytes

UNKNOWN = "und"
SLOT_BITS = 13
DIMENSIONS = 1 << SLOT_BITS
LETTERS = LOWER.copy()
LETTERS[:0x41] = LETTERS[0x5B:0x61] = LETTERS[0x7B:0x80] = 0x20
# Documents whose vectors are held at a time.
ROWS = 512


def ngram_counts(column: pa.Array) -> np.ndarray:
    """Counts of the 1- to 3-byte n-grams of each text, hashed to DIMENSIONS slots.

    A-Z are lower-cased, and ASCII digits and signs all count as a blank.
    """
    data, offsets = text_bytes(column)
    codes = LETTERS[data].astype(np.uint32)
    counts = np.zeros((len(column), DIMENSIONS), np.float32)
    grams = codes
    for size in (1, 2, 3):
        if size > 1:
            grams = (grams[:-1] << np.uint32(8)) | codes[size - 1 :]
        slots = ((grams + np.uint32(size << 24)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)
        for row, (begin, end) in enumerate(zip(offsets[:-1], offsets[1:] - size + 1)):
            if end > begin:
                counts[row] += np.bincount(slots[begin:end], minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    """Centroids of all languages, with the weights of the n-grams and the least cosine that counts as known."""

    languages: list[str]
    owners: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    least: float

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the language and cosine of the nearest centroid of each text."""
        cosines = _unit(np.log1p(counts) * self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        return self.owners[best], np.clip(cosines[np.arange(len(best)), best], 0.0, 1.0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(norms > 0, norms, 1)).astype(np.float32)


def _cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means, started from the vector least like the centres so far."""
    centres = [_unit(vectors.mean(axis=0, keepdims=True))[0]]
    while len(centres) < min(count, len(vectors)):
        centres.append(vectors[(vectors @ np.stack(centres).T).max(axis=1).argmin()])
    centres = np.stack(centres)
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def train(documents: DataFrame, labels: DataFrame, centroids: int = 4, per_language: int = 500, least_cosine: float = 0.2) -> LanguageModel:
    """Fit a model on at most `per_language` texts of each language; `labels` has doc_id and label."""
    rows = training_texts(documents, labels, per_language)
    if not rows.num_rows:
        nothing = np.zeros((0, DIMENSIONS), np.float32)
        return LanguageModel([], np.zeros(0, np.int64), nothing, np.ones(DIMENSIONS, np.float32), least_cosine)
    owners = np.array(rows.column("label").to_pylist())
    counts = ngram_counts(text_column(rows))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    vectors = _unit(np.log1p(counts) * idf)
    languages = sorted(set(owners.tolist()))
    groups = [_cluster(vectors[owners == language], centroids) for language in languages]
    return LanguageModel(languages, np.repeat(np.arange(len(groups)), [len(g) for g in groups]), np.concatenate(groups), idf, least_cosine)


def _classify(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        names = np.array([*known.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for chunk in chunks(batch):
                for begin in range(0, chunk.num_rows, ROWS):
                    part = chunk.slice(begin, ROWS)
                    letters = part.column("letters").to_numpy(zero_copy_only=False)
                    if known.languages:
                        nearest, score = known.nearest(ngram_counts(part.column("text")))
                    else:
                        nearest, score = np.full(len(part), -1), np.zeros(len(part))
                    score = np.where(letters, score, 0.0)
                    yield pa.record_batch(
                        {
                            "doc_id": part.column("doc_id"),
                            "language": pa.array(names[np.where(letters, nearest, -1)], pa.string()),
                            "score": pa.array(score.astype(np.float64)),
                            "far": pa.array(score < known.least),
                        }
                    )

    return run


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The nearest language of each document: doc_id, language, score (the cosine) and far.

    `far` rejects a guess: not even the nearest centroid is as close as the model asks. Callers that
    must not keep unknown languages drop those rows. Null texts and texts without a letter are `und` with score 0, and
    so is everything if the model knows no language. Rows without a doc_id are left out.
    """
    texts = read_documents(documents).withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_classify(shared), "doc_id long, language string, score double, far boolean")


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = in_fold("doc_id", 3, 1)
    model = train(documents, documents.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score", "far")
