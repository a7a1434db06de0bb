"""Judges the quality of texts line by line with a linear-chain conditional random field.

Junk comes in runs of lines: menus, shouting, symbols, words repeated over and over. The field labels every line good
or bad from the look of the line itself and of its neighbours, and from the labels next to it. The probability of
each line being good, weighted by its length, is the quality of the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.logistic import fit_logistic, population_weights, sigmoid
from loadlens.llm.sampling import in_fold, text_column, training_texts
from loadlens.llm.tables import read_documents
from loadlens.llm.words import chunks, find_words, pieces

# Shares of the training lines below each bin limit; junk is rare and extreme, so the bins are finer at the top.
LIMITS = (0.1, 0.3, 0.6, 0.8, 0.9, 0.95, 0.98)
BINS = len(LIMITS) + 1
NEWLINE = 0x0A


def _table(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, np.int32)
    for low, high in ranges:
        table[low : high + 1] = 1
    return table


LETTER = _table((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
UPPER = _table((0x41, 0x5A))
DIGIT = _table((0x30, 0x39))
SYMBOL = _table((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


@dataclass
class Lines:
    """Lines of a chunk of documents: what each looks like, its length, and the first line of each document."""

    looks: np.ndarray
    lengths: np.ndarray
    first: np.ndarray


def read_lines(column: pa.Array) -> Lines:
    """Measure every line that is not blank: shares of symbols, capitals, digits and repeated words, word length, length."""
    words = find_words(column)
    hashes, document = words.hashes(), words.document_of_word()
    line = np.cumsum(words.data == NEWLINE)[words.starts] if len(hashes) else document
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (line[1:] != line[:-1]) | (document[1:] != document[:-1])
    begin = np.flatnonzero(new)
    if not len(begin):
        return Lines(np.zeros((0, 6)), np.zeros(0), np.zeros(len(column) + 1, np.int64))
    end = np.append(begin[1:], len(hashes)) - 1
    spans = np.stack([words.starts[begin], words.ends[end]], axis=1)
    # A sum over [start, end) of each line; sums in between are of no use.
    edges = np.minimum(spans.ravel(), len(words.data) - 1)

    def total(table: np.ndarray) -> np.ndarray:
        sums = np.add.reduceat(table[words.data], edges)[::2]
        return sums + np.where(spans[:, 1] == len(words.data), table[words.data[-1]] * (edges[1::2] > edges[::2]), 0)

    letters, upper, digits, symbols = (total(t) for t in (LETTER, UPPER, DIGIT, SYMBOL))
    held = end - begin + 1
    again = np.zeros(len(hashes), np.int64)
    again[1:] = (hashes[1:] == hashes[:-1]) & ~new[1:]
    lengths = (spans[:, 1] - spans[:, 0]).astype(float)
    seen = np.maximum(letters + digits + symbols, 1)
    looks = np.column_stack(
        [
            symbols / seen,
            upper / np.maximum(letters, 1),
            digits / seen,
            np.add.reduceat(again, begin) / held,
            letters / held,
            np.log(lengths),
        ]
    )
    return Lines(looks, lengths, np.searchsorted(document[begin], np.arange(len(column) + 1)))


def chain_marginals(scores: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of moves between labels, by forward-backward.

    `scores` are log odds of good from the looks alone, `moves` log weights of going from one label to the next.
    All documents advance together, the longest first, so a step is one array operation.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    start, counts = first[:-1][order], counts[order]
    steps = int(counts.max(initial=0))
    active = np.searchsorted(-counts, -np.arange(steps), side="left")
    look = np.stack([np.ones(len(scores)), np.exp(np.clip(scores, -30, 30))], axis=1)
    look /= look.sum(axis=1, keepdims=True)
    weight = np.exp(moves)
    ahead, behind = look.copy(), np.ones_like(look)
    for step in range(1, steps):
        at = start[: active[step]] + step
        state = (ahead[at - 1] @ weight) * look[at]
        ahead[at] = state / state.sum(axis=1, keepdims=True)
    for step in range(steps - 1, 0, -1):
        at = start[: active[step]] + step
        state = (behind[at] * look[at]) @ weight.T
        behind[at - 1] = state / state.sum(axis=1, keepdims=True)
    both = ahead * behind
    good = both[:, 1] / both.sum(axis=1)
    inner = np.ones(len(scores), dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    joint = ahead[at - 1][:, :, None] * weight * (look[at] * behind[at])[:, None, :]
    return good, (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass
class QualityModel:
    """Weights of the field, and how its result becomes a probability."""

    edges: np.ndarray  # bin limits of each look
    weights: np.ndarray  # for the line before, the line itself and the line after: look x bin
    moves: np.ndarray
    scale: np.ndarray

    def features(self, lines: Lines) -> np.ndarray:
        """Index into the flat weights for each line: one per look and neighbour; the last bin means there is no neighbour."""
        bins = np.stack([np.searchsorted(e, lines.looks[:, i], side="right") for i, e in enumerate(self.edges)], axis=1)
        none = np.full((1, bins.shape[1]), BINS)
        before, after = np.concatenate([none, bins[:-1]])[: len(bins)], np.concatenate([bins[1:], none])[: len(bins)]
        filled = np.diff(lines.first) > 0
        before[lines.first[:-1][filled]] = BINS
        after[lines.first[1:][filled] - 1] = BINS
        place = np.arange(3 * bins.shape[1]) * (BINS + 1)
        return np.concatenate([before, bins, after], axis=1) + place

    def log_odds(self, lines: Lines) -> np.ndarray:
        """Log odds of the share of each document's text that stands in good lines."""
        good, _ = chain_marginals(self.weights.ravel()[self.features(lines)].sum(axis=1), lines.first, self.moves)
        document = np.repeat(np.arange(len(lines.first) - 1), np.diff(lines.first))
        share = np.bincount(document, good * lines.lengths, minlength=len(lines.first) - 1)
        share = share / np.maximum(np.bincount(document, lines.lengths, minlength=len(share)), 1)
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, column: pa.Array) -> np.ndarray:
        lines = read_lines(column)
        return np.where(np.diff(lines.first) > 0, sigmoid(self.scale[0] * self.log_odds(lines) + self.scale[1]), 0.0)


def fit(texts: pa.Array, good: np.ndarray, weights: np.ndarray, rounds: int = 150) -> QualityModel:
    """Learn from texts labelled as a whole: every line takes the label of its document.

    Gradient steps with momentum on the log-likelihood of the line labels.
    """
    parts = [read_lines(part) for part in pieces(texts)] or [read_lines(texts)]
    lines = Lines(
        np.concatenate([part.looks for part in parts]),
        np.concatenate([part.lengths for part in parts]),
        np.append(0, np.cumsum(np.concatenate([np.diff(part.first) for part in parts]))),
    )
    looks = lines.looks.shape[1]
    edges = np.stack([np.quantile(lines.looks[:, i], LIMITS) if len(lines.looks) else np.zeros(BINS - 1) for i in range(looks)])
    model = QualityModel(edges, np.zeros(3 * looks * (BINS + 1)), np.zeros((2, 2)), np.array([1.0, 0.0]))
    if not len(lines.looks):
        return model
    cells = model.features(lines)
    document = np.repeat(np.arange(len(good)), np.diff(lines.first))
    label = good[document].astype(float)
    inner = np.flatnonzero(document[1:] == document[:-1]) + 1
    seen = np.array([[(label[inner] == 0).sum(), 0], [0, (label[inner] == 1).sum()]], float)
    speed, scale = [np.zeros_like(model.weights), np.zeros((2, 2))], [np.zeros_like(model.weights), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        chance, moved = chain_marginals(model.weights[cells].sum(axis=1), lines.first, model.moves)
        slope = np.bincount(cells.ravel(), np.repeat(label - chance, cells.shape[1]), minlength=len(model.weights)) / len(label)
        slopes = [slope - 1e-4 * model.weights, (seen - moved) / len(label) - 1e-3 * model.moves]
        for i, part in enumerate((model.weights, model.moves)):
            speed[i] = 0.9 * speed[i] + 0.1 * slopes[i]
            scale[i] = 0.99 * scale[i] + 0.01 * slopes[i] ** 2
            part += 0.1 * (speed[i] / (1 - 0.9**step)) / (np.sqrt(scale[i] / (1 - 0.99**step)) + 1e-6)
    filled = np.diff(lines.first) > 0
    model.scale = fit_logistic(model.log_odds(lines)[filled][:, None], good[filled], weights[filled])
    return model


def train(documents: DataFrame, labels: DataFrame, per_label: int = 2000) -> QualityModel:
    """Fit on at most `per_label` texts of each label; `labels` has doc_id and label (1: good, 0: bad, others are ignored)."""
    labels = labels.where("label in (0, 1)")
    rows = training_texts(documents, labels, per_label)
    good = rows.column("label").to_numpy().astype(int)
    counts = {0: 0, 1: 0} | {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    return fit(text_column(rows), good, population_weights(good, counts))


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                yield pa.record_batch({"doc_id": chunk.column("doc_id"), "score": pa.array(model.value.score(chunk.column("text")))})

    return run


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Probability that each text is good: doc_id, score. Null, empty and blank texts get 0. Rows without a doc_id are left out."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return read_documents(documents).mapInArrow(_score(shared), "doc_id long, score double")


def _fitted(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """A model that never saw the held-out fifth of the labels."""
    return train(documents, labels.where(~in_fold("doc_id", 5, 0)).select("doc_id", F.col("quality").alias("label")))


def document_quality(spark, data_dir: str, least: float = 0.3) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored = score_quality(documents, _fitted(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
    predicted = (F.col("score") >= least).cast("int")
    return scored.select("doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", predicted.alias("predicted"))


def drop_low_quality(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose quality is `least` or more, with all their columns."""
    shared = documents.sparkSession.sparkContext.broadcast(_fitted(documents, labels))

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(shared.value.score, pieces(texts))]))

    return documents.where(quality(F.col("text").cast("string")) >= least)
