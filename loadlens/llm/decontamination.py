"""Finds passages of evaluation benchmarks inside a training corpus.

A passage of a benchmark item is a window of ten of its words. A document holds a window
only if it holds every shorter shingle of it, so one shingle per window is enough to find all
candidates. The join takes the shingle that is rarest in the corpus:

1. The shingles of all windows are counted in all documents.
2. Every window is filed under its rarest shingle, with the shingle's place in the window.
3. Each document looks up its own shingles. A match fixes where the window would have to start; what would
   begin before the document or end after it is dropped, and the rest is compared word by word.

The benchmark goes to the documents, never the other way, so no text is shuffled. It travels in blocks
of a fixed number of windows; a larger benchmark means more blocks, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.tables import read_documents, save
from loadlens.llm.words import ALNUM, chunks, find_words, pieces, shingle_hashes

SHINGLE_WORDS = 3
BLOCK_WINDOWS = 500_000


def _item_windows(size: int):
    """Word hashes of every window of every item; an item with fewer words is one window."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                words = find_words(chunk.column("text"), ALNUM, lower=True)
                hashes, rows, windows = words.hashes().view(np.int64), [], []
                for row, (begin, end) in enumerate(zip(words.first[:-1], words.first[1:])):
                    for start in range(begin, max(end - size, begin) + 1 if end > begin else begin):
                        rows.append(row)
                        windows.append(hashes[start : min(start + size, end)])
                yield pa.record_batch(
                    {
                        "item_id": chunk.column("item_id").take(pa.array(rows, pa.int64())),
                        "words": pa.array(windows, pa.list_(pa.int64())),
                    }
                )

    return run


class WindowIndex:
    """A block of benchmark windows, looked up by one shingle each."""

    def __init__(self, items: np.ndarray, windows: list[np.ndarray]):
        self.items = items
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.words = np.zeros((len(windows), int(self.lengths.max())), np.uint64)
        for row, window in enumerate(windows):
            self.words[row, : len(window)] = np.asarray(window, np.int64).view(np.uint64)
        self.sizes = np.minimum(self.lengths, SHINGLE_WORDS)
        window, place, shingle = [], [], []
        for length in np.unique(self.lengths):
            rows = np.flatnonzero(self.lengths == length)
            size = min(int(length), SHINGLE_WORDS)
            for at in range(length - size + 1):
                part = np.ascontiguousarray(self.words[rows, at : at + size]).ravel()
                window.append(rows)
                place.append(np.full(len(rows), at))
                shingle.append(shingle_hashes(part, size)[::size])
        self.window, self.place, self.shingle = (np.concatenate(x) for x in (window, place, shingle))

    def file_by_rarest(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        """Keep one shingle per window: the one with the least count in the corpus."""
        order = np.argsort(shingles)
        shingles, counts = shingles[order], counts[order]
        times = np.zeros(len(self.shingle), np.int64)
        if len(shingles):
            at = np.minimum(np.searchsorted(shingles, self.shingle), len(shingles) - 1)
            times = np.where(shingles[at] == self.shingle, counts[at], 0)
        order = np.lexsort((self.shingle, times, self.window))
        first = order[np.append(True, self.window[order][1:] != self.window[order][:-1])]
        # Windows that hold a shingle the corpus lacks occur nowhere.
        first = first[times[first] > 0]
        first = first[np.argsort(self.shingle[first], kind="stable")]
        self.window, self.place, self.shingle = self.window[first], self.place[first], self.shingle[first]

    def shingle_sizes(self) -> list[int]:
        return np.unique(self.sizes[self.window]).tolist()

    def find(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start word and window of each occurrence in a chunk of documents."""
        starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size in self.shingle_sizes():
            entries = np.flatnonzero(self.sizes[self.window] == size)
            keys = self.shingle[entries]
            grams = shingle_hashes(hashes, size)
            low = np.searchsorted(keys, grams)
            at = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == grams)
            times = np.searchsorted(keys, grams[at], side="right") - low[at]
            entry = entries[np.repeat(low[at], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
            window, start = self.window[entry], np.repeat(at, times) - self.place[entry]
            end = start + self.lengths[window]
            document = np.searchsorted(first, np.repeat(at, times), side="right") - 1
            fits = (start >= first[document]) & (end <= first[document + 1])
            start, window = start[fits], window[fits]
            same = np.ones(len(start), dtype=bool)
            for word in range(self.words.shape[1]):
                used = np.flatnonzero(same & (self.lengths[window] > word))
                same[used] = hashes[start[used] + word] == self.words[window[used], word]
            starts.append(start[same])
            windows.append(window[same])
        return np.concatenate(starts), np.concatenate(windows)


def _count_shingles(index):
    """How often the shingles of the benchmark occur in the documents of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = index.value
        sizes = {size: np.unique(block.shingle[block.sizes[block.window] == size]) for size in block.shingle_sizes()}
        counts = {size: np.zeros(len(keys), np.int64) for size, keys in sizes.items()}
        for batch in batches:
            for chunk in chunks(batch):
                hashes = find_words(chunk.column("text"), ALNUM, lower=True).hashes()
                for size, keys in sizes.items():
                    grams = shingle_hashes(hashes, size)
                    at = np.minimum(np.searchsorted(keys, grams), len(keys) - 1)
                    counts[size] += np.bincount(at[keys[at] == grams], minlength=len(keys))
        for size, keys in sizes.items():
            met = counts[size] > 0
            yield pa.record_batch({"shingle": pa.array(keys[met].view(np.int64)), "times": pa.array(counts[size][met])})

    return run


def _match(index):
    """Hit word positions and found items of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = index.value
        for batch in batches:
            for chunk in chunks(batch):
                words = find_words(chunk.column("text"), ALNUM, lower=True)
                start, window = block.find(words.hashes(), words.first)
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, start + block.lengths[window], -1)
                hit = np.flatnonzero(np.cumsum(depth[:-1]) > 0)
                document = words.document_of_word()
                pairs = np.unique(np.stack([document[start], block.items[window]]), axis=1)
                found = {
                    "doc_id": chunk.column("doc_id"),
                    "n_words": pa.array(words.counts),
                    "hits": _lists(document[hit], hit - words.first[document[hit]], len(chunk)),
                    "items": _lists(pairs[0], pairs[1], len(chunk)),
                }
                yield pa.record_batch(found | {name: chunk.column(name) for name in chunk.schema.names if name == "text_hash"})

    return run


def _lists(rows: np.ndarray, values: np.ndarray, length: int) -> pa.ListArray:
    """One list per row from values that are sorted by row."""
    return pa.ListArray.from_arrays(np.searchsorted(rows, np.arange(length + 1)).astype(np.int32), pa.array(values))


def _index_benchmark(texts: DataFrame, benchmark: DataFrame, window_words: int) -> list:
    """Broadcast indexes of all windows of the benchmark, at most about BLOCK_WINDOWS in each."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    windows = items.where("item_id is not null").mapInArrow(_item_windows(window_words), "item_id long, words array<long>").distinct()
    windows = save(windows, "item-windows")
    blocks = -(-windows.count() // BLOCK_WINDOWS)
    context = texts.sparkSession.sparkContext
    indexes = []
    for number in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == number).toPandas()
        if len(rows):
            block = WindowIndex(rows["item_id"].to_numpy(), rows["words"].tolist())
            counted = texts.mapInArrow(_count_shingles(context.broadcast(block)), "shingle long, times long")
            counts = counted.groupBy("shingle").agg(F.sum("times").alias("times")).toPandas().astype("int64")
            block.file_by_rarest(counts["shingle"].to_numpy().view(np.uint64), counts["times"].to_numpy())
            indexes.append(context.broadcast(block))
    return indexes


def find_contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Where documents repeat passages of benchmark items.

    Words are runs of ASCII letters and digits and of everything beyond ASCII, with A-Z lower-cased. A window is
    `window_words` consecutive words of an item; an item with fewer words, but not none, is one window.
    Null or empty texts have no words, and items without words match nothing. Rows without a doc_id or an
    item_id are left out; items that share an item_id count as one.

    Returns one row per document: doc_id, n_words, hits (positions of the words inside any
    occurrence of a window) and items (ids of the items with such a window).
    """
    texts = read_documents(documents)
    result = "doc_id long, n_words long, hits array<long>, items array<long>"
    blocks = _index_benchmark(texts, benchmark, window_words)
    if not blocks:
        return texts.mapInArrow(_match_nothing, result)
    if len(blocks) == 1:
        return texts.mapInArrow(_match(blocks[0]), result)
    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    merged = hashed.mapInArrow(_match(blocks[0]), f"{result}, text_hash long")
    for block in blocks[1:]:
        merged = merged.union(hashed.mapInArrow(_match(block), f"{result}, text_hash long"))
    # Each block reports every row. Equal rows are merged too, and come back as often as they were there.
    found = merged.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        (F.count("*") / len(blocks)).cast("int").alias("rows"),
    )
    return found.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).drop("text_hash", "rows", "row")


def _match_nothing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch):
            none = _lists(np.zeros(0, np.int64), np.zeros(0, np.int64), len(chunk))
            counts = find_words(chunk.column("text"), ALNUM).counts
            yield pa.record_batch({"doc_id": chunk.column("doc_id"), "n_words": pa.array(counts), "hits": none, "items": none})


def contamination_report(spark, data_dir: str) -> DataFrame:
    """Per document, how many of its words repeat benchmark passages, and a digest of the items concerned."""
    found = find_contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    names = F.array_join(F.array_sort(F.transform("items", lambda item: item.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def _clean(index):
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        marks = [np.zeros(0, dtype=bool)]
        for part in pieces(texts):
            words = find_words(part, ALNUM, lower=True)
            start, _ = index.value.find(words.hashes(), words.first)
            mark = np.ones(len(part), dtype=bool)
            mark[words.document_of_word()[start]] = False
            marks.append(mark)
        return pa.array(np.concatenate(marks))

    return clean(F.col("text").cast("string"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents that repeat no benchmark passage, with all their columns. They are filtered where they are, without a join."""
    for index in _index_benchmark(read_documents(documents), benchmark, window_words):
        documents = documents.where(_clean(index))
    return documents
