"""Removes passages that already occur earlier in the corpus.

A repeat of `min_words` words or more consists of windows of exactly `min_words` words that occurred before. So
hashes of such windows, grouped by a minimiser, take the place of a suffix tree: they find the same words to cut, and
most of the text never has to be moved. No tree is built, and maximal repeats are not listed.

1. Each stretch of text is cut where its *landmark* changes: the 5-word shingle with
   the least hash anywhere in the window. Equal windows have equal landmarks, so all copies of a
   window meet in the group of one landmark, and only an eighth of the positions must
   be counted to see which groups hold more than one window. Most text has no repeat and
   goes no further.
2. A group too large for memory is split by the hash of the whole window instead of the landmark.
3. Groups stream through the tasks in sorted order. A task holds the window hashes of one
   group at a time and reports every window that has occurred before.

Repeats within one chunk of documents are settled before the shuffle, so a passage that
a third of all documents share sends one row per chunk, not one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.words import chunks, find_words, inside_document, mix, shingle_hashes
from loadlens.llm.tables import read_documents

LANDMARK_WORDS = 5
# Suffixes per landmark from which on the whole window serves as the prefix.
LARGE_GROUP = 50_000


def _slide(pick, values: np.ndarray, want: int) -> np.ndarray:
    """Least or greatest of each `want` neighbouring values, by doubling the reach."""
    width = 1
    while width < want:
        step = min(width, want - width)
        values = pick(values[:-step], values[step:])
        width += step
    return values


def _landmarks(hashes: np.ndarray, first: np.ndarray, min_words: int) -> tuple[np.ndarray, ...]:
    """Windows that lie in one document and the landmark of each; places of landmarks and what stands there.

    The lowest bit of a landmark is free; it later says that the group is large.
    """
    inside = inside_document(first, min_words)
    valid = np.flatnonzero(inside)
    if not len(valid):
        none = np.zeros(0, np.uint64)
        return valid, none, valid, none
    size = min(LANDMARK_WORDS, min_words)
    reach = min_words - size + 1
    prefixes = shingle_hashes(hashes, size) | np.uint64(1)
    least = _slide(np.minimum, prefixes, reach)
    # A prefix is a landmark if it is the least of some window that holds it.
    padded = np.zeros(len(least) + 2 * (reach - 1), np.uint64)
    padded[reach - 1 : reach - 1 + len(least)] = np.where(inside, least, 0)
    stands = np.flatnonzero(_slide(np.maximum, padded, reach) == prefixes)
    return valid, least[valid] ^ np.uint64(1), stands, prefixes[stands] ^ np.uint64(1)


def _runs(keys: np.ndarray, positions: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Where a run of neighbouring positions with one key and one document begins."""
    new = np.ones(len(keys), dtype=bool)
    new[1:] = (keys[1:] != keys[:-1]) | (positions[1:] != positions[:-1] + 1) | (documents[1:] != documents[:-1])
    return np.flatnonzero(new)


def _count_landmarks(min_words: int, by_document: bool):
    """Landmarks of the documents, with how often each occurs in the chunk (or document)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                words = find_words(chunk.column("text"))
                _, _, stands, keys = _landmarks(words.hashes(), words.first, min_words)
                rows = words.document_of_word()[stands]
                if by_document:
                    order = np.lexsort((keys, rows))
                    keys, rows = keys[order], rows[order]
                    new = np.ones(len(keys), dtype=bool)
                    new[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
                    ids = chunk.column("doc_id").take(pa.array(rows[new]))
                    yield pa.record_batch({"landmark": pa.array(keys[new].view(np.int64)), "doc_id": ids})
                else:
                    keys, times = np.unique(keys, return_counts=True)
                    yield pa.record_batch({"landmark": pa.array(keys.view(np.int64)), "times": pa.array(times)})

    return run


def _suffixes(min_words: int):
    """Suffixes whose landmark occurs more than once, and repeats that the chunk itself settles.

    A row holds a run of neighbouring suffixes: `windows` are their 8-byte window hashes. Settled
    repeats have no windows but a length; their prefix only spreads them evenly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                shared = chunk.column("landmarks").flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                if not len(shared):
                    continue
                shared = np.unique(shared)
                words = find_words(chunk.column("text"))
                hashes = words.hashes()
                at, keys, _, _ = _landmarks(hashes, words.first, min_words)
                found = np.searchsorted(shared & ~np.uint64(1), keys)
                found[found == len(shared)] = 0
                match = (shared[found] & ~np.uint64(1)) == keys
                at, keys = at[match], shared[found[match]]
                if not len(at):
                    continue
                windows = shingle_hashes(hashes, min_words)[at]
                rows = words.document_of_word()[at]
                ids = chunk.column("doc_id").to_numpy(zero_copy_only=False)
                starts = at - words.first[rows]
                order = np.lexsort((starts, ids[rows], windows))
                new = np.append(True, windows[order[1:]] != windows[order[:-1]])
                earliest = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
                repeat = np.zeros(len(at), dtype=bool)
                repeat[order] = (ids[rows[order]] != ids[rows[earliest]]) | (starts[order] != starts[earliest])
                large = (keys & np.uint64(1)).astype(bool) & ~repeat
                keys = np.where(large, windows, keys)
                # Settled runs get a key of their own kind, so a run never mixes the two.
                begin = _runs(np.where(repeat, np.uint64(1), keys), at, rows)
                lengths = np.diff(np.append(begin, len(at)))
                settled = repeat[begin]
                offsets = np.append(0, np.cumsum(np.where(settled, 0, lengths) * 8)).astype(np.int32)
                payload = pa.Array.from_buffers(
                    pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(windows[~repeat].tobytes())]
                )
                yield pa.record_batch(
                    {
                        "prefix": pa.array(np.where(settled, windows[begin], keys[begin]).view(np.int64)),
                        "doc_id": pa.array(ids[rows[begin]].astype(np.int64)),
                        "start": pa.array(starts[begin].astype(np.int32)),
                        "length": pa.array(np.where(settled, lengths, 0).astype(np.int32)),
                        "windows": payload,
                    }
                )

    return run


def _deep_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Report every suffix whose window an earlier suffix of its group has.

    Rows arrive by prefix, document and start. Between batches only the distinct windows of the
    group that is still open are kept.
    """
    open_prefix, seen, places = None, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        prefix, ids, starts, lengths = (
            batch.column(name).to_numpy(zero_copy_only=False) for name in ("prefix", "doc_id", "start", "length")
        )
        settled = lengths > 0
        column = batch.column("windows")
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        windows = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(np.uint64)
        sizes = np.diff(offsets) // 8
        row = np.repeat(np.arange(len(prefix)), sizes)
        within = np.arange(len(windows)) - np.repeat((offsets[:-1] - offsets[0]) // 8, sizes)
        # Where each suffix stands; the first one to reach a node owns it.
        place = mix(ids[row].astype(np.uint64)) + (starts[row] + within).astype(np.uint64)
        nodes, first, node = np.unique(windows, return_index=True, return_inverse=True)
        owner = place[first]
        _, old, known = np.intersect1d(nodes, seen, assume_unique=True, return_indices=True)
        owner[old] = places[known]
        repeat = place != owner[node]
        if prefix[-1] != open_prefix:
            seen, places = seen[:0], places[:0]
        open_prefix = prefix[-1]
        last = np.unique(node[prefix[row] == open_prefix])
        rest = ~np.isin(seen, nodes[last])
        seen, places = np.append(seen[rest], nodes[last]), np.append(places[rest], owner[last])

        row, within = row[repeat], within[repeat]
        begin = _runs(row, within, row)
        yield pa.record_batch(
            {
                "doc_id": pa.array(np.concatenate([ids[settled], ids[row[begin]]])),
                "start": pa.array(np.concatenate([starts[settled], starts[row[begin]] + within[begin]]).astype(np.int32)),
                "length": pa.array(
                    np.concatenate([lengths[settled], np.diff(np.append(begin, len(row)))]).astype(np.int32)
                ),
            }
        )


def _cut(min_words: int):
    """Remove the covered words and join the others by one space."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                words = find_words(chunk.column("text"))
                repeats = chunk.column("repeats")
                runs = repeats.flatten()
                document = np.repeat(np.arange(len(chunk)), repeats.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                start = words.first[document] + runs.field("start").to_numpy(zero_copy_only=False)
                end = start + runs.field("length").to_numpy(zero_copy_only=False) + min_words - 1
                depth = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(depth, start, 1)
                np.add.at(depth, end, -1)
                kept = np.cumsum(depth[:-1]) == 0

                # Copy each kept word with the one byte that follows it, written as a space.
                data = np.append(words.data, np.uint8(0x20))
                _, counts = words.document_of_word(), words.counts
                left = np.add.reduceat(np.append(kept, False), words.first[:-1]) * (counts > 0)
                begin, finish = words.starts[kept], words.ends[kept]
                last = np.cumsum(left)[left > 0] - 1
                separated = np.ones(len(begin), dtype=bool)
                separated[last] = False
                data[finish[separated]] = 0x20
                edge = np.zeros(len(data) + 1, np.int8)
                edge[begin] += 1
                np.subtract.at(edge, finish + separated, 1)
                text = data[np.cumsum(edge[:-1], dtype=np.int8).astype(bool)]
                sizes = np.append(0, np.cumsum(finish - begin + separated))
                offsets = sizes[np.append(0, np.cumsum(left))].astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": chunk.column("doc_id"),
                        "n_words": pa.array(counts.astype(np.int64)),
                        "n_removed": pa.array((counts - left).astype(np.int64)),
                        "text": pa.Array.from_buffers(
                            pa.string(), len(chunk), [None, pa.py_buffer(offsets), pa.py_buffer(text.tobytes())]
                        ),
                    }
                )

    return run


def find_repeats(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Runs of window starts whose `min_words` words also start earlier: doc_id, start, length."""
    texts = read_documents(documents)
    counted = texts.mapInArrow(_count_landmarks(min_words, False), "landmark long, times long")
    shared = (
        counted.groupBy("landmark")
        .agg(F.sum("times").alias("times"))
        .where("times > 1")
        .select("landmark", (F.col("times") > LARGE_GROUP).cast("long").alias("large"))
    )
    held = texts.mapInArrow(_count_landmarks(min_words, True), "landmark long, doc_id long")
    by_document = (
        held.join(shared, "landmark")
        .groupBy("doc_id")
        .agg(F.collect_list(F.col("landmark").bitwiseOR(F.col("large"))).alias("landmarks"))
    )
    suffixes = texts.join(by_document, "doc_id", "left").mapInArrow(
        _suffixes(min_words), "prefix long, doc_id long, start int, length int, windows binary"
    )
    return (
        suffixes.repartition("prefix")
        .sortWithinPartitions("prefix", "doc_id", "start")
        .mapInArrow(_deep_nodes, "doc_id long, start int, length int")
    )


def remove_repeats(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Cut every passage of at least `min_words` words that also occurs earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or before in the same one. Words are what
    stands between ASCII white space. Windows are judged on the input, so the first occurrence of
    a passage always stays whole.

    Returns one row per document: doc_id, n_words, n_removed and text (the words left, joined by
    one space). A null, empty or blank text gives no words and an empty text. Rows without a doc_id
    have no place in the order and are left out. Rows that repeat a doc_id and its text are one document listed
    twice: they do not count as copies of each other.
    """
    texts = read_documents(documents)
    repeats = find_repeats(documents, min_words).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("repeats"))
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _cut(min_words), "doc_id long, n_words long, n_removed long, text string"
    )


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """What remains of every document once repeated 20-word passages are cut, as counts and a digest."""
    cut = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
