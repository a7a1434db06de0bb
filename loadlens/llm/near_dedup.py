"""Groups near-duplicate documents by MinHash, and keeps one document of each group.

1. Every document becomes the set of its 5-word shingles and a 128-slot MinHash signature by
   one-permutation hashing: one pass over the set fills a slot per value range, and an empty
   slot copies the first filled one in an order of its own (optimal densification).
2. Documents with equal sets are one class. Only the least doc_id of a class goes on.
3. Four neighbouring slots form a band. Classes that agree in a band share a bucket, and a bucket
   proposes a star: each member against the bucket's hub, never each against each. The hub is the
   member with the fullest buckets, which is the text that the others were copied from.
4. Links are confirmed on the full sets.
5. A member that is not linked to the hub may still resemble another member. Such members are
   compared with the rest of their star, in blocks of bounded size, so no link depends on the choice
   of the hub. Stars whose members are all linked, the usual case, need none of this.
6. Connected components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.llm.components import connected_components
from loadlens.llm.tables import read_documents, save
from loadlens.llm.words import Words, chunks, find_words, inside_document, mix, shingle_hashes, sequence_hashes

SLOTS = 128
BAND_SLOTS = 4
BANDS = SLOTS // BAND_SLOTS
# Members and shingles per block when the members of a star are compared with each other.
BLOCK_MEMBERS = 4096
BLOCK_SHINGLES = 2_000_000

# For each slot, the order in which it looks for a filled one. Slot and step fix the order, so it
# is the same in every process.
DONORS = np.argsort(
    mix(np.arange(1, SLOTS * SLOTS + 1, dtype=np.uint64)).reshape(SLOTS, SLOTS), axis=1, kind="stable"
)


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of each distinct shingle, sorted; a shorter document is one shingle."""
    hashes = words.hashes()
    at = np.flatnonzero(inside_document(words.first, size))
    rows = words.document_of_word()
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    values = np.concatenate([shingle_hashes(hashes, size)[at], sequence_hashes(hashes, words.first, short)])
    rows = np.concatenate([rows[at], short])
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return rows[new], values[new]


def signatures(rows: np.ndarray, values: np.ndarray, documents: int) -> np.ndarray:
    """One-permutation MinHash codes of 16 bits, SLOTS for each document with a non-empty set."""
    slot = (values >> np.uint64(57)).astype(np.int64)
    cell = rows * SLOTS + slot
    first = np.ones(len(cell), dtype=bool)
    first[1:] = cell[1:] != cell[:-1]
    codes = np.zeros(documents * SLOTS, np.uint16)
    filled = np.zeros(documents * SLOTS, dtype=bool)
    codes[cell[first]] = mix(values[first]).astype(np.uint16)
    filled[cell[first]] = True
    codes, filled = codes.reshape(-1, SLOTS), filled.reshape(-1, SLOTS)
    row, slot = np.nonzero(~filled & filled.any(axis=1)[:, None])
    result = codes.copy()
    for step in range(SLOTS):
        if not len(row):
            break
        donor = DONORS[slot, step]
        found = filled[row, donor]
        result[row[found], slot[found]] = codes[row[found], donor[found]]
        row, slot = row[~found], slot[~found]
    return result


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch):
                rows, values = shingle_sets(find_words(chunk.column("text"), lower=True), size)
                total = np.bincount(rows, minlength=len(chunk))
                ends = np.append(0, np.cumsum(total))
                prints = []
                for seed in (1, 2):
                    sums = np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(seed))))
                    prints.append(pa.array((sums[ends[1:]] - sums[ends[:-1]]).view(np.int64)))
                bands = signatures(rows, values, len(chunk)).view(np.int64).ravel()
                yield pa.record_batch(
                    {
                        "doc_id": chunk.column("doc_id"),
                        "n_shingles": pa.array(total),
                        "print_a": prints[0],
                        "print_b": prints[1],
                        "bands": pa.ListArray.from_arrays(np.arange(0, len(bands) + 1, BANDS, dtype=np.int32), bands),
                    }
                )

    return run


def _links_in_tile(tile: pa.Table, size: int, percent: int) -> pa.RecordBatch:
    """Links that join the members of a star which the hub did not join.

    Every unlinked member is held against all others on full sets. One link per pair of
    clusters is enough, so a tile returns fewer links than it has members.
    """
    ids, linked = tile.column("doc_id").to_numpy(), tile.column("linked").to_numpy()
    rows, values = shingle_sets(find_words(tile.column("text").combine_chunks(), lower=True), size)
    total = np.bincount(rows, minlength=len(ids))
    names, values = np.unique(values, return_inverse=True)
    ends = np.cumsum(total)
    cluster = np.where(linked, -1, np.arange(len(ids)))
    present = np.zeros(len(names), dtype=bool)
    found = []
    for i in np.flatnonzero(~linked):
        own = values[ends[i] - total[i] : ends[i]]
        present[own] = True
        shared = np.bincount(rows[present[values]], minlength=len(ids))
        present[own] = False
        alike = np.flatnonzero((100 * shared >= percent * (total + total[i] - shared)) & (cluster != cluster[i]))
        _, one_each = np.unique(cluster[alike], return_index=True)
        found += [(ids[i], ids[j]) for j in alike[one_each]]
        cluster[np.isin(cluster, cluster[alike])] = cluster[i]
    return pa.record_batch({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def _compare_members(size: int, percent: int):
    """Apply `_links_in_tile` to each tile of a stream that is sorted by tile."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            tiles = batch.column("tile").to_numpy()
            cuts = np.flatnonzero(tiles[1:] != tiles[:-1]) + 1
            for begin, end in zip([0, *cuts], [*cuts, len(tiles)]):
                if pending and end > begin and pending[-1].column("tile")[0].as_py() != tiles[begin]:
                    yield _links_in_tile(pa.Table.from_batches(pending), size, percent)
                    pending = []
                if end > begin:
                    pending.append(batch.slice(begin, end - begin))
        if pending:
            yield _links_in_tile(pa.Table.from_batches(pending), size, percent)

    return run


def _confirm(size: int, percent: int):
    """Keep the pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, "text_a"):
                sets = [shingle_sets(find_words(chunk.column(c), lower=True), size) for c in ("text_a", "text_b")]
                a, b = (np.bincount(rows, minlength=len(chunk)) for rows, _ in sets)
                rows, values = (np.concatenate(x) for x in zip(*sets))
                order = np.lexsort((values, rows))
                rows, values = rows[order], values[order]
                shared = np.bincount(rows[1:][(rows[1:] == rows[:-1]) & (values[1:] == values[:-1])], minlength=len(chunk))
                linked = 100 * shared >= percent * (a + b - shared)
                yield pa.record_batch({"a": chunk.column("a"), "b": chunk.column("b"), "linked": pa.array(linked)})

    return run


def confirm_pairs(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Judge pairs (a, b) of documents on their full shingle sets: a, b, linked."""
    first, second = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in ("a", "b"))
    return pairs.join(second, "b").join(first, "a").select("a", "b", "text_a", "text_b").mapInArrow(
        _confirm(size, percent), "a long, b long, linked boolean"
    )


def find_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets share at least `percent` percent of their union.

    Words are what stands between ASCII white space, with A-Z lower-cased. A document with fewer
    words than a shingle is one shingle; one without words (or with a null text) has an empty set and
    stays alone. Rows without a doc_id are left out.

    Returns doc_id, n_shingles, component_id (the least doc_id of the group) and kept (whether the
    document is that one). The bands find a pair at the threshold with a probability above
    0.99999, and more similar pairs more surely.
    """
    texts = read_documents(documents)
    sketches = save(
        texts.mapInArrow(
            _sketch(shingle_words), "doc_id long, n_shingles long, print_a long, print_b long, bands array<long>"
        ),
        "sketches",
    )
    prints = ["n_shingles", "print_a", "print_b"]
    filled = sketches.where("n_shingles > 0")
    classes = filled.groupBy(*prints).agg(F.min("doc_id").alias("doc_id"))
    heads = filled.join(classes, [*prints, "doc_id"], "left_semi").dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "bands")

    banded = heads.select("doc_id", F.posexplode("bands").alias("band", "code")).select(
        "doc_id", F.xxhash64("band", "code").alias("bucket")
    )
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    crowded = save(banded.join(shared, "bucket"), "buckets")
    weights = crowded.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    # The greatest weight wins, and the least doc_id among equals.
    ranked = crowded.join(weights, "doc_id").select("bucket", F.struct("weight", (-F.col("doc_id")).alias("id")).alias("rank"))
    hubs = ranked.groupBy("bucket").agg((-F.max("rank")["id"]).alias("hub"))
    stars = crowded.join(hubs, "bucket").where("hub <> doc_id").select("hub", "doc_id").distinct()

    stars = save(stars, "stars")
    wanted = stars.select("doc_id").union(stars.select("hub")).distinct()
    # The wanted documents grow with the corpus, so the plan is a merge join at every size.
    suspects = texts.join(wanted.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    suspects = save(suspects.join(heads.select("doc_id", "n_shingles"), "doc_id"), "suspects")
    judged = save(
        confirm_pairs(stars.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), suspects, shingle_words, percent), "judged"
    )
    more = _links_beside_hub(judged, suspects, shingle_words, percent)
    groups = connected_components(judged.where("linked").select("a", "b").union(more))

    heads_of = classes.select(*prints, F.col("doc_id").alias("head"))
    named = heads_of.join(groups, heads_of["head"] == groups["node"], "left").select(
        *prints, F.coalesce("component", "head").alias("component")
    )
    return sketches.join(named, prints, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "doc_id").alias("component_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def _links_beside_hub(judged: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between members of one star of which at least one is not linked to the hub."""
    members = judged.select(F.col("a").alias("hub"), F.col("b").alias("doc_id"), "linked").join(texts, "doc_id")
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK_MEMBERS, F.col("shingles") / BLOCK_SHINGLES))
    mixed = (
        members.groupBy("hub")
        .agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"), F.min("linked").alias("all_linked"))
        .where("members > 1 and not all_linked")
        .select("hub", blocks.alias("blocks"))
    )
    tiled = (
        members.join(mixed, "hub")
        .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("own <> other or blocks = 1")
        .select(F.xxhash64("hub", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "doc_id", "linked", "text")
    )
    tiled = tiled.repartition("tile").sortWithinPartitions("tile")
    return tiled.mapInArrow(_compare_members(size, percent), "a long, b long")


def near_duplicates(spark, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document of the group stays."""
    return find_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """The documents that represent their group, with all their columns.

    Rows with equal doc_id and text are one document, of which one row stays. Rows without a doc_id cannot be
    told apart and all stay.
    """
    kept = find_groups(documents, shingle_words, percent).where("kept").select("doc_id")
    named = documents.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(*[F.col(f"`{name}`") for name in documents.columns]).union(documents.where("doc_id is null"))
