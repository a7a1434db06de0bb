"""Ranks documents for text queries with quadtrees over a grid of terms and documents.

A cell of the grid holds what a term adds to a document's score, its impact. Most cells are empty, so the grid is kept as a
compressed quadtree (a K2-treap): each node covers a square, keeps the greatest impact in it, and has children only where there are impacts.

A query follows the rows of its terms from the root down, all at once, over the same range of documents. The sum of the maxima it
meets there bounds the score of every document in the range. The range with the greatest bound is halved first, and what cannot reach
the k-th best score so far is left out, so the result is exact.

Documents stay where they are and form trees of bounded size; only the best of each tree are merged. The queries travel, in blocks of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count as counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadlens.llm.tables import read_documents, save
from loadlens.llm.words import ALNUM, chunks, find_words

# Terms of all queries in a block, and impacts in a tree.
BLOCK_TERMS = 500_000
TREE_IMPACTS = 1 << 19
# Ranges that are halved at once.
STEP_RANGES = 512


class ImpactTree:
    """Greatest impacts over squares of a grid. Node 0 of each level stands for all empty squares."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray):
        self.depth = max(int(terms.max(initial=0)), int(documents.max(initial=0)), 1).bit_length()
        squares = np.zeros(len(terms), np.int64)
        for bit in range(self.depth):
            squares |= (terms >> bit & 1) << 2 * bit + 1 | (documents >> bit & 1) << 2 * bit
        order = np.argsort(squares)
        squares, greatest = squares[order], impacts[order]
        self.greatest, self.children = [np.append(0, greatest)], [np.zeros((1, 4), np.int32)]
        for _ in range(self.depth):
            parents, first, parent = np.unique(squares >> 2, return_index=True, return_inverse=True)
            children = np.zeros((len(parents) + 1, 4), np.int32)
            children[parent + 1, squares & 3] = np.arange(1, len(squares) + 1)
            greatest = np.maximum.reduceat(greatest, first)
            self.greatest.append(np.append(0, greatest))
            self.children.append(children)
            squares = parents

    def search(self, terms: np.ndarray, repeats: np.ndarray, names: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Names and scores of the `count` best documents with a score above 0; equal scores go to the smaller name."""
        best, scores, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        ticket = counter()

        def offer(level: int, ranges: np.ndarray, nodes: np.ndarray, bounds: np.ndarray) -> None:
            if len(bounds):
                heapq.heappush(waiting, (-int(bounds.max()), level, next(ticket), ranges, nodes, bounds))

        waiting: list[tuple] = []
        root = np.ones((1, len(terms)), np.int32)
        offer(self.depth, np.zeros(1, np.int64), root, self.greatest[-1][root] @ repeats)
        while waiting and -waiting[0][0] >= least:
            _, level, _, ranges, nodes, bounds = heapq.heappop(waiting)
            order = np.argsort(-bounds)[: np.count_nonzero(bounds >= least)]
            now, later = order[:STEP_RANGES], order[STEP_RANGES:]
            offer(level, ranges[later], nodes[later], bounds[later])
            quadrant = (terms >> level - 1 & 1) * 2
            below = np.concatenate([self.children[level][nodes[now], quadrant + half] for half in (0, 1)])
            halves = np.concatenate([ranges[now] * 2, ranges[now] * 2 + 1])
            bounds = self.greatest[level - 1][below] @ repeats
            reach = bounds >= least
            if level > 1:
                offer(level - 1, halves[reach], below[reach], bounds[reach])
                continue
            best, scores = np.append(best, names[halves[reach]]), np.append(scores, bounds[reach])
            order = np.lexsort((best, -scores))[:count]
            best, scores = best[order], scores[order]
            least = int(scores[-1]) if len(best) == count else 1
        return best, scores


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch):
            words = find_words(chunk.column("text"), ALNUM, lower=True)
            owner = chunk.column("item_id").take(pa.array(words.document_of_word()))
            yield pa.record_batch({"item_id": owner, "term": pa.array(words.hashes().view(np.int64))})


def _match_terms(wanted):
    """Number of terms of each document, and its wanted terms with how often it holds them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = wanted.value
        for batch in batches:
            for chunk in chunks(batch):
                words = find_words(chunk.column("text"), ALNUM, lower=True)
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
                found = terms[at] == hashes
                cells, times = np.unique(words.document_of_word()[found] * len(terms) + at[found], return_counts=True)
                offsets = pa.array(np.searchsorted(cells, np.arange(len(chunk) + 1) * len(terms)).astype(np.int32))
                yield pa.record_batch(
                    {
                        "doc_id": chunk.column("doc_id"),
                        "n_terms": pa.array(words.counts),
                        "terms": pa.ListArray.from_arrays(offsets, pa.array((cells % len(terms)).astype(np.int32))),
                        "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
                    }
                )

    return run


def _search_trees(block, count: int):
    """Gather documents until their impacts fill a tree, and ask it all queries of the block."""

    def answer(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        queries, weights, documents, total = block.value
        table = pa.Table.from_batches(batches).combine_chunks()
        names, lengths = table.column("doc_id").to_numpy(), table.column("n_terms").to_numpy()
        lists = table.column("terms").combine_chunks()
        terms = lists.flatten().to_numpy().astype(np.int64)
        times = table.column("times").combine_chunks().flatten().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(names)), np.diff(lists.offsets.to_numpy()))
        # Documents that share their rarest term lie side by side, which keeps the bounds of ranges low.
        rarest = np.zeros(len(names), np.int64)
        np.maximum.at(rarest, owner, weights[terms] * len(weights) + terms)
        order = np.argsort(rarest, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        norm = 75 + 25 * lengths * documents // total
        tree = ImpactTree(terms, place[owner], weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norm[owner])))
        padded = np.append(names[order], np.zeros((1 << tree.depth) - len(names), np.int64))
        found = [tree.search(rows, repeats, padded, count) for _, rows, repeats in queries]
        return pa.record_batch(
            {
                "item_id": pa.array(np.repeat([item for item, *_ in queries], [len(best) for best, _ in found])),
                "doc_id": pa.array(np.concatenate([best for best, _ in found])),
                "score": pa.array(np.concatenate([scores for _, scores in found])),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, impacts = [], 0
        for batch in batches:
            held.append(batch)
            impacts += len(batch.column("terms").flatten())
            if impacts >= TREE_IMPACTS:
                yield answer(held)
                held, impacts = [], 0
        if impacts:
            yield answer(held)

    return run


def _rank_block(texts: DataFrame, queries: DataFrame, count: int) -> DataFrame:
    """item_id, doc_id and score of the best documents of each tree, for the (item_id, term, repeats) rows of one block."""
    context = texts.sparkSession.sparkContext
    rows = queries.toArrow().sort_by("item_id")
    words, term = np.unique(rows.column("term").to_numpy().view(np.uint64), return_inverse=True)
    matched = save(
        texts.mapInArrow(_match_terms(context.broadcast(words)), "doc_id long, n_terms long, terms array<int>, times array<int>"), "matched-terms"
    )
    size = matched.where("n_terms > 0").agg(F.count("*").alias("documents"), F.sum("n_terms").alias("total")).first()
    holding = np.zeros(len(words), np.int64)
    held = matched.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[held.column("term").to_numpy()] = held.column("count").to_numpy()
    weights = np.floor(1000 * np.log((2 * size["documents"] + 2) / (2 * holding + 1))).astype(np.int64)
    items, first = np.unique(rows.column("item_id").to_numpy(), return_index=True)
    parts = zip(items, np.split(term, first[1:]), np.split(rows.column("repeats").to_numpy(), first[1:]))
    block = context.broadcast((list(parts), weights, size["documents"], size["total"] or 1))
    return matched.mapInArrow(_search_trees(block, count), "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, count: int = 20) -> DataFrame:
    """The `count` documents that match each item best: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of everything beyond ASCII, with A-Z lower-cased. A document's score sums, over the terms of
    the item with repeats, the term's rarity times a saturating share of its occurrences in the document; long documents need more of them.
    Only scores above 0 count, and equal ones are ranked by doc_id.

    Null and empty texts have no terms and are neither ranked nor counted. Rows without a doc_id or an item_id are left out. Documents that share a
    doc_id are ranked each for itself; different texts that share an item_id are one query. Terms are told apart by 64-bit hashes.
    """
    texts = read_documents(documents)
    asked = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    terms = asked.distinct().mapInArrow(_query_terms, "item_id long, term long").groupBy("item_id", "term").agg(F.count("*").alias("repeats"))
    terms = save(terms, "query-terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    own = F.pmod(F.xxhash64("item_id"), F.lit(max(blocks, 1)))
    found = texts.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for number in range(blocks):
        queries = terms.where(own == number)
        if not queries.isEmpty():
            found = found.union(_rank_block(texts, queries, count))
    best = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def benchmark_documents(spark, data_dir: str) -> DataFrame:
    """The 20 documents of the corpus that match each benchmark item best."""
    return rank_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
