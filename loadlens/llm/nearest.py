"""Finds nearest neighbours by inner product with vantage-point trees.

Vectors are dealt to shards of bounded size, and each shard builds a tree: a node measures all its points from one of
them, the vantage point, and splits them into a near and a far half. By the triangle inequality, a query's distance to the vantage
point bounds its distance to everything in either half. A query visits the leaves of a shard from the least bound
upwards and stops where the bound, multiplied by `relax`, exceeds its k-th best distance. With `relax` 1 the
search is exact; larger values visit fewer leaves and may miss neighbours.

The inner product is no distance. Every vector therefore gets one more component that brings all to the same
length, while queries get a zero there; the nearest point then has the greatest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAF_POINTS = 256
SHARD_POINTS = 20_000
# Rounding of distances must not prune a neighbour.
SLACK = 1e-6


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


class VantageTree:
    """Leaves of a vantage-point tree, and per node the ring around its vantage point in which each half lies."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.leaves: list[np.ndarray] = []
        # Vantage point, range of leaves below a half, and least and greatest distance of the half.
        self.rings: list[tuple[int, int, int, float, float]] = []
        self._split(np.arange(len(points)))

    def _split(self, rows: np.ndarray) -> None:
        if len(rows) <= LEAF_POINTS:
            self.leaves.append(rows)
            return
        # The point farthest from the first one lies at the edge, where rings separate best.
        far = _distances(self.points[rows[:1]], self.points[rows])[0].argmax()
        away = _distances(self.points[rows[far : far + 1]], self.points[rows])[0]
        order = np.argsort(away, kind="stable")
        for half in (order[: len(rows) // 2], order[len(rows) // 2 :]):
            begin = len(self.leaves)
            self._split(rows[half])
            self.rings.append((int(rows[far]), begin, len(self.leaves), float(away[half[0]]), float(away[half[-1]])))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """A lower bound of the distance from each query to each leaf."""
        least = np.zeros((len(queries), len(self.leaves)))
        for vantage, begin, end, inner, outer in self.rings:
            away = _distances(queries, self.points[vantage : vantage + 1])
            np.maximum(least[:, begin:end], np.maximum(inner - away, away - outer), out=least[:, begin:end])
        return least

    def search(self, queries: np.ndarray, count: int, relax: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For groups of queries and a leaf each visits: pairs (query, point) that may be among the `count` nearest."""
        bounds = self.bounds(queries)
        order = np.argsort(bounds, axis=1)
        best = np.full((len(queries), count), np.inf)
        waiting = np.arange(len(queries))
        for step in range(len(self.leaves)):
            leaf = order[waiting, step]
            reach = bounds[waiting, leaf] * relax <= best[waiting, -1] + SLACK
            waiting, leaf = waiting[reach], leaf[reach]
            for number in np.unique(leaf):
                mine, rows = waiting[leaf == number], self.leaves[number]
                away = _distances(queries[mine], self.points[rows])
                best[mine] = np.sort(np.concatenate([best[mine], away], axis=1), axis=1)[:, :count]
                query, point = np.nonzero(away <= best[mine, -1:] + SLACK)
                yield mine[query], rows[point]


def _search_shards(count: int, relax: float, longest: float):
    """Answer the queries of each shard. Rows arrive by shard, its points before its queries."""

    def matrix(batch: pa.RecordBatch, rows: np.ndarray) -> np.ndarray:
        lists = batch.column("vector").take(pa.array(rows))
        return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)

    def answer(tree: VantageTree, ids: np.ndarray, names: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        # The query's own row may take one of the places.
        wide = np.column_stack([queries, np.zeros(len(queries))])
        found = [np.stack(pair) for pair in tree.search(wide, count + 1, relax)]
        query, point = np.concatenate(found, axis=1)
        other = names[query] != ids[point]
        query, point = query[other], point[other]
        # Equal vectors must get equal scores, so each row is summed in the same order.
        score = np.zeros(len(query))
        for i in range(0, len(query), 65536):
            part = slice(i, i + 65536)
            score[part] = (queries[query[part]] * tree.points[point[part], :-1]).sum(axis=1)
        order = np.lexsort((ids[point], -score, query))
        query, point, score = query[order], point[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = rank < count
        return pa.record_batch(
            {"query_id": pa.array(names[query[top]]), "vec_id": pa.array(ids[point[top]]), "score": pa.array(score[top])}
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, points, ids = None, None, [], []
        for batch in batches:
            shards, asks = batch.column("shard").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            names = batch.column("vec_id").to_numpy()
            for begin in np.flatnonzero(np.append(True, (shards[1:] != shards[:-1]) | (asks[1:] != asks[:-1]))) if len(shards) else ():
                rows = np.flatnonzero((shards == shards[begin]) & (asks == asks[begin]))
                if shards[begin] != shard:
                    shard, tree, points, ids = shards[begin], None, [], []
                if not asks[begin]:
                    points.append(matrix(batch, rows))
                    ids.append(names[rows])
                    continue
                if tree is None and points:
                    held = np.concatenate(points)
                    rest = np.sqrt(np.maximum(longest**2 - (held * held).sum(axis=1), 0))
                    tree, known = VantageTree(np.column_stack([held, rest])), np.concatenate(ids)
                if tree is not None:
                    yield answer(tree, known, names[rows], matrix(batch, rows))

    return run


def find_nearest(points: DataFrame, queries: DataFrame, count: int = 20, relax: float = 1.0) -> DataFrame:
    """The `count` points with the greatest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and embedding. A query is never its own neighbour (by vec_id), and equal scores go to the smaller vec_id.
    If there are fewer points, all are returned. Vectors that are null, zero, or hold a null or non-finite component take no part,
    nor do rows without a vec_id, and vectors of different lengths are never compared. Rows with equal vec_id and vector count as one.
    """
    held = _valid(points)
    size = held.agg(F.count("*").alias("points"), F.max(_norm("vector")).alias("longest")).first()
    shards = max(1, -(-size["points"] // SHARD_POINTS))
    length = F.size("vector")
    own = F.xxhash64(length, F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    dealt = held.select(own.alias("shard"), F.lit(False).alias("asks"), "vec_id", "vector")
    every = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: F.xxhash64(length, shard.cast("long")))
    asked = _valid(queries).select(F.explode(every).alias("shard"), F.lit(True).alias("asks"), "vec_id", "vector")
    near = (
        dealt.union(asked)
        .repartition(shards, "shard")
        .sortWithinPartitions("shard", "asks")
        .mapInArrow(_search_shards(count, relax, float(size["longest"] or 0)), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _norm(vector: str):
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x))


def _valid(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    return vectors.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).distinct()


def embedding_neighbours(spark, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours, among all embeddings, of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return find_nearest(vectors, vectors.where("vec_id % 20 = 0"))
