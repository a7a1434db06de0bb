"""Finds the exact top k by inner product of whole numbers, with the MaxScore rule.

Each component of a vector makes two terms, one for its positive and one for its negative values, so no posting has a
negative weight. Of the two, one raises a query's score and the other lowers it. The greatest weight in a posting list bounds
what the term can add.

Vectors are dealt to shards of bounded size, and a shard keeps its postings in blocks. Where the bounds of some terms together stay below
the query's k-th best score so far, these terms are not essential: a vector that only they hold cannot win. So only the posting lists of the
essential terms are traversed. The other terms are probed, greatest bound first, for the vectors that can still compete.
Last, the best of all shards are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 8192
# Queries that meet a shard at once.
QUERY_BLOCK = 16_384
BLOCK_VECTORS = 2048
# Terms that are probed before vectors are dropped again.
PROBED_TERMS = 8
NO_SCORE = -(1 << 63)


class PostingBlock:
    """The posting lists of up to BLOCK_VECTORS vectors: `holds[side, component, vector]`, side 0 for positive values."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        self.weights = np.ascontiguousarray(vectors.T)
        self.holds = np.stack([self.weights > 0, self.weights < 0])
        self.greatest = np.stack([self.weights.max(axis=1), -self.weights.min(axis=1)]).clip(0)

    def search(self, query: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all vectors that reach the score `least`, and maybe of some that don't."""
        side = (query < 0).astype(int)
        bounds = np.abs(query) * self.greatest[side, np.arange(len(query))]
        order = np.argsort(-bounds, kind="stable")
        # What the terms from each place on can add; nothing after the last one.
        rest = np.append(np.cumsum(bounds[order][::-1])[::-1], 0)
        at = np.count_nonzero(rest[:-1] >= least)
        essential = order[:at]
        # A vector without any raising term scores 0 at most.
        rows = np.flatnonzero(self.holds[side[essential], essential].any(axis=0)) if least > 0 else np.arange(len(self.ids))
        scores = query[essential] @ self.weights[np.ix_(essential, rows)]
        while True:
            competes = scores + rest[min(at, len(order))] >= least
            rows, scores = rows[competes], scores[competes]
            if at >= len(order) or not len(rows):
                return self.ids[rows], scores
            probed = order[at : at + PROBED_TERMS]
            scores = scores + query[probed] @ self.weights[np.ix_(probed, rows)]
            at += PROBED_TERMS


def _matrix(table: pa.Table) -> np.ndarray:
    return table.column("vector").combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _search_shard(count: int):
    def run(points: pa.Table, queries: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "query": [], "vec_id": [], "score": []}
        if points.num_rows and queries.num_rows:
            ids, vectors, asked = points.column("vec_id").to_numpy(), _matrix(points), _matrix(queries)
            if np.abs(vectors.astype(float)).max() * np.abs(asked.astype(float)).max() * vectors.shape[1] < 1 << 53:
                vectors, asked = vectors.astype(float), asked.astype(float)  # still exact, and faster
            blocks = [PostingBlock(ids[at : at + BLOCK_VECTORS], vectors[at : at + BLOCK_VECTORS]) for at in range(0, len(ids), BLOCK_VECTORS)]
            for own, number, query in zip(queries.column("vec_id").to_numpy(), queries.column("query").to_numpy(), asked):
                best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
                for block in blocks:
                    near, reached = block.search(query, int(scores[-1]) if len(best) == count else NO_SCORE)
                    best, scores = np.append(best, near[near != own]), np.append(scores, reached[near != own].astype(np.int64))
                    order = np.lexsort((best, -scores))[:count]
                    best, scores = best[order], scores[order]
                found["query_id"].append(np.full(len(best), own))
                found["query"].append(np.full(len(best), number))
                found["vec_id"].append(best)
                found["score"].append(scores)
        return pa.table({name: pa.array(np.concatenate(parts or [np.zeros(0, np.int64)])) for name, parts in found.items()})

    return run


def scaled_floor(vector: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down; null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(scale * x.cast("double"))))


def top_products(points: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The `count` points with the greatest inner product for each query: query_id, rank, vec_id, score.

    Both inputs have vec_id and vector (whole numbers). A query never finds rows with its own vec_id, and equal scores go to the smaller
    vec_id. If there are fewer points, all are returned, whatever their score. Rows without a vec_id or vector take no part, nor do empty
    vectors, and vectors of different lengths are never compared. Rows with equal vec_id and vector count as one; different vectors under
    one vec_id are queries and points of their own. Scores must fit 64 bits.
    """
    held, asked = _usable(points), _usable(queries)
    shards = max(1, -(-held.count() // SHARD_VECTORS))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    place = F.xxhash64("vec_id", "vector")

    def each(parts: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    key = ["width", "shard", "block"]
    width = F.size("vector").alias("width")
    dealt = held.select(width, F.pmod(place, F.lit(shards)).cast("int").alias("shard"), each(blocks).alias("block"), "vec_id", "vector")
    meets = asked.select(width, each(shards).alias("shard"), F.pmod(place, F.lit(blocks)).cast("int").alias("block"), "vec_id", "vector", place.alias("query"))
    near = dealt.groupBy(*key).cogroup(meets.groupBy(*key)).applyInArrow(
        _search_shard(count), "query_id long, query long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id", "query").orderBy(F.col("score").desc(), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _usable(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())).distinct()


def embedding_products(spark, data_dir: str) -> DataFrame:
    """The 10 greatest inner products, among all embeddings in steps of 1/1024, of every hundredth one."""
    stored = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = stored.select("vec_id", scaled_floor(F.col("embedding"), 1024).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
