"""Exact search by inner product against comparing every query with every vector."""

from __future__ import annotations

import math
import random

import pytest

from loadlens.llm import maxscore


def expected_products(points, queries, count):
    """Sorted (query_id, rank, vec_id, score)."""
    usable = {(key, tuple(vector)) for key, vector in points if key is not None and vector and None not in vector}
    asked = {(key, tuple(vector)) for key, vector in queries if key is not None and vector and None not in vector}
    result = []
    for own, query in asked:
        scored = [(-sum(a * b for a, b in zip(query, vector)), key) for key, vector in usable if key != own and len(vector) == len(query)]
        result += [(own, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:count], 1)]
    return sorted(result)


def vectors(signed: bool):
    """Sparse and dense vectors with ties, copies, zeros, other lengths, and unusable ones."""
    draw = random.Random(3)
    low = -9 if signed else 0
    made = [(key, [draw.choice([0, 0, draw.randint(low, 9)]) for _ in range(6)]) for key in range(300)]
    made += [(key, [draw.randint(low, 900) for _ in range(6)]) for key in range(300, 400)]
    odd = [(500, [0] * 6), (7, made[7][1]), (8, [1] * 6), (501, None), (502, []), (503, [1, None]), (None, [1] * 6), (504, [5, 5]), (505, [6, -1])]
    return made + odd


@pytest.mark.parametrize("signed", [True, False])
def test_products_equal_comparing_everything(spark, monkeypatch, signed):
    monkeypatch.setattr(maxscore, "SHARD_VECTORS", 150)
    monkeypatch.setattr(maxscore, "QUERY_BLOCK", 40)
    rows = vectors(signed)
    asked = [row for row in rows if row[0] is None or row[0] % 5 == 0 or row[0] in (8, 504)]
    frame, queries = (spark.createDataFrame(x, "vec_id long, vector array<long>") for x in (rows, asked))
    found = maxscore.top_products(frame, queries, count=7).collect()
    assert sorted(map(tuple, found)) == expected_products(rows, asked, 7)


def test_values_beyond_exact_doubles_and_few_points(spark):
    rows = [(1, [2**31, 3]), (2, [2**31, 1]), (3, [2**31 - 1, 2**31]), (4, [-(2**31), 5])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert sorted(map(tuple, maxscore.top_products(frame, frame).collect())) == expected_products(rows, rows, 10)
    assert maxscore.top_products(frame.where("false"), frame.where("false")).collect() == []


def test_blocks_skip_what_cannot_compete():
    import numpy as np

    block = maxscore.PostingBlock(np.arange(4), np.array([[9, 0, 1], [0, 1, 0], [8, 2, 0], [0, 2, 2]]))
    ids, scores = block.search(np.array([5, 1, 1]), 41)
    assert dict(zip(ids.tolist(), scores.tolist())) == {0: 46, 2: 42}
    assert len(block.search(np.array([5, 1, 1]), 50)[0]) == 0


def test_the_query_rounds_embeddings_down(spark, scratch):
    draw = random.Random(4)
    rows = [(key, [draw.uniform(-1, 1) for _ in range(4)]) for key in range(250)]
    rows += [(300, [0.0] * 4), (400, [math.nan] * 4), (401, [1.0, math.inf, 0.0, 0.0]), (500, None), (600, [1.0, None, 0.0, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    whole = [(key, [math.floor(1024 * x) for x in vector]) for key, vector in rows if vector and all(x is not None and math.isfinite(x) for x in vector)]
    found = maxscore.embedding_products(spark, scratch)
    assert found.dtypes == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == expected_products(whole, [row for row in whole if row[0] % 100 == 0], 10)
