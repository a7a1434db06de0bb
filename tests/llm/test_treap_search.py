"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from loadlens.llm import treap_search
from tests.llm.corpus import DOCUMENTS, lower, prose, texts

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string"


def expected_ranks(documents, items, count):
    held = [(key, Counter(TERMS.findall(lower(text)))) for key, text in documents if key is not None]
    held = [(key, terms) for key, terms in held if terms]
    total = sum(sum(terms.values()) for _, terms in held)
    holding = Counter(term for _, terms in held for term in terms)
    result = []
    for item in {key for key, _ in items if key is not None}:
        asked = Counter(term for text in {text for key, text in items if key == item} for term in TERMS.findall(lower(text)))
        scored = []
        for key, terms in held:
            norm = 100 - 25 + 25 * sum(terms.values()) * len(held) // total
            score = sum(
                repeats * math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[term] + 1)))
                * (1_000_000_000 * terms[term] // (1000 * terms[term] + 12 * norm))
                for term, repeats in asked.items() if terms[term]
            )
            if score:
                scored.append((-score, key))
        result += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:count], 1)]
    return sorted(result)


def corpus():
    draw = random.Random(11)
    words = prose(12, 60)
    made = [(1000 + key, " ".join(draw.choices(words, k=draw.randint(1, 80)))) for key in range(400)]
    return texts() + made + [(2000 + key, made[5][1]) for key in range(40)] + [(1005, made[5][1]), (None, made[6][1])], words


def queries(words):
    texts = [" ".join(words[at : at + 12]) for at in range(0, 48, 4)]
    odd = [(50, None), (51, ""), (52, "nowhere"), (53, "la la LA, Ka"), (54, words[3]), (54, words[3]), (54, words[4]), (None, "la")]
    return list(enumerate(texts)) + odd


def rows_of(pairs):
    return [(key, text, "xx", "s", 0) for key, text in pairs]


@pytest.mark.parametrize(("impacts", "terms"), [(1 << 19, 500_000), (700, 20)])
def test_ranks_equal_scoring_everything(spark, monkeypatch, impacts, terms):
    documents, words = corpus()
    monkeypatch.setattr(treap_search, "TREE_IMPACTS", impacts)
    monkeypatch.setattr(treap_search, "BLOCK_TERMS", terms)
    frame, items = spark.createDataFrame(rows_of(documents), DOCUMENTS).repartition(3), spark.createDataFrame(queries(words), ITEMS)
    found = treap_search.rank_documents(frame, items, count=15)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == expected_ranks(documents, queries(words), 15)


def test_a_tree_finds_the_greatest_sums_with_ties(monkeypatch):
    monkeypatch.setattr(treap_search, "STEP_RANGES", 3)
    grid = np.random.default_rng(1).integers(0, 5, (9, 200))
    grid[grid == 4] = 0
    terms, documents = np.nonzero(grid)
    tree = treap_search.ImpactTree(terms, documents, grid[terms, documents])
    names = np.random.default_rng(2).permutation(1 << tree.depth)
    asked, repeats = np.array([1, 4, 8]), np.array([2, 1, 1])
    sums = repeats @ grid[asked]
    expected = sorted((-total, int(names[at])) for at, total in enumerate(sums.tolist()) if total)[:25]
    found, scores = tree.search(asked, repeats, names, 25)
    assert list(zip((-scores).tolist(), found.tolist())) == expected


def test_nothing_to_rank_and_nothing_to_ask(spark, scratch):
    nothing, items = spark.createDataFrame([(1, None, None, None, None)], DOCUMENTS), spark.createDataFrame([(1, "la")], ITEMS)
    nothing.write.parquet(f"{scratch}/documents.parquet")
    items.write.parquet(f"{scratch}/benchmark.parquet")
    assert treap_search.benchmark_documents(spark, scratch).collect() == []
    assert treap_search.rank_documents(nothing.where("false"), items).collect() == []
    assert treap_search.rank_documents(nothing, items.where("false")).collect() == []
