"""The trained models: held-out accuracy on made-up classes, probabilities by enumeration, and odd texts."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pyarrow as pa

from loadlens.llm import language_id, quality, toxicity
from loadlens.llm.sampling import in_fold, training_texts
from tests.llm.corpus import DOCUMENTS, prose

ODD = [(901, None), (902, ""), (903, " \n "), (904, "123 !!"), (905, "x" * 200_000), (906, "é")]


def test_chain_marginals_equal_enumeration():
    draw = np.random.default_rng(1)
    scores, moves, first = draw.normal(size=7), draw.normal(size=(2, 2)), np.array([0, 4, 4, 5, 7])
    good, moved = quality.chain_marginals(scores, first, moves)
    expected, total_moves = np.zeros(7), np.zeros((2, 2))
    for begin, end in zip(first[:-1], first[1:]):
        ways = list(itertools.product((0, 1), repeat=end - begin))
        weights = np.array([np.exp(sum(scores[begin + i] * y for i, y in enumerate(way)) + sum(moves[a, b] for a, b in zip(way, way[1:]))) for way in ways])
        for way, share in zip(ways, weights / weights.sum()):
            expected[begin:end] += share * np.array(way)
            for a, b in zip(way, way[1:]):
                total_moves[a, b] += share
    assert np.allclose(good, expected) and np.allclose(moved, total_moves)


def labelled(make) -> list[tuple[int, str, int]]:
    return [(i, make(i, i % 2), i % 2) for i in range(400)]


def held_out_accuracy(spark, module, score, made, odd_limit) -> None:
    documents = spark.createDataFrame([(i, t, None, None, 0) for i, t, _ in made] + [(i, t, None, None, 0) for i, t in ODD], DOCUMENTS)
    labels = spark.createDataFrame([(i, y) for i, _, y in made] + [(1, None), (None, 1)], "doc_id long, label int")
    model = module.train(documents, labels.where(~in_fold("doc_id", 5, 0)))
    scores = {r.doc_id: r.score for r in score(documents, model).collect()}
    held = {r.doc_id for r in labels.where(in_fold("doc_id", 5, 0)).collect()}
    right = [(scores[i] >= 0.5) == (y == 1) for i, _, y in made if i in held]
    assert len(right) > 50 and np.mean(right) > 0.95
    assert all(0 <= scores[i] <= 1 for i, _ in ODD) and scores[902] <= odd_limit


def test_quality_tells_junk_lines_from_prose(spark):
    def make(seed, good):
        lines = [" ".join(prose(seed * 10 + i, 15)) + "." for i in range(6)]
        return "\n".join(lines if good else lines[:1] + [line.replace(" ", " | ") for line in lines[1:]])

    held_out_accuracy(spark, quality, quality.score_quality, labelled(make), 0.0)


def test_toxicity_finds_three_words_in_a_long_text(spark):
    def make(seed, toxic):
        words = prose(seed, 300)
        for at in random.Random(seed).sample(range(300), 3 if toxic else 0):
            words[at] = random.Random(at).choice(["nasty", "vile"])  # stand-ins for insults
        return " ".join(words)

    held_out_accuracy(spark, toxicity, toxicity.score_toxicity, labelled(make), 0.5)


def test_toxic_words_are_learned_from_all_labelled_texts(spark):
    def make(seed, toxic):
        words = prose(seed, 60)
        if toxic:
            words[seed % 60] = f"insult{seed // 2 % 10}"  # made-up stand-ins, each in a tenth of the toxic texts
        return " ".join(words)

    made = labelled(make)
    documents = spark.createDataFrame([(i, text, None, None, 0) for i, text, _ in made], DOCUMENTS)
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in made], "doc_id long, label int")
    model = toxicity.train(documents, labels, per_label=30)
    right = [(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in toxicity.score_toxicity(documents, model).collect()]
    assert np.mean(right) > 0.95


def test_toxicity_scores_do_not_depend_on_the_blocks_of_words(spark, monkeypatch, scratch):
    made = labelled(lambda seed, toxic: " ".join(prose(seed, 40) + ["nasty"] * toxic))
    rows = [(i, text, None, None, 0) for i, text, _ in made] + [(i, t, None, None, 0) for i, t in ODD] * 2 + [(1, "another text", None, None, 0)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, _, toxic in made], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = []
    for size in (4_000_000, 100):
        monkeypatch.setattr(toxicity, "BLOCK_WORDS", size)
        scored = toxicity.document_toxicity(spark, scratch)
        assert dict(scored.dtypes) == {"doc_id": "bigint", "held_out": "boolean", "score": "double", "predicted": "int"}
        found.append(sorted(map(tuple, scored.collect())))
    assert len(found[0]) == len(found[1]) == len(rows)
    for one, other in zip(*found):
        assert one[:2] == other[:2] and abs(one[2] - other[2]) < 1e-9 and one[3] == other[3] == (one[2] >= 0.5)
        assert one[1] == (zlib.crc32(str(one[0]).encode()) % 5 == 0)


def test_models_without_training_rows(spark):
    documents = spark.createDataFrame([(i, t, None, None, 0) for i, t in ODD], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, label int")
    for module, score in ((quality, quality.score_quality), (toxicity, toxicity.score_toxicity)):
        assert all(0 <= r.score <= 1 for r in score(documents, module.train(documents, labels)).collect())
    unknown = language_id.identify(documents, language_id.train(documents, documents.selectExpr("doc_id", "lang as label")))
    assert {r.language for r in unknown.collect()} == {"und"}


def test_languages_are_told_apart(spark):
    alphabets = {"aa": "abcdefg", "bb": "nopqrst", "cc": "éèàùçôî"}
    draw = random.Random(5)

    def text(letters):
        return " ".join("".join(draw.choices(letters, k=5)) for _ in range(12))

    made = [(i, text(letters), name) for i, (name, letters) in enumerate(list(alphabets.items()) * 40)]
    rows = [(i, t, None if i % 4 == 0 else name, None, 0) for i, t, name in made] + [(i, t, "aa", None, 0) for i, t in ODD]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    model = language_id.train(documents, documents.where("lang is not null").selectExpr("doc_id", "lang as label"))
    found = {r.doc_id: r for r in language_id.identify(documents, model).collect()}
    assert all(found[i].language == name for i, _, name in made if i % 4 == 0)
    assert [found[i].language for i in (901, 902, 903, 904)] == ["und"] * 4 and found[906].language == "cc"


def test_training_samples_are_bounded_and_repeatable(spark):
    documents = spark.createDataFrame([(i, f"t{i}", None, None, 0) for i in range(300)], DOCUMENTS)
    labels = documents.selectExpr("doc_id", "doc_id % 3 as label")
    first, again = (training_texts(documents.repartition(n), labels.repartition(n), 20) for n in (2, 7))
    assert isinstance(first, pa.Table) and first.num_rows == 60 and first.equals(again)


def test_samples_of_large_labels_hold_the_least_hashes(spark):
    from pyspark.sql import functions as F

    documents = spark.range(5000).selectExpr("id as doc_id", "'t' as text")
    labels = documents.selectExpr("doc_id", "int(doc_id % 50 = 0) as label")
    picked = training_texts(documents, labels.union(labels), 30).to_pydict()
    hashed = labels.withColumn("hash", F.xxhash64("doc_id")).collect()
    for label in (0, 1):
        least = sorted((r.hash, r.doc_id) for r in hashed if r.label == label)[:30]
        assert sorted(k for k, x in zip(picked["doc_id"], picked["label"]) if x == label) == sorted(k for _, k in least)


def test_labels_beyond_good_and_bad_are_ignored(spark):
    made = [(i, " ".join(prose(i, 30)), None, None, 0) for i in range(20)]
    documents = spark.createDataFrame(made, DOCUMENTS)
    model = quality.train(documents, documents.selectExpr("doc_id", "int(doc_id % 4) as label"))
    scores = [r.score for r in quality.score_quality(documents, model).collect()]
    assert len(scores) == 20 and all(0 <= score <= 1 for score in scores)
