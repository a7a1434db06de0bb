"""Phrase mining against counting all phrases one by one."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from loadlens.llm import phrases
from tests.llm.corpus import DOCUMENTS, lower, prose, texts


def expected_phrases(documents, longest, least, share, top):
    """lang: its ranked (phrase, a, l, r, n, score)."""
    counts, totals = {}, Counter()
    for lang, text in documents:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(
                tuple(words[at : at + size]) for size in range(1, longest + 1) for at in range(len(words) - size + 1)
            )
    result = {}
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for at in range(len(p) - size + 1):
                    inside[p[at : at + size]] = max(inside[p[at : at + size]], a)
        found = []
        for p, a in candidates.items():
            if 100 * inside[p] < share * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((" ".join(p), a, f[p[:k]], f[p[k:]], totals[lang], score))
        found.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        if found:
            result[lang] = found[:top]
    return result


def corpus():
    draw = random.Random(5)
    words = prose(8, 25) + ["É", "x\x00y", "a-b", "THE"]
    made = [(key, "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(300))) for key in range(40)]
    pairs = made + [(100 + key, text) for key, text in texts()]
    return [(key, text, [None, "und", "en", "de"][key % 4], "s", 0) for key, text in pairs]


@pytest.mark.parametrize(("longest", "group", "common"), [(3, 1 << 20, 1 << 18), (3, 500, 100), (4, 2000, 300)])
def test_phrases_equal_plain_counts_however_they_are_grouped(spark, monkeypatch, longest, group, common):
    monkeypatch.setattr(phrases, "GROUP_SUFFIXES", group)
    monkeypatch.setattr(phrases, "COMMON_WORD", common)
    documents = spark.createDataFrame(corpus(), DOCUMENTS).repartition(5)
    found = {}
    for row in sorted(phrases.find_collocations(documents, longest=longest, least=4, top=60).collect(), key=lambda row: row["rank"]):
        found.setdefault(row.lang, []).append(tuple(row)[2:])
        assert row["rank"] == len(found[row.lang])
    assert found == expected_phrases([(row[2], row[1]) for row in corpus()], longest, 4, 50, 60)


def test_no_documents_have_no_phrases(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    assert phrases.find_collocations(nothing).collect() == []
    empty = spark.createDataFrame([(1, None, None, None, None), (None, "", "en", "s", 0), (3, "one two", "en", "s", 7)], DOCUMENTS)
    assert phrases.find_collocations(empty).collect() == []


def test_the_query_ranks_the_phrases_of_a_stored_corpus(spark, scratch):
    spark.createDataFrame(corpus(), DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    found = phrases.document_collocations(spark, scratch)
    assert found.dtypes == [(name, "string" if name in ("lang", "phrase") else "bigint") for name in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")]
    expected = expected_phrases([(row[2], row[1]) for row in corpus()], 3, 10, 50, 2000)
    assert {(r.lang, r["rank"]): tuple(r)[2:] for r in found.collect()} == {
        (lang, place): row for lang, ranked in expected.items() for place, row in enumerate(ranked, 1)
    }
