"""Repeated passages, near duplicates, components and boilerplate lines against their plain definitions."""

from __future__ import annotations

import random
from collections import Counter

from loadlens.llm import line_dedup, near_dedup, substring_dedup
from loadlens.llm.components import connected_components
from tests.llm.corpus import DOCUMENTS, SPACED, lower, prose, rows, texts


def without_repeats(pairs, size=20):
    seen, result = set(), {}
    for key, text in sorted(pairs):
        words = SPACED.findall(text or "")
        covered = [False] * len(words)
        for at in range(len(words) - size + 1):
            window = tuple(words[at : at + size])
            if window in seen:
                covered[at : at + size] = [True] * size
            seen.add(window)
        result[key] = (len(words), sum(covered), " ".join(w for w, c in zip(words, covered) if not c))
    return result


def test_repeated_passages_are_cut_after_their_first_place(spark):
    documents = spark.createDataFrame(rows(texts()), DOCUMENTS).repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(documents).collect()}
    assert found == without_repeats(texts())
    assert found[7][2] == "" and found[3][1] == 0


def test_large_groups_are_split_by_the_whole_window(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "LARGE_GROUP", 1)
    documents = spark.createDataFrame(rows(texts()), DOCUMENTS).repartition(5)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeats(documents).collect()}
    assert found == without_repeats(texts())


def test_a_row_listed_twice_is_not_its_own_copy(spark):
    text = " ".join(prose(8, 30))
    documents = spark.createDataFrame(rows([(1, text), (1, text)]), DOCUMENTS)
    assert [r.n_removed for r in substring_dedup.remove_repeats(documents).collect()] == [0, 0]


def groups(pairs, size=5):
    sets = {}
    for key, text in pairs:
        words = SPACED.findall(lower(text))
        sets[key] = {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()
    least = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                alike = sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
                if alike and least[b] < least[a]:
                    least[a], changed = least[b], True
    return {key: (len(sets[key]), least[key], least[key] == key) for key in sets}


def test_near_duplicates_equal_all_pairs(spark):
    documents = spark.createDataFrame(rows(texts()), DOCUMENTS).repartition(5)
    found = {r.doc_id: tuple(r)[1:] for r in near_dedup.find_groups(documents).collect()}
    assert found == groups(texts())


def edited_copies(count: int) -> list[tuple[int, str]]:
    """An original and copies with 1 to 8 changed words, so that many pairs lie near the threshold."""
    base, draw, pairs = prose(9, 90), random.Random(3), []
    for key in range(count):
        copy = list(base)
        for at in draw.sample(range(len(base)), draw.randint(1, 8) if key else 0):
            copy[at] = f"new{draw.randint(0, 3)}"
        pairs.append((count - key, " ".join(copy)))
    return pairs


def test_no_link_depends_on_the_hub_of_a_star(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 25)
    pairs = edited_copies(120)
    documents = spark.createDataFrame(rows(pairs), DOCUMENTS)
    found = {r.doc_id: tuple(r)[1:] for r in near_dedup.find_groups(documents).collect()}
    assert found == groups(pairs)


def test_dropping_keeps_rows_without_id_and_one_of_repeated_rows(spark):
    first, other = " ".join(prose(51, 30)), " ".join(prose(52, 30))
    pairs = [(1, first), (1, first), (2, first), (3, other), (None, first), (None, None), (4, None), (4, None)]
    documents = spark.createDataFrame([(key, text, "xx", "s", 0) for key, text in pairs], DOCUMENTS)
    kept = near_dedup.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, first), (3, other), (None, first), (None, None), (4, None)])


def test_components_follow_long_chains_and_ignore_nulls(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(3, 2), (2, 3), (5, 5), (None, 1), (50, 40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 10 for i in range(10, 41)}, 50: 10, 2: 2, 3: 2}


def test_boilerplate_is_judged_by_the_share_of_its_site(spark):
    pages = [(i, f"Menu\nstory {i}\n\nstory {i}\n Menu ", "big") for i in range(20)]
    pages += [(100 + i, f"Menu\nstory {i}", "small") for i in range(3)]
    pages += [(200, None, "big"), (201, "", "big"), (202, "Menu\nx", None), (203, "Menu", "big")]
    # The extra columns carry names that the operator could want for itself.
    documents = spark.createDataFrame([(*p, "h", 1) for p in pages], "doc_id long, text string, source string, host string, boilerplate int")
    cut = line_dedup.drop_boilerplate(documents)
    found = {r.doc_id: (r.text, r.n_dropped) for r in cut.collect()}
    assert cut.columns == [*documents.columns, "n_dropped"]
    assert found[4] == ("story 4\n\nstory 4", 2)
    assert found[100] == ("Menu\nstory 0", 0)
    assert (found[200], found[201], found[202], found[203]) == ((None, 0), ("", 0), ("Menu\nx", 0), ("", 1))


def test_lines_on_few_pages_of_a_large_site_are_boilerplate_but_copied_articles_are_not(spark):
    pages = [(i, f"story {i}\nShare this" if i % 25 == 0 else f"story {i}") for i in range(400)]
    pages += [(1000 + i, "one article\nwith two lines") for i in range(40)]
    documents = spark.createDataFrame([(key, text, None, "s", 0) for key, text in pages], DOCUMENTS)
    found = {r.doc_id: r.text for r in line_dedup.drop_boilerplate(documents).collect()}
    assert found == {key: text.removesuffix("\nShare this") for key, text in pages}


def test_empty_tables(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    for operator in (substring_dedup.remove_repeats, near_dedup.find_groups, near_dedup.drop_near_duplicates, line_dedup.drop_boilerplate):
        assert operator(documents).count() == 0
