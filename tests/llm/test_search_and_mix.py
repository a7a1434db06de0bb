"""Decontamination, nearest neighbours, page texts, source mixing and the pipeline."""

from __future__ import annotations

import hashlib
import time
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from loadlens.llm import decontamination, html_text, mixing, nearest
from tests.llm.corpus import ALNUM, DOCUMENTS, lower, prose, rows, texts

ITEMS = "item_id long, text string"


def expected_hits(pairs, items, size=10):
    windows = {}
    for item, text in items:
        words = ALNUM.findall(lower(text))
        for at in range(max(len(words) - size, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item)
    result = {}
    for key, text in pairs:
        words, hits, found = ALNUM.findall(lower(text)), set(), set()
        for length in {len(w) for w in windows}:
            for at in range(len(words) - length + 1):
                if items_here := windows.get(tuple(words[at : at + length])):
                    hits.update(range(at, at + length))
                    found |= items_here
        result[key] = (len(words), sorted(hits), sorted(found))
    return result


def benchmark_items():
    long = prose(7, 30_000)
    return [
        (1, "? ".join(long[500:530])),
        (2, " ".join(long[505:517]).upper().replace("VÉ", "vé")),
        (3, "one WORD"),
        (4, "la"),
        (5, None),
        (6, "!!"),
        (7, " ".join(prose(99, 30))),
    ]


@pytest.mark.parametrize("block", [500_000, 8])
def test_benchmark_passages_are_found_word_by_word(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    documents = spark.createDataFrame(rows(texts()), DOCUMENTS).repartition(4)
    benchmark = spark.createDataFrame([*benchmark_items(), (None, "la la")], ITEMS)
    expected = expected_hits(texts(), benchmark_items())
    found = decontamination.find_contamination(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, sorted(r.hits), sorted(r["items"])) for r in found} == expected
    clean = {r.doc_id for r in decontamination.drop_contaminated(documents, benchmark).collect()}
    assert clean == {key for key, (_, hits, _) in expected.items() if not hits}


@pytest.mark.parametrize("block", [500_000, 8])
def test_rows_that_share_a_doc_id_are_judged_each_for_itself(spark, monkeypatch, scratch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
    pairs = [(1, texts()[14][1]), (1, "clean"), (1, "clean"), (2, None), (2, "la")]
    spark.createDataFrame(rows(pairs), DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(benchmark_items(), ITEMS).write.parquet(f"{scratch}/benchmark.parquet")
    expected = []
    for pair in pairs:
        n_words, hits, items = expected_hits([pair], benchmark_items())[pair[0]]
        digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
        expected.append((pair[0], n_words, len(hits), len(items), digest, bool(hits)))
    found = decontamination.contamination_report(spark, scratch)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_an_empty_benchmark_matches_nothing(spark):
    documents = spark.createDataFrame(rows(texts()), DOCUMENTS)
    found = decontamination.find_contamination(documents, spark.createDataFrame([], ITEMS)).collect()
    assert len(found) == len(texts()) and not any(r.hits or r["items"] for r in found)


def test_exact_search_equals_brute_force_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_POINTS", 8)
    monkeypatch.setattr(nearest, "SHARD_POINTS", 90)
    draw = np.random.default_rng(2)
    points = draw.normal(size=(200, 6)) * draw.uniform(0.1, 4, size=(200, 1))
    points[50:90] = points[50]
    vectors = [(i, v.tolist()) for i, v in enumerate(points)]
    odd = [(900, None), (920, [0.0] * 6), (940, [float("nan")] * 6), (960, [1.0, None] * 3), (980, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    found = nearest.find_nearest(table, table.where("vec_id % 10 = 0"), 15).orderBy("query_id", "rank").collect()
    expected = []
    for query in range(0, 200, 10):
        scores = (points * points[query]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(200), -scores)) if i != query][:15]
        expected += [(query, rank, i) for rank, i in enumerate(order, 1)]
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == expected


def test_repeated_rows_count_once(spark):
    points = np.random.default_rng(5).normal(size=(60, 4))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    often = table.union(table).union(table)
    once, repeated = (sorted(nearest.find_nearest(t, t.where("vec_id < 3"), 10).collect()) for t in (table, often))
    assert len(once) == 30 and repeated == once


def test_relaxed_search_keeps_most_neighbours_and_few_points_are_all_returned(spark):
    centres = np.random.default_rng(3).normal(size=(20, 16))
    points = np.repeat(centres, 100, axis=0) + np.random.default_rng(4).normal(size=(2000, 16)) * 0.2
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 50 = 0")
    exact, relaxed = ({(r.query_id, r.vec_id) for r in nearest.find_nearest(table, queries, 10, relax).collect()} for relax in (1.0, 1.3))
    assert len(exact & relaxed) >= 0.9 * len(exact)
    assert nearest.find_nearest(table.where("vec_id < 4"), table.where("vec_id = 0"), 10).count() == 3
    assert nearest.find_nearest(table.limit(0), queries, 10).count() == 0


PAGE = """<!doctype html><html><head><title>No</title><style>p{}</style></head><body class="page">
<nav><ul><li>Home<li>News</ul></nav><div class="ad">Buy now, a long and tempting text about things</div>
<article><header>By someone</header><h1>Rain &amp; wind</h1><p>First   <b>line</b><br>second<p>Short.
<script>var t = "</p>";</script><aside>Aside</aside><p>The last &eacute; paragraph of the article has most words.</p>
<section id="comments"><p>A reader says a lot about all this and more.</p></section></article>
<form>Mail <button>Go</button></form><footer>Imprint</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.extract_text(PAGE) == "Rain & wind\n\nFirst line second\n\nShort.\n\nThe last é paragraph of the article has most words."


def test_a_page_without_article_elements_keeps_its_dense_part():
    story = "".join(f"<p>{' '.join(prose(i, 40))}</p>" for i in range(5))
    links = "".join(f"<a href=x>{i}</a>" for i in range(9))
    text = html_text.extract_text(f"<body><div>{links}</div><div>{story}</div><div><a>x</a> <a>y</a></div>")
    assert text.split("\n\n") == [" ".join(prose(i, 40)) for i in range(5)]


def test_marks_on_the_whole_page_hide_nothing():
    story = "".join(f"<p>{' '.join(prose(i, 40))}</p>" for i in range(5))
    aside = "<div class=sidebar>Latest news</div><ol class=comments><li class=comment>Me too</ol>"
    expected = [" ".join(prose(i, 40)) for i in range(5)]
    for page in (
        f"<body class='home has-sidebar'><div>{story}</div>{aside}</body>",
        f"<body><div class='content no-comments'>{story}{aside}</div></body>",
        f"<body><form action=x><div class='content no-comments'>{story}</div>{aside}</form></body>",
        f"<body><article class='post no-comments'>{story}{aside}</article></body>",
    ):
        assert html_text.extract_text(page).split("\n\n") == expected


def test_sections_side_by_side_are_all_kept():
    links = "".join(f"<li><a href=x>{i}</a></li>" for i in range(12))
    sections = ["".join(f"<p>{' '.join(prose(9 * k + i, 40))}</p>" for i in range(4)) for k in range(3)]
    text = html_text.extract_text("<body>" + "".join(f"<div>{s}</div><ul>{links}</ul>" for s in sections) + "</body>")
    assert text.split("\n\n") == [" ".join(prose(9 * k + i, 40)) for k in range(3) for i in range(4)]


def test_odd_pages(spark):
    odd = [None, "", "plain text", "<", "</p></div>", "<p", "<![CDATA[x]]>", "<div>" * 3000 + "deep", "&#x41;&bogus;", "<nav>only a menu</nav>"]
    pages = spark.createDataFrame([(i, None, html) for i, html in enumerate(odd)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_pages(pages).collect()}
    assert [found[i] for i in (0, 1, 2, 7, 8, 9)] == ["", "", "plain text", "deep", "A&bogus;", ""]


def test_names_made_from_titles_hide_nothing():
    page = """<body><div class="cookie-notice">We use cookies</div><article><div class="article-header"><p>Title</p></div>
        <h2 id="how-to-share-cookies">How to share cookies</h2><p class="ad-hoc">An ad hoc paragraph.</p>
        <pre><code class="comment"># a comment</code></pre><div class="ad">Buy</div><div id="share-buttons">Share</div><p>The end of it.</p></article>"""
    expected = ["Title", "How to share cookies", "An ad hoc paragraph.", "# a comment", "The end of it."]
    assert html_text.extract_text(page).split("\n\n") == expected


@pytest.mark.parametrize("piece", ["<div>", "<div>word", "<b>", "</p>", "<ul><li>a", "<a ", "<!--"])
def test_broken_pages_take_time_in_proportion(piece):
    begin = time.process_time()
    html_text.extract_text(piece * 40_000 + "end")
    assert time.process_time() - begin < 5


def test_the_query_counts_the_characters_of_each_page(spark, scratch):
    rows = [(1, "u", PAGE), (2, None, None), (2, "v", "<p>a\u00e9\U0001F600</p>")]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = html_text.page_texts(spark, scratch)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted((r.page_id, r.n_chars) for r in found.collect()) == [(1, len(html_text.extract_text(PAGE))), (2, 0), (2, 3)]


def fill_levels(sizes: dict, weights=(5, 2, 1)) -> dict:
    """Share 150 % of all sizes by weight; what exceeds twice a source goes to the others until nothing does."""
    names = sorted((n for n in sizes if n is not None), key=str.encode) + [None] * (None in sizes)
    weight = {name: weights[i % 3] for i, name in enumerate(names)}
    left, still, target = 1.5 * sum(sizes.values()), set(names), {}
    while still:
        level = left / sum(weight[n] for n in still)
        full = {n for n in still if level * weight[n] > 2 * sizes[n]}
        for name in full or still:
            target[name] = 2.0 * sizes[name] if full else level * weight[name]
        left -= sum(target[n] for n in full)
        still = still - full if full else set()
    return target


def test_sources_reach_their_targets_and_shards_share_them(spark):
    pairs = [(i, " ".join(prose(i, 1 + i % 37))) for i in range(3000)] + [(5000, None), (5001, "")]
    data = [(key, text, None, None if key % 11 == 0 else f"s{min(key % 11, 4)}", 0, "kept") for key, text in pairs]
    documents = spark.createDataFrame(data, DOCUMENTS + ", shard string")
    mixed = mixing.mix_sources(documents, shard_words=10_000, block_words=500)
    again = mixing.mix_sources(documents.repartition(7), shard_words=10_000, block_words=500)
    found = {r.doc_id: sorted(r.shards) for r in mixed.collect()}
    assert found == {r.doc_id: sorted(r.shards) for r in again.collect()} and len(found) == len(data)
    sizes, taken, shards = Counter(), Counter(), Counter()
    for key, text, _, source, *_ in data:
        words = len((text or "").split())
        sizes[source] += words
        taken[source] += words * len(found[key])
        for shard in found[key]:
            shards[shard] += words
    for source, target in fill_levels(sizes).items():
        assert abs(taken[source] - target) <= 0.01 * target
    assert len(shards) == round(sum(taken.values()) / 10_000) and max(shards.values()) < 1.5 * min(shards.values())
    written = mixing.write_order(mixed)
    assert written.count() == sum(map(len, found.values())) and written.columns == [*documents.columns[:-1], "shard"]


def test_a_very_long_document_leaves_no_gap(spark):
    # Sources of 1,000 short documents and one with a fifth of the words; the last has long documents only.
    data = [(k * 2000 + i, " ".join(["w"] * (5000 if i == 0 else 20)), f"s{k:02}") for k in range(12) for i in range(1001)]
    data += [(90_000 + i, " ".join(["w"] * 900), "s12") for i in range(30)]
    documents = spark.createDataFrame(data, "doc_id long, text string, source string")
    found = {r.doc_id: len(r.shards) for r in mixing.mix_sources(documents, shard_words=50_000, block_words=1000).collect()}
    sizes, taken = Counter(), Counter()
    for key, text, source in data:
        sizes[source] += text.count("w")
        taken[source] += text.count("w") * found[key]
    for source, target in fill_levels(sizes).items():
        assert target - (900 if source == "s12" else 0.01 * target) <= taken[source] <= target
    assert len({found[k * 2000] for k in range(12)}) > 1


def test_sources_of_few_documents_come_near_their_targets(spark):
    # Uneven sizes: taking documents in any fixed order would leave gaps of up to a document.
    data = [(k * 100 + i, " ".join(["w"] * (37 + 101 * ((i * 7 + k) % 11))), f"s{k:02}") for k in range(9) for i in range(11)]
    documents = spark.createDataFrame(data, "doc_id long, text string, source string")
    found = {r.doc_id: len(r.shards) for r in mixing.mix_sources(documents).collect()}
    sizes, taken = Counter(), Counter()
    for key, text, source in data:
        sizes[source] += text.count("w")
        taken[source] += text.count("w") * found[key]
    for source, target in fill_levels(sizes).items():
        assert 0.97 * target <= taken[source] <= target


def test_running_totals_do_not_depend_on_spans(spark):
    from pyspark.sql import functions as F

    rows = spark.range(500).selectExpr("id % 3 as key", "xxhash64(id) as place", "id % 7 as size")
    totals = mixing.running_total(rows, ["key"], F.shiftright("place", 60), "place", "size", "ahead").collect()
    before = Counter()
    for row in sorted(totals, key=lambda r: r.place):
        assert row.ahead == before[row.key]
        before[row.key] += row["size"]


def test_quotas_are_split_without_loss(spark):
    quotas = spark.createDataFrame([(0, 1000), (1, 10), (2, 0), (3, 1)], "source_no int, blocks long")
    dealt = mixing.split_quotas(quotas, 6).collect()
    by_source, by_shard = Counter(), Counter()
    for row in dealt:
        assert row.blocks >= 0
        by_source[row.source_no] += row.blocks
        by_shard[row.shard] += row.blocks
    assert by_source == {0: 1000, 1: 10, 2: 0, 3: 1}
    assert len(by_shard) == 6 and max(by_shard.values()) - min(by_shard.values()) <= 2


def test_hypergeometric_draws_follow_the_distribution(spark):
    from pyspark.sql import functions as F

    chances = spark.range(2000).select(((F.col("id") + 0.5) / 2000).alias("u"))
    draw = mixing.draw_hypergeometric(F.lit(50.0), F.lit(20.0), F.lit(10.0), F.col("u"))
    values = np.array([r[0] for r in chances.select(draw).collect()])
    assert abs(values.mean() - 4) < 0.02 and abs(values.var() - 10 * 0.4 * 0.6 * 40 / 49) < 0.03
    assert values.min() >= 0 and values.max() <= 10


def test_pipeline_keeps_columns_and_applies_every_decision(spark, tmp_path):
    item = " ".join(prose(70, 14))
    made = [(i, "\n".join(["Read more", *(" ".join(prose(i * 9 + j, 25)) for j in range(4))])) for i in range(200)]
    made += [(300, made[0][1]), (301, f"{' '.join(prose(400, 60))} {item}"), (302, None), (303, "")]
    made += [(400 + i, " | ".join(prose(i + 900, 60))) for i in range(40)]
    spark.createDataFrame([(k, t, "xx", "s", len(t or "")) for k, t in made], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 400), 0) for k, _ in made], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], ITEMS).write.parquet(f"{tmp_path}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in mixed.collect()}
    assert kept <= set(range(200)) and len(kept) > 150
    assert not any("Read more" in r.text or r.n_chars != len(r.text) for r in mixed.collect())
